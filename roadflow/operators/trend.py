"""Forecasts whose level follows lasting shifts, with bands taken from the errors of earlier forecasts.

A link's hourly series is cut into periods of constant usual speed. What is
left of it after each period's level is explained by the time of day and week,
weekends and events, and a forecast goes on at the level of the last period.

How far forecasts miss depends on how far ahead they look and on the hours that
they meet. So the same model is also fitted as of earlier days at the same
clock time, and the band at an hour ahead lies where those errors had their quantiles.
"""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import hours_between, to_datetime, ts_literal
from roadflow.operators.forecast import BAND_Z, MIN_POINTS_FOR_FULL_MODEL, N_FEATURES, RIDGE, feature_columns, predict, with_regressors
from roadflow.operators.shifts import best_periods

#: Earlier days as of which the model is fitted, too.
EARLIER_DAYS = 21
#: Hours ahead that have a band of their own. Later ones take that of the same clock time on the last of these days.
BAND_HOURS = 72
BAND = (0.1, 0.9)

MODELS = "link_id long, as_of timestamp_ntz, train_start timestamp_ntz, train_end timestamp_ntz, coefficients array<double>, sigma double"


def level_by_row(days: np.ndarray, slots: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The usual speed of the period that each point lies in. days and slots number the date, and the weekday and hour, of each."""
    usual = np.bincount(slots, y) / np.maximum(np.bincount(slots), 1)
    _, day, points = np.unique(days, return_inverse=True, return_counts=True)
    values = np.bincount(day, y - usual[slots]) / points
    starts = best_periods(values)
    period = np.searchsorted(starts, np.arange(len(values)), "right") - 1
    means = np.bincount(period, values) / np.bincount(period)
    return y.mean() + means[period[day]]


def fit_level_model(features: np.ndarray, days: np.ndarray, slots: np.ndarray, y: np.ndarray) -> tuple[list[float], float | None]:
    """Coefficients in the stored layout, with a trend of 0, and the residuals' standard deviation."""
    if len(y) < MIN_POINTS_FOR_FULL_MODEL:
        return [float(y.mean())], float(y.std(ddof=1)) if len(y) > 1 else None
    level = level_by_row(days, slots, y)
    kept = [i for i in range(N_FEATURES) if i != 1]
    x = features[:, kept]
    squares = x.T @ x
    penalty = np.eye(len(kept)) * RIDGE * np.trace(squares) / len(kept)
    penalty[0, 0] = 0
    found = np.linalg.solve(squares + penalty, x.T @ (y - level))
    sigma = float((y - level - x @ found).std(ddof=1))
    coefficients = np.zeros(N_FEATURES)
    coefficients[kept] = found
    coefficients[0] += level[-1]
    return coefficients.tolist(), sigma


def trend_models(points: DataFrame, events: DataFrame, cutoff, earlier_days: int = EARLIER_DAYS) -> DataFrame:
    """Models of each link as of the cutoff and of each of the days before it, from hourly points before those times.

    A task holds one link's hourly series, at most 24 rows a day.
    """
    cutoff = to_datetime(cutoff)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ds", ignore_index=True)
        ds, y, features = rows["ds"], rows["y"].to_numpy(), np.stack(rows["x"])
        days, slots = ds.dt.normalize().to_numpy(), (ds.dt.dayofweek * 24 + ds.dt.hour).to_numpy()
        found = []
        for back in range(earlier_days + 1):
            as_of = cutoff - dt.timedelta(days=back)
            n = int(np.searchsorted(ds.to_numpy(), np.datetime64(as_of)))
            if n and (not back or n >= MIN_POINTS_FOR_FULL_MODEL):
                found.append((rows["link_id"].iloc[0], as_of, ds[0], ds[n - 1], *fit_level_model(features[:n], days[:n], slots[:n], y[:n])))
        return pd.DataFrame(found, columns=[c.split()[0] for c in MODELS.split(", ")])

    known = points.filter(F.col("ds") < ts_literal(cutoff))
    first = known.groupBy("link_id").agg(F.min("ds").alias("train_start"))
    rows = with_regressors(known.join(first, "link_id"), events)
    x = F.array(*feature_columns(F.col("ds"), F.col("train_start"), F.col("weekend"), F.col("event")))
    return rows.select("link_id", "ds", "y", x.alias("x")).groupBy("link_id").applyInPandas(fit, MODELS)


def band_hour(ahead):
    """The hour ahead whose band counts."""
    return F.when(ahead < BAND_HOURS, ahead).otherwise(BAND_HOURS - 24 + F.pmod(ahead, F.lit(24)))


def error_bands(models: DataFrame, points: DataFrame, events: DataFrame, cutoff) -> DataFrame:
    """Per hour ahead, the quantiles of earlier forecasts' errors, as multiples of the models' sigma.

    An hour takes the errors of the hours before and after it, too. Links are
    taken together, as each has only a few earlier forecasts.
    """
    earlier = models.filter((F.col("as_of") < ts_literal(to_datetime(cutoff))) & (F.col("sigma") > 0))
    series = F.struct("link_id", "as_of")
    known = points.filter(F.col("ds") < ts_literal(to_datetime(cutoff)))
    rows = known.join(earlier.select("link_id", "as_of", "train_start"), "link_id")
    ahead = hours_between("as_of", "ds").cast("int")
    rows = rows.filter(F.col("ds") >= F.col("as_of")).withColumn("ahead", ahead).filter(F.col("ahead") < BAND_HOURS).withColumn("link_id", series)
    found = predict(with_regressors(rows, events), earlier.withColumn("link_id", series))
    missed = found.select(F.explode(F.array(F.col("ahead") - 1, F.col("ahead"), F.col("ahead") + 1)).alias("ahead"), ((F.col("y") - F.col("yhat")) / F.col("sigma")).alias("missed"))
    return missed.groupBy("ahead").agg(*(F.percentile("missed", F.lit(p)).alias(name) for name, p in zip(("low", "high"), BAND)))


def trend_forecast(models: DataFrame, bands: DataFrame, events: DataFrame, cutoff, hours: int) -> DataFrame:
    """Speed and 80 % band of each link for the hours from the cutoff on.

    models has one model per link. Where no earlier forecast tells how far they
    miss, the band is that of a normal distribution.
    """
    cutoff = to_datetime(cutoff)
    steps = F.explode(F.sequence(F.lit(0), F.lit(int(hours) - 1))).alias("ahead")
    grid = models.select("link_id", "train_start", steps)
    grid = grid.withColumn("ds", ts_literal(cutoff) + F.make_dt_interval(F.lit(0), F.col("ahead"))).withColumn("ahead", band_hour(F.col("ahead")))
    found = predict(with_regressors(grid, events), models).join(bands, "ahead", "left")
    sigma = F.coalesce("sigma", F.lit(0.0))
    low, high = (F.col("yhat") + sigma * F.coalesce(name, F.lit(other)) for name, other in (("low", -BAND_Z), ("high", BAND_Z)))
    return found.select("link_id", "ds", "yhat", F.least("yhat", low).alias("yhat_lower"), F.greatest("yhat", high).alias("yhat_upper"))
