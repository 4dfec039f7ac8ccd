"""Hourly speed forecasting: schedule events, feature grids, fitting, prediction, scoring.

The model is additive and linear in 16 features per hour (layout below),
one coefficient vector per link:

    x0 = 1
    x1 = hours from the link's first training hour to ds, / 8760
    x2..x7 = sin, cos of 2*pi*k*h/24 for k = 1, 2, 3 (h = clock hour)
    x8..x13 = sin, cos of 2*pi*k*w/168 for k = 1, 2, 3 (w = hours since Sunday 00:00)
    x14 = weekend flag, x15 = event flag

Fitting never gathers a link's series in one place: Spark aggregates the
normal equations X'X and X'y per link (a map-side partial sum), and only
the 16 x 16 solve of each link runs in Python, over one row per link.
"""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.calendar import dow, hours_between, to_datetime, ts_literal, weekend_flag
from roadflow.functions.parsing import parse_iso_local

N_FEATURES = 16
GRID_HOURS_PAST_TRAINING = 360
MIN_POINTS_FOR_FULL_MODEL = 336
BAND_Z = 1.2816  # two-sided 80% band of a normal distribution
RIDGE = 1e-6
HOURS_PER_YEAR = 8760.0

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("train_start", T.TimestampNTZType()),
        T.StructField("train_end", T.TimestampNTZType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("sigma", T.DoubleType()),
    ]
)


# ---------------------------------------------------------------- schedule


def latest_document(schedule: DataFrame) -> DataFrame:
    """The schedule row with the greatest fetched_at."""
    newest = schedule.agg(F.max("fetched_at").alias("fetched_at"))
    return schedule.join(newest, "fetched_at", "left_semi")


def schedule_games(schedule: DataFrame) -> DataFrame:
    """One row per game of the latest document, with its month and game positions."""
    months = latest_document(schedule).select(F.posexplode("payload.monthGroups").alias("month_index", "m"))
    games = months.select("month_index", F.posexplode("m.games").alias("game_index", "g"))
    return games.select(
        F.col("month_index").cast("int"),
        F.col("game_index").cast("int"),
        F.col("g.homeTeam.profile.abbr").alias("home_abbr"),
        F.col("g.profile.dateTimeEt").alias("start_text"),
    )


def snap_half_past(start: Column) -> Column:
    """A start at minute 30 moves back to minute 0 of its hour; other minutes are kept."""
    return F.when(F.minute(start) == 30, start - F.expr("INTERVAL 30 MINUTES")).otherwise(start)


def event_hours(games: DataFrame, team: str = "NYK") -> DataFrame:
    """Distinct event hours: each home game's snapped start and the hour before it."""
    starts = games.filter(F.col("home_abbr") == F.lit(team)).select(snap_half_past(parse_iso_local("start_text")).alias("s"))
    starts = starts.filter(F.col("s").isNotNull())
    return starts.select(F.explode(F.array(F.col("s"), F.col("s") - F.expr("INTERVAL 1 HOUR"))).alias("event_hour")).distinct()


# ---------------------------------------------------------------- features


def feature_columns(ds: Column, train_start: Column, weekend: Column, event: Column) -> list:
    """The 16 features of an hour, in layout order."""
    h = F.hour(ds).cast("double")
    w = (dow(ds) * 24 + F.hour(ds)).cast("double")
    cols = [F.lit(1.0), hours_between(train_start, ds) / HOURS_PER_YEAR]
    for k in (1, 2, 3):
        cols += [F.sin(2 * math.pi * k * h / 24), F.cos(2 * math.pi * k * h / 24)]
    for k in (1, 2, 3):
        cols += [F.sin(2 * math.pi * k * w / 168), F.cos(2 * math.pi * k * w / 168)]
    cols += [weekend.cast("double"), event.cast("double")]
    return cols


def with_regressors(grid: DataFrame, events: DataFrame) -> DataFrame:
    """Adds weekend and event flags to (link_id, ds) rows.

    The event hours are a fixed-size table from one schedule document; the
    join is on the hour only.
    """
    flagged = grid.join(events.select(F.col("event_hour").alias("ds"), F.lit(1).alias("_event")), "ds", "left")
    return flagged.withColumn("weekend", weekend_flag("ds")).withColumn("event", F.coalesce("_event", F.lit(0)).cast("int")).drop("_event")


def event_impact(points: DataFrame, events: DataFrame) -> DataFrame:
    """Per link: its mean speed in event hours against its other points of the same weekday and clock hour.

    Event points without such a counterpart are left out. Both means come from
    one aggregation on link, weekday and hour.
    """
    usual, at_event = F.col("event") == 0, F.col("event") == 1
    slots = with_regressors(points, events).groupBy("link_id", dow("ds").alias("dow"), F.hour("ds").alias("hour")).agg(
        F.avg(F.when(usual, F.col("y"))).alias("usual"), F.count_if(at_event).alias("n"), F.sum(F.when(at_event, F.col("y"))).alias("total")
    )
    links = slots.filter((F.col("n") > 0) & F.col("usual").isNotNull()).groupBy("link_id").agg(
        F.sum("n").alias("event_points"),
        (F.sum("total") / F.sum("n")).alias("event_speed"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual_speed"),
    )
    return links.withColumn("speed_change", F.col("event_speed") - F.col("usual_speed"))


def hour_grid(models: DataFrame, start=None, end=None) -> DataFrame:
    """(link_id, ds, train_start) for each whole hour from train_start to train_end + 360 hours.

    ``start`` and ``end`` (inclusive) cut the grid before it is generated,
    so a short horizon never expands the whole 360-hour grid.
    """
    span = hours_between("train_start", "train_end")
    k0 = F.lit(0)
    k1 = F.floor(span).cast("int") + GRID_HOURS_PAST_TRAINING
    if start is not None:
        k0 = F.greatest(k0, F.ceil(hours_between(F.col("train_start"), ts_literal(to_datetime(start)))).cast("int"))
    if end is not None:
        k1 = F.least(k1, F.floor(hours_between(F.col("train_start"), ts_literal(to_datetime(end)))).cast("int"))
    steps = F.when(k0 <= k1, F.sequence(k0, k1))
    grid = models.select("link_id", "train_start", F.explode(steps).alias("k"))
    return grid.select("link_id", (F.col("train_start") + F.make_dt_interval(F.lit(0), F.col("k"))).alias("ds"), "train_start")


def forecast_features(models: DataFrame, events: DataFrame) -> DataFrame:
    """The full prediction grid with its regressors, one row per (link_id, ds)."""
    return with_regressors(hour_grid(models), events).select("link_id", "ds", "weekend", "event")


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """yhat with the 80% band for (link_id, ds, weekend, event, train_start) rows.

    A 16-value model gives the dot product of its coefficients with the
    features, a one-value model its value; models of other lengths give no
    rows. The dot product is written out term by term so it stays inside
    generated code.
    """
    m = models.select("link_id", "coefficients", "sigma")
    joined = rows.join(m, "link_id")
    n = F.size("coefficients")
    x = feature_columns(F.col("ds"), F.col("train_start"), F.col("weekend"), F.col("event"))
    dot = x[0] * F.col("coefficients")[0]
    for i in range(1, N_FEATURES):
        dot = dot + x[i] * F.col("coefficients")[i]
    yhat = F.when(n == N_FEATURES, dot).when(n == 1, F.col("coefficients")[0])
    band = F.lit(BAND_Z) * F.col("sigma")
    out = joined.filter(n.isin(1, N_FEATURES)).withColumn("yhat", yhat)
    return out.withColumn("yhat_lower", F.col("yhat") - band).withColumn("yhat_upper", F.col("yhat") + band)


def link_forecast(models: DataFrame, events: DataFrame, as_of, hours: int = 24, link_ids=None) -> DataFrame:
    """Predicted speed and band for each model hour with as_of <= ds <= as_of + hours."""
    if link_ids is not None:
        models = models.filter(F.col("link_id").isin([int(i) for i in link_ids]))
    start = to_datetime(as_of)
    end = start + dt.timedelta(hours=hours)
    grid = with_regressors(hour_grid(models, start, end), events)
    return predict(grid, models).select("link_id", "ds", "yhat", "yhat_lower", "yhat_upper")


# ---------------------------------------------------------------- fitting


def _pairs():
    return [(i, j) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]


def normal_equations(points: DataFrame, events: DataFrame) -> DataFrame:
    """Per link: n, first and last ds, sums of y and y^2, X'X (upper triangle) and X'y."""
    starts = points.groupBy("link_id").agg(F.min("ds").alias("train_start"), F.max("ds").alias("train_end"))
    rows = with_regressors(points.join(starts, "link_id"), events)
    x = feature_columns(F.col("ds"), F.col("train_start"), F.col("weekend"), F.col("event"))
    y = F.col("y")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.first("train_start").alias("train_start"),
        F.first("train_end").alias("train_end"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in _pairs()]).alias("xtx"),
        F.array(*[F.sum(x[i] * y) for i in range(N_FEATURES)]).alias("xty"),
    ]
    return rows.groupBy("link_id").agg(*aggs)


def _solver(n_features: int, min_points: int, ridge: float):
    """The per-link solve as a self-contained function of numpy and pandas only.

    It is shipped to the Python workers by value, so the workers need not
    import this package.
    """
    pairs = [(i, j) for i in range(n_features) for j in range(i, n_features)]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples(index=False):
            n = int(r.n)
            mean = r.sy / n
            if n < min_points:
                coefficients = [float(mean)]
                sigma = math.sqrt(max((r.syy - n * mean * mean) / (n - 1), 0.0)) if n > 1 else None
            else:
                xtx = np.zeros((n_features, n_features))
                for v, (i, j) in zip(r.xtx, pairs):
                    xtx[i, j] = xtx[j, i] = v
                xty = np.asarray(r.xty, dtype=float)
                penalty = ridge * np.trace(xtx) / n_features * np.eye(n_features)
                penalty[0, 0] = 0.0
                beta = np.linalg.solve(xtx + penalty, xty)
                rss = r.syy - 2 * beta @ xty + beta @ xtx @ beta
                resid_mean = (r.sy - beta @ xtx[0]) / n
                coefficients = [float(b) for b in beta]
                sigma = math.sqrt(max((rss - n * resid_mean * resid_mean) / (n - 1), 0.0))
            out.append((int(r.link_id), r.train_start, r.train_end, coefficients, sigma))
        return pd.DataFrame(out, columns=["link_id", "train_start", "train_end", "coefficients", "sigma"])

    def run(batches):
        for b in batches:
            yield solve(b)

    return run


def fit_models(points: DataFrame, events: DataFrame) -> DataFrame:
    """One model per link from its hourly (link_id, ds, y) points, in the stored layout.

    A link with fewer than 336 points gets one value, its mean y. sigma is
    the sample standard deviation of the training residuals. A small ridge
    penalty (not on the intercept) keeps the solve stable for short series.
    """
    return solve_models(normal_equations(points, events))


#: The trend feature of stored sums counts from here; a fit moves it to the link's first training hour.
SUMS_FROM = "2020-01-01 00:00:00"
FIT_SUMS = "link_id bigint, n bigint, first_ds timestamp_ntz, last_ds timestamp_ntz, sy double, syy double, xtx array<double>, xty array<double>"


def day_sums(points: DataFrame, events: DataFrame) -> DataFrame:
    """The sums that a fit needs, per link and date of its hourly points. They add up over any days."""
    x = feature_columns(F.col("ds"), ts_literal(SUMS_FROM), F.col("weekend"), F.col("event"))
    y = F.col("y")
    return with_regressors(points, events).groupBy("link_id", F.to_date("ds").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in _pairs()]).alias("xtx"),
        F.array(*[F.sum(x[i] * y) for i in range(N_FEATURES)]).alias("xty"),
    )


def equations_from_sums(sums: DataFrame) -> DataFrame:
    """The normal equations of each link from the sums of its days, as :func:`normal_equations` has them.

    With the trend counted from c later, x1 becomes x1 - c, and each sum with it follows from those without.
    """
    pairs = _pairs()
    totals = sums.groupBy("link_id").agg(
        F.sum("n").alias("n"),
        F.min("first_ds").alias("train_start"),
        F.max("last_ds").alias("train_end"),
        F.sum("sy").alias("sy"),
        F.sum("syy").alias("syy"),
        F.array(*[F.sum(F.col("xtx")[k]) for k in range(len(pairs))]).alias("a"),
        F.array(*[F.sum(F.col("xty")[i]) for i in range(N_FEATURES)]).alias("b"),
    )
    c = hours_between(ts_literal(SUMS_FROM), "train_start") / HOURS_PER_YEAR
    place = {pair: k for k, pair in enumerate(pairs)}
    a = lambda i, j: F.col("a")[place[min(i, j), max(i, j)]]

    def moved(i, j):
        if (i, j) == (1, 1):
            return a(1, 1) - 2 * c * a(0, 1) + c * c * a(0, 0)
        other = j if i == 1 else i if j == 1 else None
        return a(i, j) if other is None else a(1, other) - c * a(0, other)

    xty = [F.col("b")[i] - c * F.col("b")[0] if i == 1 else F.col("b")[i] for i in range(N_FEATURES)]
    return totals.select("link_id", "n", "train_start", "train_end", "sy", "syy", F.array(*[moved(i, j) for i, j in pairs]).alias("xtx"), F.array(*xty).alias("xty"))


def solve_models(equations: DataFrame) -> DataFrame:
    """One model per link from its normal equations."""
    return equations.mapInPandas(_solver(N_FEATURES, MIN_POINTS_FOR_FULL_MODEL, RIDGE), MODEL_SCHEMA)


# ---------------------------------------------------------------- scoring


def score(pairs: DataFrame, actual: str = "y", predicted: str = "yhat") -> DataFrame:
    """Per link: n pairs, RMSE and mean directional accuracy in ds order.

    The direction window holds one link's hourly pairs only.
    """
    w = Window.partitionBy("link_id").orderBy("ds")
    da = F.signum(F.col(actual) - F.lag(actual).over(w))
    dp = F.signum(F.col(predicted) - F.lag(predicted).over(w))
    steps = pairs.withColumn("_same", F.when(da.isNotNull(), (da == dp).cast("int")))
    agg = steps.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col(actual) - F.col(predicted), 2))).alias("rmse"),
        F.avg("_same").alias("mda"),
    )
    return agg.withColumn("mda", F.when(F.col("n") >= 2, F.col("mda")))


def usable_models(models: DataFrame) -> DataFrame:
    """Models that :func:`predict` can use: 1 or 16 coefficients, none of them NULL."""
    return models.filter(F.size("coefficients").isin(1, N_FEATURES) & ~F.exists("coefficients", lambda c: c.isNull()))


def squared_errors(points: DataFrame, models: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """Per link, the root mean squared error of its model over all its points, as column ``name``."""
    rows = with_regressors(points.join(models.select("link_id", "train_start"), "link_id"), events)
    return predict(rows, models).groupBy("link_id").agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("yhat"), 2))).alias(name))


def better_models(stored: DataFrame, refit: DataFrame, actual: DataFrame, events: DataFrame) -> DataFrame:
    """Per link the stored or the refitted model, whichever errs less on points that neither was fitted to.

    ``actual`` holds (link_id, ds, y). Only hours after the end of training of
    each model of a link count. The stored model stays unless the refit is better.
    """
    model = F.struct("train_start", "train_end", "coefficients", "sigma")
    both = stored.select("link_id", model.alias("old")).join(refit.select("link_id", model.alias("new")), "link_id", "full")
    trained_until = F.greatest("old.train_end", "new.train_end")
    unseen = actual.join(both.select("link_id", trained_until.alias("until")), "link_id").filter(F.col("ds") > F.col("until")).drop("until")
    scored = (
        both.join(unseen.groupBy("link_id").agg(F.count(F.lit(1)).alias("hours")), "link_id", "left")
        .join(squared_errors(unseen, stored, events, "stored_rmse"), "link_id", "left")
        .join(squared_errors(unseen, refit, events, "refit_rmse"), "link_id", "left")
    )
    better = F.col("old").isNull() | (F.col("refit_rmse") < F.col("stored_rmse"))
    chosen = F.when(better, F.lit("refit")).otherwise("stored")
    taken = scored.withColumn("chosen", chosen).withColumn("taken", F.when(F.col("chosen") == "refit", F.col("new")).otherwise(F.col("old")))
    return taken.select("link_id", F.coalesce("hours", F.lit(0)).alias("hours"), "stored_rmse", "refit_rmse", "chosen", "taken.*")


def predictions_at(actual: DataFrame, models: DataFrame, events: DataFrame, hours_past_training: int | None = GRID_HOURS_PAST_TRAINING) -> DataFrame:
    """Model predictions at the (link_id, ds) hours of ``actual`` that lie on the model's grid.

    The grid ends ``hours_past_training`` after the last training hour, or never
    when None. Features are computed only for those hours, not for the whole grid.
    """
    m = models.select("link_id", "train_start", "train_end")
    rows = actual.join(m, "link_id")
    on_grid = F.col("ds") >= F.col("train_start")
    if hours_past_training is not None:
        on_grid = on_grid & (F.col("ds") <= F.col("train_end") + F.make_dt_interval(F.lit(0), F.lit(hours_past_training)))
    rows = rows.filter(on_grid & (F.minute("ds") == F.minute("train_start")) & (F.second("ds") == F.second("train_start")))
    return predict(with_regressors(rows, events), models)
