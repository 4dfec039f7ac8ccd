"""Forecast jobs: schedule events, feature grids, model fitting, forecasts and their scores."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import to_datetime, ts_literal
from roadflow.operators import forecast as M
from roadflow.operators import trend
from roadflow.operators.history import hourly_median
from roadflow.operators.ranking import stored
from roadflow.operators.readings import clean_feed, one_per_reading
from roadflow.operators.summaries import DailyTable
from roadflow.plans.history import HOURLY_MEDIAN_SQL
from roadflow.plans.sql import FEED_READINGS
from roadflow.session import work_dir
from roadflow.sources.files import read_models
from roadflow.sources.sinks import SnapshotTable, write_table
from roadflow.sources.tables import Tables

DEFAULT_AS_OF = "2022-02-16 00:00:00"
DEFAULT_CUTOFF = "2022-02-09 00:00:00"
RAW_LOOKBACK_HOURS = 72
HOLDOUT_POINTS = 168


def _events(tables: Tables, team: str = "NYK") -> DataFrame:
    return M.event_hours(M.schedule_games(tables.game_schedule), team)


def schedule_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games of the latest landed schedule document, one row each."""
    return M.schedule_games(Tables(spark, data_dir).game_schedule)


def event_hours(spark: SparkSession, data_dir: str, team: str = "NYK") -> DataFrame:
    """Hours flagged as event hours for the team's home games."""
    return _events(Tables(spark, data_dir), team)


def forecast_features(spark: SparkSession, data_dir: str, team: str = "NYK") -> DataFrame:
    """Hourly prediction grid per modelled link with weekend and event regressors."""
    t = Tables(spark, data_dir)
    return M.forecast_features(t.forecast_models, _events(t, team))


def link_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24, link_ids=None, models_path: str | None = None) -> DataFrame:
    """Predicted hourly speed with an 80% band per modelled link over the horizon."""
    t = Tables(spark, data_dir)
    models = read_models(spark, models_path) if models_path else t.forecast_models
    return M.link_forecast(models, _events(t), as_of, hours, link_ids)


def forecast_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24, link_ids=None) -> DataFrame:
    """Raw readings, hourly medians and forecast band of each modelled link on one time axis."""
    t = Tables(spark, data_dir)
    models = t.forecast_models
    if link_ids is not None:
        models = models.filter(F.col("link_id").isin([int(i) for i in link_ids]))
    end = to_datetime(as_of)
    ts = F.col("measurement_date")
    raw = t.speed_history.filter((ts > ts_literal(end - dt.timedelta(hours=RAW_LOOKBACK_HOURS))) & (ts <= ts_literal(end)))
    raw = raw.join(models.select("link_id"), "link_id", "left_semi")
    hourly = hourly_median(raw)
    fc = M.link_forecast(models, _events(t), as_of, hours).join(raw.select("link_id").distinct(), "link_id", "left_semi")
    return (
        raw.select("link_id", F.lit("raw").alias("kind"), F.col("measurement_date").alias("ds"), F.col("speed").alias("y"))
        .unionByName(hourly.select("link_id", F.lit("hourly").alias("kind"), "ds", "y"))
        .unionByName(fc.select("link_id", F.lit("forecast").alias("kind"), "ds", "yhat", "yhat_lower", "yhat_upper"), allowMissingColumns=True)
        .select("link_id", "kind", "ds", "y", "yhat", "yhat_lower", "yhat_upper")
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and directional accuracy of the stored models against live hourly medians."""
    t = Tables(spark, data_dir)
    live = one_per_reading(clean_feed(t.feed_rows))
    actual = hourly_median(live).select("link_id", "ds", "y")
    pairs = M.predictions_at(actual, t.forecast_models, _events(t))
    return M.score(pairs)


def fit_points(history: DataFrame) -> DataFrame:
    return hourly_median(history).select("link_id", "ds", "y")


def fit_forecast_models(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fit one model per link from all its hourly medians and store it, replacing older models."""
    t = Tables(spark, data_dir)
    models = M.fit_models(stored(fit_points(t.speed_history), "hourly-points"), _events(t))
    store = ModelStore(spark, target or work_dir(spark, "forecast_models"))
    store.replace(models)
    return store.read()


def fit_sums(spark: SparkSession, root: str, events: DataFrame) -> DailyTable:
    """The stored sums of each link and day that a fit needs.

    They hold the event hours known when a day was last counted.
    """
    return DailyTable(spark, root, M.FIT_SUMS, lambda rows: M.day_sums(fit_points(rows), events))


def refit_from_sums(spark: SparkSession, data_dir: str, sums: str | None = None, target: str | None = None) -> DataFrame:
    """Fit all models from sums stored by link and day, after counting the days that have changed.

    With the same ``sums`` folder, a daily refit reads the new day's readings
    only. The models equal those of :func:`fit_forecast_models`.
    """
    t = Tables(spark, data_dir)
    table = fit_sums(spark, sums or work_dir(spark, "fit-sums"), _events(t))
    table.update(t.speed_history)
    store = ModelStore(spark, target or work_dir(spark, "forecast_models"))
    store.replace(M.solve_models(M.equations_from_sums(table.read())))
    return store.read()


class ModelStore:
    """Model table keyed by link; each write replaces the models of the links it holds.

    Versions are complete snapshots (see :class:`SnapshotTable`), so readers
    always see one whole version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, root)

    def read(self) -> DataFrame:
        return self.table.read(schema=M.MODEL_SCHEMA)

    def replace(self, models: DataFrame) -> None:
        latest = self.table.latest_batch()
        merged = models
        if latest is not None:
            kept = self.read().join(models.select("link_id"), "link_id", "left_anti")
            merged = kept.unionByName(models)
        self.table.write(merged, 0 if latest is None else latest + 1)


def holdout_split(points: DataFrame, last: int = HOLDOUT_POINTS) -> tuple[DataFrame, DataFrame]:
    """Each link's last ``last`` hourly points, and the points before them."""
    from pyspark.sql import Window

    ranked = points.withColumn("_r", F.row_number().over(Window.partitionBy("link_id").orderBy(F.col("ds").desc())))
    return ranked.filter(F.col("_r") > last).drop("_r"), ranked.filter(F.col("_r") <= last).drop("_r")


def backtest(train: DataFrame, test: DataFrame, events: DataFrame) -> DataFrame:
    """Fit on ``train``, predict the hours of ``test``, score against it and the training mean."""
    models = M.fit_models(train, events)
    pairs = M.predictions_at(test, models, events, hours_past_training=None)
    scored = M.score(pairs)
    means = train.groupBy("link_id").agg(F.avg("y").alias("_mean"))
    base = test.join(pairs.select("link_id", "ds"), ["link_id", "ds"], "left_semi").join(means, "link_id")
    base = base.groupBy("link_id").agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("_mean"), 2))).alias("baseline_rmse"))
    return scored.join(base, "link_id")


def forecast_backtest(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Fit before a cutoff, forecast the next day hour by hour, and score each link."""
    t = Tables(spark, data_dir)
    start = to_datetime(cutoff)
    known = F.col("measurement_date") < ts_literal(start + dt.timedelta(hours=24))
    points = stored(fit_points(t.speed_history.filter(known)), "hourly-points")
    c0, c1 = ts_literal(start), ts_literal(start + dt.timedelta(hours=23))
    train = points.filter(F.col("ds") < c0)
    test = points.filter((F.col("ds") >= c0) & (F.col("ds") <= c1))
    return backtest(train, test, _events(t)).select("link_id", "n", "rmse", "mda", "baseline_rmse")


def trend_forecast(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, hours: int = 72, target: str | None = None) -> DataFrame:
    """Forecast each link from a cutoff on, at the level of its last lasting shift and with bands from earlier forecasts' errors.

    Only history before the cutoff counts. Writes each link's model, in the
    stored layout, to ``<target>/models`` and the bands to ``<target>/bands``.
    """
    t = Tables(spark, data_dir)
    target, events = target or work_dir(spark, "trend-forecast"), _events(t)
    points = stored(fit_points(t.speed_history.filter(F.col("measurement_date") < ts_literal(to_datetime(cutoff)))), "hourly-points")
    fitted = stored(trend.trend_models(points, events, cutoff), "trend-models")
    latest = fitted.filter(F.col("as_of") == ts_literal(to_datetime(cutoff)))
    write_table(latest.select(*M.MODEL_SCHEMA.fieldNames()), f"{target}/models")
    write_table(trend.error_bands(fitted, points, events, cutoff), f"{target}/bands")
    return trend.trend_forecast(read_models(spark, f"{target}/models"), spark.read.parquet(f"{target}/bands"), events, cutoff, hours)


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without each link's last 168 hourly points and compare the fit on them with the training mean."""
    t = Tables(spark, data_dir)
    events = _events(t)
    train, test = holdout_split(stored(fit_points(t.speed_history), "hourly-points"))
    models = stored(M.fit_models(train, events), "holdout-models")
    trained = train.groupBy("link_id").agg(F.count(F.lit(1)).alias("train_points"), F.avg("y").alias("mean"))
    base = test.join(trained, "link_id").groupBy("link_id", "train_points").agg(
        F.min("ds").alias("holdout_start"), F.sqrt(F.avg(F.pow(F.col("y") - F.col("mean"), 2))).alias("baseline_rmse")
    )
    errors = M.squared_errors(test, models, events, "rmse")
    return base.join(errors, "link_id").select("link_id", "train_points", "holdout_start", "rmse", "baseline_rmse")


def model_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Refit every link's model, keep the stored one unless the refit errs less on live readings, and store the choice."""
    t = Tables(spark, data_dir)
    events = _events(t)
    refit = stored(M.fit_models(stored(fit_points(t.speed_history), "hourly-points"), events), "refit-models")
    live = stored(fit_points(one_per_reading(clean_feed(t.feed_rows))), "live-points")
    chosen = stored(M.better_models(M.usable_models(t.forecast_models), refit, live, events), "model-choice")
    ModelStore(spark, target or work_dir(spark, "forecast_models")).replace(chosen.select(*M.MODEL_SCHEMA.names))
    return chosen


def event_impact(spark: SparkSession, data_dir: str, team: str = "NYK") -> DataFrame:
    """How much each link slows down around home games, against its usual speed at the same weekday and hour."""
    t = Tables(spark, data_dir)
    return M.event_impact(fit_points(t.speed_history), _events(t, team))


# ---------------------------------------------------------------- expected-result SQL

SCHEDULE_GAMES_SQL = (
    "WITH doc AS (SELECT payload FROM game_schedule ORDER BY fetched_at DESC LIMIT 1), "
    "m AS (SELECT u.i - 1 AS month_index, u.mg FROM doc, LATERAL (SELECT unnest(range(1, len(payload.monthGroups) + 1)) AS i, "
    "unnest(payload.monthGroups) AS mg) u), "
    "g AS (SELECT month_index, v.j - 1 AS game_index, v.g FROM m, LATERAL (SELECT unnest(range(1, len(mg.games) + 1)) AS j, "
    "unnest(mg.games) AS g) v) "
    "SELECT CAST(month_index AS INTEGER) AS month_index, CAST(game_index AS INTEGER) AS game_index, "
    "g.homeTeam.profile.abbr AS home_abbr, g.profile.dateTimeEt AS start_text FROM g"
)

EVENT_HOURS_SQL = (
    "WITH s AS (SELECT CASE WHEN regexp_matches(start_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?$') "
    "THEN TRY_CAST(replace(start_text, 'T', ' ') AS TIMESTAMP) END AS t "
    f"FROM ({SCHEDULE_GAMES_SQL}) WHERE home_abbr = 'NYK'), "
    "sn AS (SELECT CASE WHEN minute(t) = 30 THEN t - INTERVAL 30 MINUTE ELSE t END AS s FROM s WHERE t IS NOT NULL) "
    "SELECT DISTINCT event_hour FROM (SELECT s AS event_hour FROM sn UNION ALL SELECT s - INTERVAL 1 HOUR FROM sn)"
)

FORECAST_FEATURES_SQL = (
    "SELECT m.link_id, t.ds, CAST(CASE WHEN dayofweek(t.ds) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS weekend, "
    "CAST(CASE WHEN e.event_hour IS NULL THEN 0 ELSE 1 END AS INTEGER) AS event "
    "FROM forecast_models m, LATERAL (SELECT unnest(generate_series(m.train_start, m.train_end + INTERVAL 360 HOUR, INTERVAL 1 HOUR)) AS ds) t "
    f"LEFT JOIN ({EVENT_HOURS_SQL}) e ON e.event_hour = t.ds"
)


def _yhat_sql(c: str = "coefficients", ds: str = "ds", start: str = "train_start") -> str:
    h = f"hour({ds})"
    w = f"(dayofweek({ds}) * 24 + hour({ds}))"
    x = ["1.0", f"(epoch_us({ds}) - epoch_us({start})) / 3.6e9 / 8760.0"]
    for k in (1, 2, 3):
        x += [f"sin(2 * pi() * {k} * {h} / 24)", f"cos(2 * pi() * {k} * {h} / 24)"]
    for k in (1, 2, 3):
        x += [f"sin(2 * pi() * {k} * {w} / 168)", f"cos(2 * pi() * {k} * {w} / 168)"]
    x += ["weekend", "event"]
    dot = " + ".join(f"{c}[{i + 1}] * ({v})" for i, v in enumerate(x))
    return f"CASE WHEN len({c}) = 16 THEN {dot} WHEN len({c}) = 1 THEN {c}[1] END"


_PREDICTED = (
    f"SELECT f.link_id, f.ds, {_yhat_sql('m.coefficients', 'f.ds', 'm.train_start')} AS yhat, m.sigma "
    f"FROM ({FORECAST_FEATURES_SQL}) f JOIN forecast_models m ON m.link_id = f.link_id WHERE len(m.coefficients) IN (1, 16)"
)

LINK_FORECAST_SQL = (
    "SELECT link_id, ds, yhat, yhat - 1.2816 * sigma AS yhat_lower, yhat + 1.2816 * sigma AS yhat_upper "
    f"FROM ({_PREDICTED}) WHERE ds >= TIMESTAMP '2022-02-16 00:00:00' AND ds <= TIMESTAMP '2022-02-17 00:00:00'"
)

FORECAST_ERRORS_SQL = (
    "WITH a AS (SELECT link_id, date_trunc('hour', measurement_date) AS ds, median(speed) AS y "
    f"FROM ({FEED_READINGS}) GROUP BY ALL), "
    f"p AS (SELECT a.link_id, a.ds, a.y, q.yhat FROM a JOIN ({_PREDICTED}) q ON q.link_id = a.link_id AND q.ds = a.ds), "
    "d AS (SELECT link_id, ds, y, yhat, "
    "CASE WHEN lag(y) OVER w IS NOT NULL THEN CAST(sign(y - lag(y) OVER w) = sign(yhat - lag(yhat) OVER w) AS INTEGER) END AS same "
    "FROM p WINDOW w AS (PARTITION BY link_id ORDER BY ds)) "
    "SELECT link_id, count(*) AS n, sqrt(avg((y - yhat) * (y - yhat))) AS rmse, "
    "CASE WHEN count(*) >= 2 THEN avg(same) END AS mda FROM d GROUP BY link_id"
)

FORECAST_SERIES_SQL = (
    "WITH raw AS (SELECT h.link_id, h.measurement_date AS ds, h.speed AS y FROM speed_history h "
    "WHERE h.link_id IN (SELECT link_id FROM forecast_models) "
    "AND h.measurement_date > TIMESTAMP '2022-02-13 00:00:00' AND h.measurement_date <= TIMESTAMP '2022-02-16 00:00:00') "
    "SELECT link_id, 'raw' AS kind, ds, y, NULL::DOUBLE AS yhat, NULL::DOUBLE AS yhat_lower, NULL::DOUBLE AS yhat_upper FROM raw "
    "UNION ALL SELECT link_id, 'hourly', date_trunc('hour', ds), median(y), NULL, NULL, NULL FROM raw GROUP BY link_id, date_trunc('hour', ds) "
    f"UNION ALL SELECT link_id, 'forecast', ds, NULL, yhat, yhat_lower, yhat_upper FROM ({LINK_FORECAST_SQL}) "
    "WHERE link_id IN (SELECT link_id FROM raw)"
)

EVENT_IMPACT_SQL = (
    f"WITH p AS (SELECT m.link_id, m.y, dayofweek(m.ds) AS d, hour(m.ds) AS h, e.event_hour IS NOT NULL AS event FROM ({HOURLY_MEDIAN_SQL}) m "
    f"LEFT JOIN ({EVENT_HOURS_SQL}) e ON e.event_hour = m.ds), "
    "u AS (SELECT link_id, d, h, avg(y) AS usual FROM p WHERE NOT event GROUP BY ALL) "
    "SELECT p.link_id, count(*) AS event_points, avg(p.y) AS event_speed, avg(u.usual) AS usual_speed, avg(p.y) - avg(u.usual) AS speed_change "
    "FROM p JOIN u ON u.link_id = p.link_id AND u.d = p.d AND u.h = p.h WHERE p.event GROUP BY p.link_id"
)
