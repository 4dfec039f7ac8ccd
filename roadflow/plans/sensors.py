"""Jobs on how links and their sensors behave over time, over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import sensors, shifts, summaries
from roadflow.operators.history import hourly_median
from roadflow.plans.history import HOURLY_MEDIAN_SQL, LINK_SERIES_SQL, REMOVE_OUTLIERS_SQL
from roadflow.plans.incremental import HISTORY_DEDUP_SQL
from roadflow.plans.links import link_lengths
from roadflow.session import work_dir
from roadflow.sources.by_link import LinkTable
from roadflow.sources.tables import Tables

BEFORE = ("2022-01-18 00:00:00", "2022-02-01 00:00:00")
AFTER = ("2022-02-01 00:00:00", "2022-02-15 00:00:00")


def by_link(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The stored history laid out by link, once for all groupings by link that a job makes."""
    return LinkTable(spark, target or work_dir(spark, "by-link")).append(Tables(spark, data_dir).speed_history).read()


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much time to plan for each link and hour so as to be late once in twenty trips."""
    return sensors.travel_time_reliability(by_link(spark, data_dir)).select("link_id", "weekend", "hour", "readings", "usual_time", "planned_time", "planning_index")


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error lines, repeated, outlying and frozen readings, and contradicting speeds of each link's sensor."""
    t = Tables(spark, data_dir)
    return sensors.sensor_health(t.road_links, link_lengths(spark, data_dir), by_link(spark, data_dir), t.feed_rows)


def period_comparison(
    spark: SparkSession, data_dir: str, before_from=BEFORE[0], before_to=BEFORE[1], after_from=AFTER[0], after_to=AFTER[1], target: str | None = None
) -> DataFrame:
    """Speeds of each link in two periods, from a stored summary that is brought up to date first."""
    summary = summaries.SpeedSummary(spark, target or work_dir(spark, "speed-summary"))
    summary.update(Tables(spark, data_dir).speed_history)
    return summaries.compare_periods(summary, (before_from, before_to), (after_from, after_to))


def speed_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting shifts in each link's usual speed, with their dates and sizes."""
    return shifts.speed_shifts(hourly_median(Tables(spark, data_dir).speed_history))


TRAVEL_TIME_RELIABILITY_SQL = (
    f"WITH r AS (SELECT * FROM ({HISTORY_DEDUP_SQL}) WHERE travel_time > 0), "
    "f AS (SELECT link_id, quantile_cont(travel_time, 0.15) AS free_flow FROM r GROUP BY link_id), "
    "t AS (SELECT link_id, CAST(dayofweek(measurement_date) IN (0, 6) AS INTEGER) AS weekend, CAST(hour(measurement_date) AS INTEGER) AS hour, "
    "count(*) AS readings, median(travel_time) AS usual_time, quantile_cont(travel_time, 0.95) AS planned_time FROM r GROUP BY ALL) "
    "SELECT t.*, planned_time / free_flow AS planning_index FROM t JOIN f USING (link_id)"
)

_QUARTILES = "quantile_cont(speed, 0.25) FILTER ({0}) AS {1}_q1, median(speed) FILTER ({0}) AS {1}_median, quantile_cont(speed, 0.75) FILTER ({0}) AS {1}_q3"
_BEFORE = f"measurement_date >= TIMESTAMP '{BEFORE[0]}' AND measurement_date < TIMESTAMP '{BEFORE[1]}'"
_AFTER = f"measurement_date >= TIMESTAMP '{AFTER[0]}' AND measurement_date < TIMESTAMP '{AFTER[1]}'"

PERIOD_COMPARISON_SQL = (
    f"SELECT *, round(after_median - before_median, 6) AS change FROM (SELECT link_id, count(*) FILTER ({_BEFORE}) AS before_readings, {_QUARTILES.format(_BEFORE, 'before')}, "
    f"count(*) FILTER ({_AFTER}) AS after_readings, {_QUARTILES.format(_AFTER, 'after')} FROM speed_history WHERE ({_BEFORE}) OR ({_AFTER}) GROUP BY link_id)"
)

# All but speed_ratio, which needs the lengths of decoded polylines.
SENSOR_COUNTS_SQL = (
    "WITH f AS (SELECT CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS link_id, count(*) AS feed_lines, "
    "count(*) FILTER (status = '-101') AS error_lines FROM feed_rows GROUP BY ALL), "
    "h AS (SELECT link_id, count(*) AS readings, count(*) - count(DISTINCT measurement_date) AS repeats FROM speed_history GROUP BY link_id), "
    f"o AS (SELECT link_id, count(*) AS n FROM ({LINK_SERIES_SQL}) GROUP BY link_id), k AS (SELECT link_id, count(*) AS n FROM ({REMOVE_OUTLIERS_SQL}) GROUP BY link_id), "
    f"d AS (SELECT link_id, speed, row_number() OVER (PARTITION BY link_id ORDER BY measurement_date) - row_number() OVER (PARTITION BY link_id, speed ORDER BY measurement_date) AS run FROM ({HISTORY_DEDUP_SQL})), "
    "z AS (SELECT link_id, max(n) AS longest FROM (SELECT link_id, count(*) AS n FROM d GROUP BY link_id, speed, run) GROUP BY link_id) "
    "SELECT l.link_id, coalesce(feed_lines, 0) AS feed_lines, coalesce(error_lines, 0) AS error_lines, coalesce(readings, 0) AS readings, coalesce(repeats, 0) AS repeats, "
    "coalesce(o.n, 0) - coalesce(k.n, 0) AS outliers, coalesce(longest, 0) AS longest_frozen FROM road_links l "
    "LEFT JOIN f USING (link_id) LEFT JOIN h USING (link_id) LEFT JOIN o USING (link_id) LEFT JOIN k USING (link_id) LEFT JOIN z USING (link_id)"
)

SPEED_DAY_VALUES_SQL = (
    f"WITH p AS (SELECT link_id, ds, y, avg(y) OVER (PARTITION BY link_id, dayofweek(ds), hour(ds)) AS usual, avg(y) OVER (PARTITION BY link_id) AS mean_y FROM ({HOURLY_MEDIAN_SQL})) "
    "SELECT link_id, CAST(ds AS DATE) AS day, round(avg(y - usual), 6) AS value, any_value(mean_y) AS mean_y FROM p GROUP BY ALL"
)
