"""History exploration jobs over a data folder's ``speed_history`` (and ``road_links``)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import congestion as C
from roadflow.operators import history as H
from roadflow.operators.quantiles import DEFAULT_ACCURACY, approx_quantile
from roadflow.operators.ranking import stored
from roadflow.session import work_dir
from roadflow.sources.sinks import write_table
from roadflow.sources.tables import Tables


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).speed_history


def link_series(spark: SparkSession, data_dir: str, since=H.DEFAULT_SINCE, link_ids=None) -> DataFrame:
    """Stored readings of the chosen links after a start time."""
    return H.link_series(_history(spark, data_dir), since, link_ids)


def iqr_fences(spark: SparkSession, data_dir: str, k: float = H.DEFAULT_K) -> DataFrame:
    """Per link, interpolated quartiles of its whole series and the outlier fences."""
    return H.iqr_fences(link_series(spark, data_dir), k)


def approx_iqr_fences(spark: SparkSession, data_dir: str, k: float = H.DEFAULT_K, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Outlier fences from sketch quartiles, for very large histories."""
    return H.approx_iqr_fences(link_series(spark, data_dir), k, accuracy)


def _without_outliers(spark: SparkSession, data_dir: str, k: float = H.DEFAULT_K, link_ids=None) -> tuple:
    series = link_series(spark, data_dir, link_ids=link_ids)
    # Stored, the fences have a known size when the join with the series is planned.
    fences = stored(H.iqr_fences(series, k), "fences")
    return series, fences, H.remove_outliers(series, fences)


def remove_outliers(spark: SparkSession, data_dir: str, k: float = H.DEFAULT_K) -> DataFrame:
    """Stored readings strictly inside their link's IQR fences."""
    return _without_outliers(spark, data_dir, k)[2]


def calendar_slice(spark: SparkSession, data_dir: str, year=None, month=None, hour=None) -> DataFrame:
    """Readings without outliers, sliced by optional year, month name and hour."""
    return H.calendar_slice(remove_outliers(spark, data_dir), year, month, hour)


def speed_histogram(spark: SparkSession, data_dir: str, width: float = 5.0, year=None, month=None, hour=None) -> DataFrame:
    """Readings per link in fixed-width speed bins after outlier removal and slicing."""
    return H.speed_histogram(calendar_slice(spark, data_dir, year, month, hour), width)


def history_page(spark: SparkSession, data_dir: str, link_id: int = 1, page: int = 1, size: int = 15, year=None, month=None, hour=None) -> DataFrame:
    """One page of a link's cleaned, sliced history, newest first."""
    return H.history_page(calendar_slice(spark, data_dir, year, month, hour), link_id, page, size)


@dataclass
class Exploration:
    summary: DataFrame
    page: DataFrame
    histogram: DataFrame


def explore_history(
    spark: SparkSession, data_dir: str, link_id: int = 1, year=None, month=None, hour=None, page: int = 1, size: int = 15, width: float = 5.0
) -> Exploration:
    """The history page as a whole for one link: summary, page and histogram.

    Outliers are removed against fences of the link's whole series before
    the calendar slice is applied.
    """
    series, fences, kept = _without_outliers(spark, data_dir, link_ids=[link_id])
    sliced = H.calendar_slice(kept, year, month, hour)
    return Exploration(
        summary=H.slice_summary(spark.createDataFrame([(int(link_id),)], "link_id long"), series, kept, sliced, fences),
        page=H.history_page(sliced, link_id, page, size),
        histogram=H.speed_histogram(sliced, width),
    )


def history_explorer(spark: SparkSession, data_dir: str, target: str | None = None, **params) -> DataFrame:
    """Summary row of the history page job for one link (default link 1).

    The page's rows are written to ``<target>/page``, the histogram to ``<target>/histogram``.
    """
    target, found = target or work_dir(spark, "history_explorer"), explore_history(spark, data_dir, **params)
    write_table(found.page, f"{target}/page")
    write_table(found.histogram, f"{target}/histogram")
    return found.summary


def hourly_median(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Hourly median speed per link."""
    return H.hourly_median(_history(spark, data_dir), since)


def approx_hourly_median(spark: SparkSession, data_dir: str, since=None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Hourly median speed per link from a quantile sketch."""
    return H.approx_hourly_median(_history(spark, data_dir), since, accuracy)


def approx_slot_baseline(
    spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF, days_ago: int = C.DEFAULT_DAYS_AGO, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Slot baseline with sketch quartiles and exact count and mean."""
    rows = _history(spark, data_dir).filter(C.in_slot(as_of, days_ago))
    return rows.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("avg_speed"),
        approx_quantile("speed", 0.25, accuracy).alias("q1"),
        approx_quantile("speed", 0.5, accuracy).alias("q2"),
        approx_quantile("speed", 0.75, accuracy).alias("q3"),
    )


def step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First differences of each link's hourly median series."""
    return H.step_changes(hourly_median(spark, data_dir).select("link_id", "ds", "y"))


def link_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical speed per link, weekday and hour, outliers removed."""
    return H.weekly_profile(remove_outliers(spark, data_dir))


def daily_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and speed statistics per link."""
    return H.daily_link_summary(_history(spark, data_dir))


def link_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link and day: readings, hours with readings and the longest run of hours without any."""
    return H.hour_coverage(_history(spark, data_dir))


def borough_daily_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean stored speed per borough, with reading and link counts."""
    t = Tables(spark, data_dir)
    return H.borough_daily_speed(t.speed_history, t.road_links)


LINK_SERIES_SQL = "SELECT * FROM speed_history WHERE measurement_date > TIMESTAMP '2021-01-01 00:00:00'"

IQR_FENCES_SQL = (
    "SELECT link_id, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM ("
    "SELECT link_id, quantile_cont(speed, 0.25) AS q1, quantile_cont(speed, 0.75) AS q3 "
    f"FROM ({LINK_SERIES_SQL}) GROUP BY link_id)"
)

REMOVE_OUTLIERS_SQL = (
    f"SELECT s.* FROM ({LINK_SERIES_SQL}) s JOIN ({IQR_FENCES_SQL}) f ON f.link_id = s.link_id "
    "WHERE s.speed > f.lower AND s.speed < f.upper"
)

CALENDAR_SLICE_SQL = (
    "SELECT *, CAST(year(measurement_date) AS INTEGER) AS year, strftime(measurement_date, '%B') AS month_name, "
    f"CAST(hour(measurement_date) AS INTEGER) AS hour FROM ({REMOVE_OUTLIERS_SQL})"
)

SPEED_HISTOGRAM_SQL = (
    "SELECT link_id, CAST(floor(speed / 5.0) * 5.0 AS DOUBLE) AS bin_start, count(*) AS readings "
    f"FROM ({CALENDAR_SLICE_SQL}) GROUP BY ALL"
)

HISTORY_PAGE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY measurement_date DESC, id_measurement DESC) AS INTEGER) AS seq, "
    "id_measurement, link_id, speed, travel_time, measurement_date, "
    "strftime(measurement_date, '%Y-%m-%d %H:%M:%S') AS measurement_text "
    f"FROM ({CALENDAR_SLICE_SQL}) WHERE link_id = 1 QUALIFY seq <= 15"
)

HISTORY_EXPLORER_SQL = (
    "WITH s AS (SELECT * FROM speed_history WHERE link_id = 1 AND measurement_date > TIMESTAMP '2021-01-01 00:00:00'), "
    "f AS (SELECT link_id, quantile_cont(speed, 0.25) AS q1, quantile_cont(speed, 0.75) AS q3 FROM s GROUP BY link_id), "
    "b AS (SELECT link_id, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f), "
    "k AS (SELECT s.* FROM s JOIN b USING (link_id) WHERE speed > lower AND speed < upper) "
    "SELECT b.link_id, (SELECT count(*) FROM s) AS readings, (SELECT count(*) FROM k) AS kept, "
    "(SELECT count(*) FROM k) AS sliced, b.lower, b.upper, "
    "(SELECT min(speed) FROM k) AS speed_min, (SELECT avg(speed) FROM k) AS speed_mean, (SELECT max(speed) FROM k) AS speed_max FROM b"
)

HOURLY_MEDIAN_SQL = (
    "SELECT link_id, date_trunc('hour', measurement_date) AS ds, median(speed) AS y, count(*) AS readings "
    "FROM speed_history GROUP BY ALL"
)

STEP_CHANGES_SQL = (
    "SELECT link_id, ds, y, y - lag(y) OVER (PARTITION BY link_id ORDER BY ds) AS dy, "
    f"CAST(sign(y - lag(y) OVER (PARTITION BY link_id ORDER BY ds)) AS INTEGER) AS direction FROM ({HOURLY_MEDIAN_SQL})"
)

LINK_WEEKLY_PROFILE_SQL = (
    "SELECT link_id, CAST(dayofweek(measurement_date) AS INTEGER) AS dow, CAST(hour(measurement_date) AS INTEGER) AS hour, "
    f"count(*) AS readings, avg(speed) AS speed_mean, median(speed) AS speed_median FROM ({REMOVE_OUTLIERS_SQL}) GROUP BY ALL"
)

DAILY_LINK_SUMMARY_SQL = (
    "SELECT link_id, CAST(measurement_date AS DATE) AS reading_date, count(*) AS readings, min(speed) AS speed_min, "
    "avg(speed) AS speed_mean, median(speed) AS speed_median, max(speed) AS speed_max, "
    "min(measurement_date) AS first_reading, max(measurement_date) AS last_reading FROM speed_history GROUP BY ALL"
)

BOROUGH_DAILY_SPEED_SQL = (
    "SELECT l.borough, CAST(h.measurement_date AS DATE) AS reading_date, count(*) AS readings, "
    "count(DISTINCT h.link_id) AS links, avg(h.speed) AS speed_mean "
    "FROM speed_history h JOIN road_links l ON l.link_id = h.link_id GROUP BY ALL"
)

LINK_HOUR_COVERAGE_SQL = (
    "WITH d AS (SELECT link_id, CAST(measurement_date AS DATE) AS reading_date, count(*) AS readings, "
    "list_sort(list_distinct(list(hour(measurement_date)))) AS hs FROM speed_history GROUP BY ALL), "
    "e AS (SELECT *, list_concat([-1], hs, [24]) AS edges FROM d) "
    "SELECT link_id, reading_date, readings, CAST(len(hs) AS INTEGER) AS hours_with_readings, "
    "CAST(list_max(list_transform(range(1, len(edges)), lambda i: edges[i + 1] - edges[i] - 1)) AS INTEGER) AS longest_quiet_hours FROM e"
)
