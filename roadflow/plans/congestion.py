"""Live congestion jobs over a data folder.

Each job reads the stored tables it needs (``feed_rows``, ``road_links``,
``speed_history``) and returns one DataFrame. The ``*_SQL`` constants state
the same results in plain SQL for the default parameters.
"""

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import to_datetime
from roadflow.operators import congestion as C
from roadflow.operators.ranking import stored
from roadflow.operators.readings import clean_feed, feed_quality as feed_quality_op
from roadflow.plans.history import HOURLY_MEDIAN_SQL, REMOVE_OUTLIERS_SQL, remove_outliers
from roadflow.plans.sql import CLEAN_FEED, FEED_READINGS
from roadflow.session import work_dir
from roadflow.sources.sinks import write_table
from roadflow.sources.tables import Tables


def _clean(tables: Tables) -> DataFrame:
    return clean_feed(tables.feed_rows)


def clean_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate landed feed lines; failing lines dropped, repeats kept."""
    return _clean(Tables(spark, data_dir))


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per landed feed file and those not flagged as sensor errors."""
    return feed_quality_op(Tables(spark, data_dir).feed_rows)


def trailing_readings(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF, hours: int = C.DEFAULT_HOURS) -> DataFrame:
    """Clean readings of the hours up to as_of, one per link and reading time."""
    return C.trailing_readings(_clean(Tables(spark, data_dir)), as_of, hours)


def live_stats(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF, hours: int = C.DEFAULT_HOURS) -> DataFrame:
    """Per link with live readings: borough, latest time, speed min/mean/median/max."""
    t = Tables(spark, data_dir)
    return C.live_stats(C.trailing_readings(_clean(t), as_of, hours), t.road_links)


def slot_baseline(spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF, days_ago: int = C.DEFAULT_DAYS_AGO) -> DataFrame:
    """Per link, mean and discrete quartiles of stored speeds in as_of's weekday-hour slot."""
    base = C.slot_baseline(Tables(spark, data_dir).speed_history, as_of, days_ago)
    return base.select("link_id", "avg_speed", "q1", "q2", "q3")


def live_congestion(
    spark: SparkSession,
    data_dir: str,
    as_of=C.DEFAULT_AS_OF,
    hours: int = C.DEFAULT_HOURS,
    days_ago: int = C.DEFAULT_DAYS_AGO,
) -> DataFrame:
    """Classify each live link against its history for the same weekday and hour."""
    t = Tables(spark, data_dir)
    return C.live_congestion(_clean(t), t.road_links, t.speed_history, as_of, hours, days_ago)


def congestion_kpis(spark: SparkSession, data_dir: str, borough: str | None = None, traffic: str | None = None, **params) -> DataFrame:
    """Network summary in km/h of the classified links after optional filters."""
    return C.network_kpis(C.filter_status(live_congestion(spark, data_dir, **params), borough, traffic))


def extreme_links(spark: SparkSession, data_dir: str, borough: str | None = None, traffic: str | None = None, **params) -> DataFrame:
    """The slowest and the fastest classified link with borough and km/h."""
    return C.extreme_links(C.filter_status(live_congestion(spark, data_dir, **params), borough, traffic))


def network_status(spark: SparkSession, data_dir: str, borough: str | None = None, traffic: str | None = None, **params) -> DataFrame:
    """Every stored link with its class and map style."""
    status = C.filter_status(live_congestion(spark, data_dir, **params), borough, traffic)
    return C.network_status(Tables(spark, data_dir).road_links, status)


def congestion_kpi_labels(spark: SparkSession, data_dir: str, borough: str | None = None, traffic: str | None = None, **params) -> DataFrame:
    """The live page's KPI texts: min, mean and max km/h and where they were taken."""
    return C.kpi_labels(C.filter_status(live_congestion(spark, data_dir, **params), borough, traffic))


def congestion_by_borough(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Live links per borough and class, unclassified links included."""
    return C.congestion_by_borough(live_congestion(spark, data_dir, **params))


def newest_readings(
    spark: SparkSession, data_dir: str, as_of=C.DEFAULT_AS_OF, hours: int = C.DEFAULT_HOURS, n: int = 50_000
) -> DataFrame:
    """The newest n live readings of the trailing window, as one poll returns them."""
    return C.newest(trailing_readings(spark, data_dir, as_of, hours), n)


def slot_baselines_all(
    spark: SparkSession, data_dir: str, as_of_day="2022-02-16", days_ago: int = C.DEFAULT_DAYS_AGO, target: str | None = None
) -> DataFrame:
    """Baselines of all 168 weekday-hour slots, persisted for later refreshes.

    The table is written (to ``target``, or a fresh folder under the shared
    checkpoint folder) and the returned DataFrame reads it back, so later
    refreshes reuse it without recomputing.
    """
    table = C.slot_baselines_all(Tables(spark, data_dir).speed_history, as_of_day, days_ago)
    target = target or work_dir(spark, "slot_baselines")
    write_table(table, target, partition_by=["dow"])
    return spark.read.schema(table.schema).parquet(target).select("link_id", "dow", "hour", "readings", "avg_speed", "q1", "q2", "q3")


def congestion_day_replay(
    spark: SparkSession, data_dir: str, day="2022-02-16", hours: int = C.DEFAULT_HOURS, days_ago: int = C.DEFAULT_DAYS_AGO
) -> DataFrame:
    """Congestion classes at every whole hour of a day."""
    t = Tables(spark, data_dir)
    return C.congestion_day_replay(_clean(t), t.road_links, t.speed_history, day, hours, days_ago)


def congestion_episodes(spark: SparkSession, data_dir: str, days_ago: int = C.DEFAULT_DAYS_AGO) -> DataFrame:
    """Every spell of very heavy traffic in the stored history: when it began and ended, and how slow it got."""
    return C.congestion_episodes(Tables(spark, data_dir).speed_history, days_ago)


def dashboard_documents(spark: SparkSession, data_dir: str, target: str | None = None, **params) -> DataFrame:
    """One JSON document per link with all the dashboard shows of it, also written as JSON lines to ``target``."""
    status = stored(live_congestion(spark, data_dir, **params), "live-status")
    network = C.network_status(Tables(spark, data_dir).road_links, status)
    documents = stored(C.dashboard_documents(network, status, remove_outliers(spark, data_dir)), "dashboard-documents")
    documents.select("document").write.text(target or work_dir(spark, "dashboard-json"))
    return documents


@dataclass
class LivePage:
    """Everything the live page shows, from one classification."""

    status: DataFrame
    kpis: DataFrame
    labels: DataFrame
    extremes: DataFrame
    network: DataFrame
    by_borough: DataFrame


def live_page(
    spark: SparkSession,
    data_dir: str,
    as_of=C.DEFAULT_AS_OF,
    hours: int = C.DEFAULT_HOURS,
    days_ago: int = C.DEFAULT_DAYS_AGO,
    borough: str | None = None,
    traffic: str | None = None,
    target: str | None = None,
) -> LivePage:
    """Classify once, store the result, and derive every summary of the page from it.

    The classified links (one row per live link) are written to ``target``
    (a fresh folder under the shared checkpoint folder by default) so the
    summaries read that small table instead of repeating the classification.
    """
    t = Tables(spark, data_dir)
    target = target or work_dir(spark, "live_page")
    write_table(C.live_congestion(_clean(t), t.road_links, t.speed_history, as_of, hours, days_ago), target)
    status = spark.read.parquet(target)
    shown = C.filter_status(status, borough, traffic)
    return LivePage(
        status=status,
        kpis=C.network_kpis(shown),
        labels=C.kpi_labels(shown),
        extremes=C.extreme_links(shown),
        network=C.network_status(t.road_links, shown),
        by_borough=C.congestion_by_borough(status),
    )


class CongestionRefresher:
    """Re-classifies live congestion for successive as_of times, reusing the slot baseline.

    ``read_history`` is called at every refresh and returns the history as it
    is then. The baseline of a slot (as_of's date and hour, and the lookback)
    is written to the shared folder and reused for as long as the history has
    the same number of readings in the slot.
    """

    def __init__(self, spark: SparkSession, links: DataFrame, read_history: Callable[[], DataFrame], days_ago: int = C.DEFAULT_DAYS_AGO, folder: str | None = None):
        self.spark = spark
        self.links = links
        self.read_history = read_history
        self.days_ago = days_ago
        self.folder = folder or work_dir(spark, "slot_baseline_cache")
        self._slot = None
        self._baseline = None

    def baseline(self, history: DataFrame, as_of) -> DataFrame:
        as_of = to_datetime(as_of)
        readings = history.filter(C.in_slot(as_of, self.days_ago)).count()
        slot = (as_of.replace(minute=0, second=0, microsecond=0), readings)
        if slot != self._slot:
            path = f"{self.folder}/{uuid.uuid4().hex}"
            write_table(C.slot_baseline(history, as_of, self.days_ago), path)
            self._slot, self._baseline = slot, self.spark.read.parquet(path)
        return self._baseline

    def refresh(self, clean: DataFrame, as_of, hours: int = C.DEFAULT_HOURS) -> DataFrame:
        history = self.read_history()
        return C.live_congestion(clean, self.links, history, as_of, hours, self.days_ago, baseline=self.baseline(history, as_of))


def _slot_sql(as_of: str, days_ago: int) -> str:
    end = to_datetime(as_of)
    lower = dt.datetime.combine(end.date() - dt.timedelta(days=days_ago), dt.time())
    return (
        f"measurement_date > TIMESTAMP '{lower}' AND measurement_date <= TIMESTAMP '{end}' "
        f"AND dayofweek(measurement_date) = {end.isoweekday() % 7} AND hour(measurement_date) = {end.hour}"
    )


TRAILING_READINGS_SQL = (
    f"SELECT link_id, speed, travel_time, measurement_date FROM ({FEED_READINGS}) "
    "WHERE measurement_date > TIMESTAMP '2022-02-16 16:30:00' AND measurement_date <= TIMESTAMP '2022-02-16 18:30:00'"
)

LIVE_STATS_SQL = (
    "SELECT t.link_id, l.borough, max(t.measurement_date) AS last_observation, min(t.speed) AS speed_min, "
    "avg(t.speed) AS speed_mean, median(t.speed) AS speed_median, max(t.speed) AS speed_max "
    f"FROM ({TRAILING_READINGS_SQL}) t JOIN road_links l ON l.link_id = t.link_id GROUP BY t.link_id, l.borough"
)

SLOT_BASELINE_SQL = (
    "SELECT link_id, avg(speed) AS avg_speed, quantile_disc(speed, 0.25) AS q1, quantile_disc(speed, 0.5) AS q2, "
    f"quantile_disc(speed, 0.75) AS q3 FROM speed_history WHERE {_slot_sql(C.DEFAULT_AS_OF, C.DEFAULT_DAYS_AGO)} GROUP BY link_id"
)

LIVE_CONGESTION_SQL = (
    "SELECT s.link_id, s.borough, s.last_observation, s.speed_min, s.speed_mean, s.speed_median, s.speed_max, b.q1, b.q3, "
    "CASE WHEN b.q1 IS NULL THEN NULL WHEN s.speed_median < b.q1 THEN 'Very heavy traffic' "
    "WHEN s.speed_median <= b.q3 THEN 'Heavy traffic' ELSE 'Fluid traffic' END AS traffic "
    f"FROM ({LIVE_STATS_SQL}) s LEFT JOIN ({SLOT_BASELINE_SQL}) b ON b.link_id = s.link_id"
)

CONGESTION_KPIS_SQL = (
    "SELECT min(round_even(speed_min * 1.609344, 0)) AS min_kmh, round_even(avg(round_even(speed_mean * 1.609344, 0)), 0) AS mean_kmh, "
    "max(round_even(speed_max * 1.609344, 0)) AS max_kmh, count(*) AS links, max(last_observation) AS last_observation "
    f"FROM ({LIVE_CONGESTION_SQL})"
)

EXTREME_LINKS_SQL = (
    "SELECT * FROM ("
    "SELECT 'slowest' AS which, link_id, borough, round_even(speed_min * 1.609344, 0) AS kmh "
    f"FROM ({LIVE_CONGESTION_SQL}) ORDER BY kmh, link_id LIMIT 1) "
    "UNION ALL SELECT * FROM ("
    "SELECT 'fastest' AS which, link_id, borough, round_even(speed_max * 1.609344, 0) AS kmh "
    f"FROM ({LIVE_CONGESTION_SQL}) ORDER BY kmh DESC, link_id LIMIT 1)"
)

NETWORK_STATUS_SQL = (
    "SELECT l.link_id, l.borough, l.encoded_poly_line, c.traffic, "
    "CASE c.traffic WHEN 'Very heavy traffic' THEN 'rgb(244, 93, 1)' WHEN 'Heavy traffic' THEN 'rgb(45, 125, 210)' "
    "WHEN 'Fluid traffic' THEN 'rgb(151, 204, 4)' ELSE 'grey' END AS color, "
    "CASE WHEN c.traffic IS NULL THEN 1.5 ELSE 3.5 END::DOUBLE AS line_width, "
    "CASE WHEN c.traffic IS NULL THEN 5 ELSE 10 END::INTEGER AS marker_size "
    f"FROM road_links l LEFT JOIN ({LIVE_CONGESTION_SQL}) c ON c.link_id = l.link_id"
)

CONGESTION_BY_BOROUGH_SQL = (
    "SELECT borough, traffic, count(*) AS links, avg(speed_median * 1.609344) AS median_kmh_mean "
    f"FROM ({LIVE_CONGESTION_SQL}) GROUP BY borough, traffic"
)

NEWEST_READINGS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY measurement_date DESC, link_id) AS INTEGER) AS recency, "
    f"link_id, speed, travel_time, measurement_date FROM ({TRAILING_READINGS_SQL}) "
    "QUALIFY recency <= 50000"
)

SLOT_BASELINES_ALL_SQL = (
    "SELECT link_id, CAST(dayofweek(measurement_date) AS INTEGER) AS dow, CAST(hour(measurement_date) AS INTEGER) AS hour, "
    "count(*) AS readings, avg(speed) AS avg_speed, quantile_disc(speed, 0.25) AS q1, quantile_disc(speed, 0.5) AS q2, "
    "quantile_disc(speed, 0.75) AS q3 FROM speed_history "
    "WHERE measurement_date > TIMESTAMP '2022-02-02 00:00:00' AND measurement_date < TIMESTAMP '2022-02-17 00:00:00' "
    "GROUP BY ALL"
)

CLEAN_FEED_READINGS_SQL = CLEAN_FEED

FEED_QUALITY_SQL = (
    "SELECT file_name, max(landed_at) AS landed_at, count(*) AS line_count, "
    "count(*) FILTER (WHERE status IS NOT NULL AND status <> '-101') AS not_error FROM feed_rows GROUP BY file_name"
)

CONGESTION_DAY_REPLAY_SQL = (
    "WITH hrs AS (SELECT unnest(generate_series(TIMESTAMP '2022-02-16 00:00:00', TIMESTAMP '2022-02-16 23:00:00', INTERVAL 1 HOUR)) AS as_of), "
    f"t AS (SELECT h.as_of, r.link_id, r.speed FROM hrs h JOIN ({FEED_READINGS}) r "
    "ON r.measurement_date > h.as_of - INTERVAL 2 HOUR AND r.measurement_date <= h.as_of), "
    "s AS (SELECT t.as_of, t.link_id, l.borough, median(t.speed) AS speed_median FROM t JOIN road_links l ON l.link_id = t.link_id GROUP BY ALL), "
    "b AS (SELECT h.as_of, x.link_id, quantile_disc(x.speed, 0.25) AS q1, quantile_disc(x.speed, 0.75) AS q3 FROM hrs h "
    "JOIN speed_history x ON x.measurement_date > TIMESTAMP '2022-02-02 00:00:00' AND x.measurement_date <= h.as_of "
    "AND dayofweek(x.measurement_date) = 3 AND hour(x.measurement_date) = hour(h.as_of) GROUP BY ALL) "
    "SELECT s.as_of, s.link_id, s.borough, s.speed_median, b.q1, b.q3, "
    "CASE WHEN b.q1 IS NULL THEN NULL WHEN s.speed_median < b.q1 THEN 'Very heavy traffic' "
    "WHEN s.speed_median <= b.q3 THEN 'Heavy traffic' ELSE 'Fluid traffic' END AS traffic "
    "FROM s LEFT JOIN b ON b.as_of = s.as_of AND b.link_id = s.link_id"
)

CONGESTION_KPI_LABELS_SQL = (
    "WITH c AS (" + LIVE_CONGESTION_SQL + "), k AS (" + CONGESTION_KPIS_SQL + "), e AS (" + EXTREME_LINKS_SQL + ") "
    "SELECT k.min_kmh::VARCHAR || ' km/h' AS min_label, k.mean_kmh::VARCHAR || ' km/h' AS mean_label, "
    "k.max_kmh::VARCHAR || ' km/h' AS max_label, "
    "(SELECT 'on link ' || link_id::VARCHAR || ', ' || borough FROM e WHERE which = 'slowest') AS slowest_caption, "
    "'mean of ' || k.links::VARCHAR || ' links' AS links_caption, "
    "(SELECT 'on link ' || link_id::VARCHAR || ', ' || borough FROM e WHERE which = 'fastest') AS fastest_caption FROM k"
)

CONGESTION_EPISODES_SQL = (
    f"WITH p AS ({HOURLY_MEDIAN_SQL}), "
    "b AS (SELECT p.link_id, p.ds, p.y, quantile_disc(h.speed, 0.25) AS q1, quantile_disc(h.speed, 0.5) AS q2 "
    "FROM p JOIN speed_history h ON h.link_id = p.link_id AND dayofweek(h.measurement_date) = dayofweek(p.ds) "
    "AND hour(h.measurement_date) = hour(p.ds) AND h.measurement_date > date_trunc('day', p.ds) - INTERVAL 14 DAY "
    "AND h.measurement_date < p.ds + INTERVAL 1 HOUR GROUP BY ALL), "
    "c AS (SELECT *, ds - row_number() OVER (PARTITION BY link_id ORDER BY ds) * INTERVAL 1 HOUR AS run FROM b WHERE y < q1) "
    "SELECT link_id, min(ds) AS started, max(ds) + INTERVAL 1 HOUR AS ended, count(*) AS hours, min(y) AS worst_speed, "
    "avg(q2) AS usual_speed FROM c GROUP BY link_id, run"
)

DASHBOARD_DOCUMENTS_SQL = (
    f"WITH r AS (SELECT link_id, hour(measurement_date) AS h, count(*) AS n FROM ({REMOVE_OUTLIERS_SQL}) GROUP BY ALL), "
    "s AS (SELECT l.link_id, list({'slot': g.h || ':00 to ' || (g.h + 1) % 24 || ':00', 'readings': coalesce(r.n, 0)} ORDER BY g.h) AS hours "
    "FROM road_links l CROSS JOIN range(24) g(h) LEFT JOIN r ON r.link_id = l.link_id AND r.h = g.h GROUP BY l.link_id) "
    "SELECT n.link_id, CAST(to_json({'link_id': n.link_id, 'borough': n.borough, 'encoded_poly_line': n.encoded_poly_line, "
    "'traffic': n.traffic, 'color': n.color, 'kmh': CAST(round_even(c.speed_median * 1.609344, 0) AS BIGINT), 'hours': s.hours}) AS VARCHAR) AS document "
    f"FROM ({NETWORK_STATUS_SQL}) n JOIN s ON s.link_id = n.link_id LEFT JOIN ({LIVE_CONGESTION_SQL}) c ON c.link_id = n.link_id"
)
