"""Incremental jobs: marks, catch-up rounds, feed replay, de-duplication, ids, audit, paging.

Jobs that append or write take a target folder; when none is given they
write under a fresh folder of the shared checkpoint folder. The stored input
tables are never modified.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import incremental as I
from roadflow.operators.readings import READING_COLUMNS, clean_feed, one_per_reading
from roadflow.plans.sql import FEED_READINGS, TYPED_FEED, VALID
from roadflow.schemas import READING
from roadflow.session import work_dir
from roadflow.sources.files import FEED_TIME_FORMAT
from roadflow.sources.sinks import path_exists, write_feed_json, write_table
from roadflow.sources.tables import Tables


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored reading time per link."""
    return I.high_water_marks(Tables(spark, data_dir).speed_history)


def healthy_candidates(feed_rows: DataFrame) -> DataFrame:
    """Clean feed readings with status exactly '0', one per link and reading time."""
    return one_per_reading(I.healthy(clean_feed(feed_rows, keep_status=True)).select(*READING_COLUMNS))


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Readings written by :func:`write_feed_json`, typed."""
    df = spark.read.schema(READING).option("timestampNTZFormat", FEED_TIME_FORMAT).json(path)
    return df.select(*READING_COLUMNS)


def catch_up_new_readings(
    spark: SparkSession, data_dir: str, cap: int = I.CATCH_UP_CAP, include_new_links: bool = True, target: str | None = None
) -> DataFrame:
    """Healthy feed readings newer than each link's stored mark, oldest first, capped per link.

    The rows are written as JSON-lines files under a new folder of ``target`` for
    each run, with one folder per link. The returned rows are read back from them.
    """
    t = Tables(spark, data_dir)
    fresh = I.new_readings(healthy_candidates(t.feed_rows), I.high_water_marks(t.speed_history), include_new_links, cap=None)
    target = f"{target or work_dir(spark, 'catch_up')}/run={uuid.uuid4().hex}"
    write_feed_json(I.cap_oldest(fresh, cap), target, by_link=True)
    return read_feed_json(spark, target)


def catch_up_until_current(spark: SparkSession, data_dir: str, cap: int = I.CATCH_UP_CAP, target: str | None = None) -> DataFrame:
    """Capped catch-up rounds until a round finds nothing; every appended row, with the round count.

    A reading's position among its link's new readings tells which round takes
    it, so all rounds are found and appended to the history extension, one
    folder each, in a single pass.
    """
    t = Tables(spark, data_dir)
    fresh = I.new_readings(healthy_candidates(t.feed_rows), I.high_water_marks(t.speed_history), include_new_links=True, cap=None)
    folder = f"{target or work_dir(spark, 'catch_up_rounds')}/run={uuid.uuid4().hex}"
    write_table(I.in_rounds(fresh, cap).hint("rebalance", "round"), folder, partition_by=["round"])
    history = spark.read.schema(fresh.schema.add("round", "integer")).parquet(folder)
    rounds = history.agg(F.max("round")).first()[0] or 0
    return history.select(*READING_COLUMNS, F.lit(rounds).alias("rounds"))


def feed_batch_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replay the landed feed into the history once, skipping stored readings.

    New rows get fresh unique ids above the history's largest id and are
    appended under ``target``; rerunning with the same target appends nothing.
    Returns the rows this run appended.
    """
    t = Tables(spark, data_dir)
    target = target or work_dir(spark, "feed_batch_load")
    stored = t.speed_history.select("id_measurement", *READING_COLUMNS)
    if path_exists(spark, target):
        stored = stored.unionByName(spark.read.parquet(target).select("id_measurement", *READING_COLUMNS))
    readings = one_per_reading(clean_feed(t.feed_rows))
    fresh = I.not_stored(readings, stored)
    staging = work_dir(spark, "feed_batch_load_staging")
    write_table(fresh, staging)
    start = (stored.agg(F.max("id_measurement")).first()[0] or 0) + 1
    numbered = I.with_row_numbers(spark.read.parquet(staging), "id_measurement", start)
    run = work_dir(spark, "feed_batch_load_run")
    write_table(numbered.select("id_measurement", *READING_COLUMNS), run)
    appended = spark.read.parquet(run)
    write_table(appended, target, mode="append")
    return appended.select(*READING_COLUMNS)


def history_dedup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One stored reading per link and time (the smallest id), written as a table."""
    target = target or work_dir(spark, "history_dedup")
    write_table(I.dedup_history(Tables(spark, data_dir).speed_history), target)
    return spark.read.parquet(target)


def history_measurement_ids(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Order-independent bigint key of every distinct stored reading.

    Writes the keys to ``<target>/keys``, and readings whose key another one has, too, to ``<target>/collisions``.
    """
    target = target or work_dir(spark, "measurement_ids")
    write_table(I.measurement_ids(Tables(spark, data_dir).speed_history), f"{target}/keys")
    keyed = spark.read.parquet(f"{target}/keys")
    write_table(I.key_collisions(keyed), f"{target}/collisions")
    return keyed


def measurement_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys shared by different readings (expected empty)."""
    return I.key_collisions(history_measurement_ids(spark, data_dir))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared constraints of the history and link tables."""
    t = Tables(spark, data_dir)
    return I.audit(t.speed_history, t.road_links)


def feed_page_oldest(spark: SparkSession, data_dir: str, limit: int = 50_000, offset: int = 0) -> DataFrame:
    """Oldest-first page of clean feed readings, by time then link."""
    return I.page_oldest(one_per_reading(clean_feed(Tables(spark, data_dir).feed_rows)), limit, offset)


HIGH_WATER_MARKS_SQL = "SELECT link_id, max(measurement_date) AS mark FROM speed_history GROUP BY link_id"

HEALTHY_CANDIDATES = (
    "SELECT link_id, speed, travel_time, measurement_date "
    f"FROM ({TYPED_FEED}) WHERE {VALID} AND status = '0' "
    "QUALIFY row_number() OVER (PARTITION BY link_id, measurement_date ORDER BY speed, travel_time) = 1"
)

CATCH_UP_NEW_READINGS_SQL = (
    "SELECT c.link_id, c.speed, c.travel_time, c.measurement_date "
    f"FROM ({HEALTHY_CANDIDATES}) c LEFT JOIN ({HIGH_WATER_MARKS_SQL}) m ON m.link_id = c.link_id "
    "WHERE m.mark IS NULL OR c.measurement_date > m.mark "
    "QUALIFY row_number() OVER (PARTITION BY c.link_id ORDER BY c.measurement_date) <= 50000"
)

FEED_BATCH_LOAD_SQL = (
    f"SELECT f.* FROM ({FEED_READINGS}) f WHERE NOT EXISTS (SELECT 1 FROM speed_history h "
    "WHERE h.link_id = f.link_id AND h.measurement_date = f.measurement_date)"
)

HISTORY_DEDUP_SQL = (
    "SELECT id_measurement, link_id, speed, travel_time, measurement_date FROM speed_history "
    "QUALIFY row_number() OVER (PARTITION BY link_id, measurement_date ORDER BY id_measurement) = 1"
)

HISTORY_AUDIT_SQL = (
    "SELECT 'history_orphan_link' AS check_name, count(*) AS violations FROM speed_history h "
    "WHERE NOT EXISTS (SELECT 1 FROM road_links l WHERE l.link_id = h.link_id) "
    "UNION ALL SELECT 'history_null', count(*) FILTER (WHERE id_measurement IS NULL OR link_id IS NULL OR speed IS NULL "
    "OR travel_time IS NULL OR measurement_date IS NULL) FROM speed_history "
    "UNION ALL SELECT 'history_duplicate_id', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM speed_history GROUP BY id_measurement) "
    "UNION ALL SELECT 'history_duplicate_reading', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM speed_history GROUP BY link_id, measurement_date) "
    "UNION ALL SELECT 'links_duplicate_id', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM road_links GROUP BY link_id) "
    "UNION ALL SELECT 'links_duplicate_polyline', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM road_links GROUP BY encoded_poly_line) "
    "UNION ALL SELECT 'links_null', count(*) FILTER (WHERE link_id IS NULL OR borough IS NULL OR encoded_poly_line IS NULL) FROM road_links "
    "UNION ALL SELECT 'links_borough_too_long', count(*) FILTER (WHERE length(borough) > 13) FROM road_links "
    "UNION ALL SELECT 'links_polyline_too_long', count(*) FILTER (WHERE length(encoded_poly_line) > 255) FROM road_links"
)

FEED_PAGE_OLDEST_SQL = (
    "SELECT row_number() OVER (ORDER BY measurement_date, link_id) AS seq, link_id, speed, travel_time, measurement_date "
    f"FROM ({FEED_READINGS}) QUALIFY seq <= 50000"
)

CATCH_UP_UNTIL_CURRENT_SQL = (
    "WITH n AS (SELECT c.link_id, c.speed, c.travel_time, c.measurement_date, count(*) OVER (PARTITION BY c.link_id) AS per_link "
    f"FROM ({HEALTHY_CANDIDATES}) c LEFT JOIN ({HIGH_WATER_MARKS_SQL}) m ON m.link_id = c.link_id "
    "WHERE m.mark IS NULL OR c.measurement_date > m.mark) "
    "SELECT link_id, speed, travel_time, measurement_date, CAST(ceil(max(per_link) OVER () / 50000.0) AS INTEGER) AS rounds FROM n"
)
