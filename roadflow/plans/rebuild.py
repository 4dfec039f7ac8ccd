"""Building the system's tables anew: from the bulk export alone, or the history from every source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.incremental import with_row_numbers
from roadflow.operators.links import link_borough_lookup
from roadflow.operators.ranking import stored
from roadflow.operators.readings import READING_COLUMNS, READING_KEY, clean_bulk, clean_feed
from roadflow.plans.links import build_link_dimension
from roadflow.plans.sql import CLEAN_BULK, CLEAN_FEED
from roadflow.session import work_dir
from roadflow.sources.sinks import append_history, write_table
from roadflow.sources.tables import Tables

#: Where a reading can come from, the most trusted source first.
SOURCES = ("history", "bulk", "feed")


def rebuild_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every reading of the stored history, the bulk export and the landed feed once, with its source.

    Of several rows for one link and time the most trusted source's counts:
    the history's smallest id, or else the smallest speed, then travel time.
    The rebuilt history is written to ``target`` with new ids.
    """
    t = Tables(spark, data_dir)
    unnumbered = F.lit(None).cast("long").alias("id_measurement")
    found = [t.speed_history.select("id_measurement", *READING_COLUMNS), clean_bulk(t.speed_csv).select(unnumbered, *READING_COLUMNS), clean_feed(t.feed_rows).select(unnumbered, *READING_COLUMNS)]
    rows = None
    for rank, source in enumerate(found):
        source = source.withColumn("rank", F.lit(rank))
        rows = source if rows is None else rows.unionByName(source)
    best = rows.groupBy(*READING_KEY).agg(F.min(F.struct("rank", "id_measurement", "speed", "travel_time")).alias("r"))
    named = F.array(*map(F.lit, SOURCES))[F.col("r.rank")].alias("source")
    readings = stored(best.select("link_id", "r.speed", "r.travel_time", "measurement_date", named), "rebuilt-readings")
    append_history(with_row_numbers(readings, "id_measurement"), target or work_dir(spark, "rebuilt_history"))
    return readings


def bootstrap_from_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the link dimension from the bulk export, load the history that refers to it, and report per link.

    Writes under ``target``: the dimension with its rejects (``dimension``), the
    readings of its links (``history``) and those of other links (``held_back``).
    """
    target = target or work_dir(spark, "bootstrap")
    export = Tables(spark, data_dir).speed_csv
    links = build_link_dimension(spark, data_dir, target=f"{target}/dimension").select("link_id", "borough", "distance")
    readings = stored(clean_bulk(export), "accepted-readings")
    append_history(readings.join(links, "link_id", "left_semi"), f"{target}/history")
    write_table(readings.join(links, "link_id", "left_anti"), f"{target}/held_back")

    known = F.col("in_dimension")
    ids = link_borough_lookup(export, links).select("link_id").join(links.withColumn("in_dimension", F.lit(True)), "link_id", "left")
    counts = readings.groupBy("link_id").agg(F.count(F.lit(1)).alias("n"), F.min("measurement_date").alias("first"), F.max("measurement_date").alias("last"))
    report = ids.withColumn("in_dimension", F.coalesce("in_dimension", F.lit(False))).join(counts, "link_id", "left").fillna(0, ["n"])
    return report.select(
        "link_id", "in_dimension", "borough", "distance",
        F.when(known, F.col("n")).otherwise(0).alias("readings"), F.when(known, 0).otherwise(F.col("n")).alias("held_back"),
        F.when(known, F.col("first")).alias("first_reading"), F.when(known, F.col("last")).alias("last_reading"),
    )


REBUILD_HISTORY_SQL = (
    "SELECT link_id, speed, travel_time, measurement_date, source FROM ("
    "SELECT 0 AS rank, 'history' AS source, id_measurement, link_id, speed, travel_time, measurement_date FROM speed_history "
    f"UNION ALL SELECT 1, 'bulk', NULL, link_id, speed, travel_time, measurement_date FROM ({CLEAN_BULK}) "
    f"UNION ALL SELECT 2, 'feed', NULL, link_id, speed, travel_time, measurement_date FROM ({CLEAN_FEED})) "
    "QUALIFY row_number() OVER (PARTITION BY link_id, measurement_date ORDER BY rank, id_measurement, speed, travel_time) = 1"
)
