"""Exact selections by reading time that no single task has to rank.

Rows are first counted per clock hour. A running total over the hours (at most
24 rows per key and day) shows which hours hold the wanted positions, and how
many rows come before each. Only the rows of those hours are looked at further:
with a key they are ranked within one hour of one key, and without one they
are sorted by range over all tasks and numbered from each task's offset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.calendar import hour_start
from roadflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and read from a new folder under the shared one."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered_in_order(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``, each row's position from 1 on, without gathering the rows in one task."""
    tagged = rows.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    tagged = stored(tagged, "in-order")
    parts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per task of the sort.
    return tagged.join(F.broadcast(parts), "_part").withColumn(name, F.col("_offset") + F.col("_row") - F.col("_first") + 1).drop(*parts.columns, "_row")


def first_by_time(
    df: DataFrame,
    n: int | None,
    order: list[Column],
    time_col: str = "measurement_date",
    descending: bool = False,
    per: tuple = (),
    offset: int = 0,
    rank_col: str = "_rank",
) -> DataFrame:
    """Rows at positions offset + 1 .. offset + n of ``order`` (within each ``per`` key); n None: all after offset.

    ``order`` must begin with ``time_col`` in the direction ``descending``
    gives; later columns break ties. Adds ``rank_col``, the 1-based position.
    """
    per = list(per)
    df = stored(df, "by-time")
    bucket = hour_start(time_col)
    counts = df.groupBy(*per, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    by_time = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    running = Window.partitionBy(*per).orderBy(by_time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_before", F.sum("_n").over(running) - F.col("_n"))
    needed = counts.filter(F.col("_before") + F.col("_n") > offset)
    if n is not None:
        needed = needed.filter(F.col("_before") < offset + n)
    needed = needed.select(*per, "_bucket", "_before")
    rows = df.withColumn("_bucket", bucket)
    if per:
        within = Window.partitionBy(*per, "_bucket").orderBy(*order)
        ranked = rows.join(needed, [*per, "_bucket"]).withColumn(rank_col, F.col("_before") + F.row_number().over(within))
    else:
        skipped = needed.agg(F.min("_before")).first()[0] or 0
        ranked = numbered_in_order(rows.join(needed, "_bucket"), order, rank_col).withColumn(rank_col, F.col(rank_col) + skipped)
    ranked = ranked.filter(F.col(rank_col) > offset)
    if n is not None:
        ranked = ranked.filter(F.col(rank_col) <= offset + n)
    return ranked.drop("_bucket", "_before")
