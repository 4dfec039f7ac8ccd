"""Tables derived from the history day by day, and speed counts from which the quantiles of any period follow exactly.

Counts add up: those of a period are the sum of those of its hours, whatever
the period. A derived table is kept with a fingerprint of each day's readings,
so bringing it up to date reads only days that have changed.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions.calendar import dow, hour_start, to_datetime, ts_literal
from roadflow.operators.history import DEFAULT_K, fences_beyond
from roadflow.sources.sinks import SnapshotTable, write_table

DAYS = "reading_date date, readings bigint, fingerprint bigint, version int"
HOURS = "link_id bigint, ds timestamp_ntz, speeds map<double, bigint>"


def day_fingerprints(history: DataFrame) -> DataFrame:
    """Per date, the number of readings and a hash that changes with any of them, in whatever order they are stored."""
    row = F.xxhash64("link_id", "speed", "measurement_date")
    return history.groupBy(F.to_date("measurement_date").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.pmod(row, F.lit(1 << 31))).alias("fingerprint")
    )


def hour_counts(history: DataFrame) -> DataFrame:
    """Per link and clock hour with readings, how many readings have each speed."""
    speeds = history.groupBy("link_id", hour_start("measurement_date").alias("ds"), "speed").agg(F.count(F.lit(1)).alias("n"))
    hours = speeds.groupBy("link_id", "ds").agg(F.map_from_entries(F.collect_list(F.struct("speed", "n"))).alias("speeds"))
    return hours.withColumn("reading_date", F.to_date("ds"))


class DailyTable:
    """What ``derive`` makes of the readings of each day, under a root folder.

    derive takes readings of whole days and returns the columns of ``schema``
    and reading_date. A day's rows are written as a new version, which counts
    from when the table of days names it: an update that is stopped leaves the
    last state.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, derive: Callable[[DataFrame], DataFrame]):
        self.spark, self.schema, self.derive = spark, schema, derive
        self.root = root.rstrip("/")
        self.days = SnapshotTable(spark, f"{self.root}/days")

    def update(self, history: DataFrame) -> list[dt.date]:
        """Bring the table up to date with a history; returns the dates that were derived anew."""
        version = (self.days.latest_batch() or 0) + 1
        compared = day_fingerprints(history).join(self.days.read(DAYS), ["reading_date", "readings", "fingerprint"], "left")
        write_table(compared.withColumn("changed", F.col("version").isNull()).withColumn("version", F.coalesce("version", F.lit(version))), f"{self.root}/compared/{version}")
        compared = self.spark.read.parquet(f"{self.root}/compared/{version}")
        # one row per date
        changed = [r.reading_date for r in compared.filter("changed").select("reading_date").orderBy("reading_date").collect()]
        if changed:
            # the range reaches the scan, so files and row groups of other days aren't read
            ts, after = F.col("measurement_date"), to_datetime(changed[-1]) + dt.timedelta(days=1)
            rows = history.filter((ts >= ts_literal(to_datetime(changed[0]))) & (ts < ts_literal(after)))
            rows = rows.join(compared.filter("changed").select("reading_date"), F.to_date(ts) == F.col("reading_date"), "left_semi")
            write_table(self.derive(rows).hint("rebalance", "reading_date"), f"{self.root}/rows/version={version}", ["reading_date"])
        self.days.write(compared.select("reading_date", "readings", "fingerprint", "version"), version)
        return changed

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The rows of all days, or of those from first to last."""
        schema = f"{self.schema}, reading_date date, version int"
        days = self.days.read(DAYS).select("reading_date", "version")
        if days.isEmpty():
            return self.spark.createDataFrame([], schema).drop("version")
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/rows")
        if first is not None:
            rows = rows.filter(F.col("reading_date") >= F.lit(first))
        if last is not None:
            rows = rows.filter(F.col("reading_date") <= F.lit(last))
        return rows.join(days, ["reading_date", "version"]).drop("version")


class SpeedSummary(DailyTable):
    """How many readings have each speed, by link and hour."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, HOURS, hour_counts)

    def counts(self, start=None, end=None) -> DataFrame:
        """link_id, ds, speed and n (readings with that speed in the hour) from start to before end, both whole hours."""
        rows = self.read(start and to_datetime(start).date(), end and to_datetime(end).date())
        if start is not None:
            rows = rows.filter(F.col("ds") >= ts_literal(to_datetime(start)))
        if end is not None:
            rows = rows.filter(F.col("ds") < ts_literal(to_datetime(end)))
        return rows.select("link_id", "ds", F.explode("speeds").alias("speed", "n"))


def counted_quantile(p: float, n: Column | str = "n") -> Column:
    """The interpolated quantile of speeds that count n times each."""
    return F.percentile(F.col("speed"), F.lit(float(p)), F.col(n) if isinstance(n, str) else n)


def counted_fences(counts: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Outlier fences of each link, as from the readings themselves."""
    return fences_beyond(counts.groupBy("link_id").agg(counted_quantile(0.25).alias("q1"), counted_quantile(0.75).alias("q3")), k)


def counted_hourly_median(counts: DataFrame) -> DataFrame:
    """Median speed of each link and hour, as from the readings themselves."""
    return counts.groupBy("link_id", "ds").agg(counted_quantile(0.5).alias("y"), F.sum("n").alias("readings"))


def counted_slot_baselines(counts: DataFrame) -> DataFrame:
    """Readings and discrete quartiles of each link, weekday and hour.

    A window holds the different speeds of one link and slot, not its readings.
    """
    slot = ["link_id", "dow", "hour"]
    speeds = counts.groupBy("link_id", dow("ds").alias("dow"), F.hour("ds").alias("hour"), "speed").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*slot).orderBy("speed"))
    ranked = speeds.withColumn("upto", upto).withColumn("readings", F.sum("n").over(Window.partitionBy(*slot)))
    quartile = lambda p: F.min(F.when(F.col("upto") >= p * F.col("readings"), F.col("speed")))
    return ranked.groupBy(*slot).agg(F.max("readings").alias("readings"), quartile(0.25).alias("q1"), quartile(0.5).alias("q2"), quartile(0.75).alias("q3"))


def compare_periods(summary: SpeedSummary, before: tuple, after: tuple) -> DataFrame:
    """Readings, quartiles and median of each link in two periods (start, end), which may overlap, and the change of the median."""
    start, end = min(to_datetime(before[0]), to_datetime(after[0])), max(to_datetime(before[1]), to_datetime(after[1]))
    counts = summary.counts(start, end)
    columns = []
    for name, (first, last) in (("before", before), ("after", after)):
        inside = (F.col("ds") >= ts_literal(to_datetime(first))) & (F.col("ds") < ts_literal(to_datetime(last)))
        counts = counts.withColumn(name, F.when(inside, F.col("n")).otherwise(F.lit(0)))
        columns.append(F.sum(name).alias(f"{name}_readings"))
        columns += [counted_quantile(p, name).alias(f"{name}_{quantile}") for quantile, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    found = counts.filter("before > 0 or after > 0").groupBy("link_id").agg(*columns)
    return found.withColumn("change", F.round(F.col("after_median") - F.col("before_median"), 6))
