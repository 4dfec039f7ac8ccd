"""What the history says of links and their sensors: how reliable travel times are, and which sensors can't be trusted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.calendar import weekend_flag
from roadflow.functions.parsing import whole_number
from roadflow.operators.history import iqr_fences, link_series
from roadflow.operators.incremental import dedup_history
from roadflow.operators.quantiles import interpolated_quantile, median
from roadflow.operators.readings import READING_KEY, SENSOR_ERROR

PLANNED, FREE_FLOW = 0.95, 0.15
SECONDS_PER_HOUR = 3600


def travel_time_reliability(history: DataFrame) -> DataFrame:
    """Per link, weekend and clock hour: the usual travel time, the one to plan for, and its ratio to free flow.

    All groupings are by link, so a history laid out by link needs no shuffle.
    """
    readings = dedup_history(history).filter("travel_time > 0")
    free = readings.groupBy("link_id").agg(interpolated_quantile("travel_time", FREE_FLOW).alias("free_flow"))
    ts = F.col("measurement_date")
    times = readings.groupBy("link_id", weekend_flag(ts).alias("weekend"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), median("travel_time").alias("usual_time"), interpolated_quantile("travel_time", PLANNED).alias("planned_time")
    )
    return times.join(free, "link_id").withColumn("planning_index", F.col("planned_time") / F.col("free_flow")).drop("free_flow")


def longest_frozen(readings: DataFrame) -> DataFrame:
    """Per link, the greatest number of successive readings with the same speed.

    Runs are counted within a day. A second step goes through the days of a link
    in order and joins runs that go on overnight, so no task sorts a whole link.
    """
    day = ["link_id", "day"]
    by_time = Window.partitionBy(*day).orderBy("measurement_date")
    changed = F.coalesce(F.col("speed") != F.lag("speed").over(by_time), F.lit(False)).cast("int")
    rows = readings.withColumn("day", F.to_date("measurement_date")).withColumn("changed", changed).withColumn("run", F.sum("changed").over(by_time))
    runs = rows.groupBy(*day, "run").agg(F.first("speed").alias("speed"), F.count(F.lit(1)).alias("n"))
    ends = F.struct("run", "speed", "n")
    days = runs.groupBy(*day).agg(F.min(ends).alias("first"), F.max(ends).alias("last"), F.max("n").alias("longest"))
    ordered = days.groupBy("link_id").agg(F.sort_array(F.collect_list(F.struct("day", "first", "last", "longest"))).alias("days"))

    def go_on(done, x):
        joined = F.when(done["speed"] == x["first"]["speed"], done["n"]).otherwise(F.lit(0)) + x["first"]["n"]
        single = x["first"]["run"] == x["last"]["run"]
        return F.struct(
            x["last"]["speed"].alias("speed"), F.when(single, joined).otherwise(x["last"]["n"]).alias("n"), F.greatest(done["longest"], joined, x["longest"]).alias("longest")
        )

    start = F.struct(F.lit(None).cast("double").alias("speed"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("longest"))
    return ordered.select("link_id", F.aggregate("days", start, go_on)["longest"].alias("longest_frozen"))


def sensor_health(links: DataFrame, lengths: DataFrame, history: DataFrame, feed: DataFrame) -> DataFrame:
    """Per link of the dimension, what speaks against its sensor.

    lengths has the length in miles of links that decode. speed_ratio is the
    median of the speed that a link's length and travel times imply, divided by
    the reported speed.
    """
    lines = feed.groupBy(whole_number("id", "bigint").alias("link_id")).agg(F.count(F.lit(1)).alias("feed_lines"), F.count_if(F.col("status") == SENSOR_ERROR).alias("error_lines"))
    by_reading = history.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("n"))
    stored = by_reading.groupBy("link_id").agg(F.sum("n").alias("readings"), F.sum(F.col("n") - 1).alias("repeats"))
    series = link_series(history)
    outside = series.join(iqr_fences(series).select("link_id", "lower", "upper"), "link_id").groupBy("link_id").agg(
        F.count_if(~((F.col("speed") > F.col("lower")) & (F.col("speed") < F.col("upper")))).alias("outliers")
    )
    readings = dedup_history(history)
    pace = readings.filter("speed > 0 and travel_time > 0").withColumn("pace", SECONDS_PER_HOUR / F.col("travel_time") / F.col("speed"))
    found = links.select("link_id")
    for part in (lines, stored, outside, longest_frozen(readings), pace.groupBy("link_id").agg(median("pace").alias("pace")), lengths.select("link_id", "distance")):
        found = found.join(part, "link_id", "left")
    counts = ("feed_lines", "error_lines", "readings", "repeats", "outliers", "longest_frozen")
    return found.select("link_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), (F.col("distance") * F.col("pace")).alias("speed_ratio"))
