"""Casting, validating and de-duplicating speed readings.

The same rules clean the bulk export, landed feed files and the feed stream:
numbers are read from text (blanks around them ignored, anything else NULL),
and a reading passes when every field is present, its status is not the
sensor-error code, its speed is a positive number and its travel time a
positive whole number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.parsing import number, parse_us_time, whole_number

SENSOR_ERROR = "-101"
HEALTHY = "0"
READING_KEY = ("link_id", "measurement_date")
READING_COLUMNS = ("link_id", "speed", "travel_time", "measurement_date")


def cast_readings(raw: DataFrame, time: Column, carry: tuple = ()) -> DataFrame:
    """Typed reading columns next to the raw status; ``time`` gives measurement_date."""
    return raw.select(
        whole_number("id", "bigint").alias("link_id"),
        number("speed").alias("speed"),
        whole_number("travel_time", "int").alias("travel_time"),
        F.col("status"),
        time.alias("measurement_date"),
        *carry,
    )


def is_valid() -> Column:
    """The validation rule; a NULL in any field fails it."""
    return F.coalesce(
        F.col("link_id").isNotNull()
        & F.col("measurement_date").isNotNull()
        & F.col("status").isNotNull()
        & (F.col("status") != SENSOR_ERROR)
        & (F.col("speed") > 0)
        & ~F.isnan("speed")
        & (F.col("travel_time") > 0),
        F.lit(False),
    )


def valid_readings(typed: DataFrame) -> DataFrame:
    return typed.filter(is_valid())


def to_canonical(df: DataFrame) -> DataFrame:
    return df.select(*READING_COLUMNS)


def clean_feed(raw_feed: DataFrame, keep_status: bool = False, carry: tuple = ()) -> DataFrame:
    """Landed feed lines to canonical readings; failing lines are dropped, repeats kept.

    ``carry`` names raw columns (such as the landed file's name) kept as they are.
    """
    typed = valid_readings(cast_readings(raw_feed, F.col("data_as_of"), carry))
    return typed.select(*READING_COLUMNS, *(["status"] if keep_status else []), *carry)


def clean_bulk(raw_bulk: DataFrame) -> DataFrame:
    """Bulk-export rows to canonical readings; the export's own link_id column is not used."""
    return to_canonical(valid_readings(cast_readings(raw_bulk, parse_us_time("data_as_of"))))


def one_per_reading(readings: DataFrame) -> DataFrame:
    """One row per (link_id, measurement_date).

    Repeats of a reading usually carry the same values, but a feed can hold
    two different readings for one link and time; the whole reading with the
    smallest speed, then travel time, is kept, so the choice is deterministic.
    This is a hash aggregate with a map-side partial step, so repeats
    collapse before the shuffle.
    """
    picked = readings.groupBy(*READING_KEY).agg(F.min(F.struct("speed", "travel_time")).alias("r"))
    return picked.select("link_id", F.col("r.speed").alias("speed"), F.col("r.travel_time").alias("travel_time"), "measurement_date")


def bulk_reject_reason(raw_bulk: DataFrame) -> Column:
    """The first load check a bulk row fails, or NULL when it passes."""
    link_id = whole_number("id", "bigint")
    time = parse_us_time("data_as_of")
    speed = number("speed")
    travel = whole_number("travel_time", "int")
    status = F.col("status")
    return (
        F.when(link_id.isNull(), "bad_id")
        .when(time.isNull(), "bad_time")
        .when(status.isNull() | (status == SENSOR_ERROR), "bad_status")
        .when(speed.isNull() | F.isnan(speed) | (speed <= 0), "bad_speed")
        .when(travel.isNull() | (travel <= 0), "bad_travel_time")
    )


def bulk_rejects(raw_bulk: DataFrame) -> DataFrame:
    """Rejected rows with their reason, all export columns carried."""
    return raw_bulk.withColumn("reason", bulk_reject_reason(raw_bulk)).filter(F.col("reason").isNotNull())


def reject_counts(raw_bulk: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return bulk_rejects(raw_bulk).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))


def feed_quality(raw_feed: DataFrame) -> DataFrame:
    """Lines per landed file and those not flagged with the sensor-error status."""
    not_error = F.col("status").isNotNull() & (F.col("status") != SENSOR_ERROR)
    return raw_feed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(not_error).alias("not_error"),
    )
