"""Edge cases of the column functions and small operators, on rows built by the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadflow.functions import calendar, parsing
from roadflow.operators import congestion as C
from roadflow.operators import history as H
from roadflow.operators import readings as R


def one(spark, df):
    return [tuple(r) for r in df.collect()]


def test_us_time_parsing(spark):
    rows = [("02/17/2022 12:30:00 AM",), ("02/17/2022 12:30:00 PM",), ("junk",), ("02/30/2022 01:00:00 AM",),
            ("2021-10-28T01:46:46",), ("2/17/2022 1:30:00 AM",), ("02/17/2022 01:05:09 pm",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(parsing.parse_us_time("s").alias("t"))
    got = [r.t for r in df.collect()]
    assert got == [dt.datetime(2022, 2, 17, 0, 30), dt.datetime(2022, 2, 17, 12, 30), None, None, None, None, None, None]


def test_number_parsing(spark):
    rows = [(" 18.4 ",), ("-3.5",), ("NaN",), ("x",), ("",), ("12.7",), ("0.62",), ("12d",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(parsing.number("s").alias("n"), parsing.whole_number("s", "int").alias("w"))
    got = [(r.n, r.w) for r in df.collect()]
    assert got[0] == (18.4, None) and got[1] == (-3.5, None) and math.isnan(got[2][0])
    assert got[3:] == [(None, None), (None, None), (12.7, None), (0.62, None), (None, None), (None, None)]


def test_validation_rules(spark):
    # Made-up feed lines covering each rejection rule.
    rows = [
        ("1", "20.0", "10", "-101", dt.datetime(2022, 1, 1)),
        ("1", "20.0", "10", None, dt.datetime(2022, 1, 1)),
        ("1", "0", "10", "0", dt.datetime(2022, 1, 1)),
        ("1", "x", "10", "0", dt.datetime(2022, 1, 1)),
        ("1", "NaN", "10", "0", dt.datetime(2022, 1, 1)),
        ("1", "20.0", "0", "0", dt.datetime(2022, 1, 1)),
        ("1", "0.62", "10", "0", dt.datetime(2022, 1, 1)),
        ("1", "20.0", "10", "7", dt.datetime(2022, 1, 1)),
        (None, None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, "id string, speed string, travel_time string, status string, data_as_of timestamp_ntz")
    got = sorted(r.speed for r in R.clean_feed(raw).collect())
    assert got == [0.62, 20.0]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 15),)], "t timestamp_ntz")
    r = df.select(calendar.dow("t").alias("d"), calendar.weekend_flag("t").alias("w"), calendar.hour_start("t").alias("h"),
                  calendar.month_name("t").alias("m")).first()
    assert (r.d, r.w, r.h, r.m) == (0, 1, dt.datetime(2024, 1, 7, 23), "January")


def test_kmh_rounding_and_classes(spark):
    df = spark.createDataFrame([(10.0,), (50.0,)], "v double").select(C.to_kmh(F.col("v")).alias("k"))
    assert [r.k for r in df.collect()] == [16.0, 80.0]
    rows = [(9.0, 10.0, 30.0), (10.0, 10.0, 30.0), (30.0, 10.0, 30.0), (31.0, 10.0, 30.0), (20.0, None, None)]
    df = spark.createDataFrame(rows, "m double, q1 double, q3 double")
    got = [r.c for r in df.select(C.congestion_class(F.col("m"), F.col("q1"), F.col("q3")).alias("c")).collect()]
    assert got == [C.VERY_HEAVY, C.HEAVY, C.HEAVY, C.FLUID, None]


def test_quartiles_and_fences(spark):
    speeds = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 30.0), (1, 40.0)], "link_id long, speed double")
    base = speeds.groupBy("link_id").agg(*C.baseline_aggregates()).first()
    assert (base.avg_speed, base.q1, base.q2, base.q3) == (25.0, 10.0, 20.0, 30.0)
    f = H.iqr_fences(speeds).first()
    assert (f.q1, f.q3, f.lower, f.upper) == (17.5, 32.5, -5.0, 55.0)


def test_outliers_strict_and_zero_iqr(spark):
    rows = [(1, 10.0), (1, 20.0), (1, 30.0), (1, 40.0), (1, 500.0), (2, 30.0), (2, 30.0), (2, 30.0)]
    series = spark.createDataFrame(rows, "link_id long, speed double")
    kept = H.remove_outliers(series, H.iqr_fences(series))
    assert sorted((r.link_id, r.speed) for r in kept.collect()) == [(1, 10.0), (1, 20.0), (1, 30.0), (1, 40.0)]


def test_hourly_median_example(spark):
    rows = [(1, 10.0, dt.datetime(2022, 1, 1, 8, 5)), (1, 20.0, dt.datetime(2022, 1, 1, 8, 55)), (1, 40.0, dt.datetime(2022, 1, 1, 10, 0))]
    df = spark.createDataFrame(rows, "link_id long, speed double, measurement_date timestamp_ntz")
    got = sorted((r.ds, r.y) for r in H.hourly_median(df).collect())
    assert got == [(dt.datetime(2022, 1, 1, 8), 15.0), (dt.datetime(2022, 1, 1, 10), 40.0)]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(1, 4.9), (1, 5.0), (1, 9.9)], "link_id long, speed double")
    assert sorted((r.bin_start, r.readings) for r in H.speed_histogram(df, 5).collect()) == [(0.0, 1), (5.0, 2)]


def test_trailing_window_bounds(spark):
    as_of = dt.datetime(2022, 2, 16, 18, 30)
    rows = [(1, 10.0, 5, as_of - dt.timedelta(hours=2)), (1, 11.0, 5, as_of)]
    df = spark.createDataFrame(rows, "link_id long, speed double, travel_time int, measurement_date timestamp_ntz")
    assert [r.speed for r in C.trailing(df, as_of).collect()] == [11.0]


def test_calendar_slice_last_hour(spark):
    rows = [(1, 1, 10.0, 5, dt.datetime(2022, 1, 1, 23, 15)), (2, 1, 10.0, 5, dt.datetime(2022, 1, 1, 22, 59))]
    df = spark.createDataFrame(rows, "id_measurement long, link_id long, speed double, travel_time int, measurement_date timestamp_ntz")
    assert [r.id_measurement for r in H.calendar_slice(df, hour=23).collect()] == [1]


def test_extreme_links_locate_by_their_own_speed(spark):
    rows = [(1, "A", 30.0, 35.0, 40.0), (2, "B", 10.0, 35.0, 60.0)]
    df = spark.createDataFrame(rows, "link_id long, borough string, speed_min double, speed_mean double, speed_max double")
    got = {r.which: r.link_id for r in C.extreme_links(df).collect()}
    assert got == {"slowest": 2, "fastest": 2}
    empty = df.filter(F.lit(False))
    assert C.extreme_links(empty).count() == 0
    k = C.network_kpis(empty.withColumn("last_observation", F.lit(None).cast("timestamp_ntz"))).first()
    assert k.links == 0 and k.min_kmh is None


def test_hour_coverage_quiet_runs(spark):
    rows = [(1, dt.datetime(2022, 1, 1, 0, 5)), (1, dt.datetime(2022, 1, 1, 23, 50)), (1, dt.datetime(2022, 1, 1, 23, 55)),
            (2, dt.datetime(2022, 1, 1, 5, 0))]
    df = spark.createDataFrame([(k, 10.0, t) for k, t in rows], "link_id long, speed double, measurement_date timestamp_ntz")
    got = sorted((r.link_id, r.readings, r.hours_with_readings, r.longest_quiet_hours) for r in H.hour_coverage(df).collect())
    assert got == [(1, 3, 2, 22), (2, 1, 1, 18)]
