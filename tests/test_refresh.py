"""Congestion refreshes reuse the slot baseline and give the same classes as a fresh run."""

import datetime as dt

from pyspark.sql import functions as F

from roadflow.operators import congestion as C
from roadflow.operators.readings import clean_feed
from roadflow.plans.congestion import CongestionRefresher
from roadflow.sources.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresher_reuses_and_matches(spark, data_root, scratch):
    t = Tables(spark, f"{data_root}/sf0.01")
    clean = clean_feed(t.feed_rows)
    refresher = CongestionRefresher(spark, t.road_links, lambda: t.speed_history, folder=scratch)
    first_time = dt.datetime(2022, 2, 16, 18, 5)
    later_same_slot = dt.datetime(2022, 2, 16, 18, 40)
    next_slot = dt.datetime(2022, 2, 16, 19, 10)

    a = refresher.refresh(clean, first_time)
    baseline_a = refresher._baseline
    b = refresher.refresh(clean, later_same_slot)
    assert refresher._baseline is baseline_a
    c = refresher.refresh(clean, next_slot)
    assert refresher._baseline is not baseline_a

    for got, as_of in ((a, first_time), (b, later_same_slot), (c, next_slot)):
        assert rows(got) == rows(C.live_congestion(clean, t.road_links, t.speed_history, as_of))


def test_refresh_sees_readings_added_late(spark, data_root, scratch):
    t = Tables(spark, f"{data_root}/sf0.001")
    t.speed_history.write.parquet(f"{scratch}/history")
    clean, as_of = clean_feed(t.feed_rows), dt.datetime(2022, 2, 16, 18, 5)
    refresher = CongestionRefresher(spark, t.road_links, lambda: spark.read.parquet(f"{scratch}/history"), folder=f"{scratch}/baselines")
    before = rows(refresher.refresh(clean, as_of).select("link_id", "q3").na.fill(-1.0))
    # Made-up readings of the week before, in the same weekday and hour.
    late = t.speed_history.filter(F.col("measurement_date") < "2022-02-01").limit(500)
    late = late.withColumn("speed", F.lit(90.0)).withColumn("measurement_date", F.lit("2022-02-09 18:01:00").cast("timestamp_ntz"))
    late.write.mode("append").parquet(f"{scratch}/history")
    after = refresher.refresh(clean, as_of)
    assert rows(after.na.fill(-1.0)) == rows(C.live_congestion(clean, t.road_links, spark.read.parquet(f"{scratch}/history"), as_of).na.fill(-1.0))
    assert rows(after.select("link_id", "q3").na.fill(-1.0)) != before


def test_live_page_matches_separate_jobs(spark, data_root, scratch):
    from roadflow.plans import congestion as P

    d = f"{data_root}/sf0.01"
    page = P.live_page(spark, d, target=scratch)
    assert rows(page.status) == rows(P.live_congestion(spark, d))
    assert rows(page.kpis) == rows(P.congestion_kpis(spark, d))
    assert rows(page.labels) == rows(P.congestion_kpi_labels(spark, d))
    assert rows(page.extremes) == rows(P.extreme_links(spark, d))
    assert sorted(map(repr, page.network.collect())) == sorted(map(repr, P.network_status(spark, d).collect()))
    assert sorted(map(repr, page.by_borough.collect())) == sorted(map(repr, P.congestion_by_borough(spark, d).collect()))
