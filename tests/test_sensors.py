"""Jobs on links and sensors over time: stored summaries, the layout by link, shifts and forecasts."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.operators import congestion, history, sensors as O, shifts, summaries
from roadflow.plans import forecast, sensors
from roadflow.sources.by_link import LinkTable
from roadflow.sources.tables import Tables

from oracle import assert_same, duck, same_values, spark_rows

HISTORY = "id_measurement long, link_id long, speed double, travel_time int, measurement_date timestamp_ntz"
MONDAY = dt.datetime(2022, 1, 3, 8)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensor_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(sensors.sensor_health(spark, data_dir).drop("speed_ratio"), duck(data_dir), sensors.SENSOR_COUNTS_SQL)


def test_speeds_that_contradict_travel_times(spark):
    """A made-up link of 2 miles takes 240 seconds at a reported 20 mph, and shows 20 mph from one day to the next."""
    rows = [(i, 1, 20.0 if i else 10.0, 240, dt.datetime(2022, 1, 3, 23, 50) + dt.timedelta(minutes=5 * i)) for i in range(5)]
    rows += [(9, 1, 55.0, 240, rows[1][4]), (10, 1, 10.0, 240, rows[4][4] + dt.timedelta(minutes=1))]
    links = spark.createDataFrame([(1,), (2,)], "link_id long")
    lengths = spark.createDataFrame([(1, 2.0)], "link_id long, distance double")
    feed = spark.createDataFrame([(" 1 ", "-101"), ("1", "0"), ("x", "0")], "id string, status string")
    got = {r.link_id: r for r in O.sensor_health(links, lengths, spark.createDataFrame(rows, HISTORY), feed).collect()}
    assert (got[1].feed_lines, got[1].error_lines, got[1].readings, got[1].repeats, got[1].longest_frozen) == (2, 1, 7, 1, 4)
    assert got[1].speed_ratio == pytest.approx(1.5)
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, None)


def test_planned_time_of_a_small_example(spark):
    rows = [(i, 1, 30.0, 10 * i, MONDAY + dt.timedelta(minutes=i)) for i in range(1, 6)]
    rows += [(i + 10, *row[1:3], 999, row[4]) for i, row in enumerate(rows)]  # stored again under greater ids
    got = O.travel_time_reliability(spark.createDataFrame(rows, HISTORY)).collect()
    assert [(r.weekend, r.hour, r.readings, r.usual_time, r.planned_time, r.planning_index) for r in got] == [(0, 8, 5, 30.0, 48.0, 3.0)]


def test_history_by_link_needs_no_shuffle(spark, data_root, scratch, capsys):
    stored = Tables(spark, f"{data_root}/sf0.01").speed_history
    table = LinkTable(spark, scratch, buckets=8)
    table.append(stored.filter("id_measurement % 3 = 0")).append(stored.filter("id_measurement % 3 != 0"))
    again = LinkTable(spark, scratch, buckets=8)
    for rows in (again.read(), again.spread()):
        assert spark_rows(rows.select(*stored.columns)) == spark_rows(stored)
    grouped = O.travel_time_reliability(again.read())
    grouped.collect()
    assert "Exchange hashpartitioning" not in plan(grouped)
    # only a plan that keeps the buckets apart says how many it reads
    automatic = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(automatic, "false")
    history.link_series(again.read(), link_ids=[1]).explain("formatted")
    spark.conf.unset(automatic)
    assert "SelectedBucketsCount: 1 out of 8" in capsys.readouterr().out


def test_summary_answers_any_period(spark, data_root, scratch):
    stored = Tables(spark, f"{data_root}/sf0.01").speed_history
    late = F.col("measurement_date") >= F.lit("2022-02-10 12:00:00").cast("timestamp_ntz")
    summary = summaries.SpeedSummary(spark, scratch)
    assert summary.counts().count() == 0
    summary.update(stored.filter(~late))
    assert summary.update(stored) == [dt.date(2022, 2, 10) + dt.timedelta(days=i) for i in range(6)]
    assert summary.update(stored) == []
    assert_rows = lambda got, want: assert_close(spark_rows(got), spark_rows(want.select(*got.columns)))
    assert_rows(summaries.counted_hourly_median(summary.counts()), history.hourly_median(stored))
    start, end = "2022-01-03 07:00:00", "2022-02-12 00:00:00"
    period = stored.filter(f"measurement_date >= timestamp_ntz '{start}' and measurement_date < timestamp_ntz '{end}'")
    assert_rows(summaries.counted_fences(summary.counts(start, end)), history.iqr_fences(period))
    week = stored.filter("measurement_date > timestamp_ntz '2022-02-01 00:00:00' and measurement_date < timestamp_ntz '2022-02-16 00:00:00'")
    got = summaries.counted_slot_baselines(summary.counts("2022-02-01 00:00:00", "2022-02-16 00:00:00"))
    assert_rows(got, congestion.slot_baselines_all(week, "2022-02-15", 14))


def assert_close(got, want):
    assert len(got) == len(want)
    assert [] == [(a, b) for a, b in zip(got, want) if not same_values(a, b)]


def plain_periods(values, shortest, penalty):
    n = len(values)
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    best = None
    for cuts in range(n // shortest):
        for places in combinations(range(shortest, n - shortest + 1), cuts):
            edges = [0, *places, n]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
                if best is None or cost < best[0] - 1e-9:
                    best = cost, edges[:-1]
    return best[1]


def test_periods_equal_a_search_of_all():
    draw = np.random.default_rng(4)
    for n in range(6, 15):
        for step in (0, 3, 9):
            values = np.round(draw.normal(size=n) + step * (np.arange(n) >= n // 2), 6)
            assert shifts.best_periods(values, 3, 3.0) == plain_periods(values, 3, 3.0)
    assert shifts.best_periods(np.zeros(30)) == [0]
    assert shifts.best_periods(np.r_[np.zeros(10), np.ones(10)]) == [0, 10]


def test_planted_shift_is_found(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duck(data_dir)
    hourly = history.hourly_median(Tables(spark, data_dir).speed_history)
    assert_same(shifts.day_deviations(hourly), con, sensors.SPEED_DAY_VALUES_SQL)
    shifted = hourly.withColumn("y", F.col("y") + F.when(F.col("ds") >= F.lit("2022-01-10").cast("timestamp_ntz"), 15).otherwise(0))
    found = {r.link_id for r in shifts.speed_shifts(shifted).filter("first_day between date '2022-01-08' and date '2022-01-12' and change between 10 and 20").collect()}
    assert 1 in found


def test_forecast_follows_a_new_level_and_nothing_later(spark, data_root, scratch):
    stored = Tables(spark, f"{data_root}/sf0.01")
    cutoff = "timestamp_ntz '2022-02-09 00:00:00'"
    changed = stored.speed_history.withColumn("speed", F.expr(f"speed + case when measurement_date >= {cutoff} then 50 when measurement_date >= {cutoff} - interval 28 days then 10 else 0 end"))
    changed.write.parquet(f"{scratch}/speed_history.parquet")
    stored.game_schedule.write.parquet(f"{scratch}/game_schedule.parquet")
    means = []
    for folder in (f"{data_root}/sf0.01", scratch):
        rows = forecast.trend_forecast(spark, folder).collect()
        assert len({(r.link_id, r.ds) for r in rows}) == len(rows) == 72 * len({r.link_id for r in rows})
        assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
        means.append({k: np.mean([r.yhat for r in rows if r.link_id == k]) for k in {r.link_id for r in rows}})
    assert 7 <= means[1][1] - means[0][1] <= 13


def test_refit_after_a_new_day_reads_that_day_only(spark, data_root, scratch):
    t = Tables(spark, f"{data_root}/sf0.01")
    events = forecast.event_hours(spark, t.data_dir)
    sums = forecast.fit_sums(spark, f"{scratch}/sums", events)
    last = "measurement_date >= timestamp_ntz '2022-02-15 00:00:00'"
    sums.update(t.speed_history.filter(f"not ({last})"))
    assert sums.update(t.speed_history) == [dt.date(2022, 2, 15)]
    got = {r.link_id: r for r in forecast.refit_from_sums(spark, t.data_dir, sums=f"{scratch}/sums").collect()}
    want = forecast.fit_forecast_models(spark, t.data_dir).collect()
    assert {*got} == {r.link_id for r in want}
    for r in want:
        own = got[r.link_id]
        assert (own.train_start, own.train_end) == (r.train_start, r.train_end)
        assert own.coefficients == pytest.approx(r.coefficients, rel=1e-5, abs=1e-5)
        assert own.sigma == pytest.approx(r.sigma, rel=1e-6)
