"""Forecast fitting: planted coefficients, holdout and backtest quality, model replacement."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.operators import forecast as M
from roadflow.plans import forecast as P


def test_fit_recovers_planted_coefficients(spark):
    # Made-up hourly series generated from known coefficients, with small noise.
    rng = np.random.default_rng(3)
    start = dt.datetime(2022, 1, 2, 0, 0)
    planted = rng.normal(0, 2, size=16)
    planted[0] = 30.0
    events = spark.createDataFrame([(start + dt.timedelta(hours=h),) for h in range(50, 900, 37)], "event_hour timestamp_ntz")
    event_set = {r.event_hour for r in events.collect()}
    rows = []
    for k in range(1000):
        ds = start + dt.timedelta(hours=k)
        h, w = ds.hour, ((ds.isoweekday() % 7) * 24 + ds.hour)
        x = [1.0, k / 8760.0]
        for j in (1, 2, 3):
            x += [math.sin(2 * math.pi * j * h / 24), math.cos(2 * math.pi * j * h / 24)]
        for j in (1, 2, 3):
            x += [math.sin(2 * math.pi * j * w / 168), math.cos(2 * math.pi * j * w / 168)]
        x += [1.0 if ds.isoweekday() in (6, 7) else 0.0, 1.0 if ds in event_set else 0.0]
        rows.append((7, ds, float(np.dot(planted, x) + rng.normal(0, 0.05))))
    rows += [(8, start + dt.timedelta(hours=k), 10.0 + k % 3) for k in range(20)]
    points = spark.createDataFrame(rows, "link_id long, ds timestamp_ntz, y double")
    models = {r.link_id: r for r in M.fit_models(points, events).collect()}
    assert np.allclose(models[7].coefficients, planted, atol=0.1)
    assert models[7].sigma == pytest.approx(0.05, abs=0.02)
    assert models[8].coefficients == [pytest.approx(11.0 - 1 / 20)]


def test_holdout_beats_training_mean(spark, data_root):
    scores = P.forecast_holdout(spark, f"{data_root}/sf0.1").collect()
    eligible = [r for r in scores if r.train_points >= M.MIN_POINTS_FOR_FULL_MODEL]
    assert eligible
    assert sum(r.rmse <= r.baseline_rmse for r in eligible) >= 0.8 * len(eligible)


def test_backtest_beats_training_mean(spark, data_root):
    scores = P.forecast_backtest(spark, f"{data_root}/sf0.1").collect()
    eligible = [r for r in scores if r.n >= 20]
    assert eligible
    assert sum(r.rmse <= r.baseline_rmse for r in eligible) >= 0.7 * len(eligible)


def test_scores_example(spark):
    ds = [dt.datetime(2022, 1, 1, h) for h in range(4)]
    df = spark.createDataFrame([(1, d, a, p) for d, a, p in zip(ds, [1.0, 2.0, 2.0, 1.0], [1.0, 3.0, 3.0, 4.0])],
                               "link_id long, ds timestamp_ntz, y double, yhat double")
    r = M.score(df).first()
    assert (r.n, round(r.rmse, 5), r.mda) == (4, 1.65831, pytest.approx(2 / 3))


def test_horizon_has_hours_plus_one_rows(spark, data_root):
    fc = P.link_forecast(spark, f"{data_root}/sf0.01", hours=24)
    counts = {r.link_id: r["count"] for r in fc.groupBy("link_id").count().collect()}
    assert counts and set(counts.values()) == {25}


def test_model_store_replaces_links(spark, scratch):
    store = P.ModelStore(spark, scratch)
    a = spark.createDataFrame([(1, None, None, [1.0], 1.0), (2, None, None, [2.0], 1.0)], M.MODEL_SCHEMA)
    b = spark.createDataFrame([(2, None, None, [5.0], 1.0)], M.MODEL_SCHEMA)
    store.replace(a)
    store.replace(b)
    assert sorted((r.link_id, r.coefficients[0]) for r in store.read().collect()) == [(1, 1.0), (2, 5.0)]


def test_event_hours_rules(spark):
    # Made-up schedule rows: home games at 19:30 and 19:15, an away game, a bad start text.
    games = spark.createDataFrame(
        [("NYK", "2022-03-02T19:30:00"), ("NYK", "2022-03-03T19:15"), ("BOS", "2022-03-04T19:00"), ("NYK", "soon"), (None, "2022-03-05T19:00")],
        "home_abbr string, start_text string",
    )
    got = sorted(r.event_hour for r in M.event_hours(games).collect())
    assert got == [dt.datetime(2022, 3, 2, 18), dt.datetime(2022, 3, 2, 19), dt.datetime(2022, 3, 3, 18, 15), dt.datetime(2022, 3, 3, 19, 15)]
    grid = spark.createDataFrame([(1, dt.datetime(2022, 3, 2, 18)), (1, dt.datetime(2022, 3, 3, 19))], "link_id long, ds timestamp_ntz")
    flags = {r.ds: r.event for r in M.with_regressors(grid, M.event_hours(games)).collect()}
    assert flags == {dt.datetime(2022, 3, 2, 18): 1, dt.datetime(2022, 3, 3, 19): 0}
    assert M.with_regressors(grid, M.event_hours(games)).filter(F.col("weekend") == 1).count() == 0
