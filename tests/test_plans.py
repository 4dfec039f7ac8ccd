"""Physical plans: filters reach the scans, dimension joins broadcast, Python runs only in the fit."""

import contextlib
import io

from roadflow.plans import congestion, forecast, history


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_live_congestion_plan(spark, data_root):
    text = plan_text(congestion.live_congestion(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "GreaterThan(data_as_of,2022-02-16T16:30)" in text
    assert "GreaterThanOrEqual(measurement_date,2022-02-16T18:00)" in text
    assert "EvalPython" not in text and "MapInPandas" not in text and "ArrowEvalPython" not in text


def test_outlier_join_does_not_shuffle_history(spark, data_root):
    # Too low for the history's size, enough for one row per link.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        text = plan_text(history.remove_outliers(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text and "hashpartitioning" not in text
    fences = plan_text(history.iqr_fences(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<link_id:bigint,speed:double,measurement_date:timestamp_ntz>" in fences


def test_python_only_in_model_fit(spark, data_root):
    d = f"{data_root}/sf0.01"
    for df in (forecast.forecast_errors(spark, d), forecast.link_forecast(spark, d), history.hourly_median(spark, d)):
        text = plan_text(df)
        assert "Python" not in text and "Pandas" not in text
    from roadflow.operators import forecast as M
    from roadflow.sources.tables import Tables

    t = Tables(spark, d)
    fit = M.fit_models(forecast.fit_points(t.speed_history), M.event_hours(M.schedule_games(t.game_schedule)))
    assert "MapInPandas" in plan_text(fit)
