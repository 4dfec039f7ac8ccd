"""Jobs that run again, that find no rows, and text that only looks right."""

import datetime as dt

from pyspark.sql import functions as F
from roadflow.operators import forecast
from roadflow.plans import history, incremental
from roadflow.sources.sinks import append_history


def test_catch_up_runs_into_one_folder_return_their_own_rows(spark, data_root, scratch):
    first, second = (incremental.catch_up_new_readings(spark, f"{data_root}/sf0.001", target=scratch).count() for _ in range(2))
    assert first == second > 0


def test_a_link_silent_for_weeks_is_still_predicted(spark):
    start = dt.datetime(2022, 1, 1)
    models = spark.createDataFrame([(1, start, start + dt.timedelta(hours=10), [30.0], 1.0)], "link_id long, train_start timestamp_ntz, train_end timestamp_ntz, coefficients array<double>, sigma double")
    actual = spark.createDataFrame([(1, start + dt.timedelta(days=21), 31.0)], "link_id long, ds timestamp_ntz, y double")
    events = spark.createDataFrame([], "event_hour timestamp_ntz")
    assert forecast.predictions_at(actual, models, events, hours_past_training=None).count() == 1
    assert forecast.predictions_at(actual, models, events).filter(F.col("yhat").isNotNull()).count() == 0


def test_a_link_without_history_has_a_summary(spark, data_root):
    row = history.history_explorer(spark, f"{data_root}/sf0.001", link_id=-5).first()
    assert (row.link_id, row.readings, row.kept, row.sliced, row.lower, row.speed_max) == (-5, 0, 0, 0, None, None)


def test_appends_write_few_files_for_each_date(spark, scratch):
    start = dt.datetime(2022, 1, 1)
    readings = spark.range(0, 4000, 1, 40).selectExpr("id link_id", "30.0D speed", f"timestamp_ntz'{start}' + make_dt_interval(cast(id % 4 as int)) measurement_date")
    append_history(readings, scratch)
    files = spark.read.parquet(scratch).select("reading_date", F.input_file_name().alias("file")).distinct()
    assert files.count() == 4
