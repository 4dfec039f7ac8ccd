"""Tables built anew, and forecast models kept or replaced."""

from pyspark.sql import functions as F
from roadflow.plans import forecast, rebuild


def test_a_rebuilt_history_has_unique_ids(spark, data_root, scratch):
    rows = rebuild.rebuild_history(spark, f"{data_root}/sf0.001", target=scratch).count()
    history = spark.read.parquet(scratch)
    assert history.count() == history.select("id_measurement").distinct().count() == rows


def test_the_better_model_is_kept(spark, data_root, scratch):
    chosen = forecast.model_refresh(spark, f"{data_root}/sf0.01", target=scratch).collect()
    assert {r.chosen for r in chosen} == {"stored", "refit"}
    for r in chosen:
        errors = {"stored": r.stored_rmse, "refit": r.refit_rmse}
        assert errors[r.chosen] is None or errors[r.chosen] == min(e for e in errors.values() if e is not None)
        assert r.hours or errors == {"stored": None, "refit": None}
    published = forecast.ModelStore(spark, scratch).read()
    assert published.count() == len(chosen) == published.filter(F.size("coefficients").isin(1, 16)).count()
