"""The history page job as a whole agrees with its separate parts."""

from pyspark.sql import functions as F

from roadflow.plans import history as P


def rows(df):
    return sorted(map(repr, df.collect()))


def test_exploration_parts_match_jobs(spark, data_root):
    d = f"{data_root}/odd"
    page = P.explore_history(spark, d, link_id=1, month="January", page=2)
    assert rows(page.page) == rows(P.history_page(spark, d, link_id=1, month="January", page=2))
    whole = P.speed_histogram(spark, d, month="January").filter(F.col("link_id") == 1)
    assert rows(page.histogram) == rows(whole)
    summary = page.summary.first()
    sliced = P.calendar_slice(spark, d, month="January").filter(F.col("link_id") == 1)
    assert summary.sliced == sliced.count()
    assert summary.kept == P.remove_outliers(spark, d).filter(F.col("link_id") == 1).count()
    assert summary.readings == P.link_series(spark, d, link_ids=[1]).count()
