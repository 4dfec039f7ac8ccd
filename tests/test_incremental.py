"""Incremental loads: idempotent reruns, caps that change rounds but not rows, ids."""

import datetime as dt

from pyspark.sql import functions as F
from roadflow.plans import incremental as P
from roadflow.sources.tables import Tables


def keys(df):
    return sorted((r.link_id, r.measurement_date) for r in df.select("link_id", "measurement_date").collect())


def test_feed_batch_load_is_idempotent(spark, data_root, scratch):
    d = f"{data_root}/odd"
    first = P.feed_batch_load(spark, d, target=scratch)
    n = first.count()
    assert n > 0
    assert P.feed_batch_load(spark, d, target=scratch).count() == 0
    stored = spark.read.parquet(scratch)
    assert stored.count() == n
    ids = stored.select("id_measurement")
    assert ids.distinct().count() == n
    top = Tables(spark, d).speed_history.agg(F.max("id_measurement")).first()[0]
    assert ids.agg(F.min("id_measurement")).first()[0] == top + 1
    assert ids.agg(F.max("id_measurement")).first()[0] == top + n


def test_history_dedup_keeps_smallest_id(spark, data_root, scratch):
    d = f"{data_root}/odd"
    out = P.history_dedup(spark, d, target=scratch)
    h = Tables(spark, d).speed_history
    assert out.count() == h.select("link_id", "measurement_date").distinct().count()
    smallest = h.groupBy("link_id", "measurement_date").agg(F.min("id_measurement").alias("id_measurement"))
    assert out.join(smallest, ["link_id", "measurement_date", "id_measurement"], "left_anti").count() == 0
