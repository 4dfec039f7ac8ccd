"""Properties checked on generated inputs, many cases per Spark job."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from roadflow.operators import congestion as C
from roadflow.operators import history as H

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def encode(points):
    """Plain encoder of the standard polyline format, for generating test input."""
    out, prev = [], (0, 0)
    for lat, lon in points:
        cur = (round(lat * 1e5), round(lon * 1e5))
        for delta in (cur[0] - prev[0], cur[1] - prev[1]):
            v = ~(delta << 1) if delta < 0 else delta << 1
            while v >= 0x20:
                out.append(chr((0x20 | (v & 0x1F)) + 63))
                v >>= 5
            out.append(chr(v + 63))
        prev = cur
    return "".join(out)


coords = st.tuples(st.integers(-9_000_000, 9_000_000), st.integers(-18_000_000, 18_000_000)).map(lambda t: (t[0] / 1e5, t[1] / 1e5))
shapes = st.lists(st.lists(coords, min_size=1, max_size=12), min_size=1, max_size=20)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.floats(0.01, 300, allow_nan=False)), min_size=1, max_size=200))
def test_histogram_counts_and_quartile_order(spark, rows):
    t0 = dt.datetime(2022, 1, 5, 18, 0)
    df = spark.createDataFrame([(k, v, t0) for k, v in rows], "link_id long, speed double, measurement_date timestamp_ntz")
    hist = {r.link_id: r.n for r in H.speed_histogram(df, 5).groupBy("link_id").agg(F.sum("readings").alias("n")).collect()}
    counts = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    assert hist == counts
    for r in df.groupBy("link_id").agg(*C.baseline_aggregates()).collect():
        assert r.q1 <= r.q2 <= r.q3
