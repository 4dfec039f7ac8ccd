"""Approximate quantiles stay within 1% of the exact rank (rounded up to a whole row)."""

import math

import duckdb

from roadflow.plans import history as P


def within(sorted_values, value, position, n):
    tol = max(1, math.ceil(0.01 * n))
    ranks = [i for i, v in enumerate(sorted_values) if v == value]
    return ranks and min(abs(r - position) for r in ranks) <= tol


def series(d, where="TRUE"):
    out = {}
    for link, ds, s in duckdb.sql(
        f"SELECT link_id, date_trunc('hour', measurement_date), speed FROM '{d}/speed_history.parquet' WHERE {where}"
    ).fetchall():
        out.setdefault((link, ds), []).append(s)
    return out


def test_approx_hourly_median(spark, data_root):
    d = f"{data_root}/sf0.01"
    groups = series(d)
    got = P.approx_hourly_median(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.link_id, r.ds)])
        assert r.readings == len(vals)
        assert within(vals, r.y, (len(vals) - 1) / 2, len(vals))


def test_approx_fences(spark, data_root):
    d = f"{data_root}/sf0.01"
    links = {}
    for (link, _), vals in series(d, "measurement_date > TIMESTAMP '2021-01-01'").items():
        links.setdefault(link, []).extend(vals)
    for r in P.approx_iqr_fences(spark, d).collect():
        vals = sorted(links[r.link_id])
        n = len(vals)
        assert r.n == n
        assert within(vals, r.q1, 0.25 * (n - 1), n) and within(vals, r.q3, 0.75 * (n - 1), n)
        assert math.isclose(r.lower, r.q1 - 1.5 * (r.q3 - r.q1)) and math.isclose(r.upper, r.q3 + 1.5 * (r.q3 - r.q1))


def test_approx_slot_baseline(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = duckdb.sql(
        f"SELECT link_id, speed FROM '{d}/speed_history.parquet' WHERE measurement_date > TIMESTAMP '2022-02-02' "
        "AND measurement_date <= TIMESTAMP '2022-02-16 18:30:00' AND dayofweek(measurement_date) = 3 AND hour(measurement_date) = 18"
    ).fetchall()
    links = {}
    for link, s in rows:
        links.setdefault(link, []).append(s)
    got = P.approx_slot_baseline(spark, d).collect()
    assert {r.link_id for r in got} == set(links)
    for r in got:
        vals = sorted(links[r.link_id])
        n = len(vals)
        assert r.readings == n and r.q1 <= r.q2 <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert within(vals, q, math.ceil(p * n) - 1, n)
