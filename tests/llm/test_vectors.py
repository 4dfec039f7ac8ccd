"""Vector search and near-duplicate vectors against full comparisons."""

import numpy as np
import pytest
from test_near_duplicates import groups_of

from roadflow.llm import jobs, top_k, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, score string, kept int"
#: Vectors made up for the tests that can't be compared.
UNUSABLE = [None, [1.0, None, 0.0], [float("nan"), 0.0, 1.0], [float("inf"), 0.0, 1.0]]


def usable(vector):
    return vector is not None and None not in vector and np.isfinite(vector).all()


def plain_top_k(rows, every, k=10):
    rows = [(i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v in rows if i is not None and usable(v)]
    out = []
    for at, (query, own) in enumerate(rows):
        if query % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for j, (i, v) in enumerate(rows) if j != at and len(v) == len(own))
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def plain_links(rows, least=0.9):
    ids = [i for i, _ in rows]
    able = [(at, np.array(v, np.float32).astype(float)) for at, (_, v) in enumerate(rows) if usable(v) and any(v)]
    units = np.array([v / np.linalg.norm(v) for _, v in able])
    close = np.argwhere(np.triu(units @ units.T >= least, 1))
    links = [(able[a][0], able[b][0]) for a, b in close]
    groups = groups_of(set(ids), [(ids[a], ids[b]) for a, b in links])
    counts = np.bincount(np.array(links, int).ravel(), minlength=len(rows))
    return sorted((i, int(counts[at]), groups[i], groups[i] == i) for at, i in enumerate(ids))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_jobs_equal_full_comparisons(spark, data_root, folder):
    stored = f"{data_root}/{folder}"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{stored}/embeddings.parquet").collect()]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, stored).collect())) == plain_top_k(rows, 100)
    assert sorted(map(tuple, jobs.vector_near_duplicates(spark, stored).collect())) == plain_links(rows)


def test_ties_repeats_and_unusable_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=3).round(1).tolist()) for i in range(60)]
    rows += [(i, [1.0, 0.5, 0.25]) for i in range(100, 140)] + [(200 + i, v) for i, v in enumerate(UNUSABLE)] + [(300, [0.0] * 3), (120, [1.0, 0.5, 0.25])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows] + [(None, [1.0, 0.0, 0.0], "x", 1)], SCHEMA).repartition(5)
    assert sorted(map(tuple, top_k.top_k(table, query_every=10).collect())) == plain_top_k(rows, 10)
    few = table.filter("vec_id < 4")
    assert sorted(map(tuple, top_k.top_k(few).collect())) == plain_top_k(rows[:4], 100)
    empty = spark.createDataFrame([], SCHEMA)
    assert top_k.top_k(empty).count() == 0
    assert vector_dedup.near_vectors(empty).count() == 0


def test_large_groups_are_split(spark, monkeypatch):
    """Made-up near copies of one vector, many more than are compared at once."""
    monkeypatch.setattr(vector_dedup, "PART", 40)
    draw = np.random.default_rng(4)
    base = draw.normal(size=64)
    rows = [(i, (base + draw.normal(size=64) * 0.33).tolist()) for i in range(300)] + [(i, draw.normal(size=64).tolist()) for i in range(300, 600)]
    rows += [(700 + i, rows[i % 3][1]) for i in range(30)] + [(800 + i, v) for i, v in enumerate(UNUSABLE)] + [(900, [0.0] * 64)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    got = sorted(map(tuple, vector_dedup.near_vectors(table).collect()))
    assert got == plain_links(rows)
