"""Learned scores of toxicity and quality on documents held out of learning."""

import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import jobs, quality, toxicity

SCHEMA = "doc_id long, text string, score string, label int"


def held_out(job, spark, stored, label):
    """Label and score of each labelled document of fold 0."""
    labels = spark.read.parquet(f"{stored}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    scores = job(spark, stored)
    rows = scores.collect()
    assert len(rows) == spark.read.parquet(f"{stored}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    truth = {r.doc_id: r.label for r in labels.collect()}
    return [(truth[r.doc_id], r.score, r.predicted) for r in rows if r.held_out and r.doc_id in truth]


def ranked_right(rows):
    """Share of pairs of different labels that the scores put in order."""
    good, bad = ([s for x, s, _ in rows if x == label] for label in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


def test_toxic_documents_score_higher(spark, data_root):
    rows = held_out(jobs.document_toxicity, spark, f"{data_root}/sf0.1", "toxic")
    print("toxicity", ranked_right(rows), sum(x == p for x, _, p in rows) / len(rows), sum(p for x, _, p in rows if x), sum(x for x, _, _ in rows), sum(p for x, _, p in rows if not x))
    assert ranked_right(rows) > 0.95
    assert sum(x == p for x, _, p in rows) > 0.93 * len(rows)


def test_good_documents_score_higher(spark, data_root):
    rows = held_out(jobs.document_quality, spark, f"{data_root}/sf0.1", "quality")
    print("quality", ranked_right(rows), sum(x == p for x, _, p in rows) / len(rows), sum(p for x, _, p in rows if x), sum(x for x, _, _ in rows), sum(p for x, _, p in rows if not x))
    assert ranked_right(rows) > 0.9
    assert sum(x == p for x, _, p in rows) > 0.9 * len(rows)


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_odd_texts_get_scores(spark, score):
    texts = [None, "", " ", "a", "mean words " * 400, "!", "é" * 30_000, "fine text here\n" * 3] * 6
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a", "x", 1)], SCHEMA)
    labels = spark.createDataFrame([(i, (i // 2) % 2) for i in range(24)] + [(None, 1), (3, None), (2, 1)], "doc_id long, label int")
    assert all(0 <= r.score <= 1 for r in score(docs, labels, "label").collect())
    assert score(docs, labels, "label").count() == len(texts) + 1
    assert {r.score for r in score(docs, labels.limit(0), "label").collect()} == {0.0}
    assert score(docs.limit(0), labels, "label").count() == 0


def test_words_never_share_their_counts(spark):
    # made-up words, of which two agree in the last 18 bits of their hashes
    words = ["".join(x) for x in itertools.islice(itertools.product("abcdefghij", repeat=4), 5000)]
    ends = toxicity.chains(pa.array(words))[0][-1] & (2**18 - 1)
    order = np.argsort(ends, kind="stable")
    at = np.flatnonzero(np.diff(ends[order]) == 0)[0]
    mean, kind = words[order[at]], words[order[at + 1]]
    docs = spark.createDataFrame([(i, f"{(kind, mean)[i % 2]} text{i}", "x", 1) for i in range(200)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, label int")
    scores = toxicity.score_toxicity(docs, labels, "label").collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scores)


def test_words_of_every_learned_fold_count(spark):
    # made-up texts: "rare" stands only in toxic ones of the fold that calibrates
    texts = [f"{('kind', 'mean')[i % 2]} text{i}" + " rare" * (i % 2 and zlib.crc32(str(i).encode()) % 5 == toxicity.CALIBRATION_FOLD) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate([*texts, "some rare", "some other"])], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, "label").collect()}
    assert scores[400] > scores[401]


def plain_chain_values(words):
    """Value by number of links and last link, for words of (link0, link1, link2, toxic, ordinary)."""
    reached, out = {0: 0.0}, {}
    for size in range(3):
        count = {}
        for *chain, toxic, ordinary in words:
            own = count.setdefault((([0] + chain)[size], chain[size]), [0, 0])
            own[0] += toxic
            own[1] += ordinary
        discounts = []
        for c in (0, 1):
            once, twice = (sum(n[c] == x for n in count.values()) for x in (1, 2))
            discounts.append((once + 0.5) / (once + 2 * twice + 1))
        following = {}
        for parent in {p for p, _ in count}:
            under = {link: n for (p, link), n in count.items() if p == parent}
            classes = sum((n[0] > 0) + (n[1] > 0) for n in under.values())
            total = [sum(n[c] for n in under.values()) for c in (0, 1)]
            left = [discounts[c] * sum(n[c] > 0 for n in under.values()) / total[c] if total[c] else 1.0 for c in (0, 1)]
            out[size, parent] = reached[parent] + math.log(left[0] / left[1])
            for link, n in under.items():
                chance = [max(n[c] - discounts[c], 0) / max(total[c], 1) + left[c] * ((n[0] > 0) + (n[1] > 0)) / classes for c in (0, 1)]
                following[link] = reached[parent] + math.log(chance[0] / chance[1])
        reached = following
    return out | {(3, link): value for link, value in reached.items()}


def test_chain_values_equal_a_plain_model(spark):
    draw = np.random.default_rng(2)
    words = {(a, 10 * a + b, 100 * a + 10 * b + c): (int(draw.poisson(1.5)), int(draw.poisson(3))) for a in range(1, 5) for b in range(3) for c in range(4)}
    rows = [(*chain, *counts) for chain, counts in words.items() if sum(counts)]
    got = toxicity.chain_values(spark.createDataFrame(rows, "link0 long, link1 long, link2 long, toxic long, ordinary long")).collect()
    assert {(r.size, r.link): r.value for r in got} == pytest.approx(plain_chain_values(rows), abs=1e-5)


def test_large_models_score_alike(spark, monkeypatch):
    # made-up texts, with nulls, repeated rows and words that no label covers
    texts = [f"{('kind', 'mean')[i % 2]} text{i} kindly meant " * (i % 3) for i in range(200)] + [None, "", "unseen"] * 2
    docs = spark.createDataFrame([(i // 2 * 2 if i > 190 else i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "mean", "x", 1)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(180)], "doc_id long, label int")
    scores = []
    for most in (toxicity.joins.BROADCAST_ROWS, 0):
        monkeypatch.setattr(toxicity.joins, "BROADCAST_ROWS", most)
        scores.append(sorted((r.doc_id or -1, r.score) for r in toxicity.score_toxicity(docs, labels, "label").collect()))
    assert [x for row in scores[1] for x in row] == pytest.approx([x for row in scores[0] for x in row], abs=1e-4)
