"""Near-duplicate groups of texts against a comparison of every pair."""

import random

import pytest

from roadflow.llm import components, jobs, near_dedup
from roadflow.session import work_dir

SCHEMA = "doc_id long, text string, component_id string, kept int"


def shingles(text):
    words = (text or "").encode().lower().split()
    size = near_dedup.SHINGLE_WORDS
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_of(ids, linked):
    """The smallest id that each id reaches."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def plain_groups(documents):
    sets = [(doc_id, shingles(text)) for doc_id, text in documents]
    links, holders = [], {}
    for at, (doc_id, own) in enumerate(sets):
        for other in {j for s in own for j in holders.get(s, ())}:
            shared = len(own & sets[other][1])
            if 100 * shared >= 75 * (len(own) + len(sets[other][1]) - shared):
                links.append((doc_id, sets[other][0]))
        for s in own:
            holders.setdefault(s, []).append(at)
    groups = groups_of({d for d, _ in documents}, links)
    return sorted((doc_id, len(own), groups[doc_id], groups[doc_id] == doc_id) for doc_id, own in sets)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_groups_equal_all_pairs(spark, data_root, folder):
    stored = f"{data_root}/{folder}"
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{stored}/documents.parquet").collect() if r.doc_id is not None]
    got = sorted(tuple(r) for r in jobs.document_near_duplicates(spark, stored).collect() if r.doc_id is not None)
    assert got == plain_groups(documents)


@pytest.mark.parametrize("part", [20, 1000])
def test_chains_short_and_missing_texts(spark, monkeypatch, part):
    """Made-up texts: a chain in which only neighbours overlap, a large group, short, empty and repeated ones."""
    monkeypatch.setattr(near_dedup, "PART", part)
    draw = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i * 10 : i * 10 + 150]) for i in range(20)]
    base = [f"v{i}" for i in range(120)]
    for _ in range(150):
        copy = [*base]
        copy[draw.randrange(120)] = f"x{draw.random()}"
        copy[draw.randrange(120)] = f"x{draw.random()}"
        texts.append(" ".join(copy))
    texts += ["a b", "A\tb ", "a b c", None, "", " \n", "a b c d e", "a b c d e f"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "a b c", "x", 1), (3, texts[3], "x", 1)]
    docs = spark.createDataFrame([*rows, (None, "a b", "x", 1)], SCHEMA)
    got = near_dedup.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == plain_groups([r[:2] for r in rows])
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_random_graphs(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(60)] + [(5, 5), (None, 2)]
    got = components.components(spark.createDataFrame(edges, "x long, y long"), work_dir(spark, "components")).distinct().collect()
    linked = [(a, b) for a, b in edges if a is not None and a != b]
    assert {r.id: r.component_id for r in got} == groups_of({x for e in linked for x in e}, linked)
    assert len(got) == len({r.id for r in got})
