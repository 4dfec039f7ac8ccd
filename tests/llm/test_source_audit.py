"""Source audits against a count that compares every two sources term by term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from roadflow.llm import source_audit

SCHEMA = "doc_id long, lang string, source string, text string, term string, size int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(documents):
    """documents: (lang, source, text), without nulls."""
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in documents:
        terms = [x.translate(LOWER) for x in TERM.findall(text)]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    for lang, own in sources.items():
        kept = sorted(t for t, n in holders[lang].items() if n >= 3)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in own}
        usual = shares(sum((counts[lang, s] for s in own), Counter()))
        apart = lambda a, b: (a - b) ** 2 // b
        for s in own:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(-apart(p[s][t], usual[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                for rank, (value, _, item) in enumerate(sorted(found), 1):
                    if part == "pair" or rank <= 200:
                        yield lang, s, part, item, -value, rank


def audited(spark, documents):
    docs = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(documents)], SCHEMA)
    return sorted(map(tuple, source_audit.audit_sources(docs).collect()))


def test_audit_equals_a_plain_count(spark, data_root):
    documents = [(r.lang or "", r.source or "", r.text or "") for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    got = audited(spark, documents)
    assert got == sorted(plain_audit(documents))
    assert {row[2] for row in got} == {"pair", "term"}


def test_odd_documents(spark):
    """Made-up texts: nulls, empty ones, repeated rows, other scripts, a source without terms and a language with one source."""
    draw = random.Random(5)
    words = ["Äpfel", "apple", "APPLE", "日本", "x", "it's", "a1b", "zeta", "ß"]
    documents = [(draw.choice(["a", "b", None]), draw.choice(["s", "t", "u", None]), " ".join(draw.choices(words, k=draw.randrange(12)))) for _ in range(60)]
    documents += [("a", "silent", None), ("a", "silent", ""), ("lone", "s", "one two"), ("empty", "s", ""), ("empty", "t", "9 9")] + documents[:3] * 4
    documents.append(("a", "long", "rare " + "apple " * 200_000))
    assert audited(spark, documents) == sorted(plain_audit([tuple(x or "" for x in row) for row in documents]))
    assert audited(spark, []) == []


def test_paths_that_begin_alike_share_nodes():
    rows = [[1, 2, 3], [1, 2, 4], [1, 5], [2], [2]]
    items = np.array([[x, x] for row in rows for x in row])
    row, depth, below = source_audit.tree_nodes(np.array([len(r) for r in rows]), items, np.array([1, 2, 4, 8, 16]), np.array([0, 0, 0, 0, 1]))
    assert sorted(zip(row.tolist(), depth.tolist(), below.tolist())) == [(0, 0, 7), (0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 1, 4), (3, 0, 8), (4, 0, 16)]
