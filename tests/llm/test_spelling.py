"""Spelling variants against a search that compares words with all that one change makes of them."""

import random
import re
from collections import Counter, defaultdict

from roadflow.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    """Words that are one change apart have a text in common that is left when a letter of each, or of the longer, goes."""
    n = Counter(w.translate(LOWER) for text in texts for w in WORD.findall(text or ""))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    left = defaultdict(set)
    for w in n:
        for i in range(len(w)):
            left[w[:i] + w[i + 1 :]].add(w)
        left[w].add(w)
    near = {w: {x for i in range(len(w)) for x in left[w[:i] + w[i + 1 :]] | left[w] if one_apart(w, x)} for w in n}
    forms = {}
    for w, own in near.items():
        best = min(own, key=lambda x: (-n[x], x), default=None)
        forms[w] = best if best and n[best] >= 2 * n[w] else None
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        yield w, forms[w], root, n[w], len(near[w]), n.get(forms[w])


def variants(spark, texts):
    rows = spelling.spelling_variants(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    return sorted(map(tuple, rows))


def test_variants_equal_a_plain_search(spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    got = variants(spark, texts)
    assert got == sorted(plain_variants(texts))
    assert any(root != form for _, form, root, *_ in got if form)


def test_odd_words_in_small_parts(spark, monkeypatch):
    """Made-up words: few letters, accents, capitals, repeated rows, nulls and one very long word."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abeÉéß", k=draw.randrange(4, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(400)], k=200)) for _ in range(40)]
    texts += [None, "", "9 . 日本 ab", "z" * 50_000 + " " + "z" * 49_999, *["z" * 50_000 + "\n" + "z" * 49_999] * 3, *texts[:2] * 3]
    want = sorted(plain_variants([t for t in texts if len(t or "") < 50_000]))
    for part in (spelling.PART, 20):
        monkeypatch.setattr(spelling, "PART", part)
        got = variants(spark, texts)
        long = [row for row in got if len(row[0]) > 100]
        assert [row for row in got if row not in long] == want
        assert [(len(w), form, n, near) for w, form, _, n, near, _ in long] == [(49_999, None, 4, 1), (50_000, None, 4, 1)]
    assert variants(spark, []) == []
