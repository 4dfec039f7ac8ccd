"""Packing along a space-filling curve: every token once, no free places, and neighbours alike."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from roadflow.llm import curve_packing, jobs

SCHEMA = "doc_id long, text string, place string, ids int"
#: Odd texts made up for the tests.
ODD = [None, "", " ", "Hello <|endoftext|> wörld's ΣΑΣ 123", "a" * 5000, "日本語 \U0001f600 x", "word " * 9000, "word " * 9000, "a b\r\n c\t"]


def test_curve_visits_every_cell_in_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        keys = curve_packing.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == [*range(len(cells))]
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def check_packed(rows, texts, most):
    """texts: by id. Returns the documents of each sequence."""
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(jobs.WORD_TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert {*pieces} == {*texts}
    for doc_id, own in pieces.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, jobs.END_TOKEN]
        at = 0
        for row in sorted(own, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : at], "<u4").tobytes())
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for row in sorted(held, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= most and at & (at - 1) == 0 or at == most
    return [[r.doc_id for r in held] for held in sequences.values()]


def test_neighbours_on_the_curve_are_packed_together(spark, data_root):
    stored = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{stored}/documents.parquet").collect()
    sequences = check_packed(jobs.alike_packed_documents(spark, stored).collect(), {r.doc_id: r.text for r in docs}, curve_packing.SEQUENCE_LENGTH)
    langs = {r.doc_id: r.lang for r in docs}
    by_chance = sum((n / len(docs)) ** 2 for n in Counter(langs.values()).values())
    pairs = [langs[a] == langs[b] for held in sequences for a, b in zip(held, held[1:])]
    assert sum(pairs) / len(pairs) > (1 + by_chance) / 2


def test_odd_texts_are_packed(spark):
    path = jobs.tokenizer_path(jobs.WORD_TOKENIZER)
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(ODD)], SCHEMA).repartition(4)
    for most in (4096, 100):
        check_packed(curve_packing.pack_alike(docs, path, jobs.END_TOKEN, most).collect(), dict(enumerate(ODD)), most)
    assert curve_packing.pack_alike(spark.createDataFrame([], SCHEMA), path, 2).count() == 0
    unnamed = spark.createDataFrame([(None, "a", "x", 1)] * 2, SCHEMA)
    assert [r.doc_id for r in curve_packing.pack_alike(unnamed, path, 2).collect()] == [None, None]
