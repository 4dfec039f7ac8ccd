"""The stages of the corpus pipeline: what each takes away, and what it leaves alone."""

import corpus_pipeline
import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, data_root):
    stored = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{stored}/documents.parquet")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, stored)
        assert left.columns == columns
        rows = {r.doc_id: r for r in left.collect()}
        assert {*rows} <= {*texts}
        assert all(r.n_chars == len(r.text) for r in rows.values())
        if name in ("toxicity", "near duplicates"):
            assert 0.7 * len(texts) < len(rows) < len(texts)
            assert all(r.text == texts[i] for i, r in rows.items())
        else:
            assert len(rows) == len(texts)
            assert any(r.text != texts[i] for i, r in rows.items())
    packed = corpus_pipeline.run(spark, stored)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert 0 < packed.select("doc_id").distinct().count() < len(texts)


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_odd_rows_pass_each_stage(spark, data_root, number):
    """Rows made up for the test: nulls in every column, empty and repeated texts, and no rows at all."""
    stored, (name, stage) = f"{data_root}/odd", corpus_pipeline.STAGES[number]
    rows = [(None, None, None, None, None), (1, "", None, "s", 0), (2, None, "en", None, None), (3, "one two three", "en", "s", 13), (3, "one two three", "en", "s", 13), (None, "four", "de", "s", 4)]
    left = stage(spark, spark.createDataFrame(rows, DOCUMENTS), stored).collect()
    assert len(left) == len(rows), name
    assert stage(spark, spark.createDataFrame([], DOCUMENTS), stored).count() == 0
