"""Whole jobs over the stored text and vector tables of a folder.

Each job is a function (spark, data_dir) that reads ``<data_dir>/<table>.parquet``
and reports one row per document, piece or vector, with digests in place of long texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import curve_packing, line_dedup, near_dedup, packing, quality, secret_scan, source_audit, top_k, toxicity, vector_dedup, word_bpe
from roadflow.llm.labelled import fold
from roadflow.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_TOKEN = 2
#: From these scores on, a document counts as toxic, or as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_text(spans):
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def number_of(kind: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: how many of each pattern, a digest of their spans, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))
    counts = map(number_of, secret_scan.PATTERN_KINDS)
    return found.select("doc_id", *counts, F.sha2(span_text(by_pattern), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of the ids and of the text that they decode to."""
    encoded = word_bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), END_TOKEN)


def alike_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences of 4096 tokens that hold documents alike."""
    return curve_packing.pack_alike(read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER), END_TOKEN)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language diverge, and the terms that each favours."""
    return source_audit.audit_sources(read_table(spark, data_dir, "documents"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many of them other documents repeat, and a digest of those kept."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors that score best for each vector whose id is divisible by 100."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal vectors that each vector belongs to, and its number of links."""
    return vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def decided(scores: DataFrame, least: float) -> DataFrame:
    """Scores with the decision that they lead to, and whether the document was held out of learning."""
    held_out = F.coalesce(fold("doc_id") == 0, F.lit(True))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return decided(scores, TOXIC_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    scores = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return decided(scores, GOOD_FROM)
