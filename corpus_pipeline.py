"""From raw documents to packed training sequences.

The stages drop toxic documents, remove lines that many documents share, keep
one document of each group of near copies, take secrets out of the texts and
pack what is left into sequences. Each stage reads what the one before it wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import jobs, line_dedup, near_dedup, packing, secret_scan, toxicity
from roadflow.llm.joins import without_documents
from roadflow.session import work_dir
from roadflow.sources.tables import read_table


def with_lengths(docs: DataFrame) -> DataFrame:
    """n_chars as the texts have it now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't count as toxic; rows that repeat an id go together, and rows without one stay."""
    scores = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return without_documents(docs, scores.filter(F.col("score") >= jobs.TOXIC_FROM).select("doc_id"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that at least five share; the largest id keeps them."""
    return with_lengths(line_dedup.remove_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all that have none."""
    found = near_dedup.near_duplicates(docs)
    return without_documents(docs, found.filter("not kept").select("doc_id"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return with_lengths(secret_scan.remove_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 1024."""
    return packing.pack_documents(docs, jobs.tokenizer_path(jobs.BYTE_TOKENIZER), jobs.END_TOKEN)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
