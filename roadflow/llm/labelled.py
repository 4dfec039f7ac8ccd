"""Rows with labels that a model may learn from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.joins import if_small

FOLDS = 5


def fold(doc_id) -> Column:
    """A fold from 0 to 4 by the id's checksum; fold 0 is held out of all learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def learned_labels(labels: DataFrame, label_column: str, id_column: str = "doc_id") -> DataFrame:
    """doc_id and label (0 or 1) of documents outside the held-out fold; the largest label where an id repeats."""
    rows = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label"))
    return if_small(rows.filter("doc_id is not null and label in (0, 1)").filter(fold("doc_id") != 0).groupBy("doc_id").agg(F.max("label").alias("label")))
