"""Joins of documents with lists of ids, which are sent to all executors only if they are short."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few bytes each that may be sent to every executor at once; longer lists are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Keys that hold more than one in so many of all rows are joined apart; there can't be more of them than this.
FREQUENT_KEYS = 100_000


def if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The same rows, marked to be sent to all executors if they are counted to be few."""
    return F.broadcast(rows) if rows.count() <= most else rows


def without_documents(docs: DataFrame, doc_ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """All rows but those whose id is in the one column of doc_ids; rows without an id stay."""
    gone = if_small(doc_ids.toDF("gone_id").distinct())
    return docs.join(gone, docs[id_column] == gone["gone_id"], "left_anti")


def with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows with the other columns of keys: stored rows, one per key, with a count of the rows that have it.

    Rows of frequent keys stay where they are, as their keys are sent to all executors. Rows whose key isn't in keys get nulls.
    """
    least = rows.count() / FREQUENT_KEYS
    frequent = F.broadcast(keys.filter(F.col("count") > least).drop("count"))
    others = keys.filter(F.col("count") <= least).drop("count")
    return rows.join(frequent, key).unionByName(rows.join(frequent, key, "left_anti").join(others, key, "left"))


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in keys: stored rows of key and count, how many of rows have it.

    Frequent keys are sent to all executors, so that no task gets all rows of one.
    """
    least = rows.count() / FREQUENT_KEYS
    frequent = F.broadcast(keys.filter(F.col("count") > least).select("key"))
    others = keys.filter(F.col("count") <= least).select("key")
    return rows.join(frequent, "key", "left_semi").unionAll(rows.join(frequent, "key", "left_anti").join(others, "key", "left_semi"))
