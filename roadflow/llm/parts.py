"""Comparing the members of groups of any size with each other, in blocks.

A group is dealt into parts of a bounded size. Every two parts meet in a block
of their own, so a task never holds more than two parts of a group.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.joins import if_small


def paired_parts(rows: DataFrame, keys: list[str], id_column: str, part: int, weight: Column | None = None, most: int = 1) -> DataFrame:
    """The rows of each group, sorted into blocks of about two parts each.

    The first columns are the keys, the block's two part numbers (low, high) and
    side: 0 where a part is compared with itself, else 1 and 2 for the two parts.
    A part has about part rows, or fewer if their weights would add up to over most.
    """
    parts = F.greatest(F.ceil(F.count("*") / part), F.ceil(F.sum(F.lit(0) if weight is None else weight) / most)).cast("int")
    large = if_small(rows.groupBy(*keys).agg(parts.alias("parts")).filter("parts > 1"))
    dealt = rows.join(large, keys, "left").fillna(1, ["parts"]).withColumn("own", F.pmod(F.hash(id_column), "parts"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("own") < F.col("met"), 1).when(F.col("own") > F.col("met"), 2).otherwise(0)
    others = [c for c in rows.columns if c not in keys]
    placed = dealt.select(*keys, F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), side.alias("side"), *others)
    block = [*keys, "low", "high"]
    return placed.repartition(*block).sortWithinPartitions(*block)


def blocks(batches, keys: int):
    """One table for each run of rows that agree in the first so many columns, if it has two rows or more."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = [*zip(*(batch.column(i).to_pylist() for i in range(keys)))]
        start = 0
        for end in range(1, len(values) + 1):
            if end < len(values) and values[end] == values[start]:
                continue
            if kept and values[start] != last:
                if sum(x.num_rows for x in kept) > 1:
                    yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(start, end - start))
            last, start = values[start], end
    if sum(x.num_rows for x in kept) > 1:
        yield pa.Table.from_batches(kept)
