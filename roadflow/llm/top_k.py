"""Exact search for the best-scoring vectors by selection on histograms.

Every query is scored against every vector, block by block. No score is kept:
each round counts scores in bins, finds the bin with the k-th best one, and the
next round splits just that bin, until bins are single scores. A last round
returns the vectors from that score on, and ties are broken by the smaller id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import work_dir

#: Each round splits a bin into 2 to this power.
BIN_BITS = 12
#: Vectors are dealt into at least so many groups, each of about so many blocks at most. Every block of queries visits each group.
LEAST_GROUPS, GROUP_BLOCKS = 64, 16

BLOCKS = "query boolean, block long, size int, ids binary, places binary, numbers binary, largest double"
COUNTS = "place long, bin long, n long"
HITS = "place long, query_id long, vec_id long, score long"


def _blocks(query_every: int):
    """Turn rows into blocks of whole-number vectors, once for all and once for the queries."""

    def pack(batches):
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = {}
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                row += 1
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                numbers = np.floor(vector.values.to_numpy().astype(float) * 1024)
                if np.isfinite(numbers).all():
                    rows.setdefault(len(numbers), []).append((vec_id, row, numbers))
            for size, own in rows.items():
                for query in (False, True):
                    if part := [x for x in own if not query or x[0] % query_every == 0]:
                        ids, places = (np.array([x[i] for x in part], np.int64) for i in (0, 1))
                        numbers = np.array([x[2] for x in part])
                        largest = float((numbers**2).sum(axis=1).max(initial=0))
                        values = [[query], [part[0][1]], [size], [ids.tobytes()], [places.tobytes()], [numbers.tobytes()], [largest]]
                        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.bool_(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.float64()))], ["query", "block", "size", "ids", "places", "numbers", "largest"])

    return pack


def scores_of(row: dict) -> tuple[np.ndarray, ...]:
    """Scores of a block of queries against a block of vectors, the ids and places of both, and where a query meets itself."""
    size = row["size"]
    ids, places = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["places"], np.int64)
    query_ids, query_places = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["query_places"], np.int64)
    vectors = np.frombuffer(row["numbers"], float).reshape(len(ids), size)
    queries = np.frombuffer(row["query_numbers"], float).reshape(len(query_ids), size)
    if row["exact"]:  # sums stay below 2^53, where doubles are whole
        scores = (queries @ vectors.T).astype(np.int64)
    else:
        scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
    return scores, ids, query_ids, query_places, query_places[:, None] == places[None, :]


def _count(k: int, shift: int, coarser: int):
    """Counts of the k best scores of each block by bin, within the bins found before.

    Scores below a block's own k best can't be among the k best of all.
    """

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                scores, _, _, places, own = scores_of(row)
                usable = ~own
                if row["found"] is not None:
                    usable &= (scores >> coarser) == np.array(row["found"])[:, None]
                low = np.iinfo(np.int64).min
                scores = np.where(usable, scores, low)
                if scores.shape[1] > k:
                    scores = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k:]
                query, at = np.nonzero(scores != low)
                pairs, n = np.unique(np.stack([places[query], scores[query, at] >> shift]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(n.astype(np.int64))], ["place", "bin", "n"])

    return count


def _select(k: int):
    """Vectors that score above the k-th best, and of those that equal it the k smallest ids of each block."""

    def select(batches):
        for batch in batches:
            for row in batch.to_pylist():
                scores, ids, query_ids, places, own = scores_of(row)
                least = np.array(row["found"])
                order = np.argsort(ids, kind="stable")
                for query in range(len(query_ids)):
                    mine = order[~own[query, order]]
                    above = mine[scores[query, mine] > least[query]]
                    level = mine[scores[query, mine] == least[query]][:k]
                    at = np.concatenate([above, level])
                    same = np.ones(len(at), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(same * places[query]), pa.array(same * query_ids[query]), pa.array(ids[at]), pa.array(scores[query, at])], ["place", "query_id", "vec_id", "score"])

    return select


def top_k(vectors: DataFrame, k: int = 10, query_every: int = 100, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k best-scoring other rows for each row whose id is divisible by query_every.

    Components become floor(1024 * x), and a score is the inner product of these
    whole numbers. Returns query_id, rank (from 1), vec_id and score, with ties
    ranked by the smaller vec_id; a query with fewer candidates has fewer rows.
    Rows with a null id or vector, or with a null or non-finite component, take
    no part. Rows that repeat an id are separate. Only vectors of one length are
    compared. Other columns aren't read.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "top-k")
    vectors = vectors.selectExpr(f"cast(`{id_column}` as long) vec_id", f"cast(`{vector_column}` as array<float>) vector")
    vectors.mapInArrow(_blocks(query_every), BLOCKS).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    largest, stored = blocks.agg(F.coalesce(F.max("largest"), F.lit(0.0)), F.count_if(~F.col("query"))).first()
    groups = max(LEAST_GROUPS, -(-stored // GROUP_BLOCKS))
    bits = max(1, int(largest).bit_length()) + 1
    shifts = [*range(0, bits, BIN_BITS)][::-1]

    group = F.pmod(F.hash("block"), F.lit(groups)).alias("group")
    candidates = blocks.filter("not query").select(group, "size", "ids", "places", "numbers", F.lit(largest < 2**52).alias("exact"))
    queries = blocks.filter("query").select("block", "size", F.col("ids").alias("query_ids"), F.col("places").alias("query_places"), F.col("numbers").alias("query_numbers"))
    listed = queries.mapInArrow(_places, "block long, at int, place long")

    found, state = queries.withColumn("found", F.lit(None).cast("array<long>")), None
    for number, shift in enumerate(shifts):
        dealt = found.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        counts = candidates.join(dealt, ["group", "size"]).mapInArrow(_count(k, shift, shift + BIN_BITS), COUNTS)
        counts = counts.groupBy("place", "bin").agg(F.sum("n").alias("n"))
        better = F.sum("n").over(Window.partitionBy("place").orderBy(F.desc("bin")))
        wanted = F.lit(k) if state is None else F.col("wanted")
        if state is not None:
            counts = counts.join(state.select("place", "wanted"), "place")
        # the bin with the k-th best score, or the last one if there are fewer scores
        at = counts.select("place", "bin", "n", better.alias("better"), wanted.alias("wanted"))
        reached = F.row_number().over(Window.partitionBy("place").orderBy((F.col("better") < F.col("wanted")), F.when(F.col("better") < F.col("wanted"), F.col("bin")).otherwise(-F.col("bin"))))
        state = at.withColumn("order", reached).filter("order = 1").select("place", F.col("bin").alias("found"), (F.col("wanted") - F.col("better") + F.col("n")).alias("wanted"))
        state.write.parquet(f"{folder}/found-{number}")
        state = spark.read.parquet(f"{folder}/found-{number}")
        bins = listed.join(state, "place", "left").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("found", F.lit(0)).alias("found")))).alias("bins"))
        found = queries.join(bins, "block").withColumn("found", F.col("bins.found")).drop("bins")

    dealt = found.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    hits = candidates.join(dealt, ["group", "size"]).mapInArrow(_select(k), HITS)
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _places(batches):
    """The place of each query of a block."""
    for batch in batches:
        for block, places in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
            places = np.frombuffer(places, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), block)), pa.array(np.arange(len(places), dtype=np.int32)), pa.array(places)], ["block", "at", "place"])
