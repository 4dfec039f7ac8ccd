"""Near-duplicate documents by the overlap of their sets of word sequences.

Every set gets a fixed number of coordinates from rounds of hashed placement:
in each round every element falls into one bin, a bin keeps the first round's
least value, and later rounds give each bin a turn of its own, so that none
stays empty. Documents that agree on a whole band of coordinates are candidates,
and candidates are linked only if their full sets overlap enough.

A band's bucket may hold a large part of all documents. Its members are
therefore first compared with two leaders of the bucket. Only members that are
still in different components after that are compared with each other.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import components
from roadflow.llm.joins import if_small, with_keys
from roadflow.llm.parts import blocks, paired_parts
from roadflow.llm.word_hashes import FACTOR, lower_case, mix, slices, span_hashes, text_bytes, word_spans
from roadflow.session import work_dir

SHINGLE_WORDS = 5
LEAST_PERCENT = 75

#: A pair that overlaps by 0.75 shares no band in 2 of a million cases.
BANDS, ROWS = 48, 5
COORDINATES = BANDS * ROWS
#: Members of a bucket that are compared with each other at once. Larger buckets are split, and their parts compared pair by pair.
PART = 1000
#: Bytes of the full sets in a part, so that long documents make smaller parts.
PART_BYTES = 1 << 23

SIGNATURES = "doc_id long, n_shingles long, set_id binary, bands array<long>"
SETS = "doc_id long, shingles binary"
LINKS = "a long, b long"


def shingle_sets(texts: pa.Array):
    """The sorted distinct hashes of the word sequences of each text.

    A-Z count as lower case. A text with fewer words than a sequence has one
    element, all its words; a text without words, or null, has none.
    """
    data, offsets = text_bytes(texts)
    data = lower_case(data)
    starts, ends, before = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for step in range(SHINGLE_WORDS):
        rolled = rolled * FACTOR + words[step : step + len(rolled)]
    rolled = mix(rolled)
    for first, last in zip(before[:-1].tolist(), before[1:].tolist()):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(rolled[first : last - SHINGLE_WORDS + 1])
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for word in words[first:last]:
                whole = whole * FACTOR + word
            yield mix(whole)
        else:
            yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of a set that isn't empty: for each bin the round that filled it, then the least value in it."""
    unset = np.iinfo(np.uint64).max
    least = np.full(COORDINATES, unset, np.uint64)
    at_once = max(1, 2048 // len(shingles))
    for first in range(0, 2 * COORDINATES, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * COORDINATES), dtype=np.uint64)[:, None]
        placed = mix(shingles[None, :] ^ mix((rounds + np.uint64(1)) * FACTOR))
        bins = ((placed >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)
        bins = np.where(rounds < COORDINATES, bins, rounds - np.uint64(COORDINATES))
        values = (rounds << np.uint64(54)) | (mix(placed) >> np.uint64(10))
        np.minimum.at(least, bins.astype(np.int64).ravel(), values.ravel())
        if (least != unset).all():
            break
    return least


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """A hash of each band's number and coordinates."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in coordinates.reshape(BANDS, ROWS).T:
        keys = mix(keys * FACTOR + row)
    return keys.view(np.int64)


def _sign(batches):
    for batch in slices(batches, 1):
        sizes, ids, bands = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            ids.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(band_keys(sketch(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "bands"],
        )


def _full_sets(batches):
    for batch in slices(batches, 1):
        sets = [x.tobytes() for x in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _overlapping(batches):
    """The pairs whose full sets overlap enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column(2), batch.column(3)):
            one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            shared = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * shared >= LEAST_PERCENT * (len(one) + len(other) - shared))
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets."""
    _, inverse, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times[inverse] > 1
    column = (np.cumsum(times > 1) - 1)[inverse[common]]
    owners, counts = owners[common], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (first, first + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owners[low:high], column[low:high] - first] = 1
        counts += holds @ holds.T
    return counts.astype(np.int64)


def _overlapping_members(batches):
    """Links between members of a block that are in different components."""
    for table in blocks(batches, 3):
        ids, groups, side = (table.column(name).to_numpy() for name in ("doc_id", "component_id", "side"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes, shared = np.array([len(s) for s in sets]), shared_counts(sets)
        linked = (100 * shared >= LEAST_PERCENT * (sizes[:, None] + sizes[None, :] - shared)) & (groups[:, None] != groups[None, :])
        if side.any():
            linked &= side[:, None] != side[None, :]
        one, other = np.nonzero(np.triu(linked))
        yield pa.RecordBatch.from_arrays([pa.array(ids[one]), pa.array(ids[other])], ["a", "b"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that are linked, directly or through others, by sets that overlap by 0.75 or more.

    Returns per input row: doc_id, n_shingles (size of its set), component_id
    (the smallest id of its group) and kept (whether it is that document). A
    text without words is linked with nothing. Rows that repeat an id are one
    document, linked by any of their texts, and are kept or not together. Rows
    without an id are kept, linked with nothing and have no component_id. Other
    columns of the input aren't read.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    docs = docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text")
    docs.mapInArrow(_sign, SIGNATURES).write.parquet(f"{folder}/signatures")
    signatures = spark.read.schema(SIGNATURES).parquet(f"{folder}/signatures")
    named = signatures.filter("doc_id is not null and set_id is not null")

    # equal sets are one: only the smallest id of each takes part in the search
    named.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("count")).filter("count > 1").write.parquet(f"{folder}/equal")
    equal = spark.read.parquet(f"{folder}/equal")
    led = with_keys(named, equal, "set_id").withColumn("first_id", F.coalesce("first_id", "doc_id"))
    leading = led.filter("doc_id = first_id")
    entries = leading.select("doc_id", F.explode("bands").alias("bucket"))

    order = F.xxhash64("doc_id")
    leaders = entries.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"), F.min(F.struct(order, "doc_id"))["doc_id"].alias("drawn"))
    crowded = entries.join(leaders.filter("least != greatest").drop("greatest"), "bucket")
    crowded.write.parquet(f"{folder}/buckets")
    crowded = spark.read.parquet(f"{folder}/buckets")

    searched = if_small(crowded.select("doc_id").distinct())
    docs.join(searched, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_full_sets, SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(SETS).parquet(f"{folder}/sets")

    def link(pairs: DataFrame, name: str) -> DataFrame:
        one = sets.withColumnsRenamed({"doc_id": "a", "shingles": "one"})
        other = sets.withColumnsRenamed({"doc_id": "b", "shingles": "other"})
        pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(_overlapping, LINKS).write.parquet(f"{folder}/{name}")
        return spark.read.schema(LINKS).parquet(f"{folder}/{name}")

    with_leaders = crowded.select(F.col("doc_id").alias("a"), F.explode(F.array("least", "drawn")).alias("b")).filter("a != b").distinct()
    # a document with several texts ties the sets of all of them together
    several = if_small(named.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    tied = led.filter("doc_id != first_id").select("doc_id", "first_id").join(several, "doc_id", "left_semi")
    grouped = components(link(with_leaders, "leader-links").unionAll(tied), f"{folder}/leader-groups")

    # what is left: members of one bucket in different components
    labels = grouped.select(F.col("id").alias("doc_id"), "component_id").distinct()
    labelled = crowded.select("bucket", "doc_id").join(labels, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    split = labelled.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).filter("low != high").select("bucket")
    left = labelled.join(split, "bucket", "left_semi").join(sets, "doc_id")
    paired_parts(left, ["bucket"], "doc_id", PART, F.length("shingles"), PART_BYTES).mapInArrow(_overlapping_members, LINKS).write.parquet(f"{folder}/other-links")
    others = spark.read.schema(LINKS).parquet(f"{folder}/other-links")
    groups = components(grouped.select("id", "component_id").unionAll(others), f"{folder}/groups")

    groups = groups.select(F.col("id").alias("doc_id"), "component_id").distinct()
    of_sets = equal.join(groups, equal["first_id"] == groups["doc_id"], "left").select("set_id", "count", F.coalesce("component_id", "first_id").alias("set_component"))
    of_sets.write.parquet(f"{folder}/equal-groups")
    found = with_keys(signatures.select("doc_id", "n_shingles", "set_id"), spark.read.parquet(f"{folder}/equal-groups"), "set_id").join(groups, "doc_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("set_component", "component_id", "doc_id")).alias("component_id")
    return found.select("doc_id", "n_shingles", component).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
