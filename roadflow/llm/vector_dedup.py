"""Groups of near-equal vectors by cosine, through spherical caps.

A filter is a direction built from two codewords, one for each half of a
rotated vector. A vector decodes to the filters that it lies closest to: their
caps are the ones whose threshold it exceeds, with the threshold set so that
every vector has equally many. Close vectors share caps, so only vectors of one
cap are compared. Several rotations make up for pairs that one of them parts.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import components
from roadflow.llm.parts import blocks, paired_parts
from roadflow.session import work_dir

LEAST_COSINE = 0.9

#: In 64 dimensions, a pair with a cosine of 0.9 shares no cap of one rotation in 1 of 12 cases, and none at all in 1 of 3 million.
ROTATIONS, CODEWORDS, CAPS = 6, 128, 8
#: Vectors of a cap that are compared at once. Larger caps are split, and their parts compared pair by pair.
PART = 2048

DECODED = "vec_id long, vector binary, weight long, caps array<int>, listed binary"
FOUND = "vec_id long, n_links long, other long"


class CapFilters:
    """Rotations and codewords for vectors of one length, the same on every executor."""

    def __init__(self, size: int):
        draw = np.random.default_rng(size)
        half = -(-size // 2)
        self.half, self.size = half, size
        self.rotations = [np.linalg.qr(draw.normal(size=(2 * half, 2 * half)))[0][:size] for _ in range(ROTATIONS)]
        codes = draw.normal(size=(ROTATIONS, 2, CODEWORDS, half))
        self.codes = codes / np.linalg.norm(codes, axis=-1, keepdims=True)

    def decode(self, directions: np.ndarray) -> np.ndarray:
        """The numbers of each vector's caps, in order."""
        found = []
        for number, (rotation, codes) in enumerate(zip(self.rotations, self.codes)):
            turned = directions @ rotation
            sides = [part @ code.T for part, code in zip((turned[:, : self.half], turned[:, self.half :]), codes)]
            best = [np.argpartition(-side, CAPS, axis=1)[:, :CAPS] for side in sides]  # a best sum has both parts among these
            one, other = (np.take_along_axis(side, at, 1) for side, at in zip(sides, best))
            sums = (one[:, :, None] + other[:, None, :]).reshape(len(directions), -1)
            chosen = np.argpartition(-sums, CAPS, axis=1)[:, :CAPS]
            caps = np.take_along_axis(best[0], chosen // CAPS, 1) * CODEWORDS + np.take_along_axis(best[1], chosen % CAPS, 1)
            found.append(np.sort(caps, axis=1) + number * CODEWORDS**2)
        return np.concatenate(found, axis=1).astype(np.int32)


def first_shared(one: np.ndarray, other: np.ndarray, cap: int) -> np.ndarray:
    """For pairs of cap lists that share a cap: whether it is the first that they share."""
    first = np.ones(len(one), bool)
    for start in range(0, cap // CODEWORDS**2 * CAPS + CAPS, CAPS):
        left = np.flatnonzero(first)
        for column in range(start, start + CAPS):
            own = one[left, column]
            first[left] &= ~((own[:, None] == other[left, start : start + CAPS]).any(axis=1) & (own < cap))
    return first


def compare(cap: int, sides: np.ndarray, ids: np.ndarray, weights: np.ndarray, directions: np.ndarray, caps: np.ndarray):
    """Links of one part of a cap, or between two: for each linked vector how many it gains here, and one that ties it to the rest."""
    close = directions @ directions.T >= LEAST_COSINE
    np.fill_diagonal(close, False)
    if sides.any():
        close &= sides[:, None] != sides[None, :]
    one, other = np.nonzero(np.triu(close))
    if not len(one):
        return
    new = np.concatenate([first_shared(caps[one[i : i + 100_000]], caps[other[i : i + 100_000]], cap) for i in range(0, len(one), 100_000)])
    gained = np.bincount(one[new], weights[other[new]], len(ids)) + np.bincount(other[new], weights[one[new]], len(ids))
    parent = np.full(len(ids), -1)
    for root in np.flatnonzero(close.any(axis=1)):
        if parent[root] < 0:
            parent[root], reached = root, [root]
            while reached:
                at = reached.pop()
                fresh = np.flatnonzero(close[at] & (parent < 0))
                parent[fresh] = at
                reached += fresh.tolist()
    members = np.flatnonzero(parent >= 0)
    yield pa.RecordBatch.from_arrays([pa.array(ids[members]), pa.array(gained[members].astype(np.int64)), pa.array(ids[parent[members]])], ["vec_id", "n_links", "other"])


def unit_vectors(stored: list[bytes]) -> np.ndarray:
    """Directions of vectors of one length in double precision."""
    vectors = np.frombuffer(b"".join(stored), np.float32).reshape(len(stored), -1).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _decode(batches):
    filters: dict[int, CapFilters] = {}
    for batch in batches:
        stored = batch.column(1).to_pylist()
        for size in {len(x) for x in stored}:
            at = [i for i, x in enumerate(stored) if len(x) == size]
            if size not in filters:
                filters[size] = CapFilters(size // 4)
            for start in range(0, len(at), 1000):
                part = batch.take(pa.array(at[start : start + 1000]))
                caps = filters[size].decode(unit_vectors(part.column(1).to_pylist()))
                listed = pa.array([x.tobytes() for x in caps], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([*caps], pa.list_(pa.int32())), listed], ["vec_id", "vector", "weight", "caps", "listed"])


def _compare_caps(batches):
    for table in blocks(batches, 4):
        ids, weights, cap, side = (table.column(name).to_numpy() for name in ("vec_id", "weight", "cap", "side"))
        caps = np.frombuffer(b"".join(table.column("listed").to_pylist()), np.int32).reshape(len(ids), -1)
        yield from compare(int(cap[0]), side, ids, weights, unit_vectors(table.column("vector").to_pylist()), caps)


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Vectors linked by a cosine of at least 0.9, and the groups that links make.

    Returns per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest id of its group) and kept (whether it is that one).
    Null and zero vectors, those with a null or non-finite component, and rows
    without an id are linked with nothing; the last have no component_id and are
    kept. Equal vectors are compared once and counted as often as they occur.
    Vectors of different lengths are never linked. Other columns aren't read.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "near-vectors")
    vectors = vectors.selectExpr(f"cast(`{id_column}` as long) vec_id", f"cast(`{vector_column}` as array<float>) vector")

    def pack(batches):
        for batch in batches:
            packed = []
            for vec_id, vector in zip(batch.column(0), batch.column(1)):
                numbers = None if vector.as_py() is None or vector.values.null_count else vector.values.to_numpy()
                usable = vec_id.is_valid and numbers is not None and np.isfinite(numbers).all() and numbers.any()
                packed.append(numbers.tobytes() if usable else None)
            keys = [None if x is None else xxhash.xxh3_128_digest(x) for x in packed]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), pa.array(keys, pa.binary())], ["vec_id", "vector", "key"])

    vectors.mapInArrow(pack, "vec_id long, vector binary, key binary").write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    usable = stored.filter("key is not null")
    classes = usable.groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    leading = usable.dropDuplicates(["key"]).join(classes, "key").select(F.col("first_id").alias("vec_id"), "vector", "weight")

    leading.mapInArrow(_decode, DECODED).write.parquet(f"{folder}/caps")
    decoded = spark.read.schema(DECODED).parquet(f"{folder}/caps").withColumn("size", F.length("vector"))
    entries = decoded.withColumn("cap", F.explode("caps")).drop("caps")
    paired_parts(entries, ["size", "cap"], "vec_id", PART).mapInArrow(_compare_caps, FOUND).write.parquet(f"{folder}/links")
    links = spark.read.schema(FOUND).parquet(f"{folder}/links")

    copies = usable.join(classes, "key").select("vec_id", "first_id", "weight")
    edges = links.select("vec_id", "other").unionAll(copies.select("vec_id", "first_id"))
    groups = components(edges, f"{folder}/groups").withColumnRenamed("id", "vec_id").distinct()
    gained = links.groupBy("vec_id").agg(F.sum("n_links").alias("gained")).withColumnRenamed("vec_id", "first_id")
    counted = stored.join(classes, "key", "left").join(gained, "first_id", "left").select("vec_id", (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"))
    found = counted.join(groups, "vec_id", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return found.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
