"""Packing tokenized documents so that a sequence holds documents that are alike.

A document's distinct tokens are hashed into a sparse vector, which a random
matrix projects to a few dimensions. The projection's place on a Hilbert curve
is a single number, and documents with near numbers share much of their
vocabulary. Documents are sorted by it over all tasks, and each task lays its
stretch of the curve end to end and cuts it into full sequences.
"""

import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.quick_bpe import load_quick_bpe
from roadflow.llm.word_bpe import WordBpe
from roadflow.llm.word_hashes import FACTOR, mix, slices
from roadflow.session import work_dir

SEQUENCE_LENGTH = 4096
#: Places of the hashed vectors, and the dimensions that they are projected to.
PLACES, DIMENSIONS = 4096, 4
#: Cells of the curve's grid along each dimension, as bits; a key of all dimensions fits in a long.
BITS = 15
#: Projections lie mostly within this distance of 0; those beyond take the outermost cells.
REACH = 8.0
#: Rows sent back to Spark at once.
ROWS = 10_000

CODED = "doc_id long, place long, ids binary"
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

DIRECTIONS = np.random.default_rng(11).standard_normal((PLACES, DIMENSIONS))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell on a Hilbert curve through a grid of 2^bits cells along each dimension. cells: one row each.

    From the coarsest bit on, the finer bits are mirrored or swapped with those
    of the first dimension, as the cell's part of the curve is turned. The bits
    are then a Gray code of the key, read across the dimensions.
    """
    axes = cells.T.astype(np.uint64)
    for bit in range(bits - 1, 0, -1):
        finer = np.uint64((1 << bit) - 1)
        for axis in axes:
            mirrored = (axis >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & finer).astype(np.uint64)
            axes[0] ^= np.where(mirrored, finer, swapped)
            axis ^= swapped
    keys, parity = np.zeros(len(cells), np.uint64), np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> np.uint64(bit) & np.uint64(1)
            keys = keys << np.uint64(1) | parity
    return keys.view(np.int64)


def curve_places(documents: list[np.ndarray]) -> np.ndarray:
    """The Hilbert key of each document's projected vector. documents: token ids, at least one each."""
    sizes = [len(ids) for ids in documents]
    owned = np.repeat(np.arange(len(documents), dtype=np.uint64), sizes) << np.uint64(32)
    distinct = np.unique(owned | np.concatenate(documents).astype(np.uint64))
    owner, token = distinct >> np.uint64(32), distinct & np.uint64(0xFFFFFFFF)
    starts = np.searchsorted(owner, np.arange(len(documents), dtype=np.uint64))
    places = (mix((token + np.uint64(1)) * FACTOR) % np.uint64(PLACES)).astype(np.int64)
    counts = np.diff(np.append(starts, len(distinct)))
    projected = np.add.reduceat(DIRECTIONS[places], starts) / np.sqrt(counts)[:, None]
    cells = np.clip((projected / REACH + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_keys(cells, BITS)


def fill(pieces, sizes):
    """Lay pieces end to end and cut them into sequences of the given sizes; the last may be shorter.

    A piece is (doc_id, start, doc_tokens, ids). Yields the pieces of each sequence.
    """
    sizes = iter(sizes)
    held, room = [], next(sizes)
    for doc_id, start, total, ids in pieces:
        while len(ids):
            held.append((doc_id, start, total, ids[:room]))
            taken = len(held[-1][3])
            ids, start, room = ids[taken:], start + taken, room - taken
            if not room:
                yield held
                held, room = [], next(sizes, 0)
    if held:
        yield held


def powers_of_two(total: int) -> list[int]:
    """The different powers of two that add up to total, the greatest first."""
    return [1 << bit for bit in range(total.bit_length() - 1, -1, -1) if total >> bit & 1]


def full_sequences(pieces, most: int):
    """Sequences of most ids. What is left at the end makes sequences whose lengths are powers of two, which need no padding."""
    for held in fill(pieces, repeat(most)):
        length = sum(len(ids) for *_, ids in held)
        yield from [held] if length == most else fill(held, powers_of_two(length))


def id_type(bpe: WordBpe) -> str:
    """The narrowest type that holds every id of a vocabulary."""
    return "<u2" if len(bpe.strings) <= 1 << 16 else "<u4"


def pack_alike(docs: DataFrame, tokenizer_file: str, end_token: int, sequence_length: int = SEQUENCE_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each document's tokens lie in sequences of sequence_length tokens that hold documents alike.

    A document is the ids of its whole text and end_token; a null or empty text
    is end_token alone. Documents are cut where a sequence is full. No sequence
    has free places: at the end of a task's stretch, their lengths are powers of
    two. Returns a row per piece: doc_id, start (tokens of the document before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    numbers), doc_tokens (of the whole document), sequence_id and offset.
    Repeated rows are packed as often as they occur, null ids are kept, and
    other columns of the input aren't read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "curve-packing")

    def code(batches):
        bpe = load_quick_bpe(tokenizer_file)
        for batch in slices(batches, 1):
            coded = [np.append(ids, end_token) for ids in bpe.encode_all(batch.column(1).to_pylist())]
            ids = pa.array([x.astype(id_type(bpe)).tobytes() for x in coded], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(curve_places(coded)), ids], ["doc_id", "place", "ids"])

    def pieces(batches):
        kind = id_type(load_quick_bpe(tokenizer_file))
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(ids.as_buffer(), kind)
                yield doc_id, 0, len(ids), ids

    def pack(batches):
        rows, first = [], TaskContext.get().partitionId() << 40
        for number, held in enumerate(full_sequences(pieces(batches), sequence_length)):
            offset = 0
            for doc_id, start, total, ids in held:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, first + number, offset))
                offset += len(ids)
            if len(rows) >= ROWS:
                yield packed_rows(rows)
                rows = []
        if rows:
            yield packed_rows(rows)

    texts = docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text")
    # the row number orders equal documents, so that many copies of one are dealt over several tasks
    texts.mapInArrow(code, CODED).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/coded")
    coded = spark.read.schema(f"{CODED}, row long").parquet(f"{folder}/coded")
    ordered = coded.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    return ordered.select("doc_id", "ids").mapInArrow(pack, PACKED)


def packed_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of PACKED as a batch."""
    names = [column.split()[0] for column in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)
