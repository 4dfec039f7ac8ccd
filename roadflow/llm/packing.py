"""Packing tokenized documents into sequences of a fixed length, best fit first.

Every partition first packs its own pieces. Sequences that are nearly full are
done; the others go on as items of the next round, where a task packs those of
several earlier tasks together. Rounds end when one task packed all that was
left, or when a round no longer saves sequences.
"""

import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.word_bpe import byte_characters
from roadflow.session import work_dir

SEQUENCE_LENGTH = 1024
#: A sequence with no more free places than this isn't packed again.
SPARE = 8
#: Items that one task packs in a later round.
ROUND_ITEMS = 100_000

#: What a packed sequence holds: for each piece doc_id, piece, start, length and checksum, eight bytes each.
FIELDS = 5
SEQUENCES = "sequence_id long, size int, done boolean, pieces binary"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer file, whose ids are also its merge ranks."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    marks = {t["content"]: t["id"] for t in stored["added_tokens"]}
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    ranks = {bytes(map(byte_of.__getitem__, text)): token for text, token in stored["model"]["vocab"].items() if text not in marks}
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=marks)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: all but the first are as long as a sequence."""
    first = (length - 1) % most + 1
    return [(0, first), *((start, most) for start in range(first, length, most))]


def best_fit(sizes: np.ndarray, most: int) -> list[list[int]]:
    """Item numbers by sequence: the largest item first, each into the fullest sequence that has room.

    Open sequences are kept by free places, and a bit set of the free places
    that occur finds the least that suffices.
    """
    sequences: list[list[int]] = []
    by_free: list[list[int]] = [[] for _ in range(most + 1)]
    free_bits = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := free_bits >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = by_free[free].pop()
            if not by_free[free]:
                free_bits ^= 1 << free
            sequences[chosen].append(item)
        else:
            free, chosen = most, len(sequences)
            sequences.append([item])
        if left := free - size:
            by_free[left].append(chosen)
            free_bits |= 1 << left
    return sequences


def _pack(sizes: list[int], contents: list[bytes], most: int, level: int):
    """Batches of the sequences that best fit makes of one task's items."""
    sizes = np.array(sizes, np.int64)
    task = TaskContext.get().partitionId()
    sequences = best_fit(sizes, most)
    for start in range(0, len(sequences), 10_000):
        part = sequences[start : start + 10_000]
        filled = np.array([sizes[items].sum() for items in part], np.int32)
        # unique: the round, the task and the place within the task
        ids = np.arange(start, start + len(part), dtype=np.int64) + (level << 58) + (task << 34)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(filled), pa.array(filled >= most - SPARE), pa.array([b"".join([contents[i] for i in items]) for items in part], pa.binary())],
            ["sequence_id", "size", "done", "pieces"],
        )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_token: int, sequence_length: int = SEQUENCE_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each document's tokens lie in sequences of at most sequence_length tokens.

    A document is the ids of its whole text and end_token; a null or empty text
    is end_token alone. Only a document longer than a sequence is cut, and only
    its first piece may be shorter than a sequence. Returns a row per piece:
    doc_id, piece (from 0), start (tokens of the document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), sequence_id
    and offset. Each sequence is filled from 0 without gaps. Repeated rows are
    packed as often as they occur, null ids are kept, and other columns of the
    input aren't read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "packing")

    def pack_texts(batches):
        encoding = load_byte_bpe(tokenizer_file)
        sizes, contents = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_token).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), sequence_length)):
                    checksum = zlib.crc32(ids[start : start + length].tobytes())
                    sizes.append(length)
                    contents.append(np.array([NULL_ID if doc_id is None else doc_id, piece, start, length, checksum], np.int64).tobytes())
        yield from _pack(sizes, contents, sequence_length, 0)

    def pack_sequences(level):
        def pack(batches):
            sizes, contents = [], []
            for batch in batches:
                sizes += batch.column(0).to_pylist()
                contents += batch.column(1).to_pylist()
            yield from _pack(sizes, contents, sequence_length, level)

        return pack

    docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(pack_texts, SEQUENCES).write.parquet(f"{folder}/0")
    level, finished, tasks, items = 0, [], 0, None
    while True:
        made = spark.read.schema(SEQUENCES).parquet(f"{folder}/{level}")
        under = made.filter(~F.col("done"))
        left, sequences = under.count(), made.count()
        if left < 2 or tasks == 1 or sequences == items:
            finished.append(made)
            break
        finished.append(made.filter("done"))
        level, items, tasks = level + 1, left, -(-left // ROUND_ITEMS)
        under.select("size", "pieces").repartition(tasks).mapInArrow(pack_sequences(level), SEQUENCES).write.parquet(f"{folder}/{level}")
    packed = finished[0]
    for more in finished[1:]:
        packed = packed.unionAll(more)
    return packed.select("sequence_id", "pieces").mapInArrow(_unpack, PACKED)


#: Stands for a null document id in packed pieces.
NULL_ID = -(1 << 63)


def _unpack(batches):
    for batch in batches:
        contents = batch.column(1).to_pylist()
        rows = np.frombuffer(b"".join(contents), np.int64).reshape(-1, FIELDS)
        counts = np.array([len(x) // (8 * FIELDS) for x in contents], np.int64)
        before = np.cumsum(rows[:, 3]) - rows[:, 3]
        firsts = np.cumsum(counts) - counts
        sequence = np.repeat(np.asarray(batch.column(0)), counts)
        offset = before - np.repeat(before[firsts], counts) if len(rows) else before
        columns = [pa.array(rows[:, 0], mask=rows[:, 0] == NULL_ID), pa.array(rows[:, 1].astype(np.int32)), *(pa.array(rows[:, i].copy()) for i in (2, 3, 4)), pa.array(sequence), pa.array(offset)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
