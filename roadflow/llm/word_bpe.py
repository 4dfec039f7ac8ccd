"""Byte-pair encoding and decoding of whole texts, with word ends marked.

The merge loop keeps the symbols of a word in a doubly linked list and the
mergeable neighbours in a priority queue ordered by merge rank. A queue entry
whose neighbours have changed since it was added is stale and is skipped, so a
word of n symbols costs O(n log n).
"""

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

ENCODED = "doc_id long, ids array<int>, decoded string"

#: Words that a task remembers the ids of. It starts afresh when it has so many.
REMEMBERED_WORDS = 600_000
#: Documents sent back to Spark at once.
SLICE = 256

PIECES = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{L}++|\p{N}|[^\s\p{L}\p{N}]++")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge neighbouring symbols in place, the lowest rank first and the leftmost on ties."""
    size = len(symbols)
    after = [*range(1, size + 1)]
    before = [*range(-1, size - 1)]
    rank_of = ranks.get
    queue = [(rank, at) for at, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
    heapify(queue)
    while queue:
        rank, left = heappop(queue)
        right = after[left]
        if right == size or rank_of((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = None
        after[left] = right = after[right]
        if right < size:
            before[right] = left
            if (new := rank_of((merged, symbols[right]))) is not None:
                heappush(queue, (new, left))
        if (prior := before[left]) >= 0 and (new := rank_of((symbols[prior], merged))) is not None:
            heappush(queue, (new, prior))
    return [s for s in symbols if s is not None]


class KnownWords(dict):
    """Ids by word, found at the first use."""

    def __init__(self, bpe: "WordBpe"):
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self.bpe.word_ids(word)
        return found


class WordBpe:
    """A tokenizer file's vocabulary and merges: lower-cased words, each ending in a marked symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.vocabulary = model["vocab"]
        self.word_end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.marks = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.strings = [""] * (1 + max([*self.vocabulary.values(), *self.marks.values()]))
        for text, token in [*self.vocabulary.items(), *self.marks.items()]:
            self.strings[token] = text
        self.characters = byte_characters()
        self.any_mark = re.compile("|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))) or "(?!)")
        self.known = KnownWords(self)

    def word_ids(self, word: str) -> bytes:
        symbols = [*map(self.characters.__getitem__, word.encode("utf-8", "surrogatepass"))]
        symbols[-1] += self.word_end
        return array("i", map(self.vocabulary.__getitem__, merge_symbols(symbols, self.ranks))).tobytes()

    def plain_ids(self, text: str) -> bytes:
        """Ids of text without marks. Each character is lower-cased by itself, so a final sigma is an ordinary one."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, PIECES.findall(text.lower())))

    def encode(self, text: str) -> np.ndarray:
        parts, end = [], 0
        for mark in self.any_mark.finditer(text):
            parts += [self.plain_ids(text[end : mark.start()]), np.int32(self.marks[mark[0]]).tobytes()]
            end = mark.end()
        parts.append(self.plain_ids(text[end:] if end else text))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings one after another, with a space between, as this kind of file asks for."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of each whole text, and the text that they decode to.

    One row per input row, in columns doc_id, ids and decoded; other columns of
    the input aren't read. A null or empty text has no ids and decodes to an
    empty text. Repeated rows and null ids are kept as they are. tokenizer_file
    must be readable under the same path on every executor.
    """

    def encode(batches):
        bpe = load_word_bpe(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                ids = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                decoded = pa.array([bpe.decode(x) for x in ids], pa.string())
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(encode, ENCODED)
