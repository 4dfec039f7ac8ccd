"""Hashes of all words of a batch of texts, without a Python object for each word."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that are hashed at once; a longer word is taken whole.
CHUNK = 1 << 20
#: Bytes of text that a task works on at once. Its arrays take some twelve times as much.
TEXT_BYTES = 1 << 21
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = bytes([32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * FACTOR)


@lru_cache(maxsize=4)
def powers(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def slices(batches, column: int, most: int = TEXT_BYTES):
    """The same rows in batches of at most so many bytes of text in a column; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column one text after another, and where each text starts and ends."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, other bytes as they are."""
    return data | ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that aren't separators, and the number of runs before each text and after all."""
    apart = np.zeros(256, bool)
    apart[np.frombuffer(separators, np.uint8)] = True
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(apart[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]  # a word ends and the next begins where texts meet
    starts[joined] = True
    ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each span, from differences of running sums. Spans are in order and don't overlap. numbers: one for each value of data."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        size = int(ends[high - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        room = max(CHUNK, size) + 1
        np.cumsum(numbers[data[base : base + size]] * powers(int(FACTOR), room)[:size], out=sums[1:])
        first, last = starts[low:high] - base, ends[low:high] - base
        out[low:high] = (sums[last] - sums[first]) * powers(int(INVERSE), room)[first]
        low = high
    return mix(out)
