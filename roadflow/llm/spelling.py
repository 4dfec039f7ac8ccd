"""Grouping the spelling variants of words by one changed letter.

A word is described by how often it has the letters of each group. Words with
one letter inserted, deleted or replaced differ by at most one letter too many
and one too few, whatever the groups. A trie arranges words by the counts of
successive groups, and a depth-first search walks it with pairs of nodes that
have spent no more than that surplus and deficit. Only words in leaves that the
search reaches together are compared letter by letter.

The first groups also deal the words over tasks: a word is stored where its own
counts lead, and searches where counts within the same budget do.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.parts import blocks, paired_parts
from roadflow.llm.word_hashes import slices
from roadflow.session import work_dir

#: Runs of letters of the Latin alphabets, A-Z in lower case, as Latin-1 bytes.
SHORTEST_WORD = 5
WORD = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % SHORTEST_WORD)
LEAST_OCCURRENCES = 3
#: A variant's form is at least so many times as frequent.
FORM_FACTOR = 2

#: Levels of the trie. Letters that aren't named share the last one.
GROUPS = ("e", "t", "a", "n", "i", "o", "r", "h", "s", "d", "l", "u", "gw", "bcm", "fpvy")
LEVELS = len(GROUPS) + 1
#: Levels that deal words over tasks.
DEALT = 6
#: Words of a part of the trie that a task holds, twice at most.
PART = 50_000
#: Pairs of nodes or words that are compared at once.
PAIRS = 1 << 20

COUNTED = "word string, n long"
PLACED = "node binary, word string, n long, searches boolean"
NEAR = "word string, n_near long, near string, near_n long"


def letter_groups() -> np.ndarray:
    """The level of each Latin-1 byte."""
    level = np.full(256, LEVELS - 1, np.uint8)
    for number, letters in enumerate(GROUPS):
        level[np.frombuffer(letters.encode(), np.uint8)] = number
    return level


def group_counts(words: list[bytes]) -> np.ndarray:
    """How often each word has letters of each group, one row per word, up to 255."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    level = letter_groups()[np.frombuffer(b"".join(words), np.uint8)]
    return np.minimum(np.bincount(owner * LEVELS + level, minlength=len(words) * LEVELS), 255).reshape(-1, LEVELS).astype(np.uint8)


def _count(batches):
    """Occurrences of each word in a batch of texts."""
    for batch in slices(batches, 0):
        text = "\n".join(x or "" for x in batch.column(0).to_pylist()).encode("latin-1", "replace").lower()
        found = Counter(WORD.findall(text))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def _place(batches):
    """Each word at its own node, and as a search at greater nodes within the budget. Rows: word, n."""
    steps = np.eye(DEALT, dtype=np.int16)
    spent = np.concatenate([steps, -steps, (steps[:, None] - steps[None, :]).reshape(-1, DEALT)])
    spent = np.unique(spent, axis=0)
    # the first count that differs is greater there, so of two nodes only one is searched from the other
    spent = spent[[row[row != 0][:1].sum() > 0 for row in spent]]
    for batch in batches:
        if not batch.num_rows:
            continue
        own = group_counts([w.encode("latin-1") for w in batch.column(0).to_pylist()])[:, :DEALT].astype(np.int16)
        for step in (np.zeros(DEALT, np.int16), *spent):
            node = own + step
            there = np.flatnonzero(((node >= 0) & (node <= 255)).all(axis=1))
            keys = pa.array([row.tobytes() for row in node[there].astype(np.uint8)], pa.binary())
            rows = batch.take(pa.array(there))
            yield pa.RecordBatch.from_arrays([keys, *rows.columns, pa.array(np.full(len(there), step.any()))], ["node", "word", "n", "searches"])


def _products(first: np.ndarray, sizes: np.ndarray, other_first: np.ndarray, other_sizes: np.ndarray):
    """All pairs of a member of each range with one of the other range, and the number of the range."""
    total = sizes * other_sizes
    at = np.repeat(np.arange(len(total)), total)
    within = np.arange(len(at)) - np.repeat(np.cumsum(total) - total, total)
    return first[at] + within // other_sizes[at], other_first[at] + within % other_sizes[at], at


class CountTrie:
    """Words by the counts of successive letter groups. A level is an array of its nodes' first words."""

    def __init__(self, words: list[bytes]):
        counts = group_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        differs = np.logical_or.accumulate(counts[1:] != counts[:-1], axis=1)
        starts = [np.zeros(1, np.int64), *(np.append(0, np.flatnonzero(differs[:, level]) + 1) for level in range(LEVELS))]
        self.counts = [counts[own, level].astype(np.int16) for level, own in enumerate(starts[1:])]
        # the children of each node; those of the last level are words
        self.children = [np.searchsorted(below, np.append(own, len(words))) for own, below in zip(starts, [*starts[1:], np.arange(len(words))])]

    def candidates(self):
        """Pairs of words whose counts differ by at most one surplus and one deficit, each pair once."""
        root = np.zeros(1, np.int64)
        stack = [(0, root, root, root.astype(bool), root.astype(bool))]
        while stack:
            level, one, other, surplus, deficit = stack.pop()
            first = self.children[level]
            sizes, other_sizes = first[one + 1] - first[one], first[other + 1] - first[other]
            done = np.cumsum(sizes * other_sizes)
            if done[-1] > PAIRS and len(one) > 1:
                half = min(max(1, int(np.searchsorted(done, PAIRS))), len(one) - 1)
                stack += [(level, *(x[part] for x in (one, other, surplus, deficit))) for part in (slice(half, None), slice(half))]
                continue
            below, other_below, at = _products(first[one], sizes, first[other], other_sizes)
            if level == LEVELS:
                once = below != other_below if one is other else (one != other)[at] | (below < other_below)
                yield self.order[below[once]], self.order[other_below[once]]
                continue
            more = self.counts[level][other_below] - self.counts[level][below]
            surplus, deficit = surplus[at], deficit[at]
            kept = (np.abs(more) <= 1) & ~((more > 0) & surplus) & ~((more < 0) & deficit) & ((one != other)[at] | (below <= other_below))
            if kept.any():
                stack.append((level + 1, below[kept], other_below[kept], (surplus | (more > 0))[kept], (deficit | (more < 0))[kept]))


def differ_by_one(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced letter leads from a word to another one.

    letters has all words, each between its start and its end. Words of about
    one length differ by one letter if all but one lie in what they begin with
    alike and what they end with alike.
    """
    shorter = np.minimum((ends - starts)[one], (ends - starts)[other])
    longer = np.maximum((ends - starts)[one], (ends - starts)[other])
    alike = np.zeros(len(one), np.int64)
    for own, step in ((starts, 1), (ends - 1, -1)):
        left = np.arange(len(one))
        a, b, most = own[one], own[other], shorter
        depth = 0
        while len(left):
            same = (letters[a] == letters[b]) & (depth < most)
            left, a, b, most = left[same], a[same] + step, b[same] + step, most[same]
            inside = depth + 1 < most
            alike[left] += 1
            left, a, b, most = left[inside], a[inside], b[inside], most[inside]
            depth += 1
    return (longer - shorter <= 1) & (alike >= longer - 1)


def _near(batches):
    """For each word of a block its near words there: their number and the most frequent. Columns: node, low, high, side, word, n, searches."""
    for table in blocks(batches, 3):
        texts, n = table["word"].to_pylist(), table["n"].to_numpy()
        side, searches = table["side"].to_numpy(), table["searches"].to_numpy()
        words = [w.encode("latin-1") for w in texts]
        ends = np.cumsum([len(w) for w in words])
        starts, letters = ends - [len(w) for w in words], np.frombuffer(b"".join(words), np.uint8)
        preferred = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
        rank = np.argsort(preferred)
        near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
        for one, other in CountTrie(words).candidates():
            # of a block of two parts only pairs across count, and two searches meet at another node
            met = ~(searches[one] & searches[other]) & ((side[one] == 0) | (side[one] != side[other]))
            one, other = one[met], other[met]
            found = differ_by_one(letters, starts, ends, one, other)
            one, other = one[found], other[found]
            for a, b in ((one, other), (other, one)):
                near += np.bincount(a, minlength=len(words))
                np.minimum.at(best, a, rank[b])
        some = np.flatnonzero(near)
        form = preferred[best[some]]
        columns = [pa.array([texts[i] for i in some], pa.string()), pa.array(near[some]), pa.array([texts[i] for i in form], pa.string()), pa.array(n[form])]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near", "near_n"])


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """Where the forms of each word end. forms: word, form. Each pass doubles the steps taken, and is written under folder."""
    spark = forms.sparkSession
    current, passes = forms.toDF("word", "root"), 0
    while True:
        current.write.parquet(f"{folder}/{passes}")
        current = spark.read.parquet(f"{folder}/{passes}")
        further = current.toDF("root", "further")
        if current.join(further, "root", "left_semi").isEmpty():
            return current
        current = current.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        passes += 1


def spelling_variants(docs: DataFrame, text_column: str = "text", least: int = LEAST_OCCURRENCES) -> DataFrame:
    """The words of all texts, each with the form that it is likely a variant of.

    Words are runs of at least SHORTEST_WORD Latin letters, with A-Z in lower
    case, that occur at least least times. Two are near if they differ by one
    inserted, deleted or replaced letter. A word's form is its most frequent
    near word (the first in order on ties), if that is at least FORM_FACTOR
    times as frequent. Returns word, form, root (where forms lead from the word,
    itself if it has none), n (occurrences), n_near (near words) and form_n.

    Null and empty texts have no words, repeated rows count as often as they
    occur, and other columns aren't read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "spelling")
    counted = docs.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(_count, COUNTED)
    counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).write.parquet(f"{folder}/words")
    words = spark.read.schema(COUNTED).parquet(f"{folder}/words")

    words.mapInArrow(_place, PLACED).write.parquet(f"{folder}/placed")
    placed = spark.read.schema(PLACED).parquet(f"{folder}/placed")
    found = paired_parts(placed, ["node"], "word", PART).mapInArrow(_near, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = words.join(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "word", "left")
    is_form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    roots = last_forms(near.filter("form is not null").select("word", "form"), f"{folder}/roots")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
