"""Quality scores of texts by gradient-boosted trees over document statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.labelled import learned_labels
from roadflow.llm.word_hashes import lower_case, slices, span_hashes, text_bytes, word_spans
from roadflow.session import work_dir

#: Labelled documents that the trees learn from at most, drawn by a hash of the id.
TRAINING_ROWS = 50_000
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
LEAST_WEIGHT, PENALTY = 2.0, 1.0

#: Shares of a text's bytes that lie in each set.
BYTE_SETS = {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": bytes(range(48, 58)), "other_script": bytes(range(128, 256)),
    "space": b" \t", "line_end": b"\n", "stop": b".,;:?", "shout": b"!", "bar": b"|", "symbol": b"#$%&*+<=>@\\^_`{}~/", "quote": b"\"'()[]-",
}
STATISTICS = (*BYTE_SETS, "log_bytes", "log_words", "word_length", "distinct_words", "commonest_word", "repeated_pairs", "longest_word", "distinct_lines", "words_a_line")


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text; all 0 for an empty one."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    out = np.zeros((len(size), len(STATISTICS)))
    kind = np.full(256, len(BYTE_SETS), np.uint8)
    for number, members in enumerate(BYTE_SETS.values()):
        kind[np.frombuffer(members, np.uint8)] = number
    kinds = kind[data]
    starts, ends, before = word_spans(data, offsets)
    lengths = ends - starts
    words = span_hashes(lower_case(data), starts, ends)
    line_starts, line_ends, lines_before = word_spans(data, offsets, b"\n")
    lines = span_hashes(data, line_starts, line_ends)
    for row in np.flatnonzero(size):
        out[row, : len(BYTE_SETS)] = np.bincount(kinds[offsets[row] : offsets[row + 1]], minlength=len(BYTE_SETS) + 1)[:-1] / size[row]
        own, own_lengths = words[before[row] : before[row + 1]], lengths[before[row] : before[row + 1]]
        own_lines = lines[lines_before[row] : lines_before[row + 1]]
        if len(own):
            _, times = np.unique(own, return_counts=True)
            distinct_lines = len(np.unique(own_lines))
            out[row, len(BYTE_SETS) :] = (
                np.log1p(size[row]), np.log1p(len(own)), own_lengths.mean(), len(times) / len(own), times.max() / len(own),
                (own[1:] == own[:-1]).mean() if len(own) > 1 else 0, np.log1p(own_lengths.max()), distinct_lines / len(own_lines), np.log1p(len(own) / len(own_lines)),
            )
    return out


class BoostedTrees:
    """Complete binary trees flattened into arrays, one row per tree and one column per node or leaf."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        """Fit trees one after another to the slope of the logistic loss, splitting at the edges of histogram bins."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)])
        inner = 2**DEPTH - 1
        self.feature = np.zeros((TREES, inner), np.int64)
        self.threshold = np.full((TREES, inner), np.inf)
        self.value = np.zeros((TREES, 2**DEPTH))
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(rows), self.start)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            slope, weight = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), np.int64)
            for level in range(DEPTH):
                width, first = 2**level, 2**level - 1
                best = np.zeros(width)
                for number, (column, own_edges) in enumerate(zip(binned, edges)):
                    if not len(own_edges):
                        continue
                    place = (node - first) * BINS + column
                    sums = [np.bincount(place, x, width * BINS).reshape(width, BINS).cumsum(axis=1) for x in (slope, weight)]
                    (left, left_weight), (all_slope, all_weight) = sums, (s[:, -1:] for s in sums)
                    right, right_weight = all_slope - left, all_weight - left_weight
                    gain = left**2 / (left_weight + PENALTY) + right**2 / (right_weight + PENALTY) - all_slope**2 / (all_weight + PENALTY)
                    gain[(left_weight < LEAST_WEIGHT) | (right_weight < LEAST_WEIGHT)] = 0
                    gain = gain[:, : len(own_edges)]
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), at] > best + 1e-9)
                    best[better] = gain[better, at[better]]
                    self.feature[tree, first + better] = number
                    self.threshold[tree, first + better] = own_edges[at[better]]
                node = 2 * node + 1 + (rows[np.arange(len(rows)), self.feature[tree, node]] > self.threshold[tree, node])
            leaf = node - inner
            self.value[tree] = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, weight, 2**DEPTH) + PENALTY)
            total += self.value[tree, leaf]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row: all rows descend a tree together, one comparison a level."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each whole text is good: doc_id and score (0 to 1), one row per input row.

    labels has the ids of some documents and a column of 0 and 1; fold 0 isn't
    learned from. Null and empty texts have statistics of 0 and get a score as
    all others. Without labels every score is 0. Repeated rows and null ids are
    kept and scored; other columns aren't read.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "quality")

    def measure(batches):
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([*statistics(batch.column(1))], pa.list_(pa.float64()))], ["doc_id", "statistics"])

    docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(measure, "doc_id long, statistics array<double>").write.parquet(f"{folder}/statistics")
    measured = spark.read.schema("doc_id long, statistics array<double>").parquet(f"{folder}/statistics")
    sample = measured.join(learned_labels(labels, label_column), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).toPandas()
    if sample.empty:
        return measured.select("doc_id", F.lit(0.0).alias("score"))
    trees = spark.sparkContext.broadcast(BoostedTrees(np.stack(sample.statistics), sample.label.to_numpy(float)))

    def score(batches):
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.value.score(rows))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
