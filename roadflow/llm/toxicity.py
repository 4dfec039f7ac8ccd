"""Toxicity scores from class-conditional Kneser-Ney models.

A word is written as a chain: its first four bytes, its first six, all of it.
Each class has a model of every link given the one before, in which a link
counts once for each context (document and previous word) that it follows. An
absolute discount is taken from each count and given to a model that both
classes share, which counts the classes that have a link, not its occurrences.
So an expression that one class has hardly seen says little, and one that is
common in one class and absent from the other says much. Texts are scored by the mean over their
words of the difference between the classes' log-likelihoods.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm import joins
from roadflow.llm.joins import if_small, with_keys
from roadflow.llm.labelled import fold, learned_labels
from roadflow.llm.word_hashes import lower_case, mix, slices, span_hashes, text_bytes, word_spans
from roadflow.session import work_dir

#: Bytes of a word in each link of its chain; 0 stands for the whole word.
LINKS = (4, 6, 0)
#: A text's features are the means over its words of what their differences exceed these levels by; the last is the plain mean.
LEVELS = (1.0, 2.0, 3.0, 4.0)
#: Fold that tells how likely the scores are that the folds before it lead to; after that it is counted, too.
CALIBRATION_FOLD = 4
#: Labelled documents from which the last step, a logistic regression on five numbers, learns at most.
CALIBRATION_ROWS = 50_000

NOT_IN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
#: The links of a chain, each after the one that it follows; all first links follow 0.
CHAIN = ("root", "link0", "link1", "link2")
#: Contexts by class, in the folds before the calibration fold and in it.
COUNTS = "link0 long, link1 long, link2 long, toxic long, ordinary long, late_toxic long, late_ordinary long"


def chains(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words a hash of each link, a hash of the word with the one before it, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    data = lower_case(data)
    starts, ends, before = word_spans(data, offsets, NOT_IN_WORDS)
    hashes = [span_hashes(data, starts, np.minimum(ends, starts + size) if size else ends) for size in LINKS]
    previous = np.roll(hashes[-1], 1)
    previous[before[:-1][before[:-1] < len(previous)]] = 0
    return np.stack(hashes).view(np.int64), mix(previous) ^ hashes[-1], before


def _count(batches):
    """Contexts of each word in a batch of documents, by class. Rows: label (2 more in the calibration fold), text."""
    for batch in slices(batches, 1):
        links, contexts, before = chains(batch.column(1))
        own = [first + np.unique(contexts[first:last], return_index=True)[1] for first, last in zip(before, before[1:])]
        labels = np.repeat(batch.column(0).to_numpy(), [len(x) for x in own])
        links = links[:, np.concatenate(own)]
        _, first, word = np.unique(links[-1], return_index=True, return_inverse=True)
        counts = [np.bincount(word[labels == label], minlength=len(first)) for label in (1, 0, 3, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*links[:, first], *counts)], [*CHAIN[1:], "toxic", "ordinary", "late_toxic", "late_ordinary"])


def chain_values(words: DataFrame) -> DataFrame:
    """Toxic less ordinary log-likelihood of the words that have a chain's links and no further known one.

    words has the links of each word and its contexts by class: toxic and
    ordinary. The result has the number of links, the last of them and the value.
    """
    words = words.filter("toxic + ordinary > 0").withColumn("root", F.lit(0).cast("long"))
    above = words.sparkSession.range(1).select(F.col("id").alias("root"), F.lit(0.0).alias("reached"))
    classes, values = ("toxic", "ordinary"), []
    for size, (parent, own) in enumerate(zip(CHAIN, CHAIN[1:])):
        links = words.groupBy(parent, own).agg(*(F.sum(c).alias(c) for c in classes))
        links = links.withColumn("classes", sum(F.sign(c) for c in classes))
        seen = links.agg(*(F.count_if(F.col(c) == n).alias(f"{c}{n}") for c in classes for n in (1, 2))).first()
        discount = {c: (seen[f"{c}1"] + 0.5) / (seen[f"{c}1"] + 2 * seen[f"{c}2"] + 1) for c in classes}
        totals = [F.sum(c).alias(f"{c}_total") for c in classes] + [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes]
        groups = links.groupBy(parent).agg(F.sum("classes").alias("all_classes"), *totals).join(above, parent)
        for c in classes:
            left = F.when(F.col(f"{c}_total") > 0, discount[c] * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0)
            groups = groups.withColumn(f"{c}_left", left)
        values.append(groups.select(F.lit(size).alias("size"), F.col(parent).alias("link"), (F.col("reached") + F.log(F.col("toxic_left") / F.col("ordinary_left"))).alias("value")))
        toxic, ordinary = (
            F.greatest(F.col(c) - discount[c], F.lit(0.0)) / F.greatest(f"{c}_total", F.lit(1)) + F.col(f"{c}_left") * F.col("classes") / F.col("all_classes")
            for c in classes
        )
        above = links.join(if_small(groups), parent).select(own, (F.col("reached") + F.log(toxic / ordinary)).alias("reached"))
    values.append(above.select(F.lit(len(LINKS)), *above.columns))
    return reduce(DataFrame.unionAll, values).select(F.col("size").cast("byte"), "link", F.col("value").cast("float"))


class ChainModel:
    """The values of all known chains, in 12 bytes each."""

    def __init__(self, values: pa.Table):
        """values: the rows of chain_values."""
        sizes, links, differences = (values[c].to_numpy() for c in ("size", "link", "value"))
        self.unknown = differences[sizes == 0].sum()
        self.known = []
        for size in range(1, len(LINKS) + 1):
            own, value = links[sizes == size], differences[sizes == size]
            order = np.argsort(own)
            self.known.append((own[order], value[order]))

    def differences(self, links: np.ndarray) -> np.ndarray:
        """Toxic less ordinary log-likelihood of each word, by the longest chain of its links that is known."""
        out = np.full(links.shape[1], self.unknown, np.float32)
        for (known, values), own in zip(self.known, links):
            if len(known):
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                out = np.where(known[at] == own, values[at], out)
        return out

    def features(self, texts: pa.Array) -> np.ndarray:
        """Length-normalised differences of each text; all 0 for one without words."""
        links, _, before = chains(texts)
        _, first, word = np.unique(links[-1], return_index=True, return_inverse=True)
        difference = self.differences(links[:, first])[word]
        sums = [np.concatenate([[0], np.cumsum(np.maximum(difference - level, 0), dtype=float)]) for level in LEVELS]
        sums.append(np.concatenate([[0], np.cumsum(difference, dtype=float)]))
        words = np.maximum(before[1:] - before[:-1], 1)
        return np.stack([(s[before[1:]] - s[before[:-1]]) / words for s in sums], axis=1)


def _uses(batches):
    """How often each document has each word. Rows: row, doc_id, text; one without words makes a row without links."""
    for batch in slices(batches, 2):
        links, _, before = chains(batch.column(2))
        document = np.repeat(np.arange(batch.num_rows), np.diff(before))
        order = np.lexsort((links[-1], document))
        document, links = document[order], links[:, order]
        new = np.ones(len(order), bool)
        new[1:] = (document[1:] != document[:-1]) | (links[-1, 1:] != links[-1, :-1])
        first = np.flatnonzero(new)
        silent = np.flatnonzero(np.diff(before) == 0)
        rows = batch.select([0, 1]).take(pa.array(np.concatenate([document[first], silent])))
        none = pa.nulls(len(silent), pa.int64())
        words = [pa.concat_arrays([pa.array(x), none]) for x in links[:, first]]
        times = np.concatenate([np.diff(np.append(first, len(order))), np.zeros(len(silent), np.int64)])
        yield pa.RecordBatch.from_arrays([*rows.columns, *words, pa.array(times)], ["row", "doc_id", *CHAIN[1:], "n"])


def joined_features(texts: DataFrame, values: DataFrame, names: list[str], folder: str) -> DataFrame:
    """The features of ChainModel for a model of any size: words are looked up by joins. values: stored rows of chain_values."""
    spark = texts.sparkSession
    texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(_uses, f"row long, doc_id long, {', '.join(f'{c} long' for c in CHAIN[1:])}, n long").write.parquet(f"{folder}/uses")
    uses = spark.read.parquet(f"{folder}/uses")
    unknown = values.filter("size = 0").agg(F.sum("value")).first()[0] or 0.0
    words = uses.filter("link2 is not null").groupBy(*CHAIN[1:]).agg(F.count("*").alias("count"))
    for size, link in enumerate(CHAIN[1:], 1):
        words = words.join(values.filter(F.col("size") == size).select(F.col("link").alias(link), F.col("value").alias(f"value{size}")), link, "left")
    known = F.coalesce(*(f"value{size}" for size in range(len(LINKS), 0, -1)), F.lit(unknown)).cast("double")
    words.select("link2", "count", known.alias("difference")).write.parquet(f"{folder}/differences")
    found = with_keys(uses.select("row", "doc_id", "link2", "n"), spark.read.parquet(f"{folder}/differences"), "link2")
    difference = F.coalesce("difference", F.lit(0.0))
    sums = [F.sum(F.col("n") * F.greatest(difference - level, F.lit(0.0))) for level in LEVELS] + [F.sum(F.col("n") * difference)]
    return found.groupBy("row", "doc_id").agg(*((s / F.greatest(F.sum("n"), F.lit(1))).alias(name) for s, name in zip(sums, names))).drop("row")


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights and, last, the intercept, by Newton's steps on standardised features."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    design = np.column_stack([(features - centre) / scale, np.ones(len(features))])
    weights, keep = np.zeros(design.shape[1]), np.eye(design.shape[1]) * penalty
    keep[-1, -1] = 1e-3
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (labels - chance) - keep @ weights
        weights += np.linalg.solve((design * (chance * (1 - chance))[:, None]).T @ design + keep, slope)
    out = np.append(weights[:-1] / scale, weights[-1])
    out[-1] -= out[:-1] @ centre
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, label_column: str = "toxic", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each whole text is toxic: doc_id and score (0 to 1), one row per input row.

    labels has the ids of some documents and a column of 0 and 1; only folds 1 to
    4 are learned from. Equal texts of a class are counted once. Null and empty
    texts are scored as texts without words. Where the labels lack one of the
    classes, every score is 0. Repeated rows and null ids are kept and scored;
    other columns aren't read.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "toxicity")
    docs = docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text")
    learned = learned_labels(labels, label_column)

    late = fold("doc_id") == CALIBRATION_FOLD
    first = docs.join(learned, "doc_id").groupBy("label", F.xxhash64("text").alias("text_hash")).agg(F.min(F.struct(late.alias("late"), "doc_id")).alias("first"))
    first.select("first.doc_id", (F.col("label") + 2 * F.col("first.late").cast("int")).alias("label")).write.parquet(f"{folder}/counted")
    first = if_small(spark.read.parquet(f"{folder}/counted"))
    counts = docs.join(first, "doc_id").select("label", "text").mapInArrow(_count, COUNTS)
    classes = ("toxic", "ordinary", "late_toxic", "late_ordinary")
    counts.groupBy(*CHAIN[1:]).agg(*(F.sum(c).alias(c) for c in classes)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    names = [f"f{i}" for i in range(len(LEVELS) + 1)]

    def measured(texts, words, step):
        chain_values(words).write.parquet(f"{folder}/{step}/values")
        values = spark.read.parquet(f"{folder}/{step}/values")
        if values.count() > joins.BROADCAST_ROWS:
            return joined_features(texts, values, names, f"{folder}/{step}")
        model = spark.sparkContext.broadcast(ChainModel(values.toArrow()))

        def measure(batches):
            for batch in slices(batches, 1):
                columns = model.value.features(batch.column(1)).T
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in columns)], ["doc_id", *names])

        return texts.mapInArrow(measure, "doc_id long, " + ", ".join(f"{n} double" for n in names))

    calibrating = learned.filter(late)
    sample = measured(docs.join(calibrating.select("doc_id"), "doc_id"), words, "calibration").join(calibrating, "doc_id")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS).toPandas()
    if sample.label.nunique() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    words = words.select(*CHAIN[1:], *((F.col(c) + F.col(f"late_{c}")).alias(c) for c in classes[:2]))
    measured(docs, words, "scoring").write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    weights = fit_logistic(sample[names].to_numpy(), sample.label.to_numpy())
    total = sum((F.col(n) * float(w) for n, w in zip(names, weights)), F.lit(float(weights[-1])))
    return features.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
