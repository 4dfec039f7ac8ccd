"""Removing lines that many documents share.

Line keys are kept in sorted runs by level. Documents come in batches, the
largest ids first. Each batch is merge-joined with the runs: keys that a run
has are repeats, and keys that none has become a new run. As soon as a level
has several runs, they are merged into one of the next level. Since a key
enters the runs with the largest document that holds it, the repeats are just
the lines to drop once enough documents share them.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.joins import having_keys
from roadflow.session import work_dir

BLANKS = " \t\n\v\f\r"
SHORTEST_LINE = 40
LEAST_DOCUMENTS = 5
BATCHES = 4
#: Runs of a level that are merged into one of the next.
RUNS_PER_LEVEL = 2

LINE_KEYS = "doc_id long, key binary"
KEPT = "doc_id long, text string, n_lines long, n_dropped long"


def line_key(line: str, shortest: int) -> bytes | None:
    """A 128-bit hash of the line without blanks at its ends, A-Z in lower case; none for a short line."""
    stripped = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(stripped.encode("utf-8", "surrogatepass").lower()) if len(stripped) >= shortest else None


class SortedRuns:
    """Line keys seen so far, in sorted runs by level under a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def keys(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key binary").parquet(*paths)

    def _write(self, keys: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        keys.repartition("key").sortWithinPartitions("key").write.parquet(path)
        return path

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of distinct (doc_id, key); returns those of keys that a larger document has.

        Every document of the batch must have a smaller id than those of earlier batches.
        """
        holders = lines.groupBy("key").agg(F.max("doc_id").alias("holder"), F.count(F.lit(1)).alias("documents"))
        runs = [path for level in self.levels for path in level]
        if runs:
            holders = holders.join(self.keys(runs).withColumn("known", F.lit(True)), "key", "left")
        else:
            holders = holders.withColumn("known", F.lit(None).cast("boolean"))
        path = f"{self.folder}/keys-{self.written}"
        holders.write.parquet(path)
        holders = self.spark.read.parquet(path)
        self.levels[0].append(self._write(holders.filter("known is null").select("key")))
        self.compact()
        shared = holders.filter("known or documents > 1")
        return lines.join(shared, "key").filter("known or doc_id < holder").select("doc_id", "key")

    def compact(self) -> None:
        """Merge the runs of each level that has enough of them."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= RUNS_PER_LEVEL:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self.keys(runs)))
                self.levels[level] = []


def repeated_lines(docs: DataFrame, shortest: int = SHORTEST_LINE, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """The (doc_id, key) of lines to drop: shared by enough documents, and held by a larger one. docs: doc_id, text."""
    spark = docs.sparkSession
    folder = work_dir(spark, "line-dedup")

    def hash_lines(parts):
        for batch in parts:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(line, shortest) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    docs.filter("doc_id is not null").mapInArrow(hash_lines, LINE_KEYS).write.parquet(f"{folder}/lines")
    lines = spark.read.schema(LINE_KEYS).parquet(f"{folder}/lines")
    bounds = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    bounds = sorted({int(b) for b in bounds}, reverse=True)
    runs = SortedRuns(spark, folder)
    repeats = None
    for least, below in zip([*bounds, None], [None, *bounds]):
        batch = lines
        if least is not None:
            batch = batch.filter(F.col("doc_id") >= least)
        if below is not None:
            batch = batch.filter(F.col("doc_id") < below)
        found = runs.add(batch.distinct())
        repeats = found if repeats is None else repeats.unionAll(found)
    repeats.write.parquet(f"{folder}/repeats")
    repeats = spark.read.parquet(f"{folder}/repeats")
    repeats.groupBy("key").count().filter(F.col("count") >= least_documents - 1).write.parquet(f"{folder}/often")
    return having_keys(repeats, spark.read.parquet(f"{folder}/often"))


def _with_drops(docs: DataFrame, id_column: str, text_column: str, shortest: int, least_documents: int, batches: int) -> DataFrame:
    """The documents and, in a last column, the keys of the lines that each is to lose."""
    texts = docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text")
    name = "_" * (1 + max(map(len, docs.columns)))  # longer than any other, so it can't clash
    drops = repeated_lines(texts, shortest, least_documents, batches).groupBy("doc_id").agg(F.collect_set("key").alias(name)).withColumnRenamed("doc_id", "_holder")
    return docs.join(drops, docs[id_column] == drops["_holder"], "left").select(*(docs[c] for c in docs.columns), drops[name])


def keep_lines(text: str | None, drops: list[bytes] | None, shortest: int) -> tuple[list[str], int]:
    """The lines of a text that aren't to be dropped, and the number of all."""
    lines = (text or "").split("\n")
    gone = {*(drops or ())}
    return [x for x in lines if line_key(x, shortest) not in gone] if gone else lines, len(lines)


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST_LINE, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the lines that at least least_documents documents share; the largest id keeps them.

    Lines are compared by line_key; shorter ones always stay. Returns doc_id,
    text (the lines that stay, joined), n_lines (before) and n_dropped, one row
    per input row. A null text counts as one empty line. Rows with the same id
    are one document. Rows without an id keep all their lines and count for
    none. Other columns of the input aren't read.
    """
    docs = docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text")

    def keep(parts):
        for batch in parts:
            kept = [keep_lines(text.as_py(), drops.as_py(), shortest) for text, drops in zip(batch.column(1), batch.column(2))]
            texts, before, dropped = ["\n".join(x) for x, _ in kept], [n for _, n in kept], [n - len(x) for x, n in kept]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    return _with_drops(docs, "doc_id", "text", shortest, least_documents, batches).mapInArrow(keep, KEPT)


def remove_repeated_lines(docs: DataFrame, shortest: int = SHORTEST_LINE, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns, with the same lines gone from the texts.

    A null text stays null, rows that repeat an id lose the same lines, and an empty table gives no rows.
    """
    at = docs.columns.index(text_column)

    def clean(parts):
        for batch in parts:
            texts = [None if text is None else "\n".join(keep_lines(text, drops, shortest)[0]) for text, drops in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            kept = batch.select(range(batch.num_columns - 1))
            yield kept.set_column(at, kept.schema.field(at), pa.array(texts, kept.schema.field(at).type))

    return _with_drops(docs, id_column, text_column, shortest, least_documents, batches).mapInArrow(clean, docs.schema)
