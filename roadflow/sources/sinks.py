"""Writers: history appends, JSON-lines feeds, snapshots and keyed tables.

Writers put each run or micro-batch in its own folder where a retry must not
duplicate data: a retried write replaces its own folder and nothing else.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list | None = None, mode: str = "overwrite") -> str:
    """Write a Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_history(readings: DataFrame, target: str, partition_by_date: bool = True) -> str:
    """Append clean readings to a Parquet history, partitioned by reading date.

    Date partitions let time-range predicates of later jobs skip whole
    folders, not only row groups. Rows are first gathered by date, so a date
    gets few files; a date with very many rows is still split over tasks.
    """
    if not partition_by_date:
        return write_table(readings, target, mode="append")
    dated = readings.withColumn("reading_date", F.to_date("measurement_date")).hint("rebalance", "reading_date")
    return write_table(dated, target, ["reading_date"], mode="append")


def write_feed_json(df: DataFrame, target: str, by_link: bool = True) -> str:
    """Write readings as JSON-lines files, one folder per link when ``by_link``.

    Every write job names its files with a fresh job id, so names are never
    reused between runs. Rows are first gathered by link, so a link gets few
    files; a link with very many rows is still split over tasks.
    """
    writer = (df.hint("rebalance", "link_id") if by_link else df).write.mode("append").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if by_link:
        writer = writer.partitionBy("link_id")
    writer.json(target)
    return target


def to_records(df: DataFrame) -> DataFrame:
    """Each row as one JSON object text, the form a web client takes; missing values are written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))


def links_for_database(links: DataFrame) -> DataFrame:
    """The link dimension with its vertex array as JSON text, for a store without array columns."""
    return links.withColumn("points", F.to_json("points"))


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def complete_batches(spark: SparkSession, root: str, prefix: str = "batch_id=") -> list[int]:
    """Batch numbers under ``root`` whose write finished (their _SUCCESS marker exists)."""
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name[len(prefix):]))
    return sorted(done)


class SnapshotTable:
    """A table replaced as a whole by each write; readers never see half a snapshot.

    Snapshot N goes to ``<root>/batch_id=N``. Readers take the newest batch
    whose write committed. Rewriting batch N (a retried micro-batch) replaces
    only that folder, so retries are idempotent. A running writer removes its
    own older snapshots, but for the last ``keep`` that readers may still use.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self.written: list[str] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch_id={batch_id}"
        new = not path_exists(self.spark, path)
        df.write.mode("overwrite").parquet(path)
        if new:
            self.written.append(path)
        while len(self.written) > self.keep:
            fs, oldest = hadoop_fs(self.spark, self.written.pop(0))
            fs.delete(oldest, True)

    def latest_batch(self) -> int | None:
        """The newest committed snapshot; older ones are looked at only if newer ones are unfinished."""
        fs, root = hadoop_fs(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        batches = sorted((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), reverse=True)
        return next((b for b in batches if path_exists(self.spark, f"{self.root}/batch_id={b}/_SUCCESS")), None)

    def read(self, schema=None) -> DataFrame:
        latest = self.latest_batch()
        if latest is None:
            if schema is None:
                raise FileNotFoundError(f"no snapshot written under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/batch_id={latest}")
