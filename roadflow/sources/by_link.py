"""The reading history laid out by link.

Readings are dealt into buckets by link and sorted by time within them. Spark
knows the layout from the table's definition: a query of one link opens one
bucket, and whatever is grouped or joined by link needs no shuffle.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

BUCKETS = 64
COLUMNS = "id_measurement BIGINT, link_id BIGINT, speed DOUBLE, travel_time INT, measurement_date TIMESTAMP_NTZ"


class LinkTable:
    """A history by link under a path. Later sessions open it by the same path and number of buckets."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.name = f"history_by_link_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({COLUMNS}) USING parquet "
            f"CLUSTERED BY (link_id) SORTED BY (link_id, measurement_date) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )

    def append(self, readings: DataFrame) -> "LinkTable":
        """Add readings. They are gathered by link first, so a bucket gets few files; those of a very busy link are dealt over several tasks."""
        readings.select(*self.spark.table(self.name).columns).hint("rebalance", "link_id").write.insertInto(self.name)
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def spread(self) -> DataFrame:
        """The same readings without the layout: files of a bucket may go to several tasks.

        For groupings by link where a few links hold a large part of all readings.
        """
        location = self.spark.sql(f"DESCRIBE FORMATTED {self.name}").filter("col_name = 'Location'").first()["data_type"]
        return self.spark.read.schema(COLUMNS).parquet(location)
