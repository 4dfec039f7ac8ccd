"""Stored tables by name.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers always go through ``spark.read`` so that Catalyst can prune columns
and push filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession

ROAD_LINKS = "road_links"
SPEED_CSV = "speed_csv"
SPEED_HISTORY = "speed_history"
FEED_ROWS = "feed_rows"
GAME_SCHEDULE = "game_schedule"
FORECAST_MODELS = "forecast_models"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """The stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def road_links(self) -> DataFrame:
        return self.read(ROAD_LINKS)

    @property
    def speed_csv(self) -> DataFrame:
        return self.read(SPEED_CSV)

    @property
    def speed_history(self) -> DataFrame:
        return self.read(SPEED_HISTORY)

    @property
    def feed_rows(self) -> DataFrame:
        return self.read(FEED_ROWS)

    @property
    def game_schedule(self) -> DataFrame:
        return self.read(GAME_SCHEDULE)

    @property
    def forecast_models(self) -> DataFrame:
        return self.read(FORECAST_MODELS)
