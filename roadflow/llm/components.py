"""Connected components of a graph too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES = "a long, b long"


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each linked id reaches: columns id and component_id.

    edges has two id columns; loops and nulls link nothing, and ids without a
    link have no row. Each pass ties every node's larger neighbours to the
    smallest one, then every node and its smaller neighbours. Passes are written
    under folder, and end when one changes nothing: then every tree is a star.
    """
    spark = edges.sparkSession
    one, other = edges.columns
    current = edges.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).filter(f"`{one}` != `{other}`").distinct()
    passes, before = 0, None
    while True:
        current.write.parquet(f"{folder}/{passes}")
        current = spark.read.schema(EDGES).parquet(f"{folder}/{passes}")
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(current.select("b", "b").distinct())
        passes, before = passes + 1, state
        both = current.unionAll(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = current.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("root").alias("b")).distinct()
        roots = larger.groupBy("a").agg(F.min("b").alias("root"))
        tied = larger.join(roots, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        current = tied.filter("a != b").distinct()
