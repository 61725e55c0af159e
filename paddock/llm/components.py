"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import new_workspace


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``links`` (a, b) as id and component, the smallest id that can be reached.

    Each round hangs all neighbours of a node on the smallest of them, first the larger
    neighbours and then the smaller ones, until nothing changes. The rounds grow with the
    logarithm of the longest path. Only nodes with links are in the result.
    """
    folder, size, turn = new_workspace(spark, "components"), None, 0
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        current.write.parquet(f"{folder}/{turn}")
        current, before, turn = spark.read.parquet(f"{folder}/{turn}"), size, turn + 1
        size = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if size == before:
            roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
