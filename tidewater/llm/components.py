"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources import storage


def _stars(edges: DataFrame) -> DataFrame:
    """Hangs every node's larger neighbours, then its smaller ones, on its smallest neighbour."""
    least = F.min("b").over(Window.partitionBy("a"))
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = both.withColumn("m", F.least(least, "a")).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return large.withColumn("m", least).select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` with an edge reaches, but for the roots themselves.

    ``edges`` has two columns of one orderable type, in either direction; loops and
    repeats do no harm. Rounds of large and small stars run until nothing changes, each
    written to the shared checkpoint folder, so that a lost executor costs one round.
    """
    spark, folder = edges.sparkSession, storage.shared_work_dir(edges.sparkSession, "components")
    a, b = edges.columns
    edges, seen, turn = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct(), None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges, seen, turn = _stars(edges), state, turn + 1
