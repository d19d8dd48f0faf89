"""Which records a stream has handled, kept as ranges of ``seq``.

Records mostly arrive in order, so the values of many batches make up a few long ranges.
Ranges end at the edges of blocks of ``seq``, so that blocks can be merged and searched
in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16


def _block(seq: str):
    return F.floor(F.col(seq) / BLOCK)


def seq_ranges(records: DataFrame) -> DataFrame:
    """The ``seq`` values of ``records`` as ranges: ``block``, ``first`` and ``last``."""
    single = records.where(F.col("seq").isNotNull()).select(_block("seq").alias("block"), F.col("seq").alias("first")).distinct()
    run = F.col("first") - F.row_number().over(Window.partitionBy("block").orderBy("first"))
    return single.withColumn("run", run).groupBy("block", "run").agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("run")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Joins ranges that overlap or follow each other."""
    in_order = Window.partitionBy("block").orderBy("first", "last")
    begins = F.coalesce(F.col("first") > F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True))
    numbered = ranges.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return numbered.groupBy("block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def not_handled(batch: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose ``seq`` lies in none of the ranges; rows without one all stay."""
    if ranges is None:
        return batch
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    near = ranges.where((F.col("first") <= F.lit(high)) & (F.col("last") >= F.lit(low)))
    inside = (_block("seq") == F.col("block")) & F.col("seq").between(F.col("first"), F.col("last"))
    return batch.join(near, inside, "left_anti")
