"""Exact order statistics of a column, without sorting or holding all its values in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20


def value_at(df: DataFrame, column: str, share: float, block: int = BLOCK) -> int | None:
    """The distinct integer in ``column`` that has ``share`` of all distinct ones, rounded down, below it.

    Counts per block of values tell which block holds it and how many lie in earlier blocks;
    only that block is sorted. Nulls don't count. None if no value has that many below it.
    """
    values = df.select(F.col(column).alias("value")).where(F.col(column).isNotNull()).distinct()
    counts = values.groupBy(F.floor(F.col("value") / block).alias("block")).agg(F.count("value").alias("n"))
    upto = F.sum("n").over(Window.orderBy("block"))
    total = F.sum("n").over(Window.partitionBy())
    placed = counts.select("block", (upto - F.col("n")).alias("before"), upto.alias("upto"), F.floor(total * F.lit(share)).alias("rank"))
    found = placed.where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("upto"))).first()
    if found is None:
        return None
    inside = values.where(F.floor(F.col("value") / block) == found["block"])
    return inside.orderBy("value").offset(found["rank"] - found["before"]).first()["value"]
