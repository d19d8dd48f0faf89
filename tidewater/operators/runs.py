"""Numbers the runs of a log, each beginning where a rising value falls, and the rows within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20


def number_runs(df: DataFrame, value: str, order: str, keys: list[str], block: int = BLOCK, ties: tuple[str, ...] = (), rises: bool = False) -> DataFrame:
    """Adds ``run_no`` and ``position``, both from 1, per ``keys`` in order of the integer ``order``, then ``ties``.

    A run begins at the first row, and at each whose ``value`` is below the last one before it
    that isn't null or, with ``rises``, not above it. Rows are shuffled once, by key and block of ``order``; a summary of each
    block tells the next blocks how many rows and runs came before and where the last one began.
    """
    rows = df.withColumn("_block", F.struct(*keys, F.floor(F.col(order) / block).alias("_n"))).drop(*keys)
    in_block = Window.partitionBy("_block").orderBy(order, *ties)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_before = F.last(value, ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_row", F.row_number().over(in_block).cast("long")).withColumn("_last", last_before)
    below = (lambda one, other: one <= other) if rises else (lambda one, other: one < other)
    falls = F.coalesce(below(F.col(value), F.col("_last")), F.lit(False))
    rows = rows.withColumn("_falls", falls.cast("long")).withColumn("_begun", F.max(F.when(falls, F.col("_row"))).over(upto))
    rows = rows.withColumn("_fallen", F.sum("_falls").over(upto)).drop("_last", "_falls")
    # The first value of a block may fall below the last one of earlier blocks.
    opens = F.when(F.col(value).isNotNull(), F.struct("_row", F.col(value).alias("value")))
    blocks = rows.groupBy("_block").agg(
        F.max("_row").alias("rows"), F.max("_fallen").alias("fallen"), F.max("_begun").alias("begun"), F.min(opens).alias("opens"), F.max(opens).alias("closes")
    )
    by_key = Window.partitionBy(*[F.col(f"_block.{key}") for key in keys]).orderBy("_block._n")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("opening", F.when(below(F.col("opens.value"), F.last("closes.value", ignorenulls=True).over(earlier)), F.col("opens._row")))
    blocks = blocks.withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    blocks = blocks.withColumn("latest", F.col("rows_before") + F.greatest("begun", "opening"))
    runs = F.col("fallen") + F.col("opening").isNotNull().cast("long")
    blocks = blocks.select(
        "_block", "opening", "rows_before", F.coalesce(F.sum(runs).over(earlier), F.lit(0)).alias("runs_before"), F.coalesce(F.max("latest").over(earlier), F.lit(1)).alias("begun_before")
    )
    opened = F.when(F.col("_row") >= F.col("opening"), F.col("opening"))
    begun = F.coalesce(F.col("rows_before") + F.greatest("_begun", opened), F.col("begun_before"))
    run_no = 1 + F.col("runs_before") + F.col("_fallen") + opened.isNotNull().cast("long")
    position = F.col("rows_before") + F.col("_row") - begun + 1
    kept = [F.col(f"_block.{c}").alias(c) if c in keys else F.col(c) for c in df.columns]
    return rows.join(blocks, "_block").select(*kept, run_no.alias("run_no"), position.alias("position"))
