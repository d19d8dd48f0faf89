"""Running totals over ordered rows, without sending all rows of a key through one task.

``running_sum`` computes, for every row, the sum of ``value`` over the rows with
the same key and an order position up to and including its own. A plain
``Window.partitionBy(key).orderBy(order)`` puts each whole key (or, with no key,
the whole table) into one task. Instead the order range is cut into blocks of
fixed width:

1. each row gets ``block = floor(order / width)``, a monotone function of the order;
2. a window partitioned by ``(key, block)`` gives the running sum inside each block;
3. a small table of block sums gets an exclusive running sum per key;
4. that block offset is joined back on ``(key, block)`` and added.

Only step 2 moves row data, hash-partitioned by ``(key, block)``, so a hot key
is spread over as many tasks as it has blocks. The block sums are aggregated on
top of the step-2 window without another shuffle. Key and block form one struct,
which is never null even if a key is, so rows are windowed and joined by plain
equality of the same column: the join needs no exchange of the rows of its own. When both uses of
the windowed rows read the same columns they share one exchange and the input
is read once; when the row side carries columns the block sums do not need (a
global total that also outputs the first name), column pruning gives the block
side a narrower scan and shuffle of its own. For staged input without copies,
``reread_input`` makes that side a map-side aggregate instead.
The block table holds one row per non-empty block; its window has one partition
per key, with at most one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


DEFAULT_BLOCK_WIDTH = 1 << 20


def _block_of(order: str, block_width: int):
    """Block number of an order value: monotone in the value, so blocks are contiguous ranges."""
    return F.floor(F.col(order).cast("double") / F.lit(float(block_width))).cast("long")


def _with_block(df: DataFrame, keys: list[str], order: str, block_width: int) -> DataFrame:
    """``_block``, a struct of the keys and the block number ``n``, in place of the keys; equal structs may hold null keys."""
    fields = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    return df.withColumn("_block", F.struct(*fields, _block_of(order, block_width).alias("n"))).drop(*keys)


def _with_keys(rows: DataFrame, columns: list[str], keys: list[str], out: str) -> DataFrame:
    """``columns`` with the keys taken back from ``_block``, and ``out``."""
    kept = [F.col(f"_block.k{keys.index(c)}").alias(c) if c in keys else F.col(c) for c in columns if c != out]
    return rows.select(*kept, out)


def _by_key(keys: list[str]) -> WindowSpec:
    """The blocks of each key in order."""
    return Window.partitionBy(*[F.col(f"_block.k{i}") for i in range(len(keys))]).orderBy("_block.n")


def running_sum(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    out: str,
    keys: Sequence[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
    start: int = 0,
    drop_copies_of: str | None = None,
    start_by_key: DataFrame | None = None,
    reread_input: bool = False,
    kind: str = "long",
) -> DataFrame:
    """Add ``out``, of type ``kind``: ``start`` plus the running sum of ``value`` per ``keys`` in ``order``.

    With ``reread_input`` (only for input without copies that is cheap to read
    again, such as a staged table), block sums come from a hash aggregate over
    the input itself: partial sums are combined in each task, so that branch
    shuffles one row per block per task instead of the rows.

    ``start_by_key`` (the ``keys`` columns and ``_start``) adds a per-key starting
    total, such as the totals carried from an earlier batch; it is joined to the
    small block table, never to the rows.

    ``order`` lists columns whose first entry is numeric and cut into blocks of
    ``block_width`` order units; the rest break ties. With ``drop_copies_of``
    (a column such as ``seq`` whose equal values mark exact copies), only one row
    of each group of copies is kept and counted.
    """
    keys = list(keys)
    order = list(order)
    blocked = _with_block(df, keys, order[0], block_width)
    in_block = Window.partitionBy("_block").orderBy(*order, *( [drop_copies_of] if drop_copies_of else []))
    if drop_copies_of:
        blocked = blocked.withColumn(
            "_is_copy",
            F.coalesce(F.lag(drop_copies_of).over(in_block) == F.col(drop_copies_of), F.lit(False)),
        ).where(~F.col("_is_copy")).drop("_is_copy")
    local = blocked.withColumn(
        "_local",
        F.sum(value).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    if reread_input and not drop_copies_of:
        block_sums = blocked.groupBy("_block").agg(F.sum(value).alias("_block_sum"))
    else:
        block_sums = local.groupBy("_block").agg(F.max_by("_local", F.struct(*order)).alias("_block_sum"))
    before_block = _by_key(keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sums.select(
        "_block", F.coalesce(F.sum("_block_sum").over(before_block), F.lit(0)).alias("_offset")
    )
    if start_by_key is not None:
        starts = start_by_key.select(F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]).alias("_key"), "_start")
        keyed = offsets.withColumn("_key", F.struct(*[F.col(f"_block.k{i}").alias(f"k{i}") for i in range(len(keys))]))
        offsets = keyed.join(starts, "_key", "left").select(
            "_block", (F.col("_offset") + F.coalesce(F.col("_start"), F.lit(0))).alias("_offset")
        )
    joined = local.join(offsets, "_block").withColumn(out, (F.lit(start) + F.col("_offset") + F.col("_local")).cast(kind))
    return _with_keys(joined, df.columns, keys, out)


def running_max_before(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    out: str,
    keys: Sequence[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the same key, null for the first.

    Used per topic partition, whose rows are spread over many offsets; the
    maximum is taken with a blocked two-level scan like :func:`running_sum`.
    """
    keys = list(keys)
    order = list(order)
    blocked = _with_block(df, keys, order[0], block_width)
    in_block = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local_max", F.max(value).over(in_block))
    # Taken from the rows before the window, so each task sends one row a block.
    block_max = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = _by_key(keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_max.select("_block", F.max("_block_max").over(earlier_blocks).alias("_prior_max"))
    joined = local.join(offsets, "_block").withColumn(out, F.greatest(F.col("_prior_max"), F.col("_local_max")))
    return _with_keys(joined, df.columns, keys, out)


def previous_in_order(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    out: str,
    keys: Sequence[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in ``order`` within the same key, null for the first.

    The blocked form of ``lag``: inside a block the window's ``lag`` answers;
    the first row of a block takes the last value of the nearest earlier
    non-empty block, from a table with one row per block.
    """
    keys = list(keys)
    order = list(order)
    blocked = _with_block(df, keys, order[0], block_width)
    in_block = Window.partitionBy("_block").orderBy(*order)
    local = blocked.withColumn("_local_prev", F.lag(value).over(in_block)).withColumn(
        "_first_in_block", F.row_number().over(in_block) == 1
    )
    last_of_block = blocked.groupBy("_block").agg(F.max_by(F.col(value), F.struct(*order)).alias("_block_last"))
    carried = last_of_block.select("_block", F.lag("_block_last").over(_by_key(keys)).alias("_carried"))
    joined = local.join(carried, "_block").withColumn(out, F.when(F.col("_first_in_block"), F.col("_carried")).otherwise(F.col("_local_prev")))
    return _with_keys(joined, df.columns, keys, out)
