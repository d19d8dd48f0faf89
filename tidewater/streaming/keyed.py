"""Per-first-name running totals as a stream, with keyed state that survives restarts.

The state is a log of changes: each micro-batch notes, for every first name it saw and every
block of ``seq``, what the name's characters add up to there. Notes are merged now and then,
never expire, and hold nothing for names that a batch did not see. The result takes its
totals from them: rows of a batch are moved by what their name had before, so records may
arrive in any order. A first name with a large share of all records is spread over its
``seq`` blocks, so no task sees all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.functions import text
from tidewater.operators import messages
from tidewater.operators.pieces import pieces_of, totals_in_order
from tidewater.operators.running import DEFAULT_BLOCK_WIDTH, running_sum
from tidewater.sources import sinks, topics
from tidewater.streaming.batches import Note, run_batch, start_stream

SINK_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("firstname", StringType()),
        StructField("name_total", LongType()),
        StructField("reason", StringType()),
        StructField("part", StringType()),
    ]
)


def keyed_batch(batch: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Accepted records of one micro-batch with their name's total within the batch, and the rejected ones."""
    classified = topics.one_per_seq(messages.name_messages(batch).select("seq", "firstname", "length", "reason"))
    totals = running_sum(classified, "length", ["seq"], "name_total", keys=["firstname"], block_width=block_width)
    accepted = F.col("reason").isNull()
    status = F.when(accepted, F.lit(sinks.PUBLISHED)).otherwise(F.lit(sinks.QUARANTINED))
    return totals.select("seq", "firstname", F.when(accepted, F.col("name_total")).alias("name_total"), "reason", status.alias("status"))


def _length():
    return text.utf16_length(F.col("firstname"))


def start_keyed_total_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    block_width: int = DEFAULT_BLOCK_WIDTH,
    available_now: bool = True,
):
    """Start the per-first-name running total over a folder of landed name-topic files.

    Each micro-batch is committed once together with the changes it makes to the kept totals,
    so a restart or a retried batch neither resets nor doubles a total.
    """
    stream = topics.read_topic_stream(spark, source_dir, max_files_per_trigger)

    note = Note("pieces", lambda rows: pieces_of(rows, "name_total", _length(), ("firstname",)), lambda several: several)

    def each_batch(batch: DataFrame, batch_id: int, to: sinks.Submission) -> None:
        run_batch(batch, batch_id, to, lambda df, state: keyed_batch(df, block_width), {"hwm": None}, track_handled=True, note=note)

    return start_stream(stream, sink_dir, checkpoint_dir, each_batch, available_now)


def keyed_totals_published(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Results of :func:`start_keyed_total_stream` in ``seq`` order: ``seq``, ``firstname``, ``name_total``."""
    rows = sinks.read_status(spark, sink_dir, sinks.PUBLISHED, SINK_SCHEMA)
    changes = sinks.read_notes(spark, sink_dir, "pieces")
    return totals_in_order(rows, changes, "name_total", _length(), ("firstname",)).select("seq", "firstname", "name_total")


def name_state(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The kept state: one total per first name."""
    changes = sinks.read_notes(spark, sink_dir, "pieces")
    if changes is None:
        return spark.createDataFrame([], "firstname string, name_total bigint")
    return changes.groupBy("firstname").agg(F.sum("sum").alias("name_total"))
