"""Counting streams: time messages per payload minute, and word counts over arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.functions import clock
from tidewater.operators import messages
from tidewater.plans.word_queries import count_words
from tidewater.sources import sinks, topics
from tidewater.streaming.batches import run_batch, start_stream

MINUTE_SCHEMA = StructType(
    [
        StructField("minute", TimestampType()),
        StructField("messages", LongType()),
        StructField("seq", LongType()),
        StructField("reason", StringType()),
    ]
)
WORD_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def minute_counts(batch: DataFrame) -> DataFrame:
    """Accepted time messages of one batch counted per UTC minute of their payload time.

    Rows carry the largest ``seq`` of their group so the batch's high-water mark
    can be read back from its output; rejected records are kept as quarantine rows.
    """
    classified = topics.one_per_seq(messages.time_messages(batch).select("seq", "usecs", "reason"))
    # A one-minute tumbling event-time window over the payload time. Windows drop rows without a time, so
    # rejected records are given one; a filter for them would be pushed into the parse and repeat it.
    time = F.coalesce(clock.usecs_to_timestamp(F.col("usecs")), F.timestamp_micros(F.lit(0)))
    rejected = F.col("reason").isNotNull()
    grouped = (
        classified.withColumn("window", F.window(time, "1 minute"))
        .groupBy(F.when(~rejected, F.col("window.start")).alias("minute"), "reason", F.when(rejected, F.col("seq")).alias("rejected"))
        .agg(F.count(F.lit(1)).alias("messages"), F.max("seq").alias("seq"))
    )
    return grouped.select(
        "minute",
        F.when(~rejected, F.col("messages")).alias("messages"),
        "seq",
        "reason",
        F.when(rejected, F.lit(sinks.QUARANTINED)).otherwise(F.lit(sinks.PUBLISHED)).alias("status"),
    )


def start_minute_count_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Count time messages per payload minute as a stream, late messages included.

    Each micro-batch commits its per-minute partial counts under its batch id; the
    result is their sum per minute, so a late message counts in its own minute
    however late it arrives, and a retried batch is committed once.
    """
    stream = topics.read_topic_stream(spark, source_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int, to: sinks.Submission) -> None:
        run_batch(batch, batch_id, to, lambda df, state: minute_counts(df), {"hwm": None}, track_handled=True)

    return start_stream(stream, sink_dir, checkpoint_dir, each_batch, available_now)


def minute_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Messages per minute over all committed batches of a minute-count sink."""
    partials = sinks.read_status(spark, sink_dir, sinks.PUBLISHED, MINUTE_SCHEMA)
    return partials.groupBy("minute").agg(F.sum("messages").cast("long").alias("messages"))


def start_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Word count over text lines arriving in files, with the counts in Spark's state store.

    A streaming aggregation keeps one running count per word in checkpointed
    state; in update mode each micro-batch emits the words it changed, and the
    batch is committed once under its batch id.
    """
    lines = topics.read_text_lines_stream(spark, source_dir, max_files_per_trigger)
    counts = count_words(lines)

    def each_batch(batch: DataFrame, batch_id: int, to: sinks.Submission) -> None:
        to.write(batch.select("word", "count", F.lit(sinks.PUBLISHED).alias("status")), batch_id)

    return start_stream(counts, sink_dir, checkpoint_dir, each_batch, available_now, output_mode="update")


def word_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current count of each word. Counts only grow, so it is the highest one published, by whichever checkpoint."""
    updates = sinks.read_status(spark, sink_dir, sinks.PUBLISHED, WORD_SCHEMA)
    return updates.groupBy("word").agg(F.max("count").alias("count"))
