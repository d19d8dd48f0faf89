"""Bursts of each first name as a stream: sessions that end after an hour without that name.

The state is a log of intervals. A micro-batch notes one interval per first name and clock
hour it saw, since records within an hour of each other always belong together. Intervals
with no more than an hour between them are one session, so a late record widens a session
or joins two. However frequent a name is, no task sees more than its intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.functions import clock
from tidewater.operators import messages
from tidewater.sources import sinks, topics
from tidewater.streaming.batches import Note, run_batch, start_stream

SESSION_SCHEMA = StructType(
    [
        StructField("firstname", StringType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("records", LongType()),
        StructField("chars", LongType()),
    ]
)

def hourly_intervals(batch: DataFrame) -> DataFrame:
    """Accepted records of a batch summed up by first name and clock hour, and the rejected ones."""
    classified = topics.one_per_seq(messages.name_messages(batch).select("seq", "msg_ts", "firstname", "length", "reason"))
    hour = F.when(F.col("reason").isNull(), F.floor(F.unix_micros("msg_ts") / clock.MICROS_PER_HOUR))
    rejected = F.when(F.col("reason").isNotNull(), F.col("seq"))
    intervals = classified.groupBy("firstname", hour.alias("hour"), "reason", rejected.alias("rejected")).agg(
        F.min("msg_ts").alias("session_start"), F.max("msg_ts").alias("session_end"), F.count("*").alias("records"), F.sum("length").alias("chars"), F.max("seq").alias("seq")
    )
    status = F.when(F.col("reason").isNull(), F.lit(sinks.PUBLISHED)).otherwise(F.lit(sinks.QUARANTINED))
    return intervals.select(*SESSION_SCHEMA.names, "seq", "reason", status.alias("status"))


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Joins the intervals of a first name that lie within an hour of each other."""
    in_order = Window.partitionBy("firstname").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("session_start") - F.unix_micros(ended) > clock.MICROS_PER_HOUR, F.lit(True))
    numbered = intervals.withColumn("apart", apart.cast("long")).withColumn("session", F.sum("apart").over(in_order))
    return numbered.groupBy("firstname", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("records").alias("records"), F.sum("chars").alias("chars")
    ).select(SESSION_SCHEMA.names)


def start_session_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start finding sessions over a folder of landed name-topic files, late records included."""
    stream = topics.read_topic_stream(spark, source_dir, max_files_per_trigger)
    note = Note("sessions", lambda rows: rows.select(SESSION_SCHEMA.names), merge_sessions)

    def each_batch(batch: DataFrame, batch_id: int, to: sinks.Submission) -> None:
        run_batch(batch, batch_id, to, lambda df, state: hourly_intervals(df), {"hwm": None}, track_handled=True, note=note)

    return start_stream(stream, sink_dir, checkpoint_dir, each_batch, available_now)


def sessions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All sessions found so far, the open ones included."""
    intervals = sinks.read_notes(spark, sink_dir, "sessions")
    return spark.createDataFrame([], SESSION_SCHEMA) if intervals is None else merge_sessions(intervals)
