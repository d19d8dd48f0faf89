"""Landing checks and reads of the topics themselves: copies, offsets, retries and start positions."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json import TYPES, strict_object, top_level_fields
from tidewater.operators.running import previous_in_order
from tidewater.sources import storage, topics

TOPIC_TABLES = ("time_topic", "name_topic", "usecs_topic", "firstname_topic")

#: The field types that the jobs and their readers work with, by topic.
EXPECTED_FIELDS = {
    "time_topic": {"time": "string"},
    "name_topic": {"name": "string"},
    "usecs_topic": {"usecs": "integer"},
    "firstname_topic": {"firstname": "string", "totalchars": "integer"},
}

# Ranges of absent offsets between each partition's smallest and largest offset.
OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT msg_partition, msg_offset FROM name_topic),
l AS (SELECT msg_partition, msg_offset,
             lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS prev FROM o)
SELECT msg_partition, prev + 1 AS gap_start, msg_offset - 1 AS gap_end, msg_offset - prev - 1 AS missing
FROM l WHERE msg_offset - prev > 1
"""

# Records whose non-null value equals the value of the record just before them in their partition.
RETRY_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT seq, msg_partition, msg_offset, value FROM name_topic),
l AS (SELECT *, lag(value) OVER w AS prev_value, lag(seq) OVER w AS prev_seq
      FROM r WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset, seq))
SELECT seq, msg_partition, msg_offset, prev_seq FROM l WHERE value IS NOT NULL AND value = prev_value
"""

# One row per distinct seq of the name topic (rows equal in seq are exact copies).
TOPIC_DEDUPE_SQL = """
SELECT DISTINCT seq, msg_partition, msg_offset, CAST(msg_ts AS TIMESTAMP) AS msg_ts, value FROM name_topic
"""

# Per partition of the time topic: records, copies, offset range, absent offsets, create-time range, tombstones.
TOPIC_PARTITION_SUMMARY_SQL = """
SELECT msg_partition,
       count(DISTINCT seq) AS records,
       count(*) - count(DISTINCT seq) AS copies,
       min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       CAST(min(msg_ts) AS TIMESTAMP) AS first_ts,
       CAST(max(msg_ts) AS TIMESTAMP) AS last_ts,
       count(DISTINCT seq) FILTER (WHERE value IS NULL) AS tombstones
FROM time_topic GROUP BY msg_partition
"""

# Time-topic records from each partition's first offset created at or after 2026-03-16T00:00:00Z.
READ_TOPIC_FROM_OFFSETS_SQL = """
WITH s AS (SELECT msg_partition, min(msg_offset) AS start_offset FROM time_topic
           WHERE msg_ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY msg_partition)
SELECT DISTINCT t.seq, t.msg_partition, t.msg_offset, CAST(t.msg_ts AS TIMESTAMP) AS msg_ts, t.value
FROM time_topic t JOIN s ON t.msg_partition = s.msg_partition AND t.msg_offset >= s.start_offset
"""
DEFAULT_START = _dt.datetime(2026, 3, 16, tzinfo=_dt.timezone.utc)


def _topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return topics.read_topic(spark, topics.table_path(tables_dir, name))


def read_topic_from_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name topic as the jobs receive it: every landed row, declared schema, nothing parsed."""
    return _topic(spark, tables_dir, "name_topic")


def read_topic_from_offsets(spark: SparkSession, tables_dir: str, start: _dt.datetime = DEFAULT_START) -> DataFrame:
    """Time-topic records from each partition's first offset created at or after ``start``."""
    topic = _topic(spark, tables_dir, "time_topic")
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    start_ts = F.timestamp_micros(F.lit((start - epoch) // _dt.timedelta(microseconds=1)))
    return topics.one_per_seq(topics.from_time(topic, start_ts)).select(*topics.TOPIC_COLUMNS)


def topic_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name topic with redelivered copies removed, written as a table and read back."""
    folder = storage.shared_work_dir(spark, "name-topic-dedupe")
    topics.one_per_seq(_topic(spark, tables_dir, "name_topic")).write.parquet(folder)
    return topics.read_topic(spark, folder)


def partition_summary(topic: DataFrame) -> DataFrame:
    """Per-partition records, copies, offset range, missing offsets, create-time range and tombstones."""
    per_record = topic.groupBy("msg_partition", "msg_offset", "seq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("value").isNull().cast("int")).alias("tombstone"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    per_offset = per_record.groupBy("msg_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("rows").alias("rows"),
        F.sum("tombstone").alias("tombstones"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return per_offset.groupBy("msg_partition").agg(
        F.sum("records").cast("long").alias("records"),
        (F.sum("rows") - F.sum("records")).cast("long").alias("copies"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count(F.lit(1))).cast("long").alias("missing_offsets"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("tombstones").cast("long").alias("tombstones"),
    )


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-partition health of the time topic."""
    return partition_summary(_topic(spark, tables_dir, "time_topic"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of absent offsets inside each partition of the name topic."""
    offsets = _topic(spark, tables_dir, "name_topic").select("msg_partition", "msg_offset").distinct()
    with_prev = previous_in_order(offsets, "msg_offset", ["msg_offset"], "_prev", keys=["msg_partition"])
    return with_prev.where(F.col("msg_offset") - F.col("_prev") > 1).select(
        "msg_partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("msg_offset") - 1).alias("gap_end"),
        (F.col("msg_offset") - F.col("_prev") - 1).alias("missing"),
    )


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value repeats, byte for byte, the record just before them in their partition.

    Long values are compared by their SHA-256, whose 64 digits no shorter value equals, so the
    shuffles carry no long texts.
    """
    value = F.col("value")
    short = F.when(F.octet_length(value) < 64, value).otherwise(F.sha2(value.cast("binary"), 256))
    records = topics.one_per_seq(_topic(spark, tables_dir, "name_topic").select("seq", "msg_partition", "msg_offset", short.alias("value")))
    records = records.select("msg_partition", "msg_offset", "seq", F.struct("value", "seq").alias("record"))
    with_prev = previous_in_order(records, "record", ["msg_offset", "seq"], "previous", keys=["msg_partition"])
    return with_prev.where(F.col("previous.value") == F.col("record.value")).select(
        "seq", "msg_partition", "msg_offset", F.col("previous.seq").alias("prev_seq")
    )


def landing_audit(topic: DataFrame, name: str) -> DataFrame:
    """One audit row for a topic: rows, records, copies, tombstones, non-JSON values and seq conflicts.

    Rows of one seq conflict when they differ in any column; two independent
    hashes of the whole row (96 bits together) stand for the row, so the per-seq
    aggregate keeps fixed-width buffers and stays a hash aggregate.
    """
    columns = [F.col(c) for c in topics.TOPIC_COLUMNS]
    hashed = topic.select(
        "seq",
        "value",
        F.xxhash64(*columns).alias("_h1"),
        F.hash(*columns).alias("_h2"),
    )
    not_object = F.col("value").isNotNull() & strict_object("value", []).isNull()
    per_seq = hashed.groupBy("seq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("value").isNull().cast("int")).alias("tombstone"),
        F.max(not_object.cast("int")).alias("not_json"),
        ((F.min("_h1") != F.max("_h1")) | (F.min("_h2") != F.max("_h2"))).cast("int").alias("conflict"),
    )
    return per_seq.agg(
        F.lit(name).alias("topic"),
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.sum("tombstone").cast("long").alias("tombstones"),
        F.sum("not_json").cast("long").alias("not_json"),
        F.sum("conflict").cast("long").alias("seq_conflicts"),
    )


def topic_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing audit of all four topics, one row each."""
    audits = [landing_audit(_topic(spark, tables_dir, name), name) for name in TOPIC_TABLES]
    out = audits[0]
    for more in audits[1:]:
        out = out.unionByName(more)
    return out


def field_inventory(topic: DataFrame, name: str, expected: dict[str, str]) -> DataFrame:
    """Each top-level field and JSON type in a topic's messages, with how many records have it and since when.

    Values that are not one strict JSON object are left out. A repeated field counts with its
    last type: position and type make one number, whose largest value per record and field
    survives, so copies and repetitions are settled by one hash aggregate.
    """
    fields = topic.select("seq", "msg_ts", F.posexplode(top_level_fields(F.col("value"))).alias("place", "field"))
    types = F.array(*[F.lit(t) for t in TYPES])
    code = F.col("place") * F.lit(len(TYPES)).cast("long") + F.array_position(types, F.col("field.type")) - 1
    per_record = fields.select("seq", "msg_ts", F.col("field.name").alias("field"), code.alias("code")).groupBy("seq", "field").agg(
        F.max("code").alias("code"), F.min("msg_ts").alias("msg_ts")
    )
    found = per_record.groupBy("field", (F.col("code") % len(TYPES)).cast("int").alias("code")).agg(
        F.count(F.lit(1)).alias("records"), F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")
    )
    typed = found.withColumn("type", F.get(types, F.col("code")))
    is_expected = F.lit(False)
    for field, kind in expected.items():
        is_expected = is_expected | ((F.col("field") == field) & (F.col("type") == kind))
    return typed.select(F.lit(name).alias("topic"), "field", "type", "records", "first_ts", "last_ts", is_expected.alias("expected"))


def topic_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and types that the messages of all four topics really carry, and which of them the jobs expect."""
    found = [field_inventory(_topic(spark, tables_dir, name), name, fields) for name, fields in EXPECTED_FIELDS.items()]
    return reduce(DataFrame.unionByName, found)
