"""Landed message topics.

A topic is a table of delivered records with the declared schema
:data:`TOPIC_SCHEMA`: ``seq`` (landing position), ``msg_partition``,
``msg_offset``, ``msg_ts`` (record create time) and ``value`` (the message as
UTF-8 text, null for a tombstone). A record may land more than once as an exact
copy with the same ``seq``.

The same schema is declared for batch reads (``spark.read``) and stream reads
(``spark.readStream``); nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

TOPIC_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("msg_partition", IntegerType(), False),
        StructField("msg_offset", LongType(), False),
        StructField("msg_ts", TimestampType(), False),
        StructField("value", StringType(), True),
    ]
)

TEXT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_path", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("text", StringType(), False),
    ]
)

#: Low bits of a broker record's ``seq`` that hold its offset; the partition is above them.
OFFSET_BITS = 47

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic from its earliest record, every row, with the declared schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed topic files as a stream, from the earliest file."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                     stream: bool = True) -> DataFrame:
    """Read a Kafka topic into the topic layout (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return from_broker(raw)


def from_broker(records: DataFrame) -> DataFrame:
    """Records as a broker delivers them (partition, offset, timestamp, value bytes) in the topic layout.

    A broker topic has no landing position, so ``seq`` is made of partition and offset: it tells
    records apart as they do and orders them by partition, then offset. The key is not used.
    Partitions of 65,536 and offsets of 2^47 and above, which do not fit, fail the job.
    """
    fits = F.col("partition").between(0, (1 << 63 - OFFSET_BITS) - 1) & F.col("offset").between(0, (1 << OFFSET_BITS) - 1)
    position = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    return records.select(
        F.when(fits, position).otherwise(F.raise_error(F.lit("partition or offset out of range"))).alias("seq"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def broker_position(seq: Column) -> list[Column]:
    """``msg_partition`` and ``msg_offset`` of a ``seq`` made by :func:`from_broker`."""
    partition, offset = F.shiftright(seq, OFFSET_BITS).cast("int"), seq.bitwiseAND(F.lit((1 << OFFSET_BITS) - 1))
    return [partition.alias("msg_partition"), offset.alias("msg_offset")]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed text lines with the declared schema."""
    return spark.read.schema(TEXT_LINES_SCHEMA).parquet(path)


def read_text_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``.

    Rows with equal ``seq`` are exact copies, and every column derived from a row
    is deterministic, so copies stay identical after any projection and plain
    ``distinct`` removes them: a hash aggregate on all columns with map-side
    combine, where ``dropDuplicates(["seq"])`` would keep ``first`` of each
    string column and be planned as a sort-based aggregate. Call it after
    narrowing to the output columns so the one shuffle carries few bytes.
    """
    return df.distinct()


def one_per_seq_where(df: DataFrame, keep: Column, drop: tuple[str, ...] = ()) -> DataFrame:
    """:func:`one_per_seq`, keeping only rows where ``keep`` holds.

    The condition becomes an aggregated flag, so the optimizer cannot push the
    filter below the de-duplicating aggregate into the expressions that produce
    its columns (which would evaluate the message parse twice). Columns in
    ``drop`` (such as the ``reason`` the condition reads) are left out.
    """
    columns = [c for c in df.columns if c not in drop]
    flagged = df.select(*columns, keep.cast("int").alias("_keep"))
    return flagged.groupBy(*columns).agg(F.max("_keep").alias("_keep")).where(F.col("_keep") == 1).drop("_keep")


def from_time(topic: DataFrame, start: Column) -> DataFrame:
    """Records at or after each partition's first offset created at or after ``start``.

    A partition whose records were all created before ``start`` contributes
    nothing. Late records past the start offset are kept whatever their create
    time. The start offsets are one small aggregate with one row per topic
    partition, so adaptive execution can broadcast them.
    """
    starts = (
        topic.where(F.col("msg_ts") >= start)
        .groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("_start_offset"))
    )
    return (
        topic.join(starts, "msg_partition")
        .where(F.col("msg_offset") >= F.col("_start_offset"))
        .drop("_start_offset")
    )
