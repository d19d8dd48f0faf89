"""Consumers and checks of the two result topics: ``usecs`` and ``firstname``/``totalchars``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import clock, text
from tidewater.operators import messages
from tidewater.operators.running import previous_in_order
from tidewater.operators.runs import number_runs
from tidewater.sources import topics


def _topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return topics.read_topic(spark, topics.table_path(tables_dir, name))


def _decoded_usecs(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = messages.usecs_messages(_topic(spark, tables_dir, "usecs_topic"))
    return decoded.select("seq", "msg_partition", "msg_offset", "usecs")


def read_usecs_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the usecs topic from its earliest record; undecodable records keep a null ``usecs``."""
    return topics.one_per_seq(_decoded_usecs(spark, tables_dir))


def _usecs_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a decoded ``usecs``, one per seq."""
    return topics.one_per_seq_where(_decoded_usecs(spark, tables_dir), F.col("usecs").isNotNull())


def usecs_to_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded usecs results rendered back as ISO-8601 UTC text."""
    decoded = _usecs_values(spark, tables_dir)
    return decoded.select("seq", "usecs", clock.usecs_to_iso(F.col("usecs")).alias("iso"))


def usecs_value_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per partition and JSON form of the ``usecs`` field."""
    decoded = messages.usecs_messages(_topic(spark, tables_dir, "usecs_topic"))
    per_record = decoded.select("msg_partition", "form", "seq").distinct()
    return per_record.groupBy("msg_partition", "form").agg(F.count(F.lit(1)).alias("records"))


def usecs_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded results per UTC day of their usecs value."""
    decoded = _usecs_values(spark, tables_dir)
    day = clock.usecs_to_date(F.col("usecs"))
    return decoded.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("results"))


def read_firstname_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the first-name topic from its earliest record; undecodable fields stay null."""
    decoded = messages.firstname_messages(_topic(spark, tables_dir, "firstname_topic"))
    return topics.one_per_seq(decoded.select("seq", "msg_partition", "msg_offset", "firstname", "totalchars"))


def _decodable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-name results that have both a name and a total."""
    decoded = messages.firstname_messages(_topic(spark, tables_dir, "firstname_topic")).select(
        "seq", "msg_partition", "msg_offset", "firstname", "totalchars"
    )
    return topics.one_per_seq_where(decoded, F.col("firstname").isNotNull() & F.col("totalchars").isNotNull())


def firstname_topic_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the name job in its result topic: each restart from zero begins a new run."""
    results = _decodable(spark, tables_dir).select("msg_partition", "msg_offset", "totalchars")
    return number_runs(results, "totalchars", "msg_offset", ["msg_partition"]).groupBy("msg_partition", "run_no").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.max_by("totalchars", "msg_offset").alias("final_total"),
    ).select(
        "msg_partition", F.col("run_no").cast("int").alias("run_no"), "first_offset", "last_offset", "records", "final_total"
    )


def firstname_topic_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published totals that differ from the previous total of their run plus the new name's length."""
    results = previous_in_order(_decodable(spark, tables_dir), "totalchars", ["msg_offset"], "prev_total", keys=["msg_partition"])
    continued = F.when(F.col("totalchars") >= F.col("prev_total"), F.col("prev_total"))
    expected = text.utf16_length(F.col("firstname")) + F.coalesce(continued, F.lit(0))
    return results.withColumn("expected", expected.cast("long")).where(
        F.col("totalchars") != F.col("expected")
    ).select("seq", "msg_partition", "msg_offset", "firstname", "totalchars", "expected")
