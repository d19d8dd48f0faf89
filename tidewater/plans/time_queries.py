"""Queries over the time topic: field parsing, conversion, validation and timing.

Every function takes a session and the folder of landed tables. Records are the
distinct ``seq`` values of the topic; copies are removed after narrowing to the
output columns so the one shuffle it takes carries few bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import clock
from tidewater.functions.user import time_message_udf
from tidewater.operators import messages, tables
from tidewater.operators.running import previous_in_order, running_max_before
from tidewater.plans import time_job
from tidewater.sources import storage, topics

# Record create times as epoch microseconds, one row per record.
TIMESTAMP_TO_USECS_SQL = "SELECT DISTINCT seq, epoch_us(msg_ts) AS usecs FROM time_topic"

LATE_AFTER_US = 60_000_000
SILENCE_OVER_US = 600_000_000
LATENCY_QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy, well inside 1% of n.
PERCENTILE_ACCURACY = 10_000


def _time_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.read_topic(spark, topics.table_path(tables_dir, "time_topic"))


def _accepted(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Accepted time records, one per seq: ``seq``, ``usecs`` and the given topic columns.

    Copies are dropped and rejected records filtered in one aggregate, so the
    JSON is parsed once per row.
    """
    classified = messages.time_messages(_time_topic(spark, tables_dir))
    narrow = classified.select("seq", "usecs", "reason", *columns)
    return topics.one_per_seq_where(narrow, F.col("reason").isNull(), drop=("reason",))


def parse_time_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The string under key ``time`` of each record, or why there is none."""
    fields = messages.time_field(_time_topic(spark, tables_dir))
    return topics.one_per_seq(fields.select("seq", "time", "reason"))


def iso_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time texts as UTC instants; null where the text is not in the accepted form."""
    fields = messages.time_field(_time_topic(spark, tables_dir))
    narrow = fields.select("seq", clock.usecs_to_timestamp(clock.iso_to_usecs(F.col("time"))).alias("ts"), "reason")
    return topics.one_per_seq_where(narrow, F.col("reason").isNull(), drop=("reason",))


def timestamp_to_usecs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record create times as exact epoch microseconds."""
    topic = _time_topic(spark, tables_dir)
    return topics.one_per_seq(topic.select("seq", clock.timestamp_to_usecs(F.col("msg_ts")).alias("usecs")))


def canonical_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted time texts rewritten as zero-padded ``YYYY-MM-DDTHH:MM:SS.ffffffZ``."""
    accepted = _accepted(spark, tables_dir, "time")
    canonical = clock.usecs_to_iso(F.col("usecs"))
    return accepted.select(
        "seq", F.col("time").alias("original"), canonical.alias("canonical"), (canonical != F.col("time")).alias("changed")
    )


def reject_report(classified: DataFrame) -> DataFrame:
    """Per rejection reason: distinct records and the smallest seq, from classified records."""
    per_record = topics.one_per_seq_where(classified.select("reason", "seq"), F.col("reason").isNotNull())
    return per_record.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq")
    )


def time_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many time records each rejection reason covers, with the smallest seq."""
    return reject_report(messages.time_messages(_time_topic(spark, tables_dir)))


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its payload time each accepted record was created (may be negative)."""
    accepted = _accepted(spark, tables_dir, "msg_partition", "msg_ts")
    return accepted.select(
        "seq",
        "msg_partition",
        "usecs",
        (clock.timestamp_to_usecs(F.col("msg_ts")) - F.col("usecs")).alias("latency_us"),
    )


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery latency per partition.

    ``percentile_approx`` keeps one mergeable quantile summary per partition, so
    the aggregate shuffles summaries, not latencies.
    """
    latency = delivery_latency(spark, tables_dir)
    qs = F.array(*[F.lit(q) for q in LATENCY_QUANTILES])
    summary = latency.groupBy("msg_partition").agg(
        F.percentile_approx("latency_us", qs, PERCENTILE_ACCURACY).alias("values")
    )
    return summary.select(
        "msg_partition",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("latency_us"))).alias("p"),
    ).select("msg_partition", F.col("p.q").alias("q"), F.col("p.latency_us").cast("long").alias("latency_us"))


def late_time_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records whose payload time is over a minute behind the latest earlier one in their partition."""
    accepted = _accepted(spark, tables_dir, "msg_partition", "msg_offset")
    with_max = running_max_before(accepted, "usecs", ["msg_offset"], "max_before", keys=["msg_partition"])
    lateness = F.col("max_before") - F.col("usecs")
    return with_max.where(lateness > F.lit(LATE_AFTER_US)).select(
        "seq", "msg_partition", "msg_offset", "usecs", "max_before", lateness.alias("lateness_us")
    )


def time_message_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of over ten minutes between consecutive distinct payload times in a partition."""
    times = _accepted(spark, tables_dir, "msg_partition").select("msg_partition", "usecs").distinct()
    with_prev = previous_in_order(
        times, "usecs", ["usecs"], "gap_start", keys=["msg_partition"], block_width=3_600_000_000
    )
    gap = F.col("usecs") - F.col("gap_start")
    return with_prev.where(gap > F.lit(SILENCE_OVER_US)).select(
        "msg_partition", "gap_start", F.col("usecs").alias("gap_end"), gap.alias("gap_us")
    )


def json_map_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time conversion as a caller's Python function returning JSON text, one row per record."""
    records = topics.one_per_seq(_time_topic(spark, tables_dir).select("seq", "value"))
    return records.select("seq", time_message_udf(F.col("value")).alias("result"))


def time_messages_of(records: DataFrame) -> DataFrame:
    """Add ``time`` (create time as ISO-8601 UTC text) and ``value`` (the ``{"time": ...}`` message)."""
    time_text = clock.timestamp_to_iso(F.col("msg_ts"))
    return records.withColumn("time", time_text).withColumn("value", F.to_json(F.struct(F.col("time"))))


def write_messages(messages_df: DataFrame, folder: str) -> None:
    """Write messages to a message folder as ``seq`` and ``value``, in the topic layout.

    Records keep their partition, offset and create time when they have them.
    """
    cols = [c if c in messages_df.columns else F.lit(None).cast(t).alias(c)
            for c, t in (("seq", "long"), ("msg_partition", "int"), ("msg_offset", "long"), ("msg_ts", "timestamp"),
                         ("value", "string"))]
    messages_df.select(*cols).write.parquet(folder)


def publish_time_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each record's create time as a ``{"time": ...}`` message to a message folder."""
    records = topics.one_per_seq(_time_topic(spark, tables_dir).select("seq", "msg_partition", "msg_offset", "msg_ts"))
    folder = storage.shared_work_dir(spark, "time-messages")
    write_messages(time_messages_of(records), folder)
    published = topics.read_topic(spark, folder)
    return published.select(
        "seq", F.from_json("value", "time STRING")["time"].alias("time"), "value"
    )


def time_demo_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish time messages from create times, run the time job on them, read the result topic back."""
    records = topics.one_per_seq(_time_topic(spark, tables_dir).select("seq", "msg_partition", "msg_offset", "msg_ts"))
    folder = storage.shared_work_dir(spark, "time-messages")
    write_messages(time_messages_of(records), folder)
    sink = storage.shared_work_dir(spark, "usecs-topic")
    time_job.run_time_job(topics.read_topic(spark, folder), sink, console=False)
    return time_job.published(spark, sink).select("seq", "usecs")


def time_to_usecs_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time job over the landed topic: publish ``{"usecs": n}`` messages, quarantine the rest."""
    sink = storage.shared_work_dir(spark, "usecs-topic")
    time_job.run_time_job(_time_topic(spark, tables_dir), sink, console=True)
    return time_job.published(spark, sink).select("seq", "usecs")


def time_to_usecs_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time job with fail-on-first-bad-record handling: nothing is published if any record is rejected."""
    sink = storage.shared_work_dir(spark, "usecs-topic")
    time_job.run_time_job(_time_topic(spark, tables_dir), sink, strict=True, console=True)
    return time_job.published(spark, sink).select("seq", "usecs")


def usecs_results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-job results merged into a table keyed by source seq; replays insert and change nothing."""
    sink = storage.shared_work_dir(spark, "usecs-topic")
    time_job.run_time_job(_time_topic(spark, tables_dir), sink, console=False)
    table = storage.shared_work_dir(spark, "usecs-results")
    results = time_job.published(spark, sink).select("seq", "usecs")
    return tables.upsert_new_keys(spark, table, results, "seq").select("seq", "usecs")


def time_job_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the time job rejects, one per seq, with the reason and the landed value."""
    sink = storage.shared_work_dir(spark, "usecs-topic")
    time_job.run_time_job(_time_topic(spark, tables_dir), sink, console=False)
    return time_job.quarantined(spark, sink).select("seq", "reason", "value")


def time_quarantine_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results recovered from the time job's quarantine, with the text they were read from."""
    sink = storage.shared_work_dir(spark, "usecs-topic")
    time_job.run_time_job(_time_topic(spark, tables_dir), sink, console=False)
    time_job.recover_quarantined(spark, sink, console=True)
    return time_job.recovered(spark, sink)
