"""Both jobs over topics as a broker delivers them, where partition and offset identify a record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans import name_job, time_job
from tidewater.sources import storage, topics


def _placed(rows: DataFrame, topic: str, **columns: str) -> DataFrame:
    values = [F.expr(value).alias(name) for name, value in columns.items()]
    return rows.select(F.lit(topic).alias("topic"), *topics.broker_position(F.col("seq")), *values)


def run_on_broker_records(times: DataFrame, names: DataFrame, console: bool = False) -> tuple[DataFrame, DataFrame]:
    """Run the time job and the name job over broker records; returns accepted and rejected records.

    Both name a record by topic, ``msg_partition`` and ``msg_offset``. Redelivered records count
    once, equal values at different offsets are separate, and ``totalchars`` runs over all
    partitions, ordered by partition, then offset.
    """
    spark = times.sparkSession
    usecs, firstnames = (storage.shared_work_dir(spark, f"{kind}-topic") for kind in ("usecs", "firstname"))
    time_job.run_time_job(topics.from_broker(times), usecs, console=console)
    name_job.run_name_job(topics.from_broker(names), firstnames, console=console)
    accepted = _placed(
        time_job.published(spark, usecs), "time_topic", usecs="usecs", firstname="string(null)", totalchars="bigint(null)"
    ).unionAll(_placed(
        name_job.published(spark, firstnames), "name_topic", usecs="bigint(null)", firstname="firstname", totalchars="totalchars"
    ))
    rejected = _placed(time_job.quarantined(spark, usecs), "time_topic", reason="reason", value="value").unionAll(
        _placed(name_job.quarantined(spark, firstnames), "name_topic", reason="reason", value="value")
    )
    return accepted, rejected
