"""Compares what a name job has published with a clean replay of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import messages
from tidewater.operators.running import running_sum
from tidewater.operators.runs import BLOCK, number_runs
from tidewater.sources import topics


def clean_replay(names: DataFrame, block: int = BLOCK) -> DataFrame:
    """What the name job publishes for each partition alone, from zero, with the position of each message."""
    classified = messages.name_messages(names).select("seq", "msg_partition", "msg_offset", "firstname", "length", "reason")
    accepted = topics.one_per_seq_where(classified, F.col("reason").isNull(), drop=("reason",))
    totals = running_sum(accepted, "length", ["msg_offset"], "totalchars", keys=["msg_partition"], block_width=block)
    # Totals of a replay never fall, so each partition is one run.
    return number_runs(totals.select("msg_partition", "msg_offset", "firstname", "totalchars"), "totalchars", "msg_offset", ["msg_partition"], block)


def diverging_runs(names: DataFrame, results: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per run in ``results``: its messages, how many differ from the replay, and the first that does.

    The i-th message of a run is compared with the i-th of the replay of its partition, so both
    logs are joined on partition and position, which no partition's size can skew. Undecodable
    messages and those beyond the replay's end differ; a run that stops early does not.
    """
    decoded = messages.firstname_messages(results).select("seq", "msg_partition", "msg_offset", "firstname", "totalchars")
    runs = number_runs(topics.one_per_seq(decoded).drop("seq"), "totalchars", "msg_offset", ["msg_partition"], block)
    expected = clean_replay(names, block).select(
        "msg_partition", "position", F.col("firstname").alias("expected_firstname"), F.col("totalchars").alias("expected_totalchars")
    )
    same = (F.col("firstname") == F.col("expected_firstname")) & (F.col("totalchars") == F.col("expected_totalchars"))
    shown = ["msg_offset", "firstname", "totalchars", "expected_firstname", "expected_totalchars"]
    differing = F.when(~F.coalesce(same, F.lit(False)), F.struct(*shown))
    compared = runs.join(expected, ["msg_partition", "position"], "left").groupBy("msg_partition", "run_no").agg(
        F.count("*").alias("messages"), F.count(differing).alias("differing"), F.min(differing).alias("first")
    )
    return compared.select("msg_partition", F.col("run_no").cast("int").alias("run_no"), "messages", "differing", *[f"first.{c}" for c in shown])


def name_job_replay_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each published run of the name job diverged from a clean replay of its landed input."""
    names, results = (topics.read_topic(spark, topics.table_path(tables_dir, t)) for t in ("replay_name_topic", "replay_firstname_topic"))
    return diverging_runs(names, results)
