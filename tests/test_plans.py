"""Physical-plan checks: batch queries stay in the JVM and never funnel row-level data into one task."""

import datetime as dt
import re

import pytest

from tidewater.operators.running import running_sum
from tidewater.plans import result_queries, time_queries, topic_queries, word_queries
from tidewater.sources import topics

BATCH_QUERIES = [
    time_queries.parse_time_field,
    time_queries.iso_to_timestamp,
    time_queries.canonical_time_text,
    time_queries.time_reject_report,
    time_queries.delivery_latency,
    time_queries.latency_quantiles_approx,
    time_queries.late_time_messages,
    time_queries.time_message_gaps,
    result_queries.read_usecs_results,
    result_queries.usecs_value_forms,
    result_queries.firstname_topic_runs,
    result_queries.firstname_topic_consistency,
    topic_queries.topic_partition_summary,
    topic_queries.offset_gaps,
    topic_queries.retry_duplicates,
    topic_queries.topic_landing_audit,
    topic_queries.topic_field_inventory,
    word_queries.word_count,
    word_queries.top_words,
    word_queries.global_running_total,
    word_queries.word_frequency_sketch,
]


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_plan_is_jvm_only_and_spread(spark, odd, query):
    plan = _final_plan(query(spark, odd))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 4])
            # Only pre-aggregated rows (block sums, one-row totals, top-k) may meet in one task.
            assert re.search(r"Aggregate|TakeOrderedAndProject|Limit", below), below


def test_user_function_runs_in_arrow_batches(spark, odd):
    plan = _final_plan(time_queries.json_map_user_function(spark, odd))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_a_scan_adds_no_exchange(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    # A made-up topic: the same invented name message under many seqs.
    rows = [(i, i % 3, i, dt.datetime(2026, 3, 1), '{"name":"ada"}') for i in range(cores * 4)]
    landed = spark.createDataFrame(rows, topics.TOPIC_SCHEMA).repartition(cores * 2)
    landed.write.parquet(str(tmp_path / "topic"))
    topic = topics.read_topic(spark, str(tmp_path / "topic"))
    assert topic.rdd.getNumPartitions() >= cores
    assert "Exchange" not in _final_plan(topic)


@pytest.fixture
def no_broadcasts(spark):
    """Joins as on tables too large to broadcast."""
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)


ORDERED_QUERIES = [
    time_queries.late_time_messages,
    topic_queries.retry_duplicates,
    result_queries.firstname_topic_runs,
    result_queries.firstname_topic_consistency,
]


@pytest.mark.parametrize("query", ORDERED_QUERIES, ids=[q.__name__ for q in ORDERED_QUERIES])
def test_rows_are_shuffled_once_by_block(spark, odd, no_broadcasts, query):
    plan = _final_plan(query(spark, odd)).split("== Initial Plan ==")[0].splitlines()
    by_block = [i for i, line in enumerate(plan) if " Exchange hashpartitioning(_block#" in line and "Reused" not in line]
    # The offsets come from a window over the block table, the block table from sums that each task makes first.
    of_rows = [i for i in by_block if not re.search("Window|partial_", "".join(plan[i + 1 : i + 4]))]
    assert len(of_rows) == 1 and "ReusedExchange" in "".join(plan), "\n".join(plan)


def test_rows_are_shuffled_once_for_a_keyed_total(spark, no_broadcasts):
    rows = spark.range(5000).selectExpr("id AS seq", "nullif(id % 7, 3) AS k", "1 AS v")
    total = running_sum(rows, "v", ["seq"], "t", keys=["k"], block_width=1000)
    plan = _final_plan(total).split("== Initial Plan ==")[0]
    found = {(r.k, r.seq): r.t for r in total.collect()}
    assert found == {(None if i % 7 == 3 else i % 7, i): i // 7 + 1 for i in range(5000)}
    # The rows by block, the block sums by key, and the offsets by block again.
    exchanges = [line for line in plan.splitlines() if " Exchange hashpartitioning" in line and "Reused" not in line]
    assert len(exchanges) == 3 and "ReusedExchange" in plan and "coalesce" not in "".join(exchanges) and "isnull" not in "".join(exchanges), plan
