import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.functions import clock
from tidewater.functions.user import time_message_to_usecs_message
from tidewater.plans import time_queries
from tidewater.sources import  topics


def _python_usecs(spark, tables):
    pdf = topics.read_topic(spark, topics.table_path(tables, "time_topic")).select("seq", "value").toPandas()
    pdf = pdf.drop_duplicates("seq")
    out = {}
    for seq, value in zip(pdf["seq"], pdf["value"]):
        msg = time_message_to_usecs_message(value)
        if msg is not None:
            out[int(seq)] = int(msg.split(": ")[1].rstrip("}"))
    return out


def test_user_function_matches_builtin(spark, odd):
    udf_rows = {r["seq"]: r["result"] for r in time_queries.json_map_user_function(spark, odd).collect()}
    python = _python_usecs(spark, odd)
    assert {s: int(v.split(": ")[1].rstrip("}")) for s, v in udf_rows.items() if v is not None} == python
    assert all(v is None or v.startswith('{"usecs": ') for v in udf_rows.values())


def test_demo_flow_round_trip(spark, odd):
    flow = sorted(tuple(r) for r in time_queries.time_demo_flow(spark, odd).collect())
    expected = sorted(tuple(r) for r in time_queries.timestamp_to_usecs(spark, odd).collect())
    assert flow == expected


def test_canonical_is_fixed_point(spark, odd):
    canon = time_queries.canonical_time_text(spark, odd)
    parsed = canon.withColumn("u", clock.iso_to_usecs(F.col("canonical"))).withColumn(
        "u0", clock.iso_to_usecs(F.col("original"))
    )
    again = parsed.withColumn("twice", clock.usecs_to_iso(F.col("u")))
    rows = again.select("original", "canonical", "changed", "u", "u0", "twice").collect()
    assert rows
    for r in rows:
        assert r["twice"] == r["canonical"] and r["u"] == r["u0"]
        assert r["changed"] == (r["canonical"] != r["original"])


#: Time texts that the job rejects, and their instant if it is certain all the same.
REJECTED = [
    ("2026-03-14T10:00:00+01:00", "2026-03-14T09:00:00"), ("2026-03-14T10:00:00.5-02", "2026-03-14T12:00:00.5"), (" 2026-3-4t1:2:3.1234567z  ", "2026-03-04T01:02:03.123456"),
    ("2026-01-01T00:30:00+14:00", "2025-12-31T10:30:00"), ("2026-01-01T00:30:00+14:01", None), ("2026-01-01T00:30:00+01:60", None), ("2026-01-01T00:30:00", None),
    ("2026-02-30T00:00:00+01:00", None), ("0000-01-01T00:00:00+01:00", None), ("2026-01-01T00:00:00.Z", None), ("2026-01-01T00:00:00+1", None), ("\t2026-01-01T00:00:00Z", None), ("Z", None),
]
