import json

import pandas as pd
from pyspark.sql import functions as F

from tidewater.functions.json import top_level_fields
from tidewater.plans import result_queries, topic_queries
from tidewater.sources import topics


def _topic(spark, tables, name):
    return topics.read_topic(spark, topics.table_path(tables, name)).toPandas()


def test_dedupe_is_idempotent(spark, odd):
    out = topic_queries.topic_dedupe(spark, odd)
    raw = _topic(spark, odd, "name_topic")
    assert out.count() == raw["seq"].nunique()
    assert out.dropDuplicates(["seq"]).count() == out.count()


def test_partition_summary(spark, odd):
    raw = _topic(spark, odd, "time_topic")
    got = topic_queries.topic_partition_summary(spark, odd).toPandas().set_index("msg_partition")
    for part, g in raw.groupby("msg_partition"):
        records = g.drop_duplicates("seq")
        row = got.loc[part]
        assert row["records"] == len(records)
        assert row["copies"] == len(g) - len(records)
        assert row["missing_offsets"] == g["msg_offset"].max() - g["msg_offset"].min() + 1 - g["msg_offset"].nunique()
        assert row["tombstones"] == records["value"].isna().sum()


def test_offset_gaps(spark, odd):
    raw = _topic(spark, odd, "name_topic")
    expected = []
    for part, g in raw.groupby("msg_partition"):
        offs = sorted(set(g["msg_offset"]))
        expected += [(part, a + 1, b - 1, b - a - 1) for a, b in zip(offs, offs[1:]) if b - a > 1]
    got = [tuple(r) for r in topic_queries.offset_gaps(spark, odd).collect()]
    assert sorted(got) == sorted(expected)


def test_retry_duplicates(spark, odd):
    raw = _topic(spark, odd, "name_topic").drop_duplicates("seq").sort_values(["msg_partition", "msg_offset", "seq"])
    expected = []
    for part, g in raw.groupby("msg_partition"):
        prev = None
        for seq, off, value in zip(g["seq"], g["msg_offset"], g["value"]):
            if prev is not None and value is not None and prev[1] == value:
                expected.append((seq, part, off, prev[0]))
            prev = (seq, value)
    got = [tuple(r) for r in topic_queries.retry_duplicates(spark, odd).collect()]
    assert sorted(got) == sorted(expected)


def _reject(name):
    raise ValueError(name)


def _is_object(value):
    try:
        return isinstance(json.loads(value, parse_constant=_reject), dict)
    except ValueError:
        return False


def test_landing_audit(spark, odd):
    got = {r["topic"]: r for r in topic_queries.topic_landing_audit(spark, odd).collect()}
    for name in topic_queries.TOPIC_TABLES:
        raw = _topic(spark, odd, name)
        row = got[name]
        assert row["rows"] == len(raw) and row["records"] == raw["seq"].nunique()
        assert row["copies"] == len(raw) - raw["seq"].nunique()
        assert row["seq_conflicts"] == 0
        records = raw.drop_duplicates("seq")
        assert row["tombstones"] == records["value"].isna().sum()
        assert row["not_json"] == sum(1 for v in records["value"] if v is not None and not _is_object(v))


def _json_type(value):
    names = {str: "string", int: "integer", float: "float", bool: "boolean", type(None): "null", list: "array"}
    return names.get(type(value), "object")


def _fields(value):
    """Last type of each top-level field; None if the value is no strict JSON object."""
    try:
        found = json.loads(value, parse_constant=_reject)
    except (ValueError, TypeError):
        return None
    return {k: _json_type(v) for k, v in found.items()} if isinstance(found, dict) else None


def test_field_inventory(spark, odd):
    expected = {}
    for name in topic_queries.TOPIC_TABLES:
        for row in _topic(spark, odd, name).drop_duplicates("seq").itertuples():
            for field, kind in (_fields(row.value) or {}).items():
                expected.setdefault((name, field, kind), []).append(row.msg_ts)
    found = {(r.topic, r.field, r.type): r for r in topic_queries.topic_field_inventory(spark, odd).collect()}
    assert found.keys() == expected.keys()
    for key, times in expected.items():
        assert (found[key].records, found[key].first_ts, found[key].last_ts) == (len(times), min(times), max(times))
        assert found[key].expected == (topic_queries.EXPECTED_FIELDS[key[0]].get(key[1]) == key[2])


def test_top_level_fields(spark):
    # Made-up messages: repeated and empty names, quotes and braces inside strings, number forms, nested repeats.
    values = [
        r'{"a":1,"b":1.0,"c":1e3,"d":"x","e":null,"f":{"z":1},"g":[1],"h":true,"":-0}', '{"a":1,"a":"2"}', '{"a":{"x":1,"x":2},"b":[{"y":1,"y":2}]}',
        r'{"a":"{\"b\":1}","\u0061b\"":"[","c":"\\","d":"true"}', '{}', ' {"a" : 123456789012345678901234567890 } ', '{"a":1E400}',
        '{"a":1} x', '[{"a":1}]', '{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}', "null", "", None,
    ]
    frame = spark.createDataFrame(list(enumerate(values)), "i int, value string").select("i", top_level_fields(F.col("value")).alias("f"))
    for i, fields in frame.collect():
        assert (None if fields is None else {f.name: f.type for f in fields}) == _fields(values[i]), values[i]


def test_read_from_offsets(spark, odd):
    topic = topics.read_topic(spark, topics.table_path(odd, "time_topic"))
    raw = topic.select("seq", "msg_partition", "msg_offset", F.unix_micros("msg_ts").alias("us")).toPandas()
    raw = raw.drop_duplicates("seq")
    start = 1773619200000000  # 2026-03-16T00:00:00Z
    expected = set()
    for part, g in raw.groupby("msg_partition"):
        after = g[g["us"] >= start]
        if len(after):
            first = after["msg_offset"].min()
            expected |= set(g[g["msg_offset"] >= first]["seq"])
    got = {r["seq"] for r in topic_queries.read_topic_from_offsets(spark, odd).collect()}
    assert got == expected


def test_firstname_runs_and_consistency(spark, odd):
    runs = result_queries.firstname_topic_runs(spark, odd).toPandas()
    decoded = result_queries.read_firstname_results(spark, odd).toPandas()
    ok = decoded.dropna(subset=["firstname", "totalchars"]).sort_values(["msg_partition", "msg_offset"])
    n_runs = 0
    for part, g in ok.groupby("msg_partition"):
        totals = list(g["totalchars"])
        n_runs += 1 + sum(1 for a, b in zip(totals, totals[1:]) if b < a)
    assert len(runs) == n_runs
    assert runs["records"].sum() == len(ok)
    bad = result_queries.firstname_topic_consistency(spark, odd).toPandas()
    expected_bad = 0
    for part, g in ok.groupby("msg_partition"):
        prev = None
        for name, total in zip(g["firstname"], g["totalchars"]):
            length = len(name.encode("utf-16-le")) // 2
            start = prev is None or total < prev
            if total != length + (0 if start else prev):
                expected_bad += 1
            prev = total
    assert len(bad) == expected_bad


def test_usecs_decoding(spark, odd):
    forms = result_queries.usecs_value_forms(spark, odd).toPandas()
    assert forms["records"].sum() == _topic(spark, odd, "usecs_topic")["seq"].nunique()
    iso = result_queries.usecs_to_iso(spark, odd).toPandas()
    per_day = iso["iso"].str[:10].value_counts().to_dict()
    daily = {str(r["day"]): r["results"] for r in result_queries.usecs_daily_counts(spark, odd).collect()}
    assert daily == per_day
    for u, text in zip(iso["usecs"][:500], iso["iso"][:500]):
        ts = pd.Timestamp(u, unit="us")
        assert text == ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
