"""Made-up messages at the edges of what the jobs accept."""

import json

from pyspark.sql import functions as F

from tidewater.functions.json import strict_object
from tidewater.operators import messages
from tidewater.plans import topic_queries

from .helpers import topic_of


def test_year_zero_is_no_date(spark):
    topic = topic_of(spark, ['{"time": "0000-01-01T00:00:00Z"}', '{"time": "0001-01-01T00:00:00Z"}'])
    assert [r.reason for r in messages.time_messages(topic).orderBy("seq").collect()] == ["bad_date", None]


def test_blank_names_hold_spaces_only(spark):
    topic = topic_of(spark, ['{"name": "  "}', '{"name": "  \\n"}'])
    assert [r.reason for r in messages.name_messages(topic).orderBy("seq").collect()] == ["blank_name", None]


def test_nested_repeated_keys_are_an_object(spark):
    topic = topic_of(spark, ['{"name": {"a": 1, "a": 2}}', '{"name": [{"a": 1, "a": 2}]}', '{"Name": 1}'])
    found = messages.name_messages(topic).orderBy("seq").collect()
    assert [(r.kind, r.firstname, r.reason) for r in found] == [("object", "", None), ("array", "", None), (None, None, "missing_field")]
    times = topic_of(spark, ['{"time": {"a": 1, "a": 2}}', '{"Time": 1}'])
    assert [r.reason for r in messages.time_messages(times).orderBy("seq").collect()] == ["not_string", "missing_field"]


def test_exponent_numbers_keep_every_digit(spark):
    topic = topic_of(spark, [f'{{"usecs": {n}}}' for n in ("1.234567890123456789e18", "12.5e0", "1e30", "1e3")] + ['{"usecs": {"a": 1, "a": 2}}'])
    found = messages.usecs_messages(topic).orderBy("seq").collect()
    assert [(r.usecs, r.form) for r in found] == [(1234567890123456789, "float"), (None, "float"), (None, "float"), (1000, "float"), (None, "other")]


def test_an_object_of_many_members_is_read_as_one(spark, tmp_path):
    wide = json.dumps({f"k{i}": i for i in range(100_000)})
    topic = topic_of(spark, [wide, wide[:-1], '["a"]'])
    found = topic.select("seq", strict_object("value", []).isNotNull().alias("whole")).orderBy("seq")
    assert [r.whole for r in found.collect()] == [True, False, False]
    for name in ("time_topic", "name_topic", "usecs_topic", "firstname_topic"):
        topic.write.parquet(str(tmp_path / f"{name}.parquet"))
    audit = topic_queries.topic_landing_audit(spark, str(tmp_path))
    assert audit.agg(F.sum("not_json")).first()[0] == 8
