import pytest
from pyspark.sql import functions as F

from tidewater.functions.json import json_kind, strict_object, text_of
from tests.helpers import topic_of

CASES = [
    ('{"time": "x"}', "string", "x"),
    ('  {"time": "x"}\n', "string", "x"),
    ('{"time": "a", "time": "b"}', "string", "b"),
    ('{"time": 12}', "number", "12"),
    ('{"time": true}', "boolean", "true"),
    ('{"time": null}', "null", "null"),
    ('{"time": {"a": 1}}', "object", ""),
    ('{"time": [1]}', "array", ""),
    ('{"Time": "x"}', None, None),
    ('{}', None, None),
]
NOT_OBJECTS = ['{"time": "x"} trailing', "{'time': 'x'}", '[{"time": "x"}]', '{"time": "x"}{"time": "y"}',
               '{"time": "x"', '"x"', '12', 'oops', '{"time": NaN}', '{"time": "x",}', None]


def test_strict_object_fields(spark):
    df = topic_of(spark, [c[0] for c in CASES])
    m = df.select("seq", strict_object("value", ["time"]).alias("m"))
    out = m.select("seq", F.col("m").isNull().alias("bad"), json_kind(F.col("m.time")).alias("kind"),
                   text_of(F.col("m.time")).alias("text")).orderBy("seq").collect()
    for (value, kind, text), row in zip(CASES, out):
        assert not row["bad"], value
        assert row["kind"] == kind, value
        assert row["text"] == text, value


@pytest.mark.parametrize("value", NOT_OBJECTS)
def test_strict_object_rejects(spark, value):
    df = topic_of(spark, [value])
    assert df.select(strict_object("value", ["time"]).alias("m")).first()["m"] is None
