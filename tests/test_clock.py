import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import clock

# Time texts and their epoch microseconds (None: not accepted).
VECTORS = [
    ("2022-02-05T15:20:09.429963Z", 1644074409429963),
    ("2022-02-07T23:26:17.272739Z", 1644276377272739),
    ("2022-02-05T15:20:09.4Z", 1644074409400000),
    ("2022-2-5T15:20:9.429963Z", 1644074409429963),
    ("2022-02-05t15:20:09.429963z", 1644074409429963),
    ("1969-12-31T23:59:58.999999Z", -1000001),
    ("2024-02-29T00:00:00.000001Z", 1709164800000001),
    ("2022-02-05T15:20:09Z", 1644074409000000),
    ("2300-01-01T00:00:00.000001Z", 10413792000000001),
    ("2022-02-05T15:20:09.4299631Z", None),
    ("2022-02-05T15:20:09.429963+01", None),
    ("2022-02-05T15:20:09.429963", None),
    ("2022-02-30T00:00:00.000001Z", None),
    ("2026-13-01T00:00:00Z", None),
    ("2026-03-01T24:00:00Z", None),
    ("2026-03-01T00:60:00Z", None),
    (" 2026-03-01T00:00:00Z", None),
    ("2023-02-29T00:00:00Z", None),
    ("2000-02-29T00:00:00Z", 951782400000000),
    ("1900-02-29T00:00:00Z", None),
]


def _usecs(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", clock.iso_to_usecs(F.col("t")).alias("u")).orderBy("i").collect()
    return [r["u"] for r in out]


def test_vectors(spark):
    assert _usecs(spark, [t for t, _ in VECTORS]) == [u for _, u in VECTORS]


def test_vectors_in_other_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _usecs(spark, [t for t, _ in VECTORS]) == [u for _, u in VECTORS]
        df = spark.createDataFrame([(1644074409429963,), (-1000001,)], "u long")
        assert [r[0] for r in df.select(clock.usecs_to_iso(F.col("u"))).collect()] == [
            "2022-02-05T15:20:09.429963Z", "1969-12-31T23:59:58.999999Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_reasons(spark):
    df = spark.createDataFrame([("2022-02-30T00:00:00Z",), ("2022-02-05T15:20:09.429963",), ("2022-02-05T15:20:09Z",)], "t string")
    u = clock.iso_to_usecs(F.col("t"))
    assert [r[0] for r in df.select(clock.iso_reject_reason(F.col("t"), u)).collect()] == ["bad_date", "bad_format", None]


# Epoch microseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z.
FIRST_USECS = -62135596800000000
LAST_USECS = 253402300799999999


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=FIRST_USECS, max_value=LAST_USECS), min_size=1, max_size=30))
def test_format_then_parse_is_identity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u long")
    back = df.select(F.col("u"), clock.usecs_to_iso(F.col("u")).alias("iso"))
    back = back.select("u", "iso", clock.iso_to_usecs(F.col("iso")).alias("b"))
    for row in back.collect():
        expected = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row["u"])).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        assert row["iso"] == expected.rjust(27, "0")
        assert row["b"] == row["u"]
