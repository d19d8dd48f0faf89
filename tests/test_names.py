import pandas as pd
import pytest

from tidewater.operators import messages
from tidewater.operators.running import running_sum
from tidewater.sources import topics
from tests.helpers import topic_of

# Name messages in arrival order with the first name and running total each yields.
STREAM = [
    ('{"name": "james bond"}', "JAMES", 5),
    ('{"name": "mary ann smith"}', "MARY", 9),
    ('{"name": "cher", "age": 1}', "CHER", 13),
    ('{"name": "james dean"}', "JAMES", 18),
    ('{"name": " a b"}', "", 18),
    ('{"name": ""}', "", 18),
    ('{"name": "a\\tb c"}', "A\tB", 21),
    ('{"name": "straße x"}', "STRASSE", 28),
    ('{"name": "a\U0001F600 b"}', "A\U0001F600", 31),
    ('{"name": 12}', "12", 33),
    ('{"name": null}', "NULL", 37),
    ('{"name": {"a": 1}}', "", 37),
]
# Records the name job rejects, with their reason.
REJECTED = [
    ("{}", "missing_field"),
    ('{"Name": "a"}', "missing_field"),
    ('{"name": "  "}', "blank_name"),
    ("{'name': 'x'}", "bad_json"),
    ("oops", "bad_json"),
    (None, "null_value"),
]


def test_rejections(spark):
    topic = topic_of(spark, [v for v, _ in REJECTED])
    reasons = messages.name_messages(topic).orderBy("seq").collect()
    assert [r["reason"] for r in reasons] == [r for _, r in REJECTED]


def _brute_force_totals(spark, tables):
    classified = messages.name_messages(topics.read_topic(spark, topics.table_path(tables, "name_topic")))
    pdf = classified.select("seq", "msg_partition", "msg_offset", "firstname", "length", "reason").toPandas()
    pdf = pdf.drop_duplicates("seq")
    return pdf[pdf["reason"].isna()].sort_values("seq").reset_index(drop=True)


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_running_sum_hot_key_and_copies(spark, width):
    # Invented rows: one key holds most rows, and some rows are exact copies.
    rows = [(i, "HOT" if i % 3 else f"K{i % 7}", i % 5) for i in range(200)]
    rows += [rows[10], rows[50], rows[51]]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = running_sum(df, "v", ["seq"], "t", keys=["k"], block_width=width, drop_copies_of="seq", start=100)
    got = {r["seq"]: r["t"] for r in out.collect()}
    pdf = pd.DataFrame(rows[:200], columns=["seq", "k", "v"])
    pdf["t"] = pdf.groupby("k")["v"].cumsum() + 100
    assert got == dict(zip(pdf["seq"], pdf["t"]))
