import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.plans import word_queries
from tidewater.sources import topics

SAMPLE = [
    "To be, or not to be,--that is the question:--",
    "Whether 'tis nobler in the mind to suffer",
    "The slings and arrows of outrageous fortune",
    "Or to take arms against a sea of troubles,",
]
EDGES = [("a, b--", ["a", "b"]), ("'tis a", ["", "tis", "a"]), ("", [""]), ("--", []),
         ("café_1 über", ["caf", "_1", "ber"])]


def java_split_words(line):
    """Tokens of ``line.toLowerCase.split("\\\\W+")``: a kept leading empty token, no trailing ones."""
    parts = re.split(r"\W+", line.lower(), flags=re.ASCII)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def _tokens(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, text string")
    return [r[0] for r in df.orderBy("i").select(text.word_tokens(F.col("text"))).collect()]


def test_sample_counts(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLE], "text string")
    counts = {r["word"]: r["count"] for r in word_queries.count_words(df).collect()}
    assert sum(counts.values()) == 34 and len(counts) == 26
    assert counts["to"] == 4 and counts["the"] == 3 and counts["be"] == 2 and "" not in counts


def test_edge_tokens(spark):
    assert _tokens(spark, [e for e, _ in EDGES]) == [t for _, t in EDGES]


def test_word_count_matches_brute_force(spark, odd):
    lines = topics.read_text_lines(spark, topics.table_path(odd, "text_lines"))
    expected = Counter()
    for (line,) in lines.select("text").collect():
        expected.update(java_split_words(line))
    got = {r["word"]: r["count"] for r in word_queries.word_count(spark, odd).collect()}
    assert got == dict(expected)
    tokens = word_queries.tokenize_lines(spark, odd)
    assert tokens.count() == sum(expected.values())
    by_file = word_queries.word_count_by_file(spark, odd).groupBy("word").agg(F.sum("count").alias("c"))
    assert {r["word"]: r["c"] for r in by_file.collect()} == dict(expected)


def test_unicode_words_and_top(spark, odd):
    lines = topics.read_text_lines(spark, topics.table_path(odd, "text_lines"))
    expected = Counter()
    for (line,) in lines.select("text").collect():
        expected.update(re.findall(r"[^\W]+", line.lower()))
    got = {r["word"]: r["count"] for r in word_queries.word_count_unicode(spark, odd).collect()}
    common = [w for w in expected if w.isascii()]
    assert all(got.get(w) == expected[w] for w in common)
    top = word_queries.top_words(spark, odd).orderBy("rank").collect()
    counts = {r["word"]: r["count"] for r in word_queries.word_count(spark, odd).collect()}
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:100]
    assert [(r["word"], r["count"]) for r in top] == ranked


def test_lengths_and_running_total(spark, odd):
    lines = topics.read_text_lines(spark, topics.table_path(odd, "text_lines")).toPandas()
    got = word_queries.line_lengths(spark, odd).toPandas().set_index("line_id")
    for line_id, t in zip(lines["line_id"], lines["text"]):
        assert got.loc[line_id, "utf16_units"] == len(t.encode("utf-16-le")) // 2
        assert got.loc[line_id, "code_points"] == len(t)
        assert got.loc[line_id, "utf8_bytes"] == len(t.encode("utf-8"))
    total = word_queries.global_running_total(spark, odd).toPandas().sort_values("line_id")
    assert (total["total_chars"] == total["chars"].cumsum()).all()


def test_sketches(spark, odd):
    counts = {r["word"]: r["count"] for r in word_queries.word_count(spark, odd).collect()}
    n = sum(counts.values())
    est = word_queries.distinct_words_approx(spark, odd).first()[0]
    assert abs(est - len(counts)) <= 0.03 * len(counts)
    sketch = {r["word"]: r["est_count"] for r in word_queries.word_frequency_sketch(spark, odd).collect()}
    assert set(sketch) == {w for w, c in counts.items() if c >= 0.001 * n}
    assert all(counts[w] <= c <= counts[w] + 0.0002 * n for w, c in sketch.items())


@pytest.mark.parametrize("name,query,sql", [
    ("word_count", word_queries.word_count, word_queries.WORD_COUNT_SQL),
    ("line_lengths", word_queries.line_lengths, word_queries.LINE_LENGTHS_SQL),
    ("global_running_total", word_queries.global_running_total, word_queries.GLOBAL_RUNNING_TOTAL_SQL),
])
def test_duckdb_statements(spark, sf001, name, query, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW text_lines AS SELECT * FROM read_parquet('{topics.table_path(sf001, 'text_lines')}')")
    expected = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = query(spark, sf001)
    assert sorted(tuple(r) for r in got.collect()) == expected
