"""Queries against their DuckDB statements over the same tables."""

import duckdb
import pytest

from tidewater.plans import time_queries, topic_queries, word_queries
from tidewater.sources import topics

CASES = [
    (word_queries.word_count_by_file, word_queries.WORD_COUNT_BY_FILE_SQL),
    (word_queries.top_words, word_queries.TOP_WORDS_SQL),
    (word_queries.trending_words_daily, word_queries.TRENDING_WORDS_SQL),
    (word_queries.word_count_unicode, word_queries.WORD_COUNT_UNICODE_SQL),
    (word_queries.tokenize_lines, word_queries.TOKENIZE_LINES_SQL),
    (time_queries.timestamp_to_usecs, time_queries.TIMESTAMP_TO_USECS_SQL),
    (topic_queries.offset_gaps, topic_queries.OFFSET_GAPS_SQL),
    (topic_queries.retry_duplicates, topic_queries.RETRY_DUPLICATES_SQL),
    (topic_queries.topic_dedupe, topic_queries.TOPIC_DEDUPE_SQL),
    (topic_queries.topic_partition_summary, topic_queries.TOPIC_PARTITION_SUMMARY_SQL),
    (topic_queries.read_topic_from_offsets, topic_queries.READ_TOPIC_FROM_OFFSETS_SQL),
]
TABLES = ("time_topic", "name_topic", "text_lines")


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_query_matches_statement(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{topics.table_path(tables, name)}')")
    expected = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in query(spark, tables).collect())
    assert got == expected
