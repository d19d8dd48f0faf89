import random
from bisect import bisect_right
from collections import Counter

from tidewater.operators import messages
from tidewater.plans import word_queries
from tidewater.sources import storage, topics
from tidewater.streaming import counts, current

from .helpers import rows_of, topic_of


def test_results_of_the_latest_runs(spark):
    pick = random.Random(8)
    log = [(seq, seq % 2, seq // 4, f"N{seq}", pick.randint(0, 12)) for seq in range(120)]
    expected = []
    for part in (0, 1):
        runs = []
        for row in [r for r in sorted(log, key=lambda r: (r[2], r[0])) if r[1] == part]:
            if not runs or row[4] < runs[-1][-1][4]:
                runs.append([])
            runs[-1].append(row)
        for n, run in enumerate(runs):
            later = max((r[4] for other in runs[n + 1 :] for r in other), default=-1)
            expected += [(seq, part, n + 1, name, total) for seq, _, _, name, total in run if total > later]
    df = spark.createDataFrame(log, current.RESULTS)
    for block in (4, 1 << 20):
        assert rows_of(current.current_results(df, block), "seq", "msg_partition", "run_no", "firstname", "totalchars") == sorted(expected)


def test_last_landing_of_each_file_counts(spark):
    lines = [("a", 1), ("a", 2), ("b", 1), ("a", 3), ("a", 1), ("a", 2), ("b", 1), ("b", 1), ("b", 5), ("c", 9)]
    df = spark.createDataFrame([(i, *line, f"w{i}") for i, line in enumerate(lines)], current.LINES)
    for block in (2, 1 << 20):
        assert [r[0] for r in rows_of(current.newest_landing(df, block), "seq")] == [4, 5, 7, 8, 9]
    assert rows_of(current.newest_word_counts(df), "word", "count") == [(f"w{i}", 1) for i in (4, 5, 7, 8, 9)]


def test_totals_at_clock_times(spark, odd):
    clocks, names = (topics.one_per_seq(f(topics.read_topic(spark, topics.table_path(odd, t)))) for f, t in ((current.clock_times, "time_topic"), (current.name_times, "name_topic")))
    created = sorted((r["at"], r["length"]) for r in names.collect())
    sums = [0]
    for _, length in created:
        sums.append(sums[-1] + length)
    expected = [(r.seq, r.usecs, n, sums[n]) for r in clocks.collect() for n in [bisect_right(created, (r.usecs, float("inf")))]]
    assert rows_of(current.totals_at_clock_times(clocks, names), "seq", "usecs", "names", "totalchars") == sorted(expected)


def test_lines_are_collected_once(spark, odd):
    """All lines arrive twice, over a restart."""
    lines = topics.read_text_lines(spark, topics.table_path(odd, "text_lines"))
    source, sink = (storage.shared_work_dir(spark, n) for n in ("in", "collected"))
    for _ in range(2):
        lines.write.mode("append").parquet(source)
        current.start_collecting(topics.read_text_lines_stream(spark, source), sink, f"{sink}-checkpoint", current.text_lines).awaitTermination()
    counted = word_queries.count_words(current.collected(spark, sink, current.LINES))
    assert Counter(dict(rows_of(counted, "word", "count"))) == Counter(dict(rows_of(word_queries.word_count(spark, odd), "word", "count")))


def _parses(df):
    """How often a plan applies the patterns that messages are taken apart with."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(value")


def test_streams_decode_each_message_once(spark, odd):
    """What a stream keeps of its messages costs one parse, as the decoding itself does."""
    read = lambda table: topics.read_topic(spark, topics.table_path(odd, table))
    times, names = messages.time_messages(read("time_topic")), messages.name_messages(read("name_topic"))
    of_times, of_names = _parses(times.select("seq", "usecs", "reason")), _parses(names.select("seq", "length", "reason"))
    assert of_times and of_names
    assert _parses(counts.minute_counts(read("time_topic"))) == of_times
    assert _parses(topics.one_per_seq(current.clock_times(read("time_topic")))) == of_times
    assert _parses(topics.one_per_seq(current.name_times(read("name_topic")))) == of_names


def test_minute_counts_keep_rejected_records(spark):
    values = ['{"time":"2026-03-01T00:00:59.5Z"}', '{"time":"2026-03-01T00:00:01Z"}', '{"time":"1969-12-31T23:59:59Z"}', '{"time":"soon"}', '{"time":"late"}', None]
    found = counts.minute_counts(topic_of(spark, values)).selectExpr("unix_seconds(minute) AS at", "messages", "seq", "reason", "status").collect()
    assert sorted(map(tuple, found), key=lambda r: r[2]) == [
        (1772323200, 2, 1, None, "published"), (-60, 1, 2, None, "published"),
        (None, None, 3, "bad_format", "quarantined"), (None, None, 4, "bad_format", "quarantined"), (None, None, 5, "null_value", "quarantined"),
    ]
