import json
import random

from pyspark.sql import functions as F

from tidewater.operators.runs import number_runs
from tidewater.plans import replay_queries

from .helpers import rows_of, topic_of


def test_runs_and_positions_match_a_plain_scan(spark):
    pick = random.Random(4)
    logs = {key: {o: pick.choice([None, *range(6)]) for o in sorted(pick.sample(range(60), pick.randint(1, 40)))} for key in range(12)}
    expected = []
    for key, log in logs.items():
        run, position, last = 1, 0, None
        for offset, value in log.items():
            if value is not None and last is not None and value < last:
                run, position = run + 1, 0
            last, position = value if value is not None else last, position + 1
            expected.append((key, offset, run, position))
    df = spark.createDataFrame([(k, o, v) for k, log in logs.items() for o, v in log.items()], "key int, at bigint, v bigint")
    for block in (1, 7, 1000):
        assert rows_of(number_runs(df, "v", "at", ["key"], block), "key", "at", "run_no", "position") == expected


#: Made-up messages: the input of a name job, and three runs of it, of which the second went wrong and the third stopped early.
NAMES = ["ann x", "bo y", None, "cleo", "dee z"]
RUNS = [[("ANN", 3), ("BO", 5), ("CLEO", 9), ("DEE", 12)], [("ANN", 3), ("BOB", 6), None, ("DEE", 12), ("DEE", 15)], [("ANN", 3)]]


def test_first_difference_of_each_run(spark):
    names = topic_of(spark, [n and json.dumps({"name": n}) for n in NAMES])
    told = [m and json.dumps({"firstname": m[0], "totalchars": m[1]}, separators=(",", ":")) for run in RUNS for m in run]
    results = topic_of(spark, told, offsets=[10 + 2 * i for i in range(len(told))])
    columns = ("msg_partition", "run_no", "messages", "differing", "msg_offset", "firstname", "totalchars", "expected_firstname", "expected_totalchars")
    for block in (3, 1 << 20):
        found = replay_queries.diverging_runs(names.union(names), results.union(results), block)
        assert rows_of(found, *columns) == [
            (0, 1, 4, 0, None, None, None, None, None), (0, 2, 5, 3, 20, "BOB", 6, "BO", 5), (0, 3, 1, 0, None, None, None, None, None),
        ]
    unmatched = replay_queries.diverging_runs(names.where(F.lit(False)), results).where("run_no = 3").first()
    assert (unmatched.differing, unmatched.firstname, unmatched.expected_firstname) == (1, "ANN", None)


def test_given_topics(spark, odd):
    """Every decoded message of the tables against a plain replay."""
    from tidewater.operators import messages
    from tidewater.sources import topics

    names, results = (topics.read_topic(spark, topics.table_path(odd, t)) for t in ("replay_name_topic", "replay_firstname_topic"))
    replay = {}
    for r in sorted(messages.name_messages(names).where("reason is null").select("msg_partition", "msg_offset", "firstname", "length").distinct().collect()):
        log = replay.setdefault(r.msg_partition, [])
        log.append((r.firstname, (log[-1][1] if log else 0) + r.length))
    expected, run, at, last, part = {}, 0, 0, None, None
    for r in sorted(messages.firstname_messages(results).select("msg_partition", "msg_offset", "firstname", "totalchars").distinct().collect(), key=lambda r: r[:2]):
        if r.msg_partition != part:
            part, run, at, last = r.msg_partition, 1, 0, None
        if r.totalchars is not None:
            run, at, last = (run + 1, 0, r.totalchars) if last is not None and r.totalchars < last else (run, at, r.totalchars)
        log = replay.get(part, [])
        wanted = log[at] if at < len(log) else (None, None)
        row = expected.setdefault((part, run), [0, 0, None])
        row[0] += 1
        if None in (r.firstname, r.totalchars) or (r.firstname, r.totalchars) != wanted:
            row[1], row[2] = row[1] + 1, row[2] or (r.msg_offset, r.firstname, r.totalchars, *wanted)
        at += 1
    found = {tuple(r)[:2]: [r.messages, r.differing, tuple(r)[4:] if r.differing else None] for r in replay_queries.name_job_replay_diff(spark, odd).collect()}
    assert found == expected and len(found) > 1
