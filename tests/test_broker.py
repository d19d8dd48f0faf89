"""Both jobs on made-up records in the layout a broker delivers."""

import datetime as dt

import pyarrow as pa

from tidewater.plans import broker_jobs
from tidewater.sources import sinks


def test_partition_and_offset_tell_records_apart(spark):
    at = dt.datetime(2026, 3, 1)
    records = lambda rows: spark.createDataFrame(
        [(None, v and v.encode(), "t", p, o, at) for p, o, v in rows],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    ada, time = '{"name": "ada l"}', '{"time": "1970-01-01T00:00:01Z"}'
    names = [(1, 0, ada), (0, 7, ada), (0, 8, ada), (0, 8, ada), (1, 2**40, '{"name": "bo"}'), (1, 1, "oops")]
    accepted, rejected = broker_jobs.run_on_broker_records(records([(0, 0, time), (3, 0, time), (3, 1, None)]), records(names))
    assert sorted(tuple(r) for r in accepted.where("topic = 'name_topic'").collect()) == [
        ("name_topic", 0, 7, None, "ADA", 3), ("name_topic", 0, 8, None, "ADA", 6),
        ("name_topic", 1, 0, None, "ADA", 9), ("name_topic", 1, 2**40, None, "BO", 11),
    ]
    assert sorted(tuple(r)[:4] for r in accepted.where("topic = 'time_topic'").collect()) == [("time_topic", 0, 0, 10**6), ("time_topic", 3, 0, 10**6)]
    assert sorted(tuple(r)[:4] for r in rejected.collect()) == [("name_topic", 1, 1, "bad_json"), ("time_topic", 3, 1, "null_value")]


def test_every_published_message_is_printed(capfd):
    rows = pa.RecordBatch.from_pydict({"value": [f"m{i}" for i in range(50)], "status": ["published", "quarantined"] * 25})
    assert list(sinks.print_messages(iter([rows, rows]))) == [rows, rows]
    assert capfd.readouterr().out.split() == [f"m{i}" for i in range(0, 50, 2)] * 2
