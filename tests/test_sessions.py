import datetime as dt
import json
import random

from tidewater.operators import messages
from tidewater.sources import storage, topics
from tidewater.streaming import sessions

from .helpers import rows_of

HOUR = dt.timedelta(hours=1)


def plain_sessions(records):
    found = []
    for name, at in sorted(records):
        if found and found[-1][0] == name and at - found[-1][2] <= HOUR:
            found[-1] = (name, found[-1][1], at, found[-1][3] + 1, found[-1][4] + len(name))
        else:
            found.append((name, at, at, 1, len(name)))
    return found


def test_sessions_merge_in_any_order_of_arrival(spark):
    pick = random.Random(6)
    start = dt.datetime(2026, 3, 1)
    gaps = [dt.timedelta(0), HOUR, HOUR + dt.timedelta(microseconds=1), dt.timedelta(minutes=20), dt.timedelta(hours=5)]
    rows, at = [], {n: start for n in ("ann", "bo", "")}
    for seq in range(90):
        name = pick.choice([*at])
        at[name] += pick.choice(gaps)
        rows.append((seq, 0, seq, at[name], json.dumps({"name": f"{name} x"})))
    rows.append((90, 0, 90, start, "no json"))
    source, sink, checkpoint = (storage.shared_work_dir(spark, n) for n in ("in", "sessions", "checkpoint"))
    pick.shuffle(rows)
    for part in range(4):
        late = rows[part::4] + rows[:3]
        spark.createDataFrame(late, topics.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if part % 2:
            sessions.start_session_stream(spark, source, sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    found = rows_of(sessions.sessions(spark, sink), *sessions.SESSION_SCHEMA.names)
    assert found == plain_sessions((json.loads(r[4])["name"].split(" ")[0].upper(), r[3]) for r in rows if r[0] < 90)


def test_one_batch_of_the_given_topic(spark, odd):
    topic = topics.read_topic(spark, topics.table_path(odd, "name_topic"))
    intervals = sessions.hourly_intervals(topic).where("reason is null").select(sessions.SESSION_SCHEMA.names)
    accepted = messages.name_messages(topic).where("reason is null").select("seq", "firstname", "msg_ts", "length").distinct().collect()
    found = rows_of(sessions.merge_sessions(intervals), "firstname", "session_start", "session_end", "records")
    assert found == [s[:4] for s in plain_sessions((r.firstname, r.msg_ts) for r in accepted)]
