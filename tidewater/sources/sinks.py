"""File-backed result topics with exactly-once batches.

A result topic is a folder. A job that publishes into it belongs to a submission, and each
checkpoint or batch job is a run of its own with its own batch numbers, so old and new
checkpoints can take turns without one being taken for the other::

    <sink>/submission=<n>/run=<id>/batch_id=<n>/attempt=<id>/status=published/...
    <sink>/submission=<n>/run=<id>/batch_id=<n>/attempt=<id>/status=quarantined/...
    <sink>/submission=<n>/_log/<version>.json    what the submission has handled so far
    <sink>/submission=<n>/_notes/...             tables that later batches look things up in

Each batch is written by one Spark job, partitioned by ``status``, so the published messages
and the quarantine of a batch are committed together by Spark's ``_SUCCESS`` file. A batch that is retried after a commit is skipped, and a
failed attempt is never read, so readers see every batch exactly once and nothing is deleted.
The log is written after the batch; a batch committed without it is entered by the next run.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources import storage

PUBLISHED = "published"
QUARANTINED = "quarantined"
#: Notes of like age are merged when there are this many of them.
MERGED_AT_ONCE = 8

_SUBMISSION = re.compile(r"/submission=(\d+)/")
_ATTEMPT = re.compile(r"/run=([^/]+)/batch_id=(\d+)/attempt=([^/]+)/_SUCCESS$")

Merge = Callable[[DataFrame], DataFrame]


def submissions(spark: SparkSession, sink_dir: str) -> list[int]:
    """Numbers of the submissions that have published into a result topic, from 1."""
    return sorted({int(_SUBMISSION.search(path)[1]) for path in storage.glob(spark, f"{sink_dir}/submission=*/run=*/_joined")})


class Submission:
    """A run's part in one submission of a job: writes its batches and notes what was handled."""

    def __init__(self, spark: SparkSession, sink_dir: str, run: str, replay: bool = False):
        """Finds the submission of ``run``. A new run joins the latest one or, with ``replay``, begins another."""
        self.spark, self.run = spark, run
        known = storage.glob(spark, f"{sink_dir}/submission=*/run={run}/_joined")
        if known:
            self.number = int(_SUBMISSION.search(known[0])[1])
        else:
            latest = max(submissions(spark, sink_dir), default=0)
            self.number = latest + 1 if replay or not latest else latest
        self.folder = f"{sink_dir}/submission={self.number}"
        if not known:
            storage.touch(spark, f"{self.folder}/run={run}/_joined")
        versions = storage.glob(spark, f"{self.folder}/_log/[0-9]*.json")
        self.version, self.checked = len(versions), False
        self.state = json.loads(storage.read_text(spark, versions[-1])) if versions else {"runs": {}, "notes": {}}

    def catch_up(self) -> None:
        """Takes over what other runs have entered since this one looked."""
        while storage.exists(self.spark, self._log(self.version)):
            self.state = json.loads(storage.read_text(self.spark, self._log(self.version)))
            self.version += 1

    def _log(self, version: int) -> str:
        return f"{self.folder}/_log/{version:012}.json"

    def left_out(self) -> list[tuple[str, int, str]]:
        """Run, batch and attempt of committed batches that the log lacks, because their run ended too early.

        Looked for once: runs take turns, so none ends while another is at work.
        """
        found: dict[tuple[str, int], str] = {}
        if self.checked:
            return []
        self.checked = True
        for marker in storage.glob(self.spark, f"{self.folder}/run=*/batch_id=*/attempt=*/_SUCCESS"):
            run, batch, attempt = _ATTEMPT.search(marker).groups()
            if int(batch) > self.state["runs"].get(run, -1):
                found.setdefault((run, int(batch)), attempt)
        return [(*key, attempt) for key, attempt in sorted(found.items())]

    def attempt_of(self, batch_id: int) -> str | None:
        """The committed attempt of one of this run's batches."""
        markers = storage.glob(self.spark, f"{self.folder}/run={self.run}/batch_id={batch_id}/attempt=*/_SUCCESS")
        return _ATTEMPT.search(markers[0])[3] if markers else None

    def next_batch(self) -> int:
        """The number after this run's last committed batch, for runs that keep no count of their own."""
        markers = storage.glob(self.spark, f"{self.folder}/run={self.run}/batch_id=*/attempt=*/_SUCCESS")
        return max((int(_ATTEMPT.search(marker)[2]) for marker in markers), default=-1) + 1

    def path(self, run: str, batch_id: int, attempt: str) -> str:
        return f"{self.folder}/run={run}/batch_id={batch_id}/attempt={attempt}"

    def write(self, df: DataFrame, batch_id: int, attempt: str | None = None) -> str:
        """Write ``df`` (with a ``status`` column) as one batch of this run, unless it is committed already."""
        done = self.attempt_of(batch_id)
        if not done:
            done = attempt or uuid.uuid4().hex[:12]
            df.write.partitionBy("status").parquet(self.path(self.run, batch_id, done))
        return done

    def note_path(self, note: str) -> str:
        return f"{self.folder}/_notes/{note}"

    def notes(self, kind: str) -> DataFrame | None:
        """All notes of one kind; None if there are none."""
        paths = [path for path, _ in self.state["notes"].get(kind, [])]
        return self.spark.read.parquet(*map(self.note_path, paths)) if paths else None

    def enter(self, run: str, batch_id: int, changes: dict, added: dict[str, tuple[str, Merge]]) -> dict:
        """Adds a batch to the log, with a note of each kind in ``added`` and how several such notes become one.

        Notes are kept as files of rising age. Eight of one age are merged into one of the next,
        so a batch reads and writes a number of files that hardly grows with the batches before it.
        """
        notes = dict(self.state["notes"])
        for kind, (note, merge) in added.items():
            held = [*notes.get(kind, []), [note, 0]]
            while len(held) >= MERGED_AT_ONCE and len({age for _, age in held[-MERGED_AT_ONCE:]}) == 1:
                last, name = held[-MERGED_AT_ONCE:], f"{kind}-{uuid.uuid4().hex[:12]}"
                rows = self.spark.read.parquet(*[self.note_path(path) for path, _ in last])
                merge(rows).write.parquet(self.note_path(name))
                held[-MERGED_AT_ONCE:] = [[name, last[0][1] + 1]]
            notes[kind] = held
        state = {**self.state, **changes, "runs": {**self.state["runs"], run: batch_id}, "notes": notes}
        if not storage.write_new(self.spark, self._log(self.version), json.dumps(state)):
            raise OSError(f"another run has entered a batch into {self.folder}; restart this one")
        self.state, self.version = state, self.version + 1
        return state


def committed_batches(spark: SparkSession, sink_dir: str, submission: int | None = None) -> list[str]:
    """Folders of all committed batches of one submission, by default the latest."""
    number = submission or max(submissions(spark, sink_dir), default=0)
    found: dict[tuple[str, str], str] = {}
    for marker in storage.glob(spark, f"{sink_dir}/submission={number}/run=*/batch_id=*/attempt=*/_SUCCESS"):
        run, batch, _ = _ATTEMPT.search(marker).groups()
        found.setdefault((run, batch), marker.removesuffix("/_SUCCESS"))
    return list(found.values())


def read_status(spark: SparkSession, sink_dir: str, status: str, schema: StructType, submission: int | None = None, run: str = "*") -> DataFrame:
    """All committed rows of one status and submission (by default the latest, of all runs), with a declared schema."""
    batches = set(committed_batches(spark, sink_dir, submission))
    number = submission or max(submissions(spark, sink_dir), default=0)
    found = storage.glob(spark, f"{sink_dir}/submission={number}/run={run}/batch_id=*/attempt=*/status={status}")
    paths = [path for path in found if path.rsplit("/", 1)[0] in batches]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, sink_dir: str, submission: int | None = None) -> dict:
    """The latest entry of a submission's log: its state and the names of its notes."""
    number = submission or max(submissions(spark, sink_dir), default=0)
    versions = storage.glob(spark, f"{sink_dir}/submission={number}/_log/[0-9]*.json")
    return json.loads(storage.read_text(spark, versions[-1])) if versions else {"runs": {}, "notes": {}}


def read_notes(spark: SparkSession, sink_dir: str, kind: str, submission: int | None = None) -> DataFrame | None:
    """All notes of one kind that a submission's log lists; None if there are none."""
    number = submission or max(submissions(spark, sink_dir), default=0)
    notes = read_log(spark, sink_dir, submission)["notes"].get(kind, [])
    return spark.read.parquet(*[f"{sink_dir}/submission={number}/_notes/{note}" for note, _ in notes]) if notes else None


def print_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass record batches on and print the ``value`` of every published row."""
    for batch in batches:
        rows = zip(batch.column("status").to_pylist(), batch.column("value").to_pylist())
        lines = [f"{value}\n" for status, value in rows if status == PUBLISHED]
        print("".join(lines), end="", flush=True)
        yield batch


def printed(df: DataFrame) -> DataFrame:
    """``df`` unchanged; the tasks that write it print its messages to their executor's log on the way."""
    return df.mapInArrow(print_messages, df.schema)


def publish_to_kafka(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint_dir: str | None = None):
    """Publish the ``value`` column of ``df`` to a Kafka topic, with no key.

    A batch DataFrame is written once; a streaming one starts a query (which
    needs ``checkpoint_dir``). Needs the Kafka connector on the classpath. Kafka
    delivery is at least once: consumers should drop repeated ``seq`` values,
    which is what the topic readers in this package do.
    """
    messages = df.select(F.col("value").cast("string").alias("value"))
    if df.isStreaming:
        return (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return None
