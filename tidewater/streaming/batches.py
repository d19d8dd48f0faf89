"""One step of a job over one batch of topic records, shared by batch and stream runs.

``run_batch`` is what ``foreachBatch`` calls for each micro-batch, and what a
batch job calls once with the whole table as batch 0:

1. unless this batch is already committed, drop records at or below the position the
   run starts after and, in a stream, those that the submission has handled; transform the
   rest and write them; each task also prints the messages it publishes, if asked to;
2. enter the batch into the submission's log, with the state it leaves behind.

Rows with equal ``seq`` are copies. Files may arrive in any order of ``seq``, and other
checkpoints may publish into the same submission between two batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.sources import sinks, storage
from tidewater.streaming import handled

Transform = Callable[[DataFrame, dict], DataFrame]


class Note(NamedTuple):
    """What a batch notes for later: made of its published rows, and how several such notes become one."""

    kind: str
    of: Callable[[DataFrame], DataFrame]
    merge: sinks.Merge


def _summary_columns(columns: list[str]) -> list:
    stats = [F.max("seq").alias("hwm")]
    if "totalchars" in columns:
        stats.append(F.max("totalchars").alias("total"))
    return stats


def _next_state(state: dict, summary: dict) -> dict:
    """The highest ``seq`` and total that any batch has reached."""
    reached = {name: [v for v in (state.get(name), summary.get(name)) if v is not None] for name in ("hwm", "total")}
    return {name: max(values) for name, values in reached.items() if values}


def _enter(to: sinks.Submission, run: str, batch_id: int, attempt: str, state: dict, note: Note | None, summary: dict | None, tracked: bool) -> None:
    path = to.path(run, batch_id, attempt)
    notes = {"handled": (f"handled-{attempt}", handled.merge_ranges)} if tracked and storage.exists(to.spark, to.note_path(f"handled-{attempt}")) else {}
    if storage.glob(to.spark, f"{path}/status=*"):
        written = to.spark.read.parquet(path)
        summary = summary or written.agg(*_summary_columns(written.columns)).first().asDict()
        if note:
            name = f"{note.kind}-{uuid.uuid4().hex[:12]}"
            note.of(written.where(F.col("status") == sinks.PUBLISHED)).write.parquet(to.note_path(name))
            notes[note.kind] = (name, note.merge)
    to.enter(run, batch_id, {**state, **_next_state(state, summary or {})}, notes)


def run_batch(
    batch: DataFrame,
    batch_id: int,
    to: sinks.Submission,
    transform: Transform,
    initial_state: dict,
    console: bool = False,
    track_handled: bool = False,
    note: Note | None = None,
) -> dict:
    """Process one batch exactly once and return the state it leaves.

    ``track_handled`` is for streams, whose batches may hold copies of earlier records.
    ``note`` is what later batches and readers need to know of the published rows.
    """
    to.catch_up()
    state = lambda: {**initial_state, **{k: v for k, v in to.state.items() if k not in ("runs", "notes")}}
    if batch_id <= to.state["runs"].get(to.run, -1):
        return state()
    for run, number, attempt in to.left_out():
        _enter(to, run, number, attempt, state(), note, None, track_handled)
    if batch_id <= to.state["runs"].get(to.run, -1):
        return state()
    attempt, start = uuid.uuid4().hex[:12], initial_state.get("hwm")
    fresh = batch if start is None else batch.where(F.col("seq") > F.lit(start))
    if track_handled:
        fresh = handled.not_handled(fresh, to.notes("handled"))
        handled.seq_ranges(fresh).write.parquet(to.note_path(f"handled-{attempt}"))
    out = transform(fresh, state()).withColumn("part", F.lit(attempt))
    out = sinks.printed(out) if console else out
    # The state this batch leaves is observed while it is written: no second pass.
    observation = Observation(f"batch-{attempt}")
    to.write(out.observe(observation, *_summary_columns(out.columns)), batch_id, attempt)
    _enter(to, to.run, batch_id, attempt, state(), note, observation.get, track_handled)
    return state()


def start_stream(stream: DataFrame, sink_dir: str, checkpoint_dir: str, each_batch: Callable[[DataFrame, int, sinks.Submission], object],
                 available_now: bool = True, replay: bool = False, output_mode: str = "append"):
    """Start a query that hands every micro-batch to ``each_batch``, with its part in the result topic.

    A checkpoint is one run, however often it is resumed. A fresh one adds to a used topic what
    it lacks or, with ``replay``, publishes everything again as a submission of its own.
    """
    runs: dict[str, sinks.Submission] = {}

    def call(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if run not in runs:
            runs[run] = sinks.Submission(spark, sink_dir, run, replay)
        each_batch(batch, batch_id, runs[run])

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(call).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
