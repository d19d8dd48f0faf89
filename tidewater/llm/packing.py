"""Packs tokenised examples into training sequences: vector bin packing with a dot-product heuristic.

An example makes demands in several dimensions at once (tokens, segments, loss-bearing
tokens), and a sequence has a limit in each. Sequences are filled one at a time: of all
examples that still fit, the next is the one whose demands point most in the direction of
the room that is left. Examples are dealt at random into groups of bounded size that are
packed independently, so only the last sequence of a group can stay far from full.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import vocabulary as vocabularies
from tidewater.llm.pretokens import Encoder, small_batches, text_chunks
from tidewater.llm.token_counts import merge_together
from tidewater.sources import storage

END_OF_TEXT = 2
GROUP_ROWS = 8192


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096


def fill_bins(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each example and its turn in the bin. An example over a limit gets a bin of its own."""
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    order = np.argsort(kind_of.ravel(), kind="stable")
    left = np.bincount(kind_of.ravel(), minlength=len(kinds))
    taken = np.cumsum(left) - left
    bins, turns = np.zeros(len(demands), np.int64), np.zeros(len(demands), np.int64)
    share = kinds / np.maximum(limits, 1)
    weights = (share * left[:, None]).sum(axis=0)
    pull = share * (weights / max(weights.sum(), 1e-12))
    number = 0
    oversized = (kinds > limits).any(axis=1)
    for kind in np.flatnonzero(oversized):
        for example in order[taken[kind] : taken[kind] + left[kind]]:
            bins[example], number = number, number + 1
    keep = ~oversized
    kinds, pull, left, taken = kinds[keep], pull[keep], left[keep], taken[keep]
    while len(kinds):
        room, turn = limits.copy(), 0
        choice = np.flatnonzero(left)
        while len(choice):
            best = choice[np.argmax(pull[choice] @ (room / np.maximum(limits, 1)))]
            example = order[taken[best]]
            bins[example], turns[example] = number, turn
            taken[best] += 1
            left[best] -= 1
            room = room - kinds[best]
            turn += 1
            choice = choice[(left[choice] > 0) & (kinds[choice] <= room).all(axis=1)]
        number += 1
        if (left == 0).sum() * 2 > len(left) or not left.any():
            keep = left > 0
            kinds, pull, left, taken = kinds[keep], pull[keep], left[keep], taken[keep]
    return bins, turns


def pack_examples(examples: DataFrame, limits: Limits = Limits(), group_rows: int = GROUP_ROWS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (in tokens, gapless from 0) to examples.

    ``examples`` needs the columns ``length``, ``segments`` and ``loss_tokens`` (nulls
    count as 0) and no column named ``sequence_id`` or ``offset``. An example that alone
    exceeds a limit gets a sequence of its own. The rows are first written to the shared
    checkpoint folder, so that they are dealt into the same groups whenever a task is
    repeated. An empty input gives an empty result.
    """
    spark = examples.sparkSession
    staged = storage.shared_work_dir(spark, "packing")
    examples.withColumn("_deal", F.rand()).write.parquet(staged)
    rows = spark.read.parquet(staged)
    groups = max(1, math.ceil(rows.count() / group_rows))
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_deal", kind="stable")
        demands = group[["length", "segments", "loss_tokens"]].fillna(0).to_numpy(np.int64)
        bins, turns = fill_bins(demands, capacity)
        group["sequence_id"] = (group["_group"].to_numpy(np.int64) << 32) + bins
        order = np.lexsort((turns, bins))
        before = np.cumsum(demands[order, 0]) - demands[order, 0]
        first = np.append(True, np.diff(bins[order]) != 0)
        offsets = np.empty(len(group), np.int64)
        offsets[order] = before - before[first][np.cumsum(first) - 1]
        return group.assign(offset=offsets).drop(columns=["_deal", "_group"])

    schema = T.StructType([*examples.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return rows.withColumn("_group", F.floor(F.col("_deal") * groups).cast("long")).groupBy("_group").applyInPandas(pack, schema)


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = 4096, end_id: int = END_OF_TEXT) -> DataFrame:
    """Each document's ids with an end id, cut into pieces of ``longest`` tokens and a rest.

    A null text is empty and gives one piece that holds the end id alone. Repeated rows
    are documents of their own. Columns: doc_id, start, length, ids_crc32, doc_tokens.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(vocabularies.load(tokenizer), merge_together), np.array([end_id], "<u4")
        for batch in small_batches(batches):
            row, pieces = 0, []
            for chunk in text_chunks(batch.column(1).to_pylist()):
                ids, ends = encoder.encode(chunk)
                for part in np.split(ids, ends[:-1]):
                    whole = np.append(part.astype("<u4"), end)
                    pieces += [(row, at, min(longest, len(whole) - at), zlib.crc32(whole[at : at + longest]), len(whole)) for at in range(0, len(whole), longest)]
                    row += 1
            numbers = np.array(pieces, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(numbers[0])), *map(pa.array, numbers[1:])], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits()) -> DataFrame:
    """Packs whole documents for pre-training, where every token bears loss; one row per piece."""
    pieces = token_pieces(docs, tokenizer, min(limits.tokens, limits.loss_tokens))
    packed = pack_examples(pieces.withColumns({"segments": F.lit(1).cast("long"), "loss_tokens": F.col("length")}), limits)
    return packed.drop("segments", "loss_tokens")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabularies.tokenizer_path("word_bpe_49k.json"))
