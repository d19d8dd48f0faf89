"""Byte-pair encoding and decoding of whole texts, with ranks held in contiguous arrays.

Distinct short pre-tokens of equal length form a matrix: one row per pre-token, with its
part boundaries and the rank of every adjacent pair side by side. Each step scans a row
for its minimum, deletes that boundary and refreshes the two ranks beside it, so all
rows of a matrix shrink together. A pre-token whose pairs no longer merge leaves with
its ids. Long pre-tokens, where repeated scans would cost the square of the length, keep
their ranks in a heap instead.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import vocabulary as vocabularies
from tidewater.llm.pretokens import Encoder, ragged, small_batches, text_chunks
from tidewater.llm.vocabulary import NO_MERGE, Vocabulary

LONGEST_SCANNED = 256


def merge_by_scan(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ragged sequences of byte symbols, and how many each sequence has."""
    ends = np.cumsum(lengths)
    order = np.argsort(lengths, kind="stable")
    places, counts, ids = [], np.zeros(len(lengths), np.int64), []
    groups = np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
    for group in groups:
        n = int(lengths[group[0]])
        parts = symbols[(ends[group] - n)[:, None] + np.arange(n)]
        done = _scan_rows(vocabulary, parts) if n <= LONGEST_SCANNED else [(np.array([i]), _merge_long(vocabulary, row)[None]) for i, row in enumerate(parts)]
        for rows, kept in done:
            counts[group[rows]] = kept.shape[1]
            places.append(np.repeat(group[rows], kept.shape[1]))
            ids.append(kept.ravel())
    return np.concatenate(ids)[np.argsort(np.concatenate(places), kind="stable")], counts


def _scan_rows(vocabulary: Vocabulary, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Finished rows of a matrix of parts: their numbers and their ids."""
    rows, width = np.arange(len(parts)), parts.shape[1]
    ranks = vocabulary.ranks(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(len(parts), width - 1)
    while width > 1:
        at = ranks.argmin(axis=1)
        lowest = ranks[np.arange(len(rows)), at]
        over = lowest == NO_MERGE
        if over.any():
            yield rows[over], parts[over]
            rows, parts, ranks, at, lowest = rows[~over], parts[~over], ranks[~over], at[~over], lowest[~over]
            if not len(rows):
                return
        line = np.arange(len(rows))
        parts[line, at] = vocabulary.merged[lowest]
        width -= 1
        parts = parts[np.arange(width + 1) != at[:, None] + 1].reshape(len(rows), width)
        if width > 1:
            ranks = ranks[np.arange(width) != at[:, None]].reshape(len(rows), width - 1)
            for pair in (at - 1, at):
                inside = np.flatnonzero((pair >= 0) & (pair < width - 1))
                there = pair[inside]
                ranks[inside, there] = vocabulary.ranks(parts[inside, there], parts[inside, there + 1])
    yield rows, parts


def _merge_long(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    ranks = vocabulary.ranks(symbols[:-1], symbols[1:])
    heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NO_MERGE)]
    heapq.heapify(heap)
    parts, current = symbols.tolist(), [*ranks.tolist(), int(NO_MERGE)]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    while heap:
        rank, i = heapq.heappop(heap)
        if current[i] != rank:
            continue
        gone = after[i]
        parts[i], parts[gone], current[gone] = int(vocabulary.merged[rank]), -1, -1
        after[i] = after[gone]
        if after[i] < len(parts):
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0:
                right = after[left]
                current[left] = int(vocabulary.ranks(np.array([parts[left]]), np.array([parts[right]]))[0]) if right < len(parts) else int(NO_MERGE)
                if current[left] != NO_MERGE:
                    heapq.heappush(heap, (current[left], left))
    return np.array([p for p in parts if p >= 0], np.int32)


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of a list of ids, special ones included; bytes that are no UTF-8 become U+FFFD."""
    return vocabulary.token_bytes[ragged(vocabulary.token_starts[ids], vocabulary.token_lengths[ids])].tobytes().decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``tokens``, the ids of its whole text as little-endian 32-bit integers.

    ``decode_tokens`` turns them back into
    text. Special strings inside a text become their ids; none are added. A null or empty
    text has no tokens. Repeated rows each give a row; other columns take no part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabularies.load(tokenizer), merge_by_scan)
        for batch in small_batches(batches):
            tokens = []
            for chunk in text_chunks(batch.column(1).to_pylist()):
                ids, ends = encoder.encode(chunk)
                tokens += [part.astype("<u4").tobytes() for part in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["id", "tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(encode, f"id {kind}, tokens binary").withColumnRenamed("id", id_column)


def decoded_texts(vocabulary: Vocabulary, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The text of each row's tokens, a few rows at a time, so that a task never holds the texts of a whole batch."""
    for batch in batches:
        for tokens in small_batches([batch]):
            yield pa.array([decode(vocabulary, np.frombuffer(t or b"", "<u4")) for t in tokens.to_pylist()], pa.string())


def decode_tokens(encoded: DataFrame, tokenizer: str, tokens_column: str = "tokens") -> DataFrame:
    """Adds ``decoded``, the text of each row's tokens; null tokens decode to an empty text."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decoded_texts(vocabularies.load(tokenizer), batches)

    return encoded.withColumn("decoded", text_of(encoded[tokens_column]))


def document_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count, and digests of the ids and of the decoded text."""
    tokenizer = vocabularies.tokenizer_path("byte_bpe_50k.json")
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return decode_tokens(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
