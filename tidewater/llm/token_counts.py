"""Token counts of texts by rank-synchronous merging.

The distinct pre-tokens of a batch lie one after the other in one array of symbols. In
each step every pre-token looks up its lowest-ranked adjacent pair and merges all its
occurrences at once; a pre-token leaves when none of its pairs can merge. What survives
is counted. A merged symbol only takes part in later-ranked merges, so merging equal
pairs together gives the same tokens as merging them one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import vocabulary as vocabularies
from tidewater.llm.pretokens import Encoder, ragged, small_batches, text_chunks
from tidewater.llm.vocabulary import NO_MERGE, Vocabulary

CONTEXT_TOKENS = 2048


def merge_together(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Surviving symbols of ragged sequences, and how many each sequence keeps."""
    symbols, kept = symbols.copy(), np.ones(len(symbols), bool)
    place = np.arange(len(symbols))
    live, size = symbols.copy(), lengths.copy()
    ranks = _pair_ranks(vocabulary, live, size)
    while len(size):
        starts = np.cumsum(size) - size
        lowest = np.minimum.reduceat(ranks, starts)
        going = lowest != NO_MERGE
        if not going.all():
            symbols[place] = live
            held = np.repeat(going, size)
            live, place, ranks = live[held], place[held], ranks[held]
            size, lowest = size[going], lowest[going]
            if not len(size):
                break
        at = np.flatnonzero(ranks == np.repeat(lowest, size))
        run = np.append(True, np.diff(at) != 1)
        at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
        live[at] = vocabulary.merged[ranks[at]]
        kept[place[at + 1]] = False
        stays = np.ones(len(live), bool)
        stays[at + 1] = False
        ends = np.cumsum(size)
        size = size - np.diff(np.searchsorted(at, ends), prepend=0)
        moved = at - np.arange(len(at))
        live, place, ranks = live[stays], place[stays], ranks[stays]
        fresh = np.zeros(len(live) + 1, bool)
        fresh[moved] = fresh[moved - 1] = True
        ranks[fresh[:-1]] = NO_MERGE
        fresh[np.cumsum(size) - 1] = fresh[-1] = False
        inner = np.flatnonzero(fresh)
        ranks[inner] = vocabulary.ranks(live[inner], live[inner + 1])
    return symbols[kept], np.add.reduceat(kept, np.cumsum(lengths) - lengths, dtype=np.int64)


def _pair_ranks(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ranks = np.full(len(symbols), NO_MERGE, np.int32)
    ranks[:-1] = vocabulary.ranks(symbols[:-1], symbols[1:])
    ranks[np.cumsum(lengths) - 1] = NO_MERGE
    return ranks


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` and ``n_tokens`` of its whole text.

    Special strings inside a text count as one token each; none are added. A null text
    is empty and has no tokens. Repeated rows each give a row, whatever their id; other
    columns take no part. ``tokenizer`` is a path that every executor can read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabularies.load(tokenizer), merge_together)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            tokens = [encoder.count(chunk) for chunk in text_chunks(texts)]
            sizes = [len(t.encode()) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.concatenate([*tokens, np.zeros(0, np.int64)]), pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = count_tokens(docs, vocabularies.tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", counts.n_tokens > CONTEXT_TOKENS)
