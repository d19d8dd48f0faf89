"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

The 64 bits of a fingerprint are cut into ``max_bits + 3`` blocks. Two fingerprints that
differ in at most ``max_bits`` bits agree in at least three whole blocks, so each
fingerprint is filed under every choice of three, and only fingerprints of one file are
compared. Equal fingerprints are merged beforehand, and a file hands on links to one
member of each cluster instead of all its pairs. Joins sort and merge both sides, as
tables that grow with the documents would fill the driver if they were broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.sources import storage

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARED_BLOCKS = 3
#: Members of one file that a task compares at once; larger files are cut into tiles that meet in pairs.
TILE_ROWS = 8192
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the shingles' hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
    counts = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the 64 bits as a signed integer) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp bigint")


def block_masks(max_bits: int) -> list[int]:
    """A mask of bits for each choice of three of the ``max_bits + 3`` blocks."""
    edges = np.linspace(0, 64, max_bits + SHARED_BLOCKS + 1).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def cluster(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Members of each group that chains of close fingerprints connect, and the member they were reached from."""
    rest = np.unique(members)
    while len(rest) > 1:
        start, rest, waiting, found = rest[0], rest[1:], rest[:1], []
        while len(waiting) and len(rest):
            near = (np.bitwise_count(waiting[:64, None] ^ rest) <= max_bits).any(axis=0)
            found.append(rest[near])
            waiting, rest = np.concatenate([waiting[64:], rest[near]]), rest[~near]
        yield np.concatenate(found) if found else rest[:0], start


def close_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct ``fp`` within ``max_bits`` differing bits of each other."""
    files = F.array(*[F.struct(F.lit(n).alias("n"), F.col("fp").bitwiseAND(mask).alias("bits")) for n, mask in enumerate(block_masks(max_bits))])
    filed = fps.select("fp", F.explode(files).alias("file")).select("fp", F.xxhash64("file.n", "file.bits").alias("key"))
    sizes = filed.groupBy("key").count().filter("count > 1")
    tiles = F.ceil(F.col("count") / TILE_ROWS)
    own = F.pmod(F.xxhash64("fp"), tiles)
    met = filed.join(sizes.hint("merge"), "key").withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))})
    met = met.select("fp", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    spread = met.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            starts = np.flatnonzero(np.append(True, (held[1:, 1:] != held[:-1, 1:]).any(axis=1))) if len(held) else np.zeros(0, np.int64)
            whole = len(held) if batch is None else int(starts[-1]) if len(starts) else 0
            links = _links_of_files(held[:whole, 0].view(np.uint64) if whole else np.zeros(0, np.uint64), starts[starts < whole], max_bits)
            held = held[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(links[:, k].view(np.int64)) for k in (0, 1)], ["a", "b"])

    return spread.mapInArrow(link, "a bigint, b bigint").distinct()


def _links_of_files(fps: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within each file; files of two members, by far the most, are compared all at once."""
    sizes = np.diff(np.append(starts, len(fps)))
    pairs = starts[sizes == 2]
    close = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_bits] if len(pairs) else pairs
    links = [np.stack([fps[close], fps[close + 1]], axis=1)] if len(close) else []
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        links += [np.stack([found, np.full(len(found), root)], axis=1) for found, root in cluster(fps[start : start + size], max_bits) if len(found)]
    return np.ascontiguousarray(np.concatenate(links)) if links else np.zeros((0, 2), np.uint64)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest id reachable over close fingerprints, for every row.

    Shingles keep their repeats; a text with fewer words has one shingle, and a text
    without words has fingerprint 0 and is compared like any other. A row without a
    ``doc_id`` takes part, but gives no id to its group. Other columns take no part.
    """
    spark, folder = docs.sparkSession, storage.shared_work_dir(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words).write.parquet(folder)
    rows = spark.read.parquet(folder)
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(close_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.hint("merge"), distinct.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    grouped = rooted.select("fp", F.min("least").over(Window.partitionBy("root")).alias("component_id"))
    return rows.join(grouped.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group of near duplicates; all columns stay.

    Rows that share a ``doc_id`` are one document, of which one row stays. Rows without a
    ``doc_id`` all stay, as nothing tells which of them to keep.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    gone = groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).filter("first < doc_id").select("doc_id")
    whole = docs.select("doc_id", F.struct("*").alias("doc")).join(gone.hint("merge"), "doc_id", "left_anti")
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())).orderBy(F.xxhash64("doc.text"))
    return whole.withColumn("turn", F.row_number().over(same)).filter("turn = 1").select("doc.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
