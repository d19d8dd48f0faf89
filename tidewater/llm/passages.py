"""Removes byte passages that an earlier document also holds: suffix-array deduplication.

A passage is any string of ``LENGTH`` bytes. Sorting every suffix would move the text
dozens of times over, so only suffixes that can matter are moved:

1. Each string has an anchor, the run of ``GRAM`` bytes in it with the smallest hash, so
   equal strings have equal anchors. Documents are dealt into blocks; blocks ask, with
   short hashes, which anchors other documents have too.
2. Suffixes around shared anchors go to buckets, range-partitioned by the anchor's leading
   bytes between splitters that are sampled from the documents. Equal strings begin alike
   at their anchors and so never part at a boundary between buckets. There are only so many
   ranges; in a large corpus each is dealt into more buckets by the anchor's hash.
3. Each bucket sorts its strings by multikey quicksort, eight bytes at a time and only
   where they still tie, and finds for each whether a smaller document has it.
4. The answers return to the blocks, which cut the covered bytes out.

A block sends a passage once, for the smallest of its documents that hold it, so a bucket
receives a passage at most once from each block, however many documents repeat it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.pretokens import alike, ragged
from tidewater.sources import storage

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 1 << 20
#: Ranges of anchors, at most; beyond, each range is dealt into several buckets by the anchor's hash.
RANGES = 4096
#: Anchors that the splitters are chosen from: so many for each range, and so many of one text at most.
SAMPLED = 64
#: Hashes looked at together.
CACHED = 1 << 14
_MIX = np.uint64(0x9E3779B97F4A7C15)
ADDED = ("kept", "n_bytes", "n_removed", "n_spans")


class Block:
    """Runs of strings with the same anchor, in the texts of one block in a fixed order."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        encoded = [(t or "").encode() for t in texts]
        last = np.iinfo(np.int64).max
        self.order = sorted(range(len(texts)), key=lambda i: (last if ids[i] is None else ids[i], encoded[i]))
        self.ids = np.array([last if ids[i] is None else ids[i] for i in self.order], np.int64)
        self.raw = np.frombuffer(b"".join(encoded[i] for i in self.order), np.uint8)
        self.ends = np.cumsum([len(encoded[i]) for i in self.order])
        self.start = self.count = self.place = np.zeros(0, np.int64)
        self.anchor = np.zeros(0, np.uint64)
        if len(self.raw) >= LENGTH:
            self._find_runs()
        self.doc = np.searchsorted(self.ends, self.start, side="right")

    def _find_runs(self) -> None:
        span = LENGTH - GRAM + 1
        grams, least = least_hashes(self.raw, span)
        edge = np.append(True, least[1:] != least[:-1])
        edge[self.ends[self.ends < len(least)]] = True
        first = np.flatnonzero(edge)
        doc_end = self.ends[np.searchsorted(self.ends, first, side="right")]
        count = np.clip(doc_end - LENGTH + 1 - first, 0, np.diff(first, append=len(least)))
        self.start, self.count = first[count > 0], count[count > 0]
        self.anchor = least[self.start]
        self.place = self.start + (np.lib.stride_tricks.sliding_window_view(grams, span)[self.start] == self.anchor[:, None]).argmax(axis=1)

    def choose(self, rows: np.ndarray) -> None:
        self.start, self.count, self.anchor, self.place, self.doc = (x[rows] for x in (self.start, self.count, self.anchor, self.place, self.doc))

    def questions(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors in order of their buckets: bucket, 32-bit hash, whether two documents of the block have it; and each run's anchor."""
        anchors, which = np.unique(self.anchor, return_inverse=True)
        low, high = np.full(len(anchors), len(self.ends)), np.full(len(anchors), -1)
        np.minimum.at(low, which, self.doc)
        np.maximum.at(high, which, self.doc)
        return ((anchors >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64), anchors.astype(np.uint32), high > low, which

    def leading(self) -> np.ndarray:
        """The bytes of each run's anchor."""
        return bytes_at(self.raw, self.place, f"S{GRAM}")

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """The first of each set of runs with equal bytes, by document, and the set of every run."""
        return alike(self.raw, self.start, self.count + LENGTH - 1)


def least_hashes(raw: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``GRAM`` bytes from each place on, and the smallest of each ``span`` hashes in a row.

    Both are worked out in parts that stay in the processor's cache.
    """
    grams = np.empty(len(raw) - GRAM + 1, np.uint64)
    least = np.empty(len(grams) - span + 1, np.uint64)
    for begin in range(0, len(least), CACHED):
        part = raw[begin : begin + CACHED + span + GRAM - 2]
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).astype(np.uint64)
        found = eight[:-8] * _MIX
        found ^= found >> np.uint64(32)
        found += eight[8:]
        found *= _MIX
        found ^= found >> np.uint64(32)
        found *= _MIX
        found ^= found >> np.uint64(29)
        grams[begin : begin + len(found)] = found
        width = 1
        while width < span:
            step = min(width, span - width)
            found = np.minimum(found[:-step], found[step:])
            width += step
        least[begin : begin + len(found)] = found
    return grams, least


def bytes_at(raw: np.ndarray, places: np.ndarray, kind: str) -> np.ndarray:
    """What stands at some places of ``raw``, read as values of ``kind``, without an index for each byte."""
    size = np.dtype(kind).itemsize
    return np.ndarray(max(len(raw) - size + 1, 0), kind, raw, strides=(1,))[places]


def sort_strings(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings that occur twice or more, equal ones side by side, and where each set of equals begins."""
    rest, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        keys = bytes_at(raw, starts[rest] + offset, ">u8").astype(np.uint64)
        order = np.lexsort((keys, group)) if offset else np.argsort(keys)
        rest, group, keys = rest[order], group[order], keys[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])) if len(rest) else np.zeros(0, bool)
        alone = new & np.append(new[1:], True) if len(rest) else new
        rest, group = rest[~alone], np.cumsum(new)[~alone]
        if not len(rest):
            break
    return rest, np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(rest) else rest


def held_earlier(raw: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each string whether one of equal bytes belongs to a smaller id."""
    found = np.zeros(len(starts), bool)
    rest, first = sort_strings(raw, starts)
    if len(rest):
        least = np.minimum.reduceat(ids[rest], first)
        found[rest] = ids[rest] > np.repeat(least, np.diff(np.append(first, len(rest))))
    return found


def _block(table: pa.Table) -> Block:
    return Block(table["doc_id"].to_pylist(), table["text"].to_pylist())


def _answers(table: pa.Table, kind: int) -> dict[int, np.ndarray]:
    rows = zip(*(table[c].to_pylist() for c in ("kind", "part", "bits")))
    return {part: np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool) for k, part, bits in rows if k == kind}


def _shared_runs(block: Block, answers: dict[int, np.ndarray], buckets: int) -> None:
    """Keeps the runs whose anchor another document has, as the answers to the block's questions say."""
    bucket, _, _, which = block.questions(buckets)
    shared = np.zeros(len(bucket), bool)
    for part, bits in answers.items():
        begin, end = np.searchsorted(bucket, [part, part + 1])
        shared[begin:end] = bits[: end - begin]
    block.choose(np.flatnonzero(shared[which]) if len(which) else which)


def _parts(block: Block, splitters: np.ndarray, dealt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs to send, the bucket of each, and the set that every run belongs to."""
    first, which = block.merged()
    within = (block.anchor[first] * _MIX >> np.uint64(32)).astype(np.int64) % dealt
    return first, np.searchsorted(splitters, block.leading()[first], side="right") * dealt + within, which


def choose_splitters(docs: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Leading bytes that part the anchors of all texts into ranges of about equal size.

    Executors choose texts by their hash, as many as give enough anchors at about one for every
    20 bytes, and send back anchors alone. So neither texts nor their number reach the driver.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = Block([0], [text.as_py()])
                leading = found.leading()[:: len(found.start) // SAMPLED + 1] if len(found.start) else []
                yield pa.RecordBatch.from_arrays([pa.array([a.ljust(GRAM, b"\0") for a in leading], pa.binary())], ["anchor"])

    share = min(1.0, ranges * SAMPLED * 20 / max(total, 1))
    chosen = docs.where((F.octet_length("text") >= LENGTH) & (F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    leading = np.sort(np.array([bytes(r.anchor) for r in chosen.select("text").mapInArrow(anchors, "anchor binary").collect()], f"S{GRAM}"))
    return np.unique(leading[np.linspace(0, len(leading) - 1, ranges + 1).astype(int)[1:-1]]) if len(leading) else leading


def cut_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of 50 bytes that covers it also starts in a document with a
    smaller ``doc_id``; strings are judged on the texts as they came and do not cross
    documents. Rows that share a ``doc_id`` remove nothing from each other. Rows without one
    count as the last documents, and keep what only such rows hold. A null text is empty.
    With ``whole_characters``, the rest of a character cut in half leaves ``kept`` as well.
    Columns with the names of the added ones are replaced. The documents are staged as a table
    under the shared checkpoint folder, bucketed by block, so that they are shuffled once; its
    name leaves the catalog at once, its files stay.
    """
    spark = docs.sparkSession
    docs = docs.drop(*ADDED)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = math.ceil(total / BLOCK_BYTES) or 1, math.ceil(total / BLOCK_BYTES / 2) or 1
    files = max(blocks // 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranges = min(buckets, RANGES)
    dealt, splitters = -(-buckets // ranges), choose_splitters(docs, total, ranges)

    name, path = f"passages_{uuid.uuid4().hex[:12]}", storage.shared_work_dir(spark, "passages")
    blocked = docs.withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(files, "_block")
    blocked.write.format("parquet").option("path", path).option("compression", "zstd").bucketBy(files, "_block").saveAsTable(name)
    staged = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    grouped = staged.select("_block", "doc_id", "text").groupBy("_block")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        bucket, hashes, several, _ = _block(table).questions(buckets)
        parts, begins = np.unique(bucket, return_index=True)
        there = [slice(b, e) for b, e in zip(begins, np.append(begins[1:], len(bucket)))]
        return pa.table({"part": pa.array(parts, pa.int64()), "block": pa.array([key[0].as_py()] * len(parts), pa.int64()), "hashes": pa.array([hashes[t].tobytes() for t in there], pa.binary()), "several": pa.array([np.packbits(several[t]).tobytes() for t in there], pa.binary())})

    def reply(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint32) for h in table["hashes"].to_pylist()]
        several = [np.unpackbits(np.frombuffer(s, np.uint8))[: len(h)] for s, h in zip(table["several"].to_pylist(), hashes)]
        _, which, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        shared = (times + np.bincount(which, np.concatenate(several), len(times)) > 1)[which]
        bits = [np.packbits(s).tobytes() for s in np.split(shared, np.cumsum([len(h) for h in hashes])[:-1])]
        return pa.table({"block": table["block"], "kind": pa.array([0] * len(bits), pa.int32()), "part": table["part"], "bits": pa.array(bits, pa.binary())})

    def send(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block, found = _block(table), []
        _shared_runs(block, _answers(replies, 0), buckets)
        first, parts, _ = _parts(block, splitters, dealt)
        for part in np.unique(parts):
            runs = first[parts == part]
            size = block.count[runs] + LENGTH - 1
            text = zstandard.compress(block.raw[ragged(block.start[runs], size)].tobytes(), 3)
            found.append((int(part), key[0].as_py(), text, block.count[runs].astype(np.uint32).tobytes(), block.ids[block.doc[runs]].tobytes()))
        columns = list(zip(*found)) or [()] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["part", "block", "runs", "counts", "ids"])

    def compare(table: pa.Table) -> pa.Table:
        raw = np.frombuffer(b"".join(zstandard.decompress(r) for r in table["runs"].to_pylist()), np.uint8)
        counts = [np.frombuffer(c, np.uint32).astype(np.int64) for c in table["counts"].to_pylist()]
        ids = np.concatenate([np.frombuffer(i, np.int64) for i in table["ids"].to_pylist()])
        every = np.concatenate(counts)
        size = every + LENGTH - 1
        starts = np.cumsum(size) - size
        first, which = alike(raw, starts, size)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, which, ids)
        distinct = held_earlier(raw, ragged(starts[first], every[first]), np.repeat(least, every[first]))
        begin = np.cumsum(every[first]) - every[first]
        earlier = distinct[ragged(begin[which], every)] | np.repeat(ids > least[which], every)
        bits = [np.packbits(e).tobytes() for e in np.split(earlier, np.cumsum([c.sum() for c in counts])[:-1])]
        return pa.table({"block": table["block"], "kind": pa.array([1] * len(bits), pa.int32()), "part": table["part"], "bits": pa.array(bits, pa.binary())})

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _block(table)
        _shared_runs(block, _answers(replies, 0), buckets)
        first, parts, which = _parts(block, splitters, dealt)
        begin = np.zeros(len(first), np.int64)
        flags, held = [np.zeros(0, bool)], 0
        for part, bits in sorted(_answers(replies, 1).items()):
            runs = np.flatnonzero(parts == part)
            size = block.count[first[runs]]
            begin[runs] = held + np.cumsum(size) - size
            flags.append(bits[: size.sum()])
            held += int(size.sum())
        flags = np.concatenate(flags)
        gone = flags[ragged(begin[which], block.count)] if len(which) else flags
        gone |= np.repeat(block.ids[block.doc] > block.ids[block.doc[first]][which], block.count) if len(which) else False
        at = ragged(block.start, block.count)[gone]
        depth = np.zeros(len(block.raw) + LENGTH + 1, np.int32)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + LENGTH, -1)
        covered = np.cumsum(depth)[: len(block.raw)] > 0
        results = [None] * len(table)
        for row, (begins, end) in zip(block.order, zip(np.append(0, block.ends[:-1]), block.ends)):
            there = covered[begins:end]
            kept = block.raw[begins:end][~there].tobytes()
            kept = kept.decode("utf-8", "ignore").encode() if whole_characters else kept
            results[row] = (kept, int(end - begins), int(there.sum()), int((np.diff(there.view(np.int8), prepend=0) == 1).sum()))
        out = table.drop_columns(["_block"])
        for name, values, kind in zip(ADDED, zip(*results), (pa.binary(), pa.int64(), pa.int64(), pa.int64())):
            out = out.append_column(name, pa.array(values, kind))
        return out

    answer = "block bigint, kind int, part bigint, bits binary"
    shared = grouped.applyInArrow(ask, "part bigint, block bigint, hashes binary, several binary").groupBy("part").applyInArrow(reply, answer)
    shared.write.parquet(f"{path}-shared")
    shared = spark.read.parquet(f"{path}-shared")
    runs = grouped.cogroup(shared.groupBy("block")).applyInArrow(send, "part bigint, block bigint, runs binary, counts binary, ids binary")
    repeats = runs.groupBy("part").applyInArrow(compare, answer)
    schema = T.StructType([*docs.schema.fields, T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ADDED[1:])])
    return staged.groupBy("_block").cogroup(shared.unionAll(repeats).groupBy("block")).applyInArrow(cut, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; characters cut in half go with them, null texts stay null."""
    cut = cut_repeats(docs, whole_characters=True)
    return cut.withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))).select(docs.columns)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    cut = cut_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
