"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut the same bytes, so a place where tokens of both end is a common cut. A
dictionary from end to index for each side, and the keys that both hold, give these cuts in
order; they slice both lists of ids into groups. Within a group every token is linked with
the tokens of the other side whose bytes it overlaps.

How often two ids are linked is counted over all texts: blocks of texts count their own
links first, and the totals return to the blocks that asked for them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewater.llm import vocabulary as vocabularies
from tidewater.llm.pretokens import Encoder, ragged, small_batches, text_chunks
from tidewater.llm.token_counts import merge_together

BLOCK_BYTES = 4 << 20
RESULT = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Pieces:
    """A sentencepiece model with the bytes that each id stands for."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        as_bytes = [self._bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.token_lengths = np.array([len(b) for b in as_bytes], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(as_bytes), np.uint8)

    @staticmethod
    def _bytes(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids end."""
        found = self.model.encode(texts, num_threads=1)
        ends = np.cumsum([len(ids) for ids in found])
        return np.fromiter((i for ids in found for i in ids), np.int32, int(ends[-1])), ends


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _joined(tokens: vocabularies.Vocabulary | Pieces, ids: np.ndarray) -> bytes:
    return tokens.token_bytes[ragged(tokens.token_starts[ids], tokens.token_lengths[ids])].tobytes()


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """How many tokens of each side lie before every place where tokens of both sides end."""
    before_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    before_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(before_a.keys() & before_b.keys())
    return [before_a[end] for end in common], [before_b[end] for end in common]


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens whose bytes overlap; both sides cover the same bytes."""
    last = np.searchsorted(ends_b, ends_a)
    begun = last + (ends_b[last] == ends_a) if len(ends_a) else last
    first = np.concatenate([np.zeros(1, np.int64), begun[:-1]])[: len(last)]
    count = last - first + 1
    return np.repeat(np.arange(len(count)), count), ragged(first, count)


def written_groups(a: np.ndarray, b: np.ndarray, cuts_a: list[int], cuts_b: list[int]) -> str:
    """Groups as text, such as ``17,4|230;9|8,1``."""
    a, b = [str(i) for i in a.tolist()], [str(i) for i in b.tolist()]
    parts, from_a, from_b = [], 0, 0
    for to_a, to_b in zip(cuts_a, cuts_b):
        parts.append(f"{a[from_a] if to_a - from_a == 1 else ','.join(a[from_a:to_a])}|{b[from_b] if to_b - from_b == 1 else ','.join(b[from_b:to_b])}")
        from_a, from_b = to_a, to_b
    return ";".join(parts)


class _Block:
    """The ids of a block's texts, one text after another; their bytes run on, so ends can be compared across the block."""

    def __init__(self, table: pa.Table, lengths_a: np.ndarray, lengths_b: np.ndarray):
        sides = [[np.frombuffer(ids, "<u4" if wide else "<u2") for ids in table[c].to_pylist()] for c, wide in (("a", len(lengths_a) > 1 << 16), ("b", len(lengths_b) > 1 << 16))]
        self.sizes = [np.array([len(ids) for ids in side], np.int64) for side in sides]
        self.a, self.b = (np.concatenate(side) for side in sides)
        self.ends_a, self.ends_b = np.cumsum(lengths_a[self.a]), np.cumsum(lengths_b[self.b])
        self.from_a, self.from_b = linked_tokens(self.ends_a, self.ends_b)
        self.keys = self.a[self.from_a].astype(np.int64) << 32 | self.b[self.from_b]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, counts of tokens, groups and links, and ``groups`` written out.

    ``byte_level`` is a byte-level vocabulary (side a), ``pieces`` a sentencepiece model (side
    b); every executor reads both paths. Each text is encoded with a space before it, and
    special strings in it are plain text. ``count_sum`` adds up, over the links of a text, how
    often the two ids are linked in all texts; ``n_best`` counts links whose pair is as
    frequent as any pair of its b id.

    A null or empty text, or one that a tokenizer does not give back byte by byte, has no
    tokens and counts of zero. Repeated rows each give a row; other columns take no part.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    block = F.pmod(F.xxhash64(id_column, text_column), F.lit(math.ceil(total / BLOCK_BYTES) or 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabularies.load(byte_level), load_pieces(pieces)
        encoder = Encoder(a, merge_together, finds_specials=False)
        kinds = ["<u4" if len(side.token_lengths) > 1 << 16 else "<u2" for side in (a, b)]
        for batch in small_batches(batches):
            held = []
            for texts in text_chunks(batch.column(2).to_pylist()):
                (ids_a, ends_a), (ids_b, ends_b) = encoder.encode([f" {t}" for t in texts]), b.encode(texts)
                for text, one, two in zip(texts, np.split(ids_a, ends_a[:-1]), np.split(ids_b, ends_b[:-1])):
                    raw = f" {text}".encode()
                    whole = bool(text) and _joined(b, two) == raw and _joined(a, one) == raw
                    held.append((one.astype(kinds[0]).tobytes(), two.astype(kinds[1]).tobytes()) if whole else (b"", b""))
            sides = zip(*held) if held else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(s, pa.binary()) for s in sides)], ["block", "id", "a", "b"])

    def lengths() -> tuple[np.ndarray, np.ndarray]:
        return vocabularies.load(byte_level).token_lengths, load_pieces(pieces).token_lengths

    def count_links(key: tuple, table: pa.Table) -> pa.Table:
        pairs, links = np.unique(_Block(table, *lengths()).keys, return_counts=True)
        asked = np.stack([np.full(len(pairs), key[0].as_py()), links], axis=1).ravel()
        return pa.table({"pair": pairs, "asked": pa.ListArray.from_arrays(np.arange(0, len(asked) + 1, 2, np.int32), asked)})

    def measure(table: pa.Table, known: pa.Table) -> pa.Table:
        held = _Block(table, *lengths())
        pairs, totals, best = (known[c].to_numpy() for c in ("pair", "total", "best"))
        order = np.argsort(pairs)
        at = order[np.searchsorted(pairs, held.keys, sorter=order)] if len(order) else order
        first_a, first_b = (np.cumsum(n) - n for n in held.sizes)
        edges = np.searchsorted(held.from_a, np.append(first_a, len(held.a)))
        sums = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[edges]) for values in (best, totals)]
        n_groups, groups = [], []
        for i, j, n, m in zip(first_a, first_b, *held.sizes):
            cuts = common_cuts(held.ends_a[i : i + n], held.ends_b[j : j + m])
            n_groups.append(len(cuts[0]))
            groups.append(written_groups(held.a[i : i + n], held.b[j : j + m], *cuts))
        columns = dict(zip(RESULT, (*held.sizes, n_groups, np.diff(edges), *sums)))
        return pa.table({"id": table["id"], **{c: pa.array(v, pa.int64()) for c, v in columns.items()}, "groups": pa.array(groups, pa.string())})

    rows = docs.select(block.alias("block"), docs[id_column].alias("id"), docs[text_column].alias("text"))
    blocks = rows.mapInArrow(encode, f"block bigint, id {kind}, a binary, b binary").groupBy("block")
    # Block and number of links are one value: then all uses below read the same columns and share one shuffle.
    links = blocks.applyInArrow(count_links, "pair bigint not null, asked array<bigint> not null").repartition("pair")
    totals = links.groupBy("pair").agg(F.sum(F.col("asked")[1]).alias("total"))
    side_b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    # One row for each id of side b, so never larger than its vocabulary.
    highest = F.broadcast(totals.groupBy(side_b.alias("side_b")).agg(F.max("total").alias("highest")))
    known = links.join(totals, "pair").join(highest, side_b == F.col("side_b")).select(F.col("asked")[0].alias("block"), "pair", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))
    schema = f"id {kind}, {', '.join(f'{c} bigint' for c in RESULT)}, groups string"
    return blocks.cogroup(known.groupBy("block")).applyInArrow(measure, schema).withColumnRenamed("id", id_column)


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's alignment between a byte-level and a piece vocabulary, with a digest of its groups."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aligned = align_tokens(docs, vocabularies.tokenizer_path("byte_bpe_50k.json"), vocabularies.tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.select("doc_id", *RESULT, digest.alias("groups_sha256"))
