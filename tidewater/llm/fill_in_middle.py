"""Texts rearranged for fill-in-the-middle training: prefix, suffix, then the middle to be learnt.

Cuts fall between units, a unit being a word with the white space before it, or the white
space that ends a text. To cut a text its UTF-8 bytes are taken eight at a time as 64-bit
words. Arithmetic on whole words marks the bytes that end a unit, the marks of each word
are counted, and a search in the running counts finds the word of the wanted unit; only
inside that word are marks looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_EACH = 0x0101010101010101
_HIGH = np.uint64(0x80 * _EACH)
_LOW = np.uint64(0x7F * _EACH)


class Shares(NamedTuple):
    """Percentages: texts that are rearranged, and those of them that begin with the suffix."""

    rearranged: int = 50
    suffix_first: int = 80


def _at_least(low_bits: np.ndarray, value: int) -> np.ndarray:
    """The high bit of every byte whose low seven bits reach ``value``."""
    return low_bits + np.uint64((0x80 - value) * _EACH)


def unit_ends(text: bytes) -> np.ndarray:
    """64-bit words over ``text`` in which the high bit of each byte that ends a unit is set."""
    size = len(text) // 8 + 1
    words = np.frombuffer(text.ljust(size * 8, b" "), "<u8")
    low = words & _LOW
    spaces = (_at_least(low, 0x09) & ~_at_least(low, 0x0E)) | (_at_least(low, 0x20) & ~_at_least(low, 0x21))
    spaces &= ~words & _HIGH
    following = np.append(spaces[1:], _HIGH) << np.uint64(56)
    ends = ~spaces & (spaces >> np.uint64(8) | following) & _HIGH
    if text and text[-1] in b" \t\n\x0b\f\r":
        ends[(len(text) - 1) // 8] |= np.uint64(0x80 << 8 * ((len(text) - 1) % 8))
    return ends


def cut_points(ends: np.ndarray, units: list[int]) -> list[int]:
    """How many bytes the first ``units[i]`` units take, for each i."""
    counts = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    places = []
    for wanted in units:
        if not wanted:
            places.append(0)
            continue
        word = int(np.searchsorted(counts, wanted))
        marks = int(ends[word])
        for _ in range(wanted - 1 - (int(counts[word - 1]) if word else 0)):
            marks &= marks - 1
        places.append(word * 8 + (marks & -marks).bit_length() // 8)
    return places


def rearrange(text: str, draws: list[int], shares: Shares = Shares()) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the training text made of ``text``.

    The first two ``draws`` place the cuts, the third decides whether the text is rearranged,
    the fourth in which order. Texts that are empty or hold a marker stay as they are.
    """
    raw = text.encode()
    ends = unit_ends(raw)
    units = int(np.bitwise_count(ends).sum())
    if not text or draws[2] % 100 >= shares.rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units, PLAIN, None, None, text
    first, second = cut_points(ends, sorted(draw % (units + 1) for draw in draws[:2]))
    prefix, middle, suffix = raw[:first].decode(), raw[first:second].decode(), raw[second:].decode()
    if draws[3] % 100 < shares.suffix_first:
        return units, SUFFIX_FIRST, len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, PREFIX_FIRST, len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42, shares: Shares = Shares()) -> DataFrame:
    """One row per input row: its id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Cuts and form follow from a hash of the seed and the id, so a text is always treated
    alike; repeated ids are cut by the same draws and a null id counts as an empty one. A
    null text is empty. Lengths are null for texts left plain. Other columns take no part.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column(1).to_pylist()
            draws = [[int(d[at : at + 8], 16) for at in range(0, 32, 8)] for d in digests]
            made = [rearrange(text or "", d, shares) for text, d in zip(batch.column(2).to_pylist(), draws)]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array([row[i] for row in made], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_column].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_column].cast("string"), F.lit(""))), 256)
    rows = docs.select(docs[id_column].alias("id"), digest.alias("digest"), docs[text_column].alias("text"))
    schema = f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(transform, schema).withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of: its parts put back in order."""
    inner = F.when(form == SUFFIX_FIRST, F.lit(PREFIX)).otherwise(F.lit(SUFFIX))
    start, end = F.instr(output, inner), F.instr(output, F.lit(MIDDLE))
    width = len(PREFIX)
    one = F.substring(output, F.lit(width + 1), start - 1 - width)
    two = F.substring(output, start + width, end - start - width)
    middle = F.substring(output, end + width, F.char_length(output))
    return F.when(form == PLAIN, output).when(form == SUFFIX_FIRST, F.concat(two, middle, one)).otherwise(F.concat(one, middle, two))


def document_fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged and put back: its form, lengths, and digests of both texts."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
