"""Cuts batches of text into pre-tokens and encodes each distinct pre-token once.

The split rules of the two supported tokenizer kinds are applied to whole arrays of
code points instead of running a pattern over every text. Pre-tokens repeat often, so
each distinct one goes through the merge step once and its ids are kept for later
occurrences, up to a bounded number of entries.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa

from tidewater.llm.vocabulary import Vocabulary

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Surrogates never occur in decoded text: the first ends a text, the next ones stand for special strings.
FIRST_MARK = 0xD800
CHUNK_CHARS = 1 << 20
#: Distinct pre-tokens and bytes of them that are kept; beyond either they are forgotten and encoded anew.
KEPT_WORDS = 1 << 19
KEPT_BYTES = 1 << 26
_BASE = np.uint64(0x5851F42D4C957F2D)

Merge = Callable[[Vocabulary, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    kinds[[c for c, k in enumerate(first) if k == "L"]] = LETTER
    kinds[[c for c, k in enumerate(first) if k == "N"]] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    kinds[0xD800:0xE000] = MARK
    return kinds


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """2^bits powers of an odd base and of its inverse, and a random value for each byte, modulo 2^64."""
    up, down = np.full(1 << bits, _BASE), np.full(1 << bits, np.uint64(pow(int(_BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def span_hashes(raw: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from running sums over the whole array."""
    up, down, values = _powers(max(21, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=sums[1:])
    return (sums[first + length] - sums[first]) * down[first] + length.astype(np.uint64)


def unequal_spans(raw: np.ndarray, first: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Numbers of the spans whose bytes from ``first`` and from ``other`` are not the same."""
    rows = np.flatnonzero((first != other) & (length > 0))
    first, other, length = first[rows], other[rows], length[rows]
    ends, begin, apart = np.cumsum(length), 0, [np.zeros(0, np.int64)]
    while begin < len(rows):
        stop = int(np.searchsorted(ends, ends[begin] - length[begin] + CHUNK_CHARS, side="right"))
        if stop <= begin:
            stop = begin + 1
            a, b, n = int(first[begin]), int(other[begin]), int(length[begin])
            differs = [] if np.array_equal(raw[a : a + n], raw[b : b + n]) else [begin]
        else:
            part = slice(begin, stop)
            at = np.flatnonzero(raw[ragged(first[part], length[part])] != raw[ragged(other[part], length[part])])
            differs = np.unique(np.searchsorted(ends, at + ends[begin] - length[begin], side="right"))
        apart.append(rows[differs] if len(differs) else apart[0])
        begin = stop
    return np.concatenate(apart)


def alike(raw: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that stand for all others, and which of them holds the same bytes as each span.

    Spans are grouped by hash and then compared; one that only shares the hash stands for itself.
    """
    _, sample, which = np.unique(span_hashes(raw, first, length), return_index=True, return_inverse=True)
    other = sample[which]
    same_length = length == length[other]
    apart = unequal_spans(raw, first, first[other], np.where(same_length, length, 0))
    apart = np.union1d(apart, np.flatnonzero(~same_length))
    which[apart] = len(sample) + np.arange(len(apart))
    return np.append(sample, apart), which


def _contractions(codes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where 's 't 're 've 'm 'll 'd begin a pre-token, and how long each is."""
    at = np.flatnonzero(codes == ord("'"))
    at = at[kinds[at - 1] != OTHER]
    one, two = codes[at + 1], codes[np.minimum(at + 2, len(codes) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    return at[short | long], np.where(short, 2, 3)[short | long]


def split_points(codes: np.ndarray, keeps_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each pre-token in code points that begin and end with a mark; marks count as pre-tokens."""
    kinds = char_kinds()[codes]
    starts = np.empty(len(codes), bool)
    starts[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:])
    starts |= kinds == MARK
    at, length = _contractions(codes, kinds)
    if keeps_spaces:
        free = codes[at - 1] != ord(" ")
        at, length = at[free], length[free]
        after = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != MARK))
        starts[after] = True
        starts[after[codes[after] == ord(" ")] + 1] = False
    else:
        starts |= kinds == NUMBER
    starts[at + 1] = False
    starts[at + length] = True
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(codes))
    if not keeps_spaces:
        words = kinds[first] != SPACE
        first, last = first[words], last[words]
    return first, last


def _normal(text: str, keeps_spaces: bool) -> str:
    if keeps_spaces or text.isascii():
        return text if keeps_spaces else text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Encoder:
    """Token ids of whole texts, by a merge step that is given distinct pre-tokens only.

    Without ``finds_specials`` special strings inside a text are ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, merge: Merge, finds_specials: bool = True):
        self.vocabulary, self.merge = vocabulary, merge
        self.specials = list(vocabulary.specials) if finds_specials else []
        self.pattern = re.compile("|".join(re.escape(s) for s in sorted(self.specials, key=len, reverse=True)) or r"(?!)")
        self._forget()

    def _forget(self) -> None:
        ids = [self.vocabulary.specials[s] for s in self.specials]
        self.known: dict[bytes, int] = {}
        self.held = 0
        self.counts = np.array([0, *[1] * len(ids)], np.int64)
        self.ids = np.array(ids, np.int32)

    def _joined(self, texts: list[str]) -> str:
        mark = lambda m: chr(FIRST_MARK + 1 + self.specials.index(m[0]))
        texts = [_normal(self.pattern.sub(mark, t) if "<" in t or not t.isascii() else t, self.vocabulary.keeps_spaces) for t in texts]
        return chr(FIRST_MARK) + chr(FIRST_MARK).join(texts) + chr(FIRST_MARK)

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each pre-token in order, and where each text's pre-tokens end."""
        joined = self._joined(texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        raw = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        first, last = split_points(codes, self.vocabulary.keeps_spaces)
        marks = (codes[first] >= FIRST_MARK) & (codes[first] < 0xE000)
        slots = np.zeros(len(first), np.int64)
        slots[marks] = codes[first[marks]] - FIRST_MARK
        if len(raw) != len(codes):
            width = 1 + (codes > 0x7F).astype(np.int8) + (codes > 0x7FF) + (codes > 0xFFFF)
            ends = np.cumsum(width, dtype=np.int64)
            first, last = ends[first] - width[first], ends[last - 1]
        plain = np.flatnonzero(~marks)
        slots[plain] = self._entries(raw, first[plain], last[plain] - first[plain])
        return slots, np.flatnonzero(marks & (slots == 0))[1:]

    def _entries(self, raw: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        if len(self.known) > KEPT_WORDS or self.held > KEPT_BYTES:
            self._forget()
        known, before = self.known, len(self.known)
        sample, which = alike(raw, first, length)
        data, starts, ends = raw.tobytes(), first[sample].tolist(), (first + length)[sample].tolist()
        found = np.array([known.setdefault(data[a:b], len(known)) for a, b in zip(starts, ends)], np.int64)
        if len(known) > before:
            new = list(islice(reversed(known), len(known) - before))[::-1]
            lengths = np.array([len(word) for word in new], np.int64)
            symbols = np.frombuffer(b"".join(new), np.uint8)
            ends = np.cumsum(lengths)
            parts = self.vocabulary.inner[symbols]
            parts[ends - 1] = self.vocabulary.last[symbols[ends - 1]]
            ids, counts = self.merge(self.vocabulary, parts, lengths)
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
            self.held += len(symbols)
        return found[which] + 1 + len(self.specials)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        slots, ends = self.words(texts)
        return np.diff(np.cumsum(self.counts[slots])[ends], prepend=0)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids end."""
        slots, ends = self.words(texts)
        counts = self.counts[slots]
        starts = np.cumsum(self.counts) - self.counts
        return self.ids[ragged(starts[slots], counts)], np.cumsum(counts)[ends]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that a task doesn't hold the results of a whole batch of long texts."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def text_chunks(texts: list[str | None], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order (null: empty), in lists of about ``chars`` characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held
