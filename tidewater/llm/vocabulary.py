"""Byte-pair vocabularies of the ``tokenizers`` library, laid out as arrays for whole-batch work."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

NO_MERGE = np.int32(2**31 - 1)
_HASH = np.uint64(0x9E3779B97F4A7C15)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in plain}
    for b in range(256):
        letters.setdefault(b, chr(256 + len(letters) - len(plain)))
    return [letters[b] for b in range(256)]


class Vocabulary:
    """Ids of single bytes, ranks of pairs, bytes of ids and special strings of one tokenizer file.

    Two kinds of file are understood: byte-level BPE that keeps white space in its
    tokens, and word BPE that lower-cases, drops white space and marks word ends.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain BPE vocabulary")
        self.keeps_spaces = spec["pre_tokenizer"]["type"] == "ByteLevel"
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids, letters, end = model["vocab"], byte_letters(), model["end_of_word_suffix"] or ""
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + end] for c in letters], np.int32)
        self._load_merges(ids, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]], end)
        self._load_bytes(ids, {c: b for b, c in enumerate(letters)}, end)

    def _load_merges(self, ids: dict[str, int], merges: list[list[str]], end: str) -> None:
        left = np.array([ids[a] for a, _ in merges], np.int64)
        right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a.removesuffix(end) + b if end else a + b] for a, b in merges], np.int32)
        self._bits = max(16, (len(merges) * 6).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys = left << 20 | right
        for key, rank, slot in zip(keys.tolist(), range(len(keys)), self._slots(keys).tolist()):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH >> np.uint64(64 - self._bits)).view(np.int64)

    def _load_bytes(self, ids: dict[str, int], letters: dict[str, int], end: str) -> None:
        words = {i: (word.removesuffix(end) if end else word) for word, i in ids.items()}
        as_bytes = [b""] * (max([*words, *self.specials.values()]) + 1)
        for i, word in words.items():
            as_bytes[i] = bytes(letters[c] for c in word) if all(c in letters for c in word) else word.encode()
        for word, i in self.specials.items():
            as_bytes[i] = word.encode()
        self.token_lengths = np.array([len(b) for b in as_bytes], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(as_bytes), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids; NO_MERGE where the pair never merges."""
        keys = left.astype(np.int64) << 20 | right
        slots = self._slots(keys)
        held = self._keys[slots]
        found = np.where(held == keys, self._ranks[slots], NO_MERGE)
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self._keys)
            held = self._keys[slots[open_]]
            same = held == keys[open_]
            found[open_[same]] = self._ranks[slots[open_[same]]]
            open_ = open_[~same & (held >= 0)]
        return found


@lru_cache(maxsize=4)
def load(path: str) -> Vocabulary:
    return Vocabulary(path)
