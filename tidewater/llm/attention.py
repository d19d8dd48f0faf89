"""A small causal self-attention model over subword ids, in numpy.

Every id has a vector of its own in the context. The next id is chosen in two steps, so
that not all ids need a chance at each place: first its slot, a group of ids that are
about as frequent (the most frequent are alone in theirs), then the id within the slot.
The ids of a slot either all begin a word or none does, so the slots also tell how likely
a word ends at a place.
Both steps start from log counts of the corpus and add what an attention layer over the
context and the last id say.
Texts are read in overlapping windows: each covers twice as many ids as it scores, so every
id is scored once and, but for a text's start, with at least half a window of context.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np

SLOTS = 256
SINGLE_SLOTS = 192
SIZE = 32
SCORED = 64
BATCH_WINDOWS = 64
#: Places whose chances within a shared slot are worked out together, at most.
SLOT_PLACES = 1024
#: Added to the weight of what a position must not see: ids that follow it, or another text's.
HIDDEN = np.float32(-1e9)
AHEAD = np.where(np.arange(2 * SCORED) > np.arange(SCORED, 2 * SCORED)[:, None], HIDDEN, np.float32(0))


def keep_to_one_core() -> None:
    """Matrix products as small as these gain nothing from more threads, which only wait for each other."""
    for path in Path(np.__file__).parent.parent.glob("numpy.libs/*openblas*"):
        library = ctypes.CDLL(str(path))
        for name in ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads", "openblas_set_num_threads"):
            if hasattr(library, name):
                getattr(library, name)(1)


def ranks_by_count(counts: np.ndarray, end_id: int, opens: np.ndarray) -> np.ndarray:
    """The rank of each id: the end id, the most frequent ones, then the others that begin a word, then the rest."""
    order = np.lexsort((np.arange(len(counts)), -counts))
    order = np.append(end_id, order[order != end_id])
    rest = order[SINGLE_SLOTS:]
    ranks = np.empty(len(counts), np.int64)
    ranks[np.concatenate([order[:SINGLE_SLOTS], rest[opens[rest]], rest[~opens[rest]]])] = np.arange(len(counts))
    return ranks


def slot_starts(opens: np.ndarray) -> np.ndarray:
    """The first rank of each slot, and the number of ids; ``opens`` tells by rank which ids begin a word.

    Shared slots grow in proportion to the ranks of their kind.
    """
    begin, half = min(SINGLE_SLOTS, len(opens)), (SLOTS - SINGLE_SLOTS) // 2
    grow = lambda n: np.round(np.geomspace(half, n + half, half + 1)).astype(np.int64) - half
    opening = int(opens[begin:].sum())
    single = np.minimum(np.arange(SINGLE_SLOTS), begin)
    return np.concatenate([single, begin + grow(opening)[:-1], begin + opening + grow(len(opens) - begin - opening)])


def slots_of(ranks: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The slot of each id."""
    by_rank = np.empty(len(opens), bool)
    by_rank[ranks] = opens
    return np.searchsorted(slot_starts(by_rank), ranks, side="right") - 1


def windows(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first id that each window scores, and the first id of its text."""
    begins = np.append(0, ends[:-1])
    number = -(-(ends - begins) // SCORED)
    text = np.repeat(np.arange(len(ends)), number)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return begins[text] + turn * SCORED, begins[text]


def row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    return rows[order[first]], np.add.reduceat(values[order], first, axis=0)


@dataclass
class AttentionModel:
    """Tables with a row for each id are in the order of the ids' ranks."""

    rank_of: np.ndarray
    slot_of: np.ndarray
    starts: np.ndarray
    opening: np.ndarray
    pairs: np.ndarray
    within: np.ndarray
    weights: dict[str, np.ndarray]
    squares: dict[str, np.ndarray]

    @staticmethod
    def start(rank_of: np.ndarray, counts: np.ndarray, opens: np.ndarray, pairs: np.ndarray, seed: int = 5) -> AttentionModel:
        """From id counts, which ids begin a word, and counts of slot pairs of a corpus; attention begins at random."""
        size, slot_of = len(rank_of), np.sort(slots_of(rank_of, opens))
        by_rank = np.empty(size, bool)
        by_rank[rank_of] = opens
        opening = (np.bincount(slot_of, by_rank, SLOTS) > 0).astype(np.float32)
        smooth = np.empty(size)
        smooth[rank_of] = counts + 1.0
        within = np.log(smooth / np.bincount(slot_of, smooth, SLOTS)[slot_of]).astype(np.float32)
        used = np.bincount(slot_of, minlength=SLOTS) > 0
        overall = (pairs.sum(axis=0) + 1) * used
        mixed = pairs * used + 20 * overall / overall.sum()
        logs = np.where(used, np.log(np.maximum(mixed / mixed.sum(axis=1, keepdims=True), 1e-30)), HIDDEN)
        rng = np.random.default_rng(seed)
        shapes = {"embed": (size, SIZE), "place": (2 * SCORED, SIZE), "query": (SIZE, SIZE), "key": (SIZE, SIZE), "value": (SIZE, SIZE), "last": (SIZE, SIZE), "out": (SLOTS, SIZE)}
        weights = {k: rng.normal(0, 0.02 if k == "out" else SIZE**-0.5, s).astype(np.float32) for k, s in shapes.items()}
        weights["choice"] = np.zeros((size, SIZE), np.float32)
        return AttentionModel(rank_of, slot_of, slot_starts(by_rank), opening, logs.astype(np.float32), within, weights, {k: np.zeros(len(w), np.float32) for k, w in weights.items()})

    def copy(self) -> AttentionModel:
        """One that can be trained without a change to this one."""
        own = lambda tables: {k: t.copy() for k, t in tables.items()}
        return replace(self, weights=own(self.weights), squares=own(self.squares))

    def _read(self, ranks: np.ndarray, first: np.ndarray, begin: np.ndarray) -> dict[str, np.ndarray]:
        """Activations of some windows. The id before a text's first is the end id."""
        w = self.weights
        before = first[:, None] + np.arange(-SCORED - 1, SCORED - 1)
        seen = np.where(before < begin[:, None], 0, ranks[np.clip(before, 0, len(ranks) - 1)])
        x = w["embed"][seen] + w["place"]
        query, key, value = x[:, SCORED:] @ w["query"], x @ w["key"], x @ w["value"]
        weight = query @ key.transpose(0, 2, 1)
        weight *= np.float32(SIZE**-0.5)
        weight += AHEAD
        weight += np.where(before < begin[:, None] - 1, HIDDEN, np.float32(0))[:, None, :]
        weight -= weight.max(axis=2, keepdims=True)
        np.exp(weight, out=weight)
        weight /= weight.sum(axis=2, keepdims=True)
        return {"seen": seen, "x": x, "query": query, "key": key, "value": value, "weight": weight, "context": weight @ value + x[:, SCORED:] @ w["last"]}

    def _choose(self, context: np.ndarray, last: np.ndarray, own: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Log chances of each id ``own``, and that any id there begins a word, from a row of context for each.

        ``slopes`` receives those of the summed loss.
        """
        w, slot, rows = self.weights, self.slot_of[own], np.arange(len(own))
        logits = context @ w["out"].T
        logits += self.pairs[self.slot_of[last]]
        logits -= logits.max(axis=1, keepdims=True)
        chosen = logits[rows, slot]
        np.exp(logits, out=logits)
        total = logits.sum(axis=1)
        opening = logits @ self.opening
        inside = np.zeros(len(own), context.dtype)
        if slopes is not None:
            logits /= total[:, None]
            logits[rows, slot] -= 1
            slopes["context"], slopes["out"], slopes["choice"] = logits @ w["out"], logits.T @ context, []
        order = np.argsort(slot, kind="stable")
        order = order[np.searchsorted(slot[order], SINGLE_SLOTS) :]
        edges = np.flatnonzero(np.diff(slot[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            ids = slice(*self.starts[slot[order[a]] : slot[order[a]] + 2])
            for at in range(a, b, SLOT_PLACES):
                part = order[at : min(at + SLOT_PLACES, b)]
                here, chances = np.arange(len(part)), context[part] @ w["choice"][ids].T
                chances += self.within[ids]
                chances -= chances.max(axis=1, keepdims=True)
                mine = own[part] - ids.start
                inside[part] = chances[here, mine]
                np.exp(chances, out=chances)
                sums = chances.sum(axis=1)
                inside[part] -= np.log(sums)
                if slopes is not None:
                    chances /= sums[:, None]
                    chances[here, mine] -= 1
                    slopes["context"][part] += chances @ w["choice"][ids]
                    slopes["choice"].append((ids, chances.T @ context[part]))
        return np.stack([chosen - np.log(total) + inside, np.log(opening / total)])

    def score(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log probability of each id, and that an id in its place begins a word; every text ends with the end id."""
        ranks, chance = self.rank_of[ids], np.zeros((2, len(ids)))
        first, begin = windows(ends)
        stop = np.minimum(first + SCORED, ends[np.searchsorted(ends, first, side="right")])
        for at in range(0, len(first), BATCH_WINDOWS):
            part = slice(at, at + BATCH_WINDOWS)
            read = self._read(ranks, first[part], begin[part])
            there = first[part, None] + np.arange(SCORED)
            real = there < stop[part, None]
            chance[:, there[real]] = self._choose(read["context"][real], read["seen"][:, SCORED:][real], ranks[there[real]])
        return chance

    def train(self, ids: np.ndarray, ends: np.ndarray, passes: int = 1, rate: float = 0.05, seed: int = 6) -> np.ndarray:
        """Gradient steps over all windows of some texts, in random order.

        Returns what :meth:`score` gave for each id just before the first step on it.
        """
        ranks, (first, begin), rng = self.rank_of[ids], windows(ends), np.random.default_rng(seed)
        stop, before = np.minimum(first + SCORED, ends[np.searchsorted(ends, first, side="right")]), np.zeros((2, len(ids)))
        for turn in range(passes):
            order = rng.permutation(len(first))
            for at in range(0, len(order), BATCH_WINDOWS):
                rows = order[at : at + BATCH_WINDOWS]
                there, chance, slopes = self._slopes(ranks, first[rows], begin[rows], stop[rows])
                if not turn:
                    before[:, there] = chance
                for name, part, slope in slopes:
                    squares = self.squares[name][part] + np.square(slope).mean(axis=1)
                    self.squares[name][part] = squares
                    self.weights[name][part] -= rate * slope / (np.sqrt(squares) + np.float32(1e-6))[:, None]
        return before

    def _slopes(self, ranks: np.ndarray, first: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """The places that some windows score, their log chances, and slopes of the mean loss as (name, rows, values)."""
        w, a = self.weights, self._read(ranks, first, begin)
        there = first[:, None] + np.arange(SCORED)
        real = there < stop[:, None]
        found: dict = {}
        chance = self._choose(a["context"][real], a["seen"][:, SCORED:][real], ranks[there[real]], found)
        context = np.zeros_like(a["context"])
        context[real] = found["context"]
        weight = context @ a["value"].transpose(0, 2, 1)
        value = a["weight"].transpose(0, 2, 1) @ context
        weight -= (weight * a["weight"]).sum(axis=2, keepdims=True)
        weight *= a["weight"]
        weight *= np.float32(SIZE**-0.5)
        query, key = weight @ a["key"], weight.transpose(0, 2, 1) @ a["query"]
        x = key @ w["key"].T + value @ w["value"].T
        x[:, SCORED:] += query @ w["query"].T + context @ w["last"].T
        inner = lambda left, right: left.reshape(-1, left.shape[2]).T @ right.reshape(-1, right.shape[2])
        late, every = a["x"][:, SCORED:], slice(None)
        slopes = [("place", every, x.sum(axis=0)), ("query", every, inner(late, query)), ("key", every, inner(a["x"], key)), ("value", every, inner(a["x"], value)), ("last", every, inner(late, context)), ("out", every, found["out"])]
        slopes += [("embed", *row_sums(a["seen"].ravel(), x.reshape(-1, SIZE))), *(("choice", *c) for c in found["choice"])]
        return there[real], chance, [(name, rows, slope / real.sum().astype(np.float32)) for name, rows, slope in slopes]
