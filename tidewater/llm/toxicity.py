"""Toxicity scores from a convolutional text classifier trained in numpy.

A word is the sum of two hashed embeddings, of the whole word and of its beginning, so
that new endings of a known stem are recognised. Filters of several widths slide over the
words, each keeps its strongest response, and a logistic layer turns these into a score.
The threshold of each language is calibrated on rows kept out of the fitting; which
language a text is in is told from its words, as a score depends on the text alone.

All labelled texts take part. Spark counts their words, each task then trains on its own
texts, and what the tasks changed is averaged.
"""

from __future__ import annotations

import copy
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.attention import keep_to_one_core
from tidewater.llm.pretokens import span_hashes, text_chunks
from tidewater.sources import storage

SLOTS = 1 << 17
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
STEM_BYTES = 5
#: Labelled rows that are worth a training task of their own.
TASK_ROWS = 4000
#: Rows of each class from which on every fifth row only calibrates the thresholds.
APART_ROWS = 100
#: Levels a unit of the logits that thresholds are calibrated on.
LEVELS = 256
#: Passes over the texts, and gradient steps that few texts get at least.
EPOCHS = 4
LEAST_STEPS = 200
BATCH_TEXTS = 64


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each word and of its beginning, and where each text's words end."""
    encoded = [t.lower().encode() for t in texts]
    raw = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    letter = (raw >= 0x80) | (raw >= ord("a")) & (raw <= ord("z")) | (raw >= ord("0")) & (raw <= ord("9"))
    edge = np.diff(letter.view(np.int8), prepend=0)
    first = np.flatnonzero(edge == 1)
    length = np.flatnonzero(edge == -1) - first
    slots = [(span_hashes(raw, first, size) >> np.uint64(47)).astype(np.int32) for size in (length, np.minimum(length, STEM_BYTES))]
    return np.stack(slots, axis=1), np.searchsorted(first, np.cumsum([len(e) + 1 for e in encoded]))


@dataclass
class Classifier:
    """Weights of the network, word weights of each language, and a threshold (a logit) for each."""

    words: np.ndarray = field(default_factory=lambda: np.zeros((2 * SLOTS, SIZE), np.float32))
    filters: list[np.ndarray] = field(default_factory=list)
    biases: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS, np.float32))
    out: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS, np.float32))
    bias: float = 0.0
    languages: np.ndarray = field(default_factory=lambda: np.zeros((SLOTS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def pooled(self, slots: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter in each text, the word where it begins, and the padded slots.

        Two empty words follow each text, so that a text shorter than a filter has a response.
        """
        sizes = np.diff(ends, prepend=0)
        padded = np.full((len(slots) + 2 * len(ends), 2), -1)
        padded[np.arange(len(slots)) + 2 * np.repeat(np.arange(len(ends)), sizes)] = slots
        vectors = np.where(padded[:, :1] < 0, 0, self.words[padded[:, 0]] + self.words[SLOTS + padded[:, 1]])
        tail = np.concatenate([vectors, np.zeros((max(WIDTHS), SIZE), np.float32)])
        seen = np.concatenate([sum(tail[k : k + len(padded)] @ f[k] for k in range(w)) for w, f in zip(WIDTHS, self.filters)], axis=1)
        begins = ends - sizes + 2 * np.arange(len(ends))
        spans = [(b, b + max(1, n)) for b, n in zip(begins.tolist(), sizes.tolist())]
        at = np.stack([b + seen[b:e].argmax(axis=0) for b, e in spans])
        return np.maximum(seen[at, np.arange(seen.shape[1])] + self.biases, 0), at, padded

    def tables(self) -> list[np.ndarray]:
        """What gradients change, but for the bias."""
        return [self.words, *self.filters, self.biases, self.out]

    def numbers(self) -> np.ndarray:
        """All that gradients change, in rows of ``SIZE`` numbers."""
        return np.concatenate([*(t.reshape(-1, SIZE) for t in self.tables()), np.full((1, SIZE), self.bias, np.float32)])

    def move(self, rows: np.ndarray, moves: np.ndarray) -> None:
        """Adds ``moves`` to the given rows of ``numbers``."""
        numbers = self.numbers()
        numbers[rows] += moves
        self.bias = float(numbers[-1, 0])
        for table, part in zip(self.tables(), np.split(numbers, np.cumsum([t.size // SIZE for t in self.tables()]))):
            table[:] = part.reshape(table.shape)

    def logits(self, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The network's answer for each text, some texts at a time to bound its memory."""
        found, begins = [np.zeros(0)], np.append(0, ends[:-1])
        for at in range(0, len(ends), BATCH_TEXTS):
            part = slice(at, at + BATCH_TEXTS)
            found.append(self.pooled(slots[begins[part][0] : ends[part][-1]], ends[part] - begins[part][0])[0] @ self.out + self.bias)
        return np.concatenate(found)

    def language(self, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros((1, self.languages.shape[1])), np.cumsum(self.languages[slots[:, 1]], axis=0, dtype=np.float64)])
        return (sums[ends] - sums[np.append(0, ends[:-1])]).argmax(axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        slots, ends = hashed_words(texts)
        margin = self.logits(slots, ends) - self.thresholds[self.language(slots, ends)]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of several texts, and where each text's words end."""
    return np.frombuffer(b"".join(words), np.int32).reshape(-1, 2), np.cumsum([len(w) // 8 for w in words])


def _odds(bad: np.ndarray, good: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log odds of a text with each slot being toxic, drawn towards 0 for slots of few texts."""
    odds = np.log((bad + 0.5) / (totals[1] + 1)) - np.log((good + 0.5) / (totals[0] + 1))
    return odds * (bad + good) / (bad + good + 5)


def _start(rows: DataFrame, totals: np.ndarray, rng: np.random.Generator) -> Classifier:
    """An untrained classifier that knows how many texts of each class, and of each language, hold a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, languages = np.zeros((2, 2 * SLOTS)), defaultdict(lambda: np.zeros(SLOTS))
        for batch in batches:
            (slots, ends), toxic = _joined(batch.column("words").to_pylist()), batch.column("toxic").to_numpy()
            owner, names = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), np.array(batch.column("lang").to_pylist())
            for part in (0, 1):
                seen = np.unique((slots[:, part] + part * SLOTS).astype(np.int64) * len(ends) + owner)
                for kind in (0, 1):
                    texts[kind] += np.bincount(seen[toxic[seen % len(ends)] == kind] // len(ends), minlength=2 * SLOTS)
            for name in set(names.tolist()):
                languages[name] += np.bincount(slots[(names == name)[owner], 1], minlength=SLOTS)
        for kind, name, times in [(0, "", texts[0]), (1, "", texts[1]), *((2, name, times) for name, times in languages.items())]:
            slot = np.flatnonzero(times) if kind < 2 else np.union1d(0, np.flatnonzero(times))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), kind, np.int32)), pa.array([name] * len(slot), pa.string()), pa.array(slot), pa.array(times[slot])], ["kind", "lang", "slot", "n"])

    counted = rows.select("words", "toxic", "lang").mapInArrow(count, "kind int, lang string, slot bigint, n double")
    found = counted.groupBy("kind", "lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    kind, slot, times = (found.column(name).to_numpy() for name in ("kind", "slot", "n"))
    good, bad = (np.bincount(slot[kind == k], times[kind == k], 2 * SLOTS) for k in (0, 1))
    model = Classifier()
    model.words[:] = rng.normal(0, 0.05, model.words.shape)
    model.words[:, 0] = _odds(bad, good, totals)
    model.filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in model.filters:
        f[0, 0] = 0.5
    model.out[:] = 1 / len(model.out)
    names, place = np.unique(np.array(found.column("lang").to_pylist())[kind == 2], return_inverse=True)
    counts = np.zeros((SLOTS, len(names)))
    counts[slot[kind == 2], place] = times[kind == 2]
    model.languages = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * SLOTS)).astype(np.float32)
    return model


def _train(rows: DataFrame, model: Classifier, totals: np.ndarray) -> None:
    """Trains the model in tasks of their own, and moves each of its rows by the mean of the tasks that changed it."""
    spark = rows.sparkSession
    shared, weight = spark.sparkContext.broadcast(model), totals.sum() / 2 / totals

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_to_one_core()
        model, rng, n = copy.deepcopy(shared.value), np.random.default_rng(1), 0
        before, squares = model.numbers(), [np.full(t.shape, 0.1, np.float32) for t in model.tables()]
        for batch in batches:
            texts, labels = [_joined([w])[0] for w in batch.column("words").to_pylist()], batch.column("toxic").to_numpy()
            if not texts:
                continue
            if not n:
                start = model.logits(*_joined(batch.column("words").to_pylist()))
                model.bias = -float(np.mean([start[labels == kind].mean() for kind in set(labels.tolist())]))
            _descend(model, squares, texts, labels, weight, rng, EPOCHS if n else max(EPOCHS, LEAST_STEPS * BATCH_TEXTS // len(texts)))
            n += len(texts)
        moves = model.numbers() - before
        changed = np.flatnonzero(moves.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(changed), pa.array(np.full(len(changed), n)), *(pa.array(m.astype(float)) for m in moves[changed].T)], ["row", "n", *names])

    names = [f"m{k}" for k in range(SIZE)]
    tasks = min(spark.sparkContext.defaultParallelism, 1 + int(totals.sum()) // TASK_ROWS)
    trained = rows.select("words", "toxic").coalesce(tasks).mapInArrow(train, f"row bigint, n bigint, {', '.join(f'{m} double' for m in names)}")
    found = trained.groupBy("row").agg(*((F.sum(F.col(m) * F.col("n")) / F.sum("n")).alias(m) for m in names)).toArrow()
    model.move(found.column("row").to_numpy(), np.stack([found.column(m).to_numpy() for m in names], axis=1).astype(np.float32))
    shared.unpersist()


def fit(rows: DataFrame, totals: np.ndarray) -> Classifier:
    """Trains on rows of hashed ``words``, ``toxic``, ``lang`` and ``turn``, of which ``totals`` are clean and toxic.

    Every fifth row only calibrates the thresholds; where a class has few rows, all rows
    serve for both.
    """
    apart = totals.min() >= APART_ROWS
    learn, hold = (rows.filter("turn > 0"), rows.filter("turn = 0")) if apart else (rows, rows)
    learned = _totals(learn)
    model = _start(learn, learned, np.random.default_rng(1))
    _train(learn, model, learned)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, ends = _joined(batch.column("words").to_pylist())
            level = np.round(np.clip(shared.value.logits(slots, ends), -30, 30) * LEVELS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.language(slots, ends)), pa.array(level), batch.column("toxic")], ["lang", "level", "toxic"])

    found = hold.select("words", "toxic").mapInArrow(answer, "lang bigint, level bigint, toxic int").groupBy("lang", "level", "toxic").count().orderBy("lang", "level", "toxic").toArrow()
    language, level, toxic, times = (c.to_numpy() for c in found.columns)
    model.thresholds = _calibrate(level / LEVELS, language, toxic, model.languages.shape[1], totals, times)
    return model


def _descend(model: Classifier, squares: list[np.ndarray], texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, rng: np.random.Generator, passes: int, rate: float = 0.01) -> None:
    """Adaptive gradient steps, in which both classes weigh the same; only the words where a filter responded most change."""
    weights = model.tables()

    def step(which: int, gradient: np.ndarray, rows=slice(None)) -> None:
        squares[which][rows] += gradient**2
        weights[which][rows] -= rate * gradient / np.sqrt(squares[which][rows])

    for _ in range(passes):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH_TEXTS):
            rows = order[start : start + BATCH_TEXTS]
            pooled, at, padded = model.pooled(np.concatenate([texts[r] for r in rows]), np.cumsum([len(texts[r]) for r in rows]))
            error = (1 / (1 + np.exp(-np.clip(pooled @ model.out + model.bias, -30, 30))) - labels[rows]) * weight[labels[rows]] / len(rows)
            error = error.astype(np.float32)
            back = error[:, None] * model.out * (pooled > 0)
            padded = np.concatenate([padded, np.full((max(WIDTHS), 2), -1)])
            touched, changes = [], []
            for which, (width, f) in enumerate(zip(WIDTHS, model.filters)):
                part = slice(which * FILTERS, (which + 1) * FILTERS)
                gradient = np.zeros_like(f)
                for k in range(width):
                    there = padded[at[:, part] + k]
                    real = there[..., :1] >= 0
                    gradient[k] = np.einsum("tf,tfd->df", back[:, part], np.where(real, model.words[there[..., 0]] + model.words[SLOTS + there[..., 1]], 0))
                    change = (back[:, part, None] * f[k].T * real).reshape(-1, SIZE)
                    touched += [np.where(real[..., 0], there[..., 0], 0).ravel(), np.where(real[..., 0], SLOTS + there[..., 1], SLOTS).ravel()]
                    changes += [change, change]
                step(1 + which, gradient)
            unique, place = np.unique(np.concatenate(touched), return_inverse=True)
            summed = np.zeros((len(unique), SIZE), np.float32)
            np.add.at(summed, place, np.concatenate(changes))
            step(0, summed, unique)
            step(len(weights) - 2, back.sum(axis=0))
            step(len(weights) - 1, error @ pooled)
            model.bias -= rate * float(error.sum())


def _calibrate(logits: np.ndarray, language: np.ndarray, labels: np.ndarray, languages: int, totals: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
    """For each language the middle of the range of logits that makes fewest errors; all rows where it has one class.

    The errors are those among ``totals`` clean and toxic rows, for which the given ones stand; each occurs
    as many ``times``.
    """
    times = np.ones(len(labels)) if times is None else times
    clean, toxic = totals / np.bincount(labels, times, minlength=2)
    found = np.zeros(languages)
    for name in range(languages):
        rows = np.flatnonzero(language == name)
        if len(set(labels[rows].tolist())) < 2:
            rows = np.arange(len(labels))
        order = rows[np.argsort(logits[rows])]
        value, bad, good = logits[order], labels[order] * times[order], (1 - labels[order]) * times[order]
        errors = toxic * np.append(0, np.cumsum(bad)) + clean * np.append(np.cumsum(good[::-1])[::-1], 0)
        errors[1:-1][value[1:] == value[:-1]] = np.inf
        cuts = np.concatenate([[value[0] - 1], (value[1:] + value[:-1]) / 2, [value[-1] + 1]])
        found[name] = cuts[errors == errors.min()].mean()
    return found


def _totals(rows: DataFrame) -> np.ndarray:
    """Numbers of clean and toxic rows."""
    found = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    return np.array([found.get(0, 0), found.get(1, 0)])


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> Classifier | None:
    """A classifier of ``text`` fitted to ``labels.toxic``; None unless both classes occur.

    All labelled documents are used; ``learn`` is a condition on ``doc_id`` that they must
    meet. Their hashed words are staged in the shared checkpoint folder.
    """
    spark, folder = docs.sparkSession, storage.shared_work_dir(docs.sparkSession, "toxicity")
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known if learn is None else known.filter(learn)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [hashed_words([t.as_py() or ""])[0].astype(np.int32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.binary()), batch.column(2)], ["doc_id", "words", "lang"])

    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    words = texts.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, words binary, lang string")
    turn = F.pmod(F.xxhash64("doc_id", "words"), F.lit(5)).alias("turn")
    # Labels may be as many as documents: they are merged with them, never sent through the driver.
    words.join(known.hint("merge"), "doc_id").select("words", "toxic", "lang", turn).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    totals = _totals(rows)
    return fit(rows, totals) if totals.all() else None


def score_texts(docs: DataFrame, model: Classifier | None, name: str = "score") -> DataFrame:
    """Adds a score from 0 to 1 for the whole ``text`` of each row; at 0.5 its language's threshold is met.

    A null text is scored as an empty one. Without a model every score is 0. All columns
    stay; one called ``name`` is replaced.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        found = [shared.value.scores(chunk) for chunk in text_chunks(texts.tolist())]
        return texts.iloc[:0].astype(float) if not found else type(texts)(np.concatenate(found), index=texts.index)

    return docs.withColumn(name, score("text"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with their columns as they were."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return score_texts(whole, learn_toxicity(docs, labels)).filter("score < 0.5").select("doc.*")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without one fifth of them, which is marked as held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
