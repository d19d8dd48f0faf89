import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import attention, nearest, toxicity, vocabulary


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 16)
    monkeypatch.setattr(nearest, "CHUNK_VECTORS", 100)
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(-9, 9, (200, 6)) + c for c in (0, 60, -60)])
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(3, points[3].tolist()), (None, [1] * 6), (700, None), (701, [])]
    got = nearest.top_k(spark.createDataFrame(rows, "id bigint, v array<bigint>"), F.col("id") % 7 == 0, 5, pivots=8).collect()
    points = np.concatenate([points, np.zeros((1, 6), int)])
    ids = np.append(np.arange(600), 701)
    expected = []
    for q in np.flatnonzero(ids % 7 == 0):
        best = [o for o in np.lexsort((ids, -(points @ points[q]))) if o != q][:5]
        expected += [(ids[q], n + 1, ids[o], points[o] @ points[q]) for n, o in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_top_k_with_a_third_of_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 8)
    monkeypatch.setattr(nearest, "CHUNK_VECTORS", 50)
    rng = np.random.default_rng(2)
    points = np.concatenate([np.full((300, 4), 7), rng.integers(-30, 30, (600, 4))])
    got = nearest.top_k(spark.createDataFrame(list(enumerate(points.tolist())), "id bigint, v array<bigint>"), F.col("id") % 9 == 0, 4).collect()
    expected = []
    for q in range(0, 900, 9):
        best = [o for o in np.argsort(-(points @ points[q]), kind="stable") if o != q][:4]
        expected += [(q, n + 1, o, points[o] @ points[q]) for n, o in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_cells_fill_chunks(monkeypatch):
    monkeypatch.setattr(nearest, "CHUNK_VECTORS", 10)
    first, parts = nearest.chunks_of_cells(np.array([4, 25, 6, 0, 3]), np.array([0, 0, 0, 1, 1]))
    assert first.tolist() == [0, 2, 0, 0, 1] and parts.tolist() == [1, 3, 1, 1, 1]


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(0, [0.5, -0.01]), (20, [None, 1.0]), (40, [float("nan"), 1.0]), (60, [float("inf"), 1.0]), (80, None), (1, [1.0, 1.0])]
    whole = spark.createDataFrame(rows, "id bigint, e array<float>").select("id", nearest.whole_numbers(F.col("e")).alias("v"))
    assert sorted(map(tuple, nearest.top_k(whole, F.col("id") % 20 == 0, 20).collect())) == [(0, 1, 1, 32 * 64 - 64)]
    assert nearest.top_k(whole.filter("id < 0"), F.col("id") % 20 == 0, 20).count() == 0


def test_held_out_toxicity(spark, documents):
    pick = random.Random(1)
    text = lambda bad: " ".join([f"word{pick.randrange(300)}" for _ in range(pick.randrange(5, 60))] + [f"nasty{pick.randrange(9)}"] * bad)
    rows = [(i, text(i % 4 == 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(documents(rows), labels, F.col("doc_id") < 600)
    scored = toxicity.score_texts(documents([*rows, (2000, None), (2001, "")], ", score int"), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored if 600 <= r.doc_id < 900]
    assert np.mean(right) > 0.97 and all(0 <= r.score < 0.5 for r in scored if r.doc_id >= 2000)
    assert toxicity.learn_toxicity(documents(rows), labels.filter("toxic = 0")) is None
    assert toxicity.without_toxic(documents(rows), labels.limit(0)).count() == 900


@pytest.mark.parametrize("toxic", [1, 3, 6])
def test_few_toxic_labels_suffice(spark, documents, toxic):
    pick = random.Random(2)
    bad = sorted(range(200), key=lambda i: i * 0x9E3779B1 % 2**32)[::5][:toxic]
    text = lambda i: " ".join([f"word{pick.randrange(50)}" for _ in range(20)] + ["nasty"] * 3 * (i in bad))
    docs = documents([(i, text(i)) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i in bad)) for i in range(200)], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()}
    assert not kept & set(bad) and len(kept) > 190


def test_thresholds_follow_the_share_of_toxic_texts():
    logits, labels = np.array([0.0, 1, 2, 3, 4, 5]), np.array([0, 0, 1, 1, 0, 1])
    cut = lambda clean, toxic: toxicity._calibrate(logits, np.zeros(6, int), labels, 1, np.array([clean, toxic]))[0]
    assert cut(900, 100) == 4.5 and cut(100, 900) == 1.5


def test_a_bounded_sample_keeps_the_counts_of_all_labels(spark, documents, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda rows, totals: seen.append((rows.count(), totals.tolist())))
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(100)], "doc_id bigint, toxic int")
    toxicity.learn_toxicity(documents([(i, "a text") for i in range(100)]), labels)
    assert seen == [(100, [90, 10])]


def small_model(counts):
    opens = np.arange(len(counts)) % 2 == 0
    ranks = attention.ranks_by_count(counts, 0, opens)
    model = attention.AttentionModel.start(ranks, counts, opens, np.ones((attention.SLOTS, attention.SLOTS)))
    model.weights["choice"] = np.random.default_rng(4).normal(0, 0.3, model.weights["choice"].shape)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    return model


def test_attention_slopes_match_differences():
    ids = np.random.default_rng(3).integers(1, 900, 400)
    ends = np.array([170, 171, 400])
    ids[ends - 1] = 0
    model = small_model(np.bincount(ids, minlength=900))
    first, begin = attention.windows(ends)
    stop = np.minimum(first + attention.SCORED, ends[np.searchsorted(ends, first, side="right")])
    slopes = model._slopes(model.rank_of[ids], first, begin, stop)[2]
    assert {name for name, _, _ in slopes} == set(model.weights)
    for name, rows, slope in slopes:
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        table, losses = model.weights[name][rows].copy(), []
        for move in (1e-3, -1e-3):
            changed = table.copy()
            changed[at] += move
            model.weights[name][rows] = changed
            losses.append(-model.score(ids, ends)[0].mean())
        model.weights[name][rows] = table
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slope[at], rel=0.02, abs=1e-4)


def test_chances_of_the_next_id_sum_to_one():
    for size in (60, 900):
        model = small_model(np.arange(size))
        chances = [math.exp(model.score(np.array([5, 9, 20, i]), np.array([4]))[0, 3]) for i in range(size)]
        assert sum(chances) == pytest.approx(1, abs=1e-3)


def test_context_tells_rare_ids_apart():
    model = small_model(np.arange(900))
    one, other = np.flatnonzero(model.slot_of[model.rank_of] == attention.SLOTS - 1)[:2]
    chance = lambda early, late: model.score(np.array([early, *[7] * 100, late]), np.array([102]))[0, -1]
    assert chance(one, 9) != chance(other, 9)
    assert chance(one, one) - chance(one, other) != pytest.approx(chance(other, one) - chance(other, other), abs=1e-9)
