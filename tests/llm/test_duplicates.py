import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tidewater.llm import components, fingerprints, line_dedup, passages, simhash

LINE = "This line is long enough to be judged, and many share it."


def test_shared_lines_match_the_statement(spark, sf001):
    got = line_dedup.documents_without_shared_lines(spark, sf001).collect()
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
        assert sorted(map(tuple, got)) == sorted(db.execute(line_dedup.SHARED_LINES_SQL).fetchall())


def test_shared_lines_of_odd_rows(documents):
    rows = [(i, f"own {i}\n  {LINE.upper()}\t\n{LINE}") for i in range(5)] + [(4, f"own 4\n  {LINE.upper()}\t\n{LINE}"), (None, LINE), (9, None), (10, ""), (11, "a\n\n")]
    kept = line_dedup.drop_shared_lines(documents(rows, ", gone int")).collect()
    found = sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped, r.gone) for r in kept)
    whole = f"own 4\n  {LINE.upper()}\t\n{LINE}"
    expected = [(str(i), f"own {i}", 3, 2, 7) for i in range(4)] + [("4", whole, 3, 0, 7)] * 2 + [("None", LINE, 1, 0, 7), ("9", None, 1, 0, 7), ("10", "", 1, 0, 7), ("11", "a\n\n", 3, 0, 7)]
    assert found == sorted(expected, key=lambda r: (r[0], str(r[1])))
    assert line_dedup.drop_shared_lines(documents([])).count() == 0


def brute_force(rows):
    """Removed bytes by trying every string of every document."""
    first = {}
    for i, text in rows:
        for at in range(len(text) - 49):
            first[text[at : at + 50]] = min(first.get(text[at : at + 50], i), i)
    result = []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = True
        result.append((i, bytes(np.frombuffer(text, np.uint8)[~gone]), len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return sorted(result)


@pytest.mark.parametrize("block_bytes", [2000, 1 << 22])
def test_passages_match_brute_force(documents, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    pick = random.Random(block_bytes)
    pool = ["".join(pick.choice("abcdeé \n") for _ in range(pick.randint(30, 120))) for _ in range(12)] + ["a" * 130, "ab" * 60]
    rows = [(i * 7 % 61, "".join(pick.choice(pool)[pick.randint(0, 9) :] for _ in range(pick.randint(0, 5)))) for i in range(60)]
    rows += [(60, "b" * 49), (60, rows[0][1]), (62, "c" * 50), (63, "c" * 51)]
    got = passages.cut_repeats(documents(rows, ", n_spans int")).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == brute_force([(i, t.encode()) for i, t in rows])


def test_passages_with_equal_hashes_stay(documents):
    """Numbered blocks that end in one of two letters: no string is shared, yet polynomial hashes of both texts agree."""
    letters = [i.bit_count() % 2 for i in range(2048)]
    texts = ["".join(f"{i:024}{pair[letter]}" for i, letter in enumerate(letters)) for pair in ("ab", "ba")]
    assert {r.n_removed for r in passages.cut_repeats(documents([*enumerate(texts)])).collect()} == {0}


def test_anchors_are_found_in_parts(monkeypatch):
    raw = np.random.default_rng(5).integers(97, 100, 400).astype(np.uint8)
    grams, least = passages.least_hashes(raw, 35)
    assert least.tolist() == [grams[i : i + 35].min() for i in range(len(grams) - 34)]
    assert len(set(grams.tolist())) == len({raw[i : i + passages.GRAM].tobytes() for i in range(len(grams))})
    monkeypatch.setattr(passages, "CACHED", 7)
    assert all(map(np.array_equal, passages.least_hashes(raw, 35), (grams, least)))


def test_many_ranges_give_the_same_cuts(documents, monkeypatch):
    rows = [(i, f"{'q' * (i % 7)} this passage stands in all of the texts and is longer than fifty bytes {i}") for i in range(80)]
    cuts = lambda: sorted((r.doc_id, r.n_removed) for r in passages.cut_repeats(documents(rows)).collect())
    whole = cuts()
    monkeypatch.setattr(passages, "BLOCK_BYTES", 300)
    monkeypatch.setattr(passages, "RANGES", 3)
    assert cuts() == whole and whole[1][1] > 50


def test_passages_of_odd_rows(documents):
    rows = [(None, "d" * 60), (None, "d" * 60), (1, None), (2, ""), (3, "é" * 40), (4, "x" + "é" * 40)]
    kept = passages.without_repeats(documents(rows)).collect()
    assert sorted(str(r.text) for r in kept) == sorted(["d" * 60, "d" * 60, "None", "", "é" * 40, "x"])
    assert passages.without_repeats(documents([])).count() == 0


def test_groups_match_brute_force(documents):
    pick = random.Random(2)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for i in range(60):
        text = [pick.choice(words) for _ in range(300)]
        for copy in range(pick.randint(1, 4)):
            rows.append((1000 - len(rows), " ".join(text)))
            text[pick.randrange(300)] = "edit"
    rows += [(5, None), (3, " \n"), (7, "two words"), (8, "TWO\twords"), (None, rows[0][1]), (rows[0][0], rows[0][1])]
    prints = np.array([simhash.fingerprint(t) for _, t in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= simhash.MAX_BITS
    for _ in range(len(rows)):
        near = near @ near
    ids = np.array([10**9 if i is None else i for i, _ in rows])
    expected = sorted((str(i), int(ids[line].min())) for (i, _), line in zip(rows, near))
    assert sorted((str(r.doc_id), r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()) == expected
    left = simhash.keep_one_each(documents(rows, ", turn int")).collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == sorted({g for _, g in expected}) and left[0].turn == 7
    assert simhash.near_duplicates(documents([])).count() == 0


def test_large_files_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    values = [(1 << k) - 1 for k in range(0, 40)]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fp bigint"))
    assert {r.node for r in components.components(links).collect()} == set(values) - {0}


def test_groups_are_found_without_tables_on_the_driver(spark, documents):
    docs = documents([(i, f"a text of some words {i % 3}") for i in range(9)])
    links = spark.createDataFrame([(1, 2), (2, 3)], "a bigint, b bigint")
    for found in (simhash.keep_one_each(docs), simhash.close_links(simhash.fingerprints(docs)), components._stars(links)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(50)] + [(70, 60), (60, 70), (80, 80)]
    found = defaultdict(set)
    for r in components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect():
        found[r.root].add(r.node)
    assert found == {0: set(range(1, 51)), 60: {70}}


def test_fingerprints_estimate_likeness(spark, documents, tmp_path):
    pick = random.Random(4)
    rows = [(i, " ".join(f"w{pick.randrange(3000)}" for _ in range(pick.choice([3, 30, 400, 900])))) for i in range(0, 3000, 60)]
    rows += [(5, None), (7, ""), (None, "one two"), (9, rows[3][1]), (9, rows[3][1])]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    text = dict(rows)
    order = sorted(text, key=lambda i: -1 if i is None else i, reverse=True)
    shingles = lambda t: {tuple(t.split()[k : k + 5]) for k in range(max(1, len(t.split()) - 4))} if t.split() else set()
    errors = []
    for r in got:
        own, after = text[r.doc_id] or "", text[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        if r.doc_id == 9:
            continue
        half = len(own) // 2
        a, b = shingles(own), shingles(own[: len(own) - half] + after[:half])
        errors.append(r.near_edited - (len(a & b) / len(a | b) if a | b else 1))
    assert np.abs(errors).max() < 0.2 and abs(np.mean(errors)) < 0.03
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[9] == prints[rows[3][0]] and prints[5] == prints[7] == "00" * fingerprints.BINS


def test_blocks_follow_each_other(spark):
    for blocks in ([5], list(range(0, 10**15, 10**12)), [-(2**53), 0, 1, 2, 2**53]):
        found = fingerprints.next_blocks(spark.createDataFrame([(b,) for b in blocks], "_block bigint")).collect()
        down = sorted(blocks, reverse=True)
        assert {r._block: r.next for r in found} == dict(zip(down, down[1:] + down[:1]))
