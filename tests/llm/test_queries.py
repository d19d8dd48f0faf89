"""The queries over whole tables against the libraries and plain versions."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tidewater.llm import bpe_codec, fingerprints, nearest, packing, passages, simhash, token_counts, toxicity, vocabulary

from .test_duplicates import brute_force

sha = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def encoded(texts, name):
    library = Tokenizer.from_file(vocabulary.tokenizer_path(name))
    library.no_truncation()
    library.no_padding()
    return library, {i: e.ids for i, e in zip(texts, library.encode_batch(list(texts.values()), add_special_tokens=False))}


def test_round_trip_of_documents(spark, odd, texts):
    library, ids = encoded(texts, "byte_bpe_50k.json")
    expected = [(i, len(t), sha(np.array(t, "<u4").tobytes()), sha(library.decode(t, skip_special_tokens=False).encode())) for i, t in ids.items()]
    assert sorted(tuple(r)[:4] for r in bpe_codec.document_round_trip(spark, odd).collect()) == sorted(expected)


def test_token_counts_of_documents(spark, odd, texts):
    _, ids = encoded(texts, "word_bpe_49k.json")
    found = token_counts.document_token_counts(spark, odd).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert sorted(map(tuple, found)) == sorted((i, len(texts[i].encode()), len(t), len(t) > 2048) for i, t in ids.items())


def test_packed_documents(spark, odd, texts):
    _, ids = encoded(texts, "word_bpe_49k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.packed_documents(spark, odd).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert pieces.keys() == texts.keys()
    for i, parts in pieces.items():
        whole, at = np.array([*ids[i], 2], "<u4"), 0
        for p in sorted(parts, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(whole), zlib.crc32(whole[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(whole)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 4096


def test_passages_of_documents(spark, odd, texts):
    expected = [(i, n, gone, spans, sha(kept)) for i, kept, n, gone, spans in brute_force([(i, t.encode()) for i, t in texts.items()])]
    found = passages.document_passages(spark, odd).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == expected


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s, seed=42) for s in shingles], np.uint64)
    return sum((2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)) << bit for bit in range(64))


def test_groups_of_documents(spark, odd, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    ids, values = np.array(sorted(prints)), np.array([prints[i] for i in sorted(prints)], np.uint64)
    changed = True
    while changed:
        labels = np.array([group[i] for i in ids.tolist()])
        least = [int(labels[np.bitwise_count(values ^ v) <= 4].min()) for v in values]
        changed = least != labels.tolist()
        group = dict(zip(ids.tolist(), least))
    found = simhash.document_groups(spark, odd).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found)) == [(i, f"{prints[i]:016x}", group[i]) for i in ids.tolist()]


def test_held_out_rule_and_scores_of_toxicity(spark, odd, texts):
    found = toxicity.document_toxicity(spark, odd).collect()
    assert {r.doc_id for r in found} == texts.keys() and len(found) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)


def test_edits_of_documents(spark, odd, texts):
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    expected = {}
    for i, text in texts.items():
        half = len(text) // 2
        expected[i] = (len(text), sha((text[: len(text) - half] + texts[following[i]][:half]).encode()))
    found = fingerprints.document_fingerprints(spark, odd).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected and len(found) == len(texts)
    prints = {r.doc_id: r.fingerprint for r in found}
    for r in found:
        near = np.mean([a == b for a, b in zip(bytes.fromhex(r.fingerprint), bytes.fromhex(prints[following[r.doc_id]]))])
        assert texts[r.doc_id].split() == [] or texts[following[r.doc_id]].split() == [] or abs(r.near_next - max(near - 1 / 256, 0) / (255 / 256)) < 1e-9


def test_best_matches_of_embeddings(spark, odd):
    vectors = {}
    for i, v in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect():
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            vectors[i] = np.floor(64 * np.array(v, float)).astype(int)
    ids = np.array(sorted(vectors))
    points, expected = np.array([vectors[i] for i in ids]), []
    for i in ids[ids % 20 == 0]:
        scores = points @ vectors[i]
        best = [o for o in np.lexsort((ids, -scores)) if ids[o] != i][:20]
        expected += [(i, n + 1, ids[o], scores[o]) for n, o in enumerate(best)]
    assert sorted(map(tuple, nearest.nearest_embeddings(spark, odd).collect())) == sorted(expected)
