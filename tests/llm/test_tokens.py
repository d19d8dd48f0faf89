import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm import bpe_codec, packing, pretokens, token_counts, vocabulary

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
ODD = [
    "", " ", "it's  'tis they'll'd '' 's's !'s 're x'rex  's\n's", "<|endoftext|> a <|startoftext|>b", "a" * 500, "ab" * 3000,
    "ΣΑΣ İI ǅ", "é ​\x1c y\x85", "12345 ½ ²3 Ⅷ", "\t\t\n  end  ", "日本語 テキスト😀", "\r\n\r\n",
]


def random_texts(n):
    pick = random.Random(3)
    parts = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "!", "1", "é", "L", "́", "<|endoftext|>", "　", "a"]
    return ["".join(pick.choice(parts) for _ in range(pick.randint(1, 30))) for _ in range(n)]


@pytest.fixture(scope="module", params=FILES)
def tokenizer(request):
    path = vocabulary.tokenizer_path(request.param)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return path, library


@pytest.mark.parametrize("merge", [bpe_codec.merge_by_scan, token_counts.merge_together])
def test_both_merge_steps_give_the_library_ids(tokenizer, merge):
    path, library = tokenizer
    texts = ODD + random_texts(800)
    ids, ends = pretokens.Encoder(vocabulary.load(path), merge).encode(texts)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_forgetting_known_words_changes_nothing(monkeypatch):
    held = vocabulary.load(vocabulary.tokenizer_path(FILES[0]))
    texts = random_texts(300)
    whole = pretokens.Encoder(held, token_counts.merge_together).count(texts)
    monkeypatch.setattr(pretokens, "KEPT_WORDS", 10)
    encoder = pretokens.Encoder(held, token_counts.merge_together)
    assert np.concatenate([encoder.count([t]) for t in texts]).tolist() == whole.tolist()


def test_encoding_round_trip(documents):
    path = vocabulary.tokenizer_path(FILES[0])
    rows = [*enumerate(ODD), (None, "no id"), (3, "again"), (3, "again"), (99, None)]
    encoded = bpe_codec.decode_tokens(bpe_codec.encode_texts(documents(rows, ", tokens int"), path), path)
    assert sorted((str(r.doc_id), r.decoded) for r in encoded.collect()) == sorted((str(i), t or "") for i, t in rows)


def test_a_batch_is_decoded_a_few_rows_at_a_time():
    held = vocabulary.load(vocabulary.tokenizer_path(FILES[0]))
    texts = random_texts(1500)
    ids, ends = pretokens.Encoder(held, bpe_codec.merge_by_scan).encode(texts)
    tokens = pa.array([*(part.astype("<u4").tobytes() for part in np.split(ids, ends[:-1])), None], pa.binary())
    parts = list(bpe_codec.decoded_texts(held, iter([tokens])))
    assert max(map(len, parts)) <= 512 and [t for part in parts for t in part.to_pylist()] == [*texts, ""]


def test_token_counts_of_odd_rows(documents):
    path = vocabulary.tokenizer_path(FILES[1])
    counts = token_counts.count_tokens(documents([(1, None), (1, "one two"), (None, ""), (2, "<|endoftext|>")], ", n_tokens int"), path)
    assert sorted((r.n_bytes, r.n_tokens) for r in counts.collect()) == [(0, 0), (0, 0), (7, 2), (13, 1)]
    assert token_counts.count_tokens(documents([]), path).count() == 0


def test_bins_respect_every_limit():
    rng = np.random.default_rng(1)
    demands = np.stack([rng.integers(0, 900, 3000), rng.integers(1, 3, 3000), rng.integers(0, 500, 3000)], axis=1)
    demands[7] = (5000, 1, 0)
    limits = np.array([1000, 6, 700])
    bins, turns = packing.fill_bins(demands, limits)
    sums = np.stack([np.bincount(bins, demands[:, k]) for k in range(3)], axis=1)
    assert (np.delete(sums, bins[7], axis=0) <= limits).all() and np.bincount(bins)[bins[7]] == 1
    assert len({*zip(bins.tolist(), turns.tolist())}) == len(demands)
    assert len(sums) < 1.1 * max(demands[:, k].sum() / limits[k] for k in range(3))


def test_packed_documents_are_whole(documents):
    path = vocabulary.tokenizer_path(FILES[1])
    rows = [(1, "word " * 70), (2, None), (None, "x y z"), (4, "b"), (4, "b")]
    pieces = packing.pack_documents(documents(rows), path, packing.Limits(tokens=32, loss_tokens=32)).collect()
    library = Tokenizer.from_file(path)
    ids = [*library.encode(rows[0][1], add_special_tokens=False).ids, 2]
    first = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == 1)
    assert first == [(at, len(part), zlib.crc32(np.array(part, "<u4"))) for at in range(0, len(ids), 32) if (part := ids[at : at + 32])]
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append((p.offset, p.length))
    for parts in held.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist() and sum(n for _, n in parts) <= 32
    assert len(pieces) == len(first) + 4
    assert packing.pack_documents(documents([]), path).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert vocabulary.tokenizer_path("x.json", "/models") == os.path.join("/models", "x.json")


def thue_morse(letters, bits=11):
    """Two such words with swapped letters have the same polynomial hash modulo a power of two."""
    return "".join(letters[i.bit_count() % 2] for i in range(1 << bits))


def test_words_with_equal_hashes_are_told_apart(tokenizer):
    path, library = tokenizer
    texts = [thue_morse("ab"), thue_morse("ba"), thue_morse("ab")]
    for merge in (bpe_codec.merge_by_scan, token_counts.merge_together):
        encoder = pretokens.Encoder(vocabulary.load(path), merge)
        for batch in (texts, texts[::-1]):
            ids, ends = encoder.encode(batch)
            assert [part.tolist() for part in np.split(ids, ends[:-1])] == [e.ids for e in library.encode_batch(batch, add_special_tokens=False)]
