import hashlib
import re
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm import alignment, vocabulary

from .test_tokens import ODD, random_texts

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_alignment(texts):
    """Tokens from the libraries, and every pair of tokens compared."""
    a, b = Tokenizer.from_file(vocabulary.tokenizer_path(A)), SentencePieceProcessor(model_file=vocabulary.tokenizer_path(B))
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(vocabulary.byte_letters())}
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        one, two, spans = [], [], [[], []]
        if text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            one, two = encoded.ids, b.encode(text)
            parts = [[bytes(letters[c] for c in t) for t in encoded.tokens], [piece(b.id_to_piece(i)) for i in two]]
            if any(b"".join(p) != (" " + text).encode() for p in parts):
                one, two = [], []
            else:
                for side, p in zip(spans, parts):
                    ends = np.cumsum([len(t) for t in p]).tolist()
                    side += zip([0, *ends[:-1]], ends)
        links = [(one[i], two[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        counts.update(links)
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        slices = zip([0, *common], common)
        inside = lambda ids, side, s, e: ",".join(str(i) for i, (x, y) in zip(ids, side) if x >= s and y <= e)
        rows.append((len(one), len(two), links, ";".join(f"{inside(one, spans[0], s, e)}|{inside(two, spans[1], s, e)}" for s, e in slices)))
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [
        (n, m, g.count("|"), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for n, m, links, g in rows
    ]


def test_documents_match_a_plain_version(spark, documents, tmp_path, monkeypatch):
    texts = [t for t in ODD if len(t) < 1000] + random_texts(150) + [None, "one two two", "one two two", "a ▁ b", "<s> </s> <unk> <0x41>", " two  spaces ", "naïve 😀 words, words"]
    documents([*enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 300)
    found = sorted(tuple(r) for r in alignment.document_alignment(spark, str(tmp_path)).collect())
    assert found == [(i, *row) for i, row in enumerate(plain_alignment(texts))]
    assert sum(row[1] > 0 for row in found) > 50


def test_repeated_ids_missing_ids_and_no_rows(documents):
    paths = [vocabulary.tokenizer_path(f) for f in (A, B)]
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), (1, None)]
    found = alignment.align_tokens(documents(rows, ", groups int"), *paths).collect()
    assert sorted((str(r.doc_id), r.n_links > 0) for r in found) == [("1", False), ("1", True), ("1", True), ("None", True)]
    assert alignment.align_tokens(documents([]), *paths).count() == 0
