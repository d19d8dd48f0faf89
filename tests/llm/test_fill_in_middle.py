import hashlib
import random
import re

import numpy as np

from tidewater.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
LETTERS = "ab  \t\n\x0b\r\x08\x0e!é日😀\x85\xa0\x00\x89"


def random_texts(n, length=40):
    pick = random.Random(5)
    return ["".join(pick.choice(LETTERS) for _ in range(pick.randint(0, length))) for _ in range(n)]


def expected(doc_id, text):
    """The same rules with a pattern over code points."""
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_fall_where_the_pattern_splits():
    for text in random_texts(4000):
        units = UNIT.findall(text)
        ends = fim.unit_ends(text.encode())
        assert np.bitwise_count(ends).sum() == len(units)
        wanted = list(range(len(units) + 1))
        assert fim.cut_points(ends, wanted) == [len("".join(units[:k]).encode()) for k in wanted]


def test_whole_rows_match_a_plain_version(documents):
    texts = ["", None, " ", "one", "a <P> b c", "<S", "S> x <", "word " * 50_000, *random_texts(400)]
    rows = [*enumerate(texts, -3), (None, "no id at all"), (5, "again and again"), (5, "again and again")]
    made = fim.fill_in_middle(documents(rows, ", output int"))
    found = made.withColumn("text", fim.restored(made.output, made.form)).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(repr(expected(i, t)) for i, t in rows)
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(i), t or "") for i, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(documents([])).count() == 0


def test_document_query_gives_digests(spark, documents, tmp_path):
    rows = [*enumerate(["", None, "one two  three", *random_texts(60)])]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = [(*row[:5], sha(row[5]), sha(t or "")) for row, t in ((expected(i, t), t) for i, t in rows)]
    assert sorted(tuple(r) for r in fim.document_fill_in_middle(spark, str(tmp_path)).collect()) == sorted(wanted)
