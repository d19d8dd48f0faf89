import html
import re

import pytest

from tidewater.llm import main_text
from tidewater.llm.page_examples import labelled_pages

#: Made-up pages; the text that belongs to the article is in the second part.
PAGES = [
    (None, ""), ("", ""), ("   ", ""), ("just <b>words</b>", "just words"), ("<div class='ad'>Buy this now</div>", ""),
    ("<article><h1>Rain</h1><p>It &amp; rained&nbsp;all \n\t day.<br>Then <i>not</i>.</p></article>", "Rain\nIt & rained all day. Then not."),
    (
        "<body class='has-sidebar'><header><h1>The Daily</h1><nav><a href='/'>Home</a></nav></header><main><div class='cookie-notice'>We use cookies</div>"
        "<article class='post'><header><h1>Title here</h1></header><p>First <a title='a > b' href='/x'>linked</a> words of it.</p><aside>Also read this other thing</aside>"
        "<form><input><label>Your name</label></form><p>Second part.</p><section id='comments'><div class='comment'><p>I liked the text a lot, thank you for it</p></div></section></article>"
        "</main><div id='sidebar'><h2>Popular</h2><p>Some words about something</p></div><footer>Imprint and all rights</footer></body>",
        "Title here\nFirst linked words of it.\nSecond part.",
    ),
    ("<script>var a = '</p><p>no text</p>';</script><style>p{}</style><!-- <p>gone</p> --><p>Kept words stay here.", "Kept words stay here."),
    ("<article><p>1 < 2 &lt;b&gt; &#233; &am</p></article", "1 < 2 <b> é &am"),
    ("<article><p>open <b>bold<p>next</article><footer>not this</footer>", "open bold\nnext"),
]


@pytest.fixture(scope="module")
def extractor():
    return main_text.Extractor(main_text.default_weights())


def test_made_up_pages(extractor):
    assert [extractor.text(page or "") for page, _ in PAGES] == [text for _, text in PAGES]


def test_held_out_layouts(extractor):
    pages = labelled_pages(600, seed=5)
    assert sum(extractor.text(page.html) == page.text for page in pages) > 0.95 * len(pages)


def test_best_part_equals_trying_all_parts():
    import random

    pick = random.Random(2)
    for _ in range(500):
        n = pick.randint(1, 9)
        gains, costs = [pick.randint(0, 6) for _ in range(n)], [pick.randint(0, 6) for _ in range(n)]
        value = lambda a, b: sum(gains[a:b]) - sum(costs[a + 1 : b]) if b > a else 0
        assert value(*main_text._best_part(gains, costs)) == max(value(a, b) for a in range(n) for b in range(a, n + 1))


@pytest.mark.parametrize("page", ["<a " * 200_000, "<div>" * 100_000 + "words", "</p>" * 200_000, "<!--" * 200_000, '<a "' * 100_000, "<p class=x" * 100_000, "word " * 400_000])
def test_long_odd_pages_end(extractor, page):
    assert isinstance(extractor.text(page), str)


def test_every_row_gives_a_row(spark):
    rows = [(i, page, 7) for i, (page, _) in enumerate(PAGES)] + [(0, None, 1), (0, None, 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text int")
    found = main_text.extract_main_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in found) == sorted([(i, text) for i, (_, text) in enumerate(PAGES)] + [(0, ""), (0, "")])
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_all_given_pages(spark, odd):
    """Pages of the tables mark their article with one element, so a pattern finds the expected text."""
    found = main_text.page_texts(spark, odd).collect()
    pages = {tuple(r)[:2]: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url", "html").collect()}
    for row in found:
        inside = re.findall("<article>(.*)</article>", pages[row.page_id, row.url] or "", re.S)
        blocks = re.split("</?(?:h1|p)>", re.sub("</?b>", "", inside[0]).replace("<br>", " ")) if inside else []
        assert row.text == "\n".join(" ".join(html.unescape(b).split()) for b in blocks if b.strip())
        assert row.n_chars == len(row.text)
    assert len(found) == spark.read.parquet(f"{odd}/pages.parquet").count()
