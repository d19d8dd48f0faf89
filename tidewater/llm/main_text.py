"""The main text of web pages, as the contiguous part of a page with the highest score.

Words score positive: the more, the likelier a word in such a place belongs to an article.
Tags between the words score negative, those most that are rare inside articles. One scan
over the blocks of a page finds the part with the highest sum; adverts, forms and other
elements inside that part hold words without a score and are left out. Both kinds of weight
are learned from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.page_examples import LabelledPage, labelled_pages

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is no markup, and is never part of the text.
RAW = set("iframe noembed noframes script style textarea title xmp".split())
TAG_WEIGHT = 0.1

_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)({_ATTRIBUTES})>|</?[a-zA-Z!?][^<>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)|(?<![-\w"'=])(hidden)\b|display\s*:\s*(none)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HOLDER = re.compile(r"<(?:article|main)\b|\brole\s*=\s*[\"']?main\b", re.I)


class Block(NamedTuple):
    """A block's texts with the place each stands in, and the tags between it and the block before."""

    pieces: list[tuple[frozenset[str], str]]
    tags: list[str]


def _place(around: frozenset[str], tag: str, attributes: str) -> frozenset[str]:
    """What is known of an element's content: the elements around it and the words in their attributes."""
    if tag in ("html", "body"):
        return around
    if tag == "main":
        return frozenset(["main"])
    words = [w.lower().removesuffix("s") for found in _NAMES.findall(attributes) for w in _WORD.findall("".join(found))]
    if tag == "header" and around & {"main", "article"}:
        tag = "inner header"
    held = around | {tag, *(f".{w}" for w in words)}
    return held - {"outside"} if tag == "article" or ".main" in held else held


def page_blocks(html: str, places: dict | None = None) -> Iterator[Block]:
    """The blocks of a page in order; ``places`` keeps what was found out about elements for other pages."""
    places = {} if places is None else places
    outside = frozenset(["outside"] if _HOLDER.search(html) else [])
    stack, opened = [("", outside)], Counter()
    pieces, tags, at = [], [], 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            pieces.append((stack[-1][1], text))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), found[1]
        if tag == "br":
            pieces.append((stack[-1][1], " "))
        if tag not in INLINE:
            if any(text and not text.isspace() for _, text in pieces):
                yield Block(pieces, tags)
                tags = []
            pieces = []
        tags.append(tag)
        if closing:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not found[3].endswith("/"):
            if tag == "p" and stack[-1][0] == "p":
                opened[stack.pop()[0]] -= 1
            key = (stack[-1][1], tag, found[3])
            if key not in places:
                places[key] = _place(*key)
            stack.append((tag, places[key]))
            opened[tag] += 1
    if any(text and not text.isspace() for _, text in pieces):
        yield Block(pieces, tags)


def _plain(text: str) -> str:
    return " ".join(unescape(text).split())


def _all_linked(block: Block) -> bool:
    return all("a" in place for place, text in block.pieces if not text.isspace())


class Weights(NamedTuple):
    """Log-odds that a word belongs to the article, by what surrounds it, and costs of tags by name."""

    places: dict[str, float]
    tags: dict[str, float]

    def word(self, place: frozenset[str], linked: bool) -> float:
        """Score of a word: 0 if it is likelier no part of the article, up to 1."""
        odds = self.places[""] + sum(self.places.get(name, 0.0) for name in place) + linked * self.places.get("linked", 0.0)
        return max(0.0, float(np.tanh(odds / 2)))


def learn_weights(pages: Iterable[LabelledPage], steps: int = 300) -> Weights:
    """Fits weights to labelled pages: a logistic model of places, and how often a tag stands outside of articles."""
    places, tags, cache = Counter(), Counter(), {}
    for page in pages:
        lines = set(page.text.split("\n"))
        for block in page_blocks(page.html, cache):
            inside = _plain("".join(text for _, text in block.pieces)) in lines
            linked = frozenset(["linked"] if _all_linked(block) else [])
            for place, text in block.pieces:
                if not text.isspace():
                    places[place | linked, inside] += 1
            tags.update((tag, inside) for tag in block.tags)
    names = ["", *sorted({name for place, _ in places for name in place})]
    column = {name: i for i, name in enumerate(names)}
    seen = np.zeros((len(places), len(names)))
    for row, (place, _) in enumerate(places):
        seen[row, [0, *(column[name] for name in place)]] = 1
    truth, count = np.array([inside for _, inside in places], float), np.sqrt(np.array([*places.values()], float))
    weights, speed = np.zeros(len(names)), np.zeros(len(names))
    for _ in range(steps):
        wrong = count * (1 / (1 + np.exp(-seen @ weights)) - truth)
        slope = seen.T @ wrong / count.sum() + 1e-5 * weights
        speed += slope**2
        weights -= slope / np.sqrt(speed + 1e-12)
    costs = {tag: TAG_WEIGHT * tags[tag, False] / (tags[tag, False] + tags[tag, True]) for tag, _ in tags}
    return Weights(dict(zip(names, weights.tolist())), costs)


@lru_cache(maxsize=1)
def default_weights() -> Weights:
    return learn_weights(labelled_pages())


def _best_part(gains: list[float], costs: list[float]) -> tuple[int, int]:
    """First block and end of the contiguous part with the highest sum; empty if no block gains."""
    best, part, held, start = 0.0, (0, 0), 0.0, 0
    for i, (gain, cost) in enumerate(zip(gains, costs)):
        if held <= cost:
            held, start = 0.0, i
        else:
            held -= cost
        held += gain
        if held > best:
            best, part = held, (start, i + 1)
    return part


class Extractor:
    """Main texts of pages, one after another."""

    def __init__(self, weights: Weights):
        self.weights, self.places, self.scores = weights, {}, {}

    def _score(self, place: frozenset[str], linked: bool) -> float:
        if (place, linked) not in self.scores:
            self.scores[place, linked] = self.weights.word(place, linked)
        return self.scores[place, linked]

    def text(self, html: str) -> str:
        if len(self.places) + len(self.scores) > 100_000:
            self.places, self.scores = {}, {}
        texts, gains, costs = [], [], []
        cost = 0.0
        for block in page_blocks(html, self.places):
            linked = _all_linked(block)
            scored = [(self._score(place, linked), text) for place, text in block.pieces]
            text = _plain("".join(text for score, text in scored if score))
            if text:
                texts.append(text)
                gains.append(sum(score * len(text.split()) for score, text in scored))
                costs.append(cost + sum(self.weights.tags.get(tag, TAG_WEIGHT) for tag in block.tags))
                cost = 0.0
        first, end = _best_part(gains, costs)
        return "\n".join(texts[first:end])


def extract_main_text(pages: DataFrame, weights: Weights | None = None, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page: blocks in page order, one a line.

    Character references are decoded and white space inside a block becomes one space. A page
    that is null, empty or without an article has an empty text. Every row gives a row; an
    earlier column ``text`` is replaced.
    """
    weights = weights or default_weights()

    @F.pandas_udf("string")
    def main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        extractor = Extractor(weights)
        for page in pages:
            yield page.map(lambda html: extractor.text(html or ""))

    return pages.withColumn("text", main_text(pages[html_column]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
