"""Made-up web pages with their main text known, from which extraction learns its weights.

Every page puts an article into one of several layouts and surrounds and interrupts it with
the usual other parts. The words are invented and mean nothing; what counts is the markup.
"""

from __future__ import annotations

import random
from typing import NamedTuple

#: Elements and attributes that hold an article's text, from common page layouts.
ARTICLES = [
    "article", "main", "article class=post", "div id=content", "div class=entry-content", "div class=post-body", "div class=story",
    "div class=article-text", "section class=body", "td class=text", "div role=main", "div itemprop=articleBody", "div", "body-only",
]
#: Elements and attributes that hold other parts, with what fills them: links, words, fields or notes by readers.
OTHERS = {
    "links": [
        "nav", "ul class=menu", "div id=navigation", "div class=navbar", "div class=breadcrumb", "div role=navigation", "ol class=pagination", "div class=pager",
        "div class=related", "div class=recommended", "section class=read-more", "div class=trending", "div class=popular", "div class=tags", "ul class=categories", "div class=toc",
        "ul class=share", "div class=social", "aside", "div class=sidebar", "div id=sidebar", "div role=complementary", "footer", "header", "div class=widget", "div", "ul",
    ],
    "words": [
        "header", "div id=header", "div class=masthead", "div class=topbar", "div role=banner", "footer", "div id=footer", "div class=copyright", "div role=contentinfo",
        "aside", "div class=sidebar", "div class=ad", "div class=advert", "div class=advertisement", "div class=ads", "div class=sponsored", "div class=sponsor", "div class=promo", "div class=banner",
        "div class=notice", "div class=cookie", "div class=consent", "div class=gdpr", "div class=alert", "div class=popup", "div class=modal", "div class=overlay", "div role=dialog", "div class=disclaimer", "div role=alert",
        "div class=newsletter", "div class=subscribe", "div class=paywall", "div class=signup", "div class=author-bio", "div hidden", "template", "noscript", "ins class=adsbygoogle", "div",
    ],
    "fields": ["form", "div class=search", "div role=search", "div class=login", "form class=newsletter", "fieldset"],
    "notes": [
        "div class=comments", "section id=comments", "div class=comment", "ol class=comment-list", "div class=discussion", "div class=replies", "div class=reply",
        "div id=disqus", "div class=reviews", "div class=responses", "div class=feedback", "div class=respond",
    ],
}


#: How articles hold text other than plain paragraphs.
FORMS = [
    "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<ol><li>{}</li></ol>", "<pre>{}</pre>", "<div>{}</div>",
    "<section><p>{}</p></section>", "<figure><img src=z><figcaption>{}</figcaption></figure>", "<table><tr><td>{}</td></tr></table>", "<dl><dd>{}</dd></dl>", "<p><strong>{}</strong></p>",
]


class LabelledPage(NamedTuple):
    """A page and its main text, one block a line."""

    html: str
    text: str


def _wrap(holder: str, inside: str) -> str:
    tag, _, attribute = holder.partition(" ")
    name, _, value = attribute.partition("=")
    return f'<{tag}{f' {name}="{value}"' if attribute else ''}>{inside}</{tag}>'


class _Writer:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        return " ".join("".join(self.pick.choices("abcdefghij", k=self.pick.randint(2, 8))) for _ in range(self.pick.randint(least, most)))

    def other(self) -> str:
        kind = self.pick.choice(list(OTHERS))
        count = range(self.pick.randint(1, 6))
        inside = {
            "links": lambda: "<ul>" + "".join(f"<li><a href='/x'>{self.words(1, 6)}</a></li>" for _ in count) + "</ul>",
            "words": lambda: self.pick.choice(["{}", "<p>{}</p>", "<h1>{}</h1>", "<h2>{}</h2>", "<h3>{}</h3>"]).format(self.words(3, 40)),
            "fields": lambda: "".join(f"<label>{self.words(1, 3)}</label><input name=x>" for _ in count) + f"<button>{self.words(1, 2)}</button>",
            "notes": lambda: "".join(f"<div><b>{self.words(1, 2)}</b><p>{self.words(3, 50)}</p></div>" for _ in count),
        }[kind]()
        return _wrap(self.pick.choice(OTHERS[kind]), inside)

    def page(self) -> LabelledPage:
        lines, parts = [], []
        for number in range(self.pick.randint(1, 9)):
            a, b, c = self.words(2, 30), self.words(1, 4), self.words(1, 30)
            form = self.pick.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>"]) if number == 0 else self.pick.choice(["<p>{}</p>"] * 8 + FORMS)
            linked = self.pick.choice(["{} {} {}", "{} <a href='/y'>{}</a> {}", "{} <b>{}</b> {}", "{} <i>{}</i> {}"])
            parts.append(form.format(linked.format(a, b, c)))
            lines.append(f"{a} {b} {c}")
            if self.pick.random() < 0.15:
                parts.append(self.other())
        holder = self.pick.choice(ARTICLES)
        article = "".join(parts) if holder == "body-only" else _wrap(holder, "".join(parts))
        around = ["".join(self.other() for _ in range(self.pick.randint(0, 4))) for _ in range(2)]
        body = f"{around[0]}{article}{around[1]}"
        if self.pick.random() < 0.5:
            body = _wrap(self.pick.choice(["div", "div class=wrapper", "div class=container", "div id=page"]), body)
        return LabelledPage(f"<html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>", "\n".join(lines))


def labelled_pages(count: int = 1000, seed: int = 11) -> list[LabelledPage]:
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
