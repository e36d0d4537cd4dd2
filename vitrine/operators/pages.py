"""Splitting captured search pages into product cards.

HTML is the one input that needs Python on the executors: each page is
parsed with the standard library's HTML parser inside ``mapInPandas``, which
moves pages to Python in Arrow batches. The parser approximates the rendered
text a browser shows: scripts and styles are skipped, entities decoded, block
elements and <br> break lines, white space within a line collapses, and
unclosed or truncated markup is tolerated.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import schemas

# The page parser runs on the executors. Its module is shipped with the task
# by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav",
    "ol", "p", "pre", "section", "table", "tbody", "td", "th", "thead", "tr", "ul",
}
SKIPPED_TAGS = {"script", "style", "noscript", "template", "head", "title"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Class fragments that mark the element holding the current price.
PRICE_CLASS_MARKERS = ("price-new", "new-price")

_SELECTOR = re.compile(r'^\s*([a-zA-Z0-9]+)?(?:\.([\w-]+))?(?:\[([\w-]+)\*="([^"]*)"\])?\s*$')
_SPACES = re.compile(r"[^\S\n]+")


def parse_selector(selector: str):
    """A card selector of the form ``tag``, ``tag.class`` or ``tag[attr*="text"]``."""
    m = _SELECTOR.match(selector or "")
    if not m or not (m.group(1) or m.group(2)):
        raise ValueError(f"unsupported card selector {selector!r}")
    tag, cls, attr, needle = m.groups()
    return (tag or "").lower(), cls, attr, needle


def _matches(selector, tag: str, attrs: dict) -> bool:
    s_tag, s_cls, s_attr, s_needle = selector
    if s_tag and tag != s_tag:
        return False
    if s_cls and s_cls not in (attrs.get("class") or "").split():
        return False
    if s_attr and s_needle not in (attrs.get(s_attr) or ""):
        return False
    return True


def rendered(chunks: list[str]) -> str:
    """Rendered text of collected chunks: lines trimmed, inner white space collapsed, empty lines dropped."""
    lines = (_SPACES.sub(" ", line).strip() for line in "".join(chunks).split("\n"))
    return "\n".join(line for line in lines if line)


class _Card:
    def __init__(self, depth: int, tag: str, attrs: dict):
        self.depth = depth
        self.text: list[str] = []
        self.is_anchor = tag == "a"
        self.href = attrs.get("href") if self.is_anchor else None
        self.title = attrs.get("title") if self.is_anchor else None
        self.anchor_text: list[str] | None = [] if self.is_anchor else None
        self.anchor_depth = depth if self.is_anchor else None
        self.has_anchor = self.is_anchor
        self.heading: list[str] | None = None
        self.heading_depth = None
        self.price: list[str] | None = None
        self.price_depth = None

    def row(self) -> dict:
        return {
            "text": rendered(self.text),
            "has_anchor": self.has_anchor,
            "href": self.href,
            "anchor_title": self.title,
            "anchor_text": None if self.anchor_text is None else "".join(self.anchor_text),
            "heading": None if self.heading is None else "".join(self.heading),
            "price_element": None if self.price is None else "".join(self.price),
        }


class CardSplitter(HTMLParser):
    """Collects the cards matching one selector from one page, in document order."""

    def __init__(self, selector: str):
        super().__init__(convert_charrefs=True)
        self.selector = parse_selector(selector)
        self.stack: list[str] = []
        self.skip_depth: int | None = None
        self.card: _Card | None = None
        self.cards: list[dict] = []

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        if tag in VOID_TAGS:
            if tag == "br" and self.card is not None and self.skip_depth is None:
                self.card.text.append("\n")
            return
        depth = len(self.stack)
        self.stack.append(tag)
        if self.skip_depth is not None:
            return
        if tag in SKIPPED_TAGS:
            self.skip_depth = depth
            return
        card = self.card
        if card is None:
            if _matches(self.selector, tag, attrs):
                self.card = _Card(depth, tag, attrs)
            return
        if tag in BLOCK_TAGS:
            card.text.append("\n")
        if tag == "a" and not card.has_anchor:
            card.has_anchor = True
            card.href = attrs.get("href")
            card.title = attrs.get("title")
            card.anchor_text = []
            card.anchor_depth = depth
        if tag == "h2" and card.heading is None:
            card.heading, card.heading_depth = [], depth
        if card.price is None and any(m in (attrs.get("class") or "") for m in PRICE_CLASS_MARKERS):
            card.price, card.price_depth = [], depth

    def handle_endtag(self, tag):
        if tag in VOID_TAGS or tag not in self.stack:
            return
        while self.stack:
            open_tag = self.stack.pop()
            depth = len(self.stack)
            self._close(depth)
            if open_tag == tag:
                break

    def _close(self, depth: int):
        if self.skip_depth is not None:
            if depth == self.skip_depth:
                self.skip_depth = None
            return
        card = self.card
        if card is None:
            return
        if card.anchor_depth == depth and not card.is_anchor:
            card.anchor_depth = -1
        if card.heading_depth == depth:
            card.heading_depth = -1
        if card.price_depth == depth:
            card.price_depth = -1
        if depth == card.depth:
            self.cards.append(card.row())
            self.card = None
        elif self.stack and self.stack[-1] in BLOCK_TAGS:
            card.text.append("\n")

    def handle_data(self, data):
        card = self.card
        if card is None or self.skip_depth is not None:
            return
        card.text.append(data)
        if card.anchor_text is not None and card.anchor_depth not in (None, -1):
            card.anchor_text.append(data)
        if card.heading is not None and card.heading_depth != -1:
            card.heading.append(data)
        if card.price is not None and card.price_depth != -1:
            card.price.append(data)

    def finish(self) -> list[dict]:
        self.close()
        if self.card is not None:
            self.cards.append(self.card.row())
            self.card = None
        return self.cards


def split_html(html: str | None, selector: str) -> list[dict]:
    """The cards of one page; an empty list for a missing page or one without cards."""
    if not html:
        return []
    splitter = CardSplitter(selector)
    splitter.feed(html)
    return splitter.finish()


_CARD_COLUMNS = [f.name for f in schemas.CARDS.fields]


def _split_batches(batches):
    for pages in batches:
        out = []
        for page in pages.itertuples(index=False):
            for pos, card in enumerate(split_html(page.html, page.card_selector)):
                out.append(
                    {
                        "fetch_id": page.fetch_id,
                        "card_pos": pos,
                        "term": page.term,
                        "store": page.store,
                        "observed_at": page.observed_at,
                        **card,
                    }
                )
        yield pd.DataFrame(out, columns=_CARD_COLUMNS)


def split_page_cards(pages: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per product card of each captured page, in document order, in the card table's shape.

    Pages are matched to their store's card selector; failed fetches (no HTML)
    and pages without matching elements give no cards.
    """
    routed = pages.where(F.col("html").isNotNull()).join(stores.select("store", "card_selector"), "store")
    return routed.select("fetch_id", "term", "store", "observed_at", "html", "card_selector").mapInPandas(
        _split_batches, schemas.CARDS
    )
