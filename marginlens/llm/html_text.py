"""Main text of web pages by scoring the tree of their elements.

Every paragraph earns points for its length and its commas and passes them to its
ancestors, fewer with each level. An element's points are discounted by the share
of its text that lies in links, and by a name that hints at something beside the
article. The best element holds the article; siblings that score well or read like
prose belong to it too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.llm import words as W

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never part of an article, whatever they hold.
DROPPED = frozenset("head title script style noscript template iframe object canvas svg annotation nav header footer aside form button "
                    "select textarea dialog menu video audio".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br math mrow mi mo mn mtext msub msup msubsup mfrac msqrt mroot semantics".split())
HEAD_PARTS = frozenset("title meta link base style script noscript template".split())
PARAGRAPHS = frozenset("p pre blockquote td dd li h1 h2 h3 h4 h5 h6 text".split())
HEADINGS = frozenset("h1 h2 h3".split())
# An opening tag on the left ends an open element on the right, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
SCOPES = frozenset("html body article section main div ul ol dl table aside nav footer header form blockquote".split())
# Words in the names of elements beside the article, and words that say nothing about what an element holds.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promos promotion promotions banner cookie cookies consent "
    "gdpr notice popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended comment "
    "comments commentlist disqus replies respond sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager masthead "
    "header footer copyright skip toolbar tags widget widgets".split())
NEUTRAL = frozenset(
    "site page main primary secondary top bottom left right global article post entry blog content reader user box bar block list item "
    "items area section container wrapper wrap inner outer group panel row col column links link buttons button icons form up in side sign "
    "text bottom sticky fixed slot unit".split())
NAME_PARTS = re.compile(r"[A-Za-z]+")
# How much more an element that is marked as the page's content counts than its points.
MARKED = {"article": 2.0, "main": 1.5}
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
# An ancestor gets a paragraph's points divided by these, from its parent upwards.
SHARES = (1, 2, 6, 9, 12)
SPACE = re.compile(r"\s+")


class Element:
    """An element with its parts in page order: texts and elements."""

    __slots__ = ("tag", "parent", "parts", "chars", "linked", "links", "points", "weight", "dropped")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, weight: float = 1.0) -> None:
        self.tag, self.parent, self.dropped, self.weight = tag, parent, dropped, weight
        self.parts: list[str | Element] = []
        self.chars = self.linked = self.links = 0
        # Points of paragraphs right below, one level further down and so on; the last entry takes all deeper ones.
        self.points: list[float] = [0.0] * len(SHARES)

    def link_density(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def score(self) -> float:
        earned = sum(points / share for points, share in zip(self.points, SHARES, strict=True))
        return earned * self.weight * (1 - self.link_density())


def name_weight(names: str) -> float:
    """1 for an element without a telling name, 0 for one named as something beside the article, 0.5 for a mere hint of that."""
    weight = 1.0
    for name in names.split():
        parts = {part.lower() for part in NAME_PARTS.findall(name)}
        if parts & BESIDE:
            if parts <= BESIDE | NEUTRAL:
                return 0.0
            weight = 0.5
    return weight


class PageTree(HTMLParser):
    """Builds the elements of a page; tags that are missing or in excess do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Element("html", None, False)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.here.tag == "head" and tag not in HEAD_PARTS:
            self._close(self.here)
        if tag not in INLINE:
            self._end_open(ENDS.get(tag, {"p"} if tag != "option" else set()) | {"p"})
        if tag in ("html", "body") and self.here is self.root:
            return
        found = dict(attrs)
        names = f"{found.get('class') or ''} {found.get('id') or ''}"
        main = tag in ("article", "main", "body", "html", "a", *HEADINGS)
        hidden = "hidden" in found or found.get("aria-hidden") == "true" or re.search(
            r"display\s*:\s*none", found.get("style") or "") is not None
        weight = MARKED.get(tag, 1.0) if main else name_weight(names)
        dropped = self.here.dropped or tag in DROPPED or hidden or (found.get("role") or "") in ROLES or not weight
        made = Element(tag, self.here, dropped, weight)
        self.here.parts.append(made)
        self.elements.append(made)
        if tag not in VOID:
            self.here = made
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path", "math", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        at = self.here
        while at is not self.root and at.tag != tag:
            if tag in INLINE and at.tag not in INLINE:
                return
            at = at.parent
        if at is not self.root:
            self._close(at)

    def handle_data(self, data: str) -> None:
        if self.here.tag == "head" and not data.isspace():
            self._close(self.here)
        self.here.parts.append(data)

    def _close(self, element: Element) -> None:
        """End ``element`` and everything open inside it."""
        while self.here is not element.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def _end_open(self, tags: set[str]) -> None:
        at, found, left = self.here, None, sum(self.open[tag] for tag in tags)
        while left and at is not self.root and at.tag not in SCOPES:
            if at.tag in tags:
                found, left = at, left - 1
            at = at.parent
        if found is not None:
            self._close(found)


def _measure(elements: list[Element]) -> None:
    """Text and link characters of every element, children before parents, and the points of paragraphs."""
    for element in reversed(elements):
        if element.dropped:
            continue
        own = [part for part in element.parts if isinstance(part, str) and not part.isspace()]
        inner = [part for part in element.parts if isinstance(part, Element) and not part.dropped]
        element.chars = sum(map(len, own)) + sum(x.chars for x in inner)
        element.linked = element.chars if element.tag == "a" else sum(x.linked for x in inner)
        element.links = (element.tag == "a") + sum(x.links for x in inner)
        loose = own and element.tag not in INLINE and element.tag not in PARAGRAPHS
        if element.chars and (element.tag in PARAGRAPHS or loose):
            commas = sum(x.count(",") for x in own)
            points = (1 + commas + min(element.chars / 100, 3)) * (1 - element.link_density())
            # Text that stands in an element without a paragraph counts for that element itself.
            owner = element if loose else element.parent
            if owner is not None:
                owner.points[0] += points
        if element.parent is not None:
            above = element.parent.points
            for level, points in enumerate(element.points):
                above[min(level + 1, len(SHARES) - 1)] += points


def _is_menu(element: Element) -> bool:
    return element.tag in ("ul", "ol", "dl", "table", "div", "section") and element.links > 2 and element.link_density() > 0.5


def _article(tree: PageTree) -> list[Element]:
    """The elements that together hold the article, in page order."""
    candidates = [x for x in tree.elements if not x.dropped and x.tag not in INLINE and x.chars]
    if not candidates:
        return []
    best = max(candidates, key=Element.score)
    if best.parent is None:
        return [best]
    kept, least = [], max(0.2 * best.score(), 1)
    for part in best.parent.parts:
        if not isinstance(part, Element) or part.dropped or not part.chars or (part is not best and _is_menu(part)):
            continue
        prose = part.tag in PARAGRAPHS and part.link_density() < 0.25 and part.chars > 80
        if part is best or part.tag in HEADINGS or prose or part.score() >= least:
            kept.append(part)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    _measure(tree.elements)
    blocks: list[str] = []
    current: list[str] = []

    def end_block() -> None:
        text = SPACE.sub(" ", "".join(current)).strip()
        if text:
            blocks.append(text)
        current.clear()

    for element in _article(tree):
        todo: list[str | Element | None] = [element]
        while todo:
            part = todo.pop()
            if part is None:
                end_block()
            elif isinstance(part, str):
                current.append(part)
            elif part.tag == "br":
                current.append(" ")
            elif not part.dropped and (part is element or blocks or current or not _is_menu(part)):
                if part.tag not in INLINE:
                    end_block()
                    todo.append(None)
                todo.extend(reversed(part.parts))
    end_block()
    return "\n".join(blocks)


@F.pandas_udf(T.StringType())
def main_text_of(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_column``, which replaces a column of that name.

    The text leaves out menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments. Character references are decoded, white space in a
    block becomes one space, and blocks are joined in page order by line ends.
    NULL, empty and text-free pages give an empty text. Pages are read whole.
    """
    W.bound_batches(pages.sparkSession)
    return pages.withColumn(text_column, main_text_of(F.coalesce(F.col(html_column).cast("string"), F.lit(""))))
