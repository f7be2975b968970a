"""Main text of web pages, from parser events and smoothed text-to-tag ratios.

The parser's events cut a whole page into lines, one per block element, menus and footers included. Each line
has a ratio of its text outside links to its tags, smoothed with a Gaussian over neighbouring lines. Lines that
reach the page's threshold are content, and the region with most text on such lines is where the main text is.
A region is an article, a box, or a block that its tag, class, id or role marks as page furniture.

Marks then trim the choice. Marked parts inside the chosen region go. If the ratios chose furniture, as a long
footer can outweigh a short article, the page is judged once more without any furniture. From an article all
lines are kept, the short ones too. On a page without an article the smallest box around all content is taken,
and only boxes full of links are left out of it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th
    thead tr ul
""".split())
#: Elements whose text is no part of the page's lines.
UNSEEN = set("head title script style noscript template button select textarea svg iframe object".split())
#: Elements that hold page furniture.
FURNITURE = set("nav footer aside form dialog menu".split())
#: Elements that can stand in a page's head; any other one ends it, as its end tag may be left out.
HEAD_PARTS = set("base basefont bgsound link meta noscript script style template title".split())
#: Words of a class, id or role that mark what is not main text.
FURNITURE_NAMES = set("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation
    breadcrumb breadcrumbs sidebar footer contentinfo complementary cookie cookies consent notice popup modal
    overlay newsletter subscribe social share sharing related comment comments disqus replies respond search
""".split())
PAGE_HEADS = {"header", "masthead"}
ARTICLES = {"article", "main"}
BOXES = ARTICLES | set("body div section td".split())

_KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Lines(HTMLParser):
    """Collects (region, text, characters outside links, tags) for every block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str, int, int]] = []
        self._open: list[tuple[str, bool, int, bool, bool]] = []  # tag, dropped, region, in an article, in a link
        self.parents = [0]  # the region around each region; regions are numbered in page order
        self.articles: set[int] = set()
        self.furniture: set[int] = set()
        self._parts: list[str] = []
        self._plain = self._tags = 0

    def _state(self) -> tuple[bool, int, bool, bool]:
        return self._open[-1][1:] if self._open else (False, 0, False, False)

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append((self._state()[1], text, self._plain, self._tags))
        self._parts, self._plain, self._tags = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self._close("p")  # a paragraph ends where the next block begins
        if tag == "body" or self._open and self._open[-1][0] == "head" and tag not in HEAD_PARTS:
            self._close("head")
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            return
        dropped, region, in_article, in_link = self._state()
        values = dict(attrs)
        named = " ".join(values.get(k) or "" for k in ("class", "id", "role")) if attrs else ""
        names = set(re.split(r"[^a-z]+", named.lower()))
        marked = (tag in FURNITURE or tag not in ARTICLES | {"body", "html"} and bool(names & FURNITURE_NAMES)
                  or not in_article and bool((names | {tag}) & PAGE_HEADS))
        own_region = not in_article and (tag in BOXES or marked and tag in BLOCKS)
        dropped = dropped or tag in UNSEEN or "hidden" in values or marked and not own_region
        if own_region:
            self.parents.append(region)
            if marked or region in self.furniture:
                self.furniture.add(len(self.parents) - 1)
            elif tag in ARTICLES:
                self.articles.add(len(self.parents) - 1)
            region = len(self.parents) - 1
        self._open.append((tag, dropped, region, in_article or tag in ARTICLES, in_link or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self._tags += 1
        self._close(tag)

    def _close(self, tag: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                del self._open[at:]
                return
            if tag == "p" and self._open[at][0] in BOXES:
                return

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._close("head")
        dropped, _, _, in_link = self._state()
        if not dropped:
            self._parts.append(data)
            self._plain += 0 if in_link else len(data)


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, one per line; empty for a page without any."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    best, content = _content(parser.lines)
    if best in parser.furniture:
        best, content = _content([line for line in parser.lines if line[0] not in parser.furniture])
    content -= parser.furniture
    if best in parser.articles:
        content &= parser.articles
    elif content:
        links = _link_regions(parser.lines)
        content = {r for r in _around(content, parser.parents) if r not in parser.furniture | links}
    return "\n".join(text for region, text, _, _ in parser.lines if region in content)


def _content(lines: list[tuple[int, str, int, int]]) -> tuple[int | None, set[int]]:
    """The region with most text on lines whose smoothed ratio reaches the threshold, and all regions with such lines."""
    if not lines:
        return None, set()
    regions, _, plain, tags = zip(*lines)
    ratios = np.array(plain) / np.maximum(np.array(tags), 1)
    weights = np.convolve(np.ones(len(ratios)), _KERNEL)[2:-2]
    smooth = np.convolve(ratios, _KERNEL)[2:-2] / weights
    threshold = min(smooth.std(), smooth.max())
    links = _link_regions(lines)
    found: dict[int, int] = {}
    for region, characters, ratio in zip(regions, plain, smooth):
        if ratio >= threshold and region not in links:
            found[region] = found.get(region, 0) + characters
    return max(found, key=found.get, default=None), set(found)


def _link_regions(lines: list[tuple[int, str, int, int]]) -> set[int]:
    """Regions with more text inside links than outside."""
    prose: dict[int, int] = {}
    for region, text, outside, _ in lines:
        prose[region] = prose.get(region, 0) + 2 * outside - len(text)
    return {region for region, more in prose.items() if more < 0}


def _around(content: set[int], parents: list[int]) -> set[int]:
    """The smallest region that holds all of `content`, with all regions inside it."""
    held = [int(r in content) for r in range(len(parents))]
    for region in range(len(parents) - 1, 0, -1):
        held[parents[region]] += held[region]
    whole = max(r for r, n in enumerate(held) if n == len(content))
    inside = {whole}
    for region in range(whole + 1, len(parents)):
        if parents[region] in inside:
            inside.add(region)
    return inside


def extract_text(pages: DataFrame) -> DataFrame:
    """`pages` (with an `html`) with `text`, the main text, instead of html; a null page gives an empty text.

    All other columns pass through, except one named text, which is replaced.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extracted("html")).drop("html")
