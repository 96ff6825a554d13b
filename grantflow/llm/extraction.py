"""Main text of web pages by smoothed text-to-tag ratios.

The standard library's HTML parser streams a page as events. They are gathered
into blocks (paragraphs, headings, list items, table cells), each with its text,
the number of tags in it and whether it lies in an article. Regions that are
never main text (menus, headers, footers, sidebars, forms, scripts, notices,
adverts, reader comments) are recognised by element, role or class name and
left out. Articles say themselves where main text begins and ends, and all of
them are kept whole; only their parts with a doubtful name go if their ratio of
text to tags is that of a list of links. On other pages this ratio is smoothed
over neighbouring blocks with a Gaussian, a threshold splits the blocks into
content and the rest, and everything from the first to the last content block is
kept, so that short paragraphs between long ones stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.session import ship_package
from grantflow.sources.tables import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text flows within the surrounding block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
SKIPPED = frozenset("head nav header footer aside form script style noscript template button select option textarea iframe "
                    "object svg canvas audio video dialog menu title".split())
#: ARIA roles of such regions.
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search menu menubar dialog alertdialog alert form "
                          "toolbar".split())
#: Elements without text of their own that do not interrupt the text around them.
UNSEEN = frozenset("script style noscript template".split())
#: Words in class names and ids of such regions.
SKIPPED_NAMES = frozenset("ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion "
                          "cookie cookies consent gdpr popup modal overlay newsletter subscribe signup breadcrumb breadcrumbs "
                          "pagination pager footer sidebar share sharing comment comments respond disqus login skip".split())
#: Words that name such regions around an article, but within one also its parts ("post-header", "related-work").
DOUBTFUL_NAMES = frozenset("banner header masthead menu nav navbar navigation notice notices recommended related search social "
                           "widget".split())
#: Characters per tag below which a region of doubtful name is a list of links.
LINK_LIST = 25
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Block:
    """A run of text between block elements."""

    text: str
    tags: int
    area: int
    doubt: int


class PageEvents(HTMLParser):
    """Gathers the blocks outside skipped regions.

    ``area`` numbers articles from 1 and ``doubt`` the regions of doubtful name
    within them; 0 lies outside.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, bool, int, int]] = []  # element, starts a skipped region, area and doubt around it
        self._skipping, self._area, self._areas = 0, 0, 0
        self._doubt, self._doubts = 0, 0
        self._parts: list[str] = []
        self._tags = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                self.blocks.append(Block(text, self._tags, self._area, self._doubt))
            self._parts.clear()
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self._tags += 1
            if tag == "br":
                self._parts.append(" ")
        elif tag not in UNSEEN:
            self._end_block()
        if tag in VOID:
            return
        if tag == "body":  # a head that was never closed ends here
            self._close_to(0)
        if tag in ("p", "li") and any(opened[0] == tag for opened in self._open[-3:]):
            self._close(tag)
        main = tag in ("article", "main")
        names = {part.lower() for name, value in attrs if name in ("class", "id") for part in _NAME_PARTS.findall(value or "")}
        doubtful = not main and not names.isdisjoint(DOUBTFUL_NAMES)
        named = not names.isdisjoint(("comment", "comments") if main else SKIPPED_NAMES) or (doubtful and not self._area)
        skipped = tag not in ("html", "body") and not (tag == "header" and self._area) and (
            tag in SKIPPED or named or (not main and any(
                name == "hidden" or (name == "role" and (value or "").strip().lower() in SKIPPED_ROLES) for name, value in attrs)))
        self._open.append((tag, skipped, self._area, self._doubt))
        self._skipping += skipped
        if main and not self._area:
            self._areas += 1
            self._area = self._areas
        elif doubtful and not self._doubt:
            self._doubts += 1
            self._doubt = self._doubts

    def _close_to(self, depth: int) -> None:
        for _, skipped, area, doubt in reversed(self._open[depth:]):
            self._skipping -= skipped
            self._area, self._doubt = area, doubt
        del self._open[depth:]

    def _close(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                self._close_to(depth)
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._tags += 1
        elif tag not in UNSEEN:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._skipping:
            self._parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian average over neighbours, normalised at the ends."""
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / sigma) ** 2)
    return np.convolve(values, weights)[3:-3] / np.convolve(np.ones(len(values)), weights)[3:-3]


def density_threshold(values: np.ndarray, rounds: int = 20) -> float:
    """Where two clusters of ratios part: the middle of their means, or less than all values if they do not part."""
    low, high = values.min(), values.max()
    if high < 4 * max(low, 1):
        return low
    for _ in range(rounds):
        middle = (low + high) / 2
        below, above = values[values < middle], values[values >= middle]
        if not len(below) or not len(above) or (below.mean(), above.mean()) == (low, high):
            break
        low, high = below.mean(), above.mean()
    return (low + high) / 2


def main_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, joined by an empty line; empty if there is none."""
    page = PageEvents()
    page.feed(html or "")
    page.close()
    blocks = page.blocks
    if not blocks:
        return ""
    ratio = smoothed(np.array([len(b.text) / (1 + b.tags) for b in blocks]))
    content = ratio >= density_threshold(ratio)
    areas = np.array([b.area for b in blocks])
    if areas.any():  # articles say themselves where they begin and end
        doubts = np.array([b.doubt for b in blocks])
        tags, letters = (np.bincount(doubts, [n(b) for b in blocks]) for n in (lambda b: b.tags, lambda b: len(b.text)))
        links = letters < LINK_LIST * tags
        links[0] = False
        chosen = (areas > 0) & ~links[doubts]
    else:
        places = np.flatnonzero(content)
        chosen = np.arange(len(blocks))
        chosen = (chosen >= places[0]) & (chosen <= places[-1])
        for at in range(places[0] - 1, -1, -1):  # a heading right above belongs to the text below it
            if len(blocks[at].text) > 200 or blocks[at].tags > 1 or places[0] - at > 2:
                break
            chosen[at] = True
    return "\n\n".join(b.text for b, c in zip(blocks, chosen) if c)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    NULL or empty html, and pages without main text, give an empty ``text``.
    Repeated rows are extracted each on its own; other columns are left out.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def main_text_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of a data folder."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
