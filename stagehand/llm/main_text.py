"""The main text of web pages, found by the tag paths that carry prose.

Each block of text belongs to the path of tags from the root of the page to it. Prose paths hold much text and
much punctuation for each block; menus, captions and buttons hold little. The two ratios of every path are
smoothed over the paths next to it on the page, multiplied and compared with the best; paths above the threshold
mark the article. The article's element is then taken whole, so that its headings and short lines stay.

Elements that rarely hold an article's text are left out by name or by what their class, id or role says:
menus, footers, sidebars, notices, adverts, forms and reader comments. Names can mislead, as when one form spans the
page, so an element that holds most of the page's prose stays. Menus, footers and comments have a say only where no
sentence is left without them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.1
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # After an equals sign comes a value: quoted, or up to the next space, and then quotes in it mean nothing.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*+)?+|[^<>=])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_LEFT_OUT = set("nav aside footer form button menu dialog".split())
_LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar aside footer cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
    "subscription signup login share sharing social related recommended comment comments disqus respond replies complementary "
    "contentinfo search pagination pager toolbar widget cookie-notice cookie-banner cookie-consent site-header site-footer main-nav "
    "main-menu related-posts share-buttons social-links".split()
)
# Left out if a sentence stands elsewhere: comments can be longer than the article.
_STRICT = set("nav aside footer header button menu dialog comment comments disqus respond replies".split())
_CONTAINERS = set("html body main article section div center table tbody tr td".split())
_BLOCKS = _CONTAINERS | _LEFT_OUT | set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption header hr address fieldset th thead tfoot caption details summary".split()
)
_CLOSED_BY_BLOCKS = "p"
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？…]")


class _Page:
    """Elements and blocks of text in page order; ``parent``, ``path`` and the like are indexed by element.

    ``doubt`` is 0 if no name speaks against an element, 2 if one of ``_STRICT`` does and 1 if another one does.
    """

    def __init__(self, source: str) -> None:
        self.parent, self.tag, self.path, self.doubt = [-1], ["html"], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._paths: dict[tuple[int, str], int] = {}
        self._held: list[str] = []
        now, at = 0, 0
        for mark in _MARKUP.finditer(source):
            self._held.append(source[at : mark.start()])
            at = mark.end()
            tag = (mark[3] or "").lower()
            if tag == "br":
                self._held.append(" ")
            elif tag in _BLOCKS:
                self._flush(now)
                now = self._closed(now, tag) if mark[2] else self._opened(now, tag, mark[4])
        self._held.append(source[at:])
        self._flush(now)

    def _flush(self, element: int) -> None:
        text = " ".join(html.unescape("".join(self._held)).split())
        if text:
            self.blocks.append((element, text))
        self._held = []

    def _opened(self, now: int, tag: str, attributes: str) -> int:
        if self.tag[now] == _CLOSED_BY_BLOCKS:
            now = self.parent[now]
        if tag == "hr":
            return now
        named = {w for value in _NAMED.findall(attributes) for w in value.strip("\"'").lower().split()} & _LEFT_OUT_NAMES
        # A page's header is left out; an article's own header holds its title.
        page_header = tag == "header" and not self.inside(now, ("article", "main"))
        against = named if tag not in ("html", "body", "main", "article") else set()
        if tag in _LEFT_OUT or page_header:
            against = against | {tag}
        self.parent.append(now)
        self.tag.append(tag)
        self.path.append(self._paths.setdefault((self.path[now], tag), len(self._paths) + 1))
        self.doubt.append(1 + bool(against & _STRICT) if against else 0)
        return len(self.tag) - 1

    def inside(self, element: int, tags: tuple[str, ...]) -> bool:
        while element > 0 and self.tag[element] not in tags:
            element = self.parent[element]
        return element > 0

    def _closed(self, now: int, tag: str) -> int:
        element = now
        while element > 0 and self.tag[element] != tag:
            # A stray end tag inside a paragraph does not close what holds the paragraph.
            if self.tag[element] in _CONTAINERS and tag not in _CONTAINERS:
                return now
            element = self.parent[element]
        return self.parent[element] if element > 0 else now


def _prose(page: _Page) -> np.ndarray:
    """For each block, whether its tag path carries prose."""
    paths, which = np.unique([page.path[e] for e, _ in page.blocks], return_inverse=True)
    number = np.bincount(which)
    length = np.bincount(which, [len(t) for _, t in page.blocks]) / number
    marks = np.bincount(which, [1 + len(_PUNCTUATION.findall(t)) for _, t in page.blocks]) / number
    first = np.full(len(paths), len(which))
    np.minimum.at(first, which, np.arange(len(which)))
    order = np.argsort(first)

    def smoothed(values: np.ndarray) -> np.ndarray:
        out = np.empty(len(values))
        out[order] = np.convolve(np.pad(values[order], 1, mode="edge"), [0.1, 0.8, 0.1], mode="valid")
        return out

    score = smoothed(length) * smoothed(marks)
    return (score >= THRESHOLD * score.max())[which]


def _drop_left_out(page: _Page) -> None:
    """Drop the blocks of elements that their names speak against, unless they hold most of the prose."""
    n = len(page.tag)
    if not any(page.doubt) or not page.blocks:
        return
    worst, article = np.array(page.doubt), np.array([tag in ("article", "main") for tag in page.tag])
    for element in range(1, n):
        worst[element] = max(worst[element], worst[page.parent[element]])
        article[element] |= article[page.parent[element]]
    rest = [(element, text) for element, text in page.blocks if worst[element] < 2]
    if any(_PUNCTUATION.search(text) for _, text in rest):
        page.blocks = rest
    # Prose, and text that an article or main element marks as the page's own.
    held, marked = np.zeros(n), np.zeros(n)
    for (element, text), chosen in zip(page.blocks, _prose(page), strict=True):
        held[element] += len(text) * bool(chosen and _PUNCTUATION.search(text))
        marked[element] += len(text) * article[element]
    for element in range(n - 1, 0, -1):
        held[page.parent[element]] += held[element]
        marked[page.parent[element]] += marked[element]
    out = np.zeros(n, bool)
    for element in range(1, n):
        elsewhere = marked[0] > marked[element] and not article[element]
        out[element] = out[page.parent[element]] or (page.doubt[element] > 0 and (elsewhere or 2 * held[element] <= held[0]))
    page.blocks = [(element, text) for element, text in page.blocks if not out[element]]


def extract_text(source: str) -> str:
    """The article of a page: its blocks in page order, one to a line. A page without text gives ''."""
    page = _Page(source)
    _drop_left_out(page)
    if not page.blocks:
        return ""
    n = len(page.tag)
    prose, titles = np.zeros(n, int), np.zeros(n, int)
    for (element, _), chosen in zip(page.blocks, _prose(page), strict=True):
        prose[element] += chosen
        titles[element] += page.tag[element] == "h1"
    for element in range(n - 1, 0, -1):
        prose[page.parent[element]] += prose[element]
        titles[page.parent[element]] += titles[element]
    # Down to the smallest element that has all prose, and the title if there is one.
    root = 0
    for element in range(1, n):
        if page.parent[element] == root and page.tag[root] not in ("article", "main") and page.tag[element] in _CONTAINERS:
            if prose[element] == prose[0] and titles[element] == titles[0]:
                root = element
    inside = np.zeros(n, bool)
    inside[root] = True
    for element in range(root + 1, n):
        inside[element] = inside[page.parent[element]]
    return "\n".join(text for element, text in page.blocks if inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``; NULL ``html`` gives ''."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [extract_text(source) if source else "" for source in batch["html"]]
            yield batch.drop(columns="html").assign(text=text, n_chars=[len(t) for t in text])

    rows = pages.select("page_id", "url", "html")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("html").schema)
    return rows.mapInPandas(extract, f"{kept}, text string, n_chars long")
