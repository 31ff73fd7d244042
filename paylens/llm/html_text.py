"""The main text of web pages.

The standard parser's events are gathered into lines, one per block of text. A line's
ratio of text to tags, smoothed over its neighbours, tells prose from link lists. The
article is an element that holds every line above the threshold and the main heading, and
all lines of that element are its text, short ones too. Menus, forms and the like take no
part, nor do blocks whose class or id calls them adverts, comments or similar, unless such
a block holds most of the page's prose and no article element stands outside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.word_arrays import slices
from paylens.session import ship_package

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_LEFT_OUT = {
    "aside", "button", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}
# Elements that begin and end a block of text. All others, known or not, stand within one.
_BREAKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "search", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "title", "tr", "ul",
}
_HOLDERS = {"article", "body", "div", "main", "section", "td"}
_ROLES = {"banner", "navigation", "complementary", "contentinfo", "search", "dialog", "alert"}
_BLOCKS = {"div", "dl", "figure", "ol", "p", "section", "table", "ul"}
# A name counts only as a whole: "sidebar" or "site-nav", but not "has-sidebar".
_ADVERT = r"(?:ads?|adsense|advert[a-z]*|promo[a-z]*|sponsor[a-z]*)"
_SURROUNDINGS = (
    rf"(?:{_ADVERT}|alerts?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notices?|pagination|popup|related|replies|share|sharing|sidebar|signup|social|subscribe|widget)"
)
_BESIDE = (
    r"(?:area|bar|bottom|box|container|form|global|google|inline|links|list|main|page|placement|posts|primary|reader|secondary|section|"
    r"site|slot|thread|top|unit|user|wrap|wrapper|\d+)"
)
_NAME = re.compile(rf"(?:{_BESIDE}[_-]+)*{_SURROUNDINGS}(?:[_-]+(?:{_SURROUNDINGS}|{_BESIDE}))*")
# A paragraph of an article may well be called a notice, but not an advert.
_PARAGRAPH_NAME = re.compile(rf"(?:{_BESIDE}[_-]+)*{_ADVERT}(?:[_-]+{_BESIDE})*")


class _Page(HTMLParser):
    """Collects lines: (text, tags, linked, holders). ``linked`` is how much of the text is
    in links; holders are the numbers of the open elements that may hold an article,
    outermost first, beginning with 0 for the page itself."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # name, left out, number if a holder, in a link
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.headings: set[int] = set()  # lines that are a main heading
        self.declared: dict[int, str] = {}  # article and main elements by number
        self.doubtful: dict[int, str] = {}  # elements that only their name calls surroundings
        self.text: list[str] = []
        self.tags = self.count = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            if self.open and self.open[-1][0] == "h1":
                self.headings.add(len(self.lines))
            self.lines.append((text, self.tags, self.linked, (0, *(n for _, _, n, _ in self.open if n))))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self._breaks(tag):
            self.end_line()
            self._close_paragraph()
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        if tag in ("p", "li", "td", "tr", "dd", "dt", "option") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        self.count += 1
        given = dict(attrs)
        left_out = bool(self.open and self.open[-1][1]) or self._is_left_out(tag, given)
        doubtful = _doubtful_name(tag, given)
        if doubtful and "header" in doubtful and self._in_article():
            doubtful = None
        linked = tag == "a" or bool(self.open and self.open[-1][3])
        self.open.append((tag, left_out, self.count if doubtful or tag in _HOLDERS else 0, linked))
        if doubtful:
            self.doubtful[self.count] = doubtful
        if tag in ("article", "main"):
            self.declared[self.count] = tag

    def _breaks(self, tag: str) -> bool:
        """Whether the text ends here. Elements that are left out end none inside them."""
        return tag in _BREAKS and not (self.open and self.open[-1][1])

    def _close_paragraph(self) -> None:
        """A new block ends a paragraph that has no end tag."""
        for at in reversed(range(len(self.open))):
            if self.open[at][0] in _BREAKS:
                if self.open[at][0] == "p":
                    del self.open[at:]
                return

    def _in_article(self) -> bool:
        return any(name in ("article", "main") for name, *_ in self.open)

    def _is_left_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        if tag == "header":
            return not self._in_article()
        hidden = attrs.get("hidden", "until-found") != "until-found" or attrs.get("aria-hidden") == "true"
        return tag in _LEFT_OUT or hidden or attrs.get("role") in _ROLES

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self._breaks(tag):
            self.end_line()
        for at in reversed(range(len(self.open))):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if self.open[at][0] in _HOLDERS and tag not in _HOLDERS and tag not in ("html", "head"):
                break  # a stray end tag closes nothing outside its own holder

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)
            if self.open and self.open[-1][3]:
                self.linked += len(data)


def _doubtful_name(tag: str, attrs: dict[str, str | None]) -> str | None:
    """The name by which an element seems to be surroundings."""
    if tag == "form":
        return tag  # it may wrap a whole page
    if tag not in _BLOCKS:
        return None
    names = [*(attrs.get("class") or "").lower().split(), (attrs.get("id") or "").lower()]
    wanted = _PARAGRAPH_NAME if tag == "p" else _NAME
    return next((name for name in names if wanted.fullmatch(name)), None)


def _drop_surroundings(page: _Page) -> None:
    """Remove the lines of doubtful elements, except under a name that holds the article."""
    total, prose, articles_of, places = 0, {}, {}, []
    for text, _, linked, holders in page.lines:
        names = {page.doubtful[h] for h in holders if h in page.doubtful}
        articles = {h for h in holders if page.declared.get(h) == "article"}
        places.append((names, articles))
        size = max(len(text) - linked, 0)
        total += size
        for name in names:
            prose[name] = prose.get(name, 0) + size
            articles_of.setdefault(name, set()).update(articles)
    stay = {
        name
        for name, size in prose.items()
        if 2 * size > total and all(name in names or articles <= articles_of[name] for names, articles in places)
    }
    kept = [i for i, (names, _) in enumerate(places) if names <= stay]
    page.headings = {at for at, i in enumerate(kept) if i in page.headings}
    page.lines = [page.lines[i] for i in kept]


def main_text(html: str) -> str:
    """The article's blocks in page order, one to a line; empty if there is no text."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    if page.doubtful:
        _drop_surroundings(page)
    if not page.lines:
        return ""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, _, _ in page.lines])
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2.0)
    reach = np.convolve(np.ones(len(ratios)), kernel)[2:-2]
    smooth = np.convolve(ratios, kernel)[2:-2] / reach
    content = smooth >= min(smooth.std(), smooth.max())
    content[list(page.headings)] = True
    sizes = np.array([len(text) for text, _, _, _ in page.lines])
    for name in ("article", "main"):
        inside = np.array([any(page.declared.get(h) == name for h in holders) for _, _, _, holders in page.lines])
        if 2 * sizes[content & inside].sum() > sizes[content].sum():
            content &= inside  # headings and other text around the page's article are not part of it
            break
    around = [holders for (_, _, _, holders), chosen in zip(page.lines, content, strict=True) if chosen]
    common = around[0][: _shared(min(around), max(around))]
    depths = [_shared(holders, common) for _, _, _, holders in page.lines]
    depth = _article_depth(page, common, depths)
    return "\n".join(text for (text, _, _, _), at in zip(page.lines, depths, strict=True) if at >= depth)


def _shared(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """How many holders two lines have in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _article_depth(page: _Page, common: tuple[int, ...], depths: list[int]) -> int:
    """How many of the holders ``common`` to all content a line needs to be in the article.

    The page's own article or main element is taken whole. Without one, the innermost
    holder grows outwards as long as that does not add mostly links, so that short lines
    around the prose stay.
    """
    for name in ("article", "main"):
        for at, holder in enumerate(common):
            if page.declared.get(holder) == name:
                return at + 1
    plain = [0] * (len(common) + 1)
    for (text, _, linked, _), at in zip(page.lines, depths, strict=True):
        plain[at] += len(text) - 2 * linked
    depth = len(common)
    while depth > 1 and plain[depth - 1] >= 0:
        depth -= 1
    return depth


def extracted(pages: DataFrame, carry: list[str], html_col: str = "html") -> DataFrame:
    """(row, text) for every row of ``pages``; ``row`` is a struct of the columns in
    ``carry``. A NULL page has an empty text."""
    ship_package(pages.sparkSession)
    rows = pages.select(F.struct(*carry).alias("row"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pa.array([main_text(html.as_py()) for html in part["text"]], pa.string())
                yield pa.RecordBatch.from_arrays([part["row"], texts], ["row", "text"])

    return rows.mapInArrow(run, rows.schema)
