"""Main text of web pages, by text-to-tag ratios.

The standard parser streams through a page. Every block of text is a line with the ratio of
its characters, links left out, to its tags. Smoothed with a Gaussian over the neighbours,
lines above the standard deviation of all ratios form the content clusters, and these
select the region: the page's marked article if they lie in one, else the smallest element
that holds nearly all of them. All text of the region belongs to the result, however short
a paragraph is, except parts that are menus, notices and the like by tag or by name.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not interrupt a line.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text a reader does not see as text.
UNSEEN = set("script style title noscript template iframe object svg math canvas audio video select option datalist "
             "textarea button".split())
#: Elements that a start tag of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements in which an open paragraph or item is not closed from within.
SCOPES = set("html body div section article main aside nav header footer form table ul ol dl td th blockquote".split())
#: Elements that hold lines rather than being one.
CONTAINERS = SCOPES - {"blockquote", "ul", "ol", "dl", "table", "th"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: What surrounds an article, by tag and by the words of class, id and role.
AROUND_TAGS = set("nav aside footer header dialog menu".split())
AROUND_WORDS = set(
    "ad ads adbox adslot advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu submenu breadcrumb breadcrumbs pagination pager toolbar skip "
    "sidebar complementary header masthead footer contentinfo copyright colophon "
    "cookie cookies consent gdpr notice notification alert popup modal overlay dialog "
    "newsletter subscribe subscription signup login search paywall "
    "share sharing social related recommended recommendations widget "
    "comment comments commentlist disqus replies respond discussion".split())
#: Words that make a header part of the article, and words that deny the next one.
OWN_WORDS, DENIALS = set("article entry post story content".split()), {"has", "with", "no", "without", "not"}
SIGMA, RADIUS = 1.0, 3
#: Share of the clustered text that the region must hold.
MOST = 0.7


def names_surroundings(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is part of what surrounds an article."""
    if tag in ("html", "body", "main"):
        return False
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style") or ""):
        return True
    if tag in AROUND_TAGS and not (tag == "header" and in_article):
        return True
    for name in (*(attributes.get("class") or "").split(), attributes.get("id") or "", attributes.get("role") or ""):
        words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        for before, word in zip(["", *words], words):
            if word in AROUND_WORDS and before not in DENIALS:
                if word != "header" or not (in_article or OWN_WORDS.intersection(words)):
                    return True
    return False


class PageLines(HTMLParser):
    """Lines of a page with their ratios, and the elements that hold them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Elements by number: tag, number of the parent, whether it surrounds the article or is in a form.
        self.tags, self.parents, self.around, self.in_form = ["html"], [-1], [False], [False]
        self.open, self.unseen, self.links = [0], 0, 0
        self.lines: list[tuple[str, int, float]] = []  # text, element, characters outside links for each tag
        self.parts: list[str] = []
        self.linked, self.n_tags = 0, 1

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.open[-1], max(len(text) - self.linked, 0) / self.n_tags))
        self.parts, self.linked, self.n_tags = [], 0, 1

    def close_element(self, at: int) -> None:
        """Close the open element at place ``at`` and all within it."""
        if any(self.tags[e] not in INLINE for e in self.open[at:]):
            self.end_line()
        for element in self.open[at:]:
            self.unseen -= self.tags[element] in UNSEEN
            self.links -= self.tags[element] == "a"
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.n_tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_line()
            closed = CLOSES.get(tag, {"p"})
            for at in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[at]] in closed:
                    self.close_element(at)
                    break
                if self.tags[self.open[at]] in SCOPES and self.tags[self.open[at]] not in closed:
                    break
        if tag in VOID:
            return
        inside = self.open[-1]
        around = self.around[inside] or tag not in INLINE and names_surroundings(
            tag, dict(attrs), any(self.tags[e] in ("article", "main") for e in self.open))
        self.tags.append(tag)
        self.parents.append(inside)
        self.around.append(around)
        self.in_form.append(tag == "form" or self.in_form[inside])
        self.open.append(len(self.tags) - 1)
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self.n_tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] == tag:
                self.close_element(at)
                break
            if tag in INLINE and self.tags[self.open[at]] not in INLINE:
                break  # the line it began in is over

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def read(self, html: str) -> None:
        self.feed(html)
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""  # the page breaks off within a tag
        self.close()
        self.end_line()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>``, whatever stands in it."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Gaussian mean over the neighbouring lines; weights beyond the ends do not count."""
    kernel = np.exp(-np.arange(-RADIUS, RADIUS + 1) ** 2 / (2 * SIGMA ** 2))
    middle = slice(RADIUS, RADIUS + len(ratios))
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones(len(ratios)), kernel)[middle]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space; empty for null and for pages without text."""
    page = PageLines()
    page.read(html or "")
    lines = [x for x in page.lines if not page.around[x[1]]]
    outside = [x for x in lines if not page.in_form[x[1]]]
    if 2 * sum(len(x[0]) for x in outside) >= sum(len(x[0]) for x in lines):
        lines = outside  # some pages stand in a form as a whole
    if not lines:
        return ""
    ratios = smooth(np.array([r for _, _, r in lines]))
    dense = ratios >= min(ratios.std(), ratios.max())
    paths = []
    weight = np.zeros(len(page.tags))
    for (text, element, _), is_dense in zip(lines, dense):
        path = []
        while element >= 0:
            path.append(element)
            element = page.parents[element]
        paths.append(path[::-1])
        weight[path] += len(text) * is_dense
    region = choose_region(page, weight, paths)
    held = [i for i, path in enumerate(paths) if region in path]
    if page.tags[region] not in ("article", "main"):  # unmarked: from the headings of the first cluster to the last one
        inner = [i for i in held if dense[i]]
        headings = inner[0]
        while headings and any(page.tags[e] in HEADINGS for e in paths[headings - 1]):
            headings -= 1
        held = [*range(headings, inner[0]), *(i for i in held if inner[0] <= i <= inner[-1])]
    return " ".join(lines[i][0] for i in held)


def choose_region(page: PageLines, weight: np.ndarray, paths: list[list[int]]) -> int:
    """The outermost article, else the main part, with most of the clustered text; else the smallest element that has it."""
    for kind in ("article", "main"):
        marked = {next((e for e in path if page.tags[e] == kind), -1) for path in paths} - {-1}
        best = max(marked, key=lambda e: weight[e], default=-1)
        if best >= 0 and weight[best] >= MOST * weight[0]:
            return best
    n_lines = np.bincount([e for path in paths for e in path], minlength=len(weight))
    heavy = [e for e in range(len(weight)) if weight[e] >= MOST * weight[0] and page.tags[e] in CONTAINERS
             and (n_lines[e] > 1 or len(paths) == 1)]
    return max(heavy, default=0)  # elements are numbered from the outside in


@F.pandas_udf(StringType())
def extract_text(html: pd.Series) -> pd.Series:
    """``main_text`` as a column."""
    return html.map(main_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Each page's row as ``record`` with the main ``text`` of its ``html``; never null."""
    return pages.select(F.struct("*").alias("record"), extract_text("html").alias("text"))
