"""The main text of web pages, found by the ratios of their tag paths.

Each piece of text hangs on a path of tags from the root of the page.  Paths that
carry articles have much text and punctuation to each piece, and menus have
little.  The ratios are smoothed along the page, because a short line between
paragraphs belongs to them, and then added up by the element around.  The element
with the highest sum holds the article.  Names of elements and classes only help to
leave out what lies within an article and is none of it, such as forms and comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.llm.rows import packed, unpacked

#: Elements that never hold main text.
NEVER = frozenset("head script style noscript template iframe svg button select textarea".split())
#: Elements beside the main text, and names of classes, ids or roles that say the same of others, unless the article lies in them.
APART = frozenset("nav header footer aside form dialog menu".split())
_BESIDE = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social"
    r"|nav\w*|menu|breadcrumbs?|sidebar|footer|header|comments?|respond|replies|related)"
)
_FILLING = r"(?:site|main|top|bottom|left|right|primary|secondary|posts|articles|links?|box|bar|buttons?|list|form|section|area|block|widget|signup|\d+)"
#: A whole name counts: "cookie-notice" and "related-posts", but not "has-sidebar" or "comments-open".
APART_NAMES = re.compile(rf"(?:{_FILLING}[_-]+)*{_BESIDE}(?:[_-]+(?:{_BESIDE}|{_FILLING}))*", re.IGNORECASE)
DISCUSSION = re.compile(r"comments?|respond|replies", re.IGNORECASE)
ARTICLES = frozenset(["article", "main"])
RAW = frozenset(["script", "style", "textarea", "title"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements whose end tag may be missing: another of the kind, or any block in the case of p, closes them.
OPEN_ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Without an article element, parts of the text may lie beside the best element; those count whose sum, or mean for a
#: piece, is at least this share of the best one's.
SHARE = 0.2
#: A block outside of it counts if its path's ratio is at least this share of the mean in the best one.
ALONE = 0.5

# Outside of an attribute's value a quote is an ordinary character.  What never ends reaches to the end of the page.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_MARKS = re.compile(r"[.,;:!?](?=\s|$)|[、。，！？]")


@dataclass(slots=True)
class Element:
    """An element, the number of the one around it, whether it looks set apart, and whether readers discuss the text in it."""

    name: str
    around: int
    never: bool = False
    apart: bool = False
    discussion: bool = False


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page.

    White space within a block is one space, and blocks are joined in page order
    by one space.  A page without main text, an empty one and null give an empty
    text.  Tags that are never closed end with the element around them.
    """
    rows = packed(pages, html=F.col(html_col))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    found = rows.mapInArrow(extract, rows.select("row", F.lit("").alias("text")).schema)
    return unpacked(found, text=F.col("text"))


def main_text(html: str) -> str:
    elements, found = _read(html)
    found = _not_apart(elements, found)
    return " ".join(text for (_, text), keep in zip(found, _chosen(elements, found), strict=True) if keep)


def _read(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """All elements in page order, and each block's text with the number of its element."""
    elements = [Element("", 0)]
    found: list[tuple[int, str]] = []
    stack, opened = [0], Counter()
    text: list[str] = []
    at = 0

    def leave() -> str:
        name = elements[stack.pop()].name
        opened[name] -= 1
        return name

    def end_block() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            found.append((stack[-1], joined))

    while True:
        tag = _TAG.search(html, at)
        if not elements[stack[-1]].never:
            text.append(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        if tag[1]:
            if opened[name]:
                while leave() != name:
                    pass
            continue
        if name in VOID:
            continue
        closed = OPEN_ENDED.get(name, set()) | ({"p"} if name not in INLINE else set())
        if any(opened[x] for x in closed):
            inner = next((i for i in reversed(range(len(stack))) if elements[stack[i]].name not in INLINE), 0)
            inner = next((i for i in range(inner, len(stack)) if elements[stack[i]].name in closed), None)
            while inner is not None and len(stack) > inner:
                leave()
        names = [] if name in ("html", "body") else " ".join(x.strip("\"'") for x in _NAMES.findall(tag[3])).split()
        apart = name in APART or any(map(APART_NAMES.fullmatch, names))
        never = name in NEVER or name in RAW or elements[stack[-1]].never
        if name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        elements.append(Element(name, stack[-1], never, apart, apart and any(map(DISCUSSION.search, names))))
        stack.append(len(elements) - 1)
        opened[name] += 1
    end_block()
    return elements, found


def _not_apart(elements: list[Element], found: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The text blocks outside of menus, adverts and the like."""
    sizes = [0] * len(elements)
    for i, text in found:
        sizes[i] += len(text)
    total = sum(sizes)
    for i in reversed(range(1, len(elements))):
        sizes[elements[i].around] += sizes[i]
    beside = APART - {"form"}
    discussed, menus = [False] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        discussed[i] = e.discussion or discussed[e.around]
        menus[i] = e.name in beside or menus[e.around]
    # What the article lies in is not beside it, whatever it is called; without one, what has most of the text is not.
    articles = next((x for name in ("article", "main") if (x := [i for i, e in enumerate(elements) if e.name == name and sizes[i]])), [])
    articles = [i for i in articles if not discussed[i]] or articles
    if articles:
        inside = set(_upwards(elements, max(articles, key=lambda i: sizes[i])))
    else:
        inside = {i for i, size in enumerate(sizes) if 2 * size > total and not discussed[i] and not menus[i]}
    apart = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        apart[i] = apart[e.around] or (e.apart and i not in inside)
    return [(i, text) for i, text in found if not apart[i]]


def _upwards(elements: list[Element], i: int) -> Iterator[int]:
    """An element and those around it."""
    while i:
        yield i
        i = elements[i].around


def _chosen(elements: list[Element], found: list[tuple[int, str]]) -> list[bool]:
    """Which blocks belong to the main text, by the ratios of their paths."""
    if not found:
        return []
    # Inline elements are no part of a path.  Equal paths have one number, wherever they are on the page.
    block, paths, numbers = [0] * len(elements), [0] * len(elements), {}
    for i, e in enumerate(elements[1:], 1):
        inline = e.name in INLINE
        block[i] = block[e.around] if inline else i
        paths[i] = paths[e.around] if inline else numbers.setdefault((paths[e.around], e.name), len(numbers) + 1)
    at = np.array([paths[i] for i, _ in found])
    pieces = np.maximum(np.bincount(at), 1)
    lengths = (np.bincount(at, [len(text) for _, text in found]) / pieces)[at]
    marks = (np.bincount(at, [len(_MARKS.findall(text)) for _, text in found]) / pieces)[at]
    near = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    smooth = lambda x: np.convolve(x, near, "same") / np.convolve(np.ones(len(x)), near, "same") if len(x) > 4 else x
    fused = smooth(lengths) * (1 + smooth(marks))

    holders = np.array([block[elements[block[i]].around] for i, _ in found])
    sums = np.bincount(holders, fused, len(elements))
    means = sums / np.maximum(np.bincount(holders, minlength=len(elements)), 1)
    best = int(np.argmax(sums))
    above = list(_upwards(elements, best))
    # The article element around the best holds all of the text, however short a part of it is.
    article = next((i for i in above if elements[i].name in ARTICLES), None)
    roots = {best if article is None else article}
    if article is None:
        roots |= set(np.flatnonzero((sums >= SHARE * sums[best]) | (means >= SHARE * means[best])).tolist()) - set(above) - {0}
    kept = [i in roots for i in range(len(elements))]
    for i, e in enumerate(elements[1:], 1):
        kept[i] = kept[i] or kept[e.around]
    # Blocks beside the best element, directly in one around it, have to be like those of the article on their own.
    own = lengths * (1 + marks)
    least = ALONE * np.mean(own[holders == best]) if article is None else np.inf
    beside = np.isin(holders, above) & (own >= least)
    return [kept[i] or bool(near_it) for (i, _), near_it in zip(found, beside, strict=True)]
