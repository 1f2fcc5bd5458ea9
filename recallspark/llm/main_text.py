"""Extract the main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its word
count and link density, those of the blocks before and after it, and what its
enclosing elements say about it; a decision tree, trained on the small labelled
table below, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style template noscript textarea select svg title".split())
NAME = re.compile(r"(/?)([a-z][^\s/>]*+)", re.I)
PLAIN = re.compile(r"[^>\"']*+")
ATTRIBUTE = re.compile(r"([^\s=/>\"']++)\s*+(?:=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?")
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("br img input wbr hr meta link source area base col embed track".split())
#: Elements, and words in classes, ids and roles, that enclose what is not main text.
ASIDE = frozenset("nav header footer aside form button menu dialog iframe".split())
NEVER_ASIDE = frozenset("body html article main h1 h2 h3 h4 h5 h6".split())
#: Elements that hold text rather than a part of the page. A name such as social-history tells
#: what such a text is about; only a whole name that is a hint marks it.
TEXTUAL = frozenset("p li dd dt td th pre blockquote figcaption".split()) | INLINE
HINT = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|copyright|disclaimer|footer|header|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sidebar|social|sponsor\w*|subscribe|widget", re.I)
#: Names such as has-sidebar and no-comments tell of a layout, not of what is enclosed.
LAYOUT = frozenset("has no with without".split())

#: Labelled blocks: words and link share of the block, the one before and the one
#: after, whether an element marks it as an aside, whether it is in an article, main text.
LABELLED = np.array([
    # Articles: headings, long and short paragraphs, lists of links in the text.
    (9, 0, 14, 0, 120, 0, 0, 1, 1), (120, 0, 9, 0, 80, 0, 0, 1, 1), (2, 0, 80, 0, 45, 0, 0, 1, 1), (1, 0, 30, 0, 12, 0, 0, 1, 1),
    (3, 0, 1, 1, 3, 0, 0, 1, 1), (7, 0, 2, 1, 90, 0, 0, 1, 1), (1, 0, 1, 1, 1, 0, 0, 1, 1), (5, 0, 60, 0, 1, 1, 0, 1, 1),
    # The first and the last block of a page, and text before, after and between lists of links.
    (60, 0, 0, 0, 0, 0, 0, 1, 1), (90, 0, 5, 0, 0, 0, 0, 1, 1), (4, 0, 0, 0, 30, 0, 0, 1, 1), (80, 0, 3, 0, 2, 1, 0, 1, 1), (50, 0, 4, 1, 3, 1, 0, 1, 1), (3, 0, 1, 1, 0, 0, 0, 1, 1), (6, 1, 4, 1, 0, 0, 0, 1, 1),
    (2, 1, 50, 0, 2, 1, 0, 1, 1), (2, 1, 2, 1, 1, .9, 0, 1, 1), (2, 1, 4, 0, 90, 0, 0, 1, 1), (5, .8, 60, 0, 0, 0, 0, 1, 1), (1, 1, 0, 0, 0, 0, 0, 1, 1),
    (45, .1, 2, 0, 60, 0, 0, 1, 1), (12, .5, 60, 0, 9, 1, 0, 1, 1), (3, 1, 40, 0, 50, 0, 0, 1, 1), (70, 0, 12, 0, 10, .2, 0, 1, 1),
    # Asides, inside and outside articles.
    (1, 1, 0, 0, 1, 1, 1, 0, 0), (1, 1, 1, 1, 1, 1, 1, 0, 0), (8, 0, 1, 1, 9, 0, 1, 0, 0), (14, 0, 70, 0, 0, 0, 1, 0, 0), (60, 0, 9, 0, 5, 0, 1, 0, 0),
    (12, 0, 45, 0, 60, 0, 1, 1, 0), (50, 0, 20, 0, 30, 0, 1, 1, 0), (3, 1, 20, 0, 2, 1, 1, 1, 0), (25, .1, 70, 0, 18, 0, 1, 1, 0),
    # Pages without an article element: running text and its short neighbours, against link lists and stray lines.
    (90, 0, 6, 0, 70, 0, 0, 0, 1), (70, .05, 90, 0, 40, 0, 0, 0, 1), (25, 0, 70, 0, 30, 0, 0, 0, 1), (30, .1, 25, 0, 4, 0, 0, 0, 1), (18, 0, 40, 0, 35, .1, 0, 0, 1),
    (60, 0, 0, 0, 0, 0, 0, 0, 1), (80, 0, 5, 0, 0, 0, 0, 0, 1), (40, 0, 70, 0, 2, 1, 0, 0, 1), (50, 0, 2, 1, 3, 1, 0, 0, 1), (5, 0, 1, 1, 60, 0, 0, 0, 1), (3, 0, 50, 0, 45, 0, 0, 0, 1), (16, 0, 4, 0, 0, 0, 0, 0, 1),
    (90, .1, 2, .5, 80, .1, 0, 0, 1), (20, 0, 9, 1, 90, 1, 0, 0, 1), (15, .1, 9, .5, 1, 0, 0, 0, 1), (40, .2, 1, 1, 1, 1, 0, 0, 1), (15, 0, 80, .5, 2, .5, 0, 0, 1), (25, .1, 20, 1, 0, 0, 0, 0, 1),
    (2, 1, 1, 1, 2, 1, 0, 0, 0), (4, 1, 2, 1, 90, 0, 0, 0, 0), (20, .9, 30, 0, 15, 1, 0, 0, 0), (5, 0, 2, 1, 3, 1, 0, 0, 0), (6, 0, 3, .8, 0, 0, 0, 0, 0), (30, .8, 4, 1, 12, .9, 0, 0, 0),
], float)
#: Whatever a block outside looks like, in an article it would be main text.
LABELLED = np.concatenate((LABELLED, [[*row[:6], 0, 1, 1] for row in LABELLED if not row[6] and not row[8]]))


@dataclass
class Node:
    """A test ``feature <= limit`` with two branches, or a leaf with a label."""

    label: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow(rows: np.ndarray, depth: int = 8) -> Node:
    """A tree that splits where the classes part best (Gini impurity)."""
    y = rows[:, -1]
    node = Node(bool(y.mean() >= 0.5))
    if depth and 0 < y.sum() < len(y):
        impurity = lambda s: len(s) * s.mean() * (1 - s.mean())
        splits = [(impurity(y[low]) + impurity(y[~low]), -gap, f, (a + b) / 2) for f in range(rows.shape[1] - 1)
                  for values in [np.unique(rows[:, f])] for a, b in zip(values[:-1], values[1:], strict=True)
                  for low, gap in [(rows[:, f] <= a, (b - a) / (values[-1] - values[0]))]]
        if splits:
            _, _, node.feature, node.limit = min(splits)
            low = rows[:, node.feature] <= node.limit
            node.low, node.high = grow(rows[low], depth - 1), grow(rows[~low], depth - 1)
    return node


def classify(node: Node, row: list[float]) -> bool:
    while node.low:
        node = node.low if row[node.feature] <= node.limit else node.high
    return node.label


def tag_end(page: str, at: int, unclosed: set[str]) -> int:
    """Where a tag ends, past its >, or the end of the page. A quote that is
    never closed is a letter like any other; ``unclosed`` remembers such quotes."""
    while True:
        at = PLAIN.match(page, at).end()
        if at == len(page) or page[at] == ">":
            return min(at + 1, len(page))
        quote = page[at]
        closing = -1 if quote in unclosed else page.find(quote, at + 1)
        if closing < 0:
            unclosed.add(quote)
        at = max(closing, at) + 1


def tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Text, or the parts of a tag (whether it is an ending, its name and
    attributes), in the order of the page and in time that grows with its length."""
    at, start, unclosed = 0, 0, set()
    lower = page.lower() if len(page.lower()) == len(page) else page
    while (start := page.find("<", start)) >= 0:
        tag, end = NAME.match(page, start + 1), -1
        if not tag and page[start + 1 : start + 2] not in ("!", "?", "/"):
            start += 1
            continue
        if start > at:
            yield page[at:start], False, "", ""
        if tag:
            name, end = tag[2].lower(), tag_end(page, tag.end(), unclosed)
            if name in HIDDEN and not tag[1]:
                closing = lower.find(f"</{name}", end)
                end = tag_end(page, closing, unclosed) if closing >= 0 else len(page)
            else:
                yield "", bool(tag[1]), name, page[tag.end() : end - 1]
        else:
            mark = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(mark, start + 2)
            end = end + len(mark) if end >= 0 else len(page)
            yield "", False, "", ""
        at = start = end
    if at < len(page):
        yield page[at:], False, "", ""


def hinted(name: str, attributes: str) -> bool:
    """Whether a class, id or role says that an element is no main text."""
    if "=" not in attributes:
        return False
    for m in ATTRIBUTE.finditer(attributes):
        if m[1].lower() in ("class", "id", "role"):
            for value in (m[2] or m[3] or m[4] or "").split():
                parts = value.split("-")
                if HINT.fullmatch(value) or name not in TEXTUAL and any(HINT.fullmatch(p) and (not k or parts[k - 1].lower() not in LAYOUT) for k, p in enumerate(parts)):
                    return True
    return False


def blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """Text, link share, marked as an aside, and inside an article, of each block."""
    out: list[tuple[str, float, bool, bool]] = []
    parts: list[tuple[str, bool]] = []
    stack: list[tuple[str, bool, bool]] = [("page", False, False)]
    link = met_article = False

    def close() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = " ".join(html.unescape("".join(p for p, linked in parts if linked)).split())
            out.append((text, len(linked) / len(text), *stack[-1][1:]))
        parts.clear()

    for text, ending, name, attributes in tokens(page):
        if text:
            parts.append((text, link))
            continue
        if name == "a":
            link = not ending
        marked = not ending and hinted(name, attributes)
        # A marked element within a line, such as an advert, is a block of its own, with all that it holds.
        if not name or name in INLINE and (name in VOID or not marked and stack[-1][0] not in INLINE):
            if name == "br":
                parts.append((" ", link))
            continue
        close()
        if name in VOID:
            continue
        if ending:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
        else:
            if name == "p" and stack[-1][0] == "p" or name == "li" and stack[-1][0] == "li":
                stack.pop()
            if name == "main" or name == "article" and not met_article:
                met_article = True
                # What holds the page's first article is no aside, whatever its class says; later ones may be comments.
                if not any(outer in ASIDE and outer != "form" for outer, _, _ in stack):
                    stack = [(outer, False, within) for outer, _, within in stack]
            _, aside, article = stack[-1]
            # An article's own header holds its title.
            marked = name in ASIDE and not (name == "header" and article) or name not in NEVER_ASIDE and marked
            stack.append((name, aside or marked, article or name in ("article", "main")))
    close()
    return out


def main_text(page: str, tree: Node) -> str:
    found = blocks(page)
    shape = [(0, 0.0), *((len(text.split()), links) for text, links, _, _ in found), (0, 0.0)]
    return "\n".join(text for k, (text, _, aside, article) in enumerate(found, 1) if classify(tree, [*shape[k], *shape[k - 1], *shape[k + 1], aside, article]))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page: its blocks in order, one a line, with
    character references decoded and white space as single spaces.

    Null and empty pages, and pages without main text, have an empty text."""
    tree = grow(LABELLED)
    kept = [f for f in pages.schema.fields if f.name not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(html_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())], [*(f.name for f in kept), text_col])

    return pages.select(*(f.name for f in kept), html_col).mapInArrow(run, type(pages.schema)(list(kept)).add(text_col, "string"))


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
