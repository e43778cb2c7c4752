"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of the page becomes one line, and what
is no prose (scripts, forms, menus, notices) counts nothing. Text lengths are
summed over a window of lines that slides down the page. Where the sum first
surges, the article begins; after its last dive, the article has ended. The
lines in between are kept, and so are short ones next to them, like a title.
Where an article element says what belongs to the text, its lines are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines in a window.
WINDOW = 3
#: Characters in a window from which it holds running text.
SURGE = 90

#: Elements whose content is never text. A head holds no other text, and its end tag may be missing.
RAW = "script|style|noscript|template|textarea|iframe|svg|select|title|object|math|canvas|audio|video"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)/?>|</?[a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that hold blocks; what is unfit for the text stays so until they close.
CONTAINERS = frozenset(
    "div section nav header footer aside form article main ul ol dl table figure fieldset menu dialog details".split()
)
#: Elements that start a new block.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre hr address figcaption summary body html tbody thead".split()
)
SPACES = frozenset("br td th img wbr".split())
ARTICLES = frozenset(("article", "main"))
#: Elements beside the text, and words that mark them as a class, id or role.
ASIDE = frozenset("nav footer aside form menu dialog fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertorial banner sponsor sponsored promo promotion"
    " cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login"
    " nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar side sidebar footer contentinfo"
    " complementary comment comments commentlist disqus respond replies share sharing social related recommended"
    " widget search skip".split()
)
#: Those of them before or after an article rather than within.
FRAMES = frozenset("nav footer header menu".split())
FRAME_WORDS = frozenset(
    "nav navigation navbar menu breadcrumb breadcrumbs pagination pager footer contentinfo"
    " comment comments commentlist disqus respond replies".split()
)
#: Words that may stand beside those in a name, as in "site-footer"; others give it another sense, as in "related-work".
PLACE_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container form global group holder icons inner item"
    " items left link links list main mobile module page panel post posts primary region right row secondary section"
    " reader readers site slot sticky top unit user users visitor visitors wrap wrapper".split()
)
NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    heading: int  # 1 to 6, or 0
    element: int  # the innermost container


class Element(NamedTuple):
    parent: int
    article: int  # the innermost article around it, or itself; 0 without one
    aside: int  # marked as beside the text: 1, or 2 if before or after an article
    header: bool


@lru_cache(maxsize=10_000)
def names_aside(name: str) -> int:
    """Whether a class, id or role as a whole says that its element is beside the text, as in ``Element.aside``."""
    words = [w for w in re.split(r"[-_]+", name.lower()) if w and not w[0].isdigit()]
    if ASIDE_WORDS.isdisjoint(words) or not all(w in ASIDE_WORDS or w in PLACE_WORDS for w in words):
        return 0
    return 1 if FRAME_WORDS.isdisjoint(words) else 2


def page_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """The blocks of a page that have text, and its containers, outer ones first; number 0 is the page."""
    blocks: list[Block] = []
    elements = [Element(0, 0, 0, False)]
    opened = [("", 0)]
    parts: list[str] = []
    linked = heading = at = 0
    in_link = False

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), heading, opened[-1][1]))
        parts.clear()

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if name == "a":
            in_link = not closing
        elif name in SPACES:
            parts.append(" ")
        elif name in BLOCKS:
            end_block()
            linked = 0
            if name not in CONTAINERS:
                heading = int(name[1]) if name[1:].isdigit() and not closing else 0
            elif not closing:
                parent = opened[-1][1]
                article = len(elements) if name in ARTICLES else elements[parent].article
                named = (n for found in NAMES.findall(tag[4]) for n in "".join(found).split())
                header = name == "header" and not article
                aside = (1 + (name in FRAMES)) * (name in ASIDE or header)
                opened.append((name, len(elements)))
                elements.append(Element(parent, article, max([aside, *map(names_aside, named)]), header))
            elif any(name == other for other, _ in opened):
                while opened.pop()[0] != name:
                    pass
    parts.append(html[at:])
    end_block()
    return blocks, elements


def beside_text(blocks: list[Block], elements: list[Element]) -> list[int]:
    """Which elements are beside the text, with all they hold; the numbers are those of ``Element.aside``.

    A marked element that holds most of the page's text is not, if the page's
    main heading is in it or nothing else on the page could be the text. Nor is
    a header with the only main heading.
    """
    held = [0] * len(elements)
    titled = [False] * len(elements)
    for block in blocks:
        held[block.element] += len(block.text) - block.linked
        titled[block.element] |= block.heading == 1
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
        titled[elements[i].parent] |= titled[i]
    marked = [e.aside for e in elements]

    def spread() -> list[int]:
        beside = [0]
        for i in range(1, len(elements)):
            beside.append(max(marked[i], beside[elements[i].parent]))
        return beside

    def has_text() -> bool:
        return any(e.article and not b for e, b in zip(elements, beside)) or SURGE <= sum(
            len(block.text) - block.linked for block in blocks if not beside[block.element]
        )

    beside = spread()
    others = has_text()
    for i in range(1, len(elements)):
        if marked[i] and 2 * held[i] > held[0] and (titled[i] or not others):
            marked[i] = 0
            beside = spread()
            others = has_text()
    if not any(block.heading == 1 and not beside[block.element] for block in blocks):
        marked = [0 if e.header and t else m for e, t, m in zip(elements, titled, marked)]
        beside = spread()
    return beside


def article_range(blocks: list[Block], beside: list[int]) -> list[Block]:
    """The blocks from the first surge to the last dive, and those next to them up to a menu, a footer or comments.

    The title belongs to them even above a menu. Two or more blocks of links in
    a row are a menu.
    """
    free = [not beside[b.element] for b in blocks]
    links = [f and 2 * b.linked > len(b.text) for f, b in zip(free, blocks)]
    listed = [link and b.heading != 1 for link, b in zip(links, blocks)]
    menu = [a and (before or after) for before, a, after in zip([False, *listed], listed, [*listed[1:], False])]
    free = [f and not m for f, m in zip(free, menu)]
    ends = [m or beside[b.element] == 2 for m, b in zip(menu, blocks)]

    sizes = [len(b.text) if f and not link else 0 for f, link, b in zip(free, links, blocks)] + [0] * (WINDOW - 1)
    sums = [sum(sizes[max(i - WINDOW + 1, 0) : i + 1]) for i in range(len(sizes))]
    surge = min(SURGE, max(sums))
    if not surge:
        return []
    running = [i for i, size in enumerate(sums) if size >= surge]
    begin = first = running[0]
    last = max(running[-1] - WINDOW + 1, begin)
    while first and not ends[first - 1]:
        first -= 1
    while last + 1 < len(blocks) and not ends[last + 1]:
        last += 1
    headings = [i for i in range(begin + 1) if free[i] and blocks[i].heading]
    first = min([first, *(i for i in headings if blocks[i].heading == 1)])
    if headings:
        first = min(first, headings[-1])
    return [blocks[i] for i in range(first, last + 1) if free[i]]


def dominant_articles(blocks: list[Block], elements: list[Element], beside: list[int]) -> set[int]:
    """The article and main elements that hold at least half of what is not beside the text; each lies in the one before."""
    held = [0] * len(elements)
    for block in blocks:
        if not beside[block.element]:
            held[elements[block.element].article] += len(block.text) - block.linked
    inner = [i for i in range(len(elements) - 1, 0, -1) if elements[i].article == i]
    for i in inner:
        held[elements[elements[i].parent].article] += held[i]
    return {i for i in inner if held[i] and 2 * held[i] >= held[0]}


def main_text(html: str | None) -> str:
    """The blocks of the article, joined by empty lines.

    If an article (or main) element holds at least half of what is not beside
    the text, the page has text there only, and not in other articles within it,
    which are comments or teasers. On other pages surges and dives of text tell
    where it is. A null or empty page has no text.
    """
    if not html:
        return ""
    blocks, elements = page_blocks(html)
    beside = beside_text(blocks, elements)
    if articles := dominant_articles(blocks, elements, beside):
        kept = [b for b in blocks if elements[b.element].article in articles and not beside[b.element]]
    else:
        kept = article_range(blocks, beside)
    return "\n\n".join(b.text for b in kept)


def extract(html: Column) -> Column:
    """The main text of each page; empty if it has none."""

    @F.pandas_udf("string")
    def texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None)

    return texts(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page; repeated rows stay repeated."""
    found = pages.select("page_id", "url", extract(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
