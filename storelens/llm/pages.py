"""Main text of web pages by scoring the tree of their elements.

Every paragraph earns points for its length and its commas, less the share of its text that
lies in links. It passes them on to the elements around it, less with each level. The element
with most points is the article. Sections beside it are kept with it if they have a good part of its
points, or paragraphs of their own that are not mostly links. Navigation, adverts, forms, comments and the like are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style noscript template svg math iframe object textarea title xmp canvas audio video".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Blocks that count as paragraphs; their points go to the element around them.
PARAGRAPHS = set("p pre blockquote li dd dt td th h1 h2 h3 h4 h5 h6 figcaption".split())
#: Those of them that hold running text.
PROSE = {"p", "pre", "blockquote"}
#: Elements that an element of the same group, or a paragraph's end, closes.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
LISTS = set("ul ol dl table select".split())
#: Elements that never belong to the article.
LEFT_OUT = set("head nav aside footer form button select dialog menu".split())
#: Words in a class, id or role that mark parts beside the article.
BESIDE = set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent cookie cookies contentinfo disclaimer disqus footer gdpr hidden login masthead menu modal "
    "nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo promoted promotion "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
WHOLE = {"html", "body", "main"}


@dataclass
class _Element:
    tag: str
    parent: "_Element | None"
    out: bool = False
    points: float = 0.0
    #: Characters of its paragraphs, and those of them that lie in links.
    prose: int = 0
    linked: int = 0


@dataclass
class _Block:
    element: _Element
    parts: list = field(default_factory=list)
    linked: int = 0


def _beside(tag: str, attributes: str, parent: _Element) -> bool:
    """Whether an element is beside the article by its tag or its attributes."""
    if tag in LEFT_OUT or tag == "header" and not _within(parent, {"article", "main"}):
        return True
    if not attributes or tag in WHOLE:
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
        if name in ("class", "id", "role"):
            for label in value.split():
                words = re.split(r"[-_]+", label)
                if words[0] not in ("has", "with", "no") and BESIDE.intersection(words):
                    return True
    return False


def _within(element: _Element | None, tags: set[str]) -> _Element | None:
    while element and element.tag not in tags:
        element = element.parent
    return element


def text_blocks(page: str) -> list[_Block]:
    """The page's blocks of text in order, each with the element it lies in."""
    root = here = _Element("html", None)
    blocks, in_link, place = [_Block(root)], False, 0

    def add_text(end: int) -> None:
        piece = html.unescape(page[place:end])
        blocks[-1].parts.append(piece)
        blocks[-1].linked += len(piece) * in_link

    def closed(tags: set[str], within: set[str] = frozenset()) -> _Element:
        """The element that is open once the nearest of ``tags`` is closed, looking no further than ``within``."""
        at = here
        while at and at.tag not in tags:
            at = None if at.tag in within else at.parent
        return at.parent if at and at.parent else here

    while found := MARKUP.search(page, place):
        add_text(found.start())
        place = found.end()
        ends, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag or tag == "html":
            continue
        if tag == "a":
            in_link = not ends
        if tag == "br":
            blocks[-1].parts.append("\n")
        if tag in INLINE and (here.tag != tag if ends else tag in VOID or not _beside(tag, attributes, here)):
            continue  # part of the line; only hidden or foreign parts become elements
        if ends:
            here, in_link = closed({tag}), in_link and tag in INLINE
        elif tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, place)
            place = stop.end() if stop else len(page)
            continue
        else:
            if tag not in INLINE:
                here = closed({"p"}, {"td", "th", "li", "div", "section", "article", "main", "body"})
            if tag in CLOSES:
                here = closed(CLOSES[tag], LISTS)
            if tag not in VOID:
                here = _Element(tag, here, here.out or _beside(tag, attributes, here))
        blocks.append(_Block(here))
    add_text(len(page))
    return blocks


def main_text_of(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by one space."""
    blocks = [(" ".join("".join(b.parts).split()), b) for b in text_blocks(page or "") if not b.element.out]
    blocks = [(text, b) for text, b in blocks if text]
    holders: dict[int, _Element] = {}
    for text, block in blocks:
        points = (text.count(",") + min(len(text) / 100, 3) + (len(text) >= 25)) * (1 - min(1, block.linked / len(text)))
        holder = block.element
        in_paragraph = _within(holder, PROSE) is not None
        while holder.parent and (holder.tag in PARAGRAPHS or holder.tag in INLINE):
            holder = holder.parent
        while holder:
            holder.points += points
            holder.prose += len(text) * in_paragraph
            holder.linked += block.linked * in_paragraph
            holders[id(holder)] = holder
            holder, points = holder.parent, points / 2
    if not holders:
        return ""
    best = max(holders.values(), key=lambda element: element.points)
    best = _within(best, {"article"}) or _within(best, {"main"}) or best
    kept = {id(best)}
    if best.tag not in ("article", "main"):
        kept |= {
            k for k, e in holders.items()
            if e.parent is best.parent and (e.points >= 0.2 * best.points or e.prose > 2 * e.linked)
        }

    def keeps(element: _Element | None) -> bool:
        while element:
            if id(element) in kept:
                return True
            if element.parent is best.parent and element.tag in PARAGRAPHS:
                return True
            element = element.parent
        return False

    return " ".join(text for text, block in blocks if keeps(block.element))


def main_text(page: str | Column) -> Column:
    """The main text of an HTML page; an empty string for a NULL page or one without text.

    Character references are decoded and white space inside a block becomes one space.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text_of(page) for page in pages], dtype=object)

    return extract(page)
