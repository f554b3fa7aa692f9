"""Extract the main text of web pages from the distribution of text over line blocks.

Markup is stripped into blocks of text, one per block element. Each block
counts with the length of its text outside links; navigation, adverts, forms,
comments and the like count zero, and so does what lies outside ``article`` or
``main`` where a page has one. A form or a named part that surrounds the text
is its layout and takes nothing away but its own controls. The lengths are summed over a sliding window. The
text surges where the window sums first pass a share of their peak, and dives
where they last do; the blocks between are the main text, with the short
paragraphs next to them in the same container or article.

Nulls and odd rows: a null or empty page has an empty text. Unclosed elements
end where HTML ends them, with an enclosing element or with the page; a page that is not HTML is one
block. Repeated rows give repeated results, an empty table gives none. The header
of an article belongs to it, since it holds the title.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import text_session

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""", re.S)
SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")
#: Elements whose content is not markup, or not shown.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "object"}
#: Elements that stand inside a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that structure a text; the element around them is its container.
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SIDE = {"nav", "footer", "aside", "button", "menu", "dialog"}
#: Elements that belong to the controls of a form around them.
CONTROLS = {"label", "legend"}
MAIN = {"article", "main"}
#: Elements that end by themselves where one of these begins; a paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that mark what is not part of an article.
SIDE_WORD = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comment(?:s|list|ary)?|complementary|consent|contentinfo|cookies?|disqus|footer|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|respond|responses?|search|shar(?:e|ing)|sidebar|signup|social|sponsor\w*|subscribe|widget")
#: Words that may stand beside them; any other, as in ``job-search``, names a subject.
PLAIN_WORD = re.compile(r"area|articles?|bar|bottom|box|buttons?|block|container|content|form|group|header|icons?|inner|items?|js|left|links?|list|main|outer|page|panel|posts?|right|section|site|thread|top|wrap|wrapper|\d*")
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"']++))?""")
UNSHOWN = re.compile(r"display\s*:\s*none", re.I)

#: How far a region is from being main text: a form may surround a page, and so may an element whose name only looks like a side part.
TEXT, FORM, NAMED, BESIDE, UNSEEN = range(5)
WINDOW, SURGE = 3, 0.2


class Region(NamedTuple):
    """A part of a page: how far it is from main text, whether it lies in an article, and how many side parts surround it."""

    kind: int
    inside: bool
    depth: int
    number: int


class Block(NamedTuple):
    """A line of text, its length outside links, its region, and the numbers of its element and of the container around that."""

    line: str
    size: int
    region: Region
    holders: set[int]


def hidden(attributes: str) -> bool:
    """Whether an element is not shown, by an attribute, a whole class name or its style."""
    if not re.search("hidden|display", attributes, re.I):
        return False
    has = {x[1].lower(): (x[2] or "").strip("\"'").lower() for x in ATTRIBUTE.finditer(attributes)}
    return "hidden" in has or has.get("aria-hidden") == "true" or "hidden" in has.get("class", "").split() or bool(UNSHOWN.search(has.get("style", "")))


@lru_cache(10_000)
def named_aside(attributes: str) -> bool:
    """Whether a class, id or role consists of words for side parts, and perhaps plain ones."""
    for x in ATTRIBUTE.finditer(attributes):
        if x[1].lower() in ("class", "id", "role"):
            for name in (x[2] or "").strip("\"'").lower().split():
                words = re.split("[-_]+", name)
                if any(map(SIDE_WORD.fullmatch, words)) and all(SIDE_WORD.fullmatch(w) or PLAIN_WORD.fullmatch(w) for w in words):
                    return True
    return False


def blocks(html: str) -> list[Block]:
    """All blocks of text that a page shows."""
    out, text, size, at = [], [], 0, 0
    # Per open element its name, region and number, and the number of the container around it.
    open_: list[tuple[str, Region, int, int]] = []
    names: Counter[str] = Counter()
    here = page = Region(TEXT, False, 0, 0)
    links = elements = 0

    def close_block():
        nonlocal text, size
        if not text:
            return
        line = SPACE.sub(" ", unescape("".join(text))).strip()
        if line:
            out.append(Block(line, size, here, set(open_[-1][2:]) if open_ else {0}))
        text, size = [], 0

    def add(piece: str):
        nonlocal size
        if piece and here.kind != UNSEEN:
            text.append(piece)
            size += 0 if links else len(piece.strip())

    def leave():
        nonlocal here
        name = open_.pop()[0]
        names[name] -= 1
        here = open_[-1][1] if open_ else page
        return name

    last = html.rfind(">") + 1
    while found := TAG.search(html, at, last):
        add(html[at : found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            at = len(html) if found[0].startswith("<!--") and not found[0].endswith("-->") else at
            continue
        if not found[1] and name not in INLINE:
            while open_ and (open_[-1][0] == "p" or open_[-1][0] in ENDED_BY.get(name, ())):
                close_block()
                leave()
        if found[1]:
            if name == "a":
                links = max(0, links - 1)
            if names[name]:
                close_block()
                while leave() != name:
                    pass
            elif name not in INLINE:
                close_block()
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "br":
            add(" ")
        else:
            kind = TEXT
            if name not in ("html", "body"):
                if hidden(found[3]):
                    kind = UNSEEN
                elif name in SIDE or name == "header" and not here.inside or name in CONTROLS and names["form"]:
                    kind = BESIDE
                elif name not in MAIN and named_aside(found[3]):
                    kind = NAMED
                elif name == "form":
                    kind = FORM
            if name == "a":
                links += 1
            if name not in VOID and (name not in INLINE or kind):
                close_block()
                elements += 1
                if kind or name in MAIN:
                    main = name in MAIN and UNSEEN not in (kind, here.kind)
                    here = Region(TEXT if main else max(kind, here.kind), here.inside or main, here.depth + (kind > TEXT), elements)
                around = 0 if not open_ else open_[-1][3] if open_[-1][0] in TEXTUAL else open_[-1][2]
                open_.append((name, here, elements, around))
                names[name] += 1
            elif name not in INLINE:
                close_block()
    add(html[at:])
    close_block()
    return out


def beside_nothing(found: list[Block]) -> tuple[list[Block], bool]:
    """The blocks that can be main text, and whether they lie in articles.

    Parts that surround most of the text are the page's layout. So the regions
    with the fewest side parts around them count, unless they hold next to nothing.
    """
    has_main = any(x.region.inside and x.region.kind <= FORM for x in found)
    able = [x for x in found if x.region.inside == has_main and x.region.kind <= (FORM if has_main else NAMED)]
    held: Counter[Region] = Counter()
    for x in able:
        held[x.region] += x.size
    least = SURGE * max(held.values(), default=0)
    depth = min((x.depth for x, n in held.items() if n >= least), default=0)
    return [x for x in able if x.region.depth <= depth], has_main


def stretched(found: list[Block], edge: int, step: int, in_article: bool) -> int:
    """How far the text goes on beyond a surge or dive: to the end of the article, or to the last neighbour with text in the same container."""
    end, i = edge, edge + step
    while 0 <= i < len(found) and (in_article or found[i].holders & found[edge].holders):
        if in_article or found[i].size:
            end = i
        i += step
    return end


def between_surge_and_dive(html: str | None) -> str:
    found, in_article = beside_nothing(blocks(html or ""))
    sizes = [x.size for x in found]
    sums = [sum(sizes[max(0, i - WINDOW // 2) : i + WINDOW // 2 + 1]) for i in range(len(sizes))]
    # An article of links only has no surge, but is one text all the same.
    least = SURGE * max(sums, default=0)
    dense = [i for i, x in enumerate(sums) if (sizes[i] or in_article) and x >= least]
    if not dense:
        return ""
    return "\n".join(x.line for x in found[stretched(found, dense[0], -1, in_article) : stretched(found, dense[-1], 1, in_article) + 1])


def main_text(html_col: str = "html"):
    """The main text of a page as a column, never null."""
    return F.arrow_udf(lambda pages: pa.array([between_surge_and_dive(x) for x in pages.to_pylist()], pa.string()), "string")(html_col)


def page_texts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's article text."""
    text_session(spark)
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", main_text().alias("text")).withColumn("n_chars", F.length("text").cast("long"))
