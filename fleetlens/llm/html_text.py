"""Main text of web pages, by rules on blocks of text in two passes.

A page is cut into blocks at its block-level tags. The first pass decides each block by
where it stands and how it reads: markup that names itself a menu, footer, advert or the
like is dropped, and so are blocks of links; long blocks with many stop words and few links
are kept. In languages whose stop words aren't listed, length and links decide alone. An
article element is one more signal: inside it short text is kept too, and beside it prose
must be longer to count as main text. Blocks that this leaves open take the label of the
nearest decided blocks in the second pass.

Names can mislead: a wrapper of the whole page may be called after its sidebar, and some
frameworks put the page into one form. What holds most of the page's prose is no margin.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the and of to in is that for with was are this from be by on it as an or at der die und das von "
    "nicht mit den dem ist im sich auf für les des et est une un que qui dans pour sur pas par los las "
    "el y en la de le se con una para como más a".split())
#: Elements whose whole content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|annotation-xml|annotation|iframe|object|select|textarea|button|title"
#: Elements inside a formula.
MATH = ("mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup "
        "munder mover munderover mmultiscripts mprescripts mtable mtr mlabeledtr mtd maction semantics").split()
#: Elements that hold something other than the main text.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
MAIN_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr math".split() + MATH)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a page by words in their class, id or role. The first can as well name the layout
#: or the subject of what they hold, the others only what stands beside the main text.
LAYOUT_NAMES = ("ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|menu|nav(?:bar|igation)?|side-?bar|masthead|"
                "site-?header|page-?header|search|share|sharing|social|related|recommended|signup|login|popup|modal")
BESIDE_NAMES = ("breadcrumbs?|footer|cookies?|consent|notice|newsletter|subscribe|comments?|replies|disqus|respond|"
                "complementary|contentinfo")
ASIDE_NAMES = re.compile(rf"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[\s_-])(?:{LAYOUT_NAMES}|({BESIDE_NAMES}))(?=$|[\s_-])", re.I)
#: Attributes of elements that no reader sees, after quoted values are emptied.
UNSEEN = re.compile(r"(?:^|[\s\"'])hidden(?=$|[\s=/])", re.I)
UNSEEN_STYLE = re.compile(r"\bstyle\s*=\s*[\"'][^\"']*\bdisplay\s*:\s*none", re.I)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
TOKENS = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>")
#: An svg tag may close itself; the others open an element even when written so.
REMOVED = re.compile(rf"<!--.*?(?:-->|$)|<svg(?:\s[^>]*)?/>|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)", re.I | re.S)
#: Between two parts of a formula, so that 1 over 2 does not read 12.
MATH_GAP = re.compile(rf"</(?:{'|'.join(MATH)})\s*>(?=\s*<(?:{'|'.join(MATH)})[\s/>])", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Margin:
    """An element that seems to stand beside the main text."""

    only_beside: bool  # by its tag or name, which never stand for a layout
    unseen: bool = False
    prose: int = 0  # characters outside links
    holds_article: bool = False

    def stands_aside(self, page_prose: int) -> bool:
        most = 2 * self.prose > page_prose
        return self.unseen or not (most and (self.holds_article or not self.only_beside))


@dataclass
class Block:
    """Text between two block-level tags, white space collapsed."""

    text: str
    linked: int  # characters inside links
    margins: list[Margin]
    main: bool
    heading: bool
    aside: bool = False


def _margin(name: str, attributes: str, in_main: bool) -> Margin | None:
    """What an opening tag says about standing aside."""
    if "hidden" in attributes.lower() and UNSEEN.search(QUOTED.sub('""', attributes)) or UNSEEN_STYLE.search(attributes):
        return Margin(True, unseen=True)
    if name in ("html", "body"):
        return None
    if name in ASIDE_TAGS or name == "header" and not in_main:
        return Margin(name != "form")
    names = [m for a, b, c in NAMED.findall(attributes) for m in ASIDE_NAMES.finditer(a or b or c)]
    return Margin(any(m[1] for m in names)) if names else None


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order. Unclosed and misplaced tags are tolerated."""
    page = MATH_GAP.sub(" ", REMOVED.sub(" ", page))
    found: list[Block] = []
    open_tags: list[tuple[str, Margin | None, bool]] = []  # name, margin, is main text
    parts: list[str] = []
    linked = in_link = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            margins = [t[1] for t in open_tags if t[1]]
            for margin in margins:
                margin.prose += max(len(text) - linked, 0)
            found.append(Block(text, linked, margins, any(t[2] for t in open_tags), any(t[0] in HEADINGS for t in open_tags)))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw)
        parts.append(text)
        linked += len(text) if in_link else 0

    for tag in TOKENS.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "a":
            in_link = not tag[1]
        if name == "br":
            parts.append(" ")
        if name in INLINE or name == "br":
            continue
        close()
        if tag[1]:
            names = [t[0] for t in open_tags]
            if name in names:
                del open_tags[len(names) - 1 - names[::-1].index(name):]
        elif name not in VOID:
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            main = name in MAIN_TAGS
            margin = _margin(name, tag[3], any(t[2] for t in open_tags))
            if main and not margin:
                for _, around, _ in open_tags:
                    if around:
                        around.holds_article = True
            open_tags.append((name, margin, main))
    if at < len(page):
        add(page[at:])
    close()
    seen = sum(max(len(b.text) - b.linked, 0) for b in found if not any(m.unseen for m in b.margins))
    for block in found:
        block.aside = any(m.stands_aside(seen) for m in block.margins)
    return found


def _stop_words(block: Block) -> float:
    """The share of a block's words that are stop words."""
    words = block.text.lower().split()
    return sum(w in STOP_WORDS for w in words) / len(words)


def _first_pass(block: Block, has_main: bool, listed: bool) -> bool | None:
    """Whether a block is main text; None where it reads neither way.

    ``listed``: the page is in a language whose stop words are known.
    """
    if block.aside:
        return False
    # Some scripts put no spaces between words.
    words = len(block.text.split()) if listed else max(len(block.text.split()), len(block.text) // 8)
    links, stops = block.linked / len(block.text), _stop_words(block)
    prose = stops >= 0.15 or not listed
    if links > 0.5:
        # An article's title or teaser can be a link as a whole.
        own = block.main and (block.heading or words >= 12 and prose)
        return None if own else False
    if block.main:
        return True
    if words >= (30 if has_main else 12) and links < 0.2 and prose:
        return True
    return False if words >= 30 and stops < 0.03 and listed else None


def _language_listed(blocks: list[Block]) -> bool:
    """Whether stop words are found in a fair part of the page's longer texts."""
    texts = [b for b in blocks if not b.aside and len(b.text) >= 60 and 2 * b.linked < len(b.text)]
    known = sum(len(b.text) for b in texts if _stop_words(b) >= 0.1)
    return not texts or known >= 0.2 * sum(len(b.text) for b in texts)


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks joined by a space; empty if there is none."""
    blocks = blocks_of(page or "")
    has_main = any(b.main and not b.aside for b in blocks)
    listed = _language_listed(blocks)
    labels = [_first_pass(b, has_main, listed) for b in blocks]
    for inside in (True, False):  # text in an article and text beside it have their own neighbours
        part = [i for i, b in enumerate(blocks) if (b.main and not b.aside) == inside]
        decided = [i for i in part if labels[i] is not None]
        before, following = None, iter(decided)
        after = next(following, None)
        for i in part:
            if after == i:
                before, after = i, next(following, None)
            if labels[i] is None:
                near = [j for j in (before, after) if j is not None]
                closest = min((abs(i - j) for j in near), default=0)
                # Between a kept and a dropped neighbour at equal distance, text stays.
                labels[i] = (any(labels[j] for j in near if abs(i - j) == closest) if near
                             else inside == has_main)
    return " ".join(b.text for b, label in zip(blocks, labels) if label)


def extract_text(page: Column) -> Column:
    """The main text of a column of pages; null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def of_batch(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)
    return of_batch(F.coalesce(page, F.lit("")))


def page_texts_job(spark, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
