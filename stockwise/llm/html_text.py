"""Main text of web pages by block rules in two passes.

A page is cut into blocks of text at block-level tags. The first pass decides
what it can: blocks of menus, adverts, forms, comments and the like, and blocks
made of links, are furniture; long blocks with many stop words are text, inside an
article also if they are links. Where a
page's long blocks have hardly any stop words, its language has no list, and all
of them are text. The
second pass gives each undecided block the label of the nearest decided ones in
the same part of the page, so a short heading follows its article and a short
notice its sidebar.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

#: Elements whose content is never text of the page.
_SKIPPED = frozenset("script style noscript template svg math title iframe object select textarea button canvas audio video".split())
#: Elements that hold blocks and can be nested.
_CONTAINERS = frozenset("div section article main header footer nav aside form table ul ol dl menu dialog figure fieldset details blockquote".split())
#: Elements that end a block but hold only one.
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre address hr summary legend body head html center".split())
_FURNITURE = frozenset("nav aside footer form menu dialog".split())
_MAIN = frozenset(("article", "main"))
#: Words in class, id or role that mark furniture.
_MARKS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disclaimer footer gdpr login menu modal nav navbar navigation newsletter notice
    overlay pager pagination popup promo promotion promoted recommended related replies respond search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Of these, the words that name the topic of an article's section as often as a part of the page.
_TOPICS = frozenset("banner login menu navigation search sharing social toolbar widget".split())
#: The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from has he in is it not of on or that the this to was were which with you
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas pour que qui se sont sur un une
    als auch auf aus bei das dem den der die ein eine er es für hat ich im ist mit nicht sich sie sind und von war wie zu
    al como con del el era lo los las más no para pero por se su sus una y""".split()
)

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Names such as has-sidebar say what stands beside an element, not what it is.
_BESIDE = re.compile(r"\b(?:has|with|without|no)-[\w-]+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")

#: A block of fewer characters is too short to decide by itself.
SHORT = 70
#: Share of characters in links from which a block is furniture.
LINKED = 0.5
#: Share of stop words from which a long block is text.
STOPPED = 0.15
#: Share of stop words in all long blocks of a page under which its language has no list.
UNLISTED = 0.03


@dataclass
class Block:
    text: str
    linked: int
    furniture: bool
    part: int  # number of the article or other part of the page that it stands in
    main: bool  # in an article or main element
    keep: bool | None = None


def _is_furniture(name: str, attributes: str, inside_main: bool) -> bool:
    if name in _FURNITURE or (name == "header" and not inside_main):
        return True
    if not attributes:
        return False
    named = " ".join(_NAMED.findall(attributes)).lower()
    marks = _MARKS - _TOPICS if inside_main else _MARKS
    return not marks.isdisjoint(re.findall(r"[a-z]+", _BESIDE.sub(" ", named))) or bool(_HIDDEN.search(attributes))


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, with white space joined and character references decoded."""
    found: list[Block] = []
    parts: list[str] = []
    linked = at = part = 0
    in_link = leaf = False
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]  # name, furniture, in main, part

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                _, furniture, main, number = stack[-1]
                found.append(Block(text, linked, furniture or leaf, number, main))
            parts.clear()
        linked = 0

    while True:
        # Without this, every < of a broken page would be tried up to the page's end.
        unended = html.find(">", at) < 0
        tag = None if unended else _TAG.search(html, at)
        text = html[at:].partition("<!--")[0] if unended else html[at : tag.start() if tag else len(html)]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name in _SKIPPED:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in _CONTAINERS:
            end_block()
            leaf = in_link = False
            if not closing:
                _, furniture, main, number = stack[-1]
                if name in _MAIN:
                    part += 1
                    number = part
                stack.append((name, furniture or _is_furniture(name, attributes, main), main or name in _MAIN, number))
            elif any(name == open_name for open_name, *_ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in _BLOCKS:
            end_block()
            in_link = False
            leaf = not closing and name not in ("html", "body", "head") and _is_furniture(name, attributes, stack[-1][2])
    end_block()
    return found


def classify(page: list[Block]) -> None:
    """Set ``keep`` of every block: first by its own features, then by its decided neighbours."""
    long: list[tuple[Block, int, int]] = []  # with the numbers of stop words and words
    for block in page:
        if block.furniture:
            block.keep = False
        elif block.linked >= LINKED * len(block.text) and not (block.main and len(block.text) >= SHORT):
            block.keep = False
        elif len(block.text) >= SHORT:
            words = _WORD.findall(block.text.lower())
            long.append((block, sum(w in STOP_WORDS for w in words), len(words)))
    unlisted = sum(stops for _, stops, _ in long) < UNLISTED * sum(words for *_, words in long)
    for block, stops, words in long:
        if unlisted or stops >= STOPPED * words:
            block.keep = True
    near: list[list[tuple[int, bool] | None]] = []
    for order in (range(len(page)), range(len(page) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        seen: list[tuple[int, bool] | None] = [None] * len(page)
        for i in order:
            seen[i] = last.get(page[i].part)
            # Inside an article, menus and adverts say nothing about the lines around them.
            if page[i].keep is not None and (page[i].keep or not page[i].main):
                last[page[i].part] = (i, page[i].keep)
        near.append(seen)
    for i, block in enumerate(page):
        if block.keep is None:
            around = [(abs(i - n[0]), not n[1]) for n in (near[0][i], near[1][i]) if n]
            block.keep = not min(around)[1] if around else block.main


def main_text(html: str | None) -> str:
    """Text blocks of a page in order, separated by an empty line; "" for NULL, empty pages and pages without text."""
    page = blocks(html or "")
    classify(page)
    return "\n\n".join(b.text for b in page if b.keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` of every row by the page's main text, ``text``. Other columns are kept as they are."""
    kept = [f for f in pages.schema.fields if f.name not in ("html", "text")]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[f.name for f in kept]].assign(text=[main_text(h) for h in batch["html"]])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", text string"
    return pages.select(*[f"`{f.name}`" for f in kept], "html").mapInPandas(extract, schema)
