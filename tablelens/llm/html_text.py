"""Extract the main text of web pages.

A page is cut into blocks at its block-level tags, without regions that page
authors name as menus, footers, adverts and the like. Two passes then tell
text from the rest. The first labels each block by itself: long blocks rich
in stop words are text, blocks made of links are not, and short or unusual
ones stay open. The second gives open blocks the label of the nearest
decided ones. Pages with few known stop words, as in other languages, are
judged by the length of blocks and their links alone.

Marked articles are one more signal. An article in which the first pass
finds links but no text is a teaser, and its mark is ignored. Where others
remain, blocks outside them are not text, and links inside them stay open.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tablelens.llm import words as W
from tablelens.llm.columns import with_column

LONG_BLOCK, SHORT_BLOCK = 200, 70
MANY_STOP_WORDS = 0.3
FEW_LINKS, MANY_LINKS = 0.2, 0.5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was we were which will with you
    als auch auf aus bei bin das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht oder sich sie sind und von war wie wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ont ou par pas plus pour qui que sa se ses son sont sur un une
    al como con del el ella es esta este ha las lo los más no o para pero por se ser sin sobre su sus una y ya
    """.split()
)

# Up to the end of a tag; a quote opens a value only after an equals sign.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|title|textarea|select|button|svg|iframe|object|canvas)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][\w:.-]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|display\s*:\s*none", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")
# Chinese, Japanese and Korean characters; each says about as much as three letters.
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_REGIONS = frozenset("article main section div nav header footer aside form head ul ol dl table figure dialog menu fieldset".split())
_NEVER = frozenset("nav footer aside head dialog menu".split())
# Names that authors give to regions beside the article, alone or joined with each other and with the words below.
_ASIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus dialog footer login masthead menu
    modal nav navbar navigation newsletter notice notification pagination popup popular promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_JOINED = frozenset("area bar block box button buttons container form icons item items links list main posts section site wrap wrapper".split())


@dataclass
class Block:
    """Text between two block-level tags, the share of it in links, and the article and form it lies in (0: none)."""

    text: str
    links: float
    article: int
    form: int


def _blocks_and_wrappers(page: str) -> tuple[list[Block], set[int]]:
    """Blocks outside regions beside the article, and the forms that hold an article."""
    found: list[Block] = []
    wrappers: set[int] = set()
    # Open regions, innermost last: tag, whether it is skipped, its article and its form.
    regions: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
    pieces: list[str] = []
    link_chars = at = articles = forms = 0
    # Block-level tags opened since the link that is still open, if any.
    inside_link: int | None = None

    def close() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, link_chars / len(text), *regions[-1][2:]))
        pieces.clear()
        link_chars = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at and not regions[-1][1]:
            piece = page[at : token.start()]
            pieces.append(piece)
            link_chars += len(piece) if inside_link is not None else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closing = bool(token[2])
        if tag == "a":
            inside_link = None if closing else 0
        if tag in _INLINE:
            continue
        close()
        if inside_link is not None and tag not in _EMPTY:
            inside_link += -1 if closing else 1
            inside_link = inside_link if inside_link >= 0 else None
        if tag not in _REGIONS:
            continue
        _, skip, article, form = regions[-1]
        if not closing:
            skip = skip or _beside_article(tag, token[4], article)
            if tag in ("article", "main") and not skip and not article:
                articles += 1
                article = articles
                wrappers.add(form)
            elif tag in ("form", "fieldset") and not form:
                forms += 1
                form = forms
            regions.append((tag, skip, article, form))
        elif any(tag == region[0] for region in regions):
            while regions.pop()[0] != tag:
                pass
    if at < len(page) and not regions[-1][1]:
        pieces.append(page[at:])
    close()
    return found, wrappers


def blocks(page: str) -> list[Block]:
    """Blocks of a page outside forms and other regions that are never part of an article.

    A form that holds an article or most of the page's text wraps the page and counts as none.
    """
    found, wrappers = _blocks_and_wrappers(page)
    sizes = Counter()
    for block in found:
        sizes[0 if block.article else block.form] += len(block.text)
    wrappers |= {form for form, size in sizes.items() if 2 * size > sizes.total()}
    return [block for block in found if not block.form or block.form in wrappers]


def _beside_article(tag: str, attributes: str, article: int) -> bool:
    """Whether a region is a menu, advert, form, comment section or the like; an article is none, whatever its names."""
    if tag in _NEVER or (tag == "header" and not article):
        return True
    if not attributes.strip():
        return False
    if tag in ("article", "main"):
        return bool(_HIDDEN.search(_NAMES.sub("", attributes)))
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).split()
    return any(map(_names_aside, names)) or bool(_HIDDEN.search(attributes))


def _names_aside(name: str) -> bool:
    """Whether a whole name, such as `sidebar` or `social-share`, is one of a region beside the article; `no-comments` is not."""
    parts = {part.lower() for part in _PARTS.findall(name)}
    return bool(parts & _ASIDE_NAMES) and parts <= _ASIDE_NAMES | _JOINED


def _stop_words(text: str) -> float:
    """Share of the words that are known stop words."""
    found = _WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in found) / max(1, len(found))


def _first_label(block: Block, known: bool) -> bool | None:
    """True for text, False for links, None where the block alone does not tell.

    Stop words count for text only if the page's language is `known`. Their
    absence alone never speaks against a block, which may be code or a table.
    """
    if block.links > MANY_LINKS:
        return False
    if len(block.text) + 2 * len(_DENSE.findall(block.text)) < SHORT_BLOCK:
        return None
    if not known:
        return True if block.links <= FEW_LINKS else None
    share = _stop_words(block.text)
    if share >= MANY_STOP_WORDS or (len(block.text) >= LONG_BLOCK and share >= MANY_STOP_WORDS / 2):
        return True
    return None if block.links <= FEW_LINKS or share >= MANY_STOP_WORDS / 2 else False


def _decided_before(labels: list[bool | None]) -> Iterator[tuple[float, bool]]:
    """For each block, how far back the nearest decided one lies, and whether it is text."""
    distance, label = float("inf"), False
    for own in labels:
        distance += 1
        if own is not None:
            distance, label = 0, own
        yield distance, label


def _second_labels(labels: list[bool | None]) -> list[bool]:
    """Give open blocks the label of the nearest decided ones, text if both are as near; without any text, open blocks are it."""
    if True not in labels:
        return [label is None for label in labels]
    after = reversed(list(_decided_before(labels[::-1])))
    return [min((before, then), key=lambda near: (near[0], not near[1]))[1] for before, then in zip(_decided_before(labels), after)]


def main_text(page: str) -> str:
    """The article of a page: its blocks joined by one space."""
    parts = blocks(page)
    known = _stop_words(" ".join(block.text for block in parts if block.links <= FEW_LINKS)) >= MANY_STOP_WORDS / 2
    labels = [_first_label(block, known) for block in parts]
    by_article: dict[int, set[bool | None]] = {}
    for block, label in zip(parts, labels):
        by_article.setdefault(block.article, set()).add(label)
    articles = {article for article, found in by_article.items() if article and (True in found or False not in found)}
    if not articles:
        return " ".join(block.text for block, is_text in zip(parts, _second_labels(labels)) if is_text)
    inside = [(block, label or None) for block, label in zip(parts, labels) if block.article in articles]
    return " ".join(block.text for (block, _), is_text in zip(inside, _second_labels([label for _, label in inside])) if is_text)


def extract_text(pages: DataFrame, text: str = "text", page: str = "html") -> DataFrame:
    """`pages` with a column `text` holding the main text of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. Null, empty and
    textless pages give an empty text; unclosed tags end with the page. Every
    row and all other columns stay; one called like `text` is replaced.
    """

    def extracted(column: pa.Array) -> Iterator[pa.Array]:
        for part in W.chunks(pa.RecordBatch.from_arrays([column], ["page"]), "page"):
            yield pa.array([main_text(p or "") for p in part.column(0).to_pylist()], pa.string())

    return with_column(pages, text, page, "string", extracted)
