"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text. The first pass decides clear cases from
where a block stands, its length, the share of its text that is link text, and
its density of stop words. The second pass gives each short, undecided block the
label of the nearest decided block of the same section, or else what is usual
in such a section.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.sources.tables import read_table

#: Very frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they this to
was were which who will with you
au aux avec ce dans des du elle en est et il je la le les mais ne nous on ou par pas plus pour que qui sa se son sur
un une vous
als auch auf aus bei das dass dem den der die ein eine er es für ich ihr im ist mit nicht nur sich sie sind und von
war wie wir zu zum
como con de del el ella esta este fue las lo los más no para pero por sin sobre su sus una y
""".split())

#: Elements whose content is never text of the page: those that hold anything up to their end tag, and the others.
RAW = "script|style|title|noscript|textarea|iframe"
SILENT = "template|select|button|svg|object"
#: Elements that hold a page's furniture, and words in class or id that mark it.
FURNITURE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "header"))
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"sidebar|menu|navbar|nav|navigation|breadcrumbs?|footer|share|social|related|comments?|replies|disqus)(?:$|[\s_-])", re.I)
#: Marks of elements in which even an <article> is none of the page's own.
STRANGE = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|related|comments?|replies|disqus)(?:$|[\s_-])", re.I)
ARTICLE = frozenset(("article", "main"))
#: Elements that begin and end a block of text.
BLOCK = FURNITURE | ARTICLE | frozenset("""
address blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html li ol p pre
section summary table tbody td tfoot th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
# An element of the second kind that never ends, or ends in its own tag, is passed over like any other tag.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    rf"|<({SILENT})(?=[\s/>])(?!{ATTRIBUTES}(?<=/)>)[^>]*>.*?</\2\s*>"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    """A run of text between block elements, with one space for white space."""

    text: str
    linked: int
    place: str
    section: int
    good: bool | None = None


def blocks(page: str, wrapped: bool = False) -> Iterator[Block]:
    """Non-empty blocks of a page in order; character references are decoded.

    An article inside a marked element is furniture too, unless ``wrapped`` is set
    and the mark may be that of a wrapper around the page's own article.
    """
    open_: list[tuple[str, str, int]] = []
    pieces: list[tuple[str, bool]] = []
    sections = links = at = 0

    def flush() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(t for t, _ in pieces)).split())
        if text:
            linked = sum(len(t.strip()) for t, in_link in pieces if in_link)
            _, place, section = open_[-1] if open_ else ("", "page", 0)
            yield Block(text, linked, place, section)
        pieces.clear()

    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append((page[at:token.start()], links > 0))
        at = token.end()
        closing, name, attributes = token[3], (token[4] or "").lower(), token[5]
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            pieces.append((" ", False))
        names = ["".join(x) for x in NAMES.findall(attributes)] if attributes and not closing and name not in VOID else []
        marked = any(map(MARKS.search, names))
        if name not in BLOCK and not marked and not (closing and any(name == x[0] for x in open_)):
            continue
        yield from flush()
        if closing:
            if any(name == x[0] for x in open_):
                while open_.pop()[0] != name:
                    pass
            continue
        if open_ and open_[-1][0] == "p" and name in BLOCK:
            open_.pop()
        if name in VOID:
            continue
        _, place, section = open_[-1] if open_ else ("", "page", 0)
        if place == "wrapper" and name in ARTICLE and not marked:
            place, sections = "article", sections + 1
            section = sections
        elif place == "wrapper" and (name in FURNITURE or any(map(STRANGE.search, names))):
            place = "furniture"
        elif place not in ("furniture", "wrapper"):
            if marked and name not in ("html", "body") or name in FURNITURE and not (name == "header" and place == "article"):
                strange = not wrapped or place == "article" or name in FURNITURE or any(map(STRANGE.search, names))
                place, sections = "furniture" if strange else "wrapper", sections + 1
                section = sections
            elif name in ARTICLE and place != "article":
                place, sections = "article", sections + 1
                section = sections
        open_.append((name, place, section))
    pieces.append((page[at:], links > 0))
    yield from flush()


def share_of_stop_words(words: list[str]) -> float:
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / max(1, len(words))


def decide(block: Block, short: int, stop_share: float, link_share: float) -> bool | None:
    """First pass: the label of a clear case, else None."""
    if block.place in ("furniture", "wrapper"):
        return False
    if block.linked > link_share * len(block.text) and block.place != "article":
        return False
    words = block.text.lower().split()
    if len(words) < short:
        return None
    if share_of_stop_words(words) >= stop_share:
        return True
    # Long text without stop words is a list or a table outside an article, and unusual prose inside one.
    return block.place == "article"


def main_blocks(page: str, *, short: int = 10, stop_share: float = 0.15, link_share: float = 0.5) -> list[Block]:
    """Blocks of the article, in page order.

    Where a page has no article outside marked elements, one inside a wrapper counts
    if it adds more text than the page has without it.
    """
    found = list(blocks(page))
    kept = chosen(found, short, stop_share, link_share)
    if any(b.place == "article" for b in found):
        return kept
    wrapped = chosen(list(blocks(page, wrapped=True)), short, stop_share, link_share)
    size = lambda part: sum(len(b.text) for b in part)
    return wrapped if size(wrapped) > 2 * size(kept) else kept


def chosen(found: list[Block], short: int, stop_share: float, link_share: float) -> list[Block]:
    """Blocks that both passes take for the article's."""
    if not any(b.place == "article" for b in found):
        # Hardly any known stop word in the long blocks: another language, in which length and links must do.
        words = [w for b in found if b.place == "page" for w in b.text.lower().split() if len(b.text.split()) >= short]
        stop_share = stop_share if share_of_stop_words(words) >= 0.6 * stop_share else 0
    for b in found:
        b.good = decide(b, short, stop_share, link_share)
    before: list[tuple[int, bool] | None] = []
    last: dict[int, tuple[int, bool]] = {}
    for i, b in enumerate(found):
        if b.good is not None:
            last[b.section] = (i, b.good)
        before.append(last.get(b.section))
    last.clear()
    kept = []
    for i in range(len(found) - 1, -1, -1):
        b, label = found[i], found[i].good
        if label is not None:
            last[b.section] = (i, label)
        else:
            near = [(abs(i - at), not good) for at, good in filter(None, (before[i], last.get(b.section)))]
            label = not min(near)[1] if near else b.place == "article"
        if label:
            kept.append(b)
    return kept[::-1]


def extract_text(df: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    A null or empty page, or one without an article, has an empty text.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: " ".join(b.text for b in main_blocks(p)) if p else "").astype(object)

    return df.withColumn("text", extract(F.col(page))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")
