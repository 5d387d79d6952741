"""Main text of web pages.

Pages are cut into blocks of text.  In a page that marks its article, the main
text is what the article holds, less the menus, adverts, forms, comments and
other furniture inside it.  Pages without text in an article are judged by their host:
any long run of words that begins a suffix of the word streams of
distinct pages is boilerplate; only unique runs stay.

No suffix array is built whole: only the first ``RUN_WORDS`` words of a suffix
matter, so suffixes are grouped by a hash of those.  Equal beginnings meet and are
counted on the way, and a host with most of the pages needs no task of its own.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import stored, values

RUN_WORDS = 8

_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "svg", "math", "iframe"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_ARTICLE = {"article", "main"}
_ARTICLE_TAG = re.compile(r"<(?:article|main)[\s/>]", re.I)
_LISTED = {"li", "dt", "dd", "tr", "td", "th", "option"}
_FURNITURE = set("nav header footer aside form button select menu dialog".split())
#: These hold the page or its article, whatever their names say.
_CONTENT = _ARTICLE | {"html", "body"}
#: Words in class, id and role attributes that tell page furniture.
_FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsored promo cookie cookies consent gdpr notice newsletter subscribe subscription signup popup modal "
    "navigation navbar nav menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus share sharing social related recommended search contentinfo complementary".split()
)
#: Of these, words that may just as well describe what a paragraph is about.
_TOPICS = set("banner promo consent notice subscription share sharing social related recommended search comment menu".split())
#: A name that starts so tells the state of a page or says what is absent, as in has-sidebar and no-comments.
_STATES = {"has", "no", "with", "without", "is", "not", "hide", "show"}
#: Tags that hold a single piece of text.
_PARAGRAPH = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption".split())
#: A paragraph named by a topic is text if it has more words than this outside links.
LABEL_WORDS = 3
_NAMED = re.compile(r"(?i)(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
#: The words of a name such as ad-slot, ad_slot or adSlot.
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def text_blocks(page: str | None, article: bool) -> list[str]:
    """The text blocks of a page, in order, without furniture; of its article only, if ``article``.

    White space within a block is one space; character references are decoded.  A
    paragraph whose name may be its topic goes only if it is short or mostly links.
    """
    page = page or ""
    outside = "none" if article else "text"
    blocks: list[str] = []
    parts: list[str] = []
    inside: list[tuple[str, str]] = []  # open tags, each with what its content is: text, doubtful, none or furniture
    at, zone = 0, outside
    link, linked = False, 0  # within a link; words of this block that are

    def end_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words and (zone != "doubtful" or len(words) - linked > max(LABEL_WORDS, linked)):
            blocks.append(" ".join(words))
        parts.clear()
        linked = 0

    while match := _MARKUP.search(page, at):
        if zone in ("text", "doubtful"):
            parts.append(page[at : match.start()])
            linked += len(parts[-1].split()) if link and zone == "doubtful" else 0
        at, closing, tag = match.end(), bool(match[1]), (match[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW:
            if not closing:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            link = not closing
        if tag == "br" and zone in ("text", "doubtful"):
            parts.append(" ")
        if tag not in _INLINE:
            end_block()
        if tag in _VOID:
            continue
        if closing:
            held = next((k for k in range(len(inside) - 1, -1, -1) if inside[k][0] == tag), None)
            if held is not None:
                del inside[held:]
                zone = inside[-1][1] if inside else outside
            continue
        if inside and tag not in _INLINE and inside[-1][0] in ("p", tag if tag in _LISTED else "p"):
            inside.pop()  # these end where the next block starts
            zone = inside[-1][1] if inside else outside
        if zone != "furniture" or tag == "main":
            kind = _kind(tag, match[3])
            zone = "text" if tag in _ARTICLE else zone if kind == "text" or (kind, zone) == ("doubtful", "none") else kind
        if tag not in _INLINE or zone == "furniture":
            inside.append((tag, zone))
    if zone in ("text", "doubtful"):
        parts.append(page[at:])
    end_block()
    return blocks


@lru_cache(10_000)
def _kind(tag: str, attributes: str) -> str:
    """What an element is by its tag and names: text, furniture, or doubtful if only its text can tell."""
    if tag in _CONTENT:
        return "text"
    if tag in _FURNITURE:
        return "furniture"
    found: set[str] = set()
    for value in _NAMED.findall(attributes):
        for name in value.strip("\"'").split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            if words and words[0] not in _STATES:
                found |= _FURNITURE_WORDS.intersection((words[0], words[-1]))
    if not found:
        return "text"
    return "doubtful" if tag in _PARAGRAPH and found <= _TOPICS else "furniture"


def _run_keys(blocks: list[str]) -> list[int]:
    """A hash of the words from each place of a page on, RUN_WORDS of them or as many as its block has left.

    A block shorter than a run has one key, of the whole block.
    """
    keys = []
    for block in blocks:
        words = block.encode("utf-8", "surrogatepass").split(b" ")
        for at in range(max(1, len(words) - RUN_WORDS + 1)):
            keys.append(xxhash.xxh64_intdigest(b" ".join(words[at : at + RUN_WORDS]), 7) - (1 << 63))
    return keys


def _unique_runs(blocks: list[str], shared: set[int]) -> list[str]:
    """The blocks without the runs whose places are in ``shared``."""
    kept, place = [], 0
    for block in blocks:
        words = block.split(" ")
        covered = [False] * len(words)
        for at in range(max(1, len(words) - RUN_WORDS + 1)):
            if place in shared:
                covered[at : at + RUN_WORDS] = [True] * len(words[at : at + RUN_WORDS])
            place += 1
        if text := " ".join(word for word, gone in zip(words, covered) if not gone):
            kept.append(text)
    return kept


def unique_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of pages given as page_id, url and ``blocks``, judging every block by what the host's distinct pages share.

    Pages with the same text blocks are copies of one page, whatever their ids and addresses.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))

    @F.pandas_udf("array<bigint>")
    def keys(column: pd.Series) -> pd.Series:
        return pd.Series([_run_keys(list(page)) for page in column])

    @F.pandas_udf("string")
    def unique(column: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(_unique_runs(list(page), set(() if runs is None else runs))) for page, runs in zip(column, shared)])

    cut = pages.select("page_id", "url", host.alias("host"), "blocks", F.xxhash64("blocks").alias("page"))
    suffixes = cut.select("host", "page", F.posexplode(keys("blocks")).alias("place", "run"))
    shared = suffixes.groupBy("host", "run").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a <> b").select("host", "run")
    places = suffixes.join(shared, ["host", "run"]).groupBy("host", "page").agg(F.collect_set("place").alias("places"))
    return cut.join(places, ["host", "page"], "left").select("page_id", "url", unique("blocks", "places").alias("text"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text.

    Blocks are joined by an empty line.  Null, empty and unreadable pages have an
    empty text; copies of a page return a row each and do not count as distinct pages;
    other columns are ignored.  Pages are cut into blocks once and stored so.
    """

    @F.arrow_udf("struct<marked: boolean, blocks: array<string>>")
    def cut(column: pa.Array) -> pa.Array:
        marked, found = [], []
        for page in values(column):
            blocks = text_blocks(page, article=True) if page and _ARTICLE_TAG.search(page) else []
            marked.append(bool(blocks))
            found.append(blocks or text_blocks(page, article=False))
        return pa.StructArray.from_arrays([pa.array(marked, pa.bool_()), pa.array(found, pa.list_(pa.string()))], ["marked", "blocks"])

    read = stored(pages.select("page_id", "url", cut("html").alias("found")).select("page_id", "url", "found.*"), "page-blocks")
    settled = read.where("marked or size(blocks) = 0").select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
    return settled.unionByName(unique_text(read.where("not marked and size(blocks) > 0")))
