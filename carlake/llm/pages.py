"""Main text of web pages, with a wrapper inferred for every site.

A page is read as a stream of text slots, each with the tags around it. Pages of
one host come from one template, so their streams align. Texts that most of a
host's different articles show belong to the template; all other slots hold text
that varies. The wrapper starts as the most frequent stream and is aligned with
one stream after another: what comes again becomes a repeated group, and what
only some pages have is optional. Like a regular expression without
alternatives, a wrapper is a flat list.

The article lies in the innermost element around all varying slots that most
pages have. Of that element, parts whose tag, role, class or id marks them as
navigation, header, footer, sidebar, notice, advert, form or comments are left
out. Where it holds ``article`` or ``main`` elements, these are the text. Where it
does not, template text before and after the article goes too. Text inside the
article always stays, however many pages share it.

Only hashes of texts, tags and wrappers are shuffled, never pages. Different
articles are told apart by their longest block, so copies count once. Equal
streams are counted before they are aligned, and those of a host are aligned in
several tasks, in an order that depends on the streams alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import cached_property
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.operators.joins import join_on_counted_side
from carlake.session import new_run_folder
from carlake.sources.store import Warehouse

WRAPPER_LIMIT = 100_000  # hosts whose wrappers, of about a kilobyte, may be sent to every executor
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("aside button canvas dialog footer form head header iframe math menu nav noscript object script select style svg template textarea title".split())
MARKED = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widgets?)($|[\s_-])", re.I)
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


@dataclass
class Block:
    """A block of text, the tags around it, and whether it lies in an article and in a part that is left out."""

    path: str
    in_article: bool
    left_out: bool
    parts: list[str] = field(default_factory=list)

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageReader(HTMLParser):
    """Reads a page into its blocks; mends tags that are not closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, path, in an article, left out
        self.blocks: list[Block] = []
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH and any(entry[0] == "p" for entry in self.open):
            self.handle_endtag("p")
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.fresh |= tag not in INLINE
            return
        _, path, article, left_out = self.open[-1]
        marks = [value for name, value in attrs if value and name in ("class", "id", "role")] if attrs else ()
        left_out = left_out or tag in LEFT_OUT or bool(marks and tag not in ("article", "main", "body", "html") and MARKED.search(" ".join(marks)))
        if tag not in INLINE:
            kind = re.sub(r"\d+", "", dict(attrs).get("class") or "").split() if marks else ()
            path = "/".join(filter(None, (path, ".".join([tag, *kind[:1]]))))
        self.open.append((tag, path, article or tag in ("article", "main"), left_out))
        self.fresh |= tag not in INLINE

    def handle_endtag(self, tag):
        names = [entry[0] for entry in self.open]
        if tag in names:
            del self.open[len(names) - 1 - names[::-1].index(tag) :]
        self.fresh |= tag not in INLINE

    def handle_data(self, data):
        if self.fresh or not self.blocks:
            self.blocks.append(Block(*self.open[-1][1:]))
            self.fresh = False
        self.blocks[-1].parts.append(data)


def read_blocks(html: str | None) -> list[Block]:
    """The blocks of a page that hold text, in page order."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return [block for block in reader.blocks if block.text]


def text_hash(text: str) -> int:
    """A signed 64-bit hash, the same on every machine."""
    return xxhash.xxh64_intdigest(text) - (1 << 63)


@dataclass
class Piece:
    """One part of a wrapper: the tags around a slot, the hash of its text if that is the template's, and on how many pages it comes."""

    path: str
    text: int | None
    repeated: bool
    pages: int


def fold(slots: Iterable[tuple[str, int]], constant: frozenset[int], pages: int = 1) -> list[Piece]:
    """A page's stream, in which slots that come again are one repeated group."""
    pieces: dict[tuple[str, int | None], Piece] = {}
    for path, text in slots:
        known = text if text in constant else None
        if (path, known) in pieces:
            pieces[path, known].repeated = True
        else:
            pieces[path, known] = Piece(path, known, False, pages)
    return list(pieces.values())


def align(wrapper: list[Piece], other: list[Piece]) -> list[Piece]:
    """The wrapper that fits everything that either of the two fits.

    A part that both have in different places is one group, so a wrapper never holds more parts than there are different ones.
    """
    keys = [[(p.path, p.text) for p in side] for side in (wrapper, other)]
    new = dict(zip(keys[1], other, strict=True))
    for key, piece in zip(keys[0], wrapper, strict=True):
        if key in new:
            piece.pages += new[key].pages
            piece.repeated |= new[key].repeated
    known = set(keys[0])
    merged: list[Piece] = []
    for _, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        merged += wrapper[a:b] + [p for key, p in zip(keys[1][c:d], other[c:d], strict=True) if key not in known]
    return merged


def infer_wrapper(streams: Iterable[list[Piece]]) -> list[Piece]:
    """The wrapper of a site's streams, aligned one after another."""
    wrapper: list[Piece] = []
    for stream in streams:
        wrapper = align(wrapper, stream)
    return wrapper


def region_of(wrapper: list[Piece], pages: int) -> str:
    """The path of the innermost element around all varying slots that more than half of the pages have."""
    common = [p.path.split("/")[:-1] for p in wrapper if p.text is None and 2 * p.pages > pages]
    shared = []
    for names in zip(*common, strict=False):
        if len(set(names)) > 1:
            break
        shared.append(names[0])
    return "/".join(shared)


def main_text(html: str | None, region: str = "", constant: frozenset[int] = frozenset()) -> str:
    """The blocks of the article, one per line. ``region`` and ``constant`` are the site's element and template texts."""
    blocks = read_blocks(html)
    blocks = [block for block in blocks if not region or block.path == region or block.path.startswith(region + "/")] or blocks
    marked = any(block.in_article for block in blocks)
    texts = [block.text for block in blocks if not block.left_out and block.in_article == marked]
    if not marked:
        own = [k for k, text in enumerate(texts) if text_hash(text) not in constant]
        texts = texts[own[0] : own[-1] + 1] if own else []
    return "\n".join(texts)


def _described(htmls: pd.Series) -> pd.DataFrame:
    """Per page: the hash of its longest block, and the slots outside the parts that are left out."""
    rows = []
    for html in htmls:
        blocks = [(block.path, block.text) for block in read_blocks(html) if not block.left_out]
        longest = max((text for _, text in blocks), key=lambda text: (len(text), text), default="")
        rows.append((text_hash(longest), [(path, text_hash(text)) for path, text in blocks]))
    return pd.DataFrame(rows, columns=["article", "slots"])


def site_wrappers(pages: DataFrame, store: Warehouse) -> DataFrame:
    """(host, region, constant) of every host in ``pages`` (host, html) that shows two different articles or more."""
    describe = F.pandas_udf(_described, "article long, slots array<struct<path: string, text: long>>")
    described = store.write(pages.where("html is not null").select("host", describe("html").alias("page")).select("host", "page.*").where(F.size("slots") > 0), "slots")
    articles = described.groupBy("host").agg(F.count_distinct("article").alias("articles")).where("articles > 1")
    shown = described.select("host", "article", F.explode("slots.text").alias("text")).distinct().groupBy("host", "text").agg(F.count(F.lit(1)).alias("n"))
    constants = articles.join(shown.where("n > 1"), "host", "left").groupBy("host").agg(
        F.array_sort(F.collect_set(F.when(2 * F.col("n") > F.col("articles"), F.col("text")))).alias("constant"))

    @F.pandas_udf("string")
    def stream(slots: pd.Series, constant: pd.Series) -> pd.Series:
        return pd.Series([json.dumps([[p.path, p.text, p.repeated, p.pages] for p in fold(((slot["path"], slot["text"]) for slot in page), frozenset(known))])
                          for page, known in zip(slots, constant, strict=True)], dtype=object)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n", "pieces"], ascending=[False, True])
        wrapper = infer_wrapper([Piece(path, text, repeated, pages * times) for path, text, repeated, pages in json.loads(pieces)]
                                for pieces, times in zip(group["pieces"], group["times"], strict=True))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "pieces": [json.dumps([[p.path, p.text, p.repeated, p.pages] for p in wrapper])],
                             "n": [int(group["n"].sum())], "times": [1], "region": [region_of(wrapper, int(group["n"].sum()))]})

    merged = "host string, pieces string, n long, times long, region string"
    streams = described.join(constants, "host").select("host", stream("slots", "constant").alias("pieces")).groupBy("host", "pieces").agg(F.count(F.lit(1)).alias("n"))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partly = streams.withColumn("times", F.col("n")).groupBy("host", F.pmod(F.hash("pieces"), F.lit(parts)).alias("part")).applyInPandas(merge, merged)
    return partly.groupBy("host").applyInPandas(merge, merged).join(constants, "host").select("host", "region", "constant")


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text) for every page; the text is empty where there is none or the page is null.

    Pages without a URL share one wrapper. Up to ``WRAPPER_LIMIT`` hosts, wrappers
    are sent to the pages; beyond it, pages are shuffled to their wrappers.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z]+:)?//(?:www\.)?([^/:?#]+)", 1)), F.lit(""))
    addressed = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"), host.alias("host"))
    store = Warehouse(pages.sparkSession, new_run_folder(pages.sparkSession, "page_text"))
    wrappers = store.write(site_wrappers(addressed, store), "wrappers")

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, regions: pd.Series, constants: pd.Series) -> pd.Series:
        return pd.Series([main_text(value, region or "", frozenset(known if known is not None else ()))
                          for value, region, known in zip(htmls, regions, constants, strict=True)], dtype=object)

    joined = join_on_counted_side(addressed, wrappers, "host", "left", wrappers.count(), WRAPPER_LIMIT)
    return joined.select(F.col("key").alias(key), F.col("url").alias(url), extract("html", "region", "constant").alias("text"))
