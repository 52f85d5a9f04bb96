"""Main text of web pages with a site style tree.

Pages of one host share their templates.  The trees of its pages are merged (after
Yi, Liu and Li 2003): elements with the same presentation (tag and class) under
the same ancestors become one node.  Per node and page there are two things to
compare, the text shown there and the presentation of the children.  Their entropy
over the different pages of the host gives the importance of the node:

    importance = min(1, entropy / ln(ENOUGH_PAGES)),  entropy = -sum(share * ln(share))

It is 0 where all pages agree and 1 from ten equally common versions on, however
large the host.  A branch goes if no node in it reaches ``IMPORTANCE``.  Nodes seen
on fewer than ``ENOUGH_PAGES`` different pages count as important, and pages with the
same content count once, so a much-copied article is no template.

What changes from page to page is no template, yet may be no content either: menus,
adverts, reader comments.  Elements whose tag or class says so go on every host; only
the first ``article`` or ``main`` of a page stays, unless it is a comment or related.  A class counts as a
whole: ``site-footer`` names a footer, ``has-sidebar`` and ``share-price`` do not.

A null or empty page gives an empty text; a null address is a host of its own; a
repeated row gives a repeated result; other columns are ignored.  Broken markup is
read as far as it goes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import staging

IMPORTANCE = 0.2
ENOUGH_PAGES = 10

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
NEVER_SHOWN = frozenset("script style template noscript head title textarea select button iframe svg object canvas audio video".split())
NOT_CONTENT = frozenset("nav footer aside form menu dialog".split())
NOT_CONTENT_NAMES = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu nav navbar navigation "
                              "breadcrumb breadcrumbs header footer cookie cookies consent notice popup modal newsletter "
                              "subscribe share sharing social login search".split())
#: These parts may hold articles of their own.
OTHER_ARTICLES = frozenset("comment comments respond related".split())
#: Words that say where or what kind of box an element is, not what it holds.
BOX_NAMES = frozenset("site page main top bottom left right box block section wrapper wrap container area list item items bar "
                      "links buttons widget slot unit inner outer content group panel row the".split())
_WORD = re.compile(r"[a-z]+")


def named(names: str, meanings: frozenset[str]) -> bool:
    """Whether one of the space-separated (class, id, role) names means one of these parts of a page."""
    return any(words and words <= meanings for words in (set(_WORD.findall(n)) - BOX_NAMES for n in names.split()))


class Element(NamedTuple):
    tag: str
    path: str
    never_shown: bool
    no_content: bool
    inside_article: bool


class Blocks(HTMLParser):
    """Splits a page into text blocks, each with the path of its block-level ancestors."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def read(self, html: str) -> list[tuple[str, str]]:
        """(path, text) of the blocks that may be content, in page order; ``children`` has the looks below each path."""
        self.reset()
        self.open = [Element("", "", False, False, False)]
        self.article_seen = False
        self.found: list[tuple[str, str]] = []
        self.children: dict[str, list[str]] = {}
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        return self.found

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts.clear()
            if text:
                self.found.append((self.open[-1].path, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        self._end_block()
        if tag in VOID:
            return
        if self.open[-1].tag == "p":  # a paragraph ends where the next block begins
            self.open.pop()
        parent = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        look = tag + "." + re.sub(r"[\s\d/]+", "-", names) if names else tag
        meaning = "" if tag in ("html", "body") else names
        never_shown = parent.never_shown or tag in NEVER_SHOWN or named(meaning, OTHER_ARTICLES)
        if tag in MAIN and not self.article_seen and not never_shown:
            self.article_seen, no_content = True, False
        else:
            kinds = NOT_CONTENT_NAMES - {"header"} if parent.inside_article else NOT_CONTENT_NAMES
            no_content = parent.no_content or tag in NOT_CONTENT or (
                tag == "header" and not parent.inside_article) or named(meaning, kinds)
        if not (never_shown or no_content):
            self.children.setdefault(parent.path, []).append(look)
        self.open.append(Element(tag, f"{parent.path}/{look}", never_shown, no_content, parent.inside_article or tag in MAIN))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open[-1].never_shown or self.open[-1].no_content):
            self.parts.append(data)


def _versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and node a hash of its text and one of its children's looks, with a hash of the page's content."""
    reader = Blocks()
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts: dict[str, xxhash.xxh3_64] = {}
            page = xxhash.xxh3_64()
            for path, text in reader.read(html or ""):
                texts.setdefault(path, xxhash.xxh3_64()).update(text + "\n")
                page.update(f"{path}\n{text}\n")
            key = page.intdigest() - 2**63
            rows += [(host, key, path, True, h.intdigest() - 2**63) for path, h in texts.items()]
            rows += [(host, key, path, False, xxhash.xxh3_64_intdigest("\n".join(looks)) - 2**63)
                     for path, looks in reader.children.items()]
        columns = zip(*rows) if rows else ((),) * 5
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.int64()))],
            names=["host", "page", "path", "is_text", "version"])


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, importance): every branch of each host with its most important node; ``pages`` is (host, html)."""
    n = F.col("n")
    versions = pages.mapInArrow(_versions, "host string, page bigint, path string, is_text boolean, version bigint") \
        .distinct().groupBy("host", "path", "is_text", "version").agg(F.count("*").alias("n"))
    entropy = F.log("pages") - F.col("n_log_n") / F.col("pages")
    nodes = versions.groupBy("host", "path", "is_text").agg(F.sum("n").alias("pages"), F.sum(n * F.log(n)).alias("n_log_n")) \
        .select("host", "path", F.when(F.col("pages") < ENOUGH_PAGES, 1.0)
                .otherwise(F.least(F.lit(1.0), entropy / math.log(ENOUGH_PAGES))).alias("importance"))
    steps = F.split("path", "/")
    branches = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    return nodes.select("host", F.explode(branches).alias("path"), "importance") \
        .groupBy("host", "path").agg(F.max("importance").alias("importance"))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, cut): per host the paths of all nodes in branches without importance."""
    return style_tree(pages).where(F.col("importance") < IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("cut"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = Blocks()
    for batch in batches:
        texts = []
        for html, cut in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            blocks = reader.read(html or "")
            texts.append(" ".join(text for path, text in blocks if not cut or path not in cut))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) of every page."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                         F.col(html_col).alias("html"))
    cut = staging.stored(unimportant_branches(pages.select("host", "html")), "style-tree")
    return pages.join(cut, "host", "left").select("page_id", "url", "html", "cut") \
        .mapInArrow(_texts, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each of the ``pages``."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
