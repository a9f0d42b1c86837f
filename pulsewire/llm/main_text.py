"""Main text of web pages, with each site's template removed.

A site repeats its menus, notices and footers on many pages. Furniture such as
navigation or adverts is told by its tag, role or class. Every other container
outside an article's prose is hashed with all that it holds; Spark counts, for
each host, on how many different pages a hash occurs, and what recurs on several
is deleted. Pages are read once; afterwards only their blocks of text move, and
only those of pages with such a container.
"""

from __future__ import annotations

import html as references
import itertools
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.components import saved

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|math|object|textarea|title|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hgroup hr html li main menu nav ol p pre search section summary table tr ul".split())
# A heading, a paragraph or an item may well recur in articles; it goes only with a container around it that recurs as a whole.
CONTAINERS = BLOCKS - frozenset("p h1 h2 h3 h4 h5 h6 li tr dt dd hr caption figcaption html body".split())
SPACED = frozenset("br td th option".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table tr td th ul ol li dl dt dd figure figcaption".split())
# Elements that never hold an article's text, by tag, by role, and by a word of their class or id.
FURNITURE = frozenset("head nav header footer aside form button select dialog menu search".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
FURNITURE_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
                            "header footer masthead comment comments disqus replies cookie cookies consent notice notices popup modal newsletter subscribe subscription share sharing "
                            "social related recommended widget toolbar pagination pager login signup".split())
# They count next to each other or to one of these: "related-posts" is furniture, "related-work" isn't.
PLACE_WORDS = frozenset("area articles bar block body bottom box button buttons card container content footer form group icons inner item items left link links list main outer page "
                        "posts right row section signup site slot text top unit wrap wrapper".split())
# A start tag ends an open element of these kinds, within the nearest of the given containers.
_ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
             "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
_WORD_MASK, _STEP = (1 << 64) - 1, 0x9E3779B97F4A7C15


class Element:
    __slots__ = ("tag", "hash", "furniture", "level", "article", "first_block", "first_subtree", "prose", "holds_article", "holds_first")

    def __init__(self, tag: str, parent: Element | None, furniture: bool, first_block: int, first_subtree: int):
        self.tag, self.furniture, self.first_block, self.first_subtree = tag, furniture, first_block, first_subtree
        self.holds_article = self.holds_first = False
        self.hash = xxhash.xxh64_intdigest(tag)
        self.level = furniture + (parent.level if parent else 0)  # pieces of furniture that it is in
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.prose = self.article and tag in PROSE or bool(parent and parent.prose)

    def add(self, value: int) -> None:
        self.hash = (self.hash * _STEP + value) & _WORD_MASK


class Page(NamedTuple):
    blocks: list[str]  # all text that isn't furniture
    subtrees: list[tuple[int, int, int, int]]  # hash of a container, the blocks that it spans, and the hash of its article or page


def is_furniture(tag: str, attributes: str) -> bool:
    """Whether an element can't hold the main text, by its tag and attributes."""
    if tag in FURNITURE:
        return True
    if len(attributes) < 5 or tag in ("html", "body", "article", "main"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in FURNITURE_ROLES:
            return True
        for word in value.split() if name in ("class", "id") else ():
            parts = set(re.split(r"[^a-z]+", word)) - {""}
            if not FURNITURE_WORDS.isdisjoint(parts) and parts <= FURNITURE_WORDS | PLACE_WORDS:
                return True
    return False


def read_page(html: str) -> Page:
    """The text blocks of a page in order, with character references decoded and white space made single spaces."""
    root = Element("", None, False, 0, 0)
    stack, blocks, subtrees, own, n_articles = [root], [], [], [], 0

    def end_block() -> None:
        if own:
            text = " ".join("".join(own).split())
            own.clear()
            if text:
                stack[-1].add(xxhash.xxh64_intdigest(text))
                blocks.append([text, stack[-1].level])

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].tag in BLOCKS:
                end_block()
            done = stack.pop()
            stack[-1].add(done.hash)
            stack[-1].holds_first |= done.holds_first
            if done.furniture and done.holds_first and done.tag not in FURNITURE - {"form"}:
                for block in blocks[done.first_block:]:  # a wrapper of the page's article isn't furniture, whatever its class
                    block[1] -= 1
            if done.tag in ("article", "main"):
                stack[-1].holds_article = True
                subtrees[done.first_subtree:] = [(*x[:3], done.hash) for x in subtrees[done.first_subtree:]]
            elif done.holds_article:
                stack[-1].holds_article = True
            elif done.tag in CONTAINERS and not done.prose and len(blocks) > done.first_block:
                subtrees.append((done.hash, done.first_block, len(blocks), 0))

    def close_nearest(tags: set[str], within: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                return close(depth)
            if stack[depth].tag in within:
                return

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            own.append(references.unescape(html[at:m.start()]))
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in SPACED:
            own.append(" ")
        if m["close"]:
            close_nearest({tag}, set())
            continue
        if tag in BLOCKS:
            end_block()
            close_nearest({"p"}, {"div", "section", "article", "td", "th", "li", "blockquote"})
        if tag in _ENDED_BY:
            close_nearest(*_ENDED_BY[tag])
        if tag not in VOID and not (tag in ("html", "body") and len(stack) > 2):
            # An element in the middle of a block only splits it if it is dropped.
            furniture = is_furniture(tag, m["attributes"])
            if furniture:
                end_block()
            stack.append(Element(tag, stack[-1], furniture, len(blocks), len(subtrees)))
            if tag in ("article", "main"):
                stack[-1].holds_first = not n_articles
                n_articles += 1
    if at < len(html):
        own.append(references.unescape(html[at:]))
    close(1)
    end_block()
    before = [0, *itertools.accumulate(int(not level) for _, level in blocks)]
    spans = ((subtree, before[first], before[end], of or root.hash) for subtree, first, end, of in subtrees)
    return Page([text for text, level in blocks if not level], [x for x in spans if x[1] < x[2]])


def main_texts(pages: DataFrame, least_pages: int = 4) -> DataFrame:
    """``pages`` (url, html and any others, without html) with the page's main text as ``text``.

    Blocks of text are joined by a line feed. A container recurs if it is on
    ``least_pages`` different pages of its host, however many the host has. Copies
    of a page, or of an article for containers inside it, count once; an article as
    a whole and the prose in it never count. A null page has an empty text; a
    page without a url belongs to no host, so only its furniture goes.
    """
    names = pages.columns
    kept = [f"c{i}" for i, name in enumerate(names) if name != "html"]
    rows = pages.toDF(*[f"c{i}" for i in range(len(names))])
    url, html = (F.col(f"c{names.index(name)}").cast("string") for name in ("url", "html"))
    host = F.nullif(F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    rows = rows.select(*kept, host.alias("host"), F.xxhash64(html).alias("source"), html.alias("html"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_element = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("stop", pa.int32()), ("page", pa.int64())])
        for batch in batches:
            found = [read_page(x or "") for x in batch["html"].to_pylist()]
            elements = [[{"subtree": subtree - (1 << 63), "first": first, "stop": stop, "page": of - (1 << 63)} for subtree, first, stop, of in page.subtrees] for page in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([p.blocks for p in found], pa.list_(pa.string())), pa.array(elements, pa.list_(of_element))],
                                             [*batch.schema.names[:-1], "blocks", "elements"])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "html"),
                        "blocks array<string>", "elements array<struct<subtree: long, first: int, stop: int, page: long>>"])
    parsed = saved(rows.mapInArrow(read, schema), "page-blocks")
    doubtful = F.col("host").isNotNull() & (F.size("elements") > 0)

    seen = parsed.where(doubtful).select("host", "source", F.inline("elements"))
    often = seen.select("host", "subtree", "page").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    # Each page gets only the spans that it has, so no list grows with its host.
    gone = seen.join(often, ["host", "subtree"]).groupBy("host", "source").agg(F.collect_set(F.struct("first", "stop")).alias("gone"))
    left = F.filter("blocks", lambda _, i: ~F.exists("gone", lambda span: (span["first"] <= i) & (i < span["stop"])))
    joined = parsed.where(doubtful).join(gone, ["host", "source"], "left")
    text = lambda blocks: F.array_join(blocks, "\n").alias("text")
    changed = joined.select(*kept, text(F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(left)))
    return changed.unionByName(parsed.where(~doubtful).select(*kept, text(F.col("blocks")))).toDF(*[name for name in names if name != "html"], "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
