"""Main text of web pages, found with one style tree for each site.

The pages of a site are merged into a tree of their containers. A branch that
looks and reads the same on many pages belongs to the site's template; one whose
layout and text change from page to page holds content. Entropy measures both:
it is the importance of a branch, from 0 (always the same) to 1 (never the
same). Branches of low importance are removed from each page.

Elements can also say what they are, by tag (``nav``, ``article``) or class
(``sidebar``). That counts as much as a tree over many pages would, so it draws
the importance towards 0 or 1; a site of one page depends on it."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.common import Stage

#: Branches below this importance are removed.
LOWEST_IMPORTANCE = 0.3
#: How much an element's own word counts against its importance in the tree.
ROLE_WEIGHT = 0.9
#: Weight of a branch's text against its layout, per layout that occurs.
TEXT_WEIGHT = 0.9
#: Template branches on at least this share of a site's pages are gathered into one tree
#: for the site. There are too few of them to outgrow a row; rarer ones are looked up by page.
COMMON_SHARE = 0.001

#: Elements that hold other blocks: the nodes of the tree.
CONTAINERS = frozenset(
    "article aside audio body button canvas details dialog div dl fieldset figure footer form header main menu nav"
    " noscript object ol search section select svg table template ul video".split()
)
#: Elements that start a new block of text.
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr html legend li option p pre"
    " summary tbody td tfoot th thead tr".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
NOISE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav noscript object search select svg template video".split()
)
#: Words in a class, id or role that name something other than the article.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices overlay"
    " pager pagination popup promo recommended related replies reply respond search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget widgets".split()
)
HEADER_WORDS = frozenset(["header", "masthead"])
#: Classes such as has-sidebar describe what else is on the page.
ABOUT_OTHERS = re.compile(r"(?:has|no|with|without)[-_]")

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
#: Numbers in texts, and those in names that number pages or posts.
DIGITS, LONG_DIGITS = re.compile(r"\d+"), re.compile(r"\d{2,}")


def number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


@lru_cache(1 << 16)
def _enter(parent: int, role: float | None, tag: str, attributes: str) -> tuple[int, float | None]:
    """A child container's node and role: 1 for content, 0 for anything else, None if nothing says."""
    names = " ".join(n.strip("\"'") for n in NAMES.findall(attributes)).lower()
    node = number(f"{parent} {tag} {LONG_DIGITS.sub('0', names)}")
    said = {w for name in names.split() if not ABOUT_OTHERS.match(name) for w in re.findall("[a-z]+", name)}
    if tag in ("body", "main"):
        said = set()
    if tag in NOISE_TAGS or said & NOISE_WORDS:
        return node, 0.0
    if role is None and (tag == "header" or said & HEADER_WORDS):  # an article's own header is part of it
        return node, 0.0
    return node, 1.0 if tag in CONTENT_TAGS and role != 0 else role


class Page:
    """A page's blocks of text in order, as (node, role, text), and the layout of each node."""

    def __init__(self, html: str):
        self.blocks: list[tuple[int, float | None, str]] = []
        self.layouts: dict[int, list[str]] = defaultdict(list)
        self._text: list[str] = []
        stack = [("", 0, None)]
        opened: Counter[str] = Counter()
        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at:
                self._text.append(unescape(html[at : token.start()]))
            at = token.end()
            tag = (token[3] or "").lower()
            if tag == "br":
                self._text.append(" ")
            if tag not in BLOCKS:
                continue
            self._end_block(stack[-1])
            if token[2]:
                if opened[tag]:
                    while stack[-1][0] != tag:
                        opened[stack.pop()[0]] -= 1
                    opened[stack.pop()[0]] -= 1
                continue
            layout = self.layouts[stack[-1][1]]
            if not layout or layout[-1] != tag:
                layout.append(tag)
            if tag in CONTAINERS:
                stack.append((tag, *_enter(*stack[-1][1:], tag, token[4])))
                opened[tag] += 1
        self._text.append(unescape(html[at:]))
        self._end_block(stack[-1])

    def _end_block(self, container: tuple[str, int, float | None]) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((*container[1:], text))

    def main_text(self, importance: dict[int, float]) -> str:
        """Blocks of important branches, one a line. Nodes without an importance differ on every page.

        If nothing is left, all pages of the site say the same: then what doesn't name itself stays."""
        kept = []
        for node, role, text in self.blocks:
            score = importance.get(node, 1.0)
            if role is not None:
                score = (1 - ROLE_WEIGHT) * score + ROLE_WEIGHT * role
            if score >= LOWEST_IMPORTANCE:
                kept.append(text)
        return "\n".join(kept or (text for _, role, text in self.blocks if role is None))


TREE = "site string, node long, is_layout boolean, value long, n double, n_log double"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's share in its site's tree: texts and layouts of its nodes, with n and n log n of their counts."""
    for batch in batches:
        rows = []
        for site, html in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()):
            page = Page(html)
            texts = Counter((node, number(DIGITS.sub("0", text))) for node, _, text in page.blocks)
            rows.extend((site, node, False, text, float(n), n * math.log(n)) for (node, text), n in texts.items())
            rows.extend((site, node, True, number(" ".join(page.layouts.get(node, ()))), 1.0, 0.0) for node in {node for node, _ in texts})
        columns = zip(*rows) if rows else [[]] * 6
        types = (pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in TREE.split(", ")])


def site_of(url: Column) -> Column:
    """Host of a URL in lower case; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def template_branches(pages: DataFrame) -> DataFrame:
    """Per site, the nodes of its tree that are less important than ``LOWEST_IMPORTANCE``,
    and whether they are ``common`` (see ``COMMON_SHARE``).

    On m pages, a value that occurs n_j times on page j, n times in all, has the
    entropy (log n - sum(n_j log n_j) / n) / log m. A node's text importance is one
    less the mean entropy of its texts; its layout importance is the entropy of the
    layouts that its pages choose."""
    described = pages.where("site is not null and html is not null").select("site", "html").mapInArrow(_describe, TREE)
    values = described.groupBy("site", "node", "is_layout", "value").agg(F.sum("n").alias("n"), F.sum("n_log").alias("n_log"))
    layout = F.col("is_layout")
    nodes = values.groupBy("site", "node").agg(
        F.sum(F.when(layout, F.col("n"))).alias("m"),
        F.sum(F.when(layout, F.col("n") * F.log("n"))).alias("layout_log"),
        F.count_if(layout).alias("layouts"),
        F.avg(F.when(~layout, F.log("n") - F.col("n_log") / F.col("n"))).alias("text_entropy"),
    )
    by_layout = (F.log("m") - F.col("layout_log") / F.col("m")) / F.log("m")
    by_text = 1 - F.col("text_entropy") / F.log("m")
    text_weight = F.pow(F.lit(TEXT_WEIGHT), F.col("layouts"))
    nodes = nodes.where("m > 1").select("site", "node", "m", ((1 - text_weight) * by_layout + text_weight * by_text).alias("importance"))
    sizes = pages.where("html is not null").groupBy(F.col("site").alias("of_site")).agg(F.count(F.lit(1)).alias("pages"))
    low = nodes.where(F.col("importance") < LOWEST_IMPORTANCE).join(sizes, F.col("site") == F.col("of_site"))
    return low.select("site", "node", "importance", (F.col("m") >= COMMON_SHARE * F.col("pages")).alias("common"))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each page that hold text."""
    for batch in batches:
        nodes = [sorted({node for node, _, _ in Page(html).blocks}) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("site"), batch.column("digest"), pa.array(nodes, pa.list_(pa.int64()))], ["site", "digest", "nodes"])


def with_rare_branches(pages: DataFrame, rare: DataFrame) -> DataFrame:
    """``pages`` with a column ``rare``: which of the ``rare`` template branches each page has.

    Pages are told apart by site and a digest of their html, since equal ones have equal branches."""
    pages = pages.withColumn("digest", F.sha2("html", 256))
    read = pages.where("site is not null and html is not null").select("site", "digest", "html")
    nodes = read.mapInArrow(_nodes, "site string, digest string, nodes array<long>").select("site", "digest", F.explode("nodes").alias("node"))
    held = nodes.join(rare, ["site", "node"]).select("site", "digest", "node", "importance").distinct()
    held = held.groupBy("site", "digest").agg(F.collect_list(F.struct("node", "importance")).alias("rare"))
    return pages.join(held, ["site", "digest"], "left").drop("digest")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, tree in zip(batch.column("html").to_pylist(), batch.column("tree").to_pylist()):
            texts.append(Page(html or "").main_text({n["node"]: n["importance"] for n in tree or ()}))
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text and its length n_chars.

    ``pages`` has page_id, url and html; other columns are ignored, repeated rows
    and ids all stay. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by line feeds in page order. A null or
    empty page has an empty text. Pages without a site (no or odd URL) are judged by
    what their elements say alone."""
    stage = Stage(pages.sparkSession, "site-trees")
    sited = pages.select("page_id", "url", "html", site_of(F.col("url")).alias("site"))
    branches = stage.keep(template_branches(sited), "branches")
    trees = branches.where("common").groupBy(F.col("site").alias("tree_site")).agg(F.collect_list(F.struct("node", "importance")).alias("tree"))
    tree, rare = F.col("tree"), branches.where("not common")
    if not rare.isEmpty():
        sited = with_rare_branches(sited, rare)
        none = F.array().cast("array<struct<node:long,importance:double>>")
        tree = F.concat(F.coalesce("tree", none), F.coalesce("rare", none)).alias("tree")
    with_tree = sited.join(trees, F.col("site") == F.col("tree_site"), "left").select("page_id", "url", "html", tree)
    types = dict(pages.dtypes)
    return with_tree.mapInArrow(_extract, f"page_id {types['page_id']}, url string, text string, n_chars long")
