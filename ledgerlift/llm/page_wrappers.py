"""Main text of web pages, with wrappers inferred for every host.

A page is read once, as a stream of text blocks in containers. Pages of a host that have the
same outer containers share a layout. The streams of some pages of a layout are aligned one
after the other into a union-free regular expression, the layout's wrapper: neighbours of the
same structure fold into a repeated group, parts that only some pages have become optional
groups, and text that differs becomes a slot.

Text counts as constant if nearly all pages of the layout have it in the same kind of place;
all pages are counted, not only the aligned ones. The wrapper then tells whose text it is.
Constant text between slots of one container, or a heading right before a slot, belongs to
the articles, like a subheading that every article has. Other constant text is the host's
template and goes, inside an article as well. Tags and class names that mark menus, adverts
and the like are a further check.
"""

from __future__ import annotations

import html
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.batches import in_small_batches
from ledgerlift.session import ensure_checkpoint_dir
from ledgerlift.sources.tables import read_table

ALIGNED_PAGES = 12
MIN_PAGES = 3
CONSTANT_SHARE = 0.9
LAYOUT_DEPTH = 2
MAX_UNIT = 8
# Comments, declarations, and elements whose content is not markup; unclosed they run to the end.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|textarea|title|iframe|noscript|template)(?=[\s/>])[^>]*(?:\Z|>.*?(?:</\1\s*>|\Z))", re.S | re.I)
# A tag ends before the next one starts, so that markup without an end is passed over once.
TAG = re.compile(r"""<(/?)([a-z][^\s/><]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LEAVES = HEADINGS | frozenset("p li dt dd td th tr pre hr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd td th tr option".split())
OUTSIDE_TEXT = frozenset("nav footer aside form dialog menu button select object svg math canvas audio video".split())
CONTENT = frozenset("article main".split())
# Words in class, id or role that mark menus, notices, adverts, comments and other page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
# Whole names that mark furniture inside an article, besides the single words above. Names that
# only contain such a word, like share-price, can belong to the article's own text.
FURNITURE_NAMES = FURNITURE | frozenset(
    "ad-container ad-slot ad-unit ad-wrapper comment-list comments-area cookie-banner cookie-notice newsletter-signup "
    "related-articles related-content related-links related-posts related-stories share-bar share-buttons share-links "
    "sharing-buttons social-buttons social-icons social-links social-share".split())


@dataclass
class Block:
    """A piece of text: its kind of container, and whether it is a heading or can be main text."""
    path: int
    text: str
    heading: bool
    in_content: bool
    furniture: bool


@dataclass
class _Open:
    name: str
    path: int
    outer: int
    depth: int
    content: bool
    furniture: bool


PAGE = _Open("", 0, 0, 0, False, False)


def _hash(*parts: object) -> int:
    """Signed 64-bit hash of numbers and a text."""
    return int.from_bytes(xxhash.xxh3_64_digest("\0".join(map(str, parts)).encode("utf-8", "replace")), "big", signed=True)


def _entered(name: str, attributes: str, outer: _Open) -> _Open:
    """State inside a newly opened element. An article or main element is content even in
    an element whose class only mentions a sidebar or the like. Within it only whole names
    mark furniture; the host's template tells the rest."""
    names = {n for _, value in NAMES.findall(attributes) for n in value.strip("\"'").lower().split()}
    words = {w for n in names for w in re.split(r"[^a-z]+", n) if w}
    content, furniture = outer.content, outer.furniture
    listed = names & FURNITURE_NAMES if content or name in CONTENT else words & FURNITURE
    marked = name in OUTSIDE_TEXT or (name == "header" or "header" in words) and not content
    if name in ("html", "body") or name in LEAVES:
        path, edge, depth = outer.path, outer.outer, outer.depth
    else:
        path, depth = _hash(outer.path, name, *sorted(words)), outer.depth + 1
        edge = path if depth <= LAYOUT_DEPTH else outer.outer
    if name not in ("html", "body") and (marked or listed):
        furniture = True
    elif name in CONTENT:
        content, furniture = True, furniture and (content or outer.name in OUTSIDE_TEXT)
    return _Open(name, path, edge, depth, content, furniture)


def read_blocks(page: str | None) -> tuple[int, list[Block]]:
    """A page's layout, as a hash of its outer containers, and its text blocks in order.

    Character references are decoded and white space is reduced to single spaces. Tags
    that are never closed end with the element around them.
    """
    source = HIDDEN.sub(" ", page or "")
    blocks, stack, text, at, inside, edges = [], [PAGE], [], 0, Counter(), set()

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            top = stack[-1]
            edges.add(top.outer)
            blocks.append(Block(top.path, words, top.name in HEADINGS, top.content, top.furniture))
    for tag in TAG.finditer(source):
        text.append(source[at:tag.start()])
        at = tag.end()
        closing, name = tag[1], tag[2].lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        flush()
        if closing:
            while inside[name]:
                last = stack.pop().name
                inside[last] -= 1
                if last == name:
                    break
        elif name not in VOID:
            if name in LEAVES and stack[-1].name in CLOSED_BY_NEXT and stack[-1].name in (name, "p"):
                inside[stack.pop().name] -= 1
            stack.append(_entered(name, tag[3], stack[-1]))
            inside[name] += 1
    text.append(source[at:])
    flush()
    return _hash(*sorted(edges)), blocks


# A wrapper is a list of nodes: ("text", place, constant or None for a slot) or
# ("+" or "?", nodes) for a repeated or optional group.
def _shape(node: tuple) -> tuple:
    return (node[0], node[1]) if node[0] == "text" else (node[0], tuple(map(_shape, node[1])))


def _merge(a: tuple, b: tuple) -> tuple:
    """One node for two of the same shape: text that differs becomes a slot."""
    if a[0] == "text":
        return a if a[2] == b[2] else (*a[:2], None)
    return a[0], [_merge(x, y) for x, y in zip(a[1], b[1])]


def fold_repeats(nodes: list[tuple]) -> list[tuple]:
    """Fold neighbouring runs of the same shape into repeated groups, short runs first."""
    for size in range(1, MAX_UNIT + 1):
        shapes, folded, at = [_shape(n) for n in nodes], [], 0
        while at < len(nodes):
            end, unit = at + size, nodes[at:at + size]
            while shapes[end:end + size] == shapes[at:at + size] and len(unit) == size:
                unit = [_merge(x, y) for x, y in zip(unit, nodes[end:end + size])]
                end += size
            if end > at + size:
                folded.append(unit[0] if size == 1 and unit[0][0] == "+" else ("+", unit))
                at = end
            else:
                folded.append(nodes[at])
                at += 1
        nodes = folded
    return nodes


def align(wrapper: list[tuple], page: list[tuple]) -> list[tuple]:
    """Generalise ``wrapper`` so that it also describes ``page``: parts found in only one
    of them become optional."""
    plain = [n[1][0] if n[0] == "?" and len(n[1]) == 1 else n for n in wrapper]
    result = []
    matcher = SequenceMatcher(None, [_shape(n) for n in plain], [_shape(n) for n in page], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            for old, known, new in zip(wrapper[a:b], plain[a:b], page[c:d]):
                merged = _merge(known, new)
                result.append(merged if old is known else ("?", [merged]))
        else:
            result += [n if n[0] == "?" else ("?", [n]) for n in [*wrapper[a:b], *page[c:d]]]
    return result


def infer_wrapper(streams: list[list[dict]], constant: set[int]) -> list[tuple]:
    """The union-free expression that describes the given pages of one layout.

    A block is given by its ``path``, ``heading`` and ``place``, which is a hash of path and
    text. Those in ``constant`` anchor the alignment: they never fold into repeated groups.
    """
    read = [fold_repeats([("text", (b["path"], b["heading"], b["place"] if b["place"] in constant else None), b["place"])
                          for b in stream]) for stream in streams]
    wrapper = read[0] if read else []
    for stream in read[1:]:
        wrapper = align(wrapper, stream)
    return wrapper


def _leaves(nodes: list[tuple]) -> Iterator[tuple]:
    for node in nodes:
        if node[0] == "text":
            yield node[1]
        else:
            yield from _leaves(node[1])


def template_places(wrapper: list[tuple]) -> set[int]:
    """Constant places of ``wrapper`` that are the host's template, not the articles' own text."""
    leaves = list(_leaves(wrapper))
    first, last = {}, {}
    for at, (path, _, place) in enumerate(leaves):
        if place is None:
            first.setdefault(path, at)
            last[path] = at
    found = set()
    for at, (path, heading, place) in enumerate(leaves):
        between = first.get(path, at) < at < last.get(path, at)
        heads = heading and at + 1 < len(leaves) and leaves[at + 1][0] == path and leaves[at + 1][2] is None
        if place is not None and not between and not heads:
            found.add(place)
    return found


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, host, print, layout, blocks)`` per row of ``pages``, furniture left out.

    ``print`` is a hash of the page. ``host`` is NULL where the URL names none.
    """
    block = pa.struct([("path", pa.int64()), ("place", pa.int64()), ("heading", pa.bool_()), ("inside", pa.bool_()),
                       ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [read_blocks(page.as_py()) for page in batch.column(4)]
            kept = [[b for b in blocks if not b.furniture] for _, blocks in read]
            flat = [b for blocks in kept for b in blocks]
            columns = [[b.path for b in flat], [_hash(b.path, b.text) for b in flat], [b.heading for b in flat],
                       [b.in_content for b in flat], [b.text for b in flat]]
            rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, block)], fields=list(block))
            ends = pa.array([0, *accumulate(map(len, kept))], pa.int32())
            yield pa.record_batch([*batch.columns[:4], pa.array([layout for layout, _ in read], pa.int64()),
                                   pa.ListArray.from_arrays(ends, rows)],
                                  names=["page_id", "url", "host", "print", "layout", "blocks"])
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return in_small_batches(pages).select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.nullif(host, F.lit("")).alias("host"),
        F.xxhash64("html").alias("print"), "html").mapInArrow(
        run, "page_id bigint, url string, host string, print bigint, layout bigint, "
             "blocks array<struct<path bigint, place bigint, heading boolean, inside boolean, text string>>")


def layout_templates(parsed: DataFrame, aligned_pages: int = ALIGNED_PAGES) -> DataFrame:
    """``(host, layout, template)`` for every layout with at least ``MIN_PAGES`` different pages.

    Constant text is counted over all pages of the layout; copies of a page count once. The
    wrapper is aligned from up to ``aligned_pages`` of them, each the one with the lowest of
    a different hash. Counts and minima are combined map-side, so a host with a large share
    of the pages never gathers in one task.
    """
    key = ["host", "layout"]
    pages = parsed.filter("host is not null and size(blocks) > 0")
    stream = F.transform("blocks", lambda b: F.struct(b["path"].alias("path"), b["heading"].alias("heading"),
                                                      b["place"].alias("place")))
    picks = [F.min_by("stream", F.xxhash64("print", F.lit(k))).alias(f"page{k}") for k in range(aligned_pages)]
    sizes = pages.groupBy(*key, "print").agg(F.lit(1).alias("one")).groupBy(*key).agg(
        F.count("one").alias("n_pages")).filter(F.col("n_pages") >= MIN_PAGES)
    samples = pages.select(*key, "print", stream.alias("stream")).groupBy(*key).agg(*picks).select(
        *key, F.array_distinct(F.array(*[f"page{k}" for k in range(aligned_pages)])).alias("pages"))
    constant = pages.select(*key, "print", F.explode("blocks.place").alias("place")).distinct().groupBy(
        *key, "place").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_PAGES).join(sizes, key).filter(
        F.col("n") >= CONSTANT_SHARE * F.col("n_pages")).groupBy(*key).agg(F.collect_list("place").alias("constant"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(template_places(infer_wrapper(pages.as_py(), set(places.as_py()))))
                     for pages, places in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], names=[*key, "template"])
    return samples.join(constant, key).select(*key, "pages", "constant").mapInArrow(
        run, "host string, layout bigint, template array<bigint>").filter(F.size("template") > 0)


def extract_pages(pages: DataFrame, aligned_pages: int = ALIGNED_PAGES) -> DataFrame:
    """``(page_id, url, text)`` per row of ``pages``, from the whole ``html``.

    The text is made of the blocks outside the template, in order and with an empty line
    between them; text beside an article or main element does not count. An article of which
    nothing would be left is the same on all pages of its layout; it stays whole.
    A NULL or empty page has an empty text. Pages without a host in their URL, or of layouts
    with few pages, are read without a template. Repeated rows each give a row.
    """
    spark = pages.sparkSession
    # Both are written once: pages are parsed a single time, and Spark knows the size of the
    # templates and broadcasts them only if they are small.
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/pages-{uuid.uuid4().hex}"
    parsed_pages(pages).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    layout_templates(parsed, aligned_pages).write.parquet(f"{folder}/templates")
    inside = F.filter("blocks", lambda b: b["inside"])
    own = F.filter(F.when(F.size("article") > 0, F.col("article")).otherwise(F.col("blocks")),
                   lambda b: ~F.array_contains(F.coalesce("template", F.array().cast("array<bigint>")), b["place"]))
    return parsed.join(spark.read.parquet(f"{folder}/templates"), ["host", "layout"], "left").withColumn(
        "article", inside).withColumn("own", own).select(
        "page_id", "url", F.array_join(F.when(F.size("own") > 0, F.col("own.text")).otherwise(F.col("article.text")),
                                       "\n\n").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_pages(read_table(spark, root, "pages", ["page_id", "url", "html"])).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
