"""Main text of web pages, by wrappers induced from pages of the same host.

Each page becomes a tree of elements, and all trees of a host are aligned with
its most frequent one by simple tree matching.  A node whose text is the same
on nearly all pages belongs to the host's template; nodes that vary are slots
for content.  Regions that a page marks as navigation, adverts, forms or the
like are no content, however much they vary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table, stored

# Comments, elements without text, tags and declarations.  A tag ends at the first > outside the quotes of
# its attributes, or at the first of all where these quotes do not pair.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<open>$))|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</(?P=raw)\s*>|(?P<cut>$))"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?:(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|(?P<loose>[^>]*)>)"""
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that run on inside a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and names in class, id or role, that mark regions without article text.
OUTSIDE_TAGS = set("head nav footer aside button select menu dialog".split())
OUTSIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu "
    "modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Words that may stand beside those in a name; "has-sidebar" says nothing about the element itself.
PLAIN_NAMES = set(
    "area articles bar block box container inner item links list posts section site slot stories wrap wrapper".split()
)
TELLING_NAMES = {"has", "no", "with", "without"}
MAIN_TAGS = {"article", "main"}
# Regions that an article in them ends (a form or a named box can hold a whole page), and those it does not.
LOOSE, FIRM = 1, 2


class Node:
    """An element; neighbouring siblings with the same label and marks share one node."""

    def __init__(self, label: str, number: int, outside: int, main: bool):
        self.label, self.number, self.outside, self.main = label, number, outside, main
        self.children: list[Node] = []

    def shape(self) -> str:
        """The tree as text: every label, followed by its children in brackets."""
        written, waiting = [], [self]
        while waiting:
            part = waiting.pop()
            if isinstance(part, str):
                written.append(part)
                continue
            written.append(part.label)
            if part.children:
                written.append("(")
                waiting.append(")")
                for place, child in enumerate(reversed(part.children)):
                    waiting += [",", child] if place else [child]
        return "".join(written)


def parse(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of a page, and its blocks of text in page order."""
    root = Node("", 0, 0, False)
    stack, blocks, parts, nodes = [("", root)], [], [], 1

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1], text))
        parts.clear()

    # nothing after the last > is a tag
    at, last = 0, html.rfind(">") + 1
    for match in _MARKUP.finditer(html, 0, last):
        parts.append(html[at : match.start()])
        at = match.end() if match["open"] is match["cut"] is None else len(html)
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        if match["end"]:
            # an end tag without a start changes nothing
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if open_at:
                del stack[open_at:]
            continue
        if stack[-1][0] == tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") or stack[-1][0] == "p":
            stack.pop()
        if tag in VOID:
            continue
        parent = stack[-1][1]
        names = [re.findall(r"[^\W\d_]+", name) for found in _NAMES.findall(match["attributes"] or match["loose"] or "") for name in "".join(found).lower().split()]
        label = ".".join([tag, *[word for name in names for word in name][:1]])
        outside, main = _marks(tag, names, parent)
        last = parent.children[-1] if parent.children else None
        if last and (last.label, last.outside, last.main) == (label, outside, main):
            node = last
        else:
            node = Node(label, nodes, outside, main)
            parent.children.append(node)
            nodes += 1
        stack.append((tag, node))
    parts.append(html[at:].split("<!--")[0])
    close_block()
    return root, blocks


def _names_outside(words: list[str]) -> bool:
    """Whether a name such as "main-nav", "post-comments" or "related-posts" is that of a region without article text."""
    if OUTSIDE_NAMES.isdisjoint(words) or not TELLING_NAMES.isdisjoint(words):
        return False
    return words[-1] in OUTSIDE_NAMES or OUTSIDE_NAMES.union(PLAIN_NAMES).issuperset(words)


def _marks(tag: str, names: list[list[str]], parent: Node) -> tuple[int, bool]:
    """Whether an element is outside the article text, and whether it is in a main part."""
    named = any(_names_outside(name) for name in names)
    opens = tag in MAIN_TAGS or any("main" in name and {"main", "content"}.issuperset(name) for name in names)
    main = parent.main or opens and not named
    own = FIRM if tag in OUTSIDE_TAGS else LOOSE if named or tag == "form" or tag == "header" and not main else 0
    ended = tag in MAIN_TAGS and parent.outside == LOOSE and not parent.main
    return max(own, 0 if ended else parent.outside), main


class Tree:
    """A shape's nodes, numbered in page order from the root, 0."""

    def __init__(self, shape: str):
        self.labels, self.children = [""], [[]]
        path = [0]
        for label, mark in re.findall(r"([^(),]*)([(),]|$)", shape[1:-1] if shape.startswith("(") else shape):
            if label:
                self.children[path[-1]].append(len(self.labels))
                self.labels.append(label)
                self.children.append([])
            if mark == "(":
                path.append(self.children[path[-1]][-1])
            elif mark == ")":
                path.pop()

    def kinds(self, known: dict) -> list[int]:
        """A number for every node, the same for equal subtrees; ``known`` carries them between trees."""
        kinds = [0] * len(self.labels)
        for node in range(len(kinds) - 1, -1, -1):
            subtree = self.labels[node], tuple(kinds[child] for child in self.children[node])
            kinds[node] = known.setdefault(subtree, len(known))
        return kinds


def match_trees(a: Tree, b: Tree) -> list[tuple[int, int]]:
    """Simple tree matching: the largest set of node pairs that keeps parents and order."""
    known: dict = {}
    kinds_a, kinds_b = a.kinds(known), b.kinds(known)
    subtrees = list(known)
    # how many nodes two kinds of subtree share, and which of their children go together
    found: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    waiting = [(kinds_a[0], kinds_b[0])]
    while waiting:
        pair = waiting[-1]
        (label, left), (other, right) = subtrees[pair[0]], subtrees[pair[1]]
        if pair in found or label != other:
            found.setdefault(pair, (0, []))
            waiting.pop()
            continue
        # equal subtrees at either end go together in some largest set
        head = 0
        while head < min(len(left), len(right)) and left[head] == right[head]:
            head += 1
        tail = 0
        while tail < min(len(left), len(right)) - head and left[-1 - tail] == right[-1 - tail]:
            tail += 1
        ends = [(i, i) for i in range(head)] + [(len(left) - i, len(right) - i) for i in range(tail, 0, -1)]
        rows, columns = sorted(set(left[head : len(left) - tail])), sorted(set(right[head : len(right) - tail]))
        needed = {(x, y) for x in rows for y in columns} | {(left[i], right[j]) for i, j in ends}
        missing = [both for both in needed if both not in found]
        if missing:
            waiting += missing
            continue
        shared = np.array([[found[x, y][0] for y in columns] for x in rows], np.int64).reshape(len(rows), len(columns))
        middle = align(
            np.searchsorted(rows, left[head : len(left) - tail]), np.searchsorted(columns, right[head : len(right) - tail]), shared
        )
        together = ends[:head] + [(i + head, j + head) for i, j in middle] + ends[head:]
        found[pair] = 1 + sum(found[left[i], right[j]][0] for i, j in together), together
        waiting.pop()
    pairs, waiting = [], [(0, 0)]
    while waiting:
        x, y = waiting.pop()
        if a.labels[x] == b.labels[y]:
            pairs.append((x, y))
            waiting += [(a.children[x][i], b.children[y][j]) for i, j in found[kinds_a[x], kinds_b[y]][1]]
    return sorted(pairs)


def align(left: np.ndarray, right: np.ndarray, gain: np.ndarray) -> list[tuple[int, int]]:
    """Places of two rows that go together in order with the greatest sum of ``gain[left, right]``.

    Long rows are halved where the best sums of both halves meet, so memory
    grows with their length and not with its square.
    """
    if not len(left) or not len(right):
        return []
    if len(left) > 1 and len(left) * len(right) > 1 << 20:
        half = len(left) // 2
        first = _best_sums(left[:half], right, gain)[-1]
        second = _best_sums(left[half:][::-1], right[::-1], gain)[-1][::-1]
        cut = int((first + second).argmax())
        rest = align(left[half:], right[cut:], gain)
        return align(left[:half], right[:cut], gain) + [(i + half, j + cut) for i, j in rest]
    sums = np.array(_best_sums(left, right, gain, keep=True))
    i, j, pairs = len(left), len(right), []
    while i and j:
        if sums[i, j] == sums[i - 1, j]:
            i -= 1
        elif sums[i, j] == sums[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def _best_sums(left: np.ndarray, right: np.ndarray, gain: np.ndarray, keep: bool = False) -> list[np.ndarray]:
    """Best sums of the first places of ``left`` with each beginning of ``right``: all rows, or the last."""
    rows = [np.zeros(len(right) + 1, np.int64)]
    for kind in left:
        reached = rows[-1].copy()
        np.maximum(reached[1:], rows[-1][:-1] + gain[kind][right], out=reached[1:])
        if not keep:
            rows.clear()
        rows.append(np.maximum.accumulate(reached))
    return rows


@lru_cache(maxsize=10_000)
def _tree(shape: str) -> Tree:
    return Tree(shape)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, host, shape, slots, blocks) of all pages.

    ``slots`` has the text hash of every node with text, ``blocks`` the texts
    outside marked regions and whether they are in a marked article; both name
    nodes by their place in the shape.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_type = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string()), ("main", pa.bool_())]))
        slot_type = pa.list_(pa.struct([("node", pa.int32()), ("hash", pa.int64())]))
        for batch in batches:
            shapes, slots, texts = [], [], []
            for html in batch.column(3).to_pylist():
                root, blocks = parse(html or "")
                place, order = {}, [root]
                while order:
                    node = order.pop()
                    place[id(node)] = len(place)
                    order += reversed(node.children)
                whole: dict[int, list[str]] = {}
                for node, text in blocks:
                    whole.setdefault(place[id(node)], []).append(text)
                inside = any(node.main and not node.outside for node, _ in blocks)
                shapes.append(root.shape())
                slots.append([(n, xxhash.xxh64_intdigest("\n".join(t)) - (1 << 63)) for n, t in whole.items()])
                texts.append([(place[id(n)], t, n.main) for n, t in blocks if not n.outside and (n.main or not inside)])
            columns = [
                pa.array(shapes),
                pa.array([[{"node": n, "hash": h} for n, h in row] for row in slots], slot_type),
                pa.array([[{"node": n, "text": t, "main": m} for n, t, m in row] for row in texts], block_type),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["page_id", "url", "host", "shape", "slots", "blocks"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z]+://([^/?#:]*)", 1))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), F.col("html").cast("string"))
    return rows.mapInArrow(
        run,
        "page_id long, url string, host string, shape string, slots array<struct<node:int,hash:long>>, "
        "blocks array<struct<node:int,text:string,main:boolean>>",
    )


def induce_wrappers(parsed: DataFrame, common: float, constant: float) -> DataFrame:
    """Rows (host, shape, template): the template nodes of every shape of a host."""
    # copies of a page say nothing about what varies
    pages = parsed.filter("host != ''").select("host", "shape", "slots").distinct()
    shapes = pages.groupBy("host", "shape").count()
    hosts = shapes.groupBy("host").agg(F.max(F.struct("count", "shape")).alias("most"), F.sum("count").alias("all"))
    pairs = shapes.join(hosts, "host").select("host", "shape", F.col("most.shape").alias("reference"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape, reference = (batch.column(i).to_pylist() for i in (1, 2))
            matched = [[{"node": n, "slot": s} for n, s in match_trees(_tree(a), _tree(b))] for a, b in zip(shape, reference)]
            kind = pa.list_(pa.struct([("node", pa.int32()), ("slot", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(matched, kind)], ["host", "shape", "matched"])

    aligned = stored(pairs.mapInArrow(align, "host string, shape string, matched array<struct<node:int,slot:int>>"), "aligned")
    nodes = aligned.select("host", "shape", F.explode("matched").alias("m")).select("host", "shape", "m.*")
    texts = pages.select("host", "shape", F.explode("slots").alias("s")).groupBy("host", "shape", "s.node", "s.hash").count()
    filled = texts.join(nodes, ["host", "shape", "node"]).groupBy("host", "slot", "hash").agg(F.sum("count").alias("n"))
    fixed = (
        filled.groupBy("host", "slot")
        .agg(F.sum("n").alias("pages"), F.max("n").alias("same"))
        .join(hosts.select("host", "all"), "host")
        .filter((F.col("pages") > 1) & (F.col("pages") >= common * F.col("all")) & (F.col("same") >= constant * F.col("pages")))
    )
    return nodes.join(fixed, ["host", "slot"]).groupBy("host", "shape").agg(F.collect_set("node").alias("template"))


def extract_text(pages: DataFrame, common: float = 0.1, constant: float = 0.9) -> DataFrame:
    """One row per page: page_id, url, ``text`` and ``n_chars``.

    The text is that of the page's article or main part if it marks one,
    without marked regions inside.  Else it is that of the whole page, without
    marked regions and without the host's template: nodes found on a share of
    ``common`` of its pages, two at least, with the same text on a share of
    ``constant`` of these.  Blocks are joined by line breaks.  NULL and empty
    pages give an empty text; pages without a host have no template.
    """
    parsed = stored(parse_pages(pages), "parsed_pages")
    wrappers = stored(induce_wrappers(parsed, common, constant), "wrappers")
    content = F.filter("blocks", lambda b: b["main"] | F.coalesce(~F.array_contains("template", b["node"]), F.lit(True)))
    text = F.array_join(F.transform(content, lambda b: b["text"]), "\n")
    return (
        parsed.join(wrappers, ["host", "shape"], "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
