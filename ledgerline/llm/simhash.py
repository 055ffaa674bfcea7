"""Near-duplicate documents by SimHash fingerprints linked through BK-trees.

A document's 64-bit fingerprint is a majority vote over the hashes of its word
shingles; near copies differ in few bits.  Distinct fingerprints are dealt
into shards so that any two within the radius meet in at least one shard
(pigeonhole over blocks of bits).  Each shard builds a BK-tree, whose children
are keyed by their Hamming distance to the parent, and walks only the edges a
match can lie on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import read_table, stored

HASH_SEED = 42


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    blocks: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  NULL,
    empty and blank texts have fingerprint zero and link like any other.
    Repeated ids keep their rows; other columns are ignored.  ``blocks`` (more
    than ``max_bits``) sets how finely shards are cut.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc").alias("first_doc")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits, blocks))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first_doc"
    )
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        F.col("doc").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (doc, fp): the fingerprint of every document as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts)
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(compute, "doc long, fp long")


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority vote, bit by bit, over the hashes of the text's word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for lo in range(0, n, 65536):  # bounds memory for very long texts
        part = [digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts[lo : lo + 65536], ends[lo : lo + 65536])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprint_links(distinct: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints linked within ``max_bits``.

    With the bits cut into ``blocks`` blocks, two fingerprints within
    ``max_bits`` agree on at least ``blocks - max_bits`` whole blocks, so one
    shard per choice of that many blocks finds every link.  A shard returns a
    star for each of its connected groups instead of all pairs.
    """
    if blocks <= max_bits:
        raise ValueError("blocks must exceed max_bits")
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:])]
    shards = []
    for number, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        shards.append(F.xxhash64(F.lit(number), F.col("fp").bitwiseAND(F.lit(signed))))
    keyed = distinct.select("fp", F.explode(F.array(*shards)).alias("shard"))
    n = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = keyed.repartition(n, "shard").sortWithinPartitions("shard")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _whole_shards(batches):
            pairs = [pair for group in members for pair in linked_stars(group, max_bits)]
            if pairs:
                a, b = zip(*pairs)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return sharded.mapInArrow(link, "a long, b long")


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Shards with two members or more, from rows sorted by shard, batch by batch."""
    pending: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        fp, shard = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(fp):
            continue
        if pending and shard[-1] == pending[-1][1][-1]:
            pending.append((fp, shard))  # the open shard goes on
            continue
        last = int(np.searchsorted(shard == shard[-1], True))
        pending.append((fp[:last], shard[:last]))
        yield _split(pending)
        pending = [(fp[last:], shard[last:])]
    if pending:
        yield _split(pending)


def _split(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    fp, shard = (np.concatenate(x) for x in zip(*parts))
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(fp) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(fp)])
    return [fp[s : s + n] for s, n in zip(starts[sizes > 1], sizes[sizes > 1])]


class BKTree:
    """Codes in a tree whose children are keyed by Hamming distance to the parent."""

    def __init__(self, codes: list[int]):
        # node: code, children by distance, codes alive in its subtree, alive itself
        self.root = [codes[0], {}, 1, True]
        for code in codes[1:]:
            node = self.root
            while True:
                node[2] += 1
                d = (code ^ node[0]).bit_count()
                child = node[1].get(d)
                if child is None:
                    node[1][d] = [code, {}, 1, True]
                    break
                node = child

    def take_within(self, code: int, radius: int) -> list[int]:
        """Remove and return the codes within ``radius`` of ``code``."""
        found: list[int] = []
        self._take(self.root, code, radius, found)
        return found

    def _take(self, root: list, code: int, radius: int, found: list[int]) -> None:
        path, stack = [], [root]
        while stack:
            node = stack.pop()
            if not node[2]:
                continue
            d = (code ^ node[0]).bit_count()
            path.append(node)
            if node[3] and d <= radius:
                node[3] = False
                found.append(node[0])
            children = node[1]
            for edge in range(max(0, d - radius), d + radius + 1):
                if edge in children:
                    stack.append(children[edge])
        for node in reversed(path):  # children come after their parents
            node[2] = node[3] + sum(child[2] for child in node[1].values())


def linked_stars(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges from the first code of each connected group to its other codes."""
    if len(codes) == 2:
        a, b = codes.tolist()
        return [(a, b)] if ((a ^ b) & (2**64 - 1)).bit_count() <= radius else []
    unsigned = codes.view(np.uint64).tolist()
    signed = dict(zip(unsigned, codes.tolist()))
    tree, edges = BKTree(unsigned), []
    for start in unsigned:
        queue = tree.take_within(start, 0)
        while queue:
            near = tree.take_within(queue.pop(), radius)
            edges += [(signed[start], signed[code]) for code in near]
            queue += near
    return edges


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs``, all columns, with only the smallest id of every near-duplicate class.

    Rows without an id stay, and so do rows that repeat an id that stays.
    """
    classes = near_duplicates(docs, shingle_words, max_bits)
    copies = stored(classes.filter("doc_id != component_id").select(F.col("doc_id").alias("_copy")), "copies")
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
