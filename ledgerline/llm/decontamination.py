"""Finds and removes training documents that contain benchmark items.

The benchmark becomes a BM25 inverted index, and every training passage is a
query against it.  Weights are scaled so that an item's own text scores 1;
retrieval returns all items at or above a threshold and, as in block-max WAND,
only visits blocks of postings whose maxima can add up to it.  What is
retrieved must then contain the item: its question and its answer where both are
given, else the text as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table, stored

K1, B = 1.2, 0.75
POSTING_BLOCK = 16
# Text of the items in one index; it takes about fifteen times this in memory.
INDEX_BYTES = 8 * 2**20
LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

# ASCII letters in lower case, digits and the bytes of other scripts as they are, the rest as blanks
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | bytes | None) -> list[bytes]:
    """The words of a text, without punctuation and ASCII capitals."""
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(_FOLD).split()


def shingles(words: list[int], size: int) -> set[tuple[int, ...]]:
    """Runs of ``size`` words; the whole sequence if it is shorter."""
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class Index:
    """Inverted index of benchmark items with block maxima.

    ``items``: (item_id, question words, answer words, {term: weight}), the
    weights of an item summing to 1.
    """

    def __init__(self, items: list[tuple[int, list[bytes], list[bytes], dict[bytes, float]]]):
        self.longest = max(len(q) + len(a) for _, q, a, _ in items)
        self.terms = {t: n for n, t in enumerate(sorted({t for _, q, a, weights in items for t in (*q, *a, *weights)}))}
        # items keep the numbers of their words only
        self.items = [
            (item_id, *(np.array([self.terms[w] for w in part], np.int32) for part in (question, answer)))
            for item_id, question, answer, _ in items
        ]
        rows = sorted((self.terms[t], n, w) for n, (*_, weights) in enumerate(items) for t, w in weights.items())
        term, self.item, self.weight = (np.array(column) for column in zip(*rows))
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        # per term, the blocks of items that have it and its largest weight in each
        block = self.item // POSTING_BLOCK
        starts = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])])
        self.block, self.maximum = block[starts], np.maximum.reduceat(self.weight, starts)
        self.first_block = np.searchsorted(term[starts], np.arange(len(self.terms) + 1))

    def search(self, words: set[bytes], threshold: float) -> dict[int, float]:
        """All items whose shared terms weigh at least ``threshold``, with that weight."""
        terms = np.array([self.terms[w] for w in words if w in self.terms], np.int64)
        at = _ranges(self.first_block, terms)
        live = np.bincount(self.block[at], self.maximum[at]) >= threshold - 1e-9
        if not live.any():
            return {}
        at = _ranges(self.first, terms)
        at = at[live[self.item[at] // POSTING_BLOCK]]
        scores = np.bincount(self.item[at], self.weight[at])
        return {int(n): float(scores[n]) for n in np.flatnonzero(scores >= threshold - 1e-9)}

    def leaks(self, text: str | bytes | None, threshold: float, overlap: float, size: int) -> list[tuple[int, float, float, float]]:
        """(item_id, score, question overlap, answer overlap) of the items in ``text``.

        A passage spans four times the longest item and moves by three, so
        that every item lies whole in one.  A passage holds no more terms than
        its document, so documents without candidates are done at once.
        """
        words = words_of(text)
        if not self.search(set(words), threshold):
            return []
        best: dict[int, tuple[float, float, float]] = {}
        for start in range(0, max(1, len(words) - self.longest), 3 * self.longest):
            passage = words[start : start + 4 * self.longest]
            candidates = self.search(set(passage), threshold)
            numbers = [self.terms.get(w, -1) for w in passage] if candidates else []
            runs: dict[int, set] = {}
            for number, score in candidates.items():
                item_id, question, answer = self.items[number]
                found = [_contained(part.tolist(), numbers, runs, size) for part in (question, answer)]
                if min(found) >= overlap:
                    best[item_id] = max(best.get(item_id, (0.0, 0.0, 0.0)), (score, *found))
        return [(item_id, *values) for item_id, values in best.items()]


def _ranges(first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions ``first[r]`` up to ``first[r + 1]`` of every row r, one after another."""
    sizes = first[rows + 1] - first[rows]
    return np.repeat(first[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _contained(part: list[int], passage: list[int], runs: dict[int, set], size: int) -> float:
    """Share of the word runs of ``part`` that ``passage`` has; 1 for an empty part."""
    if not part:
        return 1.0
    size = min(size, len(part))
    if size not in runs:
        runs[size] = shingles(passage, size)
    wanted = shingles(part, size)
    return len(wanted & runs[size]) / len(wanted)


def build_indexes(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> tuple[int, Iterator[Index]]:
    """The number of indexes over all items, and these one by one, each with about ``INDEX_BYTES`` of text at most.

    Term statistics cover the whole benchmark, whatever the number of indexes.
    An item without an answer is compared as a whole, as one question.
    """
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    texts = benchmark.select(
        F.col(id_col).cast("long").alias("item_id"), F.col(text_col).cast("string").alias("text"), answer.alias("answer")
    ).distinct()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                parts = words_of(row["text"]), words_of(row["answer"])
                if any(parts):
                    counts = Counter(parts[0] + parts[1])
                    rows.append((row["item_id"], *parts, list(counts), list(counts.values())))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), *[pa.list_(pa.binary())] * 3, pa.list_(pa.int64())]
            names = ["item_id", "question", "answer", "terms", "counts"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "item_id long, question array<binary>, answer array<binary>, terms array<binary>, counts array<long>"
    items = stored(texts.mapInArrow(split, schema), "benchmark_items").withColumn(
        "length", F.size("question") + F.size("answer")
    )
    n, mean, size = items.agg(
        F.count("*"), F.avg("length"), F.sum(F.aggregate(F.concat("question", "answer"), F.lit(0), lambda n, w: n + F.length(w)))
    ).first()
    if not n:
        return 0, iter(())
    term = items.select(
        "item_id", "question", "answer", "length", F.explode(F.arrays_zip("terms", "counts")).alias("t")
    ).select("item_id", "question", "answer", "length", F.col("t.terms").alias("term"), F.col("t.counts").alias("tf"))
    frequency = term.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / mean))
    weighted = stored(
        term.join(frequency, "term")
        .groupBy("item_id", "question", "answer")
        .agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("weights")),
        "benchmark_weights",
    )
    parts = -(-size // INDEX_BYTES)
    part = F.pmod(F.xxhash64("item_id", "question"), F.lit(parts))

    def build() -> Iterator[Index]:
        for number in range(parts):
            rows = []
            for item_id, question, reply, weights in weighted.filter(part == number).toLocalIterator():
                total = sum(w for _, w in weights)
                parts_of = [[bytes(w) for w in words] for words in (question, reply)]
                rows.append((item_id, *parts_of, {bytes(t): w / total for t, w in weights}))
            if rows:
                yield Index(rows)

    return parts, build()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    overlap: float = 0.8,
    shingle_words: int = 5,
    answer_col: str | None = None,
) -> DataFrame:
    """One row per document and benchmark item that the document contains.

    ``score`` is the BM25 weight of the shared terms, 1 for a whole item;
    the overlaps are the shares of the question's and the answer's word runs
    found in the passage, 1 for an answer that is not given.  NULL and empty texts contain nothing; repeated
    documents are each reported; an empty benchmark gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], LEAK_SCHEMA)
    parts, indexes = build_indexes(benchmark, "item_id", "text", answer_col)
    for index in indexes:
        shared = spark.sparkContext.broadcast(index)
        del index

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (doc, *leak)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())
                    for leak in shared.value.leaks(text, threshold, overlap, shingle_words)
                ]
                if hits:
                    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                    yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*hits))))

        leaks = rows.mapInArrow(search, LEAK_SCHEMA)
        if parts > 1:
            # searched at once, so that one index is held at a time
            leaks = stored(leaks, "leaks")
            shared.destroy()
        found = found.union(leaks)
    return found


def remove_leaking(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """``docs``, all columns, without the documents that contain a benchmark item.

    One index filters the documents where they are read, without a shuffle.
    A benchmark of several indexes is searched index by index, and the leaking
    documents are then left out together.
    """
    spark = docs.sparkSession
    parts, indexes = build_indexes(benchmark, "item_id", "text", None)
    if parts > 1:
        key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        keyed = docs.select(key.alias("doc_id"), "text")
        leaking = find_leaks(keyed, benchmark, threshold, overlap, shingle_words).select(F.col("doc_id").alias("_leak")).distinct()
        return docs.join(leaking, key == F.col("_leak"), "left_anti")
    for index in indexes:
        shared = spark.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
                clean = [not shared.value.leaks(t, threshold, overlap, shingle_words) for t in texts]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a training document contains."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
