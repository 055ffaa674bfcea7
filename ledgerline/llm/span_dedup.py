"""Removal of passages that repeat across documents, found as runs of sentences.

Every run of several consecutive sentences is hashed and all hashes are joined
across the corpus.  Sentences covered by a run that occurred before are
removed, wherever the passage begins or ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.staging import read_table, stored

# A sentence ends at its mark or at a line break.
_SENTENCE = re.compile(rb"[^.!?\n]*(?:[.!?]+|\n|$)")
# Sentences over this many words are cut after each word whose hash is the least
# among ``NEIGHBOURS`` words on either side: at the same words in every copy, and
# often enough that a passage of 51 words holds three whole pieces.
LONG_SENTENCE = 10
NEIGHBOURS = 3


def sentences(text: bytes) -> list[tuple[int, int, int, int]]:
    """(start, end, words, hash) of the text's sentences, blank ones left out.

    Offsets are bytes; case and white space do not change the hash.
    """
    found = []
    for match in _SENTENCE.finditer(text):
        start, end = match.span()
        words = text[start:end].lower().split()
        if len(words) <= LONG_SENTENCE:
            if words:
                found.append((start, end, len(words), xxhash.xxh64_intdigest(b" ".join(words))))
            continue
        part, at = [], start
        marks = [xxhash.xxh32_intdigest(word) for word in words]
        for n, word in enumerate(re.finditer(rb"\S+", text[start:end])):
            part.append(word[0].lower())
            inner = NEIGHBOURS <= n < len(words) - NEIGHBOURS
            if word.end() == end - start or inner and marks[n] == min(marks[n - NEIGHBOURS : n + NEIGHBOURS + 1]):
                stop = start + word.end()
                found.append((at, stop, len(part), xxhash.xxh64_intdigest(b" ".join(part))))
                part, at = [], stop
        if part:
            found.append((at, end, len(part), xxhash.xxh64_intdigest(b" ".join(part))))
    return found


def runs(found: list[tuple[int, int, int, int]], length: int, min_words: int) -> list[tuple[int, int, int]]:
    """First sentence, last sentence and hash of every run to be compared.

    A run has ``length`` sentences, and more where they are so short that it
    would have fewer than ``min_words`` words.
    """
    words = np.cumsum([0, *[f[2] for f in found]])
    ends = np.maximum(np.arange(len(found)) + length, np.searchsorted(words, words[:-1] + min_words))
    hashes = np.array([f[3] for f in found], np.uint64).tobytes()
    return [
        (first, end - 1, xxhash.xxh64_intdigest(hashes[8 * first : 8 * end]) - (1 << 63))
        for first, end in enumerate(ends.tolist())
        if end <= len(found)
    ]


def remove_repeated_spans(docs: DataFrame, span_sentences: int = 3, min_words: int = 20) -> DataFrame:
    """``docs`` without the sentences of repeated passages, and ``removed_sentences``.

    A passage repeats if ``span_sentences`` consecutive sentences, with
    ``min_words`` words at least, occurred in a document with a smaller
    ``doc_id``, or earlier in the same one.  The first occurrence stays whole.
    All documents stay, NULL texts as NULL.  A NULL id counts as the smallest;
    rows that share an id do not repeat each other.
    """
    rows = docs.select(_order("doc_id").alias("id"), F.col("text").cast("string"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                own = {span for *_, span in runs(sentences(text or b""), span_sentences, min_words)}
                ids += [doc] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.int64())], ["id", "span"])

    found = stored(rows.mapInArrow(spans, "id long, span long"), "spans")
    repeated = found.groupBy("span").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a != b")
    later = (
        found.join(stored(repeated.select("span", "a"), "repeated_spans"), "span")
        .filter("id != a")
        .groupBy(F.col("id").alias("_id"))
        .agg(F.collect_set("span").alias("_spans"))
    )
    marked = docs.withColumn("_id", _order("doc_id")).join(later.hint("shuffle_hash"), "_id", "left").drop("_id")
    names = [*docs.columns, "removed_sentences"]
    place = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            texts, removed = columns[place].to_pylist(), []
            for row, spans in enumerate(columns.pop().to_pylist()):
                if texts[row] is None:
                    removed.append(0)
                    continue
                texts[row], count = without(texts[row], set(spans or ()), span_sentences, min_words)
                removed.append(count)
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int32())], names)

    return marked.mapInArrow(cut, T.StructType([*docs.schema.fields, T.StructField("removed_sentences", T.IntegerType())]))


def _order(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))


def without(text: str, spans: set[int], span_sentences: int, min_words: int) -> tuple[str, int]:
    """The text without its sentences in ``spans`` or in a run it had before, and their number."""
    raw = text.encode()
    found = sentences(raw)
    seen, change = set(spans), np.zeros(len(found) + 1, np.int64)
    for first, last, span in runs(found, span_sentences, min_words):
        if span in seen:
            change[first] += 1
            change[last + 1] -= 1
        seen.add(span)
    gone = np.cumsum(change)[:-1] > 0
    if not gone.any():
        return text, 0
    parts, at = [], 0
    for (start, end, *_), drop in zip(found, gone):
        if drop:
            parts.append(raw[at:start])
            at = end
    return b"".join([*parts, raw[at:]]).decode().strip(), int(gone.sum())


def span_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that occurred before."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))
