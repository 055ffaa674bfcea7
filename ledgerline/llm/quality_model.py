"""Text quality from supervised subword embeddings.

Words, neighbouring words and character trigrams are hashed to learned
vectors; a document is their average, and a softmax layer turns it into the
probability of each label.  Stochastic gradient descent trains both on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table

BITS = 17
DIMENSIONS = 8
# Texts are hashed in blocks of this many bytes, which bounds memory.
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK, _BASE)], dtype=np.uint64)
_UNDONE = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK, np.uint64(pow(int(_BASE), -1, 1 << 64)))], dtype=np.uint64)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def features(block: bytes) -> np.ndarray:
    """Bucket numbers of a text's character trigrams, words and word pairs.

    Case and marks count, since they tell prose from noise.  The pair of a
    word with itself always falls into bucket 0.
    """
    raw = np.frombuffer(block, np.uint8)
    if not len(raw):
        return np.zeros(0, np.int64)
    wide = np.r_[np.uint64(32), raw.astype(np.uint64), np.uint64(32)]
    grams = (wide[:-2] * np.uint64(65536) + wide[1:-1] * np.uint64(256) + wide[2:] + np.uint64(1)) * _BASE
    edges = np.flatnonzero(np.diff(np.r_[True, _BLANK[raw], True]))
    starts, ends = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum((raw + np.uint64(1)) * _POWERS[: len(raw)], dtype=np.uint64)]
    words = (sums[ends] - sums[starts]) * _UNDONE[starts] * _BASE
    shift = np.uint64(64 - BITS)
    return np.concatenate([grams >> shift, words >> shift, (words[1:] ^ words[:-1]) >> shift]).astype(np.int64)


def blocks(text: bytes | None) -> Iterator[np.ndarray]:
    """Features of a text, block by block."""
    for start in range(0, len(text or b""), BLOCK):
        yield features(text[start : start + BLOCK])


def train(texts: list[bytes], labels: list[int], epochs: int = 8, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weight of every bucket and bias: the log-odds of label 1 are their mean weight plus the bias.

    The embeddings only act through the softmax layer's two outputs, so scoring
    needs one number per bucket: its vector times the difference of the outputs.
    """
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-0.5, 0.5, (1 << BITS, DIMENSIONS)) / DIMENSIONS
    output, bias = rng.normal(0, 0.5, (2, DIMENSIONS)), np.zeros(2)
    rows = []
    for text, label in zip(texts, labels):
        found = np.concatenate([*blocks(text), np.zeros(0, np.int64)])
        buckets, counts = np.unique(found, return_counts=True)
        rows.append((buckets, counts / max(1, len(found)), int(label)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for n in rng.permutation(len(rows)):
            buckets, share, label = rows[n]
            average = share @ vectors[buckets]
            scores = output @ average + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = error @ output
            bias -= 0.05 * step * error
            output -= 0.5 * step * np.outer(error, average)
            if len(buckets):
                # the step is scaled by the text's feature norm, so long texts teach as much as short ones
                vectors[buckets] -= step * np.outer(share / (share @ share), back)
    return (vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0])


def held_out(id_col: str) -> Column:
    """Whether a document is kept away from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000, sample_chars: int = 20_000, threshold: float = 0.3
) -> DataFrame:
    """One row per document: ``held_out``, ``score`` and ``predicted``.

    Trains on at most ``sample_rows`` labelled documents of at most
    ``sample_chars`` characters, none of them held out; scores every document's
    whole text.  The text alone decides the score.  NULL and empty texts get
    the score of the bias, and without labels every score is 0.5.  Rows that
    repeat an id are each scored.
    """
    spark = docs.sparkSession
    labelled = labels.filter(F.col("quality").isin(0, 1) & ~held_out("doc_id")).select("doc_id", "quality")
    chosen = labelled.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string")).filter(F.length("text") <= sample_chars)
    # the sample has at most sample_rows ids, which may repeat
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "quality").orderBy(F.xxhash64("text"))
    sample = sample.limit(sample_rows).collect()
    model = train([r.text.encode() for r in sample], [r.quality for r in sample]) if sample else (np.zeros(1 << BITS), 0.0)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            odds = []
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                total, n = 0.0, 0
                for found in blocks(text):
                    total, n = total + float(weights[found].sum(dtype=np.float64)), n + len(found)
                odds.append(total / max(1, n) + bias)
            scores = 1 / (1 + np.exp(-np.array(odds)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out("doc_id").alias("held_out"), F.col("text").cast("string"))
    scored = rows.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
