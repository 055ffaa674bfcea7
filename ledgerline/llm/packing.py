"""Batches of similar length for training, with as little padding as possible.

Sequences are padded to the upper boundary of their length bucket.  Dynamic
programming over the histogram of all sequence lengths chooses the boundaries
that add the fewest padding tokens; batches with a fixed budget of padded
tokens form inside each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.staging import read_table, stored
from ledgerline.llm.tokens import count_tokens, default_vocabulary, encoding

# Batches are numbered within slices of about this many sequences, so that a
# bucket with most of the corpus is still numbered by many tasks.
SLICE_ROWS = 50_000


def pack(
    docs: DataFrame,
    max_tokens: int = 2048,
    batch_tokens: int = 65_536,
    buckets: int = 16,
    rank_file: str | None = None,
) -> DataFrame:
    """One row per sequence of every document, with its bucket and batch.

    A document is its tokens and one end-of-text token, cut into sequences of
    at most ``max_tokens``: NULL and empty texts are one sequence of one token.
    ``first_token`` says where the sequence begins in its document,
    ``padded_tokens`` is the length its batch is padded to, and no batch has
    more than ``batch_tokens`` padded tokens (one sequence at least).  Ids may
    repeat; other columns are ignored.
    """
    counted = stored(document_lengths(docs, rank_file or default_vocabulary()), "token_counts")
    first = F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(max_tokens)))
    sequences = counted.select("doc_id", "tokens", first.alias("first_token")).select(
        "doc_id", "first_token", F.least(F.col("tokens") - F.col("first_token"), F.lit(max_tokens)).alias("n_tokens")
    )
    # at most one row per possible length
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    lengths = length_table(histogram, buckets, batch_tokens)
    plan = docs.sparkSession.createDataFrame(
        lengths, "n_tokens int, padded_tokens int, batch_rows int, slices int"
    )
    order = F.xxhash64("doc_id", "first_token")
    place = Window.partitionBy("padded_tokens", "slice").orderBy("mixed", "doc_id", "first_token")
    return (
        sequences.join(F.broadcast(plan), "n_tokens")
        .withColumn("mixed", order)
        .withColumn("slice", F.pmod("mixed", "slices"))
        .withColumn("place", F.row_number().over(place) - 1)
        .select(
            "doc_id",
            "first_token",
            "n_tokens",
            "padded_tokens",
            F.concat_ws("-", "padded_tokens", "slice", F.floor(F.col("place") / F.col("batch_rows"))).alias("batch_id"),
            (F.col("place") % F.col("batch_rows")).alias("batch_row"),
        )
    )


def document_lengths(docs: DataFrame, rank_file: str) -> DataFrame:
    """Rows (doc_id, tokens): the length of every document with its end-of-text token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(rank_file)
        for batch in batches:
            counts = [count_tokens(tokenizer, text or "") + 1 for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int32())], ["doc_id", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, tokens int")


def length_table(histogram: dict[int, int], buckets: int, batch_tokens: int) -> list[tuple[int, int, int, int]]:
    """For each length: its padded length, sequences in a batch, and slices of its bucket."""
    table, low = [], 0
    for high in bucket_boundaries(histogram, buckets):
        inside = [n for n in histogram if low < n <= high]
        slices = -(-sum(histogram[n] for n in inside) // SLICE_ROWS)
        table += [(n, high, max(1, batch_tokens // high), slices) for n in inside]
        low = high
    return table


def bucket_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` upper boundaries that add the least padding."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    rows = np.r_[0, np.cumsum([histogram[n] for n in lengths.tolist()])]
    # least[j]: fewest padded tokens in total for the first j lengths; the
    # tokens themselves are the same for every choice
    least = np.r_[0.0, np.full(len(lengths), np.inf)]
    choices = []
    for _ in range(min(buckets, len(lengths))):
        cut = np.zeros(len(lengths) + 1, np.int64)
        following = least.copy()
        for j in range(1, len(lengths) + 1):
            totals = least[:j] + (rows[j] - rows[:j]) * float(lengths[j - 1])
            cut[j] = np.argmin(totals)
            following[j] = totals[cut[j]]
        choices.append(cut)
        least = following
    boundaries, j = [], len(lengths)
    for cut in reversed(choices):
        if j:
            boundaries.append(int(lengths[j - 1]))
            j = cut[j]
    return boundaries[::-1]


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket and batch of every sequence of the documents."""
    return pack(read_table(spark, folder, "documents"))
