"""Hard negatives: rows of other labels that score close to an anchor's positives.

Scores are integer inner products.  Anchors are taken in chunks; every task
multiplies a chunk with tiles of its rows by Strassen's method, which replaces
one of eight block products by additions, and keeps short ranked lists per
anchor.  Lists of different tiles and tasks merge without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import stored
from ledgerline.session import run_folder

# Scaled components stay under this size, so that scores and ranking keys of 64 bits are exact.
LARGEST = 1 << 19
# Products with a side up to this length are done directly.
LEAF = 16
# Anchors per chunk and rows per tile: their scores take 16 MB.
CHUNK, TILE = 1024, 2048


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two integer matrices with seven half-size products instead of eight."""
    rows, inner = a.shape
    columns = b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    # odd sides get one row or column of zeros
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both = strassen(a11 + a22, b11 + b22)
    lower = strassen(a21 + a22, b11)
    right = strassen(a11, b12 - b22)
    left = strassen(a22, b21 - b11)
    upper = strassen(a11 + a12, b22)
    whole = np.block([
        [both + left - upper + strassen(a12 - a22, b21 + b22), right + upper],
        [lower + left, both - lower + right + strassen(a21 - a11, b11 + b12)],
    ])
    return whole[:rows, :columns]


class Ranked:
    """For each of ``lists`` lists, the ``k`` best (score, id) met so far: higher scores, then smaller ids."""

    def __init__(self, lists: int, k: int):
        self.k = k
        self.scores = np.zeros((lists, 0), np.int64)
        self.ids = np.zeros((lists, 0), np.int64)
        self.filled = np.zeros((lists, 0), bool)

    def merge(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in one tile: ``scores`` and ``allowed`` by list and row, ``ids`` by row in rising order."""
        n = len(ids)
        # one number orders a tile: the score, then the smaller place and so the smaller id
        key = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), np.iinfo(np.int64).min)
        if n > self.k:
            places = np.argpartition(key, n - self.k, axis=1)[:, n - self.k :]
        else:
            places = np.broadcast_to(np.arange(n), key.shape)
        scores = np.hstack([self.scores, np.take_along_axis(scores, places, 1)])
        filled = np.hstack([self.filled, np.take_along_axis(allowed, places, 1)])
        found = np.hstack([self.ids, ids[places]])
        best = np.lexsort((found, -scores, ~filled), axis=1)[:, : self.k]
        self.scores, self.ids, self.filled = (np.take_along_axis(x, best, 1) for x in (scores, found, filled))

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List numbers, ids and scores of all entries."""
        lists = np.nonzero(self.filled)[0]
        return lists, self.ids[self.filled], self.scores[self.filled]


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
    least: int = 30, most: int = 90, scale: int = 256,
) -> DataFrame:
    """Negatives for every anchor and each of its best ``positives``, best first.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is the
    condition on these rows that names the anchors.  Components are scaled and
    floored to integers.  Positives are the other rows of the anchor's label
    with the highest scores; negatives are the first ``negatives`` rows of other
    labels that score from ``least`` to ``most`` percent of the positive.  Ties
    go to the smaller ``vec_id``; anchors and positives without such rows are
    not in the result.

    Rows with a NULL id or label, a NULL vector or a NULL, non-finite or
    immense component (scaled beyond 2^19) take no part.  Rows that repeat an
    id count once, by their smallest label, then components.  Shorter vectors
    are filled up with zeros.  An empty table gives an empty result.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.
    """
    spark = vectors.sparkSession
    in_range = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("v"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    ).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & in_range)
    rows = stored(
        usable.groupBy("vec_id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("vec_id", "row.*"),
        "labelled_vectors",
    )
    figures = rows.agg(F.count_if("asks").alias("anchors"), F.max(F.size("v")).alias("size")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    folder = run_folder(spark, "hard_negatives")
    chunks = -(-figures.anchors // CHUNK)
    for chunk in range(chunks):
        # ids are hashed evenly, so a chunk holds about CHUNK anchors whatever the size of the table
        some = rows.filter("asks").filter(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk)
        asked = some.select("vec_id", "label", "v").orderBy("vec_id").collect()
        if asked:
            found = _mine(rows, asked, figures.size, positives, negatives, least, most, scale)
            found.select(*[column.split()[0] for column in schema.split(", ")]).write.parquet(f"{folder}/chunk={chunk}")
    return spark.read.schema(schema).parquet(folder).drop("chunk") if chunks else spark.createDataFrame([], schema)


def _mine(
    rows: DataFrame, asked: list, size: int, positives: int, negatives: int, least: int, most: int, scale: int
) -> DataFrame:
    """The negatives of one chunk of anchors, searched among all rows."""
    spark = rows.sparkSession
    anchors = pa.array([row.v for row in asked], pa.list_(pa.float64()))
    shared = spark.sparkContext.broadcast((
        np.array([row.vec_id for row in asked]), np.array([row.label for row in asked])[:, None], _integers(anchors, size, scale)
    ))

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids in rising order, labels and scores (anchor, row) of every tile of a task."""
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                tile = batch.slice(start, TILE)
                tile = tile.take(pa.array(np.argsort(tile.column(0).to_numpy(), kind="stable")))
                points = _integers(tile.column(2), size, scale)
                yield tile.column(0).to_numpy(), tile.column(1).to_numpy(), strassen(shared.value[2], points.T)

    def best_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own_labels, _ = shared.value
        best = Ranked(len(own_ids), positives)
        for ids, labels, scores in tiles(batches):
            best.merge(scores, ids, (labels == own_labels) & (ids != own_ids[:, None]))
        anchor, ids, scores = best.rows()
        yield pa.RecordBatch.from_pydict({"anchor": anchor, "positive_id": ids, "positive_score": scores})

    columns = rows.select("vec_id", "label", "v")
    partial = columns.mapInArrow(best_positives, "anchor long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    ranked = partial.withColumn("place", F.row_number().over(first) - 1).filter(F.col("place") < positives)
    # at most `positives` rows for each anchor of the chunk
    chosen = np.array(ranked.select("anchor", "place", "positive_id", "positive_score").collect(), np.int64).reshape(-1, 4)
    wanted = spark.sparkContext.broadcast([chosen[chosen[:, 1] == place] for place in range(positives)])

    def best_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own_labels, _ = shared.value
        # one set of lists for the best positives, one for the second best, and so on
        best = [Ranked(len(of), negatives) for of in wanted.value]
        for ids, labels, scores in tiles(batches):
            for lists, of in zip(best, wanted.value):
                near, limit = scores[of[:, 0]], of[:, 3:]
                inside = (least * limit <= 100 * near) & (100 * near <= most * limit)
                lists.merge(near, ids, inside & (labels != own_labels[of[:, 0]]))
        for lists, of in zip(best, wanted.value):
            place, ids, scores = lists.rows()
            yield pa.RecordBatch.from_pydict({
                "anchor_id": own_ids[of[place, 0]], "positive_id": of[place, 2], "negative_id": ids,
                "positive_score": of[place, 3], "negative_score": scores,
            })

    near = columns.mapInArrow(
        best_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)


def _integers(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors as rows of ``size`` integers floor(scale * x), zeros after the last component."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy() * float(scale)).astype(np.int64)
    return out
