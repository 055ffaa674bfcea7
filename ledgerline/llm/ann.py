"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions, shifted at random and put in the
order of a Hilbert curve, several times over.  Each order is cut into ranges
of equal size; a query is compared with the ranges around its own place in
every order, and the windows' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import read_table, stored

DIMENSIONS, BITS = 12, 5
# A range has this many vectors at least, so that small tables are compared whole.
MIN_RANGE = 500
# Ranges are compared in parts of about this many vectors, which bounds memory.
PART_ROWS = 20_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of points (rows of unsigned integers under 2^bits) on a Hilbert curve.

    From the highest bit down, each coordinate's bit says how the cell's
    quarter of the curve is turned; undoing the turns leaves the Gray code of
    the place, whose bits are then interleaved.
    """
    x = points.T.astype(np.uint32).copy()
    for level in range(bits - 1, 0, -1):
        lower = np.uint32((1 << level) - 1)
        for axis in x:
            turned = (axis >> np.uint32(level) & np.uint32(1)).astype(bool)
            swap = np.where(turned, np.uint32(0), (x[0] ^ axis) & lower)
            x[0] ^= np.where(turned, lower, swap)
            axis ^= swap
    code = np.zeros(len(points), np.int64)
    parity = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            # a Gray code's prefix parities are the digits it stands for
            parity ^= (axis >> np.uint32(level) & np.uint32(1)).astype(np.int64)
            code = code << 1 | parity
    return code


def curve_places(vectors: np.ndarray, curves: int) -> np.ndarray:
    """Places (vector, curve) of unit vectors on randomly turned and shifted curves."""
    rng = np.random.default_rng(17)
    size = vectors.shape[1]
    dims = min(DIMENSIONS, size)
    places = []
    for _ in range(curves):
        axes = np.linalg.qr(rng.normal(size=(size, dims)))[0]
        # three standard deviations of a random direction fill half the cube; the shift moves it
        cube = (vectors @ axes * np.sqrt(size) / 3 + 1) / 4 + rng.random(dims) / 2
        places.append(hilbert_keys(np.clip(cube * (1 << BITS), 0, (1 << BITS) - 1).astype(np.uint32), BITS))
    return np.stack(places, axis=1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, curves: int = 16, ranges: int = 32
) -> DataFrame:
    """The ``k`` vectors with the largest cosine for every query, nearest first.

    Both tables have ``vec_id`` and ``embedding``; a query is not its own
    neighbour.  Returns query_id, rank (from 1), vec_id, score; ties go to the
    smaller id.  NULL and zero vectors, and vectors with NULL or non-finite
    components, take no part, nor do vectors of another than the most common
    length.  A query sees its own range of each curve and the ranges beside
    it: fewer ``ranges`` or more ``curves`` find more.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == lengths.n
    # of equal vectors, only the k + 1 smallest ids can be among the nearest
    first = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable.filter(fits).withColumn("copy", F.row_number().over(first)).filter(F.col("copy") <= k + 1)
    distinct = few.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    placed = stored(_placed(distinct, "ids array<long>", curves), "placed_vectors")
    asked = stored(_placed(_usable(queries).filter(fits).select("embedding", "vec_id"), "vec_id long", curves), "placed_queries")

    n = placed.count()
    ranges = max(1, min(ranges, n // MIN_RANGE))
    parts = -(-n // (ranges * PART_ROWS))
    shares = [i / ranges for i in range(1, ranges)]
    # a bounded table of cuts: ranges - 1 for every curve
    cuts = placed.agg(*[F.percentile_approx(F.col("places")[c], shares or [0.5], 10_000) for c in range(curves)]).first()
    cuts = [list(row) if shares else [] for row in cuts]
    own = F.array(*[
        F.struct(F.lit(c).alias("curve"), F.size(F.filter(F.array(*map(F.lit, cut)), _upto(c))).alias("range")) if cut
        else F.struct(F.lit(c).alias("curve"), F.lit(0).alias("range"))
        for c, cut in enumerate(cuts)
    ])
    part = F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int").alias("part")
    members = placed.select("vector", "ids", part, F.explode(own).alias("at")).select("vector", "ids", "part", "at.*")
    around = F.explode(F.sequence(F.greatest(F.col("range") - 1, F.lit(0)), F.least(F.col("range") + 1, F.lit(ranges - 1))))
    askers = (
        asked.select("vector", "vec_id", F.explode(own).alias("at"))
        .select("vector", "vec_id", "at.*")
        .select("vector", "vec_id", "curve", around.alias("range"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    )

    def compare(asking: pd.DataFrame, standing: pd.DataFrame) -> pd.DataFrame:
        return _best(asking, standing, k)

    keys = ["curve", "range", "part"]
    found = askers.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _upto(curve: int):
    return lambda cut: cut <= F.col("places")[curve]


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _placed(rows: DataFrame, other: str, curves: int) -> DataFrame:
    """Rows (vector, other column, places): the vector as bytes and its place on every curve."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            # scaled first, so that squares neither overflow nor vanish
            unit = matrix / np.abs(matrix).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            places = pa.array(curve_places(unit, curves).tolist(), pa.list_(pa.int64()))
            raw = pa.array([row.tobytes() for row in matrix], pa.binary())
            yield pa.RecordBatch.from_arrays([raw, batch.column(1), places], ["vector", other.split()[0], "places"])

    return rows.mapInArrow(place, f"vector binary, {other}, places array<long>")


def _matrix(column: pd.Series) -> np.ndarray:
    matrix = np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _best(asking: pd.DataFrame, standing: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of ``standing`` for each query of one part of a range."""
    rows = []
    if len(asking) and len(standing):
        vectors, ids = _matrix(standing["vector"]), standing["ids"].tolist()
        first = np.array([x[0] for x in ids])
        for start in range(0, len(asking), 256):
            some = asking.iloc[start : start + 256]
            scores = _matrix(some["vector"]) @ vectors.T
            # one more than k, since the query itself may be among them
            least = np.partition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
            for query, score, limit in zip(some["vec_id"].tolist(), scores, least):
                near = np.flatnonzero(score >= limit)
                near = near[np.lexsort((first[near], -score[near]))]
                pairs = [(-score[n], i) for n in near[: 2 * k + 2] for i in ids[n] if i != query]
                rows += [(query, i, -s) for s, i in sorted(pairs)[:k]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
