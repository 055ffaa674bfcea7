"""Strassen products and mined negatives against plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.hard_negatives import hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 133), (33, 17, 40), (100, 0, 50), (64, 64, 64)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    rows, inner, columns = shape
    a, b = rng.integers(-500, 500, (rows, inner)), rng.integers(-500, 500, (inner, columns))
    assert (strassen(a, b) == a @ b).all()


def brute_force(rows, is_anchor, scale=256):
    points = [(i, y, [math.floor(scale * x) for x in v]) for i, v, y in rows]
    found = []
    for anchor, label, p in points:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(p, q)), i, y) for i, y, q in points if i != anchor)
        for s, positive, _ in [x for x in scores if x[2] == label][:5]:
            near = [(-n, i) for n, i, y in scores if y != label and -30 * s <= -100 * n <= -90 * s][:10]
            found += [(anchor, positive, rank, i, -s, n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(found)


def test_equals_comparing_all_rows(spark):
    random.seed(2)
    # coarse values make many equal scores
    rows = [(i, [random.choice([-0.25, 0.0, 0.5, 0.75]) for _ in range(20)], i % 3) for i in range(400)]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(5)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 1000
    assert sorted(map(tuple, got.collect())) == expected


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.0], 2), (2, [0.5, 0.0], 2), (3, [0.5], 2),
        (4, None, 2), (5, [0.5, None], 2), (6, [0.5, math.nan], 2), (7, [0.5, 0.1], None), (None, [0.5, 0.1], 2),
        (8, [math.inf, 0.1], 2), (9, [], 2), (10, [1e200, 1.0], 2),
    ]
    df = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 32768)]
    assert hard_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []
    assert hard_negatives(df, F.col("vec_id") == 99).collect() == []


def test_anchors_in_several_chunks(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.hard_negatives.CHUNK", 7)
    random.seed(3)
    rows = [(i, [random.random() for _ in range(6)], i % 2) for i in range(60)]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = hard_negatives(df, F.col("vec_id") % 2 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 2 == 0)
