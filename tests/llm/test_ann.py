"""Neighbours along Hilbert curves against brute force."""

import numpy as np

from ledgerline.llm.ann import hilbert_keys, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, ids int"


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = hilbert_keys(grid, bits)
        assert sorted(keys) == list(range(len(grid)))
        path = grid[np.argsort(keys)].astype(int)
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def brute(vectors, queries, k):
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = np.round(matrix @ matrix[list(ids).index(q)], 12)
        out[q] = [int(ids[n]) for n in np.lexsort((ids, -scores)) if ids[n] != q][:k]
    return out


def test_recall_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(6000, 24)).astype(np.float32)
    data[100:300] = data[50]
    vectors = {i: row.tolist() for i, row in enumerate(data)}
    odd = [(9000, None, 0), (9050, [0.0] * 24, 0), (9100, [float("nan")] * 24, 0), (9150, [None] + [1.0] * 23, 0), (9200, [1.0], 0)]
    frame = spark.createDataFrame([*[(i, v, 0) for i, v in vectors.items()], *odd], SCHEMA)
    rows = nearest_neighbours(frame, frame.filter("vec_id % 50 = 0"), curves=16, ranges=12).collect()
    want, got = brute(vectors, range(0, 6000, 50), 5), {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)
    # equal vectors: the smallest ids, without the query itself
    assert got[50] == [100, 101, 102, 103, 104] and got[100] == [50, 101, 102, 103, 104]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (7, [1.0, 1.0], 0)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(few, few).collect()] == [(0, 1, 7), (7, 1, 0)]
    assert nearest_neighbours(few.limit(0), few.limit(0)).collect() == []
