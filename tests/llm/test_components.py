"""Connected components against a search from every node."""

import random

from ledgerline.llm.components import connected_components


def smallest_reached(edges):
    root = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_labels_are_the_smallest_nodes_reached(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + chain + [(200, i) for i in range(-30, 0)] + [(7, 7), (301, 300)] * 2
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == smallest_reached([e for e in edges if e[0] != e[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
