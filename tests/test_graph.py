"""Components around hubs and range counts over crowded masses, against plain versions."""

from __future__ import annotations

import random
from bisect import bisect_right

from mistgrid.operators.density import range_count
from mistgrid.operators.graph import connected_components


def test_components_with_hubs(spark):
    """Hubs with the lowest and with the highest id, joined by chains; edges of a hub need no common join key."""
    rng = random.Random(3)
    edges = [(0, k) for k in range(10, 60)] + [(999, k) for k in range(60, 110)] + [(k, k + 1) for k in range(200, 220)]
    edges += [(59, 61), (300, 999), (400, 401), (401, 400), (402, 402)] + [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    ids = sorted({v for e in edges for v in e} | {5000})
    label = {v: v for v in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    nodes = spark.createDataFrame([(1, v) for v in ids], "g int, id long")
    links = spark.createDataFrame([(1, a, b) for a, b in edges], "g int, src long, dst long")
    for hub_edges in (5, 200_000):
        found = connected_components(nodes, links, ("g",), hub_edges=hub_edges)
        assert {r.id: r.component for r in found.collect()} == label


def test_range_counts_of_crowded_masses(spark):
    """Nine-decimal masses near 1, some negative limits and limits beyond all masses."""
    rng = random.Random(4)
    masses = sorted(rng.randrange(990_000_000, 1_000_000_000) for _ in range(3000)) + [1_000_000_000] * 50
    limits = [-5, 0, 989_999_999, 1_000_000_000, 7_000_000_000, masses[10], *(rng.randrange(985_000_000, 1_001_000_000) for _ in range(300))]
    values = spark.createDataFrame([(1, m, 1) for m in masses], "g int, value long, n int")
    found = range_count(values, spark.createDataFrame([(1, t) for t in limits], "g int, t long"), ["g"]).collect()
    assert {r.t: r["count"] for r in found} == {t: bisect_right(masses, t) for t in limits} and len(found) == len(set(limits))

