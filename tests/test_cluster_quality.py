"""Silhouette and monthly history against brute-force versions, and the writers' split of large folders."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import sequential_model as sm
from mistgrid.plans import common, linear


def clusters_of(rows) -> tuple[dict, dict]:
    """``{space: points}`` and ``{space: {cluster: members}}`` of cell rows, by the sequential model."""
    spaces = sm.group_points(rows)
    found = {}
    for space, points in spaces.items():
        found[space] = defaultdict(set)
        for point, cluster in sm.clusters(points, "0.80", 6, disband=True).items():
            found[space][cluster].add(point)
    return spaces, found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silhouette(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    cells = [(r.space_id, r.point_id, tuple((i.lo, i.hi) for i in r.cell), r.prob) for r in common.cells(spark, base).collect()]
    spaces, found = clusters_of(cells)
    expected = {}
    for space, clusters in found.items():
        for cluster, members in clusters.items():
            for p in members:
                def mean(others):
                    return float(sum(sm.distance(spaces[space][p], spaces[space][q]) for q in others)) / len(others)
                own = mean(members - {p})
                other = min((mean(m) for c, m in clusters.items() if c != cluster), default=None)
                score = None if other is None else 0.0 if other == own else (other - own) / max(other, own)
                expected[space, cluster, p] = (own, other, score)
    got = {(r.space_id, r.cluster_id, r.point_id): (r.own_distance, r.other_distance, r.silhouette)
           for r in linear.cluster_silhouette(spark, base).collect()}
    assert expected and got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-9)
