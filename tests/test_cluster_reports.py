"""Clustering reports against the sequential model at the default settings.

The model scans points in id order with exact decimal distances. Every
report here follows from its neighbour lists and its two clusterings (plain
and disbanding), so each job's rows can be stated exactly.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

import sequential_model as sm
from mistgrid.plans import common, linear, parallel
from mistgrid.tables import load

EPS, MIN_PTS = "0.80", 6


@pytest.fixture(scope="module", params=["sf0.01"])
def case(request, spark, data_dir):
    base = f"{data_dir}/{request.param}"
    rows = [(r.space_id, r.point_id, tuple((i.lo, i.hi) for i in r.cell), r.prob)
            for r in common.cells(spark, base).collect()]
    space_of, nb, plain, disband = {}, {}, {}, {}
    for space_id, pts in sm.group_points(rows).items():
        space_of.update({p: space_id for p in pts})
        nb.update(sm.neighbours(pts, sm.Decimal(EPS)))
        plain.update(sm.clusters(pts, EPS, MIN_PTS))
        disband.update(sm.clusters(pts, EPS, MIN_PTS, disband=True))
    core = {p for p, v in nb.items() if len(v) >= MIN_PTS}
    return base, space_of, nb, core, plain, disband


def _filtered(plain: dict) -> dict:
    sizes = defaultdict(int)
    for c in plain.values():
        sizes[c] += 1
    return {p: c for p, c in plain.items() if sizes[c] >= MIN_PTS}


def test_core_components(spark, case):
    base, space_of, nb, core, plain, disband = case
    got = {(r.space_id, r.point_id, r.component_id) for r in linear.core_components(spark, base).collect()}
    assert got == {(space_of[p], p, plain[p]) for p in core}


def test_drop_small_clusters(spark, case):
    base, space_of, nb, core, plain, disband = case
    got = {(r.space_id, r.cluster_id, r.point_id) for r in linear.drop_small_clusters(spark, base).collect()}
    assert got == {(space_of[p], c, p) for p, c in _filtered(plain).items()}


def test_label_points(spark, case):
    base, space_of, nb, core, plain, disband = case
    got = {(r.space_id, r.point_id, r.cluster_id, r.clustered) for r in linear.label_points(spark, base).collect()}
    assert got == {(space_of[p], p, disband.get(p), p in disband) for p in nb}


def test_noise_points(spark, case):
    base, space_of, nb, core, plain, disband = case
    got = {(r.space_id, r.point_id, r.degree, r.was_core) for r in linear.noise_points(spark, base).collect()}
    assert got == {(space_of[p], p, len(nb[p]), p in core) for p in nb if p not in disband}


def test_disband_vs_filter(spark, case):
    base, space_of, nb, core, plain, disband = case
    filtered = _filtered(plain)
    expected = {(space_of[p], p, disband.get(p), filtered.get(p))
                for p in set(disband) | set(filtered) if disband.get(p) != filtered.get(p)}
    got = {(r.space_id, r.point_id, r.disband_cluster, r.filtered_cluster)
           for r in linear.disband_vs_filter(spark, base).collect()}
    assert got == expected


def test_border_conflicts(spark, case):
    base, space_of, nb, core, plain, disband = case
    expected = set()
    for p, near in nb.items():
        cands = sorted({plain[q] for q in near if q in core})
        if len(cands) >= 2:
            expected.add((space_of[p], p, tuple(cands), cands[0], disband.get(p)))
    got = {(r.space_id, r.point_id, tuple(r.candidates), r.plain_cluster, r.disband_cluster)
           for r in linear.border_conflicts(spark, base).collect()}
    assert expected and got == expected


def test_cluster_summary(spark, case):
    base, space_of, nb, core, plain, disband = case
    expected = {}
    for space_id in set(space_of.values()):
        pts = [p for p in nb if space_of[p] == space_id]
        members = {p: disband[p] for p in pts if p in disband}
        expected[space_id] = (len(set(members.values())), len(members), len(pts), len(pts) - len(members))
    got = {r.space_id: (r.n_clusters, r.n_clustered, r.n_points, r.n_noise)
           for r in linear.cluster_summary(spark, base).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def slab_case(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    spaces = {r.space_id: r for r in load(spark, base, "spaces").collect()}
    rows = [(r.space_id, r.point_id, tuple((i.lo, i.hi) for i in r.cell), r.prob)
            for r in common.cells(spark, base).collect()]
    local, merged = set(), set()
    for space_id, pts in sm.group_points(rows).items():
        space = spaces[space_id]
        if space.source != "table":
            continue
        rows_local, labels = sm.slab_clusters(pts, EPS, MIN_PTS, "support", 0, [space.axis_length // 2],
                                          space.cell_size)
        local |= {(space_id, slab, lid, p) for slab, lid, p in rows_local}
        merged |= {(space_id, c, p) for p, c in labels.items()}
    return base, local, merged


def test_local_dbscan(spark, slab_case):
    base, local, merged = slab_case
    got = {(r.space_id, r.slab_id, r.local_id, r.point_id) for r in parallel.local_dbscan(spark, base).collect()}
    assert local and got == local


def test_partitioned_dbscan(spark, slab_case):
    base, local, merged = slab_case
    got = {(r.space_id, r.cluster_id, r.point_id) for r in parallel.partitioned_dbscan(spark, base).collect()}
    assert merged and got == merged


def _pairs(n: int) -> int:
    return n * (n - 1) // 2


def test_compare_linear_parallel(spark, case, slab_case):
    base, space_of, nb, core, plain, disband = case
    _, _, merged = slab_case
    par = {p: c for _, c, p in merged}
    got = {r.space_id: r for r in parallel.compare_linear_parallel(spark, base).collect()}
    assert got
    for space_id, r in got.items():
        pts = [p for p in nb if space_of[p] == space_id]
        lin_sizes, par_sizes, both = defaultdict(int), defaultdict(int), defaultdict(int)
        for p in pts:
            if p in disband:
                lin_sizes[disband[p]] += 1
            if p in par:
                par_sizes[par[p]] += 1
            if p in disband and p in par:
                both[(disband[p], par[p])] += 1
        n_both = sum(_pairs(n) for n in both.values())
        only_l = sum(_pairs(n) for n in lin_sizes.values()) - n_both
        only_p = sum(_pairs(n) for n in par_sizes.values()) - n_both
        assert (r.n_points, r.both, r.only_linear, r.only_parallel) == (len(pts), n_both, only_l, only_p)
        if len(pts) < 2:
            assert r.rand_index is None
        else:
            assert abs(r.rand_index - (1 - (only_l + only_p) / _pairs(len(pts)))) < 1e-9


def test_cluster_profile(spark, case):
    base, space_of, nb, core, plain, disband = case
    position = defaultdict(lambda: [sm.Decimal(0), sm.Decimal(0)])
    for r in common.cells(spark, base).collect():
        for axis in (0, 1):
            if axis < len(r.cell):
                position[r.point_id][axis] += sm.Decimal(r.cell[axis].lo + r.cell[axis].hi) * r.prob / 2
    clusters = defaultdict(list)
    for p, c in disband.items():
        clusters[(space_of[p], c)].append(p)
    got = {(r.space_id, r.cluster_id): r for r in linear.cluster_profile(spark, base).collect()}
    assert set(got) == set(clusters)
    for key, members in clusters.items():
        r = got[key]
        xs = [float(position[p][0]) for p in members]
        ys = [float(position[p][1]) for p in members]
        n_core = sum(1 for p in members if p in core)
        assert (r.size, r.n_core, r.n_border) == (len(members), n_core, len(members) - n_core)
        expected = (sum(xs) / len(xs), sum(ys) / len(ys), min(xs), max(xs), min(ys), max(ys))
        actual = (r.mean_x, r.mean_y, r.min_x, r.max_x, r.min_y, r.max_y)
        assert all(abs(a - e) < 1e-6 for a, e in zip(actual, expected)), (key, actual, expected)
