"""Density clustering on hand-made cases and against the sequential model."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import sequential_model as sm
from handmade import as_model_input, block, cells_frame, clusters_of
from mistgrid.operators import density
from mistgrid.plans import common, linear
from mistgrid.session import Stages, path_exists

CONTESTED = {0: (3, 3), 1: (7, 7), 2: (11, 11), 3: (1, 1), 4: (1, 5), 5: (5, 5), 6: (5, 9),
             7: (9, 9), 8: (9, 13), 9: (13, 13), 10: (13, 1)}


def contested_points():
    return {pid: block(x, y) for pid, (x, y) in CONTESTED.items()}


def model(spark, points, eps, min_pts, metric="support"):
    return linear.model_for(cells_frame(spark, points), eps, min_pts, metric, stages=Stages(spark))


def test_contested_border_points(spark):
    m = model(spark, contested_points(), "1.80", 4)
    cores = {r.point_id for r in m.points.where("is_core").collect()}
    assert cores == {0, 1, 2}
    plain = density.plain_members(m)
    assert clusters_of(plain) == {frozenset({0, 3, 4, 5}), frozenset({1, 6, 7}), frozenset({2, 8, 9})}
    assert clusters_of(density.drop_small(plain, ["space_id"], 4)) == {frozenset({0, 3, 4, 5})}
    assert clusters_of(density.disband_members(m)) == {frozenset({0, 3, 4, 5}), frozenset({2, 7, 8, 9})}


def test_contested_matches_model(spark):
    pts = contested_points()
    got = {r.point_id: r.cluster_id for r in density.disband_members(model(spark, pts, "1.80", 4)).collect()}
    assert got == sm.clusters(as_model_input(pts), "1.80", 4, disband=True)


def distance_points():
    return {0: block(2, 2), 1: block(2, 2, ["0.60"] + ["0.05"] * 8), 2: block(3, 2),
            3: block(4, 4, [".23", ".11", ".11", ".11", ".11", ".11", "0", ".11", ".11"]),
            4: block(8, 8, ["0.11"] * 9)}


def test_distances(spark):
    from mistgrid.operators import distance
    cells = cells_frame(spark, distance_points())
    sup = {(r.point_id, r.neighbor_id): r.distance for r in distance.support_distance(cells).collect()}
    l1 = {(r.point_id, r.neighbor_id): r.distance for r in distance.l1_distance(cells).collect()}
    kl = {(r.point_id, r.neighbor_id): r.kl for r in distance.symmetric_kl(cells).collect()}
    assert sup[(0, 1)] == Decimal("0") and l1[(0, 1)] == Decimal("0.96")
    assert sup[(0, 2)] == Decimal("0.66") and l1[(0, 2)] == Decimal("0.68")
    assert sup[(1, 2)] == Decimal("0.48") and l1[(1, 2)] == Decimal("1.28")
    assert sup[(0, 3)] == Decimal("1.89") and l1[(0, 3)] == Decimal("2.00")
    assert (0, 4) not in sup
    assert kl[(0, 1)] == pytest.approx(1.150990, abs=1e-6)
    assert kl[(0, 2)] == pytest.approx(0.001740, abs=1e-6)
    assert kl[(1, 2)] == pytest.approx(1.081773, abs=1e-6)
    assert kl[(0, 3)] is None


def test_tie_at_eps_and_disjoint_neighbours(spark):
    pts = distance_points()
    cells = cells_frame(spark, pts)
    for eps, pair, expected in [("0.66", (0, 2), True), ("0.65", (0, 2), False), ("1.99", (0, 4), True),
                                ("1.98", (0, 4), False)]:
        points, pairs = density.graph_inputs(cells, density.fixed_settings(eps, 1))
        edges = {(r.point_id, r.neighbor_id) for r in density.neighbor_edges(points, pairs, ["space_id"]).collect()}
        assert (pair in edges) == expected, eps
        assert (pair[::-1] in edges) == expected, eps
        near = pairs.where(F.col("distance") <= F.col("eps"))
        deg = {r.point_id: r.degree for r in density.degrees(points, near, ["space_id"]).collect()}
        assert deg == {p: sum(1 for e in edges if e[0] == p) for p in pts}


CASES = [("sf0.001", "0.80", 6, "support"), ("sf0.001", "1.50", 6, "support"), ("sf0.001", "1.99", 8, "l1"),
         ("sf0.001", "0.40", 2, "support"), ("odd", "0.80", 6, "support"),
         # The first scale where the plain and the disbanding clusterings differ at the defaults.
         ("sf0.01", "0.80", 6, "support")]


@pytest.mark.parametrize("folder,eps,min_pts,metric", CASES)
def test_matches_sequential_model(spark, data_dir, folder, eps, min_pts, metric):
    cells = common.cells(spark, f"{data_dir}/{folder}").cache()
    rows = [(r.space_id, r.point_id, tuple((i.lo, i.hi) for i in r.cell), r.prob) for r in cells.collect()]
    expected_disband, expected_plain, expected_degree = {}, {}, {}
    for pts in sm.group_points(rows).values():
        expected_disband.update(sm.clusters(pts, eps, min_pts, metric, disband=True))
        expected_plain.update(sm.clusters(pts, eps, min_pts, metric))
        expected_degree.update(sm.degrees(pts, eps, metric))
    m = linear.model_for(cells, eps, min_pts, metric, stages=Stages(spark))
    assert {r.point_id: r.degree for r in m.points.collect()} == expected_degree
    assert {r.point_id: r.cluster_id for r in density.plain_members(m).collect()} == expected_plain
    assert {r.point_id: r.cluster_id for r in density.disband_members(m).collect()} == expected_disband


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_where_light_points_need_no_common_cell(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = [(r.space_id, r.point_id, tuple((i.lo, i.hi) for i in r.cell), r.prob) for r in common.cells(spark, base).collect()]
    expected = {}
    for pts in sm.group_points(rows).values():
        for name, cores in sm.core_groups(sm.neighbours(pts, Decimal("1.80")), 6).items():
            expected |= dict.fromkeys(cores, name)
    assert {r.point_id: r.component_id for r in linear.threshold_graph_components(spark, base).collect()} == expected


def test_clustering_takes_the_callers_settings(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = [(r.space_id, r.point_id, tuple((i.lo, i.hi) for i in r.cell), r.prob) for r in common.cells(spark, base).collect()]
    expected = {}
    for pts in sm.group_points(rows).values():
        expected |= sm.clusters(pts, "1.10", 3, "l1", disband=True)
    found = linear.dbscan_disband(spark, base, eps="1.10", min_pts=3, metric="l1")
    assert {r.point_id: r.cluster_id for r in found.collect()} == expected


def test_same_result_after_repartition(spark, data_dir):
    cells = common.cells(spark, f"{data_dir}/sf0.001")
    first = {tuple(r) for r in density.disband_members(linear.model_for(cells, stages=Stages(spark))).collect()}
    shuffled = cells.repartition(3, "cell")
    second = {tuple(r) for r in density.disband_members(linear.model_for(shuffled, stages=Stages(spark))).collect()}
    assert first == second


def test_eps_sweep_matches_sequential_model(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = [(r.space_id, r.point_id, tuple((i.lo, i.hi) for i in r.cell), r.prob)
            for r in common.cells(spark, base).collect()]
    expected = set()
    for space_id, pts in sm.group_points(rows).items():
        for eps in linear.SWEEP_EPS:
            members = sm.clusters(pts, eps, linear.MIN_PTS, disband=True)
            cores = sum(1 for d in sm.degrees(pts, eps).values() if d >= linear.MIN_PTS)
            expected.add((space_id, Decimal(eps), len(set(members.values())), len(members), cores))
    got = {(r.space_id, r.eps, r.n_clusters, r.n_clustered, r.n_core)
           for r in linear.eps_sweep_summary(spark, base).collect()}
    assert got == expected


def test_disbanding_reads_fewer_rows_each_round(spark):
    """A chain in which every second cluster is too small once its neighbour has taken the point between them."""
    length = 6
    own = [(1, 10 * k + 1, 10 * k) for k in range(length)] + [(1, 2, 0)]
    shared = [(1, 10 * k + 9, c) for k in range(length - 1) for c in (10 * k, 10 * k + 10)] + [(1, 10 * length, 10 * length - 10)]
    candidates = spark.createDataFrame(own + shared, "space_id int, point_id int, component_id int")
    model = density.DensityModel(["space_id"], candidates.select("space_id", "point_id", F.lit(3).alias("min_pts")).distinct(), None, candidates, Stages(spark))
    alive = {r.component_id for r in density.survival(model).where("alive").collect()}
    assert alive == {10 * k for k in range(0, length, 2)}
    rows = []
    while path_exists(spark, model.stages.path(f"survival_open{len(rows) + 1}")):
        rows.append(model.stages.load(f"survival_open{len(rows) + 1}").count())
    assert len(rows) > 3 and all(b < a for a, b in zip(rows, rows[1:])), rows
