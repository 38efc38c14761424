"""Crowds of points on few supports are handled without listing their pairs (made-up points)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from handmade import block, cells_frame
from mistgrid.functions.cells import format_cell, read_cell
from mistgrid.operators import density, supports
from mistgrid.plans import linear
from mistgrid.session import Stages


@pytest.fixture
def crowd() -> dict:
    """Forty points on each of two overlapping blocks, three on a third and a light one far off."""
    unlike = [["0.12"] + ["0.11"] * 8, ["0.04"] + ["0.12"] * 8]
    places = [(5, 5)] * 40 + [(6, 5)] * 40 + [(7, 6)] * 3
    return {k: block(x, y, unlike[k % 2]) for k, (x, y) in enumerate(places)} | {99: block(50, 50)[:2]}


def distances(points: dict) -> dict:
    """The support distance of all pairs, as its formula has it."""
    mass = {p: sum(prob for _, prob in cells) for p, cells in points.items()}
    inside = {p: dict(cells) for p, cells in points.items()}
    return {(p, q): mass[p] + mass[q] - sum(inside[p][c] + inside[q][c] for c in inside[p] if c in inside[q]) for p in points for q in points}


def test_cells_read_back_from_their_text(spark):
    cells = cells_frame(spark, {1: [(((-3, -2), (0, 1)), Decimal("0.5")), (((-1, 12),), Decimal("0.5"))]})
    assert cells.where(read_cell(format_cell(F.col("cell"))) == F.col("cell")).count() == 2


def test_tables_grow_with_points_not_pairs(spark, crowd):
    points = supports.grouped_by_support(cells_frame(spark, crowd), ["space_id"], Stages(spark))
    assert supports.outside_mass(points, supports.sharing_supports(points, ["space_id"]), ["space_id"]).count() == 83 * 3 + 1


def test_cells_of_supports_are_shuffled_once(spark, crowd):
    """Both sides of the join on cells read one shuffle, and the supports found stay where their points are joined."""
    points = supports.grouped_by_support(cells_frame(spark, crowd), ["space_id"], Stages(spark))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        found = supports.outside_mass(points, supports.sharing_supports(points, ["space_id"]), ["space_id"])
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    finally:
        spark.conf.set(limit, before)
    assert "ReusedExchange" in plan and plan.count("REPARTITION_BY_COL") == 1


@pytest.mark.parametrize("eps", ["0.80", "1.80"])
def test_clustering_lists_no_pairs(spark, crowd, monkeypatch, eps):
    cells, settings = cells_frame(spark, crowd), density.fixed_settings(eps, 42)
    points, pairs = density.graph_inputs(cells, settings)
    plain = density.build_model(points, pairs, ["space_id"])
    monkeypatch.setattr(density, "pair_stats", None)
    model = linear.model_for(cells, eps, 42)
    for table, columns in (("points", ["point_id", "degree", "is_core"]), ("candidates", ["point_id", "component_id"])):
        got, expected = (spark_rows(getattr(m, table).select(*columns)) for m in (model, plain))
        assert same_rows(got, expected)[0]
