"""Bursts and map tiles against plain versions on whole tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

import sequential_model as sm
from mistgrid.plans import density_map, linear
from mistgrid.session import Stages
from mistgrid.sources.cell_rows import current_cells
from mistgrid.tables import load


def test_map_tiles(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = current_cells(load(spark, base, "cell_rows"), load(spark, base, "spaces")).drop("row_id")
    members = Stages(spark).keep(linear.dbscan_disband(spark, base), "members")
    inside = {(r.space_id, r.point_id) for r in members.collect()}
    tiles = defaultdict(lambda: [set(), 0, 0])
    for r in rows.collect():
        for level in range(11):
            tile = tiles[r.space_id, level, r.cell[0].lo // 2 ** level, r.cell[1].lo // 2 ** level if len(r.cell) > 1 else 0]
            tile[0].add(r.point_id)
            tile[1] += r.prob
            tile[2] += r.prob if (r.space_id, r.point_id) in inside else 0
    found = {tuple(r)[:4]: tuple(r)[4:] for r in density_map.map_tiles(rows, members).collect()}
    assert found == {k: (len(points), expected, clustered) for k, (points, expected, clustered) in tiles.items()}
