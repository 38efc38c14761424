"""Small hand-made point sets for tests (made up for the tests, not real data)."""

from __future__ import annotations

from decimal import Decimal

from mistgrid.functions.cells import CELL_TYPE, PROB_TYPE
from pyspark.sql import types as T

# The 3 x 3 block in the project's cell order (dx on axis 0, dy on axis 1).
OFFSETS = [(0, 0), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1), (-1, 0), (-1, 1)]
DEFAULT = ["0.12"] + ["0.11"] * 8

CELLS_SCHEMA = T.StructType([
    T.StructField("space_id", T.LongType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("cell", CELL_TYPE),
    T.StructField("prob", PROB_TYPE),
])


def block(x: int, y: int, probs=None) -> list[tuple[tuple[tuple[int, int], ...], Decimal]]:
    probs = probs or DEFAULT
    return [(((x + dx, x + dx + 1), (y + dy, y + dy + 1)), Decimal(str(p))) for (dx, dy), p in zip(OFFSETS, probs)]


def cells_frame(spark, points: dict, space_id: int = 1):
    rows = []
    for pid, cells in points.items():
        for cell, prob in cells:
            rows.append((space_id, pid, [{"lo": lo, "hi": hi} for lo, hi in cell], prob))
    return spark.createDataFrame(rows, CELLS_SCHEMA)


def as_model_input(points: dict) -> dict:
    """{point: {cell: prob}} for the sequential model."""
    return {pid: {cell: prob for cell, prob in cells} for pid, cells in points.items()}


def clusters_of(df) -> set[frozenset]:
    groups: dict = {}
    for row in df.collect():
        groups.setdefault(row["cluster_id"], set()).add(row["point_id"])
    return {frozenset(g) for g in groups.values()}
