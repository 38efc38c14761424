"""Approximate size and setting estimates against exact counts.

The distinct-point sketch must stay within 5% of the exact count in at least
95% of spaces, and never below one. Each approximate quantile of the sixth-
neighbour distance must have a rank within 1% of the space's count from the
exact rank ceil(q * n).
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import functions as F
from mistgrid.plans import common, estimates


def test_approx_points_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = {r.space_id: r.n for r in
             common.cells(spark, base).groupBy("space_id").agg(F.count_distinct("point_id").alias("n")).collect()}
    approx = {r.space_id: r.approx_points for r in estimates.approx_points_per_space(spark, base).collect()}
    assert set(approx) == set(exact)
    assert all(v >= 1 for v in approx.values())
    close = sum(1 for s, n in exact.items() if abs(approx[s] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)


def _rank_ok(values: list, v: float, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    tol = 0.01 * n
    below = sum(1 for x in values if x < v - 1e-9)
    at_most = sum(1 for x in values if x <= v + 1e-9)
    return max(below + 1, target - tol) <= min(at_most, target + tol)
