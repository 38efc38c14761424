"""The tiled joins give the same pairs as the plain ones.

Cells listed by more than ``hot_rows`` points are cut into tiles on both
sides. Forcing a tiny ``hot_rows`` cuts up nearly every cell, and each pair
must still appear exactly once with the same sums.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mistgrid.operators import density, distance
from mistgrid.plans import common
from mistgrid.session import Stages


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_salted_pairs_match_plain_pairs(spark, data_dir, folder):
    cells = common.staged_with_mass(common.cells(spark, f"{data_dir}/{folder}"), Stages(spark))
    plain = distance.pair_stats(cells, with_kl=True)
    for hot in (2, 3):
        salted = distance.pair_stats(cells, with_kl=True, hot_rows=hot)
        assert _rows(salted.drop("kl_sum")) == _rows(plain.drop("kl_sum"))
        joined = (plain.select("point_id", "neighbor_id", F.col("kl_sum").alias("_a"))
                  .join(salted.select("point_id", "neighbor_id", F.col("kl_sum").alias("_b")),
                        ["point_id", "neighbor_id"]))
        assert joined.where(~F.col("_a").eqNullSafe(F.col("_b"))
                            & ~(F.abs(F.col("_a") - F.col("_b")) < 1e-9)).isEmpty()


def test_no_tile_of_a_hot_cell_is_large(spark):
    """A cell with 20,000 points meets itself in tiles of at most 4,096 rows, and every pair in one of them."""
    rows = spark.range(20_000).select(F.lit(1).alias("space_id"), F.col("id").alias("point_id"))
    few = rows.where("point_id < 50")
    for left in (rows, few):
        a, b = distance.tiled_sides(left, rows, ["space_id"])
        for side in (a, b):
            assert max(r["count"] for r in side.groupBy(*distance.TILE).count().collect()) <= 4096
        meets = a.where("point_id < 50").join(b.withColumnRenamed("point_id", "other").where("other < 60"), ["space_id", *distance.TILE])
        assert meets.count() == meets.select("point_id", "other").distinct().count() == 50 * 60


def test_pairs_by_mass_equal_all_pairs(spark):
    """Masses over many bands, a crowded one among them, and an eps that some pairs meet exactly."""
    masses = [k * 37_000_000 % 1_500_000_000 for k in range(60)] + [400_000_000] * 30
    points = spark.createDataFrame([(1, k, m, 800_000_000) for k, m in enumerate(masses)], "space_id int, point_id int, mass long, eps long")
    got = density.pairs_by_mass(points, points.drop("eps"), ["space_id"], hot_rows=4)
    expected = {(a, b) for a, m in enumerate(masses) for b, n in enumerate(masses) if m + n <= 800_000_000}
    found = [(r.point_id, r.neighbor_id) for r in got.collect()]
    assert len(found) == len(expected) and set(found) == expected
