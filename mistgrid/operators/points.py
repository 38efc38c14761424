"""Per-point computations over a cell table.

A cell table has at least ``space_id, point_id, cell, prob``. These
operators group by ``point_id`` (one shuffle, with partial aggregation) or
work row by row; none of them collects a point's cells on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mistgrid.functions.cells import MASS_TYPE, PROB_TYPE

POSITION_TYPE = T.DecimalType(24, 9)


def point_masses(cells: DataFrame, keys: tuple[str, ...] = ("space_id",)) -> DataFrame:
    """``keys..., point_id, mass, n_cells`` with the exact mass of each point."""
    return cells.groupBy(*keys, "point_id").agg(
        F.sum("prob").cast(MASS_TYPE).alias("mass"), F.count("*").cast("int").alias("n_cells"))


def assemble_points(cells: DataFrame) -> DataFrame:
    """One row per point: its (cell, prob) pairs sorted by cell, with counts and mass."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col("cell"), F.col("prob").cast(PROB_TYPE).alias("prob"))))
    return (cells.groupBy("space_id", "point_id")
            .agg(pairs.alias("cells"),
                 F.count("*").cast("int").alias("n_cells"),
                 F.sum("prob").cast(MASS_TYPE).alias("mass"),
                 F.count_if(F.col("prob") == 0).cast("int").alias("n_zero")))


def explode_points(points: DataFrame) -> DataFrame:
    """The inverse of :func:`assemble_points`: one row per (point, cell)."""
    return points.select("space_id", "point_id", F.inline("cells"))


def normalize_weights(cells: DataFrame, scale: int = 2) -> DataFrame:
    """Each weight divided by its point's total, rounded half-even to ``scale`` places.

    Exact decimal division; points whose total is zero give no rows.
    """
    total = F.sum("prob").over(Window.partitionBy("point_id"))
    ratio = F.col("prob").cast(T.DecimalType(38, 18)) / F.col("_w")
    return (cells.withColumn("_w", total).where(F.col("_w") > 0)
            .select("space_id", "point_id", "cell",
                    F.bround(ratio, scale).cast(PROB_TYPE).alias("prob")))


def expected_position(cells: DataFrame) -> DataFrame:
    """Per point and axis, sum of (lo + hi) / 2 * prob, not divided by mass."""
    axes = cells.select("space_id", "point_id", "prob", F.posexplode("cell").alias("axis", "iv"))
    weighted = (F.col("iv.lo") + F.col("iv.hi")).cast(T.DecimalType(12, 0)) * F.col("prob")
    return (axes.groupBy("space_id", "point_id", "axis")
            .agg((F.sum(weighted) / F.lit(2)).cast(POSITION_TYPE).alias("position"))
            .select("space_id", "point_id", F.col("axis").cast("int").alias("axis"), "position"))


def point_quality_report(cells: DataFrame, mass_tolerance: str = "0.04") -> DataFrame:
    """Flags points that are not a nine-cell block of unit mass."""
    tol = F.lit(mass_tolerance).cast(T.DecimalType(4, 2))
    return (assemble_points(cells)
            .select("space_id", "point_id", "n_cells", "mass", "n_zero",
                    (F.abs(F.col("mass") - F.lit(1)) > tol).alias("off_mass"),
                    (F.col("n_cells") != 9).alias("not_nine")))


def cell_occupancy(cells: DataFrame) -> DataFrame:
    """Per (space, cell): points listing it and their total probability."""
    return cells.groupBy("space_id", "cell").agg(
        F.count("*").alias("n_points"), F.sum("prob").cast(MASS_TYPE).alias("total_prob"))


def hot_cells(cells: DataFrame, top: int = 20) -> DataFrame:
    """Per space, the ``top`` cells listed by the most points (a top-k report).

    ``rank <= top`` over a row number lets Spark keep only ``top`` rows per
    space in each map task before the shuffle.
    """
    occ = cell_occupancy(cells)
    w = Window.partitionBy("space_id").orderBy(F.col("n_points").desc(), F.col("cell").asc())
    return (occ.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("space_id", F.col("rank").cast("int").alias("rank"), "cell", "n_points",
                    F.shiftright(F.col("n_points").cast("long") * (F.col("n_points") - 1), 1).alias("pairs")))
