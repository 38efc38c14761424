"""Jobs on the current points: distributions, positions, quality, occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mistgrid.operators import points as ops
from mistgrid.plans.common import CURRENT_CELLS_CTE, cells


def assemble_points(spark: SparkSession, base: str) -> DataFrame:
    """One sorted distribution per current point, with cell count, mass and zero count."""
    return ops.assemble_points(cells(spark, base))


def explode_points(spark: SparkSession, base: str) -> DataFrame:
    """Assembled distributions turned back into one row per point cell."""
    return ops.explode_points(ops.assemble_points(cells(spark, base)))


def normalize_weights(spark: SparkSession, base: str) -> DataFrame:
    """Current probabilities rescaled to sum to one per point, rounded to two places."""
    return ops.normalize_weights(cells(spark, base))


def expected_position(spark: SparkSession, base: str) -> DataFrame:
    """Per point and axis, the probability-weighted cell midpoint (not divided by mass)."""
    return ops.expected_position(cells(spark, base))


def point_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per point, flags for mass away from one and for other than nine cells."""
    return ops.point_quality_report(cells(spark, base))


def cell_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Per space and cell, how many points list it and their total probability."""
    return ops.cell_occupancy(cells(spark, base))


def hot_cells(spark: SparkSession, base: str) -> DataFrame:
    """Per space, the twenty most listed cells and the pairs each one costs."""
    return ops.hot_cells(cells(spark, base), top=20)


# Reference SQL (DuckDB) for the jobs above, used by the tests.
CELL_OCCUPANCY_SQL = CURRENT_CELLS_CTE + """
SELECT space_id, cell, count(*) AS n_points, sum(prob) AS total_prob FROM cur GROUP BY space_id, cell
"""

HOT_CELLS_SQL = CURRENT_CELLS_CTE + """,
occ AS (SELECT space_id, cell, count(*) AS n_points FROM cur GROUP BY space_id, cell)
SELECT space_id, rank, cell, n_points, n_points * (n_points - 1) // 2 AS pairs FROM (
  SELECT *, row_number() OVER (PARTITION BY space_id ORDER BY n_points DESC, cell ASC) AS rank FROM occ)
WHERE rank <= 20
"""

EXPECTED_POSITION_SQL = CURRENT_CELLS_CTE + """,
axes AS (
  SELECT space_id, point_id, prob, generate_subscripts(cell, 1) - 1 AS axis, unnest(cell) AS iv FROM cur
)
SELECT space_id, point_id, axis, CAST(sum((iv.lo + iv.hi) * prob) / 2 AS DECIMAL(24,9)) AS position
FROM axes GROUP BY space_id, point_id, axis
"""

POINT_QUALITY_REPORT_SQL = CURRENT_CELLS_CTE + """
SELECT space_id, point_id, count(*) AS n_cells, sum(prob) AS mass,
       count(*) FILTER (WHERE prob = 0) AS n_zero,
       abs(sum(prob) - 1) > 0.04 AS off_mass, count(*) <> 9 AS not_nine
FROM cur GROUP BY space_id, point_id
"""

NORMALIZE_WEIGHTS_SQL = CURRENT_CELLS_CTE + """,
units AS (
  SELECT space_id, point_id, cell, CAST(round(prob * 1000000000) AS HUGEINT) AS u,
         CAST(round(sum(prob) OVER (PARTITION BY point_id) * 1000000000) AS HUGEINT) AS w
  FROM cur
),
parts AS (SELECT *, (u * 100) // w AS f, (u * 100) % w AS r FROM units WHERE w > 0)
SELECT space_id, point_id, cell,
       CAST(CAST(CASE WHEN 2 * r > w THEN f + 1 WHEN 2 * r = w THEN f + f % 2 ELSE f END AS DOUBLE) / 100
            AS DECIMAL(12,9)) AS prob
FROM parts
"""

ASSEMBLE_POINTS_SQL = CURRENT_CELLS_CTE + """
SELECT space_id, point_id, list({'cell': cell, 'prob': prob} ORDER BY cell) AS cells,
       CAST(count(*) AS INT) AS n_cells, CAST(sum(prob) AS DECIMAL(22,9)) AS mass,
       CAST(count(*) FILTER (WHERE prob = 0) AS INT) AS n_zero
FROM cur GROUP BY space_id, point_id
"""

EXPLODE_POINTS_SQL = CURRENT_CELLS_CTE + """
SELECT space_id, point_id, cell, prob FROM cur
"""
