"""Shared inputs of the ready-to-run jobs: a folder of tables in, DataFrames out.

Every job takes ``(spark, base)`` where ``base`` is a folder holding the
tables named in ``mistgrid.tables``. Default clustering settings are the
project's: support metric, eps 0.80, min_pts 6, per space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mistgrid.operators.distance import with_mass
from mistgrid.session import Stages
from mistgrid.sources.cell_rows import current_cells
from mistgrid.tables import load

EPS = "0.80"
MIN_PTS = 6
METRIC = "support"


def current(spark: SparkSession, base: str) -> DataFrame:
    """The current cell state of every table space (see ``current_cells``)."""
    return current_cells(load(spark, base, "cell_rows"), load(spark, base, "spaces"))


def cells(spark: SparkSession, base: str) -> DataFrame:
    """Current cells without the delivery id: space_id, point_id, cell, prob."""
    return current(spark, base).select("space_id", "point_id", "cell", "prob")


def staged_with_mass(table: DataFrame, stages: Stages | None = None, name: str = "cells") -> DataFrame:
    """A cell table with ``pu`` and ``mass`` (nano-units), written once and read back.

    The pair joins read the cell table on both sides and again for masses,
    hot cells and degrees. Writing it once keeps each of those branches a
    plain scan instead of a fresh run of the cleaning.
    """
    stages = stages or Stages(table.sparkSession)
    return stages.keep(with_mass(table), name)


def massed_cells(spark: SparkSession, base: str, stages: Stages | None = None) -> DataFrame:
    """Current cells with ``pu`` and ``mass``, staged (see ``staged_with_mass``)."""
    return staged_with_mass(cells(spark, base), stages)


# Reference SQL (DuckDB) shared by the SQL statements of the jobs: the valid
# delivered rows, the current cells and the point masses.
CURRENT_CELLS_CTE = """
WITH valid AS (
  SELECT r.row_id, r.space_id, r.point_id, r.cell, CAST(r.prob AS DECIMAL(12,9)) AS prob,
         r.ingested_at, r.observed_at
  FROM cell_rows r JOIN spaces s ON r.space_id = s.space_id
  WHERE r.prob IS NOT NULL AND NOT isnan(r.prob) AND r.prob >= 0 AND r.prob <= 1
    AND r.cell IS NOT NULL AND len(r.cell) = s.dimension
    AND NOT coalesce(list_bool_or(list_transform(r.cell,
          lambda x: x IS NULL OR x.lo IS NULL OR x.hi IS NULL OR x.lo >= x.hi)), false)
),
cur AS (
  SELECT space_id, point_id, cell, prob, row_id, ingested_at, observed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id, cell ORDER BY ingested_at DESC, row_id DESC) AS rn
    FROM valid) WHERE rn = 1
),
mass AS (
  SELECT space_id, point_id, sum(prob) AS mass, count(*) AS n_cells FROM cur GROUP BY space_id, point_id
)
"""

# Cell-sharing pairs with their sums (unordered, point_id < neighbor_id).
SHARED_PAIRS_CTE = """,
shared AS (
  SELECT a.space_id, a.point_id, b.point_id AS neighbor_id, count(*) AS shared_cells,
         sum(a.prob + b.prob) AS sum_pq, sum(least(a.prob, b.prob)) AS sum_min
  FROM cur a JOIN cur b ON a.space_id = b.space_id AND a.cell = b.cell AND a.point_id < b.point_id
  GROUP BY a.space_id, a.point_id, b.point_id
),
pairs AS (
  SELECT s.*, ma.mass AS mass_a, mb.mass AS mass_b,
         ma.mass + mb.mass - s.sum_pq AS support, ma.mass + mb.mass - 2 * s.sum_min AS l1
  FROM shared s JOIN mass ma ON ma.point_id = s.point_id JOIN mass mb ON mb.point_id = s.neighbor_id
)
"""

# Neighbour edges at eps 0.80 (support): sharing pairs within eps, pairs whose
# masses sum to at most eps, both directions, and self-loops.
NEIGHBOR_EDGES_CTE = SHARED_PAIRS_CTE + """,
near AS (
  SELECT space_id, point_id, neighbor_id, support AS distance FROM pairs WHERE support <= 0.80
  UNION
  SELECT a.space_id, a.point_id, b.point_id, a.mass + b.mass FROM mass a JOIN mass b
    ON a.space_id = b.space_id AND a.point_id < b.point_id AND a.mass + b.mass <= 0.80
  WHERE NOT EXISTS (SELECT 1 FROM shared s WHERE s.point_id = a.point_id AND s.neighbor_id = b.point_id)
),
edges AS MATERIALIZED (
  SELECT space_id, point_id, neighbor_id, distance FROM near
  UNION ALL SELECT space_id, neighbor_id, point_id, distance FROM near
  UNION ALL SELECT space_id, point_id, point_id, 0 FROM mass
)
"""

