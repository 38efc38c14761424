"""Jobs on the parallel clustering path, with the default split per table space.

Defaults: support metric, eps 0.80, min_pts 6, one split at
``floor(axis_length / 2)`` on axis 0, for every space whose source is a
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.operators import density, slabs
from mistgrid.operators.points import expected_position
from mistgrid.plans.common import (CURRENT_CELLS_CTE, EPS, METRIC, MIN_PTS, NEIGHBOR_EDGES_CTE, cells,
                                   staged_with_mass)
from mistgrid.plans.linear import model_for
from mistgrid.session import Stages
from mistgrid.tables import load

KEYS = ["space_id"]


def default_splits(spark: SparkSession, base: str) -> DataFrame:
    """One split at half the axis length, on axis 0, per table space."""
    return (load(spark, base, "spaces").where(F.col("source") == "table")
            .select("space_id", F.lit(0).alias("split_axis"),
                    F.array((F.col("axis_length") / 2).cast("int")).alias("splits")))


def cell_sizes(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "spaces").select("space_id", "cell_size")


def table_cells(spark: SparkSession, base: str) -> DataFrame:
    table = load(spark, base, "spaces").where(F.col("source") == "table").select("space_id")
    return cells(spark, base).join(table, "space_id", "left_semi")


def assign_slabs(spark: SparkSession, base: str) -> DataFrame:
    """Every current point's slab by its expected position on the split axis."""
    return slabs.assign_slabs(table_cells(spark, base), default_splits(spark, base), KEYS)


def halo_members(spark: SparkSession, base: str, table: DataFrame | None = None) -> DataFrame:
    table = table_cells(spark, base) if table is None else table
    assigned = slabs.assign_slabs(table, default_splits(spark, base), KEYS)
    return slabs.expand_halo(assigned, default_splits(spark, base), cell_sizes(spark, base), KEYS)


def expand_halo(spark: SparkSession, base: str) -> DataFrame:
    """Slab membership including the one-cell overlap copies below each split."""
    return halo_members(spark, base).select("space_id", "slab_id", "point_id", "is_halo")


def _local(spark: SparkSession, base: str, stages: Stages):
    table = staged_with_mass(table_cells(spark, base), stages)
    settings = load(spark, base, "spaces").select("space_id", F.lit(EPS).cast(density.EPS_TYPE).alias("eps"),
                                                  F.lit(MIN_PTS).alias("min_pts"), F.lit(METRIC).alias("metric"))
    return slabs.local_clusters(table, settings, halo_members(spark, base, table), KEYS, stages)


def local_dbscan(spark: SparkSession, base: str) -> DataFrame:
    """Plain density clustering run separately inside each slab, overlap included."""
    return _local(spark, base, Stages(spark))


def partitioned_dbscan(spark: SparkSession, base: str, work_dir: str | None = None,
                       local_path: str | None = None) -> DataFrame:
    """The parallel clustering: slabs with overlap, local clustering, merge, size filter.

    The local clusterings are staged (and, with ``local_path``, saved as
    Parquet per slab) before merging.
    """
    stages = Stages(spark, work_dir)
    local = stages.keep(_local(spark, base, stages), "local_clusters")
    if local_path:
        local.write.mode("overwrite").partitionBy("space_id", "slab_id").parquet(local_path)
    return slabs.partitioned_dbscan(local, KEYS, MIN_PTS, stages=stages)


def slab_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per space and slab, the points and overlap copies each slab holds."""
    return slabs.slab_balance(halo_members(spark, base), KEYS)


def split_lost_edges(spark: SparkSession, base: str) -> DataFrame:
    """Neighbour edges at eps 0.80 that no slab sees whole."""
    table = staged_with_mass(table_cells(spark, base))
    points, pairs = density.graph_inputs(table, density.fixed_settings(EPS, MIN_PTS, METRIC))
    edges = density.neighbor_edges(points, pairs, KEYS)
    return slabs.lost_edges(edges, halo_members(spark, base, table), KEYS) \
        .select("space_id", "point_id", "neighbor_id", "distance")


def split_plan(spark: SparkSession, base: str) -> DataFrame:
    """For each possible split on axis 0, the balance, the copied points and the neighbour pairs lost."""
    table = staged_with_mass(table_cells(spark, base))
    points, pairs = density.graph_inputs(table, density.fixed_settings(EPS, MIN_PTS, METRIC))
    positions = expected_position(table).where("axis = 0")
    return slabs.split_plan(positions, density.neighbor_edges(points, pairs, KEYS), cell_sizes(spark, base), KEYS)


def compare_linear_parallel(spark: SparkSession, base: str) -> DataFrame:
    """Per table space, pair-counting agreement of the linear and parallel clusterings."""
    table = table_cells(spark, base)
    linear = density.disband_members(model_for(table, stages=Stages(spark)))
    parallel = partitioned_dbscan(spark, base)
    return slabs.pair_agreement(linear, parallel, table.select("space_id", "point_id"), KEYS)


# Reference SQL (DuckDB) for the slab jobs, used by the tests: positions on
# axis 0, the default split at half the axis length, and the overlap copies.
SLABS_CTE = """,
pos AS MATERIALIZED (
  SELECT c.space_id, c.point_id,
         CAST(sum((c.cell[1].lo + c.cell[1].hi) * c.prob) / 2 AS DECIMAL(24,9)) AS position
  FROM cur c JOIN spaces s ON s.space_id = c.space_id WHERE s.source = 'table'
  GROUP BY c.space_id, c.point_id
),
slabs AS (
  SELECT p.space_id, p.point_id, p.position, s.axis_length // 2 AS split, s.cell_size,
         CAST(CASE WHEN p.position >= s.axis_length // 2 THEN 1 ELSE 0 END AS INT) AS slab_id
  FROM pos p JOIN spaces s ON s.space_id = p.space_id
),
halo AS (
  SELECT space_id, slab_id, point_id, false AS is_halo FROM slabs
  UNION ALL
  SELECT space_id, CAST(0 AS INT), point_id, true FROM slabs
  WHERE slab_id = 1 AND position >= split AND position <= split + cell_size
)
"""

ASSIGN_SLABS_SQL = CURRENT_CELLS_CTE + SLABS_CTE + """
SELECT space_id, point_id, position, slab_id FROM slabs
"""

EXPAND_HALO_SQL = CURRENT_CELLS_CTE + SLABS_CTE + """
SELECT space_id, slab_id, point_id, is_halo FROM halo
"""

SLAB_BALANCE_SQL = CURRENT_CELLS_CTE + SLABS_CTE + """
SELECT space_id, slab_id, count(*) AS n_points, count(*) FILTER (WHERE is_halo) AS n_halo
FROM halo GROUP BY space_id, slab_id
"""

SPLIT_LOST_EDGES_SQL = CURRENT_CELLS_CTE + NEIGHBOR_EDGES_CTE + SLABS_CTE + """
SELECT e.space_id, e.point_id, e.neighbor_id, e.distance FROM edges e
WHERE e.point_id < e.neighbor_id
  AND e.space_id IN (SELECT space_id FROM spaces WHERE source = 'table')
  AND NOT EXISTS (SELECT 1 FROM halo h1 JOIN halo h2 ON h1.space_id = h2.space_id AND h1.slab_id = h2.slab_id
                  WHERE h1.point_id = e.point_id AND h2.point_id = e.neighbor_id)
"""

SPLIT_PLAN_SQL = CURRENT_CELLS_CTE + NEIGHBOR_EDGES_CTE + SLABS_CTE + """,
choices AS (SELECT DISTINCT space_id, CAST(floor(position) AS BIGINT) AS split FROM pos),
balance AS (
  SELECT c.space_id, c.split, count(*) FILTER (WHERE p.position < c.split) AS n_below,
         count(*) FILTER (WHERE p.position >= c.split) AS n_above,
         count(*) FILTER (WHERE p.position BETWEEN c.split AND c.split + s.cell_size) AS n_copied
  FROM choices c JOIN pos p ON p.space_id = c.space_id JOIN spaces s ON s.space_id = c.space_id
  GROUP BY c.space_id, c.split
),
lost AS (
  SELECT c.space_id, c.split, count(*) AS n_lost
  FROM edges e JOIN pos a ON a.point_id = e.point_id JOIN pos b ON b.point_id = e.neighbor_id
  JOIN spaces s ON s.space_id = a.space_id
  JOIN choices c ON c.space_id = a.space_id AND a.position < c.split AND b.position > c.split + s.cell_size
  GROUP BY c.space_id, c.split
)
SELECT b.space_id, b.split, b.n_below, b.n_above, b.n_copied, coalesce(l.n_lost, 0) AS n_lost
FROM balance b LEFT JOIN lost l ON l.space_id = b.space_id AND l.split = b.split WHERE b.n_below > 0
"""
