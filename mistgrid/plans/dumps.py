"""Jobs over dumped per-slab local clusterings (the ``slab_members`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mistgrid.operators import audit, slabs
from mistgrid.plans.common import CURRENT_CELLS_CTE, current
from mistgrid.session import Stages, fresh_work_dir
from mistgrid.sources import writers
from mistgrid.tables import load


def dump(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "slab_members")


def overlapping_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs of local clusters in one slab of one run that share a point."""
    return audit.overlapping_clusters(dump(spark, base))


def cluster_intersection(spark: SparkSession, base: str) -> DataFrame:
    """For each overlapping local-cluster pair, the shared points with multiplicity."""
    return audit.cluster_intersection(dump(spark, base))


def duplicate_members(spark: SparkSession, base: str) -> DataFrame:
    """Points listed more than once in the same local cluster."""
    return audit.duplicate_members(dump(spark, base))


def orphan_members(spark: SparkSession, base: str) -> DataFrame:
    """Dumped members whose point has no current cells."""
    return audit.orphan_members(dump(spark, base), current(spark, base))


def local_cluster_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run and slab, local clusters dumped, member rows and distinct points."""
    return audit.local_cluster_summary(dump(spark, base))


def merge_local_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Dumped local clusters of each run united when they share any point."""
    return slabs.merge_local_clusters(dump(spark, base), ["run_id"], stages=Stages(spark))


def combine_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Dumped local clusters folded together along cross-slab links only."""
    return slabs.merge_local_clusters(dump(spark, base), ["run_id"], across_only=True, stages=Stages(spark))


def local_cluster_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct dumped member with each of its current cells."""
    members = dump(spark, base).select("run_id", "slab_id", "local_id", "point_id").distinct()
    return (members.join(current(spark, base).select("point_id", "cell", "prob"), "point_id")
            .select("run_id", "slab_id", "local_id", "point_id", "cell", "prob"))


def write_local_clusters(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Dumped members with their cells, saved as Parquet partitioned by run and slab."""
    rows = local_cluster_cells(spark, base)
    target = path or f"{fresh_work_dir(spark, 'local')}/local_clusters"
    writers.write_local_clusters(rows, target)
    return rows



# Reference SQL (DuckDB) for the audits above, used by the tests.
OVERLAPPING_CLUSTERS_SQL = """
WITH m AS (SELECT DISTINCT run_id, slab_id, local_id, point_id FROM slab_members)
SELECT DISTINCT a.run_id, a.slab_id, a.local_id AS cluster_id, b.local_id AS other_id
FROM m a JOIN m b ON a.run_id = b.run_id AND a.slab_id = b.slab_id AND a.point_id = b.point_id
WHERE a.local_id <> b.local_id
"""

CLUSTER_INTERSECTION_SQL = """
WITH m AS (SELECT run_id, slab_id, local_id, point_id, count(*) AS n FROM slab_members
           GROUP BY run_id, slab_id, local_id, point_id)
SELECT a.run_id, a.slab_id, a.local_id AS cluster_id, b.local_id AS other_id, a.point_id, a.n * b.n AS copies
FROM m a JOIN m b ON a.run_id = b.run_id AND a.slab_id = b.slab_id AND a.point_id = b.point_id
WHERE a.local_id < b.local_id
"""

DUPLICATE_MEMBERS_SQL = """
SELECT run_id, slab_id, local_id, point_id, count(*) AS n FROM slab_members
GROUP BY run_id, slab_id, local_id, point_id HAVING count(*) > 1
"""

LOCAL_CLUSTER_SUMMARY_SQL = """
SELECT run_id, slab_id, count(DISTINCT local_id) AS n_clusters, count(*) AS n_rows,
       count(DISTINCT point_id) AS n_points
FROM slab_members GROUP BY run_id, slab_id
"""

ORPHAN_MEMBERS_SQL = CURRENT_CELLS_CTE + """
SELECT DISTINCT run_id, slab_id, local_id, point_id FROM slab_members m
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.point_id = m.point_id)
"""

WRITE_LOCAL_CLUSTERS_SQL = CURRENT_CELLS_CTE + """,
m AS (SELECT DISTINCT run_id, slab_id, local_id, point_id FROM slab_members)
SELECT m.run_id, m.slab_id, m.local_id, m.point_id, c.cell, c.prob FROM m JOIN cur c ON c.point_id = m.point_id
"""
