"""Audits of dumped local clusterings (one row per member) and of memberships.

Memberships are ``keys..., cluster_id, point_id`` (or, for dumps,
``run_id, slab_id, local_id, point_id``). A clean clustering yields no rows
from the overlap and duplicate audits; they exist to catch broken merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DUMP_KEYS = ["run_id", "slab_id"]


def overlapping_clusters(dump: DataFrame, keys: list[str] = DUMP_KEYS, cluster: str = "local_id") -> DataFrame:
    """Ordered pairs of clusters in the same group that list a common point.

    Each point pairs up the distinct clusters listing it; a point in many
    clusters yields that many pairs, which is the answer, not an artefact.
    """
    rows = dump.select(*keys, F.col(cluster).alias("cluster_id"), "point_id").distinct()
    other = rows.withColumnRenamed("cluster_id", "other_id")
    return (rows.join(other, [*keys, "point_id"]).where(F.col("cluster_id") != F.col("other_id"))
            .select(*keys, "cluster_id", "other_id").distinct())


def cluster_intersection(dump: DataFrame, keys: list[str] = DUMP_KEYS, cluster: str = "local_id") -> DataFrame:
    """Shared points of each overlapping pair (cluster_id < other_id) with copies = m * n."""
    counted = dump.groupBy(*keys, F.col(cluster).alias("cluster_id"), "point_id").agg(F.count("*").alias("_m"))
    other = counted.select(*keys, F.col("cluster_id").alias("other_id"), "point_id", F.col("_m").alias("_n"))
    return (counted.join(other, [*keys, "point_id"]).where(F.col("cluster_id") < F.col("other_id"))
            .select(*keys, "cluster_id", "other_id", "point_id", (F.col("_m") * F.col("_n")).alias("copies")))


def duplicate_members(dump: DataFrame, keys: list[str] = DUMP_KEYS, cluster: str = "local_id") -> DataFrame:
    """Points listed more than once in the same cluster, with the count."""
    return (dump.groupBy(*keys, cluster, "point_id").agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def orphan_members(dump: DataFrame, current_cells: DataFrame) -> DataFrame:
    """Distinct dumped members whose point has no current cell."""
    known = current_cells.select("point_id").distinct()
    return (dump.select("run_id", "slab_id", "local_id", "point_id").distinct()
            .join(known, "point_id", "left_anti")
            .select("run_id", "slab_id", "local_id", "point_id"))


def local_cluster_summary(dump: DataFrame) -> DataFrame:
    """Per run and slab: distinct local clusters, member rows, distinct points."""
    return dump.groupBy("run_id", "slab_id").agg(
        F.count_distinct("local_id").alias("n_clusters"), F.count("*").alias("n_rows"),
        F.count_distinct("point_id").alias("n_points"))


def cluster_summary(members: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct clusters and member rows per group (a repeated point counts each time)."""
    return members.groupBy(*keys).agg(F.count_distinct("cluster_id").alias("n_clusters"),
                                      F.count("*").alias("n_clustered"))
