"""How well points fit their clusters, without comparing pairs of points.

The support distance is ``M(p) + M(q)`` less what the two points hold in
shared cells. The mean distance from ``p`` to a cluster is therefore
``M(p)`` plus the cluster's mean mass, less the shared amounts divided by
its size. In each cell of ``p`` these are ``p``'s probability for every member that
lists the cell, and the members' own: two sums per cluster and cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mistgrid.functions.cells import UNITS
from mistgrid.operators.distance import unit_masses


def shared_with_clusters(members: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., point_id, near_id, common``: what a point and the other members of a cluster hold in shared cells, summed over the members."""
    rows = cells.select(*keys, "point_id", "cell", "pu")
    home = members.select(*keys, "point_id", F.col("cluster_id").alias("near_id"))
    listed = rows.join(home, [*keys, "point_id"]).groupBy(*keys, "cell", "near_id").agg(F.count("*").alias("listing"), F.sum("pu").alias("held"))
    common = (rows.join(listed, [*keys, "cell"]).groupBy(*keys, "point_id", "near_id")
              .agg(F.sum(F.col("listing") * F.col("pu") + F.col("held")).alias("common"), F.sum("pu").alias("itself")))
    own = home.withColumn("inside", F.lit(2))
    return (common.join(own, [*keys, "point_id", "near_id"], "left")
            .select(*keys, "point_id", "near_id", (F.col("common") - F.coalesce("inside", F.lit(0)) * F.col("itself")).alias("common")))


def silhouette(members: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per clustered point: ``own_distance, other_distance, silhouette``.

    ``members`` has ``keys..., cluster_id, point_id``, one row per point;
    ``cells`` has ``cell, pu, mass`` of all points, in nano-units. ``other_distance`` is the
    smallest mean distance to another cluster of the group, null with
    ``silhouette`` where there is none. A cluster's only member has an
    ``own_distance`` of 0.
    """
    placed = members.join(unit_masses(cells, tuple(keys)), [*keys, "point_id"])
    clusters = placed.groupBy(*keys, "cluster_id").agg(F.count("*").alias("n"), F.sum("mass").alias("total"))
    common = shared_with_clusters(members, cells, keys)

    own = (placed.join(clusters, [*keys, "cluster_id"])
           .join(common.withColumnRenamed("near_id", "cluster_id"), [*keys, "point_id", "cluster_id"], "left"))
    others = F.col("n") - 1
    own_sum = others * F.col("mass") + F.col("total") - F.col("mass") - F.coalesce("common", F.lit(0))
    own = own.select(*keys, "cluster_id", "point_id", "mass",
                     F.when(others > 0, own_sum / others).otherwise(F.lit(0.0)).alias("own"))

    # Clusters that share no cell with a point are nearest where their mean mass is least. The bound
    # also holds for clusters that do share cells, so the least of both kinds is the nearest cluster.
    by_mass = Window.partitionBy(*keys).orderBy("mean", "cluster_id")
    lightest = (clusters.select(*keys, "cluster_id", (F.col("total") / F.col("n")).alias("mean"))
                .withColumn("place", F.row_number().over(by_mass)).where(F.col("place") <= 2)
                .groupBy(*keys).agg(F.min_by(F.struct("cluster_id", "mean"), "place").alias("first"),
                                    F.max(F.when(F.col("place") == 2, F.col("mean"))).alias("second")))
    sharing = (common.join(clusters.withColumnRenamed("cluster_id", "near_id"), [*keys, "near_id"])
               .join(members, [*keys, "point_id"]).where(F.col("near_id") != F.col("cluster_id"))
               .groupBy(*keys, "point_id").agg(F.min((F.col("total") - F.col("common")) / F.col("n")).alias("sharing")))
    apart = F.when(F.col("first.cluster_id") == F.col("cluster_id"), F.col("second")).otherwise(F.col("first.mean"))
    scored = (own.join(F.broadcast(lightest), keys).join(sharing, [*keys, "point_id"], "left")
              .withColumn("other", F.col("mass") + F.least(apart, F.col("sharing"))))
    score = F.when(F.col("other") == F.col("own"), F.lit(0.0)).otherwise(
        (F.col("other") - F.col("own")) / F.greatest("other", "own"))
    return scored.select(*keys, "cluster_id", "point_id", (F.col("own") / UNITS).alias("own_distance"),
                         (F.col("other") / UNITS).alias("other_distance"),
                         F.when(F.col("other").isNotNull(), score).alias("silhouette"))
