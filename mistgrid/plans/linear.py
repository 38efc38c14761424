"""Jobs on the linear (whole-space) density clustering of the current points.

Default settings: support metric, eps 0.80, min_pts 6, per space. The
disbanding clustering is the project's linear clustering: undersized
clusters dissolve as they are found and later clusters can take their
border points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.operators import density
from mistgrid.operators.distance import massed
from mistgrid.operators.points import expected_position
from mistgrid.operators.quality import silhouette
from mistgrid.plans.common import (CURRENT_CELLS_CTE, EPS, METRIC, MIN_PTS, NEIGHBOR_EDGES_CTE, cells,
                                   massed_cells, staged_with_mass)
from mistgrid.plans.neighbors import late_points, timed_current
from mistgrid.session import Stages

KEYS = ["space_id"]


def settled_inputs(cell_table: DataFrame, eps, min_pts: int, metric: str, stages: Stages,
                   name: str = "linear") -> tuple[DataFrame, DataFrame]:
    """Points and cell-sharing pairs of a cell table under one setting.

    The cell table is staged first, with masses: the cell join, the masses
    and the degrees all read it, and it should be computed once.
    """
    staged = staged_with_mass(massed(cell_table), stages, f"{name}_cells")
    return density.graph_inputs(staged, density.fixed_settings(eps, min_pts, metric))


def model_for(cell_table: DataFrame, eps=EPS, min_pts: int = MIN_PTS, metric: str = METRIC,
              stages: Stages | None = None, name: str = "linear") -> density.DensityModel:
    """The density model of a cell table, one group per space."""
    stages = stages or Stages(cell_table.sparkSession)
    if metric == METRIC:
        return density.support_model(massed(cell_table), density.fixed_settings(eps, min_pts, metric), KEYS, stages, name)
    points, pairs = settled_inputs(cell_table, eps, min_pts, metric, stages, name)
    return density.build_model(points, pairs, KEYS, stages=stages, name=name)


def linear_model(spark: SparkSession, base: str, work_dir: str | None = None, eps=EPS, min_pts: int = MIN_PTS,
                 metric: str = METRIC) -> density.DensityModel:
    return model_for(cells(spark, base), eps, min_pts, metric, stages=Stages(spark, work_dir))


def core_points(spark: SparkSession, base: str) -> DataFrame:
    """Per point, its neighbour count at eps 0.80 and whether it is a core for min_pts 6."""
    points, pairs = density.graph_inputs(massed_cells(spark, base), density.fixed_settings(EPS, MIN_PTS, METRIC))
    near = pairs.where(F.col("distance") <= F.col("eps"))
    return (density.degrees(points, near, KEYS)
            .select("space_id", "point_id", "degree", (F.col("degree") >= F.col("min_pts")).alias("is_core")))


def core_components(spark: SparkSession, base: str, eps=EPS, min_pts: int = MIN_PTS, metric: str = METRIC) -> DataFrame:
    """Core points grouped by connectivity through core-to-core edges."""
    stages = Stages(spark)
    if metric == METRIC:
        *_, components = density.support_cores(massed(cells(spark, base)), density.fixed_settings(eps, min_pts, metric), KEYS, stages)
    else:
        points, pairs = settled_inputs(cells(spark, base), eps, min_pts, metric, stages)
        *_, components = density.connect_cores(points, pairs, KEYS, stages)
    return components.select("space_id", "point_id", "component_id")


def threshold_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Core components at eps 1.80, where two light points are neighbours without a common cell.

    Such pairs can be a large share of all pairs; they are counted and
    connected through the lightest core of each space, never listed.
    """
    return core_components(spark, base, eps="1.80")


def dbscan(spark: SparkSession, base: str, eps=EPS, min_pts: int = MIN_PTS, metric: str = METRIC) -> DataFrame:
    """Plain density clustering: each point joins the first-found cluster reaching it."""
    return density.plain_members(linear_model(spark, base, None, eps, min_pts, metric))


def dbscan_disband(spark: SparkSession, base: str, work_dir: str | None = None, eps=EPS, min_pts: int = MIN_PTS,
                   metric: str = METRIC) -> DataFrame:
    """The linear clustering; with ``work_dir`` a stopped run of the same settings resumes from its last stage."""
    return density.disband_members(linear_model(spark, base, work_dir, eps, min_pts, metric))


def drop_small_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Plain clustering, then removal of clusters under min_pts members, no reassignment."""
    return density.drop_small(dbscan(spark, base), KEYS, MIN_PTS)


def label_points(spark: SparkSession, base: str) -> DataFrame:
    """Every current point with its linear cluster, or null and not clustered for noise."""
    model = linear_model(spark, base)
    members = density.disband_members(model)
    return (model.points.select("space_id", "point_id").join(members, KEYS + ["point_id"], "left")
            .select("space_id", "point_id", "cluster_id", F.col("cluster_id").isNotNull().alias("clustered")))


def cluster_points(spark: SparkSession, base: str) -> DataFrame:
    """The distribution behind every member of every linear cluster."""
    table = cells(spark, base)
    members = density.disband_members(model_for(table, stages=Stages(spark)))
    return (members.join(table, KEYS + ["point_id"])
            .select("space_id", "cluster_id", "point_id", "cell", "prob"))


def cluster_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """How near every clustered point is to its own cluster and to the next one."""
    stages = Stages(spark)
    table = staged_with_mass(cells(spark, base), stages)
    members = stages.keep(density.disband_members(model_for(table, stages=stages)), "members")
    return silhouette(members, table, KEYS)


def summary_of(members: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: distinct clusters, member rows, distinct points and noise."""
    per = members.groupBy(*keys).agg(F.count_distinct("cluster_id").alias("n_clusters"),
                                     F.count("*").alias("n_clustered"))
    pts = points.groupBy(*keys).agg(F.count_distinct("point_id").alias("n_points"))
    return (pts.join(per, keys, "left")
            .select(*keys, F.coalesce("n_clusters", F.lit(0)).alias("n_clusters"),
                    F.coalesce("n_clustered", F.lit(0)).alias("n_clustered"), "n_points",
                    (F.col("n_points") - F.coalesce("n_clustered", F.lit(0))).alias("n_noise")))


def cluster_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per space, linear clusters, clustered points, points and noise."""
    model = linear_model(spark, base)
    return summary_of(density.disband_members(model), model.points, KEYS)


def border_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Points reached by two or more clusters, with their candidates and both winners."""
    model = linear_model(spark, base)
    lists = (model.candidates.groupBy("space_id", "point_id")
             .agg(F.sort_array(F.collect_list("component_id")).alias("candidates"),
                  F.min("component_id").alias("plain_cluster"))
             .where(F.size("candidates") >= 2))
    disband = density.disband_members(model).select("space_id", "point_id",
                                                    F.col("cluster_id").alias("disband_cluster"))
    return (lists.join(disband, KEYS + ["point_id"], "left")
            .select("space_id", "point_id", "candidates", "plain_cluster", "disband_cluster"))


def cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per linear cluster: size, cores, borders and the spread of member positions."""
    table = cells(spark, base)
    model = model_for(table, stages=Stages(spark))
    members = density.disband_members(model)
    pos = (expected_position(table).where(F.col("axis") < 2)
           .groupBy("space_id", "point_id")
           .agg(F.max(F.when(F.col("axis") == 0, F.col("position"))).cast("double").alias("x"),
                F.max(F.when(F.col("axis") == 1, F.col("position"))).cast("double").alias("y")))
    rows = (members.join(model.points.select("space_id", "point_id", "is_core"), KEYS + ["point_id"])
            .join(pos, KEYS + ["point_id"], "left"))
    return (rows.groupBy("space_id", "cluster_id")
            .agg(F.count("*").alias("size"), F.count_if("is_core").alias("n_core"),
                 F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
                 F.min("x").alias("min_x"), F.max("x").alias("max_x"),
                 F.min("y").alias("min_y"), F.max("y").alias("max_y"))
            .select("space_id", "cluster_id", "size", "n_core", (F.col("size") - F.col("n_core")).alias("n_border"),
                    "mean_x", "mean_y", "min_x", "max_x", "min_y", "max_y"))


def noise_points(spark: SparkSession, base: str) -> DataFrame:
    """Noise points of the linear clustering with their degree and former core status."""
    model = linear_model(spark, base)
    members = density.disband_members(model)
    return (model.points.join(members, KEYS + ["point_id"], "left_anti")
            .select("space_id", "point_id", "degree", F.col("is_core").alias("was_core")))


def disband_vs_filter(spark: SparkSession, base: str) -> DataFrame:
    """Points whose cluster differs between disbanding and plain-then-filter."""
    model = linear_model(spark, base)
    a = density.disband_members(model).select("space_id", "point_id", F.col("cluster_id").alias("disband_cluster"))
    b = density.drop_small(density.plain_members(model), KEYS, MIN_PTS) \
        .select("space_id", "point_id", F.col("cluster_id").alias("filtered_cluster"))
    both = a.join(b, KEYS + ["point_id"], "full")
    return both.where(~F.col("disband_cluster").eqNullSafe(F.col("filtered_cluster"))) \
        .select("space_id", "point_id", "disband_cluster", "filtered_cluster")


SWEEP_EPS = ("0.66", "0.80", "0.90", "1.10")


def eps_sweep_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per space and eps in the sweep, linear clusters, members and cores.

    All settings run as one plan: shared cells are looked up once, and the sweep
    value is a group key next to ``space_id``.
    """
    from mistgrid.operators.density import EPS_TYPE
    table = massed_cells(spark, base)
    sweep = F.explode(F.array(*[F.lit(e) for e in SWEEP_EPS])).alias("eps_text")
    settings = (table.select("space_id").distinct().select("space_id", sweep)
                .select("space_id", F.col("eps_text").cast("decimal(4,2)").alias("sweep"),
                        F.col("eps_text").cast(EPS_TYPE).alias("eps"), F.lit(MIN_PTS).alias("min_pts"),
                        F.lit(METRIC).alias("metric")))
    keys = ["space_id", "sweep"]
    model = density.support_model(table, settings, keys, Stages(spark), "sweep", KEYS)
    members = density.disband_members(model, name="sweep_survival")
    per = members.groupBy(*keys).agg(F.count_distinct("cluster_id").alias("n_clusters"),
                                     F.count("*").alias("n_clustered"))
    cores = model.points.groupBy(*keys).agg(F.count_if("is_core").alias("n_core"))
    return (cores.join(per, keys, "left")
            .select("space_id", F.col("sweep").alias("eps"), F.coalesce("n_clusters", F.lit(0)).alias("n_clusters"),
                    F.coalesce("n_clustered", F.lit(0)).alias("n_clustered"), "n_core"))


def assign_late_points(spark: SparkSession, base: str) -> DataFrame:
    """Cluster on-time points, then attach each late point via its on-time core neighbours."""
    from mistgrid.operators.neighbors import range_query
    timed = staged_with_mass(timed_current(spark, base))
    table = massed(timed)
    late = late_points(timed)
    on_time = table.join(late, KEYS + ["point_id"], "left_anti")
    model = model_for(on_time, stages=Stages(spark), name="ontime")
    members = density.disband_members(model, name="ontime_survival")
    clustered_cores = (members.join(model.points.where("is_core").select("space_id", "point_id"),
                                    KEYS + ["point_id"], "left_semi")
                       .select("space_id", F.col("point_id").alias("neighbor_id"), "cluster_id"))
    edges = range_query(table, late, EPS, METRIC)
    best = (edges.join(clustered_cores, KEYS + ["neighbor_id"])
            .groupBy("space_id", "probe_id").agg(F.min("cluster_id").alias("cluster_id")))
    return (late.join(best.withColumnRenamed("probe_id", "point_id"), KEYS + ["point_id"], "left")
            .select("space_id", "point_id", "cluster_id"))


# Reference SQL (DuckDB) for the core flags, used by the tests.
CORE_POINTS_SQL = CURRENT_CELLS_CTE + NEIGHBOR_EDGES_CTE + """
SELECT space_id, point_id, count(*) AS degree, count(*) >= 6 AS is_core FROM edges GROUP BY space_id, point_id
"""
