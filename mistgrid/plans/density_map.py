"""Tiles of a zoomable map: how many points to expect in each area, and how many of them are clustered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.functions.cells import MASS_TYPE
from mistgrid.operators import density
from mistgrid.plans.common import cells
from mistgrid.plans.linear import model_for
from mistgrid.session import Stages

TOP_LEVEL = 10


def map_tiles(table: DataFrame, members: DataFrame, top_level: int = TOP_LEVEL) -> DataFrame:
    """One row per space, level and tile with at least one cell.

    A tile of level L spans 2^L by 2^L unit cells on the first two axes.
    ``n_points`` counts the points with a cell there, ``expected`` sums the cells'
    probabilities and ``clustered`` those of ``members``. Each point is summed up by tile
    first, so one row per point and tile enters the count, and only sums per tile are shuffled.
    """
    inside = members.select("space_id", "point_id", F.lit(True).alias("member"))
    rows = table.join(inside, ["space_id", "point_id"], "left").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(top_level))).alias("level"))

    def tile(axis: int) -> str:
        return f"CAST(coalesce(shiftright(get(cell, {axis}).lo, level), 0) AS BIGINT)"

    per_point = (rows.groupBy("space_id", "point_id", "member", "level", F.expr(tile(0)).alias("tile_x"), F.expr(tile(1)).alias("tile_y"))
                 .agg(F.sum("prob").alias("mass")))
    clustered = F.coalesce(F.sum(F.when(F.col("member"), F.col("mass"))), F.lit(0))
    return per_point.groupBy("space_id", "level", "tile_x", "tile_y").agg(
        F.count("*").alias("n_points"), F.sum("mass").cast(MASS_TYPE).alias("expected"), clustered.cast(MASS_TYPE).alias("clustered"))


def density_map(spark: SparkSession, base: str) -> DataFrame:
    """The map of every space's current points and their linear clustering."""
    stages = Stages(spark)
    table = stages.keep(cells(spark, base), "map_cells")
    return map_tiles(table, density.disband_members(model_for(table, stages=stages)))
