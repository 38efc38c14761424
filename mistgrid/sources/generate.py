"""A seeded, distributed generator of synthetic uncertain points.

Each point gets a centre cell whose lower bound on every axis is an integer
multiple of ``cell_size`` with ``cell_size <= lo < axis_length - cell_size``,
and nine cells forming the 3 x 3 block around it on axes 0 and 1 (further
axes stay at the centre cell). Its probabilities are nine independent
uniform weights divided by their sum and rounded half-even to two places,
exactly, in decimals. Every draw is a hash of (seed, space, point, index),
so the rows do not depend on partitioning; ids run from 0 to n - 1 per
space. The id range is ``spark.range`` over all spaces at once, so the work
spreads over the cluster however many points a space asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mistgrid.functions.cells import PROB_TYPE

# The 3 x 3 block on axes 0 and 1, in the project's cell order:
# centre, then around it starting upwards and turning clockwise.
BLOCK_OFFSETS = [(0, 0), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1), (-1, 0), (-1, 1)]
WEIGHT_LEVELS = 1_000_000


def _draw(seed: int, *parts) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(2 ** 62))


def generate_points(spark: SparkSession, spaces: DataFrame, n: int, seed: int = 7) -> DataFrame:
    """``n`` points for every row of ``spaces`` (space_id, dimension, axis_length, cell_size).

    Returns space_id, point_id, cell, prob.
    """
    indexed = spaces.select("space_id", "dimension", "axis_length", "cell_size").withColumn(
        "_idx", F.row_number().over(Window.orderBy("space_id")) - 1)
    n_spaces = indexed.count()
    ids = (spark.range(0, n * n_spaces)
           .select((F.col("id") / F.lit(n)).cast("long").alias("_idx"), (F.col("id") % F.lit(n)).alias("point_id")))
    pts = ids.join(F.broadcast(indexed), "_idx")
    slots = F.floor((F.col("axis_length") - F.lit(2) * F.col("cell_size")) / F.col("cell_size")).cast("long")
    centre = F.transform(F.sequence(F.lit(0), F.col("dimension") - 1), lambda axis: (
        (F.lit(1) + F.pmod(_draw(seed, F.col("space_id"), F.col("point_id"), F.lit(-1), axis), slots))
        * F.col("cell_size")).cast("int"))
    pts = pts.withColumn("_centre", centre)
    offsets = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for k, (dx, dy) in enumerate(BLOCK_OFFSETS)])
    rows = pts.select("space_id", "point_id", "cell_size", "_centre", F.inline(offsets))
    shift = F.array(F.col("dx"), F.col("dy"))
    cell = F.transform(F.col("_centre"), lambda lo, axis: F.struct(
        (lo + F.coalesce(F.get(shift, axis), F.lit(0)) * F.col("cell_size")).cast("int").alias("lo"),
        (lo + (F.coalesce(F.get(shift, axis), F.lit(0)) + 1) * F.col("cell_size")).cast("int").alias("hi")))
    weight = (F.lit(1) + F.pmod(_draw(seed, F.col("space_id"), F.col("point_id"), F.col("k")),
                                F.lit(WEIGHT_LEVELS))).cast(T.DecimalType(20, 0))
    total = F.sum("_w").over(Window.partitionBy("space_id", "point_id"))
    return (rows.select("space_id", "point_id", cell.alias("cell"), weight.alias("_w"))
            .withColumn("prob", F.bround(F.col("_w").cast(T.DecimalType(38, 18)) / total, 2).cast(PROB_TYPE))
            .select("space_id", "point_id", "cell", "prob"))
