"""Points grouped by their support, the set of cells that they list.

All points of one support share the same cells with all points of another.
So shared cells are looked for once per pair of supports, not per pair of
points, and the support distance of two points falls into two parts, each
known from one point and the other's support alone:

    d(p, q) = (M(p) - p's mass in the shared cells) + (M(q) - q's mass in the shared cells)

A crowd of points on one block is a single support here, so the tables below
grow with the points and not with the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mistgrid.functions.cells import format_cell, to_units
from mistgrid.operators.distance import DEFAULT_HOT_ROWS, TILE, tiled_sides
from mistgrid.session import Stages


def grouped_by_support(cells: DataFrame, keys: list[str], stages: Stages, name: str = "supports") -> DataFrame:
    """``keys..., point_id, mass, held, own, support, n``: every point with its support.

    A support is named ``own`` after its smallest point and has ``n`` points;
    ``held`` are a point's probabilities in the order of ``support``, whose cells
    are written as text, which is short to shuffle and quick to compare.
    """
    units = F.col("pu") if "pu" in cells.columns else to_units(F.col("prob"))
    listed = (cells.select(*keys, "point_id", format_cell(F.col("cell")).alias("cell"), units.alias("pu")).groupBy(*keys, "point_id")
              .agg(F.sum("pu").alias("mass"), F.sort_array(F.collect_list(F.struct("cell", "pu"))).alias("rows")))
    alike = Window.partitionBy(*keys, "support")
    points = (listed.select(*keys, "point_id", "mass", F.col("rows.pu").alias("held"), F.col("rows.cell").alias("support"))
              .withColumns({"own": F.min("point_id").over(alike), "n": F.count("*").over(alike)}))
    return stages.keep(points, name)


def sharing_supports(points: DataFrame, keys: list[str], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``keys..., own, other, shared`` for supports with a common cell; ``shared`` are places in ``own``.

    Each support is also listed with itself, without places. Two supports meet
    once, not once from either side. The rows are partitioned by ``own``, so that
    a join with the points of the supports need not shuffle them again.
    """
    place = [*keys, "cell"]
    named = points.where(F.col("point_id") == F.col("own"))
    cells = named.select(*keys, "point_id", F.posexplode("support").alias("at", "cell"))
    hot = F.broadcast(cells.groupBy(*place).agg(F.count("*").alias("_k")).where(F.col("_k") > hot_rows).select(*place))

    def met(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        one, two = (side.select(*on, F.col("point_id").alias(name), F.col("at").alias(f"at_{name}")) for side, name in ((left, "own"), (right, "other")))
        return one.join(two, on).where("own < other").select(*keys, "own", "other", "at_own", "at_other")

    few, many = cells.join(hot, place, "left_anti"), cells.join(hot, place, "left_semi")
    pairs = met(few, few, place).unionByName(met(*tiled_sides(many, many, place, hot_rows), [*place, *TILE]))
    back = F.struct(F.col("other").alias("own"), F.col("own").alias("other"), F.col("at_other").alias("at"))
    both = pairs.select(*keys, F.inline(F.array(F.struct("own", "other", F.col("at_own").alias("at")), back)))
    selves = named.select(*keys, "own", F.col("own").alias("other"), F.lit(None).cast("int").alias("at"))
    return both.unionByName(selves).repartition(*keys, "own").groupBy(*keys, "own", "other").agg(F.collect_list("at").alias("shared"))


def outside_mass(points: DataFrame, sharing: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., point_id, own, n, other, rest``: each point's mass outside the cells it shares with another support."""
    inside = F.aggregate("shared", F.lit(0).cast("long"), lambda total, at: total + F.get("held", at))
    rest = F.when(F.col("own") == F.col("other"), F.lit(0)).otherwise(F.col("mass") - inside)
    return (points.select(*keys, "own", "n", "point_id", "mass", "held").join(sharing, [*keys, "own"])
            .select(*keys, "point_id", "own", "n", "other", rest.cast("long").alias("rest")))
