"""Distances between uncertain points, computed over the cells they share.

Two points share a cell when both list an equal cell array (zero
probability included). Every distance here needs only the shared cells and
the two masses, so the all-pairs search becomes an equi-join on
``(keys, cell)`` followed by a grouped sum per pair:

* support (the project's metric): ``M(p) + M(q) - sum_S (p_c + q_c)``
* l1: ``M(p) + M(q) - 2 * sum_S min(p_c, q_c)``
* symmetric KL over shared cells only: ``sum_S (p_c - q_c) ln(p_c / q_c)``

A cell listed by k points yields k(k-1)/2 join rows. The rows of a cell
above ``hot_rows`` points are dealt into tiles on both sides, and every pair
of tiles meets under a key of its own. So each pair is still produced
exactly once, and no key holds more than about ``hot_rows`` rows a side however
hot the cell is. The table of hot cells is at most ``rows / hot_rows`` long. It
is broadcast, so that the cells need not be shuffled to find the hot ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mistgrid.functions.cells import from_units, to_units

DEFAULT_HOT_ROWS = 4096
#: Columns that place a row in the grid of tile pairs.
TILE = ["_tile_row", "_tile_column"]


def with_mass(cells: DataFrame, keys: tuple[str, ...] = ("space_id",)) -> DataFrame:
    """Cell rows with ``pu`` (probability) and ``mass`` (the point's total), in nano-units.

    The mass is a window over each point's own cells. On the current cell
    table, which is hash-partitioned by ``point_id``, the window needs no
    exchange. Rows that already carry both columns are returned unchanged.
    """
    if {"pu", "mass"} <= set(cells.columns):
        return cells
    units = cells.withColumn("pu", to_units(F.col("prob")))
    w = Window.partitionBy(*keys, "point_id")
    return units.withColumn("mass", F.sum("pu").over(w))


def massed(cells: DataFrame, keys: tuple[str, ...] = ("space_id",)) -> DataFrame:
    """``keys..., point_id, cell, prob, pu, mass``, reusing masses already present.

    Callers that run several joins over one cell table write
    ``with_mass(cells)`` once and pass it here, so no branch of the plan
    recomputes the cleaning or shuffles by point again for the mass.
    """
    cols = [*keys, "point_id", "cell", "prob"]
    if {"pu", "mass"} <= set(cells.columns):
        return cells.select(*cols, "pu", "mass")
    return with_mass(cells.select(*cols), keys)


def tiled_sides(left: DataFrame, right: DataFrame, on: list[str], most: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """``left`` and ``right`` with the columns ``TILE``, to be joined on ``on`` and these.

    The join has the same pairs as one on ``on`` alone, but the rows of a hot key
    spread over a grid of tile pairs. A side with more than ``most`` rows under a key is dealt by a hash of
    ``point_id`` into tiles of half that size on average, so that chance hardly ever
    fills one above ``most``. Each tile is copied once per tile of the other side.
    """
    def tiles(rows: DataFrame, name: str, other: str) -> DataFrame:
        n = F.ceil(F.count("*") * 2 / F.lit(most)).cast("int")
        return rows.groupBy(*on).agg(F.count("*").alias("_k"), n.alias(name)).where(F.col("_k") > most).select(*on, name, F.lit(1).alias(other))

    if left is right:
        hot = tiles(left, "_rows", "_one").select(*on, "_rows", F.col("_rows").alias("_columns"))
    else:
        hot = (tiles(left, "_rows", "_columns").unionByName(tiles(right, "_columns", "_rows"))
               .groupBy(*on).agg(F.max("_rows").alias("_rows"), F.max("_columns").alias("_columns")))

    def dealt(rows: DataFrame, own: str, other: str, tile: str, every: str) -> DataFrame:
        sized = rows.join(F.broadcast(hot), on, "left")
        place = F.pmod(F.xxhash64("point_id"), F.coalesce(own, F.lit(1))).cast("int")
        return sized.withColumns({tile: place, every: F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))}).drop("_rows", "_columns")

    return dealt(left, "_rows", "_columns", *TILE), dealt(right, "_columns", "_rows", *reversed(TILE))


def cell_join_stats(left: DataFrame, right: DataFrame, keys: tuple[str, ...] = ("space_id",),
                    ordered: bool = True, with_kl: bool = False,
                    hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per pair (left point, right point) sharing a cell, the sums distances need.

    Both inputs come from :func:`with_mass`. With ``ordered`` only pairs
    with ``point_id < neighbor_id`` are kept (one row per unordered pair of
    a self-join); otherwise every pair is kept, self pairs included. Sums
    and masses are in nano-units; the KL sum is a double.
    """
    keys = list(keys)
    cols = [*keys, "point_id", "cell", "pu", "mass"]
    lhs = left.select(*cols)
    lhs, rhs = tiled_sides(lhs, lhs if left is right else right.select(*cols), [*keys, "cell"], hot_rows)
    place = [*keys, "cell", *TILE]
    a = lhs.select(*place, F.col("point_id").alias("a"), F.col("pu").alias("pa"), F.col("mass").alias("ma"))
    b = rhs.select(*place, F.col("point_id").alias("b"), F.col("pu").alias("pb"), F.col("mass").alias("mb"))
    joined = a.join(b, place)
    if ordered:
        joined = joined.where(F.col("a") < F.col("b"))
    aggs = [F.count("*").cast("int").alias("shared_cells"),
            F.any_value("ma").alias("mass_a"), F.any_value("mb").alias("mass_b"),
            F.sum(F.col("pa") + F.col("pb")).alias("sum_pq"),
            F.sum(F.least("pa", "pb")).alias("sum_min")]
    if with_kl:
        pa, pb = F.col("pa").cast("double"), F.col("pb").cast("double")
        zero = (F.col("pa") == 0) | (F.col("pb") == 0)
        term = F.when(zero, F.lit(None).cast("double")).otherwise((pa - pb) / F.lit(1e9) * F.log(pa / pb))
        aggs += [F.sum(term).alias("kl_sum"), F.bool_or(zero).alias("zero_cell")]
    return (joined.groupBy(*keys, F.col("a").alias("point_id"), F.col("b").alias("neighbor_id"))
            .agg(*aggs))


def unit_masses(cells: DataFrame, keys: tuple[str, ...] = ("space_id",)) -> DataFrame:
    """``keys..., point_id, mass`` with the mass in nano-units."""
    if "mass" in cells.columns:
        return cells.groupBy(*keys, "point_id").agg(F.max("mass").alias("mass"))
    return cells.groupBy(*keys, "point_id").agg(F.sum(to_units(F.col("prob"))).alias("mass"))


def pair_stats(cells: DataFrame, keys: tuple[str, ...] = ("space_id",), with_kl: bool = False,
               hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per unordered pair sharing a cell (``point_id < neighbor_id``).

    Columns: ``keys..., point_id, neighbor_id, shared_cells, mass_a, mass_b,
    sum_pq, sum_min`` and, with ``with_kl``, ``kl_sum`` and ``zero_cell``.
    """
    base = massed(cells, tuple(keys))
    return cell_join_stats(base, base, keys, ordered=True, with_kl=with_kl, hot_rows=hot_rows)


def support_expr() -> Column:
    """Support distance of a pair_stats row, in nano-units."""
    return F.col("mass_a") + F.col("mass_b") - F.col("sum_pq")


def l1_expr() -> Column:
    """L1 distance of a pair_stats row, in nano-units."""
    return F.col("mass_a") + F.col("mass_b") - F.lit(2) * F.col("sum_min")


def metric_expr(metric: Column | str) -> Column:
    """The distance of a pair_stats row under ``metric`` ('support' or 'l1')."""
    m = F.lit(metric) if isinstance(metric, str) else metric
    return F.when(m == "l1", l1_expr()).otherwise(support_expr())


def check_metric(metric: str) -> str:
    value = (metric or "support").strip().lower()
    if value not in ("support", "l1"):
        raise ValueError(f"metric must be 'support' or 'l1', not {metric!r}")
    return value


def support_distance(cells: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Support distance of every unordered pair sharing a cell, per space."""
    return pair_stats(cells, hot_rows=hot_rows).select(
        "space_id", "point_id", "neighbor_id", "shared_cells", from_units(support_expr()).alias("distance"))


def l1_distance(cells: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """True L1 distance of every unordered pair sharing a cell, per space."""
    return pair_stats(cells, hot_rows=hot_rows).select(
        "space_id", "point_id", "neighbor_id", from_units(l1_expr()).alias("distance"))


def symmetric_kl(cells: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Symmetric KL over shared cells; null with ``zero_cell`` when a shared cell is 0."""
    return pair_stats(cells, with_kl=True, hot_rows=hot_rows).select(
        "space_id", "point_id", "neighbor_id",
        F.when(F.col("zero_cell"), F.lit(None).cast("double")).otherwise(F.col("kl_sum")).alias("kl"),
        "zero_cell")
