"""The neighbour graph and density clustering, without listing every pair.

``q`` is a neighbour of ``p`` when ``d(p, q) <= eps``. For pairs sharing a
cell ``d`` comes from the cell join (see ``distance``). For pairs sharing
none, both metrics give ``d = M(p) + M(q)``; and since ``d <= M(p) + M(q)``
for every pair, all pairs with ``M(p) + M(q) <= eps`` are neighbours. The
neighbour relation is therefore

    E (cell-sharing pairs within eps)  +  T (pairs whose masses sum to <= eps).

T can be quadratic (at eps = 1.99 about half of all pairs), so it is never
listed for clustering:

* **degree**: ``|T(p)|`` is the number of points whose mass is at most
  ``eps - M(p)``, a range count over the (pre-aggregated) mass histogram;
  E-pairs already inside T are not counted twice.
* **core components**: inside T, every core with an edge is adjacent to the
  lightest core ``c0``, so T restricted to cores is connected like the star
  of edges ``(c0, c)`` with ``M(c) + M(c0) <= eps``.
* **candidates**: a point reaches ``c0``'s component through T when
  ``M(p) + M(c0) <= eps``. The only other T-reachable cores are cores with
  ``M(c) > eps - M(c0)`` seen from points lighter than ``c0``; those two
  rare sets are joined directly.

Everything is grouped by ``keys`` (``space_id``, or ``run_id, space_id`` for a
batch of requests, plus ``slab_id`` inside slabs). Per-group settings
``eps`` and ``min_pts`` travel as columns, so one plan serves many requests.
Tables with one row per group (settings, the lightest point or core) are
bounded by the number of spaces, requests and slabs. They are broadcast, so
points and pairs are never shuffled on the few group keys alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mistgrid.functions.cells import UNITS, from_units, to_units
from mistgrid.operators.distance import DEFAULT_HOT_ROWS, TILE, massed, metric_expr, pair_stats, tiled_sides, unit_masses
from mistgrid.operators.graph import connected_components
from mistgrid.operators.supports import grouped_by_support, outside_mass, sharing_supports
from mistgrid.session import Stages

EPS_TYPE = T.DecimalType(12, 6)
BUCKET_UNITS = UNITS // 64
DIGIT_BITS = 12


def eps_literal(eps) -> F.Column:
    """eps as an exact count of nano-units (0.8 is 800000000, not a binary double)."""
    return F.lit(int(Decimal(str(eps)) * UNITS)).cast("long")


def fixed_settings(eps, min_pts: int, metric: str = "support") -> dict:
    """Settings shared by every group, as literal columns."""
    return {"eps": eps_literal(eps), "min_pts": F.lit(int(min_pts)), "metric": F.lit(metric)}


def attach_settings(df: DataFrame, settings, on: list[str]) -> DataFrame:
    """Adds eps (nano-units), min_pts, metric: literals from a dict, or a join on those of ``on`` that the settings have.

    A settings table may carry eps as a decimal; it is converted exactly.
    """
    if isinstance(settings, dict):
        out = df
        for name, col in settings.items():
            out = out.withColumn(name, col)
        return out
    if isinstance(settings.schema["eps"].dataType, T.DecimalType):
        settings = settings.withColumn("eps", to_units(F.col("eps")))
    return df.join(F.broadcast(settings), [c for c in on if c in settings.columns])


def graph_inputs(cells: DataFrame, settings, base_keys: tuple[str, ...] = ("space_id",),
                 hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Points and cell-sharing pairs with per-group settings attached.

    The cell join runs once per ``base_keys`` group; a settings table with
    extra key columns (such as ``run_id``) then fans the much smaller pair
    table out to every request on that group.
    """
    base = list(base_keys)
    points = attach_settings(unit_masses(cells, base_keys), settings, base)
    pairs = pair_stats(cells, base_keys, hot_rows=hot_rows)
    pairs = attach_settings(pairs, settings, base).withColumn("distance", metric_expr(F.col("metric")))
    return points, pairs


def range_count(values: DataFrame, probes: DataFrame, keys: list[str]) -> DataFrame:
    """For each probe ``(keys, t)``, the total ``n`` of values with ``value <= t``.

    A running total over a group would put all its values into one task.
    The numbers are cut into digits of ``DIGIT_BITS`` bits instead, as in a
    tree: a running total is taken only among the nodes under one parent, at
    most ``2 ** DIGIT_BITS`` of them, and the totals before the parents are added. The
    topmost level has a node for every 0.017 of mass.
    """
    val = values.select(*keys, F.col("value").cast("long").alias("v"), F.col("n").cast("long").alias("n"), F.lit(False).alias("_asked"))
    prb = probes.select(*keys, F.col("t").cast("long").alias("v"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("_asked"))
    nodes = val.unionByName(prb).groupBy(*keys, "v").agg(F.sum("n").alias("n"), F.bool_or("_asked").alias("_asked"))
    middle, top = (nodes.groupBy(*keys, F.shiftright("v", DIGIT_BITS * level).alias("v")).agg(F.sum("n").alias("n")) for level in (1, 2))

    def running(level: DataFrame, last: int, *parent: str) -> DataFrame:
        window = Window.partitionBy(*keys, *parent).orderBy("v").rowsBetween(Window.unboundedPreceding, last)
        return level.withColumn("_sum", F.coalesce(F.sum("n").over(window), F.lit(0)))

    def below_parents(level: DataFrame, last: int, parents: DataFrame) -> DataFrame:
        before = parents.select(*keys, F.col("v").alias("_parent"), F.col("_sum").alias("_before"))
        inside = running(level.withColumn("_parent", F.shiftright("v", DIGIT_BITS)), last, "_parent")
        return inside.join(before, [*keys, "_parent"]).withColumn("_sum", F.col("_sum") + F.col("_before")).drop("_parent", "_before")

    counted = below_parents(nodes, 0, below_parents(middle, -1, running(top, -1)))
    return counted.where("_asked").select(*keys, F.col("v").alias("t"), F.col("_sum").alias("count"))


def mirrored(pairs: DataFrame, keys: list[str], cols: tuple[str, ...] = ()) -> DataFrame:
    """Both directions of unordered pairs (mass_a/mass_b swap with the ids)."""
    fwd = pairs.select(*keys, "point_id", "neighbor_id", "mass_a", "mass_b", *cols)
    back = pairs.select(*keys, F.col("neighbor_id").alias("point_id"), F.col("point_id").alias("neighbor_id"),
                        F.col("mass_b").alias("mass_a"), F.col("mass_a").alias("mass_b"), *cols)
    return fwd.unionByName(back)


def degrees(points: DataFrame, near: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbour counts (self included) without listing mass-threshold pairs.

    ``points``: keys, point_id, mass, eps; ``near``: cell-sharing pairs within
    eps (unordered) with mass_a, mass_b, eps. Only points light enough to have
    a neighbour by mass alone take part in the range count.
    """
    lightest = points.groupBy(*keys).agg(F.min("mass").alias("_gmin"))
    probes = (points.join(F.broadcast(lightest), keys).where(F.col("mass") <= F.col("eps") - F.col("_gmin"))
              .select(*keys, "point_id", (F.col("eps") - F.col("mass")).alias("t")))
    hist = points.groupBy(*keys, F.col("mass").alias("value")).agg(F.count("*").alias("n"))
    counted = (probes.join(range_count(hist, probes, keys), [*keys, "t"])
               .select(*keys, "point_id", F.col("count").alias("_rc")))
    beyond = (mirrored(near, keys, ("eps",))
              .where(F.col("mass_a") + F.col("mass_b") > F.col("eps"))
              .groupBy(*keys, "point_id").agg(F.count("*").alias("_ex")))
    self_extra = F.when(F.lit(2) * F.col("mass") > F.col("eps"), F.lit(1)).otherwise(F.lit(0))
    return (points.join(counted, [*keys, "point_id"], "left").join(beyond, [*keys, "point_id"], "left")
            .withColumn("degree", (F.coalesce("_rc", F.lit(0)) + self_extra
                                   + F.coalesce("_ex", F.lit(0))).cast("long"))
            .drop("_rc", "_ex"))


def pairs_by_mass(left: DataFrame, right: DataFrame, keys: list[str], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """All pairs of a left and a right row of one group whose masses sum to at most ``eps``.

    ``left`` has ``keys..., point_id, mass, eps`` and ``right`` has ``keys..., point_id, mass``;
    the result has ``keys..., point_id, neighbor_id, mass_a, mass_b, eps``. The
    right masses are cut into bands. A left row meets only the bands that
    hold masses within its reach, and a crowded band is split into tiles.
    """
    def band(mass) -> F.Column:
        return F.floor(mass / F.lit(BUCKET_UNITS)).cast("int")

    lightest = right.groupBy(*keys).agg(F.min("mass").alias("_least"))
    within = left.join(F.broadcast(lightest), keys).where(F.col("mass") + F.col("_least") <= F.col("eps"))
    reach = F.sequence(band(F.col("_least")), band(F.col("eps") - F.col("mass")))
    held = right.select(*keys, band(F.col("mass")).alias("_band")).distinct()
    spread = within.select(*keys, "point_id", "mass", "eps", F.explode(reach).alias("_band"))
    lhs, rhs = tiled_sides(spread.join(F.broadcast(held), [*keys, "_band"], "left_semi"), right.withColumn("_band", band(F.col("mass"))),
                           [*keys, "_band"], hot_rows)
    place = [*keys, "_band", *TILE]
    other = rhs.select(*place, F.col("point_id").alias("neighbor_id"), F.col("mass").alias("mass_b"))
    return (lhs.withColumnRenamed("mass", "mass_a").join(other, place).where(F.col("mass_a") + F.col("mass_b") <= F.col("eps"))
            .select(*keys, "point_id", "neighbor_id", "mass_a", "mass_b", "eps"))


def threshold_pairs(points: DataFrame, keys: list[str]) -> DataFrame:
    """Unordered pairs with ``M(p) + M(q) <= eps`` (the mass-threshold part).

    Only points with ``M <= eps - (lightest mass of the group)`` can take
    part, so the join sees just those. The output is the answer itself and
    is quadratic when eps approaches twice the typical mass.
    """
    lightest = points.groupBy(*keys).agg(F.min("mass").alias("_gmin"))
    light = (points.join(F.broadcast(lightest), keys).where(F.col("mass") <= F.col("eps") - F.col("_gmin"))
             .select(*keys, "point_id", "mass", "eps"))
    return pairs_by_mass(light, light.drop("eps"), keys).where(F.col("point_id") < F.col("neighbor_id"))


def neighbor_edges(points: DataFrame, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Every neighbour edge, both directions plus self-loops, with its distance."""
    near = pairs.where(F.col("distance") <= F.col("eps"))
    far = (threshold_pairs(points, keys).join(near.select(*keys, "point_id", "neighbor_id"),
                                              [*keys, "point_id", "neighbor_id"], "left_anti")
           .withColumn("distance", F.col("mass_a") + F.col("mass_b")))
    cols = [*keys, "point_id", "neighbor_id", "mass_a", "mass_b", "distance"]
    both = mirrored(near.select(*cols).unionByName(far.select(*cols)), keys, ("distance",))
    loops = points.select(*keys, "point_id", F.col("point_id").alias("neighbor_id"),
                          F.col("mass").alias("mass_a"), F.col("mass").alias("mass_b"),
                          F.lit(0).cast("long").alias("distance"))
    return both.unionByName(loops).select(*keys, "point_id", "neighbor_id",
                                          from_units(F.col("distance")).alias("distance"))


@dataclass
class DensityModel:
    """The pieces every density clustering shares.

    ``points``: keys, point_id, mass, eps, min_pts, degree, is_core (mass
    and eps in nano-units).
    ``components``: keys, point_id, component_id for core points.
    ``candidates``: keys, point_id, component_id, one row per distinct
    candidate (the components of a point's core neighbours).
    """

    keys: list[str]
    points: DataFrame
    components: DataFrame
    candidates: DataFrame
    stages: Stages


def connect_cores(points: DataFrame, pairs: DataFrame, keys: list[str], stages: Stages,
                  name: str = "density") -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Neighbour pairs that share a cell, points with degrees, the lightest core per group, core components."""
    near = pairs.where(F.col("distance") <= F.col("eps")).select(
        *keys, "point_id", "neighbor_id", "mass_a", "mass_b", "eps")
    near = stages.keep(near, f"{name}_near")
    pts = degrees(points, near, keys).withColumn("is_core", F.col("degree") >= F.col("min_pts"))
    pts = stages.keep(pts, f"{name}_points")
    cores = pts.where("is_core").select(*keys, "point_id", "mass", "eps")
    core_ids = cores.select(*keys, "point_id")
    core_core = (near.join(core_ids, [*keys, "point_id"], "left_semi")
                 .join(core_ids.withColumnRenamed("point_id", "neighbor_id"), [*keys, "neighbor_id"], "left_semi")
                 .select(*keys, F.col("point_id").alias("src"), F.col("neighbor_id").alias("dst")))
    lightest = cores.groupBy(*keys).agg(F.min(F.struct("mass", "point_id")).alias("_c0")) \
        .select(*keys, F.col("_c0.mass").alias("_m0"), F.col("_c0.point_id").alias("_c0"))
    star = (cores.join(F.broadcast(lightest), keys)
            .where((F.col("point_id") != F.col("_c0")) & (F.col("mass") + F.col("_m0") <= F.col("eps")))
            .select(*keys, F.col("_c0").alias("src"), F.col("point_id").alias("dst")))
    comps = connected_components(core_ids.withColumnRenamed("point_id", "id"), core_core.unionByName(star),
                                 tuple(keys), stages=stages, name=f"{name}_cc")
    comps = stages.keep(comps.select(*keys, F.col("id").alias("point_id"), F.col("component").alias("component_id")),
                        f"{name}_components")
    return near, pts, lightest, comps


def build_model(points: DataFrame, pairs: DataFrame, keys: list[str], stages: Stages | None = None,
                name: str = "density") -> DensityModel:
    """Cores, core components and candidate lists for each group."""
    stages = stages or Stages(points.sparkSession)
    near, pts, lightest, comps = connect_cores(points, pairs, keys, stages, name)
    comp_of = comps.withColumnRenamed("point_id", "neighbor_id")
    via_cells = (mirrored(near, keys).join(comp_of, [*keys, "neighbor_id"])
                 .select(*keys, "point_id", "component_id"))
    return with_candidates(pts, lightest, comps, via_cells, keys, stages, name)


def with_candidates(pts: DataFrame, lightest: DataFrame, comps: DataFrame, via_cells: DataFrame, keys: list[str],
                    stages: Stages, name: str) -> DensityModel:
    """The model, given the components that points reach through shared cells; those reached by mass alone are added."""
    cores = pts.where("is_core").select(*keys, "point_id", "mass", "eps")
    own = comps.select(*keys, "point_id", "component_id")
    anchor = lightest.join(comps.withColumnRenamed("point_id", "_c0"), [*keys, "_c0"]) \
        .select(*keys, "_m0", F.col("component_id").alias("_k0"))
    with_anchor = pts.select(*keys, "point_id", "mass", "eps").join(F.broadcast(anchor), keys)
    via_anchor = (with_anchor.where(F.col("mass") + F.col("_m0") <= F.col("eps"))
                  .select(*keys, "point_id", F.col("_k0").alias("component_id")))
    faint = (with_anchor.where((F.col("mass") < F.col("_m0")) & (F.col("mass") + F.col("_m0") <= F.col("eps")))
             .select(*keys, "point_id", "mass", "eps"))
    heavy = (cores.join(F.broadcast(anchor), keys).where(F.col("mass") + F.col("_m0") > F.col("eps"))
             .join(comps, [*keys, "point_id"])
             .groupBy(*keys, F.col("component_id").alias("point_id")).agg(F.min("mass").alias("mass")))
    via_band = pairs_by_mass(faint, heavy, keys).select(*keys, "point_id", F.col("neighbor_id").alias("component_id"))
    cands = via_cells.unionByName(own).unionByName(via_anchor).unionByName(via_band).distinct()
    cands = stages.keep(cands, f"{name}_candidates")
    return DensityModel(keys, pts, comps, cands, stages)


def partners_within(sides: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys..., point_id, count``: with how many points of the other supports a point's ``value`` adds up to ``eps`` at most.

    ``sides`` has ``keys..., point_id, own, other, eps`` and ``value``, one row per point and support it may have partners in.
    """
    asked = sides.select(*keys, "own", "other", "point_id", (F.col("eps") - F.col(value)).alias("v"), F.lit(0).alias("given"))
    given = sides.select(*keys, F.col("other").alias("own"), F.col("own").alias("other"), F.lit(None).cast("long").alias("point_id"),
                         F.col(value).alias("v"), F.lit(1).alias("given"))
    so_far = Window.partitionBy(*keys, "own", "other").orderBy("v", F.desc("given")).rowsBetween(Window.unboundedPreceding, 0)
    counted = asked.unionByName(given).withColumn("count", F.sum("given").over(so_far)).where("given = 0")
    return counted.groupBy(*keys, "point_id").agg(F.sum("count").alias("count"))


def support_cores(cells: DataFrame, settings, keys: list[str], stages: Stages, name: str = "density",
                  base_keys: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What :func:`connect_cores` finds, under the support distance and without a list of pairs.

    Points of one support are at distance 0, so its cores are always connected, and
    two supports are connected by the two cores with the least mass outside the shared cells.
    Instead of pairs the first table has the ways through shared cells: ``keys..., point_id, component_id``.
    Supports are compared once per group of ``base_keys``, the keys of ``cells``; a settings table may add more keys.
    """
    base, at = base_keys or keys, [*keys, "point_id"]
    held = grouped_by_support(cells, base, stages, f"{name}_supports")
    points = attach_settings(held.select(*base, "point_id", "mass", "own", "n"), settings, base)
    sides = stages.keep(outside_mass(held, sharing_supports(held, base), base).drop("n"), f"{name}_outside")
    apart = sides.where("own <> other")

    def facing(sides: DataFrame, keys: list[str]) -> DataFrame:
        least = sides.groupBy(*keys, "own", "other").agg(F.min("rest").alias("_least"))
        return least.select(*keys, F.col("own").alias("other"), F.col("other").alias("own"), "_least")

    near = attach_settings(apart.join(facing(apart, base), [*base, "own", "other"]), settings, base).where(F.col("rest") + F.col("_least") <= F.col("eps"))
    near = stages.keep(near.select(*at, "own", "other", "rest", "eps"), f"{name}_near")

    lightest = points.groupBy(*keys).agg(F.min("mass").alias("_gmin"))
    light = stages.keep(points.join(F.broadcast(lightest), keys).where(F.col("mass") <= F.col("eps") - F.col("_gmin"))
                        .select(*at, "own", "mass", "eps"), f"{name}_light")
    by_mass = light.select(*at, (F.col("eps") - F.col("mass")).alias("t"))
    histogram = light.groupBy(*keys, F.col("mass").alias("value")).agg(F.count("*").alias("n"))
    by_mass = by_mass.join(range_count(histogram, by_mass, keys), [*keys, "t"]).select(*at, "count")
    both = partners_within(light.join(sides.select(*base, "point_id", "other"), [*base, "point_id"]), keys, "mass")
    others = (partners_within(near, keys, "rest").unionByName(by_mass).unionByName(both.withColumn("count", -F.col("count")))
              .groupBy(*at).agg(F.sum("count").alias("_others")))
    pts = points.join(others, at, "left").withColumn("degree", F.col("n") + F.coalesce("_others", F.lit(0))).drop("_others", "n")
    pts = stages.keep(pts.withColumn("is_core", F.col("degree") >= F.col("min_pts")), f"{name}_points")

    cores = pts.where("is_core").select(*at, "own", "mass", "eps")
    held_by = cores.groupBy(*keys, "own").agg(F.min("point_id").alias("id"))
    to_cores = stages.keep(facing(near.join(cores.select(*at), at, "left_semi"), keys), f"{name}_to_cores")
    reached = near.join(to_cores, [*keys, "own", "other"]).where(F.col("rest") + F.col("_least") <= F.col("eps")).select(*at, "own", "other")
    reached = stages.keep(reached, f"{name}_reached")
    first = cores.groupBy(*keys).agg(F.min(F.struct("mass", "point_id", "own")).alias("_c0")).select(*keys, "_c0.*")
    lightest = first.select(*keys, F.col("mass").alias("_m0"), F.col("point_id").alias("_c0"), F.col("own").alias("other"))
    star = cores.join(F.broadcast(lightest), keys).where(F.col("mass") + F.col("_m0") <= F.col("eps")).select(*keys, "own", "other")
    links = reached.join(cores.select(*at), at, "left_semi").select(*keys, "own", "other").unionByName(star).where("own <> other").distinct()
    edges = (links.join(held_by.withColumnRenamed("id", "src"), [*keys, "own"])
             .join(held_by.select(*keys, F.col("own").alias("other"), F.col("id").alias("dst")), [*keys, "other"]).select(*keys, "src", "dst"))
    joined = connected_components(held_by.select(*keys, "id"), edges, tuple(keys), stages=stages, name=f"{name}_cc")
    component = stages.keep(held_by.join(joined, [*keys, "id"]).select(*keys, "own", F.col("component").alias("component_id")), f"{name}_of_supports")
    comps = stages.keep(cores.join(component, [*keys, "own"]).select(*at, "component_id"), f"{name}_components")
    ways = (reached.select(*at, F.col("other").alias("own")).unionByName(pts.select(*at, "own"))
            .join(component, [*keys, "own"]).select(*at, "component_id"))
    return ways, pts.drop("own"), lightest.drop("other"), comps


def support_model(cells: DataFrame, settings, keys: list[str], stages: Stages, name: str = "density",
                  base_keys: list[str] | None = None) -> DensityModel:
    """The density model of a cell table under the support distance; equals :func:`build_model` on its pairs."""
    ways, pts, lightest, comps = support_cores(cells, settings, keys, stages, name, base_keys)
    return with_candidates(pts, lightest, comps, ways, keys, stages, name)


def model_by_metric(cells: DataFrame, settings: DataFrame, keys: list[str], stages: Stages, name: str = "density",
                    base_keys: list[str] | None = None) -> DensityModel:
    """The density model of groups that each have their own metric, eps and min_pts.

    Only groups under the L1 metric list the pairs that share a cell.
    """
    base = base_keys or keys
    by_pairs, by_support = (settings.where(F.col("metric") == metric) for metric in ("l1", "support"))

    def asked(mine: DataFrame) -> DataFrame:
        on = [c for c in base if c in mine.columns]
        return massed(cells, tuple(base)).join(F.broadcast(mine.select(*on).distinct()), on, "left_semi")

    if by_pairs.isEmpty():
        return support_model(asked(by_support), by_support, keys, stages, name, base)
    listed = build_model(*graph_inputs(asked(by_pairs), by_pairs, tuple(base)), keys, stages, f"{name}_l1")
    if by_support.isEmpty():
        return listed
    model = support_model(asked(by_support), by_support, keys, stages, name, base)
    both = (getattr(model, table).unionByName(getattr(listed, table)) for table in ("points", "components", "candidates"))
    return DensityModel(keys, *both, stages)


def model_of_edges(points: DataFrame, edges: DataFrame, keys: list[str], stages: Stages, name: str = "density") -> DensityModel:
    """The density model of neighbours that are given as a list.

    ``points`` has ``keys..., point_id, min_pts``; ``edges`` has ``keys...,
    point_id, neighbor_id``, each pair in both directions and no point with
    itself. A point's degree counts its rows and the point itself.
    """
    at = [*keys, "point_id"]
    counted = edges.groupBy(*at).agg(F.count("*").alias("_others"))
    degree = F.coalesce("_others", F.lit(0)) + 1
    pts = stages.keep(points.join(counted, at, "left").withColumn("degree", degree).drop("_others")
                      .withColumn("is_core", F.col("degree") >= F.col("min_pts")), f"{name}_points")
    cores = pts.where("is_core").select(*at)
    to_core = edges.join(cores.withColumnRenamed("point_id", "neighbor_id"), [*keys, "neighbor_id"], "left_semi")
    links = to_core.join(cores, at, "left_semi").where(F.col("point_id") < F.col("neighbor_id"))
    comps = connected_components(cores.withColumnRenamed("point_id", "id"),
                                 links.select(*keys, F.col("point_id").alias("src"), F.col("neighbor_id").alias("dst")),
                                 tuple(keys), stages=stages, name=f"{name}_cc")
    comps = stages.keep(comps.select(*keys, F.col("id").alias("point_id"), F.col("component").alias("component_id")), f"{name}_components")
    reached = edges.join(comps.withColumnRenamed("point_id", "neighbor_id"), [*keys, "neighbor_id"]).select(*at, "component_id")
    return DensityModel(keys, pts, comps, stages.keep(reached.unionByName(comps).distinct(), f"{name}_candidates"), stages)


def plain_members(model: DensityModel) -> DataFrame:
    """Plain DBSCAN: each point joins its smallest candidate (first claim wins)."""
    k = model.keys
    return model.candidates.groupBy(*k, "point_id").agg(F.min("component_id").alias("cluster_id")) \
        .select(*k, "cluster_id", "point_id")


def survival(model: DensityModel, name: str = "survival", max_rounds: int = 100000) -> DataFrame:
    """Which components survive when undersized clusters are disbanded in order.

    Components are decided in ascending id: one survives when at least
    ``min_pts`` of its candidate points have no smaller surviving candidate.
    Each round counts, per undecided component, ``sure`` (points whose
    smaller candidates are all dead) and ``possible`` (points with no smaller
    survivor); ``sure >= min_pts`` decides survival, ``possible < min_pts``
    death. The smallest undecided component always has ``sure = possible``,
    so every round decides at least one; most rounds decide many.

    The candidate rows that a round reads are those still open: rows of decided
    components leave the table, and so do rows of components that can no
    longer get their point because a smaller one survived.
    Returns keys, component_id, alive.
    """
    k = model.keys
    need = model.points.select(*k, "min_pts").distinct()
    sizes = model.candidates.groupBy(*k, "component_id").agg(F.count("*").alias("_n")).join(F.broadcast(need), k)
    state = sizes.select(*k, "component_id", "min_pts",
                         F.when(F.col("_n") < F.col("min_pts"), F.lit(-1)).otherwise(F.lit(0)).alias("state"))
    state = model.stages.keep(state, f"{name}_r0")
    still_open = model.candidates.select(*k, "point_id", "component_id")
    of_point = Window.partitionBy(*k, "point_id")
    for rnd in range(1, max_rounds + 1):
        if state.where(F.col("state") == 0).isEmpty():
            break
        alive = F.min(F.when(F.col("state") == 1, F.col("component_id"))).over(of_point)
        still_open = (still_open.join(state.where("state >= 0").select(*k, "component_id", "state"), [*k, "component_id"])
                      .withColumn("_alive", alive)
                      .where((F.col("state") == 0) & (F.col("_alive").isNull() | (F.col("_alive") > F.col("component_id"))))
                      .select(*k, "point_id", "component_id", (F.min("component_id").over(of_point) == F.col("component_id")).alias("_first")))
        still_open = model.stages.keep(still_open, f"{name}_open{rnd}")
        counts = still_open.groupBy(*k, "component_id").agg(F.count_if("_first").alias("_sure"), F.count("*").alias("_possible"))
        nxt = (state.join(counts, [*k, "component_id"], "left")
               .select(*k, "component_id", "min_pts",
                       F.when(F.col("state") != 0, F.col("state"))
                       .when(F.col("_sure") >= F.col("min_pts"), F.lit(1))
                       .when(F.coalesce("_possible", F.lit(0)) < F.col("min_pts"), F.lit(-1))
                       .otherwise(F.lit(0)).alias("state")))
        state = model.stages.keep(nxt, f"{name}_r{rnd}")
        still_open = still_open.drop("_first")
    else:
        raise RuntimeError("survival fixpoint did not finish")
    return state.select(*k, "component_id", (F.col("state") == 1).alias("alive"))


def disband_members(model: DensityModel, name: str = "survival") -> DataFrame:
    """Disbanding DBSCAN: each point takes its smallest surviving candidate."""
    k = model.keys
    alive = survival(model, name).where("alive").select(*k, "component_id")
    return (model.candidates.join(alive, [*k, "component_id"], "left_semi")
            .groupBy(*k, "point_id").agg(F.min("component_id").alias("cluster_id"))
            .select(*k, "cluster_id", "point_id"))


def drop_small(members: DataFrame, keys: list[str], min_size) -> DataFrame:
    """Removes clusters with fewer than ``min_size`` member rows; no reassignment.

    ``min_size`` is an int or the name of a per-group column of ``members``.
    Sizes come from a grouped count (partial aggregation), so a huge cluster
    never sits in one window group.
    """
    limit = F.lit(min_size) if isinstance(min_size, int) else F.col(min_size)
    sizes = members.groupBy(*keys, "cluster_id").agg(F.count("*").alias("_size"))
    return members.join(sizes, [*keys, "cluster_id"]).where(F.col("_size") >= limit).drop("_size")
