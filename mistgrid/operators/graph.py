"""Connected components by large-star / small-star contraction.

The method follows Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). Each round is two grouped minimums and two joins, so
its cost grows with the edge list, and the number of rounds grows with the
logarithm of the longest path, not with the path itself. Plain label
propagation needs one round per hop, which hurts on spatial graphs.

Nodes are identified by ``keys`` (group columns such as ``space_id``) plus
an orderable ``id``; components never cross groups. The label of a
component is its smallest ``id``. Every round is written out (checkpoint or
work folder) so the plan stays short and a stopped run can resume.

A node with very many edges, a hub, would put them all under one join key.
Nodes with more than ``HUB_EDGES`` edges are therefore looked up in a
broadcast table, and their edges stay where they are. The limit rises with
the graph, so that there are never more than ``MOST_HUBS`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mistgrid.session import Stages

HUB_EDGES = 200_000
MOST_HUBS = 20_000


def _canon(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Edges as (src > dst), no self-loops, no repeats."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(*keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
            .distinct())


def _with_lowest(edges: DataFrame, low: DataFrame, keys: list[str], hub_edges: int | None) -> DataFrame:
    """``edges`` with the lowest neighbour ``_m`` of their ``src``; ``low`` has one row per node and its edge count ``_n``."""
    on = [*keys, "src"]
    if hub_edges is None:
        return edges.join(low.drop("_n"), on)
    hubs = F.broadcast(low.where(F.col("_n") > hub_edges).drop("_n"))
    others = edges.join(hubs, on, "left_anti").join(low.where(F.col("_n") <= hub_edges).drop("_n"), on)
    return edges.join(hubs, on).unionByName(others)


def _large_star(edges: DataFrame, keys: list[str], hub_edges: int | None = None) -> DataFrame:
    both = edges.unionByName(edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy(*keys, "src").agg(F.min("dst").alias("_m"), F.count("*").alias("_n"))
    low = low.select(*keys, "src", F.least("src", "_m").alias("_m"), "_n")
    out = (_with_lowest(both.where(F.col("dst") > F.col("src")), low, keys, hub_edges)
           .select(*keys, F.col("dst").alias("src"), F.col("_m").alias("dst")))
    return _canon(out, keys)


def _small_star(edges: DataFrame, keys: list[str], hub_edges: int | None = None) -> DataFrame:
    low = edges.groupBy(*keys, "src").agg(F.min("dst").alias("_m"), F.count("*").alias("_n"))
    leaves = _with_lowest(edges, low, keys, hub_edges).select(*keys, F.col("dst").alias("src"), F.col("_m").alias("dst"))
    centre = low.select(*keys, "src", F.col("_m").alias("dst"))
    return _canon(leaves.unionByName(centre), keys)


def graph_shape(edges: DataFrame, keys: list[str]) -> tuple[bool, int, int]:
    """Whether the edges are a star forest, the most edges at one node, and the number of edge ends.

    In a star forest every edge points a leaf at its component's smallest
    node. That holds exactly when no node is both a source and a target and
    no source has two targets, and it is the fixed point of both star steps.
    One aggregation answers all three.
    """
    ends = (edges.select(*keys, F.col("src").alias("n"), F.lit(1).alias("_out"), F.lit(0).alias("_in"))
            .unionByName(edges.select(*keys, F.col("dst").alias("n"), F.lit(0).alias("_out"), F.lit(1).alias("_in"))))
    per = ends.groupBy(*keys, "n").agg(F.sum("_out").alias("_out"), F.sum("_in").alias("_in"))
    unfinished = (F.col("_out") > 1) | ((F.col("_out") >= 1) & (F.col("_in") >= 1))
    found = per.agg(F.count_if(unfinished), F.max(F.col("_out") + F.col("_in")), F.sum(F.col("_out") + F.col("_in"))).first()
    return found[0] == 0, found[1] or 0, found[2] or 0


def connected_components(vertices: DataFrame, edges: DataFrame, keys: tuple[str, ...] = (),
                         stages: Stages | None = None, name: str = "cc",
                         max_rounds: int = 200, hub_edges: int = HUB_EDGES) -> DataFrame:
    """``keys..., id, component`` for every vertex; component = smallest id.

    ``vertices`` has ``keys..., id``; ``edges`` has ``keys..., src, dst``
    (undirected; both directions optional). Raises when the round limit is
    reached instead of returning partial labels.
    """
    keys = list(keys)
    spark = vertices.sparkSession
    stages = stages or Stages(spark)
    current = stages.keep(_canon(edges.select(*keys, "src", "dst"), keys), f"{name}_r0")
    for rnd in range(1, max_rounds + 1):
        finished, widest, ends = graph_shape(current, keys)
        if finished:
            break
        limit = max(hub_edges, ends // MOST_HUBS)
        limit = limit if widest > limit else None
        current = stages.keep(_small_star(_large_star(current, keys, limit), keys, limit), f"{name}_r{rnd}")
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = current.groupBy(*keys, "src").agg(F.min("dst").alias("_p"))
    return (vertices.select(*keys, "id").distinct()
            .join(parent.withColumnRenamed("src", "id"), [*keys, "id"], "left")
            .select(*keys, "id", F.coalesce(F.col("_p"), F.col("id")).alias("component")))
