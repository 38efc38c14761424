"""Links between members of shared buckets, without listing every pair of a dense group."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mistgrid.operators.graph import connected_components
from mistgrid.session import Stages


def block_keys(fingerprint: Column, max_distance: int, blocks: int) -> Column:
    """Bucket keys of a 64-bit fingerprint by the pigeonhole principle.

    The bits are cut into ``blocks`` runs. Two fingerprints that differ in at
    most ``max_distance`` bits agree on at least ``blocks - max_distance``
    runs, so they share the key of one such choice. More blocks give longer
    keys and thus fewer chance meetings, at the price of more keys per row;
    raise them with the number of distinct fingerprints.
    """
    if not 0 <= max_distance < blocks <= 64:
        raise ValueError("blocks must be above max_distance and at most 64")
    edges = [64 * b // blocks for b in range(blocks + 1)]
    masks = [(1 << edges[b + 1]) - (1 << edges[b]) for b in range(blocks)]
    keys = []
    for place, chosen in enumerate(combinations(masks, blocks - max_distance)):
        mask = sum(chosen)
        mask -= (1 << 64) if mask >> 63 else 0
        keys.append(F.xxhash64(F.lit(place), fingerprint.bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def within_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Whether two 64-bit fingerprints differ in at most ``max_distance`` bits."""
    return F.bit_count(left.bitwiseXOR(right)) <= max_distance


def bucket_links(members: DataFrame, alike: Callable[[str, str], Column], stages: Stages, name: str,
                 like_hub: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Links ``src, dst`` that connect exactly what all alike pairs of a bucket would.

    ``members`` has ``key``, ``id``, ``copies`` and the columns that
    ``alike(left, right)`` compares; it is given the names of two structs with
    those columns. Each bucket first compares its members with the one that
    has most copies, the hub: variants are mostly made from a common original.
    The groups that these links form, over all buckets, are connected already,
    so only pairs from different groups are compared further. A dense group
    of thousands of variants thus never lists its pairs.

    ``like_hub`` may hold for more pairs than ``alike``; by default they are
    the same. Members already partitioned by ``key`` are not shuffled again.
    """
    like_hub = like_hub or alike
    row = F.struct((-F.col("copies")).alias("rank"), "id", *[c for c in members.columns if c not in ("key", "id", "copies")])
    packed = members.select("key", row.alias("row"))
    hubs = (packed.groupBy("key").agg(F.min("row").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    tagged = stages.keep(packed.join(hubs, "key").withColumn("near", F.coalesce(like_hub("hub", "row"), F.lit(False))),
                         f"{name}_buckets")
    to_hub = stages.keep(tagged.where(F.col("near") & (F.col("row.id") != F.col("hub.id")))
                         .select(F.col("row.id").alias("src"), F.col("hub.id").alias("dst")).distinct(), f"{name}_hub_links")
    joined = connected_components(tagged.select(F.col("row.id").alias("id")), to_hub, stages=stages, name=f"{name}_hubs")
    grouped = stages.keep(tagged.select("key", "row", F.col("row.id").alias("id")).join(joined, "id")
                          .select("key", "row", "component"), f"{name}_grouped")
    mixed = grouped.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("key")
    left = grouped.join(mixed, "key").select("key", F.col("row").alias("left"), F.col("component").alias("group"))
    right = grouped.select("key", F.col("row").alias("right"), F.col("component").alias("other_group"))
    rest = (left.join(right, "key").where((F.col("group") < F.col("other_group")) & alike("left", "right"))
            .select(F.col("left.id").alias("src"), F.col("right.id").alias("dst")))
    return to_hub.unionByName(rest).distinct()


def broadcast_if_few(table: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``table`` marked for broadcast if its row count is at most ``most_rows``.

    For narrow tables that are already written out, where the count is cheap.
    A larger one is left as it is and joined by a shuffle.
    """
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table
