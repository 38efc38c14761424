"""Near-duplicate embeddings by cross-polytope hashing, verified by cosine.

A vector is turned by random signs and fast Hadamard transforms, and the axis
it then points along most, with its sign, is its hash. Two such hashes make a
bucket key; each of several tables gives a vector its best key and a second
one next to it (multiprobe). Vectors that share a bucket are compared exactly.

Buckets are compared in bounded tiles, a large bucket as many pairs of tiles,
so no task holds an unbounded group. A tile returns link counts and a
spanning forest, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mistgrid.operators.graph import connected_components
from mistgrid.session import Stages

TABLES = 10
TILE_ROWS = 1024
#: Rows handed to Python at once: many small buckets, or one pair of tiles.
GROUP_ROWS = 4096


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    width, step = vectors.shape[1], 1
    while step < width:
        pairs = vectors.reshape(len(vectors), -1, 2, step)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), width)
        step *= 2
    return vectors / np.sqrt(width)


def polytope_keys(vectors: np.ndarray, tables: int = TABLES, seed: int = 11) -> np.ndarray:
    """Bucket keys (row, 2 * tables): each table's best key and its nearest neighbour."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    rng, rows, keys = np.random.default_rng(seed), np.arange(len(vectors)), []
    for table in range(tables):
        best, second, gap = [], [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice((-1.0, 1.0), width))
            size = np.abs(turned)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            swap = size[rows, top[:, 0]] < size[rows, top[:, 1]]
            top[swap] = top[swap][:, ::-1]
            signed = 2 * top + (turned[rows[:, None], top] < 0)
            best.append(signed[:, 0])
            second.append(signed[:, 1])
            gap.append(size[rows, top[:, 0]] - size[rows, top[:, 1]])
        base = table * 4 * width * width
        keys.append(base + best[0] * 2 * width + best[1])
        keys.append(base + np.where(gap[0] < gap[1], second[0] * 2 * width + best[1], best[0] * 2 * width + second[1]))
    return np.stack(keys, axis=1)


def link_bucket(vectors: np.ndarray, keys: np.ndarray, key: int, part: np.ndarray, copies: np.ndarray,
                least: float) -> tuple[np.ndarray, np.ndarray]:
    """Link counts and group labels (smallest row number) of one bucket or pair of tiles.

    A pair that meets in several buckets counts only where the shared key is
    its smallest; a pair within one tile counts only in that tile's own turn.
    """
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if part.min() != part.max():
        linked &= part[:, None] != part[None, :]
    first, second = np.nonzero(np.triu(linked))
    counts = np.zeros(len(vectors), np.int64)
    for at in range(0, len(first), 1 << 16):
        a, b = first[at:at + (1 << 16)], second[at:at + (1 << 16)]
        earlier = np.zeros(len(a), bool)
        for k in range(keys.shape[1]):
            mine = keys[a, k]
            earlier |= (mine < key) & (keys[b] == mine[:, None]).any(1)
        np.add.at(counts, a[~earlier], copies[b[~earlier]])
        np.add.at(counts, b[~earlier], copies[a[~earlier]])
    labels = np.arange(len(vectors))
    while len(first):
        low = np.minimum(labels[first], labels[second])
        new = labels.copy()
        np.minimum.at(new, first, low)
        np.minimum.at(new, second, low)
        if (new == labels).all():
            break
        labels = new
    return counts, labels


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least: float = 0.98, stages: Stages | None = None) -> DataFrame:
    """One row per vector: ``id_col, n_links, component_id, kept``.

    Vectors with equal labels and a cosine of at least ``least`` (in double
    precision) are linked. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest id within reach, and ``kept``
    marks the vector that has it. Vectors that are null, empty, zero, or hold
    null or non-finite numbers, and those without a label, link with nothing.
    Vectors of different lengths are never linked. Rows with equal vectors
    count each other as links; rows with the same id share their result's
    component. Other columns are ignored.
    """
    stages = stages or Stages(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(label_col).alias("label"))
    usable = F.col("v").isNotNull() & F.col("label").isNotNull() & F.col("id").isNotNull() & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    distinct = stages.keep(rows.where(usable).groupBy("label", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                           "distinct_vectors")

    def hashed(frames):
        for frame in frames:
            for width, same in frame.groupby(frame["v"].map(len)):
                unit = np.stack(same["v"].to_numpy())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                yield pd.DataFrame({"id": same["id"].to_numpy(), "unit": list(unit), "width": width, "keys": list(polytope_keys(unit)),
                                    "copies": same["copies"].to_numpy(), "label": same["label"].astype(str).to_numpy()})

    units = stages.keep(distinct.mapInPandas(hashed, "id long, unit array<double>, width int, keys array<long>, copies long, label string"),
                        "unit_vectors")
    entries = units.select("id", "label", "width", F.explode(F.array_distinct("keys")).alias("key"))
    shared = (entries.groupBy("label", "width", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .withColumn("parts", F.ceil(F.col("n") / TILE_ROWS).cast("int")))
    tiles = (entries.join(shared, ["label", "width", "key"])
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("id", "key", "part", F.xxhash64("label", "width", "key", F.least("part", "other"), F.greatest("part", "other")).alias("tile")))
    tiles = stages.keep(tiles, "tiles")
    groups = max(1, tiles.count() // GROUP_ROWS)

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["tile", "id"])
        edges = np.flatnonzero(np.diff(frame["tile"].to_numpy(), prepend=np.nan, append=np.nan) != 0)
        ids, part, key, copies = (frame[c].to_numpy() for c in ("id", "part", "key", "copies"))
        found = [(np.zeros(0, np.int64),) * 3]
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                counts, labels = link_bucket(np.stack(frame["unit"].iloc[a:b]), np.stack(frame["keys"].iloc[a:b]), key[a], part[a:b],
                                             copies[a:b], least)
                some = (counts > 0) | (labels != np.arange(b - a))
                found.append((ids[a:b][some], counts[some], ids[a:b][labels][some]))
        return pd.DataFrame(dict(zip(("id", "n", "linked"), map(np.concatenate, zip(*found)))))

    links = stages.keep(tiles.join(units.select("id", "unit", "keys", "copies"), "id")
                        .groupBy(F.pmod(F.xxhash64("tile"), F.lit(groups))).applyInPandas(compared, "id long, n long, linked long"), "links")
    components = connected_components(distinct.select("id"), links.select(F.col("id").alias("src"), F.col("linked").alias("dst")),
                                      stages=stages, name="vector_groups")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    known = (distinct.join(components, "id").join(counts, "id", "left")
             .select("label", "v", "component", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    joined = rows.where(usable).join(known, ["label", "v"]).select("id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
