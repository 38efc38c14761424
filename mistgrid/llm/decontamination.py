"""Benchmark decontamination: documents that contain a test item, in DataFrame operations only.

Containment is one-sided: a short item inside a long document is a leak even
though the two texts are not alike. The search therefore keeps MinHash
minima of the items and cuts documents down to hashes that can be minima.

Items are partitioned by size. An item of ``n`` distinct shingles of which
a share ``least`` must occur can miss at most ``(1 - least) * n`` of them,
so one of its smallest ``floor((1 - least) * n) + 1`` hashes is in every
document that contains it. Each size partition keeps that many minima, and no
document hash above the partitions' largest minimum is looked up. Candidates
are then verified on the exact shingle texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mistgrid.llm.links import broadcast_if_few
from mistgrid.llm.text import explode_shingles, normal_text
from mistgrid.session import Stages


def item_shingles(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct shingles of the items: ``item_id, shingle, h, n_shingles``."""
    words = items.select(F.col(id_col).alias("item_id"), F.split(normal_text(F.col(text_col)), " ").alias("words"))
    shingles = explode_shingles(words.where(F.col("item_id").isNotNull()), ["item_id"], "words", size).distinct()
    return shingles.select("item_id", "shingle", F.xxhash64("shingle").alias("h"),
                           F.count(F.lit(1)).over(Window.partitionBy("item_id")).alias("n_shingles"))


def short_sizes(shingles: DataFrame, size: int) -> list[int]:
    """The word counts of items that are shorter than a shingle, at most ``size - 1`` numbers."""
    n_words = F.size(F.split("shingle", " ")).alias("n")
    return sorted(row.n for row in shingles.select(n_words).where(F.col("n") < size).distinct().collect())


def document_runs(words: DataFrame, sizes: list[int]) -> DataFrame:
    """``_id, shingle`` for the runs of words of every length in ``sizes``."""
    return reduce(DataFrame.unionByName, [explode_shingles(words, ["_id"], "words", size) for size in sizes])


def minima_by_size(shingles: DataFrame, least: float) -> DataFrame:
    """Each item's smallest hashes, ``item_id, h``, as many as its size partition needs.

    A partition holds the items of up to a power of two of shingles and uses
    the count that its largest size needs.
    """
    upper = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    keep = F.floor(upper * F.lit(1 - least) + F.lit(1e-9)) + 1
    ranked = shingles.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy("h")))
    return ranked.where(F.col("rank") <= keep).select("item_id", "h")


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                    least: float = 0.8, stages: Stages | None = None) -> DataFrame:
    """One row per document and item found in it: ``id_col, item_id, n_shared, n_shingles, containment``.

    ``containment`` is the share of the item's distinct word shingles that
    occur in the document, ``least`` or more; case and punctuation do not
    matter. An item with fewer words than a shingle is found where all of
    its words follow each other. Empty and null texts
    contain nothing and are contained nowhere; rows with a null id are left
    out. Rows that repeat count once, and an item id with several texts is
    one item. Other columns are ignored.
    """
    stages = stages or Stages(docs.sparkSession)
    shingles = stages.keep(item_shingles(items, item_id_col, item_text_col, shingle_words), "item_shingles")
    minima = stages.keep(minima_by_size(shingles, least), "item_minima")
    sizes = [*short_sizes(shingles, shingle_words), shingle_words]
    highest = minima.agg(F.max("h")).first()[0]

    words = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.split(normal_text(F.col(text_col)), " ").alias("words"))
    hashes = document_runs(words, sizes).select("_id", F.xxhash64("shingle").alias("h"))
    candidates = stages.keep(hashes.where(F.col("h") <= F.lit(highest)).join(broadcast_if_few(minima), "h")
                             .select("_id", "item_id").distinct(), "candidates")

    suspects = stages.keep(candidates.select("_id").distinct(), "suspects")
    found = document_runs(words.join(broadcast_if_few(suspects), "_id", "left_semi"), sizes)
    shared = (found.join(broadcast_if_few(shingles), "shingle").select("_id", "item_id", "n_shingles", "h").distinct()
              .groupBy("_id", "item_id", "n_shingles").agg(F.count(F.lit(1)).alias("n_shared")))
    return (shared.where(F.col("n_shared") >= F.col("n_shingles") * F.lit(least) - F.lit(1e-9))
            .join(candidates, ["_id", "item_id"])
            .select(F.col("_id").alias(id_col), "item_id", "n_shared", "n_shingles",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))
