"""Near-duplicate documents by SimHash, searched with pivot distance tables.

A document's fingerprint has a bit set if most hashes of its word shingles
have it set; documents whose fingerprints differ in a few bits are linked,
and the links' connected groups are the near-duplicate groups.

Exact copies fall together first, as one row per distinct fingerprint. For
each of these a pivot table holds the Hamming distances to many fixed
reference fingerprints. By the triangle inequality two fingerprints within
``max_distance`` bits have distances within ``max_distance`` of each other to
every reference, so the largest coordinate difference discards a pair before
its own distance is computed. Pairs come from equal bit blocks, which makes
the search an equi-join and not a comparison of everything with everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.llm.links import block_keys, bucket_links, within_distance
from mistgrid.operators.graph import connected_components
from mistgrid.session import Stages

HASH_SEED = 42
#: Shingles hashed at once; bounds the memory that a very long text takes.
SHINGLE_RUN = 1 << 16
REFERENCES = 16


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 if it has no words.

    A-Z are lower-cased, words lie between ASCII white space, and each run of
    ``shingle_words`` words is hashed, repeats included. A text with fewer
    words has one shingle, its whole sequence.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths), ends[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLE_RUN):
        spans = zip(starts[at:at + SHINGLE_RUN].tolist(), ends[at:at + SHINGLE_RUN].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` (signed 64-bit) of every row; a null text counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t or b"", shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                                  names=["id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(hashed, "id long, fingerprint long")


def pivot_table(fingerprint: Column) -> list[Column]:
    """Distances to the reference fingerprints, eight to a long."""
    references = [xxhash.xxh64_intdigest(b"reference", seed) - (1 << 63) for seed in range(REFERENCES)]
    distances = [F.bit_count(fingerprint.bitwiseXOR(F.lit(r))).cast("long") for r in references]
    return [reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(d, 8 * k) for k, d in enumerate(distances[at:at + 8])])
            .alias(f"pivots{at // 8}") for at in range(0, REFERENCES, 8)]


def pivots_allow(left: str, right: str, max_distance: int) -> Column:
    """Whether no reference tells the two fingerprints apart by more than ``max_distance``."""
    def lane(side: str, k: int) -> Column:
        return F.shiftright(F.col(f"{side}.pivots{k // 8}"), 8 * (k % 8)).bitwiseAND(F.lit(255))
    return reduce(lambda a, b: a & b, [F.abs(lane(left, k) - lane(right, k)) <= max_distance for k in range(REFERENCES)])


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                   max_distance: int = 3, blocks: int = 5, stages: Stages | None = None) -> DataFrame:
    """One row per document: ``id_col, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hexadecimal digits. ``component_id`` is
    the smallest id that can be reached over links of at most ``max_distance``
    differing bits, the document itself included. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Rows that repeat are
    all returned, in one group. A row whose id is null takes its group's
    smallest id, null if there is none. Other columns are ignored; an empty
    table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    stages = stages or Stages(spark)
    prints = stages.keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stages.keep(prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                           "distinct_fingerprints")
    nodes = distinct.where(F.col("id").isNotNull()).select("id", "copies", "fingerprint", *pivot_table(F.col("fingerprint")))
    members = nodes.select(F.explode(block_keys(F.col("fingerprint"), max_distance, blocks)).alias("key"), *nodes.columns).repartition("key")

    def alike(left: str, right: str) -> Column:
        return pivots_allow(left, right, max_distance) & within_distance(
            F.col(f"{left}.fingerprint"), F.col(f"{right}.fingerprint"), max_distance)

    links = bucket_links(members, alike, stages, "fingerprint")
    groups = connected_components(nodes.select("id"), links, stages=stages, name="fingerprint_groups")
    labelled = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labelled, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
