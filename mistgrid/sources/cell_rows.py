"""Delivered cell rows: validation, quarantine and the current cell state.

A feed delivers one row per (point, cell), with re-deliveries, corrections
and broken rows. The current state keeps, per (point_id, cell), the valid
row delivered last (latest ``ingested_at``, ties to the larger ``row_id``).
The choice is a ``max`` over a struct, so it is a hash aggregate with a
map-side partial step: a cell corrected a million times costs one row per
map task in the shuffle, and the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mistgrid.functions.cells import PROB_TYPE, cells_valid_order, to_prob

REASONS = ("prob_null", "prob_range", "cell_null", "cell_arity", "cell_order")


def reject_reason(prob: Column, cell: Column, dimension: Column) -> Column:
    """The first failed check of a delivered row, null when the row is valid."""
    return (F.when(prob.isNull() | F.isnan(prob), F.lit("prob_null"))
            .when((prob < 0) | (prob > 1), F.lit("prob_range"))
            .when(cell.isNull(), F.lit("cell_null"))
            .when(dimension.isNull() | (F.size(cell) != dimension), F.lit("cell_arity"))
            .when(~cells_valid_order(cell, strict=True), F.lit("cell_order")))


def classify(cell_rows: DataFrame, spaces: DataFrame) -> DataFrame:
    """Every delivered row with its ``reason`` (null when valid).

    ``spaces`` is a small fixed-size table; Spark broadcasts it.
    """
    dims = spaces.select("space_id", F.col("dimension").alias("_dim"))
    joined = cell_rows.join(F.broadcast(dims), "space_id", "left")
    return joined.withColumn("reason", reject_reason(F.col("prob"), F.col("cell"), F.col("_dim"))) \
        .drop("_dim")


def valid_rows(cell_rows: DataFrame, spaces: DataFrame) -> DataFrame:
    """Valid rows with ``prob`` as DECIMAL(12,9); duplicates still present."""
    return (classify(cell_rows, spaces).where(F.col("reason").isNull())
            .withColumn("prob", to_prob(F.col("prob"))).drop("reason"))


def latest_per_cell(valid: DataFrame, keep_time: bool = False) -> DataFrame:
    """Per (point_id, cell), the row with the latest ingested_at, then row_id."""
    observed = ["observed_at"] if keep_time else []
    latest = F.max(F.struct("ingested_at", "row_id", "prob", "space_id", *observed)).alias("_last")
    cols = [F.col("_last.space_id").alias("space_id"), "point_id", "cell",
            F.col("_last.prob").cast(PROB_TYPE).alias("prob"), F.col("_last.row_id").alias("row_id")]
    if keep_time:
        cols += [F.col("_last.ingested_at").alias("ingested_at"),
                 F.col("_last.observed_at").alias("observed_at")]
    return valid.groupBy("point_id", "cell").agg(latest).select(*cols)


def current_cells(cell_rows: DataFrame, spaces: DataFrame, keep_time: bool = False) -> DataFrame:
    """One row per (point_id, cell): the last valid delivery.

    Columns: space_id, point_id, cell, prob DECIMAL(12,9), row_id; with
    ``keep_time`` also the kept row's ingested_at and observed_at, which
    merges into a stored table and lateness checks need.

    Delivered rows are hash-partitioned by point_id straight after the
    scan. That one exchange serves validation (a broadcast join keeps the
    partitioning), the deduplication (grouped by point_id and cell) and
    every later per-point step, and it spreads the work even when the
    input arrives as a few large files.
    """
    return latest_per_cell(valid_rows(cell_rows.repartition("point_id"), spaces), keep_time)


def cell_row_rejects(cell_rows: DataFrame, spaces: DataFrame) -> DataFrame:
    """Delivered rows that fail validation, with the first failing reason."""
    return (classify(cell_rows, spaces).where(F.col("reason").isNotNull())
            .select("row_id", "space_id", "point_id", "reason"))


def redelivered_points(cell_rows: DataFrame, spaces: DataFrame) -> DataFrame:
    """Points with a (point, cell) delivered validly more than once.

    ``repeated_cells`` counts such cells; ``corrected_cells`` those whose
    deliveries carry more than one distinct probability.
    """
    per_cell = (valid_rows(cell_rows, spaces)
                .groupBy("point_id", "cell")
                .agg(F.count("*").alias("n"), F.count_distinct("prob").alias("n_prob"),
                     F.max("space_id").alias("space_id"))
                .where(F.col("n") >= 2))
    return (per_cell.groupBy("point_id")
            .agg(F.max("space_id").alias("space_id"),
                 F.count("*").alias("repeated_cells"),
                 F.count_if(F.col("n_prob") > 1).alias("corrected_cells"))
            .select("space_id", "point_id", "repeated_cells", "corrected_cells"))


def ingest_counts(cell_rows: DataFrame, spaces: DataFrame, current: DataFrame) -> DataFrame:
    """Per space present in the delivery: rows, rejected, superseded, current, points.

    ``rows = rejected + superseded + current`` holds by construction.
    """
    classified = classify(cell_rows, spaces)
    totals = classified.groupBy("space_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    kept = current.groupBy("space_id").agg(F.count("*").alias("current"),
                                           F.count_distinct("point_id").alias("points"))
    return (totals.join(kept, "space_id", "left")
            .select("space_id", "rows", "rejected",
                    (F.col("rows") - F.col("rejected") - F.coalesce(F.col("current"), F.lit(0)))
                    .alias("superseded"),
                    F.coalesce(F.col("current"), F.lit(0)).alias("current"),
                    F.coalesce(F.col("points"), F.lit(0)).alias("points")))
