"""Jobs over delivered cell rows: current state, quarantine, re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.plans.common import CURRENT_CELLS_CTE, current
from mistgrid.session import Stages, fresh_work_dir, publish, subfolders
from mistgrid.sources import cell_rows as rows
from mistgrid.tables import load

VERSION = "version-"
CURRENT_COLUMNS = ["space_id", "point_id", "cell", "prob", "row_id"]


def current_cells(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned, deduplicated current state of every point's cells."""
    return current(spark, base)


def cell_row_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows that fail validation, with the first failing reason."""
    return rows.cell_row_rejects(load(spark, base, "cell_rows"), load(spark, base, "spaces"))


def redelivered_points(spark: SparkSession, base: str) -> DataFrame:
    """Points delivered more than once, telling identical copies from corrections."""
    return rows.redelivered_points(load(spark, base, "cell_rows"), load(spark, base, "spaces"))


def current_state(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest complete version of the cell table in ``target``; None if it was never written.

    A Parquet table that lies directly in the folder counts as its first version.
    """
    versions = subfolders(spark, target, VERSION)
    if versions:
        return spark.read.parquet(f"{target}/{versions[-1]}")
    return spark.read.parquet(target) if subfolders(spark, target, "part-") else None


def delivery_name(cell_rows: DataFrame) -> str:
    """A name that the same delivered rows always get."""
    row = cell_rows.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row_id", "ingested_at", "prob")).alias("h")).first()
    return f"delivery={row.n}-{(row.h or 0) % (1 << 64):016x}"


def ingest_cell_rows(spark: SparkSession, cell_rows: DataFrame, spaces: DataFrame, target: str,
                     quarantine: str) -> DataFrame:
    """Validates a delivery, quarantines bad rows and upserts the rest into ``target``.

    Old state and new rows are merged by the delivery rule (latest
    ``ingested_at``, then larger ``row_id``), which is a maximum, so running
    a delivery again leaves the table's content unchanged. The merged table
    becomes a new version folder in one rename: a run that stops halfway
    leaves the version before it in force. Read it with
    :func:`current_state`; older versions stay until their owner removes them.

    Rejected rows go to ``quarantine`` with their reason, in a folder for
    each delivery. Returns per-space counts of the delivery.
    """
    publish(rows.cell_row_rejects(cell_rows, spaces), f"{quarantine}/{delivery_name(cell_rows)}")
    fresh = Stages(spark, fresh_work_dir(spark, "ingest")).keep(rows.current_cells(cell_rows, spaces, keep_time=True), "fresh")
    old = current_state(spark, target)
    merged = fresh if old is None else rows.latest_per_cell(fresh.unionByName(old.select(*fresh.columns)), keep_time=True)
    versions = subfolders(spark, target, VERSION)
    number = int(versions[-1].removeprefix(VERSION)) + 1 if versions else 1
    publish(merged, f"{target}/{VERSION}{number:010d}")
    return rows.ingest_counts(cell_rows, spaces, fresh)


def ingest_cell_rows_job(spark: SparkSession, base: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Ingests the folder's delivery into ``target`` (a new table by default) and reports counts per space."""
    work = fresh_work_dir(spark, "ingest-target")
    return ingest_cell_rows(spark, load(spark, base, "cell_rows"), load(spark, base, "spaces"),
                            target or f"{work}/current", quarantine or f"{work}/quarantine")


# Reference SQL (DuckDB) for the jobs above, used by the tests.
CURRENT_CELLS_SQL = CURRENT_CELLS_CTE + """
SELECT space_id, point_id, cell, prob, row_id FROM cur
"""

CELL_ROW_REJECTS_SQL = """
SELECT row_id, space_id, point_id, reason FROM (
  SELECT r.row_id, r.space_id, r.point_id,
    CASE WHEN r.prob IS NULL OR isnan(r.prob) THEN 'prob_null'
         WHEN r.prob < 0 OR r.prob > 1 THEN 'prob_range'
         WHEN r.cell IS NULL THEN 'cell_null'
         WHEN s.dimension IS NULL OR len(r.cell) <> s.dimension THEN 'cell_arity'
         WHEN coalesce(list_bool_or(list_transform(r.cell,
              lambda x: x IS NULL OR x.lo IS NULL OR x.hi IS NULL OR x.lo >= x.hi)), false) THEN 'cell_order'
    END AS reason
  FROM cell_rows r LEFT JOIN spaces s ON r.space_id = s.space_id)
WHERE reason IS NOT NULL
"""

REDELIVERED_POINTS_SQL = CURRENT_CELLS_CTE + """,
per_cell AS (
  SELECT max(space_id) AS space_id, point_id, cell, count(*) AS n, count(DISTINCT prob) AS n_prob
  FROM valid GROUP BY point_id, cell HAVING count(*) >= 2
)
SELECT max(space_id) AS space_id, point_id, count(*) AS repeated_cells,
       count(*) FILTER (WHERE n_prob > 1) AS corrected_cells
FROM per_cell GROUP BY point_id
"""

INGEST_COUNTS_SQL = CURRENT_CELLS_CTE + """,
rejected AS (""" + CELL_ROW_REJECTS_SQL + """),
totals AS (
  SELECT r.space_id, count(*) AS rows, count(j.row_id) AS rejected
  FROM cell_rows r LEFT JOIN rejected j ON j.row_id = r.row_id GROUP BY r.space_id
),
kept AS (SELECT space_id, count(*) AS current, count(DISTINCT point_id) AS points FROM cur GROUP BY space_id)
SELECT t.space_id, t.rows, t.rejected, t.rows - t.rejected - coalesce(k.current, 0) AS superseded,
       coalesce(k.current, 0) AS current, coalesce(k.points, 0) AS points
FROM totals t LEFT JOIN kept k ON k.space_id = t.space_id
"""
