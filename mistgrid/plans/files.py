"""Jobs that read and write dataset files: uploads, sidecars, exports, generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.operators import density
from mistgrid.plans.common import CURRENT_CELLS_CTE, cells, current
from mistgrid.plans.linear import model_for
from mistgrid.session import Stages, fresh_work_dir
from mistgrid.sources import text, writers
from mistgrid.sources.generate import generate_points
from mistgrid.tables import load

GENERATED_POINTS = 1000
GENERATOR_SEED = 7


def read_info(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Each text space's sidecar parsed into dimension and axis length.

    Readable ones are also written back as two clean lines, one folder per
    space, under ``path`` or a new work folder.
    """
    info = text.read_info(load(spark, base, "spaces"))
    text.write_info(info, path or f"{fresh_work_dir(spark, 'info')}/info")
    return info


def read_points(spark: SparkSession, base: str) -> DataFrame:
    """Accepted cells of the uploaded text datasets."""
    return text.read_points(load(spark, base, "text_lines"), load(spark, base, "spaces"))


def read_point_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank upload lines the reader rejects, with the reason."""
    return text.read_point_rejects(load(spark, base, "text_lines"), load(spark, base, "spaces"))


def load_text_dataset(spark: SparkSession, text_lines: DataFrame, spaces: DataFrame, target: str,
                      quarantine: str) -> DataFrame:
    """Parses uploads with their sidecars, quarantines rejects and writes the cell table.

    Every non-blank line ends either in ``target`` (accepted cells) or in
    ``quarantine`` with its reason; nothing is dropped silently. The parse
    is staged once and both outputs are read from it.
    """
    stages = Stages(spark, fresh_work_dir(spark, "load-text"))
    parsed = stages.keep(text.split_accepted(text.parse_lines(text_lines, text.space_dimensions(spaces))),
                         "parsed")
    (parsed.where(F.col("reason").isNotNull())
     .select("line_id", "space_id", "file_name", "line_no", "reason")
     .write.mode("overwrite").parquet(quarantine))
    (parsed.where(F.col("reason").isNull()).select("space_id", "point_id", "cell", "prob")
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)


def load_text_dataset_job(spark: SparkSession, base: str) -> DataFrame:
    """Loads the folder's uploads into a new typed cell table with a quarantine."""
    work = fresh_work_dir(spark, "text-dataset")
    return load_text_dataset(spark, load(spark, base, "text_lines"), load(spark, base, "spaces"),
                             f"{work}/cells", f"{work}/quarantine")


def write_points(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every current cell as a dataset line; also written as text, one folder per space."""
    lines = writers.format_points(current(spark, base))
    target = path or f"{fresh_work_dir(spark, 'points')}/dataset"
    writers.write_lines(lines, target, ("space_id",))
    return lines


def dataset_info(spark: SparkSession, base: str) -> DataFrame:
    """Per space, dimension and axis length shown by the data against the declared ones."""
    spaces = load(spark, base, "spaces")
    shown = cells(spark, base).groupBy("space_id").agg(
        F.max(F.size("cell")).cast("int").alias("data_dimension"),
        F.max(F.array_max(F.transform("cell", lambda x: x.hi))).cast("int").alias("min_axis_length"))
    joined = spaces.select("space_id", F.col("dimension").alias("declared_dimension"),
                           F.col("axis_length").alias("declared_axis_length")).join(shown, "space_id", "left")
    consistent = F.when(F.col("data_dimension").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.col("data_dimension") == F.col("declared_dimension"))
        & (F.col("min_axis_length") <= F.col("declared_axis_length")))
    return joined.select("space_id", "data_dimension", "min_axis_length", "declared_dimension",
                         "declared_axis_length", consistent.alias("consistent"))


def export_cluster_files(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Each linear cluster's cells as dataset lines, one folder per (space, cluster)."""
    table = cells(spark, base)
    members = density.disband_members(model_for(table, stages=Stages(spark)))
    lines = writers.cluster_lines(table, members)
    target = path or f"{fresh_work_dir(spark, 'clusters')}/clusters"
    writers.write_clusters(lines, target)
    return lines


def generate_dataset(spark: SparkSession, spaces: DataFrame, path: str, n: int = GENERATED_POINTS,
                     seed: int = GENERATOR_SEED) -> DataFrame:
    """Generates ``n`` points per table space and writes dataset and sidecar under ``path``.

    ``path/dataset/space_id=<id>/`` holds the text lines and
    ``path/info/space_id=<id>/`` the two-line sidecar.
    """
    table_spaces = spaces.where(F.col("source") == "table")
    generated = generate_points(spark, table_spaces, n, seed)
    stages = Stages(spark, f"{path}/stage")
    generated = stages.keep(generated, "cells")
    writers.write_points(generated, f"{path}/dataset")
    info = table_spaces.select("space_id", "dimension", "axis_length", F.lit(True).alias("ok"))
    text.write_info(info, f"{path}/info")
    return generated


def generate_dataset_job(spark: SparkSession, base: str) -> DataFrame:
    """1000 seeded synthetic points per table space, written with their sidecars."""
    return generate_dataset(spark, load(spark, base, "spaces"), fresh_work_dir(spark, "generated"))


# Reference SQL (DuckDB) for the jobs above, used by the tests.
READ_INFO_SQL = r"""
WITH lines AS (
  SELECT space_id, list_filter(list_transform(string_split_regex(info_text, '\r?\n'),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS l
  FROM spaces WHERE info_text IS NOT NULL
),
parsed AS (
  SELECT space_id,
    CASE WHEN regexp_full_match(coalesce(l[1], ''), '[0-9]+') THEN TRY_CAST(l[1] AS INTEGER) END AS d,
    CASE WHEN regexp_full_match(coalesce(l[2], ''), '[0-9]+') THEN TRY_CAST(l[2] AS INTEGER) END AS a
  FROM lines
)
SELECT space_id,
  CASE WHEN d > 0 AND a > 0 THEN d END AS dimension,
  CASE WHEN d > 0 AND a > 0 THEN a END AS axis_length,
  coalesce(d > 0 AND a > 0, false) AS ok
FROM parsed
"""

DATASET_INFO_SQL = CURRENT_CELLS_CTE + """,
shown AS (
  SELECT space_id, max(len(cell)) AS data_dimension,
         max(list_max(list_transform(cell, lambda x: x.hi))) AS min_axis_length
  FROM cur GROUP BY space_id
)
SELECT s.space_id, CAST(data_dimension AS INTEGER) AS data_dimension,
       CAST(min_axis_length AS INTEGER) AS min_axis_length,
       s.dimension AS declared_dimension, s.axis_length AS declared_axis_length,
       CASE WHEN data_dimension IS NULL THEN NULL
            ELSE data_dimension = s.dimension AND min_axis_length <= s.axis_length END AS consistent
FROM spaces s LEFT JOIN shown USING (space_id)
"""

# Every non-blank upload line with its first failing check (null when
# accepted), parsed with the space's sidecar dimension, else the declared one.
UPLOAD_LINES_CTE = r"""
WITH info_lines AS (
  SELECT space_id, list_filter(list_transform(string_split_regex(info_text, '\r?\n'),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS l
  FROM spaces WHERE info_text IS NOT NULL
),
info AS (
  SELECT space_id,
    CASE WHEN regexp_full_match(coalesce(l[1], ''), '[0-9]+') THEN TRY_CAST(l[1] AS INTEGER) END AS d,
    CASE WHEN regexp_full_match(coalesce(l[2], ''), '[0-9]+') THEN TRY_CAST(l[2] AS INTEGER) END AS a
  FROM info_lines
),
dims AS (
  SELECT s.space_id, coalesce(CASE WHEN i.d > 0 AND i.a > 0 THEN i.d END, s.dimension) AS dimension
  FROM spaces s LEFT JOIN info i ON i.space_id = s.space_id
),
raw AS (
  SELECT t.line_id, t.space_id, t.file_name, t.line_no, d.dimension,
         regexp_replace(regexp_replace(t.line, '^\x{FEFF}', ''), '\r$', '') AS txt
  FROM text_lines t LEFT JOIN dims d ON d.space_id = t.space_id
),
fields AS (
  SELECT *, list_transform(string_split(txt, ','),
              lambda x: regexp_replace(x, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g')) AS f
  FROM raw WHERE regexp_replace(txt, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g') <> ''
),
parsed AS (
  SELECT line_id, space_id, file_name, line_no,
    coalesce(dimension IS NOT NULL AND len(f) = dimension + 2, false) AS ok_fields,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS point_id,
    list_transform(f[2:dimension + 1], lambda b: {
      'lo': TRY_CAST(regexp_extract(b, '^(-?[0-9]+)-(-?[0-9]+)$', 1) AS INTEGER),
      'hi': TRY_CAST(regexp_extract(b, '^(-?[0-9]+)-(-?[0-9]+)$', 2) AS INTEGER)}) AS cell,
    CASE WHEN regexp_full_match(f[dimension + 2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN coalesce(TRY_CAST(f[dimension + 2] AS DECIMAL(38,18)), 2) END AS p  -- too large to cast: above 1
  FROM fields
),
checked AS (
  SELECT *,
    CASE WHEN NOT ok_fields THEN 'fields'
         WHEN point_id IS NULL OR p IS NULL
              OR coalesce(list_bool_or(list_transform(cell, lambda x: x.lo IS NULL OR x.hi IS NULL)), false)
           THEN 'number'
         WHEN p < 0 OR p > 1 OR coalesce(list_bool_or(list_transform(cell, lambda x: x.lo > x.hi)), false)
           THEN 'range' END AS first_reason,
    CAST(round_even(p, 9) AS DECIMAL(12,9)) AS prob
  FROM parsed
),
marked AS (
  SELECT *, CASE WHEN first_reason IS NULL
                  AND count(*) FILTER (WHERE first_reason IS NULL)
                      OVER (PARTITION BY space_id, point_id, cell) > 1 THEN 'duplicate'
                 ELSE first_reason END AS reason
  FROM checked
)
"""

READ_POINTS_SQL = UPLOAD_LINES_CTE + """
SELECT space_id, point_id, cell, prob FROM marked WHERE reason IS NULL
"""

READ_POINT_REJECTS_SQL = UPLOAD_LINES_CTE + """
SELECT line_id, space_id, file_name, line_no, reason FROM marked WHERE reason IS NOT NULL
"""
