"""Dataset folders: text lines with the sidecar that says how to read them.

Below a root, ``dataset/space_id=<id>/`` holds a dataset's lines in any number
of files and ``info/space_id=<id>/`` its sidecar, as the writers leave
them. The dimension comes from the sidecar alone; a folder without a
readable one is refused, because its lines could be read in several ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mistgrid.session import subfolders
from mistgrid.sources import text

DATA, INFO = "dataset", "info"


def _files(spark: SparkSession, path: str, value: str, **options) -> DataFrame:
    """``space_id, file_name, value`` of the text files in the ``space_id=<id>`` folders of ``path``."""
    if not subfolders(spark, path, "space_id="):
        return spark.createDataFrame([], f"space_id long, file_name string, {value} string")
    rows = spark.read.text(path, **options)
    return rows.select(F.col("space_id").cast("long").alias("space_id"), F.col("_metadata.file_path").alias("file_name"), F.col("value").alias(value))


def folder_info(spark: SparkSession, root: str) -> DataFrame:
    """One row per dataset folder: ``space_id, dimension, axis_length, reason``.

    ``reason`` is null for a folder that can be read, else 'no sidecar' or
    'unreadable sidecar'. A sidecar spread over several files is unreadable.
    """
    sidecars = _files(spark, f"{root}/{INFO}", "info_text", wholetext=True).where(F.trim("info_text") != "")
    single = sidecars.groupBy("space_id").agg(F.when(F.count("*") == 1, F.min("info_text")).otherwise("").alias("info_text"))
    held = [(int(name.partition("=")[2]),) for name in subfolders(spark, f"{root}/{DATA}", "space_id=")]
    folders = spark.createDataFrame(held, "space_id long").join(text.read_info(single), "space_id", "left")
    reason = F.when(F.col("ok").isNull(), "no sidecar").when(~F.col("ok"), "unreadable sidecar")
    return folders.select("space_id", "dimension", "axis_length", reason.alias("reason"))


def folder_lines(spark: SparkSession, root: str, info: DataFrame) -> DataFrame:
    """Every non-blank line of the folders that ``info`` does not refuse, parsed.

    ``space_id, file_name, line, point_id, cell, prob, reason``: ``reason`` is null for
    accepted lines, as in :func:`mistgrid.sources.text.parse_lines`, and 'duplicate' for a cell
    that a point lists more than once.
    """
    readable = info.where("reason IS NULL").select("space_id", "dimension")
    lines = _files(spark, f"{root}/{DATA}", "line", lineSep="\n").join(F.broadcast(readable), "space_id", "left_semi")
    return text.split_accepted(text.parse_lines(lines, readable))


def read_dataset_folders(spark: SparkSession, root: str) -> DataFrame:
    """The cells of all dataset folders under ``root``: ``space_id, point_id, cell, prob``.

    Raises if a folder is refused or a line cannot be read; use
    :func:`folder_info` and :func:`folder_lines` to set those aside instead.
    """
    info = folder_info(spark, root)
    refused = info.where("reason IS NOT NULL").first()
    if refused:
        raise ValueError(f"dataset folder space_id={refused.space_id}: {refused.reason}")
    lines = folder_lines(spark, root, info)
    bad = lines.where("reason IS NOT NULL").first()
    if bad:
        raise ValueError(f"unreadable line ({bad.reason}) in {bad.file_name}: {bad.line[:200]!r}")
    return lines.select("space_id", "point_id", "cell", "prob")
