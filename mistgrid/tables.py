"""Loading the input tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: ``spaces``, ``cell_rows``,
``text_lines``, ``run_requests`` and ``slab_members``. Column selection and
filters placed on these DataFrames reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("spaces", "cell_rows", "text_lines", "run_requests", "slab_members")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
