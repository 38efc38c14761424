"""The upsert keeps everything: earlier deliveries, their rejects, and the table when a run stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mistgrid.plans import ingest
from mistgrid.sources import cell_rows as rows
from mistgrid.tables import load


@pytest.fixture
def deliveries(spark, data_dir):
    table, spaces = load(spark, f"{data_dir}/sf0.001", "cell_rows"), load(spark, f"{data_dir}/sf0.001", "spaces")
    return table, [table.where(F.col("row_id") % 2 == k) for k in (0, 1)], spaces


def content(df):
    return sorted(df.select("point_id", F.to_json("cell"), "prob", "row_id").collect())


def test_deliveries_add_up_and_repeat_safely(spark, deliveries, scratch):
    whole, parts, spaces = deliveries
    target, quarantine = f"{scratch}/current", f"{scratch}/rejects"
    for part in (*parts, parts[0]):
        ingest.ingest_cell_rows(spark, part, spaces, target, quarantine)
    assert content(ingest.current_state(spark, target)) == content(rows.current_cells(whole, spaces, keep_time=True))
    kept = spark.read.parquet(quarantine)
    assert kept.count() == rows.cell_row_rejects(whole, spaces).count()


def test_a_stopped_run_leaves_the_table_in_force(spark, deliveries, scratch, monkeypatch):
    _, parts, spaces = deliveries
    target = f"{scratch}/current"
    ingest.ingest_cell_rows(spark, parts[0], spaces, target, f"{scratch}/rejects")
    before = content(ingest.current_state(spark, target))

    def stopped(df, path):
        df.limit(10).write.parquet(f"{target}/_unfinished-half")
        raise KeyboardInterrupt

    monkeypatch.setattr(ingest, "publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        ingest.ingest_cell_rows(spark, parts[1], spaces, target, f"{scratch}/rejects")
    assert content(ingest.current_state(spark, target)) == before


def test_a_plain_parquet_folder_is_existing_state(spark, deliveries, scratch):
    whole, parts, spaces = deliveries
    target = f"{scratch}/current"
    rows.current_cells(parts[0], spaces, keep_time=True).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target)
    ingest.ingest_cell_rows(spark, parts[1], spaces, target, f"{scratch}/rejects")
    assert content(ingest.current_state(spark, target)) == content(rows.current_cells(whole, spaces, keep_time=True))
