"""Upload reader, sidecars, dataset lines and the generator."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from mistgrid.functions.cells import format_prob
from mistgrid.sources.generate import generate_points

SPACES = "space_id long, dimension int, axis_length int, cell_size int, source string, info_text string"


def spaces_frame(spark, rows):
    return spark.createDataFrame(rows, SPACES)


def lines_frame(spark, lines, space_id=1):
    rows = [(i + 1, space_id, "uploads/made-up/dataset.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, space_id long, file_name string, line_no long, line string")


@pytest.mark.parametrize("value,expected", [("0", "0.0"), ("1", "1.0"), ("0.12", "0.12"), ("0.0001", "1.0E-4"),
                                            ("0.00012", "1.2E-4"), ("0.001", "0.001"), ("0.5", "0.5"),
                                            ("0.000000001", "1.0E-9"), ("0.123456789", "0.123456789")])
def test_probability_text(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string").select(format_prob(F.col("v").cast("decimal(12,9)")))
    assert df.collect()[0][0] == expected


def test_generator_laws(spark):
    spaces = spaces_frame(spark, [(1, 2, 12, 1, "table", None), (2, 4, 20, 1, "table", None)])
    cells = generate_points(spark, spaces, 200, seed=7)
    per = cells.groupBy("space_id", "point_id").agg(F.count("*").alias("n"), F.sum("prob").alias("m")).collect()
    assert len(per) == 400 and all(r.n == 9 for r in per)
    assert all(Decimal("0.95") <= r.m <= Decimal("1.05") for r in per)
    bounds = cells.select(F.explode("cell").alias("iv"), "space_id").collect()
    assert all(r.iv.hi == r.iv.lo + 1 for r in bounds)
    again = generate_points(spark, spaces.repartition(2), 200, seed=7)
    assert sorted(map(tuple, cells.collect())) == sorted(map(tuple, again.collect()))


def test_export_cluster_files_round_trip(spark, data_dir, scratch):
    from mistgrid.plans import files, linear
    base = f"{data_dir}/sf0.001"
    out = f"{scratch}/clusters"
    returned = {(r.space_id, r.cluster_id, r.line) for r in files.export_cluster_files(spark, base, out).collect()}
    written = {(r.space_id, r.cluster_id, r.value) for r in spark.read.text(out).collect()}
    assert returned and written == returned
    members = {(r.space_id, r.cluster_id, r.point_id) for r in linear.dbscan_disband(spark, base).collect()}
    assert {(s, c, int(line.split(",")[0])) for s, c, line in written} == members


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_text_dataset_outputs(spark, data_dir, scratch, folder):
    from compare import duck_rows, same_rows, spark_rows
    from mistgrid.plans import files
    from mistgrid.tables import load
    base = f"{data_dir}/{folder}"
    target, quarantine = f"{scratch}/cells", f"{scratch}/quarantine"
    loaded = files.load_text_dataset(spark, load(spark, base, "text_lines"), load(spark, base, "spaces"),
                                     target, quarantine)
    ok, a, b = same_rows(spark_rows(loaded), duck_rows(base, files.READ_POINTS_SQL))
    assert ok, (a, b)
    ok, a, b = same_rows(spark_rows(spark.read.parquet(quarantine)), duck_rows(base, files.READ_POINT_REJECTS_SQL))
    assert ok, (a, b)
    lines = duck_rows(base, "SELECT count(*) FROM (" + files.UPLOAD_LINES_CTE + " SELECT * FROM marked)")[0][0]
    accepted_lines = duck_rows(base, "SELECT count(*) FROM (" + files.UPLOAD_LINES_CTE
                               + " SELECT * FROM marked WHERE reason IS NULL)")[0][0]
    assert accepted_lines + spark.read.parquet(quarantine).count() == lines
