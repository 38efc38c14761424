"""Physical plans: no Python in the hot path, no nested-loop neighbour search, pushdown."""

from __future__ import annotations

import re

from mistgrid.plans import common, linear


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(common.cells(spark, f"{data_dir}/sf0.001"))
    read = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line and "prob:" in line]
    assert read and all("source:" not in schema for schema in read)


def test_points_are_not_shuffled_by_space_alone(spark, data_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")
        plan = plan_text(linear.core_points(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set(limit, before)
    # Joins on the space alone must be broadcast; grouping by it aggregates before the shuffle.
    joins = re.findall(r"(SortMergeJoin|ShuffledHashJoin) \[(space_id#\d+L)\]", plan)
    assert "SortMergeJoin" in plan and not joins
