"""Plan shape: no Python in the library's plans, no cartesian products, scans pruned."""

import os

import pytest

from stellate.plans import jobs

from .conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("name", ["execution_lineage", "enrol_eligible", "load_repair_orders", "owner_at_repair", "merge_ownership",
                                  "dealer_assignment_rejects", "business_days_taken", "sync_completions"])
def test_plan_has_no_python_or_cartesian(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)


def test_scan_reads_only_needed_columns(spark):
    df = jobs.approx_top_dealers_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<dealer_id:string>" in plan


def test_current_row_filters_reach_the_scan(spark):
    df = jobs.golden_record_job(spark, data_dir("sf0.001"))
    from stellate.plans import golden
    from stellate.plans.common import RecallTables, timestamp

    t = RecallTables(spark, data_dir("sf0.001"))
    plan = golden.golden_record(t.vehicle_master, t.vehicle_ownership, timestamp("2026-06-30 00:00:00"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(is_current,true)" in plan and "EqualTo(is_current_owner,true)" in plan
    assert df.count() >= 0


def test_golden_record_joins_only_matching_rows(spark):
    from stellate.plans import golden
    from stellate.plans.common import RecallTables, timestamp

    t = RecallTables(spark, data_dir("sf0.001"))
    plan = golden.golden_record(t.vehicle_master, t.vehicle_ownership, timestamp("2026-06-30 00:00:00"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "FullOuter" not in plan


def test_built_dealer_dimension_is_read_and_not_derived_again(spark, tmp_path):
    from stellate.plans import repairs
    from stellate.plans.build import RecallBuild
    from stellate.sources.landing import DEALER_COLUMNS, text_schema

    rows = [tuple({"dealer_id": f"D{i}", "dealer_name": "Made up", "load_date": "2025-01-01"}.get(c) for c in DEALER_COLUMNS) for i in range(3)]
    landed = spark.createDataFrame(rows, text_schema(DEALER_COLUMNS)).selectExpr("*", "'dealers_20250101.csv' source_file")
    landed.write.parquet(str(tmp_path / "dealer_landing.parquet"))
    lookup = repairs.current_dealer_lookup(RecallBuild(spark, str(tmp_path)).dealer_dim)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "Window" not in plan and "Join" not in plan
    assert lookup.count() == 3
