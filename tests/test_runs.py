"""Published runs: a stopped run resumed, or a load replayed, ends as one clean run does."""

from collections import Counter

import pytest

from stellate.plans import lineage
from stellate.plans.build import RecallBuild
from stellate.plans.runs import REFRESH_STEPS, WarehouseStore, recall_warehouse_refresh, run_repair_load
from stellate.session import new_table_path

from .conftest import data_dir

SF = "sf0.001"


class Stop(Exception):
    pass


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def stop_at(name):
    calls = {"n": 0}

    def interrupt(step):
        if step == name and calls["n"] == 0:
            calls["n"] += 1
            raise Stop(step)

    return interrupt


def test_refresh_resumes_to_the_same_tables(spark):
    build = RecallBuild(spark, data_dir(SF))
    clean = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    snap = recall_warehouse_refresh(clean, build)
    resumed = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    # one stop after the dealer mark has moved but before the step is recorded, one after a recorded step
    for stop, status in [("stage_dealers: before it is recorded", "FAILED"), ("load_enrolments", "SUCCESS")]:
        with pytest.raises(Stop):
            recall_warehouse_refresh(resumed, build, stop_at(stop))
        log = {r["step"]: r["status"] for r in resumed.batch_log().collect()}
        assert log[stop.split(":")[0]] == status
    again = recall_warehouse_refresh(resumed, RecallBuild(spark, data_dir(SF)))
    assert bag(again) == bag(snap)
    for table in ["dealer_dim", "vehicle_ownership", "vehicle_golden", "enrolments", "repair_fact"]:
        assert bag(resumed.read(table)) == bag(clean.read(table)), table
    rej = lambda s: Counter((r["source_table"], r["batch_id"]) for r in s.rejects().collect())
    assert rej(resumed) == rej(clean)
    assert {"STG_DEALER_MASTER", "FACT_CAMPAIGN_VEHICLE", "FACT_RECALL_REPAIR_ORDERS"} <= {t for t, _ in rej(clean)}
    for log in (clean.rejects(), resumed.rejects()):
        assert log.select("reject_id").distinct().count() == log.count()
    no_id = build.tables.repair_order_changes.where("repair_order_id is null and not coalesce(last_modified_date <= '2024-01-01T00:00:00', false)")
    assert clean.rejects().where("reject_reason like '<null>: %REPAIR_ORDER_ID missing%'").count() == no_id.count() > 0
    assert resumed.batch_log().count() == len(REFRESH_STEPS)
    for feed in ["dealer", "ownership", "enrolment", "repair"]:
        assert resumed.mark(feed) == clean.mark(feed)
    # the snapshot is the lineage of the very tables the run built
    lin = lineage.execution_lineage(
        clean.read("enrolments"), build.tables.recall_campaign, clean.read("vehicle_golden"), clean.read("repair_fact"),
        clean.read("dealer_dim"), clean.read("dealer_ancestor"),
    )
    assert bag(snap.drop("snapshot_at")) == bag(lin)


def test_repair_load_replayed_after_stop(spark):
    build = RecallBuild(spark, data_dir(SF))
    clean = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    run_repair_load(clean, build)
    replay = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    with pytest.raises(Stop):
        run_repair_load(replay, build, stop_at("repair_fact"))
    assert replay.mark("repair") == WarehouseStore.DEFAULT_MARKS["repair"]
    run_repair_load(replay, build)
    assert bag(replay.read("repair_fact")) == bag(clean.read("repair_fact"))
    assert bag(replay.read("enrolments")) == bag(clean.read("enrolments"))
    assert replay.rejects().count() == clean.rejects().count()
    assert replay.mark("repair") == clean.mark("repair") > WarehouseStore.DEFAULT_MARKS["repair"]


def test_a_mark_covers_only_rows_that_were_loaded(spark):
    """Changes that land during a load are left for the next one."""
    feed = spark.read.parquet(f"{data_dir(SF)}/repair_order_changes.parquet")
    build = RecallBuild(spark, data_dir(SF))
    landing = new_table_path(spark, "landing")
    feed.where("last_modified_date < '2025-01-01'").write.parquet(landing)
    build.tables.__dict__["repair_order_changes"] = spark.read.parquet(landing)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))

    def land_more(step):
        if step == "repair_fact":
            feed.where("last_modified_date >= '2025-01-01'").write.mode("append").parquet(landing)

    run_repair_load(store, build, land_more)
    assert "2024-12" < store.mark("repair") < "2025-01-01"


def test_registries_keep_the_time_of_stored_rows(spark):
    from stellate.plans import repairs
    from stellate.plans.common import timestamp

    changes = spark.createDataFrame([("A", "2024-01-01"), ("B", "2024-01-02")], "repair_order_id string, repair_start_date string")
    first = repairs.repair_key_registry(changes.where("repair_order_id = 'A'"), timestamp("2024-02-01 00:00:00"))
    later = repairs.repair_key_registry(changes, timestamp("2024-03-01 00:00:00"), first)
    assert {r["repair_order_id"]: r["generated_at"].month for r in later.collect()} == {"A": 2, "B": 3}


def test_failed_repair_load_is_logged_and_raised(spark):
    from stellate.plans.runs import audited_repair_load

    build = RecallBuild(spark, data_dir(SF))
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    with pytest.raises(Stop):
        audited_repair_load(store, build, stop_at("enrolments"))
    row = store.batch_log().collect()[0]
    assert row["status"] == "FAILED" and "Stop" in row["error_message"] and row["batch_id"] == build.batch_id
    ok = audited_repair_load(store, build).collect()[0]
    assert ok["status"] == "SUCCESS"
    assert ok["rows_extracted"] == ok["rows_loaded"] + ok["rows_rejected"] + ok["rows_superseded"]
    assert {r["batch_id"] for r in store.rejects().collect()} == {build.batch_id}


def test_retention_rewrites_only_expired_days(spark):
    from pathlib import Path

    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    for batch, day in enumerate(["2025-12-01", "2026-01-01", "2026-01-02", "2026-06-01"]):
        for table in ("A", "B"):
            store.reject(spark.range(3).withColumnRenamed("id", "reject_id"), table, batch, day)
    files = lambda day: {p: p.stat().st_mtime_ns for p in Path(store.root.removeprefix("file:")).glob(f"reject_log/reject_day={day}/**/*.parquet")}
    kept = files("2026-01-02") | files("2026-06-01")
    assert store.expire("reject_log", "reject_day", "2026-06-30", 180) == 12
    assert sorted({str(r["reject_day"]) for r in store.rejects().collect()}) == ["2026-01-02", "2026-06-01"]
    assert store.rejects().count() == 12 and files("2026-01-02") | files("2026-06-01") == kept
    assert store.expire("reject_log", "reject_day", "2026-06-30", 180) == 0
    assert store.expire("batch_log", "run_date", "2026-06-30", 365) == 0


def test_a_batch_keeps_its_day_when_it_is_run_again(spark):
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    assert store.reject(spark.range(3).withColumnRenamed("id", "reject_id"), "A", 5, "2026-06-30") == 3
    assert store.reject(spark.range(2).withColumnRenamed("id", "reject_id"), "A", 5, "2026-07-01") == 2
    assert {(str(r["reject_day"]), r["batch_id"]) for r in store.rejects().collect()} == {("2026-06-30", 5)} and store.rejects().count() == 2
