"""Streamed loads of small landed files; the rows are made up for the tests."""

import pytest

from stellate.plans import enrolment
from stellate.plans.common import timestamp
from stellate.sources.landing import ENROLMENT_COLUMNS, REPAIR_CHANGE_COLUMNS
from stellate.sources.tables import current_state
from stellate.streaming import loads


def land(folder, name: str, columns: list[str], row: dict[str, str]) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(",".join(columns) + "\n" + ",".join(row.get(c, "") for c in columns) + "\n")


@pytest.fixture
def lookups(spark):
    campaigns = spark.createDataFrame([("CMP0001", 7, "ACTIVE")], "campaign_id string, campaign_key long, campaign_status string")
    owners = spark.createDataFrame([("ZZ1", 70, 700)], "vehicle_id string, vehicle_golden_key long, customer_key long")
    dealers = spark.createDataFrame([("DLR1", 5, True)], "dealer_id string, dealer_key long, is_current boolean")
    return campaigns, owners, dealers


def test_a_missing_status_gives_way_to_a_stated_one(spark, tmp_path, lookups):
    campaigns, owners, _ = lookups
    row = {"vehicle_id": "ZZ1", "campaign_id": "CMP0001", "enrolment_date": "2025-01-01", "extract_date": "2025-01-02"}
    land(tmp_path / "in", "a.csv", ENROLMENT_COLUMNS, row | {"enrolment_status": "ELIGIBLE"})
    land(tmp_path / "in", "b.csv", ENROLMENT_COLUMNS, row)
    tables = loads.stream_enrolment_extract(
        spark, str(tmp_path / "in"), str(tmp_path / "work"), campaigns, owners, "2024-01-01", timestamp("2026-06-30 00:00:00"), 1
    )
    fact = tables.read("fact", loads.ENROLMENT_STREAM_SCHEMA)
    assert [r["status"] for r in fact.collect()] == ["ELIGIBLE"]


def test_repair_changes_without_an_order_id_are_quarantined(spark, tmp_path, lookups):
    campaigns, owners, dealers = lookups
    row = {
        "campaign_id": "CMP0001", "vehicle_id": "ZZ1", "dealer_id": "DLR1", "repair_status": "OPEN",
        "repair_start_date": "2025-01-01", "last_modified_date": "2025-01-02T10:00:00", "extract_timestamp": "2025-01-03T00:00:00",
    }
    land(tmp_path / "in", "a.csv", REPAIR_CHANGE_COLUMNS, row)
    land(tmp_path / "in", "b.csv", REPAIR_CHANGE_COLUMNS, row | {"repair_order_id": "RO1"})
    tables = loads.stream_repair_orders(
        spark, str(tmp_path / "in"), str(tmp_path / "work"), enrolment.empty_enrolment_fact(spark), campaigns, dealers,
        owners.select("vehicle_id", "vehicle_golden_key"), "2024-01-01T00:00:00", timestamp("2026-06-30 00:00:00"),
    )
    rejects = tables.rejects().collect()
    assert [(r["repair_order_id"], "REPAIR_ORDER_ID missing" in r["reject_reason"]) for r in rejects] == [(None, True)]


def test_completion_counts_store_only_the_orders_of_a_batch(spark, tmp_path):
    row = {"campaign_id": "CMP0001", "vehicle_id": "ZZ1", "repair_status": "COMPLETED", "qc_pass_flag": "Y", "extract_timestamp": "2025-01-03T00:00:00"}
    root, work = tmp_path / "in", str(tmp_path / "work")
    land(root, "a.csv", REPAIR_CHANGE_COLUMNS, row | {"repair_order_id": "RO1", "last_modified_date": "2025-01-02T10:00:00"})
    loads.stream_completion_counts(spark, str(root), work)
    land(root, "b.csv", REPAIR_CHANGE_COLUMNS, row | {"repair_order_id": "RO2", "last_modified_date": "2025-01-02T11:00:00"})
    loads.stream_completion_counts(spark, str(root), work)
    # Reopened by a newer change, then an older one that changes nothing.
    land(root, "c.csv", REPAIR_CHANGE_COLUMNS, row | {"repair_order_id": "RO2", "last_modified_date": "2025-01-02T12:00:00", "repair_status": "OPEN"})
    loads.stream_completion_counts(spark, str(root), work)
    land(root, "d.csv", REPAIR_CHANGE_COLUMNS, row | {"repair_order_id": "RO2", "last_modified_date": "2025-01-01T12:00:00"})
    tables = loads.stream_completion_counts(spark, str(root), work)
    stored = tables.slots("changes", loads.COUNTED_STATE_SCHEMA).select("stream_batch", "repair_order_id").collect()
    assert sorted(map(tuple, stored)) == [(0, "RO1"), (1, "RO2"), (2, "RO2")]
    counts = spark.read.parquet(current_state(spark, f"{work}/counts")).collect()
    assert [tuple(r) for r in counts] == [("CMP0001", 1, 1)]
