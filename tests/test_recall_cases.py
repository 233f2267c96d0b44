"""Hand-built cases for the recall loads, including the awkward rows each rule exists for."""

import datetime as dt

from pyspark.sql import functions as F

from stellate.plans import dealers, enrolment, golden, repairs, vehicles
from stellate.plans.common import timestamp

D = dt.date
def as_of():
    return timestamp("2026-06-30 00:00:00")

MASTER = (
    "vehicle_key long, vehicle_id string, make string, model string, model_year long, engine_type string, "
    "transmission_type string, build_date date, recall_eligible_flag boolean, effective_from date, effective_to date, is_current boolean"
)
OWNERSHIP = (
    "ownership_key long, vehicle_id string, current_owner_customer_key long, owner_type string, transfer_reason string, "
    "ownership_start_date date, ownership_end_date date, is_current_owner boolean, registration_number string, "
    "registration_country string, _source_system string"
)
EXTRACT = (
    "vehicle_id string, customer_key long, owner_type string, transfer_reason string, ownership_start_date date, "
    "ownership_end_date date, registration_number string, registration_country string"
)


def master_row(key, vid, current, start, end=None, eligible=True):
    return (key, vid, "Mk", "Md", 2022, "ICE", "AT", D(2022, 3, 15), eligible, start, end, current)


def owner_row(key, vid, cust, start, end=None, current=None):
    return (key, vid, cust, "PRIVATE", None, start, end, end is None if current is None else current, None, None, "SQL_SERVER_DW")


def test_all_history_keeps_old_versions_and_golden_keeps_current(spark):
    master = spark.createDataFrame(
        [master_row(1, "V1", False, D(2020, 1, 1), D(2022, 1, 1)), master_row(2, "V1", True, D(2022, 1, 1))], MASTER
    )
    owners = spark.createDataFrame([owner_row(10, "V1", 7, D(2021, 1, 1), D(2023, 1, 1)), owner_row(11, "V1", 8, D(2023, 1, 1))], OWNERSHIP)
    hist = golden.golden_all_history(master, owners, as_of())
    states = sorted(r["completeness_state"] for r in hist.collect())
    assert states == ["COMPLETE", "COMPLETE", "MASTER_ONLY"]
    gold = golden.golden_record(master, owners, as_of()).collect()
    assert [(r["vehicle_golden_key"], r["current_owner_customer_key"]) for r in gold] == [(2, 8)]


def test_orphans_one_row_per_side_and_unique_ids(spark):
    master = spark.createDataFrame([master_row(1, "M", True, D(2020, 1, 1)), master_row(2, "B", True, D(2020, 1, 1))], MASTER)
    owners = spark.createDataFrame([owner_row(10, "O", 1, D(2021, 1, 1)), owner_row(11, "B", 2, D(2021, 1, 1))], OWNERSHIP)
    out = golden.golden_orphans(master, owners, 5, as_of(), 1_000_000).collect()
    assert sorted(r["reject_reason"] for r in out) == ["M — MASTER_ONLY", "O — OWNERSHIP_ONLY"]
    assert len({r["reject_id"] for r in out}) == 2 and {r["batch_id"] for r in out} == {5}


def test_ownership_merge_closes_superseded_and_replays(spark):
    stored = spark.createDataFrame([owner_row(100, "V", 1, D(2026, 1, 1))], OWNERSHIP)
    # B runs March to June; C is open from June; the extract repeats C exactly and adds a NULL-vehicle row
    extract = spark.createDataFrame(
        [("V", 2, "FLEET", None, D(2026, 3, 1), D(2026, 6, 1), None, None), ("V", 3, "FLEET", None, D(2026, 6, 1), None, None, None),
         ("V", 3, "FLEET", None, D(2026, 6, 1), None, None, None), (None, 9, None, None, D(2026, 6, 1), None, None, None)],
        EXTRACT,
    )
    once = vehicles.merge_ownership(stored, extract, "2018-01-01").cache()
    got = sorted((r["ownership_key"], r["ownership_start_date"], r["ownership_end_date"], r["is_current_owner"]) for r in once.collect())
    assert got == [(100, D(2026, 1, 1), D(2026, 3, 1), False), (101, D(2026, 3, 1), D(2026, 6, 1), False), (102, D(2026, 6, 1), None, True)]
    twice = vehicles.merge_ownership(once, extract, "2018-01-01")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


LANDED = "dealer_id string, dealer_name string, dealer_type string, region_code string, country_code string, parent_dealer_id string, address_line_1 string, address_line_2 string, city string, postal_code string, phone string, email string, load_date string, source_file string"


def landed(did, name="N", region="R", parent=None, load="2024-05-01", file="2024/05/01/dealer_master_20240501.csv"):
    return (did, name, "T", region, "GB", parent, "A1", 'line "2"\nmore', "C", "P", "1", "e", load, file)


def test_dealer_validation_routes_rows(spark):
    # a NULL id, a blank (tab) id, an empty name, a NULL region, and a clean id padded with white space
    rows = [landed(None), landed("\t"), landed("D1", name=""), landed("D2", region=None), landed(" D3 ")]
    df = spark.createDataFrame(rows, LANDED)
    staged = dealers.stage_dealers(dealers.empty_staging(spark), df, "2020-01-01", 1)
    got = sorted((r["dealer_id"], r["validation_errors"]) for r in staged.collect())
    assert got == [("D1", '["DEALER_NAME is empty"]'), ("D2", '["REGION_CODE missing"]'), ("D3", "[]")]
    rej = dealers.dealer_rejects(df, "2020-01-01", 1, as_of(), 0).collect()
    assert sorted(r["reject_reason"] for r in rej) == [': ["DEALER_ID is blank"]', '<null>: ["DEALER_ID is null"]']
    again = dealers.stage_dealers(staged, df, "2020-01-01", 1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, staged.collect()))


def test_files_dated_on_or_before_mark_and_undated_are_skipped(spark):
    rows = [landed("D1", file="2020/01/01/dealer_master_20200101.csv", load="2020-01-01"),
            landed("D2", file="adhoc/dealer_master_latest.csv"), landed("D3", file="2020/01/02/dealer_master_20200102.csv", load="2020-01-02")]
    staged = dealers.stage_dealers(dealers.empty_staging(spark), spark.createDataFrame(rows, LANDED), "2020-01-01", 1)
    assert [r["dealer_id"] for r in staged.collect()] == ["D3"]


def test_dealer_dim_versions_and_hierarchy(spark):
    rows = [landed("ROOT"), landed("MID", parent="ROOT"), landed("LEAF", parent="MID"),
            landed("LEAF", parent="MID", load="2024-06-01", file="2024/06/01/dealer_master_20240601.csv")]
    staged = dealers.stage_dealers(dealers.empty_staging(spark), spark.createDataFrame(rows, LANDED), "2020-01-01", 1)
    dim = dealers.load_dealer_dim(dealers.empty_dealer_dim(spark), staged, "2020-01-01")
    leaf = sorted((r["effective_from"], r["effective_to"], r["is_current"]) for r in dim.collect() if r["dealer_id"] == "LEAF")
    assert leaf == [(D(2024, 5, 1), D(2024, 6, 1), False), (D(2024, 6, 1), None, True)]
    assert [r["is_root"] for r in dim.collect() if r["dealer_id"] == "ROOT"] == [True]
    closure, _ = dealers.dealer_hierarchy(dim)
    assert sorted((r["ancestor_id"], r["depth"]) for r in closure.collect() if r["dealer_id"] == "LEAF") == [("MID", 1), ("ROOT", 2)]
    top = dealers.dealer_network_root(closure).collect()
    assert {(r["dealer_id"], r["root_dealer_id"]) for r in top} == {("LEAF", "ROOT"), ("MID", "ROOT")}


CAMPAIGNS = "campaign_key long, campaign_id string, campaign_code string, campaign_description string, recall_type string, campaign_status string, launch_date date"


def campaigns(spark):
    return spark.createDataFrame(
        [(1, "C1", "X", None, None, "ACTIVE", None), (2, "C2", "Y", None, None, "ACTIVE", None), (3, "C3", "Z", None, None, "CLOSED", None),
         (4, "C4", "W", None, None, "active", None)],
        CAMPAIGNS,
    )


def golden_rows(spark, keys, eligible=True):
    master = spark.createDataFrame([master_row(k, f"V{k}", True, D(2020, 1, 1), eligible=eligible) for k in keys], MASTER)
    owners = spark.createDataFrame([owner_row(100 + k, f"V{k}", k, D(2021, 1, 1)) for k in keys], OWNERSHIP)
    return golden.golden_record(master, owners, as_of())


def test_enrol_eligible_pairs_minus_existing_then_nothing(spark):
    gold = golden_rows(spark, [1, 2, 3])
    fact = enrolment.empty_enrolment_fact(spark).unionByName(
        spark.createDataFrame([(7, 1, 1, None, D(2026, 1, 1), "PENDING", None, None, None, "DATAFORM", None)], enrolment.FACT_SCHEMA)
    )
    new = enrolment.enrol_eligible(fact, campaigns(spark), gold, as_of()).cache()
    assert new.count() == 5
    assert sorted(r["campaign_vehicle_key"] for r in new.collect()) == [8, 9, 10, 11, 12]
    grown = fact.unionByName(new.select(*fact.columns))
    assert enrolment.enrol_eligible(grown, campaigns(spark), gold, as_of()).count() == 0


EXTRACT_ROWS = "vehicle_id string, campaign_id string, enrolment_status string, enrolment_date string, exclusion_reason string, source_system string, extract_date string"


def test_reload_keeps_completed_enrolment(spark):
    gold = golden_rows(spark, [1])
    owners = golden.vehicle_owner_lookup(gold)
    first, _ = enrolment.enrolment_batch(
        spark.createDataFrame([("V1", "C1", "ENROLLED", "2024-02-01", None, "S", "2024-02-02")], EXTRACT_ROWS), campaigns(spark), owners, "2024-01-01"
    )
    fact = enrolment.load_enrolments(enrolment.empty_enrolment_fact(spark), first, as_of())
    done = fact.withColumn("status", F.lit("COMPLETED")).withColumn("appointment_key", F.lit(100001).cast("bigint"))
    later, rejected = enrolment.enrolment_batch(
        spark.createDataFrame([("V1", "C1", "ELIGIBLE", "2024-03-01", None, "S", "2024-03-02"),
                               ("V1", "C1", "ELIGIBLE", "01/03/2024", None, "S", "2024-03-03"),
                               ("V9", "C9", None, "2024-03-01", None, "S", "2024-03-02")], EXTRACT_ROWS),
        campaigns(spark), owners, "2024-01-01",
    )
    assert rejected.count() == 2
    out = enrolment.load_enrolments(done, later, as_of()).collect()
    assert [(r["status"], r["appointment_key"], r["enrolment_date"], r["campaign_vehicle_key"]) for r in out] == [
        ("COMPLETED", 100001, D(2024, 3, 1), 1)
    ]


CHANGES = "repair_order_id string, campaign_id string, vehicle_id string, dealer_id string, technician_id string, repair_status string, qc_pass_flag string, repair_start_date string, repair_end_date string, parts_cost string, labour_hours string, last_modified_date string, extract_timestamp string"


def change(rid, status, modified, dealer="D1", cost="10.00", start="2026-05-01", end=None, qc=None, vehicle="V1"):
    return (rid, "C1", vehicle, dealer, "T1", status, qc, start, end, cost, "1.5", modified, modified)


def repair_inputs(spark):
    rows = [landed("D1")]
    staged = dealers.stage_dealers(dealers.empty_staging(spark), spark.createDataFrame(rows, LANDED), "2020-01-01", 1)
    dim = dealers.load_dealer_dim(dealers.empty_dealer_dim(spark), staged, "2020-01-01")
    keys = golden.vehicle_key_lookup(golden_rows(spark, [1]))
    return dim, keys


def test_repair_load_newest_change_and_rejects(spark):
    dim, keys = repair_inputs(spark)
    feed = spark.createDataFrame(
        [change("R1", "OPEN", "2026-05-01T08:00:00"), change("R1", "IN_PROGRESS", "2026-05-02T08:00:00"),
         change("R1", "COMPLETED", "2026-05-03 08:00:00", end="2026-05-04", qc="Y"),
         change("R2", "OPEN", "2026-05-01T08:00:00", dealer="UNKNOWN"), change("R3", "OPEN", "2026-05-01T08:00:00", cost="abc")],
        CHANGES,
    )
    reg = repairs.repair_key_registry(feed, as_of())
    fact, rejected = repairs.repair_batch(feed, reg, campaigns(spark), dim, keys, "2024-01-01T00:00:00")
    got = fact.collect()
    assert [(r["repair_status"], r["qc_pass_flag"], r["business_days_taken"]) for r in got] == [("COMPLETED", True, 3)]
    assert sorted(r["repair_order_id"] for r in rejected.collect()) == ["R2", "R3"]
    loaded = repairs.load_repair_orders(repairs.empty_repair_fact(spark), fact)
    assert sorted(map(tuple, repairs.load_repair_orders(loaded, fact).collect())) == sorted(map(tuple, loaded.collect()))


def test_friday_to_monday_days(spark):
    latest = spark.createDataFrame([change("R1", "COMPLETED", "2026-05-04T08:00:00", start="2026-05-01", end="2026-05-04")], CHANGES)
    holidays = spark.createDataFrame([(D(2026, 5, 4), "GB", "Early May"), (D(2026, 5, 4), "GB", "Early May")], "holiday_date date, country_code string, holiday_name string")
    out = repairs.business_days_taken(repairs.latest_repair_change(latest), holidays, "GB").collect()
    assert [(r["calendar_days"], r["business_days"], r["business_days_net"]) for r in out] == [(3, 1, 1)]
    before = spark.createDataFrame([(D(2026, 5, 1), "GB", "x")], "holiday_date date, country_code string, holiday_name string")
    out = repairs.business_days_taken(repairs.latest_repair_change(latest), before, "GB").collect()
    assert [(r["business_days"], r["business_days_net"]) for r in out] == [(1, 0)]


def test_completion_sync_latest_end_wins(spark):
    fact_rows = [
        (100001, 1, 1, 7, D(2026, 1, 1), D(2026, 1, 5), "COMPLETED", True),
        (100002, 1, 1, 7, D(2026, 1, 1), D(2026, 1, 9), "COMPLETED", True),
        (100003, 1, 1, 7, D(2026, 1, 1), D(2026, 2, 1), "COMPLETED", False),
        (100004, 2, 9, 7, D(2026, 1, 1), D(2026, 1, 2), "COMPLETED", True),
    ]
    rf = spark.createDataFrame(fact_rows, "repair_order_key long, campaign_key long, vehicle_golden_key long, dealer_key long, repair_start_date date, repair_end_date date, repair_status string, qc_pass_flag boolean")
    enr = spark.createDataFrame([(1, 1, 1, None, D(2025, 12, 1), "ENROLLED", None, None, None, "S", None)], enrolment.FACT_SCHEMA)
    out = repairs.sync_completions(enr, rf, as_of()).collect()
    assert [(r["status"], r["appointment_key"], r["days_to_repair"], r["repair_completion_date"]) for r in out] == [
        ("COMPLETED", 100002, 8.0, D(2026, 1, 9))
    ]


def test_windowed_load_refuses_old_matches(spark):
    stored = spark.createDataFrame(
        [(1, D(2026, 4, 1), "OPEN", None), (2, D(2026, 6, 1), "OPEN", None)], "repair_order_key long, repair_start_date date, repair_status string, source_modified_at timestamp"
    )
    full = repairs.empty_repair_fact(spark).unionByName(stored, allowMissingColumns=True)
    batch = full.withColumn("repair_status", F.lit("COMPLETED")).withColumn("source_modified_at", F.current_timestamp())
    new, refused = repairs.windowed_repair_load(full, batch, "2026-06-30", 60)
    assert sorted((r["repair_order_key"], r["repair_status"]) for r in new.collect()) == [(1, "OPEN"), (2, "COMPLETED")]
    assert [r["repair_order_key"] for r in refused.collect()] == [1]


def test_checked_changes_are_written_once(spark):
    dim, keys = repair_inputs(spark)
    feed = spark.createDataFrame([change("R1", "OPEN", "2026-05-01T08:00:00"), change("R2", "OPEN", "2026-05-01T08:00:00", cost="abc")], CHANGES)
    fact, rejected = repairs.repair_batch(feed, repairs.repair_key_registry(feed, as_of()), campaigns(spark), dim, keys, "2024-01-01T00:00:00")
    assert fact.inputFiles() and set(fact.inputFiles()) == set(rejected.inputFiles())
    assert [fact.count(), rejected.count()] == [1, 1]
