"""Warehouse jobs: each takes a session and the folder of stored inputs.

Every job runs with its default parameters (run clock ``DEFAULT_AS_OF``,
batch ``DEFAULT_BATCH_ID`` and each load's default mark) and returns its
result as a DataFrame. They are the entry points a scheduler or a notebook
calls; the functions they compose are in the sibling modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_table_path, warehouse_session
from ..sources.tables import publish
from . import audit, dealers, declared, enrolment, golden, lineage, reports, repairs, vehicles
from .build import RecallBuild
from .catch_up import catch_up_repairs
from .common import DEALER_MARK, ENROLMENT_MARK, OWNERSHIP_MARK, REPAIR_MARK, RecallTables
from .date_dim import date_dimension as build_date_dimension
from .increments import incremental_recall_run
from .lineage_refresh import refresh_lineage
from .rekey import enrolments_with_previous_keys, one_key_a_vehicle, rekeyed_recall_run
from .runs import WarehouseStore, audited_repair_load, recall_warehouse_refresh, run_dealer_load, run_repair_load


# vehicles ------------------------------------------------------------------

def golden_record_job(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles with a current build record and a current owner."""
    return RecallBuild(spark, root).golden


def golden_all_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every master version beside every ownership interval, labelled by side."""
    b = RecallBuild(spark, root)
    return golden.golden_all_history(b.tables.vehicle_master, b.tables.vehicle_ownership, b.as_of)


def golden_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows for vehicles current on one side only."""
    b = RecallBuild(spark, root)
    return golden.golden_orphans(b.tables.vehicle_master, b.tables.vehicle_ownership, b.batch_id, b.as_of, b.reject_base)


def golden_key_registry_job(spark: SparkSession, root: str) -> DataFrame:
    """Durable golden vehicle keys, first build."""
    return golden.golden_key_registry(RecallBuild(spark, root).golden)


def golden_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Which build version and which owner each vehicle had in every period."""
    t = RecallTables(warehouse_session(spark), root)
    merged = vehicles.merge_ownership(t.vehicle_ownership, t.ownership_extract, OWNERSHIP_MARK)
    return golden.golden_history(vehicles.vehicle_master_history(t.vehicle_master), merged)


def merge_ownership_job(spark: SparkSession, root: str) -> DataFrame:
    """The ownership history after applying the extract."""
    t = RecallTables(warehouse_session(spark), root)
    return vehicles.merge_ownership(t.vehicle_ownership, t.ownership_extract, OWNERSHIP_MARK)


def check_single_current_owner_job(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles holding more than one current-owner row."""
    return vehicles.check_single_current_owner(RecallTables(warehouse_session(spark), root).vehicle_ownership)


def vehicle_master_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 master history with versions only on attribute changes."""
    return vehicles.vehicle_master_history(RecallTables(warehouse_session(spark), root).vehicle_master)


def vehicle_master_as_of_job(spark: SparkSession, root: str, as_of_date: str = "2025-01-01") -> DataFrame:
    """Each vehicle's build record as it stood on ``as_of_date``."""
    return vehicles.vehicle_master_as_of(RecallTables(warehouse_session(spark), root).vehicle_master, as_of_date)


def delete_vehicle_records_job(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Remove listed vehicles from ownership and master; returns the kept ownership rows.

    By default the listed vehicles are the master's ids ending in '7'. The
    filtered master is written as a second table in the shared folder.
    """
    t = RecallTables(warehouse_session(spark), root)
    if ids is None:
        ids = t.vehicle_master.filter(F.col("vehicle_id").endswith("7")).select("vehicle_id").distinct()
    publish(vehicles.delete_vehicles(t.vehicle_master, ids), new_table_path(spark, "vehicle_master"))
    kept = vehicles.delete_vehicles(t.vehicle_ownership, ids)
    return kept.select(
        "ownership_key", "vehicle_id", "current_owner_customer_key", "ownership_start_date", "ownership_end_date", "is_current_owner"
    )


def duplicate_key_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the stored vehicle tables' unique keys."""
    t = RecallTables(warehouse_session(spark), root)
    return vehicles.duplicate_key_report(t.vehicle_master, t.vehicle_ownership)


# dealers -------------------------------------------------------------------

def stage_dealers_job(spark: SparkSession, root: str) -> DataFrame:
    """Dealer staging after one load of the landed files."""
    return RecallBuild(spark, root).staging


def dealer_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows of landed dealer rows that fail a rejecting rule."""
    b = RecallBuild(spark, root)
    return dealers.dealer_rejects(b.tables.dealer_landing, DEALER_MARK, b.batch_id, b.as_of, b.reject_base)


def dealer_rejects_by_file_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per landed dealer file and rule."""
    return dealers.dealer_rejects_by_file(RecallTables(warehouse_session(spark), root).dealer_landing, DEALER_MARK)


def explode_validation_errors_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed dealer row and validation message."""
    return dealers.explode_validation_errors(RecallTables(warehouse_session(spark), root).dealer_landing)


def load_dealer_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 dealer dimension after one load."""
    return RecallBuild(spark, root).dealer_dim


def dealer_key_registry_job(spark: SparkSession, root: str) -> DataFrame:
    """Stable per-dealer keys, first build."""
    b = RecallBuild(spark, root)
    return dealers.dealer_key_registry(b.staging, b.as_of)


def dealer_ancestors_job(spark: SparkSession, root: str) -> DataFrame:
    """Transitive closure of the current dealer hierarchy."""
    return RecallBuild(spark, root).closure


def dealer_network_root_job(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer's farthest ancestor."""
    return dealers.dealer_network_root(RecallBuild(spark, root).closure)


def dealer_parent_cycles_job(spark: SparkSession, root: str) -> DataFrame:
    """Dealers whose parent chain loops back to them."""
    closure, cycles = RecallBuild(spark, root).hierarchy
    return dealers.dealer_parent_cycles(closure, cycles)


def dealer_master_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Attributes changed between consecutive staged loads of each dealer."""
    return dealers.dealer_master_changes(RecallBuild(spark, root).staging)


# enrolments ----------------------------------------------------------------

def enrol_eligible_job(spark: SparkSession, root: str) -> DataFrame:
    """New PENDING enrolments into an empty enrolment fact."""
    b = RecallBuild(spark, root)
    return enrolment.enrol_eligible(
        enrolment.empty_enrolment_fact(spark), b.tables.recall_campaign, b.golden, b.as_of
    ).drop("_last_modified_at")


_ENROLMENT_OUTPUT = [
    "campaign_vehicle_key", "campaign_key", "vehicle_golden_key", "customer_key", "enrolment_date", "status",
    "appointment_key", "days_to_repair", "repair_completion_date", "_source_system",
]


def load_enrolments_job(spark: SparkSession, root: str) -> DataFrame:
    """The enrolment fact after one load of the extract."""
    return RecallBuild(spark, root).enrolment_fact.select(*_ENROLMENT_OUTPUT)


def quarantine_enrolment_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows that cannot load, with reasons."""
    b = RecallBuild(spark, root)
    return enrolment.quarantine_enrolment_rows(b.tables.enrolment_extract, b.tables.recall_campaign, b.golden)


def overdue_enrolments_job(spark: SparkSession, root: str, as_of_date: str = "2026-06-30", days: int = 90) -> DataFrame:
    """Open enrolments older than ``days`` in active campaigns."""
    b = RecallBuild(spark, root)
    return enrolment.overdue_enrolments(b.synced_enrolments, b.tables.recall_campaign, b.golden, as_of_date, days)


def ownership_transfer_notices_job(spark: SparkSession, root: str) -> DataFrame:
    """Open enrolments whose vehicle changed hands after enrolment."""
    b = RecallBuild(spark, root)
    merged = vehicles.merge_ownership(b.tables.vehicle_ownership, b.tables.ownership_extract, OWNERSHIP_MARK).checkpoint(eager=True)
    new_golden = golden.golden_record(b.tables.vehicle_master, merged, b.as_of)
    return enrolment.ownership_transfer_notices(b.enrolment_fact, new_golden, merged)


def campaign_completion_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled, excluded and completed vehicles per campaign."""
    b = RecallBuild(spark, root)
    return reports.campaign_completion_summary(b.synced_enrolments, b.tables.recall_campaign)


# calendar ------------------------------------------------------------------

def date_dimension_job(
    spark: SparkSession, root: str, start: str = "2019-01-01", end: str = "2027-12-31", country: str = "GB",
    fiscal_start_month: int = 4,
) -> DataFrame:
    """The calendar dimension."""
    t = RecallTables(warehouse_session(spark), root)
    return build_date_dimension(spark, t.holiday_calendar, start, end, country, fiscal_start_month)


def business_days_taken_job(spark: SparkSession, root: str, country: str = "GB") -> DataFrame:
    """Calendar and working days of each repair."""
    b = RecallBuild(spark, root)
    return repairs.business_days_taken(b.latest_changes, b.tables.holiday_calendar, country)


# repairs -------------------------------------------------------------------

def latest_repair_change_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest change of each repair order."""
    return RecallBuild(spark, root).latest_changes


def repair_key_registry_job(spark: SparkSession, root: str) -> DataFrame:
    """Stable repair-order keys over the whole feed, first build."""
    return RecallBuild(spark, root).repair_registry


def quarantine_repair_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that cannot load, with reasons."""
    return repairs.quarantine_repair_changes(RecallTables(warehouse_session(spark), root).repair_order_changes)


def load_repair_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """The repair fact after one load of the change feed."""
    return RecallBuild(spark, root).repair_fact


def upsert_repairs_windowed_job(spark: SparkSession, root: str) -> DataFrame:
    """Two repair loads into a start-month partitioned fact, the second limited to a 60-day window.

    The second load reads and rewrites only the partitions holding orders it
    changes; orders stored with a start before the window are refused and
    go to the reject log beside the fact.
    """
    b = RecallBuild(spark, root, as_of="2026-06-30 00:00:00")
    split = "2026-01-01T00:00:00"
    store = WarehouseStore(spark, new_table_path(spark, "windowed_load"))
    path = f"{store.root}/repair_fact"
    first, _ = b.repair_batch(REPAIR_MARK, upper=split)
    repairs.upsert_repair_partitions(spark, path, first)
    second, _ = b.repair_batch(split)
    refused = repairs.upsert_repair_partitions(spark, path, second, window=("2026-06-30", 60))
    store.reject(repairs.refused_reject_log(refused, b.batch_id, b.as_of, b.reject_base), repairs.REJECT_SOURCE_TABLE, b.batch_id, b.run_day)
    fact = spark.read.parquet(path)
    return fact.select("repair_order_key", "repair_status", "repair_start_date", "repair_end_date", "qc_pass_flag", "source_modified_at")


def sync_completions_job(spark: SparkSession, root: str) -> DataFrame:
    """The enrolment fact after writing completed repairs back."""
    return RecallBuild(spark, root).synced_enrolments.select(
        "campaign_vehicle_key", "campaign_key", "vehicle_golden_key", "status", "appointment_key", "days_to_repair",
        "repair_completion_date",
    )


def completion_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Completion rows for an update-only merge into enrolments."""
    b = RecallBuild(spark, root)
    return repairs.completion_feed(b.repair_fact, b.golden, b.as_of)


def dealer_assignment_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Repair orders with an unknown, unauthorised or out-of-region dealer."""
    b = RecallBuild(spark, root)
    return repairs.dealer_assignment_rejects(
        b.latest_changes, b.tables.dealer_authorisation, b.dealer_dim, b.tables.recall_campaign, b.vehicle_keys,
        REPAIR_MARK, b.as_of, b.reject_base,
    ).drop("raw_row_data")


def owner_at_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """The owner of each repaired vehicle when its repair started."""
    b = RecallBuild(spark, root)
    return repairs.owner_at_repair(b.latest_changes, b.tables.vehicle_ownership)


def late_repair_changes_job(spark: SparkSession, root: str, run_at: str = "2025-06-01T00:00:00") -> DataFrame:
    """Changes a strict modified-time mark misses."""
    return repairs.late_repair_changes(RecallTables(warehouse_session(spark), root).repair_order_changes, run_at)


# lineage -------------------------------------------------------------------

def execution_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """Recall execution lineage over one warehouse build."""
    b = RecallBuild(spark, root)
    df = lineage.execution_lineage(
        b.synced_enrolments, b.tables.recall_campaign, b.golden, b.repair_fact, b.dealer_dim, b.dealer_parents
    )
    df.createOrReplaceTempView(lineage.LINEAGE_VIEW)
    return df


def lineage_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored copy of the execution lineage, read back."""
    b = RecallBuild(spark, root)
    lin = execution_lineage_job(spark, root)
    snap = lineage.lineage_snapshot(lin, new_table_path(spark, "lineage_snapshot"), b.as_of)
    return snap.select(
        "campaign_key", "vehicle_golden_key", "vehicle_id", "enrolment_status", "dealer_key", "dealer_id", "root_dealer_id", "snapshot_at"
    )


# reports -------------------------------------------------------------------

def open_recalls_by_vehicle_job(spark: SparkSession, root: str) -> DataFrame:
    """The active campaigns whose remedy each golden vehicle still needs."""
    b = RecallBuild(spark, root)
    return reports.open_recalls_by_vehicle(b.synced_enrolments, b.tables.recall_campaign, b.golden)


def quarterly_completion_report_job(spark: SparkSession, root: str, as_of_date: str = "2026-06-30") -> DataFrame:
    """Recall progress per campaign and fiscal quarter."""
    return reports.quarterly_completion_report(RecallBuild(spark, root).synced_enrolments, as_of_date)


def dealer_repair_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer version: repairs, completions, QC pass rate, mean days taken and parts spend."""
    b = RecallBuild(spark, root)
    return reports.dealer_repair_throughput(b.repair_fact, b.dealer_dim)


def dealer_network_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Completed repairs of each current dealer, alone and with all its descendants in the hierarchy."""
    b = RecallBuild(spark, root)
    return reports.dealer_network_rollup(b.repair_fact, b.dealer_dim, b.closure)


def repair_backlog_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Open repairs per dealer region and campaign, with the oldest open start date."""
    b = RecallBuild(spark, root)
    return reports.repair_backlog_by_region(b.repair_fact, b.dealer_dim)


def repair_cost_by_campaign_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, parts spend, labour hours and completed spend per campaign."""
    return reports.repair_cost_by_campaign(RecallBuild(spark, root).repair_fact)


def qc_failure_rate_by_technician_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of checked completed repairs that failed QC, per technician."""
    return reports.qc_failure_rate_by_technician(RecallBuild(spark, root).repair_fact)


def approx_vehicles_per_campaign_job(spark: SparkSession, root: str) -> DataFrame:
    """Change rows and a sketch estimate of distinct vehicles per campaign, in one pass over the feed."""
    return reports.approx_vehicles_per_campaign(RecallTables(warehouse_session(spark), root).repair_order_changes)


def approx_repair_days_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of days taken by completed repairs, per campaign."""
    return reports.approx_repair_days_quantiles(RecallBuild(spark, root).repair_fact)


def approx_top_dealers_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k busiest dealers of the change feed and every other with over 1% of it, with their change counts."""
    return reports.top_dealers(RecallTables(warehouse_session(spark), root).repair_order_changes, k)


# audit ---------------------------------------------------------------------

def decode_reject_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Hex form, UTF-8 text and parsed JSON fields of every quarantined payload."""
    return audit.decode_reject_payloads(RecallTables(warehouse_session(spark), root).reject_log)


def apply_retention_job(spark: SparkSession, root: str, as_of_date: str = "2026-06-30", days: int = 180) -> DataFrame:
    """Reject-log rows still inside their retention (rejected after as_of_date - days, UTC)."""
    log = RecallTables(warehouse_session(spark), root).reject_log
    return audit.apply_retention(log, "rejected_at", as_of_date, days).select(
        "reject_id", "source_system", "rejected_at", "reprocessed_flag"
    )


def next_high_water_marks_job(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's next load mark: the greatest of its old mark and its greatest parsable value."""
    t = RecallTables(warehouse_session(spark), root)
    marks = {"ownership": OWNERSHIP_MARK, "dealer": DEALER_MARK, "enrolment": ENROLMENT_MARK, "repair": REPAIR_MARK}
    return audit.next_high_water_marks(t.ownership_extract, t.dealer_landing, t.enrolment_extract, t.repair_order_changes, marks)


def batch_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Run one repair load into a fresh warehouse folder and return its batch-log row."""
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    audited_repair_load(store, RecallBuild(spark, root))
    return store.batch_log().select(*[f.name for f in audit.BATCH_LOG_SCHEMA.fields])


# runs ----------------------------------------------------------------------

def replay_repair_load_job(spark: SparkSession, root: str) -> DataFrame:
    """A repair load stopped after publishing the fact, then rerun from the same mark."""
    b = RecallBuild(spark, root)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))

    class Stop(Exception):
        pass

    def stop_after_fact(step: str) -> None:
        if step == "repair_fact":
            raise Stop(step)

    try:
        run_repair_load(store, b, stop_after_fact)
    except Stop:
        pass
    fact = run_repair_load(store, b)
    return fact.select("repair_order_key", "repair_status", "qc_pass_flag", "repair_end_date", "source_modified_at")


def recall_warehouse_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """One full warehouse run into a fresh warehouse folder; returns the lineage snapshot."""
    b = RecallBuild(spark, root)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    snap = recall_warehouse_refresh(store, b)
    return snap.select("campaign_key", "vehicle_golden_key", "vehicle_id", "enrolment_status", "dealer_key", "root_dealer_id")


def replay_repair_rejects_job(spark: SparkSession, root: str, cut: str = "2024-12-31") -> DataFrame:
    """A repair load that knows only dealers from files dated up to ``cut``, then a replay once the later files are in.

    ``replayed`` tells which orders came in from the reject log.
    """
    from .reprocess import replay_repair_rejects, replayed_orders

    b = RecallBuild(spark, root)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    b.dealer_dim = run_dealer_load(store, b, until=cut)
    run_repair_load(store, b)
    dim = run_dealer_load(store, b)
    fact = replay_repair_rejects(store, b)
    replayed = replayed_orders(store, b.repair_registry).withColumn("_replayed", F.lit(True))
    return fact.join(dim.select("dealer_key", "dealer_id"), "dealer_key", "left").join(replayed, "repair_order_key", "left").select(
        "repair_order_key", "dealer_id", "campaign_key", "vehicle_golden_key", "repair_status", "repair_start_date", "repair_end_date",
        "qc_pass_flag", "parts_cost", "source_modified_at", F.coalesce("_replayed", F.lit(False)).alias("replayed"),
    )


def incremental_recall_refresh_job(spark: SparkSession, root: str, cut: str = "2026-05-02") -> DataFrame:
    """Enrolments after two runs: one over the feeds up to ``cut``, one over the rest that may change recent rows only."""
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    first = RecallBuild(spark, root)
    incremental_recall_run(store, first, merge_owners=False, only_recent=False, until=cut)
    second = RecallBuild(spark, root, batch_id=first.batch_id + 1)
    second.dealer_dim, second.repair_registry = first.dealer_dim, first.repair_registry
    return incremental_recall_run(store, second).select(
        "campaign_key", "vehicle_golden_key", "customer_key", "enrolment_date", "status", "appointment_key", "days_to_repair", "repair_completion_date"
    )


def incremental_lineage_refresh_job(spark: SparkSession, root: str, cut: str = "2026-05-02") -> DataFrame:
    """The stored lineage after two runs, the first over feeds and dealer files up to ``cut``; tells which rows the second changed."""
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    first = RecallBuild(spark, root)
    first.dealer_dim = run_dealer_load(store, first, until=cut)
    incremental_recall_run(store, first, merge_owners=False, only_recent=False, until=cut)
    refresh_lineage(store, first)
    second = RecallBuild(spark, root, batch_id=first.batch_id + 1)
    second.dealer_dim, second.repair_registry = run_dealer_load(store, second), first.repair_registry
    incremental_recall_run(store, second)
    return refresh_lineage(store, second).select(
        "campaign_key", "vehicle_golden_key", "vehicle_id", "enrolment_status", "enrolment_date", "appointment_key", "days_to_repair",
        "dealer_id", "dealer_name", "region_code", "root_dealer_id", "changed_in_run",
    )


def rekey_vehicle_facts_job(spark: SparkSession, root: str, cut: str = "2025-01-01") -> DataFrame:
    """Enrolments after two runs, between which vehicles got the key of a newer build version; ``cut`` divides the feeds."""
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    first = RecallBuild(spark, root)
    master, owners = first.tables.vehicle_master, first.tables.vehicle_ownership
    rekeyed_recall_run(store, first, one_key_a_vehicle(vehicles.vehicle_master_as_of(master, cut), owners), until=cut)
    second = RecallBuild(spark, root, batch_id=first.batch_id + 1)
    second.dealer_dim, second.repair_registry = first.dealer_dim, first.repair_registry
    rekeyed_recall_run(store, second, one_key_a_vehicle(master.filter("is_current"), owners))
    return enrolments_with_previous_keys(store, master).select(
        "campaign_key", "vehicle_id", "vehicle_golden_key", "previous_golden_key", "enrolment_date", "status", "appointment_key",
        "days_to_repair", "repair_completion_date",
    )


def catch_up_late_repairs_job(
    spark: SparkSession, root: str, runs: tuple[str, ...] = ("2025-01-01T00:00:00", "2025-07-01T00:00:00", "2026-01-01T00:00:00")
) -> DataFrame:
    """Repairs after a load at each time of ``runs`` and one more, each of which takes what was extracted since the last."""
    b = RecallBuild(spark, root)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    for number, until in enumerate([*runs, None], 1):
        b.batch_id = number  # the keys, dealers and vehicles built for the first load serve all of them
        fact = catch_up_repairs(store, b, until)
    return fact.select(
        "repair_order_key", "campaign_key", "vehicle_golden_key", "repair_status", "repair_start_date", "repair_end_date", "qc_pass_flag",
        "parts_cost", "source_modified_at", "loaded_in_run", "arrived_late",
    )


def table_contract_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the built warehouse tables that break their declared columns, counted by table, column and rule."""
    b = RecallBuild(spark, root)
    merged = vehicles.merge_ownership(b.tables.vehicle_ownership, b.tables.ownership_extract, OWNERSHIP_MARK)
    tables = {
        "STG_DEALER_MASTER": b.staging, "DIM_DEALER": b.dealer_dim, "DIM_VEHICLE_MASTER": b.tables.vehicle_master,
        "DIM_VEHICLE_OWNERSHIP": merged, "FACT_CAMPAIGN_VEHICLE": b.enrolment_fact, "FACT_RECALL_REPAIR_ORDERS": b.repair_fact,
    }
    return declared.table_contract_violations(tables, new_table_path(spark, "contract_violations"))


def refresh_reject_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Every source row that one full warehouse run refused, with its reason and raw content."""
    b = RecallBuild(spark, root)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    recall_warehouse_refresh(store, b)
    return store.rejects().select("reject_id", "batch_id", "source_system", "source_table", "reject_reason", "raw_row_data", "rejected_at")


def refresh_batch_log_job(spark: SparkSession, root: str) -> DataFrame:
    """What each step of one full warehouse run read, stored, replaced and refused."""
    b = RecallBuild(spark, root)
    store = WarehouseStore(spark, new_table_path(spark, "warehouse"))
    recall_warehouse_refresh(store, b)
    return store.batch_log().select(*[f.name for f in audit.BATCH_LOG_SCHEMA.fields if f.name != "source_system"])


def reprocess_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """The reject log after flagging rejects whose payload passes today's checks."""
    from .reprocess import reprocess_rejects

    b = RecallBuild(spark, root)
    return reprocess_rejects(b.tables.reject_log, b.tables.recall_campaign, b.golden, b.as_of)
