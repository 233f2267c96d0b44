"""Replaying quarantined rows under the current rules.

Each reject keeps its row as a UTF-8 JSON payload. When the rules of a load
change (a check becomes a warning, ids are now trimmed), rejects whose
payload passes today's checks are flagged as reprocessed, with the time, so
the load can take them again. A payload that lacks a field today's checks
need is left as it is, and so is anything already reprocessed; rerunning
the job flags nothing more.

Repair orders are loaded again straight from the log (``replay_repair_rejects``),
for instance once the dealer that they name has arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.merge import latest_by, update_matched
from ..operators.quality import REJECT, validate
from ..sources.landing import REPAIR_CHANGE_COLUMNS
from . import repairs
from .audit import decode_reject_payloads
from .build import RecallBuild
from .dealers import REJECT_SOURCE_TABLE as DEALER_REJECT_TABLE
from .dealers import dealer_rules
from .enrolment import enrolment_rules
from .runs import WarehouseStore

ENROLMENT_REJECT_TABLE = "FACT_CAMPAIGN_VEHICLE"
# Payload fields each table's re-check needs, as landed column names.
REQUIRED_FIELDS = {
    DEALER_REJECT_TABLE: ["DEALER_ID", "LOAD_DATE"],
    ENROLMENT_REJECT_TABLE: ["VEHICLE_ID", "CAMPAIGN_ID", "ENROLMENT_DATE", "EXTRACT_DATE"],
}


def _payload_rows(decoded: DataFrame, table: str, optional: list[str]) -> DataFrame:
    needed = REQUIRED_FIELDS[table]
    has_all = F.lit(True)
    for f in needed:
        has_all = has_all & F.map_contains_key("payload", f)
    rows = decoded.filter((F.col("source_table") == table) & F.col("payload").isNotNull() & has_all)
    fields = needed + [f for f in optional if f not in needed]
    return rows.select("reject_id", *[F.col("payload")[f].alias(f.lower()) for f in fields])


def passing_rejects(rejects: DataFrame, campaigns: DataFrame, golden: DataFrame) -> DataFrame:
    """Ids of rejects, not yet reprocessed, whose payload passes the current rejecting checks."""
    open_ = rejects.filter(~F.coalesce(F.col("reprocessed_flag"), F.lit(False)))
    decoded = decode_reject_payloads(open_)
    dealer_rows = _payload_rows(decoded, DEALER_REJECT_TABLE, ["DEALER_NAME", "REGION_CODE"])
    dealer_ok = validate(dealer_rows, [r for r in dealer_rules() if r.severity == REJECT]).filter(~F.col("rejected"))
    enrol_rows = _payload_rows(decoded, ENROLMENT_REJECT_TABLE, ["ENROLMENT_STATUS"])
    known_c = campaigns.select("campaign_id").distinct().withColumn("_campaign_known", F.lit(True))
    known_v = golden.select("vehicle_id").distinct().withColumn("_vehicle_known", F.lit(True))
    enrol_ok = validate(
        enrol_rows.join(known_c, "campaign_id", "left").join(known_v, "vehicle_id", "left"), enrolment_rules()
    ).filter(F.size("errors") == 0)
    return dealer_ok.select("reject_id").unionByName(enrol_ok.select("reject_id"))


def reprocess_rejects(rejects: DataFrame, campaigns: DataFrame, golden: DataFrame, as_of: Column) -> DataFrame:
    """The reject log with rows that now pass flagged as reprocessed at ``as_of``."""
    ids = passing_rejects(rejects, campaigns, golden).withColumn("reprocessed_flag", F.lit(True)).withColumn(
        "reprocessed_at", as_of
    )
    return update_matched(rejects, ids, ["reject_id"], ["reprocessed_flag", "reprocessed_at"])


def logged_changes(rejects: DataFrame) -> DataFrame:
    """Quarantined repair changes as change rows again, with their ``reject_id``; unreadable payloads are left out."""
    fields = ", ".join(f"{c.upper()} string" for c in REPAIR_CHANGE_COLUMNS)
    rows = rejects.filter(F.col("source_table") == repairs.REJECT_SOURCE_TABLE).select(
        "reject_id", F.from_json(F.col("raw_row_data").cast("string"), fields).alias("_row")
    )
    return rows.select(*[F.col(f"_row.{c.upper()}").alias(c) for c in REPAIR_CHANGE_COLUMNS], "reject_id").filter(F.col("repair_order_id").isNotNull())


def replay_repair_rejects(store: WarehouseStore, build: RecallBuild) -> DataFrame:
    """Load quarantined repair orders that now pass every rule; returns the published fact.

    Of each order only the newest logged change is tried, against the stored dealer
    dimension, and it never replaces a newer stored one. Completions are written back to
    the enrolments. Rejects are marked as reprocessed last: a replay that stops before
    that is simply run again. Rejects that still fail stay open, so a second replay
    changes nothing.
    """
    waiting = logged_changes(store.rejects().filter(~F.col("reprocessed_flag")))
    newest = latest_by(repairs.with_change_times(waiting), ["repair_order_id"], ["modified_at", "extracted_at"]).checkpoint(eager=True)
    batch, _ = repairs.resolve_repairs(newest, build.repair_registry, build.tables.recall_campaign, store.read("dealer_dim"), build.vehicle_keys)
    batch = batch.checkpoint(eager=True)
    if batch.isEmpty():
        return store.read("repair_fact")
    store.publish("repair_fact", repairs.load_repair_orders(store.read("repair_fact"), batch))
    enrolments = store.read("enrolments")
    if enrolments is not None:
        store.publish("enrolments", repairs.sync_completions(enrolments, store.read("repair_fact"), build.as_of))
    loaded = build.repair_registry.join(batch.select("repair_order_key"), "repair_order_key", "left_semi")
    store.mark_reprocessed(newest.join(loaded, "repair_order_id", "left_semi"), build.as_of, build.run_day)
    return store.read("repair_fact")


def replayed_orders(store: WarehouseStore, registry: DataFrame) -> DataFrame:
    """Keys of the orders that were loaded from the reject log."""
    orders = logged_changes(store.rejects().filter("reprocessed_flag")).select("repair_order_id").distinct()
    return registry.join(orders, "repair_order_id", "left_semi").select("repair_order_key")
