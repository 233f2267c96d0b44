"""Vehicle golden record: reconcile the build master with ownership.

The golden table holds vehicles that have both a current build record and a
current owner; it is the lookup every downstream load resolves vehicles
through. One-sided vehicles are quarantined as orphans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_keys, extend_registry
from ..operators.quality import require_unique_each
from .common import flag

MASTER_COLUMNS = ["vehicle_id", "make", "model", "model_year", "engine_type", "build_date", "recall_eligible_flag"]
GOLDEN_COLUMNS = [
    "vehicle_golden_key", "vehicle_id", "make", "model", "model_year", "engine_type", "build_date",
    "recall_eligible_flag", "current_owner_customer_key", "ownership_start_date", "transfer_reason",
    "owner_type", "completeness_state", "refreshed_at",
]
ORPHAN_SOURCE_SYSTEM = "DATAFORM"
ORPHAN_SOURCE_TABLE = "PKG_MERGE_VEHICLE_GOLDEN"


def golden_record(master: DataFrame, ownership: DataFrame, as_of: Column) -> DataFrame:
    """Vehicles with a current build record and a current owner, one row per pair."""
    m = master.filter(flag("is_current")).select(F.col("vehicle_key").alias("vehicle_golden_key"), *MASTER_COLUMNS)
    o = ownership.filter(flag("is_current_owner")).select(
        "vehicle_id", "current_owner_customer_key", "ownership_start_date", "transfer_reason", "owner_type"
    )
    return m.join(o, "vehicle_id").select(
        "vehicle_golden_key", "vehicle_id",
        *[c for c in MASTER_COLUMNS if c != "vehicle_id"],
        "current_owner_customer_key", "ownership_start_date", "transfer_reason", "owner_type",
        F.lit("COMPLETE").alias("completeness_state"),
        as_of.alias("refreshed_at"),
    )


def one_sided_vehicles(master: DataFrame, ownership: DataFrame) -> DataFrame:
    """Current build records without a current owner, and the reverse, each with its state and own key."""
    m = master.filter(flag("is_current")).select("vehicle_id", F.lit("MASTER_ONLY").alias("completeness_state"), F.col("vehicle_key").alias("_side_key"))
    o = ownership.filter(flag("is_current_owner")).select(
        "vehicle_id", F.lit("OWNERSHIP_ONLY").alias("completeness_state"), F.col("ownership_key").alias("_side_key")
    )
    return m.join(o.select("vehicle_id"), "vehicle_id", "left_anti").unionByName(o.join(m.select("vehicle_id"), "vehicle_id", "left_anti"))


def golden_orphans(master: DataFrame, ownership: DataFrame, batch_id: int, as_of: Column, as_of_micros: int) -> DataFrame:
    """Reject rows for vehicles current on one side only.

    Reject ids continue from ``as_of_micros`` (the run clock in microseconds),
    ordered by state, vehicle and the side's key.
    """
    orphans = one_sided_vehicles(master, ownership)
    numbered = assign_keys(orphans, ["completeness_state", "vehicle_id", "_side_key"], "reject_id", as_of_micros)
    return numbered.select(
        "reject_id",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(ORPHAN_SOURCE_SYSTEM).alias("source_system"),
        F.lit(ORPHAN_SOURCE_TABLE).alias("source_table"),
        F.concat(F.col("vehicle_id"), F.lit(" — "), F.col("completeness_state")).alias("reject_reason"),
        as_of.alias("rejected_at"),
    )


def golden_all_history(master: DataFrame, ownership: DataFrame, as_of: Column) -> DataFrame:
    """Every master version beside every ownership interval, labelled by side.

    The "master is current" test is part of the match, so old master versions
    stay unmatched (MASTER_ONLY) instead of being filtered out; keys repeat.
    """
    m = master.select(
        F.col("vehicle_key").alias("_m_key"), F.col("vehicle_id").alias("_m_id"), F.col("is_current").alias("_m_cur"),
        *[c for c in MASTER_COLUMNS if c != "vehicle_id"],
    )
    o = ownership.select(
        F.col("ownership_key").alias("_o_key"), F.col("vehicle_id").alias("_o_id"),
        "current_owner_customer_key", "ownership_start_date", "transfer_reason",
    )
    joined = m.join(o, (F.col("_m_id") == F.col("_o_id")) & (F.col("_m_cur") == F.lit(True)), "full")
    m_absent = F.col("_m_key").isNull()
    o_absent = F.col("_o_key").isNull()
    state = F.when(m_absent, "OWNERSHIP_ONLY").when(o_absent, "MASTER_ONLY").otherwise("COMPLETE")
    return joined.select(
        F.coalesce("_m_key", "_o_key").alias("vehicle_golden_key"),
        F.coalesce("_m_id", "_o_id").alias("vehicle_id"),
        *[c for c in MASTER_COLUMNS if c != "vehicle_id"],
        "current_owner_customer_key", "ownership_start_date", "transfer_reason",
        state.alias("completeness_state"),
        as_of.alias("refreshed_at"),
    )


def golden_history(versions: DataFrame, ownership: DataFrame) -> DataFrame:
    """Build version and owner of each vehicle in every period that both cover.

    One row per version and ownership interval of the same vehicle that share a day.
    Periods include their start and not their end; an open one has no end. Empty periods
    match nothing.
    """
    both = versions.join(ownership.drop("_source_system"), "vehicle_id")
    start, end = F.greatest("effective_from", "ownership_start_date"), F.least("effective_to", "ownership_end_date")
    return both.filter(end.isNull() | (start < end)).select(
        "vehicle_id", "vehicle_key", "ownership_key", "make", "model", "model_year", "engine_type", "recall_eligible_flag",
        "current_owner_customer_key", "owner_type", start.alias("valid_from"), end.alias("valid_to"), end.isNull().alias("is_current"),
    )


def vehicle_key_lookup(golden: DataFrame) -> DataFrame:
    """One golden key per vehicle id: the greatest, when a vehicle has several."""
    return golden.groupBy("vehicle_id").agg(F.max("vehicle_golden_key").alias("vehicle_golden_key"))


def vehicle_owner_lookup(golden: DataFrame) -> DataFrame:
    """Golden keys of each vehicle id with one owner per key: the greatest customer key."""
    return golden.groupBy("vehicle_id", "vehicle_golden_key").agg(
        F.max("current_owner_customer_key").alias("customer_key")
    )


def golden_key_registry(golden: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Durable vehicle keys that survive new master versions.

    One row per golden vehicle id; keys number ids in binary string order on
    the first build and only append afterwards. Fails on a repeated id or key.
    """
    ids = golden.groupBy("vehicle_id").agg(F.min("vehicle_golden_key").alias("first_golden_key"))
    registry = extend_registry(existing, ids, ["vehicle_id"], ["vehicle_id"], "durable_key").select(
        "durable_key", "vehicle_id", "first_golden_key"
    )
    require_unique_each(registry, [["vehicle_id"], ["durable_key"]], "golden key registry: a vehicle_id or durable_key repeats")
    return registry
