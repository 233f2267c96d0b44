"""Incremental warehouse runs that change only recent rows, and write only what changed.

The ownership history and both facts are stored by month. A load finds the stored rows
of its batch's keys and refuses those batch rows whose stored row is too old to be
changed. What it does change is written back month by month; other months aren't
touched. Refused rows are quarantined before the table is published: a load that stops
in between and is run again finds its own rows stored, and must not refuse them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import iso_date
from ..functions.text import json_object
from ..operators.keys import assign_keys, max_key
from ..operators.merge import update_matched
from ..session import empty_frame
from ..sources.tables import read_partitioned, rewrite_affected
from . import enrolment, golden, repairs, vehicles
from .build import RecallBuild
from .common import ENROLMENT_SOURCE, OWNERSHIP_SOURCE, REPAIR_SOURCE
from .runs import Interrupt, WarehouseStore, _never, _text_mark, logged_steps

MONTH = "month"
PAIR = ("campaign_key", "vehicle_golden_key")


@dataclass(frozen=True)
class Monthly:
    """A table stored by the month of a date: its key, how many days back rows may change, and its names in the logs."""

    name: str
    schema: T.StructType
    key: Sequence[str]
    date: str
    window_days: int
    source_system: str
    reject_table: str


OWNERSHIP = Monthly(
    "ownership_by_month", vehicles.OWNERSHIP_SCHEMA, ("vehicle_id", "ownership_start_date"), "ownership_start_date", 180, OWNERSHIP_SOURCE,
    "DIM_VEHICLE_OWNERSHIP",
)
ENROLMENTS = Monthly(
    "enrolments_by_month", enrolment.FACT_SCHEMA, PAIR, "enrolment_date", 90, ENROLMENT_SOURCE,
    enrolment.REJECT_SOURCE_TABLE,
)
REPAIRS = Monthly(
    "repairs_by_month", repairs.FACT_SCHEMA, ("repair_order_key",), "repair_start_date", 60, REPAIR_SOURCE, repairs.REJECT_SOURCE_TABLE
)


def read_monthly(store: WarehouseStore, table: Monthly) -> DataFrame:
    """The stored rows of a monthly table, none before its first load."""
    stored = read_partitioned(store.spark, f"{store.root}/{table.name}", stored_schema(table))
    return (stored if stored is not None else empty_frame(store.spark, stored_schema(table))).drop(MONTH)


def stored_schema(table: Monthly) -> T.StructType:
    return T.StructType([*table.schema.fields, T.StructField(MONTH, T.StringType())])


def replace_rows(store: WarehouseStore, table: Monthly, rows: DataFrame) -> None:
    """Store ``rows`` in place of those with their keys; only the months that hold either are rewritten."""
    month = F.coalesce(F.date_format(table.date, "yyyy-MM"), F.lit("none"))
    rows = rows.select(*table.schema.names, month.alias(MONTH)).checkpoint(eager=True)
    keys = list(table.key)
    rewrite_affected(
        store.spark, f"{store.root}/{table.name}", MONTH, stored_schema(table), rows, keys,
        lambda old: old.join(rows.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(rows), rows,
    )


def split_by_age(store: WarehouseStore, table: Monthly, batch: DataFrame, first_day: Column | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored rows that a batch may change, the batch rows that may do so or are new, and those refused."""
    keys = list(table.key)
    stored = read_monthly(store, table).join(batch.select(*keys), keys, "left_semi").checkpoint(eager=True)
    if first_day is None:
        return stored, batch, batch.limit(0)
    old = stored.filter(F.col(table.date) < first_day).select(*keys)
    return stored.join(old, keys, "left_anti"), batch.join(old, keys, "left_anti"), batch.join(old, keys, "left_semi")


def quarantine(store: WarehouseStore, build: RecallBuild, table: Monthly, refused: DataFrame, failed: DataFrame | None = None) -> int:
    """Log the rows refused for their age beside ``failed``, the log rows of those that failed a check; once a batch."""
    count = store.rejected(table.reject_table, build.batch_id)
    if count is not None:
        return count
    columns = [c for c in table.schema.names if c in refused.columns]
    rows = refused.select(F.lit(repairs.OUTSIDE_WINDOW).alias("reject_reason"), json_object(columns, [c.upper() for c in columns]).alias("raw_row_data"))
    base = store.reject_base(table.reject_table, build.batch_id, build.reject_base)
    log = assign_keys(rows, ["raw_row_data"], "reject_id", max_key(failed, "reject_id", base)).select(
        "reject_id", F.lit(build.batch_id).cast("bigint").alias("batch_id"), F.lit(table.source_system).alias("source_system"),
        F.lit(table.reject_table).alias("source_table"), "reject_reason", "raw_row_data", build.as_of.alias("rejected_at"),
    )
    return store.reject(log if failed is None else failed.unionByName(log), table.reject_table, build.batch_id, build.run_day)


def record_pairs(store: WarehouseStore, build: RecallBuild, *rows: DataFrame) -> None:
    """Note the campaign and vehicle of rows that a batch is about to change or store, for tables derived from them.

    A batch that is started again notes more rows and takes none back: some may be stored already.
    """
    for part in rows:
        part.select(*PAIR).distinct().write.mode("append").parquet(f"{store.root}/changed_pairs/batch_id={build.batch_id}")


def pairs_after(store: WarehouseStore, batch_id: int) -> DataFrame:
    """Campaigns and vehicles whose enrolment or repairs may have changed in later batches than ``batch_id``."""
    schema = "campaign_key bigint, vehicle_golden_key bigint, batch_id bigint"
    return store.spark.read.schema(schema).parquet(f"{store.root}/changed_pairs").filter(F.col("batch_id") > batch_id).select(*PAIR)


def merge_recent_ownership(store: WarehouseStore, build: RecallBuild, first_day: Column | None) -> dict[str, int]:
    """Merge the ownership extract after the stored mark.

    Closing an owner who has been superseded has no age limit. So beside the batch's
    vehicles, those are merged whose stored intervals or flags contradict each other.
    """
    hwm, extract = store.first_mark("ownership", build.batch_id), build.tables.ownership_extract
    batch = vehicles.ownership_batch(extract, hwm).checkpoint(eager=True)
    _, allowed, refused = split_by_age(store, OWNERSHIP, batch, first_day)
    rejected = quarantine(store, build, OWNERSHIP, refused)
    stored = read_monthly(store, OWNERSHIP)
    open_, current = F.col("ownership_end_date").isNull(), F.coalesce(F.col("is_current_owner"), F.lit(False))
    unsettled = stored.groupBy("vehicle_id").agg(
        F.min(F.when(open_, F.col("ownership_start_date"))).alias("_open"), F.max("ownership_start_date").alias("_last"), F.max(open_ != current).alias("_flag")
    ).filter((F.col("_open") < F.col("_last")) | F.col("_flag"))
    touched = allowed.select("vehicle_id").union(unsettled.select("vehicle_id")).distinct()
    before = stored.join(touched, "vehicle_id", "left_semi").checkpoint(eager=True)
    after = vehicles.merge_batch(before, allowed, max_key(stored, "ownership_key"))
    replace_rows(store, OWNERSHIP, after.select(*before.columns).subtract(before))
    store.set_mark("ownership", _text_mark(extract, F.col("ownership_start_date"), hwm, "%Y-%m-%d"))
    return {"rows_extracted": vehicles.ownership_rows(extract, hwm).count(), "rows_loaded": allowed.count(), "rows_rejected": rejected}


def load_recent_enrolments(store: WarehouseStore, build: RecallBuild, known: DataFrame, first_day: Column | None, until: str | None) -> dict[str, int]:
    """Load the enrolment extract after the stored mark, and up to ``until`` if given."""
    hwm, extract = store.first_mark("enrolment", build.batch_id), build.tables.enrolment_extract
    if until is not None:
        extract = extract.filter(F.coalesce(iso_date("extract_date") <= F.lit(until).cast("date"), F.lit(True)))
    owners = golden.vehicle_owner_lookup(known)
    batch = enrolment.enrolment_batch(extract, build.tables.recall_campaign, owners, hwm)[0]
    stored, allowed, refused = split_by_age(store, ENROLMENTS, batch, first_day)
    failed = enrolment.refused_rows(extract, build.tables.recall_campaign, known, hwm)
    base = store.reject_base(ENROLMENTS.reject_table, build.batch_id, build.reject_base)
    rejected = quarantine(store, build, ENROLMENTS, refused, enrolment.enrolment_reject_log(failed, build.batch_id, build.as_of, base))
    last_key = max_key(read_monthly(store, ENROLMENTS), "campaign_vehicle_key")
    record_pairs(store, build, allowed)
    replace_rows(store, ENROLMENTS, enrolment.load_enrolments(stored, allowed, build.as_of, last_key))
    store.set_mark("enrolment", _text_mark(extract, iso_date("extract_date"), hwm, "%Y-%m-%d"))
    return {"rows_loaded": allowed.count(), "rows_rejected": rejected}


def load_recent_repairs(store: WarehouseStore, build: RecallBuild, known: DataFrame, first_day: Column | None, until: str | None) -> dict[str, int]:
    """Load the repair changes after the stored mark, and up to the start of the day ``until`` if given."""
    hwm, changes = store.first_mark("repair", build.batch_id), build.tables.repair_order_changes
    if until is not None:
        changes = changes.filter(F.coalesce(repairs.feed_time("last_modified_date") <= F.lit(until).cast("timestamp"), F.lit(True)))
    batch, unloaded = repairs.repair_batch(
        changes, build.repair_registry, build.tables.recall_campaign, build.dealer_dim, golden.vehicle_key_lookup(known), hwm
    )
    stored, allowed, refused = split_by_age(store, REPAIRS, batch, first_day)
    base = store.reject_base(REPAIRS.reject_table, build.batch_id, build.reject_base)
    failed = repairs.repair_reject_log(repairs.refused_changes(changes, unloaded, hwm), build.batch_id, build.as_of, base)
    rejected = quarantine(store, build, REPAIRS, refused, failed)
    record_pairs(store, build, stored, allowed)
    replace_rows(store, REPAIRS, repairs.load_repair_orders(stored, allowed).subtract(stored))
    store.set_mark("repair", _text_mark(repairs.with_change_times(changes), F.col("modified_at"), hwm, "%Y-%m-%dT%H:%M:%S"))
    return {"rows_loaded": allowed.count(), "rows_rejected": rejected}


def sync_recent_completions(store: WarehouseStore, build: RecallBuild) -> dict[str, int]:
    """Write completed repairs back to enrolments of any age, and store the enrolments that this changes."""
    stored = read_monthly(store, ENROLMENTS)
    done = repairs.completion_rows(repairs.completion_winners(read_monthly(store, REPAIRS)), build.as_of)
    values = ["status", "appointment_key", "days_to_repair", "repair_completion_date"]
    new = done.select(*ENROLMENTS.key, F.struct(*values).alias("_new"))
    changed = stored.join(new, list(ENROLMENTS.key)).filter(~F.struct(*values).eqNullSafe(F.col("_new"))).select(*stored.columns).checkpoint(eager=True)
    record_pairs(store, build, changed)
    replace_rows(store, ENROLMENTS, update_matched(changed, done, ENROLMENTS.key, [*values, "_last_modified_at"]))
    return {"rows_loaded": changed.count()}


def incremental_recall_run(
    store: WarehouseStore, build: RecallBuild, merge_owners: bool = True, only_recent: bool = True, until: str | None = None, interrupt: Interrupt = _never
) -> DataFrame:
    """One run over what its feeds brought since the stored marks; returns the enrolments.

    ``merge_owners`` takes in the ownership extract first; without it, a first run starts
    from the ownership history as it is. With ``only_recent``, batch rows that would
    change a stored row from before its table's window are refused. ``until`` leaves
    later feed rows for the next run. Steps done are skipped if the run is started again.
    """
    step = logged_steps(store, build, "incremental_recall_run", interrupt)
    first_day = lambda table: F.date_sub(F.to_date(build.as_of), table.window_days) if only_recent else None

    def golden_table() -> dict[str, int]:
        store.publish("vehicle_golden", golden.golden_record(build.tables.vehicle_master, read_monthly(store, OWNERSHIP), build.as_of))
        return {"rows_loaded": store.read("vehicle_golden").count()}

    def seed() -> dict[str, int]:
        replace_rows(store, OWNERSHIP, build.tables.vehicle_ownership)
        return {"rows_loaded": read_monthly(store, OWNERSHIP).count()}

    steps: list[tuple[str, Callable[[], dict[str, int]]]] = []
    if read_partitioned(store.spark, f"{store.root}/{OWNERSHIP.name}", stored_schema(OWNERSHIP)) is None:
        steps.append(("store_ownership", seed))
    if merge_owners:
        steps.append(("merge_ownership", lambda: merge_recent_ownership(store, build, first_day(OWNERSHIP))))
    steps += [
        ("golden_record", golden_table),
        ("load_enrolments", lambda: load_recent_enrolments(store, build, store.read("vehicle_golden"), first_day(ENROLMENTS), until)),
        ("load_repair_orders", lambda: load_recent_repairs(store, build, store.read("vehicle_golden"), first_day(REPAIRS), until)),
        ("sync_completions", lambda: sync_recent_completions(store, build)),
    ]
    for name, body in steps:
        step(name, body)
    return read_monthly(store, ENROLMENTS)
