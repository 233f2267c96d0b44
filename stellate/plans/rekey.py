"""Facts that stay with their vehicle when a new build version gives it another golden key.

Enrolments and repairs refer to a vehicle by the key of one build version. Before a run
loads anything, the stored rows of vehicles that have another key by now are given it.
Without that, an enrolled vehicle would be enrolled again under its new key, and repairs
would no longer complete its old enrolment.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import require_unique
from .build import RecallBuild
from .common import flag
from .increments import (
    ENROLMENTS, PAIR, REPAIRS, load_recent_enrolments, load_recent_repairs, read_monthly, record_pairs, replace_rows, sync_recent_completions,
)
from .runs import Interrupt, WarehouseStore, _never, logged_steps

PREVIOUS_KEYS = "previous_golden_keys"


def one_key_a_vehicle(versions: DataFrame, ownership: DataFrame) -> DataFrame:
    """Golden rows of vehicles that have a current owner: the greatest key among ``versions``, and the greatest customer key."""
    keys = versions.groupBy("vehicle_id").agg(F.max("vehicle_key").alias("vehicle_golden_key"))
    owners = ownership.filter(flag("is_current_owner")).groupBy("vehicle_id").agg(F.max("current_owner_customer_key").alias("current_owner_customer_key"))
    return keys.join(owners, "vehicle_id")


def rekey_facts(store: WarehouseStore, build: RecallBuild, known: DataFrame) -> int:
    """Give stored enrolments and repairs the key that ``known`` has for their vehicle; returns how many rows that changed.

    Vehicles that aren't in ``known`` keep their key. Only months with changed rows are
    rewritten. Fails, before it stores any enrolment, if a vehicle would be enrolled in a campaign twice.
    """
    versions = build.tables.vehicle_master.select("vehicle_id", F.col("vehicle_key").alias("vehicle_golden_key"))
    new_keys = versions.join(known.select("vehicle_id", F.col("vehicle_golden_key").alias("_new")), "vehicle_id")
    new_keys = new_keys.filter(F.col("_new") != F.col("vehicle_golden_key")).select("vehicle_golden_key", "_new").checkpoint(eager=True)
    count = 0
    for table, row_key in ((ENROLMENTS, "campaign_vehicle_key"), (REPAIRS, "repair_order_key")):
        stored = read_monthly(store, table)
        if table is ENROLMENTS:
            current = stored.join(new_keys, "vehicle_golden_key", "left").select("campaign_key", F.coalesce("_new", "vehicle_golden_key").alias("vehicle_golden_key"))
            require_unique(current, PAIR, "rekeyed enrolments: a campaign and vehicle repeat")
        old = stored.join(new_keys, "vehicle_golden_key").checkpoint(eager=True)
        moved = old.withColumn("vehicle_golden_key", F.col("_new")).select(*stored.columns)
        record_pairs(store, build, old, moved)
        replace_rows(store, replace(table, key=(row_key,)), moved)
        count += moved.count()
    return count


def rekeyed_recall_run(store: WarehouseStore, build: RecallBuild, known: DataFrame, until: str | None = None, interrupt: Interrupt = _never) -> DataFrame:
    """Rekey the stored facts, then load enrolments and repairs and sync completions; returns the enrolments.

    ``known`` has one golden row a vehicle. ``until`` leaves later feed rows for the next
    run. The keys that enrolments had before are kept, see ``enrolments_with_previous_keys``.
    """
    step = logged_steps(store, build, "rekeyed_recall_run", interrupt)
    known = known.checkpoint(eager=True)

    def keep_keys() -> dict[str, int]:
        store.publish(PREVIOUS_KEYS, read_monthly(store, ENROLMENTS).select("campaign_vehicle_key", F.col("vehicle_golden_key").alias("previous_golden_key")))
        return {"rows_loaded": store.read(PREVIOUS_KEYS).count()}

    step("keep_previous_keys", keep_keys)
    step("rekey_facts", lambda: {"rows_loaded": rekey_facts(store, build, known)})
    step("load_enrolments", lambda: load_recent_enrolments(store, build, known, None, until))
    step("load_repair_orders", lambda: load_recent_repairs(store, build, known, None, until))
    step("sync_completions", lambda: sync_recent_completions(store, build))
    return read_monthly(store, ENROLMENTS)


def enrolments_with_previous_keys(store: WarehouseStore, master: DataFrame) -> DataFrame:
    """Stored enrolments with their vehicle's id and the golden key they had before the last run, NULL for those it added."""
    ids = master.select(F.col("vehicle_key").alias("vehicle_golden_key"), "vehicle_id")
    return read_monthly(store, ENROLMENTS).join(ids, "vehicle_golden_key").join(store.read(PREVIOUS_KEYS), "campaign_vehicle_key", "left")
