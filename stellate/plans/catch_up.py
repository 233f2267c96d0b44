"""Repair loads that miss no late change.

A load that reads on from the greatest modified time never sees a change that was
modified before that time but extracted after the load ran. These loads read on from
the extract time instead, so each change is taken by exactly one of them. A change that
is older than the stored row of its order still replaces nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import feed_time
from ..operators.merge import upsert
from . import repairs
from .build import RecallBuild
from .common import REPAIR_MARK, timestamp
from .increments import REPAIRS, read_monthly, replace_rows, split_by_age
from .runs import Interrupt, WarehouseStore, _never, _text_mark, logged_steps

#: The repair fact, with the run that stored each row and whether its change came late.
ARRIVALS = replace(
    REPAIRS, name="arrived_repairs_by_month",
    schema=T.StructType([*REPAIRS.schema.fields, T.StructField("loaded_in_run", T.LongType()), T.StructField("arrived_late", T.BooleanType())]),
)


def changes_extracted(changes: DataFrame, after: str, until: str | None) -> DataFrame:
    """Changes extracted after ``after`` and up to ``until``; without ``until`` also those without a valid extract time."""
    extracted = feed_time("extract_timestamp")
    if until is None:
        return changes.filter(F.coalesce(extracted > timestamp(after), F.lit(True)))
    # The text comparison follows from the parsed one, and lets the scan skip older data.
    return changes.filter((F.col("extract_timestamp") >= F.lit(after[:10])) & (extracted > timestamp(after)) & (extracted <= timestamp(until)))


def load_arrived_repairs(store: WarehouseStore, build: RecallBuild, until: str | None) -> dict[str, int]:
    """Load the changes that no earlier run took; a run that is started again takes the same ones."""
    after, newest = store.first_mark("repair_extract", build.batch_id), store.first_mark("repair", build.batch_id)
    changes = changes_extracted(build.tables.repair_order_changes, after, until)
    batch, unloaded = repairs.repair_batch(
        changes, build.repair_registry, build.tables.recall_campaign, build.dealer_dim, build.vehicle_keys, REPAIR_MARK
    )
    batch = batch.withColumns(
        {"loaded_in_run": F.lit(build.batch_id).cast("bigint"), "arrived_late": F.col("source_modified_at") <= timestamp(newest)}
    )
    stored, _, _ = split_by_age(store, ARRIVALS, batch, None)
    replace_rows(store, ARRIVALS, upsert(stored, batch, ARRIVALS.key, newer="source_modified_at").subtract(stored))
    refused = repairs.refused_changes(changes, unloaded, REPAIR_MARK)
    base = store.reject_base(ARRIVALS.reject_table, build.batch_id, build.reject_base)
    log = repairs.repair_reject_log(refused, build.batch_id, build.as_of, base)
    rejected = store.reject(log, ARRIVALS.reject_table, build.batch_id, build.run_day)
    times, form = repairs.with_change_times(changes), "%Y-%m-%dT%H:%M:%S"
    store.set_mark("repair", _text_mark(times, F.col("modified_at"), newest, form))
    store.set_mark("repair_extract", until or _text_mark(times, F.col("extracted_at"), after, form))
    return {"rows_loaded": batch.count(), "rows_rejected": rejected}


def catch_up_repairs(store: WarehouseStore, build: RecallBuild, until: str | None = None, interrupt: Interrupt = _never) -> DataFrame:
    """One scheduled load of the changes extracted up to ``until``, or of all that are left; returns the stored repairs.

    ``loaded_in_run`` is the batch id of the run that stored a row's values, and
    ``arrived_late`` tells whether an earlier run had already seen a change at least as new.
    """
    logged_steps(store, build, "catch_up_repairs", interrupt)("load_arrived_repairs", lambda: load_arrived_repairs(store, build, until))
    return read_monthly(store, ARRIVALS)
