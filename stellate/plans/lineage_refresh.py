"""The stored execution lineage, brought up to date at the cost of what changed.

The lineage is stored by the month of its enrolments. A refresh takes the pairs of
campaign and vehicle that loads noted since the last one, and those whose campaign,
vehicle or dealer reads differently now. It builds their rows anew, compares them with
the stored ones, and rewrites only the months that hold a changed pair. One small
version file names the folder of every month, so readers see the old lineage or the new
one. It also names the lookups that the lineage was built from, for the next comparison.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import empty_frame
from ..sources.tables import append_version, exists, latest_version
from . import dealers
from .build import RecallBuild
from .increments import ENROLMENTS, MONTH, PAIR, REPAIRS, pairs_after, read_monthly
from .lineage import LINEAGE_COLUMNS, join_lineage, lineage_lookups
from .runs import WarehouseStore

LINEAGE_TYPES = (
    "campaign_key bigint, campaign_code string, campaign_description string, recall_type string, vehicle_golden_key bigint, vehicle_id string, "
    "make string, model string, model_year bigint, enrolment_status string, enrolment_date date, appointment_key bigint, days_to_repair double, "
    "dealer_key bigint, dealer_id string, dealer_name string, region_code string, country_code string, dealer_hierarchy_depth bigint, "
    "root_dealer_id string, changed_in_run bigint"
)
#: The key of each lookup, and which fact refers to it.
LOOKUP_KEYS = {"campaigns": ("campaign_key", ENROLMENTS), "vehicles": ("vehicle_golden_key", ENROLMENTS), "dealers": ("dealer_key", REPAIRS)}


def differing(old: DataFrame, new: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Keys whose rows are not the same in two tables; repeated rows count as often as they stand."""
    both = new.select(*columns, F.lit(1).alias("_n")).unionByName(old.select(*columns, F.lit(-1).alias("_n")))
    return both.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0").select(*keys).distinct()


def _version(store: WarehouseStore) -> dict:
    return json.loads(latest_version(store.spark, f"{store.root}/lineage/_versions") or "{}")


def _read_months(store: WarehouseStore, folders: Sequence[str]) -> DataFrame:
    return store.spark.read.schema(LINEAGE_TYPES).parquet(*folders) if folders else empty_frame(store.spark, LINEAGE_TYPES)


def read_lineage(store: WarehouseStore) -> DataFrame:
    """The stored lineage; ``changed_in_run`` is the batch that last changed the rows of a campaign and vehicle."""
    return _read_months(store, list(_version(store).get("months", {}).values()))


def _suspects(store: WarehouseStore, version: dict, lookups: dict[str, DataFrame]) -> DataFrame:
    """Campaigns and vehicles whose lineage may differ from the stored one."""
    if not version:
        return read_monthly(store, ENROLMENTS).select(*PAIR)
    found = pairs_after(store, version["batch_id"])
    for name, (key, table) in LOOKUP_KEYS.items():
        before = store.spark.read.schema(lookups[name].schema).parquet(version["lookups"][name])
        keys = differing(before, lookups[name], lookups[name].columns, [key])
        found = found.unionByName(read_monthly(store, table).join(keys, key, "left_semi").select(*PAIR))
    return found.distinct()


def refresh_lineage(store: WarehouseStore, build: RecallBuild) -> DataFrame:
    """Bring the stored lineage up to date with the stored facts, vehicles and dealers; returns it.

    A refresh that is started again, or finds nothing new, leaves the rows as they are.
    """
    spark, root, version = store.spark, f"{store.root}/lineage", _version(store)
    folder = f"{root}/state-{uuid.uuid4().hex}"
    dim = store.read("dealer_dim")
    lookups = lineage_lookups(build.tables.recall_campaign, store.read("vehicle_golden"), dim, dealers.dealer_parents(dim))
    for name, lookup in lookups.items():
        lookup.write.parquet(f"{folder}/{name}")
        lookups[name] = spark.read.schema(lookup.schema).parquet(f"{folder}/{name}")

    suspects = _suspects(store, version, lookups).checkpoint(eager=True)
    theirs = lambda rows: rows.join(suspects, list(PAIR), "left_semi")
    stored = read_lineage(store)
    before = theirs(stored).checkpoint(eager=True)
    after = join_lineage(theirs(read_monthly(store, ENROLMENTS)), theirs(read_monthly(store, REPAIRS)), lookups).checkpoint(eager=True)
    changed = differing(before, after, LINEAGE_COLUMNS, PAIR).checkpoint(eager=True)

    month = F.coalesce(F.date_format("enrolment_date", "yyyy-MM"), F.lit("none")).alias(MONTH)
    held = before.select(*PAIR, month).unionByName(after.select(*PAIR, month)).join(changed, list(PAIR), "left_semi")
    touched = [row[0] for row in held.select(MONTH).distinct().collect()]
    months = version.get("months", {})
    kept = _read_months(store, [months[m] for m in touched if m in months]).join(changed, list(PAIR), "left_anti")
    fresh = after.join(changed, list(PAIR), "left_semi").withColumn("changed_in_run", F.lit(build.batch_id).cast("bigint"))
    kept.unionByName(fresh).select("*", month).write.partitionBy(MONTH).parquet(f"{folder}/months")
    written = {m: f"{folder}/months/{MONTH}={m}" for m in touched if exists(spark, f"{folder}/months/{MONTH}={m}")}
    months = {m: path for m, path in months.items() if m not in touched} | written
    paths = {name: f"{folder}/{name}" for name in lookups}
    append_version(spark, f"{root}/_versions", json.dumps({"batch_id": build.batch_id, "months": months, "lookups": paths}))
    return read_lineage(store)
