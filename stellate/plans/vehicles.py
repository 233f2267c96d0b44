"""Vehicle build master and ownership history: merges, checks and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.history import close_intervals, collapse_versions
from ..operators.keys import assign_keys, max_key
from ..operators.merge import delete_keys, latest_by, upsert
from ..operators.quality import duplicate_keys, key_text, multiple_current, require_empty
from .common import OWNERSHIP_SOURCE

OWNERSHIP_COLUMNS = [
    "ownership_key", "vehicle_id", "current_owner_customer_key", "owner_type", "transfer_reason",
    "ownership_start_date", "ownership_end_date", "is_current_owner", "registration_number",
    "registration_country", "_source_system",
]
TRACKED_MASTER_COLUMNS = [
    "make", "model", "model_year", "engine_type", "transmission_type", "build_date", "recall_eligible_flag",
]
OWNERSHIP_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in ("ownership_key", "current_owner_customer_key") else T.DateType() if c.endswith("_date")
                      else T.BooleanType() if c == "is_current_owner" else T.StringType())
        for c in OWNERSHIP_COLUMNS
    ]
)
MASTER_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_key", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("model_year", T.LongType()),
        T.StructField("engine_type", T.StringType()),
        T.StructField("transmission_type", T.StringType()),
        T.StructField("build_date", T.DateType()),
        T.StructField("recall_eligible_flag", T.BooleanType()),
        T.StructField("effective_from", T.DateType()),
        T.StructField("effective_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("_source_system", T.StringType()),
    ]
)
MASTER_HISTORY_COLUMNS = [
    "vehicle_key", "vehicle_id", *TRACKED_MASTER_COLUMNS, "effective_from", "effective_to", "is_current",
]


def ownership_rows(extract: DataFrame, hwm: str) -> DataFrame:
    """Extract rows with a vehicle id that start after the mark."""
    return extract.filter(F.col("vehicle_id").isNotNull() & (F.col("ownership_start_date") > F.lit(hwm).cast("date")))


def ownership_batch(extract: DataFrame, hwm: str) -> DataFrame:
    """The extract rows a merge applies: one per (vehicle, start) after the mark.

    Rows need a vehicle id and a start strictly after ``hwm``. When a
    (vehicle, start) repeats, the open interval wins, then the latest end,
    then the greatest customer (NULL last), then the other columns.
    """
    best = latest_by(
        ownership_rows(extract, hwm),
        ["vehicle_id", "ownership_start_date"],
        [F.col("ownership_end_date").isNull(), "ownership_end_date", "customer_key"],
    )
    return best.select(
        F.lit(None).cast("bigint").alias("ownership_key"),
        "vehicle_id",
        F.col("customer_key").alias("current_owner_customer_key"),
        "owner_type", "transfer_reason", "ownership_start_date", "ownership_end_date",
        F.lit(None).cast("boolean").alias("is_current_owner"),
        "registration_number", "registration_country",
        F.lit(OWNERSHIP_SOURCE).alias("_source_system"),
    )


def merge_ownership(target: DataFrame, extract: DataFrame, hwm: str, check: bool = True) -> DataFrame:
    """Upsert the ownership extract on (vehicle, start) and close superseded intervals.

    Matched rows keep their ownership key; new rows take keys after the stored
    maximum in (vehicle, start) order. Then each open interval with a later
    interval of its vehicle ends at the next start (given end dates stay), and
    the current flag becomes "no end date". Replaying the batch changes nothing.
    With ``check``, fails if a vehicle would have two current owners.
    """
    return merge_batch(target.select(*OWNERSHIP_COLUMNS), ownership_batch(extract, hwm), check=check)


def merge_batch(stored: DataFrame, batch: DataFrame, last_key: int = 0, check: bool = True) -> DataFrame:
    """Merge one interval per (vehicle, start) into the stored ones, as ``merge_ownership`` says.

    ``stored`` may be the whole history of some vehicles only; ``last_key`` is then the
    greatest ownership key of all.
    """
    merged = upsert(stored, batch, ["vehicle_id", "ownership_start_date"], preserve=["ownership_key"])
    keyed = merged.filter(F.col("ownership_key").isNotNull())
    fresh = merged.filter(F.col("ownership_key").isNull()).drop("ownership_key")
    fresh = assign_keys(fresh, ["vehicle_id", "ownership_start_date"], "ownership_key", max_key(stored, "ownership_key", last_key))
    table = keyed.unionByName(fresh.select(*OWNERSHIP_COLUMNS))
    closed = close_intervals(
        table, "vehicle_id", "ownership_start_date", "ownership_end_date", "is_current_owner", keep_given_ends=True
    ).select(*OWNERSHIP_COLUMNS)
    if check:
        require_empty(check_single_current_owner(closed), "a vehicle has more than one current owner")
    return closed


def check_single_current_owner(ownership: DataFrame) -> DataFrame:
    """Vehicles with more than one current-owner row; empty means the check passes."""
    return multiple_current(ownership, "vehicle_id", "is_current_owner", "current_rows")


def vehicle_master_history(master: DataFrame) -> DataFrame:
    """Rebuild type-2 master history: a new version only when a tracked attribute changes."""
    snapshots = master.select("vehicle_key", "vehicle_id", *TRACKED_MASTER_COLUMNS, "effective_from")
    return collapse_versions(
        snapshots, "vehicle_id", ["effective_from", "vehicle_key"], TRACKED_MASTER_COLUMNS,
        "effective_from", "effective_to", "is_current",
    ).select(*MASTER_HISTORY_COLUMNS)


def vehicle_master_as_of(master: DataFrame, as_of_date: str) -> DataFrame:
    """Each vehicle's build record in force on ``as_of_date``.

    When several versions are in force, the latest start wins, then the
    greatest key. Vehicles with no version in force are absent.
    """
    d = F.lit(as_of_date).cast("date")
    in_force = master.filter(
        (F.col("effective_from") <= d) & (F.col("effective_to").isNull() | (d < F.col("effective_to")))
    )
    cols = ["vehicle_id", "vehicle_key", "make", "model", "model_year", "engine_type", "recall_eligible_flag", "effective_from", "effective_to"]
    return latest_by(in_force.select(*cols), ["vehicle_id"], ["effective_from", "vehicle_key"]).select(*cols)


def delete_vehicles(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove every row of the listed vehicle ids; NULL ids are never removed."""
    return delete_keys(table, ids.select("vehicle_id").filter(F.col("vehicle_id").isNotNull()), ["vehicle_id"])


def duplicate_key_report(master: DataFrame, ownership: DataFrame) -> DataFrame:
    """Violations of the vehicle tables' declared unique keys; empty means all pass."""
    checks: Sequence[tuple[str, DataFrame, list[str]]] = [
        ("vehicle_key", master, ["vehicle_key"]),
        ("ownership_key", ownership, ["ownership_key"]),
        ("ownership_natural", ownership, ["vehicle_id", "ownership_start_date"]),
    ]
    out = None
    for name, df, cols in checks:
        v = duplicate_keys(df, cols).select(
            F.lit(name).alias("check_name"), key_text(cols).alias("key_value"), F.col("rows").cast("bigint")
        )
        out = v if out is None else out.unionByName(v)
    return out
