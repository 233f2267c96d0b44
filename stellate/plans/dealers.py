"""Dealer master: staging landed files, quarantine, type-2 dimension, keys, hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import file_name_date, is_blank, is_iso_date, iso_date, trim_white_space
from ..functions.text import json_object
from ..operators.history import close_intervals
from ..operators.hierarchy import ancestor_closure, cycle_members, farthest_ancestor, parent_links
from ..operators.keys import assign_keys, extend_registry, max_key
from ..operators.merge import latest_by, upsert
from ..operators.neighbours import with_neighbours
from ..operators.quality import REJECT, WARN, Rule, explode_messages, require_unique, validate
from ..sources.landing import DEALER_COLUMNS, files_after
from .common import DEALER_SOURCE
from ..session import empty_frame

STAGING_COLUMNS = [
    "stg_id", "batch_id", "dealer_id", "dealer_name", "dealer_type", "region_code", "country_code",
    "parent_dealer_id", "address_line_1", "city", "postal_code", "phone", "email", "load_date",
    "is_valid", "validation_errors", "_source_file",
]
STAGING_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in ("stg_id", "batch_id") else T.DateType() if c == "load_date"
                      else T.BooleanType() if c == "is_valid" else T.StringType())
        for c in STAGING_COLUMNS
    ]
)
DIM_COLUMNS = [
    "dealer_key", "dealer_id", "dealer_name", "dealer_type", "region_code", "country_code",
    "parent_dealer_id", "is_root", "effective_from", "effective_to", "is_current", "_source_system",
]
DIM_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "dealer_key" else T.DateType() if c in ("effective_from", "effective_to")
                      else T.BooleanType() if c in ("is_root", "is_current") else T.StringType())
        for c in DIM_COLUMNS
    ]
)
# Attributes compared between consecutive staged loads of a dealer, in report order.
CHANGE_TRACKED_COLUMNS = [
    "dealer_name", "dealer_type", "region_code", "country_code", "parent_dealer_id",
    "address_line_1", "city", "postal_code", "phone", "email",
]
REJECT_SOURCE_SYSTEM = "EXT_DEALER_MASTER"
REJECT_SOURCE_TABLE = "STG_DEALER_MASTER"
DEALER_KEY_FLOOR = 1000


def dealer_rules() -> list[Rule]:
    """Checks of a landed dealer row, in message order; the first three reject it."""
    raw = F.col("dealer_id")
    return [
        Rule("DEALER_ID is null", raw.isNull(), REJECT),
        Rule("DEALER_ID is blank", raw.isNotNull() & is_blank(raw), REJECT),
        Rule("LOAD_DATE is invalid", ~is_iso_date("load_date"), REJECT),
        Rule("DEALER_NAME is empty", F.col("dealer_name") == "", WARN),
        Rule("REGION_CODE missing", F.col("region_code").isNull(), WARN),
    ]


def validated_landing(landed: DataFrame, hwm: str) -> DataFrame:
    """Landed rows of files dated after the mark, with their messages and reject flag."""
    return validate(files_after(landed, hwm), dealer_rules())


def empty_staging(spark: SparkSession) -> DataFrame:
    return empty_frame(spark, STAGING_SCHEMA)


def empty_dealer_dim(spark: SparkSession) -> DataFrame:
    return empty_frame(spark, DIM_SCHEMA)


def stage_dealers(target: DataFrame, landed: DataFrame, hwm: str, batch_id: int) -> DataFrame:
    """Upsert accepted landed rows into dealer staging on (dealer, load date).

    Dealer ids are trimmed of white space. A (dealer, load date) landed more
    than once keeps the row from the latest file date, then the greatest file
    path. Matched rows keep their ``stg_id``; new rows are numbered after the
    stored maximum by (load date, dealer). Replaying a batch changes nothing.
    """
    checked = validated_landing(landed, hwm).filter(~F.col("rejected"))
    rows = checked.select(
        trim_white_space("dealer_id").alias("dealer_id"),
        *[c for c in DEALER_COLUMNS if c not in ("dealer_id", "address_line_2", "load_date")],
        iso_date("load_date").alias("load_date"),
        F.to_json("errors").alias("validation_errors"),
        F.col("source_file").alias("_source_file"),
        file_name_date(F.col("source_file")).alias("_file_date"),
    )
    batch = latest_by(rows, ["dealer_id", "load_date"], ["_file_date", "_source_file"]).select(
        F.lit(None).cast("bigint").alias("stg_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "dealer_id", "dealer_name", "dealer_type", "region_code", "country_code", "parent_dealer_id",
        "address_line_1", "city", "postal_code", "phone", "email", "load_date",
        F.lit(True).alias("is_valid"), "validation_errors", "_source_file",
    )
    stored = target.select(*STAGING_COLUMNS)
    merged = upsert(stored, batch, ["dealer_id", "load_date"], preserve=["stg_id"])
    fresh = assign_keys(
        merged.filter(F.col("stg_id").isNull()).drop("stg_id"), ["load_date", "dealer_id"], "stg_id", max_key(stored, "stg_id")
    )
    return merged.filter(F.col("stg_id").isNotNull()).unionByName(fresh.select(*STAGING_COLUMNS))


def dealer_rejects(landed: DataFrame, hwm: str, batch_id: int, as_of: Column, id_base: int) -> DataFrame:
    """One reject per landed row failing a rejecting rule, with the row as a JSON payload.

    The reason is the trimmed id (``<null>`` for none), a colon and the JSON
    list of all the row's messages. Reject ids continue from ``id_base``.
    """
    bad = validated_landing(landed, hwm).filter(F.col("rejected"))
    rows = bad.select(
        F.concat(F.coalesce(trim_white_space("dealer_id"), F.lit("<null>")), F.lit(": "), F.to_json("errors")).alias("reject_reason"),
        json_object(DEALER_COLUMNS, [c.upper() for c in DEALER_COLUMNS]).alias("raw_row_data"),
        "source_file",
    )
    numbered = assign_keys(rows, ["source_file", "reject_reason", "raw_row_data"], "reject_id", id_base)
    return numbered.select(
        "reject_id",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(REJECT_SOURCE_SYSTEM).alias("source_system"),
        F.lit(REJECT_SOURCE_TABLE).alias("source_table"),
        "reject_reason", "raw_row_data",
        as_of.alias("rejected_at"),
    )


def dealer_rejects_by_file(landed: DataFrame, hwm: str) -> DataFrame:
    """Rows of each landed file that fail a rejecting rule, beside all rows of the file; rules never failed are left out."""
    rules = [rule for rule in dealer_rules() if rule.severity == REJECT]
    counts = files_after(landed, hwm).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.array(*[F.struct(F.lit(r.message).alias("rule"), F.count_if(r.failed).alias("rejects")) for r in rules]).alias("_rules"),
    )
    return counts.select("source_file", "landed_rows", F.inline("_rules")).filter("rejects > 0").select("source_file", "rule", "rejects", "landed_rows")


def explode_validation_errors(landed: DataFrame) -> DataFrame:
    """One row per (landed row, message) over every landed row, for triage."""
    return explode_messages(landed, dealer_rules(), ["source_file", "dealer_id"])


def load_dealer_dim(target: DataFrame, staged: DataFrame, hwm: str) -> DataFrame:
    """Type-2 dealer dimension: one version per staged (dealer, load date) after the mark.

    No change detection: every staged load is a version. Each version ends at
    the dealer's next start and the last is current; a dealer without a
    parent is a root. Stored versions keep their keys; new ones continue from
    the maximum in (dealer, start) order.
    """
    batch = staged.filter(F.col("load_date") > F.lit(hwm).cast("date")).select(
        F.lit(None).cast("bigint").alias("dealer_key"),
        "dealer_id", "dealer_name", "dealer_type", "region_code", "country_code", "parent_dealer_id",
        F.col("parent_dealer_id").isNull().alias("is_root"),
        F.col("load_date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(None).cast("boolean").alias("is_current"),
        F.lit(DEALER_SOURCE).alias("_source_system"),
    )
    stored = target.select(*DIM_COLUMNS)
    merged = upsert(stored, batch, ["dealer_id", "effective_from"], preserve=["dealer_key"])
    fresh = assign_keys(
        merged.filter(F.col("dealer_key").isNull()).drop("dealer_key"), ["dealer_id", "effective_from"], "dealer_key",
        max_key(stored, "dealer_key"),
    )
    table = merged.filter(F.col("dealer_key").isNotNull()).unionByName(fresh.select(*DIM_COLUMNS))
    return close_intervals(table, "dealer_id", "effective_from", "effective_to", "is_current", keep_given_ends=False).select(*DIM_COLUMNS)


def current_dealers(dim: DataFrame) -> DataFrame:
    return dim.filter(F.coalesce(F.col("is_current"), F.lit(False)))


def dealer_key_registry(staged: DataFrame, as_of: Column, existing: DataFrame | None = None) -> DataFrame:
    """Stable per-dealer keys from 1001, numbered by (first load date, dealer id).

    With an existing registry, known dealers keep their key and its time, and
    new ones are appended. Fails if a dealer id repeats or is NULL.
    """
    first = staged.filter(F.coalesce(F.col("is_valid"), F.lit(False))).groupBy("dealer_id").agg(
        F.min("load_date").alias("first_seen_date")
    ).withColumn("generated_at", as_of)
    prior = existing.select("dealer_key", "dealer_id", "first_seen_date", "generated_at") if existing is not None else None
    reg = extend_registry(prior, first, ["dealer_id"], ["first_seen_date", "dealer_id"], "dealer_key", DEALER_KEY_FLOOR)
    out = reg.select("dealer_key", "dealer_id", "first_seen_date", "generated_at")
    require_unique(out, ["dealer_id"], "dealer key registry: dealer_id repeats or is NULL")
    return out


def dealer_master_changes(staged: DataFrame) -> DataFrame:
    """Attributes that changed between consecutive staged loads of each dealer."""
    nbr = with_neighbours(
        staged.select("dealer_id", "load_date", *CHANGE_TRACKED_COLUMNS), "dealer_id", ["load_date"],
        ["load_date", *CHANGE_TRACKED_COLUMNS], prev_prefix="_prev_", next_prefix=None,
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in CHANGE_TRACKED_COLUMNS])
    )
    return (
        nbr.filter(F.col("_prev__exists"))
        .select("dealer_id", "load_date", F.col("_prev_load_date").alias("previous_load_date"), changed.alias("changed_columns"))
        .filter(F.size("changed_columns") > 0)
    )


def dealer_hierarchy(dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Closure of the current dealer hierarchy and the cycles in it."""
    edges = current_dealers(dim).select("dealer_id", "parent_dealer_id")
    closure, cycles = ancestor_closure(edges, "dealer_id", "parent_dealer_id")
    return closure.select("dealer_id", "ancestor_id", F.col("depth").cast("bigint")), cycles


def dealer_parents(dim: DataFrame) -> DataFrame:
    """Depth-1 rows of the current dealer hierarchy (each dealer's parent), without the closure."""
    return parent_links(current_dealers(dim).select("dealer_id", "parent_dealer_id"))


def dealer_parent_cycles(closure: DataFrame, cycles: DataFrame) -> DataFrame:
    return cycle_members(closure, cycles, "dealer_id").select(
        "dealer_id", F.col("cycle_length").cast("bigint"), "cycle_min_id"
    )


def dealer_network_root(closure: DataFrame) -> DataFrame:
    return farthest_ancestor(closure, "dealer_id").select("dealer_id", "root_dealer_id", F.col("depth").cast("bigint"))
