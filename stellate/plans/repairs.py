"""Repair orders: change-feed reduction, keys, validation, the repair fact and completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.workdays import business_days_between, is_weekday
from ..functions.parse import (
    decimal_value, double_value, feed_time, is_blank, is_decimal_text, is_iso_date, iso_date,
)
from ..functions.text import json_object
from ..operators.keys import assign_keys, extend_registry
from ..operators.merge import latest_by, split_by_match_window, update_matched, upsert
from ..operators.quality import Rule, require_unique_each, validate
from ..sources.landing import REPAIR_CHANGE_COLUMNS
from .common import REPAIR_SOURCE, timestamp
from ..session import empty_frame, stored as written

REPAIR_KEY_FLOOR = 100000
REPAIR_STATUSES = ["OPEN", "IN_PROGRESS", "COMPLETED", "CANCELLED"]
FACT_COLUMNS = [
    "repair_order_key", "campaign_key", "dealer_key", "vehicle_golden_key", "repair_start_date",
    "repair_end_date", "repair_status", "qc_pass_flag", "technician_id", "parts_cost", "labour_hours",
    "business_days_taken", "_source_system", "source_modified_at",
]
FACT_SCHEMA = T.StructType(
    [
        T.StructField("repair_order_key", T.LongType()),
        T.StructField("campaign_key", T.LongType()),
        T.StructField("dealer_key", T.LongType()),
        T.StructField("vehicle_golden_key", T.LongType()),
        T.StructField("repair_start_date", T.DateType()),
        T.StructField("repair_end_date", T.DateType()),
        T.StructField("repair_status", T.StringType()),
        T.StructField("qc_pass_flag", T.BooleanType()),
        T.StructField("technician_id", T.StringType()),
        T.StructField("parts_cost", T.DecimalType(38, 9)),
        T.StructField("labour_hours", T.DoubleType()),
        T.StructField("business_days_taken", T.LongType()),
        T.StructField("_source_system", T.StringType()),
        T.StructField("source_modified_at", T.TimestampType()),
    ]
)
REJECT_SOURCE_TABLE = "FACT_RECALL_REPAIR_ORDERS"
OUTSIDE_WINDOW = "OUTSIDE_MATCH_WINDOW"


def empty_repair_fact(spark: SparkSession) -> DataFrame:
    return empty_frame(spark, FACT_SCHEMA)


def with_change_times(changes: DataFrame) -> DataFrame:
    """Add ``modified_at`` and ``extracted_at`` parsed from the feed's time text."""
    return changes.withColumn("modified_at", feed_time("last_modified_date")).withColumn(
        "extracted_at", feed_time("extract_timestamp")
    )


def latest_repair_change(changes: DataFrame) -> DataFrame:
    """The newest change of each repair order (ids compared exactly).

    Newest means greatest modified time, then extract time (NULL lowest), then
    the other columns in table order; exact repeats are one change.
    """
    rows = with_change_times(changes.select(*REPAIR_CHANGE_COLUMNS)).filter(F.col("repair_order_id").isNotNull())
    best = latest_by(rows, ["repair_order_id"], ["modified_at", "extracted_at"])
    return best.select(*REPAIR_CHANGE_COLUMNS, "modified_at", "extracted_at")


def repair_key_registry(changes: DataFrame, as_of: Column, existing: DataFrame | None = None) -> DataFrame:
    """Stable repair-order keys from 100001, numbered by (first start date, id).

    The start date is the earliest parsable one among the order's changes
    (NULL when none, sorting first). An existing registry is only appended to;
    its rows keep the time they were generated at.
    Fails if an id or key repeats.
    """
    ids = changes.filter(F.col("repair_order_id").isNotNull()).groupBy("repair_order_id").agg(
        F.min(iso_date("repair_start_date")).alias("repair_start_date")
    ).withColumn("generated_at", as_of)
    prior = existing.select("repair_order_key", "repair_order_id", "repair_start_date", "generated_at") if existing is not None else None
    reg = extend_registry(
        prior, ids, ["repair_order_id"], [F.col("repair_start_date").asc_nulls_first(), "repair_order_id"],
        "repair_order_key", REPAIR_KEY_FLOOR,
    )
    out = written(reg.select("repair_order_key", "repair_order_id", "repair_start_date", "generated_at"), "repair-keys")
    require_unique_each(out, [["repair_order_id"], ["repair_order_key"]], "repair key registry: an id or key repeats")
    return out


def repair_rules() -> list[Rule]:
    """Checks of a repair change row, in message order."""
    rid = F.col("repair_order_id")
    return [
        Rule("REPAIR_ORDER_ID missing", rid.isNull() | is_blank(rid)),
        Rule("STATUS unknown", ~F.coalesce(F.col("repair_status").isin(*REPAIR_STATUSES), F.lit(False))),
        Rule("START_DATE invalid", ~is_iso_date("repair_start_date")),
        Rule("END_DATE invalid", F.col("repair_end_date").isNotNull() & ~is_iso_date("repair_end_date")),
        Rule("PARTS_COST invalid", F.col("parts_cost").isNotNull() & ~is_decimal_text("parts_cost")),
        Rule("LABOUR_HOURS invalid", F.col("labour_hours").isNotNull() & ~is_decimal_text("labour_hours")),
        Rule("QC_FLAG invalid", F.col("qc_pass_flag").isNotNull() & ~F.col("qc_pass_flag").isin("Y", "N")),
        Rule("MODIFIED invalid", feed_time("last_modified_date").isNull()),
    ]


def quarantine_repair_changes(changes: DataFrame) -> DataFrame:
    """Every change row that cannot load, repeats included, with its messages."""
    checked = validate(changes, repair_rules())
    return checked.filter(F.size("errors") > 0).select(
        "repair_order_id", "last_modified_date", "extract_timestamp", "repair_status", "parts_cost", "errors"
    )


def campaign_lookup(campaigns: DataFrame) -> DataFrame:
    """One campaign key per campaign id."""
    return campaigns.groupBy("campaign_id").agg(F.max("campaign_key").alias("campaign_key"))


def current_dealer_lookup(dealer_dim: DataFrame) -> DataFrame:
    """The current dimension version of each dealer id."""
    cur = dealer_dim.filter(F.coalesce(F.col("is_current"), F.lit(False)))
    return cur.groupBy("dealer_id").agg(F.max("dealer_key").alias("dealer_key"))


def changes_after(changes: DataFrame, hwm: str, upper: str | None = None) -> DataFrame:
    """Changes modified after ``hwm`` (and up to ``upper``), reduced to the newest per order.

    Rows without an order id are left out; ``changes_without_id`` has them.
    """
    # Any time after the mark is written with a date part on or after the
    # mark's, so this text comparison only removes rows the parsed test
    # removes too; unlike the parsed test, the scan can use it to skip data.
    recent = F.col("last_modified_date") >= F.lit(hwm[:10])
    rows = with_change_times(changes.select(*REPAIR_CHANGE_COLUMNS).filter(recent)).filter(
        F.col("repair_order_id").isNotNull() & (F.col("modified_at") > timestamp(hwm))
    )
    if upper is not None:
        rows = rows.filter(F.col("modified_at") <= timestamp(upper))
    return latest_by(rows, ["repair_order_id"], ["modified_at", "extracted_at"])


def changes_without_id(changes: DataFrame, hwm: str) -> DataFrame:
    """Every change after ``hwm`` that names no order, with its messages; none of them can load."""
    rows = with_change_times(changes.select(*REPAIR_CHANGE_COLUMNS)).filter(
        F.col("repair_order_id").isNull() & (F.col("modified_at") > timestamp(hwm))
    )
    return validate(rows, repair_rules()).select(*REPAIR_CHANGE_COLUMNS, "modified_at", "errors")


def unread_by(modified: Column, hwm: str) -> Column:
    """Whether a change counts as read after the mark: all but those validly dated on or before it."""
    return F.coalesce(modified > timestamp(hwm), F.lit(True))


def refused_changes(changes: DataFrame, unloaded: DataFrame, hwm: str) -> DataFrame:
    """Every change after the mark that a load refuses, once, with its messages.

    These are all changes that fail a row check, superseded and undated ones too, and
    of ``unloaded``, the newest changes that didn't load, those that only name a
    campaign, dealer or vehicle the warehouse doesn't know.
    """
    read = with_change_times(changes.select(*REPAIR_CHANGE_COLUMNS)).filter(unread_by(F.col("modified_at"), hwm))
    broken = validate(read, repair_rules()).filter("rejected")
    row_messages = F.array(*[F.lit(rule.message) for rule in repair_rules()])
    unknown = unloaded.filter(~F.arrays_overlap("errors", row_messages))
    columns = [*REPAIR_CHANGE_COLUMNS, "errors"]
    return broken.select(*columns).unionByName(unknown.select(*columns))


def resolve_repairs(
    latest: DataFrame,
    registry: DataFrame,
    campaigns: DataFrame,
    dealer_dim: DataFrame,
    vehicle_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Typed fact rows of newest changes, and the changes that cannot load.

    Keys are resolved exactly: repair key from the registry, campaign, the
    dealer's current dimension version and the golden vehicle (``vehicle_keys``
    holds one golden key per vehicle id). A change failing a row check or
    resolving no key is rejected with its reasons. The checked changes are written
    once, so that neither result reads and reduces the feed again.
    """
    resolved = (
        latest.join(registry.select("repair_order_id", "repair_order_key"), "repair_order_id", "left")
        .join(campaign_lookup(campaigns), "campaign_id", "left")
        .join(current_dealer_lookup(dealer_dim), "dealer_id", "left")
        .join(vehicle_keys.select("vehicle_id", "vehicle_golden_key"), "vehicle_id", "left")
    )
    rules = repair_rules() + [
        Rule("REPAIR_ORDER_KEY unresolved", F.col("repair_order_key").isNull()),
        Rule("CAMPAIGN unknown", F.col("campaign_key").isNull()),
        Rule("DEALER unknown", F.col("dealer_key").isNull()),
        Rule("VEHICLE not golden", F.col("vehicle_golden_key").isNull()),
    ]
    keys = ["repair_order_key", "campaign_key", "dealer_key", "vehicle_golden_key"]
    checked = validate(resolved, rules).select(*REPAIR_CHANGE_COLUMNS, "modified_at", *keys, "errors")
    checked = written(checked, "checked-repairs").withColumn("rejected", F.size("errors") > 0)
    start = iso_date("repair_start_date")
    end = iso_date("repair_end_date")
    fact = checked.filter(~F.col("rejected")).select(
        "repair_order_key", "campaign_key", "dealer_key", "vehicle_golden_key",
        start.alias("repair_start_date"),
        end.alias("repair_end_date"),
        "repair_status",
        F.when(F.col("qc_pass_flag").isNotNull(), F.col("qc_pass_flag") == "Y").alias("qc_pass_flag"),
        "technician_id",
        decimal_value("parts_cost").alias("parts_cost"),
        double_value("labour_hours").alias("labour_hours"),
        F.datediff(end, start).cast("bigint").alias("business_days_taken"),
        F.lit(REPAIR_SOURCE).alias("_source_system"),
        F.col("modified_at").alias("source_modified_at"),
    )
    rejected = checked.filter(F.col("rejected")).select(*REPAIR_CHANGE_COLUMNS, "modified_at", "repair_order_key", "errors")
    return fact, rejected


def repair_batch(
    changes: DataFrame,
    registry: DataFrame,
    campaigns: DataFrame,
    dealer_dim: DataFrame,
    vehicle_keys: DataFrame,
    hwm: str,
    upper: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Typed fact rows of the changes after ``hwm`` and the orders that cannot load."""
    return resolve_repairs(changes_after(changes, hwm, upper), registry, campaigns, dealer_dim, vehicle_keys)


def load_repair_orders(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert typed repair rows on the order key; only a newer source change replaces a row."""
    return upsert(target.select(*FACT_COLUMNS), batch.select(*FACT_COLUMNS), ["repair_order_key"], newer="source_modified_at")


def windowed_repair_load(
    target: DataFrame, batch: DataFrame, as_of_date: str, window_days: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert that may only update stored orders started within the window.

    A batch order matching a stored order that started before
    ``as_of_date - window_days`` is refused (returned second) instead of being
    updated or inserted again.
    """
    cutoff = F.date_sub(F.lit(as_of_date).cast("date"), window_days)
    allowed, refused = split_by_match_window(target, batch, ["repair_order_key"], "repair_start_date", cutoff)
    return load_repair_orders(target, allowed), refused


def repair_reject_log(rejected: DataFrame, batch_id: int, as_of: Column, id_base: int) -> DataFrame:
    """Reject-log rows for changes that could not load, with the change as payload and its messages as JSON."""
    rows = rejected.select(
        F.concat(F.coalesce("repair_order_id", F.lit("<null>")), F.lit(": "), F.to_json("errors")).alias("reject_reason"),
        json_object(REPAIR_CHANGE_COLUMNS, [c.upper() for c in REPAIR_CHANGE_COLUMNS]).alias("raw_row_data"),
    )
    numbered = assign_keys(rows, ["reject_reason", "raw_row_data"], "reject_id", id_base)
    return numbered.select(
        "reject_id",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(REPAIR_SOURCE).alias("source_system"),
        F.lit(REJECT_SOURCE_TABLE).alias("source_table"),
        "reject_reason", "raw_row_data",
        as_of.alias("rejected_at"),
    )


def refused_reject_log(refused: DataFrame, batch_id: int, as_of: Column, id_base: int) -> DataFrame:
    """Reject-log rows for fact rows that matched a stored order outside the window."""
    rows = refused.select(
        F.lit("OUTSIDE_MATCH_WINDOW").alias("reject_reason"),
        json_object(FACT_COLUMNS, [c.upper() for c in FACT_COLUMNS]).alias("raw_row_data"),
    )
    return assign_keys(rows, ["raw_row_data"], "reject_id", id_base).select(
        "reject_id",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(REPAIR_SOURCE).alias("source_system"),
        F.lit(REJECT_SOURCE_TABLE).alias("source_table"),
        "reject_reason", "raw_row_data",
        as_of.alias("rejected_at"),
    )


def completion_winners(repair_fact: DataFrame) -> DataFrame:
    """Per (campaign, golden vehicle), the completed, QC-passed repair that counts.

    The latest end date wins (NULL last), then the highest repair key.
    """
    done = repair_fact.filter((F.col("repair_status") == "COMPLETED") & F.coalesce(F.col("qc_pass_flag"), F.lit(False)))
    cols = ["campaign_key", "vehicle_golden_key", "repair_order_key", "repair_start_date", "repair_end_date"]
    return latest_by(done.select(*cols), ["campaign_key", "vehicle_golden_key"], ["repair_end_date", "repair_order_key"])


def completion_rows(winners: DataFrame, as_of: Column) -> DataFrame:
    return winners.select(
        "campaign_key", "vehicle_golden_key",
        F.lit("COMPLETED").alias("status"),
        F.col("repair_order_key").alias("appointment_key"),
        F.datediff("repair_end_date", "repair_start_date").cast("double").alias("days_to_repair"),
        F.col("repair_end_date").alias("repair_completion_date"),
        as_of.alias("_last_modified_at"),
    )


def completion_feed(repair_fact: DataFrame, golden: DataFrame, as_of: Column) -> DataFrame:
    """Completion rows keyed on (campaign, golden vehicle) for an update-only merge."""
    keys = golden.select("vehicle_golden_key").distinct()
    in_golden = repair_fact.join(keys, "vehicle_golden_key", "left_semi")
    return completion_rows(completion_winners(in_golden), as_of)


def sync_completions(enrolments: DataFrame, repair_fact: DataFrame, as_of: Column) -> DataFrame:
    """Write completed, QC-passed repairs back to the enrolment fact (update only).

    Matching enrolments become COMPLETED with the winning repair as their
    appointment; other enrolments are unchanged and nothing is inserted.
    """
    rows = completion_rows(completion_winners(repair_fact), as_of)
    return update_matched(
        enrolments, rows, ["campaign_key", "vehicle_golden_key"],
        ["status", "appointment_key", "days_to_repair", "repair_completion_date", "_last_modified_at"],
    )


def holiday_offsets(holidays: DataFrame, country: str) -> DataFrame:
    """Weekday holidays of a country as a running count ``(day, before)``.

    ``before`` counts the country's distinct weekday holidays strictly before
    ``day``, for every day from the first holiday to the day after the last;
    the table's size is bounded by that span, not by the data.
    """
    hol = holidays.filter(F.col("country_code") == country).select("holiday_date").distinct().filter(is_weekday("holiday_date"))
    span = hol.agg(F.min("holiday_date").alias("lo"), F.date_add(F.max("holiday_date"), 1).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    marked = days.join(hol.withColumn("_h", F.lit(1)), days["day"] == hol["holiday_date"], "left").select(
        "day", F.coalesce("_h", F.lit(0)).alias("_h")
    )
    from pyspark.sql import Window

    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return marked.select("day", F.coalesce(F.sum("_h").over(w), F.lit(0)).alias("before"))


def holidays_before(df: DataFrame, date_col: str, offsets: DataFrame, out_col: str) -> DataFrame:
    """Add the number of weekday holidays strictly before ``date_col``.

    Dates outside the table's span are clamped to its ends (nothing before
    the first holiday; all of them after the last).
    """
    bounds = offsets.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).first()
    if bounds is None or bounds["_lo"] is None:
        return df.withColumn(out_col, F.lit(0).cast("bigint"))
    lo, hi = bounds["_lo"], bounds["_hi"]
    clamped = F.least(F.greatest(F.col(date_col), F.lit(lo)), F.lit(hi))
    keyed = df.withColumn("_day", clamped)
    o = offsets.select(F.col("day").alias("_day"), F.col("before").alias(out_col))
    return keyed.join(o, "_day", "left").drop("_day")


def business_days_taken(latest: DataFrame, holidays: DataFrame, country: str) -> DataFrame:
    """Calendar and working days of each repair, with and without public holidays.

    Working days count Monday to Friday in [start, end) (negated when end is
    before start); the net figure also skips the country's holidays.
    """
    rep = latest.select(
        "repair_order_id",
        iso_date("repair_start_date").alias("repair_start_date"),
        iso_date("repair_end_date").alias("repair_end_date"),
    ).filter(F.col("repair_start_date").isNotNull() & F.col("repair_end_date").isNotNull())
    offsets = holiday_offsets(holidays, country)
    rep = holidays_before(rep, "repair_start_date", offsets, "_h_start")
    rep = holidays_before(rep, "repair_end_date", offsets, "_h_end")
    business = business_days_between("repair_start_date", "repair_end_date")
    return rep.select(
        "repair_order_id", "repair_start_date", "repair_end_date",
        F.datediff("repair_end_date", "repair_start_date").cast("int").alias("calendar_days"),
        business.alias("business_days"),
        (business - (F.col("_h_end") - F.col("_h_start"))).cast("int").alias("business_days_net"),
    )


def owner_at_repair(latest: DataFrame, ownership: DataFrame) -> DataFrame:
    """As-of match: the ownership interval holding each repair's start date.

    Matches on vehicle id, then keeps the interval with the latest start (then
    greatest key) among those holding the date; repairs with none keep NULLs.
    """
    rep = latest.select("repair_order_id", "vehicle_id", iso_date("repair_start_date").alias("repair_start_date")).filter(
        F.col("repair_start_date").isNotNull()
    )
    own = ownership.select(
        F.col("vehicle_id").alias("_vid"), "ownership_key", "ownership_start_date", "ownership_end_date",
        F.col("current_owner_customer_key").alias("owner_customer_key"), "owner_type",
    )
    holds = (
        (rep["vehicle_id"] == own["_vid"])
        & (own["ownership_start_date"] <= rep["repair_start_date"])
        & (own["ownership_end_date"].isNull() | (rep["repair_start_date"] < own["ownership_end_date"]))
    )
    joined = rep.join(own, holds, "left").select(
        "repair_order_id", "vehicle_id", "repair_start_date", "ownership_start_date", "ownership_key", "owner_customer_key", "owner_type"
    )
    best = latest_by(joined, ["repair_order_id"], ["ownership_start_date", "ownership_key"])
    return best.select("repair_order_id", "vehicle_id", "repair_start_date", "ownership_key", "owner_customer_key", "owner_type")


def late_repair_changes(changes: DataFrame, run_at: str) -> DataFrame:
    """Changes a strict modified-time mark misses.

    A run at ``run_at`` sees rows extracted by then and sets its mark to their
    greatest modified time; rows extracted later but modified on or before
    that mark are never picked up by the next run.
    """
    rows = with_change_times(changes)
    cut = timestamp(run_at)
    mark = rows.filter(F.col("extracted_at") <= cut).agg(F.max("modified_at")).first()[0]
    if mark is None:
        return rows.filter(F.lit(False)).select(
            "repair_order_id", "modified_at", "extracted_at", F.lit(None).cast("bigint").alias("lag_seconds")
        )
    late = rows.filter((F.col("extracted_at") > cut) & (F.col("modified_at") <= F.lit(mark)))
    return late.select(
        "repair_order_id", "modified_at", "extracted_at",
        (F.unix_seconds("extracted_at") - F.unix_seconds("modified_at")).alias("lag_seconds"),
    )


def dealer_assignment_rejects(
    latest: DataFrame,
    authorisations: DataFrame,
    dealer_dim: DataFrame,
    campaigns: DataFrame,
    vehicle_keys: DataFrame,
    since: str,
    as_of: Column,
    id_base: int,
) -> DataFrame:
    """Repair orders whose dealer is unknown, not authorised for the campaign, or out of region.

    First failing rule wins: INVALID_DEALER (no current dealer version),
    DEALER_NOT_ENROLLED (no authorisation for the campaign and dealer),
    REGION_MISMATCH (no authorisation of the pair names the dealer's region).
    """
    cur = dealer_dim.filter(F.coalesce(F.col("is_current"), F.lit(False))).groupBy("dealer_id").agg(
        F.max_by("region_code", "dealer_key").alias("_region"), F.lit(True).alias("_known")
    )
    pairs = authorisations.select("campaign_id", "dealer_id").distinct().withColumn("_authorised", F.lit(True))
    regions = (
        authorisations.filter(F.col("region_code").isNotNull())
        .select("campaign_id", "dealer_id", F.col("region_code").alias("_region"))
        .distinct()
        .withColumn("_in_region", F.lit(True))
    )
    orders = latest.filter(F.col("modified_at") > timestamp(since))
    checked = (
        orders.join(cur, "dealer_id", "left")
        .join(pairs, ["campaign_id", "dealer_id"], "left")
        .join(regions, ["campaign_id", "dealer_id", "_region"], "left")
        .join(campaign_lookup(campaigns), "campaign_id", "left")
        .join(vehicle_keys.select("vehicle_id", "vehicle_golden_key"), "vehicle_id", "left")
    )
    code = (
        F.when(F.col("_known").isNull(), F.lit("INVALID_DEALER"))
        .when(F.col("_authorised").isNull(), F.lit("DEALER_NOT_ENROLLED"))
        .when(F.col("_in_region").isNull(), F.lit("REGION_MISMATCH"))
    )
    failed = checked.withColumn("reject_code", code).filter(F.col("reject_code").isNotNull())
    description = (
        F.when(F.col("reject_code") == "INVALID_DEALER", F.concat(F.lit("no current dealer "), F.coalesce("dealer_id", F.lit("<null>"))))
        .when(F.col("reject_code") == "DEALER_NOT_ENROLLED", F.concat(F.lit("dealer not authorised for campaign "), F.coalesce("campaign_id", F.lit("<null>"))))
        .otherwise(F.concat(F.lit("authorised regions exclude dealer region "), F.coalesce("_region", F.lit("<null>"))))
    )
    rows = failed.select(
        "repair_order_id", "campaign_key", "vehicle_golden_key", "dealer_id", "reject_code",
        description.alias("reject_description"),
        json_object(REPAIR_CHANGE_COLUMNS, [c.upper() for c in REPAIR_CHANGE_COLUMNS]).alias("raw_row_data"),
    )
    numbered = assign_keys(rows, ["repair_order_id"], "reject_id", id_base)
    return numbered.select(
        "reject_id", "repair_order_id", "campaign_key", "vehicle_golden_key", "dealer_id", "reject_code",
        "reject_description", "raw_row_data", as_of.alias("rejected_at"), F.lit("load_repair_orders").alias("_source_pipeline"),
    )


PARTITION_COL = "start_month"


def start_month(col: str = "repair_start_date") -> Column:
    """Partition of a repair-fact row: the month of its start date, as yyyy-MM text."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM"), F.lit("none"))


def upsert_repair_partitions(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    window: tuple[str, int] | None = None,
) -> DataFrame:
    """Upsert typed repair rows into the fact stored at ``root``, partitioned by start month.

    Only the partitions holding a changed order (where it is stored now, and
    where its new start date puts it) are read and rewritten; the rest of
    the fact is not touched. With ``window = (as_of_date, days)``, stored
    orders that started before the window are not updated and the refused
    batch rows are returned (``refused_reject_log`` makes rejects of them);
    otherwise an empty frame is returned.
    """
    from ..sources.tables import read_partitioned, rewrite_partitions

    schema = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField(PARTITION_COL, T.StringType())])
    stored = read_partitioned(spark, root, schema)
    if stored is None:
        stored = empty_frame(spark, schema)
    batch = batch.select(*FACT_COLUMNS).checkpoint(eager=True)
    keys = batch.select("repair_order_key")
    holding = stored.select("repair_order_key", PARTITION_COL).join(keys, "repair_order_key", "left_semi").select(PARTITION_COL)
    landing = batch.select(start_month().alias(PARTITION_COL))
    affected = [r[0] for r in holding.unionByName(landing).distinct().collect()]
    old = stored.filter(F.col(PARTITION_COL).isin(affected)).select(*FACT_COLUMNS)
    refused = batch.limit(0)
    if window is not None:
        as_of_date, days = window
        new, refused = windowed_repair_load(old, batch, as_of_date, days)
        refused = refused.checkpoint(eager=True)  # found by the stored rows that are about to be replaced
    else:
        new = load_repair_orders(old, batch)
    rewrite_partitions(new.withColumn(PARTITION_COL, start_month()), root, PARTITION_COL, affected)
    return refused


def replace_repair_partitions(spark: SparkSession, root: str, touched_keys: DataFrame, rows: DataFrame) -> None:
    """Set the fact rows of the touched orders to ``rows`` (possibly none), rewriting only their partitions."""
    from ..sources.tables import read_partitioned, rewrite_partitions

    schema = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField(PARTITION_COL, T.StringType())])
    stored = read_partitioned(spark, root, schema)
    if stored is None:
        stored = empty_frame(spark, schema)
    rows = rows.select(*FACT_COLUMNS).checkpoint(eager=True)
    holding = stored.select("repair_order_key", PARTITION_COL).join(touched_keys, "repair_order_key", "left_semi").select(PARTITION_COL)
    affected = [r[0] for r in holding.unionByName(rows.select(start_month().alias(PARTITION_COL))).distinct().collect()]
    old = stored.filter(F.col(PARTITION_COL).isin(affected)).select(*FACT_COLUMNS)
    new = old.join(touched_keys, "repair_order_key", "left_anti").select(*FACT_COLUMNS).unionByName(rows)
    rewrite_partitions(new.withColumn(PARTITION_COL, start_month()), root, PARTITION_COL, affected)


def read_repair_fact(spark: SparkSession, root: str) -> DataFrame:
    """The repair fact stored at ``root`` by the partitioned loads (empty if none yet)."""
    from ..sources.tables import read_partitioned

    df = read_partitioned(spark, root)
    return df.select(*FACT_COLUMNS) if df is not None else empty_repair_fact(spark)
