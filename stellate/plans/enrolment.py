"""Campaign enrolment fact: eligibility enrolment, extract loads and follow-up reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import is_iso_date, iso_date
from ..functions.text import json_object
from ..operators.keys import assign_keys, max_key
from ..operators.merge import latest_by, upsert
from ..operators.quality import Rule, validate
from ..sources.landing import ENROLMENT_COLUMNS
from .common import ELIGIBLE_SOURCE, ENROLMENT_SOURCE
from .repairs import campaign_lookup
from ..session import empty_frame, stored as written

FACT_COLUMNS = [
    "campaign_vehicle_key", "campaign_key", "vehicle_golden_key", "customer_key", "enrolment_date", "status",
    "appointment_key", "days_to_repair", "repair_completion_date", "_source_system", "_last_modified_at",
]
FACT_SCHEMA = T.StructType(
    [
        T.StructField("campaign_vehicle_key", T.LongType()),
        T.StructField("campaign_key", T.LongType()),
        T.StructField("vehicle_golden_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("enrolment_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("appointment_key", T.LongType()),
        T.StructField("days_to_repair", T.DoubleType()),
        T.StructField("repair_completion_date", T.DateType()),
        T.StructField("_source_system", T.StringType()),
        T.StructField("_last_modified_at", T.TimestampType()),
    ]
)
REJECT_SOURCE_TABLE = "FACT_CAMPAIGN_VEHICLE"
STATUS_UNKNOWN = "STATUS unknown"
ENROLMENT_STATUSES = ["ELIGIBLE", "ENROLLED", "EXCLUDED"]
# Columns owned by the completion sync: a reload never touches them on a completed enrolment.
REPAIR_OWNED_COLUMNS = ["status", "appointment_key", "days_to_repair", "repair_completion_date"]


def empty_enrolment_fact(spark: SparkSession) -> DataFrame:
    return empty_frame(spark, FACT_SCHEMA)


def active_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns whose status is exactly ACTIVE (case matters)."""
    return campaigns.filter(F.col("campaign_status") == "ACTIVE")


def enrol_eligible(fact: DataFrame, campaigns: DataFrame, golden: DataFrame, as_of: Column) -> DataFrame:
    """New PENDING enrolments: every active campaign with every recall-eligible golden vehicle.

    The pairing is the load's purpose (there is no vehicle-to-campaign
    scope). It is built as an equi-join on a bucket: vehicles hash into as
    many buckets as the session has shuffle partitions and each active
    campaign is repeated once per bucket, so the pairs are produced evenly
    across tasks whatever the size of either side. Pairs already in the fact
    are skipped, so a replay adds nothing. New keys continue from the fact's
    maximum in (campaign, vehicle) order.
    """
    buckets = int(golden.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    active = (
        active_campaigns(campaigns)
        .select("campaign_key")
        .distinct()
        .select("campaign_key", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_bucket"))
    )
    eligible = (
        golden.filter(F.coalesce(F.col("recall_eligible_flag"), F.lit(False)))
        .select("vehicle_golden_key")
        .distinct()
        .withColumn("_bucket", F.pmod(F.xxhash64("vehicle_golden_key"), F.lit(buckets)).cast("int"))
    )
    pairs = eligible.join(active, "_bucket").drop("_bucket")
    new = pairs.join(fact.select("campaign_key", "vehicle_golden_key"), ["campaign_key", "vehicle_golden_key"], "left_anti")
    keyed = assign_keys(new, ["campaign_key", "vehicle_golden_key"], "campaign_vehicle_key", max_key(fact, "campaign_vehicle_key"))
    return keyed.select(
        "campaign_vehicle_key", "campaign_key", "vehicle_golden_key",
        F.lit(None).cast("bigint").alias("customer_key"),
        F.to_date(as_of).alias("enrolment_date"),
        F.lit("PENDING").alias("status"),
        F.lit(None).cast("bigint").alias("appointment_key"),
        F.lit(None).cast("double").alias("days_to_repair"),
        F.lit(None).cast("date").alias("repair_completion_date"),
        F.lit(ELIGIBLE_SOURCE).alias("_source_system"),
        as_of.alias("_last_modified_at"),
    )


def enrolment_reject_log(rejected: DataFrame, batch_id: int, as_of: Column, id_base: int) -> DataFrame:
    """Reject-log rows for extract rows that could not load, with the row as payload."""
    rows = rejected.select(
        F.concat(F.coalesce("vehicle_id", F.lit("<null>")), F.lit(": "), F.to_json("errors")).alias("reject_reason"),
        json_object(ENROLMENT_COLUMNS, [c.upper() for c in ENROLMENT_COLUMNS]).alias("raw_row_data"),
    )
    return assign_keys(rows, ["reject_reason", "raw_row_data"], "reject_id", id_base).select(
        "reject_id",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(ENROLMENT_SOURCE).alias("source_system"),
        F.lit(REJECT_SOURCE_TABLE).alias("source_table"),
        "reject_reason", "raw_row_data",
        as_of.alias("rejected_at"),
    )


def enrolment_rules() -> list[Rule]:
    """Checks of an enrolment extract row, in message order.

    The row must carry ``_campaign_known`` and ``_vehicle_known`` flags from
    lookups of the campaign and golden vehicle.
    """
    return [
        Rule("CAMPAIGN unknown", F.col("_campaign_known").isNull()),
        Rule("VEHICLE not golden", F.col("_vehicle_known").isNull()),
        Rule(STATUS_UNKNOWN, F.col("enrolment_status").isNotNull() & ~F.col("enrolment_status").isin(*ENROLMENT_STATUSES)),
        Rule("ENROLMENT_DATE invalid", ~is_iso_date("enrolment_date")),
        Rule("EXTRACT_DATE invalid", ~is_iso_date("extract_date")),
    ]


def checked_rows(extract: DataFrame, campaigns: DataFrame, golden: DataFrame, rules: list[Rule]) -> DataFrame:
    """Extract rows with the messages of the rules that they fail."""
    known_c = campaigns.select("campaign_id").distinct().withColumn("_campaign_known", F.lit(True))
    known_v = golden.select("vehicle_id").distinct().withColumn("_vehicle_known", F.lit(True))
    return validate(extract.join(known_c, "campaign_id", "left").join(known_v, "vehicle_id", "left"), rules)


def refused_rows(extract: DataFrame, campaigns: DataFrame, golden: DataFrame, hwm: str) -> DataFrame:
    """Every extract row that a load after the mark refuses, with its messages.

    Rows without a valid extract date can't be dated against the mark, so they are read
    and refused. An unknown status loads as it is.
    """
    unread = extract.filter(F.coalesce(iso_date("extract_date") > F.lit(hwm).cast("date"), F.lit(True)))
    rules = [rule for rule in enrolment_rules() if rule.message != STATUS_UNKNOWN]
    return checked_rows(unread, campaigns, golden, rules).filter("rejected").select(*ENROLMENT_COLUMNS, "errors")


def quarantine_enrolment_rows(extract: DataFrame, campaigns: DataFrame, golden: DataFrame) -> DataFrame:
    """Every extract row that fails a rule, repeats included, with its messages."""
    checked = checked_rows(extract, campaigns, golden, enrolment_rules())
    return checked.filter(F.size("errors") > 0).select(
        "vehicle_id", "campaign_id", "enrolment_status", "enrolment_date", "extract_date", "errors"
    )


def enrolment_batch(extract: DataFrame, campaigns: DataFrame, owners: DataFrame, hwm: str) -> tuple[DataFrame, DataFrame]:
    """Resolved enrolment rows after the mark, one per (campaign, vehicle), and rejected rows.

    ``owners`` maps vehicle ids to golden keys with one customer per key. A
    row whose vehicle or campaign does not resolve, or whose enrolment date
    is not yyyy-MM-dd, is rejected. Per pair the latest extract wins, then
    the latest enrolment date, then the greatest status (NULL lowest). The resolved rows
    are written once, as a load reads them several times.
    """
    # A valid extract date after the mark is also greater as text; the text
    # test reaches the scan, the parsed one keeps malformed dates out.
    rows = extract.filter((F.col("extract_date") > F.lit(hwm)) & (iso_date("extract_date") > F.lit(hwm).cast("date")))
    resolved = rows.join(campaign_lookup(campaigns), "campaign_id", "left").join(owners, "vehicle_id", "left")
    rules = [
        Rule("CAMPAIGN unknown", F.col("campaign_key").isNull()),
        Rule("VEHICLE not golden", F.col("vehicle_golden_key").isNull()),
        Rule("ENROLMENT_DATE invalid", ~is_iso_date("enrolment_date")),
    ]
    checked = validate(resolved, rules)
    good = checked.filter(~F.col("rejected")).select(
        "campaign_key", "vehicle_golden_key", "customer_key",
        iso_date("extract_date").alias("_extract_date"),
        iso_date("enrolment_date").alias("enrolment_date"),
        F.col("enrolment_status").alias("_status"),
    )
    best = latest_by(good, ["campaign_key", "vehicle_golden_key"], ["_extract_date", "enrolment_date", "_status"])
    batch = best.select(
        F.lit(None).cast("bigint").alias("campaign_vehicle_key"),
        "campaign_key", "vehicle_golden_key", "customer_key", "enrolment_date",
        F.coalesce("_status", F.lit("PENDING")).alias("status"),
        F.lit(None).cast("bigint").alias("appointment_key"),
        F.lit(None).cast("double").alias("days_to_repair"),
        F.lit(None).cast("date").alias("repair_completion_date"),
        F.lit(ENROLMENT_SOURCE).alias("_source_system"),
        F.lit(None).cast("timestamp").alias("_last_modified_at"),
        "_extract_date", "_status",
    )
    rejected = checked.filter(F.col("rejected")).select(*extract.columns, "errors")
    return written(batch, "enrolment-batch"), rejected


def load_enrolments(target: DataFrame, batch: DataFrame, as_of: Column, last_key: int = 0) -> DataFrame:
    """Upsert resolved enrolments on (campaign, vehicle).

    Stored rows keep their key; new ones are numbered after the maximum in
    (campaign, vehicle) order. A stored COMPLETED enrolment keeps its status
    and repair columns, which belong to the completion sync. ``target`` may hold
    the batch's pairs only; ``last_key`` is then the greatest stored key.
    """
    stored = target.select(*FACT_COLUMNS)
    incoming = batch.withColumn("_last_modified_at", as_of).select(*FACT_COLUMNS)
    keys = ["campaign_key", "vehicle_golden_key"]
    completed = stored.filter(F.col("status") == "COMPLETED").select(*keys, *[F.col(c).alias(f"_keep_{c}") for c in REPAIR_OWNED_COLUMNS])
    kept = incoming.join(completed, keys, "left")
    done = F.col("_keep_status").isNotNull()
    incoming = kept.select(
        *[F.when(done, F.col(f"_keep_{c}")).otherwise(F.col(c)).alias(c) if c in REPAIR_OWNED_COLUMNS else F.col(c) for c in FACT_COLUMNS]
    )
    merged = upsert(stored, incoming, keys, preserve=["campaign_vehicle_key"])
    fresh = assign_keys(
        merged.filter(F.col("campaign_vehicle_key").isNull()).drop("campaign_vehicle_key"), keys, "campaign_vehicle_key",
        max_key(stored, "campaign_vehicle_key", last_key),
    )
    return merged.filter(F.col("campaign_vehicle_key").isNotNull()).unionByName(fresh.select(*FACT_COLUMNS))


def open_enrolments(fact: DataFrame) -> DataFrame:
    """Enrolments still awaiting a remedy: neither COMPLETED nor EXCLUDED."""
    return fact.filter(~F.coalesce(F.col("status").isin("COMPLETED", "EXCLUDED"), F.lit(False)))


def overdue_enrolments(fact: DataFrame, campaigns: DataFrame, golden: DataFrame, as_of_date: str, days: int) -> DataFrame:
    """Open enrolments in active campaigns enrolled at least ``days`` before ``as_of_date``."""
    d = F.lit(as_of_date).cast("date")
    due = open_enrolments(fact).filter(F.col("enrolment_date") <= F.date_sub(d, days))
    active = active_campaigns(campaigns).select("campaign_key").distinct()
    owner = golden.groupBy("vehicle_golden_key").agg(
        F.max(F.struct("current_owner_customer_key", "vehicle_id")).alias("_g")
    )
    return due.join(active, "campaign_key", "left_semi").join(owner, "vehicle_golden_key", "left").select(
        "campaign_key", "vehicle_golden_key",
        F.col("_g.vehicle_id").alias("vehicle_id"),
        F.col("_g.current_owner_customer_key").alias("customer_key"),
        "status", "enrolment_date",
        F.datediff(d, F.col("enrolment_date")).cast("int").alias("days_open"),
    )


def ownership_transfer_notices(fact: DataFrame, golden: DataFrame, ownership: DataFrame) -> DataFrame:
    """Open enrolments whose vehicle's current owner started after the enrolment date."""
    vehicles = golden.select("vehicle_golden_key", "vehicle_id").distinct()
    current = ownership.filter(F.coalesce(F.col("is_current_owner"), F.lit(False))).groupBy("vehicle_id").agg(
        F.max(F.struct("ownership_start_date", "current_owner_customer_key")).alias("_o")
    )
    return (
        open_enrolments(fact)
        .join(vehicles, "vehicle_golden_key")
        .join(current, "vehicle_id")
        .filter(F.col("_o.ownership_start_date") > F.col("enrolment_date"))
        .select(
            "campaign_key", "vehicle_golden_key", "vehicle_id", "enrolment_date",
            F.col("_o.current_owner_customer_key").alias("new_owner_customer_key"),
            F.col("_o.ownership_start_date").alias("owner_start_date"),
        )
    )
