"""Recall execution lineage: enrolment to vehicle, repair, dealer and parent dealer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import publish, read_published
from .enrolment import active_campaigns

# Session view name under which the lineage job exposes its result.
LINEAGE_VIEW = "vw_recall_execution_lineage"
LINEAGE_COLUMNS = [
    "campaign_key", "campaign_code", "campaign_description", "recall_type", "vehicle_golden_key", "vehicle_id",
    "make", "model", "model_year", "enrolment_status", "enrolment_date", "appointment_key", "days_to_repair",
    "dealer_key", "dealer_id", "dealer_name", "region_code", "country_code", "dealer_hierarchy_depth", "root_dealer_id",
]


def execution_lineage(
    enrolments: DataFrame,
    campaigns: DataFrame,
    golden: DataFrame,
    repairs: DataFrame,
    dealer_dim: DataFrame,
    closure: DataFrame,
) -> DataFrame:
    """Each enrolment in an active campaign with its vehicle and any repairs.

    Enrolments keep only active campaigns (filtered before any join) and join
    their golden vehicle rows; repairs of any status, the repairing dealer's
    version and that dealer's depth-1 ancestor are optional (left joins), so
    an enrolment without repairs gives one row with NULL repair columns.
    Dealers join the repairs before the enrolments do: enrolments without a
    repair have no dealer key to meet on.
    ``root_dealer_id`` is the immediate parent.
    """
    return join_lineage(enrolments, repairs, lineage_lookups(campaigns, golden, dealer_dim, closure))


def lineage_lookups(campaigns: DataFrame, golden: DataFrame, dealer_dim: DataFrame, closure: DataFrame) -> dict[str, DataFrame]:
    """What the lineage takes from active campaigns, golden vehicles, and dealer versions with their dealer's parent."""
    dealer = dealer_dim.select("dealer_key", "dealer_id", "dealer_name", "region_code", "country_code")
    parent = closure.filter(F.col("depth") == 1).select(
        "dealer_id", F.col("depth").alias("dealer_hierarchy_depth"), F.col("ancestor_id").alias("root_dealer_id")
    )
    return {
        "campaigns": active_campaigns(campaigns).select("campaign_key", "campaign_code", "campaign_description", "recall_type"),
        "vehicles": golden.select("vehicle_golden_key", "vehicle_id", "make", "model", "model_year"),
        "dealers": dealer.join(parent, "dealer_id", "left"),
    }


def join_lineage(enrolments: DataFrame, repairs: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Lineage rows of the given enrolments, see ``execution_lineage``."""
    enr = enrolments.select(
        "campaign_key", "vehicle_golden_key", F.col("status").alias("enrolment_status"), "enrolment_date",
        "appointment_key", "days_to_repair",
    )
    repaired = repairs.select("campaign_key", "vehicle_golden_key", "dealer_key").join(lookups["dealers"], "dealer_key", "left")
    # Campaigns and vehicles add their texts last, so that the joins before them shuffle narrow rows.
    return (
        enr.join(lookups["campaigns"].select("campaign_key"), "campaign_key", "left_semi")
        .join(repaired, ["campaign_key", "vehicle_golden_key"], "left")
        .join(lookups["vehicles"], "vehicle_golden_key")
        .join(lookups["campaigns"], "campaign_key")
        .select(*LINEAGE_COLUMNS)
    )


def lineage_snapshot(lineage: DataFrame, root: str, as_of: Column) -> DataFrame:
    """Store the lineage with its snapshot time and return the stored table read back.

    The snapshot is published by an atomic switch (``sources.tables.publish``):
    dashboards reading ``root`` see the previous snapshot or this one, never a mix.
    """
    publish(lineage.withColumn("snapshot_at", as_of), root)
    return read_published(lineage.sparkSession, root)


def read_lineage_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    return read_published(spark, root)
