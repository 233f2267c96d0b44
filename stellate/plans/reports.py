"""Recall reporting: campaign progress, dealer throughput, backlogs, costs, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.hierarchy import roll_up
from .enrolment import active_campaigns

# Sketch size of the distinct-vehicle estimate: 2^16 registers give about
# 0.4% relative error, and small groups stay exact in the sketch's list mode.
HLL_LG_K = 16
# Rank accuracy of the quantile summary: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10000


def approx_vehicles_per_campaign(changes: DataFrame) -> DataFrame:
    """Change rows and estimated distinct vehicles per campaign, in one aggregation.

    Per-partition sketches are merged after the shuffle, so no set of ids is
    ever gathered in one place, whatever the size of a campaign. Sketches skip
    empty text, so ids get a letter in front.
    """
    return changes.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("exact_changes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col("vehicle_id")), HLL_LG_K)).alias("approx_vehicles"),
    )


def approx_repair_days_quantiles(repair_fact: DataFrame) -> DataFrame:
    """Median and 90th percentile of days taken by completed repairs, per campaign."""
    done = repair_fact.filter((F.col("repair_status") == "COMPLETED") & F.col("business_days_taken").isNotNull())
    q = F.percentile_approx("business_days_taken", [0.5, 0.9], QUANTILE_ACCURACY)
    return done.groupBy("campaign_key").agg(F.count(F.lit(1)).alias("completed"), q.alias("_q")).select(
        "campaign_key", "completed", F.col("_q")[0].cast("bigint").alias("p50_days"), F.col("_q")[1].cast("bigint").alias("p90_days")
    )


def top_dealers(changes: DataFrame, k: int, share: float = 0.01) -> DataFrame:
    """The ``k`` busiest dealers of the change feed, and every other one with more than ``share`` of all rows.

    Counts are combined map-side before the shuffle (one partial count per
    dealer and task), so a dealer carrying a large share of the feed costs
    no more than any other; the top ``k`` are then taken without a global sort.
    """
    counts = changes.filter(F.col("dealer_id").isNotNull()).groupBy("dealer_id").agg(F.count(F.lit(1)).alias("approx_changes"))
    busiest = counts.orderBy(F.col("approx_changes").desc(), F.col("dealer_id")).limit(k)
    return busiest.union(counts.filter(F.col("approx_changes") > share * changes.count())).distinct()


def dealer_repair_throughput(repair_fact: DataFrame, dealer_dim: DataFrame) -> DataFrame:
    """Per dealer version: repairs, completions, QC pass rate, mean days and parts spend."""
    done = F.col("repair_status") == "COMPLETED"
    agg = repair_fact.groupBy("dealer_key").agg(
        F.count(F.lit(1)).alias("repairs"),
        F.count_if(done).alias("completed"),
        F.count_if(done & F.coalesce(F.col("qc_pass_flag"), F.lit(False))).alias("qc_passed"),
        F.avg(F.when(done, F.col("business_days_taken"))).alias("avg_days"),
        F.sum("parts_cost").cast("decimal(38,9)").alias("parts_cost_total"),
    )
    names = dealer_dim.groupBy("dealer_key").agg(F.max("dealer_id").alias("dealer_id"))
    return agg.join(names, "dealer_key", "left").select(
        "dealer_key", "dealer_id", "repairs", "completed", "qc_passed",
        F.when(F.col("completed") > 0, F.col("qc_passed") / F.col("completed")).alias("qc_pass_rate"),
        F.col("avg_days").cast("double"), "parts_cost_total",
    )


def repair_backlog_by_region(repair_fact: DataFrame, dealer_dim: DataFrame) -> DataFrame:
    """Open repairs per dealer region and campaign, with the oldest open start."""
    regions = dealer_dim.groupBy("dealer_key").agg(F.max("region_code").alias("region_code"))
    open_ = repair_fact.filter(F.col("repair_status").isin("OPEN", "IN_PROGRESS"))
    return open_.join(regions, "dealer_key", "left").groupBy("region_code", "campaign_key").agg(
        F.count(F.lit(1)).alias("open_repairs"), F.min("repair_start_date").alias("oldest_start")
    )


def repair_cost_by_campaign(repair_fact: DataFrame) -> DataFrame:
    """Orders, parts spend, labour hours and completed spend per campaign."""
    return repair_fact.groupBy("campaign_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("parts_cost").cast("decimal(38,9)").alias("parts_cost_total"),
        F.sum("labour_hours").alias("labour_hours_total"),
        F.sum(F.when(F.col("repair_status") == "COMPLETED", F.col("parts_cost"))).cast("decimal(38,9)").alias("completed_cost"),
    )


def qc_failure_rate_by_technician(repair_fact: DataFrame) -> DataFrame:
    """Share of checked completed repairs that failed QC, per technician."""
    checked = repair_fact.filter((F.col("repair_status") == "COMPLETED") & F.col("qc_pass_flag").isNotNull())
    return checked.groupBy("technician_id").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(~F.col("qc_pass_flag")).alias("failed")
    ).withColumn("failure_rate", F.col("failed") / F.col("checked"))


def campaign_completion_summary(enrolments: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Enrolled, excluded and completed vehicles and the completion rate per campaign."""
    agg = enrolments.groupBy("campaign_key").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(F.col("status") == "EXCLUDED").alias("excluded"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed"),
    )
    names = campaigns.groupBy("campaign_key").agg(
        F.max("campaign_code").alias("campaign_code"), F.max("campaign_status").alias("campaign_status")
    )
    divisor = F.col("enrolled") - F.col("excluded")
    return agg.join(names, "campaign_key", "left").select(
        "campaign_key", "campaign_code", "campaign_status", "enrolled", "excluded", "completed",
        F.when(divisor != 0, F.col("completed") / divisor).alias("completion_rate"),
    )


def dealer_network_rollup(repair_fact: DataFrame, dealer_dim: DataFrame, closure: DataFrame) -> DataFrame:
    """Completed repairs of each current dealer, alone and with all its descendants."""
    by_version = repair_fact.filter(F.col("repair_status") == "COMPLETED").groupBy("dealer_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_dealer = by_version.join(dealer_dim.select("dealer_key", "dealer_id"), "dealer_key").groupBy("dealer_id").agg(
        F.sum("_n").alias("_n")
    )
    current = dealer_dim.filter(F.coalesce(F.col("is_current"), F.lit(False))).select("dealer_id").distinct()
    own = current.join(per_dealer, "dealer_id", "left").select("dealer_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("completed"))
    return roll_up(closure, own, "dealer_id", "completed").select(
        "dealer_id", F.col("completed").alias("own_completed"), F.col("network_completed").cast("bigint")
    )


def open_recalls_by_vehicle(enrolments: DataFrame, campaigns: DataFrame, golden: DataFrame) -> DataFrame:
    """For every golden vehicle the active campaigns whose remedy it still needs, and its oldest enrolment in them.

    A vehicle may have several golden keys, and so several enrolments in a campaign; one
    that is completed or excluded closes the campaign for the vehicle.
    """
    keys = golden.select("vehicle_id", "vehicle_golden_key").distinct()
    active = active_campaigns(campaigns).select("campaign_key", "campaign_id").distinct()
    closed = F.coalesce(F.col("status").isin("COMPLETED", "EXCLUDED"), F.lit(False))
    still_open = (
        enrolments.select("campaign_key", "vehicle_golden_key", "status", "enrolment_date")
        .join(active, "campaign_key")
        .join(keys, "vehicle_golden_key")
        .groupBy("vehicle_id", "campaign_id")
        .agg(F.min("enrolment_date").alias("first_day"), F.max(closed).alias("closed"))
        .filter(~F.col("closed"))
        .groupBy("vehicle_id")
        .agg(F.array_sort(F.collect_list("campaign_id")).alias("open_campaigns"), F.min("first_day").alias("oldest_enrolment"))
    )
    return keys.select("vehicle_id").distinct().join(still_open, "vehicle_id", "left").select(
        "vehicle_id", F.coalesce("open_campaigns", F.array().cast("array<string>")).alias("open_campaigns"), "oldest_enrolment"
    )


def quarterly_completion_report(enrolments: DataFrame, as_of_date: str, fiscal_start_month: int = 4) -> DataFrame:
    """Vehicles enrolled and remedied per campaign up to the end of each fiscal quarter, quiet quarters included.

    Excluded enrolments and dates after ``as_of_date`` don't count. Enrolments are first
    counted by campaign and quarter; only these few rows are then added up along each
    campaign's quarters, of which there are as many as its years times four.
    """
    end = F.lit(as_of_date).cast("date")
    # Quarters are numbered through all fiscal years, which are named for the year they end in.
    number = lambda day: F.floor((12 * F.year(day) + F.month(day) - 1 + (13 - fiscal_start_month) % 12) / 3).cast("long")
    counted = enrolments.filter(~F.coalesce(F.col("status") == "EXCLUDED", F.lit(False)))
    dates = F.array(
        F.struct(F.col("enrolment_date").alias("day"), F.lit(1).alias("enrolled"), F.lit(0).alias("completed")),
        F.struct(F.when(F.col("status") == "COMPLETED", F.col("repair_completion_date")).alias("day"), F.lit(0).alias("enrolled"), F.lit(1).alias("completed")),
    )
    events = counted.select("campaign_key", F.inline(dates)).filter(F.col("day") <= end)
    quarters = events.groupBy("campaign_key", number(F.col("day")).alias("quarter")).agg(F.sum("enrolled").alias("enrolled"), F.sum("completed").alias("completed"))
    every = quarters.groupBy("campaign_key").agg(F.min("quarter").alias("first")).select(
        "campaign_key", F.explode(F.sequence("first", number(end))).alias("quarter")
    )
    so_far = Window.partitionBy("campaign_key").orderBy("quarter")
    total = lambda column: F.sum(F.coalesce(column, F.lit(0))).over(so_far)
    report = every.join(quarters, ["campaign_key", "quarter"], "left").select(
        "campaign_key", F.floor(F.col("quarter") / 4).cast("long").alias("fiscal_year"), (F.col("quarter") % 4 + 1).alias("fiscal_quarter"),
        total("enrolled").alias("enrolled_to_date"), F.coalesce("completed", F.lit(0)).cast("long").alias("completed_in_quarter"), total("completed").alias("completed_to_date"),
    )
    return report.withColumn("completion_rate", F.when(F.col("enrolled_to_date") > 0, F.col("completed_to_date") / F.col("enrolled_to_date")))
