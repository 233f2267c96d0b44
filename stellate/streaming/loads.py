"""Continuous warehouse loads over landed files.

Each load keeps its tables in a ``StreamTables`` folder and applies one
micro-batch at a time with ``foreachBatch``. State is the newest change per
business key, so batches may arrive in any split or order: an older change
arriving late never overwrites a newer one, and exact repeats change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import file_name_date, iso_date
from ..operators.keys import assign_keys, max_key
from ..operators.merge import latest_by, upsert
from ..plans import dealers, enrolment, repairs
from ..plans.common import timestamp
from ..sources.landing import DEALER_COLUMNS, ENROLMENT_COLUMNS, REPAIR_CHANGE_COLUMNS
from ..sources.tables import read_partitioned, rewrite_affected, rewrite_partitions
from ..session import stored as written
from .files import landed_stream, run_available
from .state import StreamTables

Interrupt = Callable[[int, str], None]

CHANGE_STATE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REPAIR_CHANGE_COLUMNS]
    + [T.StructField("modified_at", T.TimestampType()), T.StructField("extracted_at", T.TimestampType())]
)
# What the completion counts keep of an order's newest change. Changes are compared field by
# field in this order; the feed's other columns would only tell changes apart that count alike.
COUNTED_CHANGE = T.StructType(
    [T.StructField("modified_at", T.TimestampType()), T.StructField("extracted_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in REPAIR_CHANGE_COLUMNS[1:REPAIR_CHANGE_COLUMNS.index("qc_pass_flag") + 1]]
)
COUNTED_STATE_SCHEMA = T.StructType(
    [
        T.StructField("repair_order_id", T.StringType()),
        T.StructField("newest", COUNTED_CHANGE),
        T.StructField("counted_before", T.StructType([T.StructField("campaign_id", T.StringType()), T.StructField("vehicle_id", T.StringType())])),
    ]
)
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("repair_order_key", T.LongType()),
        T.StructField("repair_order_id", T.StringType()),
        T.StructField("repair_start_date", T.DateType()),
        T.StructField("generated_at", T.TimestampType()),
    ]
)


def _noop(batch_id: int, step: str) -> None:
    return None


def stream_repair_orders(
    spark: SparkSession,
    landing_root: str,
    work_root: str,
    enrolments: DataFrame,
    campaigns: DataFrame,
    dealer_dim: DataFrame,
    vehicle_keys: DataFrame,
    hwm: str,
    as_of: Column,
    files_per_batch: int | None = None,
    interrupt: Interrupt = _noop,
) -> StreamTables:
    """Continuous repair-order load: each micro-batch keys, loads and syncs completions.

    Per batch: new order ids are appended to the key registry (one slot per
    batch); changes after ``hwm`` update the newest-change state; the fact
    rows of touched orders are rebuilt from their newest change (an order
    whose newest change cannot load leaves the fact, as in a batch load);
    completions of the touched enrolments are written back; rejects go to
    the batch's reject slot. State, fact and enrolments are partitioned by
    month (order start, repair start, enrolment date) and a batch rewrites
    only the partitions it touches, so its cost follows the batch, not the
    tables. ``enrolments`` seeds the enrolment fact on the first run.
    """
    tables = StreamTables(spark, work_root)
    fact_root = f"{work_root}/repair_fact"
    state_root = f"{work_root}/changes"
    enrol_root = f"{work_root}/enrolments"
    month = "_month"
    if read_partitioned(spark, enrol_root) is None:
        seed = enrolments.select(*enrolment.FACT_COLUMNS).withColumn(month, _month_of("enrolment_date"))
        rewrite_partitions(seed, enrol_root, month, [])
    state_schema = T.StructType(list(CHANGE_STATE_SCHEMA.fields) + [T.StructField(month, T.StringType())])
    enrol_schema = T.StructType(list(enrolment.FACT_SCHEMA.fields) + [T.StructField(month, T.StringType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if tables.applied(batch_id):
            return
        rows = repairs.with_change_times(batch.select(*REPAIR_CHANGE_COLUMNS)).filter(F.col("repair_order_id").isNotNull())
        rows = rows.checkpoint(eager=True)

        # registry: append this batch's new ids as its own slot (a replay rewrites the same slot)
        earlier = tables.registry(exclude_batch=batch_id)
        firsts = rows.groupBy("repair_order_id").agg(F.min(iso_date("repair_start_date")).alias("repair_start_date"))
        fresh_ids = firsts.join(earlier.select("repair_order_id"), "repair_order_id", "left_anti")
        added = assign_keys(
            fresh_ids, [F.col("repair_start_date").asc_nulls_first(), "repair_order_id"], "repair_order_key",
            max_key(earlier, "repair_order_key", repairs.REPAIR_KEY_FLOOR),
        ).withColumn("generated_at", as_of)
        tables.append_registry(added.select(*[f.name for f in REGISTRY_SCHEMA.fields]), batch_id)
        interrupt(batch_id, "registry")
        registry = tables.registry()

        # newest change per touched order, merged into the month-partitioned state
        after = rows.filter(F.col("modified_at") > timestamp(hwm))
        incoming = latest_by(after, ["repair_order_id"], ["modified_at", "extracted_at"])
        ids = incoming.select("repair_order_id")
        stored_state = read_partitioned(spark, state_root, state_schema)
        stored_touched = (
            stored_state.join(ids, "repair_order_id", "left_semi").select(*CHANGE_STATE_SCHEMA.fieldNames())
            if stored_state is not None else incoming.limit(0).select(*CHANGE_STATE_SCHEMA.fieldNames())
        )
        touched = latest_by(stored_touched.unionByName(incoming.select(*CHANGE_STATE_SCHEMA.fieldNames())), ["repair_order_id"],
                            ["modified_at", "extracted_at"]).select(*CHANGE_STATE_SCHEMA.fieldNames())
        touched = touched.join(registry.select("repair_order_id", "repair_order_key", "repair_start_date").withColumnRenamed(
            "repair_start_date", "_first_start"), "repair_order_id")
        touched = touched.withColumn(month, _month_of("_first_start")).checkpoint(eager=True)
        state_rows = touched.select(*CHANGE_STATE_SCHEMA.fieldNames(), month)
        rewrite_affected(
            spark, state_root, month, state_schema, ids, ["repair_order_id"],
            lambda old: old.join(ids, "repair_order_id", "left_anti").select(*state_schema.fieldNames()).unionByName(state_rows),
            extra_partitions=state_rows.select(month),
        )

        fact_rows, rejected = repairs.resolve_repairs(
            touched.select(*CHANGE_STATE_SCHEMA.fieldNames()), registry, campaigns, dealer_dim, vehicle_keys
        )
        repairs.replace_repair_partitions(spark, fact_root, touched.select("repair_order_key"), fact_rows)
        interrupt(batch_id, "fact")

        fact = repairs.read_repair_fact(spark, fact_root)
        pairs = fact_rows.select("campaign_key", "vehicle_golden_key").distinct().checkpoint(eager=True)
        affected = fact.join(pairs, ["campaign_key", "vehicle_golden_key"], "left_semi")
        rewrite_affected(
            spark, enrol_root, month, enrol_schema, pairs, ["campaign_key", "vehicle_golden_key"],
            lambda old: repairs.sync_completions(old.select(*enrolment.FACT_COLUMNS), affected, as_of).withColumn(
                month, _month_of("enrolment_date")),
        )
        interrupt(batch_id, "sync")
        rejected = rejected.select(*REPAIR_CHANGE_COLUMNS, "errors").unionByName(
            repairs.changes_without_id(batch, hwm).select(*REPAIR_CHANGE_COLUMNS, "errors"))
        tables.write_rejects(rejected.select(*REPAIR_CHANGE_COLUMNS, F.concat_ws("; ", "errors").alias("reject_reason")),
                             repairs.REJECT_SOURCE_TABLE, batch_id)
        tables.mark_applied(batch_id)

    stream = landed_stream(spark, landing_root, REPAIR_CHANGE_COLUMNS, files_per_batch)
    run_available(stream, handle, f"{work_root}/_checkpoint")
    return tables


def _month_of(date_col: str) -> Column:
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("none"))


def read_stream_enrolments(spark: SparkSession, work_root: str) -> DataFrame:
    """The enrolment fact kept by ``stream_repair_orders``."""
    df = read_partitioned(spark, f"{work_root}/enrolments")
    return df.select(*enrolment.FACT_COLUMNS) if df is not None else enrolment.empty_enrolment_fact(spark)


def stream_completion_counts(
    spark: SparkSession,
    landing_root: str,
    work_root: str,
    files_per_batch: int | None = None,
    interrupt: Interrupt = _noop,
) -> StreamTables:
    """Live count of remedied orders and vehicles per campaign.

    An order counts when its newest change is COMPLETED with QC 'Y'. Each batch
    appends the newest change of the orders it changes, beside what the order
    counted for before, then the resulting differences in the orders of each
    (campaign, vehicle), and recounts only the touched campaigns. A batch writes
    its own slots alone, so it never rewrites the state of other orders, and a
    batch that is run again replaces its slots by equal ones.
    """
    tables = StreamTables(spark, work_root)
    pair_schema = T.StructType(
        [T.StructField("campaign_id", T.StringType()), T.StructField("vehicle_id", T.StringType()), T.StructField("orders", T.LongType())]
    )
    count_schema = T.StructType(
        [T.StructField("campaign_id", T.StringType()), T.StructField("completed_orders", T.LongType()),
         T.StructField("completed_vehicles", T.LongType())]
    )
    pair = ["campaign_id", "vehicle_id"]

    def pair_counted(change: str) -> Column:
        """The campaign and vehicle that a change counts for; NULL if it doesn't count."""
        counts = (F.col(f"{change}.repair_status") == "COMPLETED") & (F.col(f"{change}.qc_pass_flag") == "Y")
        return F.when(counts, F.struct(*[F.col(f"{change}.{c}").alias(c) for c in pair]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if tables.applied(batch_id):
            return
        rows = repairs.with_change_times(batch.select(*REPAIR_CHANGE_COLUMNS)).filter(F.col("repair_order_id").isNotNull())
        newest = F.max(F.struct(*COUNTED_CHANGE.names)).alias("newest")
        incoming = written(rows.groupBy("repair_order_id").agg(newest), "incoming-changes")
        earlier = tables.slots("changes", COUNTED_STATE_SCHEMA, batch_id).select("repair_order_id", "newest")
        stored = earlier.join(incoming.select("repair_order_id"), "repair_order_id", "left_semi").groupBy("repair_order_id").agg(
            F.max("newest").alias("_stored")
        )
        changed = incoming.join(stored, "repair_order_id", "left").filter(F.col("_stored").isNull() | (F.col("newest") > F.col("_stored")))
        tables.write_slot("changes", changed.select("repair_order_id", "newest", pair_counted("_stored").alias("counted_before")), batch_id)
        own = tables.slots("changes", COUNTED_STATE_SCHEMA).filter(F.col("stream_batch") == batch_id)
        moves = F.array(F.struct(pair_counted("newest").alias("p"), F.lit(1).alias("d")), F.struct(F.col("counted_before").alias("p"), F.lit(-1).alias("d")))
        delta = own.select(F.inline(moves)).filter(F.col("p").isNotNull()).groupBy("p.campaign_id", "p.vehicle_id").agg(F.sum("d").alias("orders"))
        tables.write_slot("pairs", delta, batch_id)
        interrupt(batch_id, "pairs")
        pairs = tables.slots("pairs", pair_schema)
        campaigns_hit = pairs.filter(F.col("stream_batch") == batch_id).select("campaign_id").distinct()
        recount = pairs.join(campaigns_hit, pairs["campaign_id"].eqNullSafe(campaigns_hit["campaign_id"]), "left_semi")
        fresh = recount.groupBy(*pair).agg(F.sum("orders").alias("orders")).filter(F.col("orders") > 0).groupBy("campaign_id").agg(
            F.sum("orders").cast("bigint").alias("completed_orders"), F.count("vehicle_id").alias("completed_vehicles")
        )
        counts = tables.read("counts", count_schema)
        others = counts.join(campaigns_hit, counts["campaign_id"].eqNullSafe(campaigns_hit["campaign_id"]), "left_anti")
        tables.publish("counts", others.unionByName(fresh), batch_id)
        interrupt(batch_id, "counts")
        tables.mark_applied(batch_id)

    stream = landed_stream(spark, landing_root, REPAIR_CHANGE_COLUMNS, files_per_batch)
    run_available(stream, handle, f"{work_root}/_checkpoint")
    return tables


ENROLMENT_STREAM_SCHEMA = T.StructType(list(enrolment.FACT_SCHEMA.fields) + [T.StructField("_source_order", T.StructType([
    T.StructField("extract_date", T.DateType()), T.StructField("enrolment_date", T.DateType()), T.StructField("status", T.StringType()),
]))])


def stream_enrolment_extract(
    spark: SparkSession,
    landing_root: str,
    work_root: str,
    campaigns: DataFrame,
    owners: DataFrame,
    hwm: str,
    as_of: Column,
    files_per_batch: int | None = None,
    interrupt: Interrupt = _noop,
) -> StreamTables:
    """Daily enrolment extracts upserted into the enrolment fact per micro-batch.

    Each batch applies the batch load's rules; a stored row is replaced only
    by a row later in (extract date, enrolment date, status) order, so an
    older extract arriving late changes nothing. Keys, once given, persist.
    """
    tables = StreamTables(spark, work_root)
    cols = [f.name for f in ENROLMENT_STREAM_SCHEMA.fields]
    keys = ["campaign_key", "vehicle_golden_key"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if tables.applied(batch_id):
            return
        good, rejected = enrolment.enrolment_batch(batch.select(*ENROLMENT_COLUMNS), campaigns, owners, hwm)
        incoming = good.withColumn(
            "_source_order", F.struct(F.col("_extract_date").alias("extract_date"), F.col("enrolment_date"), F.col("_status").alias("status"))
        ).withColumn("_last_modified_at", as_of).select(*cols)
        fact = tables.read("fact", ENROLMENT_STREAM_SCHEMA)
        completed = fact.filter(F.col("status") == "COMPLETED").select(
            *keys, *[F.col(c).alias(f"_keep_{c}") for c in enrolment.REPAIR_OWNED_COLUMNS]
        )
        kept = incoming.join(completed, keys, "left")
        done = F.col("_keep_status").isNotNull()
        incoming = kept.select(
            *[F.when(done, F.col(f"_keep_{c}")).otherwise(F.col(c)).alias(c) if c in enrolment.REPAIR_OWNED_COLUMNS else F.col(c)
              for c in cols]
        )
        merged = upsert(fact, incoming, keys, preserve=["campaign_vehicle_key"], newer="_source_order")
        fresh = assign_keys(
            merged.filter(F.col("campaign_vehicle_key").isNull()).drop("campaign_vehicle_key"), keys, "campaign_vehicle_key",
            max_key(fact, "campaign_vehicle_key"),
        )
        table = merged.filter(F.col("campaign_vehicle_key").isNotNull()).unionByName(fresh.select(*cols))
        tables.publish("fact", table, batch_id)
        interrupt(batch_id, "fact")
        tables.write_rejects(
            rejected.select(*ENROLMENT_COLUMNS, F.concat_ws("; ", "errors").alias("reject_reason")), "FACT_CAMPAIGN_VEHICLE", batch_id
        )
        tables.mark_applied(batch_id)

    stream = landed_stream(spark, landing_root, ENROLMENT_COLUMNS, files_per_batch)
    run_available(stream, handle, f"{work_root}/_checkpoint")
    return tables


def stream_dealer_landing(
    spark: SparkSession,
    landing_root: str,
    work_root: str,
    hwm: str,
    as_of: Column,
    id_base: int,
    files_per_batch: int | None = None,
    interrupt: Interrupt = _noop,
) -> StreamTables:
    """Dealer master files staged as they land, with rejects quarantined per batch.

    Each batch runs the staging rules; a (dealer, load date) already staged
    is replaced only by a row from a later file (file date, then path).
    """
    tables = StreamTables(spark, work_root)
    keys = ["dealer_id", "load_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if tables.applied(batch_id):
            return
        landed = batch.select(*DEALER_COLUMNS, "source_file").checkpoint(eager=True)
        staged = dealers.stage_dealers(dealers.empty_staging(spark), landed, hwm, batch_id)
        order = F.struct(file_name_date(F.col("_source_file")).alias("d"), F.col("_source_file").alias("f"))
        incoming = staged.withColumn("stg_id", F.lit(None).cast("bigint")).withColumn("_order", order)
        stored = tables.read("staging", dealers.STAGING_SCHEMA).withColumn("_order", order)
        merged = upsert(stored, incoming.select(*stored.columns), keys, preserve=["stg_id"], newer="_order").drop("_order")
        base = max_key(stored, "stg_id")
        fresh = assign_keys(merged.filter(F.col("stg_id").isNull()).drop("stg_id"), ["load_date", "dealer_id"], "stg_id", base)
        table = merged.filter(F.col("stg_id").isNotNull()).unionByName(fresh.select(*dealers.STAGING_COLUMNS))
        tables.publish("staging", table, batch_id)
        interrupt(batch_id, "staging")
        rejects = dealers.dealer_rejects(landed, hwm, batch_id, as_of, tables.reject_base(batch_id, id_base))
        tables.write_rejects(rejects, dealers.REJECT_SOURCE_TABLE, batch_id)
        tables.mark_applied(batch_id)

    stream = landed_stream(spark, landing_root, DEALER_COLUMNS, files_per_batch)
    run_available(stream, handle, f"{work_root}/_checkpoint")
    return tables
