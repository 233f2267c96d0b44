"""Publishing loads into a warehouse folder: marks, reject log, batch log, resumable runs.

A ``WarehouseStore`` is a folder of published tables (each switched in
atomically, see ``sources.tables.publish``), a reject log and a batch log
partitioned by day, with one slot per (table, batch) so reruns never duplicate rows, and
one high-water mark per feed. A load publishes its table first and moves
its mark last. A restarted step starts from the mark it first began with,
so a stop at any point leads to a replay, and replays change nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import file_name_date, iso_date
from ..operators.contracts import MISSING, breaches, require_columns
from ..operators.keys import max_key
from ..operators.quality import require_empty
from ..sources.landing import files_after
from ..sources.tables import append_version, exists, latest_version, publish, read_published, touch, write_slot
from . import audit, dealers, declared, enrolment, golden, lineage, repairs, vehicles
from .build import RecallBuild
from .common import DEALER_MARK, ENROLMENT_MARK, EXTRACT_MARK, OWNERSHIP_MARK, REPAIR_MARK

# Days that rejects and batch-log rows are kept.
REJECT_DAYS, BATCH_LOG_DAYS = 180, 365

Interrupt = Callable[[str], None]


def _never(step: str) -> None:
    return None


class WarehouseStore:
    """Published warehouse tables, logs and marks under one folder."""

    DEFAULT_MARKS = {
        "ownership": OWNERSHIP_MARK, "dealer": DEALER_MARK, "enrolment": ENROLMENT_MARK, "repair": REPAIR_MARK, "repair_extract": EXTRACT_MARK,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # How each table is laid out on disk: partition column and in-file sort (clustering).
    LAYOUT = {
        "dealer_staging": (["load_date"], ["dealer_id"]),
        "repair_fact": (["start_month"], ["campaign_key", "dealer_key"]),
        "enrolments": (["enrolment_month"], ["campaign_key", "vehicle_golden_key"]),
    }

    # The declaration that each published table must keep.
    DECLARED = {
        "dealer_staging": "STG_DEALER_MASTER",
        "dealer_dim": "DIM_DEALER",
        "vehicle_ownership": "DIM_VEHICLE_OWNERSHIP",
        "repair_fact": "FACT_RECALL_REPAIR_ORDERS",
        "enrolments": "FACT_CAMPAIGN_VEHICLE",
    }

    def publish(self, name: str, df: DataFrame) -> None:
        """Check the table's declared columns, then publish it, partitioned and clustered as its layout says.

        A missing column, another type or an empty required column keeps readers on the
        old state. Long texts don't: ``declared.table_contract_violations`` reports them.
        """
        contract = declared.TABLES.get(self.DECLARED.get(name))

        def check(written: DataFrame) -> None:
            require_columns(written, contract, name)
            require_empty(breaches(written, [c for c in contract if c.not_null], name).filter(F.col("rule") == MISSING), f"{name}: a required column is NULL")

        parts, sort = self.LAYOUT.get(name, ([], []))
        if name == "repair_fact":
            df = df.withColumn("start_month", repairs.start_month())
        if name == "enrolments":
            df = df.withColumn("enrolment_month", F.coalesce(F.date_format("enrolment_date", "yyyy-MM"), F.lit("none")))
        publish(df, f"{self.root}/{name}", partition_by=parts, sort_within=sort, check=check if contract else None)

    def read(self, name: str) -> DataFrame | None:
        df = read_published(self.spark, f"{self.root}/{name}")
        if df is not None and name in ("repair_fact", "enrolments"):
            df = df.drop(self.LAYOUT[name][0][0])
        return df

    def reject_base(self, source_table: str, batch_id: int, floor: int) -> int:
        """Greatest reject id of all other slots, so that a slot's ids, counted from it, repeat none of theirs."""
        log = self._log("reject_log")
        own = (F.col("source_table") == source_table) & (F.col("batch_id") == batch_id)
        return max_key(log.filter(~own) if log is not None else None, "reject_id", floor)

    def _first(self, name: str, batch_id: int, value: str) -> str:
        """``value`` as the batch first gave it; a restart gets the same one, whatever it asks with."""
        folder = f"{self.root}/_first/{batch_id}/{name}"
        if latest_version(self.spark, folder) is None:
            append_version(self.spark, folder, value)
        return latest_version(self.spark, folder)

    def _slot(self, name: str, df: DataFrame, day_column: str, day: str, own: dict) -> int:
        """Write a batch's rows of a log, partitioned by day, in place of those it wrote before; returns their number."""
        slot = {day_column: self._first("day", own["batch_id"], day), **own}
        return self.spark.read.schema(df.drop(*slot).schema).parquet(write_slot(df, f"{self.root}/{name}", slot)).count()

    def _log(self, name: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))

    def reject(self, df: DataFrame, source_table: str, batch_id: int, day: str) -> int:
        """Quarantine the rows that a batch refused for one table; a rerun replaces them. Returns their number."""
        return self._slot("reject_log", df, "reject_day", day, {"source_table": source_table, "batch_id": batch_id})

    def rejected(self, source_table: str, batch_id: int) -> int | None:
        """How many rows a batch has quarantined for a table, or None if it hasn't finished doing so."""
        folder = f"{self.root}/_first/{batch_id}/day"
        day = latest_version(self.spark, folder)
        slot = f"{self.root}/reject_log/reject_day={day}/source_table={source_table}/batch_id={batch_id}"
        return self.spark.read.parquet(slot).count() if day and exists(self.spark, f"{slot}/_SUCCESS") else None

    def rejects(self) -> DataFrame | None:
        """The reject log, with the flag and time of rejects that were loaded later (see ``mark_reprocessed``)."""
        log = self._log("reject_log")
        if log is None:
            return None
        path = f"{self.root}/reprocessed_rejects"
        if not exists(self.spark, path):
            return log.withColumns({"reprocessed_flag": F.lit(False), "reprocessed_at": F.lit(None).cast("timestamp")})
        marks = self.spark.read.schema("reject_id long, reprocessed_at timestamp").parquet(path).groupBy("reject_id").agg(F.min("reprocessed_at").alias("reprocessed_at"))
        return log.join(marks, "reject_id", "left").withColumn("reprocessed_flag", F.col("reprocessed_at").isNotNull())

    def mark_reprocessed(self, ids: DataFrame, as_of, day: str) -> None:
        """Mark rejects as loaded at ``as_of``. Marks are appended; the log itself isn't rewritten."""
        marks = ids.select("reject_id", as_of.alias("reprocessed_at"), F.lit(day).alias("reprocessed_day"))
        marks.write.mode("append").partitionBy("reprocessed_day").parquet(f"{self.root}/reprocessed_rejects")

    def log(self, row: DataFrame, step: str, batch_id: int, day: str) -> None:
        self._slot("batch_log", row, "run_date", day, {"step": step, "batch_id": batch_id})

    def batch_log(self) -> DataFrame | None:
        return self._log("batch_log")

    def expire(self, log: str, day_column: str, as_of_day: str, days: int) -> int:
        """Empty the slots of a log dated on or before ``as_of_day - days``; returns how many rows were dropped.

        Other slots are neither read nor written.
        """
        stored = self._log(log)
        if stored is None:
            return 0
        slots = [c for c in (day_column, "source_table", "step", "batch_id") if c in stored.columns]
        old = stored.filter(F.col(day_column) <= F.date_sub(F.lit(as_of_day).cast("date"), days))
        dropped = 0
        for found in old.groupBy(*slots).agg(F.count(F.lit(1)).alias("_rows")).collect():  # one row a batch and table
            write_slot(stored.limit(0), f"{self.root}/{log}", {c: found[c] for c in slots})
            dropped += found["_rows"]
        return dropped

    def mark(self, feed: str) -> str:
        return latest_version(self.spark, f"{self.root}/_marks/{feed}") or self.DEFAULT_MARKS[feed]

    def first_mark(self, feed: str, batch_id: int) -> str:
        """The mark the batch first began this feed with; a restart gets the same one, even if the feed's mark has moved."""
        return self._first(f"mark-{feed}", batch_id, self.mark(feed))

    def set_mark(self, feed: str, value: str) -> None:
        """Record the feed's new mark as its newest version (earlier marks are kept)."""
        append_version(self.spark, f"{self.root}/_marks/{feed}", value)

    def done(self, batch_id: int, step: str) -> bool:
        return exists(self.spark, f"{self.root}/_steps/{batch_id}/{step}")

    def mark_done(self, batch_id: int, step: str) -> None:
        touch(self.spark, f"{self.root}/_steps/{batch_id}/{step}")


def _text_mark(df: DataFrame, value, old: str, fmt: str) -> str:
    """Greatest of the old mark and the largest value, as mark text."""
    best = df.agg(F.max(value).cast("string").alias("m")).first()["m"]
    if best is None:
        return old
    text = datetime.fromisoformat(best).strftime(fmt)  # text in the session's zone, whatever zone this process is in
    return max(text, old)


def run_repair_load(store: WarehouseStore, build: RecallBuild, interrupt: Interrupt = _never, counts: dict | None = None) -> DataFrame:
    """Load the repair fact from the change feed after the stored mark, then sync completions.

    Order: publish the fact and its rejects, write completions back to the
    enrolment fact, and only then advance the mark. Stopped anywhere and
    rerun from the same mark, it leaves the same fact, enrolments and reject
    log as one clean run. Returns the published fact; when ``counts`` is
    given it receives the run's extracted, loaded, rejected and superseded
    row counts.
    """
    spark = build.spark
    hwm = store.mark("repair")
    after = repairs.with_change_times(build.tables.repair_order_changes).filter(
        F.col("modified_at") > F.lit(hwm.replace("T", " ")).cast("timestamp")
    )
    batch, rejected = build.repair_batch(hwm)
    refused = repairs.refused_changes(build.tables.repair_order_changes, rejected, hwm)
    target = store.read("repair_fact")
    if target is None:
        target = repairs.empty_repair_fact(spark)
    store.publish("repair_fact", repairs.load_repair_orders(target, batch))
    base = store.reject_base(repairs.REJECT_SOURCE_TABLE, build.batch_id, build.reject_base)
    log = repairs.repair_reject_log(refused, build.batch_id, build.as_of, base)
    store.reject(log, repairs.REJECT_SOURCE_TABLE, build.batch_id, build.run_day)
    interrupt("repair_fact")
    enrolments = store.read("enrolments")
    if enrolments is None:
        enrolments = build.enrolment_fact
    store.publish("enrolments", repairs.sync_completions(enrolments, store.read("repair_fact"), build.as_of))
    interrupt("enrolments")
    if counts is not None:
        row = after.agg(
            F.count(F.lit(1)).alias("extracted"),
            F.count_if(F.col("repair_order_id").isNull()).alias("no_id"),
            F.count_distinct("repair_order_id").alias("orders"),
        ).first()
        counts.update(
            rows_extracted=row["extracted"], rows_loaded=batch.count(), rows_rejected=rejected.count() + row["no_id"],
            rows_superseded=row["extracted"] - row["no_id"] - row["orders"],
        )
    store.set_mark("repair", _text_mark(after, F.col("modified_at"), hwm, "%Y-%m-%dT%H:%M:%S"))
    return store.read("repair_fact")


def run_dealer_load(store: WarehouseStore, build: RecallBuild, until: str | None = None) -> DataFrame:
    """Stage the dealer files after the stored mark, up to the date ``until`` if given, and bring the dimension up to date.

    Returns the published dimension. Its stored versions keep their keys.
    """
    spark, hwm = build.spark, store.mark("dealer")
    file_date = file_name_date(F.col("source_file"))
    landed = build.tables.dealer_landing
    if until is not None:
        landed = landed.filter(file_date <= F.lit(until).cast("date"))
    prior, dim = store.read("dealer_staging"), store.read("dealer_dim")
    staged = dealers.stage_dealers(prior if prior is not None else dealers.empty_staging(spark), landed, hwm, build.batch_id)
    store.publish("dealer_staging", staged)
    dim = dealers.load_dealer_dim(dim if dim is not None else dealers.empty_dealer_dim(spark), store.read("dealer_staging"), DEALER_MARK)
    store.publish("dealer_dim", dim)
    store.set_mark("dealer", _text_mark(landed, file_date, hwm, "%Y-%m-%d"))
    return store.read("dealer_dim")


def audited_repair_load(store: WarehouseStore, build: RecallBuild, interrupt: Interrupt = _never) -> DataFrame:
    """Run the repair load and keep its batch-log row; returns that row.

    The row says RUNNING until the load ends. It carries the run's batch id (its rejects carry the same id), its
    own start and end times and counts; a failed run is logged as FAILED
    with the error and the failure is raised again. The law
    extracted = loaded + rejected + superseded holds for a successful run.
    """
    spark = build.spark
    counts: dict = {}
    started = datetime.now(timezone.utc)
    run_date = spark.range(1).select(F.to_date(build.as_of)).first()[0]
    common = dict(batch_id=build.batch_id, batch_name="load_repair_orders", source_system=repairs.REPAIR_SOURCE,
                  start_time=started, run_date=run_date)
    store.log(audit.batch_log_row(spark, **common, status="RUNNING"), "load_repair_orders", build.batch_id, build.run_day)
    try:
        run_repair_load(store, build, interrupt, counts)
    except Exception as exc:
        row = audit.batch_log_row(spark, **common, end_time=datetime.now(timezone.utc), status="FAILED",
                                  error_message=f"{type(exc).__name__}: {exc}")
        store.log(row, "load_repair_orders", build.batch_id, build.run_day)
        raise
    row = audit.batch_log_row(spark, **common, end_time=datetime.now(timezone.utc), status="SUCCESS", **counts)
    store.log(row, "load_repair_orders", build.batch_id, build.run_day)
    return row


REFRESH_STEPS = [
    "stage_dealers", "load_dealer_dim", "dealer_key_registry", "dealer_ancestors", "merge_ownership", "golden_record",
    "enrol_eligible", "load_enrolments", "repair_key_registry", "load_repair_orders", "sync_completions", "lineage_snapshot",
]


def logged_steps(store: WarehouseStore, build: RecallBuild, run: str, interrupt: Interrupt) -> Callable[[str, Callable[[], dict[str, int]]], None]:
    """A function that runs the steps of ``run`` by name and body, each once a batch.

    A step's batch-log row says RUNNING, then SUCCESS with the counts that its body
    returns, or FAILED with the error.
    """
    bid, day = build.batch_id, build.run_day
    run_date = build.spark.range(1).select(F.to_date(build.as_of)).first()[0]

    def step(name: str, body: Callable[[], dict[str, int]]) -> None:
        if store.done(bid, name):
            return
        common = dict(batch_id=bid, batch_name=name, source_system=run,
                      start_time=datetime.now(timezone.utc), run_date=run_date)

        def log(**values) -> None:
            store.log(audit.batch_log_row(build.spark, **common, **values), name, bid, day)

        log(status="RUNNING")
        try:
            counts = {"rows_rejected": 0} | body()
            if "rows_extracted" in counts:
                counts["rows_superseded"] = counts["rows_extracted"] - counts["rows_loaded"] - counts["rows_rejected"]
            interrupt(f"{name}: before it is recorded")
        except Exception as exc:
            log(status="FAILED", end_time=datetime.now(timezone.utc), error_message=f"{type(exc).__name__}: {exc}")
            raise
        log(status="SUCCESS", end_time=datetime.now(timezone.utc), **counts)
        store.mark_done(bid, name)
        interrupt(name)

    return step


def recall_warehouse_refresh(store: WarehouseStore, build: RecallBuild, interrupt: Interrupt = _never) -> DataFrame:
    """One full warehouse run from landed inputs to the lineage snapshot, resumable.

    Steps run in dependency order; each publishes its table(s), appends its
    rejects, advances its mark, and is then recorded as done for the batch.
    A restarted run skips the steps already done and reads their published
    tables, so it ends with the same tables and logs as an uninterrupted run.
    At the end, days of the logs that are past their retention are emptied. Returns the published lineage snapshot.

    A step's batch-log row says RUNNING, then SUCCESS or FAILED. Steps that
    read a feed log how many of its rows they read, stored and refused; the
    rest was superseded by other rows. Rows stored and refused are counted in
    the files written, and never twice, as counters inside a job would if a
    task were run again.
    """
    spark, t, bid, as_of, day = build.spark, build.tables, build.batch_id, build.as_of, build.run_day
    step = logged_steps(store, build, "recall_warehouse_refresh", interrupt)

    def publish(name: str, df: DataFrame) -> dict[str, int]:
        store.publish(name, df)
        return {"rows_loaded": store.read(name).count()}

    def reject(source_table: str, rows: Callable[[int], DataFrame]) -> int:
        return store.reject(rows(store.reject_base(source_table, bid, build.reject_base)), source_table, bid, day)

    def stage():
        hwm = store.first_mark("dealer", bid)
        prior = store.read("dealer_staging")
        staged = dealers.stage_dealers(prior if prior is not None else dealers.empty_staging(spark), t.dealer_landing, hwm, bid)
        store.publish("dealer_staging", staged)
        rejected = reject(dealers.REJECT_SOURCE_TABLE, lambda base: dealers.dealer_rejects(t.dealer_landing, hwm, bid, as_of, base))
        store.set_mark("dealer", _text_mark(t.dealer_landing, file_name_date(F.col("source_file")), hwm, "%Y-%m-%d"))
        return {"rows_extracted": files_after(t.dealer_landing, hwm).count(), "rows_loaded": own_staging().count(), "rows_rejected": rejected}

    def own_staging() -> DataFrame:
        """Staged rows of this batch; earlier ones are in the dimension already."""
        return store.read("dealer_staging").filter(F.col("batch_id") == bid)

    def dim():
        prior = store.read("dealer_dim")
        return publish("dealer_dim", dealers.load_dealer_dim(prior if prior is not None else dealers.empty_dealer_dim(spark), own_staging(), DEALER_MARK))

    def dealer_keys():
        return publish("dealer_key_registry", dealers.dealer_key_registry(store.read("dealer_staging"), as_of, store.read("dealer_key_registry")))

    def ancestors():
        return publish("dealer_ancestor", dealers.dealer_hierarchy(store.read("dealer_dim"))[0])

    def ownership():
        hwm = store.first_mark("ownership", bid)
        prior = store.read("vehicle_ownership")
        store.publish("vehicle_ownership", vehicles.merge_ownership(prior if prior is not None else t.vehicle_ownership, t.ownership_extract, hwm))
        read = vehicles.ownership_rows(t.ownership_extract, hwm).agg(
            F.count(F.lit(1)).alias("rows_extracted"), F.count_distinct("vehicle_id", "ownership_start_date").alias("rows_loaded")
        )
        store.set_mark("ownership", _text_mark(t.ownership_extract, F.col("ownership_start_date"), hwm, "%Y-%m-%d"))
        return read.first().asDict()

    def golden_table():
        own = store.read("vehicle_ownership")
        counts = publish("vehicle_golden", golden.golden_record(t.vehicle_master, own, as_of))
        orphans = lambda base: golden.golden_orphans(t.vehicle_master, own, bid, as_of, base)
        return counts | {"rows_rejected": reject(golden.ORPHAN_SOURCE_TABLE, orphans)}

    def eligible():
        fact = store.read("enrolments")
        fact = fact if fact is not None else enrolment.empty_enrolment_fact(spark)
        new = enrolment.enrol_eligible(fact, t.recall_campaign, store.read("vehicle_golden"), as_of)
        store.publish("enrolments", fact.unionByName(new.select(*fact.columns)))
        return {"rows_loaded": new.count()}

    def enrolments():
        hwm = store.first_mark("enrolment", bid)
        known = store.read("vehicle_golden")
        owners = golden.vehicle_owner_lookup(known)
        batch = enrolment.enrolment_batch(t.enrolment_extract, t.recall_campaign, owners, hwm)[0]
        store.publish("enrolments", enrolment.load_enrolments(store.read("enrolments"), batch, as_of))
        refused = enrolment.refused_rows(t.enrolment_extract, t.recall_campaign, known, hwm)
        rejected = reject(enrolment.REJECT_SOURCE_TABLE, lambda base: enrolment.enrolment_reject_log(refused, bid, as_of, base))
        # A source row of a vehicle with several golden keys is stored under each, and counted once.
        loaded = batch.join(owners.select("vehicle_golden_key", "vehicle_id"), "vehicle_golden_key").select("campaign_key", "vehicle_id").distinct()
        extract_date = iso_date("extract_date")
        store.set_mark("enrolment", _text_mark(t.enrolment_extract, extract_date, hwm, "%Y-%m-%d"))
        read = t.enrolment_extract.filter(F.coalesce(extract_date > F.lit(hwm).cast("date"), F.lit(True)))
        return {"rows_extracted": read.count(), "rows_loaded": loaded.count(), "rows_rejected": rejected}

    def repair_keys():
        return publish("repair_key_registry", repairs.repair_key_registry(t.repair_order_changes, as_of, store.read("repair_key_registry")))

    def repair_load():
        hwm = store.first_mark("repair", bid)
        keys = golden.vehicle_key_lookup(store.read("vehicle_golden"))
        batch, unloaded = repairs.repair_batch(
            t.repair_order_changes, store.read("repair_key_registry"), t.recall_campaign, store.read("dealer_dim"), keys, hwm
        )
        prior = store.read("repair_fact")
        store.publish("repair_fact", repairs.load_repair_orders(prior if prior is not None else repairs.empty_repair_fact(spark), batch))
        refused = repairs.refused_changes(t.repair_order_changes, unloaded, hwm)
        rejected = reject(repairs.REJECT_SOURCE_TABLE, lambda base: repairs.repair_reject_log(refused, bid, as_of, base))
        after = repairs.with_change_times(t.repair_order_changes)
        store.set_mark("repair", _text_mark(after, F.col("modified_at"), hwm, "%Y-%m-%dT%H:%M:%S"))
        return {"rows_extracted": after.filter(repairs.unread_by(F.col("modified_at"), hwm)).count(), "rows_loaded": batch.count(), "rows_rejected": rejected}

    def sync():
        store.publish("enrolments", repairs.sync_completions(store.read("enrolments"), store.read("repair_fact"), as_of))
        synced = store.read("enrolments").filter((F.col("status") == "COMPLETED") & F.col("appointment_key").isNotNull() & (F.col("_last_modified_at") == as_of))
        return {"rows_loaded": synced.count()}

    def snapshot():
        lin = lineage.execution_lineage(
            store.read("enrolments"), t.recall_campaign, store.read("vehicle_golden"), store.read("repair_fact"),
            store.read("dealer_dim"), store.read("dealer_ancestor"),
        )
        return publish("lineage_snapshot", lin.withColumn("snapshot_at", as_of))

    bodies = [stage, dim, dealer_keys, ancestors, ownership, golden_table, eligible, enrolments, repair_keys, repair_load, sync, snapshot]
    for name, body in zip(REFRESH_STEPS, bodies):
        step(name, body)
    store.expire("reject_log", "reject_day", day, REJECT_DAYS)
    store.expire("batch_log", "run_date", day, BATCH_LOG_DAYS)
    return store.read("lineage_snapshot")
