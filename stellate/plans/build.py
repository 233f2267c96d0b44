"""One warehouse build over a folder of stored inputs, each table built once.

``RecallBuild`` wires the loads together in dependency order with their
default marks. Every built table is written once to the shared folder (a
checkpoint) the first time it is needed, so later steps read it instead of
recomputing its whole lineage, and a lost executor never recomputes keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir, stored, warehouse_session
from . import dealers, enrolment, golden, repairs
from .common import (
    DEALER_MARK, DEFAULT_AS_OF, DEFAULT_BATCH_ID, ENROLMENT_MARK, REPAIR_MARK, RecallTables, timestamp,
)


def as_of_micros(spark: SparkSession, as_of: str) -> int:
    """The run clock in microseconds since the epoch (base of the run's reject ids)."""
    return spark.range(1).select(F.unix_micros(timestamp(as_of))).first()[0]


class RecallBuild:
    """Lazily built warehouse tables for one run (``as_of``, ``batch_id``) over ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, batch_id: int = DEFAULT_BATCH_ID):
        self.spark = warehouse_session(spark)
        shared_dir(spark)
        self.root = root
        self.tables = RecallTables(spark, root)
        self.as_of_text = as_of
        self.batch_id = batch_id

    @property
    def as_of(self) -> Column:
        return timestamp(self.as_of_text)

    @property
    def run_day(self) -> str:
        """The day of the run clock; the run's logs are stored under it."""
        return self.as_of_text[:10]

    @cached_property
    def reject_base(self) -> int:
        return as_of_micros(self.spark, self.as_of_text)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    # vehicles
    @cached_property
    def golden(self) -> DataFrame:
        t = self.tables
        return self._keep(golden.golden_record(t.vehicle_master, t.vehicle_ownership, self.as_of))

    @cached_property
    def vehicle_keys(self) -> DataFrame:
        return golden.vehicle_key_lookup(self.golden)

    # dealers
    @cached_property
    def staging(self) -> DataFrame:
        return dealers.stage_dealers(dealers.empty_staging(self.spark), self.tables.dealer_landing, DEALER_MARK, self.batch_id)

    @cached_property
    def dealer_dim(self) -> DataFrame:
        # As files: every join with it reads two columns, and Spark knows how small they are.
        return stored(dealers.load_dealer_dim(dealers.empty_dealer_dim(self.spark), self.staging, DEALER_MARK), "dealer-dim")

    @cached_property
    def hierarchy(self) -> tuple[DataFrame, DataFrame]:
        return dealers.dealer_hierarchy(self.dealer_dim)

    @property
    def closure(self) -> DataFrame:
        return self.hierarchy[0]

    @cached_property
    def dealer_parents(self) -> DataFrame:
        return dealers.dealer_parents(self.dealer_dim)

    # repairs
    @cached_property
    def repair_registry(self) -> DataFrame:
        return repairs.repair_key_registry(self.tables.repair_order_changes, self.as_of)

    def repair_batch(self, hwm: str = REPAIR_MARK, upper: str | None = None) -> tuple[DataFrame, DataFrame]:
        return repairs.repair_batch(
            self.tables.repair_order_changes, self.repair_registry, self.tables.recall_campaign, self.dealer_dim,
            self.vehicle_keys, hwm, upper,
        )

    @cached_property
    def repair_fact(self) -> DataFrame:
        batch, _ = self.repair_batch()
        return self._keep(repairs.load_repair_orders(repairs.empty_repair_fact(self.spark), batch))

    @cached_property
    def latest_changes(self) -> DataFrame:
        return repairs.latest_repair_change(self.tables.repair_order_changes)

    # enrolments
    @cached_property
    def enrolment_fact(self) -> DataFrame:
        batch, _ = enrolment.enrolment_batch(
            self.tables.enrolment_extract, self.tables.recall_campaign, golden.vehicle_owner_lookup(self.golden), ENROLMENT_MARK
        )
        return enrolment.load_enrolments(enrolment.empty_enrolment_fact(self.spark), batch, self.as_of)

    @cached_property
    def synced_enrolments(self) -> DataFrame:
        return repairs.sync_completions(self.enrolment_fact, self.repair_fact, self.as_of)
