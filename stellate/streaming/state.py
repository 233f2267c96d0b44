"""Tables a streaming load keeps between micro-batches.

Each micro-batch reads the published state of its tables, computes the new
state and publishes it (``sources.tables.publish``), then records the batch
id as applied. Every step is idempotent for a given batch: upserts follow a
total order, registries only append, and reject slots are replaced whole.
So a batch that is run again after a stop, whether it had finished or not,
leaves the tables exactly as one clean run does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keys import max_key
from ..sources.tables import exists, publish, read_published, touch, write_slot
from ..session import empty_frame


class StreamTables:
    """Published tables of one streaming load under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        df = read_published(self.spark, f"{self.root}/{name}")
        if df is None:
            return empty_frame(self.spark, schema)
        return df.select(*[f.name for f in schema.fields])

    def publish(self, name: str, df: DataFrame, batch_id: int) -> None:
        publish(df, f"{self.root}/{name}", tag=f"b{batch_id}")

    def write_slot(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows to a table as the batch's own slot (replaced on replay)."""
        write_slot(df, f"{self.root}/{name}", {"stream_batch": batch_id})

    def slots(self, name: str, schema: T.StructType, exclude_batch: int | None = None) -> DataFrame:
        """Every batch's rows of a table written by slots, with ``stream_batch``, optionally leaving one batch out."""
        schema = T.StructType([*schema.fields, T.StructField("stream_batch", T.LongType())])
        path = f"{self.root}/{name}"
        if not exists(self.spark, path):
            return empty_frame(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(path)
        return df if exclude_batch is None else df.filter(F.col("stream_batch") != exclude_batch)

    def seed(self, name: str, df: DataFrame) -> None:
        """Publish an initial state unless the table already has one (a restart)."""
        if read_published(self.spark, f"{self.root}/{name}") is None:
            publish(df, f"{self.root}/{name}", tag="seed")

    def append_registry(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's new registry rows as the batch's own slot (replaced on replay)."""
        write_slot(df, f"{self.root}/registry", {"stream_batch": batch_id})

    def registry(self, exclude_batch: int | None = None) -> DataFrame:
        """The append-only key registry: every batch's slot, optionally leaving one batch out."""
        path = f"{self.root}/registry"
        if not exists(self.spark, path):
            return empty_frame(self.spark, "repair_order_key bigint, repair_order_id string, repair_start_date date, generated_at timestamp")
        df = self.spark.read.parquet(path)
        if exclude_batch is not None:
            df = df.filter(df["stream_batch"] != exclude_batch)
        return df.drop("stream_batch")

    def write_rejects(self, df: DataFrame, source_table: str, batch_id: int) -> None:
        write_slot(df, f"{self.root}/rejects", {"source_table": source_table, "stream_batch": batch_id})

    def reject_base(self, batch_id: int, floor: int) -> int:
        """Greatest reject id of all other batches, so that this batch's ids, counted from it, repeat none of theirs."""
        log = self.rejects()
        return max_key(log.filter(F.col("stream_batch") != batch_id) if log is not None else None, "reject_id", floor)

    def rejects(self) -> DataFrame | None:
        path = f"{self.root}/rejects"
        return self.spark.read.parquet(path) if exists(self.spark, path) else None

    def applied(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self.root}/_applied/{batch_id}")

    def mark_applied(self, batch_id: int) -> None:
        touch(self.spark, f"{self.root}/_applied/{batch_id}")
