"""Shared settings and helpers of the recall warehouse loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default run clock and batch of a warehouse run, and the loads' default
# high-water marks (each load takes rows strictly after its mark).
DEFAULT_AS_OF = "2026-06-30 00:00:00"
DEFAULT_BATCH_ID = 1
OWNERSHIP_MARK = "2018-01-01"
DEALER_MARK = "2020-01-01"
ENROLMENT_MARK = "2024-01-01"
REPAIR_MARK = "2024-01-01T00:00:00"
# Before any extract time that a feed can state.
EXTRACT_MARK = "-0001-12-31T00:00:00"

# Source-system tags written on loaded rows.
OWNERSHIP_SOURCE = "SQL_SERVER_DW"
DEALER_SOURCE = "ORACLE_DW"
ENROLMENT_SOURCE = "SSIS_STREAM_B_DATAFORM"
ELIGIBLE_SOURCE = "DATAFORM"
REPAIR_SOURCE = "SERVICE_SCHED_OLTP"


def timestamp(text: str) -> Column:
    """A timestamp literal from 'yyyy-MM-dd HH:mm:ss' text (session zone, UTC in jobs)."""
    return F.to_timestamp(F.lit(text.replace("T", " ")))


def date(text: str) -> Column:
    return F.lit(text).cast("date")


def flag(col: str) -> Column:
    """Filter condition: the flag is true (a NULL flag fails it).

    Written as an equality so the scan can use it: Parquet row groups whose
    flag is never true are skipped.
    """
    return F.col(col) == F.lit(True)


class RecallTables:
    """The warehouse's stored inputs, read lazily from one folder of parquet tables.

    A table's files are listed when it is first used, so a load and the mark
    taken after it see the same rows, whatever lands in between.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        self.__dict__[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self.__dict__[name]


def typed_nulls(**types: str) -> list[Column]:
    """NULL columns of the given SQL types, e.g. ``typed_nulls(x="bigint")``."""
    return [F.lit(None).cast(t).alias(n) for n, t in types.items()]


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns, stored beside the plans as ``<name>.sql``.

    ``@other`` in a statement stands for the statement of job ``other``.
    """
    import re
    from pathlib import Path

    text = (Path(__file__).parent / f"{name}.sql").read_text()
    return re.sub(r"@(\w+)", lambda found: reference_sql(found[1]), text)
