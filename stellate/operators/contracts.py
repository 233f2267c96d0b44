"""Table contracts: declared column types, defaults, NOT NULL and length limits.

Parquet accepts NULL in a column declared NOT NULL and any text length, so a
load checks its output against the table's contract before publishing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality import CheckFailed

TOO_LONG, MISSING = "TOO_LONG", "REQUIRED"


@dataclass(frozen=True)
class Column:
    """One declared column: SQL type, NOT NULL, maximum text length and default."""

    name: str
    type: str
    not_null: bool = False
    max_length: int | None = None
    default: object = None


def conform(df: DataFrame, contract: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """Shape ``df`` to the contract and list the rows that break it.

    Columns are cast to their declared types (a value that does not cast
    becomes NULL); a column the frame lacks takes its default, while an
    explicit NULL stays NULL. Returns ``(conformed, violations)`` where
    ``violations`` holds the conformed rows with a NOT NULL or length
    breach and a ``violations`` list naming them.
    """
    cols = []
    for c in contract:
        if c.name in df.columns:
            cols.append(F.col(c.name).try_cast(c.type).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.type).alias(c.name))
    shaped = df.select(*cols)
    checks = []
    for c in contract:
        if c.not_null:
            checks.append(F.when(F.col(c.name).isNull(), F.lit(f"{c.name} is null")))
        if c.max_length is not None:
            checks.append(F.when(F.length(c.name) > c.max_length, F.lit(f"{c.name} longer than {c.max_length}")))
    found = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    violations = shaped.withColumn("violations", found).filter(F.size("violations") > 0)
    return shaped, violations


def require_columns(df: DataFrame, contract: Sequence[Column], what: str) -> None:
    """Raise ``CheckFailed`` if a declared column is missing or has another type; further columns are fine."""
    held = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wrong = [f"{c.name} is {held.get(c.name, 'missing')}, not {c.type}" for c in contract if held.get(c.name) != c.type]
    if wrong:
        raise CheckFailed(f"{what}: {'; '.join(wrong)}")


def broken_rules(contract: Sequence[Column]) -> list:
    """``(column name, rule, condition)`` for every rule of a contract; the condition is true where a row breaks it."""
    required = [(c.name, MISSING, F.col(c.name).isNull()) for c in contract if c.not_null]
    return required + [(c.name, TOO_LONG, F.length(c.name) > c.max_length) for c in contract if c.max_length is not None]


def breaches(df: DataFrame, contract: Sequence[Column], table_name: str) -> DataFrame:
    """Number of rows that break each rule of a contract, in one pass; rules that all rows keep are left out."""
    counts = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), F.count_if(broken).alias("bad_rows"))
        for name, rule, broken in broken_rules(contract)
    ])
    return df.agg(counts.alias("_counts")).select(F.lit(table_name).alias("table_name"), F.inline("_counts")).filter("bad_rows > 0")


def offending_rows(df: DataFrame, contract: Sequence[Column], table_name: str) -> DataFrame:
    """Rows that break a contract, as JSON, with the rules that they break."""
    broken = F.array_compact(F.array(*[F.when(failed, F.lit(f"{name} {rule}")) for name, rule, failed in broken_rules(contract)]))
    return df.select(F.lit(table_name).alias("table_name"), broken.alias("broken"), F.to_json(F.struct("*")).alias("row")).filter(F.size("broken") > 0)
