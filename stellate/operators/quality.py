"""Row validation, quarantine and table checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT = "reject"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A named row check: ``failed`` is true when the row breaks the rule.

    A ``reject`` rule keeps the row out of the load; a ``warn`` rule only
    records the message.
    """

    message: str
    failed: Column
    severity: str = REJECT


def validate(df: DataFrame, rules: Sequence[Rule], errors_col: str = "errors", rejected_col: str = "rejected") -> DataFrame:
    """Add the list of failed rule messages (in rule order) and a reject flag.

    A rule whose test is NULL counts as passed.
    """
    msgs = F.array(*[F.when(F.coalesce(r.failed, F.lit(False)), F.lit(r.message)) for r in rules])
    rejecting = [F.coalesce(r.failed, F.lit(False)) for r in rules if r.severity == REJECT]
    rejected = F.lit(False)
    for r in rejecting:
        rejected = rejected | r
    return df.withColumn(errors_col, F.array_compact(msgs)).withColumn(rejected_col, rejected)


def explode_messages(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """One row per (row, failed rule) with the message number in rule order and severity."""
    entries = F.array(
        *[
            F.when(F.coalesce(r.failed, F.lit(False)), F.struct(F.lit(r.message).alias("message"), F.lit(r.severity).alias("severity")))
            for r in rules
        ]
    )
    return (
        df.select(*keep, F.array_compact(entries).alias("_m"))
        .select(*keep, F.posexplode("_m").alias("_pos", "_e"))
        .select(*keep, (F.col("_pos") + 1).cast("int").alias("message_no"), "_e.message", "_e.severity")
    )


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part, with their row counts."""
    any_null = F.lit(False)
    for c in key_cols:
        any_null = any_null | F.col(c).isNull()
    return (
        df.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") > 1) | any_null)
    )


def key_text(key_cols: Sequence[str], null_text: str = "<null>") -> Column:
    """A key's parts as text joined by '|', NULL parts shown as ``null_text``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in key_cols])


def multiple_current(df: DataFrame, id_col: str, flag_col: str, count_col: str = "current_rows") -> DataFrame:
    """Ids with more than one row flagged current (NULL flags do not count)."""
    return (
        df.groupBy(id_col)
        .agg(F.count_if(F.coalesce(F.col(flag_col), F.lit(False))).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


class CheckFailed(RuntimeError):
    """A table check found violations; the load must not publish."""


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise ``CheckFailed`` unless the violations frame is empty."""
    if not violations.isEmpty():
        raise CheckFailed(f"check failed: {what}")


def require_unique(df: DataFrame, key_cols: Sequence[str], what: str | None = None) -> None:
    """Fail unless every key is present and held by one row."""
    require_empty(duplicate_keys(df, key_cols), what or f"unique {', '.join(key_cols)}")


def require_unique_each(df: DataFrame, keys: Sequence[Sequence[str]], what: str) -> None:
    """Fail unless each of several keys is present and unique, checked in one pass."""
    checks = [duplicate_keys(df, list(k)).select(F.lit(i).alias("_check")) for i, k in enumerate(keys)]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    require_empty(out, what)
