"""Dense, ordered surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition sends every row to one
task. Here rows are range-partitioned on the order and checkpointed, so the
partition boundaries and the order inside each partition are fixed. Each row
then learns its position inside its partition, a tiny table of per-partition
counts (one row per partition, so its size is bounded by the partition count
rather than the data) gives each partition its starting offset, and the two
add up to the global position. The work is spread over all partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_keys(df: DataFrame, order: Sequence[str | Column], key_col: str, offset: int = 0) -> DataFrame:
    """Add ``key_col`` = offset + 1, offset + 2, ... following ``order``.

    ``order`` should be a total order over the rows (end with a unique column)
    so that keys are reproducible; ties otherwise get an arbitrary but fixed
    order. The result is backed by a checkpoint in the shared folder, so a
    lost executor recomputes the same keys. The rows are written before they are
    range-partitioned, which reads them twice: once to find the ranges.
    """
    cols = _cols(order)
    ranged = stored(df, "unnumbered").repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    tagged = (
        ranged.withColumn("_rowid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rowid", _LOCAL_BITS))
        .withColumn("_local", F.col("_rowid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(key_col, (F.lit(offset) + F.col("_start") + F.col("_local") + F.lit(1)).cast("bigint"))
        .drop("_rowid", "_part", "_local", "_start")
    )


def max_key(df: DataFrame | None, key_col: str, floor: int = 0) -> int:
    """Greatest stored key, or ``floor`` for an empty or missing table (one scalar)."""
    if df is None:
        return floor
    value = df.agg(F.max(key_col)).first()[0]
    return floor if value is None else max(int(value), floor)


def extend_registry(
    existing: DataFrame | None,
    candidates: DataFrame,
    id_cols: Sequence[str],
    order: Sequence[str | Column],
    key_col: str,
    floor: int = 0,
) -> DataFrame:
    """Append-only key registry.

    Ids already registered keep their key; new ids get keys continuing from
    the registry's maximum (or ``floor``) in ``order``. ``candidates`` must hold
    one row per id.
    """
    if existing is None:
        return assign_keys(candidates, order, key_col, floor)
    new = candidates.join(existing.select(*id_cols), list(id_cols), "left_anti")
    start = max_key(existing, key_col, floor)
    added = assign_keys(new, order, key_col, start)
    return existing.unionByName(added.select(*existing.columns))
