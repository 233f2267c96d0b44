"""Previous and next rows within a key, without one task per key.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, so a key holding a third of the table becomes one huge task. Here
rows are range-partitioned on (key, order) instead, which splits a hot key
across many partitions; the window runs per (partition, key) slice, and the
rows at slice edges take their neighbour from a small table of each
partition's first and last rows (one row per partition, so bounded by the
partition count, not the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def with_neighbours(
    df: DataFrame,
    key_col: str,
    order: Sequence[str],
    cols: Sequence[str],
    prev_prefix: str | None = "_prev_",
    next_prefix: str | None = "_next_",
) -> DataFrame:
    """Add each row's previous and/or next row values of ``cols`` within its key.

    ``order`` must be a total order within a key. Columns are named
    ``<prefix><col>``; a missing neighbour gives NULLs, and ``<prefix>_exists``
    tells whether the neighbour exists. The rows are written first, as range
    partitioning reads them twice.
    """
    sort = [F.col(key_col), *[F.col(c) for c in order]]
    ranged = stored(df, "neighbours").repartitionByRange(*sort).sortWithinPartitions(*sort).checkpoint(eager=True)
    tagged = ranged.withColumn("_part", F.spark_partition_id())
    payload = F.struct(F.col(key_col).alias("k"), *[F.col(c).alias(c) for c in cols])
    sort_key = F.struct(*sort)
    edges = tagged.groupBy("_part").agg(
        F.min_by(payload, sort_key).alias("_first"), F.max_by(payload, sort_key).alias("_last")
    )
    # For each partition, the nearest non-empty partitions before and after it.
    across = Window.orderBy("_part")
    edges = edges.select(
        "_part",
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
    )
    w = Window.partitionBy("_part", key_col).orderBy(*[F.col(c) for c in order])
    out = tagged.join(F.broadcast(edges), "_part")
    is_first = F.row_number().over(w) == 1
    is_last = F.lead(F.lit(1)).over(w).isNull()
    if prev_prefix is not None:
        from_edge = is_first & (F.col("_before.k") == F.col(key_col))
        for c in cols:
            out = out.withColumn(f"{prev_prefix}{c}", F.when(is_first, F.when(from_edge, F.col(f"_before.{c}"))).otherwise(F.lag(c).over(w)))
        out = out.withColumn(f"{prev_prefix}_exists", ~is_first | F.coalesce(from_edge, F.lit(False)))
    if next_prefix is not None:
        to_edge = is_last & (F.col("_after.k") == F.col(key_col))
        for c in cols:
            out = out.withColumn(f"{next_prefix}{c}", F.when(is_last, F.when(to_edge, F.col(f"_after.{c}"))).otherwise(F.lead(c).over(w)))
        out = out.withColumn(f"{next_prefix}_exists", ~is_last | F.coalesce(to_edge, F.lit(False)))
    return out.drop("_part", "_before", "_after")
