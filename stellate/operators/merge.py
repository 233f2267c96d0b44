"""Table mutations expressed as functions from old state to new state.

Plain parquet tables have no MERGE, UPDATE or DELETE, so each operation here
returns the table's new content; writing it is a separate step. The batch is
joined to the target, so a small batch is broadcast (when its measured size
allows) and the large target is never shuffled just to find the rows that did
not change; against a large batch, its whole rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, then by every other column.

    NULL sorts lowest at each position. The choice is made with a max over a
    struct, an aggregate that combines map-side, so a hot key is reduced
    before the shuffle instead of landing whole in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    newer: str | None = None,
) -> DataFrame:
    """Update rows whose keys match, insert the rest.

    ``batch`` must hold one row per key (reduce it with ``latest_by`` first).
    ``preserve`` columns keep the stored value on matched rows (surrogate
    keys, columns another load owns); on inserted rows they take the batch's
    value. With ``newer``, a matched row is replaced only when the batch's
    value of that column is strictly greater, so an old change arriving late
    never overwrites a newer one. A NULL in the batch overwrites a stored
    value: the batch row is taken whole.
    """
    keys = list(keys)
    cols = target.columns
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols if c not in keys], F.lit(True).alias("_b"))
    take_batch = F.col("_b").isNotNull()
    if newer is not None:
        take_batch &= (F.col(f"_b_{newer}") > F.col(newer)) | (F.col(newer).isNull() & F.col(f"_b_{newer}").isNotNull())
    replaced = F.coalesce(take_batch, F.lit(False))
    out = [F.col(c) if c in keys or c in preserve else F.when(replaced, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    known = target.select(*keys).join(batch.select(*keys), keys, "left_semi")
    return target.join(b, keys, "left").select(*out).unionByName(batch.join(known, keys, "left_anti").select(*cols))


def split_by_match_window(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    window_col: str,
    cutoff: Column,
) -> tuple[DataFrame, DataFrame]:
    """Split a batch for a windowed upsert.

    A batch row whose key matches a stored row with ``window_col`` before
    ``cutoff`` may not update it; it is returned in the second frame for
    quarantine, never inserted as a duplicate. The first frame may be upserted.
    """
    keys = list(keys)
    old = target.filter(F.col(window_col) < cutoff).select(*keys)
    allowed = batch.join(old, keys, "left_anti").select(*batch.columns)
    refused = batch.join(old, keys, "left_semi").select(*batch.columns)
    return allowed, refused


def update_matched(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Update-only merge: set ``columns`` from ``source`` where keys match.

    Unmatched source rows insert nothing; unmatched target rows are unchanged.
    A NULL in the source overwrites (this is not a coalesce). ``source`` must
    hold one row per key.
    """
    keys = list(keys)
    src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_s"))
    joined = target.join(src, keys, "left")
    hit = F.col("_s").isNotNull()
    out = [
        (F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c))
        for c in target.columns
    ]
    return joined.select(*out)


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return target.filter(~F.coalesce(predicate, F.lit(False)))


def delete_keys(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows whose key appears in ``doomed``; NULL keys never match."""
    return target.join(doomed.select(*keys).distinct(), list(keys), "left_anti").select(*target.columns)
