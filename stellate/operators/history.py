"""Type-2 history: closing intervals and collapsing unchanged snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .neighbours import with_neighbours


def close_intervals(
    df: DataFrame,
    id_col: str,
    start_col: str,
    end_col: str,
    current_col: str,
    keep_given_ends: bool,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """End each interval at the next start of the same id.

    With ``keep_given_ends`` only open intervals (NULL end) that have a later
    interval are closed, and supplied end dates stay; otherwise every end is
    recomputed as the next start. The current flag becomes ``end IS NULL``,
    so an id has at most one current row. Neighbours come from
    ``with_neighbours``, so a hot id's history is split across tasks.
    """
    nbr = with_neighbours(df, id_col, [start_col, *tiebreak], [start_col], prev_prefix=None, next_prefix="_next_")
    nxt = F.col(f"_next_{start_col}")
    end = F.coalesce(F.col(end_col), nxt) if keep_given_ends else nxt
    return nbr.withColumn(end_col, end).withColumn(current_col, F.col(end_col).isNull()).drop(
        f"_next_{start_col}", "_next__exists"
    )


def collapse_versions(
    snapshots: DataFrame,
    id_col: str,
    order: Sequence[str],
    tracked: Sequence[str],
    start_col: str,
    end_col: str,
    current_col: str,
) -> DataFrame:
    """Rebuild type-2 history so a version starts only when a tracked value changes.

    Snapshots are ordered per id by ``order``; a snapshot opens a new version
    when it is the first or any tracked column differs from the previous
    snapshot (NULL equals NULL). Versions keep their first snapshot's columns
    and end at the next version's start.
    """
    nbr = with_neighbours(snapshots, id_col, order, list(tracked), prev_prefix="_prev_", next_prefix=None)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    first = ~F.col("_prev__exists")
    versions = nbr.withColumn("_new", first | ~same).filter("_new").select(*snapshots.columns)
    return close_intervals(versions, id_col, start_col, end_col, current_col, keep_given_ends=False, tiebreak=order[1:])
