"""Reading and publishing warehouse tables on a plain file system.

Parquet tables cannot be updated in place, so every published state goes to
a fresh folder and is switched in by an atomic rename of a small pointer
file (pointers are numbered and never replaced); readers follow the newest
pointer and see either the old or the new state,
never a mix. Append-style logs are written one slot (a partition folder) per
batch, replaced whole, so rerunning a batch never appends its rows twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ..session import empty_frame

POINTERS = "_pointers"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    line = reader.readLine()
    reader.close()
    return line


def publish(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    tag: str | None = None,
    check=None,
) -> str:
    """Write ``df`` as the table's next state and switch readers to it atomically.

    ``check``, when given, is called with the written state (read back) before
    the switch; if it raises, readers keep the previous state.

    The new state goes to ``<root>/state-<id>``; then a new pointer file
    ``<root>/_pointers/<n>`` naming it is created by renaming a finished temp
    file (the highest number wins). Nothing is overwritten or deleted, so a
    reader sees either the old or the new state. Partitioning and in-file
    sorting (clustering) are optional. Returns the state folder.
    """
    spark = df.sparkSession
    state = f"{root}/state-{tag + '-' if tag else ''}{uuid.uuid4().hex}"
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(state)
    if check is not None:
        check(spark.read.schema(out.schema).parquet(state))
    append_version(spark, f"{root}/{POINTERS}", state)
    return state


def append_version(spark: SparkSession, folder: str, text: str) -> int:
    """Record ``text`` as the newest numbered version in ``folder``; returns its number.

    The file is written under a temporary name and renamed into place, so a
    reader never sees a partial version; earlier versions are kept.
    """
    fs, _ = _fs(spark, folder)
    tmp = f"{folder}-{uuid.uuid4().hex}.tmp"
    _write_text(spark, tmp, text)
    _, src = _fs(spark, tmp)
    while True:
        number = _last_version(spark, folder) + 1
        _, dst = _fs(spark, f"{folder}/{number:020d}")
        fs.mkdirs(dst.getParent())
        if fs.rename(src, dst):
            return number


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The text of the newest numbered version in ``folder``, or None."""
    number = _last_version(spark, folder)
    return None if number == 0 else _read_text(spark, f"{folder}/{number:020d}")


def _last_version(spark: SparkSession, folder: str) -> int:
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return max((int(n) for n in names if n.isdigit()), default=0)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file (e.g. that a batch was applied), unless it is already there."""
    if not exists(spark, path):
        _write_text(spark, path, text)


def current_state(spark: SparkSession, root: str) -> str | None:
    """The folder readers of ``root`` currently see, or None before the first publish."""
    return latest_version(spark, f"{root}/{POINTERS}")


def read_published(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Read the published state of a table, or None if nothing was published."""
    state = current_state(spark, root)
    if state is None:
        return None
    reader = spark.read.option("basePath", state)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(state)


def write_slot(df: DataFrame, root: str, slot: Mapping[str, object]) -> str:
    """Write ``df`` into one partition folder of a log, replacing that folder whole.

    ``slot`` names partition values, e.g. ``{"source_table": "X", "batch_id": 7}``;
    writing the same slot again replaces it, so a rerun batch appends nothing
    twice. The slot's columns are dropped from the files and come back as
    partition columns when ``root`` is read.
    """
    path = root + "".join(f"/{k}={v}" for k, v in slot.items())
    df.drop(*[k for k in slot if k in df.columns]).write.mode("overwrite").parquet(path)
    return path


def rewrite_partitions(df: DataFrame, root: str, partition_col: str, affected: Sequence[str]) -> None:
    """Replace the listed partitions of a partitioned parquet table with ``df``'s rows.

    ``df`` holds the complete new content of every partition in ``affected``
    (and nothing else). Partitions it leaves empty are removed; partitions
    not listed are not touched, so a load rewrites only what it changed.
    Uses Spark's dynamic partition overwrite.
    """
    spark = df.sparkSession
    # The new content is usually computed from the partitions being replaced:
    # fix it in the shared folder before any of them is overwritten.
    df = df.checkpoint(eager=True)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(root)
    written = {r[0] for r in df.select(partition_col).distinct().collect()}
    emptied = [v for v in affected if v not in written and exists(spark, f"{root}/{partition_col}={v}")]
    for value in emptied:
        # A partition left with no rows is overwritten with an empty file of the table's schema.
        df.drop(partition_col).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{root}/{partition_col}={value}")


def read_partitioned(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Read a partitioned table written by ``rewrite_partitions``, or None if it does not exist."""
    if not exists(spark, root):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def rewrite_affected(
    spark: SparkSession,
    root: str,
    partition_col: str,
    schema,
    keys: DataFrame,
    key_cols: Sequence[str],
    transform,
    extra_partitions: DataFrame | None = None,
) -> None:
    """Apply ``transform`` to the partitions of a stored table that hold any of ``keys``.

    ``transform`` takes those partitions' rows (without the partition column
    values changed) and returns their new rows, which must carry
    ``partition_col``. ``extra_partitions`` (one column, ``partition_col``)
    adds partitions that new rows will land in. Other partitions are not read
    or written.
    """
    stored = read_partitioned(spark, root, schema)
    if stored is None:
        stored = empty_frame(spark, schema)
    holding = stored.select(*key_cols, partition_col).join(keys.select(*key_cols), list(key_cols), "left_semi").select(partition_col)
    if extra_partitions is not None:
        holding = holding.unionByName(extra_partitions.select(partition_col))
    affected = [r[0] for r in holding.distinct().collect()]
    old = stored.filter(F.col(partition_col).isin(affected))
    rewrite_partitions(transform(old), root, partition_col, affected)
