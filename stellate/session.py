"""Session conventions shared by every warehouse job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Bytes that opening a file counts for when files are dealt to tasks.
FILE_OPEN_COST = 64 * 1024


def warehouse_session(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC, and deal stored files to tasks by their size.

    Feed timestamps, audit times and retention dates are all UTC; parsing and
    ``to_date`` follow the session time zone, so jobs run with it set to UTC.

    Tables stored by month have many small files beside a few large ones. At Spark's
    default cost of opening a file, the small ones seem as heavy as the large ones, and
    most rows of a table end up in one task.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.files.openCostInBytes", FILE_OPEN_COST)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When the session has no
    such folder, a local session gets a fresh one; on a cluster that is an error,
    because executors could not share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="stellate-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one written table."""
    return f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    What follows then starts from the files, so a lost executor costs no more
    than its own tasks, and a frame used twice is computed once.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """A typed empty frame built on the JVM side (no Python worker is started)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def one_row(spark: SparkSession, schema, values: dict) -> DataFrame:
    """A one-row frame of literal values (missing fields NULL), built on the JVM side."""
    from pyspark.sql import functions as F

    return spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
