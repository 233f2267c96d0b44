"""Input tables and written intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.session import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of the frame has."""
    held = {column.lower() for column in df.columns}
    while name.lower() in held:
        name += "_"
    return name


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row of each key, the greatest if it repeats; rows without a key are left out.

    Only keys are counted, and only rows of repeated keys are compared.
    """
    df = df.where(F.col(key).isNotNull())
    repeated = stored(df.groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    if repeated.isEmpty():
        return df
    again = df.join(repeated, key, "left_semi").groupBy(key).agg(F.max(F.struct(*df.columns)).alias("_row"))
    return df.join(repeated, key, "left_anti").select(*df.columns).union(again.select("_row.*"))
