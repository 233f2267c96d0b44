"""Landed files read as a stream, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landing import CSV_OPTIONS, relative_path, text_schema

BatchHandler = Callable[[DataFrame, int], None]


def landed_stream(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    files_per_batch: int | None = None,
    file_glob: str = "*.csv",
) -> DataFrame:
    """A streaming frame of landed CSV files under ``root`` (any depth), all text, with ``source_file``."""
    reader = (
        spark.readStream.schema(text_schema(columns))
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.csv(root)
    return df.select(*columns, relative_path(F.col("_metadata.file_path"), root).alias("source_file"))


def run_available(stream: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    """Process every file available now, one micro-batch at a time, then stop.

    The checkpoint records which files each batch read; a restarted run
    resumes after the last committed batch and replays an uncommitted one
    with the same batch id.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
