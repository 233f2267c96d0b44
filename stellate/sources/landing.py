"""Landed CSV feeds: explicit all-text schemas, nested date folders, file dates.

Landed files are comma separated with one header row; fields may be quoted
with double quotes, quotes inside are doubled and quoted fields may span
lines. An unquoted empty field is NULL and a quoted empty field is the empty
string, so the two stay distinct (the reader's null marker is set to a value
that never occurs in the files).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import file_name_date

DEALER_COLUMNS = [
    "dealer_id", "dealer_name", "dealer_type", "region_code", "country_code", "parent_dealer_id",
    "address_line_1", "address_line_2", "city", "postal_code", "phone", "email", "load_date",
]
ENROLMENT_COLUMNS = [
    "vehicle_id", "campaign_id", "enrolment_status", "enrolment_date", "exclusion_reason",
    "source_system", "extract_date",
]
REPAIR_CHANGE_COLUMNS = [
    "repair_order_id", "campaign_id", "vehicle_id", "dealer_id", "technician_id", "repair_status",
    "qc_pass_flag", "repair_start_date", "repair_end_date", "parts_cost", "labour_hours",
    "last_modified_date", "extract_timestamp",
]

# Null marker for the CSV reader: a control character that never appears in
# landed text, so only an unquoted empty field reads as NULL.
_NULL_MARKER = "\u0001"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "mode": "FAILFAST",
}


def text_schema(columns: Sequence[str]) -> T.StructType:
    """An explicit schema of nullable string columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def qualified_root(root: str) -> str:
    """The landing root as Spark reports file paths (``file:/...`` for local folders)."""
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/")
    return "file:" + os.path.abspath(root).rstrip("/")


def relative_path(path_col: Column, root: str) -> Column:
    """A file's path relative to the landing root."""
    prefix = qualified_root(root) + "/"
    forms = {prefix}
    if prefix.startswith("file:/") and not prefix.startswith("file:///"):
        forms.add("file://" + prefix[len("file:"):])
    pattern = "^(" + "|".join(r"\Q" + f + r"\E" for f in sorted(forms)) + ")"
    return F.regexp_replace(path_col, pattern, "")


def read_landing(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    file_glob: str = "*.csv",
    source_col: str = "source_file",
) -> DataFrame:
    """Read every landed CSV file under ``root`` (any folder depth) with an all-text schema.

    Adds ``source_col``, the file's path relative to ``root``, for provenance
    and for filtering on the file's date.
    """
    df = (
        spark.read.schema(text_schema(columns))
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .csv(root)
    )
    path = F.col("_metadata.file_path")
    rel = relative_path(path, root)
    return df.select(*columns, rel.alias(source_col))


def files_after(df: DataFrame, hwm: str, source_col: str = "source_file") -> DataFrame:
    """Keep rows of files whose name date is strictly after ``hwm`` (yyyy-MM-dd).

    Files with no valid date in their name are skipped.
    """
    d = file_name_date(F.col(source_col))
    return df.filter(d.isNotNull() & (d > F.lit(hwm).cast("date")))
