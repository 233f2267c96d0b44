"""Strict parsing of landed text columns.

Landed feeds carry every value as text. These helpers turn text into typed
values only when it has exactly the documented form, returning NULL
otherwise, so a malformed value never fails a load and is never half-read
(Spark's plain ``CAST('2024' AS DATE)`` would accept a bare year). A pattern checks
the form and a cast reads the value: on a large feed, casts take a fraction of the
time that reading by a date format takes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, as one regex class usable by both Java and
# RE2 regex engines.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DECIMAL_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_white_space(col) -> Column:
    """Strip leading and trailing Unicode white space (tabs included)."""
    c = _c(col)
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def is_blank(col) -> Column:
    """True for text without any character but Unicode white space; NULL in gives NULL."""
    return ~_c(col).rlike("[^" + WHITE_SPACE_CLASS[1:])


def is_iso_date(col) -> Column:
    """True when text is a real calendar date written yyyy-MM-dd; NULL in gives false."""
    c = _c(col)
    return F.coalesce(c.rlike(ISO_DATE_PATTERN) & c.try_cast("date").isNotNull(), F.lit(False))


def iso_date(col) -> Column:
    """Parse yyyy-MM-dd text to a date, NULL unless the whole text matches."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def feed_time(col) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with 'T' or one space as separator; else NULL.

    The result is a timestamp read in the session zone, which warehouse jobs
    pin to UTC (see ``stellate.session``).
    """
    c = _c(col)
    return F.when(c.rlike(FEED_TIME_PATTERN), c.try_cast("timestamp"))


def is_decimal_text(col) -> Column:
    """True for an optional minus, digits, and an optional point with digits."""
    return F.coalesce(_c(col).rlike(DECIMAL_TEXT_PATTERN), F.lit(False))


def decimal_value(col, precision: int = 38, scale: int = 9) -> Column:
    """Decimal from plain decimal text; NULL for anything else."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def double_value(col) -> Column:
    """Double from plain decimal text; NULL for anything else (e.g. '1h30')."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast("double"))


def file_name_date(path_col) -> Column:
    """Date in a landed file's name: its first run of eight digits, read yyyyMMdd.

    Only the file name counts, not its folders; a name without a valid date
    gives NULL.
    """
    name = F.regexp_extract(_c(path_col), r"([^/]*)$", 1)
    digits = F.regexp_substr(name, F.lit(r"[0-9]{8}"))
    return F.try_to_date(digits, "yyyyMMdd")


def utc_date(ts_col) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    seconds = F.unix_seconds(_c(ts_col))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
