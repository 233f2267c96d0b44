"""Calendar arithmetic as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monday 1970-01-05, the first Monday on or after the Unix epoch, as a day number.
_MONDAY_EPOCH_DAY = 4


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_weekday(date_col) -> Column:
    """True Monday to Friday (Spark's ``dayofweek`` gives Sunday=1, Saturday=7)."""
    return ~F.dayofweek(_c(date_col)).isin(1, 7)


def weekdays_before(date_col) -> Column:
    """Number of Monday-Friday days strictly before ``date`` since 1970-01-05.

    With n days since that Monday, the count is ``5*floor(n/7) + least(n mod 7, 5)``;
    differences of it count weekdays in ``[start, end)``.
    """
    n = F.unix_date(_c(date_col)) - F.lit(_MONDAY_EPOCH_DAY)
    return F.lit(5) * F.floor(n / F.lit(7)) + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days_between(start_col, end_col) -> Column:
    """Weekdays d with start <= d < end; negative count when end < start."""
    return (weekdays_before(end_col) - weekdays_before(start_col)).cast("int")
