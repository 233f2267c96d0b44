"""Calendar dimension with fiscal periods and a holiday-aware business-day flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.workdays import is_weekday


def date_dimension(
    spark: SparkSession, holidays: DataFrame, start: str, end: str, country: str, fiscal_start_month: int
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    A fiscal year starts on day 1 of ``fiscal_start_month`` and is named for
    the calendar year it ends in. A business day is Monday to Friday and not
    a holiday of ``country``. The table size is set by the date range.
    """
    first = F.lit(start).cast("date")
    n_days = spark.range(1).select(F.datediff(F.lit(end).cast("date"), first)).first()[0] + 1
    days = spark.range(max(n_days, 0)).select(F.date_add(first, F.col("id").cast("int")).alias("full_date"))
    hol = holidays.filter(F.col("country_code") == country).select(F.col("holiday_date").alias("full_date")).distinct()
    marked = days.join(hol.withColumn("_holiday", F.lit(True)), "full_date", "left")
    month = F.month("full_date")
    fiscal_month = F.pmod(month - F.lit(fiscal_start_month), F.lit(12)) + F.lit(1)
    rolls = (month >= F.lit(fiscal_start_month)) & F.lit(fiscal_start_month > 1)
    return marked.select(
        F.date_format("full_date", "yyyyMMdd").cast("bigint").alias("date_key"),
        "full_date",
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        (is_weekday("full_date") & F.col("_holiday").isNull()).alias("is_business_day"),
        (F.year("full_date") + F.when(rolls, 1).otherwise(0)).cast("bigint").alias("fiscal_year"),
        F.floor((fiscal_month + F.lit(2)) / F.lit(3)).cast("bigint").alias("fiscal_quarter"),
        fiscal_month.cast("bigint").alias("fiscal_month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.date_format("full_date", "yyyy-MM").alias("year_month"),
    )
