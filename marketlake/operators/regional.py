"""Revenue per year, month and region from a sales table and a calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regional_monthly_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum of revenue per (year, month, region); sales on dates missing from the calendar drop.

    ``sales`` has ``sale_date``, ``revenue`` and ``region``; ``calendar`` has
    ``full_date``, ``year`` and ``month``.  The calendar has one row per day,
    so it is bounded by the span of history; Spark's size-checked broadcast
    takes it when it is small.
    """
    cal = calendar.select("full_date", "year", "month")
    joined = sales.join(cal, sales["sale_date"] == cal["full_date"], "inner")
    return (
        joined.groupBy("year", "month", "region")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.asc("year"), F.asc("month"), F.asc_nulls_last("region"))
    )
