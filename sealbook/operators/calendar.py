"""Daily time series helpers. With one row per day, a series is bounded by its date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, date_sub, explode, lead, sequence


def date_window() -> WindowSpec:
    """Return an unpartitioned window over a daily series, ordered by date."""
    return Window.orderBy("date")


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Fill the gaps between a series' first and last date, with 0 in all other columns."""
    gap_end = coalesce(date_sub(lead("date").over(date_window()), 1), "date")
    days = daily.withColumn("_until", gap_end)
    days = days.withColumn("_day", explode(sequence("date", "_until")))
    counts = (
        f"if(_day = date, {name}, 0) AS {name}"
        for name in daily.columns
        if name != "date"
    )
    return days.selectExpr("_day AS date", *counts)
