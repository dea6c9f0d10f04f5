"""UTC calendar arithmetic on Unix seconds, so that the session's time zone never matters."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, timestamp_seconds, unix_seconds

HOUR = 3_600
DAY = 86_400

_MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000


def fits_timestamp(seconds: str) -> str:
    """SQL for whether a number of Unix seconds is one that a timestamp column can hold."""
    return f"({seconds} BETWEEN -{_MAX_TIMESTAMP_SECONDS} AND {_MAX_TIMESTAMP_SECONDS})"


def period_number(timestamp: str, seconds: int) -> Column:
    """The number of whole periods of this length between 1970 and a timestamp column."""
    return expr(f"floor(unix_seconds({timestamp}) / {seconds})")


def utc_hour(timestamp: str = "timestamp") -> Column:
    """The start of the timestamp's UTC hour."""
    return expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp}) / {HOUR}) * {HOUR})"
    )


def utc_date(timestamp: str = "timestamp") -> Column:
    """The timestamp's UTC date."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def coalesce_to_epoch(timestamp: Column | str) -> Column:
    """The timestamp, or the start of 1970, which is how reports show a missing time."""
    return coalesce(timestamp, expr("timestamp_seconds(0)"))


def unix_time(moment: datetime) -> int:
    """A datetime in Unix seconds. One without a time zone is read as UTC."""
    return int(
        (moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)).timestamp()
    )


def as_of_seconds(as_of: datetime | None, rows: DataFrame) -> Column:
    """The moment a report is made for, in Unix seconds: ``as_of``, else the newest row's time."""
    if as_of is not None:
        return lit(unix_time(as_of)).cast("long")
    return rows.agg(unix_seconds(F.max("timestamp"))).scalar()


def days_before(as_of: datetime | None, rows: DataFrame, days: int) -> Column:
    """The time ``days`` before ``as_of_seconds``, as one value that a scan can filter on."""
    if as_of is not None:
        return timestamp_seconds(lit(unix_time(as_of) - days * DAY))
    return rows.agg(
        timestamp_seconds(unix_seconds(F.max("timestamp")) - days * DAY)
    ).scalar()
