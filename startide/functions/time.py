"""Clock values and half-open time windows.

All windows are ``[since, until)`` and compare against the start of each hour. Clock
values are plain Python values turned into UTC literals, so Catalyst folds them and
pushes the comparisons into the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = timezone.utc
FREQS = ("hour", "day", "week")


def to_utc(value) -> datetime:
    """A UTC-aware datetime from a datetime, a date or an ISO text (zone-less means UTC)."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def floor_hour(value) -> datetime:
    return to_utc(value).replace(minute=0, second=0, microsecond=0)


def floor_day(value) -> datetime:
    return to_utc(value).replace(hour=0, minute=0, second=0, microsecond=0)


def monday(value) -> datetime:
    """The start of the Monday-based week."""
    day = floor_day(value)
    return day - timedelta(days=day.weekday())


def in_range(df: DataFrame, since, until, column: str = "hour") -> DataFrame:
    """Rows with ``since <= column < until``.

    On the partitioned store (``day`` and ``hr`` columns) the matching ``day`` bounds
    are added too, because a filter on ``hour`` alone prunes no partition.
    """
    lo, hi = to_utc(since), to_utc(until)
    cond = (F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi))
    if column == "hour" and "day" in df.columns:
        cond = cond & (F.col("day") >= F.lit(lo.date())) & (F.col("day") <= F.lit(hi.date()))
    return df.where(cond)


def bucket(column: str | Column, freq: str) -> Column:
    """The start of the hour, UTC day or Monday-based week holding a timestamp."""
    if freq not in FREQS:
        raise ValueError(f"freq must be one of {FREQS}, not {freq!r}")
    return F.date_trunc(freq, F.col(column) if isinstance(column, str) else column)


def collect_times(df: DataFrame, column: str) -> list[datetime]:
    """Collect a (small) timestamp column as UTC-aware datetimes, whatever the host's zone."""
    return [datetime.fromtimestamp(r[0] / 1_000_000, tz=UTC) if r[0] is not None else None
            for r in df.select(F.unix_micros(F.col(column))).collect()]


def max_time(df: DataFrame, column: str):
    """The largest value of a timestamp column as a UTC datetime, or None."""
    got = collect_times(df.agg(F.max(column).alias("_m")), "_m")
    return got[0] if got else None
