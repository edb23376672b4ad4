"""Jobs over the hourly store alone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from startide.functions.time import floor_day, to_utc
from startide.operators import trends
from startide.plans.defaults import AS_OF
from startide.session import ensure_utc
from startide.sources.tables import read_table


def _hourly(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables, "hour_store")


def range_totals(spark, tables, since="2025-03-03", until="2025-03-10"):
    """Stars per repository over a half-open range of stored hours."""
    return trends.range_totals(_hourly(spark, tables), since, until)


def top_n_in_range(spark, tables, since="2025-03-01", until="2025-03-08", n=100):
    """Leaderboard for any period."""
    return trends.top_n_in_range(_hourly(spark, tables), since, until, n)


def top_n_on_day(spark, tables, day=None, n=100, as_of=AS_OF):
    """Leaderboard of one UTC day, by default the day before the clock."""
    day = day or floor_day(as_of) - timedelta(days=1)
    return trends.top_n_on_day(_hourly(spark, tables), day, n)


def top_n_on_week(spark, tables, week_start="2025-03-03", n=100):
    """Leaderboard of the seven days from a date."""
    return trends.top_n_on_week(_hourly(spark, tables), week_start, n)


def bucket_totals(spark, tables, freq="day"):
    """Stars per repository per hour, day or week over the whole store."""
    return trends.bucket_totals(_hourly(spark, tables), freq).select("repo_name", "bucket", "stars")


def baseline_mean(spark, tables, as_of=AS_OF):
    """Seven-day baseline before the clock's day."""
    return trends.baseline_mean(_hourly(spark, tables), as_of)


def weekly_acceleration(spark, tables, as_of=AS_OF):
    """Slower risers: the last whole week against the mean of the four before."""
    return trends.weekly_acceleration(_hourly(spark, tables), as_of)


def acceleration_board(spark, tables, as_of=AS_OF, min_today=20, top_n=100):
    """Repositories accelerating today against their seven-day mean."""
    return trends.acceleration_board(_hourly(spark, tables), as_of, min_today, top_n)


def acceleration_series(spark, tables):
    """Acceleration of every repository on every day of the store."""
    return trends.acceleration_series(_hourly(spark, tables))


def threshold_totals(spark, tables, as_of=AS_OF, lookback_days=7, min_stars=30):
    """Repositories with enough stars over the last days."""
    return trends.threshold_totals(_hourly(spark, tables), as_of, lookback_days, min_stars)


def hot_days(spark, tables, as_of=AS_OF, daily_threshold=50, lookback_days=14):
    """Daily stars over the streak window, flagged hot, with run starts."""
    return trends.hot_days(_hourly(spark, tables), as_of, daily_threshold, lookback_days)


def fast_growing(spark, tables, as_of=AS_OF, streak_days=3, daily_threshold=50, lookback_days=14):
    """Hot streaks over the days that have data."""
    return trends.fast_growing(_hourly(spark, tables), as_of, streak_days, daily_threshold,
                               lookback_days, gaps="observed")


def fast_growing_calendar(spark, tables, as_of=AS_OF, streak_days=3, daily_threshold=50, lookback_days=14):
    """Hot streaks over consecutive calendar days."""
    return trends.fast_growing(_hourly(spark, tables), as_of, streak_days, daily_threshold,
                               lookback_days, gaps="calendar")


def star_curve(spark, tables, repo="zentrova/hyperloom", freq="day", until=AS_OF, days=90):
    """One repository's growth curve over the last ``days`` days."""
    end = to_utc(until)
    return trends.star_curve(_hourly(spark, tables), repo, freq, end - timedelta(days=days), end)


def star_curves_all(spark, tables, until=AS_OF, days=90, freq="day"):
    """Growth curves of every repository."""
    end = to_utc(until)
    return trends.star_curves(_hourly(spark, tables), end - timedelta(days=days), end, freq)


def daily_leaderboards(spark, tables, n=10):
    """Top repositories of every UTC day."""
    return trends.daily_leaderboards(_hourly(spark, tables), n)


def weekly_leaderboards(spark, tables, n=10):
    """Top repositories of every Monday week."""
    return trends.weekly_leaderboards(_hourly(spark, tables), n)


def owner_totals(spark, tables, since="2025-03-03", until="2025-03-10"):
    """Stars and repositories per owner over a period."""
    return trends.owner_totals(_hourly(spark, tables), since, until)


def case_variant_names(spark, tables):
    """Names stored under more than one capitalisation."""
    return trends.case_variant_names(_hourly(spark, tables))


def feed_hourly_counts(spark, tables):
    """Batch hourly counts of the whole live feed, with no lateness."""
    from startide.streaming.feed import feed_hourly_counts as counts
    ensure_utc(spark)
    return counts(read_table(spark, tables, "star_feed"))
