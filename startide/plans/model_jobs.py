"""Approximate boards, quantiles, forecasts and the ghost-risk model."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from startide.operators import approx, models, trending, trends
from startide.plans.defaults import AS_OF, HOURS_BACK, TRENDING_N
from startide.session import ensure_utc, work_root
from startide.sources.tables import read_table


def _t(spark, tables, name):
    ensure_utc(spark)
    return read_table(spark, tables, name)


def approx_trending(spark, tables, as_of=AS_OF, hours_back=HOURS_BACK, n=TRENDING_N):
    """The trending window ranked from count-min estimates instead of exact per-name totals."""
    work_root(spark)
    merged = trending.merge_hourly(_t(spark, tables, "hour_store"), _t(spark, tables, "archive_fetches"),
                                   _t(spark, tables, "archive_lines"), as_of, hours_back).checkpoint(eager=True)
    return approx.approx_top(merged.select("repo_name", "count"), n)


def star_quantiles(spark, tables, as_of=AS_OF, lookback_days=14):
    """Quantiles of daily stars per repository-day over the streak window."""
    days = trends.hot_days(_t(spark, tables, "hour_store"), as_of, 50, lookback_days)
    return approx.quantiles(days, "daily_stars")


def star_forecast(spark, tables, as_of=AS_OF, n=100):
    """Tomorrow's expected stars per repository, best first."""
    return models.star_forecast(_t(spark, tables, "hour_store"), as_of, n=n)


def ghost_risk_model(spark, tables, as_of=AS_OF):
    """The trending repositories scored for the chance that they vanish."""
    hourly, lookups = _t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups")
    model = models.fit_ghost_model(hourly, lookups, as_of)
    ranked = trending.trending_window(hourly, _t(spark, tables, "archive_fetches"),
                                      _t(spark, tables, "archive_lines"), as_of)
    # Every trending row stays; names without stored history get no score.
    scored = ranked.join(models.ghost_risk(model, hourly, ranked, as_of).select("repo_name", "ghost_risk"),
                         "repo_name", "left")
    # At most the trending list's n rows: ranking them in one window is bounded.
    order = Window.orderBy(F.col("ghost_risk").desc(), F.col("repo_name").asc())
    return scored.select("repo_name", "star_count", "ghost_risk", F.row_number().over(order).alias("risk_rank"))
