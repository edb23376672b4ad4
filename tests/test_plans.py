"""Physical plans: filters reach the scan, top-k is bounded, analytics stay in the JVM."""

import pytest

from startide.plans import archive_jobs, ingest_jobs, trend_jobs
from startide.session import fresh_dir
from startide.sources import store
from startide.sources.tables import read_table
from startide.operators import trends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_parquet_scan(spark, sf001):
    p = plan(trend_jobs.top_n_on_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(hour), GreaterThanOrEqual(hour," in p
    assert "ReadSchema: struct<hour:timestamp,repo_name:string,count:bigint>" in p


def test_partitioned_store_prunes_days(spark, sf001):
    path = fresh_dir(spark, "plan-store")
    store.seed_store(read_table(spark, sf001, "hour_store"), path)
    df = trends.top_n_on_day(store.read_store(spark, path), "2025-03-09", 10)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(day" in p


def test_top_k_has_no_global_sort(spark, sf001):
    p = plan(ingest_jobs.trending_window(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_per_bucket_top_k_limits_before_exchange(spark, sf001):
    df = trend_jobs.daily_leaderboards(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


@pytest.mark.parametrize("job", [trend_jobs.acceleration_board, trend_jobs.fast_growing,
                                 trend_jobs.star_curves_all, archive_jobs.hourly_counts,
                                 ingest_jobs.trending_window])
def test_analytics_have_no_python_stage(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p and "MapInPandas" not in p
