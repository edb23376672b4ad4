"""The one-job replays equal running the hourly jobs one after another."""

from datetime import timedelta

from pyspark.sql import functions as F

from startide.functions.time import to_utc
from startide.operators import trending
from startide.plans import ingest_jobs
from startide.session import fresh_dir
from startide.sources import store
from startide.sources.tables import read_table


def _tables(spark, root):
    return (read_table(spark, root, "hour_store"), read_table(spark, root, "archive_fetches"),
            read_table(spark, root, "archive_lines"))


def test_replay_equals_sequential_runs(spark, sf0001):
    hourly, fetches, lines = _tables(spark, sf0001)
    first, last = to_utc("2025-03-10 13:30:00"), to_utc("2025-03-10 21:30:00")
    path = fresh_dir(spark, "replay-store")
    store.seed_store(hourly, path)
    t = first
    while t <= last:
        seen = fetches.where(F.col("attempted_at") <= F.lit(t))
        ingest_jobs.ingest_run(spark, path, seen, lines, t)
        t += timedelta(hours=1)
    sequential = store.read_store(spark, path).select("hour", "repo_name", "count")
    replay = trending.replay_ingest(hourly, fetches, lines, first, last)
    assert sequential.exceptAll(replay).count() == 0
    assert replay.exceptAll(sequential).count() == 0


def test_history_equals_each_run_of_the_window(spark, sf0001):
    hourly, fetches, lines = _tables(spark, sf0001)
    first, last = "2025-03-10 17:30:00", "2025-03-10 21:30:00"
    hist = trending.trending_history(hourly, fetches, lines, first, last, 24, 100).cache()
    t = to_utc(first)
    while t <= to_utc(last):
        one = trending.trending_window(hourly, fetches.where(F.col("attempted_at") <= F.lit(t)), lines, t, 24, 100)
        got = hist.where(F.col("run_at") == F.lit(t)).select("repo_name", F.col("stars").alias("star_count"), "rank")
        assert got.exceptAll(one).count() == 0 and one.exceptAll(got).count() == 0
        t += timedelta(hours=1)


def test_run_records_a_fetch_status_per_wanted_hour(spark, sf0001):
    hourly, fetches, lines = _tables(spark, sf0001)
    path = fresh_dir(spark, "status-store")
    store.seed_store(hourly, path)
    done = ingest_jobs.ingest_run(spark, path, fetches, lines, "2025-03-10 21:30:00")
    assert len(done["fetch_status"]) == 24
    assert set(done["fetch_status"].values()) <= {"ok", "damaged", "not_found", "error", "never"}
    again = ingest_jobs.ingest_run(spark, path, fetches, lines, "2025-03-10 21:30:00")
    assert again["written_hours"] == [] and again["expired_hours"] == []
