"""The hourly ingest and the trending window, with the store on shared storage.

The store jobs copy the hours of ``hour_store`` that a run can change, which are those of
its window and the expired ones, into a fresh store folder under the session's work folder.
They run the ingest there and return that store as read back, with the other hours as they are.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.functions.time import collect_times, floor_hour, monday, to_utc
from startide.operators import ingest, trending
from startide.operators.trends import expired_hours
from startide.plans.defaults import ARCHIVE_START, AS_OF, HOURS_BACK, KEEP_DAYS, TRENDING_N
from startide.session import ensure_utc, fresh_dir
from startide.sources import store
from startide.sources.tables import read_table


def _inputs(spark: SparkSession, tables: str):
    ensure_utc(spark)
    return (read_table(spark, tables, "hour_store"), read_table(spark, tables, "archive_fetches"),
            read_table(spark, tables, "archive_lines"))


def missing_hours(spark, tables, as_of=AS_OF, hours_back=HOURS_BACK):
    """The last day's hours: stored, or still to fetch."""
    ensure_utc(spark)
    return trending.missing_hours(read_table(spark, tables, "hour_store"), as_of, hours_back)


def merge_hourly(spark, tables, as_of=AS_OF, hours_back=HOURS_BACK):
    """Hourly counts of the trending window from the store or the archives."""
    return trending.merge_hourly(*_inputs(spark, tables), as_of, hours_back)


def trending_window(spark, tables, as_of=AS_OF, hours_back=HOURS_BACK, n=TRENDING_N):
    """Top repositories of the last complete day of hours."""
    return trending.trending_window(*_inputs(spark, tables), as_of, hours_back, n)


def fetch_gap_report(spark, tables, as_of=AS_OF, since=ARCHIVE_START):
    """Hour-by-hour ingest state across the archive period."""
    ensure_utc(spark)
    return trending.fetch_gap_report(read_table(spark, tables, "hour_store"),
                                     read_table(spark, tables, "archive_fetches"), as_of, since)


def store_audit(spark, tables):
    """Stored counts that a recount of the archives does not confirm."""
    return trending.store_audit(*_inputs(spark, tables))


def store_repair(spark, tables):
    """The store after its wrong hours were replaced by recounts of their archives.

    The store is a copy of the hours that have a usable archive; only those can change.
    """
    hourly, fetches, lines = _inputs(spark, tables)
    open_ = F.col("hour").isin(collect_times(ingest.usable_bodies(fetches), "hour"))
    path = fresh_dir(spark, "hour-store")
    store.seed_store(hourly.where(open_), path)
    repair_store(spark, path, fetches, lines)
    return hourly.where(~open_).select("hour", "repo_name", "count").union(_read_back(spark, path))


def repair_store(spark: SparkSession, store_path: str, fetches: DataFrame, lines: DataFrame) -> list:
    """Replace the hours of a store that differ from their archives; return them. A second run finds none."""
    current = store.read_store(spark, store_path)
    return store.replace_hours(trending.corrected_hours(current, fetches, lines), store_path)


def ingest_run(spark: SparkSession, store_path: str, fetches: DataFrame, lines: DataFrame, as_of,
               hours_back: int = HOURS_BACK, keep_days: int = KEEP_DAYS) -> dict:
    """One hourly run against a store folder: write new final hours, then expire old ones.

    The list of stored hours is materialised before anything is written, so the write
    never reads the partitions it replaces. Returns what the run did.
    """
    current = store.read_store(spark, store_path)
    lo, hi = trending.window_hours(as_of, hours_back)
    have = collect_times(trending.stored_hours(current, lo, hi), "hour")
    have_df = spark.createDataFrame([(h,) for h in have], "hour timestamp")
    fresh = (trending.fresh_counts(fetches, lines, lo, hi).where(ingest.is_final(as_of))
             .join(F.broadcast(have_df), "hour", "left_anti"))
    fresh = fresh.checkpoint(eager=True)
    written = collect_times(fresh.select("hour").distinct(), "hour")
    if written:
        store.write_hours(fresh, store_path)
    # New hours are never old enough to expire, so the listing taken before the write serves.
    old = collect_times(expired_hours(current, as_of, keep_days), "hour")
    removed = store.drop_hours(spark, store_path, old)
    # One outcome per wanted hour (at most hours_back rows): a failed archive is recorded, not raised.
    wanted = ingest.hour_spine(spark, as_of, hours_back)
    outcomes = ingest.archive_outcomes(fetches, as_of).select("archive", "status")
    status = wanted.join(outcomes, "archive", "left").select(
        "hour", "archive", F.coalesce("status", F.lit("never")).alias("status")).checkpoint(eager=True)
    store.write_fetch_status(status, store_path, to_utc(as_of))
    fetch_status = {r.archive: r.status for r in status.collect()}
    return {"written_hours": sorted(written), "expired_hours": sorted(old), "removed": removed,
            "fetch_status": fetch_status}


def _after_run(spark: SparkSession, tables: str, as_of, hours_back: int, keep_days: int) -> DataFrame:
    """All stored rows after one run on the hours that it can change."""
    hourly, fetches, lines = _inputs(spark, tables)
    lo, hi = trending.window_hours(as_of, hours_back)
    expired = F.col("hour") < F.lit(to_utc(as_of) - timedelta(days=keep_days))
    open_ = expired | ((F.col("hour") >= F.lit(lo)) & (F.col("hour") < F.lit(hi)))
    path = fresh_dir(spark, "hour-store")
    store.seed_store(hourly.where(open_), path)
    ingest_run(spark, path, fetches, lines, as_of, hours_back, keep_days)
    return hourly.where(~open_).select("hour", "repo_name", "count").union(_read_back(spark, path))


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return store.read_store(spark, path).select("hour", "repo_name", "count")


def hourly_write(spark, tables, as_of=AS_OF, hours_back=HOURS_BACK):
    """New final hours of the window, not stored yet: written by hour, and read back."""
    rows = trending.rows_to_store(*_inputs(spark, tables), as_of, hours_back)
    path = fresh_dir(spark, "new-hours")
    store.write_hours(rows, path)
    return _read_back(spark, path)


def ingest_increment(spark, tables, as_of=AS_OF, hours_back=HOURS_BACK, keep_days=KEEP_DAYS):
    """The store after one hourly run."""
    return _after_run(spark, tables, as_of, hours_back, keep_days)


def ingest_backfill(spark, tables, as_of=AS_OF, since=ARCHIVE_START, keep_days=KEEP_DAYS):
    """The store after a cold backfill of every archive hour since ``since``."""
    hours_back = int((floor_hour(as_of) - floor_hour(since)) / timedelta(hours=1))
    return _after_run(spark, tables, as_of, hours_back, keep_days)


def ingest_replay(spark, tables, first_run="2025-03-08 00:30:00", last_run=AS_OF,
                  hours_back=HOURS_BACK, keep_days=KEEP_DAYS):
    """The store after every hourly run of a period, computed in one job."""
    return trending.replay_ingest(*_inputs(spark, tables), first_run, last_run, hours_back, keep_days)


def trending_history(spark, tables, first_run="2025-03-09 00:30:00", last_run=AS_OF,
                     hours_back=HOURS_BACK, n=100, out=None):
    """The hourly leaderboard of every run, written partitioned by run day and read back."""
    hist = trending.trending_history(*_inputs(spark, tables), first_run, last_run, hours_back, n)
    target = out or fresh_dir(spark, "trending-history")
    (hist.withColumn("run_day", F.to_date("run_at")).repartition("run_day")
     .write.mode("overwrite").partitionBy("run_day").parquet(target))
    return spark.read.parquet(target).select("run_at", "rank", "repo_name", "stars")


def hourly_retention(spark, tables, as_of=AS_OF, keep_days=KEEP_DAYS):
    """Expired hours of the store with their row counts, removed from a store copy.

    The list is checkpointed before the partitions are removed, so it still reads back
    after the removal.
    """
    path = fresh_dir(spark, "hour-store")
    hourly = _inputs(spark, tables)[0]
    store.seed_store(hourly.where(F.col("hour") < F.lit(to_utc(as_of) - timedelta(days=keep_days))), path)
    old = expired_hours(store.read_store(spark, path), as_of, keep_days).checkpoint(eager=True)
    store.drop_hours(spark, path, collect_times(old, "hour"))
    return old


def import_hour_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take a flat store over into one partitioned by day and hour, and read that back; a rerun replaces the same hours."""
    ensure_utc(spark)
    path = out or fresh_dir(spark, "imported-hours")
    store.write_hours(store.read_hour_files(spark, folder), path)
    return _read_back(spark, path)


def compact_weeks(spark, tables, as_of=AS_OF, min_age_days=7):
    """Merge a store's weeks that ended ``min_age_days`` ago into weekly files; hours, rows and stars of each.

    The store is a copy of the hours that this concerns.
    """
    until = monday(to_utc(as_of) - timedelta(days=min_age_days))
    path = fresh_dir(spark, "hour-store")
    store.seed_store(_inputs(spark, tables)[0].where(F.col("hour") < F.lit(until)), path)
    store.merge_weeks(spark, path, until)
    store.drop_merged_hours(spark, path)
    return store.read_weeks(spark, path).groupBy(F.col("week").cast("timestamp").alias("week")).agg(
        F.count_distinct("hour").alias("hours"), F.count("*").alias("row_count"), F.sum("count").alias("stars"))


def first_week_stars(spark, tables):
    """How fast each repository took off, asked in SQL of the view over a store."""
    path = fresh_dir(spark, "hour-store")
    store.seed_store(_inputs(spark, tables)[0], path)
    store.register_view(spark, path, "stored_hours")
    return spark.sql("""
        WITH daily AS (SELECT repo_name, hour, count, min(hour) OVER (PARTITION BY repo_name) AS first_hour FROM stored_hours)
        SELECT repo_name, first_hour, sum(count) FILTER (WHERE hour < first_hour + INTERVAL 7 DAYS) AS week_stars, sum(count) AS stars
        FROM daily GROUP BY repo_name, first_hour""")
