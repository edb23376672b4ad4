"""The daily report, its replay, the hourly trending report and snapshot publishing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startide.functions.time import floor_day, to_utc
from startide.operators import boards as boards_op
from startide.operators import enrich, trending
from startide.plans import ingest_jobs
from startide.plans.defaults import AS_OF, HOURS_BACK, SUMMARY_TOP_N, TRENDING_N
from startide.session import ensure_utc, fresh_dir
from startide.sources import store
from startide.sources.tables import read_table

TRENDING_REPORT = T.StructType([
    T.StructField("repo_name", T.StringType()),
    T.StructField("star_count", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("current_star_count", T.LongType()),
    T.StructField("ai_summary", T.StringType()),
])

ROWS_PER_FILE = 1_000_000


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables, name)


def daily_boards(spark, tables, as_of=AS_OF, out=None):
    """The four boards of the report date, each saved as its own dated CSV snapshot."""
    parts = boards_op.boards(_t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups"), as_of)
    parts = {k: v.checkpoint(eager=True) for k, v in parts.items()}
    root = out or fresh_dir(spark, "daily-boards")
    report_date = floor_day(as_of).date().isoformat()
    for name, df in parts.items():
        # Some boards have no limit: the larger, the more tasks write them, in order.
        store.write_snapshot(df.drop("position"), root, name, report_date, 1 + df.count() // ROWS_PER_FILE)
    return boards_op.combined(parts)


def report_digest(spark, tables, as_of=AS_OF):
    """The first ten rows of each board for the daily report."""
    parts = boards_op.boards(_t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups"), as_of, limit=10)
    return boards_op.digest(boards_op.combined(parts))


def boards_replay(spark, tables, first_date="2025-02-15", last_date="2025-03-10", at="21:30:00", out=None):
    """The daily boards of every report date, as each day's run would have seen the store."""
    hours, minutes, seconds = map(int, at.split(":"))
    rows = boards_op.replay(_t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups"), first_date, last_date,
                            timedelta(hours=hours, minutes=minutes, seconds=seconds))
    target = out or fresh_dir(spark, "boards-replay")
    rows.write.mode("overwrite").partitionBy("report_date").parquet(target)
    return (spark.read.parquet(target)
            .select(F.col("report_date").cast("date").alias("report_date"), "board", "position",
                    "repo_name", "score", "stars"))


def acceleration_backtest(spark, tables, first_date="2025-02-15", last_date="2025-03-08", as_of=AS_OF):
    """How well past acceleration boards foresaw the next day's leaders."""
    return boards_op.acceleration_backtest(_t(spark, tables, "hour_store"), first_date, last_date, to_utc(as_of) - floor_day(as_of))


def trending_rows(hourly, fetches, lines, lookups, chain, replies, as_of,
                  hours_back=HOURS_BACK, n=TRENDING_N, summary_top_n=SUMMARY_TOP_N) -> DataFrame:
    """Trending list with metadata and summaries, newest repositories first."""
    ranked = trending.trending_window(hourly, fetches, lines, as_of, hours_back, n).checkpoint(eager=True)
    enriched = enrich.enrich_repos(ranked.select("repo_name", "star_count"), lookups, as_of)
    cands = enrich.summary_candidates(ranked, lookups, as_of, summary_top_n)
    summaries = enrich.summarize_from_replies(cands, chain, replies).select("repo_name", "ai_summary")
    rows = enriched.join(summaries, "repo_name", "left").select(*TRENDING_REPORT.fieldNames())
    return enrich.newest_first(rows)


def trending_report(spark, tables, as_of=AS_OF, out=None):
    """Run the hourly ingest, then publish the trending report as a dated snapshot."""
    fetches, lines = _t(spark, tables, "archive_fetches"), _t(spark, tables, "archive_lines")
    hourly = ingest_jobs.ingest_increment(spark, tables, as_of)
    rows = trending_rows(hourly, fetches, lines, _t(spark, tables, "repo_lookups"),
                         _t(spark, tables, "model_chain"), _t(spark, tables, "model_replies"), as_of)
    rows = rows.checkpoint(eager=True)
    if not rows.isEmpty():
        store.write_snapshot(rows, out or fresh_dir(spark, "trending"), "trending",
                             floor_day(as_of).date().isoformat())
    return rows


def latest_snapshot(spark, tables, as_of=AS_OF, days=3, out=None):
    """Publish trending snapshots for the last ``days`` report dates, then pick the newest."""
    root = out or fresh_dir(spark, "trending")
    hourly, fetches, lines = (_t(spark, tables, "hour_store"), _t(spark, tables, "archive_fetches"),
                              _t(spark, tables, "archive_lines"))
    lookups, chain, replies = (_t(spark, tables, "repo_lookups"), _t(spark, tables, "model_chain"),
                               _t(spark, tables, "model_replies"))
    for back in range(days - 1, -1, -1):
        clock = to_utc(as_of) - timedelta(days=back)
        rows = trending_rows(boards_op.as_seen_at(hourly, clock), fetches.where(
            F.col("attempted_at") <= F.lit(clock)), lines, lookups, chain, replies, clock)
        if not rows.isEmpty():
            store.write_snapshot(rows, root, "trending", floor_day(clock).date().isoformat())
    return store.latest_snapshot(store.read_snapshots(spark, root, "trending", TRENDING_REPORT))
