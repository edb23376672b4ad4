"""The live feed through both streams, over several runs: boards, late rows and alerts."""

import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from startide.schemas import STAR_FEED
from startide.streaming import feed

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_a_board_for_each_closed_hour_and_one_alert_a_day(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="feed-")
    stars = [(i, START + timedelta(minutes=25 * i), f"r/{i % 7 % 4}", "who", START + timedelta(minutes=25 * i + 1)) for i in range(90)]
    late = (900, START, "r/9", "who", START + timedelta(hours=9, minutes=59))
    unnamed = (901, START + timedelta(hours=40), None, "who", START + timedelta(hours=38))  # moves the watermark all the same
    rows = spark.createDataFrame([*stars, late, unnamed], STAR_FEED)
    for low, high in [(0, 5), (5, 45), (45, 46), (46, 90)]:
        since, until = (F.lit(START + timedelta(minutes=25 * i)) for i in (low, high))
        rows.where((F.col("arrived_at") > since) & (F.col("arrived_at") <= until)).write.mode("append").parquet(landing)
        found = feed.run_feed_counts(spark, landing, root, distinct_events=True, board_n=3, hot_stars=15)
    kept = rows.join(found.late_rows(), "event_id", "left_anti")
    want = feed.feed_hourly_counts(kept)
    assert sorted(found.counts().collect()) == sorted(want.collect())
    assert 900 in {r.event_id for r in found.late_rows().collect()} and found.open_windows().count() > 0
    boards = {}
    for r in found.boards().collect():
        boards.setdefault(r.until, []).append((r.repo_name, r.star_count, r["rank"]))
    assert len(boards) == found.closed().select("hour").distinct().count() > 20
    for until in sorted(boards)[::9]:
        at = until.replace(tzinfo=timezone.utc)
        assert sorted(boards[until]) == sorted(map(tuple, feed.sliding_board(want, at, 24, 3).collect()))
    alerts = feed.hot_alerts(found.closed(), 15).select(*feed.ALERTS.fieldNames())
    assert sorted(found.alerts().collect()) == sorted(alerts.collect()) != []
