"""Merging stored hours into weeks: every hour is read once, wherever the job stops."""

import os
import tempfile
from datetime import date, datetime, timedelta, timezone

from startide.plans import ingest_jobs
from startide.sources import store

START = datetime(2024, 1, 3, tzinfo=timezone.utc)  # a Wednesday


def hours_store(spark, days=20):
    path = tempfile.mkdtemp(prefix="hours-") + "/store"
    rows = [(START + timedelta(hours=7 * i), name, i + 1) for i in range(days * 24 // 7) for name in ("a/x", "A/x")]
    store.seed_store(spark.createDataFrame(rows, store.HOURLY), path)
    return path


def rows_of(spark, path):
    return sorted(map(tuple, store.read_store(spark, path).select("hour", "repo_name", "count", "day", "hr").collect()))


def folders(path):
    return sum(f.startswith("hr=") for _, names, _ in os.walk(path) for f in names)


def test_every_hour_is_read_once_at_each_step(spark):
    path = hours_store(spark)
    before, many, until = rows_of(spark, path), folders(path), datetime(2024, 1, 17)
    assert store.merge_weeks(spark, path, until) == [date(2024, 1, 1), date(2024, 1, 8)]
    # The job stops here: both forms are on disk, and a late hour of a merged week arrives.
    assert rows_of(spark, path) == before and folders(path) == many
    late = spark.createDataFrame([(START + timedelta(hours=1), "late/x", 5)], store.HOURLY)
    store.write_hours(late, path)
    before = sorted(before + [(datetime(2024, 1, 3, 1), "late/x", 5, date(2024, 1, 3), 1)])
    assert rows_of(spark, path) == before
    # Half of the old folders are gone when it stops again.
    store._drop_folders(spark, path, [START + timedelta(hours=7 * i) for i in range(10)])
    assert rows_of(spark, path) == before
    assert store.merge_weeks(spark, path, until) == []
    store.MADE.remove(path)  # as for a run that didn't create the store
    assert store.drop_merged_hours(spark, path) == [] and rows_of(spark, path) == before and store.replaced_hours(spark, path)
    store.MADE.add(path)
    assert store.drop_merged_hours(spark, path)
    assert rows_of(spark, path) == before and folders(path) < many / 2
    assert store.merge_weeks(spark, path, until) == [] and store.drop_merged_hours(spark, path) == []
    assert rows_of(spark, path) == before


def test_a_merged_week_expires_whole(spark):
    path = hours_store(spark)
    store.merge_weeks(spark, path, datetime(2024, 1, 17))
    store.drop_merged_hours(spark, path)
    store.drop_hours(spark, path, [datetime(2024, 1, 8, 3, tzinfo=timezone.utc)])
    assert min(r[0] for r in rows_of(spark, path)) >= datetime(2024, 1, 8)


def test_sql_on_the_view_agrees_and_sees_new_hours_when_refreshed(spark):
    path = hours_store(spark, days=2)
    rows = store.register_view(spark, path, "starred")
    ask = "SELECT repo_name, sum(count) AS stars FROM starred WHERE hour >= '2024-01-04' GROUP BY 1"
    want = rows.where("hour >= '2024-01-04'").groupBy("repo_name").sum("count")
    assert sorted(spark.sql(ask).collect()) == sorted(want.collect()) != []
    store.write_hours(spark.createDataFrame([(START + timedelta(days=9), "new/x", 5)], store.HOURLY), path)
    store.register_view(spark, path, "starred")
    assert ("new/x", 5) in set(map(tuple, spark.sql(ask).collect()))


def test_large_boards_are_written_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="boards-")
    board = spark.range(0, 5000, 1, 8).selectExpr("concat('r/', id) AS repo_name", "id AS stars")
    target = store.write_snapshot(board, root, "hot", "2024-01-01", files=4)
    assert sum(f.endswith(".csv") for f in os.listdir(target)) == 4
    back = store.read_snapshots(spark, root, "hot", board.schema).drop("report_date")
    assert sorted(back.collect()) == sorted(board.collect())


def test_jobs_on_the_sample_store(spark, sf0001):
    assert ingest_jobs.compact_weeks(spark, sf0001).count() > 3
