"""Positions on large boards, and snapshots that read back as written."""

from datetime import date

from pyspark.sql import functions as F

from startide.functions.time import to_utc
from startide.operators import boards, trending, trends
from startide.plans import ingest_jobs, report_jobs
from startide.plans.defaults import AS_OF
from startide.session import fresh_dir
from startide.sources import store
from startide.sources.tables import read_table


def test_positions_are_complete_on_large_boards(spark):
    rows = spark.range(20_000).select((F.col("id") % 97).alias("score"), F.concat(F.lit("r"), "id").alias("name"), F.rand(1).alias("x"))
    got = trends.positions(rows, [F.col("score").desc(), F.col("name").asc()]).toPandas().sort_values("position")
    assert got["position"].tolist() == list(range(1, 20_001))
    assert got["name"].tolist() == got.sort_values(["score", "name"], ascending=[False, True])["name"].tolist()


def test_names_keep_their_spaces(spark):
    rows = [(" a/x", 1), ("b/y \t", 2), ('c/"z"', 3), ("d,e\nf", 4)]
    df = spark.createDataFrame(rows, "repo_name string, stars long")
    root = fresh_dir(spark, "snapshots")
    store.write_snapshot(df, root, "board", "2025-03-10")
    back = store.read_snapshots(spark, root, "board", df.schema).collect()
    assert sorted((r.repo_name, r.stars) for r in back) == sorted(rows) and {r.report_date for r in back} == {date(2025, 3, 10)}


def test_boards_keep_their_own_columns(spark, sf001):
    root = fresh_dir(spark, "boards")
    found = report_jobs.daily_boards(spark, sf001, out=root).toPandas()
    columns = {b: spark.read.option("header", True).csv(f"{root}/{b}/report_date=2025-03-10").columns for b in
               ("yesterday_top", "acceleration", "fast_growing", "ghosts")}
    assert all("position" not in c for c in columns.values()) and "rank" in columns["yesterday_top"]
    for _, board in found.groupby("board"):
        assert sorted(board["position"]) == list(range(1, len(board) + 1))


def test_report_holds_the_trending_names(spark, sf001):
    want = {(r.repo_name, r.star_count) for r in ingest_jobs.trending_window(spark, sf001).collect()}
    report = report_jobs.trending_report(spark, sf001).select("repo_name", "star_count").collect()
    assert {tuple(r) for r in report} == want


def test_latest_snapshot_is_what_its_run_could_see(spark, sf001):
    hourly, fetches, lines = (read_table(spark, sf001, t) for t in ("hour_store", "archive_fetches", "archive_lines"))
    seen = boards.as_seen_at(hourly, AS_OF), fetches.where(F.col("attempted_at") <= F.lit(to_utc(AS_OF))), lines
    want = {(r.repo_name, r.star_count) for r in trending.trending_window(*seen, AS_OF).collect()}
    latest = report_jobs.latest_snapshot(spark, sf001, days=2).collect()
    assert {(r.repo_name, r.star_count) for r in latest} == want and {r.report_date for r in latest} == {date(2025, 3, 10)}


def test_increment_adds_the_written_hours_and_expires_old_ones(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/hour_store.parquet").select("hour", "repo_name", "count")
    written, old = ingest_jobs.hourly_write(spark, sf001), ingest_jobs.hourly_retention(spark, sf001)
    want = stored.join(old.select("hour"), "hour", "left_anti").union(written.select(stored.columns))
    got = ingest_jobs.ingest_increment(spark, sf001)
    assert written.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
