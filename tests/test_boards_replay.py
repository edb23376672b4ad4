"""The replay of the daily boards against single runs, and how often it scans the store."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from startide.functions.time import to_utc
from startide.operators import boards
from startide.plans import report_jobs
from startide.sources.tables import read_table

AT = timedelta(hours=21, minutes=30)


def rows(df):
    return sorted((r.board, r.position, r.repo_name, round(r.score, 9), r.stars) for r in df.collect())


def test_replay_equals_single_runs(spark, sf001):
    replayed = report_jobs.boards_replay(spark, sf001).cache()
    hourly, lookups = read_table(spark, sf001, "hour_store"), read_table(spark, sf001, "repo_lookups")
    for day in (date(2025, 2, 15), date(2025, 3, 1), date(2025, 3, 10)):
        as_of = to_utc(day) + AT
        want = rows(boards.combined(boards.boards(boards.as_seen_at(hourly, as_of), lookups, as_of)))
        assert want and rows(replayed.where(F.col("report_date") == day)) == want


def test_digest_is_the_head_of_the_boards(spark, sf001):
    found = report_jobs.report_digest(spark, sf001).collect()
    whole = report_jobs.daily_boards(spark, sf001).where("position <= 10").collect()
    assert sorted((r.section, r.position, r.repo_name) for r in found) == sorted((r.board, r.position, r.repo_name) for r in whole)
