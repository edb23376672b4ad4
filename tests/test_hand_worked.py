"""Hand-worked cases on small tables built here: window edges, inclusive thresholds,
ties, both streak modes, both ghost modes and raw line parsing."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from startide.operators import enrich, ingest, trending, trends
from startide.schemas import ARCHIVE_FETCHES, ARCHIVE_LINES, HOURLY, REPO_LOOKUPS

UTC = timezone.utc
AS_OF = "2024-01-15 12:30:00"


def t(day, hour):
    return datetime(2024, 1, day, hour, tzinfo=UTC)


ROWS = [("a/steady", 12, 0, 30), ("a/steady", 12, 23, 20), ("a/steady", 13, 10, 60), ("a/steady", 14, 10, 100),
        ("a/steady", 15, 9, 62), ("b/gap", 8, 0, 50), ("b/gap", 10, 10, 50), ("b/gap", 14, 10, 50),
        ("c/dip", 11, 10, 80), ("c/dip", 12, 10, 80), ("c/dip", 13, 10, 49), ("c/dip", 14, 10, 80),
        ("d/new", 15, 0, 20), ("e/low", 7, 23, 500), ("e/low", 15, 1, 19), ("f/tie", 14, 23, 50)]


@pytest.fixture(scope="module")
def hourly(spark):
    return spark.createDataFrame([(t(d, h), r, c) for r, d, h, c in ROWS], HOURLY)


@pytest.fixture(scope="module")
def lookups(spark):
    at = t(15, 0)
    rows = [(1, "a/steady", at, "found", "2023-06-01T10:00:00Z", 900), (2, "d/new", at, "found", "2024-01-14T22:00:00Z", 20),
            (3, "e/low", at, "found", "not-a-date", 519), (4, "c/dip", at, "not_found", None, None),
            (5, "f/tie", at, "error", None, None), (6, "noslash", at, "invalid", None, None)]
    return spark.createDataFrame(rows, REPO_LOOKUPS)


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_n_on_day_breaks_ties_by_name(hourly):
    got = trends.top_n_on_day(hourly, "2024-01-14", 3).orderBy("rank")
    assert pairs(got, "repo_name", "stars") == [("a/steady", 100), ("c/dip", 80), ("b/gap", 50)]


def test_top_n_on_week_is_seven_days_from_the_date(hourly):
    got = trends.top_n_on_week(hourly, "2024-01-08").orderBy("rank")
    assert pairs(got, "repo_name", "stars") == [("c/dip", 289), ("a/steady", 210), ("b/gap", 150), ("f/tie", 50)]


def test_trending_window_from_store(spark, hourly):
    empty_f = spark.createDataFrame([], ARCHIVE_FETCHES)
    empty_l = spark.createDataFrame([], ARCHIVE_LINES)
    got = trending.trending_window(hourly, empty_f, empty_l, AS_OF).orderBy("rank")
    assert pairs(got, "repo_name", "star_count") == [("a/steady", 62), ("f/tie", 50), ("d/new", 20), ("e/low", 19)]


def test_star_curve_day_and_week(hourly):
    day = trends.star_curve(hourly, "a/steady", "day", until=AS_OF).orderBy("bucket")
    assert pairs(day, "stars", "cum_stars") == [(50, 50), (60, 110), (100, 210), (62, 272)]
    week = trends.star_curve(hourly, "a/steady", "week", until=AS_OF).orderBy("bucket")
    assert [r.bucket.day for r in week.collect()] == [8, 15]
    assert pairs(week, "stars", "cum_stars") == [(210, 210), (62, 272)]


def test_fast_growing_observed_and_calendar(hourly):
    obs = trends.fast_growing(hourly, AS_OF, 3, 50, 14, "observed").orderBy("repo_name")
    assert [(r.repo_name, r.streak_len, r.streak_stars, r.streak_start.day, r.streak_end.day)
            for r in obs.collect()] == [("a/steady", 3, 210, 12, 14), ("b/gap", 3, 150, 8, 14)]
    cal = trends.fast_growing(hourly, AS_OF, 3, 50, 14, "calendar")
    assert pairs(cal, "repo_name", "streak_len", "streak_stars") == [("a/steady", 3, 210)]


def test_hot_days_run_start_skips_missing_days(hourly):
    days = trends.hot_days(hourly, AS_OF, 50, 14).where(F.col("repo_name") == "b/gap").orderBy("day")
    assert [r.run_start.day for r in days.collect()] == [8, 8, 8]
    dip = trends.hot_days(hourly, AS_OF, 50, 14).where(F.col("repo_name") == "c/dip").orderBy("day")
    assert [(r.day.day, r.hot, r.run_start.day if r.run_start else None) for r in dip.collect()] == [
        (11, True, 11), (12, True, 11), (13, False, None), (14, True, 14)]


def test_acceleration_board_arithmetic(hourly):
    got = trends.acceleration_board(hourly, AS_OF).orderBy("rank")
    assert pairs(got, "repo_name", "today_stars", "avg7", "accel") == [("d/new", 20, 0.0, 20.0),
                                                                        ("a/steady", 62, 30.0, 2.0)]


def test_acceleration_matches_published_figures(spark):
    # Today's stars and a seven-day total giving known avg7 and accel values.
    rows = [(t(10, 1), "x/a", 383), (t(9, 1), "x/a", 21), (t(10, 2), "x/b", 117), (t(8, 2), "x/b", 3),
            (t(10, 3), "x/c", 48)]
    got = {r.repo_name: (r.avg7, r.accel) for r in
           trends.acceleration_board(spark.createDataFrame(rows, HOURLY), "2024-01-10 20:00").collect()}
    assert got == {"x/a": (3.0, 95.75), "x/b": (0.42857142857142855, 81.89999999999999), "x/c": (0.0, 48.0)}


def test_threshold_totals_unaligned_bounds(hourly):
    got = dict(pairs(trends.threshold_totals(hourly, AS_OF, 7, 30), "repo_name", "stars"))
    assert got == {"c/dip": 289, "a/steady": 272, "b/gap": 100, "f/tie": 50}


def test_ghosts_default_and_strict(hourly, lookups):
    got = dict(pairs(enrich.ghost_candidates(hourly, lookups, AS_OF), "repo_name", "stars"))
    assert got == {"c/dip": 289, "b/gap": 100, "f/tie": 50}
    strict = pairs(enrich.ghost_candidates(hourly, lookups, AS_OF, strict=True), "repo_name", "stars")
    assert strict == [("c/dip", 289)]


def test_metadata_statuses_and_parsing(spark, lookups):
    names = spark.createDataFrame([(n,) for n in ["a/steady", "d/new", "e/low", "c/dip", "f/tie", "noslash", "b/gap"]],
                                  "repo_name string")
    got = {r.repo_name: (r.status, r.created_at, r.current_star_count)
           for r in enrich.metadata(names, lookups, AS_OF).collect()}
    assert got["a/steady"][0] == "found" and got["a/steady"][2] == 900
    assert got["e/low"] == ("found", None, 519)
    assert got["noslash"] == ("invalid", None, None)
    assert got["b/gap"] == (None, None, None)
    assert got["c/dip"] == ("not_found", None, None)


def test_final_and_retention_boundaries(spark):
    hours = spark.createDataFrame([(t(15, 10),), (t(15, 11),)], "hour timestamp")
    assert [r.f for r in hours.select(ingest.is_final(AS_OF).alias("f")).orderBy("hour").collect()] == [True, False]
    old = spark.createDataFrame([(datetime(2024, 1, 1, 12, 30, tzinfo=UTC), "k/a", 1),
                                 (datetime(2024, 1, 1, 12, 0, tzinfo=UTC), "k/b", 1)], HOURLY)
    assert [r.hour.minute for r in trends.expired_hours(old, AS_OF, keep_days=14).collect()] == [0]


def test_raw_lines_parse_like_the_archive_rules(spark):
    # Lines made up for the test, one per rule: copies count, names are case-sensitive,
    # the archive's hour wins over created_at, and malformed lines are dropped.
    lines = ['{"type":"WatchEvent","repo":{"name":"a/x"}}', '{"type":"WatchEvent","repo":{"name":"a/x"}}',
             '{"type":"WatchEvent","repo":{"name":"A/x"}}',
             '{"type":"WatchEvent","repo":{"name":"b/y"},"created_at":"2020-01-01T00:00:00Z"}',
             '{"type":"PushEvent","repo":{"name":"a/x"}}', '{"type":"WatchEvent","repo":{"name":""}}',
             '{"type":"WatchEvent"}', '{"type":"WatchEvent","repo":null}',
             '[{"type":"WatchEvent","repo":{"name":"a/x"}}]', "{'type':'WatchEvent','repo':{'name':'a/x'}}",
             '{bad', '', '{"type":"watchevent","repo":{"name":"a/x"}}', '{"type":"WatchEvent","repo":{"name":7}}']
    df = spark.createDataFrame([(1, i, "2024-01-15-5.json.gz", s) for i, s in enumerate(lines)], ARCHIVE_LINES)
    parsed = ingest.parse_lines(df)
    counts = {r.repo_name: (r.hour.hour, r["count"]) for r in ingest.hourly_counts(parsed).collect()}
    assert counts == {"a/x": (5, 2), "A/x": (5, 1), "b/y": (5, 1)}
    reasons = sorted(r.reason for r in ingest.quarantine_lines(parsed).collect())
    assert reasons == ["malformed"] * 4 + ["no_repo_name"] * 4


def test_archive_outcomes_cover_every_failure(spark):
    at = datetime(2024, 1, 15, 7, tzinfo=UTC)
    rows = [(1, "a.json.gz", t(15, 5), at, 200, None, 10, True), (2, "a.json.gz", t(15, 5), t(15, 8), 200, None, 10, True),
            (3, "b.json.gz", t(15, 6), at, 200, None, 5, False), (4, "c.json.gz", t(15, 7), at, 404, "nf", None, None),
            (5, "d.json.gz", t(15, 8), at, None, "timeout", None, None), (6, "d.json.gz", t(15, 8), at, 404, "nf", None, None)]
    got = {r.archive: (r.status, r.fetch_id, r.attempts)
           for r in ingest.archive_outcomes(spark.createDataFrame(rows, ARCHIVE_FETCHES)).collect()}
    assert got == {"a.json.gz": ("ok", 2, 2), "b.json.gz": ("damaged", None, 1),
                   "c.json.gz": ("not_found", None, 1), "d.json.gz": ("error", None, 2)}
