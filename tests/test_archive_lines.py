"""Which archive lines count as events, and how little of the archives a window reads."""

import pytest
from pyspark.sql import functions as F

from startide.operators import ingest, trending
from startide.plans import ingest_jobs
from startide.plans.defaults import AS_OF
from startide.session import ensure_utc
from startide.sources.tables import read_table

STAR = '{"id":"1","type":"WatchEvent","repo":{"name":"a/x"},"actor":{"login":"u"}}'

# Lines made up for the test; some are damaged on purpose.
LINES = [(STAR, True), (f"  {STAR}\t", True), ("{}", True), ('{"id":"end"}', True),
         ('{"type":"WatchEvent","repo":{"name":"b/y","name":"a/x"}}', True),
         (f"{STAR} junk", False), (STAR * 2, False), (f"{STAR}]", False), (f"{STAR},{STAR}", False), (f"[{STAR}]", False),
         (STAR + ',{"id":"end"}]', False), (STAR + ',{"id":""}]', False),
         ("{bad", False), ("{'type':'WatchEvent'}", False), ("", False), (" ", False), ("null", False), ("7", False),
         ('"text"', False), (STAR[:-2], False), (None, False)]


def test_only_a_whole_object_counts(spark):
    ensure_utc(spark)
    rows = spark.createDataFrame([(1, i, "2025-03-09-7.json.gz", line) for i, (line, _) in enumerate(LINES)],
                                 "fetch_id long, line_no long, archive string, line string")
    parsed = {r.line_no: r for r in ingest.parse_lines(rows).collect()}
    assert [parsed[i].is_object for i in range(len(LINES))] == [good for _, good in LINES]
    assert [i for i, r in parsed.items() if r.repo_name == "a/x"] == [0, 1, 4]


@pytest.mark.parametrize("job", [ingest_jobs.trending_window, ingest_jobs.merge_hourly])
def test_lines_are_cut_before_one_parse(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    parse, = [i for i, line in enumerate(plan.split("\n")) if "from_json" in line]
    semi, = [i for i, line in enumerate(plan.split("\n")) if "LeftSemi" in line]
    assert parse < semi and plan.count("from_json") == 1
    assert "In(archive" in plan.split("PushedFilters")[-1] or any("In(archive" in p for p in plan.split("PushedFilters"))


@pytest.mark.parametrize("job", [trending.trending_history, trending.replay_ingest, trending.store_audit])
def test_only_archives_of_the_period_are_read(spark, sf0001, job):
    ensure_utc(spark)
    tables = [read_table(spark, sf0001, name) for name in ("hour_store", "archive_fetches", "archive_lines")]
    period = () if job is trending.store_audit else ("2025-03-10 00:30:00", AS_OF)
    plan = job(*tables, *period)._jdf.queryExecution().executedPlan().toString()
    scans = [part for part in plan.split("FileScan parquet")[1:] if "line:string" in part.split("\n")[0]]
    assert scans and all("In(archive" in scan.split("\n")[0] for scan in scans)
