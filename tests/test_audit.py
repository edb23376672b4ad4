"""Recounting stored hours from their archives."""

from collections import Counter

from startide.plans import archive_jobs, ingest_jobs
from startide.sources.tables import read_table


def test_audit_lists_exactly_the_differing_counts(spark, sf0001):
    stored = {(r.hour, r.repo_name): r["count"] for r in read_table(spark, sf0001, "hour_store").collect()}
    recount = {(r.hour, r.repo_name): r["count"] for r in archive_jobs.hourly_counts(spark, sf0001).collect()}
    usable = {r.hour for r in archive_jobs.archive_fetch(spark, sf0001).where("status = 'ok'").collect()}
    hours = usable & {h for h, _ in stored}
    want = {k: (stored.get(k, 0), recount.get(k, 0)) for k in stored.keys() | recount.keys() if k[0] in hours}
    got = ingest_jobs.store_audit(spark, sf0001).collect()
    assert {(r.hour, r.repo_name): (r.stored_count, r.archive_count) for r in got} == {k: v for k, v in want.items() if v[0] != v[1]}
    assert max(Counter((r.hour, r.repo_name) for r in got).values(), default=1) == 1
