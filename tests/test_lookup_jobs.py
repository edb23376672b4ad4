"""Which names are due for a lookup, and what became of past ghosts."""

import tempfile
from collections import Counter
from datetime import datetime, timedelta

from startide.operators import enrich
from startide.plans import enrich_jobs
from startide.sources.tables import read_table


def test_due_names_and_appended_outcomes(spark, sf0001):
    def client(name):  # made up: one lookup fails, the others find something or nothing
        if name == first:
            raise OSError("no answer")
        return None if len(name) % 2 else ("2020-01-01T00:00:00Z", 5)

    due = {r.repo_name: r.last_answered_at for r in enrich_jobs.refresh_lookups(spark, sf0001).collect()}
    first = min(due)
    assert due and all("/" in name for name in due)
    out = tempfile.mkdtemp(prefix="lookups-") + "/lookups"
    assert enrich_jobs.refresh_lookups(spark, sf0001, client, out).count() == len(due)
    added = spark.read.parquet(out).collect()
    assert Counter(r.repo_name for r in added) == Counter(due.keys())
    # Only the failed name is due again, it is asked again, and then nothing is left.
    assert [r.repo_name for r in enrich_jobs.refresh_lookups(spark, sf0001, client, out).collect()] == [first]
    assert enrich_jobs.refresh_lookups(spark, sf0001, lambda name: None, out).count() == 1
    assert enrich_jobs.refresh_lookups(spark, sf0001, client, out).count() == 0
    assert len({r.lookup_id for r in spark.read.parquet(out).collect()}) == len(due) + 2


def test_ghost_outcomes_equal_a_count_by_date(spark, sf001):
    hourly = [(r.hour, r.repo_name, r["count"]) for r in read_table(spark, sf001, "hour_store").collect()]
    lookups = {}
    for r in read_table(spark, sf001, "repo_lookups").collect():
        lookups.setdefault(r.repo_name, set()).add((r.looked_up_at, r.lookup_id, r.status, r.created_at))
    got = {r.report_date: tuple(r)[1:] for r in enrich_jobs.ghost_outcomes(spark, sf001).collect()}
    assert len(got) == 23
    for date, counts in got.items():
        clock = datetime(date.year, date.month, date.day, 21, 30)
        stars = Counter()
        for hour, name, n in hourly:
            if clock - timedelta(days=7) <= hour < clock.replace(minute=0):
                stars[name] += n
        want = [0, 0, 0, 0]
        for name in (name for name, n in stars.items() if n >= 30):
            calls = lookups.get(name, set()) if "/" in name else set()
            last = max((c for c in calls if c[0] <= clock), default=(None,) * 4, key=lambda c: c[:2])
            if last[3] is None:
                later = [c for c in calls if c[0] > clock and c[0] <= datetime(2025, 3, 10, 21, 30)]
                found = any(c[3] is not None for c in later)
                checked = found or any(c[2] == "not_found" for c in later)
                want = [a + b for a, b in zip(want, (1, checked, found, found and last[2] == "error"))]
        assert counts == tuple(want), date


def test_asking_the_models_gives_the_recorded_summaries(spark, sf001):
    """The service made up here answers each call as the table of past calls does."""
    names = [r.repo_name for r in enrich_jobs.summary_candidates(spark, sf001).collect()]
    replies = {}
    for r in read_table(spark, sf001, "model_replies").orderBy("requested_at", "reply_id").collect():
        if r.reply is not None and r.repo_name in names:
            replies.setdefault((r.model, r.repo_name), r.reply)
    asked = spark.sparkContext.accumulator(0)

    def client(model, prompt):
        asked.add(1)
        return replies[model, prompt.split("\n")[0].removeprefix("Repository: ")]

    out, want = tempfile.mkdtemp(prefix="summaries-") + "/out", sorted(enrich_jobs.summarize_repos(spark, sf001).collect(), key=str)
    assert sorted(enrich_jobs.ask_for_summaries(spark, sf001, client, out).collect(), key=str) == want
    made = asked.value
    assert sorted(enrich_jobs.ask_for_summaries(spark, sf001, client, out).collect(), key=str) == want and asked.value == made > 0
