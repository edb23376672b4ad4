"""Client-backed lookups and summaries: one call per name and model, every failure path."""

import tempfile
from collections import Counter

import pandas as pd
import pytest

from startide.operators import calls


def test_each_name_looked_up_once_with_statuses(spark):
    counter = spark.sparkContext.accumulator(0)
    # Made-up metadata service for the test.
    known = {"a/x": ("2023-01-01T00:00:00Z", 5), "b/y": ("bad", None)}

    def client(name):
        counter.add(1)
        if name == "boom/z":
            raise RuntimeError("service down")
        return known.get(name)

    names = spark.createDataFrame([(n,) for n in ["a/x", "a/x", "b/y", "gone/q", "boom/z", "noslash", "a/x"]],
                                  "repo_name string")
    got = {r.repo_name: (r.status, r.created_at, r.stargazer_count)
           for r in calls.lookup_with_client(names, client, 3).checkpoint(eager=True).collect()}
    assert got == {"a/x": ("found", "2023-01-01T00:00:00Z", 5), "b/y": ("found", "bad", None),
                   "gone/q": ("not_found", None, None), "boom/z": ("error", None, None),
                   "noslash": ("invalid", None, None)}
    assert counter.value == 4


def test_summary_fallback_chain(spark):
    counter = spark.sparkContext.accumulator(0)
    # Made-up model replies for the test: m1 fails for some prompts, m2 answers with padding.
    def client(model, prompt):
        counter.add(1)
        if model == "m1" and prompt != "p1":
            raise RuntimeError("rate limited")
        if model == "m2" and prompt == "p3":
            raise RuntimeError("model gone")
        if model == "m3":
            raise RuntimeError("payment required")
        return f"　 {model}:{prompt}\n\t"

    prompts = spark.createDataFrame([("r1", "p1"), ("r2", "p2"), ("r3", "p3")], "repo_name string, prompt string")
    got = {r.repo_name: (r.model, r.ai_summary)
           for r in calls.summarize_with_client(prompts, ["m1", "m2", "m1", "m3"], client, 2).collect()}
    assert got == {"r1": ("m1", "m1:p1"), "r2": ("m2", "m2:p2"), "r3": (None, None)}
    # r1: one call; r2: m1, m2; r3: m1, m2, m3 (m1 is not tried twice).
    assert counter.value == 6


def test_chain_keeps_first_positions():
    assert calls.distinct_models(["a", "b", "a", "c", "b"]) == ["a", "b", "c"]


def killed_at(calls_made, stop_at):
    """A made-up client for both jobs that notes its calls; its task dies the first time it reaches ``stop_at``."""
    def client(*key):
        calls_made.append(key)
        if key == stop_at and calls_made.count(key) == 1:
            raise SystemExit("the executor is lost")  # not an Exception, so the task fails
        if key[0] in ("m1", "bad/x"):
            raise RuntimeError("rate limited")
        return f" {key[0]} " if len(key) == 2 else ("2020-01-01", 5)
    return client


class OnePartition:
    """Runs a task's own function here, as a retry of that task would."""

    def __init__(self, rows):
        self.rows = pd.DataFrame(rows)
        self.select = self.where = self.distinct = self.repartition = lambda *a: self

    def mapInPandas(self, task, schema):
        return pd.concat(task([self.rows[:2], self.rows[2:]]))


def test_a_retried_task_repeats_no_call():
    jobs = [
        (calls.summarize_with_client, OnePartition({"repo_name": list("abc"), "prompt": ["p1", "p2", "p3"]}), (["m1", "m2"],), ("m2", "p2")),
        (calls.lookup_with_client, OnePartition({"repo_name": ["a/x", "bad/x", "c/x", "none"]}), (), ("c/x",)),
    ]
    for job, rows, more, stop_at in jobs:
        made, log = [], tempfile.mkdtemp(prefix="calls-")
        client = killed_at(made, stop_at)
        with pytest.raises(SystemExit):
            job(rows, *more, client, log=log)
        first = job(rows, *more, client, log=log)
        # Only the call that never ended is made again, and a third run makes none.
        assert {key: n for key, n in Counter(made).items() if n > 1} == {stop_at: 2}
        assert first.equals(job(rows, *more, client, log=log)) and max(Counter(made).values()) == 2


def test_a_logged_run_gives_what_a_plain_one_gives(spark):
    names, log = spark.createDataFrame([(f"o/{i}",) for i in range(50)], "repo_name string"), tempfile.mkdtemp(prefix="calls-")
    client = lambda name: None if name.endswith("3") else ("2020-01-01", len(name))
    rows = sorted(calls.lookup_with_client(names, client, 3).collect())
    assert sorted(calls.lookup_with_client(names, client, 3, log).collect()) == rows
    assert sorted(calls.lookup_with_client(names, lambda name: 1 / 0, 3, log).collect()) == rows
