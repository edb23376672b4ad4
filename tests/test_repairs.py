"""Correcting stored hours that differ from their archives."""

import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from startide.plans import ingest_jobs
from startide.sources import store
from startide.sources.tables import read_table

START = datetime(2025, 3, 10, 0, tzinfo=timezone.utc)


def rows_of(spark, path):
    return sorted(map(tuple, store.read_store(spark, path).select("hour", "repo_name", "count").collect()))


def hours(spark, counts):
    return spark.createDataFrame([(START + timedelta(hours=h), name, n) for (h, name), n in counts.items()], store.HOURLY)


def at(counts):
    return sorted(((START + timedelta(hours=h)).replace(tzinfo=None), name, n) for (h, name), n in counts.items())


@pytest.fixture
def path(spark):
    path = tempfile.mkdtemp(prefix="repairs-") + "/store"
    store.seed_store(hours(spark, {(0, "a/x"): 1, (0, "b/y"): 2, (1, "a/x"): 3, (9, "a/x"): 4}), path)
    return path


def test_latest_repair_of_each_hour_counts(spark, path):
    assert len(store.replace_hours(hours(spark, {(0, "a/x"): 5, (1, "c/z"): 6}), path)) == 2
    assert rows_of(spark, path) == at({(0, "a/x"): 5, (1, "c/z"): 6, (9, "a/x"): 4})
    assert store.replace_hours(hours(spark, {(1, "a/x"): 7}), path) == [START + timedelta(hours=1)]
    assert rows_of(spark, path) == at({(0, "a/x"): 5, (1, "a/x"): 7, (9, "a/x"): 4})
    assert store.repaired_hours(spark, path) == {START: 1, START + timedelta(hours=1): 2}
    assert store.replace_hours(hours(spark, {(1, "a/x"): 7}).limit(0), path) == []


def test_a_repair_that_stops_early_changes_nothing(spark, path, monkeypatch):
    def stop(*_):
        raise InterruptedError

    before = rows_of(spark, path)
    with monkeypatch.context() as patch:
        patch.setattr(store, "_folders", stop)  # the rows are written by then, but not in place
        with pytest.raises(InterruptedError):
            store.replace_hours(hours(spark, {(0, "a/x"): 5}), path)
    assert rows_of(spark, path) == before


def test_repaired_hours_survive_merging_and_expire(spark, path):
    store.replace_hours(hours(spark, {(0, "a/x"): 5}), path)
    store.merge_weeks(spark, path, datetime(2025, 3, 17))
    store.drop_merged_hours(spark, path)
    assert rows_of(spark, path) == at({(0, "a/x"): 5, (1, "a/x"): 3, (9, "a/x"): 4})


def test_expired_hours_leave_no_repair(spark, path):
    store.replace_hours(hours(spark, {(0, "a/x"): 5}), path)
    store.drop_hours(spark, path, [START])
    assert rows_of(spark, path) == at({(1, "a/x"): 3, (9, "a/x"): 4}) and store.repaired_hours(spark, path) == {}


def test_a_second_run_finds_nothing_to_repair(spark, sf0001):
    path = tempfile.mkdtemp(prefix="repairs-") + "/store"
    hourly, fetches, lines = (read_table(spark, sf0001, t) for t in ("hour_store", "archive_fetches", "archive_lines"))
    store.seed_store(hourly.where("hour >= '2025-03-09'"), path)
    assert ingest_jobs.repair_store(spark, path, fetches, lines)
    after = rows_of(spark, path)
    assert ingest_jobs.repair_store(spark, path, fetches, lines) == [] and rows_of(spark, path) == after
