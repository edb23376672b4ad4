"""Counting stars straight from gzip archive files."""

import gzip
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from startide.operators import ingest
from startide.plans import archive_jobs, ingest_jobs
from startide.sources.archives import read_archive_files


def test_counts_from_gzip_files(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    # Lines made up for the test: two copies count twice, case matters, bad lines drop.
    lines = ['{"type":"WatchEvent","repo":{"name":"a/x"}}', '{"type":"WatchEvent","repo":{"name":"a/x"}}',
             '{"type":"WatchEvent","repo":{"name":"A/x"}}',
             '{"type":"WatchEvent","repo":{"name":"b/y"},"created_at":"2020-01-01T00:00:00Z"}',
             '{"type":"PushEvent","repo":{"name":"a/x"}}', '{"type":"WatchEvent"}', "{bad", ""]
    with gzip.open(os.path.join(folder, "2024-01-15-5.json.gz"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(folder, "2024-01-15-6.json.gz"), "wt") as f:
        f.write('{"type":"PushEvent","repo":{"name":"a/x"}}\n')
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not an archive\n")
    parsed = ingest.parse_lines(read_archive_files(spark, folder))
    got = {(r.hour.hour, r.repo_name): r["count"] for r in ingest.hourly_counts(parsed).collect()}
    assert got == {(5, "a/x"): 2, (5, "A/x"): 1, (5, "b/y"): 1}


def test_damaged_files_are_recorded_and_add_nothing(spark):
    folder, outcomes = tempfile.mkdtemp(prefix="archives-"), tempfile.mkdtemp(prefix="outcomes-")
    # Bodies made up for the test: whole, cut off, no gzip at all, without a byte, and of no hour.
    body = gzip.compress(b'{"type":"WatchEvent","repo":{"name":" a/x"}}\n' * 5000)
    files = {"2024-01-15-5": body, "2024-01-15-6": body[:-9], "2024-01-15-7": b"none", "2024-01-15-8": b"", "notes": body}
    for name, data in files.items():
        with open(os.path.join(folder, f"{name}.json.gz"), "wb") as f:
            f.write(data)
    got = [(r.hour.hour, r.repo_name, r["count"]) for r in archive_jobs.count_archive_files(spark, folder, outcomes).collect()]
    assert got == [(5, " a/x", 5000)]
    assert {r.archive[11:-8]: r.outcome for r in spark.read.parquet(outcomes).collect()} == {
        "5": "read", "6": "damaged", "7": "damaged", "8": "damaged"}
    assert archive_jobs.count_archive_files(spark, tempfile.mkdtemp(prefix="archives-")).count() == 0


def test_flat_hour_files_are_taken_over(spark):
    folder, out = tempfile.mkdtemp(prefix="hours-"), tempfile.mkdtemp(prefix="store-")
    for name, count in {"2025-03-05-5": 1, "2025-03-05-06": 2, "2025-13-05-7": 3, "notes": 4}.items():
        pq.write_table(pa.table({"repo_name": [" a/x"], "count": [count]}), os.path.join(folder, f"{name}.parquet"))
    for _ in range(2):
        got = ingest_jobs.import_hour_files(spark, folder, out)
        assert {(r.hour.hour, r.repo_name, r["count"]) for r in got.collect()} == {(5, " a/x", 1), (6, " a/x", 2)}
        assert got.count() == 2
    assert ingest_jobs.import_hour_files(spark, tempfile.mkdtemp(prefix="hours-")).count() == 0
