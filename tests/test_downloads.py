"""Downloads on the executors: damaged bodies never land, and nothing that ended is asked for again."""

import gzip
import os
import tempfile
from collections import Counter

import pytest

from startide.plans import archive_jobs
from startide.sources import downloads

# Bodies made up for the test.
BODY = gzip.compress(b'{"type":"WatchEvent","repo":{"name":"a/x"}}\n' * 3000)
ANSWERS = {
    "2024-01-15-1.json.gz": [(200, BODY)],
    "2024-01-15-2.json.gz": [(200, BODY[:-9]), (503, None), (200, BODY)],
    "2024-01-15-3.json.gz": [(404, None)] * 2,
    "2024-01-15-4.json.gz": [(404, None), (200, b"not gzip")],
    "2024-01-15-5.json.gz": [OSError("no route"), (404, None)],
}


def source(asked, stop_at=None):
    """A transport that notes every request in a file of its own; it kills its task once at ``stop_at``."""
    def transport(archive, request):
        if request > len(ANSWERS[archive]):
            return None
        with open(os.path.join(asked, f"{archive}-{request}"), "a") as f:
            f.write("x")
        if (archive, request) == stop_at and os.path.getsize(os.path.join(asked, f"{archive}-{request}")) == 1:
            raise SystemExit("the executor is lost")  # not an Exception, so the task fails
        answer = ANSWERS[archive][request - 1]
        if isinstance(answer, Exception):
            raise answer
        return answer
    return transport


def run(spark, folder, transport, most=5):
    wanted = spark.createDataFrame([(a,) for a in [*ANSWERS, *ANSWERS, None]], "archive string")
    return {r.archive[-9]: (r.status, r.requests, r.lines)
            for r in archive_jobs.download_archives(wanted, transport, folder, most).collect()}


ENDS = {"1": ("ok", 1, 3000), "2": ("ok", 3, 3000), "3": ("not_found", 2, None), "4": ("damaged", 2, None), "5": ("error", 2, None)}


def test_each_archive_ends_once_and_damaged_bodies_never_land(spark):
    folder, asked = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="asked-")
    assert run(spark, folder, source(asked)) == ENDS
    assert sorted(os.listdir(folder)) == ["2024-01-15-1.json.gz", "2024-01-15-2.json.gz"]
    assert {r.hour.hour: r["count"] for r in archive_jobs.count_archive_files(spark, folder).collect()} == {1: 3000, 2: 3000}
    before = {name: os.path.getsize(os.path.join(asked, name)) for name in os.listdir(asked)}
    assert run(spark, folder, source(asked)) == ENDS and set(before.values()) == {1}
    assert before == {name: os.path.getsize(os.path.join(asked, name)) for name in os.listdir(asked)}


def test_a_run_gives_up_and_the_next_goes_on(spark):
    folder, asked = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="asked-")
    assert run(spark, folder, source(asked), most=1)["2"] == ("damaged", 1, None)
    assert run(spark, folder, source(asked), most=2)["2"] == ("ok", 3, 3000)


def test_a_task_that_dies_halfway_repeats_only_its_open_request():
    import pandas as pd
    folder, asked = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="asked-")

    class Wanted:  # runs the task's own function here, since a local session doesn't retry tasks
        select = where = distinct = repartition = lambda self, *a: self

        def mapInPandas(self, task, schema):
            return pd.concat(task([pd.DataFrame({"archive": list(ANSWERS)})]))

    stop = ("2024-01-15-2.json.gz", 3)
    with pytest.raises(SystemExit):
        downloads.download(Wanted(), source(asked, stop), folder, f"{folder}-log")
    rows = downloads.download(Wanted(), source(asked, stop), folder, f"{folder}-log")
    assert Counter(rows["archive"]) == {a: len(x) for a, x in ANSWERS.items()}
    times = {name: os.path.getsize(os.path.join(asked, name)) for name in os.listdir(asked)}
    assert {n for n, x in times.items() if x > 1} == {"2024-01-15-2.json.gz-3"} and len(os.listdir(folder)) == 2
