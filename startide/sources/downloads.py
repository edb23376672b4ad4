"""Downloading hourly archives on the executors, many at a time.

The source is a plain callable, ``transport(archive, request)``. It gives the HTTP status and
the body, if any, or None when there is nothing left to ask. ``request`` counts an archive's
requests over all runs from 1, so that a transport can turn to another mirror. Whole bodies
land in one folder under their archive's name; damaged ones never do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startide.sources.archives import lines_in
from startide.sources.call_log import CallLog, read_file, write_whole

REQUESTS = "archive string, request long, http_status int, outcome string, lines long, error string"
Transport = Callable[[str, int], tuple[int | None, bytes | None] | None]


def _ask(transport: Transport, archive: str, request: int, target: str) -> dict | None:
    """Make one request and land its body if that is whole; None if the source has no more answers."""
    landed = read_file(target)
    if landed is not None:  # by a task that ended before it could note this
        return {"http_status": 200, "outcome": "landed", "lines": lines_in(landed), "error": None}
    try:
        answer = transport(archive, request)
    except Exception as failure:
        return {"http_status": None, "outcome": "failed", "lines": None, "error": f"{type(failure).__name__}: {failure}"}
    if answer is None:
        return None
    status, body = answer
    lines = lines_in(body) if status == 200 and body else None
    if lines is not None:
        write_whole(target, body)
    outcome = "landed" if lines is not None else "damaged" if status == 200 else "failed"
    return {"http_status": status, "outcome": outcome, "lines": lines, "error": None}


def download(wanted: DataFrame, transport: Transport, folder: str, log: str, most: int = 5,
             at_once: int = 32) -> DataFrame:
    """Download the wanted archives (a frame with ``archive``) to ``folder``; one row for each request ever made.

    Each archive is requested until a whole body lands, up to ``most`` times in a run, and one
    that landed before isn't requested again. Every answer is saved under ``log`` as it comes,
    failures too, and a retried task goes on after the last one. ``at_once`` tasks share the
    archives. Write the result before using it twice, since Spark may compute it again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answers = CallLog(log)
        for batch in batches:
            for archive in batch["archive"]:
                rows, asked = [], 0
                while not rows or rows[-1]["outcome"] != "landed":
                    request = len(rows) + 1
                    answer = answers.get(archive, request)
                    if answer is None:
                        answer = _ask(transport, archive, request, f"{folder}/{archive}") if asked < most else None
                        if answer is None:
                            break
                        asked += 1
                        answers.put(answer, archive, request)
                    rows.append({"archive": archive, "request": request, **answer})
                if rows:
                    yield pd.DataFrame(rows).astype({"http_status": "Int32", "lines": "Int64"})

    names = wanted.select("archive").where("archive IS NOT NULL").distinct().repartition(at_once, "archive")
    return names.mapInPandas(run, REQUESTS)


def download_outcomes(requests: DataFrame) -> DataFrame:
    """How each archive ended: ``archive, status, requests, lines``.

    ``status`` is ``ok`` if a body landed, else ``damaged`` if some answer was a 200, else
    ``not_found`` if all were 404, else ``error``. ``lines`` counts the landed file's lines.
    """
    status = (F.when(F.bool_or(F.col("outcome") == "landed"), "ok").when(F.bool_or(F.col("outcome") == "damaged"), "damaged")
              .when(F.bool_and(F.col("http_status").eqNullSafe(404)), "not_found").otherwise("error"))
    return requests.groupBy("archive").agg(status.alias("status"), F.count("*").alias("requests"), F.max("lines").alias("lines"))
