"""External calls on the executors: metadata lookups and model summaries through a client.

Both run after the input is cut to what needs a call (distinct names, summary candidates),
in a fixed number of partitions that caps concurrent calls. With a ``log`` folder every
outcome is saved as its call ends, failures too, and read before calling. So neither a
retried task nor a second run with that folder repeats a call, which may be paid or
rate-limited. Use a fresh log for each run that is to ask again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from startide.sources.call_log import CallLog

LOOKUP = T.StructType([T.StructField("repo_name", T.StringType()), T.StructField("status", T.StringType()),
                       T.StructField("created_at", T.StringType()), T.StructField("stargazer_count", T.LongType())])
SUMMARY = T.StructType([T.StructField("repo_name", T.StringType()), T.StructField("model", T.StringType()),
                        T.StructField("ai_summary", T.StringType())])


def _logged(log: str | None) -> Callable:
    """``once(call, *key)`` of the log, or a plain call without one."""
    return CallLog(log).once if log else lambda call, *key: call()


def _looked_up(client: Callable, name: str) -> dict:
    try:
        got = client(name)
    except Exception:
        return {"status": "error", "created_at": None, "stargazer_count": None}
    if got is None:
        return {"status": "not_found", "created_at": None, "stargazer_count": None}
    return {"status": "found", "created_at": got[0], "stargazer_count": None if got[1] is None else int(got[1])}


def lookup_with_client(names: DataFrame, client: Callable, partitions: int = 10, log: str | None = None) -> DataFrame:
    """Look each distinct name up once: ``client(name)`` returns ``(created_at, stars)`` or None.

    Names without '/' are ``invalid`` and not called; None is ``not_found``; any exception
    is ``error``. Each status but ``found`` carries nulls.
    """
    def run(batches):
        once = _logged(log)
        for batch in batches:
            answers = [once(lambda: _looked_up(client, name), name) if "/" in name else {"status": "invalid"}
                       for name in batch["repo_name"]]
            out = [(name, *map(a.get, LOOKUP.fieldNames()[1:])) for name, a in zip(batch["repo_name"], answers)]
            yield pd.DataFrame(out, columns=LOOKUP.fieldNames()).astype({"stargazer_count": "Int64"})
    distinct = names.select("repo_name").where("repo_name IS NOT NULL").distinct().repartition(partitions)
    return distinct.mapInPandas(run, LOOKUP)


def distinct_models(models: list[str]) -> list[str]:
    """The chain in order of preference, each model once."""
    return list(dict.fromkeys(models))


def _asked(client: Callable, model: str, prompt: str) -> dict:
    try:
        return {"reply": client(model, prompt), "error": None}
    except Exception as failure:
        return {"reply": None, "error": f"{type(failure).__name__}: {failure}"}


def summarize_with_client(prompts: DataFrame, models: list[str], client: Callable, partitions: int = 10,
                          log: str | None = None) -> DataFrame:
    """Ask ``client(model, prompt)`` along the chain until one call succeeds.

    Any exception moves on to the next model; a model is tried at most once per
    candidate. The first reply, stripped of surrounding white space, wins; all-failed
    candidates get nulls. The log knows a call by its name and model.
    """
    chain = distinct_models(models)

    def summary(once: Callable, name: str, prompt: str) -> tuple:
        for model in chain:
            answer = once(lambda: _asked(client, model, prompt), name, model)
            if answer["error"] is None:
                return name, model, None if answer["reply"] is None else str(answer["reply"]).strip()
        return name, None, None

    def run(batches):
        once = _logged(log)
        for batch in batches:
            yield pd.DataFrame([summary(once, *row) for row in zip(batch["repo_name"], batch["prompt"])],
                               columns=SUMMARY.fieldNames())
    return prompts.select("repo_name", "prompt").repartition(partitions).mapInPandas(run, SUMMARY)
