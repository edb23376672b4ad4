"""Jobs that add lookup metadata and model summaries to ranked repositories."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from startide.functions.time import floor_day, to_utc
from startide.operators import calls, enrich, trending, trends
from startide.plans.defaults import AS_OF, HOURS_BACK, SUMMARY_TOP_N, TRENDING_N
from startide.session import ensure_utc, work_root
from startide.sources import store
from startide.sources.tables import read_table


def _t(spark: SparkSession, tables: str, name: str):
    ensure_utc(spark)
    return read_table(spark, tables, name)


def _trending(spark, tables, as_of):
    return trending.trending_window(_t(spark, tables, "hour_store"), _t(spark, tables, "archive_fetches"),
                                    _t(spark, tables, "archive_lines"), as_of, HOURS_BACK, TRENDING_N)


def lookup_metadata(spark, tables, as_of=AS_OF):
    """Latest metadata of every stored name."""
    return enrich.metadata(_t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups"), as_of)


def split_repo_name(spark, tables):
    """Owner and name of every stored name."""
    return enrich.split_repo_name(_t(spark, tables, "hour_store"))


def enrich_repos(spark, tables, as_of=AS_OF):
    """The trending list with creation time and current stars."""
    ranked = _trending(spark, tables, as_of).select("repo_name", "star_count")
    return enrich.enrich_repos(ranked, _t(spark, tables, "repo_lookups"), as_of)


def ghost_candidates(spark, tables, as_of=AS_OF, lookback_days=7, min_stars=30):
    """Popular names without a creation time on record."""
    return enrich.ghost_candidates(_t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups"),
                                   as_of, lookback_days, min_stars)


def ghost_candidates_strict(spark, tables, as_of=AS_OF, lookback_days=7, min_stars=30):
    """Popular names whose latest lookup found no such repository."""
    return enrich.ghost_candidates(_t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups"),
                                   as_of, lookback_days, min_stars, strict=True)


def vanished_repos(spark, tables, as_of=AS_OF, lookback_days=7):
    """Names found once and gone now, with their recent stars."""
    return enrich.vanished_repos(_t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups"),
                                 as_of, lookback_days)


def summary_candidates(spark, tables, as_of=AS_OF, top_n=SUMMARY_TOP_N):
    """Trending rows that get a model summary."""
    return enrich.summary_candidates(_trending(spark, tables, as_of), _t(spark, tables, "repo_lookups"),
                                     as_of, top_n)


def summary_prompts(spark, tables, as_of=AS_OF, template=enrich.PROMPT_TEMPLATE):
    """One prompt per summary candidate."""
    return enrich.summary_prompts(summary_candidates(spark, tables, as_of), template)


def summarize_repos(spark, tables, as_of=AS_OF):
    """The first successful summary along the model chain, per candidate, from recorded replies."""
    return enrich.summarize_from_replies(summary_candidates(spark, tables, as_of),
                                         _t(spark, tables, "model_chain"), _t(spark, tables, "model_replies"))


def ask_for_summaries(spark, tables, client, out, as_of=AS_OF):
    """As ``summarize_repos``, by calling the models (see ``calls.summarize_with_client``); written to ``out`` and read back.

    Calls are logged beside ``out``: a run that stopped halfway goes on where it was.
    """
    chain = enrich.model_order(_t(spark, tables, "model_chain")).orderBy("position").collect()
    calls.summarize_with_client(summary_prompts(spark, tables, as_of), [r.model for r in chain], client,
                                log=f"{out.rstrip('/')}-calls").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def refresh_lookups(spark, tables, client=None, out=None, as_of=AS_OF, max_age_days=7):
    """Trending names and ghost candidates that are due for a lookup.

    With a ``client`` (see ``calls.lookup_with_client``) each is looked up once, and every
    outcome, failures too, is appended to the lookup table ``out``. What ``out`` already holds
    counts as looked up, so a second run returns only names whose lookup failed. Calls are
    logged beside ``out``, and a run that stopped halfway makes none of them again.
    """
    popular = trends.threshold_totals(_t(spark, tables, "hour_store"), as_of).select("repo_name")
    names = _trending(spark, tables, as_of).select("repo_name").union(popular)
    known, at = _t(spark, tables, "repo_lookups"), F.lit(to_utc(as_of))
    if client is None:
        return enrich.due_lookups(names, known, as_of, max_age_days)
    work_root(spark)
    added = store.read_lookups(spark, out)
    # The appended rows must not change what was due.
    due = enrich.due_lookups(names, known.unionByName(added), as_of, max_age_days).checkpoint(eager=True)
    # A name comes up again after each run that failed to look it up, so this numbers the runs of one clock.
    run = added.where(F.col("looked_up_at") == at).groupBy("repo_name").count().agg(F.max("count")).first()[0] or 0
    log = f"{out.rstrip('/')}-calls/{to_utc(as_of):%Y-%m-%dT%H%M%S}-{run}"
    calls.lookup_with_client(due, client, log=log).select(
        F.xxhash64("repo_name", at, F.lit(run)).alias("lookup_id"), "repo_name", at.alias("looked_up_at"),
        "status", "created_at", "stargazer_count").write.mode("append").parquet(out)
    return due


def ghost_outcomes(spark, tables, first_date="2025-02-15", last_date="2025-03-09", as_of=AS_OF):
    """How many of each past date's ghosts were found again by ``as_of``."""
    return enrich.ghost_outcomes(_t(spark, tables, "hour_store"), _t(spark, tables, "repo_lookups"),
                                 first_date, last_date, to_utc(as_of) - floor_day(as_of), as_of)
