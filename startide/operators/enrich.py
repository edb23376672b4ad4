"""Metadata, ghosts and model summaries for ranked repositories.

Lookups and model replies are tables of past calls. A name's metadata is its latest
lookup at the clock; every enrichment first cuts the lookup table to the names it
needs with a semi join, so a board of a thousand names never shuffles the whole log.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startide.functions.columns import is_lookupable, name_of, owner_of, parse_instant, strip_edges
from startide.functions.time import floor_day, in_range, to_utc
from startide.operators.trends import range_totals, threshold_totals

# Default prompt for a repository summary: name, new stars, total stars, creation time.
PROMPT_TEMPLATE = "Repository: %s\nNew stars: %d\nTotal stars: %d\nCreated: %s"

LOOKUP_FIELDS = ["lookup_id", "looked_up_at", "status", "created_at", "stargazer_count"]


def latest_lookups(lookups: DataFrame, as_of, names: DataFrame | None = None) -> DataFrame:
    """Each name's latest lookup made by ``as_of`` (ties: larger ``lookup_id``).

    With ``names`` (a frame with ``repo_name``) only those names are considered.
    Repeated identical rows collapse in the same aggregate.
    """
    rows = lookups.where(F.col("looked_up_at") <= F.lit(to_utc(as_of)))
    if names is not None:
        rows = rows.join(names.select("repo_name").distinct(), "repo_name", "left_semi")
    latest = F.max_by(F.struct(*LOOKUP_FIELDS), F.struct("looked_up_at", "lookup_id"))
    return (rows.groupBy("repo_name").agg(latest.alias("_l"))
            .select("repo_name", *[F.col(f"_l.{c}").alias(c) for c in LOOKUP_FIELDS]))


def metadata(names: DataFrame, lookups: DataFrame, as_of) -> DataFrame:
    """``repo_name, status, created_at, current_star_count`` for each distinct name.

    Names without '/' are ``invalid`` and never looked up; names never looked up have a
    null status. ``created_at`` and ``current_star_count`` are set only when ``found``.
    """
    distinct = names.select("repo_name").distinct()
    latest = latest_lookups(lookups, as_of, distinct)
    j = distinct.join(latest, "repo_name", "left")
    status = F.when(~is_lookupable("repo_name"), F.lit("invalid")).otherwise(F.col("status"))
    found = status == F.lit("found")
    return j.select("repo_name", status.alias("status"),
                    F.when(found, parse_instant("created_at")).alias("created_at"),
                    F.when(found, F.col("stargazer_count")).alias("current_star_count"))


def split_repo_name(names: DataFrame) -> DataFrame:
    """Owner and name at the first '/'; both null for names without one."""
    distinct = names.select("repo_name").distinct()
    return distinct.select("repo_name", owner_of("repo_name").alias("owner"), name_of("repo_name").alias("name"))


def enrich_repos(ranked: DataFrame, lookups: DataFrame, as_of) -> DataFrame:
    """Add ``created_at`` and ``current_star_count`` to ranked rows; the row count never changes."""
    meta = metadata(ranked, lookups, as_of).select("repo_name", "created_at", "current_star_count")
    return ranked.join(meta, "repo_name", "left")


def ghost_candidates(hourly: DataFrame, lookups: DataFrame, as_of, lookback_days: int = 7,
                     min_stars: int = 30, strict: bool = False) -> DataFrame:
    """Popular names that cannot be looked up.

    Default: no lookup, or a latest lookup without creation time, or no '/' in the name.
    ``strict``: only names whose latest lookup found no such repository, so outages do
    not look like deletions.
    """
    cands = threshold_totals(hourly, as_of, lookback_days, min_stars)
    latest = latest_lookups(lookups, as_of, cands).select("repo_name", "status", "created_at")
    j = cands.join(latest, "repo_name", "left")
    if strict:
        keep = is_lookupable("repo_name") & (F.col("status") == F.lit("not_found"))
    else:
        keep = ~is_lookupable("repo_name") | F.col("created_at").isNull()
    return j.where(keep).select("repo_name", "stars")


def due_lookups(names: DataFrame, lookups: DataFrame, as_of, max_age_days: int = 7) -> DataFrame:
    """The names to look up: those without an answer in the last ``max_age_days`` days.

    ``found`` and ``not_found`` are answers; a failed lookup is none. ``last_answered_at`` is
    null for names that never had one. Names without '/' are never looked up.
    """
    t = to_utc(as_of)
    wanted = names.where(is_lookupable("repo_name")).select("repo_name").distinct()
    answers = (lookups.where((F.col("looked_up_at") <= F.lit(t)) & F.col("status").isin("found", "not_found"))
               .join(wanted, "repo_name", "left_semi")
               .groupBy("repo_name").agg(F.max("looked_up_at").alias("last_answered_at")))
    due = F.col("last_answered_at").isNull() | (F.col("last_answered_at") < F.lit(t - timedelta(days=max_age_days)))
    return wanted.join(answers, "repo_name", "left").where(due)


def popular_by_date(hourly: DataFrame, first_date, last_date, at: timedelta, lookback_days: int = 7,
                    min_stars: int = 30) -> DataFrame:
    """``threshold_totals`` of every date at ``at`` after midnight, over complete hours: (report_date, repo_name, stars).

    An hour counts for several dates in a row, so totals are kept for each such run of
    dates and then spread over it, in one pass.
    """
    day, first, last = timedelta(days=1), floor_day(first_date), floor_day(last_date)
    to_next = day - timedelta(hours=at // timedelta(hours=1))
    rows = in_range(hourly, first - timedelta(days=lookback_days), last + day)
    runs = (rows.groupBy("repo_name", F.to_date(F.col("hour") + F.lit(to_next)).alias("since"),
                         F.to_date(F.col("hour") + F.lit(lookback_days * day - at)).alias("to"))
            .agg(F.sum("count").alias("stars")).where("since <= to"))
    return (runs.select("repo_name", "stars", F.explode(F.sequence("since", "to")).alias("report_date"))
            .where(F.col("report_date").between(F.lit(first.date()), F.lit(last.date())))
            .groupBy("report_date", "repo_name").agg(F.sum("stars").alias("stars")).where(F.col("stars") >= min_stars))


def ghosts_by_date(hourly: DataFrame, lookups: DataFrame, first_date, last_date, at: timedelta,
                   lookback_days: int = 7, min_stars: int = 30) -> DataFrame:
    """``ghost_candidates`` of every date at ``at`` after midnight: (report_date, repo_name, stars)."""
    popular = popular_by_date(hourly, first_date, last_date, at, lookback_days, min_stars)
    clock = F.col("report_date").cast("timestamp") + F.lit(at)
    known = lookups.where(is_lookupable("repo_name") & (F.col("looked_up_at") <= F.lit(floor_day(last_date) + at)))
    latest = F.max_by("created_at", F.when(F.col("looked_up_at") <= clock, F.struct("looked_up_at", "lookup_id")))
    return (popular.join(known, "repo_name", "left").groupBy("report_date", "repo_name", "stars")
            .agg(latest.alias("created_at")).where("created_at IS NULL").drop("created_at"))


def ghost_outcomes(hourly: DataFrame, lookups: DataFrame, first_date, last_date, at: timedelta, until,
                   lookback_days: int = 7, min_stars: int = 30) -> DataFrame:
    """What became of each date's ghosts: how many were looked up later, found then, or had only met an outage.

    A date's ghosts are the popular names that ``ghost_candidates`` lists at ``at`` after
    midnight, with complete hours only.
    """
    first, last = floor_day(first_date), floor_day(last_date)
    popular = popular_by_date(hourly, first, last, at, lookback_days, min_stars)
    clock = F.col("report_date").cast("timestamp") + F.lit(at)
    known = lookups.where(is_lookupable("repo_name") & (F.col("looked_up_at") <= F.lit(to_utc(until))))
    later, order = F.col("looked_up_at") > clock, F.struct("looked_up_at", "lookup_id")
    latest = F.max_by(F.struct("status", "created_at"), F.when(~later, order))
    found = F.coalesce(F.bool_or(later & F.col("created_at").isNotNull()), F.lit(False))
    gone = F.coalesce(F.bool_or(later & (F.col("status") == "not_found")), F.lit(False))
    ghosts = (popular.join(known, "repo_name", "left").groupBy("report_date", "repo_name")
              .agg(latest.alias("latest"), found.alias("found"), gone.alias("gone"))
              .where(F.col("latest.created_at").isNull()))
    dates = hourly.sparkSession.range((last - first).days + 1).select(
        F.date_add(F.lit(first.date()), F.col("id").cast("int")).alias("report_date"))
    outage = F.col("found") & (F.col("latest.status") == "error")
    return (dates.join(ghosts, "report_date", "left").groupBy("report_date")
            .agg(F.count("repo_name").alias("ghosts"), F.count_if(F.col("found") | F.col("gone")).alias("checked_later"),
                 F.count_if("found").alias("found_later"), F.count_if(outage).alias("outages")))


def vanished_repos(hourly: DataFrame, lookups: DataFrame, as_of, lookback_days: int = 7) -> DataFrame:
    """Names whose latest lookup finds nothing after an earlier success, with recent stars."""
    t = to_utc(as_of)
    rows = lookups.where(F.col("looked_up_at") <= F.lit(t))
    per_name = (rows.groupBy("repo_name")
                .agg(F.max_by(F.struct("status", "looked_up_at"),
                              F.struct("looked_up_at", "lookup_id")).alias("_l"),
                     F.max(F.when(F.col("status") == "found", F.col("looked_up_at"))).alias("last_found_at"))
                .where((F.col("_l.status") == "not_found") & F.col("last_found_at").isNotNull())
                .select("repo_name", "last_found_at", F.col("_l.looked_up_at").alias("gone_at")))
    recent = range_totals(hourly.join(per_name.select("repo_name"), "repo_name", "left_semi"),
                          t - timedelta(days=lookback_days), t)
    return (per_name.join(recent, "repo_name", "left")
            .select("repo_name", "last_found_at", "gone_at",
                    F.coalesce(F.col("stars"), F.lit(0).cast("bigint")).alias("stars")))


def summary_candidates(ranked: DataFrame, lookups: DataFrame, as_of, top_n: int = 50) -> DataFrame:
    """The first ``top_n`` ranked rows, then only those whose lookup has both fields.

    The cut comes first: lower rows never move up to replace dropped ones.
    """
    top = ranked.where(F.col("rank") <= F.lit(top_n))
    latest = latest_lookups(lookups, as_of, top).select("repo_name", "created_at", "stargazer_count")
    return (top.join(latest, "repo_name", "inner")
            .where(F.col("created_at").isNotNull() & F.col("stargazer_count").isNotNull())
            .select("repo_name", "star_count", "created_at",
                    F.col("stargazer_count").alias("current_star_count")))


def summary_prompts(candidates: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One prompt per candidate: name, new stars, total stars and raw creation text."""
    return candidates.select(
        "repo_name",
        F.format_string(template, "repo_name", "star_count", "current_star_count", "created_at").alias("prompt"))


def model_order(chain: DataFrame) -> DataFrame:
    """Models in order of preference, each once (its first position)."""
    return chain.groupBy("model").agg(F.min("position").alias("position"))


def summarize_from_replies(candidates: DataFrame, chain: DataFrame, replies: DataFrame) -> DataFrame:
    """The first successful reply along the model chain, per candidate, from recorded calls.

    A call of (model, name) succeeds when a reply was recorded for it (the earliest if
    several); a failure or a missing call moves on to the next model. ``ai_summary`` is
    the reply without surrounding white space; both columns are null when all fail.
    """
    names = candidates.select("repo_name")
    ok = (replies.where(F.col("reply").isNotNull())
          .join(names, "repo_name", "left_semi")
          .groupBy("model", "repo_name")
          .agg(F.min_by("reply", F.struct("requested_at", "reply_id")).alias("reply")))
    tried = ok.join(F.broadcast(model_order(chain)), "model", "inner")
    first = (tried.groupBy("repo_name")
             .agg(F.min_by(F.struct("model", "reply"), F.col("position")).alias("_w")))
    return (names.join(first, "repo_name", "left")
            .select("repo_name", F.col("_w.model").alias("model"),
                    strip_edges(F.col("_w.reply")).alias("ai_summary")))


def newest_first(df: DataFrame) -> DataFrame:
    """Newest repositories first, unknown creation times last, then by name."""
    return df.orderBy(F.col("created_at").desc_nulls_last(), F.col("repo_name").asc())
