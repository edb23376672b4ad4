"""From the archive download log and landed bodies to hourly star counts.

An archive is usable when an attempt returned HTTP 200 with a complete gzip stream; its
body is the set of lines of the latest such attempt. Every job reads only those lines:
the fetch log has one row per attempt (a few per hour), so choosing the usable attempt
is a tiny aggregate, and the lines are cut down to the wanted archives in the scan and to
usable bodies by a semi join on ``fetch_id`` before any JSON is parsed. Parsing reads four fields with a declared
schema; the rest of each event (payloads can be tens of KB) is skipped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startide.functions.columns import archive_label, hour_from_archive, variant_integer, variant_string
from startide.functions.time import bucket, floor_hour, to_utc
from startide.schemas import EVENT_LINE
from startide.session import work_root

STAR_TYPE = "WatchEvent"

# Standard JSON only: no single quotes, no NaN or Infinity, no comments or unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


def _usable(fetches: DataFrame) -> Column:
    return (F.col("http_status") == 200) & F.coalesce(F.col("gzip_complete"), F.lit(False))


def _flag_sum(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def archive_outcomes(fetches: DataFrame, as_of=None) -> DataFrame:
    """One row per archive: ``status``, the usable ``fetch_id`` (latest usable attempt) and ``attempts``.

    ``status`` is ``ok`` with a usable attempt, else ``damaged`` if some attempt returned
    200, else ``not_found`` if every attempt returned 404, else ``error``. With ``as_of``
    only attempts made by then count. A failed archive is a row, never an exception.
    """
    if as_of is not None:
        fetches = fetches.where(F.col("attempted_at") <= F.lit(to_utc(as_of)))
    usable = _usable(fetches)
    out = (fetches.groupBy("archive")
           .agg(F.min("hour").alias("hour"),
                F.max_by(F.when(usable, F.col("fetch_id")),
                         F.when(usable, F.struct("attempted_at", "fetch_id"))).alias("fetch_id"),
                F.count("*").alias("attempts"),
                F.bool_or(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("any_200"),
                F.bool_and(F.coalesce(F.col("http_status") == 404, F.lit(False))).alias("all_404")))
    status = (F.when(F.col("fetch_id").isNotNull(), "ok")
              .when(F.col("any_200"), "damaged")
              .when(F.col("all_404"), "not_found")
              .otherwise("error"))
    return out.select("archive", "hour", status.alias("status"), "fetch_id", "attempts")


def usable_bodies(fetches: DataFrame, as_of=None, since=None, until=None) -> DataFrame:
    """``archive, hour, fetch_id`` of archives with a usable body, optionally for hours in a range."""
    if since is not None:
        fetches = fetches.where(F.col("hour") >= F.lit(to_utc(since)))
    if until is not None:
        fetches = fetches.where(F.col("hour") < F.lit(to_utc(until)))
    return (archive_outcomes(fetches, as_of).where(F.col("status") == "ok")
            .select("archive", "hour", "fetch_id"))


def usable_lines(fetches: DataFrame, lines: DataFrame, as_of=None, since=None, until=None) -> DataFrame:
    """The lines of usable bodies; lines of damaged, superseded or refetched attempts drop out.

    The usable set has one row per archive hour, so the semi join is planned as a
    broadcast when its measured size allows and as a shuffle join beyond that.
    """
    ids = usable_bodies(fetches, as_of, since, until).select("fetch_id")
    if since is not None and until is not None:
        lines = lines.where(F.col("archive").isin(archive_names(since, until)))
    return lines.join(ids, "fetch_id", "left_semi")


def archive_names(since, until) -> list[str]:
    """File names of the archives of every hour that starts in ``[since, until)``."""
    hour, names = floor_hour(since), []
    while hour < to_utc(until):
        names.append(f"{hour:%Y-%m-%d}-{hour.hour}.json.gz")
        hour += timedelta(hours=1)
    return names


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields of each line.

    ``is_object``: the line is one standard JSON object and nothing else. It is read as the
    first item of a list whose second holds the line's own hash, which no line can contain, so
    text after the object can't hide.
    Where an object repeats a key, the last one counts. ``type``, ``repo_name``,
    ``actor_login`` and ``event_id`` are set only where the JSON value is a string, ``repo_id``
    only where it is a whole number.
    ``hour`` is the archive's hour from its file name, never the event's own time.
    """
    end = F.md5(F.col("line").cast("binary"))
    items = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(',{"id":"'), end, F.lit('"}]')), T.ArrayType(EVENT_LINE), JSON_OPTIONS)
    # Generated rows keep the parse above the joins before it, and do it once for all fields.
    parsed = lines.select("*", F.inline(F.array(F.struct(items.alias("_items"))))).withColumn("_p", F.get("_items", F.lit(0)))
    ended = variant_string(F.get("_items", F.lit(1)).getField("id")) == end
    is_object = F.coalesce((F.size("_items") == 2) & F.col("_p").isNotNull() & ended, F.lit(False))
    return parsed.select(
        *[c for c in lines.columns],
        hour_from_archive("archive").alias("hour"),
        is_object.alias("is_object"),
        F.when(is_object, variant_string(F.col("_p.type"))).alias("type"),
        F.when(is_object, variant_string(F.col("_p.repo"), "$.name")).alias("repo_name"),
        F.when(is_object, variant_integer(F.col("_p.repo"), "$.id")).alias("repo_id"),
        F.when(is_object, variant_string(F.col("_p.actor"), "$.login")).alias("actor_login"),
        F.when(is_object, variant_string(F.col("_p.id"))).alias("event_id"),
    )


def is_star() -> Column:
    """A star event: type exactly ``WatchEvent`` and a non-empty string ``repo.name``."""
    return (F.col("type") == F.lit(STAR_TYPE)) & F.coalesce(F.col("repo_name") != F.lit(""), F.lit(False))


def is_unnamed_star() -> Column:
    return (F.col("type") == F.lit(STAR_TYPE)) & ~F.coalesce(F.col("repo_name") != F.lit(""), F.lit(False))


def archive_scan(lines: DataFrame) -> DataFrame:
    """One row per line that is a JSON object: ``archive, line_no, hour, type, repo_name``."""
    return (parse_lines(lines).where("is_object")
            .select("archive", "line_no", "hour", "type", "repo_name"))


def star_events(parsed: DataFrame) -> DataFrame:
    """Star events of parsed lines; names kept exactly, copies kept."""
    return parsed.where(F.col("is_object") & is_star())


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """Star counts per archive hour and repository (partial aggregate absorbs hot names)."""
    return (star_events(parsed).groupBy("hour", "repo_name")
            .agg(F.count("*").alias("count")))


def counts_by_fetch(parsed: DataFrame) -> DataFrame:
    """Star counts per body (``fetch_id``), hour and repository."""
    return (star_events(parsed).groupBy("fetch_id", "hour", "repo_name")
            .agg(F.count("*").alias("count")))


def archive_quality(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Per usable body: lines, malformed lines, events, star events, unnamed stars and other events."""
    bodies = usable_bodies(fetches)
    parsed = parse_lines(lines.join(bodies.select("fetch_id"), "fetch_id", "left_semi"))
    stats = (parsed.groupBy("fetch_id")
             .agg(F.count("*").alias("lines"),
                  _flag_sum(~F.col("is_object")).alias("malformed"),
                  _flag_sum(F.col("is_object") & is_star()).alias("star_events"),
                  _flag_sum(F.col("is_object") & is_unnamed_star()).alias("unnamed_stars")))
    zero = F.lit(0).cast("bigint")
    out = bodies.join(stats, "fetch_id", "left")
    lines_, mal = F.coalesce("lines", zero), F.coalesce("malformed", zero)
    star, unnamed = F.coalesce("star_events", zero), F.coalesce("unnamed_stars", zero)
    return out.select("archive", "fetch_id", lines_.alias("lines"), mal.alias("malformed"),
                      (lines_ - mal).alias("events"), star.alias("star_events"),
                      unnamed.alias("unnamed_stars"),
                      (lines_ - mal - star - unnamed).alias("other_events"))


def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be counted, unchanged, with ``reason`` ``malformed`` or ``no_repo_name``."""
    reason = (F.when(~F.col("is_object"), "malformed")
              .when(is_unnamed_star(), "no_repo_name"))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("archive", "line_no", "reason", "line"))


def duplicate_events(parsed: DataFrame) -> DataFrame:
    """Event ids on two or more lines, with their copies, archives and star copies."""
    rows = parsed.where(F.col("is_object") & F.col("event_id").isNotNull())
    return (rows.groupBy("event_id")
            .agg(F.count("*").alias("copies"), F.count_distinct("archive").alias("archives"),
                 F.sum(F.when(is_star(), 1).otherwise(0)).cast("bigint").alias("star_copies"))
            .where(F.col("copies") >= 2))


def distinct_stargazers(parsed: DataFrame) -> DataFrame:
    """Star events and distinct starring accounts per repository and UTC day, exact."""
    stars = star_events(parsed)
    return (stars.groupBy(bucket("hour", "day").alias("day"), "repo_name")
            .agg(F.count("*").alias("stars"), F.count_distinct("actor_login").alias("stargazers")))


def approx_distinct_stargazers(parsed: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """As ``distinct_stargazers`` with the accounts counted by an HLL sketch.

    Sketch state is a few KB per group at most and small sets stay in exact list mode,
    so hot repositories cost no more memory than cold ones. Relative standard error is
    about ``1.04 / sqrt(2 ** lg_config_k)`` (1.6 % at the default).
    """
    stars = star_events(parsed)
    return (stars.groupBy(bucket("hour", "day").alias("day"), "repo_name")
            .agg(F.count("*").alias("stars"),
                 F.hll_sketch_agg("actor_login", lg_config_k).alias("_sketch"))
            .select("day", "repo_name", "stars",
                    F.hll_sketch_estimate("_sketch").alias("stargazers")))


def stars_by_repo_id(parsed: DataFrame) -> DataFrame:
    """Stars per permanent repository id, with the number of names it went by and the latest of them.

    Stars without a name count too. The first aggregate, on id and name, leaves one row for
    each name, so a hot repository is small before its names meet.
    """
    named = (parsed.where((F.col("type") == F.lit(STAR_TYPE)) & F.col("repo_id").isNotNull())
             .groupBy("repo_id", F.nullif("repo_name", F.lit("")).alias("name"))
             .agg(F.count("*").alias("stars"), F.max(F.struct("hour", "line_no")).alias("last")))
    latest = F.max_by("name", F.when(F.col("name").isNotNull(), F.col("last")))
    return named.groupBy("repo_id").agg(latest.alias("repo_name"), F.count("name").alias("names"),
                                        F.sum("stars").alias("stars"))


def repo_activity(parsed: DataFrame) -> DataFrame:
    """Per starred repository: stars, pushes, pull requests, issues and forks, and the accounts that contributed.

    Contributors are the distinct logins on pushes and pull requests. Repeated lines count each time.
    """
    kinds = {"stars": STAR_TYPE, "pushes": "PushEvent", "pull_requests": "PullRequestEvent", "issues": "IssuesEvent",
             "forks": "ForkEvent"}
    work = F.col("type").isin(kinds["pushes"], kinds["pull_requests"])
    rows = parsed.where(F.col("is_object") & (F.col("repo_name") != "") & F.col("type").isin(*kinds.values()))
    return (rows.groupBy("repo_name")
            .agg(*[_flag_sum(F.col("type") == kind).alias(name) for name, kind in kinds.items()],
                 F.count_distinct(F.when(work, F.nullif("actor_login", F.lit("")))).alias("contributors"))
            .where("stars > 0"))


def one_off_stargazers(parsed: DataFrame) -> DataFrame:
    """Per starred repository: its stargazers, and how many of them did nothing else in the archives.

    An event is known by its id, so repeated lines are one event; a line without an id is an
    event of its own. Whether an account has a single event follows from its lowest and
    highest id, so no task holds an account's events.
    """
    work_root(parsed.sparkSession)
    acts = (parsed.where(F.col("is_object") & (F.col("actor_login") != F.lit("")))
            .groupBy("actor_login", F.when(is_star(), F.col("repo_name")).alias("starred"))
            .agg(F.min("event_id").alias("first"), F.max("event_id").alias("last"),
                 _flag_sum(F.col("event_id").isNull()).alias("unnumbered"))
            .checkpoint(eager=True))
    first, last, unnumbered = F.min("first"), F.max("last"), F.sum("unnumbered")
    single = F.when(first.isNull(), unnumbered == 1).otherwise((first == last) & (unnumbered == 0))
    accounts = acts.groupBy("actor_login").agg(single.alias("single"))
    return (acts.where(F.col("starred").isNotNull()).select("actor_login", "starred").join(accounts, "actor_login")
            .groupBy(F.col("starred").alias("repo_name"))
            .agg(F.count("*").alias("stargazers"), _flag_sum(F.col("single")).alias("one_off")))


def related_repos(parsed: DataFrame, n: int = 10, block: int = 1000) -> DataFrame:
    """Per repository, the ``n`` others with the most similar stargazers: shared over all of both, two shared at least.

    Repositories are numbered in the order of their names, so pairs are counted and ranked by
    number. An account's repositories meet in blocks of about ``block`` by ``block``, so that one
    that starred very many is spread over many tasks.
    """
    work_root(parsed.sparkSession)
    stars = (star_events(parsed).where(F.col("actor_login") != "").select("actor_login", "repo_name").distinct().checkpoint())
    repos = (stars.groupBy("repo_name").agg(F.count("*").alias("fans")).where("fans > 1").orderBy("repo_name")
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    starred = stars.join(repos, "repo_name").select("actor_login", "id", "fans")
    accounts = (starred.groupBy("actor_login").agg(F.count("*").alias("repos")).where("repos > 1")
                .select("actor_login", F.ceil(F.col("repos") / block).alias("blocks")))
    starred = starred.join(accounts, "actor_login").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = starred.select("actor_login", F.col("own").alias("row"), met.alias("column"), F.col("id").alias("a"), F.col("fans").alias("a_fans"))
    right = starred.select("actor_login", met.alias("row"), F.col("own").alias("column"), F.col("id").alias("b"), F.col("fans").alias("b_fans"))
    pairs = (left.join(right, ["actor_login", "row", "column"]).where("a < b").groupBy("a", "b", "a_fans", "b_fans")
             .agg(F.count("*").alias("shared")).where("shared > 1")
             .withColumn("similarity", F.col("shared") / (F.col("a_fans") + F.col("b_fans") - F.col("shared"))))
    both = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "other"))
    ranked = (pairs.select(both.alias("pair"), "shared", "similarity").select("pair.*", "shared", "similarity")
              .withColumn("rank", place).where(F.col("rank") <= n))
    names = repos.select("id", "repo_name")
    return (ranked.join(names, "id").join(names.select(F.col("id").alias("other"), F.col("repo_name").alias("related_name")), "other")
            .select("repo_name", "rank", "related_name", "shared", "similarity"))


def hour_spine(spark, as_of, hours_back: int = 24) -> DataFrame:
    """The last ``hours_back`` complete hours before ``as_of``'s hour, with archive labels."""
    h = to_utc(as_of).replace(minute=0, second=0, microsecond=0)
    top = int(h.timestamp())
    return (spark.range(1, hours_back + 1)
            .select(F.timestamp_seconds(F.lit(top) - F.col("id") * 3600).alias("hour"))
            .withColumn("archive", archive_label("hour")))


def is_final(as_of, lag_hours: int = 2) -> Column:
    """An hour is final ``lag_hours`` after it starts."""
    return F.col("hour") <= F.lit(to_utc(as_of) - timedelta(hours=lag_hours))
