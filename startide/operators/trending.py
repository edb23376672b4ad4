"""The trending window: stored hours where they exist, fresh archive counts elsewhere.

Which hours are stored is decided first, on the distinct hours of the window (at most
``hours_back`` rows), and that small set is what the archive side is cut against. The
stored side therefore always wins for an hour and no hour mixes sources.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from startide.functions.columns import archive_label
from startide.functions.time import collect_times, floor_hour, in_range, to_utc
from startide.operators import ingest
from startide.operators.trends import ranked_top, window_hours
from startide.session import work_root


def stored_hours(hourly: DataFrame, since, until) -> DataFrame:
    """Distinct stored hours in ``[since, until)``: bounded by the hours of the range."""
    return in_range(hourly, since, until).select("hour").distinct()


def missing_hours(hourly: DataFrame, as_of, hours_back: int = 24) -> DataFrame:
    """The last ``hours_back`` complete hours: archive label, whether stored, whether final."""
    spark = hourly.sparkSession
    lo, hi = window_hours(as_of, hours_back)
    spine = ingest.hour_spine(spark, as_of, hours_back)
    have = stored_hours(hourly, lo, hi).withColumn("stored", F.lit(True))
    return (spine.join(F.broadcast(have), "hour", "left")
            .select("hour", "archive", F.coalesce("stored", F.lit(False)).alias("stored"),
                    ingest.is_final(as_of).alias("final")))


def fresh_counts(fetches: DataFrame, lines: DataFrame, since, until, as_of=None) -> DataFrame:
    """Hourly counts of usable bodies for archive hours in ``[since, until)``."""
    body = ingest.usable_lines(fetches, lines, as_of=as_of, since=since, until=until)
    return ingest.hourly_counts(ingest.parse_lines(body))


def merge_hourly(hourly: DataFrame, fetches: DataFrame, lines: DataFrame, as_of,
                 hours_back: int = 24) -> DataFrame:
    """Hourly counts of the window, each hour from the store if stored, else from its archive."""
    lo, hi = window_hours(as_of, hours_back)
    stored = in_range(hourly, lo, hi).select("hour", "repo_name", "count")
    fresh = (fresh_counts(fetches, lines, lo, hi)
             .join(F.broadcast(stored_hours(hourly, lo, hi)), "hour", "left_anti"))
    return (stored.withColumn("source", F.lit("store"))
            .unionByName(fresh.withColumn("source", F.lit("archive"))))


def trending_window(hourly: DataFrame, fetches: DataFrame, lines: DataFrame, as_of,
                    hours_back: int = 24, n: int = 1000) -> DataFrame:
    """Top ``n`` by stars over the last ``hours_back`` complete hours, final or not."""
    merged = merge_hourly(hourly, fetches, lines, as_of, hours_back)
    totals = merged.groupBy("repo_name").agg(F.sum("count").alias("star_count"))
    return ranked_top(totals, "star_count", n).select("repo_name", "star_count", "rank")


def rows_to_store(hourly: DataFrame, fetches: DataFrame, lines: DataFrame, as_of,
                  hours_back: int = 24) -> DataFrame:
    """New rows for the store: final hours of the window not stored yet, from usable bodies."""
    lo, hi = window_hours(as_of, hours_back)
    fresh = fresh_counts(fetches, lines, lo, hi).where(ingest.is_final(as_of))
    return fresh.join(F.broadcast(stored_hours(hourly, lo, hi)), "hour", "left_anti")


def _recounted(hourly: DataFrame, fetches: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hours that are stored and have a usable body, and the star counts of those bodies."""
    both = ingest.usable_bodies(fetches).select("hour").join(hourly.select("hour").distinct(), "hour").distinct()
    # One name an hour: the filter keeps the archives of other hours from being read at all.
    names = [f"{h:%Y-%m-%d}-{h.hour}.json.gz" for h in sorted(collect_times(both, "hour"))]
    recount = ingest.hourly_counts(ingest.parse_lines(ingest.usable_lines(fetches, lines.where(F.col("archive").isin(names)))))
    return both, recount


def _side_by_side(hourly: DataFrame, recount: DataFrame, hours: DataFrame) -> DataFrame:
    sides = (hourly.select("hour", "repo_name", F.col("count").alias("stored"), F.lit(0).alias("archived"))
             .union(recount.select("hour", "repo_name", F.lit(0), "count")))
    return (sides.join(F.broadcast(hours), "hour", "left_semi").groupBy("hour", "repo_name")
            .agg(F.sum("stored").alias("stored_count"), F.sum("archived").alias("archive_count")))


def store_audit(hourly: DataFrame, fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored counts that differ from a recount of the same hour's archive; a name that one side lacks counts 0 there.

    Only hours that are stored and have a usable body are compared.
    """
    both, recount = _recounted(hourly, fetches, lines)
    return _side_by_side(hourly, recount, both).where("stored_count <> archive_count")


def corrected_hours(hourly: DataFrame, fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Whole recounts of the stored hours that differ from their archive; none of an hour without stars there."""
    work_root(hourly.sparkSession)
    both, recount = _recounted(hourly, fetches, lines)
    recount = recount.checkpoint()
    wrong = (_side_by_side(hourly, recount, both).groupBy("hour")
             .agg(F.bool_or(F.col("stored_count") != F.col("archive_count")).alias("differs")).where("differs"))
    return recount.join(F.broadcast(wrong), "hour", "left_semi")


def retained(hourly: DataFrame, as_of, keep_days: int = 365) -> DataFrame:
    """The store without hours older than ``keep_days`` (an hour exactly that old stays)."""
    return hourly.where(F.col("hour") >= F.lit(to_utc(as_of) - timedelta(days=keep_days)))


def fetch_gap_report(hourly: DataFrame, fetches: DataFrame, as_of, since) -> DataFrame:
    """Ingest state of every hour from ``since`` to the last complete hour before ``as_of``."""
    spark = hourly.sparkSession
    start, top = floor_hour(since), floor_hour(as_of)
    n = int((top - start) / timedelta(hours=1))
    spine = (spark.range(0, n)
             .select(F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * 3600).alias("hour"))
             .withColumn("archive", archive_label("hour")))
    have = stored_hours(hourly, start, top).withColumn("stored", F.lit(True))
    outcome = ingest.archive_outcomes(fetches).select("archive", F.col("status").alias("fetch_status"))
    j = (spine.join(F.broadcast(have), "hour", "left").join(outcome, "archive", "left")
         .select("hour", F.coalesce("stored", F.lit(False)).alias("stored"),
                 F.coalesce("fetch_status", F.lit("never")).alias("fetch_status"),
                 ingest.is_final(as_of).alias("final")))
    state = (F.when(F.col("stored"), "stored").when(F.col("fetch_status") != "ok", "refetch")
             .when(~F.col("final"), "wait").otherwise("ingest"))
    return j.withColumn("state", state)


def _run_clock(first_run, last_run) -> tuple[int, int]:
    a, b = to_utc(first_run), to_utc(last_run)
    return int(a.timestamp()), int(b.timestamp())


def trending_history(hourly: DataFrame, fetches: DataFrame, lines: DataFrame, first_run, last_run,
                     hours_back: int = 24, n: int = 100) -> DataFrame:
    """The hourly leaderboard as each run from ``first_run`` to ``last_run`` (hourly) saw it.

    One job for all runs: each hourly row is tagged with the runs whose window holds it
    (at most ``hours_back``), so the work grows with rows times window length, not with
    rows times the number of runs. For hours not stored, each run uses the latest usable
    attempt it could have seen.
    """
    a, b = _run_clock(first_run, last_run)
    lo = floor_hour(first_run) - timedelta(hours=hours_back)
    hi = floor_hour(last_run)

    def runs_for(hour_col):
        # Runs T with floor(T) in (hour, hour + hours_back], inside [first_run, last_run].
        off = a % 3600
        first = F.greatest(F.unix_timestamp(hour_col) + 3600 + off, F.lit(a))
        last = F.least(F.unix_timestamp(hour_col) + hours_back * 3600 + off, F.lit(b))
        return F.explode(F.when(first <= last, F.sequence(first, last, F.lit(3600))))

    store = in_range(hourly, lo, hi).select("hour", "repo_name", "count")
    from_store = store.select(runs_for(F.col("hour")).alias("t"), "repo_name", "count")

    attempts = (fetches.where((F.col("hour") >= F.lit(lo)) & (F.col("hour") < F.lit(hi)))
                .where((F.col("http_status") == 200) & F.coalesce("gzip_complete", F.lit(False)))
                .join(F.broadcast(stored_hours(hourly, lo, hi)), "hour", "left_anti"))
    nxt = F.lead("attempted_at").over(Window.partitionBy("archive").orderBy("attempted_at", "fetch_id"))
    valid = attempts.select("fetch_id", "hour", "attempted_at", nxt.alias("until"))
    # A run sees an attempt from its attempt time until the next usable attempt of the archive.
    seen = (valid.select("fetch_id", "attempted_at", "until", runs_for(F.col("hour")).alias("t"))
            .where((F.timestamp_seconds("t") >= F.col("attempted_at"))
                   & (F.col("until").isNull() | (F.timestamp_seconds("t") < F.col("until"))))
            .select("fetch_id", "t"))
    wanted = lines.where(F.col("archive").isin(ingest.archive_names(lo, hi)))
    per_fetch = ingest.counts_by_fetch(ingest.parse_lines(wanted.join(attempts.select("fetch_id"), "fetch_id", "left_semi")))
    from_archive = per_fetch.join(seen, "fetch_id", "inner").select("t", "repo_name", "count")

    totals = (from_store.unionByName(from_archive)
              .groupBy("t", "repo_name").agg(F.sum("count").alias("stars")))
    w = Window.partitionBy("t").orderBy(F.col("stars").desc(), F.col("repo_name").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
            .select(F.timestamp_seconds("t").alias("run_at"), "rank", "repo_name", "stars"))


def replay_ingest(hourly: DataFrame, fetches: DataFrame, lines: DataFrame, first_run, last_run,
                  hours_back: int = 24, keep_days: int = 365, lag_hours: int = 2) -> DataFrame:
    """The store after hourly ingest runs from ``first_run`` to ``last_run``, in one job.

    A missing hour ``h`` is stored by the first run ``T`` that has it in its window, sees
    it final (``T - h >= lag``) and has seen a usable attempt whose body holds star
    lines; it is stored from the latest usable attempt made by ``T`` and never changes
    again. Retention of the last run applies at the end (earlier runs drop less).
    """
    a, b = _run_clock(first_run, last_run)
    off = a % 3600
    have = hourly.select("hour").distinct()
    attempts = (fetches.where((F.col("http_status") == 200) & F.coalesce("gzip_complete", F.lit(False)))
                .join(have, "hour", "left_anti")
                .select("fetch_id", "archive", "hour", "attempted_at"))
    # No run of the period reaches further back than its first.
    names = ingest.archive_names(floor_hour(first_run) - timedelta(hours=hours_back), last_run)
    wanted = lines.where(F.col("archive").isin(names))
    parsed = ingest.parse_lines(wanted.join(attempts.select("fetch_id"), "fetch_id", "left_semi"))
    per_fetch = ingest.counts_by_fetch(parsed)
    has_stars = per_fetch.select("fetch_id").distinct()
    # Runs that may store hour h: floor(T) in [h + lag, h + hours_back], within the replay.
    h_sec = F.unix_timestamp("hour")
    first = F.greatest(h_sec + lag_hours * 3600 + off, F.lit(a))
    last = F.least(h_sec + hours_back * 3600 + off, F.lit(b))
    hours = attempts.select("archive", "hour").distinct()
    runs = hours.select("archive", "hour",
                        F.explode(F.when(first <= last, F.sequence(first, last, F.lit(3600)))).alias("t"))
    # The latest usable attempt each run could see, then the first run whose attempt has stars.
    seen = (runs.join(attempts.select("archive", "fetch_id", "attempted_at"), "archive", "inner")
            .where(F.col("attempted_at") <= F.timestamp_seconds("t"))
            .groupBy("hour", "t")
            .agg(F.max_by("fetch_id", F.struct("attempted_at", "fetch_id")).alias("fetch_id")))
    chosen = (seen.join(has_stars, "fetch_id", "left_semi")
              .groupBy("hour").agg(F.min_by("fetch_id", F.col("t")).alias("fetch_id")))
    new_rows = per_fetch.join(chosen, ["fetch_id", "hour"], "left_semi").select("hour", "repo_name", "count")
    store = hourly.select("hour", "repo_name", "count").unionByName(new_rows)
    end = to_utc(last_run)
    return retained(store, end, keep_days)
