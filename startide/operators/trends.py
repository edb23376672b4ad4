"""Trend questions on the hourly table ``(hour, repo_name, count)``.

Every question is one pruned scan, a partial and final aggregate on the repository
(map-side combine absorbs hot repositories), and at most one window over data already
reduced to one row per repository and day, so no window partition grows with the
number of events. Leaderboards end in ``TakeOrderedAndProject`` or a per-group limit,
never a global sort of every key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from startide.functions.columns import owner_of
from startide.functions.time import bucket, floor_day, floor_hour, in_range, to_utc
from startide.session import work_root

WEEK_DAYS = 7.0


def _order(score: str) -> list[Column]:
    return [F.col(score).desc(), F.col("repo_name").asc()]


def ranked_top(df: DataFrame, score: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``score`` descending, then ``repo_name``, with ``rank`` from 1.

    The limit runs first (a bounded top-k per partition, merged on one task), so the
    ranking window only ever sees ``n`` rows.
    """
    top = df.orderBy(*_order(score)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_order(score))))


def range_totals(hourly: DataFrame, since, until) -> DataFrame:
    """Stars per repository over ``[since, until)``."""
    return (in_range(hourly, since, until)
            .groupBy("repo_name").agg(F.sum("count").alias("stars")))


def top_n_in_range(hourly: DataFrame, since, until, n: int = 100) -> DataFrame:
    """Top ``n`` repositories by stars over ``[since, until)``."""
    return ranked_top(range_totals(hourly, since, until), "stars", n).select("repo_name", "stars", "rank")


def top_n_on_day(hourly: DataFrame, day, n: int = 100) -> DataFrame:
    """Top ``n`` repositories on one UTC day."""
    since = floor_day(day)
    return top_n_in_range(hourly, since, since + timedelta(days=1), n)


def top_n_on_week(hourly: DataFrame, week_start, n: int = 100) -> DataFrame:
    """Top ``n`` over the seven days from ``week_start``, taken as given (not snapped to Monday)."""
    since = floor_day(week_start)
    return top_n_in_range(hourly, since, since + timedelta(days=7), n)


def bucket_totals(hourly: DataFrame, freq: str = "day") -> DataFrame:
    """Stars per repository and hour, day or Monday week; empty buckets give no row."""
    b = bucket("hour", freq)
    return (hourly.groupBy("repo_name", b.alias("bucket"))
            .agg(F.sum("count").alias("stars")))


def daily_totals(hourly: DataFrame) -> DataFrame:
    """Stars per repository and UTC day, ``day`` as a midnight timestamp."""
    return (hourly.groupBy("repo_name", bucket("hour", "day").alias("day"))
            .agg(F.sum("count").alias("daily_stars")))


def baseline_mean(hourly: DataFrame, as_of) -> DataFrame:
    """Total of the seven days before ``as_of``'s day, always divided by seven."""
    day = floor_day(as_of)
    return (range_totals(hourly, day - timedelta(days=7), day)
            .select("repo_name", F.col("stars").alias("week_stars"),
                    (F.col("stars") / F.lit(WEEK_DAYS)).alias("avg7")))


def acceleration(hourly: DataFrame, as_of) -> DataFrame:
    """Today's stars and the trailing seven-day mean for every repository with rows today.

    One scan of eight days with two conditional sums, instead of a join of two
    aggregates: only one shuffle, keyed by repository.
    """
    day = floor_day(as_of)
    today = F.col("hour") >= F.lit(day)
    agg = (in_range(hourly, day - timedelta(days=7), day + timedelta(days=1))
           .groupBy("repo_name")
           .agg(F.sum(F.when(today, F.col("count"))).alias("today_stars"),
                F.coalesce(F.sum(F.when(~today, F.col("count"))), F.lit(0)).alias("week_stars"))
           .where(F.col("today_stars").isNotNull()))
    avg7 = F.col("week_stars") / F.lit(WEEK_DAYS)
    return agg.select("repo_name", "today_stars", avg7.alias("avg7"),
                      (F.col("today_stars") / (avg7 + F.lit(1.0))).alias("accel"))


def weekly_acceleration(hourly: DataFrame, as_of) -> DataFrame:
    """Stars of the last seven whole days against the weekly mean of the four weeks before, per repository."""
    day = floor_day(as_of)
    week = F.col("hour") >= F.lit(day - timedelta(days=7))
    sums = in_range(hourly, day - timedelta(days=35), day).groupBy("repo_name").agg(
        F.sum(F.when(week, F.col("count"))).alias("week_stars"),
        (F.coalesce(F.sum(F.when(~week, F.col("count"))), F.lit(0)) / 4.0).cast("double").alias("avg4"))
    return sums.where("week_stars IS NOT NULL").withColumn("accel", F.col("week_stars") / (F.col("avg4") + F.lit(1.0)))


def acceleration_board(hourly: DataFrame, as_of, min_today: int = 20, top_n: int = 100) -> DataFrame:
    """Repositories accelerating today, top ``top_n`` by ``accel`` among those with ``min_today`` stars."""
    acc = acceleration(hourly, as_of).where(F.col("today_stars") >= F.lit(min_today))
    return ranked_top(acc, "accel", top_n).select("repo_name", "today_stars", "avg7", "accel", "rank")


def acceleration_series(hourly: DataFrame) -> DataFrame:
    """Acceleration of every repository on every day it has rows.

    Daily totals first (one row per repository and day), then a range window over the
    seven preceding days of each repository: the window partitions hold at most one row
    per stored day, however many events a repository has.
    """
    daily = daily_totals(hourly).withColumn("day_no", F.unix_date(F.to_date("day")))
    week = (Window.partitionBy("repo_name").orderBy("day_no").rangeBetween(-7, -1))
    week_stars = F.coalesce(F.sum("daily_stars").over(week), F.lit(0))
    avg7 = week_stars / F.lit(WEEK_DAYS)
    return daily.select("day", "repo_name", F.col("daily_stars").alias("today_stars"),
                        avg7.alias("avg7"),
                        (F.col("daily_stars") / (avg7 + F.lit(1.0))).alias("accel"))


def threshold_totals(hourly: DataFrame, as_of, lookback_days: int = 7, min_stars: int = 30) -> DataFrame:
    """Repositories with at least ``min_stars`` over ``[as_of - lookback_days, as_of)``.

    The bounds are not aligned to hours: each row's hour start is compared with them.
    """
    t = to_utc(as_of)
    return (range_totals(hourly, t - timedelta(days=lookback_days), t)
            .where(F.col("stars") >= F.lit(min_stars)))


def hot_days(hourly: DataFrame, as_of, daily_threshold: int = 50, lookback_days: int = 14) -> DataFrame:
    """Daily stars over ``[D - lookback_days, D)``, flagged hot, with the start of each hot run.

    Runs are taken over the days that have rows: a cold listed day breaks a run, a day
    without rows does not. A hot day's run is labelled by the number of cold days before
    it (gaps and islands with one running sum).
    """
    d = floor_day(as_of)
    return _hot_runs(daily_totals(in_range(hourly, d - timedelta(days=lookback_days), d)), ["repo_name"], daily_threshold)


def _hot_runs(days: DataFrame, keys: list[str], daily_threshold: int) -> DataFrame:
    """Flag hot days among the daily totals of each of ``keys``, with the start of their run."""
    days = days.withColumn("hot", F.col("daily_stars") >= F.lit(daily_threshold))
    upto = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("grp", F.sum(F.when(~F.col("hot"), 1).otherwise(0)).over(upto))
    run = Window.partitionBy(*keys, "grp")
    return days.select(*keys, "day", "daily_stars", "hot",
                       F.when(F.col("hot"), F.min(F.when(F.col("hot"), F.col("day"))).over(run))
                       .alias("run_start"))


def fast_growing(hourly: DataFrame, as_of, streak_days: int = 3, daily_threshold: int = 50,
                 lookback_days: int = 14, gaps: str = "observed") -> DataFrame:
    """Hot streaks of at least ``streak_days`` days, clipped to the window; today excluded.

    ``gaps="observed"`` runs over the days that have rows (a day without rows neither
    breaks nor lengthens a run). ``gaps="calendar"`` runs over consecutive calendar days,
    so a day without stars breaks the run.
    """
    if gaps == "observed":
        hot = hot_days(hourly, as_of, daily_threshold, lookback_days).where("hot")
        key = F.col("run_start")
    elif gaps == "calendar":
        d = floor_day(as_of)
        hot = (daily_totals(in_range(hourly, d - timedelta(days=lookback_days), d))
               .where(F.col("daily_stars") >= F.lit(daily_threshold)))
        seq = F.row_number().over(Window.partitionBy("repo_name").orderBy("day"))
        key = F.unix_date(F.to_date("day")) - seq
    else:
        raise ValueError(f"gaps must be 'observed' or 'calendar', not {gaps!r}")
    return _streaks(hot.withColumn("run", key), ["repo_name"], streak_days)


def _streaks(hot: DataFrame, keys: list[str], streak_days: int) -> DataFrame:
    """Runs of at least ``streak_days`` hot days, from hot days with their ``run``."""
    return (hot.groupBy(*keys, "run")
            .agg(F.count("*").alias("streak_len"), F.sum("daily_stars").alias("streak_stars"),
                 F.min("day").alias("streak_start"), F.max("day").alias("streak_end"))
            .where(F.col("streak_len") >= F.lit(streak_days))
            .select(*keys, "streak_len", "streak_stars", "streak_start", "streak_end"))


def by_report_date(hourly: DataFrame, first_date, last_date, at: timedelta, lookback_days: int = 14) -> DataFrame:
    """Daily totals, once for every report date that looks back on them.

    Columns: report_date, repo_name, day, back (days before the report date) and
    daily_stars. The report date's own total has only the hours complete at ``at`` after midnight.
    """
    first, last = floor_day(first_date), floor_day(last_date)
    rows = in_range(hourly, first - timedelta(days=lookback_days), last + timedelta(days=1))
    seen = F.hour("hour") < at // timedelta(hours=1)
    days = (rows.groupBy("repo_name", bucket("hour", "day").alias("day"))
            .agg(F.sum("count").alias("whole"), F.sum(F.when(seen, F.col("count"))).alias("seen")))
    each = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))).alias("back"))
    return (each.select(F.date_add(F.to_date("day"), F.col("back")).alias("report_date"), "repo_name", "day", "back",
                        F.when(F.col("back") == 0, F.col("seen")).otherwise(F.col("whole")).alias("daily_stars"))
            .where(F.col("report_date").between(F.lit(first.date()), F.lit(last.date())) & F.col("daily_stars").isNotNull()))


def acceleration_by_date(dated: DataFrame, min_today: int = 20) -> DataFrame:
    """``acceleration`` of every report date, from ``by_report_date``: (report_date, repo_name, today_stars, accel)."""
    today = F.col("back") == 0
    sums = (dated.where("back <= 7").groupBy("report_date", "repo_name")
            .agg(F.sum(F.when(today, F.col("daily_stars"))).alias("today_stars"),
                 F.coalesce(F.sum(F.when(~today, F.col("daily_stars"))), F.lit(0)).alias("week_stars")))
    return sums.where(F.col("today_stars") >= min_today).select(
        "report_date", "repo_name", "today_stars",
        (F.col("today_stars") / (F.col("week_stars") / F.lit(WEEK_DAYS) + F.lit(1.0))).alias("accel"))


def fast_growing_by_date(dated: DataFrame, streak_days: int = 3, daily_threshold: int = 50) -> DataFrame:
    """``fast_growing`` of every report date over observed days, from ``by_report_date``."""
    keys = ["report_date", "repo_name"]
    hot = _hot_runs(dated.where("back > 0"), keys, daily_threshold).where("hot")
    return _streaks(hot.withColumnRenamed("run_start", "run"), keys, streak_days)


def star_curves(hourly: DataFrame, since, until, freq: str = "day") -> DataFrame:
    """Stars per bucket with a running total from zero at ``since``, for every repository."""
    totals = bucket_totals(in_range(hourly, since, until), freq)
    upto = (Window.partitionBy("repo_name").orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.select("repo_name", "bucket", "stars", F.sum("stars").over(upto).alias("cum_stars"))


def star_curve(hourly: DataFrame, repo: str, freq: str = "day", since=None, until=None) -> DataFrame:
    """One repository's curve; ``until`` defaults to ``since + 90 days`` or the reverse."""
    if until is None and since is None:
        raise ValueError("give until (the clock) or since")
    until = to_utc(until) if until is not None else to_utc(since) + timedelta(days=90)
    since = to_utc(since) if since is not None else until - timedelta(days=90)
    one = hourly.where(F.col("repo_name") == F.lit(repo))
    return star_curves(one, since, until, freq).select("bucket", "stars", "cum_stars")


def bucket_leaderboards(hourly: DataFrame, freq: str = "day", n: int = 10) -> DataFrame:
    """Top ``n`` repositories of every bucket; ``rank`` from 1, ties by name.

    ``row_number() <= n`` lets Catalyst insert a per-partition group limit before the
    exchange, so each task ships at most ``n`` rows per bucket.
    """
    totals = bucket_totals(hourly, freq)
    by_bucket = Window.partitionBy("bucket").orderBy(*_order("stars"))
    return (totals.withColumn("rank", F.row_number().over(by_bucket))
            .where(F.col("rank") <= F.lit(n)))


def daily_leaderboards(hourly: DataFrame, n: int = 10) -> DataFrame:
    return bucket_leaderboards(hourly, "day", n).select(
        F.col("bucket").alias("day"), "rank", "repo_name", "stars")


def weekly_leaderboards(hourly: DataFrame, n: int = 10) -> DataFrame:
    return bucket_leaderboards(hourly, "week", n).select(
        F.col("bucket").alias("week"), "rank", "repo_name", "stars")


def owner_totals(hourly: DataFrame, since, until) -> DataFrame:
    """Stars and distinct repositories per owner (text before the first '/')."""
    rows = in_range(hourly, since, until).where(F.instr("repo_name", "/") > 0)
    return (rows.groupBy(owner_of("repo_name").alias("owner"))
            .agg(F.sum("count").alias("stars"), F.count_distinct("repo_name").alias("repos")))


def case_variant_names(hourly: DataFrame) -> DataFrame:
    """Names that share their lower-case form with another stored name; each stays its own row."""
    names = (hourly.groupBy("repo_name").agg(F.sum("count").alias("stars"))
             .withColumn("folded", F.lower("repo_name")))
    variants = F.count("*").over(Window.partitionBy("folded"))
    return (names.withColumn("variants", variants)
            .where(F.col("variants") >= F.lit(2))
            .select("repo_name", "folded", "variants", "stars"))


def expired_hours(hourly: DataFrame, as_of, keep_days: int = 365) -> DataFrame:
    """Stored hours older than ``keep_days`` (strict), with their row counts."""
    cutoff = to_utc(as_of) - timedelta(days=keep_days)
    if "day" in hourly.columns:
        hourly = hourly.where(F.col("day") <= F.lit(cutoff.date()))
    return (hourly.where(F.col("hour") < F.lit(cutoff))
            .groupBy("hour").agg(F.count("*").alias("row_count")))


def window_hours(as_of, hours_back: int = 24):
    """``[H - hours_back h, H)`` with ``H`` the start of ``as_of``'s hour."""
    h = floor_hour(as_of)
    return h - timedelta(hours=hours_back), h


def first_positions(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in a total order, with their 1-based ``position``."""
    return df.orderBy(*order).limit(n).withColumn("position", F.row_number().over(Window.orderBy(*order)))


def positions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` in a total order without moving every row to one task.

    Rows are range-partitioned on the order and stored with their partition, since ranges
    can differ when computed again. They are numbered inside each partition, and shifted
    by the sizes of the partitions before them; only one count per partition travels to
    the offsets, so a board with no limit ranks at any size.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    work_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn("position", (F.col("_local") + F.col("_off")).cast("int"))
            .drop("_pid", "_local", "_off"))
