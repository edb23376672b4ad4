"""The four daily boards and the digest of the daily report.

All boards share one clock. Each board keeps its own columns for its snapshot file;
``combined`` stacks them as ``board, position, repo_name, score, stars``, where ``score``
is the board's sort value as a double and ``stars`` its star column.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from startide.functions.time import floor_day, floor_hour, in_range
from startide.operators import enrich, trends

BOARDS = ("yesterday_top", "acceleration", "fast_growing", "ghosts")


def boards(hourly: DataFrame, lookups: DataFrame, as_of, top_n: int = 50, min_today: int = 20,
           streak_days: int = 3, daily_threshold: int = 50, lookback_days: int = 14,
           ghost_days: int = 7, ghost_min_stars: int = 30, limit: int | None = None) -> dict[str, DataFrame]:
    """Each board with its own columns; the two without a rank also have ``position``.

    Those two list every row, or with ``limit`` the first ones only.
    """
    def placed(df: DataFrame, order: list) -> DataFrame:
        return trends.positions(df, order) if limit is None else trends.first_positions(df, order, limit)

    day = floor_day(as_of)
    top = trends.top_n_on_day(hourly, day - timedelta(days=1), top_n)
    acc = trends.acceleration_board(hourly, as_of, min_today, top_n)
    streaks = placed(
        trends.fast_growing(hourly, as_of, streak_days, daily_threshold, lookback_days),
        [F.col("streak_stars").desc(), F.col("repo_name").asc(), F.col("streak_start").asc()])
    ghosts = placed(
        enrich.ghost_candidates(hourly, lookups, as_of, ghost_days, ghost_min_stars),
        [F.col("stars").desc(), F.col("repo_name").asc()])
    return {"yesterday_top": top, "acceleration": acc, "fast_growing": streaks, "ghosts": ghosts}


def combined(parts: dict[str, DataFrame]) -> DataFrame:
    """The boards stacked into one table in the common shape."""
    spec = {"yesterday_top": ("stars", "stars"), "acceleration": ("accel", "today_stars"),
            "fast_growing": ("streak_stars", "streak_stars"), "ghosts": ("stars", "stars")}
    out = None
    for name in BOARDS:
        score, stars = spec[name]
        place = "rank" if "rank" in parts[name].columns else "position"
        part = parts[name].select(F.lit(name).alias("board"), F.col(place).cast("int").alias("position"), "repo_name",
                                  F.col(score).cast("double").alias("score"),
                                  F.col(stars).cast("bigint").alias("stars"))
        out = part if out is None else out.unionByName(part)
    return out


def replay(hourly: DataFrame, lookups: DataFrame, first_date, last_date, at: timedelta, top_n: int = 50,
           min_today: int = 20, streak_days: int = 3, daily_threshold: int = 50, lookback_days: int = 14,
           ghost_days: int = 7, ghost_min_stars: int = 30) -> DataFrame:
    """The combined boards of every report date, as a run at ``at`` after its midnight would have seen the store.

    Daily totals are computed once and spread over the dates that look back on them, so the
    store is scanned as often for a year as for a day.
    """
    dated = trends.by_report_date(hourly, first_date, last_date, at, lookback_days)
    day = ["report_date", "repo_name"]

    def board(name: str, rows: DataFrame, score: str, stars: str, start: str | None = None) -> DataFrame:
        return rows.select("report_date", F.lit(name).alias("board"), "repo_name", F.col(score).cast("double").alias("score"),
                           F.col(stars).cast("bigint").alias("stars"),
                           (F.col(start) if start else F.lit(None).cast("timestamp")).alias("start"))

    def first(rows: DataFrame, score: str) -> DataFrame:
        best = Window.partitionBy("report_date").orderBy(F.col(score).desc(), "repo_name")
        return rows.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= top_n).drop("_place")

    yesterday = dated.where("back = 1").select(*day, "daily_stars")
    streaks = trends.fast_growing_by_date(dated, streak_days, daily_threshold)
    ghosts = enrich.ghosts_by_date(hourly, lookups, first_date, last_date, at, ghost_days, ghost_min_stars)
    rows = (board("yesterday_top", first(yesterday, "daily_stars"), "daily_stars", "daily_stars")
            .union(board("acceleration", first(trends.acceleration_by_date(dated, min_today), "accel"), "accel", "today_stars"))
            .union(board("fast_growing", streaks, "streak_stars", "streak_stars", "streak_start"))
            .union(board("ghosts", ghosts, "stars", "stars")))
    # Numbered in one order over all boards, then from the first of each.
    placed = trends.positions(rows, [F.col("report_date"), F.col("board"), F.col("score").desc(), F.col("repo_name"), F.col("start")])
    firsts = placed.groupBy("report_date", "board").agg(F.min("position").alias("_first"))
    return placed.join(F.broadcast(firsts), ["report_date", "board"]).select(
        "report_date", "board", (F.col("position") - F.col("_first") + 1).alias("position"), "repo_name", "score", "stars")


def acceleration_backtest(hourly: DataFrame, first_date, last_date, at: timedelta, top_n: int = 50,
                          min_today: int = 20) -> DataFrame:
    """Per report date, how many names of its acceleration board were among the next day's leaders.

    ``fresh`` names of the board weren't on the date's list of yesterday's leaders, and
    ``newcomers`` are the next day's leaders that weren't either; ``hits`` are both.
    """
    first, last, day = floor_day(first_date), floor_day(last_date), timedelta(days=1)
    dated = trends.by_report_date(hourly, first_date, last_date, at, 7)
    outcome = trends.daily_leaderboards(in_range(hourly, first + day, last + 2 * day), top_n)

    def leaders(rows: DataFrame, score: str) -> DataFrame:
        best = Window.partitionBy("report_date").orderBy(F.col(score).desc(), "repo_name")
        return rows.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= top_n)

    lists = {"board": leaders(trends.acceleration_by_date(dated, min_today), "accel"),
             "known": leaders(dated.where("back = 1"), "daily_stars"),
             "next": outcome.withColumn("report_date", F.date_sub("day", 1))}
    rows = reduce(DataFrame.union, [df.select("report_date", "repo_name", F.lit(name).alias("list")) for name, df in lists.items()])
    # At most three lists of top_n names a date.
    on = {name: F.bool_or(F.col("list") == name).alias(name) for name in lists}
    names = rows.groupBy("report_date", "repo_name").agg(*on.values())
    dates = hourly.sparkSession.range((last - first).days + 1).select(
        F.date_add(F.lit(first.date()), F.col("id").cast("int")).alias("report_date"))
    return dates.join(names, "report_date", "left").groupBy("report_date").agg(
        F.count_if("board").alias("board_size"), F.count_if(F.expr("board AND NOT known")).alias("fresh"),
        F.count_if(F.expr("next AND NOT known")).alias("newcomers"), F.count_if(F.expr("board AND next AND NOT known")).alias("hits"))


def digest(board_rows: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` rows of each board, in fixed section order."""
    order = F.create_map(*[x for i, b in enumerate(BOARDS, 1) for x in (F.lit(b), F.lit(i))])
    return (board_rows.where(F.col("position") <= F.lit(limit))
            .select(F.col("board").alias("section"), order[F.col("board")].cast("int").alias("section_no"),
                    "position", "repo_name", "score"))


def as_seen_at(hourly: DataFrame, as_of) -> DataFrame:
    """The store as it stood at ``as_of``: hours from ``as_of``'s own hour on did not exist yet."""
    return hourly.where(F.col("hour") < F.lit(floor_hour(as_of)))
