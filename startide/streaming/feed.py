"""Hourly star counts from the live feed of single star events, as two chained streams.

Delivery model: rows with the same ``arrived_at`` arrive together, in increasing
``arrived_at``. Before each delivery the watermark is the latest event time of all
earlier deliveries minus the allowed lateness; a row whose one-hour window ends at or
before it is late.

A micro-batch can hold many deliveries, while Spark's own watermark only moves between
micro-batches. So the first stream (``set_late_aside``) marks late rows by delivery, keeps
them in a table of their own and appends the others to ``accepted``. The second
(``count_accepted``) reads that table with Spark's event-time watermark, duplicate removal
and windows. Its watermark is never ahead of any delivery's, so it drops no accepted row.
Windows are emitted once, when it passes their end; those still open are read from the
stream's own state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startide.functions.time import in_range, max_time
from startide.operators.trends import ranked_top, window_hours
from startide.schemas import STAR_FEED
from startide.streaming import state

COUNTS = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("repo_name", T.StringType()),
                       T.StructField("count", T.LongType())])
LATE = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
                     T.StructField("repo_name", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
                     T.StructField("watermark", T.TimestampType())])
# ``latest``: the latest event time up to and with the row's delivery.
ACCEPTED = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
                         T.StructField("repo_name", T.StringType()), T.StructField("latest", T.TimestampType())])
BOARDS = T.StructType([T.StructField("until", T.TimestampType()), T.StructField("repo_name", T.StringType()),
                       T.StructField("star_count", T.LongType()), T.StructField("rank", T.IntegerType())])
ALERTS = T.StructType([T.StructField("day", T.TimestampType()), T.StructField("repo_name", T.StringType()),
                       T.StructField("hot_hour", T.TimestampType()), T.StructField("stars", T.LongType())])
BOARD_HOURS = 24
HOUR = timedelta(hours=1)


def named(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("repo_name").isNotNull() & (F.col("repo_name") != F.lit("")))


def native_hourly_counts(stream: DataFrame, lateness: str = "1 hour", distinct_events: bool = False) -> DataFrame:
    """Tumbling one-hour counts with a watermark, for ``outputMode("append")``.

    With ``distinct_events`` an event counts once; its id is forgotten when its window closes.
    """
    rows = (named(stream).withWatermark("ts", lateness)
            .select(F.window("ts", "1 hour").alias("w"), "repo_name", *["event_id"] * distinct_events))
    if distinct_events:
        rows = rows.dropDuplicates(["w", "event_id"])
    return rows.groupBy("w", "repo_name").count().select(F.col("w.start").alias("hour"), "repo_name", "count")


def delivery_marks(batch: DataFrame, before, lateness: timedelta) -> DataFrame:
    """The watermark in force for each delivery of a batch, and the latest event time with it.

    ``before`` is the latest event time of earlier batches. There is one row for each minute
    of arrival, however many events there are.
    """
    order = Window.orderBy("arrived_at")
    per = batch.groupBy("arrived_at").agg(F.max("ts").alias("newest"))
    known = F.lit(before).cast("timestamp")
    earlier = F.greatest(F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, -1)), known)
    return per.select("arrived_at", (earlier - F.lit(lateness)).alias("watermark"),
                      F.greatest(F.max("newest").over(order), known).alias("latest"))


def latest_accepted(spark: SparkSession, table: str, before: int):
    """The latest event time of all deliveries before an epoch, from the newest rows accepted then."""
    for epoch in reversed([e for e in state.epochs(spark, table) if e < before]):
        found = max_time(spark.read.schema(ACCEPTED).parquet(f"{table}/epoch={epoch}"), "latest")
        if found is not None:
            return found
    return None


def set_late_aside(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                   lateness: timedelta = HOUR) -> None:
    """Split everything landed so far into ``accepted`` and ``late``, resuming from the checkpoint."""
    def split(batch: DataFrame, epoch: int) -> None:
        accepted = f"{root}/accepted"
        batch = batch.select(*STAR_FEED.fieldNames()).checkpoint(eager=True)
        marks = delivery_marks(batch, latest_accepted(spark, accepted, epoch), lateness)
        rows = batch.join(F.broadcast(marks), "arrived_at")
        late = F.coalesce(F.date_trunc("hour", "ts") + F.lit(HOUR) <= F.col("watermark"), F.lit(False))
        state.write_once(named(rows).where(late).select(*LATE.fieldNames()), f"{root}/late", epoch)
        state.write_once(rows.where(~late).select(*ACCEPTED.fieldNames()), accepted, epoch)

    reader = spark.readStream.schema(STAR_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (reader.parquet(landing).writeStream.foreachBatch(split).option("checkpointLocation", f"{root}/_splitting")
     .trigger(availableNow=True).start().awaitTermination())


def count_accepted(spark: SparkSession, root: str, distinct_events: bool = False, board_n: int | None = None,
                   hot_stars: int | None = None, lateness: str = "1 hour") -> None:
    """Count all accepted rows so far; append each window to ``closed`` when the watermark has passed it.

    With ``board_n``, also a top list of the day before each hour that closed (``boards``);
    with ``hot_stars``, an alert for each day and name that reached so many (``alerts``).
    """
    def keep(batch: DataFrame, epoch: int) -> None:
        closed = f"{root}/closed"
        state.write_once(batch, closed, epoch)
        new, every = state.read_epoch(spark, closed, epoch, COUNTS), state.read_all(spark, closed, COUNTS, epoch)
        first = max_time(new.agg(F.min("hour").alias("hour")), "hour")
        if first is None:
            return
        if board_n:
            state.write_once(boards_of(new, every.where(F.col("hour") > F.lit(first - BOARD_HOURS * HOUR)), board_n),
                             f"{root}/boards", epoch)
        if hot_stars:
            days = every.where(F.col("hour") >= F.date_trunc("day", F.lit(first)))
            state.write_once(hot_alerts(days, hot_stars).join(new.select(F.col("hour").alias("hot_hour")).distinct(), "hot_hour", "left_semi")
                             .select(*ALERTS.fieldNames()), f"{root}/alerts", epoch)

    source = state.make_table(spark, f"{root}/accepted")
    (native_hourly_counts(spark.readStream.schema(ACCEPTED).parquet(source), lateness, distinct_events)
     .writeStream.foreachBatch(keep).option("checkpointLocation", f"{root}/_counting")
     .trigger(availableNow=True).start().awaitTermination())


def boards_of(new: DataFrame, recent: DataFrame, n: int) -> DataFrame:
    """The top ``n`` of the day up to the end of each hour in ``new``; those windows never change again."""
    ends = new.select((F.col("hour") + F.lit(HOUR)).alias("until")).distinct()
    spread = F.explode(F.expr(f"transform(sequence(1, {BOARD_HOURS}), h -> hour + make_dt_interval(0, h))"))
    totals = (recent.select("repo_name", "count", spread.alias("until")).join(F.broadcast(ends), "until", "left_semi")
              .groupBy("until", "repo_name").agg(F.sum("count").alias("star_count")))
    best = Window.partitionBy("until").orderBy(F.col("star_count").desc(), "repo_name")
    return totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(*BOARDS.fieldNames())


def hot_alerts(counts: DataFrame, stars: int) -> DataFrame:
    """The hour in which a name's stars of a UTC day first add up to ``stars``, and how many they were then."""
    day = Window.partitionBy("day", "repo_name").orderBy("hour")
    total = F.sum("count").over(day)
    return (counts.withColumn("day", F.date_trunc("day", "hour")).withColumn("stars", total)
            .where((F.col("stars") >= stars) & (F.col("stars") - F.col("count") < stars))
            .select("day", "repo_name", F.col("hour").alias("hot_hour"), "stars"))


class FeedTables:
    """What the two streams have written under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def closed(self) -> DataFrame:
        return state.read_all(self.spark, f"{self.root}/closed", COUNTS)

    def open_windows(self) -> DataFrame:
        """Windows that the watermark has not passed, from the counting stream's state."""
        found = state.operator_state(self.spark, f"{self.root}/_counting", "stateStoreSave")
        if found is None:
            return self.spark.createDataFrame([], COUNTS)
        return found.select(F.col("key.w.start").alias("hour"), F.col("key.repo_name").alias("repo_name"), F.col("value.count").alias("count"))

    def counts(self) -> DataFrame:
        """Every window so far: closed ones and those still open."""
        return self.closed().unionByName(self.open_windows())

    def late_rows(self) -> DataFrame:
        return state.read_all(self.spark, f"{self.root}/late", LATE)

    def boards(self) -> DataFrame:
        return state.read_all(self.spark, f"{self.root}/boards", BOARDS)

    def alerts(self) -> DataFrame:
        return state.read_all(self.spark, f"{self.root}/alerts", ALERTS)

    def board(self, as_of, n: int = 100) -> DataFrame:
        """The top list of the day before ``as_of``'s hour, with its open windows as they stand."""
        return sliding_board(self.counts(), as_of, BOARD_HOURS, n)


def run_feed_counts(spark: SparkSession, landing: str, root: str, distinct_events: bool = False,
                    files_per_batch: int | None = None, board_n: int | None = None,
                    hot_stars: int | None = None) -> FeedTables:
    """Take everything landed so far through both streams."""
    set_late_aside(spark, landing, root, files_per_batch)
    count_accepted(spark, root, distinct_events, board_n, hot_stars)
    return FeedTables(spark, root)


def feed_hourly_counts(feed: DataFrame) -> DataFrame:
    """Batch counts over the whole feed with no lateness: what the stream approaches."""
    return (named(feed).groupBy(F.date_trunc("hour", "ts").alias("hour"), "repo_name")
            .agg(F.count("*").alias("count")))


def sliding_board(counts: DataFrame, as_of, hours_back: int = 24, n: int = 100) -> DataFrame:
    """Top ``n`` by stars over the ``hours_back`` hours before ``as_of``'s hour."""
    lo, hi = window_hours(as_of, hours_back)
    totals = in_range(counts, lo, hi).groupBy("repo_name").agg(F.sum("count").alias("star_count"))
    return ranked_top(totals, "star_count", n).select("repo_name", "star_count", "rank")
