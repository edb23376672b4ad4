"""A trending board kept current from archive bodies that land as files.

Each landed body is the lines of one download attempt. Per micro-batch:

* the batch's attempts are matched with the download log; bodies that are not usable
  (no 200, or an incomplete gzip) add nothing;
* for each archive, the latest usable attempt of the batch replaces whatever was staged
  for that hour before (never adds to it);
* hours already in the store are left alone: a stored hour is never rewritten;
* staged hours that are final at the stream clock (the latest attempt time seen,
  ``lag_hours`` after the hour starts) are written to the store once and leave staging;
* the board over the last ``hours_back`` hours is rebuilt from store plus staging.

There is no watermark: an archive that lands late still counts while its hour is in
the window. Staging, clock and board are state tables with two versions, and the store write
replaces whole hour partitions, so a replayed batch repeats the same writes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startide.functions.time import collect_times, in_range, max_time, to_utc
from startide.operators import ingest
from startide.operators.trends import ranked_top, window_hours
from startide.schemas import ARCHIVE_LINES
from startide.sources import store
from startide.streaming import state

STAGED = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("attempted_at", T.TimestampType()),
                       T.StructField("hour", T.TimestampType()), T.StructField("repo_name", T.StringType()),
                       T.StructField("count", T.LongType())])
STAGED_HOURS = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("fetch_id", T.LongType()),
                             T.StructField("attempted_at", T.TimestampType())])
CLOCK = T.StructType([T.StructField("clock", T.TimestampType())])
BOARD = T.StructType([T.StructField("repo_name", T.StringType()), T.StructField("star_count", T.LongType()),
                      T.StructField("rank", T.IntegerType())])


class ArchiveBoard:
    """``foreachBatch`` handler maintaining the store, the staging table and the board."""

    def __init__(self, spark: SparkSession, store_path: str, root: str, fetches: DataFrame,
                 lag_hours: int = 2, hours_back: int = 24, n: int = 1000):
        self.spark, self.store_path, self.root = spark, store_path, root.rstrip("/")
        self.fetches, self.lag, self.hours_back, self.n = fetches, lag_hours, hours_back, n

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _clock(self, before):
        return max_time(state.read_version(self.spark, self.table("clock"), before, CLOCK), "clock")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        ids = batch.select("fetch_id").distinct()
        attempts = self.fetches.join(ids, "fetch_id", "left_semi").checkpoint(eager=True)
        seen = max_time(attempts, "attempted_at")
        prior = self._clock(epoch)
        clock = max([c for c in (prior, seen) if c is not None], default=None)
        latest = ingest.usable_bodies(attempts).join(
            attempts.select("fetch_id", "attempted_at"), "fetch_id")
        body = batch.join(latest.select("fetch_id"), "fetch_id", "left_semi")
        counts = ingest.counts_by_fetch(ingest.parse_lines(body))
        staged_old = state.read_version(spark, self.table("staging"), epoch, STAGED)
        hours_old = state.read_version(spark, self.table("staging_hours"), epoch, STAGED_HOURS)
        new_hours = latest.select("hour", "fetch_id", "attempted_at")
        # A later usable attempt of an hour replaces the staged one, never adds to it.
        keep_old = hours_old.join(new_hours.select("hour"), "hour", "left_anti")
        hours_open = keep_old.unionByName(new_hours).checkpoint(eager=True)
        days = sorted({h.date() for h in collect_times(hours_open, "hour")})
        stored = store.stored_hour_list(spark, self.store_path, days)
        hours_all = hours_open.join(stored, "hour", "left_anti")
        rows_all = (staged_old.join(keep_old.select("fetch_id"), "fetch_id", "left_semi")
                    .unionByName(counts.join(latest.select("fetch_id", "attempted_at"), "fetch_id")
                                 .select(*STAGED.fieldNames()))
                    .join(hours_all.select("fetch_id"), "fetch_id", "left_semi"))
        rows_all, hours_all = rows_all.checkpoint(eager=True), hours_all.checkpoint(eager=True)
        self._settle(rows_all, hours_all, clock, epoch)

    def _settle(self, rows: DataFrame, hours: DataFrame, clock, epoch: int) -> None:
        spark = self.spark
        if clock is not None:
            final = F.col("hour") <= F.lit(to_utc(clock) - timedelta(hours=self.lag))
            promote = rows.where(final)
            if not promote.isEmpty():
                store.write_hours(promote.select("hour", "repo_name", "count"), self.store_path)
            rows, hours = rows.where(~final), hours.where(~final)
        state.write_version(rows, self.table("staging"), epoch)
        state.write_version(hours, self.table("staging_hours"), epoch)
        state.write_version(spark.createDataFrame([(clock,)], CLOCK), self.table("clock"), epoch)
        if clock is not None:
            state.write_version(self.board_at(clock), self.table("board"), epoch)

    def staged(self) -> DataFrame:
        return state.read_version(self.spark, self.table("staging"), None, STAGED)

    def hourly(self, since, until) -> DataFrame:
        """Store plus staged hours: every counted hour in ``[since, until)``."""
        stored, staged = store.read_store(self.spark, self.store_path), self.staged()
        return (in_range(stored, since, until).select("hour", "repo_name", "count")
                .unionByName(in_range(staged, since, until).select("hour", "repo_name", "count")))

    def board_at(self, as_of) -> DataFrame:
        lo, hi = window_hours(as_of, self.hours_back)
        totals = self.hourly(lo, hi).groupBy("repo_name").agg(F.sum("count").alias("star_count"))
        return ranked_top(totals, "star_count", self.n).select("repo_name", "star_count", "rank")

    def promote(self, as_of) -> None:
        """Write staged hours that are final at ``as_of`` (a clock tick without new bodies)."""
        epoch = max(state.versions(self.spark, self.table("clock")), default=-1) // 1 + 0.5
        rows = self.staged().checkpoint(eager=True)
        hours = state.read_version(self.spark, self.table("staging_hours"), None, STAGED_HOURS).checkpoint(eager=True)
        prior = self._clock(None)
        clock = max([c for c in (prior, to_utc(as_of)) if c is not None])
        self._settle(rows, hours, clock, epoch)

    def board(self) -> DataFrame:
        return state.read_version(self.spark, self.table("board"), None, BOARD)


def body_source(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARCHIVE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_archive_board(spark: SparkSession, landing: str, store_path: str, root: str, fetches: DataFrame,
                      files_per_batch: int | None = None, n: int = 1000) -> ArchiveBoard:
    """Process every body landed so far, resuming from the checkpoint."""
    handler = ArchiveBoard(spark, store_path, root, fetches, n=n)
    q = (body_source(spark, landing, files_per_batch).writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return handler
