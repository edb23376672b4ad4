"""Jobs over the archive download log and landed bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from startide.operators import ingest
from startide.session import ensure_utc, fresh_dir
from startide.sources import archives, downloads
from startide.sources.tables import read_table


def _parsed_usable(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    fetches = read_table(spark, tables, "archive_fetches")
    lines = read_table(spark, tables, "archive_lines")
    return ingest.parse_lines(ingest.usable_lines(fetches, lines))


def archive_fetch(spark, tables):
    """Outcome of each archive's downloads and the attempt that supplies its body."""
    ensure_utc(spark)
    return ingest.archive_outcomes(read_table(spark, tables, "archive_fetches"))


def archive_scan(spark, tables):
    """Usable archive lines parsed into events (JSON objects only)."""
    return (_parsed_usable(spark, tables).where("is_object")
            .select("archive", "line_no", "hour", "type", "repo_name"))


def star_events(spark, tables):
    """Star events of usable bodies."""
    return ingest.star_events(_parsed_usable(spark, tables)).select("archive", "line_no", "hour", "repo_name")


def hourly_counts(spark, tables):
    """Star counts per archive hour and repository."""
    return ingest.hourly_counts(_parsed_usable(spark, tables))


def archive_quality(spark, tables):
    """Line accounting per usable body."""
    ensure_utc(spark)
    return ingest.archive_quality(read_table(spark, tables, "archive_fetches"),
                                  read_table(spark, tables, "archive_lines"))


def quarantine_lines(spark, tables, out=None):
    """Lines that cannot be counted, written unchanged to their own table and read back."""
    target = out or fresh_dir(spark, "quarantine")
    ingest.quarantine_lines(_parsed_usable(spark, tables)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def duplicate_events(spark, tables):
    """Event ids repeated across usable lines."""
    return ingest.duplicate_events(_parsed_usable(spark, tables))


def distinct_stargazers(spark, tables):
    """Stars and exact distinct stargazers per repository and day."""
    return ingest.distinct_stargazers(_parsed_usable(spark, tables))


def approx_distinct_stargazers(spark, tables):
    """Stars and sketched distinct stargazers per repository and day."""
    return ingest.approx_distinct_stargazers(_parsed_usable(spark, tables))


def stars_by_repo_id(spark, tables):
    """Stars per permanent repository id, under the latest name."""
    return ingest.stars_by_repo_id(_parsed_usable(spark, tables))


def repo_activity(spark, tables):
    """Stars beside development work per repository, to tell living projects from mere hype."""
    return ingest.repo_activity(_parsed_usable(spark, tables))


def one_off_stargazers(spark, tables):
    """How many of each repository's stargazers did nothing else."""
    return ingest.one_off_stargazers(_parsed_usable(spark, tables))


def related_repos(spark, tables):
    """For each repository, the ten others whose stargazers are most like its own."""
    return ingest.related_repos(_parsed_usable(spark, tables))


def count_archive_files(spark: SparkSession, folder: str, outcomes_out: str | None = None) -> DataFrame:
    """Star counts per hour and repository from a folder of raw archives.

    A damaged file adds nothing. Each file's outcome is written to ``outcomes_out``, or to a
    fresh folder under the session's work folder.
    """
    ensure_utc(spark)
    target = outcomes_out or fresh_dir(spark, "archive-outcomes")
    archives.file_outcomes(spark, folder).write.mode("overwrite").parquet(target)
    return ingest.hourly_counts(ingest.parse_lines(archives.read_whole_files(spark, spark.read.parquet(target))))


def download_archives(wanted: DataFrame, transport: downloads.Transport, folder: str, most: int = 5,
                      requests_out: str | None = None) -> DataFrame:
    """Download the wanted archives to ``folder`` and tell how each ended; a rerun requests only what hasn't landed.

    ``count_archive_files`` counts the stars of what landed. Every request's outcome is
    written to ``requests_out``, or to a fresh folder under the session's work folder.
    """
    spark = wanted.sparkSession
    target = requests_out or fresh_dir(spark, "archive-requests")
    downloads.download(wanted, transport, folder, f"{folder.rstrip('/')}-requests", most).write.mode("overwrite").parquet(target)
    return downloads.download_outcomes(spark.read.parquet(target))
