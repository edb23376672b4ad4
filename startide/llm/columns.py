"""Small pieces shared by the text operators: words, whole texts, folds and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.session import work_root

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def whole_text(name: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def fold(count: int, key: str = "doc_id") -> Column:
    """A stable fold number of a row, from the CRC-32 of its key as text; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % count, F.lit(0))


def sampled(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """All rows if there are at most ``most``; else about that many, chosen by the hash of their key."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * most / total))


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the cluster's shared checkpoint folder."""
    work_root(rows.sparkSession)
    return rows.checkpoint()
