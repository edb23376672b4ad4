"""Raw hourly archives: gzip JSON-lines files named ``yyyy-MM-dd-H.json.gz``.

Gzip is not splittable, so each file is read by one task; the hour comes from the file
name, never from event times. Only files of that name form are read. ``file_outcomes``
tells damaged files from whole ones, so that ``read_whole_files`` can leave them out
instead of failing or counting their readable start.
"""

from __future__ import annotations

import gzip
import io
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.functions.columns import hour_from_archive

BLOCK = 1 << 22  # bytes unpacked at once


def lines_in(data: bytes) -> int | None:
    """How many lines a gzip body unpacks to; None unless it is a stream with its end and a right checksum."""
    lines, last = 0, b"\n"
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(data)) as stream:
            while block := stream.read(BLOCK):
                lines, last = lines + block.count(b"\n"), block[-1:]
    except (OSError, EOFError, zlib.error):
        return None
    return lines + (last != b"\n") if data else None


def is_whole_gzip(data: bytes) -> bool:
    """Whether the bytes are a gzip stream with its end and a right checksum."""
    return lines_in(data) is not None


def file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, path, outcome`` of every archive file in ``folder``: ``read`` or ``damaged``."""
    @F.arrow_udf("boolean")
    def whole(contents: pa.Array) -> pa.Array:
        return pa.array([is_whole_gzip(c.as_py()) for c in contents], pa.bool_())

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json.gz").load(folder)
    found = files.select(F.col("_metadata.file_name").alias("archive"), "path",
                         F.when(whole("content"), "read").otherwise("damaged").alias("outcome"))
    # Spark's readers pass over files without a byte.
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "*.json.gz")
    listed = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    empty = [(f.getPath().getName(), f.getPath().toString(), "damaged") for f in listed if f.getLen() == 0]
    return (found.union(spark.createDataFrame(empty, "archive string, path string, outcome string"))
            .where(hour_from_archive("archive").isNotNull()))


def read_whole_files(spark: SparkSession, outcomes: DataFrame) -> DataFrame:
    """The lines of the files that ``file_outcomes`` found whole. There is one path for each hour."""
    paths = [r.path for r in outcomes.where("outcome = 'read'").select("path").collect()]
    return _lines(spark.read.option("lineSep", "\n").text(paths)) if paths else spark.createDataFrame(
        [], "archive string, line_id long, line string")


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, line_id, line`` for every line of the archives in ``folder``; a damaged file fails the read.

    ``line_id`` is unique within a read but not a position in the file.
    """
    return _lines(spark.read.option("pathGlobFilter", "*.json.gz").option("lineSep", "\n").text(folder))


def _lines(text: DataFrame) -> DataFrame:
    return text.select(F.col("_metadata.file_name").alias("archive"),
                       F.monotonically_increasing_id().alias("line_id"),
                       F.col("value").alias("line"))
