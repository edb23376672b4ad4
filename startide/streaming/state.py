"""Tables that hold a ``foreachBatch`` stream's outputs and state.

An output table has one folder for each micro-batch, ``epoch=N``, which appears whole and is
never changed, so a batch that Spark replays after a failure neither loses nor repeats rows.
A state table keeps its last two versions: a replayed batch starts from the same one again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH_DIR = re.compile(r"^epoch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def epochs(spark: SparkSession, table: str) -> list[int]:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        m = EPOCH_DIR.match(st.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def write_once(df: DataFrame, table: str, epoch: int) -> None:
    """Add an epoch's rows to a table that another stream may be reading: they appear all at once, and only once.

    A replayed batch finds its epoch there and leaves it.
    """
    spark = df.sparkSession
    if epoch in epochs(spark, table):
        return
    hidden = f"{make_table(spark, table)}/_epoch-{epoch}-{uuid.uuid4().hex}"
    df.write.parquet(hidden)
    fs, written = _fs(spark, hidden)
    if not fs.rename(written, _fs(spark, f"{table}/epoch={epoch}")[1]):
        raise OSError(f"epoch {epoch} of {table} could not be added")


def make_table(spark: SparkSession, table: str) -> str:
    """Make the table's folder unless it is there, and return its path."""
    fs, p = _fs(spark, table)
    fs.mkdirs(p)
    return table


def read_epoch(spark: SparkSession, table: str, epoch: int, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table}/epoch={epoch}")


def operator_state(spark: SparkSession, checkpoint: str, operator: str) -> DataFrame | None:
    """The newest state (key, value) of a stream's operator, by Spark's own reader; None before its first batch."""
    fs, p = _fs(spark, f"{checkpoint}/state")
    if not fs.exists(p):
        return None
    known = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName") == operator).first()
    return known and spark.read.format("statestore").option("operatorId", known.operatorId).load(checkpoint)


def write_version(df: DataFrame, table: str, epoch: float) -> None:
    """Write a state table as of an epoch, over the version before the last one.

    A replayed batch reads the version before its own, so two places are enough, however long
    a stream runs. Work between two batches is half an epoch, with a place of its own.
    """
    marker = df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema], F.lit(True).alias("_mark"))
    place = "between" if epoch % 1 else int(epoch) % 2
    (df.withColumn("_mark", F.lit(False)).unionByName(marker).withColumn("_epoch", F.lit(float(epoch)))
     .write.mode("overwrite").parquet(f"{table}/version={place}"))


def versions(spark: SparkSession, table: str) -> dict[float, str]:
    """The epochs whose state is there, with their folders."""
    found = {}
    for place in ("0", "1", "between"):
        folder = f"{table}/version={place}"
        fs, done = _fs(spark, f"{folder}/_SUCCESS")
        if fs.exists(done):
            found[spark.read.schema("_epoch double, _mark boolean").parquet(folder).where("_mark").first()[0]] = folder
    return found


def read_version(spark: SparkSession, table: str, before: float | None, schema) -> DataFrame:
    """The newest version written before epoch ``before`` (any epoch when None); empty if none."""
    found = {e: folder for e, folder in versions(spark, table).items() if before is None or e < before}
    if not found:
        return spark.createDataFrame([], schema)
    kept = spark.createDataFrame([], schema).schema.add("_mark", "boolean")
    return spark.read.schema(kept).parquet(found[max(found)]).where("NOT _mark").drop("_mark")


def read_all(spark: SparkSession, table: str, schema, upto: int | None = None) -> DataFrame:
    """The union of all output epochs (up to ``upto``)."""
    found = [e for e in epochs(spark, table) if upto is None or e <= upto]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/epoch={e}" for e in found])
