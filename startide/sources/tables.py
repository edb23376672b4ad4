"""Read the input tables of a table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from startide.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``root/name.parquet`` read with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
