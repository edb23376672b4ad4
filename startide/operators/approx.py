"""Approximate answers with bounded state: count-min leaderboards and population quantiles."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startide.operators.trends import ranked_top


def count_min_sketch(rows: DataFrame, key: str, weight: str, width: int, depth: int) -> DataFrame:
    """A count-min table ``d, b, total`` of ``depth`` x ``width`` cells.

    Each row adds its weight to one cell per hash function. The aggregate has at most
    ``depth * width`` groups whatever the number of keys, so partial aggregation keeps
    every task's state within that bound and the shuffle is at most one cell set per task.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("d"),
                               F.pmod(F.xxhash64(F.lit(i), F.col(key)), F.lit(width)).alias("b"))
                      for i in range(depth)])
    return (rows.select(F.explode(cells).alias("c"), F.col(weight).alias("w"))
            .groupBy(F.col("c.d").alias("d"), F.col("c.b").alias("b")).agg(F.sum("w").alias("total")))


def with_estimates(rows: DataFrame, key: str, sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """Add ``est``: the smallest of a key's cells, never below its true total.

    The sketch has a fixed size (``depth * width`` rows), so each lookup is a broadcast
    join on the executors, with no shuffle of the rows.
    """
    out = rows
    for i in range(depth):
        cell = sketch.where(F.col("d") == i).select(F.col("b").alias(f"_b{i}"), F.col("total").alias(f"_c{i}"))
        out = (out.withColumn(f"_b{i}", F.pmod(F.xxhash64(F.lit(i), F.col(key)), F.lit(width)))
               .join(F.broadcast(cell), f"_b{i}", "left"))
    est = F.least(*[F.col(f"_c{i}") for i in range(depth)])
    return out.withColumn("est", est).drop(*[f"_b{i}" for i in range(depth)], *[f"_c{i}" for i in range(depth)])


def _local_top(n: int):
    def top(batches):
        best = None
        for batch in batches:
            rows = batch if best is None else pd.concat([best, batch], ignore_index=True)
            best = rows.drop_duplicates("repo_name").sort_values(["est", "repo_name"], ascending=[False, True]).head(n)
        if best is not None:
            yield best
    return top


def approx_top(rows: DataFrame, n: int = 1000, eps: float = 0.001, depth: int = 5) -> DataFrame:
    """Top ``n`` repositories by an over-estimate of stars within ``eps`` of the total, w.h.p.

    ``rows``: ``repo_name, count``. Counting state is the sketch. Candidates are each
    partition's ``n`` best distinct names by estimate; since the estimate depends on the
    name alone, the overall top ``n`` is among them, and at most ``n`` rows per
    partition travel to the final ranking.
    """
    width = 1 << max(10, math.ceil(math.log2(16 * math.e / eps)))
    sketch = count_min_sketch(rows, "repo_name", "count", width, depth).checkpoint(eager=True)
    est = with_estimates(rows.select("repo_name"), "repo_name", sketch, width, depth)
    schema = T.StructType([T.StructField("repo_name", T.StringType()), T.StructField("est", T.LongType())])
    local = est.select("repo_name", "est").mapInPandas(_local_top(n), schema)
    cands = local.groupBy("repo_name").agg(F.max("est").alias("star_count"))
    return ranked_top(cands, "star_count", n).select("repo_name", "star_count")


def quantiles(values: DataFrame, column: str, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a column (rank error at most ``1/accuracy`` of the count),
    each with the exact number of values strictly below it."""
    picked = values.agg(F.percentile_approx(column, list(qs), accuracy).alias("v")).collect()[0].v or []
    if not picked:
        return values.sparkSession.createDataFrame([], "q double, daily_stars bigint, below bigint")
    below = values.agg(*[F.sum(F.when(F.col(column) < F.lit(v), 1).otherwise(0)).cast("bigint").alias(f"b{i}")
                         for i, v in enumerate(picked)])
    pairs = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.lit(int(v)).cast("bigint").alias("daily_stars"),
                               F.col(f"b{i}").alias("below")) for i, (q, v) in enumerate(zip(qs, picked))])
    return below.select(F.explode(pairs).alias("x")).select("x.q", "x.daily_stars", "x.below")
