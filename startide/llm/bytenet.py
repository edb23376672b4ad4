"""A quality classifier: a small convolutional network over the bytes of whole texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.llm.columns import documents, fold, sampled, whole_text

WIDTH, STRIDE, FILTERS = 8, 4, 16  # bytes in a chunk, bytes between chunks, learned filters
BLOCK = 1 << 18  # chunks filtered at once


@dataclass
class Network:
    """``filters`` has each filter's weight for every byte value at every place of a chunk."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        return cls(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32))

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's highest answer over all chunks, the chunk that gave it, and the padded bytes."""
        chunks = max(0, -(-(len(text) - WIDTH) // STRIDE)) + 1
        data = np.frombuffer(text.ljust((chunks - 1) * STRIDE + WIDTH, b"\0"), np.uint8)
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for start in range(0, chunks, BLOCK):
            end = min(chunks, start + BLOCK)
            answer = sum(self.filters[i][data[start * STRIDE + i:(end - 1) * STRIDE + i + 1:STRIDE]] for i in range(WIDTH))
            at = answer.argmax(axis=0)
            top = answer[at, np.arange(FILTERS)]
            where, best = np.where(top > best, at + start, where), np.maximum(best, top)
        return best + self.bias, where, data

    def score(self, text: bytes) -> float:
        top, _, _ = self.pooled(text)
        return float(1 / (1 + np.exp(-(np.maximum(top, 0) @ self.output + self.offset[0]))))

    def gradient(self, texts: list[bytes], labels: list[int]) -> Network:
        found = Network(*(np.zeros_like(getattr(self, f.name)) for f in fields(self)))
        for text, label in zip(texts, labels):
            top, where, data = self.pooled(text)
            active = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-(active @ self.output + self.offset[0]))) - label) / len(texts)
            found.output += error * active
            found.offset += error
            back = error * self.output * (top > 0)
            found.bias += back
            for i in range(WIDTH):
                found.filters[i, data[where * STRIDE + i], np.arange(FILTERS)] += back
        return found


def fit(texts: list[bytes], labels: list[int], rounds: int = 6, batch: int = 32, rate: float = 0.01) -> Network:
    """Train a network by Adam on shuffled batches."""
    rng = np.random.default_rng(7)
    network, step = Network.fresh(rng), 0
    names = [f.name for f in fields(network)]
    mean, square = ({n: np.zeros_like(getattr(network, n)) for n in names} for _ in range(2))
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for start in range(0, len(texts), batch):
            rows, step = order[start:start + batch], step + 1
            gradient = network.gradient([texts[r] for r in rows], [labels[r] for r in rows])
            for n in names:
                g = getattr(gradient, n)
                mean[n] += 0.1 * (g - mean[n])
                square[n] += 0.01 * (g * g - square[n])
                change = mean[n] / (1 - 0.9 ** step) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)
                setattr(network, n, getattr(network, n) - np.float32(rate) * change)
    return network


def learn(labelled: DataFrame, sample_rows: int = 3000, most_chars: int = 50_000) -> Network:
    """Fit on about ``sample_rows`` rows (doc_id, text, label) at most, none over ``most_chars`` long.

    Only this sample comes to the driver. Without a labelled row every text scores near a half.
    """
    usable = labelled.where(F.col("label").isin(0, 1) & (F.length(whole_text()) <= most_chars))
    rows = sampled(usable, sample_rows).select(whole_text().cast("binary"), "label", "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    return fit([bytes(t) for t in rows.iloc[:, 0]], rows["label"].tolist())


def scorer(spark: SparkSession, network: Network) -> Callable[[Column], Column]:
    """A function of a text column: the probability that its label is 1, from the whole text."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return lambda text: probability(text.cast("binary"))


def held_out_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, by a network that never saw the labels of a fifth of them (``held_out``)."""
    docs, held_out = documents(spark, tables_dir), fold(5) == 0
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("label")))
    score = scorer(spark, learn(docs.select("doc_id", "text").join(labels, "doc_id")))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
