"""Mixing sources to target sizes by a threshold on each document's hash.

Every document has a stable hash. A source's share of documents up to a hash threshold
grows with the threshold, so a budget is met by finding where the running size of its hash
buckets crosses it. Only the bucket at the crossing is split again. What is then left of the
budget goes to later documents that fit into it, by another threshold. No step sorts documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from startide.llm.columns import WORD, documents, saved, whole_text

LEVEL_BITS = 12  # a histogram has 4,096 buckets for each source
HASH_BITS = 60
MOST_SOURCES = 100_000
CLOSE = 0.001  # of the target: smaller gaps are left to a single document


def _hash() -> Column:
    """A stable 60-bit hash of the document."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def targets(sizes: dict, weights: list[float], share: float = 1.5, most: float = 2.0) -> dict:
    """Target size of each source, for a mix of ``share`` times the size of all of them.

    ``sizes`` gives each source's size and ``weights`` repeat over its order. No target is
    above ``most`` times its source's size; what is cut there goes to the others by weight.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    left, found, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        found |= {s: most * sizes[s] for s in full} if full else {s: unit * weight[s] for s in open_}
        left -= sum(found[s] for s in full)
        open_ = open_ - full if full else set()
    return found


def thresholds(sized: DataFrame, budgets: DataFrame) -> list[tuple[str | None, int, int, float]]:
    """For each source, the largest hash below which its documents' sizes stay within the budget.

    ``sized`` has source, hash and size, ``budgets`` has source and budget; the result has
    source, below, the first hash not looked at yet, and the part of the budget that is left.
    Each level sums sizes in buckets of one more digit of the hash, within the bucket where
    the budget is crossed.
    """
    spark = sized.sparkSession
    state = budgets.select("source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for used in range(0, HASH_BITS, LEVEL_BITS):
        shift = HASH_BITS - used - LEVEL_BITS
        inside = sized if not used else _matching(sized, state.drop("left")).where(
            F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix"))
        buckets = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("size"))
        running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        buckets = buckets.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
        within = _matching(buckets, state.drop("prefix")).where("before <= left")
        rows = within.groupBy("source").agg(F.max(F.struct("bucket", "before", "left", "size")).alias("at")).select("source", "at.*").collect()
        # One row for each source. The last level's bucket is the document at the crossing.
        state = spark.createDataFrame([(r.source, r.left - r.before, r.bucket) for r in rows],
                                      "source string, left double, prefix long")
    # A source's very last document can fit as well.
    fits = [r.before + r["size"] <= r.left for r in rows]
    return [(r.source, r.bucket + fit, r.bucket + 1, r.left - r.before - r["size"] * fit) for r, fit in zip(rows, fits)]


def fill(sized: DataFrame, budgets: dict, close: dict) -> tuple[dict, dict]:
    """The cuts (start, below, most) that fill each source's budget, and what is left of it.

    A cut takes the documents with a hash from ``start`` to under ``below`` and a size of
    ``most`` at most. A document that is too large for what is left is passed over, until at
    most ``close`` is left or nothing more fits.
    """
    left, start, cuts = dict(budgets), dict.fromkeys(budgets, 0), {s: [] for s in budgets}
    open_ = list(budgets)
    while open_:
        state = sized.sparkSession.createDataFrame([(s, start[s], float(left[s])) for s in open_], "source string, start long, budget double")
        fitting = _matching(sized.select("source", "hash", "size"), state).where("hash >= start AND size <= budget")
        found = thresholds(fitting.select("source", "hash", "size"), state)
        for source, below, after, rest in found:
            cuts[source].append((start[source], below, float(left[source])))
            start[source], left[source] = after, rest
        open_ = [source for source, *_ in found if left[source] > close[source]]
    return cuts, left


def _matching(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Join what is known of each source, one row at most for each, to rows with a source; null is a source."""
    named = by_source.withColumnRenamed("source", "_of")
    return rows.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")


def plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How to take each source's documents: ``copies`` of all, and one more of some.

    One more is taken of documents within the ``cuts``, and of the document that best
    fills what is then left of the target, whose hash is ``also``. Raises an error for
    over 100,000 sources, as each source has a row on the driver.
    """
    rows = sized.groupBy("source").agg(F.sum("size")).take(MOST_SOURCES + 1)
    if len(rows) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources to mix")
    sizes = {r[0]: r[1] for r in sorted(rows, key=lambda r: (r[0] is None, r[0] or ""))}
    target = targets(sizes, weights, share, most)
    copies = {s: int(target[s] // n) if n else 0 for s, n in sizes.items()}
    cuts, left = fill(sized, {s: target[s] - copies[s] * n for s, n in sizes.items()}, {s: CLOSE * target[s] for s in sizes})
    wanted = sized.sparkSession.createDataFrame(
        [(s, n, float(target[s]), copies[s], cuts[s], float(left[s])) for s, n in sizes.items()],
        "source string, source_size long, target double, copies int, cuts array<struct<start: long, below: long, most: double>>, left double")
    gap = F.abs(F.col("size") - F.col("left"))
    # Rows of one document have the same hash and are taken together.
    others = (_matching(sized, wanted).where(~_within() & (F.col("size") < 2 * F.col("left")))
              .groupBy("source", "hash", "left").agg(F.sum("size").alias("size")).where(gap < F.col("left")))
    fits = others.groupBy("source").agg(F.min_by("hash", F.struct(gap, "hash")).alias("also"))
    return wanted.drop("left").alias("w").join(
        F.broadcast(fits.withColumnRenamed("source", "_of")), F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")


def _within() -> Column:
    return F.exists("cuts", lambda c: (F.col("hash") >= c.start) & (F.col("hash") < c.below) & (F.col("size") <= c.most))


def _taken() -> Column:
    return F.col("copies") + (_within() | F.coalesce(F.col("hash") == F.col("also"), F.lit(False))).cast("int")


def _size() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def _sized(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", "source", _size().alias("size"), _hash().alias("hash")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What a mix takes of each document: (doc_id, size, source_size, target, taken), in words.

    Sources, by name with null last, have the ``weights`` in turn. A document is taken whole,
    up to ``most`` times rounded up. Null and blank texts have size 0. Rows with the same
    doc_id and text are taken alike. Reruns agree.
    """
    sized = _sized(docs)
    return _matching(sized, plan(sized, weights, share, most)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _taken()).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of the mix, each as often as it is taken; columns stay."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", _size().alias("size"), _hash().alias("hash"))
    taken = _matching(rows, plan(_sized(docs), weights, share, most))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), _taken()))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their size, with weights 5, 2 and 1 in turn."""
    return mix(documents(spark, tables_dir))
