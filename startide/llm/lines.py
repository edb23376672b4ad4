"""Quality rules: repetition within a document, and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.llm.columns import documents, saved, whole_text

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words in a window looked for elsewhere in the text
MOST_BROADCAST = 1_000_000  # lines over the limit that are sent to every executor


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, also where it is used inside another lambda."""
    return F.transform(F.array(value), then)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""
    def covered(at: Column) -> Column:  # sorted starts of such windows: each adds the words up to the next
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def starts(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return _let(ordered, lambda o: F.sort_array(F.filter(F.transform(o, lambda x, k: F.when(
            ((k > 0) & (F.get(o, k - 1).w == x.w)) | F.coalesce(F.get(o, k + 1).w == x.w, F.lit(False)), x.i)),
            lambda i: i.isNotNull())))

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _let(starts(w), covered)).otherwise(0))

    return _let(F.transform(words, lambda w: F.xxhash64(w)),
                lambda h: F.when(F.size(h) >= WINDOW, count(h)).otherwise(0)).cast("long")


def measures(text: Column) -> list[Column]:
    """Words, characters in words, markup symbols, repeated lines and repeated words of a text."""
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return [F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words")]


def _plain_lines(text: Column) -> Column:
    """The text's lines, as many as it has, in lower case with single spaces and none at their ends."""
    plain = F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " "))
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def _without(text: Column, common: Column) -> Column:
    """The text without the lines whose hashes are in ``common``."""
    return _let(F.transform(_plain_lines(text), lambda x: F.xxhash64(x)), lambda hashes: F.array_join(
        F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(common, F.get(hashes, i))), "\n"))


def _line_chars(text: Column) -> Column:
    return F.aggregate(_plain_lines(text), F.lit(0).cast("long"), lambda total, line: total + F.length(line))


def clean(docs: DataFrame, host: str = "source", most_docs: int = 10, least_left: float = 0.5) -> DataFrame:
    """Every document's text without common lines, with measures and verdict.

    The result is (doc_id, n_words, ..., base_failed, line_chars, removed_chars, kept, text);
    ``text`` is null where the document isn't kept.

    Lines are compared in lower case with single spaces. A line counts once for each
    different text of a host. Lines in more than ``most_docs`` of a host's texts are removed,
    however many texts the host has; a document is depleted, and not kept, if less than
    ``least_left`` of its characters in lines remains. Texts of under 10 words, and those
    with over a fifth of their words repeated, fail before that. A null text has no words; a
    null host is a host.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), whole_text().alias("text"))
    key = F.xxhash64("text").alias("key")
    hashes = F.array_distinct(F.transform(F.array_remove(_plain_lines(F.col("text")), ""), lambda x: F.xxhash64(x)))
    texts = saved(rows.select("host", key, hashes.alias("lines")).groupBy("host", "key").agg(F.any_value("lines").alias("lines")))
    each = texts.select("host", "key", F.explode("lines").alias("line"))
    over = saved(each.groupBy("host", "line").count().where(F.col("count") > most_docs)
                 .select(F.col("host").alias("at"), F.col("line").alias("common")))
    if over.count() <= MOST_BROADCAST:
        over = F.broadcast(over)
    found = (each.join(over, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("at")))
             .groupBy(F.col("host").alias("at"), F.col("key").alias("of")).agg(F.collect_list("common").alias("common")))
    measured = rows.select("doc_id", "host", "text", key, *measures(F.col("text")), _line_chars(F.col("text")).alias("line_chars"))
    cleaned = measured.join(found, (F.col("key") == F.col("of")) & F.col("host").eqNullSafe(F.col("at")), "left").withColumn(
        "text", F.when(F.col("common").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("common"))))
    left = F.when(F.col("common").isNull(), F.col("line_chars")).otherwise(_line_chars(F.col("text")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = cleaned.select("*", failed.alias("base_failed"), (F.col("line_chars") - left).alias("removed_chars"))
    kept = ~F.col("base_failed") & (F.col("line_chars") - F.col("removed_chars") >= least_left * F.col("line_chars"))
    return judged.withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "line_chars", "removed_chars", "kept", F.when(F.col("kept"), F.col("text")).alias("text"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document and the text that is left of it, with its source as the host."""
    return clean(documents(spark, tables_dir))
