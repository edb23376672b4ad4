"""Language identification: word frequencies first, shorter and shorter letter groups for unseen words."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.llm.columns import documents, fold, saved, whole_text

UNKNOWN = "und"
LONGEST = 4  # letters in the longest group tried for an unseen word
BLOCK = 100_000  # words scored at once
REMEMBERED = 100_000  # words whose rows a process keeps at hand


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


@dataclass
class Frequencies:
    """Rows of ``logs``, log frequencies by language, of every known word (in ``^`` and ``$``) and letter group.

    Row 0 speaks for no language.
    """

    languages: list[str]
    words: dict[str, int]
    groups: dict[str, int]
    logs: np.ndarray

    def rows(self, word: str) -> tuple[int, ...]:
        """The row of a known word; of an unseen one, those of the longest known groups it falls into."""
        word = f"^{word}$"
        if (known := self.words.get(word)) is not None:
            return (known,)
        found, start = [], 0
        while start < len(word):
            for size in range(LONGEST, 0, -1):
                if (known := self.groups.get(word[start:start + size])) is not None:
                    found.append(known)
                    break
            start += size
        return tuple(found) or (0,)


def learn(labelled: DataFrame, min_share: float = 2e-5) -> Frequencies:
    """Count words and letter groups by language over all labelled rows (text, lang).

    So a language is learned however rare it is. A piece is known if it makes up ``min_share``
    of its language's words (or groups of its length), so a language has at most
    ``1 / min_share`` pieces of each kind, whatever the corpus size.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    words = saved(rows.select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
                  .select("lang", F.concat(F.lit("^"), "word", F.lit("$")).alias("word"), "count"))
    lengths = F.sequence(F.lit(1), F.lit(LONGEST))
    starts = F.expr("transform(sequence(1, greatest(length(word) - size + 1, 1)), i -> substring(word, i, size))")
    groups = (words.withColumn("size", F.explode(lengths)).where("size <= length(word)")
              .select("lang", "size", "count", F.explode(starts).alias("piece")).where("piece NOT IN ('^', '$')"))
    pieces = saved(words.select("lang", F.lit(0).alias("size"), "count", F.col("word").alias("piece")).union(
        groups.select("lang", "size", "count", "piece")).groupBy("lang", "size", "piece").agg(F.sum("count").alias("n")))
    totals = pieces.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    common = (pieces.join(F.broadcast(totals), ["lang", "size"]).withColumn("share", F.col("n") / F.col("total"))
              .where(F.col("share") >= min_share).select("lang", "size", "piece", "share").toPandas())
    languages = sorted(common["lang"].unique())
    known: tuple[dict, dict] = {}, {}
    rows = [known[size > 0].setdefault(piece, len(known[0]) + len(known[1]) + 1)
            for size, piece in zip(common["size"], common["piece"])]
    logs = np.full((max(rows, default=0) + 1, len(languages)), np.log(min_share / 4))
    logs[rows, [languages.index(x) for x in common["lang"]]] = np.log(common["share"])
    logs[0] = 0
    return Frequencies(languages, *known, logs)


def guesser(spark: SparkSession, model: Frequencies) -> Callable[[Column], Column]:
    """A function of a text column: its likeliest language and that one's probability among those known."""
    shared = spark.sparkContext.broadcast(model)
    seen: dict[str, tuple[int, ...]] = {}

    def table(words: pa.DictionaryArray, model: Frequencies) -> np.ndarray:
        """Mean log frequency of each word of the dictionary, by language."""
        distinct = words.dictionary.to_pylist()
        if len(seen) > REMEMBERED:
            seen.clear()
        for word in distinct:
            if word not in seen:
                seen[word] = model.rows(word)
        rows = [seen[w] for w in distinct]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        logs = model.logs[np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum())]
        return np.add.reduceat(logs, np.cumsum(sizes) - sizes) / sizes[:, None]

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def likeliest(texts: pa.Array) -> pa.Array:
        model, ends = shared.value, texts.offsets.to_numpy()
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        some = np.flatnonzero(np.diff(ends))
        if len(some) and model.languages:
            sums, owners = np.zeros((len(texts), len(model.languages))), np.repeat(np.arange(len(texts)), np.diff(ends))
            for start in range(0, len(owners), BLOCK):
                words = texts.values.slice(ends[0] + start, min(BLOCK, len(owners) - start)).dictionary_encode()
                owner = owners[start:start + BLOCK]
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sums[owner[first]] += np.add.reduceat(table(words, model)[words.indices.to_numpy()], first)
            sums = sums[some]
            odds = np.exp(sums - sums.max(axis=1, keepdims=True))
            lang[some] = np.array(model.languages, object)[odds.argmax(axis=1)]
            score[some] = 1 / odds.sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return lambda text: likeliest(_words(text))


def identify(docs: DataFrame, model: Frequencies) -> DataFrame:
    """Language of every document, as (doc_id, lang_pred, score).

    ``lang_pred`` is the language under which the text's words are likeliest and ``score``
    its probability among the known ones. Null texts and texts without a letter, and every
    text where nothing was learned, give ``und`` and 0. Ties go to the first language by name.
    """
    guess = guesser(docs.sparkSession, model)
    return docs.select("doc_id", guess(whole_text()).alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language can be told with a probability of ``min_score``; columns stay.

    Learns from the documents' own ``lang``. Texts without a letter go.
    """
    guess = guesser(docs.sparkSession, learn(docs))
    found = docs.select(F.struct(*docs.columns).alias("row"), guess(whole_text()).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= min_score)).select("row.*")


def held_out_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a model that never saw a quarter of them (``held_out``)."""
    docs = documents(spark, tables_dir)
    held_out = fold(4) == 2
    found = identify(docs.withColumn("doc_id", F.struct("doc_id", held_out.alias("held_out"))), learn(docs.where(~held_out)))
    return found.select("doc_id.*", "lang_pred", "score")
