"""A language model of hashed features: class-factored maximum entropy over words.

A word's probability is that of its class, times that of its group within the class, times the
word's share of its group. The first two are softmaxes that sum the weights of three features:
the previous word, the two previous words, and the previous word with the one three places back
(skipping one). So every feature holds the previous word, and all text that follows a word can
be dealt to one task, which owns those features' weights: it fits them by gradient steps with
exact expectations, and scores the same tokens. The number of tasks, and with it that of the
weights, grows with the text. What follows a very common word is divided further, by the words
before it.

Texts are known by their 64-bit hash, so equal texts score alike and are read once a block. A null
text is an end alone, as is an empty one. Tasks get a block's tokens, and return sums for its texts,
as compressed columns, since nearly all that this model writes to disk is what tasks send each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.llm.columns import documents, fold, saved, whole_text

CLASSES = 64  # the last is the end of the text; each has as many groups of words
END = (CLASSES - 1) * CLASSES
COMMON = 1e-6  # words with this share of all tokens are known to every task: a million at most
SHARE = 500_000  # tokens that one task fits at once, about
CHUNK = 1 << 12  # tokens scored at once, in the processor's cache
BLOCK = 1000  # texts whose features are held at once
ROUNDS = 2  # gradient steps
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse
HALF = np.uint64(32)
RANKS = 1 << 20  # common words have their rank as number; others have one above, from their hash

# Columns of numbers that tasks send each other.
COUNTS = {"word": np.uint64, "n": np.int64}
TEXTS = {"key": np.int64, "tokens": np.int64, "known": np.int64, "counts": np.float64, "groups": np.float64}
EVENTS = {"text": np.uint16, "learnt": np.float32, "first": np.uint32, "two": np.uint32, "three": np.uint32, "group": np.uint16}
RARE = {"text": np.uint16, "word": np.uint64}
PARTS = {"text": np.uint16, "part": np.float32}
FOUND = {"text": np.uint16, "known": np.uint32, "counts": np.float64}


def packed(kinds: dict[str, type], *columns: np.ndarray) -> list[bytes]:
    """Columns of numbers, compressed byte by byte, since the high bytes of a column are much alike."""
    codec, found = pa.Codec("zstd"), [len(columns[0]).to_bytes(8, "little")]
    for column, kind in zip(columns, kinds.values()):
        for part in column.astype(kind).view(np.uint8).reshape(len(column), np.dtype(kind).itemsize).T:
            found.append(codec.compress(np.ascontiguousarray(part), asbytes=True) if part.any() else b"")
    return found


def unpacked(kinds: dict[str, type], rows: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns of all rows in one, and the row that each of their numbers is from; null rows have none."""
    rows = rows.to_pylist()
    sizes = np.array([int.from_bytes(row[0], "little") if row else 0 for row in rows], np.int64)
    codec, ends, place, columns = pa.Codec("zstd"), np.cumsum(sizes), 1, []
    for kind in kinds.values():
        width = np.dtype(kind).itemsize
        column = np.zeros((int(sizes.sum()), width), np.uint8)
        for row, size, end in zip(rows, sizes.tolist(), ends.tolist()):
            for i in range(width if size else 0):
                if row[place + i]:
                    column[end - size:end, i] = np.frombuffer(codec.decompress(row[place + i], size), np.uint8)
        columns.append(column.reshape(-1).view(kind))
        place += width
    return columns, np.repeat(np.arange(len(rows)), sizes)


def _lower_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of words in each text, and all words with A to Z in lower case."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pc.fill_null(pc.list_value_length(words), 0).to_numpy().astype(np.int64), words.flatten()


def _mix(numbers: np.ndarray) -> np.ndarray:
    mixed = numbers * MIX
    return (mixed ^ (mixed >> HALF)) * MIX


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, from running sums over all of them."""
    if not len(words):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends -= ends[0]
    powers, inverse = np.full((2, len(data) + 1), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_mix(np.arange(1, 257, dtype=np.uint64))[data] * powers[:-1], out=sums[1:])
    return _mix((sums[ends[1:]] - sums[ends[:-1]]) * inverse[ends[:-1]])


def word_groups(hashes: np.ndarray) -> np.ndarray:
    """Each word's group; the groups of one class follow each other."""
    return ((hashes >> HALF) % np.uint64(END)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; the empty word stands for the end of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _lower_words(batch.column(0))[1].value_counts()
            distinct = pa.concat_arrays([found.field("values"), pa.array([""])])
            yield pa.RecordBatch.from_arrays([distinct, pa.array(np.append(found.field("counts").to_numpy(), batch.num_rows))], ["word", "n"])

    return docs.select(whole_text()).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shortened(counts: DataFrame, least: float) -> DataFrame:
    """Counts of words, many in a row: (words, n) of those counted ``least`` times, (rare) hashes and counts of the others."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch["word"], batch["n"].to_numpy()
            common = (n >= least) | pc.equal(words, "").to_numpy(zero_copy_only=False)
            rare = packed(COUNTS, word_hashes(words.filter(pa.array(~common))), n[~common])
            found = (words.filter(pa.array(common)), pa.array(n[common]), pa.array(rare))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in found], ["words", "n", "rare"])

    return counts.mapInArrow(shorten, "words array<string>, n array<long>, rare array<binary>")


@dataclass
class Vocabulary:
    """Common words with their counts, and each group's tokens and distinct words."""

    words: pa.Array
    counts: np.ndarray
    tokens: np.ndarray
    distinct: np.ndarray


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What every task knows of the shortened counts; common words are in order of their counts."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CLASSES**2), np.int64)
        for batch in batches:
            (words, n), _ = unpacked(COUNTS, batch["rare"])
            groups = word_groups(words)
            total += np.array([np.bincount(groups, x, CLASSES**2) for x in (n, None)]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(CLASSES**2), *total)], ["group", "n", "words"])

    rare = counts.select("rare").mapInArrow(sums, "group long, n long, words long").groupBy("group").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toArrow()
    tokens, distinct = np.zeros((2, CLASSES**2), np.int64)
    tokens[rare["group"].to_numpy()], distinct[rare["group"].to_numpy()] = rare["n"].to_numpy(), rare["words"].to_numpy()
    common = counts.select(F.explode(F.arrays_zip("words", "n")).alias("w")).select("w.words", "w.n").orderBy(F.desc("n"), "words").toArrow()
    words, n = common["words"].combine_chunks().cast(pa.string()), common["n"].to_numpy()
    end = pc.equal(words, "").to_numpy(zero_copy_only=False)
    groups = np.where(end, END, word_groups(word_hashes(words)))
    np.add.at(tokens, groups, n)
    np.add.at(distinct, groups, 1)
    return Vocabulary(words.filter(pa.array(~end)), n[~end], tokens, distinct)


def contexts(sizes: np.ndarray, hashes: np.ndarray, ranks: np.ndarray, known: Vocabulary, tasks: int) -> tuple[np.ndarray, ...]:
    """For each token, ends of texts included: its group, a hash of the word before it, and numbers of the two before that.

    ``ranks`` are the words' places among the common ones, or -1.
    """
    ends = np.cumsum(sizes + 1) - 1
    place = np.ones(len(hashes) + len(sizes), bool)
    place[ends] = False
    words, groups, numbers = np.zeros(len(place), np.uint64), np.full(len(place), END), np.zeros(len(place), np.uint32)
    words[place], groups[place] = hashes, word_groups(hashes)
    numbers[place] = np.where(ranks < 0, RANKS + 1 + hashes % np.uint64(15 * RANKS - 1), ranks + 1)
    # A common word's followers are divided into this many parts.
    parts = np.append(np.ceil(known.counts * (2 * tasks / max(1, known.tokens.sum()))), 1).astype(np.uint64)
    spread = np.ones(len(place), np.uint64)
    spread[place] = parts[ranks]
    position = np.arange(len(place)) - np.repeat(ends - sizes, sizes + 1)

    def before(x: np.ndarray, k: int, none: int = 0) -> np.ndarray:
        return np.where(position >= k, np.roll(x, k), x.dtype.type(none))

    second = _mix(before(words, 2) + before(words, 3) % before(spread, 2, 1))
    return groups, _mix(before(words, 1) + second % before(spread, 1, 1)), before(numbers, 2), before(numbers, 3)


def _task(hashes: np.ndarray, tasks: int) -> np.ndarray:
    return ((hashes >> HALF) * np.uint64(tasks) >> HALF).astype(np.int64)


def _cuts(task: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each task of a sorted array, and where it is."""
    cuts = np.flatnonzero(np.diff(task, prepend=-1, append=-1)) if len(task) else []
    return ((int(task[start]), slice(start, end)) for start, end in zip(cuts, cuts[1:]))


ROW = "task long, block long, texts array<binary>, events array<binary>, rare array<binary>, counts array<binary>"


def _rows(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 2 + [pa.list_(pa.binary())] * 4
    return pa.RecordBatch.from_pylist(rows, pa.schema([(c.split()[0], kind) for c, kind in zip(ROW.split(", "), kinds)]))


def _deal(docs: DataFrame, shared: Broadcast, tasks: int, shards: int) -> DataFrame:
    """Each block of texts, one row for each task that gets some of its tokens; ``docs`` has key, text and train.

    The counts of rare words are in the first ``shards`` tasks, and asked for there.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        in_group, ends = np.log10(known.tokens + known.distinct + 1.0), int(known.tokens[END])
        blocks = (b.slice(start, BLOCK) for b in batches for start in range(0, b.num_rows, BLOCK))
        for block, batch in enumerate(blocks, TaskContext.get().partitionId() << 32):
            keys, which, copy = np.unique(batch["key"].to_numpy(), return_index=True, return_inverse=True)
            learnt = np.bincount(copy, batch["train"].to_numpy(zero_copy_only=False))  # copies to learn from
            sizes, words = _lower_words(batch["text"].take(pa.array(which)))
            ranks, hashes = pc.fill_null(pc.index_in(words, value_set=known.words), -1).to_numpy(), word_hashes(words)
            text, rare = np.repeat(np.arange(len(sizes)), sizes), ranks < 0
            rows = defaultdict(dict)
            groups, first, two, three = contexts(sizes, hashes, ranks, known, tasks)
            task = _task(first, tasks)
            order = np.argsort(task.astype(np.uint64) << HALF | first & np.uint64(0xFFFFFFFF))
            of = np.repeat(np.arange(len(sizes)), sizes + 1)
            columns = [x[order] for x in (of, learnt[of], first.astype(np.uint32), two, three, groups)]
            for number, part in _cuts(task[order]):
                own = [x[part] for x in columns]
                own[2] = np.diff(own[2], prepend=np.uint32(0))
                rows[number]["events"] = packed(EVENTS, *own)
            next(iter(rows.values()))["texts"] = packed(
                TEXTS, keys, sizes + 1, np.bincount(text[~rare], minlength=len(sizes)) + (ends > 0),
                np.bincount(text, np.log10(np.append(known.counts, 0)[ranks] + 1.0), len(sizes)) + np.log10(ends + 1),
                np.bincount(text, in_group[word_groups(hashes)], len(sizes)) + in_group[END])
            task, text, hashes = _task(hashes[rare], shards), text[rare], hashes[rare]
            order = np.argsort(task, kind="stable")
            for number, part in _cuts(task[order]):
                rows[number]["rare"] = packed(RARE, text[order[part]], hashes[order[part]])
            yield _rows([{"task": number, "block": block, **row} for number, row in rows.items()])

    return docs.mapInArrow(deal, ROW)


def _deal_counts(counts: DataFrame, shards: int) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (words, n), _ = unpacked(COUNTS, batch["rare"])
            task = _task(words, shards)
            order = np.argsort(task)
            yield _rows([{"task": number, "counts": packed(COUNTS, words[order[part]], n[order[part]])} for number, part in _cuts(task[order])])

    return counts.select("rare").mapInArrow(deal, ROW)


def _sums(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the sorted keys once, with the sum of its rows; many keys have few rows."""
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes, sums = np.diff(firsts, append=len(keys)), rows.take(firsts, axis=0)
    few = sizes <= 8
    for k in range(1, 8):
        more = np.flatnonzero(few & (sizes > k))
        sums[more] += rows.take(firsts[more] + k, axis=0)
    for i in np.flatnonzero(~few):
        sums[i] = rows[firsts[i]:firsts[i] + sizes[i]].sum(0)
    return keys[firsts], sums


def fitted(features: list[np.ndarray], outcome: np.ndarray, base: np.ndarray, kind: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """Fit the weights of hashed features, and return the log probability of each outcome.

    ``base[kind]`` are the outcomes' log odds without features, and a feature's tokens are all of one
    kind; ``learnt`` says how often a token counts in fitting. A feature needs two of these to have weights. Each step moves a weight by
    what was seen less what the softmax expects, over their sum. Tokens with the same weights and
    kind have the same softmax, which is computed once.
    """
    rows, count = [], 1
    for feature in features:
        slot = np.unique(feature, return_inverse=True)[1]
        often = np.bincount(slot, learnt) >= 2
        number = np.where(often, np.cumsum(often) + count - 1, 0).astype(np.int32)
        count += int(often.sum())
        rows.append(number[slot])
    weights, seen = np.zeros((2, count, base.shape[1]), np.float32)
    training = np.flatnonzero(learnt)
    for row in rows:
        np.add.at(seen.reshape(-1), row[training].astype(np.int64) * base.shape[1] + outcome[training], learnt[training].astype(np.float32))

    same = np.zeros(len(kind), np.uint64)
    for number in (kind, *rows):
        same = _mix(same + number.astype(np.uint64) + np.uint64(1))
    _, one, which = np.unique(same, return_index=True, return_inverse=True)
    order = np.argsort(one)  # as the tokens are, so that near ones share weights in the cache
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    which, one = place[which], one[order]
    rows, kind, often = [row[one] for row in rows], kind[one], np.bincount(which, learnt).astype(np.float32)

    def odds(part) -> np.ndarray:
        found = base[kind[part]]
        for row in rows:
            found += weights.take(row[part], axis=0)
        np.exp(found, out=found)
        found /= found @ np.ones((found.shape[1], 1), np.float32)
        return found

    training = np.flatnonzero(often)
    # Without weights yet, a softmax is that of its kind alone.
    own_kind, met = np.zeros(count, np.int64), np.zeros(count, np.float32)
    for row in rows:
        own_kind[row] = kind
        np.add.at(met, row, often)
    expected = (np.exp(base) / np.exp(base).sum(1, keepdims=True)).take(own_kind, axis=0)
    expected *= met[:, None]
    for step in range(ROUNDS):
        for start in range(0, len(training) if step else 0, CHUNK):
            part = training[start:start + CHUNK]
            share = odds(part) * often[part, None]
            for row in rows:
                own = row[part]
                order = np.flatnonzero(own)  # row 0 has no weights
                order = order[np.argsort(own[order])]
                own, sums = _sums(own[order], share.take(order, axis=0))
                expected[own] += sums
        for start in range(1, count, CHUNK):
            had, due = seen[start:start + CHUNK], expected[start:start + CHUNK]
            weights[start:start + CHUNK] += (had - due) / (had + due + 1)
        expected[:] = 0
    del seen, expected
    order = np.argsort(which)
    ends, found = np.searchsorted(which[order], np.arange(0, len(one) + CHUNK, CHUNK)), np.empty(len(which), np.float32)
    for i, (start, end) in enumerate(zip(ends, ends[1:])):
        part = order[start:end]
        found[part] = np.log(odds(slice(i * CHUNK, (i + 1) * CHUNK))[which[part] - i * CHUNK, outcome[part]])
    return found


def _fit(rows: pa.ChunkedArray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit the features of one task's tokens: (row, text, part), each text's part of the log10 probability."""
    (text, learnt, first, two, three, group), row = unpacked(EVENTS, rows)
    first = np.append(np.uint32(0), np.cumsum(first, dtype=np.uint32))  # sent as steps from zero in each row
    first = first[1:] - first[np.searchsorted(row, np.arange(len(rows)))][row]
    text = row * (1 << 16) + text
    first = first.astype(np.uint64) << np.uint64(24)
    order = np.argsort(first | two)  # equal features together, so that their weights stay in the cache
    text, learnt, first, two, three, group = (x[order] for x in (text, learnt, first, two, three, group))
    kind, outcome = np.divmod(group.astype(np.int64), CLASSES)
    odds = np.log(tokens.reshape(CLASSES, CLASSES) + np.float32(1)).astype(np.float32)
    odds[-1, 1:] = -np.inf  # the end is alone in its class
    classes = np.log(np.exp(odds).sum(1))[None]
    features = [first, first | two, first | three]
    found = fitted(features, kind, classes, np.zeros_like(kind), learnt)
    found += fitted([x * np.uint64(CLASSES) + kind.astype(np.uint64) for x in features], outcome, odds, kind, learnt)
    texts, text = np.unique(text, return_inverse=True)
    return *np.divmod(texts, 1 << 16), np.bincount(text, found / np.log(10))


def _find(rows: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Look up rare words: (row, text, known, counts), the number of a text's words with counts, and the counts' log10."""
    (words, n), _ = unpacked(COUNTS, counts)
    order = np.argsort(words)
    words, n = np.append(words[order], np.uint64(0)), np.append(n[order], 0)
    (text, word), row = unpacked(RARE, rows)
    place = np.searchsorted(words[:-1], word)
    n = np.where(words[place] == word, n[place], 0)
    texts, text = np.unique(row * (1 << 16) + text, return_inverse=True)
    return *np.divmod(texts, 1 << 16), np.bincount(text, n > 0), np.bincount(text, np.log10(n + 1.0))


def _score_task(table: pa.Table, tokens: np.ndarray) -> pa.Table:
    """What one task finds for the texts of each block."""
    table = table.filter(pc.is_valid(table["block"])), table["counts"]
    found = {"parts": (PARTS, _fit(table[0]["events"], tokens)), "found": (FOUND, _find(table[0]["rare"], table[1]))}
    columns = {"block": table[0]["block"], "texts": table[0]["texts"]}
    for name, (kinds, (row, *values)) in found.items():
        rows = [None] * len(table[0])
        for number, part in _cuts(row):
            rows[number] = packed(kinds, *(x[part] for x in values))
        columns[name] = pa.array(rows, pa.list_(pa.binary()))
    return pa.table(columns)


def _sum_block(table: pa.Table) -> pa.Table:
    """The texts of one block, with the sums of what all tasks found."""
    (key, tokens, known, counts, groups), _ = unpacked(TEXTS, table["texts"])
    (text, part), _ = unpacked(PARTS, table["parts"])
    (rare, more, found), _ = unpacked(FOUND, table["found"])
    known = known + np.bincount(rare, more, len(key)).astype(np.int64)
    counts = counts + np.bincount(rare, found, len(key))
    return pa.table({"key": key, "tokens": tokens, "known": known, "counts": counts, "context": np.bincount(text, part, len(key)) - groups})


def score(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every text, learning from those where ``train`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score), an end counting as a token.
    ``base_score`` is that of the words' smoothed frequencies alone. Counts of common words are
    at hand in every task; those of rare words are asked for.
    """
    @F.arrow_udf("long")
    def size(texts: pa.Array) -> pa.Array:
        return pa.array(_lower_words(texts)[0] + 1)

    docs = docs.select("doc_id", F.xxhash64(whole_text()).alias("key"), whole_text().alias("text"), train.alias("train"))
    sizes = docs.select("train", size("text").alias("n")).agg(F.sum("n"), F.sum(F.when(F.col("train"), F.col("n")))).first()
    counts = saved(shortened(count_words(docs.where("train")), COMMON * (sizes[1] or 0)))
    known = vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    total, distinct = int(known.tokens.sum()), int(known.distinct.sum())
    tasks = 1 + (sizes[0] or 0) // SHARE
    shards = min(tasks, 1 + 4 * distinct // SHARE)
    dealt = _deal(docs.select("key", "text", "train"), shared, tasks, shards).union(_deal_counts(counts, shards))
    texts = (dealt.groupBy("task").applyInArrow(lambda table: _score_task(table, shared.value.tokens),
                                                "block long, texts array<binary>, parts array<binary>, found array<binary>")
             .groupBy("block").applyInArrow(_sum_block, "key long, tokens long, known long, counts double, context double"))
    # Copies in several blocks were each scored whole.
    texts = texts.groupBy("key").agg(*(F.max(c).alias(c) for c in ("tokens", "known")), *(F.avg(c).alias(c) for c in ("counts", "context")))
    return docs.select("doc_id", "key").join(texts, "key").select(
        "doc_id", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("counts") + F.col("context")).alias("score"))


def held_out_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likelihood, by a model that never saw a seventh of them (``held_out``)."""
    docs, held_out = documents(spark, tables_dir), fold(7) == 2
    found = score(docs.withColumn("doc_id", F.struct("doc_id", held_out.alias("held_out"))), ~F.col("doc_id.held_out"))
    return found.select("doc_id.*", *found.columns[1:])
