"""Periodic runs of words: where a text repeats itself without a break.

A run is a stretch of words with a smallest period q (words q apart are the same) that is at
least two periods long and that no neighbouring word extends.

Periods are found at dyadic scales. At scale t, a position is in the synchronising set if the
least hash among the blocks of t words that start in a window of t + 1 positions is at one of
the window's ends; blocks that are themselves highly periodic don't count. So whether a
position is in the set depends on the next 2t words alone, and each run of a period from 3t
to 6t has two such positions one period apart with equal words behind them. Pairs of equal
words behind propose periods, which are then checked and extended word by word.

Highly periodic stretches have no such positions. The shortest periods are found by comparing
words directly, and where two stretches of one period meet out of step, their common longer
periods follow from where they start and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from startide.llm.columns import whole_text

DIRECT = 5  # periods up to this are found by comparing words directly
BLOCK = 300_000  # bytes of texts searched together
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
NEVER = np.uint64(2 ** 64 - 1)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    mixed = left * MIXERS[0] + right * MIXERS[1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIXERS[0]
    return mixed ^ (mixed >> np.uint64(29))


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each unbroken stretch of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any stretch from a start to before its end."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def proposals(words: np.ndarray, behind: np.ndarray, chosen: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods of chosen positions with equal words behind them, from 3t to 6t apart."""
    order = chosen[np.lexsort((chosen, behind[chosen]))]
    same, found = behind[order], []
    for step in range(1, len(order)):
        apart = order[step:] - order[:-step]
        near = (same[step:] == same[:-step]) & (apart < 6 * t)
        if not near.any():
            break
        pairs = np.flatnonzero(near & (apart >= 3 * t))
        found.append((order[pairs], apart[pairs]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (order[:0], order[:0])


def extended(words: np.ndarray, at: np.ndarray, apart: np.ndarray, t: int) -> np.ndarray:
    """The runs (start, end, period) around proposals that hold, each once."""
    found, width = [], 2 * t
    order = np.lexsort((at, apart))
    at, apart = at[order], apart[order]
    # Proposals of one period that overlap are about the same stretch.
    new = np.concatenate([[True], (apart[1:] != apart[:-1]) | (at[1:] > at[:-1] + width)]) if len(at) else np.zeros(0, bool)
    for part in np.array_split(np.flatnonzero(new), max(1, new.sum() * width // 2_000_000)):
        low, high, gap = at[part], at[part].copy(), apart[part]
        for ends, way in ((low, -1), (high, 1)):
            going = np.arange(len(part))
            while len(going):
                steps = np.arange(width) if way > 0 else np.arange(-1, -width - 1, -1)
                here = ends[going, None] + steps
                there = here + gap[going, None]
                inside = (here >= 0) & (there < len(words))
                equal = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
                whole = equal.all(axis=1)
                ends[going] += way * np.where(whole, width, equal.argmin(axis=1))
                going = going[whole]
        keep = high - low >= gap
        found.append(np.stack([low, high + gap, gap], axis=1)[keep])
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def meeting(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Runs whose period is itself highly periodic: they lie where two runs of one short period meet out of step."""
    found, long_ = [], runs[runs[:, 1] - runs[:, 0] >= 9 * runs[:, 2]]
    long_ = long_[np.lexsort((long_[:, 0], long_[:, 2]))]
    close = (long_[1:, 2] == long_[:-1, 2]) & (long_[1:, 0] <= long_[:-1, 1])
    for i in np.flatnonzero(close):
        (s1, e1, p), (s2, e2, _) = long_[i].tolist(), long_[i + 1].tolist()
        first, second, turn = words[s1:s1 + p].tobytes() * 2, words[s2:s2 + p].tobytes(), -1
        while (turn := first.find(second, turn + 1)) % words.itemsize > 0 and turn >= 0:
            pass
        if turn >= 0:
            step = (s2 - s1 - turn // words.itemsize) % p
            q = np.arange(step, min(e1 - s1, e2 - s2) + 1, p)
            low, high = np.maximum(s1, s2 - q), np.minimum(e1, e2 - q)
            keep = (high - low >= q) & (q > DIRECT)
            # Where both stretches start or end one period apart, the run may go on beyond them.
            open_ = keep & ((s2 - q == s1) | (e2 - q == e1))
            found += [np.stack([low, high + q, q], axis=1)[keep & ~open_], extended(words, low[open_], q[open_], 64)]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def all_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) in numbered words of several texts, by start and end.

    ``ends`` are the texts' ends. Each text must end with a number found nowhere else, so that
    no run reaches over it.
    """
    found = []
    for q in range(1, DIRECT + 1):
        starts, stops = stretches(words[q:] == words[:-q])
        keep = stops - starts >= q
        found.append(np.stack([starts[keep], stops[keep] + q, np.full(keep.sum(), q)], axis=1))
    runs = np.concatenate(found)
    sizes = np.diff(ends, prepend=0)
    hashes, t = mix(words.astype(np.uint64), words.astype(np.uint64)), 1
    texts = np.repeat(sizes, sizes)
    places = np.arange(len(words))
    while (sizes > 12 * t).any():
        # Only texts that are long enough go on to the next scale.
        keep = texts > 12 * t
        texts, places = texts[keep], places[keep]
        hashes = mix(hashes[keep], np.append(hashes[keep][t:], np.zeros(min(t, keep.sum()), np.uint64)))
        t *= 2
        local = np.full(len(words) + 1, len(places))
        local[places] = np.arange(len(places))
        short = runs[(runs[:, 2] * 3 <= t) & (runs[:, 1] - runs[:, 0] >= t) & (local[runs[:, 0]] < len(places))]
        periodic = marked(len(places), local[short[:, 0]], local[short[:, 0]] + short[:, 1] - short[:, 0] - t + 1)
        order = np.where(periodic, NEVER, hashes)
        least, width = order, 1
        while width < t:
            least = np.minimum(least, np.append(least[width:], np.full(width, NEVER)))
            width *= 2
        last = np.append(order[t:], np.full(t, NEVER))
        least = np.minimum(least, last)
        chosen = np.flatnonzero((least < NEVER) & ((order == least) | (last == least)))
        behind = mix(hashes, np.append(hashes[t:], np.arange(t, dtype=np.uint64)))
        at, apart = proposals(words, behind, chosen[chosen <= len(places) - 2 * t], t)
        runs = np.unique(np.concatenate([runs, extended(words, places[at], apart, t)]), axis=0)
    runs = np.concatenate([runs, meeting(words, runs)])
    # A stretch's smallest period is the least one found for it.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs


def searched(texts: list[bytes], shortest: int) -> tuple[list[np.ndarray], list[bytes]]:
    """Each text's runs of at least ``shortest`` words, as (start, length, period), and its words without their repeats."""
    split = [text.split() for text in texts]
    flat = list(chain.from_iterable([*own, None] for own in split))
    ends = np.cumsum([len(own) + 1 for own in split])
    numbers = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    words = np.nan_to_num(numbers).astype(np.int64)
    words[ends - 1] = len(flat) + np.arange(len(ends))
    runs = all_runs(words, ends)
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    kept = ~marked(len(flat), runs[:, 0] + runs[:, 2], runs[:, 1])
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    begins = np.append(0, ends[:-1])
    table = np.stack([runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    parts = np.split(table, np.searchsorted(owner, np.arange(1, len(texts))))
    dropped = np.bincount(owner, minlength=len(texts)) > 0
    return parts, [b" ".join(compress(own, kept[b:e - 1]) if cut else own)
                   for own, b, e, cut in zip(split, begins, ends, dropped)]


def runs_of(text: Column, shortest: int = 12) -> Column:
    """The runs of a text and the text collapsed, as a struct of ``runs`` and ``collapsed``."""
    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for block in blocks(texts):
            own, left = searched(block, shortest)
            runs += own
            collapsed += left
        rows = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
        fields = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["start", "length", "period"])
        offsets = np.cumsum([0, *map(len, runs)])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields),
                                           pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return found(text)


def blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in blocks of bounded size, each of one text at least."""
    block, size = [], 0
    for text in texts.cast(pa.binary()):
        block.append(text.as_py())
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Each document's periodic runs, and its text with each run cut to its first period.

    Columns: doc_id; runs, an array of (start, length, period) in words from 0, by start and
    then period, with those of at least ``shortest`` words; collapsed, the words left, joined
    by one space. A null or empty text has no runs and no words. Repeated rows are searched
    each on their own. Texts are searched whole, in memory that grows with the longest one.
    """
    return docs.select("doc_id", runs_of(whole_text(), shortest).alias("found")).select("doc_id", "found.*")
