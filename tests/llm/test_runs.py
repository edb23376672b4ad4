import random

import numpy as np
import pytest

from startide.llm import runs


def brute(words):
    """All runs by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start >= q:
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up(rng):
    """Words made up for the test: noise, repeated parts and repeats of repeats, and a Fibonacci string."""
    kind, letters, size = rng.random(), rng.choice([1, 2, 2, 3, 5, 50]), rng.choice([0, 1, 5, 20, 60, 150, 300])
    if kind < 0.3:
        return [rng.randrange(letters) for _ in range(size)]
    if kind < 0.9:
        out = []
        while len(out) < size:
            part = [rng.randrange(letters) for _ in range(rng.randrange(1, 8))] * rng.randrange(1, 12)
            if rng.random() < 0.5:
                part = (part + [rng.randrange(letters)]) * rng.randrange(1, 5)
            out += part[:rng.randrange(1, len(part) + 1)] if rng.random() < 0.4 else part
        return out[:size]
    a, b = [0], [0, 1]
    while len(b) < size:
        a, b = b, b + a
    return b[:size]


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [made_up(rng) for _ in range(150)]
    got, left = runs.searched([" ".join(map(str, t)).encode() for t in texts], 12)
    for words, own, collapsed in zip(texts, got, left):
        want = [r for r in brute(words) if r[1] >= 12]
        assert [tuple(r) for r in own.tolist()] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert collapsed.decode().split() == [str(w) for i, w in enumerate(words) if i not in gone]


def test_long_and_odd_texts(spark, docs, no_docs):
    found = {r.doc_id: r for r in runs.collapse_runs(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    assert [(r.runs, r.collapsed) for r in (found[64], found[65], found[66])] == [([], "")] * 3
    assert [tuple(r) for r in found[71].runs] == [(0, 3000, 1)] and found[71].collapsed == "ab"
    assert runs.collapse_runs(docs).count() == docs.count() and runs.collapse_runs(no_docs).count() == 0
    long = " ".join(["a b c d e f g"] * 60_000 + ["x"] + ["a b c d e f g"] * 60_000)
    own = [tuple(r) for r in runs.collapse_runs(spark.createDataFrame([(1, long)], "doc_id long, text string")).first().runs]
    assert own == [(0, 420_000, 7), (420_001, 420_000, 7)]


def test_hashes_only_propose():
    """Equal hashes behind unequal words must not make up a run."""
    words = np.arange(200)
    assert len(runs.extended(words, np.arange(50), np.full(50, 20), 4)) == 0
