import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from startide.llm import maxent
from startide.llm.columns import fold


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


def test_base_scores_equal_brute_force_and_contexts_help(docs, monkeypatch):
    monkeypatch.setattr(maxent, "COMMON", 1e-4)  # so that the small corpus has rare words too
    monkeypatch.setattr(maxent, "SHARE", 5000)  # and several tasks
    seen = docs.where(fold(7) != 2)
    count = Counter(t for r in seen.collect() for t in tokens(r.text))
    assert {r.word: r.n for r in maxent.count_words(seen).collect()} == count
    total, distinct = sum(count.values()), len(count)
    found = maxent.score(docs, fold(7) != 2).collect()
    text = {r.doc_id: r.text for r in docs.where("doc_id IS NOT NULL").collect()}
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            own = tokens(text[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in count for t in own), total)
            assert math.isclose(r.base_score, sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in own), rel_tol=1e-9)
            assert -math.inf < r.score < 0
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    again = maxent.score(docs.repartition(7), fold(7) != 2).collect()  # dealt otherwise, with copies in several batches
    want = {r.doc_id: r.score for r in found if r.doc_id is not None}
    assert all(math.isclose(r.score, want[r.doc_id], rel_tol=1e-4) for r in again if r.doc_id is not None)


def softmax(weights, features, base):
    odds = [math.exp(b + sum(weights[f][k] for f in features)) for k, b in enumerate(base)]
    return [o / sum(odds) for o in odds]


def brute_fit(events, bases):
    """Log probability of each event (features, kind, outcome, learnt) after the same gradient steps, one by one."""
    often = Counter(f for features, _, _, learnt in events for f in features if learnt)
    events = [([f for f in features if often[f] > 1], *rest) for features, *rest in events]
    weights = defaultdict(lambda: [0.0] * maxent.CLASSES)
    for _ in range(maxent.ROUNDS):
        seen, expected = (defaultdict(lambda: [0.0] * maxent.CLASSES) for _ in range(2))
        for features, kind, outcome, learnt in events:
            share = softmax(weights, features, bases[kind])
            for f in features if learnt else ():
                seen[f][outcome] += 1
                expected[f] = [e + s for e, s in zip(expected[f], share)]
        for f in seen:
            weights[f] = [w + (s - e) / (s + e + 1) for w, s, e in zip(weights[f], seen[f], expected[f])]
    return [math.log10(softmax(weights, features, bases[kind])[outcome]) for features, kind, outcome, _ in events]


def test_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(maxent, "COMMON", 1)  # no word is common, so no context is divided
    texts = ["the cat sat on the mat", "the cat sat on the hat", "The dog sat on the mat", "a dog and a cat", "", None, "a dog and a bird sat"] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    learnt = [i % 5 != 3 for i in range(len(texts))]
    count = Counter(t for text, use in zip(texts, learnt) if use for t in tokens(text))
    words = sorted(count.keys() | {t for text in texts for t in tokens(text)} - {""})
    group = dict(zip(words, maxent.word_groups(maxent.word_hashes(pa.array(words))).tolist())) | {"": maxent.END}
    size, kinds = Counter(), Counter()
    for word, n in count.items():
        size[group[word]] += n
        kinds[group[word]] += 1
    within = [[math.log(size[c * maxent.CLASSES + g] + 1) for g in range(maxent.CLASSES)] for c in range(maxent.CLASSES)]
    within[-1][1:] = [-math.inf] * (maxent.CLASSES - 1)
    classes = [math.log(sum(map(math.exp, row))) for row in within]
    first, second, place = [], [], []
    for i, text in enumerate(texts):
        own = ["", "", "", *tokens(text)]
        for three, two, one, word in zip(own, own[1:], own[2:], own[3:]):
            c, g = divmod(group[word], maxent.CLASSES)
            features = [(1, one), (2, one, two), (3, one, three)]
            first.append((features, 0, c, learnt[i]))
            second.append(([(*f, c) for f in features], c, g, learnt[i]))
            place.append((i, math.log10((count[word] + 1) / (size[group[word]] + kinds[group[word]] + 1))))
    want = Counter()
    for (i, share), x, y in zip(place, brute_fit(first, [classes]), brute_fit(second, within)):
        want[i] += share + x + y
    got = {r.doc_id: r.score for r in maxent.score(rows, F.col("doc_id") % 5 != 3).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[i], want[i], rel_tol=1e-4) for i in want)


def test_held_out_texts_score_better_with_more_text_to_learn_from(spark):
    rng = random.Random(5)
    follow = {f"w{i}": [f"w{rng.randrange(40)}" for _ in range(3)] for i in range(40)}
    texts = []
    for _ in range(220):
        words = ["w0"]
        while len(words) < 50:
            words.append(rng.choice(follow[words[-1]]))
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [maxent.score(rows, F.col("doc_id") < most).where("doc_id >= 200").agg(F.sum("score"), F.sum("base_score")).first()
              for most in (20, 200)]
    assert scores[1][0] > scores[0][0] > scores[0][1]


def test_nothing_to_learn(docs, no_docs):
    assert {r.n_known for r in maxent.score(docs, F.lit(False)).collect()} == {0}
    assert maxent.score(no_docs, F.lit(True)).count() == 0


def test_tasks_send_each_other_few_bytes_for_a_token(spark):
    rng = random.Random(7)
    # Made-up texts of 3,000 words, some far more common than others.
    texts = [" ".join(f"w{int(3000 * rng.random() ** 3)}" for _ in range(300)) for _ in range(1000)]
    rows = spark.createDataFrame([(i, text, True) for i, text in enumerate(texts)], "key long, text string, train boolean").coalesce(1)
    counts = maxent.shortened(maxent.count_words(rows), 5)
    known = spark.sparkContext.broadcast(maxent.vocabulary(counts))
    dealt = maxent._deal(rows, known, 20, 2).toArrow()
    sent = sum(len(part) for name in ("texts", "events", "rare") for row in dealt[name].to_pylist() for part in row or ())
    assert len(dealt) == 20 and sent < 10 * 301 * len(texts)
    (text, *_), row = maxent.unpacked(maxent.EVENTS, dealt["events"])
    assert len(text) == 301 * len(texts) and (np.bincount(text) == 301).all() and len(set(row)) == 20


def test_packed_columns_come_back():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 1 << 62, 500).astype(np.uint64), rng.integers(-5, 5, 500)]
    rows = pa.chunked_array([pa.array([maxent.packed(maxent.COUNTS, *(x[:200] for x in columns)), None,
                                       maxent.packed(maxent.COUNTS, *(x[200:] for x in columns))])])
    found, row = maxent.unpacked(maxent.COUNTS, rows)
    assert all((x == y).all() for x, y in zip(found, columns)) and np.bincount(row).tolist() == [200, 0, 300]


def test_sums_of_rows_with_equal_keys():
    keys = np.repeat(np.arange(40), np.arange(1, 41))
    rows = np.random.default_rng(2).integers(0, 9, (len(keys), 3)).astype(np.float32)
    found, sums = maxent._sums(keys, rows)
    assert found.tolist() == list(range(40)) and all((sums[k] == rows[keys == k].sum(0)).all() for k in range(40))
