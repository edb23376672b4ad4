import re
from itertools import combinations

import numpy as np
import xxhash

from startide.llm import simhash
from startide.llm.components import connected


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_and_groups_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    prints = {t: by_hand(t) for _, t in rows}
    near = [(a, b) for a, b in combinations(set(prints.values()), 2) if (a ^ b).bit_count() <= 2]
    root = groups(near, set(prints.values()))
    first = {}
    for doc_id, text in rows:
        if doc_id is not None:
            at = root[prints[text]]
            first[at] = min(first.get(at, doc_id), doc_id)
    want = sorted((str(d), prints[t], first.get(root[prints[t]])) for d, t in rows)
    got = sorted((str(r.doc_id), r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == want


def test_every_near_pair_meets_at_an_anchor():
    rng = np.random.default_rng(1)
    base = rng.integers(-2 ** 63, 2 ** 63 - 1, 200)
    for flips in (0, 1, 2):
        other = base.copy()
        for i, bits in enumerate(rng.permuted(np.tile(np.arange(64), (200, 1)), axis=1)[:, :flips]):
            for b in bits:
                other[i] ^= np.int64(np.uint64(1 << int(b)).astype(np.int64))
        _, home = simhash.anchors(base, 0)
        row, near = simhash.anchors(other, 2)
        assert all(home[i] in set(near[row == i]) for i in range(200))


def test_links_are_exactly_the_near_pairs(spark):
    rng = np.random.default_rng(2)
    values = {int(v) for v in rng.integers(0, 2 ** 62, 5)}
    values |= {v ^ (1 << int(a)) ^ (1 << int(b)) for v in values for a, b in rng.integers(0, 62, (30, 2))}
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert sorted((r.a, r.b) for r in found) == sorted((a, b) for a, b in combinations(sorted(values), 2) if (a ^ b).bit_count() <= 2)


def test_connected_follows_long_chains(spark):
    pairs = [(i, i + 1) for i in range(0, 300)] + [(1000, 999), (999, 1000), (7, 7)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {999: 999, 1000: 999}


def test_one_document_of_each_group_stays(docs, no_docs):
    found = {(r.doc_id, r.text_key): r.component_id for r in simhash.near_duplicates(docs).collect()}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for c in found.values() if c is not None})
    assert simhash.keep_one(no_docs).count() == 0
