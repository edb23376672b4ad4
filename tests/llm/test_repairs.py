import hashlib
import random
import re
from functools import lru_cache

import numpy as np
import pytest

from startide.llm import repairs

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


@lru_cache(maxsize=None)
def cheapest(turns, state="", inserted=0):
    """Brute force: the least (cost, letters, lines) of all edits of (role, text, must go, truncated)."""
    ways = []
    if not turns and state in ("", "a"):
        ways.append((0, "", []))
    if turns:
        role, text, gone, cut = turns[0]
        ways.append(add(2, "D", [], cheapest(turns[1:], state)))
        if not gone:
            for to in NEXT[state]:
                if role[:1] == to:
                    ways.append(add(5 * cut, "K", [f"{role}:{text}"], cheapest(turns[1:], to)))
                if to in NAMES:
                    ways.append(add(1 + 5 * cut, "R", [f"{NAMES[to]}:{text}"], cheapest(turns[1:], to)))
    if inserted < 3:
        ways += [add(5, "I", [f"{NAMES[to]}:"], cheapest(turns, to, inserted + 1)) for to in NEXT[state] if to in NAMES]
    return min((w for w in ways if w), default=None)


def add(cost, letter, lines, rest):
    return rest and (cost + rest[0], letter + rest[1], lines + rest[2])


def report(turns):
    """What one conversation's report must say, worked out turn by turn."""
    key = lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", " " if t[2] is None else t[2])
    turns = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in sorted(turns, key=key)]
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {n for n, *_ in turns if n is not None}
    cost, audit, lines = cheapest(tuple((r, t, f in ("blank", "duplicate"), f == "truncated") for (_, r, t), f in zip(turns, faults)))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def talks(count, most):
    """Conversations made up for the test, with every fault and odd roles."""
    rng = random.Random(7)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Well", "", " \n", "Is it? ", "so ", "ok.\r\n", None, "a.b"]
    return {i: [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"line {rng.random()}.")
                for _ in range(rng.randrange(1, most))] for i in range(count)}


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_repairs_equal_brute_force(spark, batch):
    made = talks(400, 7)
    rows = spark.createDataFrame([(i, *t, "x") for i, own in made.items() for t in own],
                                 "conv_id long, turn long, role string, text string, place string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r.conv_id: tuple(r)[1:] for r in repairs.reports(repairs.repair(rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(made)
    for i, own in made.items():
        assert got[i] == report(own), own


def test_blocks_and_single_turns_lead_to_the_same_vectors():
    rng, t = np.random.default_rng(2), repairs.tables()
    symbols, first = rng.integers(1, repairs.SYMBOLS, 5000), rng.random(5000) < 0.1
    now, want = 3, []
    for symbol, is_first in zip(symbols, first):
        want.append(now)
        now = 0 if is_first else t.before[now, symbol]
    got, after = repairs.vectors_behind(symbols, first, 3)
    assert got.tolist() == want and after == now


def test_a_repaired_conversation_is_sound_and_a_sound_one_stays(spark):
    made = talks(200, 30) | {-1: [(i, ["user", "assistant"][i % 2], f"turn {i}.") for i in range(20_000)]}
    rows = spark.createDataFrame([(i, *t) for i, own in made.items() for t in own], "conv_id long, turn long, role string, text string")
    found = {}
    for r in repairs.repair(rows.union(rows.limit(0))).collect():
        found.setdefault(r.conv_id, []).append(r)
    for own in found.values():
        assert re.fullmatch(r"(s?(ua)+)?", "".join(r.role[0] for r in own if r.edit != "D"))
    assert {r.edit for r in found[-1]} == {"K"} and repairs.repair(rows.limit(0)).count() == 0
    null_id = spark.createDataFrame([(None, 1, "assistant", "Hi.")], rows.schema)
    assert repairs.reports(repairs.repair(null_id)).first().audit == "D"
