"""Repair of a conversation's structure by the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns by turns,
or nothing. Blank and repeated turns must be deleted (D), others may be; turns may get
another role (R), missing ones may be inserted (I), and all else is kept (K).

Each turn is one of ten symbols. What the turns after some point still cost, for each state
that the repaired conversation can be in, is a vector of small numbers; less its least
number, only a few such vectors exist. So tables, made once, tell which vector comes before
any block of four turns, given the one behind it. A conversation is read from its end, a
block at a time, and each block is then opened backward for the vectors between its turns.
With those, a second reading from the front takes the first letter in the alphabet that is
still cheapest, so ties are settled for the conversation as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 4  # turns looked up at once
INITIALS = "sua"
START, SYSTEM, USER, ASSISTANT = range(4)  # how the repaired conversation ends so far
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
TURN = {state: next(role for role in "ua" if role in then) for state, then in FOLLOWS.items()}  # the one to insert
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED = 5  # for each truncated turn that stays
NO_TURN, DELETED = 0, 1  # symbols; from 2 on, pairs of (whole, truncated) for each initial and then for other roles
SYMBOLS = 2 + 2 * (len(INITIALS) + 1)


def choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn with their costs and the state they lead to, in the order of their letters."""
    yield "D", COSTS["D"], state
    if symbol != DELETED:
        role, extra = (INITIALS + "?")[(symbol - 2) // 2], TRUNCATED * (symbol % 2)
        if role in FOLLOWS[state]:
            yield "K", COSTS["K"] + extra, FOLLOWS[state][role]
        yield "R", COSTS["R"] + extra, FOLLOWS[state][TURN[state]]


def with_insertions(costs: list[int]) -> list[int]:
    """The costs when any number of turns may be inserted first."""
    for _ in costs:
        costs = [min(c, COSTS["I"] + costs[FOLLOWS[s][TURN[s]]]) for s, c in enumerate(costs)]
    return costs


class Tables:
    """Cost vectors, and which one comes before a symbol (``before``) or a block of them (``blocks``)."""

    def __init__(self) -> None:
        self.vectors = [tuple(with_insertions([0, 99, 99, 0]))]
        rows = []
        for vector in self.vectors:  # grows until no new vector turns up
            row = [self.vectors.index(vector)]
            for symbol in range(DELETED, SYMBOLS):
                costs = with_insertions([min(c + vector[to] for _, c, to in choices(symbol, s)) for s in FOLLOWS])
                found = tuple(c - min(costs) for c in costs)
                if found not in self.vectors:
                    self.vectors.append(found)
                row.append(self.vectors.index(found))
            rows.append(row)
        self.before = np.array(rows)
        codes, self.blocks = np.arange(SYMBOLS ** BLOCK), np.arange(len(rows))[:, None]
        for i in range(BLOCK):  # the first digit is the turn read first
            self.blocks = self.before[self.blocks, codes // SYMBOLS ** i % SYMBOLS]

    def edits(self, state: int, symbol: int, after: int, last: bool) -> tuple[str, str, int]:
        """Edits around one turn, the initials of the turns they leave, and the state then."""
        vector, letters, roles = self.vectors[after], "", ""
        options = [(letter, cost + vector[to], to) for letter, cost, to in choices(symbol, state)]
        costs = with_insertions([min(c + vector[to] for _, c, to in choices(symbol, s)) for s in FOLLOWS])
        while True:
            cheapest = [(letter, to) for letter, cost, to in options if cost == costs[state]]
            if cheapest and cheapest[0][0] == "D" or costs[state] != COSTS["I"] + costs[FOLLOWS[state][TURN[state]]]:
                break
            letters, roles, state = letters + "I", roles + TURN[state], FOLLOWS[state][TURN[state]]
            options = [(letter, cost + vector[to], to) for letter, cost, to in choices(symbol, state)]
        letter, to = cheapest[0]
        letters += letter
        roles += {"D": "-", "K": "="}.get(letter, TURN[state])
        while last and to not in (START, ASSISTANT):
            letters, roles, to = letters + "I", roles + TURN[to], FOLLOWS[to][TURN[to]]
        return letters, roles, to


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def vectors_behind(symbols: np.ndarray, first: np.ndarray, vector: int) -> tuple[np.ndarray, int]:
    """For turns in reverse order, the vector behind each one; ``first`` marks each conversation's first turn.

    ``vector`` is the one behind the turn at the start, and the one behind the next is returned too.
    """
    t = tables()
    starts = np.concatenate([[0], np.flatnonzero(first[:-1]) + 1])
    sizes = np.diff(np.append(starts, len(symbols)))
    counts = -(-sizes // BLOCK)
    at = np.cumsum(counts) - counts
    place = np.arange(len(symbols)) + np.repeat(at * BLOCK - starts, sizes)
    padded = np.zeros(counts.sum() * BLOCK, np.int64)
    padded[place] = symbols
    turns = padded.reshape(-1, BLOCK)
    codes, behind = turns @ SYMBOLS ** np.arange(BLOCK), np.zeros(len(turns), np.int64)
    now = np.zeros(len(starts), np.int64)
    now[0] = vector
    for i in range(counts.max()):
        open_ = np.flatnonzero(counts > i)
        behind[at[open_] + i] = now[open_]
        now[open_] = t.blocks[now[open_], codes[at[open_] + i]]
    inside = [behind]
    for i in range(BLOCK - 1):
        inside.append(t.before[inside[-1], turns[:, i]])
    return np.stack(inside, axis=1).ravel()[place], 0 if first[-1] else int(now[-1])


def _symbol(role: Column, fault: Column) -> Column:
    place = F.instr(F.lit(INITIALS), F.substring(role, 1, 1))
    kind = F.when((place > 0) & (role != ""), place - 1).otherwise(len(INITIALS))
    return F.when(fault.isin("blank", "duplicate"), DELETED).otherwise(
        2 + 2 * kind + F.when(fault == "truncated", 1).otherwise(0))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation (conv_id, turn, role, text), one row for each.

    Columns: conv_id; place, the number of the turn that the edit is made at; turn; fault of
    that turn (blank, duplicate, truncated or null); follows, whether its role may follow the
    one before it; edit; cost; role and text as repaired, or as they were if deleted. For an
    inserted turn, turn, fault and follows are null and its text is empty. A conversation's
    rows lie together and in order.

    A null role, text or conversation is a value of its own: null roles and texts count as
    one space. Turns are in the order of their numbers, nulls first, and equal numbers by
    role and text. A conversation is read as a stream in one task, since its order decides;
    none is held in memory, whatever its length.
    """
    space, every = r"\x20\x09-\x0D", [T.StructField(c, t) for c, t in (
        ("fault", T.StringType()), ("follows", T.BooleanType()), ("edit", T.StringType()), ("cost", T.LongType()),
        ("role", T.StringType()), ("text", T.StringType()))]
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    one_space = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    pair = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    fault = (F.when(~F.col("text").rlike(f"[^{space}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), "truncated"))
    rows = (turns.select("conv_id", "turn", *one_space).repartition("conv_id").withColumn("copy", F.row_number().over(same))
            .select("conv_id", F.row_number().over(order).cast("long").alias("place"), "turn", fault.alias("fault"),
                    F.coalesce(pair.isin("su", "ua", "au"), F.lit(True)).alias("follows"), "role", "text",
                    F.lead(F.lit(1)).over(order).isNull().alias("last"))
            .withColumn("symbol", _symbol(F.col("role"), F.coalesce("fault", F.lit("")))))

    def read_backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = 0
        for batch in batches:
            if len(batch):
                symbols, places = (batch.column(c).to_numpy() for c in ("symbol", "place"))
                behind, vector = vectors_behind(symbols, places == 1, vector)
                yield batch.append_column("behind", pa.array(behind, pa.int64()))

    def edit_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, state = lru_cache(maxsize=None)(tables().edits), START
        for batch in batches:
            places, symbols, behind, last = (batch.column(c).to_pylist() for c in ("place", "symbol", "behind", "last"))
            source, letters, roles = [], [], []
            for i, place in enumerate(places):
                made, left, state = edits(START if place == 1 else state, symbols[i], behind[i], last[i])
                source += [i] * len(made)
                letters += made
                roles += left
            out, edit, role = batch.take(pa.array(source, pa.int64())), pa.array(letters, pa.string()), pa.array(roles, pa.string())
            new, stays = pc.equal(edit, "I"), pc.not_equal(edit, "D")
            cut = pc.and_(stays, pc.fill_null(pc.equal(pc.if_else(new, None, out["fault"]), "truncated"), False))
            cost = np.array([COSTS[e] for e in letters], np.int64) + TRUNCATED * cut.to_numpy(zero_copy_only=False)
            named = pc.if_else(pc.equal(role, "u"), "user", pc.if_else(pc.equal(role, "a"), "assistant", out["role"]))
            yield pa.RecordBatch.from_arrays(
                [out["conv_id"], out["place"], *(pc.if_else(new, None, out[c]) for c in ("turn", "fault", "follows")),
                 edit, pa.array(cost, pa.int64()), named, pc.if_else(new, "", out["text"])], schema.names)

    schema = T.StructType([rows.schema["conv_id"], T.StructField("place", T.LongType()),
                           T.StructField("turn", rows.schema["turn"].dataType), *every])
    read = (rows.sortWithinPartitions("conv_id", F.desc("place"))
            .mapInArrow(read_backward, T.StructType([*rows.schema.fields, T.StructField("behind", T.LongType())])))
    return read.sortWithinPartitions("conv_id", "place").mapInArrow(edit_forward, schema)


def reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s result, which must still be in its order.

    Columns: conv_id; gaps, the turn numbers missing between its least and greatest; blank,
    duplicate and truncated turns; illegal, turns whose role can't follow the one before;
    cost; audit, the letters of its edits; repaired_sha256 of its repaired ``role:text`` lines.
    """
    names, columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], repaired.columns
    schema = T.StructType([repaired.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in names),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conv, counts, letters, digest, turn, place = [], None, dict.fromkeys(names, 0), [], hashlib.sha256(), None, 0

        def close() -> None:
            if place:
                done.append({"conv_id": conv, **counts, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()})

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([d[n] for d in done], t) for n, t in zip(schema.names, types)], schema.names)

        for batch in batches:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * len(names), pa.string(), pa.string()]
            for row in zip(*(batch.column(c).to_pylist() for c in columns)):
                at, number, fault, follows, edit, cost, role, text = row[1:]
                if at < place or (at == 1 and row[0] != conv):
                    close()
                    counts, letters, digest, turn, place = dict.fromkeys(names, 0), [], hashlib.sha256(), None, 0
                conv, place = row[0], at
                counts["cost"] += cost
                letters.append(edit)
                if edit != "I":
                    if fault:
                        counts[fault] += 1
                    counts["illegal"] += not follows
                    if number is not None:
                        counts["gaps"] += max(number - turn - 1, 0) if turn is not None else 0
                        turn = number
                if edit != "D":
                    digest.update(("\n" * (counts.get("kept", 0) > 0) + f"{role}:{text}").encode())
                    counts["kept"] = 1
            yield made()
            done.clear()
        close()
        if done:
            yield made()

    return repaired.mapInArrow(summed, schema)
