"""Chat training samples as prefix trees: conversations that start alike share those turns' tokens.

A sample holds the turns of one or more conversations, depth first, each shared turn once.
Position ids count along a conversation, and each turn lists the intervals of the sample
that it attends to besides itself, which are its ancestors' tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from startide.llm.tokens import encoder

START, STOP = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + "(.*?)\n(.*?)" + re.escape(STOP) + "\n", re.DOTALL)
INTERVALS = "array<struct<start: int, end: int>>"
NODES = f"array<struct<parent: int, start: int, end: int, position: int, loss: struct<start: int, end: int>, attends: {INTERVALS}>>"


def escape(text: str) -> str:
    """The text without control strings: each ``<|`` gets a backslash inside, and one more where it has some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unrole(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n"}.get(m[1], m[1]), unescape(role))


class Tree:
    """One sample in the making. Conversations come sorted, so each shares turns with the last one only."""

    def __init__(self, folder: str):
        self.encoder, self.tokens, self.positions = encoder(folder), [], []
        self.size, self.nodes, self.leaves = 0, [], []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns are those of the last conversation."""
        count = 0
        while count < min(len(turns), len(self.path)) and self.path[count][0] == turns[count]:
            count += 1
        return count

    def add(self, conv_id: object, turns: list[tuple[str, str]], encoded: list[tuple[bytes, bytes, bytes]]) -> None:
        del self.path[self.shared(turns):]
        for turn, parts in list(zip(turns, encoded))[len(self.path):]:
            parent = self.path[-1][1] if self.path else -1
            above = self.nodes[parent] if self.path else {"start": 0, "end": 0, "position": 0, "attends": []}
            attends = [*above["attends"], {"start": above["start"], "end": above["end"]}] if self.path else []
            if len(attends) > 1 and attends[-2]["end"] == attends[-1]["start"]:
                attends[-2:] = [{"start": attends[-2]["start"], "end": attends[-1]["end"]}]
            head, text, tail = (len(p) // 4 for p in parts)
            position, end = above["position"] + above["end"] - above["start"], self.size + head + text + tail
            loss = {"start": self.size + head, "end": self.size + head + text} if turn[0] == "assistant" else None
            self.path.append((turn, len(self.nodes)))
            self.nodes.append({"parent": parent, "start": self.size, "end": end, "position": position, "loss": loss,
                               "attends": attends})
            self.tokens += parts
            self.positions.append(np.arange(position, position + end - self.size, dtype=np.int32))
            self.size = end
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1][1]})


def encode_turn(folder: str, role: str, text: str) -> tuple[bytes, bytes, bytes]:
    """The ids of a turn's head, of its text and of its end."""
    tokens = encoder(folder)
    return (tokens.mark(START) + tokens.encode(_role(role) + "\n"), tokens.encode(escape(text)),
            tokens.mark(STOP) + tokens.encode("\n"))


def merge(turns: DataFrame, tokenizer_dir: str | None = None, most_tokens: int = 8192) -> DataFrame:
    """Format conversations, given by turn (conv_id, turn, role, text), into samples.

    A sample has ``tokens`` and ``position_ids``, ``nodes`` (turns: parent, start, end, first
    position, the interval under the loss mask for an assistant's text, and the ancestor
    intervals it attends to), and ``conversations`` with each one's last node. A sample ends
    before ``most_tokens``, unless one conversation alone is longer; turns shared by more
    conversations than fit are repeated in the next sample, so groups of any size are split.

    Null roles and texts count as empty; repeated rows are repeated turns; equal turn numbers
    go by role and text. All rows without conv_id are one conversation.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    key = turns.schema["conv_id"].dataType.simpleString()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t.role, t.text))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    schema = T.StructType.fromDDL(f"tokens array<int>, position_ids array<int>, nodes {NODES}, "
                                  f"conversations array<struct<conv_id: {key}, node: int>>")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(folder)

        def sample() -> pa.RecordBatch:
            row = {"tokens": np.frombuffer(b"".join(tree.tokens), np.int32), "position_ids": np.concatenate(tree.positions),
                   "nodes": tree.nodes, "conversations": tree.leaves}
            return pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))

        for batch in batches:
            for conv_id, rows in zip(batch.column(0).to_pylist(), batch.column(1)):
                said = [(t["role"], t["text"]) for t in rows.as_py()]
                encoded = [encode_turn(folder, *t) for t in said]
                new = sum(len(p) // 4 for parts in encoded[tree.shared(said):] for p in parts)
                if tree.leaves and tree.size + new > most_tokens:
                    yield sample()
                    tree = Tree(folder)
                tree.add(conv_id, said, encoded)
        if tree.leaves:
            yield sample()

    return ordered.select("conv_id", "turns").mapInArrow(grow, schema)


def read_back(samples: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The conversations in samples: (conv_id, formatted, turns, learned), all read from the tokens.

    ``formatted`` is the text with its template, ``turns`` has each role and text, and
    ``learned`` the texts under the loss mask.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    key = samples.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    schema = T.StructType.fromDDL(f"conv_id {key}, formatted string, turns array<struct<role: string, text: string>>, "
                                  "learned array<string>")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(folder).encoding.decode
        for batch in batches:
            for row in range(batch.num_rows):
                tokens, nodes, leaves = (batch.column(c)[row].as_py() for c in ("tokens", "nodes", "conversations"))
                texts = [decode(tokens[n["start"]:n["end"]]) for n in nodes]
                losses = [n["loss"] and unescape(decode(tokens[n["loss"]["start"]:n["loss"]["end"]])) for n in nodes]
                found = []
                for leaf in leaves:
                    path, node = [], leaf["node"]
                    while node >= 0:
                        path.append(node)
                        node = nodes[node]["parent"]
                    formatted = "".join(texts[n] for n in reversed(path))
                    found.append({"conv_id": leaf["conv_id"], "formatted": formatted,
                                  "turns": [{"role": _unrole(r), "text": unescape(t)} for r, t in TURN.findall(formatted)],
                                  "learned": [losses[n] for n in reversed(path) if losses[n] is not None]})
                yield pa.RecordBatch.from_pylist(found, to_arrow_schema(schema))

    return samples.mapInArrow(read, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of conversations that were read back, to compare them with their source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
