"""Packing documents into training sequences of several lengths.

A document's tokens first fill whole long windows. What remains is routed to the shortest
context tier that holds it. Each tier is packed in turn, longest first: a remainder opens a
window, and pieces of shorter tiers fill the gap behind it, the last one cut to fit. So
windows come out full, and padding arises only at the end of an input partition.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startide.llm.columns import documents, whole_text
from startide.llm.tokens import encoder

TIERS = (1024, 512, 256)
SEPARATOR = b"\0\0\0\0"  # id 0 ends every document
STEP_TOKENS = 8192  # each training step takes sequences of one tier with this many tokens
POOLED = 2_000_000  # tokens held back before packing, to have pieces of all tiers at hand


@dataclass
class Piece:
    """Consecutive ids of one document."""

    doc: int
    start: int
    ids: memoryview  # so that cutting copies nothing
    total: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:4 * size], self.total),
                Piece(self.doc, self.start + size, self.ids[4 * size:], self.total))


@dataclass
class Packer:
    """Packs one partition; ``rows`` collects (piece, sequence, offset, window, step)."""

    tiers: tuple[int, ...]
    rows: list[tuple[Piece, int, int, int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.pools = {t: deque() for t in self.tiers}
        self.pooled = self.sequences = self.steps = 0
        self.open_steps: dict[int, tuple[int, int]] = {}

    def route(self, piece: Piece) -> None:
        self.pools[min(t for t in self.tiers if t >= len(piece))].append(piece)
        self.pooled += len(piece)

    def add(self, piece: Piece) -> None:
        while len(piece) >= self.tiers[0]:
            window, piece = piece.cut(self.tiers[0])
            self.emit([window], self.tiers[0])
        if len(piece):
            self.route(piece)
        if self.pooled >= POOLED:
            self.pack()

    def emit(self, pieces: list[Piece], window: int) -> None:
        """Number a sequence, and put it in its tier's step, which closes when it has its tokens."""
        step, room = self.open_steps.get(window, (self.steps, 0))
        if room <= 0:
            step, room, self.steps = self.steps, STEP_TOKENS, self.steps + 1
        self.open_steps[window] = step, room - window
        offset = 0
        for piece in pieces:
            self.rows.append((piece, self.sequences, offset, window, step))
            offset += len(piece)
        self.sequences += 1

    def fill(self, window: int, tiers: list[int]) -> list[Piece]:
        """Take pieces from the tiers' pools, in that order, until the window is full or they are empty."""
        taken, room = [], window
        for tier in tiers:
            while room and self.pools[tier]:
                piece = self.pools[tier].popleft()
                self.pooled -= len(piece)
                if len(piece) > room:
                    piece, rest = piece.cut(room)
                    self.route(rest)
                taken.append(piece)
                room -= len(piece)
        return taken

    def pack(self, last: bool = False) -> None:
        for i, window in enumerate(self.tiers):
            while self.pools[window]:
                first = self.pools[window].popleft()
                self.pooled -= len(first)
                # The gap goes to shorter tiers; when they are empty, to this one.
                taken = [first, *self.fill(window - len(first), [*self.tiers[i + 1:], window])]
                if sum(map(len, taken)) < window:
                    for piece in taken:
                        self.route(piece)
                    break
                self.emit(taken, window)
        if last:
            while rest := self.fill(self.tiers[0], list(self.tiers)):
                self.emit(rest, self.tiers[0])


def pack(docs: DataFrame, tokenizer_dir: str | None = None, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pack all documents' tokens; one row for each piece of a document in a sequence.

    Columns: doc_id; start and length of the piece in its document's ids; tokens, as
    little-endian unsigned 32-bit ids; doc_tokens, with the id 0 that ends each document;
    sequence_id; offset in the sequence; window, the sequence's tier; step, the group of
    sequences that make up one training step. A null or empty text is its end alone.
    Repeated rows are packed as often as they occur. ``tokenizer_dir`` defaults to the
    environment's TOKENIZER_DIR. Partitions are packed on their own, without a shuffle.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = T.StructType([docs.schema["doc_id"]]).add("start", "long").add("length", "long").add("tokens", "binary")
    for name in ("doc_tokens", "sequence_id", "offset", "window", "step"):
        schema = schema.add(name, "long")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = Packer(tiers), None

        def rows() -> pa.RecordBatch:
            pieces, sequence, offset, window, step = zip(*packer.rows)
            columns = [[p.doc for p in pieces], [p.start for p in pieces], [len(p) for p in pieces],
                       [bytes(p.ids) for p in pieces], [p.total for p in pieces], np.array(sequence) + base, offset, window,
                       np.array(step) + base]
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in batches:
            ids, texts, part = batch.columns
            types = [ids.type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            base = part[0].as_py() << 36 if len(part) else base
            for doc, text in zip(ids.to_pylist(), texts):
                tokens = encoder(folder).encode(text.as_py()) + SEPARATOR
                packer.add(Piece(doc, 0, memoryview(tokens), len(tokens) // 4))
                if len(packer.rows) >= 20_000:
                    yield rows()
        packer.pack(last=True)
        if packer.rows:
            yield rows()

    return docs.select("doc_id", whole_text(), F.spark_partition_id()).mapInArrow(packed, schema)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids."""
    packed = pack(documents(spark, tables_dir))
    return packed.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step")
