"""Packing whole documents into as few training sequences as possible, by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of
its pieces' squared lengths. A piece goes, longest first, to the open sequence that suits it
best among those with room for it under all three. How well one suits is either the dot
product of the piece's needs and what is left (``dot``), or how little would be left
(``norm``). The capacities that the documents use most of count most.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from startide.llm.columns import documents, whole_text
from startide.llm.word_tokens import word_encoder

WINDOW = 4096  # tokens
DOCUMENTS = 512  # pieces in one sequence
SEPARATOR = np.array([1], "<u4")  # ends every document
POOLED = 4_000_000  # tokens packed together


class Piece(NamedTuple):
    """Consecutive ids of one document; all but its last piece fill a window."""

    doc: object
    number: int
    start: int
    ids: bytes


def best_fit(lengths: np.ndarray, capacity: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of every piece. ``capacity`` is a bin's tokens, documents and attention cost."""
    needs = np.stack([lengths, np.ones_like(lengths), lengths ** 2])
    weight = needs.sum(axis=1) / capacity
    weight = weight / max(weight.sum(), 1) / capacity.astype(float) ** 2
    left = np.tile(capacity[:, None], (1, 64))
    used, placed = 0, np.empty(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        need = needs[:, piece, None]
        rest = left[:, :used] - need
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            suits = -(weight @ (left[:, fits] * need)) if rule == "dot" else weight @ rest[:, fits].astype(float) ** 2
            chosen = fits[suits.argmin()]
        else:
            chosen, used = used, used + 1
            if used > left.shape[1]:
                left = np.concatenate([left, np.tile(capacity[:, None], (1, used))], axis=1)
        left[:, chosen] -= need[:, 0]
        placed[piece] = chosen
    return placed


@dataclass
class Packer:
    """Packs one partition's pieces; yields the pieces of each finished sequence."""

    window: int
    most: int
    rule: str
    pool: list[Piece] = field(default_factory=list)
    pooled: int = 0

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        for number, start in enumerate(range(0, len(ids), self.window)):
            piece = Piece(doc, number, start, ids[start:start + self.window].tobytes())
            if len(piece.ids) == 4 * self.window:
                yield [piece]
            else:
                self.pool.append(piece)
                self.pooled += len(piece.ids) // 4
        if self.pooled >= POOLED:
            yield from self.pack()

    def pack(self, last: bool = False) -> Iterator[list[Piece]]:
        """Pack the pool. Unless it is the last, the emptier half of the sequences goes back to it."""
        lengths = np.fromiter((len(p.ids) // 4 for p in self.pool), np.int64, len(self.pool))
        bins = best_fit(lengths, np.array([self.window, self.most, self.window ** 2]), self.rule)
        sequences: list[list[Piece]] = [[] for _ in range(bins.max(initial=-1) + 1)]
        for piece, chosen in zip(self.pool, bins):
            sequences[chosen].append(piece)
        filled = np.bincount(bins, weights=lengths)
        done = np.argsort(-filled, kind="stable")[:len(filled) if last else (len(filled) + 1) // 2]
        yield from (sequences[i] for i in done)
        self.pool = [piece for i in np.setdiff1d(np.arange(len(filled)), done) for piece in sequences[i]]
        self.pooled = sum(len(p.ids) // 4 for p in self.pool)


def pack_whole(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW, most: int = DOCUMENTS,
               rule: str = "norm") -> DataFrame:
    """Pack all documents' tokens; one row for each piece of a document in a sequence.

    Columns: doc_id; piece, numbered from 0 in its document; start, its document's ids before
    it; length; tokens, as little-endian unsigned 32-bit ids; sequence_id; offset in the
    sequence. A document's ids end with id 1. Only documents longer than ``window`` are cut.
    A sequence holds at most ``most`` pieces. Its attention cost may reach that of one whole
    window, as a whole piece needs that much. A null or empty text is its end alone. Repeated
    rows are packed as often as they occur, and pieces of equal length in the order of their
    rows. ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR. Partitions are packed
    on their own, without a shuffle, so each may end with one sequence that isn't full.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = (T.StructType([docs.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("length", "long")
              .add("tokens", "binary").add("sequence_id", "long").add("offset", "long"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, rows, number, kind = Packer(window, most, rule), [], 0, None

        def take(sequences: Iterator[list[Piece]]) -> None:
            nonlocal number
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    rows.append((p.doc, p.number, p.start, len(p.ids) // 4, p.ids, number, offset))
                    offset += len(p.ids) // 4
                number += 1

        def batch_of_rows() -> pa.RecordBatch:
            types = [kind, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)
            rows.clear()
            return made

        for batch in batches:
            ids, texts, part = batch.columns
            kind, number = ids.type, number or (part[0].as_py() << 36 if len(part) else 0)
            for doc, tokens in zip(ids, word_encoder(folder).encode(texts)):
                take(packer.add(doc.as_py(), np.concatenate([tokens, SEPARATOR])))
                if len(rows) >= 10_000:
                    yield batch_of_rows()
        take(packer.pack(last=True))
        if rows:
            yield batch_of_rows()

    return docs.select("doc_id", whole_text(), F.spark_partition_id()).mapInArrow(packed, schema)


def whole_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes when as few as possible are cut, with a checksum of its ids."""
    return pack_whole(documents(spark, tables_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
