"""Near-duplicate documents by SimHash, with candidates from a covering code.

Fingerprints of 64 bits are compared at anchor points. An anchor is three codewords of
the perfect binary Golay code, one for each 23-bit part of the fingerprint (the last part
has 18 bits). Every word of 23 bits lies within 3 bits of exactly one codeword, so each
fingerprint has one home anchor. A fingerprint is also sent to every anchor within that
radius plus the allowed distance, so it meets each near fingerprint at the other's home.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.llm.columns import documents, saved, whole_text
from startide.llm.components import connected

GOLAY = 0b101011100011  # generator polynomial of the (23, 12) Golay code
PARTS = ((0, 23), (23, 23), (46, 18))  # first bit and width of each part of a fingerprint
BLOCK = 1 << 20  # shingles voted on at once


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if set in over half of the shingles' hashes."""
    words = text.lower().split()  # of bytes: both touch ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest, votes, total = partial(xxhash.xxh64_intdigest, seed=42), np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter(map(digest, islice(shingles, BLOCK)), np.uint64)):
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


@lru_cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of every 23-bit word, and the nearest codeword's difference by syndrome."""
    syndrome, bit = np.zeros(1, np.uint16), 1
    for _ in range(23):
        syndrome = np.concatenate([syndrome, syndrome ^ np.uint16(bit)])
        bit = bit << 1 ^ (GOLAY if bit >> 10 else 0)
    leader = np.zeros(2048, np.int64)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            leader[syndrome[error]] = error
    return syndrome, leader


@lru_cache
def _reach(width: int, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By syndrome, how words differ from the homes of all words within ``distance`` flips.

    Returns the differences and the flips each needs, grouped by syndrome and sorted by
    flips; where each syndrome starts; and how many it has for each number of flips.
    """
    syndrome, leader = _code()
    differences, flips, starts, counts = [], [], [], np.zeros((distance + 1, 2048), np.int64)
    masks = [(n, sum(1 << b for b in bits)) for n in range(distance + 1) for bits in combinations(range(width), n)]
    for s in range(2048):
        found: dict[int, int] = {}
        for n, mask in masks:
            found.setdefault(int(mask ^ leader[s ^ int(syndrome[mask])]), n)
        starts.append(len(differences))
        differences += found
        flips += found.values()
        for n in found.values():
            counts[n:, s] += 1
    return np.array(differences), np.array(flips), np.array(starts), counts


def anchors(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: of each fingerprint, the homes of all within ``distance`` bits."""
    syndrome, _ = _code()
    row = np.arange(len(fingerprints))
    anchor, left = np.zeros(len(row), np.int64), np.full(len(row), distance)
    for first, width in PARTS:
        differences, flips, starts, counts = _reach(width, distance)
        part = (fingerprints[row] >> first) & ((1 << width) - 1)
        at = syndrome[part]
        n = counts[left, at]
        each = np.repeat(np.arange(len(row)), n)
        pick = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n) + starts[at][each]
        # Any 12 neighbouring bits tell the codewords of a cyclic code apart.
        anchor = anchor[each] << 12 | (part[each] ^ differences[pick]) >> 11
        row, left = row[each], left[each] - flips[pick]
    return row, anchor


def _at_anchors(nodes: DataFrame, distance: int) -> DataFrame:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), 5000):
                part = values[start:start + 5000]
                row, anchor = anchors(part, distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", "fingerprint"])

    return nodes.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")


def links(nodes: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints at most ``distance`` bits apart, each once."""
    home = _at_anchors(nodes, 0).withColumnRenamed("fingerprint", "a")
    near = _at_anchors(nodes, distance).withColumnRenamed("fingerprint", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(near, "anchor").where((F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document, as (doc_id, text_key, fingerprint, component_id).

    Fingerprints at most ``distance`` bits apart link their documents; ``component_id`` is
    the smallest doc_id that links lead to. ``text_key`` is a hash of the text, to find the
    row again where a doc_id repeats. Null and blank texts have fingerprint 0 and are linked
    like others. Rows without doc_id link others but name no group; a group of only such
    rows has a null component_id. Equal fingerprints are one node, so copies make no pairs.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    rows = saved(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                             simhash(whole_text().cast("binary")).alias("fingerprint")))
    nodes = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected(links(nodes, distance)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each group, one row with the smallest doc_id stays.

    Columns are those of ``docs``. Where no row of a group has a
    doc_id, one row of each fingerprint stays.
    """
    found = near_duplicates(docs, shingle_words, distance)
    group = F.coalesce("component_id", "fingerprint"), F.col("component_id").isNull()
    first = (found.groupBy(*(g.alias(f"g{i}") for i, g in enumerate(group)))
             .agg(F.min_by(F.struct("doc_id", "text_key"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
                  .alias("kept")).select("kept.*"))
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"),
                         F.xxhash64("text").alias("key"))
    same = packed["id"].eqNullSafe(first["doc_id"]) & (packed["key"] == first["text_key"])
    return packed.join(first, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hex and its group of near-duplicates."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
