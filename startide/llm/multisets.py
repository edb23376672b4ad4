"""Text fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Long paragraphs are first cut into short ones, at places that depend on the words there.
Each is hashed to a vector of 120 zeros and ones. A fingerprint is the sum of its
paragraphs' vectors, kept as 40 words of three 20-bit counters, each word modulo 2^60, after
the number of paragraphs. So the order of paragraphs doesn't matter, and a paragraph can be
added to or taken from a fingerprint without its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 20  # of a counter
ONES = sum(1 << BITS * lane for lane in range(3))
MODULUS_MASK = (1 << 3 * BITS) - 1
PARAGRAPH_END = r"\n|(?<=[.!?])\x20"  # long lines are cut at sentence ends
LONG = 200  # characters; longer paragraphs are cut into pieces, none of them longer
UNITS = 8  # in a piece, on average
# A unit ends after a character that is no letter or digit, and after each one of scripts without spaces.
UNIT_END = (r"(?<=[^\p{L}\p{M}\p{N}]|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])")


def _pieces(paragraph: Column) -> Column:
    """A long paragraph in pieces that end at units with certain hashes, so an edit changes only the pieces near it."""
    marked = F.array_join(F.transform(F.split(paragraph, UNIT_END), lambda unit: F.when(
        F.pmod(F.xxhash64(unit), F.lit(UNITS)) == 0, F.concat(unit, F.lit("\n"))).otherwise(unit)), "")
    return F.split(F.regexp_replace(marked, rf"([^\n]{{{LONG}}})", "$1\n"), "\n")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of long. Empty paragraphs don't count, so an empty text is all zeros."""
    paragraphs = F.array_remove(F.flatten(F.transform(F.split(text, PARAGRAPH_END), lambda p: F.when(
        F.length(p) > LONG, _pieces(p)).otherwise(F.array(p)))), "")

    def words(hashes: Column) -> list[Column]:
        def summed(shift: int) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
                total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(MODULUS_MASK)))
        return [summed(shift) for shift in range(BITS)]

    # Wrapped in an array, the paragraphs are split and hashed once for all sums.
    hashed = F.named_struct(F.lit("a"), F.transform(paragraphs, lambda p: F.xxhash64(p)),
                            F.lit("b"), F.transform(paragraphs, lambda p: F.xxhash64(p, F.lit(1))))
    return F.transform(F.array(hashed), lambda h: F.array(F.size(h.a).cast("long"), *words(h.a), *words(h.b)))[0]


def insert(one: Column, other: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def remove(one: Column, other: Column) -> Column:
    """The fingerprint without the other's paragraphs."""
    return F.zip_with(one, other, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def likeness(one: Column, other: Column) -> Column:
    """About the share of paragraphs that two fingerprints have in common: 1 if equal, near 0 if none.

    A counter less half the number of paragraphs behaves like a random walk, so squared
    differences estimate how many paragraphs differ. The error is about 0.1.
    """
    def walk(word: Column, count: Column, shift: int) -> Column:
        return 2 * F.shiftright(word, shift).bitwiseAND(F.lit((1 << BITS) - 1)).cast("double") - count

    def squares(a: Column, b: Column, n: Column, m: Column) -> Column:
        own = [(walk(a, n, shift), walk(b, m, shift)) for shift in range(0, 3 * BITS, BITS)]
        return F.struct(sum((x - y) * (x - y) for x, y in own).alias("apart"), sum(x * x + y * y for x, y in own).alias("size"))

    each = F.zip_with(F.slice(one, 2, 2 * BITS), F.slice(other, 2, 2 * BITS), lambda a, b: squares(a, b, one[0], other[0]))
    total = F.aggregate(each, F.struct(F.lit(0.0).alias("apart"), F.lit(0.0).alias("size")), lambda t, s: F.struct(
        (t.apart + s.apart).alias("apart"), (t["size"] + s["size"]).alias("size")),
        lambda t: F.greatest(F.lit(0.0), 1 - t.apart / t["size"]))
    return F.when(one == other, 1.0).otherwise(F.coalesce(total, F.lit(0.0)))


def to_text(fingerprint: Column) -> Column:
    """A fingerprint as text: 15 hex digits a word."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 15, "0")), ""))
