"""Secrets in texts: a trigram index picks the texts that each rule's pattern is run on."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from startide.llm.columns import documents, whole_text

MOST_STRINGS = 64  # alternatives of a pattern part that are spelled out
SPANS = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterable[tuple[int, int]]:
        return (m.span() for m in self.regex.finditer(text) if len(m[self.group]) >= self.shortest)


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def _strings(items: list) -> set[str] | None:
    """Every string that a parsed part of a pattern can match, or None if they are too many."""
    found = {""}
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            more = {chr(arg)}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            more = {chr(a) for _, a in arg}
        elif name == "BRANCH":
            parts = [_strings(p) for p in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif name == "SUBPATTERN":
            more = _strings(arg[3])
        elif name == "MAX_REPEAT" and arg[1] <= 4:
            part = _strings(arg[2])
            more = part and {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(part, repeat=n)}
        elif name == "AT":
            more = {""}
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[bytes]]]:
    """Trigrams that a match must hold, as an AND of ORs of ANDs; in lower case. Empty: none are certain."""
    query: list[set[frozenset[bytes]]] = []

    def add(strings: set[str]) -> None:
        folded = [s.encode().lower() for s in strings]
        if all(len(s) > 2 for s in folded):
            query.append({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in folded})

    def walk(items: list) -> None:
        run = {""}
        for op, arg in items:
            strings = _strings([(op, arg)])
            if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
                run = {a + b for a in run for b in strings}
                continue
            add(run)
            run = strings or {""}
            if str(op) == "SUBPATTERN":
                walk(arg[3])
            elif str(op) in ("MAX_REPEAT", "MIN_REPEAT") and arg[0]:
                walk(arg[2])
        add(run)

    walk(list(re._parser.parse(pattern)))
    return query


@lru_cache
def _plan(rules: tuple[Rule, ...]) -> tuple[list, dict[bytes, int], np.ndarray]:
    """Each rule's query, the number of each trigram asked for, and a table from trigram code to number."""
    queries = [trigram_query(r.pattern) for r in rules]
    numbers = {t: i + 1 for i, t in enumerate(sorted({t for q in queries for ors in q for ands in ors for t in ands}))}
    table = np.zeros(1 << 24, np.uint16)
    for trigram, number in numbers.items():
        table[int.from_bytes(trigram, "big")] = number
    return queries, numbers, table


LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _postings(texts: pa.Array, table: np.ndarray, count: int, step: int = 1 << 22) -> np.ndarray:
    """The inverted index of a block of texts: for each trigram, a bitmap of the texts that hold it."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    present = np.zeros((count + 1, len(texts)), bool)
    for start in range(ends[0], ends[-1], step):
        part = LOWER[data[start:min(start + step + 2, ends[-1])]].astype(np.uint32)
        found = table[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
        hits = np.flatnonzero(found)
        present[found[hits], np.searchsorted(ends, hits + start, "right") - 1] = True
    return present


def candidates(texts: pa.Array, rules: tuple[Rule, ...]) -> list[np.ndarray]:
    """For each rule, the texts that may match it: all of them if it has no certain trigram."""
    queries, numbers, table = _plan(rules)
    present, found = _postings(texts, table, len(numbers)), []
    for query in queries:
        rows = np.ones(len(texts), bool)
        for ors in query:
            rows &= np.logical_or.reduce([np.logical_and.reduce([present[numbers[t]] for t in ands]) for ands in ors])
        found.append(np.flatnonzero(rows))
    return found


def finder(rules: tuple[Rule, ...] = RULES) -> Callable[[Column], Column]:
    """A function of a text column: its secrets as (kind, start, end), by start, then in the rules' order.

    Positions count code points; ``end`` is exclusive. An empty text has none.
    """
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in texts]
        for rule, rows in zip(rules, candidates(texts, rules)):
            for row in rows.tolist():
                found[row] += [{"kind": rule.kind, "start": a, "end": b} for a, b in rule.spans(texts[row].as_py())]
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([sorted(f, key=lambda s: s["start"]) for f in found], pa.list_(kinds))

    return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) of every document; null texts count as empty."""
    return docs.select("doc_id", finder(rules)(whole_text()).alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret's text replaced by ``mask``, and ``n_chars`` with it; columns stay.

    Overlapping secrets become one mask. Texts without secrets, and null ones, stay as they are.
    """
    pieces = F.expr("""
        aggregate(spans, named_struct('text', '', 'at', 0), (done, s) -> named_struct(
            'text', if(s.start >= done.at, concat(done.text, substring(text, done.at + 1, s.start - done.at), mask), done.text),
            'at', greatest(done.at, s.end)), done -> concat(done.text, substring(text, done.at + 1)))""")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", F.lit(mask).alias("mask"),
                       finder(rules)(whole_text()).alias("spans"))
    rows = rows.select("row", F.when(F.size("spans") > 0, pieces).otherwise(F.col("text")).alias("masked"), "spans")
    fields = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        fields["n_chars"] = F.when(F.size("spans") > 0, F.length("masked").cast("long")).otherwise(F.col("row.n_chars"))
    return rows.select(*(fields.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def secret_digests(found: DataFrame, base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Counts and one text form of the spans of each document, to compare scans by."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    first = F.filter("spans", lambda s: s.kind.isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(listed(first), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document by the standard rules."""
    return secret_digests(find_secrets(documents(spark, tables_dir)))
