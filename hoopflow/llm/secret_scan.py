"""Secrets in texts: stated patterns, and formats inferred from what they find.

The credentials that the stated patterns find are labelled examples. One
probabilistic automaton is inferred from each kind and one from ordinary long
strings. Every other string that could be a credential is then scored: it is a
secret where a credential format explains it far better than ordinary text.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.automata import Automaton
from hoopflow.llm.corpus import documents, texts
from hoopflow.session import stage

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 6  # characters of the shortest credential that a stated pattern finds
# An equals sign ends a name or pads a value; it is never inside one.
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}(?:={{1,2}}(?![A-Za-z0-9+/_=-]))?")
Span = tuple[int, int, str, str]  # start, end, kind, the credential itself


def stated_spans(text: str) -> list[Span]:
    """Matches of the stated patterns, by start and then kind: assignments to
    a name such as ``token`` with 6 characters or more, access key ids of 20
    or more and runs of 24 or more hex digits."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidates(text: str, taken: list[Span]) -> Iterator[re.Match[str]]:
    """Strings that could be credentials and lie outside ``taken``, which is
    sorted by start."""
    passed = busy = 0
    for match in CANDIDATE.finditer(text):
        while passed < len(taken) and taken[passed][0] < match.end():
            busy = max(busy, taken[passed][1])
            passed += 1
        if busy <= match.start():
            yield match


class Formats:
    """Automata of the credential kinds and of ordinary long strings."""

    def __init__(self, secrets: dict[str, list[str]], ordinary: list[str], odds: float = 1e6):
        self.kinds = {kind: Automaton(values) for kind, values in sorted(secrets.items()) if values}
        self.ordinary = Automaton(ordinary or ["a"])
        self.least = math.log(odds)

    def is_secret(self, value: str) -> bool:
        """Whether some credential format explains ``value`` better than
        ordinary text by the wanted odds."""
        if not self.kinds:
            return False
        ordinary = max(self.ordinary.log_likelihood(value), _as_plain_run(value))
        return max(one.log_likelihood(value) for one in self.kinds.values()) - ordinary >= self.least


def _as_plain_run(value: str) -> float:
    """The log-likelihood of a number, or of a word in one case or two, whose
    characters are drawn at random: any text holds these."""
    size = 10 if value.isdigit() else 0 if not value.isalpha() else 26 if value.islower() or value.isupper() else 52
    return -len(value) * math.log(size) if size else -math.inf


def _first(values: set[str], most: int) -> set[str]:
    """The ``most`` values that come first in the order of Spark's
    ``xxhash64``, which has seed 42 and is signed."""
    return set(heapq.nsmallest(most, values, key=lambda value: (xxhash.xxh64_intdigest(value, 42) ^ 1 << 63, value)))


def learn_formats(docs: DataFrame, max_values: int = 2_000) -> Formats:
    """Infer the formats from the strings in all documents: up to
    ``max_values`` distinct examples of each kind, the first in the order of a
    hash, reach the driver. Each task passes on no more than could be among
    them. A kind with few examples has an automaton that is sure of little."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, set[str]] = defaultdict(set)
        for batch in batches:
            for text in texts(batch):
                stated = stated_spans(text)
                for _, _, kind, value in stated:
                    found[kind].add(value)
                found["ordinary"].update(m[0] for m in candidates(text, stated))
                for kind, values in found.items():
                    if len(values) > 8 * max_values:
                        found[kind] = _first(values, max_values)
        rows = [{"kind": kind, "value": value} for kind, values in found.items() for value in _first(values, max_values)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("value", pa.string())]))

    found = stage(docs.select("doc_id", "text").mapInArrow(read, "kind string, value string").distinct(), "credential-examples")
    values: dict[str, list[str]] = {}
    for kind in ("assign", "access", "hex", "ordinary"):
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_values)
        values[kind] = [row.value for row in rows.collect()]
    return Formats(values, values.pop("ordinary"))


def secret_spans(docs: DataFrame, formats: Formats) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``: an array of start, end
    (code points, end exclusive), kind and value, by start and then kind.
    Null and empty texts have none. Spans of kind ``format`` are those the
    automata add; they never overlap a stated one. Other columns are not read."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = lru_cache(maxsize=2**17)(formats.is_secret)  # most strings are words that recur

        def is_secret(value: str) -> bool:
            return scored(value) if len(value) <= 64 else formats.is_secret(value)

        for batch in batches:
            rows = []
            for text in texts(batch):
                spans = stated_spans(text)
                spans += [(m.start(), m.end(), "format", m[0]) for m in candidates(text, spans) if is_secret(m[0])]
                rows.append([dict(zip(("start", "end", "kind", "value"), span)) for span in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(rows, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, secrets array<struct<start:long,end:long,kind:string,value:string>>")


def corpus_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    docs = documents(spark, root)
    found = secret_spans(docs, learn_formats(docs))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans):
        return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    stated = F.filter("secrets", lambda one: one["kind"] != "format")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(stated), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )
