"""Near copies by SimHash fingerprints, linked through deletion variants.

A fingerprint is cut into half as many segments as bits may differ, rounded
up, so that one segment of two linked fingerprints differs by one bit at most. Each segment is
indexed under every variant with one of its bits left out; linked fingerprints
share such a variant, which an equality join finds, and are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.components import connected_components
from hoopflow.llm.corpus import documents
from hoopflow.session import stage

SPACES = b" \t\n\x0b\x0c\r"
_TO_SPACE = bytes(32 if byte in SPACES else byte for byte in range(256))
_UPPER = range(ord("A"), ord("Z") + 1)
_FOLD = bytes(byte + 32 if byte in _UPPER else byte for byte in _TO_SPACE)


def fingerprint(text: bytes, shingle: int, block: int = 65536) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, repeats included:
    a bit is set where over half of the shingles' hashes have it."""
    words = text.translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())),
        np.uint64,
        len(words) - width + 1,
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), block):
        bits = np.unpackbits(hashes[at : at + block].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, print): the fingerprint of every whole text as a signed long."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py() or b"", shingle) for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(read, "doc_id long, print long")


def _forest(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect what ``most`` differing bits connect among
    ``prints``: one fewer than the members of each component."""
    found, todo = [], prints.copy()
    while len(todo) > 1:
        frontier, todo = [todo[0]], todo[1:]
        while frontier and len(todo):
            one = frontier.pop()
            near = np.bitwise_count((todo ^ one).view(np.uint64)) <= most
            if near.any():
                reached = todo[near].tolist()
                found += [(int(one), other) for other in reached]
                frontier += reached
                todo = todo[~near]
    return found


def _link_groups(most: int):
    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = {pair for group in frame["prints"] for pair in _forest(np.asarray(group, np.int64), most)}
            yield pd.DataFrame(sorted(pairs), columns=["high", "low"], dtype="int64")

    return link


def linking_pairs(prints: DataFrame, most: int = 3, group: int = 1024) -> DataFrame:
    """Pairs (high, low) of the distinct values in column ``print`` that
    differ by at most ``most`` (3 or fewer) bits and connect all values that
    such links connect. Dense groups give a spanning forest, not every pair.

    Variants shared by more than ``group`` fingerprints are indexed again on
    the segment not yet compared, cut in two by the same rule. After the third
    cut 53 bits agree, so no group can hold over 2048 fingerprints: nothing is
    capped or dropped."""
    if not 0 <= most <= 3:
        raise ValueError("two segments serve up to three differing bits")
    found = []
    rows = prints.select("print", F.lit(0).cast("long").alias("mask"), F.lit(0).alias("field"))
    for width in (32, 16, 8):
        ones = (1 << width) - 1
        variants = (
            rows.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(2 * width - 1))))
            .selectExpr("print", f"mask | shiftleft({ones}L, CAST(field + {width} * (bit div {width}) AS INT)) AS whole", "shiftleft(1L, field + bit) AS gap")
            .selectExpr("print", "whole & ~gap AS mask", "gap")
            .selectExpr("print", "mask", "gap", "print & mask AS value")
        )
        shared = stage(
            variants.groupBy("mask", "value").agg(F.count("*").alias("n"), F.min("print").alias("low"), F.max("print").alias("high"), F.max("gap").alias("gap")).where("n > 1"),
            "shared-variants",
        )
        found.append(shared.where(f"n = 2 AND bit_count(high ^ low) <= {most}").select("high", "low"))
        # A variant stands for two values of its segment, so its members are found by whole segments: two rows each, not one per bit.
        segments = rows.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1)))).selectExpr(
            "print", f"mask | shiftleft({ones}L, field + {width} * half) AS whole", f"field + {width} * (1 - half) AS field"
        ).selectExpr("print", "whole", "field", "print & whole AS segment")
        keys = shared.where("n > 2").selectExpr("mask", "value", "n", "mask | gap AS whole", "explode(array(value, value | gap)) AS segment")
        crowded = segments.join(keys, ["whole", "segment"]).select("print", "mask", "field", "value", "n")
        small = crowded if width == 8 else crowded.where(F.col("n") <= group)
        found.append(
            small.groupBy("mask", "value").agg(F.collect_list("print").alias("prints")).select("prints").mapInPandas(_link_groups(most), "high long, low long")
        )
        if width == 8 or shared.where(F.col("n") > group).isEmpty():
            break
        rows = stage(crowded.where(F.col("n") > group).select("print", "mask", "field").distinct(), "crowded-variants")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct()


def near_copies(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links between
    fingerprints that differ by at most ``most`` bits.

    A-Z count as lower case. Null and empty texts have fingerprint zero and
    link like any other; texts shorter than a shingle are one shingle. Copies
    share a fingerprint and are compared once. A row without an id takes part
    under its text's group. Other columns are not read."""
    marked = stage(fingerprints(docs, shingle), "fingerprints")
    first = stage(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    pairs = linking_pairs(first.select("print"), most)
    ids = pairs.join(first.select(F.col("print").alias("high"), F.col("first").alias("a")), "high").join(
        first.select(F.col("print").alias("low"), F.col("first").alias("b")), "low"
    )
    roots = connected_components(ids.select(F.col("a").alias("high"), F.col("b").alias("low")))
    groups = stage(
        first.join(roots, first["first"] == roots["node"], "left").select("print", F.coalesce("root", "first").alias("component_id")), "fingerprint-groups"
    )
    return marked.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def corpus_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents, on three-word shingles."""
    return near_copies(documents(spark, root))
