"""Exact copies by radix partitioning of the texts themselves.

Documents are split by successive runs of bytes, most significant first, with
the text's length as the leading digit. A group is done when it holds one
document or when its texts have ended. Equality is decided on the bytes: no
digest takes part in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.corpus import documents
from hoopflow.session import stage

_ROW = "doc_id long, text_sha256 string, n_bytes long, digit binary"


def _read(batches: Iterator[pa.RecordBatch], width: int | None) -> Iterator[pa.RecordBatch]:
    """Lower-case A-Z in every text and give its SHA-256, its length and its
    first ``width`` bytes (all bytes where ``width`` is None)."""
    for batch in batches:
        bodies = [(value.as_py() or b"").lower() for value in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([hashlib.sha256(body).hexdigest() for body in bodies], pa.string()),
                pa.array(map(len, bodies), pa.int64()),
                pa.array([body[:width] for body in bodies], pa.binary()),
            ],
            ["doc_id", "text_sha256", "n_bytes", "digit"],
        )


def _texts(docs: DataFrame, width: int | None) -> DataFrame:
    raw = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return raw.mapInArrow(lambda batches: _read(batches, width), _ROW)


def exact_copies(docs: DataFrame, first_width: int = 64, growth: int = 16) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id
    among the equal texts), ``group_size``, ``kept`` and ``text_sha256`` of
    the text with A-Z in lower case. Null texts count as empty, and all empty
    texts are equal. Rows that repeat an id count as documents of their own;
    a row without an id is compared with none and stays. Other columns are
    not read.

    Each round splits the remaining groups by a run of bytes ``growth`` times
    as wide as the last one, so a text of any length ends after a few rounds.
    A group of any size is counted map-side and reaches the shuffle as one
    row per task."""
    rows = stage(_texts(docs, first_width), "text-heads")
    shared = stage(rows.groupBy("n_bytes", "digit").count().where("count > 1").drop("count"), "shared-heads")
    suspects = rows.join(shared, ["n_bytes", "digit"], "left_semi").select("doc_id").distinct()
    left = stage(
        _texts(docs.join(suspects, "doc_id", "left_semi"), None).select(
            "doc_id", "text_sha256", "n_bytes", F.col("n_bytes").alias("part"), F.col("digit").alias("rest")
        ),
        "suspects",
    )
    ended, read, width = [], 0, first_width * growth
    while not left.isEmpty():
        digits = left.withColumn("digit", F.substring("rest", 1, width))
        parts = stage(
            digits.groupBy("part", "digit")
            .agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
            .where("group_size > 1")
            .withColumn("next", F.monotonically_increasing_id()),
            "radix-parts",
        )
        read += width
        split = stage(
            digits.join(parts, ["part", "digit"]).select(
                "doc_id", "text_sha256", "n_bytes", F.col("next").alias("part"), "group_size", "keep_id",
                F.substring("rest", width + 1, 2**31 - 1).alias("rest"),
            ),
            "radix-split",
        )
        ended.append(split.where(F.col("n_bytes") <= read).select("doc_id", "text_sha256", "group_size", "keep_id"))
        left = split.where(F.col("n_bytes") > read).drop("group_size", "keep_id")
        width *= growth
    heads = rows.select("doc_id", "text_sha256")
    if not ended:
        copies = heads.limit(0).selectExpr("*", "1L AS group_size", "doc_id AS keep_id")
    else:
        copies = ended[0]
        for more in ended[1:]:
            copies = copies.unionByName(more)
    return heads.join(copies.distinct(), ["doc_id", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def corpus_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, and which one of each group stays."""
    return exact_copies(documents(spark, root))
