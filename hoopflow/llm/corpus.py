"""What the corpus operators share: table access, the training split and the
reading of text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.session import stage, table


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus: one row per document with ``doc_id`` and ``text``."""
    return table(spark, root, "documents").select("doc_id", "text")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from every training step: one in five, by
    the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _chosen(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    return (
        labels.select(F.col("doc_id"), F.col(label).alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` (doc_id, text, label) training rows, in the order
    of a hash of their ids so that any size gives an even sample. Held-out
    documents and null labels take no part. The chosen ids are few enough
    to broadcast: ``max_rows`` bounds them."""
    return docs.select("doc_id", "text").join(F.broadcast(_chosen(labels, label, max_rows)), "doc_id")


def sample_each(docs: DataFrame, labels: DataFrame, label: str, values: list[str], max_rows: int) -> DataFrame:
    """Like ``sample_labelled``, with at most ``max_rows`` rows for each of the
    labels ``values``, so that a rare label isn't crowded out by a common one."""
    chosen = [_chosen(labels.where(F.col(label) == value), label, max_rows) for value in values]
    return docs.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.unionByName, chosen)), "doc_id")


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The texts of one Arrow batch one at a time; null reads as empty."""
    for value in batch.column(column):
        yield value.as_py() or ""


def slices(batch: pa.RecordBatch, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of one Arrow batch in runs of about ``size`` bytes."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a number of its own for every row, whether or
    not the row has an id or shares it. The rows are stored with it, so each
    later read finds the same row under a key."""
    return stage(docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered-rows")


def by_row(rows: DataFrame) -> DataFrame:
    """The texts of numbered ``rows`` with the row's key in place of its id."""
    return rows.select(F.col("row_key").alias("doc_id"), "text")


def keep_one(rows: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """Exactly one of the numbered ``rows``, without its key, for each ``group``
    in ``groups`` (columns ``row_key`` and ``group``): the one with the largest
    or the smallest id, and among equal ids the one with the largest or the
    smallest key. Rows without an id stay only where no other of the group has one."""
    members = groups.join(rows.select("row_key", "doc_id"), "row_key")
    if largest:
        best = F.max(F.struct("doc_id", "row_key"))  # null sorts before all ids
    else:
        best = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row_key"))
    keep = members.groupBy("group").agg(best.alias("best")).select("best.row_key")
    return rows.join(keep, "row_key", "left_semi").drop("row_key")
