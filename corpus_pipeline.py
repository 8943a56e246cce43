"""Turn a document corpus into packed training sequences.

Each stage takes (spark, docs, folder holding the tables) and works on all that
the one before it kept; every result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm import exact_dedup, mixing, packing, simhash, toxicity
from hoopflow.llm.corpus import by_row, keep_one, number_rows
from hoopflow.llm.encoding import vocabulary
from hoopflow.session import stage, table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the clause grammar doesn't find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, table(spark, root, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = number_rows(docs)
    return keep_one(rows, exact_dedup.exact_copies(by_row(rows)).selectExpr("doc_id AS row_key", "keep_id AS group"), largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = number_rows(docs)
    return keep_one(rows, simhash.near_copies(by_row(rows)).selectExpr("doc_id AS row_key", "component_id AS group"), largest=False)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that languages reach their shares; none is dropped.
    Rows are told apart by a hash of what they hold, so equal rows occur equally
    often, and the corpus isn't written once more to number them."""
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    labels = docs.select("doc_id", F.col("lang").alias("domain"))
    copies = mixing.mix(rows, labels, mixing.LANGUAGE_SHARES, vocabulary("byte_bpe_50k.json"), key="row_key").select("row_key", F.greatest("copies", F.lit(1)).cast("int").alias("copies"))
    times = copies.select("row_key", F.explode(F.sequence(F.lit(1), "copies"))).select("row_key")
    return rows.join(times, "row_key").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of at most 2,048 token ids, one row per piece of a document."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return docs
