"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: one weight for each hashed run of three bytes, shared
by all grades, and ordered thresholds between the grades. It gives a document's
expected grade and the probability that it reaches any given grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.corpus import documents, held_out, sample_labelled
from hoopflow.session import table

BUCKETS = 4096


def features(text: bytes) -> np.ndarray:
    """Shares of a whole text's hashed three-byte runs, as square roots. Case
    and digits are levelled. The last three places tell how much of the text
    repeats earlier lines, how long it is, and 1."""
    codes = np.frombuffer(text.lower().translate(_LEVEL), np.uint8).astype(np.uint32)
    found = np.zeros(BUCKETS + 3, np.float32)
    if len(codes) > 2:
        runs = ((codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        found[:BUCKETS] = np.sqrt(np.bincount(runs, minlength=BUCKETS) / len(runs))
    lines = [line for line in text.split(b"\n") if line]
    found[BUCKETS] = 1 - sum(map(len, set(lines))) / max(1, sum(map(len, lines)))
    found[BUCKETS + 1] = min(1.0, np.log1p(len(text)) / 12)
    found[BUCKETS + 2] = 1
    return found


_LEVEL = bytes(48 if 48 <= byte <= 57 else byte for byte in range(256))


class GradeModel:
    """``thresholds[k]`` parts grade k from grade k + 1; they never cross."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def reaches(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row reaches grade 1, 2 and so on."""
        return 1 / (1 + np.exp(self.thresholds - (x @ self.weights)[:, None]))


def train(x: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> GradeModel:
    """Adam on the likelihood of the grades. Thresholds are a first one and
    positive gaps, so they stay in order."""
    top = int(grades.max())
    w, gaps = np.zeros(x.shape[1], np.float32), np.zeros(top)
    m, v = np.zeros(len(w) + top), np.zeros(len(w) + top)
    for step in range(1, steps + 1):
        thresholds = gaps[0] + np.concatenate(([0], np.cumsum(np.exp(gaps[1:]))))
        tail = np.column_stack([np.ones(len(x)), GradeModel(w, thresholds).reaches(x), np.zeros(len(x))])
        own, rows = grades, np.arange(len(x))
        share = np.maximum(tail[rows, own] - tail[rows, own + 1], 1e-9)
        slope = tail * (1 - tail)  # of each tail probability by the text's score
        to_score = -(slope[rows, own] - slope[rows, own + 1]) / share
        to_threshold = np.array([((own == k) * -slope[:, k] / share + (own == k - 1) * slope[:, k] / share).mean() * -1 for k in range(1, top + 1)])
        to_gaps = np.concatenate(([to_threshold.sum()], [to_threshold[k:].sum() * np.exp(gaps[k]) for k in range(1, top)]))
        gradient = np.concatenate((x.T @ to_score.astype(np.float32) / len(x) + ridge * w, to_gaps))
        m += 0.1 * (gradient - m)
        v += 0.001 * (gradient**2 - v)
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w -= move[: len(w)].astype(np.float32)
        gaps -= move[len(w) :]
    return GradeModel(w, gaps[0] + np.concatenate(([0], np.cumsum(np.exp(gaps[1:])))))


def fit(docs: DataFrame, ratings: DataFrame, max_rows: int = 6000) -> GradeModel | None:
    """Learn from at most ``max_rows`` rated documents outside the held-out
    fifth; ``ratings`` has ``doc_id`` and ``grade``, a whole number from 0.
    None where fewer than two grades occur."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py() or b"").astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(rows, pa.binary())], ["grade", "x"])

    sample = sample_labelled(docs, ratings, "grade", max_rows).select(F.col("text").cast("binary").alias("text"), "label")
    rows = sample.mapInArrow(read, "grade int, x binary").distinct().collect()
    if len({row.grade for row in rows}) < 2:
        return None
    rows.sort(key=lambda row: (row.grade, row.x))
    return train(np.stack([np.frombuffer(row.x, np.float16) for row in rows]).astype(np.float32), np.array([row.grade for row in rows]))


def grade_documents(docs: DataFrame, model: GradeModel | None) -> DataFrame:
    """(doc_id, expected_grade, reaches) for every row of ``docs``; ``reaches``
    lists the probabilities of reaching grade 1, 2 and so on. Null texts count
    as empty and are graded by the model like any text. Without a model both
    are null. Other columns are not read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if model is None else model.reaches(features(text.as_py() or b"")[None])[0] for text in batch.column("text")]
            expected = pa.array([None if row is None else float(row.sum()) for row in rows], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), expected, pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "expected_grade", "reaches"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(read, "doc_id long, expected_grade double, reaches array<double>")


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document: 0 is unfit text, 1 readable but toxic, 2 readable
    and clean. ``p_readable`` and ``p_clean`` are the probabilities of reaching
    grades 1 and 2; ``selected`` tells whether the text is more likely
    readable than not."""
    docs = documents(spark, root)
    ratings = table(spark, root, "labels").select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))
    return grade_documents(docs, fit(docs, ratings)).select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        F.get("reaches", F.lit(0)).alias("p_readable"),
        F.get("reaches", F.lit(1)).alias("p_clean"),
        (F.get("reaches", F.lit(0)) >= 0.5).alias("selected"),
    )
