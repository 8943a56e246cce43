"""Language identification by a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; the strongest response of each filter feeds a softmax over languages.
Byte embeddings are folded into the filters, so a response is a sum of table
look-ups. Everything is trained here, with numpy, on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.corpus import documents, held_out, sample_labelled, texts
from hoopflow.session import table

UNKNOWN = "und"


def windows(text: bytes, length: int) -> np.ndarray:
    """All of a text as rows of ``length`` bytes, the last one padded."""
    rows = np.zeros(-(-max(1, len(text)) // length) * length, np.uint8)
    rows[: len(text)] = np.frombuffer(text, np.uint8)
    return rows.reshape(-1, length)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


class ByteNetwork:
    """``taps[width][j]`` holds what each byte adds to the responses of that
    width's filters at place ``j``."""

    def __init__(self, languages: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 8, length: int = 256, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.length = languages, length
        self.taps = {width: [rng.normal(0, 0.3, (256, filters)).astype(np.float32) for _ in range(width)] for width in widths}
        self.out = rng.normal(0, 0.1, (filters * len(widths) + 1, len(languages))).astype(np.float32)

    def _pool(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter, and where it lies."""
        best, places = [], []
        for width, taps in self.taps.items():
            response = taps[0][rows[:, : self.length - width + 1]]
            for j in range(1, width):
                response += taps[j][rows[:, j : self.length - width + 1 + j]]
            place = response.argmax(axis=1)
            places.append(place)
            best.append(np.take_along_axis(response, place[:, None, :], 1)[:, 0])
        return np.concatenate([*best, np.ones((len(rows), 1), np.float32)], axis=1), places

    def probabilities(self, rows: np.ndarray, batch: int = 128) -> np.ndarray:
        """Probability of each language for each window."""
        found = []
        for at in range(0, len(rows), batch):
            part, best = rows[at : at + batch], []
            for width, taps in self.taps.items():
                response = taps[0].take(part[:, : self.length - width + 1], axis=0)
                for j in range(1, width):
                    response += taps[j].take(part[:, j : self.length - width + 1 + j], axis=0)
                best.append(response.max(axis=1))
            found.append(softmax(np.concatenate([*best, np.ones((len(part), 1), np.float32)], axis=1) @ self.out))
        return np.concatenate(found)

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on the cross-entropy, with languages weighted alike."""
        rng = np.random.default_rng(seed)
        weights = 1 / np.maximum(1, np.bincount(labels, minlength=len(self.languages)))[labels]
        weights = (weights / weights.mean()).astype(np.float32)
        values = [tap for taps in self.taps.values() for tap in taps] + [self.out]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), batch):
                own = order[at : at + batch]
                pooled, places = self._pool(rows[own])
                miss = softmax(pooled @ self.out)
                miss[np.arange(len(own)), labels[own]] -= 1
                miss *= weights[own, None] / len(own)
                back, slopes, column = miss @ self.out.T, [], 0
                for (width, taps), place in zip(self.taps.items(), places):
                    n = taps[0].shape[1]
                    for j in range(width):
                        slope = np.zeros_like(taps[j])
                        np.add.at(slope, (np.take_along_axis(rows[own], place + j, 1), np.arange(n)), back[:, column : column + n])
                        slopes.append(slope)
                    column += n
                slopes.append(pooled.T @ miss)
                step += 1
                for value, slope, m, v in zip(values, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, length: int = 256) -> ByteNetwork | None:
    """Train on at most ``max_rows`` documents outside the held-out fifth;
    ``labels`` has ``doc_id`` and ``lang``. One window from a place that
    depends on the id stands for each; equal windows count once. None where
    no document is labelled."""
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - length)).cast("int")
    window = F.col("text").substr(start + 1, F.lit(length)).cast("binary")
    rows = sample_labelled(docs, labels, "lang", max_rows).where("length(text) > 0").select("label", window.alias("window")).distinct().collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row.label, row.window))
    languages = sorted({row.label for row in rows})
    network = ByteNetwork(languages, length=length)
    network.train(np.concatenate([windows(bytes(row.window)[:length], length) for row in rows]), np.array([languages.index(row.label) for row in rows]))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``: the language with
    the highest mean probability over all windows of the text. Texts that are
    null or hold no letter are ``und`` with score 0, as is everything when no
    label was there to learn from. Other columns are not read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in texts(batch):
                if network is None or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                mean = network.probabilities(windows(text.encode(), network.length)).mean(axis=0, dtype=np.float64)
                names.append(network.languages[int(mean.argmax())])
                scores.append(min(1.0, float(mean.max())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, lang_pred string, score double")


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = documents(spark, root)
    network = fit(docs, table(spark, root, "documents").select("doc_id", "lang"))
    return identify(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
