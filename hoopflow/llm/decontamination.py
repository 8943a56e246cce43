"""Find passages of benchmark items in a corpus.

A passage counts where ten consecutive words of an item (all of them, if it has
fewer) stand in a document. The search is a set join on shingles, runs of three
words. A document can only hold a passage if it holds its rarest shingle, so
that one alone is joined. Where it stands in both tells where the passage would
have to begin and end; there the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopflow.llm.corpus import documents
from hoopflow.session import stage, table

# Digits, letters and all bytes of other characters make words; letters A-Z count as a-z.
_PLAIN = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32 for byte in range(256))
_BASE = 0x9E3779B97F4A7C15
BITS = 24


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


class Words:
    """The words of a text: where each starts and ends in ``plain``, and a
    64-bit number that equal words share."""

    def __init__(self, text: bytes, chunk: int = 1 << 20):
        self.plain = text.translate(_PLAIN)
        starts, ends, numbers, at = [], [], [], 0
        while at < len(self.plain):  # cut between words, so that memory stays small for any text
            stop = self.plain.find(b" ", min(at + chunk, len(self.plain)))
            stop = len(self.plain) if stop < 0 else stop
            codes = np.frombuffer(self.plain, np.uint8, stop - at, at)
            edges = np.flatnonzero(np.diff(codes != 32, prepend=False, append=False))
            powers, inverses = _powers(1 << max(20, int(stop - at).bit_length()))
            sums = np.append(np.uint64(0), np.cumsum(codes * powers[: len(codes)]))
            numbers.append((sums[edges[1::2]] - sums[edges[::2]]) * inverses[edges[::2]])
            starts.append(edges[::2] + at)
            ends.append(edges[1::2] + at)
            at = stop + 1
        self.starts, self.ends = (np.concatenate(one or [np.zeros(0, np.int64)]) for one in (starts, ends))
        self.numbers = np.concatenate(numbers or [np.zeros(0, np.uint64)])

    def __len__(self) -> int:
        return len(self.starts)

    def text(self, start: int, end: int) -> str:
        """The words from ``start`` to before ``end``, a space between them."""
        return b" ".join(self.plain[self.starts[start] : self.ends[end - 1]].split()).decode("utf-8", "replace")

    def shingles(self, size: int) -> np.ndarray:
        """A number for each run of ``size`` words."""
        mixed = np.full(max(0, len(self) - size + 1), size, np.uint64)
        for place in range(size):
            mixed = (mixed ^ self.numbers[place : place + len(mixed)]) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed ^= mixed >> np.uint64(31)
        return (mixed * np.uint64(_BASE)).view(np.int64)


def _bodies(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text"):
        yield (text.as_py() or "").encode("utf-8", "replace")


def item_passages(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """(item, passage, n, size, shingles) for every run of ``window`` words of an
    item, or for the whole of a shorter one: its words as text, their number,
    and the numbers of its shingles, which are ``size`` words long."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("item", pa.string()), ("passage", pa.string()), ("n", pa.int32()), ("size", pa.int32()), ("shingles", pa.list_(pa.int64()))])
        for batch in batches:
            for item, body in zip(batch.column("item").to_pylist(), _bodies(batch)):
                words = Words(body)
                n = min(window, len(words))
                size = min(shingle, n)
                shingles = words.shingles(size)
                rows = [{"item": item, "passage": words.text(at, at + n), "n": n, "size": size, "shingles": shingles[at : at + n - size + 1]} for at in range(len(words) - n + 1)] if n else []
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], kind)

    named = items.select(F.col("item_id").cast("string").alias("item"), "text")
    return named.mapInArrow(cut, "item string, passage string, n int, size int, shingles array<long>")


def _marked(shingles: DataFrame) -> np.ndarray:
    """A table of 2**BITS truths: whether any number in column ``shingle``
    starts with these bits. It takes 2 MB for any number of shingles."""
    place = F.shiftrightunsigned("shingle", 64 - BITS) + 1
    parts = shingles.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((1 << BITS) // 8, np.uint8)
    for row in parts.collect():
        marks[4096 * (row.part - 1) : 4096 * row.part] = np.frombuffer(row.bits, np.uint8)
    return marks


def _found(shingles: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = shingles.view(np.uint64) >> np.uint64(64 - BITS)
    return np.flatnonzero(marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)


def _count_shingles(marks: np.ndarray, sizes: list[int]):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for body in _bodies(batch):
                words = Words(body)
                for shingles in map(words.shingles, sizes):
                    found.append(shingles[_found(shingles, marks)])
            shingles, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(n)], ["shingle", "times"])

    return count


def _search(marks: np.ndarray, sizes: list[int], window: int):
    """Number the rows and list where a wanted shingle may stand, with the
    words around it that a passage holding it could cover."""
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.string())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places = [], []
            for body in _bodies(batch):
                words = Words(body)
                n_words.append(len(words))
                places.append([])
                for size in sizes:
                    shingles = words.shingles(size)
                    for at in _found(shingles, marks).tolist():
                        before = min(at, window - size)
                        around = words.text(at - before, min(at + window, len(words)))
                        places[-1].append({"shingle": int(shingles[at]), "at": at, "before": before, "around": around})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(n_words, pa.int64()), pa.array(places, pa.list_(place))], ["doc_id", "n_words", "places"])

    return search


def _covered(hits: DataFrame) -> DataFrame:
    """(row_key, n_hit): the words of each row that any hit covers."""
    earlier = Window.partitionBy("row_key").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    return hits.select("row_key", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("row_key").agg(F.sum("fresh").alias("n_hit"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables: the rows of ``docs`` with a ``row_key`` of their own and
    ``n_words``; every place where a passage stands in one (``row_key``,
    ``start``, ``n`` words, ``passage``); and the items of each ``passage``.

    ``items`` has ``item_id`` and ``text``. Null texts have no words."""
    owned = stage(item_passages(items, window, shingle), "item-passages")
    passages = owned.dropDuplicates(["passage"]).select("passage", "n", "size", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = [row["size"] for row in owned.select("size").distinct().collect()]  # at most ``shingle`` of them
    texts = docs.select("doc_id", "text")
    counts = texts.mapInArrow(_count_shingles(_marked(passages), sizes), "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset"))
    wanted = stage(passages.join(counts, "shingle", "left").groupBy("passage", "n").agg(rarest.alias("rarest")).select("passage", "n", "rarest.*"), "rarest-shingles")
    searched = texts.mapInArrow(_search(_marked(wanted), sizes, window), "doc_id long, n_words long, places array<struct<shingle:long,at:long,before:int,around:string>>")
    rows = stage(searched.withColumn("row_key", F.monotonically_increasing_id()), "searched-documents")

    start = F.col("before") - F.col("offset")  # of the passage, among the words around
    around = F.split("around", " ")
    fits: Column = (start >= 0) & (start + F.col("n") <= F.size(around))
    same = F.array_join(F.slice(around, F.greatest(start, F.lit(0)) + 1, F.col("n")), " ") == F.col("passage")
    places = rows.select("row_key", F.inline("places"))
    hits = places.join(wanted, "shingle").where(fits & same).select("row_key", (F.col("at") - F.col("offset")).alias("start"), F.col("n").cast("long").alias("n"), "passage")
    return rows.drop("places"), stage(hits, "passage-hits"), owned.select("passage", "item").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row for every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any passage), ``n_items`` (items whose passages it holds),
    ``items`` (their ids as text, sorted) and ``contaminated``.

    Null and empty texts have no words. Repeated rows are judged alike, and
    rows that share an item id are one item. An item without an id still hits
    words but isn't counted. An empty table gives no rows; other columns are
    not read."""
    rows, hits, owners = find_passages(docs, items, window)
    held = hits.select("row_key", "passage").distinct().join(owners.where("item IS NOT NULL"), "passage").select("row_key", "item").distinct()
    named = held.groupBy("row_key").agg(F.array_sort(F.collect_list("item")).alias("items"))  # no longer than the list of items
    joined = rows.join(_covered(hits), "row_key", "left").join(named, "row_key", "left")
    n_hit, found = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"), found.alias("items"), (n_hit > 0).alias("contaminated"))


def corpus_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, the items as a digest."""
    found = contamination(documents(spark, root), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
