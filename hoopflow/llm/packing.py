"""Fill training sequences with documents that share their vocabulary.

Long documents fill whole sequences by themselves. What is left of them, and
the shorter ones, lies in shards with a BM25 index each. A seed document is
joined by the unused documents that score best against it until its sequence
is full; the last one is cut to fit and its rest stays in the index.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.corpus import documents, slices, texts
from hoopflow.llm.encoding import END, encoder, frees_memory, vocabulary
from hoopflow.session import stage

_PIECE = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "likeness")] + [("ids", pa.binary())])
_PIECE_SQL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, likeness long, ids binary"


def _encode(vocabulary_path: str, window: int, with_ids: bool):
    """Encode texts, cut off the sequences they fill alone and hand on the
    rest; each task ends with a row that counts in how many of its documents
    each id occurs (``start`` -1)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pack = encoder(vocabulary_path), zstandard.ZstdCompressor(level=1)
        n_docs, in_docs = 0, np.zeros(words.tokenizer.get_vocab_size(), np.int64)
        sequence = TaskContext.get().partitionId() << 33  # even: full by one document
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.encode_all(list(texts(part)))):
                    ids += END
                    distinct = np.unique(np.frombuffer(ids, "<u4"))
                    in_docs[distinct] += 1
                    n_docs += 1
                    total = len(ids) // 4
                    row = {"doc_id": doc_id, "doc_tokens": total, "likeness": int((distinct * 2654435761 & 0xFFFFFFFF).min())}
                    for start in range(0, total, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        row = row | {"start": start, "length": len(piece) // 4, "ids_crc32": None, "sequence_id": None, "offset": 0, "ids": None}
                        if len(piece) == 4 * window:
                            row |= {"ids_crc32": zlib.crc32(piece), "sequence_id": sequence}
                            sequence += 2
                        if with_ids or len(piece) < 4 * window:
                            row["ids"] = pack.compress(piece)
                        rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, _PIECE)
        yield pa.RecordBatch.from_pylist([{"start": -1, "length": n_docs, "ids": pack.compress(in_docs.tobytes())}], _PIECE)

    return frees_memory(encode)


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | int = 0
    for batch in batches:
        for body in batch.column("ids"):
            total = total + np.frombuffer(zstandard.decompress(body.as_py()), np.int64)
    if isinstance(total, np.ndarray):
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "n"])


class Shard:
    """An inverted index over pieces of documents with BM25 weights. ``idf``
    holds the rarity of each id over the whole corpus."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray, average: float, k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        keys, times = np.unique(np.repeat(np.arange(len(pieces)), lengths) * len(idf) + np.concatenate(pieces), return_counts=True)
        self.owner, self.term = np.divmod(keys, len(idf))
        self.weight = idf[self.term] * times * (k1 + 1) / (times + k1 * (1 - b + b * lengths[self.owner] / average))
        self.first = np.searchsorted(self.owner, np.arange(len(pieces) + 1))
        order = np.argsort(self.term, kind="stable")
        self.posted, self.posted_weight = self.owner[order], self.weight[order]
        self.postings = np.searchsorted(self.term[order], np.arange(len(idf) + 1))
        self.unused = np.ones(len(pieces), bool)
        self.listed = len(pieces)

    def _drop_used(self) -> None:
        """Take used pieces out of the postings."""
        keep = self.unused[self.posted]
        self.postings = np.concatenate([[0], np.cumsum(keep)])[self.postings]
        self.posted, self.posted_weight = self.posted[keep], self.posted_weight[keep]
        self.listed = np.count_nonzero(self.unused)

    def neighbours(self, seed: int, most: int = 64) -> list[int]:
        """Unused pieces that share ids with the seed, the best ``most`` of
        them, best first."""
        if np.count_nonzero(self.unused) < 0.8 * self.listed:
            self._drop_used()
        terms = self.term[self.first[seed] : self.first[seed + 1]]
        runs = [slice(*ends) for ends in zip(self.postings[terms].tolist(), self.postings[terms + 1].tolist())]
        owners, weights = (np.concatenate([column[run] for run in runs]) for column in (self.posted, self.posted_weight))
        scores = np.bincount(owners, weights, len(self.unused))
        found = np.flatnonzero((scores > 0) & self.unused)
        if len(found) > most:
            found = found[np.argpartition(-scores[found], most)[:most]]
        return found[np.lexsort((found, -scores[found]))].tolist()


def fill_sequences(lengths: list[int], shard: Shard, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (piece, from, to). Every piece's ids are used
    once, and every sequence but the last is full."""
    begun, seed = [0] * len(lengths), 0
    while True:
        while seed < len(lengths) and not shard.unused[seed]:
            seed += 1
        if seed == len(lengths):
            return
        room, sequence = window, []

        def take(piece: int) -> None:
            nonlocal room
            end = min(lengths[piece], begun[piece] + room)
            sequence.append((piece, begun[piece], end))
            room -= end - begun[piece]
            begun[piece] = end
            shard.unused[piece] = end < lengths[piece]

        take(seed)
        while room:
            near = shard.neighbours(seed)
            for piece in near:
                if lengths[piece] - begun[piece] <= room:
                    take(piece)
            rest = next((piece for piece in near if shard.unused[piece]), None)
            if rest is None:  # nothing similar is left: go on with the next unused piece
                rest = next((piece for piece in range(seed, len(lengths)) if shard.unused[piece]), None)
            if rest is None:
                break
            if room:
                take(rest)
        yield sequence


def _pack(idf: np.ndarray, average: float, window: int, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist()]
        if not rows:
            return
        ids = [np.frombuffer(zstandard.decompress(row.pop("ids")), "<u4") for row in rows]
        sequence_id, out = (TaskContext.get().partitionId() << 33) + 1, []
        for sequence in fill_sequences([len(one) for one in ids], Shard(ids, idf, average), window):
            offset = 0
            for piece, begin, end in sequence:
                body = ids[piece][begin:end].tobytes()
                out.append(rows[piece] | {"start": rows[piece]["start"] + begin, "length": end - begin, "ids_crc32": zlib.crc32(body), "sequence_id": sequence_id, "offset": offset, "ids": body if with_ids else None})
                offset += end - begin
            sequence_id += 2
            if len(out) > 5000:
                yield pa.RecordBatch.from_pylist(out, _PIECE)
                out = []
        yield pa.RecordBatch.from_pylist(out, _PIECE)

    return pack


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = pa.array([body.as_py() and zstandard.decompress(body.as_py()) for body in batch.column("ids")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)


def pack_documents(docs: DataFrame, vocabulary_path: str, window: int = 2048, with_ids: bool = True, shard_tokens: int = 1_000_000) -> DataFrame:
    """Pack every document, encoded and ended with id 1, into sequences of at
    most ``window`` ids. One row per piece of a document: ``doc_id``,
    ``start`` and ``length`` in the document's ids, their ``ids_crc32``,
    ``doc_tokens``, the ``sequence_id`` it lies in and its ``offset`` there,
    and with ``with_ids`` the ids as little-endian unsigned 32-bit integers.

    Null and empty texts are one id long. Repeated rows are packed each.
    An empty table gives no sequence. Other columns are not read.

    A shard holds about ``shard_tokens`` ids and is a range over a hash that
    similar documents tend to share, then over ids, so any number of copies
    spreads over shards. Only a shard's last sequence can have room left.
    The rarity of ids is counted over all documents."""
    encoded = stage(docs.select("doc_id", "text").mapInArrow(_encode(vocabulary_path, window, with_ids), _PIECE_SQL), "encoded-pieces")
    counted = encoded.where("start < 0")
    rare = counted.select("ids").mapInArrow(_sum_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()  # a row per id of the vocabulary
    n_docs = counted.agg(F.sum("length")).first()[0] or 0
    idf = np.zeros(int(rare["term"].max()) + 1 if len(rare) else 1)
    idf[rare["term"].to_numpy(int)] = np.log1p((n_docs - rare["n"].to_numpy() + 0.5) / (rare["n"].to_numpy() + 0.5))
    full = encoded.where("sequence_id IS NOT NULL")
    parts = encoded.where("start >= 0 AND sequence_id IS NULL")
    n_parts, n_ids = parts.agg(F.count("*"), F.sum("length")).first()
    shards = max(1, math.ceil((n_ids or 0) / shard_tokens))
    packed = parts.repartitionByRange(shards, "likeness", "doc_id", "start").sortWithinPartitions("likeness", "doc_id", "start", "ids").mapInArrow(_pack(idf, (n_ids or 1) / max(1, n_parts), window, with_ids), _PIECE_SQL)
    if with_ids:
        full = full.mapInArrow(_unpack, _PIECE_SQL)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    return full.select(columns).unionByName(packed.select(columns))


def corpus_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 ids, without the ids."""
    return pack_documents(documents(spark, root), vocabulary("byte_bpe_50k.json"), with_ids=False)
