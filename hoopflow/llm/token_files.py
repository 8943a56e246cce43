"""Token-id files that give single documents without reading the rest.

A file is a run of independent zstandard frames, one per document in ascending
id order, and a seek table in a frame that zstandard readers skip::

    frame of document 1 | frame of document 2 | ... | seek table | tail

The seek table has, for each document, its id, the place and size of its frame,
its number of ids and the CRC-32 of those ids as little-endian unsigned 32-bit
integers. The tail tells the number of entries, the CRC-32 of the table and how
many bytes an id takes in the frames (2 or 4).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopflow.llm.corpus import documents, slices, texts
from hoopflow.llm.encoding import END, encoder, frees_memory, vocabulary
from hoopflow.session import run_folder, stage

ENTRY = np.dtype([("doc_id", "<i8"), ("place", "<u8"), ("size", "<u4"), ("n_ids", "<u4"), ("crc32", "<u4")])
TAIL = struct.Struct("<QII8s")
MAGIC, SKIPPED = b"TOKENS01", 0x184D2A5E
NO_ID = -(1 << 63)  # stands for a missing id in the seek table


class TokenFile:
    """Writes one file. ``add`` takes ids as little-endian unsigned 32-bit
    integers; ``close`` writes the seek table."""

    def __init__(self, filesystem: FileSystem, path: str, id_bytes: int):
        self.out = filesystem.open_output_stream(path, compression=None)
        self.frames = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.entries: list[tuple[int, int, int, int, int]] = []
        self.place, self.id_bytes = 0, id_bytes

    def add(self, doc_id: int | None, ids: bytes) -> None:
        body = ids if self.id_bytes == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
        frame = self.frames.compress(body)
        self.out.write(frame)
        self.entries.append((NO_ID if doc_id is None else doc_id, self.place, len(frame), len(ids) // 4, zlib.crc32(ids)))
        self.place += len(frame)

    def close(self) -> None:
        body = np.array(self.entries, ENTRY).tobytes()
        body += TAIL.pack(len(self.entries), zlib.crc32(body), self.id_bytes, MAGIC)
        self.out.write(struct.pack("<II", SKIPPED, len(body)) + body)
        self.out.close()


def read_seek_table(file: pa.NativeFile) -> tuple[np.ndarray, int]:
    """The entries of an open token file and the bytes an id takes in it."""
    end = file.size()
    n, crc, id_bytes, magic = TAIL.unpack(file.read_at(TAIL.size, end - TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    body = file.read_at(n * ENTRY.itemsize, end - TAIL.size - n * ENTRY.itemsize)
    if zlib.crc32(body) != crc:
        raise ValueError("the seek table is damaged")
    return np.frombuffer(body, ENTRY), id_bytes


def read_documents(uri: str, doc_ids: Collection[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of the documents in one file, or of those asked for,
    whose frames alone are read. Raises where a checksum doesn't match."""
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        entries, id_bytes = read_seek_table(file)
        if doc_ids is not None:
            entries = entries[np.isin(entries["doc_id"], list(doc_ids))]
        unpack = zstandard.ZstdDecompressor()
        for doc_id, place, size, n_ids, crc in entries.tolist():
            body = unpack.decompress(file.read_at(size, place), max_output_size=n_ids * id_bytes)
            ids = np.frombuffer(body, f"<u{id_bytes}").astype("<u4")
            if len(ids) != n_ids or zlib.crc32(ids.tobytes()) != crc:
                raise ValueError(f"document {doc_id} in {uri} is damaged")
            yield None if doc_id == NO_ID else doc_id, ids


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str) -> DataFrame:
    """Encode every text, end it with id 1 and write the ids to files in
    ``folder``, which all executors must reach. Returns the list of files:
    ``uri``, ``first_id``, ``n_docs``, ``n_ids`` and ``start``, the number of
    ids in all files before it.

    Documents are dealt out by ranges of ids, so the files in order of
    ``first_id`` hold the corpus in ascending order. Null texts count as
    empty. Rows that repeat an id are written one after the other; rows
    without an id come first and can only be read in order. A task that runs
    again writes a new file, and only files in the list count."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, file, uri = encoder(vocabulary_path), None, f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids.zst"
        id_bytes = 2 if words.tokenizer.get_vocab_size() <= 65536 else 4
        for batch in batches:
            if file is None and batch.num_rows:
                filesystem, path = FileSystem.from_uri(uri)
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                file = TokenFile(filesystem, path, id_bytes)
            for part in slices(batch):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.encode_all(list(texts(part)))):
                    file.add(doc_id, ids + END)
        if file is not None:
            file.close()
            row = {"uri": uri, "first_id": file.entries[0][0], "n_docs": len(file.entries), "n_ids": sum(entry[3] for entry in file.entries)}
            yield pa.RecordBatch.from_pylist([row])

    files = stage(
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(frees_memory(write), "uri string, first_id long, n_docs long, n_ids long"),
        "token-files",
    )
    before = Window.orderBy("first_id", "uri").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def token_digests(files: DataFrame) -> DataFrame:
    """Read the listed files back, each in a task of its own: for every
    document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist()):
                rows = [(doc_id, len(ids), zlib.crc32(ids.tobytes())) for doc_id, ids in read_documents(uri)]
                doc_ids = pa.array([row[0] for row in rows], pa.int64())
                sizes, sums = (np.array(column, np.int64) for column in list(zip(*rows))[1:])
                yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, (start + np.cumsum(sizes) - sizes, sizes, sums))], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("uri", "start").repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as token ids and read the files back."""
    return token_digests(write_token_files(documents(spark, root), run_folder(spark, "token-files"), vocabulary("word_bpe_49k.json")))
