"""Align the tokens that two vocabularies cut the same text into.

One vocabulary is a byte-level BPE of the tokenizers library, the other a
sentencepiece model. Both report which part of the text each token covers. Where
tokens of both end together, the text is cut into groups, and all tokens of a
group are linked. Spans can't tell apart tokens that hold only some bytes of a
character; those are placed by the bytes they stand for.

The corpus then tells how common each link is: in how many documents a pair of
ids is linked. That is what a mapping from one vocabulary to the other, for
example of embeddings, can be read from.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hoopflow.llm.corpus import documents, texts
from hoopflow.llm.encoding import odd_spaces, vocabulary, words_of
from hoopflow.session import stage


def _byte_signs() -> dict[int, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable
    Latin-1 characters are themselves, the other bytes follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(plain))
    return dict(zip(plain, plain)) | {256 + place: byte for place, byte in enumerate(others)}


class Aligned(NamedTuple):
    """Tokens and groups of a piece of text. ``groups`` lists the ids of each
    group as ``a1,a2|b1;``; ``links`` holds, for each linked pair of tokens, the
    first id times 2**32 plus the second, as 64-bit integers."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns texts word by word: both vocabularies cut a text before a single
    space, so a distinct word is aligned once. The cache starts afresh when it
    holds ``capacity`` words."""

    def __init__(self, byte_level: str, sentence_pieces: str, capacity: int = 500_000):
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=sentence_pieces)
        signs = _byte_signs()
        self.a_bytes = [(self.a.id_to_token(i) or "").translate(signs).encode("latin-1", "replace") for i in range(self.a.get_vocab_size())]
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, one)), np.int64) for one in (self.a_bytes, self.b_bytes))
        self.names = np.array(list(map(str, range(max(len(self.a_bytes), len(self.b_bytes))))), object)
        self.known: dict[str, Aligned | None] = {}
        self.capacity = capacity

    def _piece(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:5], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else self.b.id_to_piece(i).replace("▁", " ").encode()

    def _ends(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends, in bytes of ``text``, of its tokens in both
        vocabularies. None where the tokens don't spell the text."""
        found, body = self.a.encode(text, add_special_tokens=False), text.encode()
        a_ids, spans = found.ids, np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)
        pieces = self.b.encode(text[1:], return_type="proto", num_threads=1).pieces
        b_ids, b_ends = [piece.id for piece in pieces], np.array([piece.end for piece in pieces], np.int64) + 1
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != body or b"".join(map(self.b_bytes.__getitem__, b_ids)) != body:
            return None
        a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        characters = np.flatnonzero(np.frombuffer(body, np.uint8) & 0xC0 != 0x80)
        a_ends = np.append(characters, len(body))[spans[:, 1]]
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)  # the next token begins in the same character
        a_ends = np.where(inside, np.cumsum(self.a_sizes[a]), a_ends)
        inside = np.diff(b_ends, prepend=1) == 0  # all but the last byte of a character cover nothing
        return a, a_ends, b, np.where(inside, np.cumsum(self.b_sizes[b]), b_ends)

    def _align(self, words: list[str]) -> list[Aligned | None]:
        """Align words that each start with a space, all at once."""
        ends = self._ends("".join(words))
        if ends is None:  # find the words that aren't spelled
            half = len(words) // 2
            return [None] if len(words) == 1 else self._align(words[:half]) + self._align(words[half:])
        a, a_ends, b, b_ends = ends
        cuts = np.intersect1d(a_ends, b_ends)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        times = n_b[a_group]  # every first token meets all second tokens of its group
        partner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first_b[a_group], times)
        links = np.repeat(a, times) << 32 | b[partner]
        first_link = np.append(0, np.cumsum(n_a * n_b))
        group = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(group, kind="stable")  # each group's first tokens, then its second ones
        written = np.empty(2 * len(order), object)
        written[::2] = self.names[np.concatenate([a, b])[order]]
        step = np.diff(group[order], append=-1)
        written[1::2] = np.array([",", "|", ";"], object)[np.where(step == 0, 0, np.where(group[order] % 2 == 0, 1, 2))]
        written = written.tolist()
        last = np.searchsorted(cuts, np.cumsum([len(word.encode()) for word in words])) + 1  # words end where groups end
        at = np.append(0, last)
        places = [np.append(one, end)[at].tolist() for one, end in ((first_a, len(a)), (first_b, len(b)), (first_link[:-1], len(links)))]
        return [
            Aligned(a1 - a0, b1 - b0, g1 - g0, "".join(written[2 * (a0 + b0) : 2 * (a1 + b1)]), links[l0:l1].tobytes())
            for a0, a1, b0, b1, l0, l1, g0, g1 in zip(*(side for one in (*places, at.tolist()) for side in (one, one[1:])))
        ]

    def align_all(self, many: list[str]) -> list[list[Aligned] | None]:
        """The alignment of each whole text, in parts that follow one another.
        Empty for an empty text; None for one that the tokens of either
        vocabulary don't spell, such as one holding the sign for a space."""
        odd = {" " + text for text in many if odd_spaces(text)}
        words = [[" " + text] if " " + text in odd else words_of(" " + text)[1:] if text else [] for text in many]
        new = set(chain.from_iterable(words)).difference(self.known)
        if len(self.known) + len(new) > self.capacity:
            self.known.clear()
            new = set(chain.from_iterable(words))
        alone, joined = new.intersection(odd), list(new.difference(odd))
        for some in [*([word] for word in alone), *(joined[at : at + 2000] for at in range(0, len(joined), 2000))]:
            self.known.update(zip(some, self._align(some)))
        found = [list(map(self.known.__getitem__, own)) for own in words]
        return [None if None in own else own for own in found]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, sentence_pieces: str) -> Aligner:
    return Aligner(byte_level, sentence_pieces)


_ROW = pa.schema([("doc_id", pa.int64()), *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()), ("links", pa.binary())])
_ROW_SQL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


def _pack(links: np.ndarray, times: np.ndarray) -> bytes:
    """Distinct links in ascending order and how often each occurs."""
    return zstandard.compress(np.diff(links, prepend=0).tobytes() + times.astype("<u4").tobytes(), 1)


def _unpack(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = zstandard.decompress(body)
    n = len(raw) // 12
    return np.cumsum(np.frombuffer(raw, np.int64, n)), np.frombuffer(raw, "<u4", n, 8 * n)


def _align_rows(byte_level: str, sentence_pieces: str):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, sentence_pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, rows = batch.slice(at, 200), []
                for doc_id, words in zip(part.column("doc_id").to_pylist(), aligner.align_all(list(texts(part)))):
                    row = {"doc_id": doc_id, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": None}
                    if words:
                        n_a, n_b, n_groups, groups, found = zip(*words)
                        links = np.frombuffer(b"".join(found), np.int64)
                        row |= {"n_a": sum(n_a), "n_b": sum(n_b), "n_groups": sum(n_groups), "n_links": len(links)}
                        row |= {"groups_sha256": hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(), "links": _pack(*np.unique(links, return_counts=True))}
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, _ROW)
        _aligner.cache_clear()  # the worker lives on and serves other stages
        pa.default_memory_pool().release_unused()

    return align


def _count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many rows each link occurs: sums over many rows, several for a
    link where a task holds more of them than it should keep."""
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        links, n = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        return pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], ["link", "n_docs"])

    for batch in batches:
        for body in batch.column("links"):
            waiting.append(_unpack(body.as_py())[0])
            if len(waiting) % 5000 == 0:
                yield counted()
    if waiting:
        yield counted()


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n_docs, best): in how many documents each pair of ids is linked,
    and whether no other partner of its first id is linked in more."""
    counts = stage(aligned.where("links IS NOT NULL").select("links").mapInArrow(_count_links, "link long, n_docs long").groupBy("link").agg(F.sum("n_docs").alias("n_docs")), "link-counts")
    first = F.shiftright("link", 32).alias("a")
    most = counts.groupBy(first).agg(F.max("n_docs").alias("most"))
    return counts.select("*", first).join(most, "a").select("link", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _weigh(links: np.ndarray, n_docs: np.ndarray, best: np.ndarray):
    """Add up, for each row, the counts of those of its links that ``links``
    holds, in ascending order."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for body in batch.column("links"):
                own, times = _unpack(body.as_py())
                at = np.minimum(np.searchsorted(links, own), len(links) - 1)
                times = times * (links[at] == own)
                sums.append((int((times * best[at]).sum()), int((times * n_docs[at]).sum())))
            n_best, count_sum = np.array(sums, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(n_best), pa.array(count_sum)], ["row_key", "n_best", "count_sum"])

    return weigh


def align_documents(docs: DataFrame, byte_level: str, sentence_pieces: str, block: int = 2_000_000) -> DataFrame:
    """One row for every row of ``docs``: ``doc_id``, its tokens in both
    vocabularies (``n_a``, ``n_b``), ``n_groups``, ``n_links``, the links that
    are the best of their first id (``n_best``), the sum of all links' counts
    (``count_sum``) and ``groups_sha256``, the digest of the groups as text.

    Null and empty texts, and texts that the tokens don't spell, have no tokens:
    zeros and an empty digest. Repeated rows are documents of their own. Other
    columns are not read; an empty table gives no rows.

    Counts are looked up in blocks of ``block`` links, so what a task holds
    doesn't grow with the corpus or with the number of distinct links."""
    rows = docs.select("doc_id", "text").mapInArrow(_align_rows(byte_level, sentence_pieces), _ROW_SQL)
    aligned = stage(rows.withColumn("row_key", F.monotonically_increasing_id()), "aligned-documents")
    counts = stage(link_counts(aligned), "weighed-links")
    linked, sums = aligned.where("links IS NOT NULL").select("row_key", "links"), []
    blocks = math.ceil(counts.count() / block)
    for place in range(blocks):
        found = counts.where(F.pmod(F.xxhash64("link"), F.lit(blocks)) == place).toArrow().sort_by("link")
        if found.num_rows:
            sums.append(linked.mapInArrow(_weigh(*(found.column(name).to_numpy() for name in found.column_names)), "row_key long, n_best long, count_sum long"))
    shown = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if not sums:
        return aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).select(shown)
    total = reduce(DataFrame.unionByName, sums).groupBy("row_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    joined = aligned.drop("links").join(total, "row_key", "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}).select(shown)


def corpus_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of all documents in two public vocabularies align."""
    return align_documents(documents(spark, root), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
