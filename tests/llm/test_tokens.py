"""Token ids: the word cache, the file format and packed sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoopflow.llm.corpus import slices
from hoopflow.llm.encoding import END, WordEncoder, vocabulary
from hoopflow.llm.packing import Shard, pack_documents
from hoopflow.llm.token_files import read_documents, token_digests, write_token_files

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TRICKY = ["a", "É", "'s", "'T", "n't", ".", ",", " ", "  ", "\n", "\n\n", "\t", "12", "²", "_", "-", "The", "<|endoftext|>", "İ", "Σ", "中", "é", "\xa0", "\x1c", "\0", "!?", "###", "\u0301", "<", "|", "ª", "ß", "\x85"]
SCHEMA = "doc_id long, text string, length string, ids int"
ENCODERS = {name: WordEncoder(vocabulary(name), capacity=50) for name in NAMES}


TOKENIZERS = {name: Tokenizer.from_file(vocabulary(name)) for name in NAMES}


def plain_ids(name, text):
    return np.array([*TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids, 1], "<u4")


@pytest.mark.parametrize("name", NAMES)
@settings(deadline=None, max_examples=300)
@given(parts=st.lists(st.sampled_from(TRICKY), max_size=12))
def test_word_cache_gives_the_ids_of_the_whole_text(name, parts):
    text = "".join(parts)
    assert ENCODERS[name].encode_all([text, "a b"])[0] + END == plain_ids(name, text).tobytes()


def made_up_texts():
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("an", "ello", "iri", "ost")]
    lengths = [1, 5, 40, 90, 700, 3000, 12, 64, 33]
    return [None, "", "same text", "same text", "a name <|endoftext|> of a special token", *(" ".join(rng.choices(words, k=n)) for n in lengths)]


def test_texts_are_read_in_slices_of_bytes():
    short, long = (pa.RecordBatch.from_pydict({"text": ["a" * size] * 2000}) for size in (40, 40_000))
    assert [part.num_rows for part in slices(short)] == [2000]
    assert sum(part.num_rows for part in slices(long)) == 2000 and max(part.num_rows for part in slices(long)) <= 200
    assert list(slices(short.slice(0, 0))) == []


@pytest.mark.parametrize("name", NAMES)
def test_many_texts_are_encoded_at_once(name):
    """The cache is refilled meanwhile, and some texts can't be cut at spaces."""
    texts = [*(text or "" for text in made_up_texts()), "two  spaces, (here) ", "Don't stop, it's 12.5%!", "\n"] * 3
    want = [plain_ids(name, text).tobytes() for text in texts]
    assert [ids + END for ids in ENCODERS[name].encode_all(texts)] == want
    assert ENCODERS[name].encode_all([]) == []


def test_token_files_round_trip(spark, scratch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(7 * i - 20, text, "x", None) for i, text in enumerate(texts)][::-1], SCHEMA)
    files = write_token_files(docs, f"{scratch}/ids", vocabulary(NAMES[1]))
    got = sorted(token_digests(files).collect())
    start = 0
    for row, (i, text) in zip(got, enumerate(texts), strict=True):
        ids = plain_ids(NAMES[1], text)
        assert tuple(row) == (7 * i - 20, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    uris = [row.uri for row in files.orderBy("first_id").collect()]
    assert [doc_id for uri in uris for doc_id, _ in read_documents(uri)] == [row.doc_id for row in got]
    one = [ids for uri in uris for _, ids in read_documents(uri, {-6})]
    assert len(one) == 1 and (one[0] == plain_ids(NAMES[1], "same text")).all()
    assert token_digests(write_token_files(docs.limit(0), f"{scratch}/none", vocabulary(NAMES[1]))).collect() == []


def test_token_files_of_repeated_and_missing_ids(spark, scratch):
    docs = spark.createDataFrame([(5, "a b", "x", None), (None, "c", "x", None), (5, "a b", "x", None), (None, None, "x", None)], SCHEMA)
    got = token_digests(write_token_files(docs, f"{scratch}/ids", vocabulary(NAMES[1]))).orderBy("start").collect()
    assert [row.doc_id for row in got] == [None, None, 5, 5]
    assert sorted(row.n_tokens for row in got) == [1, 2, 3, 3] and got[-1].start == got[-2].start + 3


def test_damaged_token_files_are_noticed(spark, scratch):
    docs = spark.createDataFrame([(1, "some text " * 50, None, None)], SCHEMA)
    uri = write_token_files(docs, f"{scratch}/ids", vocabulary(NAMES[1])).first().uri
    body = bytearray(open(uri, "rb").read())
    body[20] ^= 255
    copy = f"{scratch}/damaged.ids.zst"
    open(copy, "wb").write(body)
    with pytest.raises(Exception):
        list(read_documents(copy))


@pytest.mark.parametrize("shard_tokens", [500, 10**6])
def test_packed_sequences_hold_every_id_once(spark, shard_tokens):
    texts, window = made_up_texts(), 64
    docs = spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], SCHEMA)
    rows = pack_documents(docs, vocabulary(NAMES[0]), window, shard_tokens=shard_tokens).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(row.ids) and row.length * 4 == len(row.ids)
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        own, ids = sorted(pieces[i], key=lambda row: row.start), plain_ids(NAMES[0], text)
        assert b"".join(row.ids for row in own) == ids.tobytes()
        assert [row.start for row in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert {row.doc_tokens for row in own} == {len(ids)}
    fills = []
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        fills.append(sum(row.length for row in own))
    assert max(fills) == window
    if shard_tokens == 10**6:
        assert sum(fill < window for fill in fills) <= 1
    assert pack_documents(docs.limit(0), vocabulary(NAMES[0])).collect() == []


def test_neighbours_are_ranked_by_bm25():
    rng = np.random.default_rng(1)
    pieces = [rng.zipf(1.5, rng.integers(1, 60)) % 40 for _ in range(50)]
    idf, average = rng.random(40) + 0.1, float(np.mean(list(map(len, pieces))))
    shard = Shard(pieces, idf, average)
    shard.unused[7] = False

    def score(seed, piece):  # the usual formula, term by term
        times = {term: int((piece == term).sum()) for term in set(pieces[seed].tolist())}
        return sum(idf[term] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(piece) / average)) for term, n in times.items())

    for seed in (0, 3, 20):
        scores = [score(seed, piece) for piece in pieces]
        wanted = [i for i in sorted(range(50), key=lambda i: (-round(scores[i], 9), i)) if scores[i] > 0 and i != 7]
        assert [round(scores[i], 9) for i in shard.neighbours(seed)] == [round(scores[i], 9) for i in wanted]
        assert len(shard.neighbours(seed, 5)) == 5


def test_used_pieces_leave_the_index():
    rng = np.random.default_rng(4)
    pieces = [rng.integers(0, 30, 20) for _ in range(40)]
    shard, whole = (Shard(pieces, np.ones(30), 20.0) for _ in range(2))
    size = len(shard.posted)
    shard.unused[5:35] = False
    assert shard.neighbours(2) == [piece for piece in whole.neighbours(2) if shard.unused[piece]]
    assert len(shard.posted) < size / 2
    shard.unused[:] = False
    assert shard.neighbours(2) == []


def test_packing_joins_documents_that_share_rare_words(spark):
    topics = ["copper kettle boils", "violin sonata plays", "glacier moraine melts"]
    docs = spark.createDataFrame([(i, (topics[i % 3] + " ") * 5, None, None) for i in range(12)], SCHEMA)
    together = defaultdict(set)
    for row in pack_documents(docs, vocabulary(NAMES[0]), window=40).collect():
        if row.length > 8:
            together[row.sequence_id].add(row.doc_id % 3)
    assert sum(len(found) == 1 for found in together.values()) >= len(together) / 2
