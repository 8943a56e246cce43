"""Token alignment against a version that follows the bytes of each text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from hoopflow.llm.alignment import Aligner, align_documents
from hoopflow.llm.encoding import vocabulary

FILES = (vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
A, B = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
A.encode_special_tokens = True
ODD = ["a", "É", "'s", ".", " ", "  ", "\n", "\t", "12", "The", " word", " words", "<|endoftext|>", "<s>", "<0x0A>", "中", "漢字", "😀", "é", "\xa0", "\0", "▁", "ﬁ", "́"]


def groups_by_bytes(text):
    """Cut at every prefix that both vocabularies' tokens spell."""
    whole = (" " + text).encode()
    ends = []
    a = A.encode(" " + text, add_special_tokens=False)
    size, places = 0, []
    for token in a.tokens:  # a sign is a byte
        size += len(token)
        places.append(size)
    ends.append(places)
    ids, places, spelled = B.encode(text), [], bytearray()
    for i in ids:
        spelled += bytes([int(B.id_to_piece(i)[3:5], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode()
        places.append(len(spelled))
    ends.append(places)
    if not text or spelled != whole or decoders.ByteLevel().decode(a.tokens) != " " + text:
        return []
    cuts = set(ends[0]) & set(ends[1])
    sides = []
    for own, places in zip((a.ids, ids), ends):
        sides.append([[]])
        for i, end in zip(own, places):
            sides[-1][-1].append(i)
            if end in cuts:
                sides[-1].append([])
    return list(zip(*sides))[:-1]


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_groups_follow_the_bytes_of_odd_texts():
    aligner, rng = Aligner(*FILES, capacity=100), random.Random(3)
    for _ in range(1500):
        text = "".join(rng.choices(ODD, k=rng.randint(0, 8)))
        found = aligner.align_all([text, "the word"])[0] or []
        assert "".join(word.groups for word in found)[:-1] == written(groups_by_bytes(text)), repr(text)


@pytest.mark.parametrize("block", [7, 10**6])
def test_links_are_counted_over_all_documents(spark, block):
    rng = random.Random(5)
    rows = [" ".join(rng.choices(["réunion", "alignment", "of", "tokenizers,", "漢字", "the", "😀"], k=n)) for n in (1, 3, 9, 40, 9)]
    rows = [None, "", "a ▁ sign", *rows, rows[2], "long text " * 5_000, "  spaces  "]
    docs = spark.createDataFrame([(i, text, "x", 7) for i, text in enumerate(rows)] + [(None, "the", None, None), (3, rows[3], None, None)], "doc_id long, text string, links string, n_a int")
    texts = {**{i: text or "" for i, text in enumerate(rows)}, None: "the"}
    groups = {i: groups_by_bytes(text) for i, text in texts.items()}
    links = {i: Counter((a, b) for one, other in own for a in one for b in other) for i, own in groups.items()}
    counts = Counter(pair for i, own in [*links.items(), (3, links[3])] for pair in own)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    got = align_documents(docs, *FILES, block=block).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(map(str, [*texts, 3]))
    for r in got:
        own = links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups[r.doc_id]), sum(len(b) for _, b in groups[r.doc_id]), len(groups[r.doc_id]))
        assert (r.n_links, r.n_best, r.count_sum) == (own.total(), sum(n for pair, n in own.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in own.items()))
        assert r.groups_sha256 == (hashlib.sha256(written(groups[r.doc_id]).encode()).hexdigest() if own else "")
    assert align_documents(docs.limit(0), *FILES).collect() == []
