"""Exact and near copies against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from hoopflow.llm.components import connected_components
from hoopflow.llm.exact_dedup import exact_copies
from hoopflow.llm.simhash import fingerprint, linking_pairs, near_copies

LONG = "word and more words " * 9000
TEXTS = [None, "", "", "Abc", "aBC", "abd", "É", "é", LONG, LONG.upper(), LONG + "x", LONG[:-1] + "y", "same start " * 20 + "a", "same start " * 20 + "b", "Abc"]
SCHEMA = "doc_id long, text string, kept string, part int"


def rows(texts):
    return [(i, text, "clash", None) for i, text in enumerate(texts)]


def normal(text):
    return (text or "").encode().lower()


def test_exact_copies_match_brute_force(spark):
    got = {r.doc_id: r for r in exact_copies(spark.createDataFrame(rows(TEXTS), SCHEMA), first_width=4).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[normal(text)].append(i)
    assert len(got) == len(TEXTS)
    for body, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(body).hexdigest()


def test_exact_copies_of_repeated_rows_and_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "a")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.group_size, r.kept) for r in exact_copies(docs).collect())
    assert got == [(0, 1, True), (1, 2, True), (1, 2, True), (2, 1, True)]
    assert exact_copies(docs.limit(0)).collect() == []


def slow_fingerprint(text, shingle=3):
    words = [w for w in normal(text).replace(b"\n", b" ").replace(b"\t", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots_by_force(values, most=3):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= most:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(60)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    texts = [None, "", " \n ", "one", "ONE", "one two", *base]
    texts += [" ".join([*text.split()[:199], f"z{n}"]) for text in base for n in range(5)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    prints = [slow_fingerprint(text) for text in texts]
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    roots = roots_by_force(set(prints))
    first = {}
    for i, value in enumerate(prints):
        first.setdefault(roots[value], i)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{value:016x}" for i, value in enumerate(prints)}
    assert {i: r.component_id for i, r in got.items()} == {i: first[roots[value]] for i, value in enumerate(prints)}
    assert near_copies(docs.limit(0)).collect() == []


@pytest.mark.parametrize("group", [2, 5, 1024])
def test_links_connect_the_same_fingerprints_at_any_group_size(spark, group):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**63), 2**63 - 1, 5)
    values = {int(c) for c in centres}
    for value in list(values):
        for _ in range(25):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))
            changed = (value ^ flips) & (2**64 - 1)
            values.add(changed - 2**64 if changed >= 2**63 else changed)
    pairs = linking_pairs(spark.createDataFrame([(v,) for v in values], "print long"), 3, group).collect()
    assert all(bin((a ^ b) & (2**64 - 1)).count("1") <= 3 for a, b in pairs)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "high long, low long")).collect()}
    assert {v: got.get(v, v) for v in values} == roots_by_force(values)


def test_fingerprint_counts_repeats_over_several_blocks():
    text = ("a b c d " * 50 + "e f " * 30).encode()
    assert fingerprint(text, 3, block=16) == fingerprint(text, 3) == slow_fingerprint(text.decode())


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(1000, 1001)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "high long, low long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 1000: 1000, 1001: 1000}
