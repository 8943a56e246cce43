"""Benchmark passages against a search for every passage in every document."""

from __future__ import annotations

import random
import re

from hoopflow.llm.decontamination import Words, contamination

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item string, n_words int", "item_id int, text string, passage string"


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def search(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(10, len(other))
        passages = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in passages:
                hit.update(range(i, i + n))
                found.add(item)
    return len(own), len(hit), sorted(str(item) for item in found if item is not None)


def test_passages_match_brute_force(spark):
    rng = random.Random(6)
    common = ["the", "of", "É", "ça", "a1", "B"]
    items = [(i, " ".join(rng.choices(common + [f"w{i}"], k=rng.choice([0, 1, 2, 3, 9, 10, 11, 30, 60])))) for i in range(40)]
    items += [(3, "another text with the same id"), (None, "an item without any id at all"), (70, None), (71, items[7][1]), (72, "zz"), (73, "- ! -")]
    docs = [None, "", "ZZ!", "zz-zz", "... ", items[7][1]]
    for i in range(120):
        parts = [rng.choices(common, k=rng.randint(0, 30))]
        for _ in range(i % 4):
            source = words(rng.choice(items)[1])
            at = rng.randint(0, len(source))
            parts += [source[at : at + rng.randint(1, 40)], rng.choices(common, k=rng.randint(0, 3))]
        docs.append(rng.choice([" ", ", ", "\n"]).join(sum(parts, [])))
    docs.append("filler " * 300_000 + (items[9][1] or "") + " an item WITHOUT any id at all")
    table = spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(docs)] + [(None, docs[5], None, 1), (5, docs[5], None, 1)], DOCS)
    got = contamination(table, spark.createDataFrame([(*item, "x") for item in items], ITEMS)).collect()
    assert len(got) == len(docs) + 2
    for row in got:
        text = docs[5 if row.doc_id is None else row.doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == search(text, items), text[:200]
        assert row.n_items == len(row["items"]) and row.contaminated == (row.n_hit > 0)
    assert any(row.n_hit and row.n_hit < row.n_words for row in got)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some text")], "doc_id long, text string"), spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert contamination(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination(docs, items.limit(0)).collect()] == [(2, 0, False)]


def test_words_of_a_text_read_in_small_pieces():
    text = "Ein Wort, éé und x" * 40
    whole, pieces = Words(text.encode()), Words(text.encode(), chunk=7)
    assert len(whole) == len(words(text)) and whole.text(0, len(whole)) == " ".join(words(text))
    assert (whole.numbers == pieces.numbers).all() and (whole.starts == pieces.starts).all()
