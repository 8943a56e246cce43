"""Repaired conversations against a search through all cheap edits.

The turns below are made up for the test.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise

from hoopflow.llm.conversations import repair, summaries

WANTED = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn int, role string, text string, audit string"


def by_search(turns):
    """Cost, audit and lines: try edits in order of cost, then of audit."""
    seen, faults = set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, said, lines = heapq.heappop(waiting)
        if at == len(turns) and WANTED.fullmatch(said):
            return cost, audit, lines, faults
        key = (at, said[-1:] + ("s" if said == "s" else ""), cost)
        if key in done:  # an equally cheap, earlier audit led here
            continue
        done.add(key)
        options = [(2, "I", 0, name, "") for name in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            options.append((3, "D", 1, "", ""))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                options += [(extra, "K", 1, role or "?", text), *((2 + extra, "R", 1, name, text) for name in ("user", "assistant"))]
        for price, letter, step, name, text in options:
            now = said + name[:1]
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(waiting, (cost + price, audit + letter, at + step, now, (*lines, f"{name}:{text}") if name else lines))


def test_repairs_match_a_search(spark):
    rng, rows, wanted = random.Random(9), [], {}
    for conv in range(250):
        turns = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " ", ""]), rng.choice(["Hi.", "Yes!", "cut off", " \n", "", "Why?  ", f"number {rng.random()}."])) for _ in range(rng.randint(1, 7))]
        numbers = sorted(rng.sample(range(12), len(turns)))
        rows += [(conv, n, None if role == " " else role, text, "x") for n, (role, text) in zip(numbers, turns)]
        wanted[conv] = (turns, numbers)
    got = summaries(spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)).collect()
    assert len(got) == len(wanted)
    for row in got:
        turns, numbers = wanted[row.conv_id]
        cost, audit, lines, faults = by_search(turns)
        assert (row.cost, row.audit, row.gaps) == (cost, audit, numbers[-1] - numbers[0] + 1 - len(numbers)), (turns, audit)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(one) for one in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_long_repeated_and_unnumbered_turns(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(3000)]
    odd = [(2, None, "assistant", "B.", None), (2, None, "assistant", "B.", None), (2, 0, "user", "A" * 300_000 + ".", None), (2, 5, None, None, None), (None, 1, "user", "Alone.", None)]
    found, repaired = repair(spark.createDataFrame(long + odd, SCHEMA))
    got = {row.conv_id: row for row in found.collect()}
    assert (got[1].audit, got[1].cost) == ("K" * 3000, 0)
    assert (got[2].audit, got[2].duplicate, got[2].blank, got[2].gaps) == ("IKDKDI", 1, 1, 4)
    assert got[None].audit == "KI"
    turns = repaired.where("conv_id = 1").orderBy("place").collect()
    assert [row.text for row in turns] == [f"Turn {i}." for i in range(3000)]
    assert [(r.edit, r.role, r.text) for r in repaired.where("conv_id IS NULL").orderBy("place").collect()] == [("K", "user", "Alone."), ("I", "assistant", "")]
    assert summaries(spark.createDataFrame([], SCHEMA)).collect() == []
