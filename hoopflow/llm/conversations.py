"""Repair conversations whose turns are missing, repeated, cut off or attributed
to the wrong speaker.

A repaired conversation may open with a system turn, and then user and assistant
take turns, the assistant last. The cheapest edits that lead there are found by
a shortest path over the turns. Their letters, in order, are the audit; among
equally cheap edits the audit that comes first in ASCII order wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopflow.session import stage

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in ASCII order
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED = 1  # what keeping a truncated turn adds
BLANK_CHARACTERS = " \t\n\v\f\r"
# Who has spoken last: nobody, the system, the user or the assistant. A conversation may end after the first and the last.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60


def _follows(state: int, initial: str) -> int | None:
    """Who has spoken last when a turn of a role with this initial is kept."""
    if initial == "s":
        return SYSTEM if state == NOBODY else None
    return NEXT[state] if NAMES[NEXT[state]][0] == initial else None


KEPT = {(state, initial): _follows(state, initial) for state in range(4) for initial in "sua"}


def edit_graph(initials: Sequence[str], faults: Sequence[str | None]) -> tuple[int, list[int], list[int]]:
    """The cheapest cost for a conversation, and the graph of its cheapest edits.
    Node 4 * turn + state is the place before a turn; ``letters`` and ``after``
    hold each node's first letter among its cheapest edits and where it leads.
    No two edits of a node share a letter."""
    end = 4 * len(initials)
    costs, letters, after = [NEVER] * (end + 4), [0] * (end + 4), list(range(end + 4))
    costs[end + NOBODY] = costs[end + ASSISTANT] = 0
    for turn in range(len(initials), -1, -1):
        for state in (ASSISTANT, USER, ASSISTANT, NOBODY, SYSTEM):  # an insertion leads to a state that is already known
            node = 4 * turn + state
            options = [(costs[4 * turn + NEXT[state]] + COST[INSERT], INSERT, 4 * turn + NEXT[state])]
            if turn == len(initials):
                if costs[node] == 0:
                    continue
            else:
                fault, later = faults[turn], node + 4 - state
                options.append((costs[later + state] + COST[DELETE], DELETE, later + state))
                if fault not in ("blank", "duplicate"):
                    extra, kept = TRUNCATED * (fault == "truncated"), KEPT.get((state, initials[turn]))
                    if kept is not None:
                        options.append((costs[later + kept] + COST[KEEP] + extra, KEEP, later + kept))
                    options.append((costs[later + NEXT[state]] + COST[REROLE] + extra, REROLE, later + NEXT[state]))
            cost, letter, target = min(options)
            costs[node], letters[node], after[node] = cost, ord(letter), target
    return costs[NOBODY], letters, after


def least_audits(letters: np.ndarray, after: np.ndarray, starts: np.ndarray) -> list[str]:
    """The audits that begin at ``starts``, in a graph whose end nodes have
    letter 0 and lead to themselves.

    Nodes are ranked by the first letter of their audit, then by the first 2,
    4, 8 and so on: the rank over twice a length follows from the ranks of a
    node and of the one its pointer, doubled each time, leads to. Once all
    pointers from the starts have reached an end, equal ranks mean equal
    audits, and one path for each rank is read along the pointers."""
    rank, pointers = letters, [after]
    while letters[pointers[-1][starts]].any():
        _, rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)
        pointers.append(pointers[-1][pointers[-1]])
    _, rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)
    _, first, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    paths = starts[first][:, None]
    for pointer in reversed(pointers):  # from every second node of a path to all of them
        paths = np.stack([paths, pointer[paths]], axis=2).reshape(len(first), -1)
    audits = [bytes(path[path > 0].astype(np.uint8)).decode() for path in letters[paths]]
    return [audits[one] for one in same]


@dataclass
class Conversation:
    """The turns of one conversation, without their texts."""

    conv_id: int | None
    turns: list[int | None] = field(default_factory=list)
    roles: list[str] = field(default_factory=list)
    said: list[bytes] = field(default_factory=list)
    faults: list[str | None] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)

    def add(self, turn: int | None, role: str, said: bytes, fault: str | None) -> None:
        self.turns.append(turn)
        self.roles.append(role)
        self.said.append(said)
        self.faults.append("duplicate" if fault != "blank" and said in self.seen else fault)
        self.seen.add(said)

    def row(self, cost: int, audit: str) -> dict[str, object]:
        """The findings, and the turns after the edits of ``audit``."""
        initials = [role[:1] for role in self.roles]
        known = {turn for turn in self.turns if turn is not None}
        kept, state, at = [], NOBODY, 0
        for edit in audit:
            if edit != DELETE:
                role = self.roles[at] if edit == KEEP else NAMES[NEXT[state]]
                state = KEPT[state, initials[at]] if edit == KEEP else NEXT[state]
                kept.append({"edit": edit, "role": role, "said": None if edit == INSERT else self.said[at]})
            at += edit != INSERT
        return {
            "conv_id": self.conv_id,
            "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: self.faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost,
            "audit": audit,
            "turns": kept,
        }


_NUMBERS = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PLAN = pa.schema(
    [(name, pa.int64()) for name in _NUMBERS] + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("said", pa.binary())])))]
)
_PLAN_SQL = ", ".join(f"{name} long" for name in _NUMBERS) + ", audit string, turns array<struct<edit:string,role:string,said:binary>>"


def _plan(some: list[Conversation]) -> pa.RecordBatch:
    letters, after, starts, costs = [], [], [], []
    for one in some:
        cost, own, targets = edit_graph([role[:1] for role in one.roles], one.faults)
        starts.append(len(letters))
        after += [target + len(letters) for target in targets]
        letters += own
        costs.append(cost)
    audits = least_audits(np.array(letters, np.int64), np.array(after), np.array(starts))
    return pa.RecordBatch.from_pylist([one.row(cost, audit) for one, cost, audit in zip(some, costs, audits)], _PLAN)


def _plan_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan the repair of conversations whose rows follow one another."""
    waiting: list[Conversation] = []
    n = 0
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if not waiting or waiting[-1].conv_id != conv_id:
                if n > 5000:
                    yield _plan(waiting)
                    waiting, n = [], 0
                waiting.append(Conversation(conv_id))
            waiting[-1].add(*row)
            n += 1
    if waiting:
        yield _plan(waiting)


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``rows`` (``conv_id``, ``turn``, ``role``,
    ``text``) and return two tables.

    One row per conversation: ``gaps`` in its turn numbers; how many turns are
    ``blank``, ``duplicate`` or ``truncated`` (a turn counts for the first of
    these that holds); ``illegal`` changes of speaker; the ``cost`` and the
    ``audit`` of its repair.
    One row per turn of the repaired conversations: ``conv_id``, ``place`` from
    0, the ``edit`` that led to it, ``role`` and ``text``.

    Null roles and texts count as one space. Turns without a number come first;
    turns of equal number are ordered by role and then by a digest of the text.
    Rows without a ``conv_id`` are one conversation. An empty table gives none.

    A task holds a few bytes for each turn of a conversation, as its audit does,
    but never its texts: these are joined to the turns that stay."""
    space = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    told = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *space)
    told = told.withColumn("said", F.unhex(F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)))
    last = F.right(F.rtrim("text", F.lit(BLANK_CHARACTERS)), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    turns = told.select("conv_id", "turn", "role", "said", fault.alias("fault"))
    planned = stage(turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "said").mapInArrow(_plan_all, _PLAN_SQL), "planned-repairs")
    texts = told.groupBy("said").agg(F.first("text").alias("text"))  # a repeated turn is never kept twice
    kept = planned.select("conv_id", F.posexplode("turns").alias("place", "turn")).select("conv_id", "place", "turn.*")
    columns = ["conv_id", "place", "edit", "role", "text"]
    inserted = kept.where("said IS NULL").withColumn("text", F.lit("")).select(columns)
    return planned.drop("turns"), kept.join(texts, "said").select(columns).unionByName(inserted)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest = None, None
    for batch in batches:
        done = []
        for own, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
            if digest is None or own != conv_id:
                if digest is not None:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = own, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([one[0] for one in done], pa.int64()), pa.array([one[1] for one in done], pa.string())], ["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the SHA-256 of each repaired conversation,
    written as lines of ``role:text``. Its turns pass one at a time."""
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_digest, "conv_id long, repaired_sha256 string")


def summaries(rows: DataFrame) -> DataFrame:
    """The findings of ``repair`` for each conversation in ``rows``, with the
    digest of the repaired one."""
    found, repaired = repair(rows)
    hashed = digests(repaired).withColumnRenamed("conv_id", "hashed_id")
    joined = found.join(hashed, F.col("conv_id").eqNullSafe(F.col("hashed_id")), "left").drop("hashed_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
