"""Toxicity by a weighted grammar of clauses.

Small transducers each read a clause word by word and watch one thing: an insult,
a threat, whether someone is addressed next to it, whether a negation reaches it,
and whether it is reported speech. Order and distance matter: "you are never a
..." is negated, "..., you never listen" isn't. Their composition reads a text
once and gives each clause a pattern. Each pattern has a weight, and a document's
score follows from the patterns of its clauses, not from single words.

The insults are learned: terms and word beginnings that labelled toxic
documents hold far more often than others. So are the patterns' weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.corpus import documents, held_out, sample_labelled, texts
from hoopflow.session import table

# Words that mark each part of a clause, in English, German, French and Spanish. Those of threats are word beginnings.
MARKERS = {
    "threat": "kill hurt destroy beat shoot burn töte umbring schlag verletz tuer frapp détrui matar golpe destru",
    "target": "you your yourself he she they him them du dich dir ihr euch tu toi vous il elle ils tú usted ustedes él ella ellos",
    "negation": "not never no isn't aren't don't nicht nie kein keine pas jamais aucun nunca jamás ningún",
    "report": "said says wrote called claims quote sagte schrieb nannte behauptet dit écrit appelé dijo escribió llamó",
}
PARTS = ("insult", "threat", "target", "negation", "report")
CORES = ("insult", "threat")
OTHER, END = "other", "end"
SYMBOLS = (OTHER, END, *PARTS)
REACH = 3  # words over which a negation or an address reaches
# Weights that patterns have before any label is seen: of the clause's core, and what each companion adds.
PRIOR = {"insult": 2.0, "threat": 1.5, "target": 0.5, "negation": -1.0, "report": -0.7}
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")

# A transducer maps (state, symbol) to the next state. State 0 is where a clause begins; DONE says that it has found its part.
DONE = "done"
State = int | str | tuple[int, int]


def _core(part: str):
    """Finds an insult, or a threat."""
    return lambda state, symbol: DONE if symbol == part else state


def _before(part: str, reach: int | None):
    """Finds an insult or a threat that follows ``part``, at most ``reach``
    words later, or anywhere later in the clause."""

    def step(state: State, symbol: str) -> State:
        if state == DONE or state and symbol in CORES:
            return DONE
        if symbol == part:
            return reach or 1
        return state - 1 if reach and state else state

    return step


def _beside(part: str, reach: int):
    """Finds an insult or a threat at most ``reach`` words from ``part``, on
    either side. The state counts down the words that each still reaches."""

    def step(state: State, symbol: str) -> State:
        if state == DONE:
            return DONE
        core, other = state or (0, 0)
        if symbol in CORES and other or symbol == part and core:
            return DONE
        after = (reach if symbol in CORES else max(core - 1, 0), reach if symbol == part else max(other - 1, 0))
        return after if any(after) else 0

    return step


def compose(transducers: list) -> tuple[list[list[int]], list[int]]:
    """The product of the transducers: ``moves[state][symbol]``, and for each
    state the pattern of a clause that ends there, a bit for each part found."""
    states: dict[tuple[State, ...], int] = {(0,) * len(transducers): 0}
    moves: list[list[int]] = []
    for state in iter(lambda: next((one for one, number in states.items() if number == len(moves)), None), None):
        row = []
        for symbol in SYMBOLS:
            after = tuple(step(own, symbol) for step, own in zip(transducers, state)) if symbol != END else (0,) * len(transducers)
            row.append(states.setdefault(after, len(states)))
        moves.append(row)
    return moves, [sum((own == DONE) << bit for bit, own in enumerate(state)) for state in states]


MOVES, PATTERN = compose([_core("insult"), _core("threat"), _beside("target", REACH), _before("negation", REACH), _before("report", None)])
N_PATTERNS = 1 << len(PARTS)


def _prior(pattern: int) -> float:
    found = [part for bit, part in enumerate(PARTS) if pattern >> bit & 1]
    return sum(PRIOR[part] for part in found) if set(CORES).intersection(found) else 0.0


class _Symbols(dict[str, int]):
    """The symbol of each word, found once: given words, then beginnings."""

    def __init__(self, words: dict[str, str], beginnings: dict[str, str], capacity: int = 200_000):
        self.words = {word: SYMBOLS.index(part) for word, part in words.items()}
        self.beginnings = {start: SYMBOLS.index(part) for start, part in beginnings.items()}
        self.lengths, self.capacity = sorted(set(map(len, beginnings))), capacity
        super().__init__(self.words)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.capacity:
            self.clear()
            self.update(self.words)
        starts = (self.beginnings.get(word[:length]) for length in self.lengths)
        self[word] = found = self.words.get(word) or next(filter(None, starts), 0)
        return found


@dataclass
class Grammar:
    """Learned insults (whole words, and beginnings of words) and the weight
    of each clause pattern. ``bias`` is the score's logit without a match."""

    words: frozenset[str] = frozenset()
    beginnings: frozenset[str] = frozenset()
    weights: list[float] = field(default_factory=lambda: [_prior(pattern) for pattern in range(N_PATTERNS)])
    bias: float = -3.0

    def __post_init__(self) -> None:
        words = {word: part for part, listed in MARKERS.items() if part != "threat" for word in listed.split()}
        starts = dict.fromkeys(MARKERS["threat"].split(), "threat") | dict.fromkeys(self.beginnings, "insult")
        self.symbols = _Symbols(words | dict.fromkeys(self.words, "insult") | dict.fromkeys(".!?;\n", END), starts)

    def patterns(self, text: str) -> np.ndarray:
        """The logarithm of one more than the number of clauses of a whole text
        with each pattern. Clauses without an insult or a threat don't count."""
        counts, state, moves = [0] * N_PATTERNS, 0, MOVES
        for symbol in map(self.symbols.__getitem__, WORD.findall(text.lower())):
            if symbol == 1:
                counts[PATTERN[state]] += 1
            state = moves[state][symbol]
        counts[PATTERN[state]] += 1
        return np.log1p(np.array(counts) * MATCHES)

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        return float(1 / (1 + np.exp(-(self.bias + self.patterns(text) @ self.weights))))


#: Which parts each pattern holds.
HOLDS = np.array([[pattern >> bit & 1 for bit in range(len(PARTS))] for pattern in range(N_PATTERNS)], float)
#: 1 for the patterns that hold an insult or a threat, which alone count.
MATCHES = np.array([float(pattern & 3 != 0) for pattern in range(N_PATTERNS)])


def _terms(labelled: DataFrame, lengths: tuple[int, ...], least: float, most: int) -> tuple[list[str], list[str]]:
    """Words and word beginnings that toxic texts hold far more often: the log
    likelihood ratio is at least ``least`` and nine in ten texts with the term
    are toxic. Texts whose long words share their smallest hash are mostly
    near copies and count once, so that copies of one text can't make a term."""
    split = labelled.select("label", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("words"))
    likeness = F.array_min(F.transform(F.filter("words", lambda word: F.length(word) >= 8), lambda word: F.xxhash64(word)))
    once = split.groupBy(F.coalesce(likeness, F.xxhash64("words")).alias("h")).agg(F.max_by("words", F.size("words")).alias("words"), F.max("label").alias("label"))
    words = once.select("h", "label", F.explode("words").alias("word")).where("length(word) > 2")
    forms = F.array(F.concat(F.lit("="), "word"), *[F.when(F.length("word") > size, F.substring("word", 1, size)) for size in lengths])
    terms = words.select("h", "label", F.explode(forms).alias("term")).where("term IS NOT NULL").distinct()
    n, toxic = once.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == n:
        return [], []
    share = toxic / n
    a, b = F.col("a"), F.col("n") - F.col("a")
    ratio = 2 * (a * F.log(a / (F.col("n") * share)) + F.when(b > 0, b * F.log(b / (F.col("n") * (1 - share)))).otherwise(0))
    found = terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("a")).where("a >= 0.9 * n").withColumn("ratio", ratio)
    kept = [row.term for row in found.where(F.col("ratio") >= least).orderBy(F.desc("ratio"), "term").limit(most).collect()]
    starts = sorted((term for term in kept if term[0] != "="), key=len)
    shortest: list[str] = []
    for start in starts:
        if not any(start.startswith(other) for other in shortest):
            shortest.append(start)
    return [term[1:] for term in kept if term[0] == "="], shortest


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_terms: int = 5000, least: float = 30.0) -> Grammar:
    """Learn the grammar from at most ``max_rows`` labelled documents outside
    the held-out fifth; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    Without labels of both kinds the stated words and weights serve alone.

    The weights are fitted by logistic regression that is drawn towards the
    stated ones, so patterns which no label shows keep their sense."""
    sample = sample_labelled(docs, labels, "toxic", max_rows).persist()
    words, starts = _terms(sample, (4, 5, 6, 7), least, max_terms)
    grammar = Grammar(frozenset(words), frozenset(starts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [grammar.patterns(text).tolist() for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(counts, pa.list_(pa.float64()))], ["label", "counts"])

    rows = sample.select("text", "label").mapInArrow(read, "label int, counts array<double>").groupBy("label", "counts").count().collect()
    sample.unpersist()
    if len({row.label for row in rows}) < 2:
        return grammar
    rows.sort(key=lambda row: (row.label, row.counts))
    x = np.array([row.counts for row in rows])
    y, n = np.array([row.label for row in rows]), np.array([row["count"] for row in rows], float)
    # A pattern weighs what its parts do, plus something of its own: rare patterns follow from their parts.
    x = np.column_stack([x @ HOLDS, x, np.ones(len(x))])
    prior = np.array([*map(PRIOR.get, PARTS), *[0.0] * N_PATTERNS, grammar.bias])
    at, pull = prior.copy(), np.array([0.05] * len(PARTS) + [0.5] * N_PATTERNS + [0.01])
    for _ in range(50):  # Newton's method; the pull keeps every step well defined
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (n * (p - y)) + pull * (at - prior)
        at = at - np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(pull), slope)
        if np.abs(slope).max() < 1e-6 * n.sum():
            break
    return Grammar(grammar.words, grammar.beginnings, (HOLDS @ at[: len(PARTS)] + at[len(PARTS) : -1]).tolist(), float(at[-1]))


def toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``. Null and empty
    texts match no clause and get the score of a text without matches.
    Repeated rows are scored alike; other columns are not read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([grammar.score(text) for text in texts(batch)], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """The rows of ``docs`` whose text isn't found toxic, with all columns and
    in place: nothing is shuffled."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([grammar.score(text) < 0.5 for text in texts(batch)], pa.bool_()))

    return docs.mapInArrow(read, docs.schema)


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = documents(spark, root)
    return toxicity(docs, fit(docs, table(spark, root, "labels"))).select("doc_id", held_out().alias("held_out"), "score", "predicted")
