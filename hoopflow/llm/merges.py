"""Count the tokens of whole texts with DataFrame operations.

A byte-level vocabulary cuts a text into pieces (a word with the space before
it, digits, signs or white space), then joins neighbouring tokens of a piece by
its list of merges, the first one in the list before all others. Texts repeat
most of their pieces, so each distinct piece is merged once and its tokens count
as often as the piece occurs. A piece is held as a string with one letter for
each token.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.session import stage

# How byte-level vocabularies cut texts.
_PIECE = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space before other than white space always begins a piece.
_BORDER = r"(?U) (?=\S)"
# Merges of each piece between two stored results.
_STEPS = 5


def _merges(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """The vocabulary's merges as (``pair``, ``rank``, ``merged``), and the
    letters that stand for the bytes 1 to 255."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = {token: chr(0x10000 + number) for token, number in model["vocab"].items()}
    rows = [(letters[a] + letters[b], rank, letters[a + b]) for rank, (a, b) in enumerate(model["merges"])]
    # The vocabulary writes printable bytes as themselves and the others, in order, as the characters from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    written = [chr(byte if byte in printable else 256 + others.index(byte)) for byte in range(1, 256)]
    return stage(spark.createDataFrame(rows, "pair string, rank int, merged string").coalesce(1), "merges"), "".join(letters[sign] for sign in written)


def count_tokens(texts: DataFrame, labels: list[str], path: str) -> list[tuple[int, int]]:
    """The tokens and the words (what lies between single spaces) of all
    ``texts`` (``label``, ``text``) of each of ``labels``, in the byte-level
    vocabulary at ``path``. Null texts count as empty, with one word.

    A run of letters takes a step for each different merge in it."""
    merges, signs = _merges(texts.sparkSession, path)
    counts = [f"n{k}" for k in range(len(labels))]
    words = texts.select("label", F.posexplode(F.split(F.coalesce("text", F.lit("")), _BORDER)).alias("at", "word")).groupBy("word", (F.col("at") == 0).alias("first"))
    words = stage(words.agg(*[F.count_if(F.col("label") == label).alias(n) for label, n in zip(labels, counts)]), "label-words")
    spaces = F.length("word") - F.length(F.replace("word", F.lit(" "), F.lit("")))
    n_words = words.agg(*[F.sum(F.col(n) * (spaces + 1)) for n in counts]).first()

    spaced = F.when(F.col("first"), F.col("word")).otherwise(F.concat(F.lit(" "), "word"))
    pieces = words.select(F.explode(F.regexp_extract_all(spaced, F.lit(_PIECE), F.lit(0))).alias("piece"), *counts).groupBy("piece").agg(*[F.sum(n).alias(n) for n in counts])
    tokens = F.translate(F.decode(F.encode("piece", "UTF-8"), "ISO-8859-1"), "".join(map(chr, range(1, 256))), signs)
    left, n_tokens = pieces.select("piece", tokens.alias("tokens"), *counts), [0] * len(labels)
    while True:
        for _ in range(_STEPS):
            left = _merge_once(left, merges, counts)
        done = stage(left, "merged-pieces")
        sums = done.where("rank IS NULL").agg(*[F.sum(F.length("tokens") * F.col(n)) for n in counts]).first()
        n_tokens = [total + (new or 0) for total, new in zip(n_tokens, sums)]
        left = done.where("rank IS NOT NULL")
        if left.isEmpty():
            return [(tokens, words or 0) for tokens, words in zip(n_tokens, n_words)]
        left = left.repartition("piece")


def _merge_once(pieces: DataFrame, merges: DataFrame, counts: list[str]) -> DataFrame:
    """``pieces`` after the first merge in the list that each has a pair for;
    ``rank`` is its place there, null where no pair is left. Pieces stay in
    their partitions. The vocabulary's merges are few enough to broadcast."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("tokens") - 1))
    pairs = pieces.select("piece", "tokens", *counts, F.explode(starts).alias("at")).withColumn("pair", F.substring("tokens", F.col("at"), F.lit(2))).drop("at")
    first = pairs.join(F.broadcast(merges.select("pair", "rank")), "pair", "left").groupBy("piece", "tokens", *counts).agg(F.min("rank").alias("rank"))
    merged = F.coalesce(F.replace("tokens", F.col("pair"), F.col("merged")), "tokens")
    return first.join(F.broadcast(merges), "rank", "left").select("piece", merged.alias("tokens"), *counts, "rank")
