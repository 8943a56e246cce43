"""Mix a corpus to target shares of domains that documents belong to in part.

A classifier learned from a labelled table gives every document a probability
for each domain. Projected-gradient least squares then finds how often each
document should occur so that the expected tokens of every domain meet their
target. How many tokens a word of each domain takes is counted over all
labelled texts. All of it is DataFrame operations.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.corpus import documents, sample_each
from hoopflow.llm.encoding import vocabulary
from hoopflow.llm.merges import count_tokens
from hoopflow.session import stage, table

#: Shares of the corpus that each language should have.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def _total(columns: list[Column]) -> Column:
    return sum(columns[1:], columns[0])


def _words() -> Column:
    return F.split(F.lower(F.coalesce("text", F.lit(""))), " ")


def word_model(docs: DataFrame, labels: DataFrame, domains: list[str], max_rows: int = 2000, max_words: int = 1000) -> tuple[list[str], DataFrame | None]:
    """The domains that labelled texts were found for, and for these (word, w0,
    w1, ...): the logarithm of how much more often a domain's texts hold a word
    than those of all domains do. Each domain gives the ``max_words`` words
    that tell it apart best. Learned from at most ``max_rows`` labelled
    documents of each domain outside the held-out fifth; equal texts count once.

    A domain's rate of a word is drawn towards the mean of all domains by the
    weight of one text, so a domain of few texts claims no word it lacks."""
    sample = sample_each(docs, labels, "domain", domains, max_rows).where("text IS NOT NULL")
    words = stage(sample.select("label", F.array_distinct(F.split(F.lower("text"), " ")).alias("words")).distinct(), "domain-words")
    sizes = {row.label: row["count"] for row in words.groupBy("label").count().collect()}
    known = [name for name in domains if name in sizes]
    if not known:
        return [], None
    found = words.select("label", F.explode("words").alias("word")).groupBy("word")
    counts = found.agg(*[F.count_if(F.col("label") == name).alias(f"n{k}") for k, name in enumerate(known)])
    usual = _total([F.col(f"n{k}") / sizes[name] for k, name in enumerate(known)]) / len(known)
    rates = counts.withColumn("usual", usual).select("word", *[((F.col(f"n{k}") + F.col("usual")) / (sizes[name] + 1)).alias(f"r{k}") for k, name in enumerate(known)])
    logs = [F.log(f"r{k}") for k in range(len(known))]
    mean = _total(logs) / len(logs)
    weights = stage(rates.select("*", *[(log - mean).alias(f"w{k}") for k, log in enumerate(logs)]), "word-weights")
    best = [weights.orderBy(F.desc(F.col(f"r{k}") * F.col(f"w{k}")), "word").limit(max_words) for k in range(len(known))]
    return known, reduce(DataFrame.unionByName, best).select("word", *[f"w{k}" for k in range(len(known))]).distinct()


def tokens_per_word(docs: DataFrame, labels: DataFrame, domains: list[str], vocabulary_path: str) -> list[float]:
    """How many tokens a word of each domain takes, counted over all labelled
    texts."""
    known = labels.select("doc_id", F.col("domain").alias("label")).where(F.col("label").isin(domains)).distinct()
    totals = count_tokens(docs.select("doc_id", "text").join(known, "doc_id").select("label", "text"), domains, vocabulary_path)
    return [tokens / words if tokens else 1.0 for tokens, words in totals]


def memberships(docs: DataFrame, model: DataFrame, domains: list[str], tokens: list[float], sharpness: float = 4.0) -> DataFrame:
    """(doc_id, n_words, n_tokens, p0, p1, ...): the words of each document, its
    expected tokens by those that a word of each domain takes, and its
    probability for each domain, from the mean evidence of the known words in
    the whole text. Texts without any belong to all domains alike. Null texts
    count as empty, with one word. Rows that repeat an id are one document."""
    scores = [f"w{k}" for k in range(len(domains))]
    split = docs.select("doc_id", _words().alias("words"))
    words = split.select("doc_id", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    # The model has at most as many rows as words were asked for in each domain, so it is small enough to send to all tasks.
    sums = words.join(F.broadcast(model), "word", "left").groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.count("w0").alias("known"), *[F.sum(s).alias(s) for s in scores])
    means = [F.coalesce(F.col(s) / F.col("known"), F.lit(0.0)) for s in scores]
    powers = sums.select("doc_id", "n_words", *[F.exp(sharpness * mean).alias(s) for mean, s in zip(means, scores)])
    members = powers.select("doc_id", "n_words", *[(F.col(s) / _total([F.col(x) for x in scores])).alias(f"p{k}") for k, s in enumerate(scores)])
    return members.withColumn("n_tokens", F.col("n_words") * _total([F.col(f"p{k}") * ratio for k, ratio in enumerate(tokens)]))


def document_rates(members: DataFrame, shares: Mapping[str, float], tokens: float | None = None, tolerance: float = 1e-3, max_steps: int = 60) -> DataFrame:
    """``members`` with ``rate``: how often each document should occur, zero or
    more, so that the expected tokens of the domains stand in the ratio of
    ``shares`` and add up to ``tokens``. By default that total is the least at
    which no domain has to shrink.

    The squares of the domains' misses, each over the domain's size, are
    minimised by projected gradient steps from rate 1. A step needs one sum
    per domain, taken by a scan of ``members``; the rates follow from the few
    numbers of the steps so far and are never stored in between. Where
    domains overlap too much for the targets, the rates after ``max_steps``
    come as near to them as they got, and a warning tells by how much they miss."""
    domains, scale = list(shares), sum(shares.values())
    p = [F.col(f"p{k}") for k in range(len(domains))]
    sizes = members.agg(*[F.sum(F.col("n_tokens") * one) for one in p]).first()
    if sizes[0] is None:
        return members.withColumn("rate", F.lit(1.0))
    tokens = tokens or max(size * scale / share for size, share in zip(sizes, shares.values()) if share)
    targets = [tokens * share / scale for share in shares.values()]
    rate, sums = F.lit(1.0), list(sizes)
    for _ in range(max_steps):
        misses = [(got - target) / size for got, target, size in zip(sums, targets, sizes)]
        if max(abs(got - target) for got, target in zip(sums, targets)) <= tolerance * tokens:
            break
        rate = F.greatest(F.lit(0.0), rate - _total([miss * one for miss, one in zip(misses, p)]))
        sums = list(members.select("n_tokens", *p, rate.alias("rate")).agg(*[F.sum(F.col("n_tokens") * F.col("rate") * one) for one in p]).first())
    else:
        missed = max(abs(got - target) for got, target in zip(sums, targets)) / tokens
        if missed > tolerance:
            warnings.warn(f"the mixture misses a domain's target by {missed:.2%} of all tokens", stacklevel=2)
    return members.withColumn("rate", rate)


def mix(docs: DataFrame, labels: DataFrame, shares: Mapping[str, float], vocabulary_path: str, tokens: float | None = None, key: str = "doc_id") -> DataFrame:
    """One row per document, told apart by column ``key``: the key,
    ``n_words``, its expected ``n_tokens`` in the vocabulary at
    ``vocabulary_path``, its probability for each domain (``p_`` and the domain's
    name), its ``rate`` and ``copies``,
    the rate rounded up or down at random by a hash of the key so that the
    totals hold. ``labels`` has ``doc_id`` and ``domain``. A domain without
    a labelled text can't be learned: its probability is 0 and the others share
    the corpus. Without any label every document occurs once."""
    keyed = docs.select(F.col(key).alias("doc_id"), "text")
    domains, model = word_model(docs, labels, list(shares))
    if domains:
        rated = document_rates(
            stage(memberships(keyed, model, domains, tokens_per_word(docs, labels, domains, vocabulary_path)), "memberships"), {name: shares[name] for name in domains}, tokens
        )
    else:
        rated = keyed.groupBy("doc_id").agg(F.max(F.size(_words())).cast("long").alias("n_words")).withColumns({"n_tokens": F.col("n_words").cast("double"), "rate": F.lit(1.0)})
    member = {name: F.col(f"p{domains.index(name)}") if name in domains else F.lit(0.0) for name in shares}
    part = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return rated.select(
        F.col("doc_id").alias(key), "n_words", "n_tokens", *[one.alias(f"p_{name}") for name, one in member.items()], "rate", F.floor(F.col("rate") + part).alias("copies")
    )


def corpus_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should occur for the wanted language shares."""
    labels = table(spark, root, "documents").select("doc_id", F.col("lang").alias("domain"))
    return mix(documents(spark, root), labels, LANGUAGE_SHARES, vocabulary("byte_bpe_50k.json"))
