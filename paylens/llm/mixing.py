"""Mixing a corpus to target weights when documents belong to domains only in part.

A classifier fitted on labelled documents gives each document a share in every domain.
Then each gets a rate, how often it is to be read in training, so that the expected words
of every domain meet their target. Among all such rates, those nearest to 1 are sought.
"""

from __future__ import annotations

import json
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.toxicity import fit_chain, score


def domain_shares(
    docs: DataFrame, labels: DataFrame, domains: list[str], carry: list[str], sample_rows: int = 2000
) -> DataFrame:
    """(row, shares): the probability of every domain, in order, adding up to 1.

    ``labels`` has doc_id and the column ``domain``; rows with other domains or NULL are
    not used. The classifier is fitted on at most ``sample_rows`` labelled documents, chosen
    by a hash of their id; every document of ``docs`` gets its shares.
    """
    known = labels.where(F.col("domain").isin(domains))
    member = known.select("doc_id", *[(F.col("domain") == d).cast("int").alias(f"in_{i}") for i, d in enumerate(domains)])
    names = [f"in_{i}" for i in range(len(domains))]
    scored = score(docs, fit_chain(docs, member, names, sample_rows=sample_rows), carry)
    total = sum((F.col(n) for n in names), F.lit(0.0))
    return scored.select("row", F.array(*[F.col(n) / total for n in names]).alias("shares"))


def document_rates(
    docs: DataFrame, weights: list[float], total: float | None = None, least: float = 0.0, tolerance: float = 1e-3
) -> tuple[Column, list[int]]:
    """(a column that computes the rate from ``shares``, the domains that miss their target).

    The rates are fitted on ``docs`` (words, shares); a document without words, or with NULL
    words, has no weight in that. ``weights`` are the domains' target parts of ``total`` words.
    Without a ``total`` the corpus keeps its size, or grows to a tenth more than rates of at
    least ``least`` need.

    Least squares by projected gradient: a round sums the expected words per domain over
    all documents, and moves each rate along its shares, but not below ``least``. How far
    follows from the documents whose rates can still fall. The moves of all rounds are a
    few numbers each, so rates are computed anew from them and no table is rewritten.

    Stops when every domain is within ``tolerance`` of its target, or when four rounds have
    not brought the worst of them closer. Then some targets cannot be met, as when a domain
    has no documents; these are returned by number and named in a warning.
    """
    count = len(weights)
    part = np.array(weights) / sum(weights)
    share = lambda i: F.col("shares")[i]
    target, moves, best, stale = None, [], np.inf, 0
    while True:
        movable = F.when(F.col("rate") > least, F.col("words")) if moves else F.col("words")
        sums = docs.withColumn("rate", _rate(moves, least)).agg(
            *[F.sum(F.col("rate") * F.col("words") * share(i)) for i in range(count)],
            *[F.sum(movable * share(i) * share(j)) for i in range(count) for j in range(count)],
        )
        sums = np.array([x or 0.0 for x in sums.first()])
        expected, products = sums[:count], sums[count:].reshape(count, count)
        if target is None:
            target = part * (total or max(expected.sum(), *(1.1 * least * expected[part > 0] / part[part > 0])))
        gaps = np.abs(expected - target) / np.maximum(target, 1)
        missed = np.flatnonzero(gaps > tolerance).tolist()
        if not missed:
            break
        if moves:
            stale = stale + 1 if gaps.max() > 0.95 * best else 0
            best = min(best, gaps.max())
        if stale == 4:
            warnings.warn(f"domains {missed} miss their targets by up to {gaps.max():.1%}", stacklevel=2)
            break
        moves.append((np.linalg.pinv(products, rcond=1e-9, hermitian=True) @ (expected - target)).tolist())
    return _rate(moves, least), missed


def _rate(moves: list[list[float]], least: float) -> Column:
    steps = F.from_json(F.lit(json.dumps(moves)), "array<array<double>>")
    along = lambda move: F.aggregate(F.zip_with("shares", move, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(steps, F.lit(1.0), lambda rate, move: F.greatest(F.lit(float(least)), rate - along(move)))


def word_count(text: str = "text") -> Column:
    """Words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def copies(rate: Column, *keys: str) -> Column:
    """Whole copies of a record: the rate rounded up or down by a hash of ``keys``, so that
    it is met on average and a rerun decides alike."""
    chance = F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + chance).cast("int")
