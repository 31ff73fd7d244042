"""Toxicity scores from a chain of linear classifiers.

Documents are described by their words and by the first four bytes of each word, so that
inflected forms of a word count together.

Categories are predicted one after another, and each model sees the probabilities of the
earlier ones beside the words. In training those probabilities come from models that did
not see the document (out-of-fold), as they will at prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.llm.word_arrays import WORDS_BY_LETTER, slices, word_hashes
from paylens.session import ship_package

_BEGINNING = 4


@dataclass
class Chain:
    """Known words, and for each category their weights, those of the earlier categories
    and a constant."""

    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]
    earlier: list[np.ndarray]

    def probabilities(self, rows: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """One column per category for ``count`` documents that hold ``words`` in ``rows``."""
        out = np.zeros((count, 0))
        for weights, earlier in zip(self.weights, self.earlier, strict=True):
            score = np.bincount(rows, weights[words], count) + out @ earlier[:-1] + earlier[-1]
            out = np.column_stack((out, _sigmoid(score)))
        return out


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 6000,
    folds: int = 3,
    least_documents: int = 5,
) -> Chain:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and one 0/1 column per category; rows with a NULL in any of
    them are left out. Of rows that repeat an id, the one with the lowest labels counts. Words in fewer than ``least_documents`` of the sample are ignored.
    Without labelled documents every probability is one half.
    """
    ship_package(docs.sparkSession)
    ids = F.col(id_col).cast("long").alias("id")
    chosen = (
        labels.select(ids, *[F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories)])
        .dropna()
        .groupBy("id")
        .agg(F.min(F.struct(*[f"y{i}" for i in range(len(categories))])).alias("y"))
        .select("id", "y.*")
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    sample = (
        docs.select(ids, F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("id", F.array(*[f"y{i}" for i in range(len(categories))]).alias("y"), "text")
        .mapInArrow(_word_sets, "id long, y array<double>, words binary")
        .orderBy("id", "words")
        .limit(sample_rows)
        .collect()
    )
    sets = [np.frombuffer(r.words, np.uint64) for r in sample]
    found, documents = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
    known = found[documents >= least_documents]
    rows, words = _known_words(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets), known) if len(known) else (np.zeros(0, int),) * 2
    y = np.array([r.y for r in sample]).reshape(len(sets), len(categories))
    fold = np.arange(len(sets)) % folds
    chain = Chain(list(categories), known, [], [])
    before = np.zeros((len(sets), 0))
    for k in range(len(categories)):
        weights, earlier = _fit(rows, words, len(known), before, y[:, k])
        chain.weights.append(weights)
        chain.earlier.append(earlier)
        if k + 1 < len(categories):
            unseen = np.zeros(len(sets))
            for f in range(folds):
                w, e = _fit(rows, words, len(known), before, y[:, k], fold != f)
                score = np.bincount(rows, w[words], len(sets)) + before @ e[:-1] + e[-1]
                unseen[fold == f] = _sigmoid(score)[fold == f]
            before = np.column_stack((before, unseen))
    return chain


def score(docs: DataFrame, chain: Chain, carry: list[str], text_col: str = "text") -> DataFrame:
    """(row, one probability per category) for every row of ``docs``.

    ``row`` is a struct of the columns named in ``carry``. A NULL text is scored as an
    empty one, by the constants alone.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(chain)
    scored = docs.select(F.struct(*carry).alias("row"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, at, beginnings = word_hashes(part["text"], WORDS_BY_LETTER, _BEGINNING)
                rows = np.tile(np.repeat(np.arange(part.num_rows), np.diff(at)), 2)
                rows, words = _known_words(rows, np.concatenate((hashes, beginnings)), model.value.words)
                if len(words):
                    rows, words = np.divmod(np.unique(rows * len(model.value.words) + words), len(model.value.words))
                found = model.value.probabilities(rows, words, part.num_rows)
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(list(found), pa.list_(pa.float64()))], ["row", "p"])

    scored = scored.mapInArrow(run, _with(scored, "row", "p array<double>"))
    return scored.select("row", *[F.col("p")[i].alias(c) for i, c in enumerate(chain.categories)])


def is_toxic(threshold: float = 0.4) -> Column:
    """Whether the category ``toxic`` is likely enough to reject a document."""
    return F.col("toxic") >= threshold


def _with(df: DataFrame, column: str, more: str) -> StructType:
    return StructType([df.schema[column], *StructType.fromDDL(more)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, at, beginnings = word_hashes(part["text"], WORDS_BY_LETTER, _BEGINNING)
            sets = [np.union1d(hashes[a:b], beginnings[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part["id"], part["y"], pa.array(sets, pa.binary())], ["id", "y", "words"])


def _known_words(rows: np.ndarray, hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return rows[:0], rows[:0]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    return rows[hit], at[hit]


def _fit(
    rows: np.ndarray,
    words: np.ndarray,
    size: int,
    before: np.ndarray,
    y: np.ndarray,
    used: np.ndarray | None = None,
    sparsity: float = 0.05,
    rounds: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression by proximal gradient steps, each coordinate scaled by its own
    past gradients. ``sparsity`` penalises the sum of the words' sizes, in proportion to
    the noise of a gradient over so many documents, which leaves words that tell nothing
    at zero."""
    used = np.ones(len(y)) if used is None else used.astype(float)
    weights, other = np.zeros(size), np.zeros(before.shape[1] + 1)
    beside = np.column_stack((before, np.ones(len(y))))
    past, past_other = np.full(size, 1.0), np.full(len(other), 1.0)
    for _ in range(rounds):
        error = used * (_sigmoid(np.bincount(rows, weights[words], len(y)) + beside @ other) - y)
        slope, slope_other = np.bincount(words, error[rows], size), error @ beside
        past += slope**2
        past_other += slope_other**2
        step = 0.5 / np.sqrt(past)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity * len(y) ** 0.5, 0)
        other -= 0.5 / np.sqrt(past_other) * slope_other
    return weights, other
