"""Benchmark decontamination: find the words of documents that repeat a test item."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.fm_index import FMIndex
from paylens.llm.word_arrays import WORDS_BY_LETTER, slices, word_hashes
from paylens.session import checkpoint_root, ship_package

_FOUND = "items array<string>, spans array<struct<start:int,end:int>>"


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    carry: list[str],
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 13,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """(row, n_words, n_hit, items, spans) for every row of ``docs``.

    ``row`` is a struct of the columns named in ``carry``, so no name can clash. A window
    is ``window`` consecutive words of an item, or all words of a shorter one. ``spans``
    are the merged word ranges [start, end) that windows cover, ``n_hit`` their total
    length, ``items`` the sorted ids of the items found. NULL and empty texts have no
    words. Items without words match nothing; an item with a NULL id marks words but is
    not listed; items that repeat an id count as one.

    Each shard, a few megabytes of text, gets an FM-index in which all windows are looked
    up together. Only unbroken stretches of benchmark words at least as long as the
    shortest window can hold one, so the index covers those. The benchmark is read in
    blocks of at most ``block_bytes``, one broadcast at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    benchmark = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    nothing = F.array()
    found = docs.select(
        F.struct(*carry).alias("row"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        nothing.cast("array<string>").alias("items"),
        nothing.cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    schema = found.schema
    for block in range(blocks):
        if block:
            checkpoint_root(spark)
            found = found.checkpoint()
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(_windows(rows, window))
        found = found.mapInArrow(_search(windows, last=block == blocks - 1), schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row", "n_words", hit.alias("n_hit"), F.array_sort("items").alias("items"), "spans")


def is_contaminated() -> Column:
    """At least one word in twenty repeats a benchmark item."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def _windows(rows: list, window: int) -> dict | None:
    """The distinct windows as rows of word numbers from 1, with the items that hold them."""
    hashes, at = word_hashes(pa.array([r.text for r in rows], pa.string()), WORDS_BY_LETTER)
    if not len(hashes):
        return None
    vocabulary, words = np.unique(hashes, return_inverse=True)
    items: dict[tuple, set] = {}
    for row, start, end in zip(rows, at[:-1].tolist(), at[1:].tolist(), strict=True):
        for first in range(start, max(end - window, start) + 1 if end > start else start):
            key = tuple((words[first : min(first + window, end)] + 1).tolist())
            items.setdefault(key, set()).add(row.item)
    lengths = np.array([len(k) for k in items])
    patterns = np.array([k + (0,) * (window - len(k)) for k in items])
    return {"vocabulary": vocabulary, "patterns": patterns, "lengths": lengths, "items": [i - {None} for i in items.values()]}


def _search(broadcast, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = broadcast.value
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, at = word_hashes(part["text"], WORDS_BY_LETTER)
                spans, items = part["spans"].to_pylist(), part["items"].to_pylist()
                if windows:
                    _mark(windows, hashes, at, spans, items)
                columns = {
                    "row": part["row"],
                    "text": pa.nulls(part.num_rows, pa.string()) if last else part["text"],
                    "n_words": pa.array(np.diff(at), pa.int64()),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _mark(windows: dict, hashes: np.ndarray, at: np.ndarray, spans: list, items: list) -> None:
    """Add what this shard's index finds to each row's ``spans`` and ``items``."""
    vocabulary, lengths = windows["vocabulary"], windows["lengths"]
    symbols = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[symbols] == hashes
    edge = np.zeros(len(hashes) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(known & (edge[:-1] | ~np.concatenate(([False], known[:-1]))))
    ends = np.flatnonzero(known & (edge[1:] | ~np.concatenate((known[1:], [False])))) + 1
    enough = ends - starts >= lengths.min()
    starts, ends = starts[enough], ends[enough]
    if not len(starts):
        return
    # Stretches one after another, a 0 behind each; ``word`` leads back to the words.
    stretch = ends - starts + 1
    word = np.arange(stretch.sum()) + np.repeat(starts - np.cumsum(stretch) + stretch, stretch)
    text = symbols[np.minimum(word, len(symbols) - 1)] + 1
    text[np.cumsum(stretch) - 1] = 0
    index = FMIndex(text)
    low, high = index.search(windows["patterns"], lengths)
    found = np.flatnonzero(high > low)
    if not len(found):
        return
    count = (high - low)[found]
    rows_of = np.arange(count.sum()) + np.repeat(low[found] - np.cumsum(count) + count, count)
    first = word[index.locate(rows_of)]
    pattern = np.repeat(found, count)
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + lengths[pattern], -1)
    row = np.searchsorted(at, first, "right") - 1
    for r, p in np.unique(np.stack((row, pattern), 1), axis=0).tolist():
        items[r] = sorted(windows["items"][p].union(items[r]))
    hit = np.cumsum(covered)[:-1] > 0
    for r in np.unique(row).tolist():
        mine = hit[at[r] : at[r + 1]].copy()
        for old in spans[r]:
            mine[old["start"] : old["end"]] = True
        turns = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        spans[r] = [{"start": a, "end": b} for a, b in turns.tolist()]
