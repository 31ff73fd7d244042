"""Approximate nearest neighbours by inner product, with a forest of hash strings.

A tree is the sorted array of one long hash string per vector. A query first finds the
vectors that share its longest prefix in every tree, then all trees shorten the prefix
together, one bit at a time, until enough vectors match. Those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.session import checkpoint_root, ship_package

_BITS = 32


def usable(vector: str) -> Column:
    """Not NULL or empty, without NULL or non-finite components, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = 20,
    matches: float = 0.2,
    shard_rows: int = 8192,
    block_queries: int = 20_000,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best found for each query row.

    ``is_query`` chooses the queries; all other rows, and other queries, are candidates.
    Scores are inner products in double precision; ties go to the smaller id. Vectors
    that are not ``usable``, have a NULL id or another length than most take no part. Of
    rows that repeat an id, none is a candidate for that id.

    Each shard of ``shard_rows`` vectors has a forest of its own, so no task holds more.
    Queries are broadcast in blocks of at most ``block_queries``, one block at a time. ``matches`` is the part
    of a shard that prefixes have to cover, summed over trees and divided by their number
    to the power of one half: the higher, the better and slower. Of small shards the ``k``
    nearest are a large part, so prefixes cover at least ``50 * k`` over all trees.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable("v"))
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == usual.n)
    shards = rows.select("id", "v").repartition(-(-usual.rows // shard_rows))
    blocks = -(-usual.queries // block_queries) or 1
    checkpoint_root(spark)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = None
    for block in range(blocks):
        asked = rows.where("asks").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "v").distinct().toArrow()
        queries = spark.sparkContext.broadcast((asked["id"].to_numpy(), _matrix(asked["v"].combine_chunks(), usual.n)))
        part = shards.mapInArrow(_search(queries, usual.n, k, trees, matches, shard_rows), schema)
        part = part.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        if blocks > 1:
            # The answers are kept and the queries let go before the next block is gathered.
            part = part.checkpoint()
            queries.destroy()
        found = part if found is None else found.union(part)
    return found


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _search(broadcast, width: int, k: int, trees: int, matches: float, shard_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= shard_rows:
                yield answer(held)
                held, size = [], 0
        if size:
            yield answer(held)

    def answer(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, vectors = table["id"].to_numpy(), _matrix(table["v"].combine_chunks(), width)
        query_ids, queries = broadcast.value
        forest = Forest(vectors, trees)
        wanted = max(int(matches * len(ids) * trees**0.5), 50 * k)
        out = []
        for query_id, query, near in zip(query_ids, queries, forest.candidates(queries, wanted), strict=True):
            near = near[ids[near] != query_id]
            scores = np.einsum("ij,j->i", vectors[near], query)
            best = np.lexsort((ids[near], -scores))[:k]
            out.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


class Forest:
    """Sorted hash strings of ``vectors`` in several trees."""

    def __init__(self, vectors: np.ndarray, trees: int) -> None:
        # One more coordinate gives all vectors the same length, so that the angle to a
        # query, which the hash strings follow, orders them like the inner product.
        norms = np.einsum("ij,ij->i", vectors, vectors)
        full = np.column_stack((vectors, np.sqrt(np.maximum(norms.max() - norms, 0))))
        rng = np.random.default_rng(20)
        self.planes = [self._planes(rng, full.shape[1]) for _ in range(trees)]
        self.trees = []
        for planes in self.planes:
            strings = self._strings(full, planes)
            order = np.argsort(strings, kind="stable")
            self.trees.append((strings[order], order))

    @staticmethod
    def _planes(rng: np.random.Generator, width: int) -> np.ndarray:
        """Normals of ``_BITS`` planes, at right angles as far as the dimensions allow."""
        blocks = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-_BITS // width))]
        return np.hstack(blocks)[:, :_BITS]

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        bits = np.packbits(vectors @ planes > 0, axis=1)
        return bits.view(">u4")[:, 0].astype(np.int64)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the vectors that match the longest common prefix length at which
        all trees together have ``wanted`` matches."""
        full = np.column_stack((queries, np.zeros(len(queries))))
        strings = np.stack([self._strings(full, planes) for planes in self.planes])
        low, high = np.zeros(strings.shape, np.int64), np.zeros(strings.shape, np.int64)
        waiting = np.arange(len(queries))
        for length in range(_BITS, -1, -1):
            free = (1 << (_BITS - length)) - 1
            for t, (sorted_strings, _) in enumerate(self.trees):
                low[t, waiting] = np.searchsorted(sorted_strings, strings[t, waiting] & ~free)
                high[t, waiting] = np.searchsorted(sorted_strings, strings[t, waiting] | free, "right")
            waiting = waiting[(high - low)[:, waiting].sum(0) < wanted]
            if not len(waiting):
                break
        for q in range(len(queries)):
            near = np.zeros(len(self.trees[0][1]), bool)
            for (_, order), a, b in zip(self.trees, low[:, q], high[:, q], strict=True):
                near[order[a:b]] = True
            yield np.flatnonzero(near)
