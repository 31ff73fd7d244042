"""K-means over embeddings that skips distances which cannot matter.

Every vector keeps its last measured distance to each centroid and the round it was measured
in. All past centroids are kept too. In a later round the distance can only have changed by
as much as the centroid has moved since then in a straight line, however long its way was.
A vector is measured again only against centroids that this bound does not rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.session import checkpoint_root, ship_package

# Distances are exact integers; their roots and the bounds made from them are not quite.
_SLACK = 1e-9
# Squared distances between vectors of larger components would not fit 64 bits.
_LARGEST = 1 << 27


def scaled(vector: str | Column, scale: int) -> Column:
    """Components as whole numbers, floor(scale * x)."""
    return F.transform(F.col(vector) if isinstance(vector, str) else vector, lambda x: F.floor(x.cast("double") * scale))


def clustered(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    checkpoint_every: int = 10,
) -> tuple[DataFrame, list[list[int]]]:
    """((id, cluster, distance) per vector, the final centroids).

    Components are turned into whole numbers by ``scaled``, so sums, means (rounded down) and
    squared distances are exact, and results do not depend on how rows are split. The first
    centroids are the vectors whose ids have the smallest hashes with ``seed``. Ties go to the
    smaller cluster number. A cluster without vectors keeps its centroid.

    Vectors take part if they have ``dimensions`` components, all finite and at most
    2**27 / ``scale`` in size. Repeated rows count as often as they occur. With fewer vectors
    than ``clusters`` there are fewer clusters; an empty table has none.

    A round reads the vectors once and sends one line of sums per cluster to the driver. The
    vectors and their bounds stay cached between rounds; what a lost executor held is computed
    again from the centroids kept. Every ``checkpoint_every`` rounds they are written to the
    checkpoint folder.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale <= _LARGEST))
    kept = vectors.where((F.size(vector_col) == dimensions) & finite).select(F.col(id_col).alias("id"), scaled(vector_col, scale).alias("v"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [r.v for r in kept.orderBy(drawn, "id", "v").limit(clusters).collect()]
    if not first:
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    history = [np.array(first, np.int64)]
    unknown = F.array().cast("array<long>")
    state = kept.select("id", "v", F.lit(0).alias("cluster"), unknown.alias("measured"), unknown.alias("since"))
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dimensions)]
    held = None
    for number in range(1, rounds + 1):
        state = state.mapInArrow(_assign(spark.sparkContext.broadcast(history)), state.schema)
        if number % checkpoint_every == 0 and number < rounds:
            checkpoint_root(spark)
            state = state.checkpoint()
        state = state.persist()
        centroids = history[-1].copy()
        for cluster, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
            centroids[cluster] = [t // count for t in total]
        if held:
            held.unpersist()
        held = state
        history = [*history, centroids]
    state = state.mapInArrow(_assign(spark.sparkContext.broadcast(history)), state.schema)
    checkpoint_root(spark)
    result = state.select("id", "cluster", F.col("measured")[F.col("cluster")].alias("distance")).checkpoint()
    if held:
        held.unpersist()
    return result, history[-1].tolist()


def _assign(broadcast):
    """Bring clusters and measured distances up to the newest centroids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = broadcast.value
        moved = np.sqrt(np.stack([((history[-1] - old) ** 2).sum(1) for old in history]).astype(float))
        for batch in batches:
            if batch.num_rows:
                names = batch.schema.names
                columns = dict(zip(names, batch.columns, strict=True))
                v = _matrix(batch["v"], history[-1].shape[1])
                if len(batch["measured"].flatten()):
                    measured, since = (_matrix(batch[c], len(history[-1])) for c in ("measured", "since"))
                else:
                    measured = since = None
                found = nearest(v, batch["cluster"].to_numpy(), measured, since, history[-1], moved)
                columns["cluster"] = pa.array(found[0], pa.int32())
                columns["measured"], columns["since"] = (_lists(m) for m in found[1:])
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return run


def nearest(
    v: np.ndarray, cluster: np.ndarray, measured: np.ndarray | None, since: np.ndarray | None, centroids: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cluster, measured, since) of the rows of ``v`` for the newest ``centroids``.

    ``measured`` are squared distances, taken in the rounds ``since``. ``moved[r]`` is how far
    each centroid now is from where it was in round r. The distance to a vector's own
    centroid is always measured anew.
    """
    now = len(moved) - 1
    if measured is None:
        measured = np.stack([((v - c) ** 2).sum(1) for c in centroids], 1)
        return measured.argmin(1), measured, np.full(measured.shape, now)
    rows, measured, since = np.arange(len(v)), measured.copy(), since.copy()
    own = ((v - centroids[cluster]) ** 2).sum(1)
    measured[rows, cluster], since[rows, cluster] = own, now
    least = np.sqrt(measured.astype(float)) * (1 - _SLACK) - moved[since, np.arange(len(centroids))] * (1 + _SLACK)
    open_ = least <= np.sqrt(own.astype(float))[:, None] * (1 + _SLACK)
    open_[rows, cluster] = False
    row, other = np.nonzero(open_)
    measured[row, other] = ((v[row] - centroids[other]) ** 2).sum(1)
    since[row, other] = now
    open_[rows, cluster] = True
    return np.where(open_, measured, np.iinfo(np.int64).max).argmin(1), measured, since


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel().astype(np.int64)))
