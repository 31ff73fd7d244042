import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from paylens.llm import centroid_clustering
from paylens.llm.centroid_clustering import clustered


def plain_k_means(vectors, clusters, rounds, scale):
    """Whole-number k-means that measures every distance in every round."""
    rows = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors]
    rows.sort(key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[0] or 0, r[1]))
    centroids = [v for _, v in rows[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for j, held in members.items():
            centroids[j] = [sum(column) // len(held) for column in zip(*held, strict=True)]
    return sorted(((i or -1, nearest(v)[1], nearest(v)[0]) for i, v in rows), key=str), centroids


def test_equals_measuring_every_distance(spark, rng):
    middles = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(6)]
    vectors = [(i, [m + rng.gauss(0, 0.25) for m in rng.choice(middles)]) for i in range(400)]
    vectors += [(i, [0.5, 0.5, -0.5, 0.0]) for i in range(400, 430)] + vectors[:9] + [(3, vectors[8][1]), (None, vectors[4][1])]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [1.0] * 3), (905, []), (906, [1e30] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    for rounds in (0, 1, 7):
        got, centroids = clustered(table, rounds=rounds, dimensions=4, checkpoint_every=3)
        assert (sorted(((r[0] or -1, r[1], r[2]) for r in got.collect()), key=str), centroids) == plain_k_means(vectors, 8, rounds, 1024)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [2.0, 1.0])], "vec_id long, embedding array<float>")
    got, centroids = clustered(table, dimensions=2)
    assert len(centroids) == 3 and sum(r.distance for r in got.collect()) == 0
    got, centroids = clustered(table.where(F.lit(False)), dimensions=2)
    assert got.collect() == centroids == []


def test_bounds_spare_most_distances():
    rand = np.random.default_rng(1)
    middles = rand.integers(-1000, 1000, (8, 16))
    v = middles[rand.integers(0, 8, 5000)] + rand.integers(-60, 60, (5000, 16))
    history = [middles]
    cluster, measured, since = centroid_clustering.nearest(v, np.zeros(5000, int), None, None, middles, np.zeros((1, 8)))
    for _ in range(6):
        # The centroids go back and forth, so their way is long but their displacement short.
        history.append(middles + rand.integers(-20, 20, (8, 16)))
        moved = np.sqrt(np.stack([((history[-1] - old) ** 2).sum(1) for old in history]).astype(float))
        cluster, measured, since = centroid_clustering.nearest(v, cluster, measured, since, history[-1], moved)
        assert (cluster == ((v[:, None] - history[-1]) ** 2).sum(2).argmin(1)).all()
    assert (since == 0).mean() > 0.8
