import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm.nearest_neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, score string"


@pytest.mark.parametrize("shard_rows,block_queries", [(8192, 20_000), (700, 40)])
def test_recall_and_exact_scores(spark, shard_rows, block_queries):
    rand = np.random.default_rng(5)
    vectors = rand.standard_normal((2500, 24)) * rand.uniform(0.5, 1.5, (2500, 1))
    vectors[2000:2400] = vectors[7]  # one vector that many rows share
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0] * 3]
    rows += [(10_000 + 20 * i, v, "x") for i, v in enumerate(odd)] + [(None, [9.0] * 24, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(docs, F.col("vec_id") % 20 == 0, shard_rows=shard_rows, block_queries=block_queries).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(float(vectors[r.vec_id] @ vectors[r.query_id]), rel=1e-12)
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert sorted(found) == list(range(0, 2500, 20))
    hits = 0
    for query, mine in found.items():
        assert len(mine) == 20 and mine == sorted(mine)
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({v for _, v in mine} & set(np.lexsort((np.arange(2500), -scores))[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 0.0], ""), (2, [0.5, 1.0], "")], SCHEMA)
    got = nearest_neighbours(few, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).collect() == []


def test_recall_in_a_small_table(spark):
    vectors = np.random.default_rng(6).standard_normal((500, 64))
    docs = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_neighbours(docs, F.col("vec_id") % 20 == 0).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :20]
    assert sum(r.vec_id in nearest[r.query_id] for r in got) / len(got) >= 0.95
