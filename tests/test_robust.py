"""Sigma clipping and one-dimensional k-means against NumPy brute force."""

import numpy as np
import pytest

from paylens.plans import robust


def clip_brute(values, k=3.0):
    kept = np.array(sorted(values), dtype=float)
    rounds = 0
    if len(kept) == 0:
        return 0, 0, None, None, 0
    while True:
        rounds += 1
        mean = kept.mean()
        sd = kept.std(ddof=1) if len(kept) >= 2 else None
        if sd is None:
            break
        keep = np.abs(kept - mean) <= k * sd
        dropped = (~keep).sum()
        kept = kept[keep]
        if dropped == 0 or len(kept) < 2:
            break
    sd = kept.std(ddof=1) if len(kept) >= 2 else None
    return len(kept), len(values) - len(kept), kept.mean() if len(kept) else None, sd, rounds


def kmeans_brute(values, centres):
    v = np.array(values, dtype=float)
    c = np.array(centres, dtype=float)
    prev = None
    while True:
        assign = np.argmin(np.abs(v[:, None] - c[None, :]), axis=1)
        new = np.array([v[assign == i].mean() if (assign == i).any() else c[i] for i in range(len(c))])
        if prev is not None and (assign == prev).all():
            return new, assign
        prev, c = assign, new


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sigma_clipping(spark, seed):
    rng = np.random.default_rng(seed)
    data = []
    for level, n in (("A", 300), ("B", 50), ("C", 1), ("D", 2)):
        vals = list(rng.normal(100000, 20000, n).astype(int))
        if n > 10:
            vals += [5_000_000, 9_000_000, 0]
        data += [(level, int(v)) for v in vals]
    data += [("E", None), (None, 7)]
    df = spark.createDataFrame(data, "lvl string, v bigint")
    got = {r["lvl"]: r for r in robust.sigma_clipped_stats(df, ["lvl"], "v").collect()}
    for level in ("A", "B", "C", "D", None):
        vals = [v for l, v in data if l == level and v is not None]
        kept, dropped, mean, sd, rounds = clip_brute(vals)
        r = got[level]
        assert (r["kept"], r["dropped"], r["rounds"]) == (kept, dropped, rounds)
        assert r["mean"] == pytest.approx(mean, rel=1e-12)
        if sd is None:
            assert r["stddev"] is None
        else:
            assert r["stddev"] == pytest.approx(sd, rel=1e-9)
    assert (got["E"]["kept"], got["E"]["dropped"], got["E"]["rounds"]) == (0, 0, 0)


def test_kmeans(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.lognormal(11.7, 0.5, 2000).astype(int)) + [0, 0, 25000, 75000]
    df = spark.createDataFrame([(int(v),) for v in vals] + [(None,)], "v bigint")
    start = (25000.0, 75000.0, 125000.0, 250000.0)
    got = robust.kmeans_1d(df, "v", start).orderBy("cluster").collect()
    centres, assign = kmeans_brute(vals, start)
    for r in got:
        members = [v for v, a in zip(vals, assign) if a == r["cluster"] - 1]
        assert r["count"] == len(members)
        assert r["centre"] == pytest.approx(centres[r["cluster"] - 1], rel=1e-12)
        assert (r["min"], r["max"]) == ((min(members), max(members)) if members else (None, None))
