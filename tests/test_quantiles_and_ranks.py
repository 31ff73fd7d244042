"""Exact quantiles and ranks against brute force, including small bucket widths so
that values spread over many buckets, and NULL keys."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paylens.operators.quantiles import approx_quantiles, exact_quantiles
from paylens.operators.ranks import percent_rank_within

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-300, 300))),
    max_size=60,
)


def brute_quantiles(rows):
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    out = {}
    for k, vs in groups.items():
        vs.sort()
        m = len(vs)
        out[k] = (m, [vs[max(math.ceil(p * m), 1) - 1] for p in PROBS])
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bits=st.sampled_from([0, 2, 5, 16]))
def test_exact_quantiles_match_brute_force(spark, rows, bits):
    df = spark.createDataFrame(rows, "k string, v bigint")
    names = [f"p{i}" for i in range(len(PROBS))]
    got = {
        r["k"]: (r["m"], [r[n] for n in names])
        for r in exact_quantiles(df, ["k"], "v", PROBS, names, bucket_bits=bits).collect()
    }
    assert got == brute_quantiles(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_builtin_method_agrees(spark, rows):
    df = spark.createDataFrame(rows, "k string, v bigint")
    names = [f"p{i}" for i in range(len(PROBS))]
    a = sorted(map(tuple, exact_quantiles(df, ["k"], "v", PROBS, names, bucket_bits=3).collect()), key=str)
    b = sorted(map(tuple, exact_quantiles(df, ["k"], "v", PROBS, names, method="percentile_disc").collect()), key=str)
    assert a == b


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bits=st.sampled_from([0, 3, 16]))
def test_percent_rank_matches_brute_force(spark, rows, bits):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id long, k string, v bigint")
    got = {r["id"]: r["pct_rank"] for r in percent_rank_within(df, ["k"], "v", bucket_bits=bits).collect()}
    want = {}
    for i, (k, v) in enumerate(rows):
        if v is None:
            continue
        peers = [w for kk, w in rows if kk == k and w is not None]
        lower = sum(1 for w in peers if w < v)
        want[i] = 0.0 if len(peers) == 1 else lower / (len(peers) - 1)
    assert got.keys() == want.keys()
    for i in want:
        assert abs(got[i] - want[i]) < 1e-12


def test_global_quantiles_without_keys(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 4, 2, 3, None]], "v bigint")
    row = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()[0]
    assert (row["m"], row["a"], row["b"], row["c"]) == (5, 2, 3, 4)


def test_approx_quantiles_within_rank_error(spark, sf001):
    df = spark.read.parquet(f"{sf001}/pay_reports.parquet")
    probs = [0.25, 0.5, 0.75]
    got = approx_quantiles(df, ["experience_level"], "salary_in_usd", probs, ["a", "b", "c"]).collect()
    values = {}
    for r in df.select("experience_level", "salary_in_usd").where("salary_in_usd is not null").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        vs = sorted(values.get(r["experience_level"], []))
        n = len(vs)
        assert r["n"] == n
        for p, name in zip(probs, ["a", "b", "c"]):
            v = r[name]
            if n == 0:
                assert v is None
                continue
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions, "approximate quantile must be an input value"
            assert min(abs(pos - target) for pos in positions) <= n / 10000 + 1


def test_group_stats_methods_agree(spark, sf001):
    from paylens.operators.aggregates import group_stats

    df = spark.read.parquet(f"{sf001}/pay_reports.parquet")
    for keys, min_rows in ((["experience_level"], None), (["company_size", "experience_level"], 5)):
        a = group_stats(df, keys, "salary_in_usd", min_rows=min_rows).collect()
        b = group_stats(df, keys, "salary_in_usd", min_rows=min_rows, quantile_method="percentile_disc").collect()
        key = lambda r: tuple(str(r[k]) for k in keys)
        a, b = sorted(a, key=key), sorted(b, key=key)
        assert [r[: len(keys) + 1] for r in a] == [r[: len(keys) + 1] for r in b]
        for x, y in zip(a, b):
            assert x["median"] == y["median"] and x["min"] == y["min"] and x["max"] == y["max"]
            assert (x["mean"] is None and y["mean"] is None) or abs(x["mean"] - y["mean"]) <= 1e-9 * abs(y["mean"])


wide_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "n"]), st.one_of(st.none(), st.integers(-300_000, 300_000))),
    max_size=60,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=wide_rows)
def test_quantiles_with_stats_match_brute_force(spark, rows):
    from paylens.operators.quantiles import quantiles_with_stats

    rows = rows + [("n", None)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    names = [f"p{i}" for i in range(len(PROBS))]
    got = {r["k"]: r for r in quantiles_with_stats(df, ["k"], "v", PROBS, names).collect()}
    keys = {k for k, _ in rows}
    assert set(got) == keys
    for k in keys:
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        r = got[k]
        assert r["_n"] == sum(1 for kk, _ in rows if kk == k)
        assert r["_m"] == len(vals)
        if not vals:
            assert r["mean"] is None and r["min"] is None and r["stddev"] is None
            assert all(r[n] is None for n in names)
            continue
        assert r["mean"] == sum(vals) / len(vals)
        assert (r["min"], r["max"]) == (vals[0], vals[-1])
        assert [r[n] for n in names] == [vals[max(math.ceil(p * len(vals)), 1) - 1] for p in PROBS]
        if len(vals) >= 2:
            mu = sum(vals) / len(vals)
            sd = (sum((x - mu) ** 2 for x in vals) / (len(vals) - 1)) ** 0.5
            assert abs(r["stddev"] - sd) <= 1e-9 * max(sd, 1.0)
        else:
            assert r["stddev"] is None
