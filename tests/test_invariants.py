"""Invariants between the six report analyses on random tables, and results that do
not depend on how the rows are partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paylens.plans import salaries
from paylens.schema import REPORT_SCHEMA

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
row = st.tuples(
    st.sampled_from(["EN", "MI", "SE", "EX", None, "se"]),
    st.sampled_from(["A", "B", "C", "D", None]),
    st.integers(0, 400_000),
)


def frame(spark, rows, parts=None):
    full = [(i, T, T, 2024, lvl, "FT", t, s, "USD", s, "US", 0, "US", "M") for i, (lvl, t, s) in enumerate(rows)]
    df = spark.createDataFrame(full, REPORT_SCHEMA)
    return df.repartition(parts) if parts else df


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=80))
def test_invariants(spark, rows):
    df = frame(spark, rows)
    summary = {r.statistic: r.value for r in salaries.salary_summary(df).collect()}
    levels = {r[0]: r[1] for r in salaries.experience_level_counts(df).collect()}
    assert sum(levels.values()) == summary["count"] == len(rows)
    stats = {r[0]: r[1] for r in salaries.level_salary_stats(df).collect()}
    weighted = sum(stats[k] * levels[k] for k in levels) / len(rows)
    assert abs(weighted - summary["mean"]) <= 1e-6 * max(1.0, summary["mean"])
    bands = salaries.level_band_distribution(df).collect()
    for level, n in levels.items():
        mine = [b for b in bands if b.experience_level == level]
        assert sum(b["count"] for b in mine) == n
        for b in mine:
            assert abs(b.pct_of_level - b["count"] * 100 / n) <= 0.005 + 1e-9
    for r in salaries.high_paying_titles(df).collect():
        assert r.job_count >= 5 and r.avg_salary >= round(summary["mean"], 2) - 0.005


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=80), parts=st.integers(1, 7))
def test_partitioning_does_not_change_results(spark, rows, parts):
    a, b = frame(spark, rows), frame(spark, rows, parts)
    for fn in (salaries.level_salary_stats, salaries.top_job_titles, salaries.title_salary_quartiles):
        assert [tuple(r) for r in fn(a).collect()] == [tuple(r) for r in fn(b).collect()]
    sa = {r.statistic: r.value for r in salaries.salary_summary(a).collect()}
    sb = {r.statistic: r.value for r in salaries.salary_summary(b).collect()}
    for k in sa:
        assert (sa[k] is None and sb[k] is None) or abs(sa[k] - sb[k]) <= 1e-9 * max(1.0, abs(sa[k]))
