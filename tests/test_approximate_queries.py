"""Approximate analyses checked against exact counts within their stated error."""

import math
import statistics

from paylens import jobs


def test_approx_distinct_titles(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_titles(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in jobs.distinct_title_counts(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, est) in got.items():
        rows_x, t = exact[k]
        assert rows == rows_x
        assert abs(est - t) <= 0.1 * t + 1


def test_approx_top_titles(spark, sf001):
    df = spark.read.parquet(f"{sf001}/pay_reports.parquet")
    n = df.count()
    exact = {r[0]: r[1] for r in df.where("job_title is not null").groupBy("job_title").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_titles(spark, sf001).collect()}
    for t, c in exact.items():
        if c >= 0.011 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * n


def assert_near_rank(values, found, probability):
    """``found`` is one of ``values`` and at most n / 10000 + 1 places off its exact rank."""
    ordered = sorted(values)
    target = math.ceil(probability * len(ordered))
    places = [i for i, v in enumerate(ordered, 1) if v == found]
    assert places and min(abs(p - target) for p in places) <= len(ordered) / 10000 + 1


def salaries_by_level(spark, folder):
    out = {}
    for level, salary in spark.read.parquet(f"{folder}/pay_reports.parquet").select("experience_level", "salary_in_usd").collect():
        out.setdefault(level, []).extend([] if salary is None else [salary])
    return out


def test_approx_salary_quartiles_are_input_values_near_rank(spark, sf001):
    values = [v for vs in salaries_by_level(spark, sf001).values() for v in vs]
    got = jobs.approx_salary_quartiles(spark, sf001).collect()
    assert [r[0] for r in got] == [0.25, 0.5, 0.75]
    for probability, found in got:
        assert_near_rank(values, found, probability)


def test_approx_level_medians_and_quartiles_are_near_rank(spark, sf001):
    by_level = salaries_by_level(spark, sf001)
    medians = {r.experience_level: r for r in jobs.approx_level_medians(spark, sf001).collect()}
    quartiles = {r.experience_level: r for r in jobs.approx_level_salary_quartiles(spark, sf001).collect()}
    assert medians.keys() == quartiles.keys() == by_level.keys()
    for level, values in by_level.items():
        assert medians[level].n == quartiles[level].n == len(values)
        assert_near_rank(values, medians[level].median, 0.5)
        for name, probability in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert_near_rank(values, quartiles[level][name], probability)


def test_summary_strings(spark, sf001):
    values = [v for vs in salaries_by_level(spark, sf001).values() for v in vs]
    got = dict(jobs.salary_summary_strings(spark, sf001).collect())
    assert (got["count"], got["min"], got["max"]) == (str(len(values)), str(min(values)), str(max(values)))
    assert math.isclose(float(got["mean"]), statistics.fmean(values), rel_tol=1e-12)
    assert math.isclose(float(got["stddev"]), statistics.stdev(values), rel_tol=1e-9)
    for name, probability in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert_near_rank(values, int(got[name]), probability)
