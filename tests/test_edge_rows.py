"""Hand-built rows for what the generated tables lack: NULL salaries, salaries exactly on
a band edge, one-row bands, an empty table and identical rows."""

import datetime as dt

import pytest

from paylens.plans import salaries, sql
from paylens.schema import REPORT_SCHEMA

EDGE = [
    ("EN", "Alpha", 50000),
    ("EN", "Alpha", 50001),
    ("EN", "Alpha", 100000),
    ("EN", "Alpha", 100001),
    ("MI", "Alpha", 150000),
    ("MI", "Beta", 150001),
    ("MI", "Beta", 200000),
    ("SE", "Beta", 200000),
    ("SE", "Beta", 250000),
    ("SE", "Beta", None),
    ("EX", "Gamma", 800000),
    (None, None, 15000),
]


def frame(spark, rows):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    full = [
        (i, t, t, 2024, lvl, "FT", title, sal, "USD", sal, "US", 0, "US", "M") for i, (lvl, title, sal) in enumerate(rows)
    ]
    return spark.createDataFrame(full, REPORT_SCHEMA)


@pytest.fixture(scope="module")
def edge(spark):
    return frame(spark, EDGE)


def test_summary(edge):
    got = {r.statistic: r.value for r in salaries.salary_summary(edge).collect()}
    assert got["count"] == 11
    assert round(got["mean"], 2) == 187727.55
    assert round(got["stddev"], 2) == 215654.27
    assert (got["min"], got["25%"], got["50%"], got["75%"], got["max"]) == (15000, 50001, 150000, 200000, 800000)
    assert [r.statistic for r in salaries.salary_summary(edge).collect()] == [
        "count", "mean", "stddev", "min", "25%", "50%", "75%", "max"
    ]


def test_top_titles_and_levels(edge):
    assert [tuple(r) for r in salaries.top_job_titles(edge).collect()] == [
        ("Alpha", 5), ("Beta", 5), (None, 1), ("Gamma", 1)
    ]
    assert [tuple(r) for r in salaries.experience_level_counts(edge).collect()] == [
        (None, 1), ("EN", 4), ("EX", 1), ("MI", 3), ("SE", 3)
    ]


def test_level_stats(edge):
    assert [tuple(r) for r in salaries.level_salary_stats(edge).collect()] == [
        (None, 15000.0, 15000, 15000, 15000),
        ("EN", 75000.5, 50001, 50000, 100001),
        ("EX", 800000.0, 800000, 800000, 800000),
        ("MI", 500001 / 3, 150001, 150000, 200000),
        ("SE", 225000.0, 200000, 200000, 250000),
    ]


def test_high_paying_counts_null_salaries_for_support(edge):
    assert [tuple(r) for r in salaries.high_paying_titles(edge).collect()] == [("Beta", 200000.25, 5)]
    assert [tuple(r) for r in sql.high_paying_titles_sql(edge).collect()] == [("Beta", 200000.25, 5)]


def test_band_distribution(edge):
    assert [tuple(r) for r in salaries.level_band_distribution(edge).collect()] == [
        (None, "Entry Level", 1, 15000.0, None, 100.0),
        ("EN", "Entry Level", 1, 50000.0, None, 25.0),
        ("EN", "Mid Level", 2, 75000.5, 35354.63, 50.0),
        ("EN", "Senior Level", 1, 100001.0, None, 25.0),
        ("EX", "Executive Level", 1, 800000.0, None, 100.0),
        ("MI", "Executive Level", 2, 175000.5, 35354.63, 66.67),
        ("MI", "Senior Level", 1, 150000.0, None, 33.33),
        ("SE", "Executive Level", 3, 225000.0, 35355.34, 100.0),
    ]


def test_empty_input(spark):
    empty = frame(spark, [])
    got = [tuple(r) for r in salaries.salary_summary(empty).collect()]
    assert got[0] == ("count", 0.0)
    assert all(v is None for _, v in got[1:])
    for fn in (
        salaries.top_job_titles,
        salaries.experience_level_counts,
        salaries.level_salary_stats,
        salaries.high_paying_titles,
        salaries.level_band_distribution,
    ):
        assert fn(empty).count() == 0


def test_identical_rows_are_not_above_their_own_mean(spark):
    same = frame(spark, [("SE", "Delta", 120000)] * 5)
    assert salaries.high_paying_titles(same).count() == 0


def test_string_summary_matches_exact_where_sketch_is_exact(edge):
    got = {r.summary: r.salary_in_usd for r in salaries.salary_summary_strings(edge).collect()}
    assert got["count"] == "11"
    assert got["min"] == "15000" and got["max"] == "800000"
    assert float(got["mean"]) == pytest.approx(2065003 / 11)


def test_shortest_double_text(spark):
    from paylens.functions.text import shortest_double_text

    df = spark.createDataFrame([("9.999999999999999E22",), ("136761.81162432366",), (None,)], "t string")
    got = [r[0] for r in df.select(shortest_double_text("t")).collect()]
    assert got == ["1e+23", "136761.81162432366", None]
    assert float(got[0]) == 9.999999999999999e22
