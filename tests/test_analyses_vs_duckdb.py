"""Every batch analysis against an independent DuckDB statement of its result."""

import pytest

from paylens import jobs
from paylens.plans import duckdb_sql
from tests.helpers import duckdb_rows, normalized

NAMES = sorted(n.lower() for n in dir(duckdb_sql) if n.isupper() and not n.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, name, folder):
    tables_dir = f"{data_dir}/{folder}"
    got = getattr(jobs, name)(spark, tables_dir).collect()
    want = duckdb_rows(tables_dir, getattr(duckdb_sql, name.upper()))
    assert normalized(got) == normalized(want)


def test_sql_form_matches_dataframe_form(spark, sf001):
    a = jobs.high_paying_titles(spark, sf001).collect()
    b = jobs.high_paying_titles_sql(spark, sf001).collect()
    assert a == b


@pytest.mark.parametrize(
    "name",
    ["top_job_titles", "experience_level_counts", "level_salary_stats", "level_band_distribution", "high_paying_titles"],
)
def test_rows_come_in_documented_order(spark, sf001, name):
    rows = getattr(jobs, name)(spark, sf001).collect()
    want = duckdb_rows(sf001, getattr(duckdb_sql, name.upper()))
    if name == "top_job_titles" or name == "high_paying_titles":
        assert [tuple(r) for r in rows] == [tuple(r) for r in want]
    else:
        keys = [(r[0] is not None, r[0] or "", r[1] if name == "level_band_distribution" else "") for r in rows]
        assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["monthly_arrivals", "late_report_detection", "salary_level_percentile"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    want = normalized(duckdb_rows(sf001, getattr(duckdb_sql, name.upper())))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = normalized(getattr(jobs, name)(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
