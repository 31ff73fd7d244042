"""Exchange rates, breaks in them and comparisons between periods, against plain Python."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from paylens import jobs
from paylens.schema import REPORT_SCHEMA, SURVEY_COLUMNS
from paylens.sources import export, survey_csv

DAY = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def report(number, day, salary, usd, currency="EUR", hour=0):
    at = DAY + dt.timedelta(days=day, hours=hour)
    return number, at, at, 2024, "SE", "FT", "T", salary, currency, usd, "US", 0, "US", "M"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_from_stored_summaries(spark, data_dir, tmp_path, folder):
    tables = f"{data_dir}/{folder}"
    got = jobs.salary_quantiles_any_period(spark, tables, str(tmp_path / "summaries")).collect()
    held, months = defaultdict(list), set()
    for r in jobs.reports(spark, tables).select("submitted_at", "experience_level", "salary_in_usd").collect():
        month = r.submitted_at.year * 12 + r.submitted_at.month - 1
        months.add(month)
        if r.salary_in_usd is not None:
            for later in range(month, month + 12):
                held[later, r.experience_level].append(r.salary_in_usd)
    assert {(r.to_month.year * 12 + r.to_month.month - 1, r.experience_level) for r in got} == {k for k in held if k[0] in months}
    for r in got:
        values = sorted(held[r.to_month.year * 12 + r.to_month.month - 1, r.experience_level])
        assert r.n == len(values) and (r.to_month.year - r.from_month.year) * 12 + r.to_month.month - r.from_month.month == 11
        for p, value in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            wanted, first, last = math.ceil(p * r.n), bisect_left(values, value) + 1, bisect_right(values, value)
            assert first <= last and first - wanted <= r.n / 100 + 1 and wanted - last <= r.n / 100 + 1


@pytest.mark.parametrize("most_rows", [100_000, 7])
def test_exported_deliveries_read_back_the_same(spark, tmp_path, most_rows):
    titles = ["a, b", 'say "x"', "two\nlines", "crlf\r\nin it", " outer ", "é\u3000全", "NA", None, "", '"', "x" * 5000]
    rows = [(i, DAY, DAY, 2024 if i % 3 else None, None, "FT", t, i, "USD", None, "US", 0, "US", "M") for i, t in enumerate(titles * 3)]
    table = spark.createDataFrame(rows, REPORT_SCHEMA).repartition(2)
    written = export.write_deliveries(table, str(tmp_path), most_rows)
    assert written.count() == len(list(tmp_path.glob("*.zip"))) >= len(rows) / most_rows
    valid, bad = survey_csv.split(survey_csv.parse_archives(written))
    want = [tuple(v or None if isinstance(v, str) else v for v in r[3:]) for r in rows]
    assert Counter(tuple(r) for r in valid.select(*SURVEY_COLUMNS).collect()) == Counter(want) and bad.count() == 0
