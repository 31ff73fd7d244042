"""Cleaned and merged tables and factor effects against plain Python over the same rows."""

from collections import Counter

import numpy as np
import pytest

from paylens import jobs
from paylens.plans import comparisons
from paylens.schema import SURVEY_COLUMNS


def test_merged_deliveries(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    got = jobs.overlapping_delivery_merge(spark, tables, str(tmp_path / "out")).collect()
    fetched = {r.archive_id: r.fetched_at for r in jobs.archives_table(spark, tables).select("archive_id", "fetched_at").collect()}
    held = {}
    for r in jobs.csv_validated_scan(spark, tables).collect():
        held.setdefault(tuple(r[c] for c in SURVEY_COLUMNS), Counter())[r.archive_id] += 1
    want = {row: (max(n.values()), len(n), min(fetched[a] for a in n)) for row, n in held.items()}
    assert {tuple(r[:11]): tuple(r[11:]) for r in got} == want and len(got) == len(want)
    assert spark.read.parquet(str(tmp_path / "out" / "table")).count() == sum(n for n, _, _ in want.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_factor_effects_are_the_smallest_best_fit(spark, data_dir, folder):
    factors = ["work_year", "experience_level", "employment_type", "job_title", "remote_ratio", "company_location", "company_size"]
    rows = jobs.reports(spark, f"{data_dir}/{folder}").where("salary_in_usd > 0").select("salary_in_usd", *factors).limit(6000)
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    got = {(r.factor, r.value): r for r in comparisons.factor_effects(rows).collect()}
    data = rows.collect()
    titles = Counter(r.job_title for r in data)
    values = [[(f, None if r[f] is None or (f == "job_title" and titles[r[f]] < 5) else str(r[f])) for f in factors] for r in data]
    counts = Counter(v for row in values for v in row)
    place = {v: i for i, v in enumerate(counts)}
    assert got.keys() == place.keys() and all(got[v].n == n for v, n in counts.items())
    matrix = np.zeros((len(data), len(place)))
    for i, row in enumerate(values):
        matrix[i, [place[v] for v in row]] = 1
    scale = np.sqrt(np.array(list(counts.values())))
    pay = np.log([r.salary_in_usd for r in data])
    effects = np.linalg.lstsq(matrix / scale, pay - pay.mean(), rcond=1e-10)[0] / scale
    for value, i in place.items():
        assert got[value].pay_multiple == pytest.approx(np.exp(effects[i]), rel=1e-5)
