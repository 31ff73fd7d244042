import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from paylens import jobs
from paylens.plans import segments

FACTORS = ["company_location", "company_size", "employment_type", "experience_level", "job_title", "remote_ratio", "work_year"]


def surprises(rows):
    """(answers, surprise) of every row, by a dense least-squares fit."""
    titles = Counter(r.job_title for r in rows)
    answers = [[(f, None if r[f] is None or (f == "job_title" and titles[r[f]] < 5) else str(r[f])) for f in FACTORS] for r in rows]
    place = {v: i for i, v in enumerate(dict.fromkeys(v for row in answers for v in row))}
    matrix = np.zeros((len(rows), len(place)))
    for i, row in enumerate(answers):
        matrix[i, [place[v] for v in row]] = 1
    pay = np.log([r.salary_in_usd for r in rows])
    return answers, pay - matrix @ np.linalg.lstsq(matrix, pay, rcond=1e-10)[0]


def all_segments(rows):
    """Every combination of answers with at least five rows, best first."""
    sums = defaultdict(lambda: [0, 0.0])
    for answers, surprise in zip(*surprises(rows), strict=True):
        for size in range(2, len(FACTORS) + 1):
            for segment in itertools.combinations(answers, size):
                sums[segment][0] += 1
                sums[segment][1] += surprise
    scored = [(round(abs(total) / math.sqrt(n), 4), s, n, math.exp(total / n)) for s, (n, total) in sums.items() if n >= 5]
    return sorted(scored, key=lambda x: (-x[0], len(x[1]), [(f, v is not None, v or "") for f, v in x[1]]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_trying_all_combinations(spark, data_dir, folder):
    rows = jobs.reports(spark, f"{data_dir}/{folder}").where("salary_in_usd > 0").limit(3000)
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    expected = []
    for score, segment, n, multiple in all_segments(rows.collect()):
        if len(expected) < 20 and not any(set(segment) <= set(e[1]) or set(segment) >= set(e[1]) for e in expected):
            expected.append((score, segment, n, multiple))
    got = defaultdict(list)
    for r in segments.unusual_segments(rows).collect():
        got[r["rank"]].append(r)
    assert sorted(got) == list(range(1, len(expected) + 1))
    for rank, (score, segment, n, multiple) in enumerate(expected, 1):
        assert sorted(((r.factor, r.value) for r in got[rank]), key=str) == sorted(segment, key=str)
        assert {r.n for r in got[rank]} == {n} and got[rank][0].score == pytest.approx(score, abs=1.01e-4)
        assert got[rank][0].pay_multiple == pytest.approx(multiple, rel=1e-6)


def test_reading_goes_on_behind_nested_segments(spark):
    made = [([("a", "1"), ("b", None)], 9.0), ([("a", "1"), ("b", None), ("c", "1")], 8.0), ([("a", "1"), ("b", "2")], 7.0), ([("b", "2")], 6.0), ([("c", None)], 5.0)]
    table = spark.createDataFrame(made, "answers array<struct<factor:string,value:string>>, score double")
    for at_once in (1, 2, 10):
        assert [s.score for s in segments._first_of_kind(table, 20, at_once)] == [9.0, 7.0, 5.0]
        assert [s.score for s in segments._first_of_kind(table, 2, at_once)] == [9.0, 7.0]


def test_no_salaries_no_segments(spark, data_dir):
    assert segments.unusual_segments(jobs.reports(spark, f"{data_dir}/sf0.001").where("salary_in_usd is null")).collect() == []
