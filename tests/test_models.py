"""Models scored on held-out rows against their acceptance rules."""

import pytest
from pyspark.sql import functions as F

from paylens import jobs
from paylens.operators import keys
from paylens.plans import models


@pytest.fixture(scope="module")
def reports(spark, sf001):
    return jobs.reports(spark, sf001)


def test_salary_model_beats_level_baseline(spark, reports, tmp_path):
    fitted = models.fit_salary_model(reports, str(tmp_path / "m"))
    pred = fitted.predictions
    assert pred.where("predicted <= 0").count() == 0
    assert pred.where("pmod(report_id, 5) <> 0").count() == 0
    rmse = pred.agg(F.sqrt(F.avg(F.pow(F.log("predicted") - F.log("salary_in_usd"), 2)))).first()[0]
    ok = reports.where("salary_in_usd > 0").withColumn("l", F.log("salary_in_usd"))
    train, test = ok.where("pmod(report_id, 5) <> 0"), ok.where("pmod(report_id, 5) = 0")
    per_level = train.groupBy("experience_level").agg(F.avg("l").alias("b"))
    overall = train.agg(F.avg("l")).first()[0]
    joined = test.join(per_level, test.experience_level.eqNullSafe(per_level.experience_level), "left")
    base = joined.agg(F.sqrt(F.avg(F.pow(F.col("l") - F.coalesce("b", F.lit(overall)), 2)))).first()[0]
    assert rmse <= 0.97 * base
    assert pred.count() == test.count()
    assert (tmp_path / "m").exists()


def test_band_classifier_beats_majority(reports, tmp_path):
    pred = models.fit_band_classifier(reports, str(tmp_path / "c")).predictions
    n = pred.count()
    acc = pred.agg(F.avg((F.col("salary_range") == F.col("predicted_range")).cast("double"))).first()[0]
    majority = pred.groupBy("salary_range").count().agg(F.max("count")).first()[0] / n
    assert acc >= majority + 0.02


def test_level_imputation(spark, sf001, reports, tmp_path):
    fitted = models.fit_level_imputer(reports, jobs.level_codes(spark, sf001), str(tmp_path / "i"))
    assert fitted.holdout_accuracy >= fitted.holdout_majority_share + 0.02
    pred = fitted.predictions
    assert pred.count() == reports.where("experience_level is null").count()
    assert {r[0] for r in pred.select("predicted_level").distinct().collect()} <= {"EN", "MI", "SE", "EX"}


@pytest.mark.parametrize("fit", [models.fit_salary_model, models.fit_band_classifier])
def test_a_large_table_is_trained_on_in_parts(reports, monkeypatch, fit):
    dealt = []

    def in_small_parts(rows, key):
        dealt.append(keys.dealt_by_key(rows, key, most=500))
        return dealt[-1]

    monkeypatch.setattr(models, "dealt_by_key", in_small_parts)
    fit(reports.limit(2_000).coalesce(1).checkpoint(), max_iter=2)
    assert dealt[0].rdd.getNumPartitions() == 4


def test_features_are_made_once_for_training(spark, reports, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        seen.add(1)
        return title

    models.fit_salary_model(reports.limit(2_000).checkpoint().withColumn("job_title", counted("job_title")), max_iter=2)
    assert 0 < seen.value <= 2_000
