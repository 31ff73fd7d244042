"""Models over the survey answers: salary regression, salary-band classification and
experience-level imputation.

Features are hashed (``FeatureHasher`` for categorical answers, ``HashingTF`` for the
words of the job title), so no vocabulary of titles is gathered on the driver and the
feature space stays fixed however many distinct titles arrive. Models are linear and
trained with L-BFGS, one distributed pass over the training rows per iteration.
Training rows are kept in memory between iterations, partition by partition, so a large table
is dealt out in more parts instead of larger ones.
Splits are deterministic by ``report_id``: rows with ``report_id % 5 = 0`` are held out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.bands import salary_band
from paylens.operators.keys import dealt_by_key

HOLDOUT_MODULUS = 5
SURVEY_FEATURES = (
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "remote_ratio",
    "company_size",
    "company_location",
    "employee_residence",
)
CATEGORY_BITS = 14
WORD_BITS = 12


def is_holdout(report_id: str = "report_id"):
    return F.pmod(F.col(report_id), F.lit(HOLDOUT_MODULUS)) == 0


def _prepare(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Categorical features as text, plus the lower-cased words of the title."""
    cols = [F.col(c).cast("string").alias(f"_f_{c}") for c in features]
    words = F.filter(
        F.split(F.lower(F.coalesce(F.col("job_title"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0
    )
    return df.select("*", *cols, words.alias("_title_words"))


def _feature_stages(features: tuple[str, ...], numeric: tuple[str, ...] = ()) -> list:
    cats = [f"_f_{c}" for c in features]
    stages = [
        FeatureHasher(inputCols=cats, categoricalCols=cats, outputCol="_cats", numFeatures=1 << CATEGORY_BITS),
        HashingTF(inputCol="_title_words", outputCol="_words", numFeatures=1 << WORD_BITS),
    ]
    assembled = ["_cats", "_words", *numeric]
    stages.append(VectorAssembler(inputCols=assembled, outputCol="features", handleInvalid="keep"))
    return stages


def _fit(before: list[Transformer], estimator: Estimator, after: list[Transformer], train: DataFrame) -> PipelineModel:
    """Fit ``estimator`` on the features that the stages ``before`` it make of ``train``.

    Hashing the features takes far longer than an iteration over them, and training reads
    its rows more than once before it iterates. So they are hashed once and kept on disk.
    """
    ready = PipelineModel(before).transform(train).select("features", "_label").persist(StorageLevel.DISK_ONLY)
    fitted = estimator.fit(ready)
    ready.unpersist()
    return PipelineModel([*before, fitted, *after])


@dataclass(frozen=True)
class Fitted:
    model: PipelineModel
    predictions: DataFrame


def fit_salary_model(df: DataFrame, model_path: str | None = None, *, max_iter: int = 60, reg: float = 0.01) -> Fitted:
    """Regress ln(salary_in_usd) on the survey answers; predict held-out rows.

    Rows with a missing or non-positive salary are left out. Returns held-out rows with
    report_id, received_at, salary_in_usd and ``predicted`` (a positive salary).
    """
    paid = dealt_by_key(df, "report_id").where(F.col("salary_in_usd").isNotNull() & (F.col("salary_in_usd") > 0))
    rows = _prepare(paid, SURVEY_FEATURES)
    rows = rows.withColumn("_label", F.log(F.col("salary_in_usd").cast("double")))
    train, test = rows.where(~is_holdout()), rows.where(is_holdout())
    reg_stage = LinearRegression(
        featuresCol="features", labelCol="_label", predictionCol="_log_pred", solver="l-bfgs",
        maxIter=max_iter, regParam=reg, elasticNetParam=0.0,
    )
    model = _fit(_feature_stages(SURVEY_FEATURES), reg_stage, [], train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).select(
        "report_id", "received_at", "salary_in_usd", F.exp("_log_pred").alias("predicted")
    )
    return Fitted(model, scored)


def fit_band_classifier(df: DataFrame, model_path: str | None = None, *, max_iter: int = 60, reg: float = 0.001) -> Fitted:
    """Classify the salary band from the survey answers; predict held-out rows."""
    rows = _prepare(dealt_by_key(df, "report_id").where(F.col("salary_in_usd").isNotNull()), SURVEY_FEATURES).withColumn(
        "salary_range", salary_band("salary_in_usd")
    )
    train, test = rows.where(~is_holdout()), rows.where(is_holdout())
    label = StringIndexer(inputCol="salary_range", outputCol="_label", stringOrderType="alphabetAsc")
    label.setHandleInvalid("keep")
    label_model = label.fit(train.select("salary_range").distinct())
    clf = LogisticRegression(
        featuresCol="features", labelCol="_label", predictionCol="_pred", family="multinomial",
        maxIter=max_iter, regParam=reg,
    )
    back = IndexToString(inputCol="_pred", outputCol="predicted_range", labels=label_model.labels)
    model = _fit([label_model, *_feature_stages(SURVEY_FEATURES)], clf, [back], train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).select("report_id", "received_at", "salary_range", "predicted_range")
    return Fitted(model, scored)


IMPUTATION_FEATURES = (
    "work_year",
    "employment_type",
    "job_title",
    "remote_ratio",
    "company_size",
    "company_location",
)


@dataclass(frozen=True)
class Imputed:
    model: PipelineModel
    predictions: DataFrame
    holdout_accuracy: float
    holdout_majority_share: float


def _with_salary_features(df: DataFrame) -> DataFrame:
    salary = F.greatest(F.coalesce(F.col("salary_in_usd"), F.lit(0)), F.lit(0)).cast("double")
    return df.withColumn("_log_salary", F.log1p(salary)).withColumn("_band", salary_band("salary_in_usd"))


def fit_level_imputer(
    df: DataFrame, level_codes: DataFrame, model_path: str | None = None, *, max_iter: int = 80, reg: float = 0.001
) -> Imputed:
    """Predict missing experience levels from the other answers and the salary.

    Trains on rows whose level is exactly a valid code (held-out ids excluded), reports
    accuracy on the held-out known rows, and predicts a code for every row whose level
    is NULL.
    """
    df = dealt_by_key(df, "report_id")
    codes = level_codes.select(F.col("level_code").alias("experience_level"))
    feats = IMPUTATION_FEATURES + ("_band",)
    known = _prepare(_with_salary_features(df.join(codes, "experience_level", "left_semi")), feats)
    unknown = _prepare(_with_salary_features(df.where(F.col("experience_level").isNull())), feats)
    train, test = known.where(~is_holdout()), known.where(is_holdout())
    label_model = StringIndexer(inputCol="experience_level", outputCol="_label").fit(
        train.select("experience_level").distinct()
    )
    clf = LogisticRegression(
        featuresCol="features", labelCol="_label", predictionCol="_pred", family="multinomial",
        maxIter=max_iter, regParam=reg,
    )
    back = IndexToString(inputCol="_pred", outputCol="predicted_level", labels=label_model.labels)
    model = _fit([label_model, *_feature_stages(feats, numeric=("_log_salary",))], clf, [back], train)
    if model_path:
        model.write().overwrite().save(model_path)
    held = model.transform(test).agg(
        F.avg((F.col("predicted_level") == F.col("experience_level")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    majority = test.groupBy("experience_level").count().agg(F.max("count")).first()[0]
    share = (majority / held["n"]) if held["n"] else 0.0
    # The label indexer is only needed for training; predicting skips it.
    predict = PipelineModel(stages=model.stages[1:])
    predictions = predict.transform(unknown).select("report_id", "received_at", "predicted_level")
    return Imputed(model, predictions, float(held["acc"] or 0.0), float(share))
