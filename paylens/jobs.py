"""Runnable jobs: each takes a session and the folder holding the Parquet tables
(``pay_reports.parquet``, ``pay_archives.parquet``, ``level_codes.parquet``) and returns
the result DataFrame. Jobs that write files use fresh folders under the session's
shared checkpoint folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.aggregates import group_stats
from paylens.plans import comparisons, curation, end_to_end, models, periods, quality, rates, report, robust, salaries, segments, sql, titles
from paylens.schema import SURVEY_COLUMNS
from paylens.session import work_dir
from paylens.sources import archives as archive_source
from paylens.sources import export, ingest, survey_csv, tables
from paylens.sources.tables import read_parquet_table


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pay-report rows."""
    return read_parquet_table(spark, tables_dir, "pay_reports")


def level_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experience-level lookup."""
    return read_parquet_table(spark, tables_dir, "level_codes")


def salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min, exact quartiles and max of salary, as (statistic, value)."""
    return salaries.salary_summary(reports(spark, tables_dir))


def salary_summary_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salary summary in text form (Spark's summary), quartiles approximate."""
    return salaries.salary_summary_strings(reports(spark, tables_dir))


def top_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most frequent titles as written; ties by title."""
    return salaries.top_job_titles(reports(spark, tables_dir))


def experience_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per experience level as written, by level."""
    return salaries.experience_level_counts(reports(spark, tables_dir))


def level_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: mean, exact lower median, min and max of salary."""
    return salaries.level_salary_stats(reports(spark, tables_dir))


def high_paying_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` best-paid above-average titles, mean rounded to cents."""
    return salaries.high_paying_titles(reports(spark, tables_dir))


def high_paying_titles_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-paying titles as one SQL statement over the view salary_data."""
    return sql.high_paying_titles_sql(reports(spark, tables_dir))


def level_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level and salary band: rows, rounded mean and deviation, share of the level."""
    return salaries.level_band_distribution(reports(spark, tables_dir))


def above_average_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with at least ``min_count`` rows and a mean strictly above the overall mean."""
    return salaries.above_average_titles(reports(spark, tables_dir))


def salary_band_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its salary band."""
    return salaries.salary_band_labels(reports(spark, tables_dir))


def global_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per salary band, with the rounded mean and the share of all rows."""
    return salaries.global_band_distribution(reports(spark, tables_dir))


def approx_salary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary quartiles as (quantile, value) rows."""
    return salaries.approx_salary_quartiles(reports(spark, tables_dir))


def approx_level_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: exact non-NULL count and approximate median salary."""
    return salaries.approx_level_medians(reports(spark, tables_dir))


def approx_level_salary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: exact non-NULL count and approximate quartiles."""
    return salaries.approx_level_salary_quartiles(reports(spark, tables_dir))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: exact rows and a HyperLogLog++ estimate of distinct titles."""
    return salaries.approx_distinct_titles(reports(spark, tables_dir))


def approx_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles holding at least ``min_share`` of all rows, with their counts."""
    return salaries.approx_top_titles(reports(spark, tables_dir))


def residence_abroad_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company location: rows, rows with a different employee residence, and their share."""
    return salaries.residence_abroad_share(reports(spark, tables_dir))


def level_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work year and level: rows and share of the year's rows."""
    return salaries.level_share_by_year(reports(spark, tables_dir))


def monthly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival month: rows, distinct answers and rows over ``late_after_days`` late."""
    return salaries.monthly_arrivals(reports(spark, tables_dir))


def salary_level_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with a salary and its percent rank within its level."""
    return salaries.salary_level_percentile(reports(spark, tables_dir))


def top_title_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary-band distribution within each of the ``k`` most frequent titles."""
    return salaries.top_title_band_distribution(reports(spark, tables_dir))


def size_level_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per (company size, level)."""
    return salaries.size_level_salary_stats(reports(spark, tables_dir))


def year_level_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per (work year, level)."""
    return salaries.year_level_salary_stats(reports(spark, tables_dir))


def company_size_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company size and salary band: rows, rounded mean and deviation, share of the size."""
    return salaries.company_size_band_distribution(reports(spark, tables_dir))


def remote_ratio_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per remote ratio."""
    return salaries.remote_ratio_salary_stats(reports(spark, tables_dir))


def employment_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per employment type and their share of all rows."""
    return salaries.employment_type_counts(reports(spark, tables_dir))


def company_location_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per company location with at least ``min_rows`` rows."""
    return salaries.company_location_salary_stats(reports(spark, tables_dir))


def top_company_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` company locations with the most rows."""
    return salaries.top_company_locations(reports(spark, tables_dir))


def location_level_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per (company location, level) with at least five rows."""
    return salaries.location_level_salary_stats(reports(spark, tables_dir))


def title_level_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per (title, level) with at least ``min_rows`` rows."""
    return salaries.title_level_salary_stats(reports(spark, tables_dir))


def top_titles_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most frequent titles within each level, ranked 1..k."""
    return salaries.top_titles_per_level(reports(spark, tables_dir))


def high_paying_titles_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level, the ``k`` best-paid titles with enough rows and a mean above the level's."""
    return salaries.high_paying_titles_per_level(reports(spark, tables_dir))


def high_paying_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` best-paid company locations with enough rows and an above-average mean."""
    return salaries.high_paying_locations(reports(spark, tables_dir))


def title_salary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles per title with at least ``min_values`` non-NULL salaries."""
    return salaries.title_salary_quartiles(reports(spark, tables_dir))


def level_band_distribution_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level-by-band distribution separately for each work year."""
    return salaries.level_band_distribution_by_year(reports(spark, tables_dir))


def level_mean_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per (level, year) and the change from the level's previous year."""
    return salaries.level_mean_year_over_year(reports(spark, tables_dir))


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per salary bin of ``width`` dollars (floor), non-empty bins only."""
    return salaries.salary_histogram(reports(spark, tables_dir))


def distinct_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: rows and exact distinct non-NULL titles (counted via (level, title) groups)."""
    return salaries.distinct_title_counts(reports(spark, tables_dir))


def level_label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-level statistics with the level's label and seniority, most junior first."""
    return salaries.level_label_stats(reports(spark, tables_dir), level_codes(spark, tables_dir))


def level_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight descriptive salary statistics per experience level."""
    return salaries.level_salary_summary(reports(spark, tables_dir))


def remote_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work year: rows and the shares that are fully remote, hybrid and on-site."""
    return salaries.remote_share_by_year(reports(spark, tables_dir))


def level_size_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per level split by company size S, M, L and everything else."""
    return salaries.level_size_crosstab(reports(spark, tables_dir))


def top_titles_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most frequent titles within each work year, ranked 1..k."""
    return salaries.top_titles_per_year(reports(spark, tables_dir))


def currency_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pay currency: rows, median dollar salary, paired rows and dollars per unit."""
    return salaries.currency_salary_stats(reports(spark, tables_dir))


def salary_conversion_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose dollar conversion is ten times or more off their currency's rate."""
    return salaries.salary_conversion_outliers(reports(spark, tables_dir))


def remote_pay_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: median salary of fully remote and of on-site rows, and their ratio."""
    return salaries.remote_pay_premium(reports(spark, tables_dir))


def currency_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency and work year: the pooled dollar-per-unit conversion rate."""
    return salaries.currency_rate_by_year(reports(spark, tables_dir))


def salary_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose salary is more than ``threshold`` sample deviations from their level's mean."""
    return salaries.salary_zscore_outliers(reports(spark, tables_dir))


def late_report_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received more than seven days after submission, with the delay in hours."""
    return salaries.late_reports(reports(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the report table: NULL count and exact distinct values."""
    return quality.null_profile(reports(spark, tables_dir))


def title_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles written several ways that differ only in case, white space or Unicode form."""
    return quality.title_case_collisions(reports(spark, tables_dir))


def duplicate_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers delivered more than once, with rows, distinct versions and arrival range."""
    return quality.duplicate_ids(reports(spark, tables_dir))


def latest_report_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every answer, as an upsert by report_id leaves it."""
    return quality.latest_versions(reports(spark, tables_dir))


def level_stats_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-level salary statistics over current versions only."""
    current = quality.latest_versions(reports(spark, tables_dir))
    return group_stats(current, ["experience_level"], "salary_in_usd").orderBy(F.asc_nulls_first("experience_level"))


def level_code_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level value: rows, whether it is a valid code, and the code it plainly means."""
    return quality.level_code_conformance(reports(spark, tables_dir), level_codes(spark, tables_dir))


def iterative_sigma_clipped_level_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: mean and deviation after iterative three-sigma clipping."""
    return robust.sigma_clipped_stats(reports(spark, tables_dir), ["experience_level"], "salary_in_usd")


def salary_kmeans_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-driven salary bands from one-dimensional k-means with four clusters."""
    return robust.kmeans_1d(reports(spark, tables_dir), "salary_in_usd", robust_start_centres())


def robust_start_centres() -> tuple[float, ...]:
    """Start centres of the salary k-means: the middles of the fixed bands, and 250,000."""
    return (25000.0, 75000.0, 125000.0, 250000.0)


# --- ingest, tables, report ----------------------------------------------------------


def archives_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched deliveries."""
    return read_parquet_table(spark, tables_dir, "pay_archives")


def archive_member_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every readable archive, with position, size and the chosen flag."""
    return archive_source.list_members(archives_table(spark, tables_dir))


def archive_extract_land(spark: SparkSession, tables_dir: str, landing: str | None = None, overwrite: bool = True) -> DataFrame:
    """Land each archive's chosen CSV member in a folder; one outcome row per archive."""
    landing = landing or work_dir(spark, "landing")
    return archive_source.extract_and_land(archives_table(spark, tables_dir), landing, overwrite=overwrite)


def csv_validated_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed survey rows parsed from each archive's chosen member (valid rows only)."""
    valid, _ = ingest.validated_rows(archives_table(spark, tables_dir))
    return valid


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the validated scan sets aside, with line number, raw text and reason."""
    _, bad = ingest.validated_rows(archives_table(spark, tables_dir))
    return bad


def _load_result(spark: SparkSession, load: ingest.TableLoad) -> DataFrame:
    return spark.createDataFrame(
        [(load.table_name, load.created, load.rows_loaded, load.rows_quarantined)],
        "table_name string, created boolean, rows_loaded bigint, rows_quarantined bigint",
    )


def survey_delivery_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write all reports as zipped CSV deliveries and return the rows read back from them."""
    written = export.write_deliveries(reports(spark, tables_dir), folder or work_dir(spark, "deliveries"))
    return survey_csv.split(survey_csv.parse_archives(written))[0].select(*SURVEY_COLUMNS)


def csv_table_load(spark: SparkSession, tables_dir: str, table_name: str | None = None) -> DataFrame:
    """Land, parse and load the deliveries into a new catalog table; one summary row."""
    root = work_dir(spark, "tables")
    landing = f"{root}/landing"
    landed = archive_source.extract_and_land(archives_table(spark, tables_dir), landing)
    name = table_name or f"salary_survey_{uuid.uuid4().hex[:8]}"
    load = ingest.load_survey_table(landed, name, f"{root}/{name}")
    return _load_result(spark, load)


# First load of the reload check: deliveries fetched before 2023-01-01T00:00:00Z
# (as epoch microseconds, so the session time zone does not matter).
RELOAD_CUTOFF_MICROS = 1_672_531_200_000_000


def table_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load early deliveries, then all deliveries, into one new table; report both loads."""
    root = work_dir(spark, "reload")
    name = f"salary_survey_{uuid.uuid4().hex[:8]}"
    all_archives = archives_table(spark, tables_dir)
    early = all_archives.where(F.unix_micros("fetched_at") < F.lit(RELOAD_CUTOFF_MICROS))
    out = []
    for load_no, source in ((1, early), (2, all_archives)):
        landing = f"{root}/landing-{load_no}"
        landed = archive_source.extract_and_land(source, landing)
        load = ingest.load_survey_table(landed, name, f"{root}/{name}")
        stats = spark.table(name).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")).first()
        out.append((load_no, load.created, load.rows_loaded, stats["n"], stats["ids"]))
    return spark.createDataFrame(
        out, "load_no int, created boolean, rows_loaded bigint, table_rows bigint, distinct_ids bigint"
    )


def row_id_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of generated row ids: rows, distinct ids, NULL ids."""
    ids = tables.with_row_id(reports(spark, tables_dir))
    return ids.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
    )


def salary_table_read(spark: SparkSession, tables_dir: str, table_name: str = "pay_reports") -> DataFrame:
    """The report rows read by table name, projected to the six analysis columns.

    The name is bound to this folder's rows as a session view (replacing any earlier
    binding), then read back by name.
    """
    reports(spark, tables_dir).createOrReplaceTempView(table_name)
    return tables.read_table(spark, table_name)


def salary_report(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Write the Markdown report of the six analyses and return its lines."""
    path = report_path or f"{work_dir(spark, 'report')}.md"
    report.publish_report(salaries.project_analysis_columns(reports(spark, tables_dir)), path)
    return report.read_report(spark, path)


def archive_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: land, load, report; returns the level-by-band distribution."""
    root = work_dir(spark, "end-to-end")
    name = f"salary_survey_{uuid.uuid4().hex[:8]}"
    result = end_to_end.archives_to_report(
        archives_table(spark, tables_dir), f"{root}/landing", name, f"{root}/{name}", f"{root}/report.md"
    )
    return result.distribution


# --- curated tables and comparisons ------------------------------------------------------


def report_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each survey answer with its period of validity."""
    return curation.version_history(reports(spark, tables_dir))


def clean_survey_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current answers with valid levels, one spelling per title and believable salaries."""
    root = root or work_dir(spark, "clean-survey")
    return curation.clean_survey(reports(spark, tables_dir), level_codes(spark, tables_dir), f"{root}/table", f"{root}/quarantine")


def overlapping_delivery_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct survey rows of all deliveries, counting repeated deliveries once."""
    root = root or work_dir(spark, "merged-deliveries")
    return curation.merged_deliveries(archives_table(spark, tables_dir), f"{root}/table", f"{root}/quarantine")


def anonymous_survey_release(spark: SparkSession, tables_dir: str, rounds_path: str | None = None) -> DataFrame:
    """Current answers in which at least five rows share every combination; the rows released
    per round are written as JSON."""
    release = curation.anonymous_release(reports(spark, tables_dir))
    release.rounds.write.json(rounds_path or work_dir(spark, "release-rounds"))
    return release.rows


def peer_pay_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current salary against the median of the closest peers."""
    return comparisons.peer_pay(reports(spark, tables_dir))


def pay_factor_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each answer raises or lowers pay when all others are equal."""
    return comparisons.factor_effects(reports(spark, tables_dir))


def unusual_pay_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 combinations of answers whose pay departs most from what single answers suggest."""
    return segments.unusual_segments(clean_survey_table(spark, tables_dir))


# --- exchange rates and change over time -----------------------------------------------


def salary_at_contemporary_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every local salary in dollars at the last rate known when the answer was given."""
    return rates.at_contemporary_rate(reports(spark, tables_dir))


def salary_quantiles_any_period(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Salary quartiles per level over the twelve months to every month, from stored summaries."""
    summaries = periods.write_salary_summaries(reports(spark, tables_dir), summaries_path or work_dir(spark, "salary-summaries"))
    return periods.quartiles_of_periods(summaries, periods.years_to_each_month(summaries))


def same_mix_yearly_means(spark: SparkSession, tables_dir: str, unmet_path: str | None = None) -> DataFrame:
    """Mean pay per year as if every year had the first year's mix of levels, sizes and countries.

    Shares that a year cannot meet are written as JSON.
    """
    means, unmet = periods.same_mix_means(clean_survey_table(spark, tables_dir))
    unmet.write.json(unmet_path or work_dir(spark, "unmet-shares"))
    return means


def title_turnover_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job titles that stay, appear and vanish from month to month."""
    return periods.title_turnover(reports(spark, tables_dir))


def median_pay_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each level's median pay with a 95 percent confidence interval."""
    return periods.median_intervals(reports(spark, tables_dir))


def yearly_pay_change_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's change in mean pay, split into equal jobs' changes and a changed mix of jobs."""
    return periods.pay_change_parts(clean_survey_table(spark, tables_dir))


def published_figure_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's pay figures at the month's end and now, per level."""
    return periods.figure_revisions(reports(spark, tables_dir))


# --- models ----------------------------------------------------------------------------


def salary_prediction_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Salary regression scored on held-out rows (report_id % 5 = 0); model saved."""
    path = model_path or work_dir(spark, "salary-model")
    return models.fit_salary_model(reports(spark, tables_dir), path).predictions


def salary_band_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Salary-band classifier scored on held-out rows; model saved."""
    path = model_path or work_dir(spark, "band-model")
    return models.fit_band_classifier(reports(spark, tables_dir), path).predictions


def level_imputation(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted experience levels for rows without one; model and held-out accuracy saved."""
    path = model_path or work_dir(spark, "level-model")
    fitted = models.fit_level_imputer(reports(spark, tables_dir), level_codes(spark, tables_dir), path)
    spark.createDataFrame(
        [(fitted.holdout_accuracy, fitted.holdout_majority_share)], "holdout_accuracy double, majority_share double"
    ).write.mode("errorifexists").json(f"{path}/holdout_metrics")
    return fitted.predictions


def title_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of job titles naming the same role in other words or languages."""
    return titles.title_variant_clusters(reports(spark, tables_dir))


def title_cluster_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per title cluster, across spellings and languages of a role."""
    return titles.cluster_salary_stats(reports(spark, tables_dir))
