"""Salary analyses over pay-report rows.

Every function takes a DataFrame with (at least) the survey columns and returns a small
result DataFrame. Rows count as delivered: repeats are kept and nothing is cleaned.
Keys are compared as written; NULL is a group of its own; text sorts by code point with
NULL first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.bands import salary_band
from paylens.functions.numeric import pct, round2
from paylens.functions.time import delay_hours, delay_micros, utc_month
from paylens.operators.aggregates import (
    above_average_groups,
    band_distribution,
    describe,
    describe_long,
    frequencies,
    group_means_above_parent,
    group_stats,
    share_of_group,
    top_k,
    top_k_per_group,
)
from paylens.operators.keys import attach, attach_to_rows, semi_join
from paylens.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles
from paylens.operators.ranks import percent_rank_within
from paylens.schema import ANALYSIS_COLUMNS

SALARY = "salary_in_usd"
LEVEL = "experience_level"
TITLE = "job_title"
TOP_TITLES = 20
MIN_SUPPORT = 5
LATE_AFTER_DAYS = 7


def project_analysis_columns(df: DataFrame) -> DataFrame:
    """The six analysis columns in their fixed order; fails if one is missing."""
    missing = [c for c in ANALYSIS_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"missing analysis columns: {missing}")
    return df.select(*ANALYSIS_COLUMNS)


# --- the six report analyses -------------------------------------------------------


def salary_summary(df: DataFrame) -> DataFrame:
    """count, mean, stddev, min, exact quartiles and max of salary, as (statistic, value)."""
    return describe_long(df.select(SALARY), SALARY)


def salary_summary_strings(df: DataFrame) -> DataFrame:
    """The summary in text form with approximate quartiles (Spark's ``summary``).

    Mean and deviation are rendered as the shortest text that reads back as the same
    double (the JVM's rendering is not always the shortest).
    """
    from paylens.functions.text import shortest_double_text
    from paylens.session import ship_package

    ship_package(df.sparkSession)
    out = df.select(SALARY).summary("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
    floats = F.col("summary").isin("mean", "stddev")
    return out.select(
        "summary", F.when(floats, shortest_double_text(F.col(SALARY))).otherwise(F.col(SALARY)).alias(SALARY)
    )


def top_job_titles(df: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """The ``k`` most frequent titles as written; ties by title."""
    return top_k(frequencies(df, [TITLE]), [F.desc("count"), F.asc_nulls_first(TITLE)], k)


def experience_level_counts(df: DataFrame) -> DataFrame:
    """Rows per experience level as written, by level."""
    return frequencies(df, [LEVEL]).orderBy(F.asc_nulls_first(LEVEL))


def level_salary_stats(df: DataFrame) -> DataFrame:
    """Per level: mean, exact lower median, min and max of salary."""
    return group_stats(df, [LEVEL], SALARY, n_name=None).orderBy(F.asc_nulls_first(LEVEL))


def above_average_titles(df: DataFrame, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Titles with at least ``min_count`` rows and a mean strictly above the overall mean."""
    return above_average_groups(df, [TITLE], SALARY, min_count=min_count).select(
        TITLE, "avg_salary", "job_count", F.col("threshold_mean").alias("global_mean")
    )


def high_paying_titles(df: DataFrame, min_count: int = MIN_SUPPORT, k: int = TOP_TITLES) -> DataFrame:
    """The ``k`` best-paid above-average titles, mean rounded to cents."""
    kept = above_average_groups(df, [TITLE], SALARY, min_count=min_count).select(
        TITLE, round2("avg_salary").alias("avg_salary"), "job_count"
    )
    return top_k(kept, [F.desc("avg_salary"), F.asc_nulls_first(TITLE)], k)


def level_band_distribution(df: DataFrame) -> DataFrame:
    """Per level and salary band: rows, rounded mean and deviation, share of the level."""
    return band_distribution(df, [LEVEL], SALARY, salary_band(SALARY)).orderBy(
        F.asc_nulls_first(LEVEL), F.asc_nulls_first("salary_range")
    )


# --- bands, shares and counts ------------------------------------------------------


def salary_band_labels(df: DataFrame) -> DataFrame:
    """Every row with its salary band."""
    return df.select("report_id", "received_at", SALARY, salary_band(SALARY).alias("salary_range"))


def global_band_distribution(df: DataFrame) -> DataFrame:
    """Rows per salary band, with the rounded mean and the share of all rows."""
    bands = band_distribution(df, [], SALARY, salary_band(SALARY), share_name="pct_of_total", stddev=False)
    # At most four bands: sorted in one partition, without a global sort's sampling job.
    return bands.select("salary_range", "count", "avg_salary", "pct_of_total").coalesce(1).sortWithinPartitions(
        "salary_range"
    )


def top_title_band_distribution(df: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """Salary-band distribution within each of the ``k`` most frequent titles."""
    # At most k titles: a broadcast whose size is bounded by the parameter.
    top = F.broadcast(top_job_titles(df, k).select(TITLE))
    rows = semi_join(df, top, [TITLE])
    return band_distribution(
        rows, [TITLE], SALARY, salary_band(SALARY), share_name="pct_of_title", stddev=False
    ).orderBy(F.asc_nulls_first(TITLE), "salary_range")


def company_size_band_distribution(df: DataFrame) -> DataFrame:
    """Per company size and salary band: rows, rounded mean and deviation, share of the size."""
    return band_distribution(df, ["company_size"], SALARY, salary_band(SALARY), share_name="pct_of_size").orderBy(
        F.asc_nulls_first("company_size"), "salary_range"
    )


def level_band_distribution_by_year(df: DataFrame) -> DataFrame:
    """The level-by-band distribution separately for each work year."""
    return band_distribution(df, ["work_year", LEVEL], SALARY, salary_band(SALARY)).orderBy(
        F.asc_nulls_first("work_year"), F.asc_nulls_first(LEVEL), "salary_range"
    )


def residence_abroad_share(df: DataFrame) -> DataFrame:
    """Per company location: rows, rows with a different employee residence, and their share."""
    abroad = F.col("employee_residence") != F.col("company_location")
    out = df.groupBy("company_location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(abroad, F.lit(1))).alias("abroad"),
    )
    return out.withColumn("pct_abroad", pct("abroad", "rows")).orderBy(F.asc_nulls_first("company_location"))


def level_share_by_year(df: DataFrame) -> DataFrame:
    """Per work year and level: rows and share of the year's rows."""
    counts = frequencies(df, ["work_year", LEVEL])
    return share_of_group(counts, "count", ["work_year"], "pct_of_year").orderBy(
        F.asc_nulls_first("work_year"), F.asc_nulls_first(LEVEL)
    )


def employment_type_counts(df: DataFrame) -> DataFrame:
    """Rows per employment type and their share of all rows."""
    counts = frequencies(df, ["employment_type"])
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("pct_of_total", pct(F.col("count"), total)).orderBy(
        F.asc_nulls_first("employment_type")
    )


def remote_share_by_year(df: DataFrame) -> DataFrame:
    """Per work year: rows and the shares that are fully remote, hybrid and on-site."""
    r = F.col("remote_ratio")
    out = df.groupBy("work_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(r == 100, 1)).alias("_remote"),
        F.count(F.when(r == 50, 1)).alias("_hybrid"),
        F.count(F.when(r == 0, 1)).alias("_onsite"),
    )
    return out.select(
        "work_year",
        "rows",
        pct("_remote", "rows").alias("pct_remote"),
        pct("_hybrid", "rows").alias("pct_hybrid"),
        pct("_onsite", "rows").alias("pct_onsite"),
    ).orderBy(F.asc_nulls_first("work_year"))


def level_size_crosstab(df: DataFrame, sizes: tuple[str, ...] = ("S", "M", "L")) -> DataFrame:
    """Rows per level split by company size S, M, L and everything else."""
    size = F.col("company_size")
    aggs = [F.count(F.when(size == s, 1)).alias(f"size_{s.lower()}") for s in sizes]
    other = F.count(F.when(size.isNull() | ~size.isin(*sizes), 1)).alias("size_other")
    return df.groupBy(LEVEL).agg(*aggs, other).orderBy(F.asc_nulls_first(LEVEL))


def monthly_arrivals(df: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC arrival month: rows, distinct answers and rows over ``late_after_days`` late.

    Distinct answers are counted as (month, report_id) groups first, so the count is
    exact and its work is spread by answer id rather than held per month.
    """
    limit = late_after_days * 86_400_000_000
    per_answer = df.groupBy(utc_month("received_at").alias("month"), "report_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(delay_micros("submitted_at", "received_at") > limit, 1)).alias("_late"),
    )
    return (
        per_answer.groupBy("month")
        .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("answers"), F.sum("_late").alias("late"))
        .orderBy("month")
    )


def late_reports(df: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows received more than ``late_after_days`` after submission, with the delay in hours."""
    limit = late_after_days * 86_400_000_000
    return df.where(delay_micros("submitted_at", "received_at") > limit).select(
        "report_id", "submitted_at", "received_at", delay_hours("submitted_at", "received_at").alias("delay_hours")
    )


def salary_histogram(df: DataFrame, width: int = 10_000) -> DataFrame:
    """Rows per salary bin of ``width`` dollars (floor), non-empty bins only."""
    v = F.col(SALARY)
    start = (v - F.pmod(v, F.lit(width))).alias("bin_start")
    return df.where(v.isNotNull()).groupBy(start).agg(F.count(F.lit(1)).alias("count")).orderBy("bin_start")


def distinct_title_counts(df: DataFrame) -> DataFrame:
    """Per level: rows and exact distinct non-NULL titles (counted via (level, title) groups)."""
    pairs = frequencies(df, [LEVEL, TITLE], "_rows")
    return (
        pairs.groupBy(LEVEL)
        .agg(F.sum("_rows").alias("rows"), F.count(TITLE).alias("titles"))
        .orderBy(F.asc_nulls_first(LEVEL))
    )


def approx_distinct_titles(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per level: exact rows and a HyperLogLog++ estimate of distinct titles."""
    return (
        df.groupBy(LEVEL)
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(TITLE, rsd).alias("titles_estimate"))
        .orderBy(F.asc_nulls_first(LEVEL))
    )


def approx_top_titles(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Titles holding at least ``min_share`` of all rows, with their counts.

    Counts come from a partially aggregated group-by, so they are exact; the scalar
    total is a separate subquery over the same scan.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = frequencies(df.where(F.col(TITLE).isNotNull()), [TITLE], "count_estimate")
    return counts.where(F.col("count_estimate") >= total * F.lit(min_share)).orderBy(
        F.desc("count_estimate"), TITLE
    )


# --- statistics per group ------------------------------------------------------------


def _stats(df: DataFrame, keys: list[str], min_rows: int | None = None) -> DataFrame:
    return group_stats(df, keys, SALARY, min_rows=min_rows).orderBy(*[F.asc_nulls_first(k) for k in keys])


def size_level_salary_stats(df: DataFrame) -> DataFrame:
    """Salary statistics per (company size, level)."""
    return _stats(df, ["company_size", LEVEL])


def year_level_salary_stats(df: DataFrame) -> DataFrame:
    """Salary statistics per (work year, level)."""
    return _stats(df, ["work_year", LEVEL])


def remote_ratio_salary_stats(df: DataFrame) -> DataFrame:
    """Salary statistics per remote ratio."""
    return _stats(df, ["remote_ratio"])


def company_location_salary_stats(df: DataFrame, min_rows: int = MIN_SUPPORT) -> DataFrame:
    """Salary statistics per company location with at least ``min_rows`` rows."""
    return _stats(df, ["company_location"], min_rows)


def location_level_salary_stats(df: DataFrame, min_rows: int = MIN_SUPPORT) -> DataFrame:
    """Salary statistics per (company location, level) with at least ``min_rows`` rows."""
    return _stats(df, ["company_location", LEVEL], min_rows)


def title_level_salary_stats(df: DataFrame, min_rows: int = MIN_SUPPORT) -> DataFrame:
    """Salary statistics per (title, level) with at least ``min_rows`` rows."""
    return _stats(df, [TITLE, LEVEL], min_rows)


def level_label_stats(df: DataFrame, level_codes: DataFrame) -> DataFrame:
    """Per-level statistics with the level's label and seniority, most junior first."""
    stats = group_stats(df, [LEVEL], SALARY)
    codes = level_codes.select(F.col("level_code"), "level_label", "seniority")
    out = stats.join(codes, stats[LEVEL] == codes["level_code"], "left")
    return out.select(LEVEL, "level_label", "seniority", "n", "mean", "median", "min", "max").orderBy(
        F.asc_nulls_last("seniority"), F.asc_nulls_first(LEVEL)
    )


def level_salary_summary(df: DataFrame) -> DataFrame:
    """The eight descriptive statistics per level (wide)."""
    return describe(df, SALARY, [LEVEL]).orderBy(F.asc_nulls_first(LEVEL))


def title_salary_quartiles(df: DataFrame, min_values: int = MIN_SUPPORT) -> DataFrame:
    """Exact quartiles per title with at least ``min_values`` non-NULL salaries."""
    q = exact_quantiles(df, [TITLE], SALARY, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], count_name="m")
    return q.where(F.col("m") >= min_values).select(TITLE, "m", "q25", "q50", "q75").orderBy(
        F.asc_nulls_first(TITLE)
    )


def level_mean_year_over_year(df: DataFrame) -> DataFrame:
    """Mean salary per (level, year) and the change from the level's previous year."""
    means = (
        df.where(F.col("work_year").isNotNull() & F.col(LEVEL).isNotNull() & F.col(SALARY).isNotNull())
        .groupBy(LEVEL, "work_year")
        .agg(F.avg(SALARY).alias("mean"))
    )
    prev = means.select(
        F.col(LEVEL).alias("_level"), (F.col("work_year") + 1).alias("_year"), F.col("mean").alias("prev_mean")
    )
    joined = means.join(
        prev, (means[LEVEL] == prev["_level"]) & (means["work_year"] == prev["_year"]), "left"
    )
    change = F.round(F.try_divide((F.col("mean") - F.col("prev_mean")) * 100.0, F.col("prev_mean")), 2)
    return joined.select(LEVEL, "work_year", "mean", "prev_mean", change.alias("change_pct")).orderBy(
        LEVEL, "work_year"
    )


# --- approximate statistics ------------------------------------------------------------


def approx_salary_quartiles(df: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate salary quartiles as (quantile, value) rows."""
    probs = [0.25, 0.5, 0.75]
    wide = approx_quantiles(df, [], SALARY, probs, ["a", "b", "c"], accuracy=accuracy, count_name=None)
    pairs = F.array(
        *[F.struct(F.lit(p).alias("quantile"), F.col(n).alias("value")) for p, n in zip(probs, ["a", "b", "c"])]
    )
    return wide.select(F.inline(pairs)).coalesce(1).sortWithinPartitions("quantile")


def approx_level_medians(df: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per level: exact non-NULL count and approximate median salary."""
    return approx_quantiles(df, [LEVEL], SALARY, [0.5], ["median"], accuracy=accuracy).orderBy(
        F.asc_nulls_first(LEVEL)
    )


def approx_level_salary_quartiles(df: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per level: exact non-NULL count and approximate quartiles."""
    return approx_quantiles(
        df, [LEVEL], SALARY, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], accuracy=accuracy
    ).orderBy(F.asc_nulls_first(LEVEL))


# --- rankings ----------------------------------------------------------------------------


def top_company_locations(df: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """The ``k`` company locations with the most rows."""
    return top_k(frequencies(df, ["company_location"]), [F.desc("count"), F.asc_nulls_first("company_location")], k)


def top_titles_per_level(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent titles within each level, ranked 1..k."""
    ranked = top_k_per_group(frequencies(df, [LEVEL, TITLE]), [LEVEL], [F.desc("count"), F.asc_nulls_first(TITLE)], k)
    return ranked.select(LEVEL, F.col("rank").cast("int").alias("rank"), TITLE, "count").orderBy(
        F.asc_nulls_first(LEVEL), "rank"
    )


def top_titles_per_year(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent titles within each work year, ranked 1..k."""
    ranked = top_k_per_group(
        frequencies(df, ["work_year", TITLE]), ["work_year"], [F.desc("count"), F.asc_nulls_first(TITLE)], k
    )
    return ranked.select("work_year", F.col("rank").cast("int").alias("rank"), TITLE, "count").orderBy(
        F.asc_nulls_first("work_year"), "rank"
    )


def high_paying_titles_per_level(df: DataFrame, min_count: int = MIN_SUPPORT, k: int = 10) -> DataFrame:
    """Per level, the ``k`` best-paid titles with enough rows and a mean above the level's."""
    kept = group_means_above_parent(df, [LEVEL], [TITLE], SALARY, min_count=min_count).withColumn(
        "avg_salary", round2("mean")
    )
    ranked = top_k_per_group(kept, [LEVEL], [F.desc("avg_salary"), F.asc_nulls_first(TITLE)], k)
    return ranked.select(LEVEL, TITLE, "avg_salary", "job_count").orderBy(
        F.asc_nulls_first(LEVEL), F.desc("avg_salary"), F.asc_nulls_first(TITLE)
    )


def high_paying_locations(df: DataFrame, min_count: int = MIN_SUPPORT, k: int = TOP_TITLES) -> DataFrame:
    """The ``k`` best-paid company locations with enough rows and an above-average mean."""
    kept = above_average_groups(
        df, ["company_location"], SALARY, min_count=min_count, count_name="row_count"
    ).select("company_location", round2("avg_salary").alias("avg_salary"), "row_count")
    return top_k(kept, [F.desc("avg_salary"), F.asc_nulls_first("company_location")], k)


def salary_level_percentile(df: DataFrame) -> DataFrame:
    """Every row with a salary and its percent rank within its level."""
    ranked = percent_rank_within(df.select("report_id", "received_at", LEVEL, SALARY), [LEVEL], SALARY)
    return ranked.select("report_id", "received_at", LEVEL, SALARY, "pct_rank")


def currency_salary_stats(df: DataFrame) -> DataFrame:
    """Per pay currency: rows, median dollar salary, paired rows and dollars per unit."""
    paired = F.col("salary").isNotNull() & (F.col("salary") > 0) & F.col(SALARY).isNotNull()
    base = df.groupBy("salary_currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(paired, 1)).alias("paired"),
        F.sum(F.when(paired, F.col(SALARY).cast("decimal(38,0)"))).alias("_usd"),
        F.sum(F.when(paired, F.col("salary").cast("decimal(38,0)"))).alias("_local"),
    )
    med = exact_quantiles(df, ["salary_currency"], SALARY, [0.5], ["median_usd"], count_name=None)
    out = attach(base, med, ["salary_currency"])
    ratio = F.when(F.col("paired") > 0, F.col("_usd").cast("double") / F.col("_local").cast("double"))
    return out.select("salary_currency", "rows", "median_usd", "paired", ratio.alias("usd_per_unit")).orderBy(
        "salary_currency"
    )


def salary_conversion_outliers(df: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rows whose dollar conversion is off by ``factor`` or more against their currency.

    A row's implied rate is salary_in_usd / salary; its currency's rate is the pooled
    sum(salary_in_usd) / sum(salary) over that currency's rows with both values and a
    positive salary. Rows with a ratio of implied to currency rate at least ``factor``
    or at most ``1 / factor`` are listed (both salaries positive), with that ratio.
    """
    paired = F.col("salary").isNotNull() & (F.col("salary") > 0) & F.col(SALARY).isNotNull()
    rates = df.where(paired).groupBy("salary_currency").agg(
        (
            F.sum(F.col(SALARY).cast("decimal(38,0)")).cast("double")
            / F.sum(F.col("salary").cast("decimal(38,0)")).cast("double")
        ).alias("_rate")
    )
    rows = df.where(paired & (F.col(SALARY) > 0)).select("report_id", "received_at", "salary_currency", "salary", SALARY)
    joined = attach_to_rows(rows, rates, ["salary_currency"])
    ratio = (F.col(SALARY).cast("double") / F.col("salary").cast("double")) / F.col("_rate")
    return (
        joined.withColumn("rate_ratio", ratio)
        .where((F.col("rate_ratio") >= factor) | (F.col("rate_ratio") <= 1.0 / factor))
        .select("report_id", "received_at", "salary_currency", "salary", SALARY, "rate_ratio")
    )


def remote_pay_premium(df: DataFrame) -> DataFrame:
    """Per level: exact lower medians of fully remote (100) and on-site (0) salaries and
    their ratio (remote over on-site; NULL when either side has no salary).

    One row per level with at least one non-NULL salary among those rows.
    """
    sides = df.where(F.col("remote_ratio").isin(0, 100))
    med = exact_quantiles(sides, [LEVEL, "remote_ratio"], SALARY, [0.5], ["median"], count_name="m")
    out = med.groupBy(LEVEL).agg(
        F.coalesce(F.max(F.when(F.col("remote_ratio") == 100, F.col("m"))), F.lit(0)).cast("long").alias("remote_n"),
        F.max(F.when(F.col("remote_ratio") == 100, F.col("median"))).alias("remote_median"),
        F.coalesce(F.max(F.when(F.col("remote_ratio") == 0, F.col("m"))), F.lit(0)).cast("long").alias("onsite_n"),
        F.max(F.when(F.col("remote_ratio") == 0, F.col("median"))).alias("onsite_median"),
    )
    ratio = F.col("remote_median").cast("double") / F.col("onsite_median").cast("double")
    return out.withColumn("ratio", F.when(F.col("onsite_median") != 0, ratio)).orderBy(F.asc_nulls_first(LEVEL))


def currency_rate_by_year(df: DataFrame) -> DataFrame:
    """Per currency and work year: rows with both salaries (local one positive) and the
    pooled dollar-per-unit rate sum(salary_in_usd) / sum(salary) over them."""
    paired = F.col("salary").isNotNull() & (F.col("salary") > 0) & F.col(SALARY).isNotNull()
    out = df.where(paired).groupBy("salary_currency", "work_year").agg(
        F.count(F.lit(1)).alias("paired"),
        (
            F.sum(F.col(SALARY).cast("decimal(38,0)")).cast("double")
            / F.sum(F.col("salary").cast("decimal(38,0)")).cast("double")
        ).alias("usd_per_unit"),
    )
    return out.orderBy("salary_currency", F.asc_nulls_first("work_year"))


def salary_zscore_outliers(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose salary is more than ``threshold`` sample deviations from their level's mean."""
    stats = df.groupBy(LEVEL).agg(F.avg(SALARY).alias("_mean"), F.stddev_samp(SALARY).alias("_sd"))
    rows = df.select("report_id", "received_at", LEVEL, SALARY)
    joined = attach_to_rows(rows.where(F.col(SALARY).isNotNull()), stats, [LEVEL])
    z = (F.col(SALARY) - F.col("_mean")) / F.col("_sd")
    return (
        joined.where(F.col(SALARY).isNotNull() & F.col("_sd").isNotNull() & (F.col("_sd") != 0))
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("report_id", "received_at", LEVEL, SALARY, "z")
    )


