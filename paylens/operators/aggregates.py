"""Grouped counts, shares, statistics and top-k selections.

All functions group with NULL as its own key and compare text as written. Sorts put
NULL first and order text by code point (Spark's binary string order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paylens.functions.numeric import pct, round2
from paylens.operators.keys import attach, semi_join
from paylens.operators.quantiles import exact_quantiles, exact_quantiles_from_counts, quantiles_with_stats, with_quantiles

SUMMARY_STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")


def frequencies(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Row count per group of ``keys`` (partial counts are combined before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-partition top-k and one merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k without gaps.

    ``row_number() <= k`` lets Spark cut each partition to ``k`` rows per group before
    the shuffle, so a group with many rows never reaches one task whole.
    """
    w = Window.partitionBy(*group_keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def share_of_group(
    df: DataFrame,
    count_col: str,
    group_keys: Sequence[str],
    name: str,
    places: int | None = 2,
) -> DataFrame:
    """Add ``count * 100 / (total count of the group)``; ``df`` is already aggregated."""
    total = F.sum(count_col).over(Window.partitionBy(*group_keys))
    return df.withColumn(name, pct(F.col(count_col), total, places))


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    n_name: str | None = "n",
    mean: bool = True,
    median: bool = True,
    extremes: bool = True,
    min_rows: int | None = None,
    quantile_method: str = "bucketed",
) -> DataFrame:
    """Per group: row count (NULL measures included), mean, exact median, min and max.

    Mean, median, min and max use the non-NULL values and are NULL when there are none.
    The median is the lower median (position ``ceil(m / 2)``). ``min_rows`` keeps only
    groups with at least that many rows. For an integral measure everything comes from
    one table of (group, value) counts, so the rows are read and shuffled once
    (:func:`paylens.operators.quantiles.quantiles_with_stats`); the mean is the exact sum
    divided by the count.
    """
    keys = list(keys)
    v = F.col(value)
    if median and quantile_method == "bucketed" and isinstance(df.schema[value].dataType, IntegralType):
        # One read of the rows: statistics and median from the same (group, value) counts.
        out = quantiles_with_stats(df, keys, value, [0.5], ["median"])
        if min_rows is not None:
            out = out.where(F.col("_n") >= min_rows)
        return out.select(*_stat_columns(keys, n_name, mean, median, extremes))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if mean:
        aggs.append(F.avg(v).alias("mean"))
    if extremes:
        aggs += [F.min(v).alias("min"), F.max(v).alias("max")]
    base = df.groupBy(*keys).agg(*aggs)
    source = df
    if min_rows is not None:
        base = base.where(F.col("_n") >= min_rows)
        source = semi_join(df, base.select(*keys), keys) if keys else df
    if median:
        base = with_quantiles(base, source, keys, value, [0.5], ["median"], method=quantile_method)
    return base.select(*_stat_columns(keys, n_name, mean, median, extremes))


def stats_from_counts(counts: DataFrame, key: str, value: str, count: str = "n", rows_name: str | None = None) -> DataFrame:
    """Per key: mean, lower median, min and max of ``value`` from (key, value, count) rows.

    ``rows_name`` adds the number of rows, those with a NULL value included.
    """
    present = counts.where(F.col(value).isNotNull())
    weight = F.when(F.col(value).isNotNull(), F.col(count))
    rows = [F.sum(count).alias(rows_name)] if rows_name else []
    stats = counts.groupBy(key).agg(
        *rows,
        (F.sum(F.col(value).cast("decimal(38,0)") * weight).cast("double") / F.sum(weight)).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    median = exact_quantiles_from_counts(present, [key], value, count, [0.5], ["median"], count_name=None)
    return attach(stats, median, [key]).select(key, *([rows_name] if rows_name else []), "mean", "median", "min", "max")


def _stat_columns(keys, n_name, mean, median, extremes) -> list:
    cols = [F.col(k) for k in keys]
    if n_name:
        cols.append(F.col("_n").alias(n_name))
    if mean:
        cols.append("mean")
    if median:
        cols.append("median")
    if extremes:
        cols += ["min", "max"]
    return cols


def describe(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    *,
    quantile_method: str = "bucketed",
) -> DataFrame:
    """Per group (or overall): count, mean, sample stddev, min, exact quartiles, max.

    All statistics use the non-NULL values; ``stddev`` is NULL for fewer than two.
    Returns one wide row per group with columns count, mean, stddev, min, q25, q50, q75, max.
    For an integral measure everything comes from one table of (group, value) counts, so
    the rows are read once.
    """
    keys = list(keys)
    names = ["count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]
    if quantile_method == "bucketed" and isinstance(df.schema[value].dataType, IntegralType):
        out = quantiles_with_stats(df, keys, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
        return out.withColumn("count", F.coalesce("_m", F.lit(0)).cast("long")).select(*keys, *names)
    v = F.col(value)
    base = df.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    q = exact_quantiles(
        df, keys, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], count_name=None, method=quantile_method
    )
    out = attach(base, q, keys)
    return out.select(*keys, *names)


def describe_long(df: DataFrame, value: str, *, quantile_method: str = "bucketed") -> DataFrame:
    """The overall description as eight ``(statistic, value double)`` rows, in order."""
    wide = describe(df, value, quantile_method=quantile_method)
    names = ["count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(label).alias("statistic"), F.col(c).cast("double").alias("value"))
            for i, (label, c) in enumerate(zip(SUMMARY_STATISTICS, names))
        ]
    )
    # Exactly eight rows: sorting them in one partition avoids a global sort's sampling job.
    return wide.select(F.inline(pairs)).coalesce(1).sortWithinPartitions("ord").select("statistic", "value")


def band_distribution(
    df: DataFrame,
    group_keys: Sequence[str],
    value: str,
    band: Column,
    *,
    band_name: str = "salary_range",
    share_name: str = "pct_of_level",
    stddev: bool = True,
) -> DataFrame:
    """Rows per (group, band) with rounded mean, rounded sample deviation and share.

    ``count`` includes rows whose measure is NULL; mean and deviation use non-NULL
    values. The share is the band's rows over the group's rows, times 100, rounded.
    """
    v = F.col(value)
    aggs = [F.count(F.lit(1)).alias("count"), round2(F.avg(v)).alias("avg_salary")]
    if stddev:
        aggs.append(round2(F.stddev_samp(v)).alias("salary_stddev"))
    out = df.withColumn(band_name, band).groupBy(*group_keys, band_name).agg(*aggs)
    return share_of_group(out, "count", group_keys, share_name)


def above_average_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    min_count: int = 5,
    count_name: str = "job_count",
    mean_name: str = "avg_salary",
    threshold_mean: Column | None = None,
) -> DataFrame:
    """Groups with at least ``min_count`` rows whose mean is strictly above a threshold.

    The row count includes NULL measures; the group mean skips them. The threshold
    defaults to the mean of all non-NULL values of ``df``, which follows from the groups'
    sums, so the rows are read once. A group whose mean is NULL never qualifies.
    Adds ``threshold_mean`` as a column for the caller to keep or drop.
    """
    groups = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.sum(value).alias("_sum"), F.count(value).alias("_values")
    )
    if threshold_mean is None:
        threshold_mean = groups.where(F.col(count_name) > 0).agg(F.try_divide(F.sum("_sum"), F.sum("_values"))).scalar()
    ref = threshold_mean
    return (
        groups.withColumn(mean_name, F.try_divide("_sum", "_values"))
        .select(*keys, mean_name, count_name)
        .where((F.col(count_name) >= min_count) & (F.col(mean_name) > ref))
        .withColumn("threshold_mean", ref)
    )


def group_means_above_parent(
    df: DataFrame,
    parent_keys: Sequence[str],
    child_keys: Sequence[str],
    value: str,
    *,
    min_count: int = 5,
    count_name: str = "job_count",
    mean_name: str = "mean",
) -> DataFrame:
    """Child groups with enough rows whose mean is strictly above their parent's mean.

    Parent means are computed once per parent and joined by key (NULL-safe), so the
    comparison never needs the parent's rows in one place.
    """
    v = F.col(value)
    parent = df.groupBy(*parent_keys).agg(F.avg(v).alias("_parent_mean"))
    child = df.groupBy(*parent_keys, *child_keys).agg(
        F.avg(v).alias(mean_name), F.count(F.lit(1)).alias(count_name)
    ).where(F.col(count_name) >= min_count)
    joined = attach(child, parent, parent_keys, how="inner")
    return joined.where(F.col(mean_name) > F.col("_parent_mean")).drop("_parent_mean")
