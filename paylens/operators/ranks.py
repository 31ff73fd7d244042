"""Rank of every value within its group, without sorting a group's rows in one task.

``lower_counts`` returns, per (group, distinct value), how many of the group's values are
strictly lower and the group's total. Like :mod:`paylens.operators.quantiles` it works on
(group, value) counts and splits the value range into buckets, so the running sums are
taken over bucket totals and over the distinct values of one bucket, both bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paylens.operators.keys import attach, attach_to_rows
from paylens.operators.quantiles import DEFAULT_BUCKET_BITS


def lower_counts(
    df: DataFrame, keys: Sequence[str], value: str, *, bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Per (keys, value): ``_lower`` (values of the group strictly below) and ``_m``."""
    keys = list(keys)
    if not isinstance(df.schema[value].dataType, IntegralType):
        raise TypeError("lower_counts needs an integral measure")
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", F.shiftright(F.col(value).cast("long"), bucket_bits))
    )
    hist = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_before", F.coalesce(F.sum("_bc").over(running), F.lit(0))).withColumn(
        "_m", F.sum("_bc").over(Window.partitionBy(*keys))
    )
    inside = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_below_in_bucket", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    joined = attach(counts, hist.select(*keys, "_b", "_before", "_m"), keys + ["_b"], how="inner")
    return joined.select(
        *keys, value, (F.col("_before") + F.col("_below_in_bucket")).alias("_lower"), "_m"
    )


def percent_rank_within(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "pct_rank", **kwargs
) -> DataFrame:
    """Every row with a non-NULL ``value`` plus its percent rank within its group.

    rank = 1 + (group values strictly lower); percent rank = (rank - 1) / (m - 1), or 0
    when the group has one value. Equal values share a rank, as in SQL ``percent_rank``.
    """
    ranks = lower_counts(df, keys, value, **kwargs)
    pr = F.when(F.col("_m") <= 1, F.lit(0.0)).otherwise(
        F.col("_lower").cast("double") / (F.col("_m") - 1).cast("double")
    )
    ranks = ranks.select(*keys, value, pr.alias(name))
    rows = df.where(F.col(value).isNotNull())
    return attach_to_rows(rows, ranks, [*keys, value])
