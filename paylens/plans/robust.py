"""Iterative robust statistics: sigma-clipped means and one-dimensional k-means.

Both work on (group, value, count) tables: rows are first reduced to their distinct
values with map-side partial aggregation, and the reduced table is written to the shared
checkpoint folder so that each round re-reads it instead of the raw rows. The loop runs
on the driver over rounds; every round is one distributed aggregation whose result is
a handful of numbers per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.keys import attach



def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, _c): non-NULL values with their multiplicity, cut from the lineage."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return counts.checkpoint(eager=True)


def _moment_columns(n, s1, s2):
    """(mean, sample sd) from n and exact sums of values and squares (as decimals)."""
    mean = s1.cast("double") / n.cast("double")
    var = (s2.cast("double") - s1.cast("double") * s1.cast("double") / n.cast("double")) / (n - 1).cast("double")
    sd = F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
    return F.when(n > 0, mean), sd


def sigma_clipped_stats(
    df: DataFrame, keys: Sequence[str], value: str, *, k: float = 3.0
) -> DataFrame:
    """Per group: repeatedly drop values more than ``k`` sample deviations from the mean.

    Each round takes the mean and deviation of the kept values and drops every kept
    value with ``|v - mean| > k * sd``; a group stops after a round that drops nothing or
    when fewer than two values remain. Kept values always form an interval, so a group's
    state is its current bounds with the count, mean and deviation of the kept values.
    Each round is one aggregation over the (group, value) counts joined to that state:
    it counts the values dropped by this round and, in the same pass, sums the survivors
    (exactly, as decimals) for the next round's mean and deviation.
    Returns keys, kept, dropped, mean, stddev, rounds.
    """
    keys = list(keys)
    raw = F.col(value)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).checkpoint(eager=True)
    present = raw.isNotNull()
    wide = raw.cast("decimal(38,0)")
    first = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(present, F.col("_c"))), F.lit(0)).alias("_n"),
        F.sum(F.when(present, wide * F.col("_c"))).alias("_s1"),
        F.sum(F.when(present, wide * wide * F.col("_c"))).alias("_s2"),
    )
    mean, sd = _moment_columns(F.col("_n"), F.col("_s1"), F.col("_s2"))
    vtype = df.schema[value].dataType
    state = first.select(
        *keys,
        F.col("_n").alias("_total"),
        "_n",
        mean.alias("_mean"),
        sd.alias("_sd"),
        F.lit(None).cast(vtype).alias("_lo"),
        F.lit(None).cast(vtype).alias("_hi"),
        (F.col("_n") > 0).alias("_active"),
        F.lit(0).alias("_rounds"),
    ).checkpoint(eager=True)
    values = counts.where(present)
    v = raw.cast("double")
    while True:
        if state.where("_active").limit(1).count() == 0:
            break
        live = state.where(F.col("_active") & (F.col("_n") >= 2)).select(*keys, "_mean", "_sd", "_lo", "_hi")
        inside = (F.col("_lo").isNull() | (raw >= F.col("_lo"))) & (F.col("_hi").isNull() | (raw <= F.col("_hi")))
        kept = attach(values, live, keys, how="inner").where(inside)
        drop = F.abs(v - F.col("_mean")) > F.lit(k) * F.col("_sd")
        stay = ~drop
        step = kept.groupBy(*keys).agg(
            F.sum(F.when(drop, F.col("_c")).otherwise(0)).alias("_dropped"),
            F.coalesce(F.sum(F.when(stay, F.col("_c"))), F.lit(0)).alias("_n2"),
            F.sum(F.when(stay, wide * F.col("_c"))).alias("_s1"),
            F.sum(F.when(stay, wide * wide * F.col("_c"))).alias("_s2"),
            F.min(F.when(stay, raw)).alias("_lo2"),
            F.max(F.when(stay, raw)).alias("_hi2"),
        )
        new_mean, new_sd = _moment_columns(F.col("_n2"), F.col("_s1"), F.col("_s2"))
        step = step.select(*keys, "_dropped", "_n2", new_mean.alias("_mean2"), new_sd.alias("_sd2"), "_lo2", "_hi2")
        joined = attach(state, step, keys, how="left")
        moved = F.col("_active") & (F.coalesce(F.col("_dropped"), F.lit(0)) > 0)
        ran = F.col("_active")
        state = joined.select(
            *keys,
            "_total",
            F.when(moved, F.col("_n2")).otherwise(F.col("_n")).alias("_n"),
            F.when(moved, F.col("_mean2")).otherwise(F.col("_mean")).alias("_mean"),
            F.when(moved, F.col("_sd2")).otherwise(F.col("_sd")).alias("_sd"),
            F.when(moved, F.col("_lo2")).otherwise(F.col("_lo")).alias("_lo"),
            F.when(moved, F.col("_hi2")).otherwise(F.col("_hi")).alias("_hi"),
            (moved & (F.col("_n2") >= 2)).alias("_active"),
            (F.col("_rounds") + F.when(ran, 1).otherwise(0)).alias("_rounds"),
        ).checkpoint(eager=True)
    return state.select(
        *keys,
        F.col("_n").cast("long").alias("kept"),
        (F.col("_total") - F.col("_n")).cast("long").alias("dropped"),
        F.col("_mean").alias("mean"),
        F.col("_sd").alias("stddev"),
        F.col("_rounds").cast("int").alias("rounds"),
    ).orderBy(*[F.asc_nulls_first(c) for c in keys])


def _nearest(v, centres: Sequence[float]):
    """Index (1-based) of the nearest centre; ties go to the lower index."""
    best_i = F.lit(1)
    best_d = F.abs(v - F.lit(float(centres[0])))
    for i, c in enumerate(centres[1:], start=2):
        d = F.abs(v - F.lit(float(c)))
        best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
        best_d = F.least(d, best_d)
    return best_i


def kmeans_1d(
    df: DataFrame, value: str, start: Sequence[float]
) -> DataFrame:
    """One-dimensional k-means from fixed start centres, run until no assignment changes.

    Each round assigns every value to its nearest centre (ties to the lower-numbered
    cluster) and moves each non-empty cluster's centre to the mean of its values. The
    driver keeps only the ``k`` centres. Returns cluster, centre, count, min, max.
    """
    counts = value_counts(df, [], value)
    v = F.col(value).cast("double")
    centres = [float(c) for c in start]
    previous: list[float] | None = None
    rows = None
    while True:
        assign = _nearest(v, centres)
        changed = F.lit(0) if previous is None else F.when(assign != _nearest(v, previous), F.col("_c")).otherwise(0)
        rows = (
            counts.groupBy(assign.alias("cluster"))
            .agg(
                F.sum("_c").alias("count"),
                F.sum(F.col(value).cast("decimal(38,0)") * F.col("_c")).alias("_sum"),
                F.min(value).alias("min"),
                F.max(value).alias("max"),
                F.sum(changed).alias("_changed"),
            )
            .collect()
        )
        moved = sum(r["_changed"] for r in rows)
        means = {r["cluster"]: float(r["_sum"]) / r["count"] for r in rows}
        new_centres = [means.get(i + 1, c) for i, c in enumerate(centres)]
        if previous is not None and moved == 0:
            centres = new_centres
            break
        previous, centres = centres, new_centres
    spark = df.sparkSession
    by_cluster = {r["cluster"]: r for r in rows}
    result = [
        (
            i + 1,
            centres[i],
            int(by_cluster[i + 1]["count"]) if i + 1 in by_cluster else 0,
            by_cluster[i + 1]["min"] if i + 1 in by_cluster else None,
            by_cluster[i + 1]["max"] if i + 1 in by_cluster else None,
        )
        for i in range(len(centres))
    ]
    vtype = df.schema[value].dataType.simpleString()
    return spark.createDataFrame(result, f"cluster int, centre double, count bigint, min {vtype}, max {vtype}")
