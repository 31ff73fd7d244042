"""Exact and approximate quantiles per group.

``exact_quantiles`` returns, for each probability ``p``, the lower discrete quantile: the
value at 1-based position ``ceil(p * m)`` among the group's ``m`` non-NULL values in
ascending order (SQL ``percentile_disc``).

It is built to stay bounded when one group holds a large share of all rows:

1. count rows per (group, value) with map-side partial aggregation; the shuffle is keyed
   by group *and* value, so a hot group spreads over all reducers;
2. fold those counts into a histogram of value buckets (``value >> bucket_bits``) per group
   and locate, with a running sum, the bucket holding each target rank;
3. rank only the distinct values inside that bucket.

Window partitions therefore hold at most the number of occupied buckets (step 2) or
``2 ** bucket_bits`` distinct values (step 3), never the group's rows. The measure must
be integral. ``method="percentile_disc"`` uses Spark's built-in aggregate instead, whose
per-group state grows with the group's distinct values; it is faster on small data.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paylens.operators.keys import attach

DEFAULT_BUCKET_BITS = 16
# Relative rank error of the approximate quantile sketch (1 / accuracy).
DEFAULT_ACCURACY = 20_000


def _names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is None:
        return [f"q{int(round(p * 100)):02d}" for p in probs]
    if len(names) != len(probs):
        raise ValueError("one name per probability")
    return list(names)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    *,
    count_name: str | None = "m",
    method: str = "bucketed",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Per group of ``keys``: ``m`` (non-NULL count) and one column per probability.

    Groups whose values are all NULL do not appear; join onto a group list with
    :func:`paylens.operators.keys.attach` to keep them with NULL quantiles.
    Result columns have the measure's type.
    """
    keys = list(keys)
    names = _names(probs, names)
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability out of range: {p}")
    vtype = df.schema[value].dataType
    if method == "percentile_disc":
        return _percentile_disc(df, keys, value, probs, names, count_name, vtype)
    if method != "bucketed":
        raise ValueError(f"unknown method {method!r}")
    if not isinstance(vtype, IntegralType):
        raise TypeError("bucketed exact quantiles need an integral measure; use method='percentile_disc'")

    v = F.col(value).cast("long")
    counts = (
        df.select(*keys, v.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return _quantiles_from_counts(counts, keys, probs, names, count_name, vtype, bucket_bits)


def exact_quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    *,
    count_name: str | None = "m",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """:func:`exact_quantiles` over pre-counted rows (keys, value, multiplicity)."""
    keys = list(keys)
    names = _names(probs, names)
    vtype = counts.schema[value].dataType
    if not isinstance(vtype, IntegralType):
        raise TypeError("bucketed exact quantiles need an integral measure")
    c = counts.select(*keys, F.col(value).cast("long").alias("_v"), F.col(count).cast("long").alias("_c")).where(
        F.col("_v").isNotNull() & (F.col("_c") > 0)
    )
    return _quantiles_from_counts(c, keys, probs, names, count_name, vtype, bucket_bits)


def exact_order_statistics(
    df: DataFrame, keys: Sequence[str], value: str, ranks: dict[str, str], *, count_name: str = "m", bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Per group: the non-NULL count and the values at given positions in ascending order.

    ``ranks`` names each result column with the SQL expression of its position (from 1 to
    the count), in which ``_m`` is the count. Works like :func:`exact_quantiles`.
    """
    keys = list(keys)
    counts = df.select(*keys, F.col(value).cast("long").alias("_v")).where("_v is not null").groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    vtype = df.schema[value].dataType
    return _at_ranks_from_counts(counts, keys, list(ranks.values()), list(ranks), count_name, vtype, bucket_bits)


def _quantiles_from_counts(counts, keys, probs, names, count_name, vtype, bucket_bits) -> DataFrame:
    return _at_ranks_from_counts(counts, keys, _ranks(probs), names, count_name, vtype, bucket_bits)


def _ranks(probs: Sequence[float]) -> list[str]:
    return [f"greatest(ceil({Decimal(repr(float(p))):f}BD * _m), 1)" for p in probs]


def _at_ranks_from_counts(counts, keys, ranks, names, count_name, vtype, bucket_bits) -> DataFrame:
    # The explicit NOT NULL on the bucket makes both uses of ``counts`` below identical
    # (the join would otherwise infer it on one side only), so Spark computes the counts
    # once and reuses that shuffle.
    counts = counts.withColumn("_b", F.shiftright("_v", bucket_bits)).where(F.col("_b").isNotNull())
    hist = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bm")).selectExpr(
        "*", f"sum(_bm) {_over(keys, order='_b')} AS _hi", f"sum(_bm) {_over(keys)} AS _m"
    )
    out = _values_at_ranks(counts, hist, keys, ranks, names, vtype, ["_m"])
    return out.withColumnRenamed("_m", count_name) if count_name else out.drop("_m")


def _over(keys: Sequence[str], order: str | None = None) -> str:
    """A window per group of ``keys``; with ``order``, from its first row to the current."""
    quoted = ", ".join("`" + k.replace("`", "``") + "`" for k in keys)
    part = f"PARTITION BY {quoted}" if keys else ""
    return f"OVER ({part} ORDER BY {order} ROWS UNBOUNDED PRECEDING)" if order else f"OVER ({part})"


def _values_at_ranks(counts, hist, keys, ranks, names, vtype, carried) -> DataFrame:
    """One row per group: its columns ``carried`` and the value at each of the ``ranks``.

    ``counts`` has a row per group and value (_v, _c, bucket _b). ``hist`` has a row per
    group and bucket: _bm values, _hi of them up to the bucket's end, _m in the group, and
    ``carried``, which are equal within a group. Only buckets that hold a wanted rank are
    joined with their values, or the only bucket of a group without values.
    """
    wanted = " OR ".join(["_m = 0", *(f"(_hi - _bm < {r} AND {r} <= _hi)" for r in ranks)])
    places = hist.where(wanted).select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], F.col("_b").alias("_tb"), F.expr("_hi - _bm AS _before"), *carried
    )
    cond = [counts[k].eqNullSafe(places[f"_t_{k}"]) for k in keys] + [counts["_b"] == places["_tb"]]
    within = counts.join(places, on=cond, how="inner").select(*keys, "_b", "_v", "_c", "_before", *carried)
    if keys:
        # One exchange by group serves both the running sum and the final aggregation.
        # Per group it carries at most len(ranks) * 2**bucket_bits distinct values.
        within = within.repartition(*keys)
    reached = within.selectExpr("*", f"_before + sum(_c) {_over([*keys, '_b'], order='_v')} AS _to")
    return reached.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in carried],
        *[
            F.expr(f"max(IF(_to - _c < {r} AND {r} <= _to, _v, NULL))").cast(vtype).alias(n)
            for r, n in zip(ranks, names, strict=True)
        ],
    )


def _percentile_disc(df, keys, value, probs, names, count_name, vtype) -> DataFrame:
    v = F.col(value)
    aggs = [F.count(v).alias("_m")] + [
        F.percentile_disc(F.lit(float(p))).within_group(v).cast(vtype).alias(n)
        if hasattr(F, "percentile_disc")
        else F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `{value}`)").cast(vtype).alias(n)
        for p, n in zip(probs, names)
    ]
    out = df.where(v.isNotNull()).groupBy(*keys).agg(*aggs)
    return out.withColumnRenamed("_m", count_name) if count_name else out.drop("_m")


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    *,
    accuracy: int = DEFAULT_ACCURACY,
    count_name: str | None = "n",
) -> DataFrame:
    """Per group: exact non-NULL count and approximate quantiles from Spark's sketch.

    Each returned value is an input value whose rank is within ``m / accuracy`` of the
    exact rank. The sketch is merged map-side, so a hot group costs one bounded sketch
    per task. Every group appears; quantiles are NULL for a group without values.
    """
    keys = list(keys)
    names = _names(probs, names)
    vtype = df.schema[value].dataType
    sketch = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    aggs = [F.count(F.col(value)).alias("_n"), sketch.alias("_qs")]
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    cols += [F.col("_qs")[i].cast(vtype).alias(n) for i, n in enumerate(names)]
    return out.select(*cols)


def with_quantiles(
    groups: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    **kwargs,
) -> DataFrame:
    """Attach exact quantiles of ``df`` to a per-group result ``groups`` (NULL where none)."""
    q = exact_quantiles(df, keys, value, probs, names, count_name=None, **kwargs)
    return attach(groups, q, keys)


# Bucket of NULL values: below every real bucket (a 64-bit value shifted right by 16 or
# more bits is at least -2**47).
_NULL_BUCKET = -(2**62)


def quantiles_with_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    *,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Per group: rows (NULL values included), mean, min, max and exact quantiles.

    One table of (group, value) counts, NULL values included, feeds everything: the
    bucket histogram also carries each bucket's exact sum and extremes, so the group's
    statistics come from the same window that locates the quantile buckets, and the raw
    rows are read and shuffled once. Every group appears; statistics are NULL for a
    group without values. Columns: keys, _n, _m, mean, stddev (sample), min, max, then
    one per name. The deviation adds up the spread within each bucket, measured from the
    bucket's start, and that of the buckets' means around the group's, so large values lose
    no digits.
    """
    keys = list(keys)
    names = _names(probs, names)
    vtype = df.schema[value].dataType
    if not isinstance(vtype, IntegralType):
        raise TypeError("bucketed exact quantiles need an integral measure")
    if bucket_bits < 16:
        raise ValueError("bucket_bits must be at least 16 to keep the NULL bucket apart")
    # _b is never NULL, so the join needs no filter on it. A filter would be copied onto one
    # use of the counts only, and they would be computed twice.
    counts = (
        df.select(*keys, F.col(value).cast("long").alias("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .selectExpr("*", f"coalesce(shiftright(_v, {bucket_bits}), {_NULL_BUCKET}L) AS _b")
    )
    offset = f"CAST(_v - shiftleft(_b, {bucket_bits}) AS double)"
    hist = counts.groupBy(*keys, "_b").agg(
        F.expr("sum(_c) AS _bc"),
        F.expr("sum(IF(_v IS NULL, 0, _c)) AS _bm"),
        F.expr("sum(CAST(_v AS decimal(38,0)) * _c) AS _bs"),
        F.expr(f"sum({offset} * _c) AS _d1"),
        F.expr(f"sum({offset} * {offset} * _c) AS _d2"),
        F.expr("min(_v) AS _blo"),
        F.expr("max(_v) AS _bhi"),
    )
    group = _over(keys)
    hist = hist.selectExpr(
        "*",
        f"sum(_bm) {_over(keys, order='_b')} AS _hi",
        f"sum(_bm) {group} AS _m",
        f"sum(_bc) {group} AS _n",
        f"sum(_bs) {group} AS _s",
        f"min(_blo) {group} AS _lo",
        f"max(_bhi) {group} AS _top",
    )
    within = "_d2 - _d1 * _d1 / _bm"
    between = f"_bm * pow(CAST(shiftleft(_b, {bucket_bits}) AS double) - CAST(_s AS double) / _m + _d1 / _bm, 2)"
    hist = hist.selectExpr("*", f"sum(IF(_bm > 0, {within} + {between}, NULL)) {group} AS _dev")
    out = _values_at_ranks(counts, hist, keys, _ranks(probs), names, vtype, ["_n", "_m", "_s", "_dev", "_lo", "_top"])
    return out.select(
        *keys,
        "_n",
        "_m",
        F.expr("IF(_m > 0, CAST(_s AS double) / _m, NULL) AS mean"),
        F.expr("IF(_m >= 2, sqrt(_dev / (_m - 1)), NULL) AS stddev"),
        F.col("_lo").cast(vtype).alias("min"),
        F.col("_top").cast(vtype).alias("max"),
        *names,
    )
