"""Joining small per-group results back onto each other, with NULL as a group key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole survey rows, with their keys for sorting, take a few hundred bytes each.
ROWS_PER_TASK = 500_000


def attach(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``right`` onto ``left`` by ``keys``, treating NULL keys as equal.

    Both sides are per-group results (one row per key), so this is a key-to-key join.
    With no keys, both sides hold at most one row and are joined on a constant.
    """
    keys = list(keys)
    if not keys:
        left = left.withColumn("_one", F.lit(1))
        right = right.withColumn("_one", F.lit(1))
        keys = ["_one"]
        out = _null_safe_join(left, right, keys, how)
        return out.drop("_one")
    return _null_safe_join(left, right, keys, how)


def attach_to_rows(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-group values, one line per key, onto raw ``rows`` (NULL keys equal).

    A group may hold a large part of all rows. Adaptive execution sees that in the sizes of
    the shuffled partitions: it divides the rows of a large one over several tasks and gives
    each a copy of the group's one line. Groups of usual size are not copied.
    """
    return _null_safe_join(rows, groups, list(keys), how)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, on=cond, how=how)
    return out.drop(*[f"_r_{k}" for k in keys])


def dealt_by_key(rows: DataFrame, key: str, most: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` dealt out by ``key`` in as many partitions as leave each about ``most`` rows.

    Parts of files and the usual number of shuffle partitions are set without regard to what
    a task does with its rows, so what it sorts, counts or caches would grow with the table.
    A table that fits one partition is left as it is.
    """
    needed = -(-rows.count() // most)
    return rows.repartition(max(needed, rows.sparkSession.sparkContext.defaultParallelism), key) if needed > 1 else rows


def semi_join(df: DataFrame, keep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``keep``, NULL matching NULL."""
    k = keep.select(*keys)
    for name in keys:
        k = k.withColumnRenamed(name, f"_k_{name}")
    cond = [df[name].eqNullSafe(k[f"_k_{name}"]) for name in keys]
    return df.join(k, on=cond, how="left_semi")
