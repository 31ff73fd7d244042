"""Range banding: label a numeric column with upper-inclusive bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary bands in US dollars: upper-inclusive edges and the label of each band.
# Salaries above the last edge take the last label, and so do missing salaries.
SALARY_BAND_EDGES = (50000, 100000, 150000)
SALARY_BAND_LABELS = ("Entry Level", "Mid Level", "Senior Level", "Executive Level")


def band(
    value: Column | str,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Label ``value`` with ``labels[i]`` for the first ``edges[i]`` it does not exceed.

    Values above the last edge get ``labels[-1]``; a NULL value gets ``null_label``.
    The chain is one ``CASE WHEN`` expression, so it stays inside whole-stage codegen.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    if list(edges) != sorted(edges):
        raise ValueError("edges must ascend")
    col = F.col(value) if isinstance(value, str) else value
    expr = F.when(col.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(col <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def salary_band(value: Column | str = "salary_in_usd") -> Column:
    """The survey's four salary bands; a missing salary counts as the top band."""
    return band(value, SALARY_BAND_EDGES, SALARY_BAND_LABELS, null_label=SALARY_BAND_LABELS[-1])
