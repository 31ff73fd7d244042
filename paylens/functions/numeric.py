"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero (``ROUND``, not banker's)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double"), places)


def pct(part: Column | str, whole: Column | str, places: int | None = 2) -> Column:
    """``part * 100 / whole`` as a double, rounded to ``places`` (None keeps it unrounded)."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    share = p.cast("double") * F.lit(100.0) / w.cast("double")
    return share if places is None else F.round(share, places)
