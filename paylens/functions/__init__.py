"""Column expressions shared by the analyses."""

from paylens.functions.bands import SALARY_BAND_EDGES, SALARY_BAND_LABELS, band, salary_band
from paylens.functions.numeric import pct, round2
from paylens.functions.time import delay_hours, utc_date, utc_month

__all__ = [
    "SALARY_BAND_EDGES",
    "SALARY_BAND_LABELS",
    "band",
    "salary_band",
    "pct",
    "round2",
    "delay_hours",
    "utc_date",
    "utc_month",
]
