"""Text renderings that Spark's built-in casts do not provide."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _shortest(text: str) -> str:
    value = float(text)
    return repr(value)


@F.pandas_udf(StringType())
def shortest_double_text(texts: pd.Series) -> pd.Series:
    """Re-render decimal text of doubles as the shortest text that reads back the same."""
    return texts.map(_shortest, na_action="ignore")
