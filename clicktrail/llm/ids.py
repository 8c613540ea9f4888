"""Carry 64-bit ids through pandas exactly.

Where a column of whole numbers holds a null, pandas turns it into floating
point, which is exact only up to 2^53.  As text, ids and nulls both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_text(df: DataFrame, *names: str) -> DataFrame:
    """Write ids as text before rows go to Python."""
    return df.withColumns({n: F.col(n).cast("string") for n in names or ("doc_id",)})


def as_numbers(df: DataFrame, *names: str) -> DataFrame:
    """Ids as numbers again."""
    return df.withColumns({n: F.col(n).cast("long") for n in names or ("doc_id",)})
