"""Set operations over DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append DataFrames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Append DataFrames by column name and drop duplicate rows."""
    return union_all(*dfs).distinct()


def symmetrize_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Both directions of each (a, b) pair, deduplicated; a self-pair appears once.

    Each row becomes two rows through ``inline`` of a two-element array, so
    there is no self-join; the ``distinct`` merges repeats and self-pairs.
    """
    both = F.array(
        F.struct(F.col(a).alias(a), F.col(b).alias(b)),
        F.struct(F.col(b).alias(a), F.col(a).alias(b)),
    )
    return df.select(F.inline(both)).where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct()
