"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Number the rows of each group by ``order`` and keep the first ``k``.

    The filter sits directly above the window, so Spark plans a
    ``WindowGroupLimit`` that already drops rows beyond ``k`` before the
    shuffle.  ``order`` should end in a unique tie-breaker for a
    deterministic result.  With ``rank`` the position is kept in that column.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return out.withColumnRenamed("_rank", rank) if rank else out.drop("_rank")


def top_k_array(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    cols: Sequence[str],
    name: str,
) -> DataFrame:
    """The best ``k`` rows of each group as an ordered array of structs (at most ``k`` long)."""
    ranked = top_k_rows(df, keys, order, k, rank="_pos")
    item = F.struct(F.col("_pos"), F.struct(*cols).alias("v"))
    return ranked.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(item)), lambda x: x["v"]).alias(name)
    )
