"""Upserts expressed as joins: insert absent keys, update matched keys.

Both return a new DataFrame; callers write it to a new location rather
than over the table being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.dedup import keep_first


def absent_rows(target: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first incoming row, by ``order``, of each key that ``target`` lacks."""
    first = keep_first(incoming, list(keys), list(order)).select(*incoming.columns)
    return first.join(target.select(*keys), list(keys), "left_anti")


def merge_insert_absent(
    target: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """``MERGE ... ON CREATE``: stored rows stay; the first incoming row of each new key is added.

    ``order`` ranks incoming rows of one key (smallest first) and is kept in
    the output.  Merging the same input twice changes nothing.
    """
    if target is None:
        return keep_first(incoming, list(keys), list(order)).select(*incoming.columns)
    return target.unionByName(absent_rows(target, incoming, keys, order))


def update_matched(target: DataFrame, updates: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``MATCH ... SET``: matched rows take the update's values, nulls included.

    ``updates`` must hold at most one row per key.  Keys unknown to
    ``target`` are ignored, and unmatched target rows keep their values.
    """
    flagged = updates.select(
        *keys, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in cols]
    )
    joined = target.join(flagged, list(keys), "left")
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in cols
            else F.col(c)
            for c in target.columns
        ]
    )
