"""Deduplication: distinct rows, one winning row per key, and the rows that need neither."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.session import stored

# Bits of the hashes by which repeated keys are looked for.
HASH_BITS = 40


def distinct_rows(df: DataFrame, cols: Sequence[str], first: str | None = None) -> DataFrame:
    """Distinct rows over ``cols``; nulls compare equal.

    With ``first`` (an order column), each distinct row keeps the smallest
    value of it, so later steps can still tell which copy came first.
    """
    if first is None:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.min(first).alias(first))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest.

    Implemented as one aggregate, ``min_by(struct(row), struct(order))``, so the
    input is shuffled once by key and reduced without a global sort.  Rows
    with a null key form their own group, as ``groupBy`` does.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), ranked).alias("_win"))
        .select(*keys, "_win.*")
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the largest ``order`` (a later row replaces an earlier one)."""
    rest = [c for c in df.columns if c not in keys]
    o = F.col(order) if isinstance(order, str) else order
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), o).alias("_win")).select(*keys, "_win.*")


def keep_most_complete(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """One row per key: the row with the most non-null values among ``cols``, kept whole.

    Ties go to the smallest ``order`` tuple (for example a file position);
    fields of different rows are never merged.
    """
    filled = F.lit(0)
    for c in cols:
        filled = filled + F.col(c).isNotNull().cast("int")
    scored = df.withColumn("_filled", filled)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return keep_first(scored, keys, [-F.col("_filled"), *order_cols]).drop("_filled")


def mark_repeats(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the flag ``name``: false only where no other row has the same ``keys``.

    Where few keys repeat, most rows need no deduplication, and so no shuffle,
    however often the table is used.  Only short hashes of the keys are
    shuffled to find this out; two keys that share a hash are flagged as well.
    """
    short = F.xxhash64(*keys).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    counted = df.groupBy(short.alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = stored(counted.where("_rows > 1").select("_repeated"), "repeated_hashes")
    return df.join(repeated, short == F.col("_repeated"), "left").withColumn(name, F.col("_repeated").isNotNull()).drop("_repeated")


def apply_to_repeats(df: DataFrame, flag: str, dedupe: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``dedupe`` to the rows that ``flag`` marks, or to all rows without such a column."""
    if flag not in df.columns:
        return dedupe(df)
    alone = df.where(~F.col(flag)).drop(flag)
    return alone.unionByName(dedupe(df.where(flag).drop(flag)))
