"""Join shapes used by the document and graph jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import stored


def lookup_nested(
    left: DataFrame,
    right: DataFrame,
    local: str,
    foreign: str,
    alias: str,
    cols: Sequence[str],
    order: str | None = None,
) -> DataFrame:
    """Attach every ``right`` row whose ``foreign`` equals ``left.local`` as an array ``alias``.

    The matches of each key are gathered once on the right side (one group per
    key, which is the nested array itself), then joined to ``left``; rows with
    no match get an empty array, never null.  With ``order`` the array is
    sorted by that column.  Null keys never match.
    """
    element = F.struct(*[F.col(c) for c in cols])
    if order:
        keyed = F.struct(F.col(order).alias("_order"), element.alias("_v"))
        nested = right.where(F.col(foreign).isNotNull()).groupBy(F.col(foreign).alias("_key")).agg(
            F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["_v"]).alias(alias)
        )
    else:
        nested = right.where(F.col(foreign).isNotNull()).groupBy(F.col(foreign).alias("_key")).agg(
            F.collect_list(element).alias(alias)
        )
    empty = F.array().cast(nested.schema[alias].dataType)
    joined = left.join(nested, left[local] == nested["_key"], "left").drop("_key")
    return joined.withColumn(alias, F.coalesce(F.col(alias), empty))


def join_hot_keys(
    many: DataFrame, few: DataFrame, key: str, most_rows: int = 1_000_000, matches: str | None = None
) -> DataFrame:
    """Inner join in which no task gets more than about ``most_rows`` of one key's rows of ``many``.

    Rows of a key that has more are dealt to parts by their other columns, and
    the rows of ``few`` with that key are copied to each part.  The list of
    such keys has at most one entry for every ``most_rows`` rows.  ``matches``
    names a column of ``many`` that holds how many rows of ``few`` a row meets;
    then the joined rows are limited instead, over all keys of a task, as a
    few small rows can meet very many.
    """
    rows = F.sum(matches) if matches else F.count(F.lit(1))
    sizes = many.groupBy(F.col(key).alias("_key")).agg(rows.alias("_rows")).where(F.col("_rows") > most_rows)
    hot = F.broadcast(sizes.select("_key", F.ceil(F.col("_rows") / most_rows).cast("int").alias("_parts")))
    others = [c for c in many.columns if c != key]
    dealt = many.join(hot, many[key] == hot["_key"], "left").withColumn(
        "_part", F.pmod(F.xxhash64(*others), F.coalesce("_parts", F.lit(1))).cast("int")
    )
    copied = few.join(hot, few[key] == hot["_key"], "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    )
    if matches:
        joined = many.agg(F.sum(matches)).first()[0] or 0
        dealt = dealt.repartition(joined // most_rows + 1, key, "_part")
    return dealt.drop("_key", "_parts").join(copied.drop("_key", "_parts"), [key, "_part"]).drop("_part")


def unknown_keys(df: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``column`` that are no ``key`` of ``known``, stored; null is left out.

    There are usually far fewer of them than known ones, so that they can be
    sent to the rows of ``df``, which then stay where they are.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return stored(values.join(known.select(F.col(key).alias(column)), column, "left_anti"), "unknown_keys")


def keep_known(df: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is a ``key`` of ``known``, as a semi join keeps them; null is not."""
    present = df.where(F.col(column).isNotNull())
    unknown = unknown_keys(df, column, known, key)
    return present if unknown.isEmpty() else present.join(unknown, column, "left_anti").select(*df.columns)
