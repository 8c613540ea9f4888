"""Places in an order over a whole table, without bringing the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.session import stored

# Spark's row ids hold the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows by ``order``: 0, 1, 2 ...

    Rows are dealt to tasks by ranges of the order and sorted there; a row's
    number is its place in its range plus the rows of all ranges before.  End
    ``order`` with a column that tells rows apart, so that a value that many
    rows share can be split between ranges; otherwise ties are numbered in any
    way.  ``df`` is read twice, once to find the ranges.  Only the sizes of the
    ranges, one row for each task, meet in one task and are broadcast.
    """
    ranged = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        "positions",
    )
    part = F.shiftright("_at", PLACE_BITS)
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + place)
        .drop("_at", "_part", "_start")
    )


def running_totals(df: DataFrame, order: list[str], amount: str, name: str = "before") -> DataFrame:
    """Add the sum of ``amount`` over all rows that come before a row by ``order``, nulls first.

    Works like ``with_positions``: ranges of the order are summed up by
    themselves, and each starts from the total of all ranges before it.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "running_totals")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_part")
        .agg(F.sum(amount).alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_part", "_start")
    )


def rows_below(df: DataFrame, value: str, name: str = "below") -> DataFrame:
    """For every distinct ``value``, how many rows have a lower one; null is the lowest.

    Returns ``value``, ``rows`` (that hold it) and ``name``.  Rows are counted
    for each value before anything is ordered, so a value that many rows share
    is one row by then.
    """
    return running_totals(df.groupBy(value).agg(F.count(F.lit(1)).alias("rows")), [value], "rows", name)
