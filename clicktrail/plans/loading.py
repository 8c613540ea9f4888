"""Load the normalised tables into a lasting namespace in which keys and references hold.

Databases refuse a row that lacks a required value, names a parent that is not
there, or repeats a key.  Here every table is first sorted into rows to load
and rows to refuse, parents before children, so that refusing a parent refuses
its children too.  Only then is anything appended.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.dedup import mark_repeats
from clicktrail.operators.joins import unknown_keys
from clicktrail.plans.audits import FOREIGN_KEYS, REQUIRED, UNIQUE_KEYS
from clicktrail.plans.pipelines import PARENTS_FIRST, LoadRefused
from clicktrail.session import stored
from clicktrail.sources.raw import ORDER

# Product ids repeat between categories; the product's own key is its composite id.
KEYS = {table: columns for table, columns in UNIQUE_KEYS if columns != ["product_id"]}
REASONS = ["null", "orphan", "repeated"]


def open_namespace(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str, location: str) -> None:
    """Create the namespace and its tables where they are absent.

    Each table lives in its own folder below ``location``.  Rows that an
    earlier session left there belong to it, even if the session's catalogue
    is new.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name, df in tables.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.drop(ORDER).schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({columns}) USING parquet "
            f"OPTIONS (compression 'zstd') LOCATION '{location}/{name}'"
        )


def with_reasons(name: str, rows: DataFrame, parents: Mapping[str, DataFrame], present: DataFrame) -> DataFrame:
    """Add ``reason``: why a row is refused, or null if it is to be loaded.

    ``parents`` holds the keys that references may name and ``present`` the
    rows that the table has already.  Of rows that share a key, the first by
    position is loaded.  Only the keys that break a rule are sent to the rows.
    """
    missing = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in REQUIRED[name]))
    if name in KEYS and ORDER not in rows.columns:
        rows = stored(rows.withColumn(ORDER, F.monotonically_increasing_id()), f"numbered_{name}")
    checked = rows.withColumn("reason", F.when(missing, "null"))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == name:
            orphans = unknown_keys(rows, column, parents[parent], parent_column).withColumnRenamed(column, "_orphan")
            checked = checked.join(orphans, F.col(column) == F.col("_orphan"), "left").withColumn(
                "reason", F.coalesce("reason", F.when(F.col("_orphan").isNotNull(), "orphan"))
            ).drop("_orphan")
    if name not in KEYS:
        return checked
    again = stored(repeated_positions(checked.where("reason IS NULL"), KEYS[name], present), f"repeated_{name}")
    return checked.join(again, F.col(ORDER) == F.col("_again"), "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_again").isNotNull(), "repeated"))
    ).drop("_again")


def repeated_positions(rows: DataFrame, key: list[str], present: DataFrame) -> DataFrame:
    """Positions, as ``_again``, of rows whose key ``present`` or an earlier row has.

    Positions tell rows apart, so the rows of a key are never gathered.
    """
    keyed = rows.select(*key, ORDER)
    # Stored, as the optimiser would else look for the first rows among all rows.
    shared = stored(mark_repeats(keyed, key, "_shared").where("_shared").drop("_shared"), "shared_keys")
    first = shared.groupBy(*key).agg(F.min(ORDER).alias(ORDER)).select(ORDER)
    again = shared.select(ORDER).join(first, ORDER, "left_anti")
    if not present.isEmpty():
        again = again.union(keyed.join(present.select(*key), key, "left_semi").select(ORDER)).distinct()
    return again.withColumnRenamed(ORDER, "_again")


def load_constrained_tables(
    tables: Mapping[str, DataFrame], namespace: str, location: str, quarantine: str, strict: bool = False
) -> DataFrame:
    """Append the rows of ten tables that break no constraint, and set the others aside.

    A table in which rows can share a key carries ``src_ord``, a number that is
    unique in the table and grows with the place where a row was first seen;
    without it any of them is loaded.  Refused rows go
    to ``<quarantine>/<table>``, with their ``reason``: ``null`` (a required
    value is missing), ``orphan`` (a reference names no loaded row) or
    ``repeated`` (the key is loaded already); the first that applies counts.
    With ``strict`` any refused row stops the load before anything is appended.

    Keys loaded before stay as they are, so loading the same input again adds
    only events, which have no key, and a load that was cut off can be
    repeated.  Returns ``table_name``, ``rows_loaded``, ``null_rows``,
    ``orphan_rows`` and ``repeated_rows``.
    """
    spark = next(iter(tables.values())).sparkSession
    open_namespace(spark, tables, namespace, location)
    sorted_out, parents, counts = {}, {}, []
    for name in PARENTS_FIRST:
        present = spark.table(f"{namespace}.{name}")
        rows = stored(with_reasons(name, tables[name], parents, present), f"sorted_{name}")
        sorted_out[name] = rows
        parents[name] = rows.where("reason IS NULL").drop("reason", ORDER).unionByName(present)
        found = {r["reason"]: r["count"] for r in rows.groupBy("reason").count().collect()}
        counts.append((name, *[found.get(reason, 0) for reason in (None, *REASONS)]))
    refused = {name: sum(numbers[1:]) for name, *numbers in counts if sum(numbers[1:])}
    if strict and refused:
        raise LoadRefused(f"load refused, rows that break a constraint: {refused}")
    for name, rows in sorted_out.items():
        rows.where("reason IS NOT NULL").drop(ORDER).write.mode("append").parquet(f"{quarantine}/{name}")
        rows.where("reason IS NULL").drop("reason", ORDER).write.insertInto(f"{namespace}.{name}")
    return spark.createDataFrame(
        counts, "table_name string, rows_loaded long, null_rows long, orphan_rows long, repeated_rows long"
    )
