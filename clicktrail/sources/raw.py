"""Read the raw input tables with declared schemas and their file order.

Several cleaning rules depend on file order ("the earliest row wins").  Each
raw table therefore gets ``src_ord``, a number that grows with the row's
position in the table: files in path order, then rows within each file.  It
comes from the list of files and Parquet's row index, so no row is read twice.
Exports that need the exact position of every row ask for ``dense`` numbers,
which takes a count of the rows of each file first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clicktrail.schemas import RAW_SCHEMAS

ORDER = "src_ord"


# Room for the rows of one file in ``src_ord``.
FILE_ROWS = 1 << 40


# File lists and file metadata write "file:///x" and "file:/x" for the same file.
SLASHES = re.compile(":/+")


def one_slash(path: Column) -> Column:
    """A file's URI with one slash after its scheme."""
    return F.regexp_replace(path, "^([^:/]+):/+", "$1:/")


def with_file_order(df: DataFrame, name: str = ORDER, dense: bool = False, row: Column | None = None) -> DataFrame:
    """Add a number that orders the rows of a file-backed DataFrame; 0, 1, 2 ... if ``dense``.

    ``row`` grows with the rows of each file; by default it is Parquet's row index.
    The list of files, one row each, is sent to the tasks that read them, so no
    row is moved and no task gathers the rows of a file.
    """
    files = sorted(df.inputFiles())
    row = F.col("_metadata.row_index") if row is None else row
    if len(files) <= 1:
        return df.withColumn(name, row)
    tagged = df.withColumns({"_src_file": one_slash(F.col("_metadata.file_path")), "_src_row": row})
    listed = [SLASHES.sub(":/", f, count=1) for f in files]
    if dense:
        sizes = {r["_src_file"]: r["count"] for r in tagged.groupBy("_src_file").count().collect()}
        starts = accumulate((sizes.get(f, 0) for f in listed), initial=0)
    else:
        starts = (i * FILE_ROWS for i in range(len(files)))
    offsets = df.sparkSession.createDataFrame(list(zip(listed, starts)), "_src_file string, _src_offset long")
    return (
        tagged.join(F.broadcast(offsets), "_src_file", "left")
        .withColumn(name, F.coalesce("_src_offset", F.raise_error("a file is missing in the list")) + F.col("_src_row"))
        .drop("_src_file", "_src_row", "_src_offset")
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, ordered: bool = True, dense: bool = False
) -> DataFrame:
    """Read one Parquet table with a declared schema, adding ``src_ord`` when ``ordered``."""
    df = spark.read.schema(schema).parquet(path)
    return with_file_order(df, dense=dense) if ordered else df


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives inside an input folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass
class RawInputs:
    """The five raw inputs of the cleaning job, each carrying ``src_ord``."""

    messages: DataFrame
    campaigns: DataFrame
    first_purchases: DataFrame
    shop_events: DataFrame
    friends: DataFrame


def read_raw(spark: SparkSession, root: str, name: str, ordered: bool = True, dense: bool = False) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    return read_table(spark, table_path(root, name), RAW_SCHEMAS[name], ordered, dense)


def read_raw_inputs(spark: SparkSession, root: str, dense: bool = False) -> RawInputs:
    """Read the five raw inputs from folder ``root``; messages are numbered without gaps if ``dense``."""
    return RawInputs(
        messages=read_raw(spark, root, "messages", dense=dense),
        campaigns=read_raw(spark, root, "campaigns"),
        first_purchases=read_raw(spark, root, "first_purchases"),
        shop_events=read_raw(spark, root, "shop_events"),
        friends=read_raw(spark, root, "friends", ordered=False),
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one raw table from header CSV, a file or a folder of files, adding ``src_ord``.

    Fields are found by the name in the header, which all files share.  Text
    is kept exactly, line breaks within quotes too, except that an empty field
    is null, quoted or not.  Lines end in a line feed.  Because of the line
    breaks one task reads a whole file, so a large table should come in many
    files; their names give their order.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n", "enforceSchema": True, "mode": "FAILFAST"}
    names = spark.read.options(**options).csv(path).columns
    text = spark.read.options(**options).schema(StructType([StructField(n, StringType()) for n in names])).csv(path)
    # One task reads a file from start to end, so the running number of its rows gives their order.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    fields = [F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema]
    return with_file_order(text, row=row).select(*fields, ORDER)


def read_raw_csv_inputs(spark: SparkSession, root: str) -> RawInputs:
    """Read the five raw inputs from ``<root>/<table>.csv``."""
    names = ["messages", "campaigns", "first_purchases", "shop_events", "friends"]
    return RawInputs(**{n: read_csv_table(spark, f"{root.rstrip('/')}/{n}.csv", RAW_SCHEMAS[n]) for n in names})
