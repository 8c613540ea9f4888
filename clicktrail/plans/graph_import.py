"""Property graph as typed CSV files for a graph database's offline bulk import.

A bulk import reads files without transactions, so it takes graphs that do not
fit a transactional load.  Each node and edge table becomes a folder of CSV
files without header lines, and a header of its own that names and types the
fields, so that the data files can be written and read in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clicktrail.functions import iso_text
from clicktrail.operators.sets import union_all
from clicktrail.sources.files import CSV_TEXT

# Node tables: label and key column.  Edge tables: labels at the start and the end.
NODE_LABELS = {
    "user_nodes": ("User", "user_id"),
    "category_nodes": ("Category", "category_id"),
    "product_nodes": ("Product", "product_id"),
    "campaign_nodes": ("Campaign", "campaign_type_id"),
    "message_nodes": ("Message", "message_id"),
    "device_nodes": ("Device", "client_id"),
}
EDGE_LABELS = {
    "friend_edges": ("User", "User"),
    "belongs_to_edges": ("Product", "Category"),
    "sent_message_edges": ("Campaign", "Message"),
    "has_device_edges": ("User", "Device"),
    "device_received_edges": ("Device", "Message"),
    "user_received_edges": ("User", "Message"),
    "performed_event_edges": ("User", "Product"),
}
IMPORT_TYPES = {"bigint": "long", "timestamp_ntz": "datetime"}


def import_header(name: str, df: DataFrame) -> str:
    """The header line of one table: its columns in order, keys with their label, others with their type."""
    if name in NODE_LABELS:
        label, key = NODE_LABELS[name]
        special = {key: f"{key}:ID({label})"}
    else:
        start, end = EDGE_LABELS[name]
        special = {"src": f":START_ID({start})", "dst": f":END_ID({end})"}
    return ",".join(special.get(c, f"{c}:{IMPORT_TYPES.get(t, t)}") for c, t in df.dtypes)


def export_graph_import_files(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table to ``<root>/<table>/data`` and its header to ``<root>/<table>/header``.

    Earlier files there are replaced.  A null is an empty field and text is
    kept exactly, quotes and line breaks included.  Returns ``entity``,
    ``header``, ``rows`` and ``filled``, the number of values that are not
    empty, counted from the files.
    """
    counts = []
    for name, df in tables.items():
        spark, header, folder = df.sparkSession, import_header(name, df), f"{root}/{name}"
        spark.createDataFrame([(header,)], "value string").coalesce(1).write.mode("overwrite").text(f"{folder}/header")
        fields = [iso_text(c).alias(c) if t == "timestamp_ntz" else F.col(c) for c, t in df.dtypes]
        df.select(*fields).write.mode("overwrite").options(**CSV_TEXT).csv(f"{folder}/data")
        as_text = StructType([StructField(c, StringType()) for c in df.columns])
        back = spark.read.schema(as_text).options(**CSV_TEXT | {"emptyValue": "", "multiLine": "true"}).csv(f"{folder}/data")
        filled = sum((F.count_if(F.col(c) != "") for c in back.columns), F.lit(0))
        counts.append(
            back.agg(F.count(F.lit(1)).alias("rows"), filled.alias("filled")).select(
                F.lit(name).alias("entity"), F.lit(header).alias("header"), "rows", "filled"
            )
        )
    return union_all(*counts)
