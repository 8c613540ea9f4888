"""State of ``foreachBatch`` merges, kept as a log of changes.

Every micro-batch adds one folder that holds only the rows it changed, so a
batch costs what it brings and not what was stored before.  Each table has a
rule that reduces its change rows to current rows, for example "the latest row
of each key".  Every ``snapshot_every`` batches the current rows are written
whole, and reading starts there, so the log to read stays short.

A batch counts once its marker exists, which is written last.  If Spark hands
a batch out again after a failure, it is written anew from the same earlier
batches into a folder of its own, and one of the equal copies is read: nothing
is lost or counted twice.  Files are listed through the Hadoop file system API,
so the log works on any file system that Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.operators.dedup import keep_last

BATCH = "_batch"


def latest_row(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """The rule that a later row replaces earlier ones with the same key; null keys are equal."""

    def rule(changes: DataFrame) -> DataFrame:
        return keep_last(changes, list(keys), BATCH).select(*[c for c in changes.columns if c != BATCH])

    return rule


def every_row(changes: DataFrame) -> DataFrame:
    """The rule of a table to which rows are only added."""
    return changes.drop(BATCH)


class ChangeLog:
    """The tables of one job's state below the folder ``root``.

    ``tables`` gives the schema and the rule of each table.  Folders that a
    snapshot has replaced are deleted if this object wrote them; those left by
    an earlier run stay.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, tuple[StructType, Callable[[DataFrame], DataFrame]]],
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.snapshot_every = snapshot_every
        self._written: dict[str, int] = {}

    def _path(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _folders(self, before: int | None = None) -> list[str]:
        """Folders to read, one per batch since the newest snapshot, of batches older than ``before``."""
        fs, markers = self._path("committed")
        if not fs.exists(markers):
            return []
        by_batch = {}
        for name in sorted(status.getPath().getName() for status in fs.listStatus(markers)):
            batch = int(name.split("-")[0])
            if before is None or batch < before:
                by_batch[batch] = name
        snapshots = [batch for batch, name in by_batch.items() if name.split("-")[1] == "all"]
        return [name for batch, name in sorted(by_batch.items()) if batch >= max(snapshots, default=0)]

    def changes(self, table: str, before: int | None = None) -> DataFrame:
        """The change rows of ``table`` since the newest snapshot, with their batch in ``_batch``."""
        schema = StructType([*self.tables[table][0].fields]).add(BATCH, "long")
        paths = [f"{self.root}/{name}/{table}" for name in self._folders(before)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, table: str, before: int | None = None) -> DataFrame:
        """The current rows of ``table``, or those before the batch ``before``; empty if nothing arrived yet."""
        return self.tables[table][1](self.changes(table, before))

    def write(self, batch: int, changed: Mapping[str, DataFrame]) -> None:
        """Add what one batch changed in each table, then the batch's marker."""
        whole = batch % self.snapshot_every == self.snapshot_every - 1
        name = f"{batch}-{'all' if whole else 'changes'}-{uuid.uuid4().hex}"
        for table, rows in changed.items():
            rows = rows.withColumn(BATCH, F.lit(batch).cast("long"))
            if whole:
                current = self.tables[table][1](self.changes(table, batch).unionByName(rows))
                rows = current.withColumn(BATCH, F.lit(batch).cast("long"))
            rows.write.parquet(f"{self.root}/{name}/{table}")
        fs, marker = self._path("committed", name)
        fs.create(marker, False).close()
        self._delete_replaced(batch)
        self._written[name] = batch

    def _delete_replaced(self, batch: int) -> None:
        """Delete what no batch from ``batch`` on reads: all that is older than the snapshot before it."""
        needed = self._folders(batch)
        first = int(needed[0].split("-")[0]) if needed else 0
        for name in [name for name, written in self._written.items() if written < first]:
            for parts in (("committed", name), (name,)):
                fs, path = self._path(*parts)
                fs.delete(path, True)
            del self._written[name]
