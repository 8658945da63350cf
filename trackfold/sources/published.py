"""Tables that change together and become visible whole.

A ``Published`` root holds numbered versions.  A writer fills the folder of a
new version and marks it complete as its last step, so readers see the version
before until then, also when the writer stopped half-way.

::

    root/<version>/<table>            the whole table as of that version
    root/<version>/<table>.changes    only the keys that this version changed
    root/_complete/<version>          empty file, written last

A table kept by its changes is read as the newest whole copy overlaid with the
later changes, in which the newest version of each key counts.  A small change
so writes only its own keys.  After ``MAX_CHANGES`` such versions a whole copy
is written again.

One writer at a time may use a root.  Nothing is ever deleted or overwritten:
whatever is older than the newest whole copy of every table is left to the
storage's retention rules.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Versions that hold only changes before the whole table is written again.
MAX_CHANGES = 20

VERSION, DELETED = "_version", "_deleted"


def _same(key: str, other: str) -> Column:
    return F.col(key).eqNullSafe(F.col(other))


class Published:
    """The versions of some tables under one root, on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *parts))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        """Names of the complete versions, oldest first."""
        folder, files = self._path("_complete"), self._files()
        return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []

    def begin(self, number: int | None = None) -> str:
        """Name a new version: the next one, or one with a given number.

        Versions with the same number, such as a replayed batch's, must hold the same changes.
        """
        if number is None:
            done = self.versions()
            number = int(done[-1].split("-")[0]) + 1 if done else 0
        return f"{number:012d}-{uuid.uuid4().hex[:8]}"

    def complete(self, version: str) -> None:
        """Make a version visible."""
        self._files().mkdirs(self._path("_complete"))
        self._files().createNewFile(self._path("_complete", version))

    def write_whole(self, version: str, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a whole table into a version, its partitions spread over tasks by their size."""
        if partition_by:
            rows = rows.hint("rebalance", *partition_by)
        rows.write.partitionBy(*partition_by).parquet(os.path.join(self.root, version, table))

    def write_changes(
        self, version: str, table: str, key: str, rows: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Replace all rows of some keys: those in ``rows``, and those in ``keys``, which may have no rows any more.

        A key may own several rows.
        """
        changed = rows.withColumn(DELETED, F.lit(False))
        if keys is not None:
            present = rows.select(F.col(key).alias("_present"))
            gone = keys.select(key).join(present, _same(key, "_present"), "left_anti").distinct()
            changed = changed.unionByName(gone.withColumn(DELETED, F.lit(True)), allowMissingColumns=True)
        changed.withColumn(VERSION, F.lit(version)).write.parquet(os.path.join(self.root, version, f"{table}.changes"))
        if len(self._chain(table)[1]) >= MAX_CHANGES:
            self.write_whole(version, table, self.read(table, key, version))

    def changes(self, version: str, table: str) -> DataFrame:
        """The rows that ``write_changes`` wrote into a version; ``_deleted`` marks keys without rows."""
        return self.spark.read.parquet(os.path.join(self.root, version, f"{table}.changes"))

    def _chain(self, table: str, unfinished: str | None = None) -> tuple[str | None, list[str]]:
        """The newest whole copy of a table and the later changes, newest first."""
        files, changes = self._files(), []
        for version in [unfinished, *reversed(self.versions())]:
            if version and files.exists(self._path(version, table)):
                return os.path.join(self.root, version, table), changes
            if version and files.exists(self._path(version, f"{table}.changes")):
                changes.append(os.path.join(self.root, version, f"{table}.changes"))
        return None, changes

    def exists(self, table: str) -> bool:
        whole, changes = self._chain(table)
        return bool(whole or changes)

    def read(self, table: str, key: str | None = None, unfinished: str | None = None) -> DataFrame:
        """A table as of the newest complete version, or with an unfinished version's changes on top.

        ``key`` is needed for tables written by their changes.  The whole copy
        is not shuffled while the changed keys are few enough to be broadcast.
        """
        whole, changes = self._chain(table, unfinished)
        if not whole and not changes:
            raise FileNotFoundError(f"{self.root} has no complete version of {table}")
        if not changes:
            return self.spark.read.parquet(whole)
        rows = self.spark.read.parquet(*changes)
        if len(changes) > 1:
            newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(VERSION).alias("_newest"))
            rows = rows.join(newest, _same(key, "_key") & (F.col(VERSION) == F.col("_newest")), "left_semi")
        rows = rows.where(~F.col(DELETED)).drop(DELETED, VERSION)
        if not whole:
            return rows
        keys = self.spark.read.parquet(*changes).select(F.col(key).alias("_key"))
        kept = self.spark.read.parquet(whole).join(keys, _same(key, "_key"), "left_anti")
        return reduce(DataFrame.unionByName, [kept, rows])
