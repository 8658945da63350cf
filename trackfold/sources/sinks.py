"""Table writers.

``overwrite_partitions`` replaces only the partitions present in the input
(dynamic partition overwrite), so a rerun after a stop, or a second run with the
same input, leaves the same table.  ``overwrite_catalog_table`` replaces every
row of a catalog table.  Whole tables that must stay readable while they are
replaced are written by ``sources.published``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Rows are rebalanced by the partition columns first: adaptive execution
    keeps each partition value in few tasks (so few files per partition), yet
    splits a value holding a large share of the rows across several tasks
    toward the advisory partition size, so no single task writes a hot day.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class ColumnOrderMismatch(ValueError):
    """A catalog table's columns differ from the columns about to be written by position."""


def overwrite_catalog_table(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Replace every row of catalog table ``table``, binding ``df``'s columns by position.

    ``insertInto`` ignores column names, so the target's column order is
    checked against ``columns`` first; a mismatch raises instead of writing
    values into the wrong columns.
    """
    target_columns = df.sparkSession.table(table).columns
    data_columns = [c for c in target_columns if c in columns]
    if data_columns != list(columns) or len(target_columns) != len(columns):
        raise ColumnOrderMismatch(f"{table} has columns {target_columns}, expected {list(columns)}")
    df.select(*columns).write.insertInto(table, overwrite=True)
