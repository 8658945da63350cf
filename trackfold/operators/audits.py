"""Data-quality audit operators.

All are aggregations: partial aggregates run before each shuffle, so the
audits scale with the number of distinct keys rather than rows, and a hot key
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.sources.tables import scan_day_range


def malformed_id(column: str) -> Column:
    """Whether an event id starts with an upper-case 'S'; well-formed ids never do."""
    return F.col(column).startswith("S")


def range_summary(df: DataFrame, column: str) -> DataFrame:
    """One row: count, min and max of ``column``; an empty input gives (0, NULL, NULL)."""
    return df.agg(
        F.count(F.col(column)).alias("rows"),
        F.min(F.col(column)).alias("first_day"),
        F.max(F.col(column)).alias("last_day"),
    )


def coverage_audit(events: DataFrame, lo: int, hi: int, day: str = "day") -> DataFrame:
    """Rows, first and last day of an event table within an inclusive day range."""
    return range_summary(scan_day_range(events.select(day), lo, hi, day), day)


def bad_id_audit(events: DataFrame, lo: int, hi: int, pattern: str = "S%", day: str = "day",
                 id_col: str = "eventid") -> DataFrame:
    """Rows, first and last day of event ids matching a (case-sensitive) LIKE pattern."""
    rows = scan_day_range(events.select(day, id_col), lo, hi, day).where(F.col(id_col).like(pattern))
    return range_summary(rows, day)


def version_gap_audit(minor: DataFrame, major: DataFrame, lo: int, hi: int, day: str = "day") -> DataFrame:
    """Days with rows in the minor version and none in the major one, with minor row counts."""
    minor_days = (
        scan_day_range(minor.select(day), lo, hi, day)
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("minor_rows"))
    )
    major_days = scan_day_range(major.select(day), lo, hi, day).distinct()
    return minor_days.join(major_days, day, "left_anti")


def duplicate_key_audit(df: DataFrame, keys: Sequence[str], value: str | Column,
                        value_name: str = "distinct_values") -> DataFrame:
    """Keys held by two or more rows, with row counts and distinct non-NULL value counts."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(v).alias(value_name))
        .where(F.col("rows") >= 2)
    )
