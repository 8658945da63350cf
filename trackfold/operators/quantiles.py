"""Exact quantiles of many groups, however large a group is."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the ranges in which values are counted before any is sorted: an hour in microseconds.
RANGE = 3_600_000_000


def exact_quantile(rows: DataFrame, key: str, value: str, share: str, name: str, width: int = RANGE) -> DataFrame:
    """``key`` and, as ``name``, the value at rank ``ceil(share * n)`` of each group's ``n`` values in ascending order.

    ``share`` is a decimal number such as '0.99'; ``value`` is an integer
    column without nulls.  First only the values in each range are counted, then
    each value in the range that holds the rank.  So no task sorts a whole
    group, and few rows are exchanged.  One row per group is sent to all tasks,
    so groups should be kinds, such as statuses, whose number does not grow with
    the rows.
    """
    within = F.floor(F.col(value) / width)
    ranges = rows.groupBy(key, within.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(key)
    rank = F.ceil(F.lit(Decimal(share)) * F.sum("_n").over(group)).cast("long")
    reached = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    chosen = ranges.select(F.col(key).alias("_key"), "_range", (rank - reached + F.col("_n")).alias("_rank"), "_n").where(
        "_rank between 1 and _n"
    )
    counts = (
        rows.join(F.broadcast(chosen.drop("_n")), F.col(key).eqNullSafe(F.col("_key")) & (within == F.col("_range")))
        .groupBy(key, value, "_rank").agg(F.count(F.lit(1)).alias("_n"))
    )
    upto = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("_upto", upto).where("_upto >= _rank").groupBy(key).agg(F.min(value).alias(name))
