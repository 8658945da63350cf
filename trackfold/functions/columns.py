"""Generic Column helpers built from Spark built-ins.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

_MEMO: dict[tuple, object] = {}


def memoized(key: Hashable, build: Callable[[], object]):
    """Build Column expressions once per application and key.

    Declaring an expression tree costs one JVM call per node.  Unresolved
    Column expressions are immutable and can be reused by any DataFrame of the
    same application, so a plan that is declared repeatedly (every run of a
    job) declares its large projections only once.
    """
    sc = SparkContext._active_spark_context
    k = (sc.applicationId if sc is not None else None, key)
    if k not in _MEMO:
        _MEMO[k] = build()
    return _MEMO[k]


def first_time_when(cond: Column, ts: Column) -> Column:
    """Earliest ``ts`` among rows where ``cond`` holds; NULL when none (a NULL cond never holds)."""
    return F.min(F.when(cond, ts))


def last_time_when(cond: Column, ts: Column) -> Column:
    """Latest ``ts`` among rows where ``cond`` holds; NULL when none."""
    return F.max(F.when(cond, ts))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, 0 when none; repeated rows count each time."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def folded_in(c: Column, values: Iterable[str]) -> Column:
    """Case-insensitive membership: lower(c) IN values (NULL stays NULL)."""
    return F.lower(c).isin([v.lower() for v in values])


def element_or_null(arr: Column, index: int) -> Column:
    """Zero-based array element, NULL when the array is NULL or too short."""
    return F.get(arr, F.lit(index))


def array_length(arr: Column) -> Column:
    """Element count of an array, -1 for a NULL array."""
    return F.coalesce(F.size(arr), F.lit(-1))


def truncate_to_second(ts: Column) -> Column:
    """Drop fractions of a second (toward the past), keeping the timestamp type."""
    return F.date_trunc("second", ts)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional hours, exact to the microsecond; negative when earlier is later."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def join_tags(arr: Column, sep: str = "-") -> Column:
    """Join array elements with ``sep`` (NULL elements skipped, NULL or empty array gives '')."""
    return F.coalesce(F.concat_ws(sep, arr), F.lit(""))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (also for NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def typed_null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def to_event_time(c: Column, unit: str | None = None) -> Column:
    """A timestamp from a timestamp or string column, or from epoch numbers in ``unit``.

    ``unit`` is 's', 'ms' or 'us' and is required for numbers: a plain cast
    would read milliseconds as seconds.  Malformed strings give NULL.
    """
    if unit is None:
        return c.try_cast("timestamp")
    converters = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}
    if unit not in converters:
        raise ValueError(f"unknown epoch unit {unit!r}")
    return converters[unit](c)


def truncate_to_int(c: Column) -> Column:
    """Integer part toward zero; NULL instead of an error when out of range."""
    return c.try_cast("int")


def scale_when(c: Column, cond: Column, num: int, den: int) -> Column:
    """``c * num / den`` where ``cond`` holds (multiplied first, then divided), else ``c``."""
    return F.when(cond, c * F.lit(num) / F.lit(den)).otherwise(c)
