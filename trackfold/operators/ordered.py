"""Neighbours and positions in the time order of each entity's rows.

A window per entity sorts all of its rows in one task.  Here entities with more
than ``most`` rows are cut into time slices of about that size.  Windows run
inside slices, and each slice then takes the last row before it, the first row
after it and its starting position from a small table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows of one entity that a task sorts; longer histories are cut into slices.
MOST_ROWS = 1_000_000


def with_slices(rows: DataFrame, entity: str, time: str, most: int = MOST_ROWS) -> DataFrame:
    """Add ``_slice``: 0 for entities of up to ``most`` rows, else the row's time slice of its entity, from 0.

    Slices are equally long in time.  There are never more than two for every
    ``most`` rows of the table, so what is known of long entities stays small.
    """
    at = F.unix_micros(time)
    spans = rows.groupBy(F.col(entity).alias("_long")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(at).alias("_from"), (F.max(at) + 1).alias("_to")
    ).where(F.col("_rows") > most)
    part = (at - F.col("_from")) / (F.col("_to") - F.col("_from")) * F.ceil(F.col("_rows") / most)
    # At most one row for every ``most`` rows of the table, so the rows themselves stay where they are.
    sliced = rows.join(F.broadcast(spans), F.col(entity) == F.col("_long"), "left")
    return sliced.withColumns({"_slice": F.coalesce(F.floor(part), F.lit(0)), "_is_long": F.col("_long").isNotNull()}).drop(
        "_long", "_rows", "_from", "_to"
    )


def _merged(sliced: DataFrame, entity: str, order: Sequence[str], copies: str) -> DataFrame:
    """One row for all that tie, with their number.

    They are counted where and in the order in which the windows need them, so
    no row moves or is sorted a second time.
    """
    ties = W.partitionBy(entity, "_slice", *order).orderBy(entity)
    return sliced.repartition(entity, "_slice").withColumns({
        copies: F.count(F.lit(1)).over(ties.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)),
        "_copy": F.row_number().over(ties),
    }).where("_copy = 1").drop("_copy")


def with_neighbours(
    rows: DataFrame, entity: str, order: Sequence[str], columns: Sequence[str], most: int = MOST_ROWS,
    copies: str | None = None, latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add to each row its ``position`` (from 1) and the structs ``previous`` and ``next`` of some columns.

    ``order`` names the columns that sort an entity's rows, ascending with
    nulls first; the first is a timestamp.  Rows that tie in all of them may
    take either order, so they should be distinct in them.  With ``copies``,
    tying rows become one, and the column of that name counts them.  ``latest``
    names further columns and what each holds: the expression's last value that
    is not null, of the entity's rows up to this one.
    """
    latest = latest or {}
    sliced = with_slices(rows, entity, order[0], most)
    is_long = sliced.where("_is_long")
    kept = rows.columns
    if copies:
        sliced, is_long = (_merged(part, entity, order, copies) for part in (sliced, is_long))
        kept = [*kept, copies]
    inside = W.partitionBy(entity, "_slice").orderBy(*order)
    so_far = inside.rowsBetween(W.unboundedPreceding, W.currentRow)
    seen = F.struct(*columns)
    numbered = sliced.withColumns({
        "position": F.row_number().over(inside).cast("long"),
        "previous": F.lag(seen).over(inside),
        "next": F.lead(seen).over(inside),
        **{f"_{name}": F.last(value, ignorenulls=True).over(so_far) for name, value in latest.items()},
    })

    key = F.struct(*[F.struct(F.col(c).isNotNull(), c) for c in order])
    slices = is_long.groupBy(F.col(entity).alias("_entity"), F.col("_slice").alias("_number")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by(seen, key).alias("_first"), F.max_by(seen, key).alias("_last"),
        *[F.max_by(value, F.when(value.isNotNull(), key)).alias(f"_own_{name}") for name, value in latest.items()],
    )
    across = W.partitionBy("_entity").orderBy("_number")
    earlier = across.rowsBetween(W.unboundedPreceding, -1)
    edges = slices.select(
        "_entity", "_number",
        (F.sum("_rows").over(across) - F.col("_rows")).alias("_before"),
        F.lag("_last").over(across).alias("_previous"),
        F.lead("_first").over(across).alias("_next"),
        *[F.last(f"_own_{name}", ignorenulls=True).over(earlier).alias(f"_earlier_{name}") for name in latest],
    )
    joined = numbered.join(edges, (F.col(entity) == F.col("_entity")) & (F.col("_slice") == F.col("_number")), "left")
    return joined.select(
        *kept,
        (F.col("position") + F.coalesce("_before", F.lit(0))).alias("position"),
        F.coalesce("previous", "_previous").alias("previous"),
        F.coalesce("next", "_next").alias("next"),
        *[F.coalesce(f"_{name}", f"_earlier_{name}").alias(name) for name in latest],
    )
