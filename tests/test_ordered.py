"""Neighbours and positions across time slices equal those of one window per entity."""

import datetime as dt
import random

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trackfold.operators.ordered import with_neighbours, with_slices
from trackfold.operators.quantiles import exact_quantile


def _visits(spark):
    draw = random.Random(4)
    start = dt.datetime(2026, 1, 1)
    rows = {("busy", start + dt.timedelta(minutes=draw.randrange(90_000)), draw.choice([None, 1, 2, 3])) for _ in range(900)}
    rows |= {("burst", start + dt.timedelta(days=9 * (i == 0)), i) for i in range(200)}  # nearly all at one moment
    rows |= {(f"s{i}", start + dt.timedelta(hours=h), h) for i in range(50) for h in range(i % 4)}
    return spark.createDataFrame(sorted(rows, key=str), "id string, at timestamp, hub int")


def test_slices_change_nothing(spark):
    visits = _visits(spark)
    w = W.partitionBy("id").orderBy("at", "hub")
    seen = F.struct("at", "hub")
    want = visits.select("*", F.row_number().over(w).cast("long").alias("position"),
                         F.lag(seen).over(w).alias("previous"), F.lead(seen).over(w).alias("next"))
    for most in (1_000_000, 100, 7):
        got = with_neighbours(visits, "id", ["at", "hub"], ["at", "hub"], most)
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_tying_rows_become_one_with_their_number(spark):
    visits = _visits(spark)
    odd = spark.createDataFrame([(None, None, 1), (None, None, None), ("s1", None, None), ("s1", None, 2)], visits.schema)
    rows = visits.union(odd).union(odd).union(visits.where("hub is null or hub > 2"))
    w = W.partitionBy("id").orderBy("at", "hub")
    seen = F.struct("at", "hub")
    want = rows.groupBy("id", "at", "hub").agg(F.count(F.lit(1)).alias("n")).select(
        "*", F.row_number().over(w).cast("long").alias("position"),
        F.lag(seen).over(w).alias("previous"), F.lead(seen).over(w).alias("next"))
    for most in (1_000_000, 100, 7):
        got = with_neighbours(rows, "id", ["at", "hub"], ["at", "hub"], most, copies="n")
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert with_neighbours(rows.limit(0), "id", ["at", "hub"], ["at"], copies="n").isEmpty()


def test_the_latest_known_value_crosses_slices(spark):
    visits = _visits(spark)
    known = F.when(F.col("hub") > 2, F.col("hub"))
    w = W.partitionBy("id").orderBy("at", "hub")
    want = visits.select("*", F.last(known, ignorenulls=True).over(w).alias("high"))
    for most in (1_000_000, 100, 7):
        got = with_neighbours(visits, "id", ["at", "hub"], ["at"], most, latest={"high": known}).select(want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_an_entity_with_most_rows_is_spread_over_slices(spark):
    sliced = with_slices(_visits(spark), "id", "at", most=50)
    sizes = {(r["id"], r["_slice"]): r["count"] for r in sliced.groupBy("id", "_slice").count().collect()}
    busy = [n for (entity, _), n in sizes.items() if entity == "busy"]
    assert len(busy) >= 15 and max(busy) < 100
    assert all(number == 0 for entity, number in sizes if entity.startswith("s"))


def test_quantiles_take_the_exact_rank(spark):
    draw = random.Random(6)
    rows = [(k, draw.randrange(-50, 5000) if k != "same" else 7) for k in ["a", "b", None, "same"] for _ in range({"a": 700, "b": 1}.get(k, 99))]
    table = spark.createDataFrame(rows, "k string, v long")
    for share, num, den in (("0.99", 99, 100), ("0.5", 1, 2), ("1", 1, 1)):
        got = {r.k: r.q for r in exact_quantile(table, "k", "v", share, "q", width=100).collect()}
        values = {k: sorted(v for o, v in rows if o == k) for k in {k for k, _ in rows}}
        assert got == {k: v[-(-num * len(v) // den) - 1] for k, v in values.items()}
