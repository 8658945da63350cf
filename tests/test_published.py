"""Published tables: whole for readers at any time, kept by changes, repaired by the next run."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trackfold.plans import events
from trackfold.sources import published
from trackfold.sources.published import Published


def _root():
    return tempfile.mkdtemp(prefix="trackfold-published-")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _change(tables, version, data, keys=None):
    rows = tables.spark.createDataFrame(data, "k string, v int")
    gone = tables.spark.createDataFrame([(k,) for k in keys], "k string") if keys else None
    tables.write_changes(version, "t", "k", rows, gone)


def test_readers_see_the_old_table_until_the_new_one_is_complete(spark):
    tables = Published(spark, _root())
    with pytest.raises(FileNotFoundError):
        tables.read("t")
    first = tables.begin()
    tables.write_whole(first, "t", spark.range(5))
    tables.complete(first)
    reader = tables.read("t")

    second = tables.begin()
    tables.write_whole(second, "t", spark.range(9))
    assert tables.read("t").count() == 5  # during the rebuild, or after it failed here
    tables.complete(second)
    assert tables.read("t").count() == 9
    assert reader.count() == 5  # whoever read before still can


def test_newest_change_of_a_key_counts(spark, monkeypatch):
    monkeypatch.setattr(published, "MAX_CHANGES", 3)
    tables = Published(spark, _root())
    changes = [
        ([("a", 1), ("a", 2), ("b", 1), (None, 7)], None),
        ([("b", 5)], ["a", "b", "never there"]),
        ([("a", 3), (None, 8)], None),
        ([("c", 1)], None),  # the fourth also writes the whole table
        ([("c", 2)], ["c"]),
        ([], ["b"]),
    ]
    want = {}
    for data, keys in changes:
        version = tables.begin()
        _change(tables, version, data, keys)
        tables.complete(version)
        for k in {k for k, _ in data} | set(keys or []):
            want[k] = [row for row in data if row[0] == k]
        found = tables.read("t", "k").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(str(r) for rows in want.values() for r in rows)
    assert [os.path.isdir(os.path.join(tables.root, v, "t")) for v in tables.versions()] == [False] * 3 + [True] + [False] * 2


def test_a_small_change_writes_only_its_own_keys(spark):
    tables = Published(spark, _root())
    for data in [[(str(i), i) for i in range(100)], [("7", 0)]]:
        version = tables.begin()
        _change(tables, version, data)
        tables.complete(version)
    assert tables.changes(version, "t").count() == 1
    assert tables.read("t", "k").count() == 100


def test_events_and_quarantine_appear_together(spark, sf001, monkeypatch):
    root = _root()
    tables = events.consolidate_events(spark, sf001, root)
    clean, quarantine = _rows(tables.read("events")), _rows(tables.read("quarantine"))
    rows = events.both_versions(events.Tables(spark, sf001))
    assert len(quarantine) == rows.where("eventid like 'S%'").count() > 0
    assert not rows.join(tables.read("events"), "eventid", "left_anti").where("eventid not like 'S%'").count()

    def stop(*args):
        raise RuntimeError("simulated stop between the two tables")

    real = Published.write_whole
    monkeypatch.setattr(
        Published, "write_whole", lambda self, version, table, *a: (stop if table == "quarantine" else real)(self, version, table, *a)
    )
    with pytest.raises(RuntimeError):
        events.consolidate_events(spark, sf001, root)
    monkeypatch.setattr(Published, "write_whole", real)
    for _ in range(2):
        assert _rows(tables.read("events")) == clean and _rows(tables.read("quarantine")) == quarantine
        tables = events.consolidate_events(spark, sf001, root)


def test_published_events_are_read_by_day(spark, sf001):
    tables = events.consolidate_events(spark, sf001, _root())
    plan = tables.read("events").where(F.col("day") == 20260210)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
