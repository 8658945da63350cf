"""Written tables and streamed results: reruns, restarts and partial overwrites."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trackfold.operators.milestones import milestone_rollup
from trackfold.plans.fact import write_event_feed
from trackfold.plans.milestones import delivery_milestones, ofd_milestones
from trackfold.sources.tables import Tables, table_path
from trackfold.streaming import jobs


def _split_into_files(spark, df, folder, parts):
    """Land a table as several files, oldest first, like a feed arriving over time."""
    chunks = df.randomSplit([1.0] * parts, seed=5)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_event_feed_write_replaces_only_present_days(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="trackfold-events-"), "table")
    source = table_path(sf001, "event_minor")
    first = write_event_feed(spark, source, target)
    events = Tables(spark, sf001).event_minor
    assert_same_rows(first, events.collect(), events.columns)
    again = write_event_feed(spark, source, target)
    assert_same_rows(again, events.collect(), events.columns)

    # a smaller input touching one day leaves the other days alone
    one_day = events.where(F.col("day") == 20260210).limit(3)
    staged = os.path.join(tempfile.mkdtemp(prefix="trackfold-events-src-"), "event_minor.parquet")
    one_day.write.parquet(staged)
    after = write_event_feed(spark, staged, target)
    expected = events.where(F.col("day") != 20260210).unionByName(spark.read.parquet(staged))
    assert_same_rows(after, expected.collect(), events.columns)


def test_streamed_progress_survives_restart_and_matches_batch(spark, sf001):
    journal = Tables(spark, sf001).shipment_journal
    landing = tempfile.mkdtemp(prefix="trackfold-landing-")
    parts = _split_into_files(spark, journal, os.path.join(landing, "staged"), 3)
    feed = os.path.join(landing, "feed")
    os.makedirs(feed)
    work = tempfile.mkdtemp(prefix="trackfold-stream-")
    # one file per micro-batch, so the result spans several batches and a restart
    kw = {"checkpoint": os.path.join(work, "cp"), "target": os.path.join(work, "table"), "files_per_batch": 1}

    # the first two files arrive, the job runs and stops
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(feed, os.path.basename(p) + "-" + f))
    jobs.delivery_progress_stream(spark, feed, **kw)
    # the last file arrives; a restarted job resumes from its checkpoint
    for f in os.listdir(parts[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(parts[2], f), os.path.join(feed, "part2-" + f))
    streamed = jobs.delivery_progress_stream(spark, feed, **kw)
    # and a rerun with nothing new changes nothing
    streamed = jobs.delivery_progress_stream(spark, feed, **kw)

    ofd = ofd_milestones(spark, sf001).select("shipment_id", "first_ofd_time", "fsd_number_of_ofd_attempts")
    batch = ofd.join(delivery_milestones(spark, sf001).select("shipment_id", "delivered_time"), "shipment_id")
    cols = ["shipment_id", "first_ofd_time", "fsd_number_of_ofd_attempts", "delivered_time"]
    assert_same_rows(streamed, batch.select(*cols).collect(), cols)


def test_latest_state_never_lets_a_late_row_win(spark, sf001):
    streamed = jobs.streaming_latest_state(spark, sf001)
    j = Tables(spark, sf001).shipment_journal
    last = j.groupBy(F.col("entityid").alias("shipment_id")).agg(F.max("updatedat").alias("updatedat"))
    assert_same_rows(streamed.select("shipment_id", "updatedat"), last.collect())
    # the three fields come from one row holding the newest time
    joined = streamed.alias("s").join(
        j.alias("j"),
        (F.col("s.shipment_id") == F.col("j.entityid")) & (F.col("s.updatedat") == F.col("j.updatedat"))
        & F.col("s.status").eqNullSafe(F.col("j.data.status"))
        & F.col("s.shipment_type").eqNullSafe(F.col("j.data.shipment_type"))
        & F.col("s.current_hub_id").eqNullSafe(F.col("j.data.current_address.id")),
        "left_semi",
    )
    assert joined.count() == streamed.count()


def test_incremental_refresh_ends_in_the_full_rebuild_state(spark, sf001):
    from trackfold.plans.fact import build_fact
    from trackfold.plans.incremental import refresh_fact

    root = tempfile.mkdtemp(prefix="trackfold-incremental-")
    first = refresh_fact(spark, sf001, root)
    full = build_fact(Tables(spark, sf001))
    assert first.exceptAll(full).isEmpty() and full.exceptAll(first).isEmpty()

    # a later copy of the inputs: shipments deleted, journal rows lost and added, a note edited,
    # a facility re-rated and some geography edited
    t = Tables(spark, sf001)
    changed = tempfile.mkdtemp(prefix="trackfold-changed-")
    journal = t.shipment_journal
    late = journal.where(F.col("data.status") == "received").limit(40).withColumn(
        "updatedat", F.col("updatedat") + F.expr("INTERVAL 2 DAYS"))
    geo = t.geo
    edited_geo = geo.withColumn("data", F.when(
        F.col("data.pincode").endswith("1"),
        F.col("data").withField("zone", F.lit("Z_EDITED"))).otherwise(F.col("data")))
    tables = {
        "shipment_snapshot": t.shipment_snapshot.where(~F.col("entityid").endswith("3")),
        "geo": edited_geo,
        "shipment_journal": journal.where(~F.col("entityid").endswith("7")).unionByName(late),
        "shipment_notes": t.shipment_notes.withColumn(
            "cs_notes", F.when(F.col("note_id").endswith("1"), F.lit("edited")).otherwise(F.col("cs_notes"))),
        "facility_hub": t.facility_hub.withColumn(
            "serviceability", F.when(F.col("facility_id") % 5 == 0, F.lit("Large")).otherwise(F.col("serviceability"))),
    }
    for name in ["shipment_snapshot", "shipment_journal", "geo", "facility_hub", "volumetric",
                 "logistics_request", "shipment_notes", "event_minor", "event_major"]:
        df = tables.get(name, t.get(name))
        df.write.parquet(table_path(changed, name))
    refreshed = refresh_fact(spark, changed, root)
    rebuilt = build_fact(Tables(spark, changed))
    assert refreshed.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(refreshed).isEmpty()


def test_new_journal_files_are_folded_without_reading_the_old_ones(spark, sf001, monkeypatch):
    import trackfold.plans.incremental as inc
    from trackfold.plans.fact import build_fact

    t = Tables(spark, sf001)
    folder = tempfile.mkdtemp(prefix="trackfold-appended-")
    for name in ["shipment_snapshot", "geo", "facility_hub", "volumetric", "logistics_request", "shipment_notes"]:
        os.symlink(table_path(sf001, name), table_path(folder, name))
    journal = table_path(folder, "shipment_journal")
    parts = t.shipment_journal.randomSplit([0.6, 0.4], seed=3)
    parts[0].repartition(3).write.parquet(journal)

    read = []
    real = inc.read_files
    monkeypatch.setattr(inc, "read_files", lambda spark, table, paths, name: read.append(paths) or real(spark, table, paths, name))
    root = tempfile.mkdtemp(prefix="trackfold-appended-fact-")
    inc.refresh_fact(spark, folder, root)
    assert len(read[0]) == 3
    inc.refresh_fact(spark, folder, root)
    assert len(read) == 1  # nothing new, nothing read
    parts[1].coalesce(1).write.mode("append").parquet(journal)
    refreshed = inc.refresh_fact(spark, folder, root)
    assert len(read[1]) == 1 and not set(read[1]) & set(read[0])
    rebuilt = build_fact(Tables(spark, folder))
    assert refreshed.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(refreshed).isEmpty()


def test_replayed_batch_after_a_crash_is_not_counted_twice(spark, sf001, monkeypatch):
    from trackfold.sources.published import Published

    events = Tables(spark, sf001).event_minor
    landing = tempfile.mkdtemp(prefix="trackfold-crash-")
    parts = _split_into_files(spark, events, os.path.join(landing, "staged"), 3)
    feed = os.path.join(landing, "feed")
    os.makedirs(feed)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(feed, os.path.basename(p) + "-" + f))
    work = tempfile.mkdtemp(prefix="trackfold-crash-work-")
    kw = {"checkpoint": os.path.join(work, "cp"), "target": os.path.join(work, "table"), "files_per_batch": 1}

    real = Published.complete
    calls = []

    def crash(before):
        def complete(self, version):
            calls.append(version)
            if not before:
                real(self, version)
            raise RuntimeError("simulated loss of the process")
        return complete

    # once after the second batch became visible, once before its replay did
    second = crash(before=False)
    monkeypatch.setattr(
        Published, "complete", lambda self, version: (real if int(version.split("-")[0]) == 0 else second)(self, version)
    )
    with pytest.raises(Exception):
        jobs.event_day_counts_stream(spark, feed, **kw)
    monkeypatch.setattr(Published, "complete", crash(before=True))
    with pytest.raises(Exception):
        jobs.event_day_counts_stream(spark, feed, **kw)
    monkeypatch.setattr(Published, "complete", real)
    assert [int(v.split("-")[0]) for v in calls] == [1, 1]
    result = jobs.event_day_counts_stream(spark, feed, **kw)

    expected = (
        events.where(F.col("day").isNotNull()).groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("eventid").like("S%")).alias("bad_id_rows"))
    )
    assert_same_rows(result, expected.collect(), ["day", "rows", "bad_id_rows"])


def test_catalog_overwrite_checks_column_order(spark, sf001):
    from trackfold.plans.fact import build_fact
    from trackfold.operators.fact import FACT_COLUMN_NAMES
    from trackfold.sources.sinks import ColumnOrderMismatch, overwrite_catalog_table

    fact_rows = build_fact(Tables(spark, sf001))
    location = tempfile.mkdtemp(prefix="trackfold-catalog-")
    spark.sql("DROP TABLE IF EXISTS trackfold_fact_test")
    fact_rows.limit(0).write.option("path", os.path.join(location, "fact")).saveAsTable("trackfold_fact_test")
    try:
        overwrite_catalog_table(fact_rows, "trackfold_fact_test", FACT_COLUMN_NAMES)
        overwrite_catalog_table(fact_rows, "trackfold_fact_test", FACT_COLUMN_NAMES)
        stored = spark.table("trackfold_fact_test")
        assert stored.exceptAll(fact_rows).isEmpty() and fact_rows.exceptAll(stored).isEmpty()
        swapped = FACT_COLUMN_NAMES[1:2] + FACT_COLUMN_NAMES[:1] + FACT_COLUMN_NAMES[2:]
        with pytest.raises(ColumnOrderMismatch):
            overwrite_catalog_table(fact_rows, "trackfold_fact_test", swapped)
    finally:
        spark.sql("DROP TABLE IF EXISTS trackfold_fact_test")


def test_command_line_runner_writes_a_job_result(spark, sf001, tmp_path):
    from trackfold.__main__ import main
    from trackfold.plans.milestones import delivery_milestones

    out = str(tmp_path / "delivery")
    main(["plans.milestones.delivery_milestones", sf001, out])
    written = spark.read.parquet(out)
    expected = delivery_milestones(spark, sf001)
    assert written.columns == expected.columns
    assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty()
    with pytest.raises(SystemExit):
        main(["delivery_milestones", sf001, out])


def test_a_changed_fact_definition_recomputes_every_shipment(spark, sf001, monkeypatch):
    import trackfold.plans.incremental as inc
    from trackfold.sources.tables import Tables as T

    t = T(spark, sf001)
    history = milestone_rollup(t.shipment_journal)
    before = {r.shipment_id: r.fingerprint for r in inc.shipment_fingerprints(t, history).collect()}
    monkeypatch.setattr(inc, "DEFINITION_VERSION", inc.DEFINITION_VERSION + 1)
    after = {r.shipment_id: r.fingerprint for r in inc.shipment_fingerprints(t, history).collect()}
    assert before.keys() == after.keys()
    assert all(before[k] != after[k] for k in before)
