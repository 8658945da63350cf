"""Jobs whose result is not stated in SQL, checked by composition, laws, error bounds and held-out quality."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import journal, table
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from trackfold.operators import models as M
from trackfold.plans import audits, enrichment, fact, milestones, models, reports


def test_full_rollup_is_the_union_of_its_groups(spark, sf001):
    full = milestones.journal_milestone_rollup(spark, sf001)
    parts = [milestones.delivery_milestones, milestones.ofd_milestones, milestones.receipt_milestones,
             milestones.pickup_milestones, milestones.return_milestones]
    joined = parts[0](spark, sf001)
    for part in parts[1:]:
        joined = joined.join(part(spark, sf001), "shipment_id")
    assert len(full.columns) == 34
    assert_same_rows(joined.select(*full.columns), full.collect(), full.columns)


def test_fact_rows_equal_the_product_of_match_counts(spark, sf001):
    from trackfold.sources.tables import Tables

    t = Tables(spark, sf001)
    counts = fact.build_fact(t).groupBy("shipment_id").count()
    expected = audits.fact_multiplicity_audit(spark, sf001).select("shipment_id", "fact_rows")
    large = t.facility_hub.where(F.col("serviceability") == "Large").select("facility_id")
    # shipments the scope filter cannot touch: a known non-bulk hub, and no 'Large' facility at either end
    untouched = (
        t.shipment_snapshot
        .where(F.col("data.current_address.type").isNotNull() & (F.col("data.current_address.type") != "BULK_HUB"))
        .join(large, F.col("data.source_address.id") == F.col("facility_id"), "left_anti")
        .join(large, F.col("data.destination_address.id") == F.col("facility_id"), "left_anti")
        .select(F.col("entityid").alias("shipment_id"))
    )
    both = expected.join(untouched, "shipment_id").join(counts, "shipment_id", "left")
    assert both.count() > 1000
    assert both.where(~F.col("count").eqNullSafe(F.col("fact_rows"))).isEmpty()
    # and no shipment ever has more rows than its product
    assert counts.join(expected, "shipment_id").where(F.col("count") > F.col("fact_rows")).isEmpty()


def test_rebuilt_table_reads_back_as_the_fact(spark, sf001):
    from trackfold.sources.tables import Tables

    written = fact.shipment_fact_rebuild(spark, sf001)
    built = fact.build_fact(Tables(spark, sf001))
    assert written.columns == built.columns
    assert written.exceptAll(built).isEmpty() and built.exceptAll(written).isEmpty()


def test_territory_zone_agrees_away_from_same_city(spark, sf001):
    fz = enrichment.zone_lane_classification(spark, sf001).select("shipment_id", "finance_zone")
    tz = enrichment.territory_zone(spark, sf001)
    w = F.monotonically_increasing_id()
    a = fz.withColumn("_i", w)
    b = tz.withColumn("_i", w)
    assert a.count() == b.count()
    joined = a.join(b, ["shipment_id", "_i"])
    assert joined.where((F.col("finance_zone") != "INTRACITY") & (F.col("finance_zone") != F.col("territory_zone"))).isEmpty()


def test_any_case_receipt_is_never_later(spark, sf001):
    strict = milestones.receipt_milestones(spark, sf001)
    loose = milestones.first_hub_receipt_any_case(spark, sf001).withColumnRenamed("first_mh_tc_receive_time", "loose")
    j = strict.join(loose, "shipment_id")
    assert j.where(F.col("loose") > F.col("first_mh_tc_receive_time")).isEmpty()
    assert j.where(F.col("last_mh_tc_receive_time").isNotNull() & F.col("loose").isNull()).isEmpty()


def test_approx_distinct_within_five_percent(spark, sf001, duck_sf001):
    approx = reports.approx_distinct_shipments_per_hub_day(spark, sf001)
    exact = duck_sf001.execute(reports.APPROX_DISTINCT_EXACT_SQL).fetchall()
    got = {(r.hub_id, r.day): r.approx_shipments for r in approx.collect()}
    assert set(got) == {(h, d) for h, d, _ in exact}
    for h, d, n in exact:
        assert abs(got[(h, d)] - n) <= 0.05 * n


def test_approx_quantiles_within_five_percent(spark, sf001):
    from trackfold.sources.tables import Tables

    values = {}
    for r in reports._transit_rows(Tables(spark, sf001)).collect():
        values.setdefault(r.lane_class, []).append(r.hours)
    got = {r.lane_class: r for r in reports.approx_transit_quantiles_by_lane(spark, sf001).collect()}
    assert set(got) == set(values)
    for lane, vs in values.items():
        vs.sort()
        assert got[lane].shipments == len(vs)
        for q, field in [(0.5, "p50_hours"), (0.9, "p90_hours")]:
            exact = vs[math.ceil(q * len(vs)) - 1]
            assert abs(getattr(got[lane], field) - exact) <= 0.05 * abs(exact)


def test_volumetric_model_beats_the_median_on_held_out_shipments(spark, sf001):
    from trackfold.sources.tables import Tables

    t = Tables(spark, sf001)
    pred = models.volumetric_weight_model(spark, sf001)
    assert pred.count() == t.shipment_snapshot.count()
    assert pred.where(~(F.col("predicted_volumetric_weight") > 0)).isEmpty()
    labels = models.volumetric_labels(t.volumetric)
    j = pred.join(labels, F.col("shipment_id") == F.col("_l"))
    median = j.where(~M.held_out(F.col("shipment_id"))).approxQuantile("label", [0.5], 0.0)[0]
    r = j.where(M.held_out(F.col("shipment_id"))).agg(
        F.avg(F.abs(F.col("predicted_volumetric_weight") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("baseline"),
    ).collect()[0]
    assert r.mae <= 0.7 * r.baseline


def _one_frequent_level(spark, spec):
    """Rows of which nine in ten share a level, and the level means learnt from them."""
    rows = spark.range(400).select(
        F.col("id"), F.col("id").cast("double").alias("weight"), (F.col("id") % 7).cast("double").alias("label"),
        F.when(F.col("id") % 10 > 0, "usual").when(F.col("id") % 20 > 0, F.col("id").cast("string")).alias("kind"),
    )
    M.shared_folder(spark)
    return rows, M.level_means(rows, spec, "label")


def test_rows_are_not_dealt_out_by_their_level(spark):
    spec = M.FeatureSpec(numeric=("weight",), categorical=("kind",))
    rows, levels = _one_frequent_level(spark, spec)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = M._encoded(rows, spec, levels)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in plan


def test_weight_features_leave_shipments_where_they_are(spark, sf001):
    from trackfold.sources.tables import Tables

    attrs = M.shipment_attributes(Tables(spark, sf001).shipment_snapshot)
    M.shared_folder(spark)
    levels = M.level_means(attrs, models.WEIGHT_FEATURES, "item_count")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = M._encoded(attrs, models.WEIGHT_FEATURES, levels)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in plan


def test_many_levels_are_joined_in_parts_with_the_same_result(spark, monkeypatch):
    spec = M.FeatureSpec(numeric=("weight",), categorical=("kind",))
    rows, levels = _one_frequent_level(spark, spec)
    rows = rows.union(spark.sql("SELECT 400L, CAST(NULL AS DOUBLE), 0D, 'unseen'"))
    expected = M._encoded(rows, spec, levels).collect()
    monkeypatch.setattr(M, "BROADCAST_LEVELS", 1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = M._encoded(rows, spec, levels)
        assert "_part" in parts._jdf.queryExecution().executedPlan().toString()
        assert sorted(parts.collect(), key=lambda r: r.id) == sorted(expected, key=lambda r: r.id)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(expected) == 401


def test_training_rows_are_dealt_out_evenly_whatever_the_source_layout(spark, monkeypatch):
    from pyspark.ml import Estimator
    from pyspark.ml.feature import SQLTransformer

    class PartitionSizes(Estimator):
        def _fit(self, dataset):
            self.sizes = [r["count"] for r in dataset.groupBy(F.spark_partition_id()).count().collect()]
            return SQLTransformer(statement="SELECT * FROM __THIS__")

    monkeypatch.setattr(M, "ROWS_PER_PARTITION", 100, raising=False)
    spec = M.FeatureSpec(numeric=("weight",), categorical=("kind",))
    rows, _ = _one_frequent_level(spark, spec)
    seen = PartitionSizes()
    M._fit(rows.coalesce(1), spec, "label", seen)
    assert sum(seen.sizes) == 400
    assert len(seen.sizes) == 4 and max(seen.sizes) <= 110


@pytest.mark.skipif(not os.path.isdir(data_dir("sf0.1")), reason="needs the sf0.1 tables")
def test_rto_model_ranks_held_out_returns(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from trackfold.sources.tables import Tables

    folder = data_dir("sf0.1")
    scores = models.rto_risk_model(spark, folder)
    t = Tables(spark, folder)
    pop = models.rto_population(t).join(t.shipment_snapshot, F.col("_p") == F.col("entityid"), "left_semi")
    assert scores.count() == pop.count()
    assert scores.where(~F.col("rto_probability").between(0, 1)).isEmpty()
    held = scores.join(pop, F.col("shipment_id") == F.col("_p")).where(M.held_out(F.col("shipment_id")))
    counts = {r.label: r["count"] for r in held.groupBy("label").count().collect()}
    assert counts.get(1, 0) >= 20 and counts.get(0, 0) >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="rto_probability", labelCol="label").evaluate(
        held.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.65


def test_day_based_jobs_do_not_depend_on_the_session_time_zone(spark, sf001):
    import datetime as dt

    def collected(job):
        def norm(v):
            if isinstance(v, dt.datetime):
                return v.timestamp()
            return round(v, 6) if isinstance(v, float) else v
        return sorted(tuple(norm(x) for x in r) for r in job(spark, sf001).collect())

    jobs = [reports.hub_daily_receipts, reports.daily_pending_backlog, audits.event_late_arrival_audit,
            reports.hub_dwell_times]
    utc = [collected(j) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        other = [collected(j) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_backlog_fills_days_without_rows_and_scans_the_journal_once(spark, tmp_path):
    rows = [
        journal("a", "2026-01-01 08:00:00", "received"),
        journal("b", "2026-01-01 09:00:00", "received"),
        journal("a", "2026-01-04 10:00:00", "delivered"),
        journal("c", "2026-01-05 10:00:00", "received"),
    ]
    table(spark, "shipment_journal", rows).write.parquet(str(tmp_path / "shipment_journal.parquet"))
    backlog = reports.daily_pending_backlog(spark, str(tmp_path))
    got = [(r.day.day, r.active_shipments, r.pending_shipments) for r in backlog.orderBy("day").collect()]
    assert got == [(1, 2, 2), (2, 2, 2), (3, 2, 2), (4, 2, 1), (5, 3, 2)]
    plan = backlog._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
