"""Predictive jobs: volumetric weight regression and return-to-origin risk scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.operators import enrich
from trackfold.operators import models as M
from trackfold.sources.tables import Tables

WEIGHT_FEATURES = M.FeatureSpec(
    numeric=("physical_weight", "sender_weight", "system_weight", "shipment_value", "shipment_charge",
             "item_count", "tag_count", "tag_fragile", "tag_dangerous"),
    categorical=("size", "shipping_category", "vendor"),
)

RTO_FEATURES = M.FeatureSpec(
    numeric=("physical_weight", "sender_weight", "shipment_value", "amount_to_collect", "shipment_charge",
             "item_count", "tag_count", "tag_fragile", "tag_dangerous", "tag_flash"),
    categorical=("size", "shipping_category", "payment_type", "vendor", "source_type", "destination_type",
                 "dest_zone", "dest_state"),
)

# Weights outside (0, 9999) are placeholders of the measuring feed, not measurements.
VALID_WEIGHT_MIN = 0.0
VALID_WEIGHT_MAX = 9999.0


def volumetric_labels(volumetric: DataFrame) -> DataFrame:
    """Mean of each shipment's distinct valid volumetric weights."""
    w = F.col("volumetric_weight")
    return (
        enrich.distinct_weights(volumetric)
        .where(w.isNotNull() & (w > VALID_WEIGHT_MIN) & (w < VALID_WEIGHT_MAX))
        .groupBy(F.col("shipment_id").alias("_l"))
        .agg(F.avg("volumetric_weight").alias("label"))
    )


def volumetric_weight_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled shipments outside the held-out split; predict every shipment's volumetric weight."""
    t = Tables(spark, folder)
    attrs = M.shipment_attributes(t.shipment_snapshot)
    labelled = attrs.join(volumetric_labels(t.volumetric), F.col("shipment_id") == F.col("_l"), "inner")
    train = labelled.where(~M.held_out(F.col("shipment_id")))
    model = M.fit_regressor(train, WEIGHT_FEATURES, "label")
    return M.predict_regressor(model, attrs).select(
        "shipment_id", F.col("prediction").alias("predicted_volumetric_weight")
    )


def rto_population(t: Tables) -> DataFrame:
    """Shipments that started forward, labelled 1 when any journal row shows a return to origin."""
    j = t.shipment_journal
    per_entity = j.groupBy(F.col("entityid").alias("_p")).agg(
        F.min_by(F.col("data.shipment_type"), F.col("updatedat")).alias("_first_type"),
        F.max(
            F.when(
                F.col("data.shipment_type").isin("approved_rto", "unapproved_rto")
                | (F.lower(F.col("data.status")) == "returned_to_ekl"),
                1,
            ).otherwise(0)
        ).alias("label"),
    )
    return per_entity.where(F.col("_first_type") == "forward")


def rto_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each forward shipment's risk of turning into a return to origin."""
    t = Tables(spark, folder)
    attrs = M.shipment_attributes(t.shipment_snapshot)
    geo = t.geo.groupBy(F.col("data.pincode").alias("_gp")).agg(
            F.min(F.upper(F.col("data.zone"))).alias("dest_zone"),
            F.min(F.upper(F.col("data.state"))).alias("dest_state"),
        )
    attrs = attrs.join(geo, F.col("_dst_pin") == F.col("_gp"), "left").drop("_gp")
    population = attrs.join(rto_population(t), F.col("shipment_id") == F.col("_p"), "inner")
    train = population.where(~M.held_out(F.col("shipment_id"))).withColumn("label", F.col("label").cast("double"))
    model = M.fit_classifier(train, RTO_FEATURES, "label")
    return M.predict_probability(model, population).select(
        "shipment_id", F.col("probability_1").alias("rto_probability")
    )
