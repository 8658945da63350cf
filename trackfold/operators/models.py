"""Distributed models over shipment attributes, built with Spark ML.

Features come only from a shipment's own attributes; training and scoring are
Spark ML pipelines, so both run on the executors and scale with the cluster.
A held-out split (ids ending in 0 or 5) is never trained on, so its error is
an honest estimate of quality.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.functions.columns import array_length, element_or_null, join_tags
from trackfold.session import shared_folder


def held_out(shipment_id: Column) -> Column:
    """Shipments kept out of training: ids whose last digit is 0 or 5."""
    return F.substring(shipment_id, -1, 1).isin("0", "5")


@dataclass(frozen=True)
class FeatureSpec:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


def d(path: str) -> Column:
    return F.col(f"data.{path}")


def shipment_attributes(snapshot: DataFrame) -> DataFrame:
    """Attributes known when a shipment is created, flattened for modelling."""
    tags = F.lower(join_tags(d("attributes")))
    return snapshot.select(
        F.col("entityid").alias("shipment_id"),
        d("shipment_weight.physical").alias("physical_weight"),
        d("sender_weight.physical").alias("sender_weight"),
        d("system_weight.physical").alias("system_weight"),
        d("value.value").alias("shipment_value"),
        d("amount_to_collect.value").alias("amount_to_collect"),
        d("shipment_charge.total_charge.value").alias("shipment_charge"),
        array_length(d("shipment_items")).cast("double").alias("item_count"),
        array_length(d("attributes")).cast("double").alias("tag_count"),
        F.when(tags.contains("fragile"), 1.0).otherwise(0.0).alias("tag_fragile"),
        F.when(tags.contains("dangerous"), 1.0).otherwise(0.0).alias("tag_dangerous"),
        F.when(tags.contains("flash"), 1.0).otherwise(0.0).alias("tag_flash"),
        F.upper(d("size")).alias("size"),
        F.lower(d("shipping_category")).alias("shipping_category"),
        F.upper(d("payment_type")).alias("payment_type"),
        d("vendor_id").cast("string").alias("vendor"),
        F.lower(d("source_address.type")).alias("source_type"),
        F.lower(d("destination_address.type")).alias("destination_type"),
        F.lower(element_or_null(d("shipment_items"), 0).getField("seller_id")).alias("first_seller"),
        d("destination_address.pincode").alias("_dst_pin"),
        d("source_address.pincode").alias("_src_pin"),
    )


def _pipeline(spec: FeatureSpec, estimator) -> Pipeline:
    numeric = list(spec.numeric)
    imputed = [f"{c}_imp" for c in numeric]
    missing = [f"{c}_missing" for c in numeric]
    means = [f"{c}_{part}" for c in spec.categorical for part in ("mean", "rows")]
    stages = [
        Imputer(inputCols=numeric + means, outputCols=imputed + [f"{c}_imp" for c in means], strategy="median"),
        VectorAssembler(inputCols=imputed + missing + [f"{c}_imp" for c in means], outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages)


#: Rows that the overall mean counts for in the mean label of a categorical level.
SMOOTHING = 20.0


def level_means(train: DataFrame, spec: FeatureSpec, label: str) -> dict[str, DataFrame]:
    """Per categorical feature, each level's smoothed mean label and row count; every level is kept."""
    overall = train.agg(F.avg(label)).first()[0] or 0.0
    return {
        c: train.groupBy(F.coalesce(F.col(c), F.lit("<null>")).alias(f"_{c}_level")).agg(
            ((F.sum(label) + SMOOTHING * overall) / (F.count(label) + SMOOTHING)).alias(f"{c}_mean"),
            F.count(label).cast("double").alias(f"{c}_rows"),
        ).checkpoint()
        for c in spec.categorical
    }


#: Up to so many levels are sent to every executor; of more, each level's rows are joined in LEVEL_PARTS parts.
BROADCAST_LEVELS = 100_000
LEVEL_PARTS = 16


def _with_level_means(df: DataFrame, spec: FeatureSpec, category: str, means: DataFrame) -> DataFrame:
    """Rows with the means of their level; the rows of a frequent level never meet in one task."""
    same_level = F.coalesce(F.col(category), F.lit("<null>")) == F.col(f"_{category}_level")
    if means.count() <= BROADCAST_LEVELS:
        return df.join(F.broadcast(means), same_level, "left").drop(f"_{category}_level")
    parts = means.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(LEVEL_PARTS - 1))))
    part = F.pmod(F.xxhash64(*spec.numeric, *spec.categorical), F.lit(LEVEL_PARTS))
    return df.join(parts, same_level & (part == F.col("_part")), "left").drop(f"_{category}_level", "_part")


def _encoded(df: DataFrame, spec: FeatureSpec, levels: dict[str, DataFrame]) -> DataFrame:
    """Numbers with flags for missing ones, and categories by the means of their levels."""
    out = df
    for c in spec.numeric:
        out = out.withColumn(c, F.col(c).cast("double"))
        out = out.withColumn(f"{c}_missing", F.when(F.col(c).isNull(), 1.0).otherwise(0.0))
    for c, means in levels.items():
        out = _with_level_means(out, spec, c, means)
    return out


@dataclass
class FittedModel:
    pipeline: PipelineModel
    spec: FeatureSpec
    levels: dict[str, DataFrame]


#: Training rows per partition: the trees keep a partition in memory and one task reads it whole in every round.
ROWS_PER_PARTITION = 50_000


def _fit(train: DataFrame, spec: FeatureSpec, label: str, estimator) -> FittedModel:
    """Store the training rows once, encode them, and fit the pipeline on the stored result.

    The encoded rows are dealt out evenly, so the work of one task depends neither on the
    number of rows nor on how the files of the source tables are laid out.
    """
    shared_folder(train.sparkSession)
    stored = train.select(*spec.numeric, *spec.categorical, label).checkpoint()
    levels = level_means(stored, spec, label)
    partitions = math.ceil(stored.count() / ROWS_PER_PARTITION) or 1
    encoded = _encoded(stored, spec, levels).repartition(partitions).checkpoint()
    return FittedModel(_pipeline(spec, estimator).fit(encoded), spec, levels)


def fit_regressor(train: DataFrame, spec: FeatureSpec, label: str, seed: int = 7,
                  iterations: int = 40) -> FittedModel:
    """Gradient-boosted trees on log(label); predictions are exp(...) and so always positive."""
    gbt = GBTRegressor(featuresCol="features", labelCol="_log_label", predictionCol="_log_pred",
                       maxIter=iterations, maxDepth=5, stepSize=0.1, seed=seed)
    return _fit(train.withColumn("_log_label", F.log(F.col(label))), spec, "_log_label", gbt)


def predict_regressor(model: FittedModel, df: DataFrame) -> DataFrame:
    scored = model.pipeline.transform(_encoded(df, model.spec, model.levels))
    return scored.withColumn("prediction", F.exp(F.col("_log_pred")))


def fit_classifier(train: DataFrame, spec: FeatureSpec, label: str, seed: int = 7,
                   iterations: int = 40) -> FittedModel:
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxIter=iterations, maxDepth=4, stepSize=0.1, seed=seed)
    return _fit(train, spec, label, gbt)


def predict_probability(model: FittedModel, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.pipeline.transform(_encoded(df, model.spec, model.levels))
    return scored.withColumn("probability_1", vector_to_array(F.col("probability"))[1])
