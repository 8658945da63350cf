"""Folds and bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id as text; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """At most ``most`` labelled documents outside the held-out fold: ``_label, _text``.

    The sample goes by a hash of the id, so it is the same in every run.  Rows
    without an id or a label are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_doc"), "_doc")
        .limit(most)
    )
    texts = docs.select("doc_id", F.col("text").alias("_text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc")).select("_label", "_text")
