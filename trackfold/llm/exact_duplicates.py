"""Exact duplicates by a tree merge of sorted digest runs, in DataFrame operations only.

Every document belongs to one of ``RUNS`` runs.  A run holds one row per
distinct text: its digest, the identifier that would stay, and a count.  In
each binomial round, runs exchange parts: a partition takes the runs of
several senders for one part of the digest range and merges them, keeping the
best identifier per digest.  After the last round each partition holds one
part of the digest range from all runs.  The number of partitions is the same
in every round, so no partition ever gathers everything, and a text copied a
billion times reaches any merge as at most ``FAN_IN`` rows per digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.session import shared_folder

FAN_IN = 16
ROUNDS = 2
RUNS = FAN_IN**ROUNDS

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _merged(runs: DataFrame, place: Column) -> DataFrame:
    """One round: bring whole runs together by ``place``, sorted by digest, and merge rows of equal digest and length."""
    return (
        runs.withColumn("_place", place)
        .repartition("_place")
        .sortWithinPartitions("_place", "_digest", "_length")
        .groupBy("_place", "_digest", "_length")
        .agg(F.min("_best").alias("_best"), F.sum("_count").alias("_count"))
    )


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Of equal texts the one with the most characters stays, then
    the smallest id; a row without an id stays only if no other can.  A null
    text counts as empty, so null, empty and blank texts are one group.  Rows
    that repeat the id that stays are all kept.  Other columns are not read.
    """
    shared_folder(docs.sparkSession)
    original = F.coalesce(F.col(text), F.lit(""))
    digests = (
        docs.select(
            F.col(doc_id).alias("_id"),
            F.length(original).alias("_chars"),
            F.regexp_replace(original, WHITE_SPACE, "").alias("_text"),
        )
        .select(
            "_id",
            "_chars",
            F.unhex(F.sha2("_text", 256)).alias("_digest"),
            F.octet_length("_text").alias("_length"),  # merges verify it next to the digest
            F.pmod(F.xxhash64("_id", "_chars"), F.lit(RUNS)).cast("int").alias("_run"),
        )
        .checkpoint()
    )
    best = F.struct((-F.col("_chars")).alias("less"), F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"))
    runs = digests.groupBy("_run", "_digest", "_length").agg(
        F.min(best).alias("_best"), F.count(F.lit(1)).alias("_count")
    )

    # Digits of the run number give way, one per round, to digits of the digest.
    part = F.pmod(F.xxhash64("_digest"), F.lit(RUNS)).cast("int")
    merged = runs.withColumnRenamed("_run", "_place")
    for level in range(1, ROUNDS + 1):
        senders = FAN_IN ** (ROUNDS - level)
        merged = _merged(merged, (F.col("_place") % senders) + F.floor(part / senders).cast("int") * senders)
    winners = merged.select("_digest", "_length", F.col("_best.id").alias("keep_id"), F.col("_count").alias("group_size"))

    # Back down the tree: to at most one row per run and digest, then to the documents of each run.
    per_run = runs.select("_run", "_digest", "_length").join(winners, ["_digest", "_length"])
    return digests.join(per_run, ["_run", "_digest", "_length"]).select(
        F.col("_id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def exact_duplicate_report(spark, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
), g AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""
