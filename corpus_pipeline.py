"""From raw documents to tokens: quality filter, exact and near duplicates, source mix, encoding.

Every stage takes ``(spark, docs, sf_dir)`` and works on what the stage before
kept.  All but the last return the columns of ``documents``.  ``run`` writes
each stage's result as Parquet into the shared folder and reads it for the next.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.byte_pairs import encode_and_decode, vocabulary_path
from trackfold.llm.exact_duplicates import exact_duplicates
from trackfold.llm.line_quality import score_quality, train_quality
from trackfold.llm.mixing import mixed_documents
from trackfold.llm.near_duplicates import near_duplicates
from trackfold.session import shared_folder

KEEP_FROM = 0.7
#: Share of common shingles, in percent, from which documents are near copies.
NEAR_PERCENT = 80


def _only(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], once: bool = False) -> DataFrame:
    """Rows of ``docs`` whose ids ``choose`` returns, given ``doc_id, text``.

    Rows without an id are told apart by their text.  With ``once``, one row stays of those that repeat both.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    chosen = choose(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key")).distinct()
    kept = docs.select(key.alias("key"), F.struct("*").alias("row")).join(chosen, "key", "left_semi")
    if once:
        kept = kept.groupBy("key", F.xxhash64("row.text").alias("text")).agg(F.first("row").alias("row"))
    return kept.select("row.*")


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad; repeated rows share their fate."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")

    def good(texts: DataFrame) -> DataFrame:
        return score_quality(texts, train_quality(texts, labels, F.lit(False))).where(F.col("score") >= KEEP_FROM)

    return _only(docs, good)


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of those that repeat id and text."""
    return _only(docs, lambda texts: exact_duplicates(texts).where("kept"), once=True)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _only(docs, lambda texts: near_duplicates(texts, percent=NEAR_PERCENT).where("kept"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text: ``doc_id, ids, text``, the text as its ids decode."""
    return encode_and_decode(docs, vocabulary_path())


STAGES = [
    ("quality classifier", quality_stage),
    ("exact duplicates", exact_stage),
    ("near duplicates", near_stage),
    ("source mix", mixing_stage),
    ("token encoding", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    base = f"{shared_folder(spark)}/trackfold/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
