"""Mix sources to target weights through a multivariate-hypergeometric splitting tree.

Every source's documents fall into blocks of about ``BLOCK_WORDS`` words by a
hash.  A source's target is met by whole passes over its blocks plus the first
blocks of one more pass; of the block in which that pass ends, documents are
taken one by one while they fit.  The taken blocks of all sources are then dealt
to output shards: a tree halves the shards again and again, and at each node a
multivariate hypergeometric draw says how many blocks of each source go left.
Shards so get disjoint blocks in exact total numbers, and each shuffles its own
documents.  Every draw is seeded by its place, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trackfold.session import shared_folder

BLOCK_WORDS = 200_000
SHARD_WORDS = 5_000_000
WEIGHTS = (5.0, 2.0, 1.0)
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` times all sizes by weight; no source gets over ``most`` times its size.

    What a source cannot take is shared again by weight among the others.
    """
    left, open_ = share * sum(sizes), [i for i, size in enumerate(sizes) if size > 0]
    target = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            target[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return target


def deal_blocks(quotas: np.ndarray, shards: int, source: np.ndarray, ticket: np.ndarray, seed: int = SEED) -> np.ndarray:
    """The output shard of some blocks, given every source's number of blocks.

    ``ticket`` numbers the blocks of a source from 0.  Only nodes on the way
    to these blocks are drawn, so tasks agree without sharing a table.
    """
    out = np.zeros(len(ticket), dtype=np.int64)
    stack = [(0, shards, quotas.astype(np.int64), np.arange(len(ticket)), ticket.astype(np.int64))]
    while stack:
        low, high, quota, rows, number = stack.pop()
        if high - low == 1 or not len(rows):
            out[rows] = low
            continue
        middle = (low + high) // 2
        total = int(quota.sum())
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(quota, total * (middle - low) // (high - low), method="marginals")
        goes_left = number < left[source[rows]]
        stack.append((low, middle, left, rows[goes_left], number[goes_left]))
        right = ~goes_left
        stack.append((middle, high, quota - left, rows[right], number[right] - left[source[rows[right]]]))
    return out


def permuted(number: np.ndarray, quota: int, seed: int = SEED) -> np.ndarray:
    """Give the blocks 0 to ``quota - 1`` of one source another order, the same in every task."""
    draw = np.random.default_rng([seed, quota])
    step = 1
    while quota > 2 and gcd(step := int(draw.integers(1, quota)), quota) > 1:
        pass
    return (number * step + int(draw.integers(quota))) % quota


def _while_they_fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one block's documents in hash order, those that fit into what the target still lacks."""
    rows = rows.sort_values(["_order", "doc_id", "size"])
    lack, taken = float(rows["_lack"].iloc[0]), []
    for size in rows["size"]:
        taken.append(0 < size <= lack)
        lack -= size if taken[-1] else 0
    return rows.loc[taken, ["_row", "_source", "_block", "_pass"]]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of whole documents from ``doc_id, text, source``.

    Sources take ``weights`` in turn, by name and with null last, and together
    ``share`` times all words, each at most ``most`` times its own.  Returns
    two tables: all documents (``doc_id, size, source, source_size, target``
    and a row key ``_row``), and the mix: one row per copy of a taken document
    with ``_row, shard, place``; ``place`` orders a shard's documents at
    random.  Documents without words are never taken.  Rows that repeat both id
    and text are taken together, and their joint size counts; null ids are allowed.  One row per source passes through the
    driver, as the weights do.
    """
    shared_folder(docs.sparkSession)
    sized = (
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("_text"))
        .groupBy("doc_id", "_text")
        .agg(F.min("source").alias("source"), F.sum("size").alias("size"))
        .checkpoint()
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in totals]
    target = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    blocks = [max(1, round(size / BLOCK_WORDS)) for size in sizes]
    plan = docs.sparkSession.createDataFrame(
        [(i, r["source"], int(r["source_size"]), t, b) for i, (r, t, b) in enumerate(zip(totals, target, blocks))],
        "_source int, _name string, source_size long, target double, _blocks int",
    )
    draw = F.xxhash64("doc_id", "_text", F.lit(seed))
    documents = (
        sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_name")))
        .select(
            "doc_id", "source", "size", "source_size", "target", "_source",
            F.pmod(draw, F.col("_blocks")).cast("int").alias("_block"),
            draw.alias("_row"),
        )
    )

    # Whole passes over a source's blocks, then blocks of one more pass up to the target.
    per_block = documents.groupBy("_source", "_block").agg(
        F.sum("size").alias("_words"), F.first("source_size").alias("_size"), F.first("target").alias("_target")
    )
    so_far = F.coalesce(F.sum("_words").over(W.partitionBy("_source").orderBy("_block").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    passes = F.floor(F.col("_target") / F.greatest("_size", F.lit(1))).cast("int")
    rest = F.col("_target") - passes * F.col("_size")
    reached = per_block.select("_source", "_block", passes.alias("_passes"), (rest - so_far).alias("_lack"), "_words")
    tickets = reached.select(
        "_source", "_block", "_lack",
        F.explode(F.sequence(F.lit(0), F.col("_passes"))).alias("_pass"),
        (F.col("_pass") < F.col("_passes")).alias("_always"),
        (F.col("_lack") >= F.col("_words")).alias("_fits"),
    ).where("_always or _lack > 0").checkpoint()
    quotas = {r["_source"]: r["count"] for r in tickets.groupBy("_source").count().collect()}
    quota = np.array([quotas.get(i, 0) for i in range(len(sizes))], dtype=np.int64)
    shards = max(1, round(sum(target) / SHARD_WORDS))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            source = frame["_source"].to_numpy()
            number = frame["_pass"].to_numpy() * np.array(blocks)[source] + frame["_block"].to_numpy()
            for i in np.unique(source):
                number[source == i] = permuted(number[source == i].astype(np.int64), int(quota[i]), seed + int(i))
            yield frame.assign(shard=deal_blocks(quota, shards, source, number, seed))

    dealt = tickets.mapInPandas(
        deal, "_source int, _block int, _lack double, _pass int, _always boolean, _fits boolean, shard long"
    )
    whole = documents.where("size > 0").join(dealt.where("_always or _fits").select("_source", "_block", "_pass", "shard"), ["_source", "_block"])
    last = dealt.where("not (_always or _fits)")
    partly = (
        documents.where("size > 0").join(last.select("_source", "_block", "_pass", "_lack"), ["_source", "_block"])
        .select("_row", "doc_id", "size", "_source", "_block", "_pass", "_lack", F.xxhash64("_row", F.lit(seed + 1)).alias("_order"))
        .groupBy("_source", "_block")
        .applyInPandas(_while_they_fit, "_row long, _source int, _block int, _pass int")
        .join(last.select("_source", "_block", "shard"), ["_source", "_block"])
    )
    mix = whole.select("_row", "_pass", "shard").unionByName(partly.select("_row", "_pass", "shard"))
    place = F.xxhash64("_row", "_pass", "shard", F.lit(seed + 2))
    return documents.drop("_source", "_block"), mix.select("_row", "shard", place.alias("place"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as taken, shuffled inside each output shard."""
    _, mix = mix_sources(docs, **options)
    key = F.xxhash64("doc_id", F.xxhash64("text"), F.lit(options.get("seed", SEED)))
    taken = docs.select(key.alias("_row"), F.struct("*").alias("_document")).join(mix, "_row")
    return taken.repartition("shard").sortWithinPartitions("shard", "place").select("_document.*")


def mixing_report(spark, folder: str) -> DataFrame:
    """For every document, how many of its words the mix takes, repeats counted."""
    documents, mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    copies = mix.groupBy("_row").agg(F.count(F.lit(1)).alias("_copies"))
    return documents.join(copies, "_row", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("_copies", F.lit(0))).alias("taken"), "source"
    )
