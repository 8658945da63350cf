"""Exact top-k search by integer inner product, pruned a block at a time.

Vectors are cut into blocks by id range.  A block keeps its largest and smallest
value per term, so the sum over a query's terms bounds every score inside.  A
query visits blocks from the highest bound down and stops once the bound falls
below its k-th best score.  Queries and vectors meet in a grid of groups, each
cell a task of bounded size, and the cells' best few are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trackfold.session import shared_folder

BLOCK = 256
QUERY_GROUP, VECTOR_GROUP = 4096, 8192
SCALE = 256


def _quantised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Integer codes ``floor(256 * x)`` of the vectors without null or non-finite components."""
    for batch in batches:
        ids, codes = [], []
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if i is None or not vector.is_valid or vector.values.null_count:
                continue
            values = np.asarray(vector.values, dtype=np.float64)
            if np.isfinite(values).all():
                ids.append(i)
                codes.append(np.floor(SCALE * values).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.binary())], names=["vec_id", "codes"])


def _matrix(codes: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    out = np.zeros((len(codes), width))
    for row, code in zip(out, codes):
        row[: len(code) // 8] = np.frombuffer(code)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point as long as every sum stays below 2**53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_in_cell(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one cell for each of its queries: ``query_id, vec_id, score``."""
    vectors = vectors.sort_values("vec_id")
    width = max(queries["codes"].str.len().max(), vectors["codes"].str.len().max()) // 8 if len(queries) and len(vectors) else 0
    q, v = _matrix(queries["codes"], width), _matrix(vectors["codes"], width)
    own, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    none = np.iinfo(np.int64).min
    best = np.full((len(q), k), none)
    who = np.full((len(q), k), np.iinfo(np.int64).max)
    if len(q) and len(v):
        first = np.arange(0, len(v), BLOCK)
        high, low = np.maximum.reduceat(v, first), np.minimum.reduceat(v, first)
        bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
        bound += np.abs(bound) * 1e-12 + 1  # never below the exact bound
        order = np.argsort(-bound, axis=1, kind="stable")
        live = np.arange(len(q))
        for turn in range(len(first)):
            block = order[live, turn]
            open_ = bound[live, block] >= best[live, -1]
            live, block = live[open_], block[open_]
            if not len(live):
                break
            for b in np.unique(block):
                rows = live[block == b]
                inside = slice(first[b], first[b] + BLOCK)
                score = _products(q[rows], v[inside])
                name = np.broadcast_to(ids[inside], score.shape)
                score = np.where(name == own[rows][:, None], none, score)
                top = np.argsort(~score, axis=1, kind="stable")[:, :k]
                score = np.concatenate([best[rows], np.take_along_axis(score, top, 1)], axis=1)
                name = np.concatenate([who[rows], np.take_along_axis(name, top, 1)], axis=1)
                pick = np.lexsort((name, ~score), axis=1)[:, :k]
                best[rows], who[rows] = np.take_along_axis(score, pick, 1), np.take_along_axis(name, pick, 1)
    row, column = np.nonzero(best > none)
    return pd.DataFrame({"query_id": own[row], "vec_id": who[row, column], "score": best[row, column]})


def top_scores(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every vector whose id is divisible by ``every``.

    Reads ``vec_id, embedding``; returns ``query_id, rank, vec_id, score``,
    ties to the smaller id.  A vector is never its own result.  Vectors that
    are null or hold a null or non-finite component, and rows without an id,
    take no part.  Shorter vectors count as filled up with zeros.  Rows that
    repeat an id are results of their own.
    """
    shared_folder(vectors.sparkSession)
    codes = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        _quantised, "vec_id long, codes binary"
    ).checkpoint()
    queries = codes.where(F.col("vec_id") % every == 0)
    total, asked = codes.count(), queries.count()
    across, down = max(1, -(-asked // QUERY_GROUP)), max(1, -(-total // VECTOR_GROUP))
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", group(across).alias("_q"), all_of(down).alias("_v"))
    right = codes.select("*", all_of(across).alias("_q"), group(down).alias("_v"))
    found = (
        left.groupBy("_q", "_v")
        .cogroup(right.groupBy("_q", "_v"))
        .applyInPandas(lambda a, b: best_in_cell(a, b, k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_scores_report(spark, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_scores(spark.read.parquet(f"{folder}/embeddings.parquet"))


TOP_SCORES_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS codes
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), s AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.codes::DOUBLE[], c.codes::DOUBLE[])::BIGINT AS score
    FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, rank, vec_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM s
) WHERE rank <= 5
"""
