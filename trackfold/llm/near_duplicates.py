"""Near-duplicate documents by SetSketch registers, likelihood estimates and full verification.

Every document is the set of its distinct five-word shingles.  Its SetSketch
(Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB
2021) holds, per register, the smallest of exponentially distributed values
over the set, on a truncated logarithmic scale.  Registers of a union are the
registers' maxima, and two sets agree in a register with about their Jaccard
similarity.  Hence:

1. documents with equal sets form one class, and only its smallest id goes on;
2. classes that agree in a whole band of registers are candidates, and chains
   of candidates form candidate clusters;
3. inside each cluster, the joint likelihood of two sketches tells which pairs
   can reach the threshold; those are verified on their full shingle sets;
4. the verified links' connected components are the groups of near copies.

A cluster of thousands of copies is cut into blocks, and each pair of blocks
is its own task.  A task returns only a spanning forest of its links, so a
group never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.llm.flat_text import GOLDEN, mix, pieces, shingle_sets, text_arrays
from trackfold.operators.components import connected_components
from trackfold.session import shared_folder

REGISTERS = 256
BAND_ROWS = 10
BANDS = 60
#: The registers of each band: 60 fixed random choices of ten, so that few registers serve many bands.
BAND_REGISTERS = np.argsort(mix(np.arange(1, BANDS * REGISTERS + 1, dtype=np.uint64) * GOLDEN).reshape(BANDS, -1))[:, :BAND_ROWS]
#: Base of the registers' logarithmic scale, rate of the exponential values, and largest register value.
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
#: A pair is dismissed unverified when the threshold is less likely than the best estimate by this log ratio (five sigma).
LOG_RATIO = 12.5
#: Documents of a candidate cluster per block.
BLOCK = 1000


def _draw(
    least: np.ndarray, limit: np.ndarray, of: np.ndarray, state: np.ndarray, at: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw the next ``steps`` points of each element, lower the minima, and return the elements still below their limit."""
    z = mix(state[:, None] + np.arange(1, steps + 1, dtype=np.uint64) * GOLDEN)
    register = (z & np.uint64(REGISTERS - 1)).view(np.int64)
    z >>= np.uint64(11)
    gaps = z.astype(np.float64)
    gaps += 0.5
    gaps *= 2.0**-53
    np.log(gaps, out=gaps)
    gaps /= -REGISTERS
    points = np.cumsum(gaps, axis=1) if steps > 1 else gaps
    points += at[:, None]
    row, column = np.nonzero(points <= limit[of][:, None])
    np.minimum.at(least.reshape(-1), of[row] * REGISTERS + register[row, column], points[row, column])
    more = np.flatnonzero(points[:, -1] <= limit[of])
    return of[more], state[more] + np.uint64(steps * int(GOLDEN) % 2**64), points[more, -1]


def set_sketches(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row per set; ``sets[first[i]:first[i + 1]]`` are the hashes of set ``i``.

    Each element is a stream of exponentially spaced points that fall on random
    registers (their number is a power of two).  Only points up to a limit are drawn: the limit leaves no
    register of the set empty, so larger points could not lower a minimum.
    """
    sizes = np.diff(first)
    least = np.full((len(sizes), REGISTERS), np.inf)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    todo, reach = sizes > 0, np.log(REGISTERS) + 3
    while todo.any():
        limit = reach / np.maximum(sizes, 1)
        # Elements of small sets need many points each: draw those in longer runs.
        run = np.where(todo, 2 ** np.log2(np.maximum(limit * REGISTERS / 2, 1)).astype(int), 0)
        for steps in np.unique(run[todo]).tolist():
            of = owner[run[owner] == steps]
            state, at = sets[run[owner] == steps], np.zeros(len(of))
            while len(of):
                of, state, at = _draw(least, limit, of, state, at, steps)
        todo &= np.isinf(least).any(axis=1)
        reach *= 3
    with np.errstate(divide="ignore"):
        scaled = np.floor(1 - np.log(least / RATE) / np.log(BASE))
    return np.clip(scaled, 0, TOP).astype(np.uint16)


def band_rows(percent: int) -> int:
    """Registers per band, so few that pairs at the threshold share a band as surely as at 85 percent with ``BAND_ROWS``."""
    if percent >= 85:
        return BAND_ROWS
    return max(1, int(BAND_ROWS * np.log(0.85) / np.log(max(percent, 1) / 100)))


def band_keys(sketches: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN, (len(sketches), 1))
    for k in range(rows):
        keys *= GOLDEN
        keys += sketches[:, BAND_REGISTERS[:, k]]
        keys = mix(keys)
    return keys.view(np.int64)


def _log_likelihood(j: np.ndarray, u: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Log likelihood of similarity ``j`` for sets with shares ``u`` and ``1 - u`` of their summed sizes.

    ``above`` and ``below`` count the registers in which the first sketch is
    the larger or the smaller one.
    """
    v = 1 - u
    p = lambda x: np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)
    more, less = p(u - v * j), p(v - u * j)
    same = np.maximum(1 - more - less, 1e-12)
    return above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)


def likely_pairs(sketches: np.ndarray, sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose sketches allow a similarity of ``threshold``, the most similar first."""
    left, right, same = [], [], []
    grid = np.linspace(0, 1, 41)
    for i in range(len(sizes) - 1):
        rest = np.arange(i + 1, len(sizes))
        rest = rest[np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i]) - 1e-9]
        above = (sketches[rest] < sketches[i]).sum(axis=1)
        below = (sketches[rest] > sketches[i]).sum(axis=1)
        u = sizes[i] / (sizes[i] + sizes[rest])
        top = np.minimum(u / (1 - u), (1 - u) / u)
        at_least = _log_likelihood(np.minimum(threshold, top), u, above, below)
        best = _log_likelihood(np.minimum(grid[:, None], top), u, above, below).max(axis=0)
        agree = REGISTERS - above - below
        near = (best - at_least < LOG_RATIO) | (agree >= threshold * REGISTERS)
        left.append(np.full(near.sum(), i))
        right.append(rest[near])
        same.append(agree[near])
    if not left:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    order = np.argsort(-np.concatenate(same), kind="stable")
    return np.concatenate(left)[order], np.concatenate(right)[order]


def _links(percent: int, rows: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the verified links among the documents of one task."""
    data, offsets = text_arrays(pa.array(rows["_text"], type=pa.large_string()))
    hashes, first = shingle_sets(data, offsets)
    sizes = np.diff(first)
    left, right = likely_pairs(set_sketches(hashes, first), sizes, percent / 100)
    sets = [hashes[a:b] for a, b in zip(first, first[1:])]
    ids = rows["_id"].tolist()
    seen: dict[int, int] = {}
    group = [seen.setdefault(x, i) for i, x in enumerate(ids)]  # texts under one id are one document

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    found = []
    for a, b in zip(left.tolist(), right.tolist()):
        ra, rb = root(a), root(b)
        if ra == rb:
            continue
        both = np.concatenate([sets[a], sets[b]])
        both.sort(kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        if 100 * shared >= percent * (len(both) - shared):
            group[ra] = rb
            found.append((ids[a], ids[b]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _sketch_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_arrays(batch.column(1))
        for i, j in pieces(offsets):
            hashes, first = shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            sizes = np.diff(first)
            sums = np.zeros((2, len(hashes) + 1), dtype=np.uint64)
            np.cumsum(hashes, out=sums[0, 1:])
            np.cumsum(mix(hashes ^ GOLDEN), out=sums[1, 1:])
            digest = (sums[:, first[1:]] - sums[:, first[:-1]]).view(np.int64)
            keys = band_keys(set_sketches(hashes, first), rows)
            full = np.flatnonzero(sizes)
            ends = np.zeros(len(sizes) + 1, dtype=np.int32)
            np.cumsum(np.where(sizes > 0, BANDS, 0), out=ends[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(i, j - i),
                    pa.array(sizes, type=pa.int64()),
                    pa.array(digest[0]),
                    pa.array(digest[1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].reshape(-1))),
                ],
                names=["_id", "_n", "_d1", "_d2", "_bands"],
            )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks it.
    A null or blank text has no shingles and links with nothing.  Rows that
    repeat an id are each judged by their own text.  Rows without an id take
    their text's component, if it has one, and are kept.  Other columns of ``docs`` are not read.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    rows = band_rows(percent)
    sketched = texts.mapInArrow(
        lambda batches: _sketch_batches(batches, rows), "_id long, _n long, _d1 long, _d2 long, _bands array<long>"
    ).checkpoint()

    same_set = ["_n", "_d1", "_d2"]
    classes = sketched.where("_n > 0").groupBy(*same_set).agg(F.min("_id").alias("_class"))
    heads = classes.select(F.col("_class").alias("_id")).distinct()
    banded = sketched.join(heads, "_id", "left_semi").select("_id", F.explode("_bands").alias("_band"))
    buckets = banded.groupBy("_band").agg(F.min("_id").alias("b"), F.max("_id").alias("_last")).where("b < _last")
    candidates = banded.join(buckets, "_band").where("_id != b").select(F.col("_id").alias("a"), "b").distinct()
    clusters = connected_components(None, candidates)

    blocks = F.ceil(F.col("component_size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    placed = (
        clusters.select("node", "component_id", mine.alias("_mine"), other.alias("_other"))
        .select("node", "component_id", F.least("_mine", "_other").alias("_i"), F.greatest("_mine", "_other").alias("_j"))
    )
    links = (
        texts.join(placed, F.col("_id") == F.col("node"))
        .groupBy("component_id", "_i", "_j")
        .applyInPandas(lambda rows: _links(percent, rows), "a long, b long")
    )
    groups = connected_components(None, links).select(F.col("node").alias("_class"), "component_id")
    members = sketched.select("_id", *same_set).join(classes, same_set, "left").join(groups, "_class", "left")
    component = F.coalesce("component_id", "_class", "_id")
    return members.select(
        F.col("_id").alias("doc_id"),
        F.col("_n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """For every document, its group of near copies and whether it is the one that stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
