"""Align the tokens of two tokenizers over the same text, and count which tokens meet.

Both token sequences spell the same bytes.  One numpy state vector holds a
pointer into each for many stretches of text at once.  Every step emits the pair
of tokens under the pointers as linked, then advances the pointer whose token
ends first, or both where they end together, which is a cut.  Finished
stretches leave the vector.  Long texts are several stretches, so no text holds
up the others.

A second pass looks up how many documents link each pair.  Counts of the most
frequent pairs, a bounded number, are sent to all tasks; rarer pairs are joined.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trackfold.llm.byte_pairs import BytePairs, Encoder, vocabulary_path
from trackfold.llm.flat_text import pieces, spans, text_arrays
from trackfold.session import delete_folder, shared_folder

#: First tokenizer's tokens that one place of the state vector works off.
STRETCH = 64
#: Pairs whose counts are sent to all tasks, at most; the most frequent ones.
FREQUENT_PAIRS = 1_500_000


@dataclass
class Tokens:
    """Token ids of some texts: ``first[i]:first[i + 1]`` are those of text ``i``; ``ends`` are byte positions over all texts."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def align(a: Tokens, b: Tokens, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link overlapping tokens of texts that ``a`` and ``b`` spell alike.

    Returns the token numbers of all links, ordered by ``a`` and then ``b``,
    and for each link whether both of its tokens end there.
    """
    counts = -(-np.diff(a.first) // stretch)
    text = np.repeat(np.arange(len(counts)), counts)
    at = a.first[text] + (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) * stretch
    last = np.minimum(at + stretch, a.first[text + 1])
    # A stretch starts with the token of b that holds its first byte.
    begins = np.concatenate([[0], a.ends])[at]
    other = np.searchsorted(b.ends, begins, "right")
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(at):
        difference = a.ends[at] - b.ends[other]
        found.append((at, other, difference == 0))
        at, other = at + (difference <= 0), other + (difference >= 0)
        going = at < last
        if not going.all():
            at, other, last = at[going], other[going], last[going]
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=bool),)
    left, right, cut = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(left + right, kind="stable")  # grows by one or two with every link, also across texts
    return left[order], right[order], cut[order]


class PieceTokenizer:
    """A sentencepiece model with the bytes that each of its pieces stands for."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        written = [self._written(i) for i in range(size)]
        self.lengths = np.array([len(w) for w in written], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(written), dtype=np.uint8)

    def _written(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the offset of each text's ids."""
        ids = self.model.encode(texts, num_threads=1)
        first = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int64, int(first[-1])), first


def _without_texts(ids: np.ndarray, first: np.ndarray, drop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remove all ids of some texts."""
    counts = np.diff(first)
    return ids[np.repeat(~drop, counts)], np.concatenate([[0], np.cumsum(np.where(drop, 0, counts))])


class _Decimals:
    """Writes many numbers in decimal digits, each followed by a separator."""

    def __init__(self, size: int):
        written = [str(i).encode() for i in range(size)]
        self.lengths = np.array([len(w) for w in written], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(written), dtype=np.uint8)

    def write(self, numbers: np.ndarray, after: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The text, and where each number's separator ends."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths + 1)
        out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
        out[spans(ends - lengths - 1, lengths)] = self.bytes[spans(self.starts[numbers], lengths)]
        out[ends - 1] = after
        return out.tobytes(), ends


def _group_digests(a: Tokens, b: Tokens, left: np.ndarray, right: np.ndarray, cut: np.ndarray, digits: _Decimals) -> list[str]:
    """SHA-256 per text of its groups, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
    # Sorted by group and side, each token follows those before it in its own sequence.
    cut_a, cut_b = np.zeros(len(a.ids), dtype=bool), np.zeros(len(b.ids), dtype=bool)
    cut_a[left[cut]], cut_b[right[cut]] = True, True
    group = np.concatenate([np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b])
    side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
    order = np.argsort(group * 2 + side, kind="stable")
    comma, bar, semicolon = np.frombuffer(b",|;", dtype=np.uint8)
    after = np.concatenate([np.where(cut_a, bar, comma), np.where(cut_b, semicolon, comma)])
    written, ends = digits.write(np.concatenate([a.ids, b.ids])[order], after[order])
    tokens = a.first + b.first
    bounds = np.concatenate([[0], ends])[tokens].tolist()
    return [hashlib.sha256(written[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds, bounds[1:])]


def _pairs_per_text(a: Tokens, b: Tokens, left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Distinct id pairs of each text as ``a * width + b``, how often each is linked, and each text's first pair."""
    text = np.searchsorted(a.first, left, "right") - 1
    key = a.ids[left] * width + b.ids[right]
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])])) if len(key) else order
    times = np.diff(np.append(new, len(key)))
    return key[new], times, np.searchsorted(text[new], np.arange(len(a.first)))


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Link the tokens of every whole text: counts, digest of the groups, and the distinct id pairs.

    A pair is ``a * size of b's vocabulary + b``.  The text is read with a space
    before it, as the piece model adds one.  Texts that are null or empty, or
    that either tokenizer does not spell exactly so, have no tokens.  Null and
    repeated ids are passed on; other columns are not read.
    """
    pairs = BytePairs(byte_vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, other = Encoder(pairs, specials=False), PieceTokenizer(piece_model)
        width = len(other.lengths)
        digits = _Decimals(max(width, len(pairs.lengths)))
        for batch in batches:
            for i, j in pieces(text_arrays(batch.column(1))[1]):
                texts = batch.column(1).slice(i, j - i).fill_null("").to_pylist()
                part, bounds = text_arrays(pa.array([" " + t for t in texts], pa.large_string()))
                ids_a, first_a = encoder.encode(part, bounds)
                ids_b, first_b = other.encode(texts)
                ends_b = np.concatenate([[0], np.cumsum(other.lengths[ids_b])])
                spelled = other.bytes[spans(other.starts[ids_b], other.lengths[ids_b])]
                unlike = (np.diff(bounds) < 2) | (np.diff(ends_b[first_b]) != np.diff(bounds))
                if unlike.any() or not np.array_equal(spelled, part):
                    for t in np.flatnonzero(~unlike):
                        own = spelled[ends_b[first_b[t]] : ends_b[first_b[t + 1]]]
                        unlike[t] = not np.array_equal(own, part[bounds[t] : bounds[t + 1]])
                    ids_a, first_a = _without_texts(ids_a, first_a, unlike)
                    ids_b, first_b = _without_texts(ids_b, first_b, unlike)
                a = Tokens(ids_a, np.cumsum(pairs.lengths[ids_a]), first_a)
                b = Tokens(ids_b, np.cumsum(other.lengths[ids_b]), first_b)
                left, right, cut = align(a, b)
                links = np.searchsorted(left, a.first)
                groups = np.concatenate([[0], np.cumsum(cut)])[links]
                key, times, first = _pairs_per_text(a, b, left, right, width)
                first = pa.array(first.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i),
                        *[pa.array(np.diff(x)) for x in (a.first, b.first, groups, links)],
                        pa.array(_group_digests(a, b, left, right, cut, digits), pa.string()),
                        pa.ListArray.from_arrays(first, pa.array(key)),
                        pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32))),
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``pair, count, best``: in how many documents a pair is linked, and whether that is the highest count of its ``a``."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("_a", F.floor(F.col("pair") / width))
    highest = counts.groupBy(F.col("_a").alias("_token")).agg(F.max("count").alias("_highest"))
    return counts.join(highest, F.col("_a") == F.col("_token")).select("pair", "count", (F.col("count") == F.col("_highest")).alias("best"))


def _frequent(counts: DataFrame, most: int) -> int:
    """The lowest count from which on there are at most ``most`` pairs, found from a table of a few hundred rows."""
    steps = counts.groupBy(F.floor(F.log2("count") * 16).alias("step")).agg(F.count(F.lit(1)).alias("pairs"), F.min("count").alias("from"))
    lowest, total = np.iinfo(np.int64).max, 0
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        total += row["pairs"]
        if total > most:
            break
        lowest = row["from"]
    return int(lowest)


def with_pair_counts(aligned: DataFrame, counts: DataFrame, most: int = FREQUENT_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to ``aligned``, whose rows need a unique ``_row``."""
    lowest = _frequent(counts, most)
    known = counts.where(F.col("count") >= lowest).toArrow().sort_by("pair")
    keys, values, best = known["pair"].to_numpy(), known["count"].to_numpy(), known["best"].to_numpy(zero_copy_only=False)
    sent = aligned.sparkSession.sparkContext.broadcast((keys, values, best))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, best = sent.value
        for batch in batches:
            pair, times = (np.asarray(batch.column(name).flatten(), dtype=np.int64) for name in ("pairs", "times"))
            first = np.concatenate([[0], np.cumsum(np.asarray(batch.column("pairs").value_lengths(), dtype=np.int64))])
            at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
            met = keys[at] == pair if len(keys) else np.zeros(len(pair), dtype=bool)

            def per_row(x: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(x)])[first])

            rest = pa.array(np.concatenate([[0], np.cumsum(~met)])[first].astype(np.int32))
            columns = {
                "_row": batch.column("_row"),
                "_best": per_row(np.where(met, times * best[at], 0) if len(keys) else times * 0),
                "_sum": per_row(np.where(met, times * values[at], 0) if len(keys) else times * 0),
                "_pairs": pa.ListArray.from_arrays(rest, pa.array(pair[~met])),
                "_times": pa.ListArray.from_arrays(rest, pa.array(times[~met])),
            }
            yield pa.RecordBatch.from_pydict(columns)

    found = aligned.select("_row", "pairs", "times").mapInArrow(
        look_up, "_row long, _best long, _sum long, _pairs array<long>, _times array<long>"
    )
    rare = (
        found.select("_row", F.explode(F.arrays_zip("_pairs", "_times")).alias("_p"))
        .join(counts.where(F.col("count") < lowest), F.col("_p._pairs") == F.col("pair"))
        .select("_row", F.when(F.col("best"), F.col("_p._times")).otherwise(0).alias("_best"), (F.col("_p._times") * F.col("count")).alias("_sum"))
    )
    sums = found.select("_row", "_best", "_sum").unionByName(rare).groupBy("_row").agg(
        F.sum("_best").alias("n_best"), F.sum("_sum").alias("count_sum")
    )
    return aligned.join(sums, "_row")


def token_links(docs: DataFrame, byte_vocabulary: str, piece_model: str, most: int = FREQUENT_PAIRS) -> DataFrame:
    """Per document, how its tokens under both tokenizers meet, and how common their pairs are in all documents.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``, one row per input row.  Texts are tokenized once: the pairs
    wait in the shared folder until all are counted, and are then removed.
    """
    spark = docs.sparkSession
    scratch = f"{shared_folder(spark)}/trackfold/alignment/{uuid.uuid4().hex}"
    width = SentencePieceProcessor(model_file=piece_model).get_piece_size()
    rows = aligned_tokens(docs, byte_vocabulary, piece_model).withColumn("_row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(f"{scratch}/links")
    aligned = spark.read.parquet(f"{scratch}/links")
    pair_counts(aligned, width).write.parquet(f"{scratch}/counts")
    result = with_pair_counts(aligned, spark.read.parquet(f"{scratch}/counts"), most).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    ).checkpoint()
    delete_folder(spark, scratch)
    return result


def alignment_report(spark, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_links(docs, vocabulary_path(), vocabulary_path(name="piece_bpe_32k.model"))
