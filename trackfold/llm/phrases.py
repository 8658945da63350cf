"""Find collocations: phrases whose words occur together far more often than apart.

Texts become words with one blank between them, so that every phrase is a range
of bytes, and prefix sums of a polynomial give all of their fingerprints at once.
Tasks count fingerprints and keep a pointer to a document that holds each; a
shuffle adds the counts up.  Longer phrases are only counted if both phrases one
word shorter may be frequent, which a bit table of fixed size tells without ever
missing one.  Only frequent phrases are then read from the documents pointed to.

A phrase is identified by two independent fingerprints of 62 and 31 bits, and the
text read back must have both.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.llm.flat_text import EXACT, GOLDEN, RangeHashes, mix, pieces, spans, text_arrays
from trackfold.session import delete_folder, shared_folder

BLANK = np.isin(np.arange(256), [0x20, 0x09])
#: Characters that no phrase reaches across: . , ; : ! ? and line ends.
STOP = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bits that remember which phrases may be frequent.
FILTER_BITS = 1 << 27
#: Occurrences that a task sorts at once.
BUFFER = 2_000_000
#: Phrases with at least this share of all words are joined by broadcast; there are at most this many per length.
COMMON = 1000
NO_LANGUAGE = "und"


class Phrases:
    """The words of some texts in lower case, one blank apart, and the fingerprints of all phrases."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, language: np.ndarray):
        plain = ~(BLANK | STOP)[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before = np.concatenate([[False], plain])
        starts = np.flatnonzero(plain & (~before[:-1] | edge[:-1]))
        after = np.concatenate([plain[1:], [False]])
        ends = np.flatnonzero(plain & (~after[: len(data)] | edge[1:])) + 1
        self.text = np.searchsorted(offsets, starts, "right") - 1
        self.piece = np.concatenate([[0], np.cumsum(STOP[data])])[starts]
        lengths = ends - starts
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.bytes = np.full(int(lengths.sum() + len(lengths)), 0x20, dtype=np.uint8)
        self.bytes[spans(self.starts, lengths)] = LOWER[data[spans(starts, lengths)]]
        self.hashes = [RangeHashes(self.bytes, EXACT, check) for check in (False, True)]
        self.language = language

    def places(self, words: int) -> np.ndarray:
        """First words of all phrases of some length."""
        at = np.arange(max(len(self.starts) - words + 1, 0))
        last = at + words - 1
        return at[(self.text[at] == self.text[last]) & (self.piece[at] == self.piece[last])]

    def prints(self, at: np.ndarray, words: int, which: tuple[int, ...] = (0, 1)) -> np.ndarray:
        """Both fingerprints of the phrases that start at some words; equal texts in two languages differ."""
        language = self.language[self.text[at]] * GOLDEN
        ranges = self.starts[at], self.ends[at + words - 1]
        return np.stack([mix(self.hashes[i].of(*ranges) + language) for i in which]).view(np.int64)

    def written(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases themselves."""
        starts, lengths = self.starts[at], self.ends[at + words - 1] - self.starts[at]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(bounds), pa.py_buffer(self.bytes[spans(starts, lengths)])
        ).cast(pa.string())


def _language_codes(column: pa.Array) -> np.ndarray:
    """A 64-bit number for every row's language."""
    names = column.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names.dictionary.to_pylist()]
    return np.array(codes, dtype=np.uint64)[np.asarray(names.indices)]


def _may_be_frequent(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = key & (len(table) * 64 - 1)
    return (table[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0


def _summed(parts: list[np.ndarray]) -> pa.RecordBatch:
    """Occurrences ``key, check, doc`` as one row per fingerprint with its count and smallest pointer."""
    key, check, doc, count = np.concatenate(parts, axis=1)
    order = np.argsort(key)
    if (np.diff(key[order]) == 0)[np.diff(check[order]) != 0].any():
        order = np.lexsort((check, key))
    key, check = key[order], check[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (np.diff(check) != 0)]))
    return pa.RecordBatch.from_pydict({
        "key": key[first], "check": check[first],
        "count": np.add.reduceat(count[order], first), "doc": np.minimum.reduceat(doc[order], first),
    })


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _frequent(texts: DataFrame, words: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """``key, check, count, doc`` of phrases of some length that occur ``least`` times or more.

    For single words, a phrase of no words also counts all words of its language.
    """
    table = None if shorter is None else texts.sparkSession.sparkContext.broadcast(_bit_table(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            data, offsets = text_arrays(batch.column(0))
            language, doc = _language_codes(batch.column(1)), np.asarray(batch.column(2))
            for i, j in pieces(offsets):
                phrases = Phrases(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], language[i:j])
                at = phrases.places(words)
                if table is not None:
                    known = np.zeros(len(phrases.starts), dtype=bool)
                    inner = phrases.places(words - 1)
                    known[inner] = _may_be_frequent(table.value, phrases.prints(inner, words - 1, (0,))[0])
                    at = at[known[at] & known[at + 1]]
                found = [np.stack([*phrases.prints(at, words), doc[i:j][phrases.text[at]], np.ones(len(at), dtype=np.int64)])]
                if words == 1:
                    found.append(np.stack([*_all_words(language[i:j]), doc[i:j], np.bincount(phrases.text, minlength=j - i)]))
                parts += found
                held += sum(p.shape[1] for p in found)
                if held > BUFFER:
                    yield _summed(parts)
                    parts, held = [], 0
        if held:
            yield _summed(parts)

    counted = texts.select("text", "lang", "doc").mapInArrow(count, "key long, check long, count long, doc long")
    return counted.groupBy("key", "check").agg(F.sum("count").alias("count"), F.min("doc").alias("doc")).where(F.col("count") >= least)


def _all_words(language: np.ndarray) -> np.ndarray:
    """The fingerprints under which all words of a language are counted."""
    return np.stack([mix(language * GOLDEN + np.uint64(pair)) for pair in (1, 2)]).view(np.int64)


def _bit_table(frequent: DataFrame) -> np.ndarray:
    """A bit for every frequent fingerprint, so that no frequent phrase is ever taken for a rare one."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = frequent.select(
        F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")
    ).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 6, dtype=np.uint64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return table


PRINT = "struct<key: long, check: long>"
READ = (
    f"key long, check long, a long, lang string, phrase string, all_words {PRINT}, "
    f"cuts array<struct<k: int, left: {PRINT}, right: {PRINT}>>"
)


def _read_back(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """The text of frequent phrases of two words or more, and the fingerprints of the parts of every cut."""
    wanted = frequent.groupBy("doc").agg(F.collect_list(F.struct("key", "check", "count")).alias("_wanted"))
    held = texts.join(wanted.withColumnRenamed("doc", "_doc"), F.col("doc") == F.col("_doc"))

    def pair(prints: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(p) for p in prints], names=["key", "check"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_arrays(batch.column(0))
            language, lists = _language_codes(batch.column(1)), batch.column(2)
            for i, j in pieces(offsets):
                phrases = Phrases(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], language[i:j])
                asked = lists.slice(i, j - i).flatten()
                keys, checks, counts = (np.asarray(asked.field(name)) for name in ("key", "check", "count"))
                order = np.lexsort((checks, keys))
                keys, checks, counts = keys[order], checks[order], counts[order]
                for words in range(2, longest + 1):
                    at = phrases.places(words)
                    prints = phrases.prints(at, words)
                    known = np.minimum(np.searchsorted(keys, prints[0]), len(keys) - 1)
                    chosen = np.flatnonzero((keys[known] == prints[0]) & (checks[known] == prints[1]))
                    chosen = chosen[np.unique(prints[0][chosen], return_index=True)[1]]
                    at, prints, count = at[chosen], prints[:, chosen], counts[known[chosen]]
                    cuts = [(phrases.prints(at, k), phrases.prints(at + k, words - k)) for k in range(1, words)]
                    # One row per phrase, its cuts side by side.
                    order = np.arange(len(at) * (words - 1)).reshape(words - 1, -1).T.reshape(-1)
                    parts = pa.StructArray.from_arrays(
                        [pa.array(np.repeat(np.arange(1, words, dtype=np.int32), len(at))[order])]
                        + [pair(np.concatenate([c[side] for c in cuts], axis=1)[:, order]) for side in (0, 1)],
                        names=["k", "left", "right"],
                    )
                    text = phrases.text[at]
                    yield pa.RecordBatch.from_arrays(
                        [
                            *[pa.array(p) for p in prints],
                            pa.array(count),
                            batch.column(1).slice(i, j - i).take(pa.array(text)),
                            phrases.written(at, words),
                            pair(_all_words(language[i:j][text])),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (words - 1)), parts),
                        ],
                        names=["key", "check", "a", "lang", "phrase", "all_words", "cuts"],
                    )

    rows = held.select("text", "lang", "_wanted").mapInArrow(read, READ)
    return rows.dropDuplicates(["key", "check"])


def _counts_of(rows: DataFrame, counts: DataFrame, common: DataFrame, spread: str) -> DataFrame:
    """Add ``_found``, the count of each row's ``_part``.

    The few parts that stand in a large share of all phrases come by broadcast;
    the join with all others spreads their rows by the column ``spread``.
    """
    def table(of: DataFrame, name: str) -> DataFrame:
        return of.select(F.col("key").alias("_key"), F.col("check").alias("_check"), F.col("count").alias(name))

    few, every = F.broadcast(table(common, "_common")), table(counts, "_rare")
    met = rows.join(few, (F.col("_part.key") == F.col("_key")) & (F.col("_part.check") == F.col("_check")), "left").drop("_key", "_check")
    missing = F.col("_common").isNull()
    met = met.withColumn("_look", F.when(missing, F.col("_part.key")).otherwise(F.xxhash64(spread)))
    found = met.join(every, (F.col("_look") == F.col("_key")) & (F.col("_part.check") == F.col("_check")) & missing, "left")
    return found.withColumn("_found", F.coalesce("_common", "_rare")).drop("_key", "_check", "_look", "_common", "_rare")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000) -> DataFrame:
    """The best ``most`` phrases of 2 to ``longest`` words per language, from ``text, lang`` of all documents.

    A phrase needs ``least`` occurrences.  Its score compares them with those
    of its two parts, at the cut where they fare worst.  Phrases that are mostly
    part of one longer phrase are left out.  Returns ``lang, rank, phrase, a, l,
    r, n, score``: occurrences of the phrase, its left and right part, and all words.

    Null texts are empty and a null language is ``und``.  Repeated rows count
    each time.  Other columns are only used to tell rows apart.
    """
    spark = docs.sparkSession
    scratch = f"{shared_folder(spark)}/trackfold/phrases/{uuid.uuid4().hex}"
    lang, text = F.coalesce("lang", F.lit(NO_LANGUAGE)), F.coalesce("text", F.lit(""))
    identity = [F.col("doc_id")] if "doc_id" in docs.columns else []
    texts = docs.select(text.alias("text"), lang.alias("lang"), F.xxhash64(*identity, lang, text).alias("doc"))

    levels: list[DataFrame] = []
    for words in range(1, longest + 1):
        found = _frequent(texts, words, least, levels[-1] if levels else None)
        levels.append(_stored(found, f"{scratch}/{words}"))
    counts = spark.read.parquet(*[f"{scratch}/{words}" for words in range(1, longest + 1)])
    longer = spark.read.parquet(*[f"{scratch}/{words}" for words in range(2, longest + 1)])
    phrases = _stored(_read_back(texts, longer, longest), f"{scratch}/read")

    # A phrase of the whole table's most frequent parts would meet them all in one task.
    total = levels[0].agg(F.max("count")).first()[0] or 0
    common = counts.where(F.col("count") > total / COMMON)
    parts = phrases.select("key", "check", "a", F.explode("cuts").alias("_cut"))
    left = _counts_of(parts.withColumn("_part", F.col("_cut.left")), counts, common, "key").withColumnRenamed("_found", "l")
    both = _counts_of(left.withColumn("_part", F.col("_cut.right")), counts, common, "key").withColumnRenamed("_found", "r")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = both.withColumns({"_above": exact["a"] * exact["a"] * F.lit(1_000_000), "_below": exact["l"] * exact["r"]})
    worst = cuts.groupBy("key", "check").agg(
        F.min(F.struct(F.expr("_above div _below").alias("score"), F.col("_cut.k").alias("k"), "l", "r")).alias("_worst")
    )
    # Whatever a much longer phrase covers, the phrase one word longer covers as often.
    covers = parts.select("a", F.explode(F.array("_cut.left", "_cut.right")).alias("_part")).groupBy("_part").agg(F.max("a").alias("_longer"))
    covers = covers.select(F.col("_part.key").alias("key"), F.col("_part.check").alias("check"), "_longer")
    scored = (
        phrases.join(worst, ["key", "check"]).join(covers, ["key", "check"], "left")
        .where(F.coalesce(100 * F.col("_longer") < 50 * F.col("a"), F.lit(True)))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        scored.select("lang", "phrase", "a", "_worst.*", F.col("all_words").alias("_part"))
        .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    )
    result = _counts_of(ranked, levels[0], common, "phrase").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("_found").alias("n"), "score"
    ).checkpoint()
    delete_folder(spark, scratch)
    return result


def collocation_report(spark, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
