"""Remove lines that repeat an earlier line, exactly or but for one character.

Two lines are within one edit of each other if deleting one character from
both, at the same place, or from the longer one gives the same string.  So
every line emits the hashes of all its one-character deletions, equal hashes
are joined, and the edit distance of what meets is verified.

Deletions are only emitted where a partner can need them: an edit leaves the
first or the last half of a line untouched and its length nearly so.  A line
whose halves occur in no other line of about its length has no partner, and one
that shares a half needs deletions outside that half only.  A bucket of equal
hashes is compared with its earliest line only, because all its lines are
within one edit of each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.llm.flat_text import EXACT, GOLDEN, RangeHashes, mix, pieces, text_arrays
from trackfold.session import shared_folder

#: Shorter lines, in characters, have no misspelled copies: there, one other character makes another word or number.
SHORTEST = 10

#: What a line has to emit, as bits: deletions that keep their place, for partners as long as
#: the line, and joined ones, for partners one character shorter; each for its last part, where
#: the first half is shared, and for its first part.  ``WHOLE`` is the line itself, for longer partners.
PLACED_LATE, JOINED_LATE, PLACED_EARLY, JOINED_EARLY, WHOLE = 1, 2, 4, 8, 16


def line_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines without their line feeds, and the first line of each text."""
    feeds = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(feeds, offsets)) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    starts, ends = np.empty(first[-1], dtype=np.int64), np.empty(first[-1], dtype=np.int64)
    opening, closing = np.zeros(first[-1], dtype=bool), np.zeros(first[-1], dtype=bool)
    opening[first[:-1]], closing[first[1:] - 1] = True, True
    starts[opening], starts[~opening] = offsets[:-1], feeds + 1
    ends[closing], ends[~closing] = offsets[1:], feeds
    return starts, ends, first


def part_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: RangeHashes) -> np.ndarray:
    """Four hashes per line: of its first and its last half, for its own number of characters and for one more.

    The number says how long a half is.  Of two lines one edit apart, the longer
    one's number is among those of both, and they agree in one half of that length.
    """
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    before = np.searchsorted(leads, starts), np.searchsorted(leads, ends)
    leads = np.append(leads, len(data))
    keys = []
    for more in (0, 1):
        characters = before[1] - before[0] + more
        half = np.maximum(characters - 1, 0) // 2
        first = hashes.of(starts, leads[before[0] + half])
        last = hashes.of(np.minimum(leads[before[1] - half], ends), ends) + np.uint64(1)
        keys += [mix(own + characters.astype(np.uint64) * GOLDEN) for own in (first, last)]
    return np.stack(keys, axis=1).view(np.int64)


def _line_rows(batches: Iterator[pa.RecordBatch], parts: bool = False) -> Iterator[pa.RecordBatch]:
    """``_id, _line, _hash, _check`` of every line but empty ones, or with ``parts`` the ``_hash, _part, _side`` keys of long ones.

    Sides 0 and 1 are the halves for the line's own length, 2 and 3 those for one character more.
    """
    for batch in batches:
        data, offsets = text_arrays(batch.column(1))
        for i, j in pieces(offsets):
            part = data[offsets[i] : offsets[j]]
            starts, ends, first = line_ranges(part, offsets[i : j + 1] - offsets[i])
            text = np.repeat(np.arange(i, j), np.diff(first))
            number = np.arange(len(starts)) - first[text - i]
            size = ends - starts
            if parts:
                leads = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
                size = leads[ends] - leads[starts]
            chosen = size >= (SHORTEST if parts else 1)
            starts, ends, text, number = starts[chosen], ends[chosen], text[chosen], number[chosen]
            hashes = RangeHashes(part, EXACT)
            own = hashes.of(starts, ends).view(np.int64)
            if parts:
                keys = part_keys(part, starts, ends, hashes)
                columns = {
                    "_hash": np.repeat(own, keys.shape[1]),
                    "_part": keys.reshape(-1),
                    "_side": np.tile(np.arange(keys.shape[1], dtype=np.int8), len(own)),
                }
            else:
                check = RangeHashes(part, EXACT, check=True).of(starts, ends).view(np.int64)
                columns = {"_id": batch.column(0).take(pa.array(text)), "_line": number, "_hash": own, "_check": check}
            yield pa.RecordBatch.from_pydict(columns)


def _deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_hash, _key, _whole`` for what ``_emit`` asks of a line: one-character deletions or the line itself."""
    for batch in batches:
        data, offsets = text_arrays(batch.column(1))
        own = np.asarray(batch.column(0), dtype=np.int64)
        emit = np.asarray(batch.column(2), dtype=np.int64)
        for i, j in pieces(offsets, about=1 << 18):
            part, bounds = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            lead = np.flatnonzero((part & 0xC0) != 0x80)
            after = np.append(lead[1:], len(part))
            line = np.searchsorted(bounds, lead, "right") - 1
            first = np.searchsorted(lead, bounds)
            place, half = np.arange(len(lead)) - first[line], np.maximum(np.diff(first) - 1, 0) // 2
            late, early = place >= half[line], place < (np.diff(first) - half)[line]

            def chosen(if_late: int, if_early: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                asked = emit[i + line]
                at = np.flatnonzero((asked & if_late > 0) & late | (asked & if_early > 0) & early)
                return line[at], lead[at], after[at]

            # A deletion is a head and a tail; combining their hashes stands for the string and its place.
            placed, gone, rest = chosen(PLACED_LATE, PLACED_EARLY)
            hashes = RangeHashes(part, EXACT)
            same_place = mix(hashes.of(bounds[placed], gone) * GOLDEN + hashes.of(rest, bounds[placed + 1]))
            shortened, gone, rest = chosen(JOINED_LATE, JOINED_EARLY)
            joined = hashes.without(bounds[shortened], bounds[shortened + 1], gone, rest)
            itself = np.flatnonzero(emit[i:j] & WHOLE)
            whole = hashes.of(bounds[itself], bounds[itself + 1])
            lines = np.concatenate([placed, shortened, itself])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(own[i + lines]),
                    pa.array(np.concatenate([same_place, joined, whole]).view(np.int64)),
                    pa.array(np.arange(len(lines)) >= len(lines) - len(itself)),
                ],
                names=["_hash", "_key", "_whole"],
            )


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back: the plan is cut, and joins know how large they are."""
    path = f"{shared_folder(rows.sparkSession)}/trackfold/lines/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _texts_by_id(docs: DataFrame) -> DataFrame:
    """``_id, _text`` of every row with an id, stored in buckets of the id.

    Both joins with texts read the buckets as they are, so whole texts are shuffled once.  Only a
    table can be bucketed; its name is dropped at once, and its files stay in the shared folder.
    """
    spark, name = docs.sparkSession, f"texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text"))
    rows.repartition(buckets, "_id").write.bucketBy(buckets, "_id").saveAsTable(
        name, format="parquet", path=f"{shared_folder(spark)}/trackfold/lines/{name}"
    )
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return texts


def _in_company(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` belongs to more than one line."""
    ends = rows.groupBy(key).agg(F.min("_hash").alias("_a"), F.max("_hash").alias("_b"))
    return rows.join(_stored(ends.where("_a < _b").select(key)), key, "left_semi")


def _suspects(parts: DataFrame) -> DataFrame:
    """Lines that share a half with another line of about their length, and what they have to ``_emit``."""
    side = F.col("_side")
    own = F.when(side < 2, F.col("_hash"))
    halves = parts.groupBy("_part").agg(
        F.min(own).alias("_a"), F.max(own).alias("_b"), F.max(side >= 2).alias("_shorter")
    )
    shared = _stored(
        halves.where("_a < _b or (_a is not null and _shorter)").select("_part", F.expr("_a < _b").alias("_equal"), "_shorter")
    )

    def asked(placed: int, joined: int) -> Column:
        return F.when(F.col("_equal"), placed).otherwise(0) + F.when(F.col("_shorter"), joined).otherwise(0)

    emit = (
        F.when(side == 0, asked(PLACED_LATE, JOINED_LATE))
        .when(side == 1, asked(PLACED_EARLY, JOINED_EARLY))
        .otherwise(WHOLE)
    )
    return parts.join(shared, "_part").groupBy("_hash").agg(F.bit_or(emit).alias("_emit"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``doc_id, text`` to drop: ``_id, _line``, lines counted from 0.

    A line goes if an earlier one, by id and place, equals it or, where both
    have ``SHORTEST`` characters or more, is one edit away.  Empty lines stay.
    """
    return _repeated(_texts_by_id(docs))


def _repeated(texts: DataFrame) -> DataFrame:
    lines = _stored(texts.mapInArrow(_line_rows, "_id long, _line long, _hash long, _check long"))
    place = F.struct("_id", "_line")
    # Lines count as equal if two independent hashes agree: one of 62 bits alone would join unlike lines in a huge corpus.
    firsts = _stored(lines.groupBy("_hash", "_check").agg(F.min(place).alias("_first"), F.max(place).alias("_last")))

    parts = texts.mapInArrow(lambda batches: _line_rows(batches, parts=True), "_hash long, _part long, _side byte")
    suspects = _stored(_suspects(parts))
    wanted = _stored(
        firsts.join(suspects, "_hash")
        .select("_hash", "_emit", F.col("_first._id").alias("_id"), F.col("_first._line").alias("_line"))
    )
    per_text = _stored(wanted.groupBy("_id").agg(F.collect_list(F.struct("_line", "_hash", "_emit")).alias("_wanted")))
    split = texts.join(per_text, "_id").select(
        F.split("_text", "\n").alias("_all"), "_id", F.explode("_wanted").alias("_w")
    )
    strings = _stored(
        split.select(
            "_w._hash", "_w._emit", F.get("_all", F.col("_w._line").cast("int")).alias("_string"),
            F.struct("_id", "_w._line").alias("_place"),
        ).dropDuplicates(["_hash"])
    )

    variants = strings.select("_hash", "_string", "_emit").mapInArrow(_deletions, "_hash long, _key long, _whole boolean")
    met = _in_company(variants, "_key").join(strings.select("_hash", "_place"), "_hash")
    # Of each bucket, the earliest line of all and the earliest of those that are the key itself.
    buckets = met.groupBy("_key").agg(
        F.min("_place").alias("_earliest"), F.min(F.when(F.col("_whole"), F.col("_place"))).alias("_exact")
    )
    pairs = (
        met.join(buckets, "_key")
        .select("_hash", "_place", F.explode(F.array("_earliest", "_exact")).alias("_other"))
        .where("_other < _place").select("_hash", "_other").distinct()
    )
    other = strings.select(F.col("_place").alias("_other"), F.col("_string").alias("_before"))
    close = _stored(
        pairs.join(other, "_other").join(strings.select("_hash", "_string"), "_hash")
        .where(F.levenshtein("_string", "_before", 1) >= 0).select("_hash").distinct()
    )
    near = lines.join(close, "_hash", "left_semi").select("_id", "_line")
    again = lines.join(firsts.where("_first < _last").select("_hash", "_check", "_first"), ["_hash", "_check"]).where(place != F.col("_first"))
    return near.unionByName(again.select("_id", "_line")).distinct()


def _cleaned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts, gone = [], []
        for text, drop in zip(frame["text"], frame["_drop"]):
            drop = set() if drop is None else set(drop)
            lines = (text or "").split("\n")
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in drop))
            gone.append(len(drop))
        yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "text": texts, "removed_lines": gone})


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document without its repeated lines: ``doc_id, text, removed_lines``.

    Null texts become empty.  Empty lines always stay, and so do all lines of a
    row without an id.  Lines under ``SHORTEST`` characters go only as exact
    repeats.  Rows that repeat an id lose the same line numbers.  Other columns
    are not read.
    """
    texts = _texts_by_id(docs)
    drops = _repeated(texts).groupBy("_id").agg(F.collect_list("_line").alias("_drop"))
    known = texts.join(drops, "_id", "left").select(F.col("_id").alias("doc_id"), F.col("_text").alias("text"), "_drop")
    unknown = docs.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"), "text", F.lit(None).cast("array<long>").alias("_drop")
    )
    return known.unionByName(unknown).mapInPandas(_cleaned, "doc_id long, text string, removed_lines long")


def line_report(spark, folder: str) -> DataFrame:
    """All documents without lines that repeat an earlier one."""
    return without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
