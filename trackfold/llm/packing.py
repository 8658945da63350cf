"""Pack token sequences of any length into few sequences of a fixed size, by local search.

Documents longer than a sequence are cut into full pieces; only a document's
first piece may be shorter.  The short pieces are dealt to groups at random, and
each group is packed by one task.  Best-fit by falling length gives a start.  The
search then refills underfull bins, the fullest first: it moves pieces there from
emptier bins or exchanges them one for one, two for one or one for two.  Every
step fills the fuller bin further, so the sum of squared fills rises, and emptier
bins lose their pieces until they are gone.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.llm.byte_pairs import BytePairs, Encoder, vocabulary_path
from trackfold.llm.flat_text import pieces, text_arrays

SIZE = 1024
#: Id that ends every document.
END_ID = 2
#: Documents whose short pieces one task packs.  Each group wastes less than a sequence more than all at once would.
GROUP_DOCUMENTS = 20_000
#: Bins of up to this many pieces offer all of their pairs for exchange.
FEW_PIECES = 12


class _Room:
    """Bins by free space, to find the tightest fit at once."""

    def __init__(self, size: int):
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]
        self.filled = 0  # bit f is set while a bin with f free exists

    def add(self, free: int, bin_: int) -> None:
        self.bins[free].append(bin_)
        self.filled |= 1 << free

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the free space and number of the fullest bin that has room for ``need``."""
        enough = self.filled >> need
        if not enough:
            return None
        free = need + (enough & -enough).bit_length() - 1
        bin_ = self.bins[free].pop()
        if not self.bins[free]:
            self.filled ^= 1 << free
        return free, bin_


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """A bin for every length: the longest first, each into the fullest bin that has room."""
    room, bins, count = _Room(size), np.empty(len(lengths), dtype=np.int64), 0
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        found = room.take(length)
        if found is None:
            found, count = (size, count), count + 1
        bins[at] = found[1]
        room.add(found[0] - length, found[1])
    return bins


class _ByLength:
    """Groups of pieces that share a bin, by their joint length, to find the longest up to a limit."""

    def __init__(self, size: int):
        self.groups: list[list[tuple[int, ...]]] = [[] for _ in range(size + 1)]
        self.present = 0

    def add(self, length: int, group: tuple[int, ...]) -> None:
        if length < len(self.groups):
            self.groups[length].append(group)
            self.present |= 1 << length

    def longest(self, above: int, limit: int, offered: Callable[[tuple[int, ...]], bool]) -> tuple[int, tuple[int, ...]]:
        """The longest group over ``above`` and up to ``limit`` that is still ``offered``; (0, ()) if there is none."""
        while (length := (self.present & ((2 << limit) - 1)).bit_length() - 1) > above:
            groups = self.groups[length]
            while groups:
                if offered(groups[-1]):
                    return length, groups[-1]
                groups.pop()
            self.present ^= 1 << length
        return 0, ()


def _groups(pieces_: list[int]) -> list[tuple[int, ...]]:
    """Single pieces and pairs of a bin: all pairs of a few pieces, neighbours of many."""
    near = len(pieces_) if len(pieces_) <= FEW_PIECES else 2
    pairs = [(a, b) for i, a in enumerate(pieces_) for b in pieces_[i + 1 : i + near]]
    return [(a,) for a in pieces_] + pairs


def improve(lengths: np.ndarray, bins: np.ndarray, size: int) -> np.ndarray:
    """Refill the bins of a packing, the fullest first, from emptier ones.

    A step brings one or two pieces into a bin and may send back one or two
    shorter ones, so that the bin has the least space left.  Emptier bins lose
    what it gains, until they are empty.
    """
    length, bin_of = lengths.tolist(), bins.tolist()
    fill = np.bincount(bins, lengths).astype(np.int64).tolist()
    inside: dict[int, list[int]] = {b: [] for b, f in enumerate(fill) if 0 < f < size}
    for piece, b in enumerate(bin_of):
        if b in inside:
            inside[b].append(piece)
    known = {1: _ByLength(size), 2: _ByLength(size)}

    def offer(groups: list[tuple[int, ...]]) -> None:
        for group in groups:
            known[len(group)].add(sum(length[p] for p in group), group)

    def offered(group: tuple[int, ...]) -> bool:
        return bin_of[group[0]] == bin_of[group[-1]] and bin_of[group[0]] in inside

    for pieces_ in inside.values():
        offer(_groups(pieces_))
    queue = [(-fill[b], b) for b in inside]
    heapq.heapify(queue)
    while queue:
        at, b = heapq.heappop(queue)
        if -at != fill[b]:  # it lost pieces since it was queued
            heapq.heappush(queue, (-fill[b], b))
            continue
        own = inside.pop(b)
        while own and fill[b] < size:
            free, best = size - fill[b], (0, (), ())
            for back in [(), *_groups(own)]:
                returned = sum(length[p] for p in back)
                for groups in known.values():
                    brought, group = groups.longest(returned + best[0], returned + free, offered)
                    if brought:
                        best = (brought - returned, group, back)
                if best[0] == free:
                    break
            gain, group, back = best
            if not gain:
                break
            other = bin_of[group[0]]
            own = [p for p in own if p not in back] + list(group)
            inside[other] = [p for p in inside[other] if p not in group] + list(back)
            for p in group:
                bin_of[p] = b
            for p in back:
                bin_of[p] = other
            fill[b], fill[other] = fill[b] + gain, fill[other] - gain
            offer([g for g in _groups(inside[other]) if set(g) & set(back)])
    return np.array(bin_of, dtype=np.int64)


def pack(lengths: np.ndarray, size: int = SIZE) -> np.ndarray:
    """A bin number for every length of at most ``size``; no bin holds more than ``size``."""
    bins, before = best_fit(lengths, size), len(lengths) + 1
    while (used := len(np.unique(bins))) < before:
        bins, before = improve(lengths, bins, size), used
    return bins


def token_pieces(
    docs: DataFrame, vocabulary: str, size: int = SIZE, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Every document's tokens and end id, cut where they exceed ``size``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the
    piece's ``ids``.  All pieces but a document's first have ``size`` ids.  A
    null or empty text has only its end id.  Null and repeated ids are passed
    on, each row being a document of its own; other columns are not read.
    """
    pairs = BytePairs(vocabulary)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pairs)
        for batch in batches:
            data, offsets = text_arrays(batch.column(1))
            for i, j in pieces(offsets):
                ids, first = encoder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                bounds = first + np.arange(len(first))
                counts = -(-np.diff(bounds) // size)
                last = np.cumsum(counts)
                text = np.repeat(np.arange(j - i), counts)
                piece = np.arange(len(text)) - (last - counts)[text]
                end = bounds[1:][text] - (counts[text] - 1 - piece) * size
                start = np.where(piece > 0, end - size, bounds[text])
                raw = memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(start.tolist(), end.tolist())]
                columns = [
                    batch.column(0).slice(i, j - i).take(pa.array(text)),
                    pa.array(piece.astype(np.int32)), pa.array(start - bounds[text]), pa.array(end - start),
                    pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    cuts = pa.array(np.append(start, len(ids)).astype(np.int32))
                    columns, names = [*columns, pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32)))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def packed_pieces(cut: DataFrame, documents: int, size: int = SIZE) -> DataFrame:
    """Give every row of ``cut`` a ``sequence_id`` and its ``offset`` there, by its ``length``.

    ``documents`` says how many documents the pieces are from and so how many
    groups they are dealt to.  A group's rows pass through one task.
    """
    groups = -(-max(documents, 1) // GROUP_DOCUMENTS)
    dealt = cut.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema) + ", sequence_id long, offset long"

    def place(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        bins = pack(lengths, size)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.searchsorted(bins[order], bins[order])
        offset = np.empty_like(lengths)
        offset[order] = ends - lengths[order] - (ends - lengths[order])[first]
        sequence = rows["_group"].to_numpy() << 32 | bins
        return rows.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(place, schema)


def packed_sequences(docs: DataFrame, vocabulary: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids``, up to ``size`` token ids each."""
    placed = packed_pieces(token_pieces(docs, vocabulary, size, end_id, keep_ids=True), docs.count(), size)
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))


def packing_report(spark, folder: str) -> DataFrame:
    """Where each piece of every document's tokens lies in the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packed_pieces(token_pieces(docs, vocabulary_path()), docs.count())
