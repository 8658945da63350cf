"""Whole Arrow batches of text as flat numpy arrays: words, word hashes and word shingles.

A batch of texts is one byte array plus one offset per text, exactly as Arrow
stores it, so nothing is copied into Python strings.  A word is a run of bytes
other than the ASCII white space ``0x20`` and ``0x09`` to ``0x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_WORDS = 5


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the SplitMix64 finaliser)."""
    out = h >> np.uint64(30)
    out ^= h
    out *= np.uint64(0xBF58476D1CE4E5B9)
    shifted = out >> np.uint64(27)
    out ^= shifted
    out *= np.uint64(0x94D049BB133111EB)
    np.right_shift(out, np.uint64(31), out=shifted)
    out ^= shifted
    return out


#: Modulus of all range hashes.  A prime, so that no pattern of bytes cancels out whatever the text.
PRIME = np.uint64((1 << 31) - 1)
#: Bases of the hash of 62 bits, and of an independent one of 31 bits to check it.
BASES = ((1_403_580_811, 810_728_407), (2_021_759_933,))


def _modulo(x: np.ndarray) -> np.ndarray:
    """``x`` below 2**62 modulo the prime."""
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


#: The coefficient of every byte.
EXACT = np.arange(1, 257, dtype=np.uint64)
#: Texts up to this length have exact sums of unreduced terms, each below 2**40.
SHORT = 1 << 23
#: A-Z share the values of a-z.
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


class _Powers:
    """Powers of a hash base, grown as texts need them."""

    def __init__(self, base: int) -> None:
        self.base = base
        self.known = np.ones(1, dtype=np.uint32)

    def get(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            next_ = pow(self.base, len(self.known), int(PRIME))
            more = _modulo(self.known.astype(np.uint64) * np.uint64(next_)).astype(np.uint32)
            self.known = np.concatenate([self.known, more])
        return self.known


_UP = {base: _Powers(base) for bases in BASES for base in bases}
_DOWN = {base: _Powers(pow(base, -1, int(PRIME))) for bases in BASES for base in bases}


class RangeHashes:
    """Hashes of any byte ranges of a text, from prefix sums of its polynomial modulo a prime."""

    def __init__(self, data: np.ndarray, values: np.ndarray = FOLDED, check: bool = False):
        self.bases, self.sums = BASES[check], []
        for base in self.bases:
            terms = values[data]
            terms *= _UP[base].get(len(data) + 1)[: len(data)]
            if len(data) > SHORT:
                terms = _modulo(terms)
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(terms, out=sums[1:])
            self.sums.append(sums)

    def _value(self, lane: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums, base = self.sums[lane], self.bases[lane]
        part = sums[ends] - sums[starts]
        part = (part & PRIME) + (part >> np.uint64(31))
        return _modulo(_modulo(part) * _DOWN[base].get(len(sums))[starts])

    @staticmethod
    def _mixed(lanes: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        both = lanes[0] << np.uint64(31) | lanes[1] if len(lanes) > 1 else lanes[0]
        return mix(both + lengths.astype(np.uint64) * GOLDEN)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per range; equal ranges have equal hashes, whatever text they are from."""
        return self._mixed([self._value(lane, starts, ends) for lane in range(len(self.bases))], ends - starts)

    def without(self, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """The hash of each range as if it never had its bytes from ``gone`` to ``rest``."""
        lanes = []
        for lane, base in enumerate(self.bases):
            tail = _modulo(self._value(lane, rest, ends) * _UP[base].get(len(self.sums[lane]))[gone - starts])
            lanes.append(_modulo(self._value(lane, starts, gone) + tail))
        return self._mixed(lanes, ends - starts - (rest - gone))


def text_arrays(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, about: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``about`` bytes each; a longer text gets a range of its own."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = int(np.searchsorted(offsets, offsets[first] + about, side="right")) - 1
        end = min(max(end, first + 1), last)
        yield first, end
        first = end


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Words:
    """Words of some texts: byte ranges, and ``first[i]:first[i + 1]`` are those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Locate every word; a word never reaches across two texts."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    space = SPACE[data]
    opens = np.empty(len(data), dtype=bool)
    opens[0] = True
    opens[1:] = space[:-1]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    closes = np.empty(len(data), dtype=bool)
    closes[-1] = True
    closes[:-1] = space[1:]
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    word = ~space
    starts = np.flatnonzero(opens & word)
    return Words(starts, np.flatnonzero(closes & word) + 1, np.searchsorted(starts, offsets))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of each byte range; by default ranges that differ only in the case of A-Z are equal."""
    return RangeHashes(data, values).of(starts, ends)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text, and the offset of each text's set.

    A text of one to four words has its whole word sequence as its only
    shingle; a text without words has an empty set.
    """
    words = find_words(data, offsets)
    h = range_hashes(data, words.starts, words.ends)
    counts = np.diff(words.first)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(counts)), sizes)
    start = words.first[text] + np.arange(len(text)) - (ends - sizes)[text]
    length = np.minimum(counts, SHINGLE_WORDS)[text]
    out = length.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        at = np.minimum(start + k, max(len(h) - 1, 0))
        out = np.where(k < length, mix(out * GOLDEN + h[at]), out) if len(h) else out
    for a, b in zip((ends - sizes).tolist(), ends.tolist()):
        if b - a > 1:
            out[a:b].sort()
    fresh = np.ones(len(out), dtype=bool)
    fresh[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    kept = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(np.bincount(text[fresh], minlength=len(counts)), out=kept[1:])
    return out[fresh], kept
