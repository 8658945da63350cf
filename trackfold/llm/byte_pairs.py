"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

Texts are split into words where the vocabulary's pattern would split them,
found from the classes of neighbouring characters.  The symbols of all words
not met before lie in one flat array, and every round merges, in each
word, the adjacent pair of lowest rank.  A pair's rank comes from a binary
search over the sorted keys of all merges, and only pairs next to a merge are
searched again.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.llm.flat_text import EXACT, pieces, range_hashes, spans, text_arrays

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode's white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Endings that split off with their apostrophe: 's 't 'm 'd 're 've 'll.
SHORT_ENDINGS, LONG_ENDINGS = b"stmd", (b"re", b"ve", b"ll")
#: Encoded words that a task remembers; it starts anew beyond this number.
REMEMBERED_WORDS = 300_000
_NO_MERGE = np.iinfo(np.int32).max


def _byte_characters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def character_classes() -> np.ndarray:
    """The class of every Unicode character: letter, number, white space or other.

    Characters newer than Python's Unicode tables are other.
    """
    kinds = {"L": LETTER, "N": NUMBER}
    characters = map(chr, range(sys.maxunicode + 1))
    classes = np.fromiter((kinds.get(unicodedata.category(c)[0], OTHER) for c in characters), np.uint8, sys.maxunicode + 1)
    classes[[ord(c) for c in WHITE_SPACE]] = SPACE
    return classes


def word_starts(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte positions at which the words of some UTF-8 texts start.

    ``bounds`` are positions that no word crosses, such as the texts' starts.
    The words are those of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?L+| ?N+| ?other+|space+(?!other than space)|space+``.
    """
    kind = classes[data]  # right for ASCII
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        byte = [data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 0x3F for k in range(4)]
        code = np.select(
            [data[lead] < 0xE0, data[lead] < 0xF0],
            [(byte[0] & 0x1F) << 6 | byte[1], (byte[0] & 0x0F) << 12 | byte[1] << 6 | byte[2]],
            (byte[0] & 0x07) << 18 | byte[1] << 12 | byte[2] << 6 | byte[3],
        )
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0).astype(np.int64)
        kind[spans(lead, size)] = np.repeat(classes[code], size)
    fixed = np.zeros(len(data) + 1, dtype=bool)
    fixed[bounds] = True
    start = fixed[:-1].copy()
    start[0] = True
    start[1:] |= kind[1:] != kind[:-1]

    # The last character of white space before a word stands alone, or joins the word if it is a blank.
    after = np.flatnonzero(start & (kind != SPACE) & ~fixed[:-1])
    after = after[(after > 0) & (kind[after - 1] == SPACE)]
    last = after - 1
    while (inside := (data[last] & 0xC0) == 0x80).any():
        last = last - inside
    start[last] = True
    start[after[data[last] == 0x20]] = False

    # An apostrophe that starts a word takes a short ending with it.
    mark = np.flatnonzero((data == 0x27) & start)
    mark = mark[mark + 1 < len(data)]
    mark = mark[~fixed[mark + 1]]
    one = np.isin(data[mark + 1], np.frombuffer(SHORT_ENDINGS, dtype=np.uint8))
    second = np.minimum(mark + 2, len(data) - 1)
    two = np.zeros(len(mark), dtype=bool)
    for a, b in LONG_ENDINGS:
        two |= (data[mark + 1] == a) & (data[second] == b) & (second == mark + 2) & ~fixed[second]
    start[mark[one | two] + 1] = False
    rest = np.concatenate([mark[one] + 2, mark[two] + 3])
    start[rest[rest < len(data)]] = True
    return np.flatnonzero(start)


class BytePairs:
    """A byte-level BPE vocabulary with its merges, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is no byte-level BPE vocabulary")
        vocabulary = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        byte_of = _byte_characters()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for character, byte in byte_of.items():
            self.byte_ids[byte] = vocabulary[character]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.by_key = np.argsort(keys).astype(np.int64)
        self.keys = keys[self.by_key]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}

        tokens = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        tokens |= {i: content.encode() for content, i in self.special.items()}
        written = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in written], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(written), dtype=np.uint8)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], _NO_MERGE)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of adjacent words of the given byte lengths, and the number of ids of each word."""
        symbol = self.byte_ids[data]
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbol), _NO_MERGE, dtype=np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._ranks(symbol[inner], symbol[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            open_ = lowest < _NO_MERGE
            if not open_.all():
                done.append((word[~open_], symbol[~open_]))
                word, symbol, rank, lowest = word[open_], symbol[open_], rank[open_], lowest[open_]
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            # In a run of equal symbols every second pair merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            word, symbol, rank = word[keep], symbol[keep], rank[keep]
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near] = _NO_MERGE
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            rank[near] = self._ranks(symbol[near], symbol[near + 1])
        if not done:
            return np.zeros(0, dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of the id sequences ``ids[first[i]:first[i + 1]]``; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        data = self.bytes[spans(self.starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[first]
        texts = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(ends), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = data.tobytes()
            texts = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.large_string())
        return texts


class Encoder:
    """Encodes texts and remembers the ids of words it has met, by the words' hashes.

    Without ``specials``, the strings of special tokens inside texts are plain text.
    """

    def __init__(self, pairs: BytePairs, specials: bool = True):
        self.pairs = pairs
        self.special = pairs.special if specials else {}
        self.classes = character_classes()
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # sorted
        self.place = np.zeros(0, dtype=np.int64)  # of each hash in the arrays below
        self.ids = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.text = np.zeros(0, dtype=np.uint8)  # of all remembered words
        self.text_lengths = np.zeros(0, dtype=np.int64)

    def _specials(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every special token inside a text, from left to right."""
        if not self.special:
            return (np.zeros(0, dtype=np.int64),) * 3
        pattern = b"|".join(regex.escape(s.encode()) for s in sorted(self.special, key=len, reverse=True))
        found = [(m.start(), m.end(), self.special[m[0].decode()]) for m in regex.finditer(pattern, memoryview(data))]
        start, end, token = np.array(found, dtype=np.int64).reshape(-1, 3).T
        whole = np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end, "left")
        return start[whole], end[whole], token[whole]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts ``data[offsets[i]:offsets[i + 1]]``, one after another, and the offset of each text's ids."""
        if not len(data):
            return np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        special, special_end, token = self._specials(data, offsets)
        starts = word_starts(data, np.concatenate([offsets, special, special_end]), self.classes)
        if len(special):  # a special token is one word, whatever it contains
            inside = np.searchsorted(special, starts, "right") - 1
            starts = starts[(inside < 0) | (starts == special[inside]) | (starts >= special_end[inside])]
        ends = np.append(starts[1:], len(data))
        hashes = range_hashes(data, starts, ends, EXACT)
        hashes[np.searchsorted(starts, special)] = token  # apart from the same bytes as plain text

        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        fresh = np.ones(len(distinct), dtype=bool)
        inner = at < len(self.hashes)
        fresh[inner] = self.hashes[at[inner]] != distinct[inner]
        if fresh.any():
            new = starts[first[fresh]], (ends - starts)[first[fresh]]
            text = data[spans(*new)]
            ids, lengths = self.pairs.merge(text, new[1])
            if len(special):
                ids, lengths = self._with_specials(ids, lengths, distinct[fresh], token)
            self.hashes = np.insert(self.hashes, at[fresh], distinct[fresh])
            self.place = np.insert(self.place, at[fresh], len(self.lengths) + np.arange(len(lengths)))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            self.starts = np.cumsum(self.lengths) - self.lengths
            self.text = np.concatenate([self.text, text])
            self.text_lengths = np.concatenate([self.text_lengths, new[1]])
        word = self.place[np.searchsorted(self.hashes, distinct)][which]
        lengths, ids = self.lengths[word], self.ids[spans(self.starts[word], self.lengths[word])]
        text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        if not np.array_equal(self.text[spans(text_starts[word], self.text_lengths[word])], data):
            # Two different words share a hash: encode every word by itself and start the memory anew.
            self._forget()
            ids, lengths = self.pairs.merge(data, ends - starts)
            if len(special):
                ids, lengths = self._with_specials(ids, lengths, hashes, token)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        return ids, sums[np.searchsorted(starts, offsets)]

    @staticmethod
    def _with_specials(
        ids: np.ndarray, lengths: np.ndarray, hashes: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace the merged ids of special tokens by their own id."""
        special = np.isin(hashes, tokens.astype(np.uint64))
        first = (np.cumsum(lengths) - lengths)[special]
        keep = ~np.repeat(special, lengths)
        keep[first] = True
        ids = ids.copy()
        ids[first] = hashes[special].astype(np.int64)
        return ids[keep], np.where(special, 1, lengths)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encoded(pairs: BytePairs, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids`` of batches of ``doc_id, text``."""
    encoder = Encoder(pairs)
    for batch in batches:
        data, offsets = text_arrays(batch.column(1))
        for i, j in pieces(offsets):
            ids, first = encoder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), lists], names=["doc_id", "ids"])


def _decoded(pairs: BytePairs, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids, text`` of batches of ``doc_id, ids``."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            lists = part.column(1)
            lengths = np.array(lists.value_lengths().fill_null(0), dtype=np.int64)
            first = np.concatenate([[0], np.cumsum(lengths)])
            texts = pairs.decode(np.asarray(lists.flatten(), dtype=np.int64), first)
            yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())], names=["doc_id", "ids", "text"])


def _id_and_text(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids``; one row per input row.

    A null or empty text has no ids.  A special token's string inside a text
    becomes that token.  Other columns of ``docs`` are not read, and null or
    repeated ids are passed on as they are.
    """
    pairs = BytePairs(vocabulary)
    return _id_and_text(docs, doc_id, text).mapInArrow(lambda batches: _encoded(pairs, batches), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Texts of ``encoded`` (``doc_id, ids``): adds the column ``text``; null ids give an empty text."""
    pairs = BytePairs(vocabulary)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(pairs, batches), "doc_id long, ids array<int>, text string"
    )


def encode_and_decode(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``decode_ids`` of ``encode_texts``, with both steps in one Python worker per task."""
    pairs = BytePairs(vocabulary)
    return _id_and_text(docs, doc_id, text).mapInArrow(
        lambda batches: _decoded(pairs, _encoded(pairs, batches)), "doc_id long, ids array<int>, text string"
    )


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text, and digest both: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_report(spark, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path())
