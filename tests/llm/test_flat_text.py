"""Hashes of text ranges: equal for equal ranges, and different for patterns that cancel out modulo powers of two."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trackfold.llm.byte_pairs import BytePairs, Encoder, encode_texts, vocabulary_path
from trackfold.llm.exact_duplicates import exact_duplicates
from trackfold.llm.flat_text import EXACT, RangeHashes, range_hashes, text_arrays
from trackfold.llm.line_duplicates import without_repeated_lines
from trackfold.llm.near_duplicates import near_duplicates


def _opposites(size=1024):
    """Two different strings whose polynomial hashes modulo 2**64 are equal for any base."""
    turns = [bin(i).count("1") % 2 for i in range(size)]
    return "".join("ab"[t] for t in turns), "".join("ba"[t] for t in turns)


def test_opposite_patterns_have_different_hashes():
    data, offsets = text_arrays(pa.array(_opposites()))
    hashes = range_hashes(data, offsets[:-1], offsets[1:])
    assert hashes[0] != hashes[1]


def test_a_range_without_a_part_hashes_like_what_is_left():
    data = np.frombuffer(b"hello cruel world, hello world", dtype=np.uint8)
    hashes = RangeHashes(data, EXACT)
    one = lambda *x: [np.array([i]) for i in x]
    assert hashes.without(*one(0, 17, 6, 12)) == hashes.of(*one(19, 30))


def test_opposite_words_encode_as_in_the_tokenizers_library(spark):
    text = "\n".join(_opposites())
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    want = Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids
    assert encode_texts(docs, vocabulary_path()).first().ids == want


def test_words_that_share_a_hash_are_told_apart(monkeypatch):
    import trackfold.llm.byte_pairs as byte_pairs

    monkeypatch.setattr(byte_pairs, "range_hashes", lambda data, starts, ends, values: (ends - starts).astype(np.uint64) + np.uint64(10**6))
    encoder, library = Encoder(BytePairs(vocabulary_path())), Tokenizer.from_file(vocabulary_path())
    for text in ["one two six <|endoftext|> ten", "ten six two one", "one two six ten"]:
        data, offsets = text_arrays(pa.array([text]))
        assert encoder.encode(data, offsets)[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_unique_line_or_text_is_dropped(spark):
    a, b = _opposites()
    docs = spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string")
    assert {r.text for r in without_repeated_lines(docs).collect()} == {a, b}
    assert all(r.kept for r in near_duplicates(docs).collect())
    assert all(r.kept for r in exact_duplicates(docs).collect())
