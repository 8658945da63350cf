"""Packed sequences: nothing lost, nothing over the size, and few sequences."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trackfold.llm.packing import END_ID, best_fit, pack, packed_pieces, packed_sequences, packing_report, token_pieces
from trackfold.llm.byte_pairs import vocabulary_path

# Made up for the tests: repeated rows, a null id, null and empty texts, a special token's string, a long text.
ROWS = [(1, "one two three"), (1, "one two three"), (None, "no id"), (2, None), (3, ""), (4, "end <|endoftext|> of text"),
        (5, "many words " * 40), (6, "x" * 300)]


def _docs(spark, rows=ROWS):
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")


def _ids(text):
    return Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids + [END_ID]


def test_pieces_hold_all_ids_and_only_first_ones_are_short(spark):
    size = 16
    rows = token_pieces(_docs(spark), vocabulary_path(), size, keep_ids=True).collect()
    want = []
    for doc_id, text in ROWS:
        ids = _ids(text)
        cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        want += [(doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()), ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))


def test_sequences_are_gapless_and_hold_every_piece(spark):
    size = 16
    docs = _docs(spark)
    placed = packed_pieces(token_pieces(docs, vocabulary_path(), size), docs.count(), size).collect()
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= size
    sequences = [r.ids for r in packed_sequences(docs, vocabulary_path(), size).collect()]
    assert sorted(i for s in sequences for i in s) == sorted(i for _, text in ROWS for i in _ids(text))
    assert max(map(len, sequences)) <= size


def test_an_empty_table_packs_into_nothing(spark):
    docs = _docs(spark, [])
    assert packed_pieces(token_pieces(docs, vocabulary_path()), 0).count() == 0


@pytest.mark.parametrize("low, high, size", [(1, 1025, 1024), (200, 500, 1024), (300, 700, 1024), (1, 5, 1024), (1, 4, 3)])
def test_search_never_overfills_and_never_loses_to_its_start(low, high, size):
    lengths = np.random.default_rng(low).integers(low, high, 3000)
    lengths = np.minimum(lengths, size)
    bins, start = pack(lengths, size), best_fit(lengths, size)
    assert len(bins) == len(lengths) and np.bincount(bins, lengths).max() <= size
    assert len(np.unique(bins)) <= len(np.unique(start))
    if (low, high) == (200, 500):  # best fit pairs the long ones, and exchanges mend that
        assert len(np.unique(bins)) < 0.98 * len(np.unique(start))


def test_small_cases_reach_the_fewest_bins():
    assert len(np.unique(pack(np.array([6, 5, 5, 4, 4, 3, 3]), 10))) == 3  # 6+4, 5+5, 4+3+3
    assert len(np.unique(pack(np.array([], dtype=np.int64), 10))) == 0


def test_all_documents_fill_their_sequences(spark):
    placed = packing_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    tokens, sequences = placed.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert sequences <= 1.05 * tokens / 1024 + 1
