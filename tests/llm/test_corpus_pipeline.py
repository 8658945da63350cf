"""Every stage on its own, with nulls, repeated rows, clashing column names and no rows at all."""

import tempfile
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from trackfold.llm.mixing import permuted

import numpy as np

GOOD = "The quiet river runs past the old mill and turns slowly toward the sea.\nPeople walk there on Sundays."
# Made up for the tests: copies, a repeated row, rows without id or text, and columns named like internal ones.
ROWS = [
    (1, GOOD), (1, GOOD), (2, GOOD + " "), (3, "Another text about something else entirely, written once and kept."),
    (None, "A text without an id that should stay in the corpus for good."), (None, "A second one without an id, unlike the first one."),
    (4, None), (5, ""),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row int, shard int, key int, _chosen int, row int"


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="trackfold-stages-")
    spark.createDataFrame([(1, 1, 0), (3, 1, 0), (9, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 7, 7, 7, 7, 7) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_stage_takes_odd_rows(spark, folder, name, stage, rows):
    docs = _docs(spark, rows)
    out = stage(spark, docs, folder)
    found = Counter((r.doc_id, r.text) for r in out.collect())
    assert set(found) <= set(rows) | {(i, t or "") for i, t in rows}
    if stage is not pipeline.token_stage:
        assert out.columns == docs.columns
    if rows and stage is pipeline.exact_stage:
        assert found == Counter([ROWS[2], ROWS[3], ROWS[4], ROWS[5], ROWS[6]])
    if rows and stage is pipeline.near_stage:
        assert {ROWS[3], ROWS[4], ROWS[5]} <= set(found)
    if rows and stage is pipeline.mixing_stage:
        assert found[ROWS[0]] % 2 == 0  # both rows of a repeated document are taken together


def test_blocks_are_put_in_another_order():
    for quota in (1, 2, 3, 10, 97, 1000):
        order = permuted(np.arange(quota), quota)
        assert sorted(order.tolist()) == list(range(quota))
    assert (np.diff(permuted(np.arange(1000), 1000)) != 1).any()
