"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from trackfold.llm import (
    byte_pairs,
    chat_format,
    exact_duplicates,
    line_duplicates,
    line_quality,
    mixing,
    near_duplicates,
    top_scores,
    toxic_terms,
    web_archives,
)
from trackfold.llm.flat_text import text_arrays

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _id string, _text long"


def documents(spark, rows):
    """Rows of documents with two extra columns whose names clash with inner ones."""
    full = [(i, text, "en", source, len(text or ""), "x", 1) for i, text, source in rows]
    return spark.createDataFrame(full, DOCS)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 7))) for _ in range(n))


def odd_rows():
    rng = random.Random(5)
    base = [words(rng, 60) for _ in range(8)]
    rows = [(i, base[i % 8], f"s{i % 3}") for i in range(16)]
    for i in range(16, 60):  # near copies with one to six changed words
        parts = base[i % 8].split(" ")
        for _ in range(i % 6 + 1):
            parts[rng.randrange(60)] = words(rng, 1)
        rows.append((i, " ".join(parts), None if i % 7 == 0 else "s1"))
    rows += [(60, None, "s0"), (61, "", "s0"), (62, " \n\t", None), (63, "one Two", "s2"), (64, "ONE two", "s2")]
    rows += [(65, words(rng, 40_000), "long"), (66, base[0].replace(" ", "\n "), "s0"), (None, base[1], "s0")]
    return rows


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def test_near_duplicates_match_all_pairs(spark):
    rows = [r for r in odd_rows() if r[0] is not None]
    sets = {i: shingles(text) for i, text, _ in rows}
    label = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]:
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    assert {i: got[i].component_id for i in sets} == label
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_pipeline_drops_near_copies_from_80_percent(spark):
    # Of 104 words with 100 shingles, other last words leave 90 or 88 in common: similarities of 0.82 and 0.79.
    rows = []
    for i in range(0, 60, 2):
        parts = [f"w{i}x{k}" for k in range(104)]
        changed = 10 if i < 40 else 12
        rows += [(i, " ".join(parts), "s"), (i + 1, " ".join(parts[:-changed] + [f"v{i}x{k}" for k in range(changed)]), "s")]
    kept = {r.doc_id for r in corpus_pipeline.near_stage(spark, documents(spark, rows), "").collect()}
    assert kept == {i for i, _, _ in rows if i % 2 == 0 or i >= 40}


def test_bands_find_pairs_at_the_threshold():
    rng = np.random.default_rng(6)
    for percent in (60, 80, 85):
        left = rng.integers(0, 60_000, (20_000, near_duplicates.REGISTERS))
        right = np.where(rng.random(left.shape) < percent / 100, left, left + 1)
        a, b = (near_duplicates.band_keys(x.astype(np.uint16), near_duplicates.band_rows(percent)) for x in (left, right))
        assert (~(a == b).any(axis=1)).mean() < 0.0005


def test_exact_duplicates_match_grouping(spark):
    rows = odd_rows() + [(0, odd_rows()[0][1], "s0")]  # a repeated row
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), i is None, i or 0, i))
    want = sorted(
        (str(i), str(min(g)[3]), len(g), hashlib.sha256(plain(t).encode()).hexdigest())
        for i, t, _ in rows for g in [groups[plain(t)]]
    )
    got = exact_duplicates.exact_duplicates(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want


def test_exact_duplicates_run_no_python(spark, capsys):
    exact_duplicates.exact_duplicates(documents(spark, odd_rows())).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_mixing_meets_targets(spark):
    docs = documents(spark, [r for r in odd_rows() if r[0] is not None])
    table, mix = mixing.mix_sources(docs)
    taken = {r._row: r["count"] for r in mix.groupBy("_row").count().collect()}
    rows = table.collect()
    assert len(rows) == docs.count() and max(taken.values()) <= 2
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        got = sum(r.size * taken.get(r._row, 0) for r in own)
        lack = own[0].target - got
        passes = own[0].target // max(own[0].source_size, 1)
        assert lack >= 0, source
        # Documents are taken whole: none is left out that would still fit.
        assert all(r.size == 0 or r.size > lack for r in own if taken.get(r._row, 0) == passes), source
    again = mixing.mix_sources(docs)[1]
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, again.collect()))


def test_targets_share_what_a_source_cannot_take():
    assert mixing.targets([100, 10, 0, 90], [5, 2, 1, 5], 1.5, 2.0) == pytest.approx([140, 20, 0, 140])


def test_targets_match_a_search_for_the_common_unit():
    """Every target is the smaller of weight times one common unit and the source's limit; bisect for that unit."""
    rng = random.Random(12)
    for _ in range(200):
        n = rng.randrange(1, 9)
        sizes = [rng.choice([0, 1, rng.randrange(1, 50), rng.randrange(1, 10**6)]) for _ in range(n)]
        weights, share = [rng.choice([5, 2, 1]) for _ in range(n)], rng.choice([0.5, 1.5, 1.99])
        low, high = 0.0, 4.0 * sum(sizes) + 1
        for _ in range(200):
            unit = (low + high) / 2
            enough = sum(min(2 * size, weight * unit) for size, weight in zip(sizes, weights)) >= share * sum(sizes)
            low, high = (low, unit) if enough else (unit, high)
        want = [min(2 * size, weight * high) for size, weight in zip(sizes, weights)]
        assert mixing.targets(sizes, weights, share, 2.0) == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_blocks_are_dealt_exactly_once():
    quotas = np.array([7, 0, 20, 5])
    source = np.repeat(np.arange(4), quotas)
    ticket = np.concatenate([np.arange(q) for q in quotas])
    shard = mixing.deal_blocks(quotas, 5, source, ticket)
    assert np.bincount(shard, minlength=5).min() >= 6 and np.bincount(shard).sum() == 32
    alone = [mixing.deal_blocks(quotas, 5, source[i : i + 1], ticket[i : i + 1])[0] for i in range(32)]
    assert alone == shard.tolist()


def test_top_scores_match_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(700)]
    vectors += [(700, None), (750, [1.0, None] * 4), (800, [float("nan")] * 8), (801, vectors[3][1]), (None, vectors[4][1])]
    codes = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors[:700] + [vectors[703]]}
    want = []
    for q in range(0, 700, 50):
        best = sorted((-int(codes[q] @ codes[i]), i) for i in codes if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_scores.top_scores(df).collect())) == want
    assert top_scores.top_scores(df.limit(0)).count() == 0


def test_archives_come_back_from_any_ranges(spark, tmp_path):
    rng = random.Random(2)
    pages = [(i, f"http://a.example/{i}\r\nX: y", words(rng, rng.randrange(1, 400)) + "é") for i in range(40)]
    pages += [(41, None, None), (42, "u", ""), (43, "u", pages[5][2]), (44, "u", pages[5][2]), (None, "u", "no id")]
    folder = f"file://{tmp_path}/archives"
    assert web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder) == len(pages)
    for size in (100, 3000, 1 << 24):
        rows = {r.page_id: r for r in web_archives.read_archives(spark, folder, size).collect()}
        assert rows.keys() == {p[0] for p in pages}
        assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {42: 41, 43: 5, 44: 5}
        for i, _, html in pages:
            raw = (html or "").encode()
            assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
            assert rows[i].payload is None or bytes(rows[i].payload) == raw


def test_tokens_match_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = byte_pairs.vocabulary_path()
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = [t for _, t, _ in odd_rows()] + ["a" * 501, "x<|endoftext|>y<|endoftext|>", "a'sat 'll x''s \n's don't 'd'", " \n\n  hi 　 ½²३ "]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 127), rng.randrange(0x80, 0xD800), rng.randrange(0x10000, 0x1FFFF)])) for _ in range(50)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].text == (text or "")


def test_conversations_can_be_read_back(spark):
    # Made-up turns: control strings, backslashes, unknown and missing roles, ties.
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", r"\[INST] \\</s> \ "), (1, 2, "assistant", "<s> [/INST]\\"),
            (2, 0, "assistant", "first"), (2, 0, "user", None), (2, None, None, "<</ROLE>>"), (3, 0, "to<<TEXT>>ol", ""), (None, 0, "user", "x" * 100_000)]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, segments int")
    got = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(turns)).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert [(t.role, t.text) for t in got[conv].turns] == [(r, x) for _, _, r, x in own]
        assert got[conv].formatted == "".join(s.text for s in got[conv].segments)
    assert [got[c].valid for c in (1, 2, 3)] == [True, False, False]
    assert sum(s.loss for s in got[1].segments) == 1


def close(a, b):
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a == b or a[i + 1 :] == b[i + 1 :] and len(a) == len(b) or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(4)
    line = lambda n: "".join(rng.choice("abcdeé fgh") for _ in range(n))
    base, rows = [line(rng.randrange(45, 130)) for _ in range(25)], []
    for i in range(40):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            text = rng.choice(base) if rng.random() < 0.7 else line(60)
            for _ in range(rng.choice([0, 1, 1, 2])):
                at, kind = rng.randrange(len(text)), rng.randrange(3)
                text = text[:at] + ("xü"[kind % 2] if kind else "") + text[at + (kind < 2) :]
            lines.append(text)
        rows.append((i, "\n".join(lines), "s"))
    rows += [(90, None, "s"), (91, "\n\n", "s"), (None, rows[0][1], "s")]
    # Short lines: exact repeats, one edit at and below the least length, and few but wide characters.
    rows += [(92, "ab\nab\n\nac\n}\n \n }", "s"), (93, "}\nnine char\nnine chars\nnine chart\nnine chas", "s")]
    rows += [(94, "東京都千代田区丸の内一\n東京都千代田区丸の内二\n東京都千代田\n東京都千代区", "s"), (95, "東京都千代田\nnine char\n\n ", "s")]
    full = sorted((i, k, x) for i, t, _ in rows if i is not None for k, x in enumerate((t or "").split("\n")) if x)
    again = lambda x, y: x == y or min(len(x), len(y)) >= 10 and close(x, y)
    want = {(i, k) for n, (i, k, x) in enumerate(full) if any(again(x, y) for _, _, y in full[:n])}
    assert {(92, 1), (93, 0), (93, 3), (94, 1), (95, 0), (95, 1), (95, 3)} == {w for w in want if w[0] > 91}
    assert {tuple(r) for r in line_duplicates.repeated_lines(documents(spark, rows)).collect()} == want
    cleaned = line_duplicates.without_repeated_lines(documents(spark, rows))
    assert cleaned.agg(F.sum("removed_lines")).first()[0] == len(want) and cleaned.count() == len(rows)


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    score, moves = rng.normal(size=4), rng.normal(size=(2, 2))
    total, good = 0.0, np.zeros(4)
    for code in range(16):
        y = [code >> k & 1 for k in range(4)]
        weight = np.exp(sum(s * v for s, v in zip(score, y)) + sum(moves[a, b] for a, b in zip(y, y[1:])))
        total, good = total + weight, good + weight * np.array(y)
    odds, _, _ = line_quality.forward_backward(score, np.array([0, 4]), moves)
    assert line_quality.probability(odds) == pytest.approx(good / total)


@pytest.mark.parametrize("job, label, least", [(line_quality.quality_report, "quality", 0.95), (toxic_terms.toxicity_report, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, label, least):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    right = job(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col(label)).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] >= least


def test_scores_of_odd_and_unlabelled_texts(spark):
    docs = documents(spark, odd_rows())
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_quality.train_quality(docs, no_labels, F.lit(False)) is None
    assert {r.score for r in line_quality.score_quality(docs, None).collect()} == {0.5}
    lexicon = toxic_terms.learn_lexicon(docs, no_labels, F.lit(False))
    assert {r.score for r in toxic_terms.score_toxicity(docs, lexicon).collect()} == {0.0}


def test_misspelled_terms_and_quotes():
    # Made-up terms and texts.
    automaton = toxic_terms.build_automaton(["grumble", "snark"], [True, False])
    texts = ["You grumbles", "you grmble", "you grumbble!", "a snrk", "he said \"grumble\" once", "", "grumpy"]
    data, offsets = text_arrays(pa.array(texts, pa.large_string()))
    score, matches = toxic_terms.toxicity(automaton, np.array([1, 1]), data, offsets)
    assert matches.tolist() == [1, 1, 1, 0, 1, 0, 0]
    assert score[0] > 0.5 and score[1] > 0.5 and score[4] < 0.5


def matches_of(automaton, texts):
    data, offsets = text_arrays(pa.array(texts, pa.large_string()))
    return toxic_terms.toxicity(automaton, np.ones(9, dtype=int), data, offsets)[1].tolist()


def test_clean_words_end_only_their_own_misspelling():
    # Made-up labelled texts: "rumble" is an ordinary word one edit from the term "grumble".
    rng = random.Random(8)
    texts = [(k % 2, words(rng, 60) + (" grumble" if k % 2 else " rumble")) for k in range(80)]
    lexicon = toxic_terms.learn_terms(pd.DataFrame(texts, columns=["_label", "_text"]))
    assert lexicon["term"].tolist() == ["grumble"] and lexicon["exceptions"].tolist() == [["rumble"]]
    automaton = toxic_terms.build_automaton(["grumble"], lexicon["misspelled"].tolist(), lexicon["exceptions"][0])
    assert matches_of(automaton, ["a rumble", "a Rumble", "a grumbel", "a grumblle", "a grmble"]) == [0, 0, 0, 1, 1]


def test_digits_and_signs_inside_words():
    # Made-up terms and texts.
    automaton = toxic_terms.build_automaton(["grumble", "snarky"], [True, True], ["snar/y"])
    texts = ["a gr1mble", "gr*mble!", "(grum-ble)", "you/gr_mble/sn4rky", "gr**mble", "gr mble", "gr\nmble", "snar/y", "gr", ".mble", "grumble-s"]
    assert matches_of(automaton, texts) == [1, 1, 1, 2, 0, 0, 0, 0, 0, 0, 1]


def test_one_edit_covers_any_character():
    # Made-up terms and texts.
    automaton = toxic_terms.build_automaton(["grumble", "grogné", "ворчун", "不平不満屋"], [True] * 4)
    texts = ["grúmble", "gru東mble", "grum😀le", "grogne", "GROGNÈ", "grogn", "ворун", "ворччун", "вoрчун", "不平満屋", "不平不a屋", "ворчуны"]
    assert matches_of(automaton, texts) == [1] * len(texts)
    assert matches_of(automaton, ["grúmblé", "grógne", "вочн", "不平屋", "é", ""]) == [0] * 6
    text = "aé東😀я"
    assert toxic_terms.code_points(np.frombuffer(text.encode(), dtype=np.uint8))[1].tolist() == [ord(c) for c in text]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_match_plain_edit_distance():
    # Made-up terms and words of few letters, so that many are one or two edits apart.
    rng = random.Random(13)
    draw = lambda low, high: "".join(rng.choice("abcéя") for _ in range(rng.randrange(low, high)))
    for _ in range(20):
        terms = sorted({draw(3, 7) for _ in range(6)})
        misspelled = [rng.random() < 0.7 for _ in terms]
        texts = [draw(1, 9) for _ in range(400)]
        data, offsets = text_arrays(pa.array(texts, pa.large_string()))
        found, wrong = toxic_terms.match(toxic_terms.build_automaton(terms, misspelled), data, offsets[:-1], offsets[1:])
        for word, number, near in zip(texts, found.tolist(), wrong.tolist()):
            begun = {i for i, term in enumerate(terms) if word.startswith(term)}
            close = {i for i, term in enumerate(terms) if misspelled[i] and edit_distance(word, term) <= 1}
            assert number in (begun or close or {-1}), (word, terms, misspelled)
            assert near == (not begun and bool(close)), (word, terms, misspelled)


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, exact_duplicates.exact_duplicates, mixing.mixed_documents, line_duplicates.without_repeated_lines,
])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
