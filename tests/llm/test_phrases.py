"""Collocations against counts of whole phrases in plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from trackfold.llm import phrases
from trackfold.llm.phrases import collocations


def _plain(rows, longest, least, most):
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        longer = Counter()
        for p, a in f.items():
            if len(p) > 2 and a >= least:
                for part in (p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)):
                    longer[part] = max(longer[part], a)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not 100 * longer[p] >= 50 * a:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, words_of[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


# Made up for the tests: repeated rows, nulls, tabs, stops inside words, upper case and accents.
ODD = [
    (1, "New York, new\tyork; NEW  York! new york.5 É é É é", "en"), (1, "New York, new\tyork; NEW  York! new york.5 É é É é", "en"),
    (None, "new york new york", None), (None, None, "en"), (2, "", "fr"), (3, "...", "fr"), (4, "new york new york", "fr"), (5, "ß" * 50, None),
]


def _rows():
    draw = random.Random(8)
    words = ["the", "of", "San", "francisco", "bay", "area", "é", "x1", "漢字"]
    made = [(i, "".join(draw.choice(words) + draw.choice([" "] * 8 + [", ", "\n", "  "]) for _ in range(draw.randrange(90))),
             draw.choice(["en", "de", None])) for i in range(60)]
    return ODD + made + [(i, "once in a blue moon the area", "en") for i in range(100, 130)]


@pytest.mark.parametrize("longest, least, most", [(3, 10, 2000), (3, 2, 7), (2, 3, 50), (4, 4, 2000)])
def test_phrases_equal_plain_counts(spark, longest, least, most, monkeypatch):
    monkeypatch.setattr(phrases, "BUFFER", 500)
    docs = spark.createDataFrame([(*r, "x") for r in _rows()], "doc_id long, text string, lang string, key string").repartition(3)
    found = collocations(docs, longest, least, most).collect()
    assert sorted(map(tuple, found)) == _plain(_rows(), longest, least, most)


def test_a_full_bit_table_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, lang string")
    assert sorted(map(tuple, collocations(docs, least=5).collect())) == _plain(_rows(), 3, 5, 2000)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_sample_documents_equal_plain_counts(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    docs = spark.read.parquet(path)
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == _plain(rows, 3, 10, 2000)
