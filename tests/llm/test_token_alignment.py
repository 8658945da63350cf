"""Token links against a plain pointer walk over Python lists."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trackfold.llm.byte_pairs import vocabulary_path
from trackfold.llm.token_alignment import token_links

PIECES = vocabulary_path(name="piece_bpe_32k.model")

# Made up for the tests.
TEXTS = [
    "Plain words meet often, plain words meet.", "", None, "  two  blanks\nand\ttabs\r\n", "naïve café 漢字 🙂 \x00",
    "a ▁ that stands for a blank", "text <|endoftext|> inside </s> and <0x41>", " ", "x" * 700, "Plain words meet often.",
    "Plain words meet often.", "----------------================", "1234567890 " * 90,
]


def _plain(texts):
    byte_of = {}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for n, b in enumerate([*plain, *[b for b in range(256) if b not in plain]]):
        byte_of[chr(b if b in plain else 256 + n - len(plain))] = b
    first, second = Tokenizer.from_file(vocabulary_path()), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or b"".join(w for _, w in a) != whole or b"".join(w for _, w in b) != whole:
            rows.append(([], [], [], ""))
            continue

        def ranges(tokens):
            at, out = 0, []
            for i, w in tokens:
                out.append((i, at, at + len(w)))
                at += len(w)
            return out

        a, b = ranges(a), ranges(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        groups = [",".join(str(i) for i, s, e in a if c <= s < d) + "|" + ",".join(str(i) for i, s, e in b if c <= s < d)
                  for c, d in zip(cuts, cuts[1:])]
        rows.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest(), len(groups)))
    count = Counter(p for row in rows for p in set(row[2]))
    highest = Counter()
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    return [(len(r[0]), len(r[1]), r[4] if r[3] else 0, len(r[2]), sum(count[p] == highest[p[0]] for p in r[2]), sum(count[p] for p in r[2]), r[3]) for r in rows]


@pytest.mark.parametrize("most", [1_000_000, 20, 0])
def test_links_equal_a_plain_walk(spark, most):
    draw = random.Random(2)
    words = ["anti", "dis", "establish", "ment", "arian", "ism", " ", "  ", "é", "\n", "'s", "42"]
    texts = TEXTS + ["".join(draw.choices(words, k=draw.randrange(400))) for _ in range(20)]
    docs = spark.createDataFrame([(None if i == 0 else i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = token_links(docs, vocabulary_path(), PIECES, most)
    want = [(None if i == 0 else i // 2, *row) for i, row in enumerate(_plain(texts))]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_an_empty_table_has_no_links(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_links(docs, vocabulary_path(), PIECES).count() == 0
