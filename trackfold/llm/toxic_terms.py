"""Toxicity from misspelling-tolerant term matching and the context of each match.

The lexicon is a trie of terms learned from labelled documents: word beginnings
that occur in toxic documents far beyond chance.  The trie is intersected with
Levenshtein automata into one deterministic automaton over characters, which reads
all words of a batch side by side and accepts a term's every ending and its
misspellings.  Each match is then weighed by a window of words around it: other
matches nearby speak for abuse, quotation marks for quoting.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.llm.flat_text import GOLDEN, mix, pieces, range_hashes, shingle_sets, text_arrays
from trackfold.llm.labelled import in_fold, training_sample
from trackfold.llm.near_duplicates import band_keys, set_sketches

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_DOCUMENTS = 8000
SHORTEST, LONGEST = 4, 12
#: Terms from this many letters on may be misspelled by one edit.
MISSPELLED_FROM = 5
#: Words that a term can at most require a text to begin with it.
MOST_NEEDED = 3
#: Share of a term's documents that have to be toxic.
PRECISION = 0.9
#: Words on either side of a match that count as its context.
WINDOW = 10
QUOTED, MISSPELLED, NEARBY = 0.4, 0.8, 0.25

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True
#: Digits and signs, which can stand for a letter inside a word.
_SIGN = np.zeros(256, dtype=bool)
_SIGN[33:127] = True
_SIGN &= ~_LETTER


def fold_letters(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented Latin letters of UTF-8's two-byte range after ``0xC3``."""
    out = _FOLD[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    out[accented] += 0x20
    return out


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters; none reaches across two texts."""
    letter = np.concatenate([[False], _LETTER[data], [False]])
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | cut))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | cut))
    return starts, ends


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of UTF-8 bytes start, and their code points."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[leads].astype(np.int64)
    wide = np.flatnonzero(codes >= 0xC0)
    first = codes[wide]
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    value = first & (0x7F >> size)
    for k in (1, 2, 3):
        following = data[np.minimum(leads[wide] + k, len(data) - 1)] & 0x3F
        value = np.where(k < size, value << 6 | following, value)
    codes[wide] = value
    return leads, codes


@dataclass
class Automaton:
    """Transition table over folded characters.  State 0 is dead; ``whole`` and ``start`` hold a term's number or -1."""

    symbol: np.ndarray  # column of each code point; the last one stands for all larger ones
    table: np.ndarray
    start: np.ndarray  # the term that the characters read so far begin with, exactly
    whole: np.ndarray  # the term that the characters read so far are, with one edit at most
    ordinary: np.ndarray  # hashes of words that are no misspellings


def build_automaton(terms: list[str], misspelled: list[bool], ordinary: Sequence[str] = ()) -> Automaton:
    """Intersect the trie of ``terms`` with Levenshtein automata of one edit for those that may be misspelled.

    ``ordinary`` words are never taken for misspellings.
    """
    children: list[dict[int, int]] = [{}]
    term_at: dict[int, int] = {}
    tolerant = [False]
    for number, term in enumerate(terms):
        node = 0
        tolerant[0] |= misspelled[number]
        for code in map(ord, term):
            if code not in children[node]:
                children[node][code] = len(children)
                children.append({})
                tolerant.append(False)
            node = children[node][code]
            tolerant[node] |= misspelled[number]
        term_at[node] = number

    used = sorted({code for node in children for code in node})
    symbol = np.full(max(used, default=0) + 2, len(used), dtype=np.int64)
    symbol[used] = np.arange(len(used))

    def closed(positions: dict[int, int]) -> frozenset[tuple[int, int]]:
        """Add positions reached by leaving out one character of a term."""
        full = dict(positions)
        for node, edits in positions.items():
            if edits == 0:
                for child in children[node].values():
                    if tolerant[child] and full.get(child, 2) > 1:
                        full[child] = 1
        return frozenset(full.items())

    def after(state: frozenset[tuple[int, int]], code: int) -> frozenset[tuple[int, int]]:
        reached: dict[int, int] = {}
        for node, edits in state:
            if code in children[node]:
                child = children[node][code]
                reached[child] = min(edits, reached.get(child, 2))
            if edits == 0 and tolerant[node]:
                for other in (node, *children[node].values()):
                    if tolerant[other]:
                        reached.setdefault(other, 1)
        return closed({n: e for n, e in reached.items() if e == 0 or tolerant[n]})

    states = {frozenset(): 0, closed({0: 0}): 1}
    queue, rows, start, whole = list(states), [], [], []
    for state in queue:
        exact = [term_at[n] for n, e in state if n in term_at and e == 0]
        near = [term_at[n] for n, e in state if n in term_at and misspelled[term_at[n]]]
        start.append(max(exact, default=-1))
        whole.append(max(near, default=-1))
        row = []
        for code in (*used, -1):
            target = after(state, code)
            if target not in states:
                states[target] = len(states)
                queue.append(target)
            row.append(states[target])
        rows.append(row)
    data, offsets = text_arrays(pa.array(ordinary, pa.large_string()))
    return Automaton(symbol, np.array(rows), np.array(start), np.array(whole), range_hashes(data, offsets[:-1], offsets[1:]))


def match(automaton: Automaton, folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of the term it matches or -1, and whether it is misspelled."""
    found = np.full(len(starts), -1)
    wrong = np.zeros(len(starts), dtype=bool)
    leads, codes = code_points(folded)
    symbols = automaton.symbol[np.minimum(codes, len(automaton.symbol) - 1)]
    live, state = np.arange(len(starts)), np.ones(len(starts), dtype=np.int64)
    at, stop = np.searchsorted(leads, starts), np.searchsorted(leads, ends)
    while len(live):
        state = automaton.table[state, symbols[at]]
        at = at + 1
        begun, over = automaton.start[state], at == stop[live]
        found[live[begun >= 0]] = begun[begun >= 0]
        near = over & (begun < 0) & (automaton.whole[state] >= 0)
        found[live[near]], wrong[live[near]] = automaton.whole[state[near]], True
        more = np.flatnonzero((begun < 0) & (state > 0) & ~over)
        live, state, at = live[more], state[more], at[more]
    near = np.flatnonzero(wrong)
    spared = near[np.isin(range_hashes(folded, starts[near], ends[near]), automaton.ordinary)]
    found[spared], wrong[spared] = -1, False
    return found, wrong


def find_terms(
    automaton: Automaton, folded: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each what ``match`` says.

    A digit or sign between two runs of letters may stand for a letter or be one
    too many.  If both runs and it are a misspelled term, the first run's word
    covers them all.
    """
    starts, ends = letter_runs(folded, offsets)
    left = np.flatnonzero(starts[1:] == ends[:-1] + 1)
    left = left[_SIGN[folded[ends[left]]]]
    left = left[np.searchsorted(offsets, starts[left], "right") == np.searchsorted(offsets, starts[left + 1], "right")]
    found, wrong = match(automaton, folded, np.append(starts, starts[left]), np.append(ends, ends[left + 1]))
    joined, near = found[len(starts) :], wrong[len(starts) :]
    found, wrong = found[: len(starts)], wrong[: len(starts)]
    new = near & (found[left] < 0) & (found[left + 1] < 0)
    left = left[new]
    found[left], wrong[left], ends[left] = joined[new], True, ends[left + 1]
    return starts, ends, found, wrong


def _beginnings(text: str) -> Counter[str]:
    """All word beginnings of a text that could be terms, with the number of different words they begin."""
    data, offsets = text_arrays(pa.array([text], pa.large_string()))
    folded = fold_letters(data)
    raw = folded.tobytes()
    words = {raw[a:b].decode("utf-8", "ignore") for a, b in zip(*(x.tolist() for x in letter_runs(folded, offsets)))}
    return Counter(w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1))


def _without_near_copies(texts: list[str]) -> list[str]:
    """One text of each group of near copies: copies say nothing new about a term."""
    data, offsets = text_arrays(pa.array(texts, pa.large_string()))
    seen: set[int] = set()
    kept = []
    for i, j in pieces(offsets):
        sets, first = shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        for text, keys in zip(texts[i:j], band_keys(set_sketches(sets, first)).tolist()):
            if seen.isdisjoint(keys):
                kept.append(text)
            seen.update(keys)
    return kept


def learn_terms(sample: pd.DataFrame) -> pd.DataFrame:
    """Terms that mark toxic texts: ``term, needed, misspelled, exceptions``.

    A beginning is a term if so many toxic documents and so few others hold it
    that chance would hardly bring about one such beginning among all.
    ``needed`` is the number of different words that a text has to begin with
    it: syllables that are common in a language only count when heaped.
    ``exceptions`` are words of other documents that look like misspellings.
    """
    toxic, clean = (
        _without_near_copies(sample[sample["_label"].gt(0) == flag]["_text"].fillna("").tolist()) for flag in (True, False)
    )
    kinds = {"term": str, "needed": int, "misspelled": bool, "exceptions": object}
    none = pd.DataFrame({name: pd.Series(dtype=kind) for name, kind in kinds.items()})
    if not toxic or not clean:
        return none
    share = len(toxic) / (len(toxic) + len(clean))
    seen: Counter[tuple[str, int]] = Counter()
    for text in toxic:
        seen.update((b, k) for b, n in _beginnings(text).items() for k in range(1, min(n, MOST_NEEDED) + 1))
    seen = Counter({b: n for b, n in seen.items() if n > 2})
    others: Counter[tuple[str, int]] = Counter()
    for text in clean:
        others.update(x for b, n in _beginnings(text).items() for k in range(1, min(n, MOST_NEEDED) + 1) if (x := (b, k)) in seen)

    def surprise(n: int, m: int) -> float:
        """Log of how unlikely ``n`` toxic among ``n + m`` documents are at the usual share."""
        p = n / (n + m)
        return n * math.log(p / share) + (m * math.log((1 - p) / (1 - share)) if m else 0)

    candidates = Counter(k for _, k in seen)
    terms: dict[str, tuple[int, int]] = {}
    for (b, k), n in sorted(seen.items()):
        m = others[b, k]
        if b not in terms and n >= PRECISION * (n + m) and surprise(n, m) >= math.log(candidates[k]) + 1:
            terms[b] = k, n
    # Of beginnings that mark the same documents, keep the longest; what continues a kept term is part of it.
    longer: Counter[str] = Counter()
    for b, (_, n) in terms.items():
        for k in range(SHORTEST, len(b)):
            longer[b[:k]] = max(longer[b[:k]], n)
    kept: list[str] = []
    for b in sorted(terms):
        if longer[b] < 0.9 * terms[b][1] and not (kept and b.startswith(kept[-1])):
            kept.append(b)
    if not kept:
        return none

    # A misspelling that clean texts contain is none; near copies may differ in just that word, so all are read.
    tolerant = [len(b) >= MISSPELLED_FROM and terms[b][0] == 1 for b in kept]
    exceptions: list[set[str]] = [set() for _ in kept]
    if any(tolerant):
        every = sample[~sample["_label"].gt(0)]["_text"].fillna("").tolist()
        data, offsets = text_arrays(pa.array(every, pa.large_string()))
        automaton = build_automaton(kept, tolerant)
        for i, j in pieces(offsets):
            folded = fold_letters(data[offsets[i] : offsets[j]])
            starts, ends, found, wrong = find_terms(automaton, folded, offsets[i : j + 1] - offsets[i])
            raw = folded.tobytes()
            for number, a, b in zip(found[wrong].tolist(), starts[wrong].tolist(), ends[wrong].tolist()):
                exceptions[number].add(raw[a:b].decode("utf-8", "ignore"))
    return pd.DataFrame(
        {"term": kept, "needed": [terms[b][0] for b in kept], "misspelled": tolerant, "exceptions": [sorted(x) for x in exceptions]}
    )


def toxicity(automaton: Automaton, needed: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of each text, and its number of matches."""
    folded = fold_letters(data)
    starts, ends, found, wrong = find_terms(automaton, folded, offsets)
    hit = np.flatnonzero(found >= 0)
    first = np.searchsorted(starts, offsets)
    text = np.searchsorted(first, hit, "right") - 1
    if len(hit):  # terms that need several words count only in texts with that many different ones
        word = range_hashes(folded, starts[hit], ends[hit])
        of_term = mix(text.astype(np.uint64) * GOLDEN + found[hit].astype(np.uint64))
        _, once = np.unique(mix(of_term + word), return_index=True)
        groups, place = np.unique(of_term, return_inverse=True)
        enough = np.bincount(place[once], minlength=len(groups))[place] >= needed[found[hit]]
        hit, text = hit[enough], text[enough]
    low, high = np.maximum(hit - WINDOW, first[text]), np.minimum(hit + WINDOW, first[text + 1] - 1)
    nearby = np.searchsorted(hit, high, "right") - np.searchsorted(hit, low, "left") - 1

    # Quotation marks: an odd number of straight ones before the match in its window, or an open curly or angled one.
    def between(mask: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(mask)
        return np.searchsorted(at, b) - np.searchsorted(at, a)

    pair = np.zeros((2, len(data)), dtype=bool)
    for side, marks in enumerate((("“", "„", "«"), ("”", "“", "»"))):
        for mark in marks:
            code = mark.encode()
            same = np.ones(max(len(data) - len(code) + 1, 0), dtype=bool)
            for k, byte in enumerate(code):
                same &= data[k : k + len(same)] == byte
            pair[side, : len(same)] |= same
    straight = data == 0x22
    before, behind = (starts[low], starts[hit]), (ends[hit], ends[high])
    quoted = (between(straight, *before) % 2 == 1) & (between(straight, *behind) > 0)
    quoted |= (between(pair[0], *before) > 0) & (between(pair[1], *behind) > 0)

    weight = np.where(quoted, QUOTED, 1.0) * np.where(wrong[hit], MISSPELLED, 1.0) * (1 + NEARBY * np.minimum(nearby, 4))
    total = np.bincount(text, weights=weight, minlength=len(offsets) - 1)
    return 1 - np.exp(-total), np.bincount(text, minlength=len(offsets) - 1)


def score_toxicity(docs: DataFrame, lexicon: pd.DataFrame) -> DataFrame:
    """``doc_id, score, matches`` for every whole text; a null or empty text, or an empty lexicon, scores 0."""
    ordinary = [word for words in lexicon["exceptions"] for word in words]
    automaton = build_automaton(lexicon["term"].tolist(), lexicon["misspelled"].tolist(), ordinary)
    needed = lexicon["needed"].to_numpy(dtype=np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_arrays(batch.column(1))
            for i, j in pieces(offsets):
                total, hits = toxicity(automaton, needed, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(total), pa.array(hits)], names=["doc_id", "score", "matches"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, matches long"
    )


def learn_lexicon(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Learn terms from at most ``most`` documents of ``labels.toxic`` outside the held-out fold, in one task."""
    sample = training_sample(docs, labels, "toxic", held_out, most)
    return sample.groupBy().applyInPandas(learn_terms, "term string, needed int, misspelled boolean, exceptions array<string>").toPandas()


def toxicity_report(spark, folder: str, folds: int = 5, fold: int = 0, toxic_from: float = 0.5) -> DataFrame:
    """Toxicity of every document, with a lexicon that never saw the held-out fold's labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = in_fold(F.col("doc_id"), folds, fold)
    scored = score_toxicity(docs, learn_lexicon(docs, labels, held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxic_from).cast("int").alias("predicted"), "matches"
    )
