"""Spelling groups against a comparison of all pairs, on small vocabularies."""

import random

import numpy as np
import pytest

from starloom.llm import spelling_variants
from starloom.llm.spelling_variants import FmIndex, group_spellings, letter_runs, vocabulary_of


def near(a, b):
    """Whether one inserted, deleted or replaced character makes one word into the other."""
    at = next((i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), min(len(a), len(b)))
    return a != b and (a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:])


def vocabulary(rng, size, letters="abcé"):
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(size)}
    return {word: 2 * rng.choice([1, 1, 1, 10, 20, 150, 2500]) for word in words}


def grouped(words):
    forms, found = {}, {}
    for word, n in words.items():
        others = [(-m, other) for other, m in words.items() if near(word, other)]
        best = min(others, default=None)
        if best and -best[0] >= 10 * n:
            forms[word] = best
        found[word] = n, len(others)
    rows = []
    for word, (n, count) in found.items():
        root = word
        while root in forms:
            root = forms[root][1]
        minus, form = forms.get(word, (None, None))
        rows.append((word, form, root, n, count, None if minus is None else -minus))
    return sorted(rows)


def test_index_finds_all_words_with_one_error():
    rng = random.Random(1)
    for _ in range(40):
        words = list(vocabulary(rng, rng.randrange(1, 100)))
        queries = [*words, "zzz", "aaz", "abcabcabcabc"]
        found = set()
        for step in (1, -1):
            exact = np.array([(len(q) + (step > 0)) // 2 for q in queries])
            query, word = FmIndex([w[::step] for w in words]).near([q[::step] for q in queries], exact)
            found |= {(queries[q], words[w]) for q, w in zip(query, word)}
        assert found == {(q, w) for q in queries for w in words if near(q, w)}


@pytest.mark.parametrize("block", [50_000, 25])
def test_groups_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
    words = vocabulary(random.Random(2), 220)
    frame = spark.createDataFrame([*words.items(), (None, 5), ("", 5)], "word string, n long")
    assert sorted(map(tuple, group_spellings(frame).collect())) == grouped(words)


def test_odd_texts(spark):
    texts = [None, "", "Übermut übermut ÜBERMUT", "straße\tSTRASSE", "a×b÷c x1y", "naïve-café", "x" * 9000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    runs = [r[0] for r in frame.select(letter_runs(frame["text"], 5)).collect()]
    assert runs == [None, [], ["Übermut", "übermut", "Übermut"], ["straße", "strasse"], ["a×b÷c"], ["naïve"], ["x" * 9000]]
    words = spark.createDataFrame([("abc",), ("abc",), ("ab",), ("ab",), ("abd",), (None,)], "word string")
    assert [tuple(r) for r in vocabulary_of(words, 3, 2).collect()] == [("abc", 2)]
    assert group_spellings(vocabulary_of(words.limit(0), 3, 2)).count() == 0
