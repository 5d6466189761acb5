"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

import numpy as np

from rowwatch.llm.periodic_runs import periodic_runs, runs_of, slice_runs
from rowwatch.llm.words import mix


def by_hand(words):
    n, out = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[r:] == stretch[:-r] for r in range(1, q)):
                out.append((i, len(stretch), q))
            i = max(i + 1, j)
    return sorted(out, key=lambda run: (run[0], run[2]))


def made_up(chance):
    words = []
    for _ in range(chance.randrange(8)):
        part = [chance.randrange(chance.choice([1, 2, 3, 30])) for _ in range(chance.randrange(1, 12))]
        words += (part * chance.randrange(1, 9))[: chance.randrange(1, 70)]
    return words


def test_runs_equal_brute_force():
    chance = random.Random(1)
    texts = [made_up(chance) for _ in range(3000)]
    assert all(runs_of(words) == by_hand(words) for words in texts)
    first = np.concatenate([[0], np.cumsum([len(words) for words in texts])])
    hashes = mix(np.array([word for words in texts for word in words], np.uint64) + np.uint64(9))
    found = slice_runs(hashes, first)
    assert all(found.get(i, []) == by_hand(words) for i, words in enumerate(texts))
    assert len(found) > 500


def test_long_texts():
    chance = random.Random(2)
    once = [chance.randrange(900) for _ in range(3000)]
    assert runs_of(once * 5 + [-1]) == [(0, 15000, 3000)]
    assert runs_of([7] * 20000) == [(0, 20000, 1)]


def test_documents(spark):
    song = "la \u00a0é\tla \u00a0é\n" * 3
    texts = [None, "", " \n", "one", "a a a a a", "x a a a a a a y", song, song.upper(), "word " * 9 + "\u2003", "b c " * 4 + "b"]
    rows = [(i, text, "clashing", 5) for i, text in enumerate(texts)] + [(3, "a b " * 6, "again", 5), (None, "z " * 7, "no id", 5)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")).collect()
    got = sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed_text) for r in found), key=repr)
    assert got == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one"), (4, [], "a a a a a"), (5, [(1, 6, 1)], "x a y"),
        (6, [(0, 12, 2)], "la \u00a0é"), (7, [(0, 12, 2)], "LA \u00a0É"), (8, [(0, 9, 1)], "word \u2003"), (9, [(0, 9, 2)], "b c"),
        (3, [(0, 12, 2)], "a b"), (None, [(0, 7, 1)], "z"),
    ], key=repr)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
