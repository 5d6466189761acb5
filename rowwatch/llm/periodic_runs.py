"""Stretches of text that repeat themselves word for word, found as runs.

A run is a stretch of consecutive words with smallest period q that holds its
period at least four times and that no neighbouring word extends.  Each text is
read once, word by word:

1. A suffix automaton holds all its word sequences; the states of its prefixes
   are leaves of a tree of suffix links.
2. Appending a word accesses the path from its state to the root, as a link-cut
   tree does.  The path consists of segments, each coloured with the position at
   which its sequences last ended.  The whole path then takes the new position.
3. A segment of length L whose colour lies p words back says that the last L
   words also ended there: the last L + p words have period p.  Where L is at
   least 3p and the next word breaks the period, this is a whole run.

Most text never comes near a run, so positions where none can lie are set aside
first, exactly and for many texts at once (:func:`suspects`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.words import mix, word_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4

GRAM = 4
_ROUNDS = 30
_NEVER = np.int64(1) << np.int64(60)

FOUND = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"


def suspects(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words that hold every run; ``first`` gives each text's range of words.

    In a run of period q, each sequence of four words behind the first period
    stood at most q words earlier already, and there are at least 3q - 3 such
    sequences in a row.  So a sequence whose last occurrence is farther back than
    its row of repeated sequences allows cannot be in a run, and is set aside
    until no more can be.  Stopping early would only leave more to look at.
    """
    n = len(hashes)
    if n < LEAST_WORDS:
        return []
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    grams = mix(text + np.uint64(1))[: n - GRAM + 1]
    for i in range(GRAM):
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n - GRAM + 1 + i])
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    back = np.full(len(grams), _NEVER)
    back[order[same + 1]] = order[same + 1] - order[same]
    back[text[: len(grams)] != text[GRAM - 1 :]] = _NEVER
    at = np.flatnonzero(back < _NEVER)
    rows = np.zeros(0, np.int64)
    for _ in range(_ROUNDS):
        if not len(at):
            return []
        begins = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
        rows = np.diff(np.concatenate([begins, [len(at)]]))
        allowed = np.repeat((rows + GRAM - 1) // (LEAST_PERIODS - 1), rows)
        near = back[at] <= allowed
        if near.all():
            break
        at = at[near]
    begins = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
    rows = np.diff(np.concatenate([begins, [len(at)]]))
    starts = np.maximum(at[begins] - (rows + GRAM - 1) // (LEAST_PERIODS - 1), first[text[at[begins]].astype(np.int64)])
    return list(zip(starts.tolist(), (at[begins] + rows + GRAM - 1).tolist(), strict=True))


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of every state, and the state of each prefix.

    States count from 1, the empty sequence; 0 stands for none.
    """
    links, lengths, steps, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(links)
        links.append(1)
        lengths.append(lengths[last] + 1)
        steps.append({})
        at = last
        while at and word not in steps[at]:
            steps[at][word] = new
            at = links[at]
        if at:
            known = steps[at][word]
            if lengths[known] == lengths[at] + 1:
                links[new] = known
            else:
                copy = len(links)
                links.append(links[known])
                lengths.append(lengths[at] + 1)
                steps.append(dict(steps[known]))
                links[known] = links[new] = copy
                while at and steps[at].get(word) == known:
                    steps[at][word] = copy
                    at = links[at]
        prefixes.append(new)
        last = new
    return links, lengths, prefixes


class LastEnds:
    """The suffix-link tree, cut into paths whose sequences last ended at one position.

    Each path is a splay tree ordered by depth; its root knows the position.
    """

    def __init__(self, links: list[int]):
        self.parent = list(links)
        self.above = [0] * len(links)
        self.below = [0] * len(links)
        self.ended = [-1] * len(links)

    def _rotate(self, x: int) -> None:
        parent, above, below = self.parent, self.above, self.below
        y = parent[x]
        z = parent[y]
        if above[z] == y:
            above[z] = x
        elif below[z] == y:
            below[z] = x
        if above[y] == x:
            inner = above[y] = below[x]
            below[x] = y
        else:
            inner = below[y] = above[x]
            above[x] = y
        if inner:
            parent[inner] = y
        parent[y] = x
        parent[x] = z
        self.ended[x] = self.ended[y]

    def _splay(self, x: int) -> None:
        parent, above, below = self.parent, self.above, self.below
        while (y := parent[x]) and (above[y] == x or below[y] == x):
            if (z := parent[y]) and (above[z] == y or below[z] == y):
                self._rotate(y if (above[y] == x) == (above[z] == y) else x)
            self._rotate(x)

    def access(self, state: int, position: int) -> list[tuple[int, int]]:
        """(deepest state, last end) of each segment from ``state`` to the root, which then all end at ``position``."""
        parent, below, ended = self.parent, self.below, self.ended
        passed = []
        x, deeper = state, 0
        while x:
            self._splay(x)
            end = ended[x]
            if end >= 0:
                passed.append((x, end))
            if below[x]:
                ended[below[x]] = end
            below[x] = deeper
            deeper, x = x, parent[x]
        ended[deeper] = position
        return passed


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence of words, by start and period."""
    links, lengths, prefixes = _automaton(words)
    tree = LastEnds(links)
    n = len(words)
    found = []
    for i, state in enumerate(prefixes):
        for deepest, end in tree.access(state, i):
            period, shared = i - end, lengths[deepest]
            if shared >= (LEAST_PERIODS - 1) * period and shared + period >= LEAST_WORDS:
                if i + 1 == n or words[i + 1] != words[i + 1 - period]:
                    found.append((i + 1 - period - shared, shared + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def slice_runs(hashes: np.ndarray, first: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of each text of a slice that has any, with starts counted from the text's first word."""
    found: dict[int, set[tuple[int, int, int]]] = {}
    for begin, end in suspects(hashes, first):
        text = int(np.searchsorted(first, begin, side="right")) - 1
        low, high = int(first[text]), int(first[text + 1])
        for start, length, period in runs_of(np.unique(hashes[begin:end], return_inverse=True)[1].tolist()):
            a, b = begin + start, begin + start + length
            # A stretch that goes on outside the range is part of a run of another range.
            if (a > low and hashes[a - 1] == hashes[a - 1 + period]) or (b < high and hashes[b] == hashes[b - period]):
                continue
            found.setdefault(text, set()).add((a - low, length, period))
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in found.items()}


def collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those behind the first period of a run."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for row, end, words in word_slices(batch.column("text")):
            runs = slice_runs(words.hashes(), words.first)
            texts = batch.column("text").slice(row, end - row).cast(pa.large_binary())
            named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.get(i, [])] for i in range(end - row)]
            left = [collapsed(text.as_py() or b"", runs.get(i, [])) for i, text in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, end - row), pa.array(named, kind), pa.array(left, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed_text"],
            )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``runs (start, length, period)`` and ``collapsed_text``.

    Words are what blanks separate, counted from 0.  ``runs`` is ordered by start,
    then period.  ``collapsed_text`` keeps the first period of each run and all
    words outside runs, joined by one space.  Null and empty texts have no runs
    and an empty text; repeated rows each give a row; other columns play no part.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_find, FOUND)
