"""Removal of long passages that repeat an earlier document, by recompression.

Word sequences are recompressed in rounds.  A run of one word becomes one
symbol; then, round after round, neighbouring symbols whose names fall on the
left and on the right side of a coin merge into one.  A symbol's name is a
hash of what it stands for, so names agree across the whole corpus without a
shared dictionary, and equal passages get equal symbols in their interior.

A symbol is trusted within a window of words only if the words that decided it
lie inside that window.  Each window is represented by the trusted symbol with
the smallest name, or by its own hash when it has none.  Two equal windows
therefore always have the same representative, and only windows whose
representative occurs in several documents are compared word for word (by a
128-bit hash).  Nothing else of the corpus is shuffled window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.tables import checkpointed
from rowwatch.llm.words import _BASE, _INVERSE, _power_table, giving_back, mix, word_slices

ROUNDS = 5
BEFORE = 12  # words of context that a symbol may need before its first word
AFTER = 18  # and from its first word on
_FAR = 1 << 40

SYMBOLS = "name long, doc_id long, at int, n int"
WINDOWS = "high long, low long, doc_id long, at int"


def recompress(hashes: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols of each text after ``rounds``: name, first word, and the range of words that decided it.

    A symbol that depends on where its text begins or ends has a range that no
    window can hold.
    """
    n = len(hashes)
    opens = np.zeros(n + 1, bool)
    opens[first] = True
    # Runs of one word.
    begin = np.flatnonzero(opens[:n] | np.concatenate([[True], hashes[1:] != hashes[:-1]])[:n])
    end = np.concatenate([begin[1:], [n]])[: len(begin)]
    name, length = hashes[begin], end - begin
    name = np.where(length > 1, mix(name + length.astype(np.uint64)), name)
    low = np.where(opens[begin], -_FAR, begin - 1)
    high = np.where(opens[end], _FAR, end + 1)
    for turn in range(1, rounds + 1):
        if not len(name):
            break
        left = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        inner = ~opens[begin[1:]]  # the next symbol belongs to the same text
        joins = np.concatenate([left[:-1] & ~left[1:] & inner, [False]])
        joined = np.concatenate([[False], joins[:-1]])
        next_high = np.concatenate([np.where(inner, high[1:], _FAR), [_FAR]])
        last_low = np.concatenate([[-_FAR], np.where(inner, low[:-1], -_FAR)])
        next_low = np.concatenate([low[1:], [_FAR]])
        next_name = np.concatenate([name[1:], name[:1]])
        high = np.where(left, np.maximum(high, next_high), high)
        low = np.where(joins, np.minimum(low, next_low), np.where(left, low, np.minimum(low, last_low)))
        name = np.where(joins, mix(name * np.uint64(_BASE) + next_name), name)
        stay = ~joined
        name, begin, low, high = name[stay], begin[stay], low[stay], high[stay]
    return name, begin, low, high


def window_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash of every ``window`` consecutive words, in order."""
    if len(hashes) < window:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(_BASE, len(hashes)), out=sums[1:])
    begin = np.arange(len(hashes) - window + 1)
    return mix((sums[begin + window] - sums[begin]) * _power_table(_INVERSE, len(hashes))[begin])


def representatives(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one representative: its name, the text, the first window and their number."""
    own = window_hashes(hashes, window)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(own)]
    whole = np.arange(len(own)) + window <= first[text + 1]
    if not whole.any():
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    name, begin, low, high = recompress(hashes, first)
    trusted = (begin - low <= BEFORE) & (high - begin <= AFTER)
    rank = np.full(len(hashes) + 1, np.iinfo(np.uint64).max)
    # Names scrambled for the choice; long symbols come first, as chance rarely repeats them.
    length = np.diff(np.concatenate([begin, [len(hashes)]]))
    short = (np.uint64(3) - np.minimum(length // 3, 3).astype(np.uint64)) << np.uint64(62)
    rank[begin[trusted]] = ((mix(name ^ np.uint64(_BASE)) >> np.uint64(2)) | short)[trusted]
    # Smallest rank among the symbols that begin at words w + BEFORE .. w + window - AFTER.
    width = window - AFTER - BEFORE + 1
    least, span = rank, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[: span - width or None], least[width - span :])
    least = least[BEFORE : BEFORE + len(own)]
    key = np.where(least == rank[-1], own, least)
    at = np.flatnonzero(whole)
    key, text = key[at], text[at]
    new = np.ones(len(at), bool)
    new[1:] = (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    return key[starts], text[starts], at[starts] - first[text[starts]], np.diff(np.concatenate([starts, [len(at)]]))


def _symbols(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, words in word_slices(batch.column("text")):
                name, text, at, n = representatives(words.hashes(), words.first, window)
                yield pa.RecordBatch.from_pydict(
                    {
                        "name": pa.array(name.view(np.int64)),
                        "doc_id": batch.column("doc_id").take(pa.array(text + row)),
                        "at": pa.array(at.astype(np.int32)),
                        "n": pa.array(n.astype(np.int32)),
                    }
                )

    return run


def _windows(window: int):
    """Two hashes of each proposed window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            for row, end, words in word_slices(batch.column("text")):
                hashes = words.hashes()
                high, low = window_hashes(hashes, window), window_hashes(mix(hashes + np.uint64(1)), window)
                part = spans.slice(row, end - row)
                n = part.flatten().field("n").to_numpy()
                begin = part.flatten().field("at").to_numpy()
                text = np.repeat(np.arange(end - row), part.value_lengths().to_numpy())
                at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                text = np.repeat(text, n)
                where = words.first[text] + at
                yield pa.RecordBatch.from_pydict(
                    {
                        "high": pa.array(high[where].view(np.int64)),
                        "low": pa.array(low[where].view(np.int64)),
                        "doc_id": batch.column("doc_id").take(pa.array(text + row)),
                        "at": pa.array(at.astype(np.int32)),
                    }
                )

    return run


def _without(window: int, copied: str, begins: str):
    """Texts without the words that repeated windows cover, or whole copies, as two columns of these names say."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            rows = zip(*(batch.column(c).to_pylist() for c in ("text", copied, begins)), strict=True)
            for text, copy, starts in rows:
                words = (text or "").encode().split()
                gone = 0
                if copy and len(words) >= window:
                    gone, kept = len(words), []
                elif starts:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, np.asarray(starts) + window, -1)
                    stay = np.cumsum(cover[:-1]) == 0
                    kept = [words[i] for i in np.flatnonzero(stay)]
                    gone = len(words) - len(kept)
                else:
                    kept = words
                texts.append(b" ".join(kept).decode())
                totals.append(len(words))
                removed.append(gone)
            new = {"kept_text": texts, "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            old = {c: batch.column(c) for c in batch.schema.names if c not in (copied, begins)}
            yield pa.RecordBatch.from_pydict(old | new)

    return run


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` with ``kept_text, n_words, n_removed``.

    A word goes when it lies in ``window`` consecutive words that also start in
    a document with a smaller ``doc_id``.  Words are separated by ASCII white
    space and compared byte for byte; windows are judged on the texts given,
    not on what is left.  ``kept_text`` joins the words that stay by one space.
    Null and empty texts have no words.  A row without an id stays as it is and
    removes nothing elsewhere; so does one whose id also bears another text, as
    there is no telling which was meant.  Equal rows of one id are one document.
    Columns of these three names are replaced; others are kept, whatever their names.
    """
    documents = documents.drop("kept_text", "n_words", "n_removed")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")

    keyed = texts.select("doc_id", F.md5("text").alias("key"))
    ends = keyed.groupBy("doc_id").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    unclear = ends.where("low < high").select("doc_id").transform(checkpointed)
    if not unclear.isEmpty():
        texts, keyed = (rows.join(unclear, "doc_id", "left_anti") for rows in (texts, keyed))

    # Whole copies: every window of the text already starts in the first copy.
    firsts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (
        keyed.join(firsts.where("first < last"), "key").where("doc_id > first").select("doc_id").distinct()
    ).transform(checkpointed)

    symbols = texts.mapInArrow(giving_back(_symbols(window)), SYMBOLS).transform(checkpointed)
    shared = symbols.groupBy("name").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    spans = (
        symbols.join(shared.select("name"), "name")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("at", "n")).alias("spans"))
        .join(copies, "doc_id", "left_anti")
    )
    windows = texts.join(spans, "doc_id").mapInArrow(giving_back(_windows(window)), WINDOWS).transform(checkpointed)
    earliest = windows.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # A table of its own, so that Spark can split the join where one passage is in very many documents.
    earliest = earliest.where("first < last").drop("last").transform(checkpointed)
    repeats = (
        windows.join(earliest, ["high", "low"])
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("starts"))
    )
    marks = repeats.join(copies.withColumn("copied", F.lit(True)), "doc_id", "full").transform(checkpointed)
    # Longer than any column of the documents, so no name can clash.
    free = "_" * (1 + max(map(len, documents.columns)))
    marks = marks.select(
        F.col("doc_id").alias(f"{free}id"), F.col("copied").alias(f"{free}copied"), F.col("starts").alias(f"{free}starts")
    )
    marked = documents.join(marks, F.col("doc_id") == F.col(f"{free}id"), "left").drop(f"{free}id")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    without = _without(window, f"{free}copied", f"{free}starts")
    return marked.mapInArrow(giving_back(without), f"{fields}, kept_text string, n_words long, n_removed long")
