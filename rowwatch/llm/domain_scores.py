"""Cross-entropy difference between a target and a background language model.

Both models are bigram models over all words, smoothed alike: absolute
discounting that backs off to single words.  A document's score is its loss per
word under the target model minus that under the background model; the lower,
the more it reads like the target.

The models grow with the corpus and no task holds a whole one.  Documents are
put together in chunks of a few megabytes.  Each chunk sends its different
bigrams, then its different words, with their counts to tasks that each sum one
range of hashes, and gets the sums of just these back.  However frequent a
bigram is, a chunk sends it once.  Texts, hashes and counts are stored packed,
and what is summed for each word in single precision, which moves a loss by
less than a millionth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.tables import checkpointed
from rowwatch.llm.words import SLICE_BYTES, byte_slices, mix, split

LEAST_COUNT = 2  # rarer bigrams back off to single words, at any size of the corpus
DISCOUNT = 0.7
RANGE_WORDS = 2_500_000  # of all texts, for each range of hashes

CHUNK = "chunk long, texts array<struct<doc_id: long, n: long>>, data binary, ends binary"
PARTS = "part int, chunk long, keys binary, counts binary"
SUMS = "part int, chunk long, sums binary, found long"


def _pack(values: np.ndarray) -> bytes:
    """Compressed rows of numbers: all first bytes, then all second ones, as the upper bytes are mostly 0."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: type, columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    rows = np.ascontiguousarray(planes.reshape(columns * np.dtype(kind).itemsize, -1).T)
    return rows.view(kind).reshape(-1, columns)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, end, data, offsets in byte_slices(batch.column("text"), 2 * SLICE_BYTES):
            counts = pa.array(split(data, offsets).counts(), pa.int64())
            texts = pa.StructArray.from_arrays([batch.column("doc_id").slice(row, end - row), counts], ["doc_id", "n"])
            packed = [pa.array([_pack(x)], pa.binary()) for x in (data, offsets.astype(np.int64))]
            texts = pa.ListArray.from_arrays(pa.array([0, end - row], pa.int32()), texts)
            yield pa.RecordBatch.from_arrays([pa.array([number]), texts, *packed], ["chunk", "texts", "data", "ends"])
            number += 1


@dataclass
class _Chunk:
    """A chunk's different bigrams and words, by ascending hash, and where they occur."""

    n_words: np.ndarray  # of each text
    text: np.ndarray  # of each word
    target: np.ndarray  # whether each word lies in a target document
    pairs: np.ndarray
    pair: np.ndarray  # place in ``pairs`` of each word with the one before it
    words: np.ndarray  # 0 is the beginning of a text
    before: np.ndarray  # places in ``words``
    word: np.ndarray


def _read(batch: pa.RecordBatch, i: int) -> _Chunk:
    data, ends = (_unpack(batch.column(c)[i].as_py(), kind)[:, 0] for c, kind in (("data", np.uint8), ("ends", np.int64)))
    found = split(data, ends)
    hashes, counts = found.hashes(lower=True), found.counts()
    before = np.concatenate([np.zeros(1, np.uint64), hashes])[: len(hashes)]
    before[found.first[:-1][counts > 0]] = 0
    pairs, pair = np.unique(mix(before * np.uint64(3) + hashes), return_inverse=True)
    words, places = np.unique(np.concatenate([before, hashes]), return_inverse=True)
    text = np.repeat(np.arange(len(counts)), counts)
    target = np.zeros(len(counts), bool)
    target[batch.column("target")[i].as_py() or []] = True
    return _Chunk(counts, text, target[text], pairs, pair, words, places[: len(hashes)], places[len(hashes) :])


def _sums(batch: pa.RecordBatch, column: str, i: int, kind: type, columns: int) -> np.ndarray:
    """What all chunks together have of each of the chunk's keys, a column for each count."""
    parts = batch.column(column)[i].as_py() or []
    return np.concatenate([np.zeros((0, columns), kind), *(_unpack(x["sums"], kind, columns) for x in parts)])


def _pair_counts(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    chunk = _read(batch, i)
    counts = [np.bincount(chunk.pair, weights, len(chunk.pairs)) for weights in (None, chunk.target)]
    return chunk.pairs, np.stack(counts, axis=1).astype(np.uint64)


def _word_counts(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    """For both models: how often each word occurs, precedes another, and what its kept bigrams take of that."""
    chunk = _read(batch, i)
    pairs = _sums(batch, "pairs", i, np.uint64, 2).astype(float)
    made = []
    for model, weights in enumerate((np.ones(len(chunk.word)), chunk.target.astype(float))):
        share = np.where(pairs[:, 0] >= LEAST_COUNT, np.maximum(pairs[:, model] - DISCOUNT, 0) / np.maximum(pairs[:, model], 1), 0)
        for places, values in ((chunk.word, weights), (chunk.before, weights), (chunk.before, weights * share[chunk.pair])):
            made.append(np.bincount(places, values, len(chunk.words)))
    return chunk.words, np.stack(made, axis=1).astype(np.float32)


def _parts(count: Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]], ranges: int):
    """Each chunk's counts, cut into ranges of hashes."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in enumerate(batch.column("chunk").to_pylist()):
                keys, counts = count(batch, i)
                cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                rows = [(n, a, b) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([n for n, _, _ in rows], pa.int32()),
                        pa.array([chunk] * len(rows), pa.int64()),
                        pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                        pa.array([_pack(counts[a:b]) for _, a, b in rows], pa.binary()),
                    ],
                    ["part", "chunk", "keys", "counts"],
                )

    return run


def _summed(kind: type, columns: int):
    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(x, np.uint64)[:, 0], dtype=np.uint64) for x in table.column("keys").to_pylist()]
        counts = np.concatenate([_unpack(x, kind, columns) for x in table.column("counts").to_pylist()])
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.stack([np.bincount(place, counts[:, i], len(found)) for i in range(columns)], axis=1).astype(kind)
        ends = np.cumsum([0, *map(len, keys)])
        made = [_pack(sums[place[a:b]]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        sizes = [len(found)] + [0] * (len(keys) - 1)
        return pa.table(
            [table.column("part"), table.column("chunk"), pa.array(made, pa.binary()), pa.array(sizes, pa.int64())],
            ["part", "chunk", "sums", "found"],
        )

    return run


def _with_sums(chunks: DataFrame, sums: DataFrame, name: str) -> DataFrame:
    own = sums.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "sums"))).alias(name))
    return chunks.join(own, "chunk", "left")


def _losses(n_words: list[int], vocabulary: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = _read(batch, i)
                pairs = _sums(batch, "pairs", i, np.uint64, 2).astype(float)[chunk.pair]
                words = _sums(batch, "words", i, np.float32, 6).astype(float).reshape(-1, 2, 3)
                losses = []
                for model, total in enumerate(n_words):
                    occurs, precedes, taken = words[:, model].T
                    alone = (occurs[chunk.word] + 0.5) / (total + 0.5 * vocabulary)
                    times = np.maximum(precedes, 1)
                    left = np.clip(1 - taken / times, 1e-6, 1)[chunk.before]
                    kept = np.where(pairs[:, 0] >= LEAST_COUNT, np.maximum(pairs[:, model] - DISCOUNT, 0), 0) / times[chunk.before]
                    each = -np.log(kept + left * alone)
                    losses.append(np.bincount(chunk.text, each, len(chunk.n_words)) / np.maximum(chunk.n_words, 1))
                background, target = losses
                yield pa.RecordBatch.from_arrays(
                    [batch.column("texts")[i].values.field("doc_id"), *map(pa.array, (chunk.n_words, target, background, target - background))],
                    ["doc_id", "n_words", "target_loss", "background_loss", "score"],
                )

    return run


def cross_entropy_difference(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` for every row.

    The background model counts all documents, the target model those whose
    ``doc_id`` is in ``target``.  Losses are natural logarithms per word; words
    are separated by ASCII white space, and A-Z count as a-z.  Texts without
    words, and null texts, have losses and score 0.  Repeated rows of an id
    each count and each give a row; a row without an id is never a target.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    chunks = texts.mapInArrow(_chunks, CHUNK).transform(checkpointed)
    # Only ids are joined to the target; the texts stay where they are.
    each = chunks.select("chunk", F.posexplode("texts").alias("place", "text")).select("chunk", "place", "text.*")
    marks = (
        each.join(chosen, "doc_id", "left_semi")
        .groupBy("chunk")
        .agg(F.collect_list("place").alias("target"), F.sum("n").alias("t"))
        .transform(checkpointed)
    )
    n_words = [table.agg(F.sum(n)).first()[0] or 0 for table, n in ((each, "n"), (marks, "t"))]
    chunks = chunks.join(marks.drop("t"), "chunk", "left")
    ranges = 1 + n_words[0] // RANGE_WORDS

    def summed(rows: DataFrame, count: Callable, kind: type, columns: int) -> DataFrame:
        parts = rows.mapInArrow(_parts(count, ranges), PARTS)
        return parts.groupBy("part").applyInArrow(_summed(kind, columns), SUMS).transform(checkpointed)

    with_pairs = _with_sums(chunks, summed(chunks, _pair_counts, np.uint64, 2), "pairs")
    words = summed(with_pairs, _word_counts, np.float32, 6)
    vocabulary = words.agg(F.sum("found")).first()[0] or 0
    return _with_sums(with_pairs, words, "words").mapInArrow(
        _losses(n_words, vocabulary),
        "doc_id long, n_words long, target_loss double, background_loss double, score double",
    )
