"""Documents that contain or paraphrase benchmark items.

1. A word weighs more the fewer documents and the fewer benchmark passages have it.
2. A randomised singular value decomposition of the passages' TF-IDF matrix
   gives a latent space.  Its products with the matrix run as Spark tasks; only
   the small factor is orthogonalised on the driver.
3. Every window of every document is compared with all passages in that space.
   Close ones are candidates.  So are windows that hold most of a passage's
   heaviest words, which carry its answer: among much other benchmark
   vocabulary, the cosine of a short passage is low.
4. A candidate counts when it holds some of the answer, and the longest common
   subsequence covers most of the passage.

The benchmark is the query set: it is handled in blocks of a fixed number of
passages, so what tasks receive is bounded however large it grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.tables import checkpointed
from rowwatch.llm.words import PUNCTUATION, giving_back, word_slices

STRETCH = 32  # words; documents are compared in windows of two stretches
PASSAGE = 2 * STRETCH
PASSAGES_AT_ONCE = 4_000
RANK = 96
TERM_BITS = 20
LEAST_COVERAGE = 0.7
ANSWER_WORDS = 5
LEAST_ANSWER = 0.6  # of the answer words' weight
LEAST_COSINE = 0.5
LEAST_CLOSE_ANSWER = 0.15  # in windows close to a passage; the words that all items of a template share weigh less

LEAKS = "doc_id long, item_id long, similarity double, coverage double, first_word long"


def _term(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of each item, in overlapping passages where it is long."""
    for batch in batches:
        ids, rows = [], []
        items = batch.column("item_id").to_pylist()
        for row, end, words in word_slices(pc.utf8_lower(batch.column("text")), PUNCTUATION):
            hashes = words.hashes()
            for i in range(end - row):
                own = hashes[words.first[i] : words.first[i + 1]]
                for at in range(0, max(1, len(own) - STRETCH), STRETCH):
                    if len(own):
                        ids.append(items[row + i])
                        rows.append(own[at : at + PASSAGE].view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["item_id", "words"])


def _document_frequency(terms: np.ndarray):
    """Documents of the task that have each of ``terms``, and all its documents as term -1."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.full(1 << TERM_BITS, -1, np.int64)
        number[terms] = np.arange(len(terms))
        counts, total = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for row, end, words in word_slices(pc.utf8_lower(batch.column("text")), PUNCTUATION):
                found = number[_term(words.hashes())]
                text = np.repeat(np.arange(end - row), words.counts())[found >= 0]
                pairs = np.sort(text * len(terms) + found[found >= 0])
                new = pairs[np.diff(pairs, prepend=-1) != 0]
                counts += np.bincount(new % len(terms), minlength=len(terms))
                total += end - row
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(terms[seen], -1)), pa.array(np.append(counts[seen], total))], ["term", "n"]
        )

    return run


def _weighted(words: np.ndarray, number: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a passage's weighted terms and their TF-IDF values, repeats damped, scaled to length 1."""
    found = number[_term(words.astype(np.uint64))]
    at, counts = np.unique(found[found >= 0], return_counts=True)
    values = (1 + np.log(counts)) * weights[at]
    norm = np.linalg.norm(values)
    return at, values / norm if norm else values


def _times_gram(number: np.ndarray, weights: np.ndarray, factor: np.ndarray):
    """The tasks' share of A'(A factor) for the passages' matrix A: one vector for each term."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = np.zeros(factor.shape)
        for batch in batches:
            for words in batch.column("words"):
                at, values = _weighted(words.values.to_numpy(), number, weights)
                made[at] += values[:, None] * (values @ factor[at])
        used = np.flatnonzero(made.any(axis=1))
        for i in range(0, len(used), 5_000):
            part = used[i : i + 5_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(list(made[part]), pa.list_(pa.float64()))], ["term", "vector"])

    return run


def _sum_vectors(table: pa.Table) -> pa.Table:
    terms = table.column("term").to_numpy()
    vectors = np.array(table.column("vector").to_pylist())
    found, place = np.unique(terms, return_inverse=True)
    total = np.zeros((len(found), vectors.shape[1]))
    np.add.at(total, place, vectors)
    return pa.table({"term": found, "vector": pa.array(list(total), pa.list_(pa.float64()))})


def latent_space(passages: DataFrame, number: np.ndarray, weights: np.ndarray, rank: int = RANK, turns: int = 2) -> np.ndarray:
    """Orthonormal directions (terms x rank) that hold most of the passages' TF-IDF matrix."""
    rank = min(rank, len(weights))
    factor = np.random.default_rng(1).normal(size=(len(weights), rank))
    for _ in range(turns):
        shares = passages.mapInArrow(_times_gram(number, weights, factor), "term long, vector array<double>")
        sums = shares.groupBy(F.expr("term DIV 5000")).applyInArrow(_sum_vectors, "term long, vector array<double>").toArrow()
        product = np.zeros(factor.shape)
        if sums.num_rows:
            product[sums.column("term").to_numpy()] = np.array(sums.column("vector").to_pylist())
        factor = np.linalg.qr(product)[0]
    return factor


def common_subsequence(passage: list[int], other: Iterable[int]) -> int:
    """Length of the longest common subsequence; each bit of one number is a word of ``passage``."""
    masks: dict[int, int] = {}
    for i, word in enumerate(passage):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for word in other:
        if mask := masks.get(word):
            met = row & mask
            row = ((row + met) | (row - met)) & full
    return len(passage) - row.bit_count()


@dataclass
class _Queries:
    """What tasks need of one block of passages."""

    items: list[int]
    words: list[list[int]]
    answers: np.ndarray  # ascending hashes of all answer words
    own: np.ndarray  # passages x ANSWER_WORDS: places in ``answers``
    shares: np.ndarray  # their shares of the answer's weight; 0 where a passage has fewer words
    first: np.ndarray  # answer word i leads leads[first[i] : first[i + 1]]
    leads: np.ndarray  # passages; without all its leading words, a window cannot hold LEAST_ANSWER
    marked: np.ndarray  # whether a term is that of an answer word
    number: np.ndarray
    projected: np.ndarray  # terms x rank, weights included
    vectors: np.ndarray  # passages x rank, length 1


def _answer_index(words: list[np.ndarray], number: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """The heaviest words of each passage, and the passages that each of them leads."""
    chosen, shares = np.zeros((len(words), ANSWER_WORDS), np.uint64), np.zeros((len(words), ANSWER_WORDS))
    for i, own in enumerate(words):
        different = np.unique(own)
        heavy = weights[number[_term(different)]]
        best = np.lexsort((different, -heavy))[:ANSWER_WORDS]
        chosen[i, : len(best)] = different[best]
        chosen[i, len(best) :] = different[best[0]]
        shares[i, : len(best)] = heavy[best] / heavy[best].sum()
    answers, places = np.unique(chosen, return_inverse=True)
    places = places.reshape(chosen.shape)
    remaining = 1 - np.cumsum(shares, axis=1) + shares
    passage, rank = np.nonzero((remaining >= LEAST_ANSWER - 1e-6) & (shares > 0))
    word = places[passage, rank]
    order = np.argsort(word, kind="stable")
    first = np.searchsorted(word[order], np.arange(len(answers) + 1))
    marked = np.zeros(1 << TERM_BITS, bool)
    marked[_term(answers)] = True
    return {"answers": answers, "own": places, "shares": shares, "first": first, "leads": passage[order], "marked": marked}


def _windows(queries: _Queries, hashes: np.ndarray, start: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Latent vectors, of length 1, of each stretch with the next one of its text; a word counts once in a stretch."""
    terms = queries.number[_term(hashes)]
    at = np.flatnonzero(terms >= 0)
    size = len(queries.projected)
    pairs = np.unique((np.searchsorted(start, at, side="right") - 1) * size + terms[at])
    sums = np.zeros((len(start), queries.projected.shape[1]), np.float32)
    for i in range(0, len(pairs), 32_768):
        place, term = np.divmod(pairs[i : i + 32_768], size)
        begins = np.flatnonzero(np.diff(place, prepend=-1))
        sums[place[begins]] += np.add.reduceat(queries.projected[term], begins)
    both = sums.copy()
    same = np.flatnonzero(text[1:] == text[:-1])
    both[same] += sums[same + 1]
    return both / np.maximum(np.linalg.norm(both, axis=1, keepdims=True), 1e-9)


def _candidates(
    queries: _Queries, hashes: np.ndarray, start: np.ndarray, text: np.ndarray, windows: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Stretches and the passages that they may hold, from one stretch before to two after."""
    at = np.flatnonzero(queries.marked[_term(hashes)])
    word = np.minimum(np.searchsorted(queries.answers, hashes[at]), len(queries.answers) - 1)
    same = queries.answers[word] == hashes[at]
    size, n = len(queries.answers), len(queries.items)
    met = np.unique((np.searchsorted(start, at[same], side="right") - 1) * size + word[same])
    if not len(met):
        return

    def held(stretch: np.ndarray, passage: np.ndarray) -> np.ndarray:
        share = np.zeros(len(stretch))
        for word, weight in zip(queries.own[passage].T, queries.shares[passage].T, strict=True):
            found = np.zeros(len(stretch), bool)
            for shift in (-1, 0, 1, 2):
                near = np.clip(stretch + shift, 0, len(start) - 1)
                key = near * size + word
                found |= (met[np.minimum(np.searchsorted(met, key), len(met) - 1)] == key) & (text[near] == text[stretch])
            share += found * weight
        return share

    stretch, word = np.divmod(met, size)
    led = queries.first[word + 1] - queries.first[word]
    passage = queries.leads[np.arange(led.sum()) + np.repeat(queries.first[word] - np.cumsum(led) + led, led)]
    stretch = np.repeat(stretch, led)
    keys = []
    for shift in (-2, -1, 0, 1):
        near = np.clip(stretch + shift, 0, len(start) - 1)
        keys.append((near * n + passage)[text[near] == text[stretch]])
    keys = np.unique(np.concatenate(keys))
    found = [keys[held(*np.divmod(keys, n)) >= LEAST_ANSWER - 1e-6]]
    for block in range(0, n, 500):
        stretch, passage = np.nonzero(windows @ queries.vectors[block : block + 500].T >= LEAST_COSINE)
        passage += block
        found.append((stretch * n + passage)[held(stretch, passage) >= LEAST_CLOSE_ANSWER])
    stretch, passage = np.divmod(np.unique(np.concatenate(found)), n)
    yield from zip(stretch.tolist(), passage.tolist(), strict=True)


def _search(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: _Queries = shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            found: dict[tuple[int, int], tuple] = {}
            for row, end, words in word_slices(pc.utf8_lower(batch.column("text")), PUNCTUATION):
                hashes = words.hashes()
                stretches = -(-words.counts() // STRETCH)
                begins = np.concatenate([[0], np.cumsum(stretches)])
                if not begins[-1]:
                    continue
                text = np.repeat(np.arange(end - row), stretches)
                start = words.first[text] + STRETCH * (np.arange(begins[-1]) - begins[text])
                windows = _windows(queries, hashes, start, text)
                for i, q in _candidates(queries, hashes, start, text, windows):
                    key = (row + int(text[i]), queries.items[q])
                    first, last = (int(x) for x in words.first[text[i] : text[i] + 2])
                    low = max(int(start[i]) - STRETCH, first)
                    near = hashes[low : min(int(start[i]) + 3 * STRETCH, last)].tolist()
                    coverage = common_subsequence(queries.words[q], near) / len(queries.words[q])
                    best = found.get(key, (0, 0))
                    if coverage >= LEAST_COVERAGE and coverage >= best[1]:
                        cosine = float(windows[i] @ queries.vectors[q])
                        if (coverage, cosine) > (best[1], best[0]):
                            found[key] = (cosine, coverage, low - first)
            rows = [(ids[r], item, *values) for (r, item), values in found.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "item_id", "similarity", "coverage", "first_word"],
            )

    return run


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, coverage, first_word``: each document and item that it holds.

    ``coverage`` is the share of the item's words (of one passage of a long
    item) found in order near ``first_word`` of the document; ``similarity`` is
    the cosine in latent space.  Case and punctuation are ignored.
    Null and empty texts hold and match nothing.  Rows of one id count as one
    document, and so do all rows without an id.  An empty benchmark or empty documents give no pairs.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    passages = (
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_passages, "item_id long, words array<long>")
        .transform(checkpointed)
    )
    n_passages = passages.count()
    blocks = -(-n_passages // PASSAGES_AT_ONCE)
    term = F.shiftrightunsigned("word", 64 - TERM_BITS).alias("term")
    sharing = np.zeros(1 << TERM_BITS)  # passages that have each term
    shared_terms = passages.select(F.explode(F.array_distinct("words")).alias("word")).groupBy(term).count().toArrow()
    sharing[shared_terms.column("term").to_numpy()] = shared_terms.column("count").to_numpy()
    leaks = spark.createDataFrame([], LEAKS)
    for block in range(blocks):
        part = passages.where(F.expr(f"pmod(xxhash64(item_id, words), {blocks}) = {block}"))
        rows = part.toArrow()  # about PASSAGES_AT_ONCE passages of at most PASSAGE words
        words = [x.values.to_numpy().view(np.uint64) for x in rows.column("words")]
        if not words:
            continue
        terms = np.unique(_term(np.concatenate(words)))
        counts = dict(texts.mapInArrow(_document_frequency(terms), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        total = max(1, counts.pop(-1, 0))
        seen = np.array([counts.get(int(t), 0) for t in terms])
        # Positive for a word of every document and passage, too.
        weights = np.log1p(total / np.maximum(seen, 1)) * np.log1p(n_passages / sharing[terms])
        number = np.full(1 << TERM_BITS, -1, np.int64)
        number[terms] = np.arange(len(terms))
        space = latent_space(part, number, weights)
        projected = (weights[:, None] * space).astype(np.float32)
        vectors = np.array([projected[np.unique(number[_term(own)])].sum(axis=0) for own in words])
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        shared = spark.sparkContext.broadcast(
            _Queries(
                items=rows.column("item_id").to_pylist(),
                words=[w.tolist() for w in words],
                number=number,
                projected=projected,
                vectors=vectors,
                **_answer_index(words, number, weights),
            )
        )
        leaks = leaks.unionByName(texts.mapInArrow(giving_back(_search(shared)), LEAKS))
    best = F.max_by(F.struct("similarity", "first_word"), "coverage").alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), best).select(
        "doc_id", "item_id", "best.similarity", "coverage", "best.first_word"
    )
