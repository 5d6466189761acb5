"""Toxicity scores from a convolutional text classifier.

Words and their stems are hashed into an embedding table, so inflected and
compound forms share what their stem has taught.  Filters of several widths slide over
the whole text, and the largest response of each filter feeds a logistic
output.  The score threshold is calibrated for each language, which is told
from the text's own function words, so that 0.5 separates the classes in each.

Every labelled document is learnt from.  They are dealt into shards; each pass
trains a copy of the model on every shard, and the next pass starts from the
copies' mean.  A copy sends the words it moved, so what is added up grows with the
texts and not with the number of shards.  Only weights reach the driver, never texts.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.tables import checkpointed, collected
from rowwatch.llm.words import PUNCTUATION, giving_back, word_slices

BITS = 18  # of the word hash
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
STEMS = (4, 5, 6, 7)  # bytes
BATCH = 32  # texts for each step of training
STEPS = 1_500  # that a shard's copy takes at least, over all passes
LEAST_PASSES, MOST_PASSES = 4, 60
SHARD_BYTES = 32 << 20  # of text
MOST_SHARDS = 64  # beyond that shards grow, as each sends a copy of the model
PART_WORDS = 1 << 12  # words whose vectors are averaged together

# Frequent function words that tell a text's language; a text without any is its own group.
FUNCTION_WORDS = {
    "en": "the of and to is that with for it was are this",
    "de": "der die und das ist nicht ein eine mit von den auf",
    "es": "el los las y del que por una con para se su",
    "fr": "le les et des est une dans pour pas sur du vous",
}


def _word_ids(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers (from 1) of each word and its stems, with each text's range of words.

    A stem as long as the word has number 0, which stands for nothing.
    """
    for _, _, words in word_slices(pc.utf8_lower(column), PUNCTUATION):
        ids = (words.hashes(stems=STEMS) >> np.uint64(64 - BITS)).astype(np.int32) + 1
        ids[:, 1:][words.ends[:, None] - words.starts[:, None] <= np.array(STEMS)] = 0
        yield ids, words.first


def _language_table() -> np.ndarray:
    table = np.zeros((1 << BITS) + 1, np.int8)
    for number, text in enumerate(FUNCTION_WORDS.values(), 1):
        for ids, _ in _word_ids(pa.array([text])):
            table[ids[:, 0]] = number
    return table


def languages(ids: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Number of the language whose function words are most frequent in each text; 0 without any."""
    n, kinds = len(first) - 1, len(FUNCTION_WORDS) + 1
    text = np.repeat(np.arange(n), np.diff(first))
    counts = np.bincount(text * kinds + table[ids[:, 0]], minlength=n * kinds).reshape(n, kinds)
    counts[:, 0] = 0
    return counts.argmax(axis=1)


@dataclass
class Classifier:
    """Weights; ``shift[l]`` is the calibrated logit threshold of language l."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # one (width, dimensions, filters) array for each width
    biases: list[np.ndarray]
    output: np.ndarray
    constant: float
    shift: np.ndarray

    def pooled(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each text (at least 0), and where it begins."""
        counts = np.diff(first)
        pad = max(WIDTHS) - 1
        begins = first[:-1] + pad * np.arange(len(counts))
        padded = np.zeros((len(ids) + pad * len(counts) + pad, 1 + len(STEMS)), np.int32)
        padded[np.arange(len(ids)) + np.repeat(begins - first[:-1], counts)] = ids
        full = np.flatnonzero(counts)
        best = np.zeros((len(counts), len(WIDTHS) * FILTERS), np.float32)
        where = np.zeros(best.shape, np.int64)
        total = len(padded) - pad
        if not len(full):
            return best, where
        vectors = self.embeddings[padded[:, 0]]
        for i in range(1, padded.shape[1]):
            vectors += self.embeddings[padded[:, i]]
        for i, (weights, bias) in enumerate(zip(self.filters, self.biases, strict=True)):
            made = np.zeros((total, FILTERS), np.float32)
            for j in range(len(weights)):
                made += vectors[j : j + total] @ weights[j]
            made += bias
            inside = np.zeros(total, bool)
            inside[np.arange(len(ids)) + np.repeat(begins - first[:-1], counts)] = True
            made[~inside] = -np.inf
            top = np.maximum.reduceat(made, begins[full])
            columns = slice(i * FILTERS, (i + 1) * FILTERS)
            best[full, columns] = np.maximum(top, 0)
            if self.training:
                spans = np.diff(np.append(begins[full], total))
                skipped = begins[full[0]]
                rows, cols = np.nonzero(made[skipped:] == np.repeat(top, spans, axis=0))
                text = np.repeat(full, spans)[rows]
                where[text[::-1], cols[::-1] + i * FILTERS] = rows[::-1] + skipped
        if self.training:
            self.padded, self.vectors = padded, vectors
        return best, where

    training = False

    def logits(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(ids, first)[0] @ self.output + self.constant


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _untrained(seed: int = 7) -> Classifier:
    rng = np.random.default_rng(seed)
    model = Classifier(
        rng.normal(0, 0.1, ((1 << BITS) + 1, DIMENSIONS)).astype(np.float32),
        [rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, 0.1, np.float32),
        -1.0,
        np.zeros(len(FUNCTION_WORDS) + 1),
    )
    model.embeddings[0] = 0
    return model


@dataclass
class _Training:
    """A model on its way, with the squared gradients so far of its dense weights and of each word."""

    model: Classifier
    class_weights: np.ndarray
    speed: list[np.ndarray]
    scale: np.ndarray

    def dense(self) -> list[np.ndarray]:
        return [*self.model.filters, *self.model.biases, self.model.output]

    def step(self, texts: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
        """Move the weights along the gradient of a few texts."""
        model = self.model
        first = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
        best, where = model.pooled(np.concatenate(texts), first)
        error = (_sigmoid(best @ model.output + model.constant) - labels) * self.class_weights[labels] / len(labels)
        back = error[:, None] * model.output * (best > 0)
        gradients = []
        touched, changes = [], []
        for i, weights in enumerate(model.filters):
            columns = slice(i * FILTERS, (i + 1) * FILTERS)
            change = np.zeros_like(weights)
            for j in range(len(weights)):
                at_word = where[:, columns] + j
                change[j] = np.einsum("tfd,tf->df", model.vectors[at_word], back[:, columns])
                moved = (back[:, columns, None] * weights[j].T[None]).reshape(-1, DIMENSIONS)
                touched.append(model.padded[at_word].ravel())
                changes.append(np.repeat(moved, 1 + len(STEMS), axis=0))
            gradients.append(change)
        gradients += [back[:, i * FILTERS : (i + 1) * FILTERS].sum(axis=0) for i in range(len(WIDTHS))]
        gradients.append(error @ best)
        for x, g, s in zip(self.dense(), gradients, self.speed, strict=True):
            g = g + 1e-4 * x
            s += g * g
            x -= rate * g / (np.sqrt(s) + 1e-6)
        model.constant -= rate * float(error.sum())
        words = np.concatenate(touched)
        by_word = np.argsort(words, kind="stable")
        starts = np.flatnonzero(np.diff(words[by_word], prepend=-1))
        change = np.add.reduceat(np.concatenate(changes)[by_word], starts)
        words = words[by_word][starts]
        known = np.isfinite(self.scale[words])
        words, change = words[known], change[known]
        self.scale[words] += (change**2).mean(axis=1)
        model.embeddings[words] -= change * (rate / np.sqrt(self.scale[words]))[:, None]


NUMBERS = "shard int, part int, places binary, numbers binary"
DENSE = -1  # the part of numbers that belong to no word


def _packed(shard: int, parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each part: its number, places in it, and the numbers at each place."""
    places = [np.ascontiguousarray(x, np.int32).tobytes() for _, x, _ in parts]
    numbers = [np.ascontiguousarray(x, np.float32).tobytes() for _, _, x in parts]
    arrays = [pa.array([shard] * len(parts), pa.int32()), pa.array([x[0] for x in parts], pa.int32())]
    arrays += [pa.array(places, pa.binary()), pa.array(numbers, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["shard", "part", "places", "numbers"])


def _sent(words: np.ndarray, numbers: np.ndarray, dense: np.ndarray) -> pa.RecordBatch:
    """A shard's ``numbers`` of some ``words``, which ascend, and its ``dense`` numbers."""
    cuts = np.flatnonzero(np.diff(words // PART_WORDS)) + 1
    pairs = zip(np.split(words, cuts), np.split(numbers, cuts), strict=True)
    parts = [(int(w[0]) // PART_WORDS, w % PART_WORDS, x) for w, x in pairs if len(w)]
    return _packed(TaskContext.get().partitionId(), [*parts, (DENSE, np.arange(len(dense)), dense)])


def _added(table: pa.Table) -> pa.Table:
    """The sum of one part's numbers at each place."""
    table = table.sort_by("shard")  # the order of a sum can change its last digit
    places = [np.frombuffer(x.as_buffer(), np.int32) for x in table.column("places")]
    used = np.unique(np.concatenate(places))
    total = None
    for at, x in zip(places, table.column("numbers"), strict=True):
        if len(at):
            numbers = np.frombuffer(x.as_buffer(), np.float32).reshape(len(at), -1)
            total = np.zeros((len(used), numbers.shape[1])) if total is None else total
            total[np.searchsorted(used, at)] += numbers
    part = table.column("part")[0].as_py()
    return pa.Table.from_batches([_packed(0, [(part, used, np.zeros(0) if total is None else total)])])


def _sums(sent: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the shards: ``width`` numbers for each word, and the dense numbers (none if no shard sent any)."""
    words, dense = np.zeros(((1 << BITS) + 1, width), np.float32), np.zeros(0, np.float32)
    table = collected(sent.groupBy("part").applyInArrow(_added, NUMBERS))
    for part, places, numbers in zip(*(table.column(c) for c in ("part", "places", "numbers")), strict=True):
        found = np.frombuffer(numbers.as_buffer(), np.float32)
        if part.as_py() == DENSE:
            dense = found
        else:
            words[part.as_py() * PART_WORDS + np.frombuffer(places.as_buffer(), np.int32)] = found.reshape(-1, width)
    return words, dense


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word number occurs."""
    seen = np.zeros((1 << BITS) + 1, np.int64)
    for batch in batches:
        for ids, first in _word_ids(batch.column("text")):
            text = np.repeat(np.arange(len(first) - 1), np.diff(first) * ids.shape[1])
            pairs = np.unique((text << (BITS + 1)) + ids.ravel())
            seen += np.bincount(pairs & ((2 << BITS) - 1), minlength=len(seen))
    words = np.flatnonzero(seen)
    yield _sent(words, seen[words], np.zeros(0))


def _labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word numbers, each text's range of them, and labels."""
    for batch in batches:
        labels, row = batch.column("toxic").to_numpy(), 0
        for ids, first in _word_ids(batch.column("text")):
            yield ids, first, labels[row : row + len(first) - 1]
            row += len(first) - 1


def _pass(training: _Training, rates: list[float], seed: int):
    """Train a copy on a shard, once for each rate; sends how far words moved, and the dense weights."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(training)
        model = own.model
        model.training = True
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        slices = _labelled(batches)
        if len(rates) > 1:
            slices = list(slices)  # of the only shard, which is small
        steps = 0
        for rate in rates:
            for ids, first, labels in slices:
                order = rng.permutation(np.flatnonzero(np.diff(first)))
                for rows in np.array_split(order, -(-len(order) // BATCH)) if len(order) else []:
                    # Each pass sees a random third of the words, so no single cue hides the others.
                    texts = [ids[first[i] : first[i + 1]] for i in rows]
                    own.step([x[rng.random(len(x)) < 1 / 3] for x in texts], labels[rows], rate)
                    steps += 1
        if steps:
            before = training.model.embeddings
            words = np.flatnonzero((model.embeddings != before).any(axis=1) | (own.scale != training.scale))
            grown = own.scale[words] - training.scale[words]
            numbers = np.column_stack([model.embeddings[words] - before[words], grown, grown > 0])
            dense = [x.ravel() for x in (*own.dense(), *own.speed)]
            yield _sent(words, numbers, np.concatenate([*dense, [model.constant, 1]]))

    return run


def _averaged(training: _Training, words: np.ndarray, dense: np.ndarray) -> None:
    """Take on the mean of the copies, from their sums: of a word, of those that moved it."""
    copies = np.maximum(words[:, -1:], 1)
    training.model.embeddings += words[:, :DIMENSIONS] / copies
    training.scale += words[:, DIMENSIONS] / copies[:, 0]
    dense = dense[:-1] / dense[-1]
    training.model.constant = float(dense[-1])
    at = 0
    for x in (*training.dense(), *training.speed):
        x[...] = dense[at : at + x.size].reshape(x.shape)
        at += x.size


def _calibrate(model: Classifier, texts: DataFrame) -> None:
    """Set the threshold of each language from all of ``texts``, to a hundredth."""
    counts = texts.mapInArrow(_rated(model), "kind int, logit int, toxic int").groupBy("kind", "logit")
    found = collected(counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")))
    kind, logit, n, hits = (found.column(c).to_numpy() for c in ("kind", "logit", "n", "hits"))
    overall = _threshold(logit / 100, n, hits, 0.0)
    for i in range(len(model.shift)):
        rows = kind == i
        enough = min(hits[rows].sum(), (n - hits)[rows].sum()) >= 10
        model.shift[i] = _threshold(logit[rows] / 100, n[rows], hits[rows], overall) if enough else overall


def _threshold(logits: np.ndarray, n: np.ndarray, hits: np.ndarray, default: float) -> float:
    """The middle of the widest range of thresholds with the best F1; ``n`` texts have a logit, ``hits`` are toxic."""
    if not hits.sum() or hits.sum() == n.sum():
        return default
    x, place = np.unique(-logits, return_inverse=True)
    x, taken, caught = -x, np.cumsum(np.bincount(place, n)), np.cumsum(np.bincount(place, hits))
    f1 = 2 * caught / (taken + hits.sum())
    gaps = x - np.append(x[1:], x[-1] - 1)
    top = np.flatnonzero(f1 >= f1.max() - 1e-9)
    at = top[np.argmax(gaps[top])]
    return float(x[at] - gaps[at] / 2)


def _rated(model: Classifier):
    table = _language_table()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, first, labels in _labelled(batches):
            some = np.diff(first) > 0
            logits = np.rint(100 * np.clip(model.logits(ids, first), -30, 30))
            columns = [languages(ids, first, table), logits, labels]
            yield pa.RecordBatch.from_arrays([pa.array(x[some].astype(np.int32)) for x in columns], ["kind", "logit", "toxic"])

    return run


def _score(model: Classifier):
    table = _language_table()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for ids, first in _word_ids(batch.column("text")):
                scores.append(_sigmoid(model.logits(ids, first) - model.shift[languages(ids, first, table)]))
            columns = [batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return run


def _likely(rows: DataFrame, known: DataFrame, count: int) -> DataFrame:
    """``doc_id, text`` of all rows with an id in ``known``, and of a few others.

    A bitmap of hashed ids, about a byte for each label, spares the other texts the shuffle.
    """
    buckets = 1 + count // 4096
    place = F.pmod(F.xxhash64("doc_id"), F.lit(buckets << 15))
    bucket, bit = F.shiftright(place, 15).alias("bucket"), place % (1 << 15)
    marks = known.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright("bit", 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    placed = rows.select("doc_id", "text", bucket, bit.alias("bit")).join(F.broadcast(marks), "bucket")
    return placed.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select("doc_id", "text")


def fit_classifier(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Train on every labelled document; a fifth of them, told by their text, only sets the thresholds.

    ``labels`` has ``doc_id, toxic``; rows without a label or text are left out.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.select("doc_id", (F.col("toxic") == 1).cast("int").alias("toxic"))
    text = F.col("text").cast("string")
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).alias("size")).where("size > 0")
    count, toxic, size = rows.join(known, "doc_id").agg(F.count("*"), F.sum("toxic"), F.sum("size")).first()
    model = _untrained()
    if not count:
        return model
    shards = min(-(-size // SHARD_BYTES), MOST_SHARDS)
    dealt = _likely(rows, known, count).repartition(shards, "doc_id").join(known.repartition(shards, "doc_id"), "doc_id")
    texts = dealt.sortWithinPartitions(F.xxhash64("doc_id"), "text").select("toxic", "text").transform(checkpointed)
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    taught, judged = (texts.where(~held), texts.where(held)) if count >= 50 else (texts, texts)

    share = toxic / count
    training = _Training(model, 0.5 / np.maximum([1 - share, share], 1e-3), [], np.full(len(model.embeddings), 1e-4, np.float32))
    training.speed = [np.zeros_like(x) for x in training.dense()]
    # Words of a single text teach nothing that carries over; they keep a zero vector.
    rare = _sums(taught.mapInArrow(_frequencies, NUMBERS), 1)[0][:, 0] < 2
    rare[0] = True
    model.embeddings[rare] = 0
    training.scale[rare] = np.inf
    passes = int(np.clip(STEPS * BATCH * shards // count, LEAST_PASSES, MOST_PASSES))
    rates = [0.05 * (1 - i / passes) for i in range(passes)]
    for number, part in enumerate([rates] if shards == 1 else [[x] for x in rates]):
        words, dense = _sums(taught.mapInArrow(_pass(training, part, number), NUMBERS), DIMENSIONS + 2)
        if len(dense):
            _averaged(training, words, dense)
    _calibrate(model, judged)
    return model


def toxicity_scores(documents: DataFrame, model: Classifier) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1; 0.5 and above is toxic.

    The score depends on the whole text alone.  Null and empty texts get the
    score of a text without words.  A column named ``score`` is replaced.
    """
    documents = documents.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(giving_back(_score(model)), f"{fields}, score double")
