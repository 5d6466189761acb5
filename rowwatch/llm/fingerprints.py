"""Bottom-k fingerprints of documents.

A fingerprint holds the ``k`` smallest hashes of a text's word shingles.  Two
fingerprints merge into that of both texts' shingles together, and compare to
estimate resemblance, containment and the number of distinct shingles.  A text
with at most ``k`` shingles is represented exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.words import distinct, shingles, word_slices

K = 128
_BITS = 48  # of each hash; eight base64 letters
BLOCK_ROWS = 4_000
MOST_BLOCKS = 10_000


def to_text(values: np.ndarray) -> str:
    """Printable form of ascending hashes."""
    return base64.b64encode(np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(data, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def merge(a: str, b: str, k: int = K) -> str:
    """Fingerprint of the union of two shingle sets."""
    return to_text(np.union1d(from_text(a), from_text(b))[:k])


def distinct_shingles(fingerprint: str, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    values = from_text(fingerprint)
    return float(len(values)) if len(values) < k else (k - 1) * float(1 << _BITS) / float(values[-1])


def resemblance(a: str, b: str, k: int = K) -> float:
    """Estimated intersection over union of two shingle sets; 1 when both are empty."""
    x, y = from_text(a), from_text(b)
    return float(_likeness(x, np.array([0, len(x)]), y, np.array([0, len(y)]), k)[0])


def containment(a: str, b: str, k: int = K) -> float:
    """Estimated share of a's shingles that b has; 1 when a is empty."""
    union = distinct_shingles(merge(a, b, k), k)
    size = distinct_shingles(a, k)
    return min(1.0, resemblance(a, b, k) * union / size) if size else 1.0


def _likeness(a: np.ndarray, a_ranges: np.ndarray, b: np.ndarray, b_ranges: np.ndarray, k: int) -> np.ndarray:
    """Resemblance of each pair: the share of the union's ``k`` smallest hashes that both have."""
    n = len(a_ranges) - 1
    pair = np.concatenate([np.repeat(np.arange(n), np.diff(r)) for r in (a_ranges, b_ranges)])
    values = np.concatenate([a, b])
    order = np.lexsort((values, pair))
    pair, values = pair[order], values[order]
    same = np.zeros(len(values), bool)
    same[1:] = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
    sizes = np.bincount(pair[~same], minlength=n)
    rank = np.cumsum(~same) - 1 - np.repeat(np.cumsum(sizes) - sizes, np.bincount(pair, minlength=n))
    both = np.bincount(pair[same & (rank < k)], minlength=n)
    considered = np.minimum(sizes, k)
    return np.where(considered > 0, both / np.maximum(considered, 1), 1.0)


def sketches(texts: pa.Array, k: int = K, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Ascending smallest shingle hashes of each text, and each text's range of them."""
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, words in word_slices(texts):
        values, ranges = distinct(*shingles(words.hashes(), words.first, width))
        sizes = np.diff(ranges)
        rank = np.arange(len(values)) - np.repeat(ranges[:-1], sizes)
        parts.append(values[rank < k] >> np.uint64(52 - _BITS))
        counts.append(np.minimum(sizes, k))
    return np.concatenate(parts), np.cumsum(np.concatenate(counts))


def _compare(k: int, width: int):
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def rows(table: pa.Table) -> pa.RecordBatch:
        ids, block, guest = (table.column(c).to_pylist() for c in ("doc_id", "block", "guest"))
        texts = [x or "" for x in table.column("text").to_pylist()]
        at = [i for i in range(len(ids) - 1) if not guest[i] and block[i] == block[i + 1]]
        edited = []
        for i in at:
            cut = len(texts[i]) // 3
            edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
        own, ranges = sketches(pa.array(texts, pa.large_string()), k, width)
        new, new_ranges = sketches(pa.array(edited, pa.large_string()), k, width)
        at_ = np.array(at, np.int64)

        def chosen(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sizes = np.diff(ranges)[rows]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            return own[np.arange(ends[-1]) + np.repeat(ranges[:-1][rows] - ends[:-1], sizes)], ends

        mine, mine_ranges = chosen(at_)
        print_ = lambda v, r: [to_text(v[a:b]) for a, b in zip(r[:-1], r[1:], strict=True)]
        columns = [
            pa.array([ids[i] for i in at], pa.int64()),
            pa.array([len(texts[i]) for i in at], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            pa.array(print_(mine, mine_ranges), pa.string()),
            pa.array(print_(new, new_ranges), pa.string()),
            pa.array(_likeness(mine, mine_ranges, new, new_ranges, k)),
            pa.array(_likeness(mine, mine_ranges, *chosen(at_ + 1), k)),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the newest row, which still waits for its next document
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield rows(pa.Table.from_batches([*held, part]))
                held = [part.slice(part.num_rows - 1)]

    return run


def with_next_document(documents: DataFrame) -> DataFrame:
    """``documents`` in blocks by descending id, each followed by the first row of the next block.

    Columns ``block, guest`` are added, and partitions are sorted so that every
    row's next document is the row after it; ``guest`` marks the borrowed rows.
    Each text is shuffled once.  The blocks' bounds are a bounded number of ids.
    Null ids come last.
    """
    order = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    keyed = documents.withColumn("_order", order)
    count, = keyed.agg(F.count("*")).first()
    blocks = min(MOST_BLOCKS, max(1, count // BLOCK_ROWS))
    found = keyed.select(F.percentile_approx("_order", [i / blocks for i in range(1, blocks)] or [0.5], 10 * blocks)).first()[0]
    splits = [-float("inf"), *sorted({-float(x) for x in found or [0]}), float("inf")]
    split = Bucketizer(splits=splits, inputCol="_key", outputCol="_split")
    keyed = split.transform(keyed.withColumn("_key", -F.col("_order").cast("double"))).drop("_key")
    # The largest id of every block, in descending order; the block before it borrows that row.
    heads = sorted(((r[1], int(r[0])) for r in keyed.groupBy("_split").agg(F.max("_order")).collect()), reverse=True)
    borrowers = {int(head): heads[i - 1][1] for i, (head, _) in enumerate(heads)}
    lookup = documents.sparkSession.createDataFrame(list(borrowers.items()) or [(0, 0)], "_order long, borrower int")
    own = keyed.withColumn("block", F.col("_split").cast("int")).withColumn("guest", F.lit(False))
    borrowed = (
        keyed.where(F.col("_order").isin(list(borrowers)))
        .join(F.broadcast(lookup), "_order")  # one row per block, at most MOST_BLOCKS
        .withColumn("block", F.col("borrower"))
        .withColumn("guest", F.lit(True))
        .drop("borrower")
    )
    both = own.unionByName(borrowed).drop("_split")
    return (
        both.repartition("block")
        .sortWithinPartitions("block", "guest", F.desc("_order"), F.xxhash64("text"))
        .drop("_order")
    )


def edited_fingerprints(documents: DataFrame, k: int = K, width: int = 5) -> DataFrame:
    """Fingerprints of every text and of an edited form of it.

    The edited text has its last third replaced by the beginning of the next
    document, by descending ``doc_id`` (after the last comes the first).
    Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; the last two are estimated resemblances to the
    edited text and to the next document.  A null text counts as an empty one,
    whose fingerprint is empty; rows of one id follow each other in a fixed order.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_next_document(rows).mapInArrow(
        _compare(k, width),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
