"""Hard negatives: vectors of another label that score nearly as high as a positive.

Every score is an exact integer inner product, but few are computed.  A vector is
cut into segments, and each segment keeps its mean and its deviation (the length
of what is left when the mean is taken off).  By Cauchy and Schwarz, two segments
of n components contribute n times the product of their means, give or take the
product of their deviations.  The sums bound the score from both sides.  Coarse
segments are tried first; finer ones refine the bounds for those that stay, and
only what no bound rules out is scored.

The rows lie in slabs.  All anchors pass by every slab, one after another, and
take the slab's best along; a window then picks the best of all slabs.  A task
holds one slab, never all anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowwatch.llm.tables import checkpointed

SEGMENTS = (4, 16)  # per vector, coarse to fine
SLAB_ROWS = 200_000
LEAST_SLABS = 16

PASSING = "slab int, anchor boolean, vec_id long, label long, vector array<double>, wanted array<struct<id:long,score:long>>"
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """The vectors as rows of whole numbers; a shorter vector ends in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean and deviation, both scaled so that plain products give the bounds."""
    parts = np.array_split(np.arange(vectors.shape[1]), min(segments, vectors.shape[1]))
    begins = [part[0] for part in parts]
    sizes = np.array([len(part) for part in parts])
    real = vectors.astype(np.float64)
    means = np.add.reduceat(real, begins, axis=1) / sizes
    left = real - np.repeat(means, sizes, axis=1)
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(left * left, begins, axis=1))


class Slab:
    """Vectors of one slab, ordered by label, with their summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort([ids, labels])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels = [summaries(self.vectors, n) for n in SEGMENTS]

    def bounds(self, level: int, rows: np.ndarray | slice, anchor: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of ``rows``, a little wide for rounding."""
        means, deviations = self.levels[level]
        middle, spread = means[rows] @ anchor[0], deviations[rows] @ anchor[1]
        spread += 1 + 1e-9 * (np.abs(middle) + spread)
        return middle - spread, middle + spread

    def best(self, rows: np.ndarray, scores: np.ndarray, n: int) -> list[tuple[int, int]]:
        """(id, score) of the first ``n``: higher scores first, then smaller ids."""
        if len(rows) > 4 * n:
            least = np.partition(scores, len(scores) - n)[len(scores) - n]
            rows, scores = rows[scores >= least], scores[scores >= least]
        order = np.lexsort([self.ids[rows], -scores])[:n]
        return list(zip(self.ids[rows[order]].tolist(), scores[order].tolist(), strict=True))

    def positives(self, own: int, label: int, vector: np.ndarray, levels: list, n: int) -> list[tuple[int, int]]:
        """The slab's first ``n`` rows of the anchor's label, without the anchor itself."""
        rows = np.arange(*np.searchsorted(self.labels, [label, label + 1]))
        rows = rows[self.ids[rows] != own]
        for level, anchor in enumerate(levels):
            if len(rows) <= n:
                break
            low, high = self.bounds(level, rows, anchor)
            rows = rows[high >= np.partition(low, len(low) - n)[len(low) - n]]
        return self.best(rows, self.vectors[rows] @ vector, n)

    def negatives(self, label: int, vector: np.ndarray, levels: list, bands: list[tuple[int, int]], n: int) -> list[list[tuple[int, int]]]:
        """For each band of scores, the slab's first ``n`` rows of other labels inside it."""
        rows = np.flatnonzero(self.labels != label)
        for level, anchor in enumerate(levels):
            low, high = self.bounds(level, rows, anchor)
            open_ = np.zeros(len(rows), bool)
            for least, most in bands:
                within = (high >= least) & (low <= most)
                # n rows that surely lie in the band rule out whatever stays below them.
                sure = low[(low >= least) & (high <= most)]
                if len(sure) >= n:
                    within &= high >= np.partition(sure, len(sure) - n)[len(sure) - n]
                open_ |= within
            rows = rows[open_]
        scores = self.vectors[rows] @ vector
        inside = [(scores >= least) & (scores <= most) for least, most in bands]
        return [self.best(rows[fits], scores[fits], n) for fits in inside]


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """(slab, whether these are anchors, rows) in the order of the partition."""
    for batch in batches:
        keys = batch.column("slab").to_numpy() * 2 + batch.column("anchor").to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield int(keys[a]) // 2, bool(keys[a] % 2), batch.slice(a, b - a)


def _pass_by(width: int, scale: float, n: int, band: tuple[int, int] | None):
    """Anchors take along each slab's positives, or with a ``band`` its negatives for the positives they bring."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        at, slab = -1, None
        names = (POSITIVES if band is None else NEGATIVES).replace(" long", "").split(", ")
        for number, anchors, rows in _pieces(batches):
            if number != at:
                held, at, slab = [], number, None
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            vectors = _matrix(rows.column("vector"), width, scale)
            if not anchors:
                held.append((ids, labels, vectors))
                continue
            if not held:
                continue
            if slab is None:
                slab = Slab(*map(np.concatenate, zip(*held, strict=True)))
            levels = [summaries(vectors, segments) for segments in SEGMENTS]
            wanted = rows.column("wanted").to_pylist()
            found: list[tuple[int, ...]] = []
            for i, (own, label) in enumerate(zip(ids.tolist(), labels.tolist(), strict=True)):
                own_levels = [(means[i], deviations[i]) for means, deviations in levels]
                if band is None:
                    found += [(own, *hit) for hit in slab.positives(own, label, vectors[i], own_levels, n)]
                    continue
                # Whole scores s with low * p <= 100 * s <= high * p.
                limits = [(-(-band[0] * p["score"] // 100), band[1] * p["score"] // 100) for p in wanted[i]]
                hits = slab.negatives(label, vectors[i], own_levels, limits, n)
                found += [(own, p["id"], p["score"], *hit) for p, best in zip(wanted[i], hits, strict=True) for hit in best]
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return run


def _first(rows: DataFrame, keys: list[str], score: str, other: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: float = 256
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for ``rows (vec_id, embedding, label)``.

    Components are multiplied by ``scale`` and rounded down, so scores are whole
    numbers and the same on every machine; they must fit 64 bits.  Rows that
    fulfil ``anchors`` are searched for.  An anchor's positives are the first
    rows of its label, by score, then smaller id.  Each positive gets the first
    ``negatives`` rows of other labels whose score lies within ``band`` per cent
    of its own; one without any gives no row.

    Rows without an id or a label, without a vector, or with a missing or
    non-finite component take no part.  Missing last components count as zero.
    A repeated row of an anchor is not its positive; other repeated rows count
    each.  Other columns play no part.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.withColumn("_anchor", F.coalesce(anchors, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"), "_anchor"
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    slabs = LEAST_SLABS + n // SLAB_ROWS
    width = max(width, 1)

    def pass_by(searched: DataFrame, most: int, within: tuple[int, int] | None, schema: str) -> DataFrame:
        nothing = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
        lying = rows.select(
            F.expr(f"CAST(pmod(xxhash64(vec_id), {slabs}) AS INT)").alias("slab"), F.lit(False).alias("anchor"), "vec_id", "label", "vector", nothing.alias("wanted")
        )
        passing = searched.select(
            F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab"), F.lit(True).alias("anchor"), "vec_id", "label", "vector", "wanted"
        )
        dealt = lying.unionByName(passing).repartition(slabs, "slab").sortWithinPartitions("slab", "anchor")
        return dealt.mapInArrow(_pass_by(width, scale, most, within), schema)

    searched = rows.where("_anchor").dropDuplicates(["vec_id"])
    unasked = searched.withColumn("wanted", F.lit(None).cast("array<struct<id:bigint,score:bigint>>"))
    close = _first(pass_by(unasked, positives, None, POSITIVES), ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("wanted")
    ).transform(checkpointed)
    found = pass_by(searched.join(wanted, "vec_id"), negatives, band, NEGATIVES)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"
    )
