"""Near-duplicate documents by min-max hashing.

1. Every document becomes its set of word shingles.  Each hash function keeps
   both the smallest and the largest value over the set, so half as many
   functions fill a signature.
2. Documents with the same set are one class, represented by the smallest id.
3. Bands of signature values propose buckets; inside a bucket the signatures'
   estimated resemblance joins classes into loose groups.  The estimate is
   taken well below the threshold, so a loose group holds every true link.
4. Inside each loose group full shingle sets confirm the links, and connected
   components of confirmed links give the result.

A group larger than a task should hold is cut into chunks.  Each chunk is linked
in itself and with one representative of the group, which joins a group of near
copies at once.  Members that are still apart from the group's largest part then
meet all chunks, so every pair that could join two parts is compared, and the
rows sent grow with the group and not with its square.  Tasks return a spanning
forest of the links they find, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.components import connected_components
from rowwatch.llm.streams import whole_groups
from rowwatch.llm.tables import checkpointed
from rowwatch.llm.words import distinct, giving_back, mix, shingles, word_slices

BANDS = 24
BAND_VALUES = 4
FUNCTIONS = BANDS * BAND_VALUES // 2
_MULTIPLIERS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

BUCKET_ROWS = 4_000  # signatures compared with each other in one task
CHUNK_SHINGLES = 2_000_000  # shingles of a group held by one side of a task

SIGNED = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, signature binary"
LINKS = "a long, b long"


def signatures(texts: pa.Array, width: int) -> Iterator[dict[str, list]]:
    """Set size, set digest, band hashes and one-byte signature values for each text of the column."""
    for row, end, words in word_slices(texts):
        values, ranges = distinct(*shingles(words.hashes(lower=True), words.first, width))
        n = np.diff(ranges)
        full = np.flatnonzero(n)
        kept = np.zeros((end - row, 2 * FUNCTIONS), np.uint64)
        if len(full):
            begins = ranges[:-1][full]
            for i, multiplier in enumerate(_MULTIPLIERS):
                scrambled = values * multiplier
                scrambled ^= scrambled >> np.uint64(29)
                kept[full, 2 * i] = np.minimum.reduceat(scrambled, begins)
                kept[full, 2 * i + 1] = np.maximum.reduceat(scrambled, begins)
        kept = mix(kept)
        # A band takes values of different functions: values i, i + BANDS, ...
        bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (end - row, BANDS)).copy()
        for i in range(BAND_VALUES):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + kept[:, i * BANDS : (i + 1) * BANDS])
        digests = [
            np.frombuffer(hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest(), np.int64)
            for a, b in zip(ranges[:-1], ranges[1:], strict=True)
        ]
        yield {
            "n_shingles": n.tolist(),
            "set_high": [int(d[0]) for d in digests],
            "set_low": [int(d[1]) for d in digests],
            "bands": list(bands.view(np.int64)),
            "signature": [x.tobytes() for x in (kept & np.uint64(255)).astype(np.uint8)],
        }


def _sign(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in signatures(batch.column("text"), width):
                n = len(part["n_shingles"])
                ids = batch.column("doc_id").slice(done, n)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": ids, **part, "bands": pa.array(part["bands"], pa.list_(pa.int64()))}
                )
                done += n

    return run


def _group_components(members: DataFrame, most: int, linked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected components of ``members (grp, doc_id, weight)`` by the links inside each group.

    ``linked`` takes ``(task, doc_id)`` and returns the links it finds within
    each task.  A task holds members of about ``most`` weight, or twice that.
    """
    groups = (
        members.groupBy("grp")
        .agg(F.count("*").alias("n"), F.ceil(F.sum("weight") / F.lit(most)).cast("int").alias("chunks"), F.min("doc_id").alias("first"))
        .where("n > 1")
        .drop("n")
        .transform(checkpointed)
    )
    large = groups.where("chunks > 1")
    chunk, every_chunk = F.expr("CAST(pmod(xxhash64(doc_id), chunks) AS INT)"), F.explode(F.expr("sequence(0, chunks - 1)"))
    first = large.withColumn("doc_id", F.col("first")).withColumn("own", chunk).withColumn("chunk", every_chunk).where("chunk <> own")
    tasks = members.join(groups, "grp").withColumn("chunk", chunk).select("grp", "chunk", "doc_id").unionByName(
        first.select("grp", "chunk", "doc_id")
    )
    links = linked(tasks.select(F.xxhash64("grp", "chunk").alias("task"), "doc_id")).transform(checkpointed)
    parts = connected_components(links)
    if large.isEmpty():
        return parts

    cut = members.join(large, "grp").withColumn("chunk", chunk).join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "grp", "doc_id", "weight", "chunk", "chunks", F.coalesce("component", "doc_id").alias("part")
    ).transform(checkpointed)
    largest = cut.groupBy("grp", "part").agg(F.count("*").alias("n")).groupBy("grp").agg(F.max(F.struct("n", "part"))["part"].alias("largest"))
    apart = cut.join(largest, "grp").where("part <> largest").transform(checkpointed)
    if apart.isEmpty():
        return parts
    shares = apart.groupBy("grp").agg(F.ceil(F.sum("weight") / F.lit(most)).cast("int").alias("shares"))
    staying = cut.join(shares, "grp").withColumn("share", F.explode(F.expr("sequence(0, shares - 1)")))
    asking = (
        apart.join(shares, "grp").withColumn("share", F.expr("CAST(pmod(xxhash64(doc_id, 1), shares) AS INT)")).withColumn("chunk", every_chunk)
    )
    again = staying.select("grp", "chunk", "share", "doc_id").unionByName(asking.select("grp", "chunk", "share", "doc_id")).distinct()
    more = linked(again.select(F.xxhash64("grp", "chunk", "share").alias("task"), "doc_id"))
    return connected_components(links.unionByName(more))


def _loose_links(least: float):
    """Links between signatures of one bucket whose estimated resemblance is at least ``least``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "task"):
            ids = table.column("doc_id").to_numpy()
            signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            found: list[np.ndarray] = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                rest = np.arange(a, b)
                queue: list[int] = []
                while len(rest):
                    if not queue:
                        queue, rest = [int(rest[0])], rest[1:]
                    at = queue.pop()
                    near = (signed[rest] == signed[at]).mean(axis=1) >= least
                    if near.any():
                        hits = rest[near]
                        found.append(np.stack([np.full(len(hits), ids[at]), ids[hits]], axis=1))
                        queue += hits.tolist()
                        rest = rest[~near]
            links = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return run


def set_links(values: np.ndarray, ranges: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets: 100 * intersection >= percent * union.

    Only sets without a link yet are looked for, so a group of near copies is
    done after its first set.  Whenever half of them have found one, the lists of
    holders are thinned out.
    """
    n = np.diff(ranges)
    _, terms = np.unique(values, return_inverse=True)
    kinds = int(terms.max()) + 1 if len(terms) else 0
    order = np.argsort(terms, kind="stable")
    holder, held = np.repeat(np.arange(len(n)), n)[order], terms[order]
    links: list[tuple[int, int]] = []
    open_ = np.ones(len(n), bool)
    left, thinned = len(n), 2 * len(n) + 1
    queue: list[int] = []
    root = 0
    while left:
        if 2 * left < thinned:
            keep = open_[holder]
            holder, held, thinned = holder[keep], held[keep], left
            posting = np.searchsorted(held, np.arange(kinds + 1))
        if not queue:
            while not open_[root]:
                root += 1
            open_[root] = False
            left -= 1
            queue.append(root)
        at = queue.pop()
        own = terms[ranges[at] : ranges[at + 1]]
        sizes = posting[own + 1] - posting[own]
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            continue
        where = np.arange(ends[-1]) + np.repeat(posting[own] - ends + sizes, sizes)
        found, shared = np.unique(holder[where], return_counts=True)
        hits = found[open_[found] & (100 * shared >= percent * (n[at] + n[found] - shared))]
        open_[hits] = False
        left -= len(hits)
        links += [(at, int(x)) for x in hits]
        queue += hits.tolist()
    return links


def _confirmed_links(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "task"):
            ids = table.column("doc_id").to_numpy()
            texts = table.column("text").combine_chunks()
            links: list[tuple[int, int]] = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                parts, counts = [], [np.zeros(1, np.int64)]
                for _, _, words in word_slices(texts.slice(a, b - a)):
                    values, ranges = distinct(*shingles(words.hashes(lower=True), words.first, width))
                    parts.append(values)
                    counts.append(np.diff(ranges))
                found = set_links(np.concatenate(parts), np.cumsum(np.concatenate(counts)), percent)
                links += [(int(ids[a + x]), int(ids[a + y])) for x, y in found]
            yield pa.RecordBatch.from_pydict(
                {"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())}
            )

    return run


def _by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task")


def near_duplicates(documents: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` per cent of their union.  ``component_id`` is the
    smallest id that links reach; ``kept`` marks that document.  A-Z count as
    a-z.  A text with fewer words is one shingle.  Documents without words, or
    with null text, have no shingles and stand alone.  Repeated rows of one id
    each give a row; an id with several texts is linked by any of them.  A row
    without an id is its own component (null) and kept.
    """
    estimate = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / (2 * FUNCTIONS)) ** 0.5
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = documents.mapInArrow(giving_back(_sign(width)), SIGNED).transform(checkpointed)
    classes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_high", "set_low")
        .agg(F.min("doc_id").alias("class_id"))
        .transform(checkpointed)
    )
    members = signed.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id").where("n_shingles > 0").select(
        "doc_id", "n_shingles", "bands", "signature", "set_high", "set_low"
    ).dropDuplicates(["doc_id", "set_high", "set_low"])
    banded = members.select("doc_id", F.explode("bands").alias("grp")).withColumn("weight", F.lit(1))

    def loosely(tasks: DataFrame) -> DataFrame:
        rows = tasks.join(members.select("doc_id", "signature"), "doc_id")
        return _by_task(rows).select("task", "doc_id", "signature").mapInArrow(_loose_links(estimate), LINKS)

    def surely(tasks: DataFrame) -> DataFrame:
        rows = tasks.join(documents, "doc_id")
        return _by_task(rows).select("task", "doc_id", "text").mapInArrow(giving_back(_confirmed_links(width, percent)), LINKS)

    groups = _group_components(banded, BUCKET_ROWS, loosely)
    sizes = members.groupBy("doc_id").agg(F.sum("n_shingles").alias("weight"))
    grouped = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("grp")).join(sizes, "doc_id")
    components = _group_components(grouped, CHUNK_SHINGLES, surely)
    texts = signed.where("n_shingles > 0").groupBy("doc_id").agg(F.min("set_high").alias("a"), F.max("set_high").alias("b"))
    several = texts.where("a <> b").select("doc_id").transform(checkpointed)
    if not several.isEmpty():
        own = signed.join(several, "doc_id").join(classes, ["set_high", "set_low"]).select("doc_id", "class_id")
        same = own.join(own.groupBy("doc_id").agg(F.min("class_id").alias("b")), "doc_id").select(F.col("class_id").alias("a"), "b")
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(same))

    named = classes.join(
        components.select(F.col("node").alias("class_id"), "component"), "class_id", "left"
    ).select("set_high", "set_low", F.coalesce("component", "class_id").alias("component"))
    return signed.select("doc_id", "n_shingles", "set_high", "set_low").join(
        named, ["set_high", "set_low"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
