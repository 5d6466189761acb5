"""Assignment of documents to shards of nearly equal size.

Equal texts stay together, so a group of copies is indivisible.  Blocks of
groups are partitioned by Karmarkar-Karp differencing in parallel; the blocks'
partial partitions are then differenced with each other, a bounded number at a
time, until one partition into shards is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowwatch.llm.differencing import difference, members
from rowwatch.llm.tables import checkpointed

BLOCK_GROUPS = 20_000
BLOCKS_AT_ONCE = 1_000
NUMBERED_ROWS = 50_000


def _split_block(shards: int):
    def run(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["bytes", "key"], ascending=[False, True])
        slots = difference([[(int(b), i)] for i, b in enumerate(groups["bytes"])], shards)
        place = [0] * len(groups)
        for at, (_, nested) in enumerate(slots):
            for i in members(nested):
                place[i] = at
        return pd.DataFrame({"key": groups["key"].to_numpy(), "block": groups["block"].to_numpy(), "place": place})

    return run


def _merge_blocks(shards: int):
    def run(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values(["block", "bytes", "place"], ascending=[True, False, True]).reset_index(drop=True)
        partial = [[(int(b), i) for i, b in part["bytes"].items()] for _, part in sums.groupby("block")]
        sums["into"] = 0
        for at, (_, nested) in enumerate(difference(partial, shards)):
            sums.loc[list(members(nested)), "into"] = at
        return sums[["block", "place", "parent", "into"]]

    return run


def balanced_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the UTF-8 length of the text plus one; the shards' sums of it
    are as equal as indivisible groups of equal texts allow.  ``slot`` numbers
    a shard's rows from 0 without gaps.  A null text counts as an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).transform(checkpointed)
    total, count = groups.agg(F.sum("n"), F.count("*")).first()
    blocks = max(1, -(-count // BLOCK_GROUPS))
    placed = (
        groups.select("key", "bytes", F.expr(f"CAST(pmod(hash(key), {blocks}) AS INT)").alias("block"))
        .groupBy("block")
        .applyInPandas(_split_block(shards), "key long, block int, place int")
        .transform(checkpointed)
    )
    sums = placed.join(groups, "key").groupBy("block", "place").agg(F.sum("bytes").alias("bytes"))
    into = sums.select("block", "place", F.col("block").alias("parent"), F.col("place").alias("into"), "bytes")
    while blocks > 1:
        blocks = -(-blocks // BLOCKS_AT_ONCE)
        level = into.groupBy(F.col("parent").alias("block"), F.col("into").alias("place")).agg(F.sum("bytes").alias("bytes"))
        merged = (
            level.withColumn("parent", F.expr(f"CAST(block DIV {BLOCKS_AT_ONCE} AS INT)"))
            .groupBy("parent")
            .applyInPandas(_merge_blocks(shards), "block int, place int, parent int, into int")
            .select(F.col("block").alias("parent"), F.col("place").alias("into"), F.col("parent").alias("_p"), F.col("into").alias("_i"))
        )
        into = (
            into.join(merged, ["parent", "into"])
            .select("block", "place", F.col("_p").alias("parent"), F.col("_i").alias("into"), "bytes")
            .transform(checkpointed)
        )
    shard_of = placed.join(into.select("block", "place", F.col("into").alias("shard")), ["block", "place"])
    chunks = max(1, -(-(total or 0) // (NUMBERED_ROWS * shards)))
    assigned = (
        rows.join(shard_of.select("key", "shard"), "key")
        .drop("key")
        .withColumn("chunk", F.expr(f"pmod(xxhash64(doc_id, text_crc32, size), {chunks})"))
        .transform(checkpointed)
    )
    # Rows are numbered within a chunk; earlier chunks of the shard come before it.
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        assigned.groupBy("shard", "chunk")
        .agg(F.count("*").alias("n"))
        .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")
    return (
        assigned.withColumn("row", F.row_number().over(within))
        .join(offsets, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row") - 1).cast("long").alias("slot"))
    )
