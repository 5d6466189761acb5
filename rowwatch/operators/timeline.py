"""Values carried along time, worked out part by part.

An ordinary running window holds all rows of a key in one task.  Here the time
axis is cut into parts: each part is its own window, one row per part carries
its outcome to the later ones, and a join hands it back.  So neither a key with
a large share of the rows nor a table without any key ends up in one task; the
windows over parts hold one row per key and calendar period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowwatch.functions.time import DAY


def _running(
    rows: DataFrame, keys: Sequence[str], at: str, order: Sequence[str], values: dict[str, Column],
    fold, combine, width: int, last: int,
) -> DataFrame:
    rows = rows.withColumn("_part", F.call_function("div", F.col(at), F.lit(width)))
    inside = Window.partitionBy(*keys, "_part").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*keys, "_part")
        .agg(*[fold(value).alias(f"_{name}") for name, value in values.items()])
        .select(*keys, "_part", *[fold(f"_{name}").over(earlier).alias(f"_{name}") for name in values])
    )
    return (
        rows.select("*", *[fold(value).over(inside).alias(name) for name, value in values.items()])
        .join(carried, [*keys, "_part"])
        .withColumns({name: combine(F.col(name), F.col(f"_{name}")) for name in values})
        .drop("_part", *[f"_{name}" for name in values])
    )


def greatest_before(
    rows: DataFrame, keys: Sequence[str], at: str, order: Sequence[str], values: dict[str, Column], width: int = 30 * DAY
) -> DataFrame:
    """Add the greatest of each value over the rows of the same keys that stand before a row.

    Rows are ordered by ``at`` (epoch seconds), then ``order``.  A struct that
    begins with these columns gives the row just before.  NULL without one.
    """
    return _running(rows, keys, at, order, values, F.max, F.greatest, width, last=-1)


def counts_as_of(events: DataFrame, instants: DataFrame, at: str = "at") -> DataFrame:
    """``(at, events)``: for each distinct instant, the number of events at or before it."""
    seconds = (
        events.select(at, F.lit(1).alias("n"), F.lit(False).alias("asked"))
        .unionByName(instants.select(at, F.lit(0).alias("n"), F.lit(True).alias("asked")))
        .where(F.col(at).isNotNull())
        .groupBy(at)
        .agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    )
    total = _running(
        seconds, [], at, [], {"events": F.col("n")}, F.sum, lambda a, b: a + F.coalesce(b, F.lit(0)), DAY, last=0
    )
    return total.where("asked").select(at, "events")


def counts_since_latest(events: DataFrame, marks: DataFrame, at: str = "at", mark: str = "mark") -> DataFrame:
    """``(mark, events)``: events counted under the latest mark at or before them.

    Among marks of one second the largest counts.  Events before every mark
    stand under NULL; marks without events give no row.
    """
    seconds = (
        events.select(at, F.lit(1).alias("n"), F.lit(None).cast("long").alias(mark))
        .unionByName(marks.select(at, F.lit(0).alias("n"), mark))
        .where(F.col(at).isNotNull())
        .groupBy(at)
        .agg(F.sum("n").alias("n"), F.max(mark).alias(mark))
    )
    latest = F.when(F.col(mark).isNotNull(), F.struct(at, mark))
    dealt = _running(seconds, [], at, [], {"latest": latest}, F.max, F.greatest, DAY, last=0)
    return dealt.groupBy(F.col(f"latest.{mark}").alias(mark)).agg(F.sum("n").alias("events")).where("events > 0")
