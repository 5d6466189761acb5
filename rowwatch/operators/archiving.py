"""Moving expired sets, with everything that hangs on them, to the archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.functions.status import union_all
from rowwatch.functions.time import DAY
from rowwatch.spec import DNS_SPEC, AuditSpec

_LIVE, _DUE, _ARCHIVED, _LINKED = 1, 2, 4, 8


def expired_sets(
    live: DataFrame, archive: DataFrame, links: DataFrame, as_of: int, days: int, spec: AuditSpec = DNS_SPEC
) -> DataFrame:
    """``(id, newly_linked)`` of the live sets that are to move.

    A set moves when its last sighting (its first, if that is NULL) lies
    ``days`` or more before ``as_of``, or when the archive holds its id already,
    as after a move that was left half done.  ``newly_linked`` marks those that
    no link row names yet.  All three tables meet in one grouped aggregate of
    their ids, whose partial step collapses repeated links.
    """
    seen = F.coalesce(spec.last_seen_col, spec.first_seen_col)
    due = F.when(seen <= as_of - days * DAY, _LIVE | _DUE).otherwise(_LIVE)
    marks = union_all([
        live.select(F.col(spec.id_col).alias("id"), due.alias("marks")),
        archive.select(F.col(spec.id_col).alias("id"), F.lit(_ARCHIVED).alias("marks")),
        links.select(F.col(spec.link_target_col).alias("id"), F.lit(_LINKED).alias("marks")),
    ])
    return (
        marks.where("id IS NOT NULL").groupBy("id").agg(F.bit_or("marks").alias("marks"))
        .where(f"marks & {_LIVE} > 0 AND marks & {_DUE | _ARCHIVED} > 0")
        .select("id", F.expr(f"marks & {_LINKED} = 0").alias("newly_linked"))
    )


def judged_rows(live: DataFrame, moved: DataFrame, key: str) -> DataFrame:
    """``live`` with ``_leaves``: whether a row's ``key`` is in ``moved``.  Rows with a NULL key stay."""
    ids = moved.select(F.col("id").alias("_moved"))
    return live.join(ids, F.col(key) == F.col("_moved"), "left").withColumn("_leaves", F.col("_moved").isNotNull()).drop("_moved")


def held_twice(judged: DataFrame, archive: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids of leaving rows that the archive holds already."""
    return judged.where("_leaves").select(id_col).join(archive.select(id_col), id_col, "left_semi").distinct()


def moved_rows(judged: DataFrame, archive: DataFrame, twice: DataFrame, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """The live and the archive table after the leaving rows have changed sides.

    Rows move unchanged.  Where the archive holds a row's id already (``twice``),
    its own row stays and the live one goes.
    """
    known = twice.select(F.col(id_col).alias("_known"))
    leaving = judged.where("_leaves").drop("_leaves").join(known, F.col(id_col) == F.col("_known"), "left_anti")
    return judged.where("NOT _leaves").drop("_leaves"), archive.unionByName(leaving)


def linked_sets(links: DataFrame, moved: DataFrame, as_of: int, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """The link table with one new row for each moved set that had none.

    A new row's id is the largest link id plus the set's distance from the
    smallest new set id: unique, and the same when the job is repeated.
    """
    new = moved.where("newly_linked")
    largest = F.coalesce(links.select(F.max(spec.id_col)).scalar(), F.lit(0))
    smallest = new.select(F.min("id")).scalar()
    return links.unionByName(
        new.select(
            (largest + F.col("id") - smallest + 1).alias(spec.id_col), F.lit(as_of).cast("long").alias(spec.link_seen_col),
            F.col("id").alias(spec.parent_col), F.col("id").alias(spec.link_target_col),
        )
    )


def archived_children(moved: DataFrame, payload: DataFrame, signatures: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """``(id, payload_rows, signature_rows, newly_linked)`` of moved sets, from the archive after the move."""
    def per_set(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col(spec.parent_col).alias("id")).agg(F.count("*").alias(name))

    counted = moved.join(per_set(payload, "payload_rows"), "id", "left").join(per_set(signatures, "signature_rows"), "id", "left")
    return counted.na.fill(0, ["payload_rows", "signature_rows"]).select("id", "payload_rows", "signature_rows", "newly_linked")
