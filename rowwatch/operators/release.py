"""Telling apart the rows of one side that form a consistent copy and those that do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.operators.integrity import FAILING, classify, route
from rowwatch.spec import DNS_SPEC, AuditSpec

ORPHAN = "orphan"
SET_LEFT_OUT = "set_left_out"
MISFILED = "misfiled"
REPEATED = "repeated"


def judged_sets(root: DataFrame, payload: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """``(set_id, routed, problem)`` for every set; ``problem`` is NULL when its routed payload exists."""
    none = root.select(F.lit(None).cast("long").alias(spec.parent_col)).where("false")
    keys = payload.select(F.col(spec.parent_col).alias("set_id"), F.col("rr_table").alias("payload"))
    return classify(root, keys, none, spec=spec).select(
        F.col("id").alias("set_id"), route("rr_type", spec).alias("routed"),
        F.when(F.col("class").isin(list(FAILING)), F.col("class")).alias("problem"),
    )


def judged_root(root: DataFrame, sets: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """The set rows with their ``reason`` to be left out (NULL: none)."""
    problems = sets.where("problem IS NOT NULL").select(F.col("set_id").alias("_set"), F.col("problem").alias("reason"))
    return root.join(problems, F.col(spec.id_col) == F.col("_set"), "left").drop("_set")


def judged_children(rows: DataFrame, sets: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Payload or signature rows with their ``reason`` to be left out (NULL: none).

    The first that fits: the set is missing, the set is left out, and for
    payload a table other than the set's route or data that a smaller id holds
    already.  The smallest id of equal data is found by one grouped aggregate
    and joined by row id, so neither a hot set nor often repeated data meets in
    one task.
    """
    owner = sets.select(F.col("set_id").alias("_set"), "routed", "problem")
    judged = rows.join(owner, F.col(spec.parent_col) == F.col("_set"), "left")
    reason = F.when(F.col("_set").isNull(), ORPHAN).when(F.col("problem").isNotNull(), SET_LEFT_OUT)
    if "rr_table" in rows.columns:
        same = [spec.parent_col, "rr_table", "rdata"]
        filled = rows.where("rdata IS NOT NULL AND rr_table IS NOT NULL").where(F.col(spec.parent_col).isNotNull())
        first = filled.groupBy(*same).agg(F.min(spec.id_col).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
        copied = filled.select(*same, spec.id_col).join(first, same).where(F.col(spec.id_col) > F.col("_first"))
        judged = judged.join(copied.select(F.col(spec.id_col).alias("_copy")), F.col(spec.id_col) == F.col("_copy"), "left")
        reason = reason.when(~F.col("rr_table").eqNullSafe(F.col("routed")), MISFILED).when(F.col("_copy").isNotNull(), REPEATED)
    return judged.select(*rows.columns, reason.alias("reason"))
