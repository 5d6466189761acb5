"""Rows inserted since the previous run.

For an archive table, ``inserted = current - previous``.  For its live table,
``inserted = current - previous + inserted(archive)``: a row that left the
live table by moving to the archive was not lost, so archiving alone leaves
the live value unchanged.  Every other table gets the plain difference.
Values may be negative; the rules decide what that means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowwatch.spec import DNS_SPEC, AuditSpec


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def with_inserted(counts: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Add ``inserted_rows`` to ``(run_id, table_name, current_rows, previous_rows)``.

    The live table of a pair sums the differences of both members of its
    pair within the run, which is a window over at most two rows.  The
    pair key is one SQL map expression, so building the plan makes a single
    call into the JVM however many pairs the family has.
    """
    pairs = ", ".join(f"'{a}', '{l}'" for a, l in spec.live_of.items())
    lives = _sql_list(p.live for p in spec.pairs)
    keyed = counts.select(
        F.col("run_id").cast("long").alias("run_id"),
        "table_name",
        F.col("current_rows").cast("long").alias("current_rows"),
        F.col("previous_rows").cast("long").alias("previous_rows"),
        F.expr(f"coalesce(map({pairs})[table_name], table_name)").alias("_pair"),
    )
    w = Window.partitionBy("run_id", "_pair")
    diff = F.col("current_rows") - F.col("previous_rows")
    return keyed.select(
        "run_id", "table_name", "current_rows", "previous_rows",
        F.when(F.expr(f"table_name IN ({lives})"), F.sum(diff).over(w)).otherwise(diff).alias("inserted_rows"),
    )


def paired_deltas(counts: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Deltas of the live/archive pairs (archiving credited to the live table)."""
    return with_inserted(counts, spec).where(F.col("table_name").isin(list(spec.paired_tables)))


def simple_deltas(counts: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Deltas of the link, run, statistics and zone tables."""
    return with_inserted(counts, spec).where(F.col("table_name").isin(list(spec.simple_tables)))


def run_inserts(deltas: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """One row per run with each monitored table's ``inserted_rows`` as a column.

    Rules read ``ins(table)`` from this row, so all count-based rules of a run
    (or of every run in a history) are projections of one small aggregate.
    """
    return deltas.groupBy("run_id").agg(
        *[F.expr(f"max(CASE WHEN table_name = '{n}' THEN inserted_rows END) AS `{n}`") for n in spec.monitored]
    )

