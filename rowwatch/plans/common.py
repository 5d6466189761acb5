"""Shared inputs of the query plans.

Every plan function takes ``(spark, source_dir, ...)``: ``source_dir`` holds
the database extract as one Parquet table per source table.  Time-dependent
plans take ``as_of`` (epoch seconds); its default is the audit instant of
the extract these jobs are run against, never the wall clock, so a plan
gives the same answer whenever it runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.operators.counts import table_row_counts
from rowwatch.operators.deltas import run_inserts, with_inserted
from rowwatch.operators.ledger import next_run_id, previous_counts
from rowwatch.sources.tables import SourceTables, read_parquet_table
from rowwatch.spec import DNS_SPEC, AuditSpec

# 2019-08-20 18:00 UTC: the instant the bundled extract was audited.
DEFAULT_AS_OF = 1566324000
DEFAULT_MONTH = "2019-07"

# What the rules count: the root pair alone, or with all child pairs.
ROOT_TABLES = (DNS_SPEC.root.live, DNS_SPEC.root.archive)
FAMILY_TABLES = DNS_SPEC.paired_tables


def tables_of(spark: SparkSession, source_dir: str, spec: AuditSpec = DNS_SPEC) -> SourceTables:
    return SourceTables.parquet(spark, source_dir, spec)


def ledger_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet_table(spark, source_dir, "row_count_ledger")


def rrset(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet_table(spark, source_dir, "rrset")


class RunInputs:
    """The counts and deltas of the run the next audit would record.

    Current counts come from the tables, previous counts from the ledger's
    newest run, and the run id is the next one; nothing is written.  ``counted``
    names the monitored tables a job needs; the others are then not read, and
    their inserted rows are NULL.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, spec: AuditSpec = DNS_SPEC, counted: Sequence[str] | None = None
    ):
        self.spec = spec
        self.tables = tables_of(spark, source_dir, spec)
        self.ledger = ledger_of(spark, source_dir)
        self.counts = table_row_counts(self.tables, counted)
        self.previous = previous_counts(self.counts, self.ledger)
        self.deltas = with_inserted(self.previous, spec)
        self.ins = run_inserts(self.deltas, spec)
        self._run_id: int | None = None
        self._ins_row = None

    @property
    def run_id(self) -> Column:
        """The next run id as a literal, read once from a one-row ledger aggregate."""
        if self._run_id is None:
            self._run_id = int(next_run_id(self.ledger).first()[0])
        return F.lit(self._run_id).cast("long")

    def inserted(self, table: str) -> Column:
        """``ins(table)`` of the next run as a scalar subquery (stays lazy)."""
        return self.ins.select(table).scalar()

    def inserted_rows(self, table: str) -> int | None:
        """``ins(table)`` of the next run as a number, from the one-row per-run frame."""
        if self._ins_row is None:
            self._ins_row = self.ins.first()
        value = None if self._ins_row is None else self._ins_row[table]
        return None if value is None else int(value)
