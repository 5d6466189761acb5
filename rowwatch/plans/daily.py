"""The per-run audit job.

1. Read the monitored tables with their declared schemas.
2. Create the ledger if it is absent, count every monitored table and
   append the counts as one run, before any rule runs.  A retry of a run
   at the same instant counts again under its run id; readers see the newest counts.
3. Derive the run's inserted rows from the ledger's own rows for this run
   and the one before it, so the rules never see a recount, and write them
   as the run's delta report.
4. Evaluate every rule and the integrity checks, and write the findings as
   the run's findings report.  Failures are findings; they never stop the
   job.

The job's Spark work is five actions: one tiny ledger aggregate, the
counting write, the delta write, reading the run's one-row gate back, and
the findings write, in which the two integrity classifications are one
shuffle each.  Only those two one-row results ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.functions.status import SKIP, finding, union_all
from rowwatch.operators import integrity as I
from rowwatch.operators import rules as R
from rowwatch.operators.counts import table_row_counts
from rowwatch.operators.deltas import run_inserts
from rowwatch.operators.ledger import append_snapshot, delta_history, ensure_ledger, read_ledger
from rowwatch.plans.common import DEFAULT_AS_OF, ledger_of, tables_of
from rowwatch.session import lake_for
from rowwatch.sources.reports import attempt_folder, write_report
from rowwatch.sources.schemas import DELTAS_SCHEMA, FINDINGS_SCHEMA
from rowwatch.sources.tables import SourceTables


def run_daily_audit(
    spark: SparkSession,
    tables: SourceTables,
    lake: str,
    as_of: int,
    scope: str = "all",
    seed_ledger: DataFrame | None = None,
    match_year: bool = False,
) -> DataFrame:
    """Run the per-run audit against ``tables``, keeping its state under ``lake``.

    ``lake/ledger`` is the row-count ledger (created from ``seed_ledger`` on
    first use); ``lake/reports/run_id=N/attempt=.../{deltas,findings}`` are
    the run's reports, one folder per attempt.  Returns the findings as read
    back from the report.
    """
    spec = tables.spec
    if scope not in ("all", "recent"):
        raise ValueError(f"unknown scope {scope!r}")
    ledger_path = f"{lake}/ledger"
    ensure_ledger(spark, ledger_path, seed_ledger)
    run_id, previous = append_snapshot(spark, ledger_path, table_row_counts(tables), as_of, spec)
    report = attempt_folder(f"{lake}/reports/run_id={run_id}")
    run = F.lit(run_id).cast("long")

    if previous is None:
        first = spark.range(1).select(
            *finding(run, "first_run", "ledger", F.lit(SKIP), F.lit(0),
                     F.lit("no earlier run in the ledger; the snapshot was recorded"))
        )
        return write_report(spark, {"findings": first}, report)["findings"]

    pair = read_ledger(spark, ledger_path).where(F.col("run_id").isin(previous, run_id))
    deltas = delta_history(pair, spec).where(F.col("run_id") == run)
    deltas = write_report(spark, {"deltas": deltas.select(*DELTAS_SCHEMA.names)}, report)["deltas"]

    ins = run_inserts(deltas, spec)
    # The gate is read from the tiny written deltas: when it is closed, the
    # integrity inputs are emptied before planning and nothing is scanned.
    got = ins.first()
    gate_open = all(got[t] is not None and got[t] >= 0 for t in (spec.root.live, spec.root.archive))
    idle = R.idle_root(ins, spec)
    gate = R.integrity_gate(ins, spec)
    counted = R.count_rules(ins, spec)
    linked = R.link_populated(tables.monitored(spec.link), as_of, run, match_year, spec)
    findings = union_all(
        [
            counted,
            R.freshness(tables.monitored(spec.root.live), as_of, run, idle, spec),
            R.archive_lifetime(tables.monitored(spec.root.archive), as_of, run, idle, spec),
            linked,
            gate,
            *_integrity(tables, got, run, gate, scope, gate_open),
            R.table_verdicts(counted.unionByName(linked), spec),
        ]
    )
    return write_report(spark, {"findings": findings.select(*FINDINGS_SCHEMA.names)}, report)["findings"]


def _integrity(
    tables: SourceTables, ins_row, run, gate: DataFrame, scope: str, gate_open: bool
) -> list[DataFrame]:
    """Live and archive classification findings, the archive side with its link finding.

    A closed gate turns every finding into SKIP, and its inputs are emptied
    so the optimizer drops their scans.  The 'recent' range comes from the
    run's inserted rows and each root's largest id as numbers, so it reaches
    the scan of every input as a pushed range filter.
    """
    spec = tables.spec
    out = []
    for archive, prefix in ((False, "live"), (True, "archive")):
        side = dict(tables.side(archive))
        name = spec.root.archive if archive else spec.root.live
        links = tables.monitored(spec.link) if archive else None
        if not gate_open:
            side = {k: v.where(F.lit(False)) for k, v in side.items()}
            links = None if links is None else links.where(F.lit(False))
        bounds = None
        if scope == "recent" and gate_open:
            bounds = I.recent_range(side["root"], ins_row[name], spec.id_col)
        classified = I.classify(side["root"], side["payload"], side["signatures"], links, bounds, spec)
        out.append(I.class_findings(I.class_counts(classified), run, gate, prefix, name, with_link=archive))
    return out


def daily_audit(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The per-run audit of a source extract, with integrity scope ``'all'``.

    The ledger and reports live in the written-table folder that belongs to
    the source; on first use the ledger is created from the extract's own
    ledger table.
    """
    return run_daily_audit(
        spark,
        tables_of(spark, source_dir),
        lake_for(spark, source_dir),
        as_of,
        scope="all",
        seed_ledger=ledger_of(spark, source_dir),
    )


# ---- the same results in SQL -------------------------------------------------------------


def _daily_audit_sql() -> str:
    from rowwatch.plans.integrity import (
        ARCHIVE_INTEGRITY_CHECK_SQL,
        ARCHIVE_LINK_CHECK_SQL,
        LIVE_INTEGRITY_CHECK_SQL,
    )
    from rowwatch.plans.rules import (
        ARCHIVE_LIFETIME_CHECK_SQL,
        COUNT_RULES_SQL,
        FRESHNESS_CHECK_SQL,
        INTEGRITY_GATE_SQL,
        LINK_POPULATED_CHECK_SQL,
        TABLE_VERDICTS_SQL,
    )

    parts = [
        COUNT_RULES_SQL, FRESHNESS_CHECK_SQL, ARCHIVE_LIFETIME_CHECK_SQL, LINK_POPULATED_CHECK_SQL,
        INTEGRITY_GATE_SQL, LIVE_INTEGRITY_CHECK_SQL, ARCHIVE_INTEGRITY_CHECK_SQL,
        ARCHIVE_LINK_CHECK_SQL, TABLE_VERDICTS_SQL,
    ]
    return " UNION ALL ".join(
        f"SELECT run_id, rule, table_name, status, observed FROM ({p})" for p in parts
    )


# Every finding of the run after the ledger's newest (without the free-text detail).
DAILY_AUDIT_SQL = _daily_audit_sql()
