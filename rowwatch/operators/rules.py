"""Audit rules.  Each returns findings ``(run_id, rule, table_name, status, observed, detail)``.

Count-based rules read ``ins(t)``, table ``t``'s inserted rows in a run, from
the one-row-per-run frame of :func:`rowwatch.operators.deltas.run_inserts`;
they are narrow projections of it, so the same code judges one new run or a
whole ledger history.  Scan-based rules (freshness, archive lifetime, link
population) read one global aggregate of a table with its period filter
pushed to the scan, and attach the run id they are told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowwatch.functions.status import FAIL, PASS, SKIP, WARN, finding, text, union_all
from rowwatch.functions.time import (
    date_of,
    day_bounds,
    in_range,
    month_bounds,
    utc_date,
)
from rowwatch.spec import DNS_SPEC, AuditSpec

ROWS_DROPPED = "rows_dropped"
ROOT_HAS_CHILDREN = "root_has_children"
IDLE_ROOT = "idle_root"
CHILD_HAS_ROOT = "child_has_root"
FRESHNESS = "freshness"
ARCHIVE_LIFETIME = "archive_lifetime"
STATS_STALLED = "stats_stalled"
LINK_POPULATED = "link_populated"
LINK_HAS_ROOT = "link_has_root"
INTEGRITY_GATE = "integrity_gate"
VERDICT = "verdict"


def _explode_tables(ins: DataFrame, names: tuple[str, ...], root: str) -> DataFrame:
    """``(run_id, _root, _t, _obs)``: one row per run and table in ``names``.

    The array of per-table structs is one SQL expression, so building it
    costs one call into the JVM however many tables there are.
    """
    pairs = ", ".join(f"struct('{n}' AS _t, CAST(`{n}` AS BIGINT) AS _obs)" for n in names)
    return ins.select(
        "run_id", F.col(root).cast("long").alias("_root"), F.expr(f"inline(array({pairs}))")
    )


def rows_dropped(ins: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Flag a negative ``ins(t)``: WARN for the root archive and statistics tables, FAIL elsewhere."""
    t = _explode_tables(ins, spec.drop_checked, spec.root.live)
    obs = F.col("_obs")
    status = (
        F.when(obs.isNull(), F.lit(SKIP))
        .when(obs >= 0, F.lit(PASS))
        .when(F.col("_t").isin(list(spec.warn_on_drop)), F.lit(WARN))
        .otherwise(F.lit(FAIL))
    )
    return t.select(
        *finding(F.col("run_id"), ROWS_DROPPED, F.col("_t"), status, obs,
                 text("inserted rows since the previous run: ", obs))
    )


def _children_where(spec: AuditSpec, cond: str) -> Column:
    """How many live child tables satisfy ``cond`` (SQL with ``{c}`` for the column)."""
    return F.expr(" + ".join(f"(CASE WHEN {cond.format(c=f'`{c}`')} THEN 1 ELSE 0 END)" for c in spec.children))


def root_has_children(ins: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """When the root grew, at least one live child table must have grown too."""
    root = F.col(spec.root.live)
    grew = _children_where(spec, "{c} > 0")
    status = F.when(root > 0, F.when(grew >= 1, F.lit(PASS)).otherwise(F.lit(FAIL))).otherwise(
        F.lit(SKIP)
    )
    return ins.select(
        *finding(F.col("run_id"), ROOT_HAS_CHILDREN, spec.root.live, status, grew,
                 text("root inserted ", root, "; child tables that grew: ", grew))
    )


def idle_root(ins: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """When the root did not change, no live child table may change either."""
    root = F.col(spec.root.live)
    changed = _children_where(spec, "{c} != 0")
    status = F.when(root == 0, F.when(changed == 0, F.lit(PASS)).otherwise(F.lit(FAIL))).otherwise(
        F.lit(SKIP)
    )
    return ins.select(
        *finding(F.col("run_id"), IDLE_ROOT, spec.root.live, status, changed,
                 text("root inserted ", root, "; child tables that changed: ", changed))
    )


def child_has_root(ins: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Fail a live child table that grew while the root did not."""
    t = _explode_tables(ins, spec.children, spec.root.live)
    status = F.when((F.col("_obs") > 0) & (F.col("_root") <= 0), F.lit(FAIL)).otherwise(F.lit(PASS))
    return t.select(
        *finding(F.col("run_id"), CHILD_HAS_ROOT, F.col("_t"), status, F.col("_obs"),
                 text("child inserted ", F.col("_obs"), "; root inserted ", F.col("_root")))
    )


def stats_stalled(ins: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Warn when the root grew but a statistics table received no rows."""
    t = _explode_tables(ins, spec.stats, spec.root.live)
    status = F.when((F.col("_root") > 0) & (F.col("_obs") == 0), F.lit(WARN)).otherwise(F.lit(PASS))
    return t.select(
        *finding(F.col("run_id"), STATS_STALLED, F.col("_t"), status, F.col("_obs"),
                 text("statistics rows inserted ", F.col("_obs"), "; root inserted ", F.col("_root")))
    )


def link_has_root(ins: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Fail when the link table grew while the root did not."""
    root, link = F.col(spec.root.live), F.col(spec.link)
    status = F.when((link > 0) & (root <= 0), F.lit(FAIL)).otherwise(F.lit(PASS))
    return ins.select(
        *finding(F.col("run_id"), LINK_HAS_ROOT, spec.link, status, link,
                 text("link inserted ", link, "; root inserted ", root))
    )


def integrity_gate(ins: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Open (PASS) when neither root table lost rows; closed (SKIP) otherwise."""
    live, arch = F.col(spec.root.live), F.col(spec.root.archive)
    status = F.when((live >= 0) & (arch >= 0), F.lit(PASS)).otherwise(F.lit(SKIP))
    return ins.select(
        *finding(F.col("run_id"), INTEGRITY_GATE, spec.root.live, status, F.least(live, arch),
                 text("root inserted ", live, "; root archive inserted ", arch))
    )


def count_rules(ins: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """All rules that need nothing but the inserted-row counts."""
    return union_all(
        [
            rows_dropped(ins, spec),
            root_has_children(ins, spec),
            idle_root(ins, spec),
            child_has_root(ins, spec),
            stats_stalled(ins, spec),
            link_has_root(ins, spec),
        ]
    )


# ---- rules that scan a table ----------------------------------------------------


def _gated_by_idle_root(agg: DataFrame, idle: DataFrame, run_id: Column) -> DataFrame:
    """``agg`` with the idle-root status of its run, read as a scalar subquery (no join)."""
    status = idle.where(F.col("run_id") == run_id).select(F.max("status")).scalar()
    return agg.select("*", status.alias("_idle"))


def freshness(
    root: DataFrame, as_of: int, run_id: Column, idle: DataFrame, spec: AuditSpec = DNS_SPEC
) -> DataFrame:
    """Warn when no root row was re-observed on the UTC day of ``as_of``.

    Skipped when the idle-root rule failed for the run.
    """
    lo, hi = day_bounds(date_of(as_of))
    first, last = F.col(spec.first_seen_col), F.col(spec.last_seen_col)
    agg = root.where(in_range(last, lo, hi)).agg(F.count_if(first != last).alias("_n")).select(
        run_id.alias("run_id"), "_n"
    )
    g = _gated_by_idle_root(agg, idle, run_id)
    skip = F.coalesce(F.col("_idle") == F.lit(FAIL), F.lit(False))
    n = F.when(skip, F.lit(None)).otherwise(F.col("_n"))
    status = (
        F.when(skip, F.lit(SKIP)).when(F.col("_n") == 0, F.lit(WARN)).otherwise(F.lit(PASS))
    )
    return g.select(
        *finding(F.col("run_id"), FRESHNESS, spec.root.live, status, n,
                 text(f"rows re-observed on {date_of(as_of).isoformat()}: ", n))
    )


def archive_lifetime(
    archive: DataFrame, as_of: int, run_id: Column, idle: DataFrame, spec: AuditSpec = DNS_SPEC
) -> DataFrame:
    """Warn when archived rows last seen this month include some never re-observed.

    Counts rows with equal first and last sighting, or no first sighting.
    Skipped when the idle-root rule failed for the run.
    """
    lo, hi = month_bounds(date_of(as_of))
    first, last = F.col(spec.first_seen_col), F.col(spec.last_seen_col)
    agg = archive.where(in_range(last, lo, hi)).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if((first == last) | first.isNull()).alias("_n"),
    ).select(run_id.alias("run_id"), "_total", "_n")
    g = _gated_by_idle_root(agg, idle, run_id)
    skip = F.coalesce(F.col("_idle") == F.lit(FAIL), F.lit(False))
    n = F.when(skip, F.lit(None)).otherwise(F.col("_n"))
    status = F.when(skip, F.lit(SKIP)).when(F.col("_n") > 0, F.lit(WARN)).otherwise(F.lit(PASS))
    return g.select(
        *finding(F.col("run_id"), ARCHIVE_LIFETIME, spec.root.archive, status, n,
                 text("archived rows last seen this month: ", F.col("_total"),
                      "; never re-observed: ", F.col("_n")))
    )


def link_populated(
    link: DataFrame, as_of: int, run_id: Column, match_year: bool = False, spec: AuditSpec = DNS_SPEC
) -> DataFrame:
    """Fail when no link row of the month of ``as_of`` has its archived-set id set.

    By default the month matches in any year, as the per-run audit does;
    ``match_year=True`` also requires the year of ``as_of``.
    """
    day = date_of(as_of)
    seen, target = F.col(spec.link_seen_col), F.col(spec.link_target_col)
    rows = link.where(target.isNotNull())
    if match_year:
        lo, hi = month_bounds(day)
        rows = rows.where(in_range(seen, lo, hi))
    else:
        rows = rows.where(F.month(utc_date(seen)) == F.lit(day.month))
    agg = rows.agg(F.count(F.lit(1)).alias("_n")).select(run_id.alias("run_id"), "_n")
    n = F.col("_n")
    status = F.when(n == 0, F.lit(FAIL)).otherwise(F.lit(PASS))
    scope = f"{day.year}-{day.month:02d}" if match_year else f"month {day.month} of any year"
    return agg.select(
        *finding(F.col("run_id"), LINK_POPULATED, spec.link, status, n,
                 text(f"link rows with an archived set, {scope}: ", n))
    )


# ---- verdicts --------------------------------------------------------------------


def table_verdicts(findings: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """One verdict per pair (under its live name) and one for the link table.

    ``observed`` is the number of FAIL findings among: for the root, rows
    dropped on it, root-has-children and idle-root; for a child, rows dropped
    on it or its archive and child-has-root; for the link, rows dropped,
    link-populated and link-has-root.  WARN never counts.
    """
    rule, table = F.col("rule"), F.col("table_name")
    child_tables = list(spec.children) + [spec.archive_of[c] for c in spec.children]
    live_of = F.create_map(*[x for a, l in spec.live_of.items() for x in (F.lit(a), F.lit(l))])
    target = (
        F.when((rule == ROWS_DROPPED) & (table == spec.root.live), table)
        .when((rule == ROWS_DROPPED) & table.isin(child_tables), F.coalesce(live_of[table], table))
        .when((rule == ROWS_DROPPED) & (table == spec.link), table)
        .when(rule.isin(ROOT_HAS_CHILDREN, IDLE_ROOT), F.lit(spec.root.live))
        .when(rule == CHILD_HAS_ROOT, table)
        .when(rule.isin(LINK_POPULATED, LINK_HAS_ROOT), F.lit(spec.link))
    )
    fails = (
        findings.select("run_id", target.alias("_v"), "status")
        .where(F.col("_v").isNotNull())
        .groupBy("run_id", "_v")
        .agg(F.count_if(F.col("status") == F.lit(FAIL)).alias("_fails"))
    )
    n = F.col("_fails")
    status = F.when(n > 0, F.lit(FAIL)).otherwise(F.lit(PASS))
    return fails.select(
        *finding(F.col("run_id"), VERDICT, F.col("_v"), status, n, text("failed checks: ", n))
    )


def findings_trend(findings: DataFrame) -> DataFrame:
    """Per rule and table over many runs: runs judged, FAIL and WARN counts and shares.

    SKIP findings are counted as runs but neither failed nor warned.
    """
    status = F.col("status")
    agg = findings.groupBy("rule", "table_name").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(status == F.lit(FAIL)).cast("long").alias("fails"),
        F.count_if(status == F.lit(WARN)).cast("long").alias("warns"),
    )
    return agg.select(
        "rule", "table_name", "runs", "fails", "warns",
        (F.col("fails") / F.col("runs")).alias("fail_share"),
        (F.col("warns") / F.col("runs")).alias("warn_share"),
    )


def stats_coverage(stats_rows: DataFrame, spec: AuditSpec = DNS_SPEC, table_col: str = "stat_table") -> DataFrame:
    """Per crawler run and zone seen in the statistics rows: which statistics tables got a row.

    ``(run_id, zone_id, <one boolean per statistics table>, missing)``, with
    ``missing`` the number of statistics tables without a row.  Only pairs
    that occur are reported (no run-by-zone grid); one grouped aggregate
    whose partial step combines a busy zone before the shuffle.
    """
    got = [F.bool_or(F.col(table_col) == F.lit(t)).alias(t) for t in spec.stats]
    missing = sum((F.when(F.col(t), 0).otherwise(1) for t in spec.stats), F.lit(0))
    return (
        stats_rows.groupBy("run_id", spec.zone_col)
        .agg(*got)
        .select(F.col("run_id").cast("long"), F.col(spec.zone_col).cast("long").alias("zone_id"),
                *spec.stats, missing.cast("long").alias("missing"))
    )
