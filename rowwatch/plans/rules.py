"""The per-run rules, each runnable on its own against a source extract.

``ins(t)`` is table ``t``'s inserted rows in the run the next audit would
record: current counts against the ledger's newest run (see
:class:`rowwatch.plans.common.RunInputs`).  Nothing here writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowwatch.operators import rules as R
from rowwatch.operators.deltas import run_inserts
from rowwatch.operators.ledger import delta_history
from rowwatch.plans.common import DEFAULT_AS_OF, FAMILY_TABLES, ROOT_TABLES, RunInputs, ledger_of
from rowwatch.plans.ledger import DELTAS_SQL, LEDGER_DELTA_HISTORY_SQL
from rowwatch.sources.tables import read_parquet_table
from rowwatch.spec import DNS_SPEC


def dropped_rows_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag monitored tables whose inserted-row count is negative."""
    return R.rows_dropped(RunInputs(spark, source_dir, counted=DNS_SPEC.drop_checked).ins)


def root_has_children_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """When live sets arrived, at least one child table must also have grown."""
    return R.root_has_children(RunInputs(spark, source_dir, counted=FAMILY_TABLES).ins)


def idle_root_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """When no live sets arrived, no child table may have changed."""
    return R.idle_root(RunInputs(spark, source_dir, counted=FAMILY_TABLES).ins)


def child_without_root_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fail a child table that grew while the live set table did not."""
    return R.child_has_root(RunInputs(spark, source_dir, counted=FAMILY_TABLES).ins)


def stats_stall_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warn when live sets grew but a statistics table received no rows."""
    return R.stats_stalled(RunInputs(spark, source_dir, counted=(*ROOT_TABLES, *DNS_SPEC.stats)).ins)


def link_without_root_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fail when the link table grew while the live set table did not."""
    return R.link_has_root(RunInputs(spark, source_dir, counted=(*ROOT_TABLES, DNS_SPEC.link)).ins)


def integrity_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide whether referential integrity may be checked this run."""
    return R.integrity_gate(RunInputs(spark, source_dir, counted=ROOT_TABLES).ins)


def freshness_check(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Warn when no live set was re-observed on the audit day."""
    run = RunInputs(spark, source_dir, counted=FAMILY_TABLES)
    return R.freshness(run.tables.monitored("rrset"), as_of, run.run_id, R.idle_root(run.ins))


def archive_lifetime_check(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Warn when archived sets last seen this month include some never re-observed."""
    run = RunInputs(spark, source_dir, counted=FAMILY_TABLES)
    return R.archive_lifetime(run.tables.monitored("exp_rrset"), as_of, run.run_id, R.idle_root(run.ins))


def link_populated_check(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, match_year: bool = False
) -> DataFrame:
    """Fail when no link row of the current month of year has its archived-set id set."""
    run = RunInputs(spark, source_dir, counted=())
    return R.link_populated(run.tables.monitored("rrset_exp_rel"), as_of, run.run_id, match_year)


def table_verdicts(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """One overall verdict per live/archive pair and for the link table."""
    run = RunInputs(spark, source_dir)
    findings = R.count_rules(run.ins).unionByName(
        R.link_populated(run.tables.monitored("rrset_exp_rel"), as_of, run.run_id)
    )
    return R.table_verdicts(findings)


def rule_findings_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the count-based rules over every run of the ledger history."""
    ins = run_inserts(delta_history(ledger_of(spark, source_dir)))
    return R.count_rules(ins)


# ---- the same results in SQL -------------------------------------------------------------

_CHILDREN = DNS_SPEC.children
_WARN = ", ".join(f"'{t}'" for t in DNS_SPEC.warn_on_drop)
_DROP = ", ".join(f"'{t}'" for t in DNS_SPEC.drop_checked)


def _wide(deltas_sql: str) -> str:
    cols = ", ".join(
        f"max(inserted_rows) FILTER (WHERE table_name = '{t}') AS \"{t}\"" for t in DNS_SPEC.monitored
    )
    return f"SELECT run_id, {cols} FROM ({deltas_sql}) GROUP BY run_id"


def _count_rules_sql(deltas_sql: str) -> str:
    grew = " + ".join(f"(CASE WHEN \"{c}\" > 0 THEN 1 ELSE 0 END)" for c in _CHILDREN)
    changed = " + ".join(f"(CASE WHEN \"{c}\" != 0 THEN 1 ELSE 0 END)" for c in _CHILDREN)
    child_rows = " UNION ALL ".join(f"SELECT run_id, '{c}' AS t, \"{c}\" AS obs, rrset FROM w" for c in _CHILDREN)
    stat_rows = " UNION ALL ".join(f"SELECT run_id, '{s}' AS t, \"{s}\" AS obs, rrset FROM w" for s in DNS_SPEC.stats)
    return f"""
WITH d AS ({deltas_sql}), w AS ({_wide(deltas_sql)})
SELECT run_id, 'rows_dropped' AS rule, table_name,
       CASE WHEN inserted_rows >= 0 THEN 'PASS' WHEN table_name IN ({_WARN}) THEN 'WARN' ELSE 'FAIL' END AS status,
       inserted_rows AS observed
FROM d WHERE table_name IN ({_DROP})
UNION ALL
SELECT run_id, 'root_has_children', 'rrset',
       CASE WHEN rrset > 0 THEN (CASE WHEN {grew} >= 1 THEN 'PASS' ELSE 'FAIL' END) ELSE 'SKIP' END, {grew}
FROM w
UNION ALL
SELECT run_id, 'idle_root', 'rrset',
       CASE WHEN rrset = 0 THEN (CASE WHEN {changed} = 0 THEN 'PASS' ELSE 'FAIL' END) ELSE 'SKIP' END, {changed}
FROM w
UNION ALL
SELECT run_id, 'child_has_root', t, CASE WHEN obs > 0 AND rrset <= 0 THEN 'FAIL' ELSE 'PASS' END, obs
FROM ({child_rows})
UNION ALL
SELECT run_id, 'stats_stalled', t, CASE WHEN rrset > 0 AND obs = 0 THEN 'WARN' ELSE 'PASS' END, obs
FROM ({stat_rows})
UNION ALL
SELECT run_id, 'link_has_root', 'rrset_exp_rel',
       CASE WHEN rrset_exp_rel > 0 AND rrset <= 0 THEN 'FAIL' ELSE 'PASS' END, rrset_exp_rel
FROM w
"""


# Findings of the count rules for the next run (without the free-text detail).
COUNT_RULES_SQL = _count_rules_sql(DELTAS_SQL)

RULE_FINDINGS_HISTORY_SQL = _count_rules_sql(
    f"SELECT * FROM ({LEDGER_DELTA_HISTORY_SQL})"
)


def _rule_sql(rule: str) -> str:
    return f"SELECT * FROM ({COUNT_RULES_SQL}) WHERE rule = '{rule}'"


DROPPED_ROWS_CHECK_SQL = _rule_sql("rows_dropped")
ROOT_HAS_CHILDREN_CHECK_SQL = _rule_sql("root_has_children")
IDLE_ROOT_CHECK_SQL = _rule_sql("idle_root")
CHILD_WITHOUT_ROOT_CHECK_SQL = _rule_sql("child_has_root")
STATS_STALL_CHECK_SQL = _rule_sql("stats_stalled")
LINK_WITHOUT_ROOT_CHECK_SQL = _rule_sql("link_has_root")

INTEGRITY_GATE_SQL = f"""
WITH w AS ({_wide(DELTAS_SQL)})
SELECT run_id, 'integrity_gate' AS rule, 'rrset' AS table_name,
       CASE WHEN rrset >= 0 AND exp_rrset >= 0 THEN 'PASS' ELSE 'SKIP' END AS status,
       least(rrset, exp_rrset) AS observed
FROM w
"""

_AS_OF_DAY = "CAST(make_timestamp(CAST({as_of} AS BIGINT) * 1000000) AS DATE)".format(as_of=DEFAULT_AS_OF)

FRESHNESS_CHECK_SQL = f"""
WITH idle AS (SELECT run_id, status FROM ({IDLE_ROOT_CHECK_SQL})),
     n AS (SELECT count(*) AS n FROM rrset
           WHERE CAST(make_timestamp(last_seen * 1000000) AS DATE) = {_AS_OF_DAY}
             AND first_seen != last_seen)
SELECT idle.run_id, 'freshness' AS rule, 'rrset' AS table_name,
       CASE WHEN idle.status = 'FAIL' THEN 'SKIP' WHEN n = 0 THEN 'WARN' ELSE 'PASS' END AS status,
       CASE WHEN idle.status = 'FAIL' THEN NULL ELSE n END AS observed
FROM idle, n
"""

ARCHIVE_LIFETIME_CHECK_SQL = f"""
WITH idle AS (SELECT run_id, status FROM ({IDLE_ROOT_CHECK_SQL})),
     n AS (SELECT count(*) FILTER (WHERE first_seen = last_seen OR first_seen IS NULL) AS n FROM exp_rrset
           WHERE date_trunc('month', make_timestamp(last_seen * 1000000))
               = date_trunc('month', make_timestamp(CAST({DEFAULT_AS_OF} AS BIGINT) * 1000000)))
SELECT idle.run_id, 'archive_lifetime' AS rule, 'exp_rrset' AS table_name,
       CASE WHEN idle.status = 'FAIL' THEN 'SKIP' WHEN n > 0 THEN 'WARN' ELSE 'PASS' END AS status,
       CASE WHEN idle.status = 'FAIL' THEN NULL ELSE n END AS observed
FROM idle, n
"""

LINK_POPULATED_CHECK_SQL = f"""
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM row_count_ledger) AS run_id,
       'link_populated' AS rule, 'rrset_exp_rel' AS table_name,
       CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END AS status, count(*) AS observed
FROM rrset_exp_rel
WHERE exp_set_id IS NOT NULL
  AND month(make_timestamp(seen * 1000000)) = month(make_timestamp(CAST({DEFAULT_AS_OF} AS BIGINT) * 1000000))
"""


def _verdicts_sql(findings_sql: str) -> str:
    child_map = " ".join(
        f"WHEN rule = 'rows_dropped' AND table_name IN ('{c}', 'exp_{c}') THEN '{c}'" for c in _CHILDREN
    )
    return f"""
WITH f AS ({findings_sql}),
     m AS (SELECT run_id, status, CASE
             WHEN rule = 'rows_dropped' AND table_name = 'rrset' THEN 'rrset'
             {child_map}
             WHEN rule = 'rows_dropped' AND table_name = 'rrset_exp_rel' THEN 'rrset_exp_rel'
             WHEN rule IN ('root_has_children', 'idle_root') THEN 'rrset'
             WHEN rule = 'child_has_root' THEN table_name
             WHEN rule IN ('link_populated', 'link_has_root') THEN 'rrset_exp_rel' END AS v
           FROM f)
SELECT run_id, 'verdict' AS rule, v AS table_name,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       count(*) FILTER (WHERE status = 'FAIL') AS observed
FROM m WHERE v IS NOT NULL GROUP BY run_id, v
"""


TABLE_VERDICTS_SQL = _verdicts_sql(
    f"SELECT run_id, rule, table_name, status, observed FROM ({COUNT_RULES_SQL}) "
    f"UNION ALL SELECT run_id, rule, table_name, status, observed FROM ({LINK_POPULATED_CHECK_SQL})"
)



def findings_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each count-based rule failed or warned over the whole ledger history."""
    return R.findings_trend(rule_findings_history(spark, source_dir))


FINDINGS_TREND_SQL = f"""
SELECT rule, table_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FAIL') AS fails,
       count(*) FILTER (WHERE status = 'WARN') AS warns,
       (count(*) FILTER (WHERE status = 'FAIL'))::DOUBLE / count(*) AS fail_share,
       (count(*) FILTER (WHERE status = 'WARN'))::DOUBLE / count(*) AS warn_share
FROM ({RULE_FINDINGS_HISTORY_SQL}) GROUP BY rule, table_name
"""


def stats_coverage_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crawler run and zone, which of the four statistics tables received a row."""
    return R.stats_coverage(read_parquet_table(spark, source_dir, "crawl_stats"))


STATS_COVERAGE_BY_ZONE_SQL = """
SELECT run_id, zone_id,
       bool_or(stat_table = 'zone_stats') AS zone_stats,
       bool_or(stat_table = 'key_stats') AS key_stats,
       bool_or(stat_table = 'nameserver_stats') AS nameserver_stats,
       bool_or(stat_table = 'tlsa_stats') AS tlsa_stats,
       4 - (CAST(bool_or(stat_table = 'zone_stats') AS INT) + CAST(bool_or(stat_table = 'key_stats') AS INT)
          + CAST(bool_or(stat_table = 'nameserver_stats') AS INT) + CAST(bool_or(stat_table = 'tlsa_stats') AS INT))
         AS missing
FROM crawl_stats GROUP BY run_id, zone_id
"""
