"""Counting the monitored tables and reading the row-count ledger.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the source
tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.operators import ledger as led
from rowwatch.operators.counts import max_ids, table_row_counts as count_tables
from rowwatch.operators.deltas import paired_deltas as paired, simple_deltas as simple
from rowwatch.plans.common import DEFAULT_AS_OF, RunInputs, ledger_of, tables_of
from rowwatch.session import lake_for
from rowwatch.sources.tables import read_parquet_table
from rowwatch.spec import DNS_SPEC


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each of the 19 monitored tables (0 for an empty one)."""
    return count_tables(tables_of(spark, source_dir))


MONITORED_COUNTS_SQL = """
SELECT 'rrset' AS table_name, (SELECT count(*) FROM rrset) AS row_count
UNION ALL SELECT 'exp_rrset', (SELECT count(*) FROM exp_rrset)
UNION ALL SELECT 'rrsig', (SELECT count(*) FROM rrsig)
UNION ALL SELECT 'exp_rrsig', (SELECT count(*) FROM exp_rrsig)
UNION ALL SELECT 'rr', (SELECT count(*) FROM rr_data WHERE rr_table = 'rr')
UNION ALL SELECT 'exp_rr', (SELECT count(*) FROM exp_rr_data WHERE rr_table = 'rr')
UNION ALL SELECT 'dnskey', (SELECT count(*) FROM rr_data WHERE rr_table = 'dnskey')
UNION ALL SELECT 'exp_dnskey', (SELECT count(*) FROM exp_rr_data WHERE rr_table = 'dnskey')
UNION ALL SELECT 'ds', (SELECT count(*) FROM rr_data WHERE rr_table = 'ds')
UNION ALL SELECT 'exp_ds', (SELECT count(*) FROM exp_rr_data WHERE rr_table = 'ds')
UNION ALL SELECT 'tlsa', (SELECT count(*) FROM rr_data WHERE rr_table = 'tlsa')
UNION ALL SELECT 'exp_tlsa', (SELECT count(*) FROM exp_rr_data WHERE rr_table = 'tlsa')
UNION ALL SELECT 'rrset_exp_rel', (SELECT count(*) FROM rrset_exp_rel)
UNION ALL SELECT 'run_stats', (SELECT count(*) FROM run_stats)
UNION ALL SELECT 'zone_stats', (SELECT count(*) FROM crawl_stats WHERE stat_table = 'zone_stats')
UNION ALL SELECT 'key_stats', (SELECT count(*) FROM crawl_stats WHERE stat_table = 'key_stats')
UNION ALL SELECT 'nameserver_stats', (SELECT count(*) FROM crawl_stats WHERE stat_table = 'nameserver_stats')
UNION ALL SELECT 'tlsa_stats', (SELECT count(*) FROM crawl_stats WHERE stat_table = 'tlsa_stats')
UNION ALL SELECT 'zone', (SELECT count(*) FROM dns_zone)
"""


def ledger_run_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct audit run ids in the ledger."""
    return led.run_ids(ledger_of(spark, source_dir))


LEDGER_RUN_IDS_SQL = "SELECT DISTINCT run_id FROM row_count_ledger"


def next_run_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id the next audit run will use."""
    return led.next_run_id(ledger_of(spark, source_dir))


NEXT_RUN_ID_SQL = "SELECT coalesce(max(run_id), 0) + 1 AS next_run_id FROM row_count_ledger"


def previous_run_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second-newest audit run in the ledger."""
    return led.previous_run_id(ledger_of(spark, source_dir))


PREVIOUS_RUN_ID_SQL = """
SELECT max(run_id) AS previous_run_id FROM row_count_ledger
WHERE run_id < (SELECT max(run_id) FROM row_count_ledger)
"""


def ledger_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ledger with readable snapshot times."""
    return led.history(ledger_of(spark, source_dir))


LEDGER_HISTORY_SQL = """
SELECT id, run_id, table_name, make_timestamp(snapshot_ts * 1000000) AS snapshot_time, no_of_rows
FROM row_count_ledger
"""


def ledger_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs that lack a monitored table or record one more than once."""
    return led.consistency(ledger_of(spark, source_dir))


_NAMES_SQL = "(VALUES " + ", ".join(f"('{n}')" for n in DNS_SPEC.monitored) + ") AS names(table_name)"

LEDGER_CONSISTENCY_CHECK_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id FROM row_count_ledger),
     per AS (SELECT run_id, table_name, count(*) AS entries FROM row_count_ledger GROUP BY 1, 2),
     grid AS (SELECT runs.run_id, names.table_name FROM runs CROSS JOIN {_NAMES_SQL})
SELECT g.run_id, g.table_name, coalesce(p.entries, 0) AS entries
FROM grid g LEFT JOIN per p USING (run_id, table_name)
WHERE coalesce(p.entries, 0) != 1
UNION ALL
SELECT run_id, table_name, entries FROM per
WHERE table_name NOT IN (SELECT table_name FROM {_NAMES_SQL})
"""


def previous_run_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each monitored table's current count next to its count in the ledger's newest run."""
    return RunInputs(spark, source_dir).previous


PREVIOUS_RUN_COUNTS_SQL = f"""
WITH cur AS ({MONITORED_COUNTS_SQL}),
     newest AS (SELECT max(run_id) AS r FROM row_count_ledger),
     prev AS (SELECT table_name, arg_max(no_of_rows, id) AS previous_rows FROM row_count_ledger
              WHERE run_id = (SELECT r FROM newest) GROUP BY table_name)
SELECT (SELECT coalesce(r, 0) + 1 FROM newest) AS run_id, cur.table_name,
       cur.row_count AS current_rows, coalesce(prev.previous_rows, 0) AS previous_rows
FROM cur LEFT JOIN prev USING (table_name)
"""


def paired_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows inserted since the previous run for the six pairs, archiving credited to the live table."""
    return paired(RunInputs(spark, source_dir).previous, DNS_SPEC)


_LIVE = ", ".join(f"'{p.live}'" for p in DNS_SPEC.pairs)
_SIMPLE = ", ".join(f"'{t}'" for t in DNS_SPEC.simple_tables)

DELTAS_SQL = f"""
WITH prc AS ({PREVIOUS_RUN_COUNTS_SQL}),
     d AS (SELECT *, current_rows - previous_rows AS diff FROM prc)
SELECT d.run_id, d.table_name, d.current_rows, d.previous_rows,
       CASE WHEN d.table_name IN ({_LIVE}) THEN d.diff + a.diff ELSE d.diff END AS inserted_rows
FROM d LEFT JOIN d a ON a.table_name = 'exp_' || d.table_name
"""

PAIRED_DELTAS_SQL = f"SELECT * FROM ({DELTAS_SQL}) WHERE table_name NOT IN ({_SIMPLE})"


def simple_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows inserted since the previous run for the link, run, statistics and zone tables."""
    return simple(RunInputs(spark, source_dir).previous, DNS_SPEC)


SIMPLE_DELTAS_SQL = f"SELECT * FROM ({DELTAS_SQL}) WHERE table_name IN ({_SIMPLE})"


def ledger_delta_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted rows of every monitored table in every ledger run, from the ledger's own counts."""
    return led.delta_history(ledger_of(spark, source_dir))


LEDGER_DELTA_HISTORY_SQL = f"""
WITH runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run
              FROM (SELECT DISTINCT run_id FROM row_count_ledger)),
     counts AS (SELECT run_id, table_name, arg_max(no_of_rows, id) AS n FROM row_count_ledger GROUP BY 1, 2),
     grid AS (SELECT r.run_id, r.prev_run, names.table_name FROM runs r CROSS JOIN {_NAMES_SQL}
              WHERE r.prev_run IS NOT NULL),
     d AS (SELECT g.run_id, g.table_name, coalesce(c.n, 0) AS current_rows,
                  coalesce(p.n, 0) AS previous_rows, coalesce(c.n, 0) - coalesce(p.n, 0) AS diff
           FROM grid g LEFT JOIN counts c ON c.run_id = g.run_id AND c.table_name = g.table_name
                       LEFT JOIN counts p ON p.run_id = g.prev_run AND p.table_name = g.table_name)
SELECT d.run_id, d.table_name, d.current_rows, d.previous_rows,
       CASE WHEN d.table_name IN ({_LIVE}) THEN d.diff + a.diff ELSE d.diff END AS inserted_rows
FROM d LEFT JOIN d a ON a.run_id = d.run_id AND a.table_name = 'exp_' || d.table_name
"""


def max_set_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest id in the live and in the archived set table."""
    return max_ids(
        {
            "rrset": read_parquet_table(spark, source_dir, "rrset"),
            "exp_rrset": read_parquet_table(spark, source_dir, "exp_rrset"),
        }
    )


MAX_SET_IDS_SQL = """
SELECT 'rrset' AS table_name, (SELECT max(id) FROM rrset) AS max_id
UNION ALL SELECT 'exp_rrset', (SELECT max(id) FROM exp_rrset)
"""


def ledger_snapshot(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Count the monitored tables and append them to the ledger under the next run id.

    The ledger lives in the written-table folder of this source; on first
    use it is created from the extract's own ledger table.  The run taken at
    ``as_of`` is written as one partition, so running this again rewrites
    that same run instead of adding a second one.  Returns the run's rows.
    """
    lake = lake_for(spark, source_dir)
    path = f"{lake}/ledger"
    led.ensure_ledger(spark, path, ledger_of(spark, source_dir))
    run_id, _ = led.append_snapshot(spark, path, count_tables(tables_of(spark, source_dir)), as_of)
    return (
        led.read_ledger(spark, path)
        .where(F.col("run_id") == F.lit(run_id))
        .select("run_id", "table_name", "snapshot_ts", F.col("no_of_rows").alias("row_count"))
    )


LEDGER_SNAPSHOT_SQL = f"""
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM row_count_ledger) AS run_id, table_name,
       CAST({DEFAULT_AS_OF} AS BIGINT) AS snapshot_ts, row_count
FROM ({MONITORED_COUNTS_SQL})
"""
