"""Plans over all sets ever observed: archiving, the stored history, consistent copies and change logs.

Each of them writes whole tables.  A job's tables are published together (see
:mod:`rowwatch.sources.releases`), so readers find the state before or after it,
and a job that stops half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.functions.status import union_all
from rowwatch.operators import archiving as A
from rowwatch.operators import history as H
from rowwatch.operators import release as R
from rowwatch.operators.timeline import counts_as_of, counts_since_latest
from rowwatch.plans.common import DEFAULT_AS_OF, ledger_of, tables_of
from rowwatch.session import lake_for
from rowwatch.sources.extract import land
from rowwatch.sources.releases import new_release, publish, publish_tables
from rowwatch.sources.tables import SourceTables

MOVED_TABLES = ("rrset", "exp_rrset", "rr_data", "exp_rr_data", "rrsig", "exp_rrsig", "rrset_exp_rel")


def archive_expired(spark: SparkSession, tables: SourceTables, root: str, as_of: int, days: int = 30) -> DataFrame:
    """Publish under ``root`` the seven tables as they are once expired sets have moved to the archive.

    The given tables stay as they are.  The published folder has the layout of
    a source extract: the next run, and every audit, can read it in their place.
    Returns ``(id, payload_rows, signature_rows, newly_linked)`` of the moved
    sets, with their rows in the archive after the move.
    """
    folder = new_release(root)
    old = {name: tables.table(name) for name in MOVED_TABLES}
    A.expired_sets(old["rrset"], old["exp_rrset"], old["rrset_exp_rel"], as_of, days).write.parquet(f"{folder}/moved_sets.parquet")
    moved = spark.read.parquet(f"{folder}/moved_sets.parquet")
    new = {"rrset_exp_rel": A.linked_sets(old["rrset_exp_rel"], moved, as_of)}
    # Whole rows are joined once, to tell which ones leave; both new tables are then read off the stored answer.
    keys = {"rrset": "id", "rr_data": "set_id", "rrsig": "set_id"}
    judged = {}
    for live, key in keys.items():
        judged_at = f"{folder}/judged/{live}.parquet"
        A.judged_rows(old[live], moved, key).write.option("compression", "zstd").parquet(judged_at)
        judged[live] = spark.read.parquet(judged_at)
    stored = land({live: lambda live=live: A.held_twice(judged[live], old[f"exp_{live}"]) for live in keys}, f"{folder}/twice")
    for live in keys:
        new[live], new[f"exp_{live}"] = A.moved_rows(judged[live], old[f"exp_{live}"], spark.read.parquet(stored[live]))
    land({name: lambda frame=frame: frame for name, frame in new.items()}, folder)
    publish(spark, root, folder)
    after = SourceTables.parquet(spark, folder)
    return A.archived_children(moved, after.table("exp_rr_data"), after.table("exp_rrsig"))


def expired_set_archiving(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Move live sets not seen for ``days``, with their records and signatures, to the archive tables."""
    return archive_expired(spark, tables_of(spark, source_dir), f"{lake_for(spark, source_dir)}/archived", as_of, days)


def _both(tables: SourceTables, name: str) -> DataFrame:
    return H.both_sides(tables.table(name), tables.table(f"exp_{name}"))


def set_history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the table of every set ever observed, with its data, signatures and class."""
    tables = tables_of(spark, source_dir)
    sets = H.observed_sets(
        tables.table("rrset"), tables.table("exp_rrset"), "zone_id", "owner_name", "rr_type", "first_seen", "last_seen"
    )
    history = H.set_history(sets, _both(tables, "rr_data"), _both(tables, "rrsig"), tables.table("dns_zone"))
    folder = publish_tables(spark, f"{lake_for(spark, source_dir)}/history", {"set_history": history})
    return spark.read.parquet(f"{folder}/set_history.parquet")


def record_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return what came and went whenever the records of one owner and type were replaced."""
    tables = tables_of(spark, source_dir)
    sets = H.observed_sets(tables.table("rrset"), tables.table("exp_rrset"), "owner_name", "rr_type", "first_seen")
    changes = H.record_changes(sets, _both(tables, "rr_data"))
    folder = publish_tables(spark, f"{lake_for(spark, source_dir)}/changes", {"record_changes": changes})
    return spark.read.parquet(f"{folder}/record_changes.parquet")


def signature_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods in which an observed set, live or archived, had no valid signature."""
    tables = tables_of(spark, source_dir)
    sets = H.observed_sets(tables.table("rrset"), tables.table("exp_rrset"), "first_seen", "last_seen")
    return H.uncovered_periods(sets, _both(tables, "rrsig"))


def publish_consistent(spark: SparkSession, tables: SourceTables, root: str) -> DataFrame:
    """Publish under ``root`` the rows that fit together, and the others whole in tables ``left_out_*``.

    Both sides follow the same rules, each alone.  The ids left out are stored
    first, with their reason; the rows are then told apart by them and written
    once.  Returns ``(table_name, id, reason)`` of the rows left out.
    """
    folder = new_release(root)
    reasons = {}
    for side in ("", "exp_"):
        judged_at = f"{folder}/judged/{side}sets.parquet"
        R.judged_sets(tables.table(f"{side}rrset"), tables.table(f"{side}rr_data")).write.parquet(judged_at)
        sets = spark.read.parquet(judged_at)
        reasons[f"{side}rrset"] = R.judged_root(tables.table(f"{side}rrset"), sets)
        for child in ("rr_data", "rrsig"):
            reasons[f"{side}{child}"] = R.judged_children(tables.table(f"{side}{child}"), sets)
    stored = land(
        {name: lambda rows=rows: rows.where("reason IS NOT NULL").select("id", "reason") for name, rows in reasons.items()},
        f"{folder}/judged",
    )
    left_out = {name: spark.read.parquet(path) for name, path in stored.items()}
    parts = {name: tables.table(name).join(ids, "id", "left_anti") for name, ids in left_out.items()}
    parts |= {f"left_out_{name}": tables.table(name).join(ids, "id") for name, ids in left_out.items()}
    land({name: lambda rows=rows: rows for name, rows in parts.items()}, folder)
    publish(spark, root, folder)
    return union_all([ids.select(F.lit(name).alias("table_name"), "id", "reason") for name, ids in left_out.items()])


def consistent_release_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish set, record and signature tables without loose ends; return the rows left out and why."""
    return publish_consistent(spark, tables_of(spark, source_dir), f"{lake_for(spark, source_dir)}/consistent")


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets each ledger run counted, against those the tables still show for that time."""
    tables = tables_of(spark, source_dir)
    counted = F.struct("id", "snapshot_ts", "no_of_rows")
    runs = (
        ledger_of(spark, source_dir)
        .groupBy("run_id")
        .agg(*[F.max(F.when(F.col("table_name") == name, counted)).alias(name) for name in ("rrset", "exp_rrset")])
        .where("rrset IS NOT NULL AND exp_rrset IS NOT NULL")
        .select(
            "run_id", F.col("rrset.snapshot_ts").alias("snapshot_ts"),
            (F.col("rrset.no_of_rows") + F.col("exp_rrset.no_of_rows")).alias("recorded_sets"),
        )
    )
    sightings = H.first_sightings(tables.table("rrset"), tables.table("exp_rrset"))
    known = counts_as_of(sightings, runs.select(F.col("snapshot_ts").alias("at")))
    return runs.join(known.withColumnsRenamed({"at": "snapshot_ts", "events": "known_sets"}), "snapshot_ts").select(
        "run_id", "snapshot_ts", "recorded_sets", "known_sets", (F.col("recorded_sets") - F.col("known_sets")).alias("missing_sets")
    )


def crawler_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """New sets and statistics rows that each crawler run delivered."""
    tables = tables_of(spark, source_dir)
    runs = tables.table("run_stats").select(F.col("id").alias("run_id"), "started", (F.col("ended") - F.col("started")).alias("duration"))
    sightings = H.first_sightings(tables.table("rrset"), tables.table("exp_rrset"))
    marks = runs.select(F.col("started").alias("at"), F.col("run_id").alias("mark"))
    new_sets = counts_since_latest(sightings, marks).withColumnsRenamed({"mark": "run_id", "events": "new_sets"})
    recorded = tables.table("crawl_stats").select("run_id", "id").distinct().groupBy("run_id").agg(F.count("id").alias("stat_rows"))
    return (
        runs.join(new_sets, "run_id", "left").join(recorded, "run_id", "left").na.fill(0, ["new_sets", "stat_rows"])
        .select("run_id", "started", "duration", "new_sets", "stat_rows")
    )


# ---- the same results in SQL -------------------------------------------------------------

_ROUTE = "CASE {} WHEN 48 THEN 'dnskey' WHEN 43 THEN 'ds' WHEN 52 THEN 'tlsa' WHEN 2 THEN 'rr' WHEN 6 THEN 'rr' END"

EXPIRED_SET_ARCHIVING_SQL = f"""
WITH moved AS (SELECT DISTINCT id FROM rrset
               WHERE coalesce(last_seen, first_seen) <= {DEFAULT_AS_OF} - 30 * 86400 OR id IN (SELECT id FROM exp_rrset)),
     payload AS (SELECT set_id FROM exp_rr_data UNION ALL
                 SELECT set_id FROM rr_data WHERE set_id IN (SELECT id FROM moved) AND id NOT IN (SELECT id FROM exp_rr_data)),
     signatures AS (SELECT set_id FROM exp_rrsig UNION ALL
                    SELECT set_id FROM rrsig WHERE set_id IN (SELECT id FROM moved) AND id NOT IN (SELECT id FROM exp_rrsig))
SELECT id, (SELECT count(*) FROM payload p WHERE p.set_id = moved.id) AS payload_rows,
       (SELECT count(*) FROM signatures s WHERE s.set_id = moved.id) AS signature_rows,
       id NOT IN (SELECT exp_set_id FROM rrset_exp_rel WHERE exp_set_id IS NOT NULL) AS newly_linked
FROM moved
"""

_OBSERVED_SQL = f"""
sets AS (SELECT 'archive' AS side, *, {_ROUTE.format('rr_type')} AS routed FROM exp_rrset
         UNION ALL SELECT 'live', *, {_ROUTE.format('rr_type')} FROM rrset WHERE id NOT IN (SELECT id FROM exp_rrset)),
payload AS (SELECT 'archive' AS side, * FROM exp_rr_data UNION ALL SELECT 'live', * FROM rr_data),
signatures AS (SELECT 'archive' AS side, * FROM exp_rrsig UNION ALL SELECT 'live', * FROM rrsig),
data AS (SELECT side, set_id, rr_table, list(DISTINCT rdata ORDER BY rdata) FILTER (WHERE rdata IS NOT NULL) AS records
         FROM payload GROUP BY ALL)
"""

SET_HISTORY_SQL = f"""
WITH {_OBSERVED_SQL},
     signed AS (SELECT side, set_id, count(*) AS n FROM signatures GROUP BY ALL)
SELECT s.id, s.side, z.zone_name, s.owner_name, s.rr_type, s.first_seen, s.last_seen, coalesce(d.records, []) AS records,
       coalesce(g.n, 0) AS signatures,
       CASE WHEN s.routed IS NULL THEN 'unknown_type' WHEN d.set_id IS NULL THEN 'missing_payload'
            WHEN g.n > 0 THEN 'signed' ELSE 'unsigned' END AS class
FROM sets s LEFT JOIN data d ON d.side = s.side AND d.set_id = s.id AND d.rr_table = s.routed
            LEFT JOIN signed g ON g.side = s.side AND g.set_id = s.id LEFT JOIN dns_zone z ON z.id = s.zone_id
"""

_PLAIN_NAME = (
    "(translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    " || CASE WHEN {0} LIKE '%.' THEN '' ELSE '.' END)"
)

RECORD_CHANGE_LOG_SQL = f"""
WITH {_OBSERVED_SQL},
     states AS (SELECT s.id, {_PLAIN_NAME.format('s.owner_name')} AS owner_name, s.rr_type, s.first_seen AS changed_at, d.records
                FROM sets s JOIN data d ON d.side = s.side AND d.set_id = s.id AND d.rr_table = s.routed
                WHERE s.owner_name IS NOT NULL AND len(d.records) > 0),
     followed AS (SELECT *, lag(id) OVER w AS previous_id, lag(records) OVER w AS previous FROM states
                  WINDOW w AS (PARTITION BY owner_name, rr_type ORDER BY changed_at, id))
SELECT id, previous_id, owner_name, rr_type, changed_at,
       list_filter(records, lambda x: NOT list_contains(previous, x)) AS added,
       list_filter(previous, lambda x: NOT list_contains(records, x)) AS removed
FROM followed WHERE records != previous
"""

SIGNATURE_COVERAGE_GAPS_SQL = f"""
WITH {_OBSERVED_SQL},
     observed AS (SELECT id, side, first_seen AS first, greatest(coalesce(last_seen, first_seen), first_seen) AS last FROM sets),
     valid AS (SELECT o.id, greatest(inception, first) AS a, least(expiration, last) AS b
               FROM observed o JOIN signatures g ON g.side = o.side AND g.set_id = o.id
               WHERE inception <= expiration AND inception <= last AND expiration >= first
               UNION ALL SELECT id, last + 1, last + 1 FROM observed),
     reached AS (SELECT v.id, v.a, coalesce(max(v.b) OVER (PARTITION BY v.id ORDER BY v.a, v.b
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), o.first - 1) AS r
                 FROM valid v JOIN observed o ON o.id = v.id)
SELECT r.id, o.side, r.r + 1 AS gap_start, r.a - 1 AS gap_end,
       EXISTS (SELECT 1 FROM signatures g WHERE g.side = o.side AND g.set_id = o.id) AS signed
FROM reached r JOIN observed o ON o.id = r.id WHERE r.a > r.r + 1
"""


def _left_out_sql(side: str) -> str:
    route = _ROUTE.format("s.rr_type")
    owner = f"(SELECT id, problem, {_ROUTE.format('rr_type')} AS routed FROM {side}judged)"
    return f"""
SELECT '{side}rrset' AS table_name, id, problem AS reason FROM {side}judged WHERE problem IS NOT NULL
UNION ALL SELECT * FROM (
  SELECT '{side}rr_data', c.id, CASE WHEN j.id IS NULL THEN 'orphan' WHEN j.problem IS NOT NULL THEN 'set_left_out'
         WHEN c.rr_table != j.routed THEN 'misfiled'
         WHEN c.rdata IS NOT NULL AND c.id > min(c.id) OVER (PARTITION BY c.set_id, c.rr_table, c.rdata) THEN 'repeated' END AS reason
  FROM {side}rr_data c LEFT JOIN {owner} j ON j.id = c.set_id) WHERE reason IS NOT NULL
UNION ALL SELECT * FROM (
  SELECT '{side}rrsig', g.id, CASE WHEN j.id IS NULL THEN 'orphan' WHEN j.problem IS NOT NULL THEN 'set_left_out' END AS reason
  FROM {side}rrsig g LEFT JOIN {owner} j ON j.id = g.set_id) WHERE reason IS NOT NULL
""", f"""{side}judged AS (
  SELECT s.id, s.rr_type, CASE WHEN {route} IS NULL THEN 'unknown_type'
         WHEN NOT EXISTS (SELECT 1 FROM {side}rr_data c WHERE c.set_id = s.id AND c.rr_table = {route}) THEN 'missing_payload' END AS problem
  FROM {side}rrset s)"""


_LIVE_LEFT_OUT, _LIVE_JUDGED = _left_out_sql("")
_ARCHIVE_LEFT_OUT, _ARCHIVE_JUDGED = _left_out_sql("exp_")
CONSISTENT_RELEASE_SQL = f"WITH {_LIVE_JUDGED}, {_ARCHIVE_JUDGED} {_LIVE_LEFT_OUT} UNION ALL {_ARCHIVE_LEFT_OUT}"

_SIGHTINGS = "SELECT id, min(first_seen) AS at FROM (SELECT id, first_seen FROM rrset UNION ALL SELECT id, first_seen FROM exp_rrset) GROUP BY id"

LEDGER_RECONCILIATION_SQL = f"""
WITH sightings AS ({_SIGHTINGS}),
     counted AS (SELECT run_id, table_name, arg_max(no_of_rows, id) AS n, arg_max(snapshot_ts, id) AS ts
                 FROM row_count_ledger WHERE table_name IN ('rrset', 'exp_rrset') GROUP BY ALL),
     runs AS (SELECT l.run_id, l.ts AS snapshot_ts, l.n + a.n AS recorded_sets
              FROM counted l JOIN counted a USING (run_id) WHERE l.table_name = 'rrset' AND a.table_name = 'exp_rrset'),
     known AS (SELECT r.run_id, count(s.id) AS known_sets FROM runs r LEFT JOIN sightings s ON s.at <= r.snapshot_ts GROUP BY 1)
SELECT run_id, snapshot_ts, recorded_sets, known_sets, recorded_sets - known_sets AS missing_sets FROM runs JOIN known USING (run_id)
"""

CRAWLER_RUN_REPORT_SQL = f"""
WITH sightings AS ({_SIGHTINGS}),
     latest AS (SELECT started, max(id) AS run_id FROM run_stats GROUP BY 1),
     dealt AS (SELECT l.run_id, count(*) AS n FROM sightings s ASOF JOIN latest l ON s.at >= l.started GROUP BY 1)
SELECT r.id AS run_id, r.started, r.ended - r.started AS duration, coalesce(d.n, 0) AS new_sets,
       (SELECT count(DISTINCT c.id) FROM crawl_stats c WHERE c.run_id = r.id) AS stat_rows
FROM run_stats r LEFT JOIN dealt d ON d.run_id = r.id
"""
