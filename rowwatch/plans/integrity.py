"""Referential-integrity plans over a source extract.

Scope ``'all'`` judges every parent row; ``'recent'`` judges the ids the run
inserted, ``max(id) - ins(root) .. max(id)``.  The integrity gate of the run
(see :func:`rowwatch.operators.rules.integrity_gate`) must be open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.operators import integrity as I
from rowwatch.operators import rules as R
from rowwatch.plans.common import DEFAULT_AS_OF, ROOT_TABLES, RunInputs
from rowwatch.plans.rules import INTEGRITY_GATE_SQL
from rowwatch.sources.tables import SourceTables
from rowwatch.spec import DNS_SPEC, AuditSpec


def classify_side(
    tables: SourceTables,
    archive: bool,
    scope: str = "all",
    inserted: Column | int | None = None,
    with_links: bool | None = None,
) -> DataFrame:
    """:func:`rowwatch.operators.integrity.classify` for one side of the family."""
    spec = tables.spec
    side = tables.side(archive)
    links = tables.monitored(spec.link) if (archive if with_links is None else with_links) else None
    bounds = None
    if scope == "recent":
        if isinstance(inserted, int) or inserted is None:
            bounds = I.recent_range(side["root"], inserted, spec.id_col)
        else:
            bounds = I.recent_bounds(side["root"], inserted, spec.id_col)
    elif scope != "all":
        raise ValueError(f"unknown scope {scope!r}")
    return I.classify(side["root"], side["payload"], side["signatures"], links, bounds, spec)


def _side_findings(
    spark: SparkSession, source_dir: str, archive: bool, scope: str, spec: AuditSpec = DNS_SPEC
) -> tuple[DataFrame, RunInputs]:
    run = RunInputs(spark, source_dir, spec, ROOT_TABLES)
    root = spec.root.archive if archive else spec.root.live
    inserted = run.inserted_rows(root) if scope == "recent" else None
    classified = classify_side(run.tables, archive, scope, inserted, with_links=False)
    return I.class_counts(classified), run


def live_integrity_check(spark: SparkSession, source_dir: str, scope: str = "all") -> DataFrame:
    """Classify live parents by their routed payload and signatures; four findings."""
    counts, run = _side_findings(spark, source_dir, False, scope)
    return I.class_findings(counts, run.run_id, R.integrity_gate(run.ins), "live", "rrset")


def archive_integrity_check(spark: SparkSession, source_dir: str, scope: str = "all") -> DataFrame:
    """Classify archived parents by the archived payload and signature tables; four findings."""
    counts, run = _side_findings(spark, source_dir, True, scope)
    return I.class_findings(counts, run.run_id, R.integrity_gate(run.ins), "archive", "exp_rrset")


def archive_link_check(spark: SparkSession, source_dir: str, scope: str = "all") -> DataFrame:
    """Fail when archived parents in scope have no link row pointing at them."""
    run = RunInputs(spark, source_dir, counted=ROOT_TABLES)
    tables = run.tables
    root = tables.monitored("exp_rrset")
    bounds = I.recent_range(root, run.inserted_rows("exp_rrset")) if scope == "recent" else None
    # Only parent and link keys are needed: no payload or signature rows.
    empty = tables.side(True)
    classified = I.classify(
        root, empty["payload"].where(F.lit(False)), empty["signatures"].where(F.lit(False)),
        tables.monitored("rrset_exp_rel"), bounds,
    )
    return I.link_finding(I.class_counts(classified), run.run_id, R.integrity_gate(run.ins), "exp_rrset")


def integrity_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parent set that fails referential integrity, with the problem."""
    tables = SourceTables.parquet(spark, source_dir)
    return I.violations(classify_side(tables, False), classify_side(tables, True))


def orphan_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload and signature rows whose set does not exist on their own side."""
    tables = SourceTables.parquet(spark, source_dir)
    live = I.orphan_children(
        {"rr_data": tables.table("rr_data"), "rrsig": tables.table("rrsig")}, tables.table("rrset")
    )
    archive = I.orphan_children(
        {"exp_rr_data": tables.table("exp_rr_data"), "exp_rrsig": tables.table("exp_rrsig")},
        tables.table("exp_rrset"),
    )
    return live.unionByName(archive)


def live_archive_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets present in both the live and the archived table, as from a mid-move extract."""
    tables = SourceTables.parquet(spark, source_dir)
    return I.live_archive_overlap(tables.table("rrset"), tables.table("exp_rrset"))


def signature_expiry_horizon(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Live signatures that expire within ``days`` after ``as_of``, per zone and signer."""
    tables = SourceTables.parquet(spark, source_dir)
    return I.expiring_signatures(tables.table("rrset"), tables.table("rrsig"), as_of, days)


SIGNATURE_EXPIRY_HORIZON_SQL = f"""
SELECT r.zone_id, CASE WHEN lower(s.signer_name) LIKE '%.' THEN lower(s.signer_name)
                       ELSE lower(s.signer_name) || '.' END AS signer_name,
       count(*) AS expiring, count(DISTINCT s.set_id) AS sets, min(s.expiration) AS next_expiration
FROM rrsig s LEFT JOIN rrset r ON r.id = s.set_id
WHERE s.expiration > {DEFAULT_AS_OF} AND s.expiration <= {DEFAULT_AS_OF} + 7 * 86400
GROUP BY 1, 2
"""


def signed_set_rows(spark: SparkSession, source_dir: str, set_id: int | None = None) -> DataFrame:
    """The join of one live set with its routed payload rows and its signatures.

    By default the set is the newest one that has both.
    """
    tables = SourceTables.parquet(spark, source_dir)
    side = tables.side(False)
    if set_id is None:
        set_id = I.newest_signed_set(side["root"], side["payload"], side["signatures"])
    return I.signed_set_rows(side["root"], side["payload"], side["signatures"], set_id)


def recent_set_sample(spark: SparkSession, source_dir: str, n: int = 1, seed: int = 0) -> DataFrame:
    """Randomly drawn, repeatable ids among each root table's newest inserted ids."""
    run = RunInputs(spark, source_dir, counted=ROOT_TABLES)
    roots = {"rrset": run.tables.monitored("rrset"), "exp_rrset": run.tables.monitored("exp_rrset")}
    return I.sample_recent(roots, {k: run.inserted_rows(k) for k in roots}, n, seed)


LISTED_IDS = 200


def sampled_integrity_check(spark: SparkSession, source_dir: str, n: int = 1, seed: int = 0) -> DataFrame:
    """Spot-check drawn recent parents on both sides and classify each.

    Only the drawn ids, at most ``n`` per side, are classified.  Up to
    ``LISTED_IDS`` of them filter every input at its scan; more are joined.
    """
    run = RunInputs(spark, source_dir, counted=ROOT_TABLES)
    tables = run.tables
    gate_open = R.integrity_gate(run.ins).select(F.max(F.col("status") == F.lit("PASS"))).scalar()
    out = []
    for side, archive, name in (("live", False, "rrset"), ("archive", True, "exp_rrset")):
        ins = run.inserted_rows(name)
        drawn = I.sample_recent({name: tables.monitored(name)}, {name: ins}, n, seed).select(F.col("id").alias("drawn"))
        listed = [r["drawn"] for r in drawn.collect()] if n <= LISTED_IDS else None

        def only_drawn(rows: DataFrame, key: str) -> DataFrame:
            if listed is not None:
                return rows.where(F.col(key).isin(listed))
            return rows.join(drawn, F.col(key) == F.col("drawn"), "left_semi")

        parts = tables.side(archive)
        picked = I.classify(
            only_drawn(parts["root"], "id"), only_drawn(parts["payload"], "set_id"), only_drawn(parts["signatures"], "set_id"),
            only_drawn(tables.monitored("rrset_exp_rel"), "exp_set_id") if archive else None,
        )
        out.append(picked.select(F.lit(side).alias("side"), "id", "class", "linked"))
    return out[0].unionByName(out[1]).where(F.coalesce(gate_open, F.lit(False)))


# ---- the same results in SQL -------------------------------------------------------------

_ROUTE_SQL = (
    "CASE rr_type WHEN 48 THEN 'dnskey' WHEN 43 THEN 'ds' WHEN 52 THEN 'tlsa' "
    "WHEN 2 THEN 'rr' WHEN 6 THEN 'rr' END"
)


def _classes_sql(root: str, payload: str, sig: str) -> str:
    return f"""
SELECT p.id, p.rr_type, CASE
    WHEN {_ROUTE_SQL.replace('rr_type', 'p.rr_type')} IS NULL THEN 'unknown_type'
    WHEN NOT EXISTS (SELECT 1 FROM {payload} c WHERE c.set_id = p.id
                     AND c.rr_table = {_ROUTE_SQL.replace('rr_type', 'p.rr_type')}) THEN 'missing_payload'
    WHEN EXISTS (SELECT 1 FROM {sig} s WHERE s.set_id = p.id) THEN 'signed'
    ELSE 'unsigned' END AS class,
  EXISTS (SELECT 1 FROM rrset_exp_rel l WHERE l.exp_set_id = p.id) AS linked
FROM {root} p
"""


LIVE_CLASSES_SQL = _classes_sql("rrset", "rr_data", "rrsig")
ARCHIVE_CLASSES_SQL = _classes_sql("exp_rrset", "exp_rr_data", "exp_rrsig")


def _class_findings_sql(classes_sql: str, prefix: str, table: str) -> str:
    parts = []
    for k in I.CLASSES:
        ok = "'PASS'" if k not in I.FAILING else f"CASE WHEN n_{k} > 0 THEN 'FAIL' ELSE 'PASS' END"
        parts.append(
            f"SELECT g.run_id, '{prefix}_{k}' AS rule, '{table}' AS table_name, "
            f"CASE WHEN g.status != 'PASS' OR total = 0 THEN 'SKIP' ELSE {ok} END AS status, "
            f"CASE WHEN g.status != 'PASS' OR total = 0 THEN NULL ELSE n_{k} END AS observed FROM g, c"
        )
    counts = ", ".join(f"count(*) FILTER (WHERE class = '{k}') AS n_{k}" for k in I.CLASSES)
    return (
        f"WITH g AS ({INTEGRITY_GATE_SQL}), c AS (SELECT {counts}, count(*) AS total FROM ({classes_sql})) "
        + " UNION ALL ".join(parts)
    )


LIVE_INTEGRITY_CHECK_SQL = _class_findings_sql(LIVE_CLASSES_SQL, "live", "rrset")
ARCHIVE_INTEGRITY_CHECK_SQL = _class_findings_sql(ARCHIVE_CLASSES_SQL, "archive", "exp_rrset")

ARCHIVE_LINK_CHECK_SQL = f"""
WITH g AS ({INTEGRITY_GATE_SQL}),
     c AS (SELECT count(*) FILTER (WHERE NOT linked) AS n, count(*) AS total FROM ({ARCHIVE_CLASSES_SQL}))
SELECT g.run_id, 'archive_linked' AS rule, 'exp_rrset' AS table_name,
       CASE WHEN g.status != 'PASS' OR total = 0 THEN 'SKIP' WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN g.status != 'PASS' OR total = 0 THEN NULL ELSE n END AS observed
FROM g, c
"""

INTEGRITY_VIOLATIONS_SQL = f"""
SELECT 'live' AS side, id, rr_type, class AS problem FROM ({LIVE_CLASSES_SQL})
WHERE class IN ('missing_payload', 'unknown_type')
UNION ALL
SELECT 'archive', id, rr_type, class FROM ({ARCHIVE_CLASSES_SQL})
WHERE class IN ('missing_payload', 'unknown_type')
UNION ALL
SELECT 'archive', id, rr_type, 'unlinked' FROM ({ARCHIVE_CLASSES_SQL}) WHERE NOT linked
"""

ORPHAN_CHILD_ROWS_SQL = """
SELECT 'rr_data' AS table_name, id, set_id FROM rr_data WHERE set_id NOT IN (SELECT id FROM rrset)
UNION ALL SELECT 'rrsig', id, set_id FROM rrsig WHERE set_id NOT IN (SELECT id FROM rrset)
UNION ALL SELECT 'exp_rr_data', id, set_id FROM exp_rr_data WHERE set_id NOT IN (SELECT id FROM exp_rrset)
UNION ALL SELECT 'exp_rrsig', id, set_id FROM exp_rrsig WHERE set_id NOT IN (SELECT id FROM exp_rrset)
"""

LIVE_ARCHIVE_OVERLAP_SQL = """
SELECT l.id, l.last_seen AS live_last_seen, a.last_seen AS archive_last_seen
FROM rrset l JOIN exp_rrset a ON a.id = l.id
"""

SIGNED_SET_ROWS_SQL = f"""
SELECT p.id, p.rr_type FROM rrset p
JOIN rr_data c ON c.set_id = p.id AND c.rr_table = {_ROUTE_SQL.replace('rr_type', 'p.rr_type')}
JOIN rrsig s ON s.set_id = c.set_id
WHERE p.id = (SELECT max(q.id) FROM rrset q
              JOIN rr_data d ON d.set_id = q.id AND d.rr_table = {_ROUTE_SQL.replace('rr_type', 'q.rr_type')}
              WHERE q.id IN (SELECT set_id FROM rrsig))
"""


def sets_without_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live sets whose zone id is missing or names no monitored zone."""
    tables = SourceTables.parquet(spark, source_dir)
    return I.sets_without_zone(tables.table("rrset"), tables.table("dns_zone"))


SETS_WITHOUT_ZONE_SQL = """
SELECT id, zone_id, CASE WHEN zone_id IS NULL THEN 'no_zone_id' ELSE 'unknown_zone' END AS problem
FROM rrset WHERE zone_id IS NULL OR zone_id NOT IN (SELECT id FROM dns_zone)
"""


def misfiled_payload_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload rows filed under a table other than the one their set's type routes to, on both sides."""
    tables = SourceTables.parquet(spark, source_dir)
    live = tables.table("rr_data").select("id", "set_id", F.col("rr_table").alias("payload"))
    arch = tables.table("exp_rr_data").select("id", "set_id", F.col("rr_table").alias("payload"))
    return I.misfiled_payload(tables.table("rrset"), live, "rr_data").unionByName(
        I.misfiled_payload(tables.table("exp_rrset"), arch, "exp_rr_data")
    )


MISFILED_PAYLOAD_ROWS_SQL = f"""
SELECT 'rr_data' AS table_name, c.id, c.set_id, c.rr_table, {_ROUTE_SQL.replace('rr_type', 'p.rr_type')} AS expected
FROM rr_data c JOIN rrset p ON p.id = c.set_id
WHERE {_ROUTE_SQL.replace('rr_type', 'p.rr_type')} IS NULL OR {_ROUTE_SQL.replace('rr_type', 'p.rr_type')} != c.rr_table
UNION ALL
SELECT 'exp_rr_data', c.id, c.set_id, c.rr_table, {_ROUTE_SQL.replace('rr_type', 'p.rr_type')}
FROM exp_rr_data c JOIN exp_rrset p ON p.id = c.set_id
WHERE {_ROUTE_SQL.replace('rr_type', 'p.rr_type')} IS NULL OR {_ROUTE_SQL.replace('rr_type', 'p.rr_type')} != c.rr_table
"""


def signature_time_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live and archived signatures whose expiration precedes their inception."""
    tables = SourceTables.parquet(spark, source_dir)
    return I.signature_times({"rrsig": tables.table("rrsig"), "exp_rrsig": tables.table("exp_rrsig")})


SIGNATURE_TIME_CHECK_SQL = """
SELECT 'rrsig' AS table_name, id, set_id, inception, expiration FROM rrsig WHERE expiration < inception
UNION ALL
SELECT 'exp_rrsig', id, set_id, inception, expiration FROM exp_rrsig WHERE expiration < inception
"""


def repeated_link_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link rows repeated for the same set and archived set, with the number of copies."""
    return I.repeated_links(SourceTables.parquet(spark, source_dir).table("rrset_exp_rel"))


REPEATED_LINK_ROWS_SQL = """
SELECT set_id, exp_set_id, count(*) AS copies, min(seen) AS first_seen, max(seen) AS last_seen
FROM rrset_exp_rel GROUP BY set_id, exp_set_id HAVING count(*) > 1
"""


def payload_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload records repeated under one set with the same data, live and archived."""
    tables = SourceTables.parquet(spark, source_dir)
    return I.repeated_payload({"rr_data": tables.table("rr_data"), "exp_rr_data": tables.table("exp_rr_data")})


PAYLOAD_DUPLICATES_SQL = """
SELECT 'rr_data' AS table_name, set_id, rr_table, rdata, count(*) AS copies
FROM rr_data GROUP BY set_id, rr_table, rdata HAVING count(*) > 1
UNION ALL
SELECT 'exp_rr_data', set_id, rr_table, rdata, count(*)
FROM exp_rr_data GROUP BY set_id, rr_table, rdata HAVING count(*) > 1
"""
