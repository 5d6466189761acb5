"""The stored ledger: creation, run ids, retries, and two consecutive daily audits."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from rowwatch.operators import ledger as L
from rowwatch.plans.daily import run_daily_audit
from rowwatch.sources.schemas import DNS_SCHEMAS
from rowwatch.sources.tables import SourceTables
from rowwatch.spec import DNS_SPEC


def counts(spark, n):
    return spark.createDataFrame([(t, n) for t in DNS_SPEC.monitored], "table_name string, row_count long")


def test_runs_retries_and_ids(spark, scratch):
    path = f"{scratch}/ledger"
    L.ensure_ledger(spark, path)
    assert L.append_snapshot(spark, path, counts(spark, 5), 1000) == (1, None)
    assert L.append_snapshot(spark, path, counts(spark, 6), 2000) == (2, 1)
    # A retry of the run taken at 2000 keeps its id and adds nothing.
    assert L.append_snapshot(spark, path, counts(spark, 6), 2000) == (2, 1)
    ledger = L.read_ledger(spark, path)
    assert ledger.count() == 38
    assert ledger.select("id").distinct().count() == 38
    assert L.next_run_id(ledger).first()[0] == 3
    assert L.previous_run_id(ledger).first()[0] == 1


def test_empty_ledger_ids(spark, scratch):
    ledger = L.ensure_ledger(spark, f"{scratch}/ledger")
    assert L.next_run_id(ledger).first()[0] == 1
    assert L.previous_run_id(ledger).first()[0] is None


def write_extract(spark, folder, n_sets):
    """A made-up extract with ``n_sets`` signed DNSKEY sets and one row in every other table."""
    rows = {
        "rrset": [(i, 1, f"n{i}.", 48, 300, 1566000000, 1566320000) for i in range(1, n_sets + 1)],
        "exp_rrset": [(100, 1, "old.", 48, 300, 1560000000, 1560000000)],
        "rr_data": [(i, i, "dnskey", "AwEAAQ==") for i in range(1, n_sets + 1)],
        "exp_rr_data": [(100, 100, "dnskey", "AwEAAQ==")],
        "rrsig": [(i, i, 48, 8, 1, "n.", 0, 1) for i in range(1, n_sets + 1)],
        "exp_rrsig": [(100, 100, 48, 8, 1, "n.", 0, 1)],
        "rrset_exp_rel": [(1, 1565000000, 100, 100)],
        "run_stats": [(1, 1560000000, 1560000100)],
        "crawl_stats": [(i, t, 1, 1, 1560000000, 5) for i, t in enumerate(DNS_SPEC.stats)],
        "dns_zone": [(1, "zone.", 1500000000, 1)],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, DNS_SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return SourceTables.parquet(spark, folder)


def test_two_consecutive_daily_runs(spark, scratch):
    lake = f"{scratch}/lake"
    first = run_daily_audit(spark, write_extract(spark, f"{scratch}/a", 3), lake, 1566300000).collect()
    assert [(r.rule, r.status, r.observed) for r in first] == [("first_run", "SKIP", 0)]
    second = run_daily_audit(spark, write_extract(spark, f"{scratch}/b", 5), lake, 1566324000)
    got = {(r.rule, r.table_name): (r.status, r.observed) for r in second.collect()}
    assert len(got) == 49
    assert {r.run_id for r in second.collect()} == {2}
    assert got[("rows_dropped", "rrset")] == ("PASS", 2)
    assert got[("root_has_children", "rrset")] == ("PASS", 2)  # rrsig and dnskey grew
    assert got[("live_signed", "rrset")] == ("PASS", 5)
    assert got[("archive_linked", "exp_rrset")] == ("PASS", 0)
    assert got[("verdict", "rrset")] == ("PASS", 0)
    # A retry of the second run reuses run 2 and the ledger keeps one copy of it.
    again = run_daily_audit(spark, SourceTables.parquet(spark, f"{scratch}/b"), lake, 1566324000)
    assert {r.run_id for r in again.collect()} == {2}
    ledger = L.read_ledger(spark, f"{lake}/ledger")
    assert ledger.where(F.col("run_id") == 2).count() == 19
    # Each attempt at run 2 kept its own report; none replaced another.
    attempts = sorted(glob.glob(f"{lake}/reports/run_id=2/attempt=*"))
    assert len(attempts) == 2
    for attempt in attempts:
        assert spark.read.parquet(f"{attempt}/deltas").count() == 19


def test_closed_gate_skips_integrity_without_scanning(spark, scratch):
    lake = f"{scratch}/lake"
    run_daily_audit(spark, write_extract(spark, f"{scratch}/a", 5), lake, 1566300000)
    # The live table shrinks from 5 sets to 3: the gate closes.
    second = run_daily_audit(spark, write_extract(spark, f"{scratch}/b", 3), lake, 1566324000).collect()
    got = {(r.rule, r.table_name): (r.status, r.observed) for r in second}
    assert got[("integrity_gate", "rrset")] == ("SKIP", -2)
    for rule in ("live_signed", "live_unsigned", "live_missing_payload", "live_unknown_type"):
        assert got[(rule, "rrset")] == ("SKIP", None)
    assert got[("archive_linked", "exp_rrset")] == ("SKIP", None)
    assert len(got) == 49


def test_daily_audit_recent_scope(spark, scratch):
    lake = f"{scratch}/lake"
    run_daily_audit(spark, write_extract(spark, f"{scratch}/a", 3), lake, 1566300000, scope="recent")
    second = run_daily_audit(spark, write_extract(spark, f"{scratch}/b", 5), lake, 1566324000, scope="recent")
    got = {(r.rule, r.table_name): (r.status, r.observed) for r in second.collect()}
    # ins(rrset) = 2 and the largest id is 5: sets 3, 4 and 5 are judged, all signed.
    assert got[("live_signed", "rrset")] == ("PASS", 3)
    assert got[("live_missing_payload", "rrset")] == ("PASS", 0)
    # ins(exp_rrset) = 0: the archive scope is its newest id alone.
    assert got[("archive_signed", "exp_rrset")] == ("PASS", 1)
