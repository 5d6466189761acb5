"""Hand-worked delta and rule cases, each making a rule pass and fire."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowwatch.operators import rules as R
from rowwatch.operators.deltas import run_inserts, with_inserted
from rowwatch.spec import DNS_SPEC


def counts_frame(spark, run_id, pairs):
    """``pairs``: table -> (previous, current); unlisted tables are (0, 0)."""
    rows = [(run_id, t, *pairs.get(t, (0, 0))) for t in DNS_SPEC.monitored]
    return spark.createDataFrame(rows, "run_id long, table_name string, previous_rows long, current_rows long")


def inserted(spark, pairs, run_id=7):
    d = with_inserted(counts_frame(spark, run_id, pairs))
    return {r.table_name: r.inserted_rows for r in d.collect()}


@pytest.mark.parametrize(
    "live,archive,want",
    [
        ((100, 110), (20, 20), (10, 0)),   # growth
        ((100, 95), (20, 25), (0, 5)),     # archiving only
        ((100, 90), (20, 25), (-5, 5)),    # loss
        ((100, 105), (20, 18), (3, -2)),   # the archive shrank
        ((0, 7), (0, 0), (7, 0)),          # no previous count
    ],
)
def test_paired_delta_credits_archiving(spark, live, archive, want):
    got = inserted(spark, {"rrset": live, "exp_rrset": archive, "ds": live, "exp_ds": archive})
    assert (got["rrset"], got["exp_rrset"]) == want
    assert (got["ds"], got["exp_ds"]) == want


def findings(spark, ins_by_table, rule_fn, run_id=7):
    pairs = {t: (0, v) for t, v in ins_by_table.items()}
    ins = run_inserts(with_inserted(counts_frame(spark, run_id, pairs)))
    return {(r.rule, r.table_name): (r.status, r.observed) for r in rule_fn(ins).collect()}


def test_dropped_rows_warns_on_root_archive_and_fails_child_archive(spark):
    got = findings(spark, {"exp_rrset": -2, "exp_ds": -2, "zone_stats": -1, "rr": 3}, R.rows_dropped)
    assert len(got) == 17
    assert got[("rows_dropped", "exp_rrset")] == ("WARN", -2)
    assert got[("rows_dropped", "exp_ds")] == ("FAIL", -2)
    assert got[("rows_dropped", "zone_stats")] == ("WARN", -1)
    assert got[("rows_dropped", "rr")] == ("PASS", 3)
    assert ("rows_dropped", "run_stats") not in got and ("rows_dropped", "zone") not in got


def test_root_with_one_growing_child_passes(spark):
    got = findings(spark, {"rrset": 5, "ds": 2}, lambda i: R.root_has_children(i).unionByName(R.child_has_root(i)))
    assert got[("root_has_children", "rrset")] == ("PASS", 1)
    assert all(v[0] == "PASS" for k, v in got.items() if k[0] == "child_has_root")


def test_root_without_growing_child_fails(spark):
    got = findings(spark, {"rrset": 5}, R.root_has_children)
    assert got[("root_has_children", "rrset")] == ("FAIL", 0)


def test_idle_root_with_idle_children_passes(spark):
    got = findings(spark, {}, R.idle_root)
    assert got[("idle_root", "rrset")] == ("PASS", 0)
    assert findings(spark, {}, R.root_has_children)[("root_has_children", "rrset")][0] == "SKIP"


def test_idle_root_with_a_growing_child_fails(spark):
    got = findings(spark, {"rrsig": 2}, lambda i: R.idle_root(i).unionByName(R.child_has_root(i)))
    assert got[("idle_root", "rrset")] == ("FAIL", 1)
    assert got[("child_has_root", "rrsig")] == ("FAIL", 2)
    assert got[("child_has_root", "rr")] == ("PASS", 0)


def test_shrinking_root_closes_the_gate(spark):
    # ins(rrset) = -5 + 4 = -1: the live table shrank even after crediting archiving.
    got = findings(spark, {"rrset": -5, "exp_rrset": 4}, R.integrity_gate)
    assert got[("integrity_gate", "rrset")] == ("SKIP", -1)
    assert findings(spark, {"rrset": 3}, R.integrity_gate)[("integrity_gate", "rrset")] == ("PASS", 0)


def test_stalled_statistics_table_warns(spark):
    got = findings(spark, {"rrset": 5, "zone_stats": 1, "key_stats": 1, "nameserver_stats": 1}, R.stats_stalled)
    assert got[("stats_stalled", "tlsa_stats")] == ("WARN", 0)
    assert got[("stats_stalled", "zone_stats")] == ("PASS", 1)


def test_link_growing_without_root_fails(spark):
    got = findings(spark, {"rrset_exp_rel": 1}, R.link_has_root)
    assert got[("link_has_root", "rrset_exp_rel")] == ("FAIL", 1)


def test_verdicts_count_failures_not_warnings(spark):
    ins = run_inserts(with_inserted(counts_frame(spark, 7, {"rrsig": (0, 2), "exp_rrset": (5, 0)})))
    verdicts = {r.table_name: (r.status, r.observed) for r in R.table_verdicts(R.count_rules(ins)).collect()}
    assert set(verdicts) == {"rrset", "rrsig", "rr", "dnskey", "ds", "tlsa", "rrset_exp_rel"}
    # idle_root fails (a child changed) and rows_dropped on exp_rrset only warns.
    assert verdicts["rrset"] == ("FAIL", 1)
    assert verdicts["rrsig"] == ("FAIL", 1)
    assert verdicts["rr"] == ("PASS", 0)


def test_scan_rules_are_skipped_when_idle_root_fails(spark):
    ins = run_inserts(with_inserted(counts_frame(spark, 7, {"rrsig": (0, 2)})))
    idle = R.idle_root(ins)
    # One re-observed row on the audit day (2019-08-20).
    sets = spark.createDataFrame([(1, 1566000000, 1566320000)], "id long, first_seen long, last_seen long")
    got = R.freshness(sets, 1566324000, F.lit(7).cast("long"), idle).collect()[0]
    assert (got.status, got.observed) == ("SKIP", None)


def test_freshness_and_lifetime(spark):
    ins = run_inserts(with_inserted(counts_frame(spark, 7, {"rrset": (0, 5), "rr": (0, 1)})))
    idle = R.idle_root(ins)
    as_of = 1566324000  # 2019-08-20 18:00 UTC
    run = F.lit(7).cast("long")
    none_today = spark.createDataFrame([(1, 1566000000, 1566000000)], "id long, first_seen long, last_seen long")
    assert R.freshness(none_today, as_of, run, idle).collect()[0].status == "WARN"
    # Two archived rows last seen this month; one was never re-observed.
    arch = spark.createDataFrame(
        [(1, 1565000000, 1565000000), (2, 1564000000, 1565100000), (3, 1500000000, None)],
        "id long, first_seen long, last_seen long",
    )
    got = R.archive_lifetime(arch, as_of, run, idle).collect()[0]
    assert (got.status, got.observed) == ("WARN", 1)


def test_link_populated_ignores_the_year_unless_asked(spark):
    as_of = 1566324000  # August 2019
    aug_2018 = 1534000000  # 2018-08-11
    link = spark.createDataFrame([(1, aug_2018, 1, 1)], "id long, seen long, set_id long, exp_set_id long")
    run = F.lit(7).cast("long")
    assert R.link_populated(link, as_of, run).collect()[0].status == "PASS"
    assert R.link_populated(link, as_of, run, match_year=True).collect()[0].status == "FAIL"
