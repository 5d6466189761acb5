"""Hand-worked referential-integrity cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowwatch.operators import integrity as I
from rowwatch.sources.tables import SourceTables
from rowwatch.spec import AuditSpec, Pair, SourceOf

PARENTS = [(1, 48), (2, 43), (3, 52), (5, 2), (6, 6), (7, 1)]
PAYLOAD = [(1, "dnskey"), (1, "dnskey"), (2, "ds"), (5, "ds"), (6, "rr"), (7, "rr")]
SIGS = [1, 1, 1, 3, 5, 6]
WANT = {1: "signed", 2: "unsigned", 3: "missing_payload", 5: "missing_payload", 6: "signed", 7: "unknown_type"}


def frames(spark):
    root = spark.createDataFrame(PARENTS, "id long, rr_type int")
    payload = spark.createDataFrame(PAYLOAD, "set_id long, payload string")
    sigs = spark.createDataFrame([(s,) for s in SIGS], "set_id long")
    return root, payload, sigs


def test_every_parent_gets_one_class(spark):
    root, payload, sigs = frames(spark)
    got = {r.id: r["class"] for r in I.classify(root, payload, sigs).collect()}
    assert got == WANT


def test_repeated_children_change_nothing(spark):
    root, payload, sigs = frames(spark)
    got = {r.id: r["class"] for r in I.classify(root, payload.unionAll(payload), sigs.unionAll(sigs)).collect()}
    assert got == WANT


def test_recent_scope_skips_gaps(spark):
    root, payload, sigs = frames(spark)
    lo, hi = I.recent_bounds(root, 3)
    got = {r.id for r in I.classify(root, payload, sigs, bounds=(lo, hi)).collect()}
    assert got == {5, 6, 7}


def test_link_flag_and_violations(spark):
    root, payload, sigs = frames(spark)
    links = spark.createDataFrame([(1,), (2,), (None,), (99,)], "exp_set_id long")
    arch = I.classify(root, payload, sigs, links)
    linked = {r.id: r.linked for r in arch.collect()}
    assert linked == {1: True, 2: True, 3: False, 5: False, 6: False, 7: False}
    live = I.classify(root, payload, sigs)
    rows = {(r.side, r.id, r.problem) for r in I.violations(live, arch).collect()}
    assert ("archive", 3, "unlinked") in rows and ("archive", 3, "missing_payload") in rows
    assert ("live", 7, "unknown_type") in rows and ("live", 1, "unlinked") not in rows
    assert len([r for r in rows if r[0] == "live"]) == 3


def gate(spark, status):
    return spark.createDataFrame([(7, status)], "run_id long, status string")


def test_findings_pass_fail_and_skip(spark):
    root, payload, sigs = frames(spark)
    counts = I.class_counts(I.classify(root, payload, sigs))
    run = F.lit(7).cast("long")
    got = {r.rule: (r.status, r.observed) for r in I.class_findings(counts, run, gate(spark, "PASS"), "live", "rrset").collect()}
    assert got == {
        "live_signed": ("PASS", 2), "live_unsigned": ("PASS", 1),
        "live_missing_payload": ("FAIL", 2), "live_unknown_type": ("FAIL", 1),
    }
    closed = I.class_findings(counts, run, gate(spark, "SKIP"), "live", "rrset").collect()
    assert {(r.status, r.observed) for r in closed} == {("SKIP", None)}
    empty = I.class_counts(I.classify(root.where(F.lit(False)), payload, sigs))
    none = I.class_findings(empty, run, gate(spark, "PASS"), "live", "rrset").collect()
    assert {(r.status, r.observed) for r in none} == {("SKIP", None)}


def test_signed_set_rows_fan_out(spark):
    root, payload, sigs = frames(spark)
    assert I.signed_set_rows(root, payload, sigs, 1).count() == 6
    assert I.signed_set_rows(root, payload, sigs, 3).count() == 0
    assert I.signed_set_rows(root, payload, sigs, 7).count() == 0


def test_orphans_keep_repeats(spark):
    root = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, 3)], "id long, set_id long")
    rows = sorted(tuple(r) for r in I.orphan_children({"rr_data": child}, root).collect())
    assert rows == [("rr_data", 11, 3), ("rr_data", 12, 3)]


def test_sample_is_repeatable_and_within_range(spark):
    root = spark.createDataFrame([(i,) for i in (1, 2, 3, 5, 8, 9, 10)], "id long")
    a = I.sample_recent({"rrset": root}, {"rrset": 5}, n=2, seed=3).collect()
    b = I.sample_recent({"rrset": root}, {"rrset": 5}, n=2, seed=3).collect()
    assert a == b and len(a) == 2 and {r.id for r in a} <= {5, 8, 9, 10}
    assert I.sample_recent({"rrset": root}, {"rrset": 5}, n=10).count() == 4
    assert I.sample_recent({"rrset": root}, {"rrset": -1}, n=2).count() == 0


def test_family_with_separate_payload_tables(spark):
    """A made-up family whose payload kinds live in tables of their own."""
    spec = AuditSpec(
        root=Pair("node", "old_node"),
        signatures=Pair("sig", "old_sig"),
        payloads=(Pair("alpha", "old_alpha"), Pair("beta", "old_beta")),
        link="node_link", runs="runs", stats=("s1",), zone="zones",
        routes=((1, "alpha"), (2, "beta")),
        sources=tuple((n, SourceOf(n)) for n in (
            "node", "old_node", "sig", "old_sig", "alpha", "old_alpha", "beta", "old_beta",
            "node_link", "runs", "s1", "zones")),
    )
    frames = {
        "node": spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, 9)], "id long, rr_type int"),
        "sig": spark.createDataFrame([(10, 1)], "id long, set_id long"),
        "alpha": spark.createDataFrame([(20, 1), (21, 3)], "id long, set_id long"),
        "beta": spark.createDataFrame([(30, 2)], "id long, set_id long"),
    }
    side = SourceTables(spark, frames=frames, spec=spec).side(archive=False)
    got = {r.id: r["class"] for r in I.classify(side["root"], side["payload"], side["signatures"], spec=spec).collect()}
    assert got == {1: "signed", 2: "unsigned", 3: "missing_payload", 4: "unknown_type"}
