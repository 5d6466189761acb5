"""Properties of the deltas, the integrity classes and the forecast band over generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowwatch.operators import integrity as I
from rowwatch.operators import volume as V
from rowwatch.operators.deltas import with_inserted
from rowwatch.spec import DNS_SPEC

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
counts = st.integers(min_value=0, max_value=10_000)


@SETTINGS
@given(live=counts, archive=counts, grown=counts, moved=counts)
def test_archiving_leaves_live_inserts_unchanged(spark, live, archive, grown, moved):
    """Moving ``moved`` rows from live to archive changes no live table's inserted rows."""
    moved = min(moved, live + grown)

    def inserted(live_now, archive_now):
        rows = [(1, t, 0, 0) for t in DNS_SPEC.monitored if t not in ("rrset", "exp_rrset")]
        rows += [(1, "rrset", live, live_now), (1, "exp_rrset", archive, archive_now)]
        df = spark.createDataFrame(rows, "run_id long, table_name string, previous_rows long, current_rows long")
        return {r.table_name: r.inserted_rows for r in with_inserted(df).collect()}

    plain = inserted(live + grown, archive)
    after = inserted(live + grown - moved, archive + moved)
    assert plain["rrset"] == after["rrset"] == grown
    assert after["exp_rrset"] == moved


parent = st.tuples(st.integers(1, 30), st.sampled_from([1, 2, 6, 28, 43, 48, 52, None]))
payload = st.tuples(st.integers(1, 35), st.sampled_from(["rr", "dnskey", "ds", "tlsa"]))


@SETTINGS
@given(
    parents=st.lists(parent, max_size=20, unique_by=lambda p: p[0]),
    payloads=st.lists(payload, max_size=30),
    sigs=st.lists(st.integers(1, 35), max_size=20),
)
def test_classes_partition_parents_and_ignore_repeats(spark, parents, payloads, sigs):
    root = spark.createDataFrame(parents, "id long, rr_type int")
    pay = spark.createDataFrame(payloads, "set_id long, payload string")
    sig = spark.createDataFrame([(s,) for s in sigs], "set_id long")
    got = {r.id: r["class"] for r in I.classify(root, pay, sig).collect()}
    assert set(got) == {p[0] for p in parents}
    assert set(got.values()) <= set(I.CLASSES)
    twice = {r.id: r["class"] for r in I.classify(root, pay.unionAll(pay), sig.unionAll(sig)).collect()}
    assert twice == got
    routes = dict(DNS_SPEC.routes)
    for pid, rtype in parents:
        want_table = routes.get(rtype)
        has = any(s == pid and t == want_table for s, t in payloads)
        expected = ("unknown_type" if want_table is None else "missing_payload" if not has
                    else "signed" if pid in sigs else "unsigned")
        assert got[pid] == expected


@SETTINGS
@given(added=st.lists(st.integers(0, 5000), min_size=3, max_size=3),
       zones=st.lists(st.one_of(st.none(), st.integers(0, 300)), min_size=4, max_size=4))
def test_band_contains_expected(spark, added, zones):
    months = [dt.date(2019, 5, 1), dt.date(2019, 4, 1), dt.date(2019, 3, 1)]
    a = spark.createDataFrame(list(zip(months, added)), "month date, added long")
    z = spark.createDataFrame(
        [(m, n) for m, n in zip([dt.date(2019, 6, 1), *months], zones) if n is not None], "month date, zone_count long"
    )
    row = V.expected_band(a, z, V.audit_days(spark, [dt.date(2019, 6, 15)])).collect()[0]
    if row.expected is None:
        assert row.lo is None and row.hi is None
    else:
        assert 0 <= row.lo <= row.expected <= row.hi
        assert row.avg_rows == sum(added) // 3
