"""Archiving, the stored history, consistent copies, change logs and signature gaps on hand-made rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowwatch.operators import archiving as A
from rowwatch.operators import history as H
from rowwatch.operators.timeline import counts_as_of, counts_since_latest
from rowwatch.plans import history
from rowwatch.plans.history import MOVED_TABLES, archive_expired, publish_consistent
from rowwatch.sources import releases
from rowwatch.sources.releases import current_release
from rowwatch.sources.schemas import DNS_SCHEMAS
from rowwatch.sources.tables import SourceTables

DAY = 86400
NOW = 1000 * DAY


def tables_with(spark, **rows) -> SourceTables:
    """Source tables of the given rows; the others are empty."""
    return SourceTables(
        spark, frames={name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in DNS_SCHEMAS.items()}
    )


def a_set(i, rr_type=2, first=0, last=0, owner="a.test.", zone=1):
    return (i, zone, owner, rr_type, 60, first, last)


def a_signature(i, set_id, inception=0, expiration=1):
    return (i, set_id, 2, 8, 1, "a.test.", inception, expiration)


def ids(rows, column="id"):
    return sorted(r[column] for r in rows.collect())


@pytest.fixture(scope="module")
def crawl(spark):
    old, edge = NOW - 40 * DAY, NOW - 30 * DAY
    return tables_with(
        spark,
        # 1 expired, 2 exactly on the bound, 3 one second younger, 4 never seen again, 5 half moved before.
        rrset=[a_set(1, last=old), a_set(2, last=edge), a_set(3, last=edge + 1), a_set(4, first=old, last=None), a_set(5, last=NOW)],
        exp_rrset=[a_set(5, last=NOW), a_set(9)],
        rr_data=[(10, 1, "rr", "x"), (11, 1, "ds", None), (12, 3, "rr", "y"), (13, 5, "rr", "new"), (14, 77, "rr", "orphan")],
        exp_rr_data=[(13, 5, "rr", "archived"), (19, 9, "rr", "z")],
        rrsig=[a_signature(20, 2), a_signature(21, 3), a_signature(22, 5)],
        exp_rrsig=[],
        rrset_exp_rel=[(30, 5, 5, 5), (31, 5, 1, None)],
    )


def test_expired_sets_move_with_their_rows(spark, scratch, crawl):
    moved = archive_expired(spark, crawl, scratch, NOW)
    assert sorted(map(tuple, moved.collect())) == [(1, 2, 0, True), (2, 0, 1, True), (4, 0, 0, True), (5, 1, 1, False)]
    after = SourceTables.parquet(spark, current_release(spark, scratch))
    assert ids(after.table("rrset")) == [3] and ids(after.table("exp_rrset")) == [1, 2, 4, 5, 9]
    assert ids(after.table("rr_data")) == [12, 14] and ids(after.table("exp_rr_data")) == [10, 11, 13, 19]
    assert after.table("exp_rr_data").where("id = 13").first().rdata == "archived"
    assert ids(after.table("rrsig")) == [21] and ids(after.table("exp_rrsig")) == [20, 22]
    links = after.table("rrset_exp_rel")
    assert links.select("id").distinct().count() == links.count() == 5
    assert sorted(map(tuple, links.where("id > 31").select("seen", "set_id", "exp_set_id").collect())) == [
        (NOW, 1, 1), (NOW, 2, 2), (NOW, 4, 4)]
    assert archive_expired(spark, after, scratch, NOW).isEmpty()


def test_rows_change_sides_without_another_shuffle(spark, scratch, crawl):
    """Whole rows are joined to the moved sets once; both new tables then only read the answer."""
    live, archive = crawl.table("rr_data"), crawl.table("exp_rr_data")
    A.judged_rows(live, spark.createDataFrame([(1,), (5,)], "id long"), "set_id").write.parquet(f"{scratch}/judged")
    judged = spark.read.parquet(f"{scratch}/judged")
    A.held_twice(judged, archive).write.parquet(f"{scratch}/twice")
    staying, archived = A.moved_rows(judged, archive, spark.read.parquet(f"{scratch}/twice"))
    assert ids(staying) == [12, 14] and ids(archived) == [10, 11, 13, 19]
    for table in (staying, archived):
        assert "hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("stop_at", [0, 3, 6, "publish"])
def test_a_stop_leaves_the_old_state(spark, scratch, crawl, monkeypatch, stop_at):
    archive_expired(spark, crawl, scratch, NOW - 100 * DAY)
    before = current_release(spark, scratch)
    real, written = history.land, []

    def failing_land(readers, folder):
        if stop_at == "publish":
            return real(readers, folder)
        real(dict(list(readers.items())[:stop_at]), folder)
        written.append(stop_at)
        raise OSError("stopped")

    def failing_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(history, "land", failing_land)
        if stop_at == "publish":
            patch.setattr(history, "publish", failing_publish)
        with pytest.raises(OSError, match="stopped"):
            archive_expired(spark, crawl, scratch, NOW)
    assert current_release(spark, scratch) == before
    assert archive_expired(spark, crawl, scratch, NOW).count() == 4
    assert current_release(spark, scratch) != before


def test_archiving_empty_tables(spark, scratch):
    assert archive_expired(spark, tables_with(spark), scratch, NOW).isEmpty()
    assert {name: SourceTables.parquet(spark, current_release(spark, scratch)).table(name).count() for name in MOVED_TABLES} == dict.fromkeys(MOVED_TABLES, 0)


def test_releases_follow_each_other(spark, scratch):
    assert current_release(spark, scratch) is None
    for n in range(3):
        folder = releases.publish_tables(spark, scratch, {"numbers": spark.range(n)})
        assert current_release(spark, scratch) == folder
        assert spark.read.parquet(f"{folder}/numbers.parquet").count() == n


def history_of(spark, tables):
    sets = H.observed_sets(tables.table("rrset"), tables.table("exp_rrset"), "zone_id", "owner_name", "rr_type", "first_seen", "last_seen")
    both = {n: H.both_sides(tables.table(n), tables.table(f"exp_{n}")) for n in ("rr_data", "rrsig")}
    return H.set_history(sets, both["rr_data"], both["rrsig"], tables.table("dns_zone"))


def test_history_takes_each_set_from_one_side(spark):
    tables = tables_with(
        spark,
        rrset=[a_set(1), a_set(2, rr_type=48), a_set(3, rr_type=None, zone=None), a_set(4, rr_type=43)],
        exp_rrset=[a_set(1, owner="archived.test.")],
        rr_data=[(1, 1, "rr", "live only"), (2, 2, "dnskey", "\U0001f600"), (3, 2, "dnskey", "￮"), (4, 2, "dnskey", "Z"),
                 (5, 2, "dnskey", "Z"), (6, 2, "rr", "misfiled"), (7, 3, "rr", "x"), (8, 4, "ds", None)],
        exp_rr_data=[(9, 1, "rr", "b"), (10, 1, "rr", "a"), (11, 2, "dnskey", "other side")],
        rrsig=[a_signature(1, 1), a_signature(2, 2), a_signature(3, 2)],
        dns_zone=[(1, "test.", 0, 1)],
    )
    got = {r.id: (r.side, r.zone_name, r.owner_name, r.records, r.signatures, r["class"]) for r in history_of(spark, tables).collect()}
    assert got == {
        1: ("archive", "test.", "archived.test.", ["a", "b"], 0, "unsigned"),
        2: ("live", "test.", "a.test.", ["Z", "￮", "\U0001f600"], 2, "signed"),
        3: ("live", None, "a.test.", [], 0, "unknown_type"),
        4: ("live", "test.", "a.test.", [], 0, "unsigned"),
    }


def test_history_with_a_set_holding_a_third_of_the_records(spark):
    hot = spark.range(30000).selectExpr("id", "1L AS set_id", "'rr' AS rr_table", "concat('r', id % 5000) AS rdata")
    others = spark.range(30000, 90000).selectExpr("id", "id AS set_id", "'rr' AS rr_table", "'x' AS rdata")
    sets = tables_with(spark, rrset=[a_set(1), a_set(40000)])
    observed = H.observed_sets(sets.table("rrset"), sets.table("exp_rrset"), "rr_type")
    rows = H.with_payload(observed, hot.unionByName(others).withColumn("archived", F.lit(False))).collect()
    assert {r.id: len(r.records) for r in rows} == {1: 5000, 40000: 1}
    assert rows[0].records == sorted(rows[0].records)


def test_changes_between_successive_sets(spark):
    month = 30 * DAY
    tables = tables_with(
        spark,
        rrset=[a_set(1, owner="A.Test"), a_set(2, first=3 * month, owner="a.test."), a_set(3, first=3 * month),
               a_set(4, first=4 * month, owner=None), a_set(5, first=9 * month), a_set(6, rr_type=6, first=1), a_set(7, first=5 * month)],
        rr_data=[(1, 1, "rr", "a"), (2, 1, "rr", "b"), (3, 2, "rr", "b"), (4, 2, "rr", "a"), (5, 3, "rr", "c"), (6, 3, "rr", "b"),
                 (7, 4, "rr", "x"), (8, 5, "rr", "b"), (9, 5, "rr", "b"), (10, 6, "rr", "soa")],
    )
    sets = H.observed_sets(tables.table("rrset"), tables.table("exp_rrset"), "owner_name", "rr_type", "first_seen")
    changes = H.record_changes(sets, H.both_sides(tables.table("rr_data"), tables.table("exp_rr_data")))
    assert sorted(map(tuple, changes.collect())) == [
        (3, 2, "a.test.", 2, 3 * month, ["c"], ["a"]),
        (5, 3, "a.test.", 2, 9 * month, [], ["c"]),
    ]


def test_gaps_equal_a_second_by_second_count(spark):
    chance = random.Random(7)
    sets, signatures = [], []
    for i in range(120):
        first = chance.randrange(20, 60)
        sets.append((i, i % 2 == 0, first, chance.choice([None, first - 5, first, first + chance.randrange(40)])))
        for _ in range(chance.randrange(5)):
            start = chance.randrange(100)
            signatures.append((i, chance.random() < 0.5, chance.choice([start, start, None]), start + chance.randrange(-3, 25)))
    signatures += signatures[:50]
    want = set()
    for i, archived, first, last in sets:
        own = [s for s in signatures if s[:2] == (i, archived)]
        seconds = range(first, max(last or first, first) + 1)
        bare = [t for t in seconds if not any(s[2] is not None and s[2] <= t <= s[3] for s in own)]
        begins = [t for t in bare if t - 1 not in bare]
        ends = [t for t in bare if t + 1 not in bare]
        want |= {(i, "archive" if archived else "live", a, b, bool(own)) for a, b in zip(begins, ends, strict=True)}
    # Scaled up, the signatures of one set lie in many parts of the time axis.
    for scale in (1, 10 * DAY):
        sets_now = spark.createDataFrame(sets, "id long, archived boolean, first_seen long, last_seen long")
        signed_now = spark.createDataFrame(signatures, "set_id long, archived boolean, inception long, expiration long")
        stretch = lambda c, end=0: F.col(c) * scale + end * (scale - 1)
        got = H.uncovered_periods(
            sets_now.withColumns({"first_seen": stretch("first_seen"), "last_seen": stretch("last_seen", 1)}),
            signed_now.withColumns({"inception": stretch("inception"), "expiration": stretch("expiration", 1)}),
        ).collect()
        assert {(r.id, r.side, r.gap_start // scale, r.gap_end // scale, r.signed) for r in got} == want and len(got) == len(want)


def test_published_copy_is_consistent(spark, scratch):
    tables = tables_with(
        spark,
        rrset=[a_set(1), a_set(2, rr_type=1), a_set(3, rr_type=48), a_set(4, rr_type=None)],
        rr_data=[(1, 1, "rr", "a"), (2, 1, "rr", "a"), (3, 1, "ds", "a"), (4, 1, "rr", None), (5, 1, "rr", None),
                 (6, 2, "rr", "a"), (7, 3, "rr", "a"), (8, 99, "rr", "a")],
        rrsig=[a_signature(1, 1), a_signature(2, 1), a_signature(3, 3), a_signature(4, 99)],
        exp_rr_data=[(1, 1, "rr", "no such archived set")],
    )
    left_out = sorted(map(tuple, publish_consistent(spark, tables, scratch).collect()))
    assert left_out == [
        ("exp_rr_data", 1, "orphan"),
        ("rr_data", 2, "repeated"), ("rr_data", 3, "misfiled"), ("rr_data", 6, "set_left_out"), ("rr_data", 7, "set_left_out"), ("rr_data", 8, "orphan"),
        ("rrset", 2, "unknown_type"), ("rrset", 3, "missing_payload"), ("rrset", 4, "unknown_type"),
        ("rrsig", 3, "set_left_out"), ("rrsig", 4, "orphan"),
    ]
    folder = current_release(spark, scratch)
    published = SourceTables.parquet(spark, folder)
    assert ids(published.table("rr_data")) == [1, 4, 5] and ids(published.table("rrsig")) == [1, 2]
    assert spark.read.parquet(f"{folder}/left_out_rr_data.parquet").where("id = 3").first().rdata == "a"
    assert publish_consistent(spark, published, scratch).isEmpty()


def test_counts_along_time_equal_brute_force(spark):
    chance = random.Random(3)
    events = [chance.randrange(0, 20 * DAY) for _ in range(400)] + [5 * DAY] * 9
    instants = [-1, 0, 5 * DAY, 5 * DAY, 19 * DAY, 30 * DAY, *events[:30]]
    marks = [(at, i) for i, at in enumerate([3 * DAY, 3 * DAY, 5 * DAY, 17 * DAY, 40 * DAY])]
    frame = spark.createDataFrame([(x,) for x in events], "at long")
    counted = counts_as_of(frame, spark.createDataFrame([(x,) for x in instants], "at long"))
    assert dict(map(tuple, counted.collect())) == {t: sum(e <= t for e in events) for t in instants}
    want: dict = {}
    for e in events:
        mark = max((m for m in marks if m[0] <= e), default=(None, None))[1]
        want[mark] = want.get(mark, 0) + 1
    assert dict(map(tuple, counts_since_latest(frame, spark.createDataFrame(marks, "at long, mark long")).collect())) == want


def test_reconciliation_sees_lost_sets_but_not_archiving(spark, scratch):
    ledger = [(1, 1, "rrset", 10, 2), (2, 1, "exp_rrset", 11, 1), (3, 2, "rrset", 20, 3), (4, 2, "exp_rrset", 20, 1), (5, 2, "rrset", 21, 2), (6, 3, "rrset", 30, 9)]

    def missing(live, archived, name):
        folder = f"{scratch}/{name}"
        rows = {"rrset": live, "exp_rrset": archived, "row_count_ledger": ledger}
        for table, found in rows.items():
            spark.createDataFrame(found, DNS_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
        return {r.run_id: r.missing_sets for r in history.ledger_reconciliation(spark, folder).collect()}

    sets = [a_set(1, first=5), a_set(2, first=10), a_set(3, first=21)]
    assert missing(sets, [a_set(3, first=10)], "all") == {1: 0, 2: 0}
    assert missing(sets[1:], [a_set(3, first=10), sets[0]], "moved") == {1: 0, 2: 0}
    assert missing(sets[1:], [a_set(3, first=10)], "lost") == {1: 1, 2: 1}
