"""Zone status, parents, volume shifts and current integrity classes on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rowwatch.functions.time import epoch_of
from rowwatch.operators.zones import closest_parents, security_status, volume_shifts
from rowwatch.plans.streams import live_integrity_stream
from rowwatch.sources.schemas import DNS_SCHEMAS
from tests.test_history_cases import a_set, a_signature

ZONE = DNS_SCHEMAS["dns_zone"]


def test_all_statuses(spark):
    names = ["full.test", "ISLAND.test.", "bogus.test.", "expired.test.", "none.test."]
    zones = spark.createDataFrame([(i, n, 0, 1) for i, n in enumerate(names)] + [(9, "full.test.", 0, 1)], ZONE)
    sets = spark.createDataFrame(
        [a_set(1, 48, owner="Full.Test."), a_set(2, 43, owner="full.test"), a_set(3, 48, owner="island.test."),
         a_set(4, 43, owner="bogus.test."), a_set(5, 48, owner="expired.test."), a_set(6, 48, owner=None), a_set(7, 48, owner="none.test.")],
        DNS_SCHEMAS["rrset"],
    )
    records = [(1, 1, "dnskey", "k"), (2, 2, "ds", "d"), (3, 3, "dnskey", None), (4, 4, "ds", "d"), (5, 5, "dnskey", "k"), (6, 6, "dnskey", "k"), (7, 7, "ds", "misfiled")]
    signatures = [a_signature(1, 1, 0, 100), a_signature(2, 3, 100, 200), a_signature(3, 4, 0, 200), a_signature(4, 5, 0, 99), a_signature(5, 7, 0, 200)]
    payload = spark.createDataFrame(records + records, DNS_SCHEMAS["rr_data"])
    found = security_status(zones, sets, payload, spark.createDataFrame(signatures, DNS_SCHEMAS["rrsig"]), as_of=100)
    got = {r.zone_id: (r.has_keys, r.keys_signed, r.has_ds, r.status) for r in found.collect()}
    assert got == {
        0: (True, True, True, "secure"), 9: (True, True, True, "secure"), 1: (True, True, False, "island"),
        2: (False, False, True, "bogus"), 3: (True, False, False, "insecure"), 4: (False, False, False, "insecure"),
    }


def parent_by_hand(name, zones):
    plain = lambda n: "".join(c.lower() if c.isascii() else c for c in n) + ("" if n.endswith(".") else ".")
    own, best = plain(name), None
    for i, other in sorted(zones):
        o = plain(other)
        if o != own and (o == "." or own.endswith("." + o)) and (best is None or len(o) > len(plain(best[1]))):
            best = (i, other)
    return best or (None, None)


def test_parents_equal_brute_force(spark):
    chance = random.Random(1)
    labels = ["a", "b", "Test", "x" * 40, "bücher", "xtest"]
    names = {".".join(chance.choice(labels) for _ in range(chance.randrange(1, 6))) + chance.choice([".", ""]) for _ in range(300)}
    for extra in ([], ["."], ["", "..", "a..b.", ".".join(["a"] * 300)]):
        zones = list(enumerate([*sorted(names), *extra, "a.", "A"]))
        got = closest_parents(spark.createDataFrame([(i, n, 0, 1) for i, n in zones], ZONE)).collect()
        assert {r.zone_id: (r.parent_id, r.parent_name) for r in got} == {i: parent_by_hand(n, zones) for i, n in zones}


def shifts_by_hand(counts, tolerance):
    up = down = since = 0
    found = []
    for i in range(3, len(counts)):
        if i - since < 3:
            continue
        b = sum(counts[i - 3 : i]) // 3
        up, down = max(0, up + counts[i] - b - b // 4), max(0, down + b - counts[i] - b // 4)
        if max(up, down) > tolerance:
            found.append((i, "up" if up > tolerance else "down", b, counts[i]))
            up, down, since = 0, 0, i
    return found


def test_shifts_equal_a_plain_loop(spark):
    chance = random.Random(5)
    levels = {1: [40] * 20, 2: [40] * 8 + [90] * 12, 3: [60] * 6 + [0] * 3 + [60] * 11, 4: [50, 50], 5: [chance.randrange(80) for _ in range(20)],
              6: [chance.randrange(300) for _ in range(20)]}
    month = lambda i: dt.date(2018 + i // 12, i % 12 + 1, 1)
    rows = [(zone, epoch_of(month(i)) + n) for zone, counts in levels.items() for i, c in enumerate(counts) for n in range(c)]
    rows += [(None, epoch_of(month(9)))] * 400 + [(2, epoch_of(month(20)))] * 900  # no zone; after the last month
    sets = spark.createDataFrame(rows, "zone_id long, first_seen long")
    got = sorted(map(tuple, volume_shifts(sets, month(19), 30).collect()))
    want = [(z, month(i), *rest) for z, counts in levels.items() for i, *rest in shifts_by_hand(counts + [0] * (20 - len(counts)), 30)]
    assert got == sorted(want)
    assert {z for z, *_ in got} >= {2, 3} and 1 not in {z for z, *_ in got}


def test_classes_follow_late_rows_after_a_restart(spark, scratch):
    def arrive(name, rows):
        spark.createDataFrame(rows, DNS_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    def classes():
        rows = live_integrity_stream(spark, scratch).collect()
        assert len({r.id for r in rows}) == len(rows)
        return {r.id: r["class"] for r in rows}

    arrive("rrset", [a_set(1), a_set(2), a_set(3, rr_type=1)])
    arrive("rr_data", [(1, 1, "rr", "x"), (2, 8, "rr", "before its set")])
    arrive("rrsig", [a_signature(1, 2)])
    assert classes() == {1: "unsigned", 2: "missing_payload", 3: "unknown_type"}
    assert classes() == {1: "unsigned", 2: "missing_payload", 3: "unknown_type"}
    arrive("rrsig", [a_signature(2, 1), a_signature(3, 1)])
    arrive("rr_data", [(3, 2, "rr", "late")])
    arrive("rrset", [a_set(8)])
    assert classes() == {1: "signed", 2: "signed", 3: "unknown_type", 8: "unsigned"}
