"""The registered sampling queries, checked against brute force on whole extracts."""

from __future__ import annotations

import pytest

from rowwatch.plans import integrity
from rowwatch.plans.ledger import PAIRED_DELTAS_SQL
from tests.conftest import data_dir, duck_for


def recent_ranges(con):
    ins = dict(con.execute(f"SELECT table_name, inserted_rows FROM ({PAIRED_DELTAS_SQL})").fetchall())
    out = {}
    for table in ("rrset", "exp_rrset"):
        top = con.execute(f"SELECT max(id) FROM {table}").fetchall()[0][0]
        ids = {r[0] for r in con.execute(
            f"SELECT id FROM {table} WHERE id BETWEEN {top} - {ins[table]} AND {top}").fetchall()}
        out[table] = (ins[table], ids)
    return out


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("n", [1, 3])
def test_recent_set_sample(spark, extract, n):
    folder = f"{data_dir()}/{extract}"
    ranges = recent_ranges(duck_for(folder))
    first = sorted(tuple(r) for r in integrity.recent_set_sample(spark, folder, n=n, seed=5).collect())
    again = sorted(tuple(r) for r in integrity.recent_set_sample(spark, folder, n=n, seed=5).collect())
    assert first == again
    for table, (ins, ids) in ranges.items():
        drawn = [i for t, i in first if t == table]
        assert set(drawn) <= ids and len(set(drawn)) == len(drawn)
        assert len(drawn) == (0 if ins < 0 else min(n, len(ids)))


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_sampled_integrity_classes(spark, extract):
    folder = f"{data_dir()}/{extract}"
    con = duck_for(folder)
    gate_open = con.execute(
        f"SELECT min(inserted_rows) >= 0 FROM ({PAIRED_DELTAS_SQL}) WHERE table_name IN ('rrset', 'exp_rrset')"
    ).fetchall()[0][0]
    rows = integrity.sampled_integrity_check(spark, folder, n=3, seed=1).collect()
    if not gate_open:
        assert rows == []
        return
    live = {r[0]: r[2] for r in con.execute(integrity.LIVE_CLASSES_SQL).fetchall()}
    arch = {r[0]: (r[2], r[3]) for r in con.execute(integrity.ARCHIVE_CLASSES_SQL).fetchall()}
    assert rows
    for r in rows:
        if r.side == "live":
            assert (r["class"], r.linked) == (live[r.id], None)
        else:
            assert (r["class"], r.linked) == arch[r.id]


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("archive", [False, True])
def test_recent_scope_counts(spark, extract, archive):
    folder = f"{data_dir()}/{extract}"
    con = duck_for(folder)
    table = "exp_rrset" if archive else "rrset"
    ins, ids = recent_ranges(con)[table]
    gate_open = min(v[0] for v in recent_ranges(con).values()) >= 0
    classes = con.execute(integrity.ARCHIVE_CLASSES_SQL if archive else integrity.LIVE_CLASSES_SQL).fetchall()
    want = {k: sum(1 for r in classes if r[0] in ids and r[2] == k) for k in
            ("signed", "unsigned", "missing_payload", "unknown_type")}
    check = integrity.archive_integrity_check if archive else integrity.live_integrity_check
    got = {r.rule.split("_", 1)[1]: (r.status, r.observed) for r in check(spark, folder, scope="recent").collect()}
    if not gate_open or not ids:
        assert {v for v in got.values()} == {("SKIP", None)}
    else:
        assert {k: v[1] for k, v in got.items()} == want
