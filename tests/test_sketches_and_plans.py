"""Approximate statistics stay within their bounds; plans push filters down and stay on the JVM."""

from __future__ import annotations

import math

import pytest

from rowwatch.plans import daily, integrity, ledger, profiling, rules, volume
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_zone_activity_within_five_percent(spark, extract):
    got = {r.month: r.zones_estimate for r in profiling.approx_zone_activity(spark, f"{data_dir()}/{extract}").collect()}
    exact = dict(duck_for(f"{data_dir()}/{extract}").execute(profiling.APPROX_ZONE_ACTIVITY_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_lifetime_quantile_ranks_within_one_percent(spark):
    folder = f"{data_dir()}/sf0.01"
    got = profiling.set_lifetime_quantiles(spark, folder).collect()
    con = duck_for(folder)
    assert sorted((r.month, r.rows) for r in got) == sorted(con.execute(profiling.SET_LIFETIME_ROWS_SQL).fetchall())
    for row in got:
        lives = [v for (v,) in con.execute(
            "SELECT last_seen - first_seen FROM exp_rrset WHERE last_seen IS NOT NULL AND "
            "date_trunc('month', make_timestamp(last_seen * 1000000))::DATE = ? ORDER BY 1", [row.month]
        ).fetchall()]
        assert row.rows == len(lives)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(lives))
            ranks = [i + 1 for i, v in enumerate(lives) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(lives))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


PLANS = [
    profiling.sets_per_zone, profiling.zone_counts_for_month, profiling.newest_sets_after_instant,
    ledger.table_row_counts, ledger.paired_deltas, rules.freshness_check, rules.table_verdicts,
    integrity.integrity_violations, integrity.orphan_child_rows, volume.monthly_volume_history,
    volume.zone_volume_check, profiling.approx_zone_activity,
]


@pytest.mark.parametrize("plan", PLANS, ids=[p.__name__ for p in PLANS])
def test_no_python_in_plans(spark, plan):
    text = plan_text(plan(spark, f"{data_dir()}/sf0.001"))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_period_filters_reach_the_scan(spark):
    text = plan_text(profiling.zone_counts_for_month(spark, f"{data_dir()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(first_seen), GreaterThanOrEqual(first_seen,1561939200)" in text
    assert "LessThan(first_seen,1564617600)" in text


def test_only_needed_columns_are_read(spark):
    text = plan_text(profiling.sets_per_zone(spark, f"{data_dir()}/sf0.001"))
    assert "ReadSchema: struct<zone_id:bigint>" in text
    text = plan_text(integrity.integrity_violations(spark, f"{data_dir()}/sf0.001"))
    assert "owner_name" not in text and "rdata" not in text


def test_integrity_is_one_shuffle_per_side(spark):
    df = integrity.integrity_violations(spark, f"{data_dir()}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning(key") == 2
    assert "SortMergeJoin" not in final


def test_daily_audit_entry_runs_on_the_smallest_extract(spark):
    rows = daily.daily_audit(spark, f"{data_dir()}/sf0.001").collect()
    assert len(rows) == 49
    assert {r.status for r in rows} <= {"PASS", "FAIL", "WARN", "SKIP"}


def all_plans():
    from rowwatch.plans import sinks, streams
    mods = (daily, integrity, ledger, profiling, rules, volume, sinks, streams)
    return sorted(
        {getattr(m, n) for m in mods for n in dir(m)
         if callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
         and not n.startswith("_") and getattr(getattr(m, n), "__code__", None) is not None
         and getattr(m, n).__code__.co_varnames[:2] == ("spark", "source_dir")},
        key=lambda f: f.__module__ + f.__name__,
    )


@pytest.mark.parametrize("plan", all_plans(), ids=lambda f: f.__name__)
def test_no_pairwise_joins(spark, plan):
    df = plan(spark, f"{data_dir()}/sf0.001")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython"):
        assert marker not in text


def test_recent_scope_range_reaches_the_scans(spark):
    df = integrity.live_integrity_check(spark, f"{data_dir()}/sf0.01", scope="recent")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id," in text
    assert "PushedFilters: [IsNotNull(set_id), GreaterThanOrEqual(set_id," in text
