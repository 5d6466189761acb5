"""Every plan with an SQL statement of its result returns exactly what DuckDB returns for it.

Findings are compared without their free-text ``detail``.  The plans run on
the small extracts and on the ``odd`` extract, whose tables hold nulls,
repeated rows and dirty keys.
"""

from __future__ import annotations

import pytest

from rowwatch.plans import daily, history, integrity, ledger, profiling, rules, sinks, streams, volume, zones
from tests.conftest import data_dir, duck_for, normalized

CASES = [
    (ledger.table_row_counts, ledger.MONITORED_COUNTS_SQL),
    (ledger.ledger_run_ids, ledger.LEDGER_RUN_IDS_SQL),
    (ledger.next_run_id, ledger.NEXT_RUN_ID_SQL),
    (ledger.previous_run_id, ledger.PREVIOUS_RUN_ID_SQL),
    (ledger.previous_run_counts, ledger.PREVIOUS_RUN_COUNTS_SQL),
    (ledger.paired_deltas, ledger.PAIRED_DELTAS_SQL),
    (ledger.simple_deltas, ledger.SIMPLE_DELTAS_SQL),
    (ledger.ledger_history, ledger.LEDGER_HISTORY_SQL),
    (ledger.ledger_delta_history, ledger.LEDGER_DELTA_HISTORY_SQL),
    (ledger.ledger_consistency_check, ledger.LEDGER_CONSISTENCY_CHECK_SQL),
    (ledger.max_set_ids, ledger.MAX_SET_IDS_SQL),
    (ledger.ledger_snapshot, ledger.LEDGER_SNAPSHOT_SQL),
    (profiling.set_seen_times, profiling.SET_SEEN_TIMES_SQL),
    (profiling.newest_sets, profiling.NEWEST_SETS_SQL),
    (profiling.newest_sets_after_instant, profiling.NEWEST_SETS_AFTER_INSTANT_SQL),
    (profiling.newest_sets_before_now, profiling.NEWEST_SETS_BEFORE_NOW_SQL),
    (profiling.newest_sets_within_days, profiling.NEWEST_SETS_WITHIN_DAYS_SQL),
    (profiling.active_set_counts, profiling.ACTIVE_SET_COUNTS_SQL),
    (profiling.sets_per_zone, profiling.SETS_PER_ZONE_SQL),
    (profiling.zone_counts_for_month, profiling.ZONE_COUNTS_FOR_MONTH_SQL),
    (profiling.zone_average_for_month, profiling.ZONE_AVERAGE_FOR_MONTH_SQL),
    (profiling.zone_average_check, profiling.ZONE_AVERAGE_CHECK_SQL),
    (profiling.archived_links_in_month, profiling.ARCHIVED_LINKS_IN_MONTH_SQL),
    (profiling.set_lookup, profiling.SET_LOOKUP_SQL),
    (profiling.sets_added_per_month, profiling.SETS_ADDED_PER_MONTH_SQL),
    (profiling.sets_added_on_day, profiling.SETS_ADDED_ON_DAY_SQL),
    (profiling.sets_updated_in_month, profiling.SETS_UPDATED_IN_MONTH_SQL),
    (profiling.sets_removed_in_month, profiling.SETS_REMOVED_IN_MONTH_SQL),
    (profiling.zone_month_volume, profiling.ZONE_MONTH_VOLUME_SQL),
    (rules.dropped_rows_check, rules.DROPPED_ROWS_CHECK_SQL),
    (rules.root_has_children_check, rules.ROOT_HAS_CHILDREN_CHECK_SQL),
    (rules.idle_root_check, rules.IDLE_ROOT_CHECK_SQL),
    (rules.child_without_root_check, rules.CHILD_WITHOUT_ROOT_CHECK_SQL),
    (rules.stats_stall_check, rules.STATS_STALL_CHECK_SQL),
    (rules.link_without_root_check, rules.LINK_WITHOUT_ROOT_CHECK_SQL),
    (rules.integrity_gate, rules.INTEGRITY_GATE_SQL),
    (rules.freshness_check, rules.FRESHNESS_CHECK_SQL),
    (rules.archive_lifetime_check, rules.ARCHIVE_LIFETIME_CHECK_SQL),
    (rules.link_populated_check, rules.LINK_POPULATED_CHECK_SQL),
    (rules.table_verdicts, rules.TABLE_VERDICTS_SQL),
    (rules.rule_findings_history, rules.RULE_FINDINGS_HISTORY_SQL),
    (integrity.live_integrity_check, integrity.LIVE_INTEGRITY_CHECK_SQL),
    (integrity.archive_integrity_check, integrity.ARCHIVE_INTEGRITY_CHECK_SQL),
    (integrity.archive_link_check, integrity.ARCHIVE_LINK_CHECK_SQL),
    (integrity.integrity_violations, integrity.INTEGRITY_VIOLATIONS_SQL),
    (integrity.orphan_child_rows, integrity.ORPHAN_CHILD_ROWS_SQL),
    (integrity.live_archive_overlap, integrity.LIVE_ARCHIVE_OVERLAP_SQL),
    (integrity.signed_set_rows, integrity.SIGNED_SET_ROWS_SQL),
    (integrity.signature_time_check, integrity.SIGNATURE_TIME_CHECK_SQL),
    (integrity.sets_without_zone, integrity.SETS_WITHOUT_ZONE_SQL),
    (integrity.misfiled_payload_rows, integrity.MISFILED_PAYLOAD_ROWS_SQL),
    (integrity.repeated_link_rows, integrity.REPEATED_LINK_ROWS_SQL),
    (profiling.stale_live_sets, profiling.STALE_LIVE_SETS_SQL),
    (rules.findings_trend, rules.FINDINGS_TREND_SQL),
    (sinks.normalized_zone_list, sinks.NORMALIZED_ZONE_LIST_SQL),
    (integrity.payload_duplicates, integrity.PAYLOAD_DUPLICATES_SQL),
    (rules.stats_coverage_by_zone, rules.STATS_COVERAGE_BY_ZONE_SQL),
    (volume.zone_count_month_end, volume.ZONE_COUNT_MONTH_END_SQL),
    (volume.trailing_volume_baseline, volume.TRAILING_VOLUME_BASELINE_SQL),
    (volume.expected_volume_band, volume.EXPECTED_VOLUME_BAND_SQL),
    (volume.monthly_volume_check, volume.MONTHLY_VOLUME_CHECK_SQL),
    (volume.monthly_audit, volume.MONTHLY_AUDIT_SQL),
    (volume.monthly_volume_history, volume.MONTHLY_VOLUME_HISTORY_SQL),
    (volume.zone_volume_check, volume.ZONE_VOLUME_CHECK_SQL),
    (daily.daily_audit, daily.DAILY_AUDIT_SQL),
    (sinks.monitored_table_extract, sinks.MONITORED_TABLE_EXTRACT_SQL),
    (sinks.zone_list_load, sinks.ZONE_LIST_LOAD_SQL),
    (sinks.zone_count_export, sinks.ZONE_COUNT_EXPORT_SQL),
    (sinks.run_marker_insert, sinks.RUN_MARKER_INSERT_SQL),
    (streams.insert_counter_stream, streams.INSERT_COUNTER_STREAM_SQL),
    (streams.daily_additions_stream, streams.DAILY_ADDITIONS_STREAM_SQL),
    (streams.live_integrity_stream, streams.LIVE_INTEGRITY_STREAM_SQL),
    (history.expired_set_archiving, history.EXPIRED_SET_ARCHIVING_SQL),
    (history.set_history_build, history.SET_HISTORY_SQL),
    (history.record_change_log, history.RECORD_CHANGE_LOG_SQL),
    (history.signature_coverage_gaps, history.SIGNATURE_COVERAGE_GAPS_SQL),
    (history.consistent_release_build, history.CONSISTENT_RELEASE_SQL),
    (history.ledger_reconciliation, history.LEDGER_RECONCILIATION_SQL),
    (history.crawler_run_report, history.CRAWLER_RUN_REPORT_SQL),
    (zones.zone_security_status, zones.ZONE_SECURITY_STATUS_SQL),
    (zones.closest_parent_zone, zones.CLOSEST_PARENT_ZONE_SQL),
    (zones.volume_change_points, zones.VOLUME_CHANGE_POINTS_SQL),
]

EXTRACTS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {name: duck_for(f"{data_dir()}/{name}") for name in EXTRACTS}


@pytest.mark.parametrize("extract", EXTRACTS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, ducks, extract, plan, sql):
    df = plan(spark, f"{data_dir()}/{extract}")
    if "detail" in df.columns:
        df = df.drop("detail")
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(ducks[extract].execute(sql).fetchall())
    assert got == want
