"""What audits keep from one run to the next, and results at exact boundaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rowwatch.operators import ledger as L
from rowwatch.operators.integrity import expiring_signatures
from rowwatch.operators.profiling import seen_after, seen_before, seen_within
from rowwatch.plans.rules import integrity_gate, link_without_root_check
from rowwatch.plans.sinks import land_source_tables, landed_tables, run_marker_insert
from rowwatch.plans.streams import insert_counter_stream
from rowwatch.session import lake_for
from rowwatch.sources.extract import UnreadableTable, check_parquet
from rowwatch.sources.schemas import DNS_SCHEMAS, MONITORED_SOURCES
from rowwatch.sources.tables import SourceTables
from tests.conftest import data_dir

SET = "id long, zone_id long, owner_name string, rr_type int, ttl int, first_seen long, last_seen long"


def test_a_uri_names_the_same_folder_from_anywhere(spark, scratch, monkeypatch):
    before = lake_for(spark, "s3a://bucket/extract")
    monkeypatch.chdir(scratch)
    assert lake_for(spark, "s3a://bucket/extract") == before


def test_a_stopped_creation_is_finished(spark, scratch):
    os.makedirs(f"{scratch}/ledger/_temporary")
    seed = spark.createDataFrame([(7, 431, "zone", 5, 10)], L.LEDGER_SCHEMA)
    ledger = L.ensure_ledger(spark, f"{scratch}/ledger", seed)
    assert L.next_run_id(ledger).first()[0] == 432


def test_a_repeat_counts_again(spark, scratch):
    path = f"{scratch}/ledger"
    L.ensure_ledger(spark, path)
    for n in (4, 8):
        counts = spark.createDataFrame([("run_stats", n)], "table_name string, row_count long")
        assert L.append_snapshot(spark, path, counts, 1000) == (1, None)
    assert [r["no_of_rows"] for r in L.read_ledger(spark, path).collect()] == [8]


def test_an_empty_table_has_inserted_nothing(spark, scratch):
    spark.createDataFrame([], DNS_SCHEMAS["exp_rrset"]).write.parquet(f"{scratch}/exp_rrset.parquet")
    assert [tuple(r) for r in insert_counter_stream(spark, scratch).collect()] == [("exp_rrset", 0)]


def test_markers_stay_and_do_not_repeat(spark, scratch):
    spark.createDataFrame([(3, 1, 2)], DNS_SCHEMAS["run_stats"]).write.parquet(f"{scratch}/run_stats.parquet")
    run_marker_insert(spark, scratch, as_of=100)
    run_marker_insert(spark, scratch, as_of=100)
    rows = run_marker_insert(spark, scratch, as_of=200).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(3, 1, 2), (4, 100, 100), (5, 200, 200)]


def test_rows_that_the_source_gains_stand_beside_the_markers(spark, scratch):
    def source_gains(*row):
        spark.createDataFrame([row], DNS_SCHEMAS["run_stats"]).write.mode("append").parquet(f"{scratch}/run_stats.parquet")

    def rows(**given):
        return sorted(map(tuple, run_marker_insert(spark, scratch, **given).collect()))

    source_gains(1, 100, 100)  # starts and ends at the marker's instant, yet is no marker
    assert rows(as_of=100) == [(1, 100, 100), (2, 100, 100)]
    source_gains(2, 150, 160)
    source_gains(3, 170, 180)
    assert rows(as_of=100) == [(1, 100, 100), (2, 150, 160), (3, 170, 180), (4, 100, 100)]
    assert rows(as_of=200)[3:] == [(4, 100, 100), (5, 200, 200)]
    assert rows(as_of=300, marker_id=3) == rows(as_of=200)


def test_readers_never_see_half_a_landing(spark, scratch):
    """A made-up source whose zone table has a sound footer and damaged rows."""
    for name in MONITORED_SOURCES:
        rows = [(1, "a." * 2000, 0, 1)] if name == "dns_zone" else []
        spark.createDataFrame(rows, DNS_SCHEMAS[name]).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    source = SourceTables.parquet(spark, scratch)
    land_source_tables(spark, source, f"{scratch}/landed")
    whole = landed_tables(spark, f"{scratch}/landed").folder
    part = next(f for f in os.listdir(f"{scratch}/dns_zone.parquet") if f.startswith("part"))
    with open(f"{scratch}/dns_zone.parquet/{part}", "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 60)
    os.remove(f"{scratch}/dns_zone.parquet/.{part}.crc")
    with pytest.raises(Exception, match="(?i)parquet|read|FAILED"):
        land_source_tables(spark, source, f"{scratch}/landed")
    assert landed_tables(spark, f"{scratch}/landed").folder == whole


def test_rules_read_only_what_they_count(spark):
    def read(plan):
        return {os.path.basename(f).removesuffix(".parquet") for f in plan(spark, f"{data_dir()}/sf0.001").inputFiles()}

    assert read(integrity_gate) == {"rrset", "exp_rrset", "row_count_ledger"}
    assert read(link_without_root_check) == {"rrset", "exp_rrset", "rrset_exp_rel", "row_count_ledger"}


def test_every_part_is_checked(spark, scratch):
    folder = f"{scratch}/dns_zone.parquet"
    spark.range(20).selectExpr("id", "'z.' AS zone_name", "id AS added", "1 AS mon_reason").repartition(2).write.parquet(folder)
    check_parquet(spark, folder, DNS_SCHEMAS["dns_zone"])
    last = sorted(x for x in os.listdir(folder) if x.startswith("part"))[-1]
    with open(f"{folder}/{last}", "r+b") as file:
        file.truncate(50)
    os.remove(f"{folder}/.{last}.crc")
    with pytest.raises(UnreadableTable):
        check_parquet(spark, folder, DNS_SCHEMAS["dns_zone"])


def test_sightings_exactly_on_a_bound(spark):
    day = 86400
    sets = spark.createDataFrame([(i, 1, "a.", 2, 1, t, t) for i, t in enumerate([None, 10 * day, 10 * day + 1])], SET)
    ids = lambda rows: sorted(r["id"] for r in rows.collect())
    assert ids(seen_after(sets, "first_seen", 10 * day)) == [2]
    assert ids(seen_before(sets, "first_seen", 10 * day + 1)) == [1]
    assert ids(seen_within(sets, "last_seen", 17 * day, 7)) == [2]


def test_signatures_expiring_on_a_bound(spark):
    sets = spark.createDataFrame([(1, 5, "a.", 2, 1, 0, 0), (2, None, "b.", 2, 1, 0, 0)], SET)
    rows = [(1, 100, "A.Example"), (1, 101, "A.Example"), (2, 86500, "a.example."), (9, 86501, "a.example."), (9, 200, None)]
    signatures = spark.createDataFrame(rows, "set_id long, expiration long, signer_name string")
    found = expiring_signatures(sets, signatures, 100, 1).orderBy(F.desc("zone_id"), F.desc("signer_name")).collect()
    assert [tuple(r) for r in found] == [(5, "a.example.", 1, 1, 101), (None, "a.example.", 1, 1, 86500), (None, None, 1, 1, 200)]
