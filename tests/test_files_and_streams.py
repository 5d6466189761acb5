"""File round trips, the validated extract, and stream restarts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from rowwatch.operators.counts import table_row_counts
from rowwatch.plans.sinks import append_to_queue, land_source_tables, queue_lines
from rowwatch.sources.extract import UnreadableTable, check_parquet, land
from rowwatch.sources.files import export_quoted_csv, read_lines, read_quoted_csv, write_lines
from rowwatch.sources.schemas import DNS_SCHEMAS
from rowwatch.sources.tables import SourceTables
from rowwatch.streaming.counters import daily_additions, run_complete, running_insert_count, table_stream


def file_text(folder):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{folder}/part-*")))


def test_quoted_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(None, 3), (1, 2), (7, 10)], "zone_id long, set_count long")
    export_quoted_csv(df.coalesce(1), f"{scratch}/out")
    lines = sorted(file_text(f"{scratch}/out").split("\n"))
    assert lines == ["", '"1","2"', '"7","10"', "\\N,\"3\""]
    back = read_quoted_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_quoted_csv_doubles_quotes(spark, scratch):
    df = spark.createDataFrame([('a"b', 1)], "name string, n long")
    export_quoted_csv(df, f"{scratch}/out")
    assert file_text(f"{scratch}/out") == '"a""b","1"\n'
    assert read_quoted_csv(spark, f"{scratch}/out", df.schema).collect() == df.collect()


def test_lines_are_kept_exactly(spark, scratch):
    # Made-up zone-list lines with the usual dirt.
    lines = ["example.com.", "", "  padded.org ", "carriage.net\r", "UPPER.DE", "bücher.de.", "# comment", "example.com."]
    write_lines(spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1), f"{scratch}/zones")
    back = read_lines(spark, f"{scratch}/zones")
    assert sorted(r.value for r in back.collect()) == sorted(lines)
    loaded = append_to_queue(spark, f"{scratch}/queue", queue_lines(back))
    assert sorted((r.name, r.mon_reason) for r in loaded.collect()) == sorted((v, 1) for v in lines)
    again = append_to_queue(spark, f"{scratch}/queue", queue_lines(back))
    assert again.count() == len(lines)
    assert spark.read.parquet(f"{scratch}/queue").count() == 2 * len(lines)


def test_extract_writes_nothing_when_a_table_is_unreadable(spark, scratch):
    good = f"{scratch}/src/run_stats.parquet"
    spark.createDataFrame([(1, 2, 3)], DNS_SCHEMAS["run_stats"]).write.parquet(good)
    bad = f"{scratch}/src/dns_zone.parquet"
    spark.createDataFrame([("x",)], "id string").write.parquet(bad)
    checks = {
        "run_stats": lambda: check_parquet(spark, good, DNS_SCHEMAS["run_stats"]),
        "dns_zone": lambda: check_parquet(spark, bad, DNS_SCHEMAS["dns_zone"]),
        "rrset": lambda: check_parquet(spark, f"{scratch}/src/rrset.parquet", DNS_SCHEMAS["rrset"]),
    }
    with pytest.raises(UnreadableTable):
        land({"run_stats": lambda: spark.read.parquet(good)}, f"{scratch}/landed", checks)
    assert not os.path.exists(f"{scratch}/landed")


def write_parts(spark, sets, folder, start, stop):
    for i in range(start, stop):
        part = sets.where(F.col("id") % 4 == i)
        part.coalesce(1).write.parquet(f"{folder}/rrset.parquet/part{i}")


def test_streams_restart_without_recounting(spark, scratch):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    sets = spark.read.schema(DNS_SCHEMAS["rrset"]).parquet(f"{source}/rrset.parquet")
    src = f"{scratch}/src"
    write_parts(spark, sets, src, 0, 2)

    def run(name, agg_of):
        stream = spark.readStream.schema(DNS_SCHEMAS["rrset"]).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(f"{src}/rrset.parquet")
        return run_complete(spark, agg_of(stream), f"{scratch}/{name}/out", f"{scratch}/{name}/ck")

    first = run("count", lambda s: running_insert_count(s, "rrset")).collect()
    assert first[0].inserted_rows == sets.where(F.col("id") % 4 < 2).count()
    days_first = run("days", daily_additions)
    assert days_first.agg(F.sum("added")).first()[0] == first[0].inserted_rows
    # The rest of the table arrives while the queries are stopped.
    write_parts(spark, sets, src, 2, 4)
    total = run("count", lambda s: running_insert_count(s, "rrset")).collect()
    assert total[0].inserted_rows == sets.count()
    # Nothing new: a restart changes nothing.
    assert run("count", lambda s: running_insert_count(s, "rrset")).collect() == total
    batch = {r.day: r.added for r in daily_additions(sets).collect()}
    assert {r.day: r.added for r in run("days", daily_additions).collect()} == batch


def test_each_part_of_the_counts_has_its_own_task(spark, scratch):
    """One task for all parts of the state would hold the buffers of all at once."""
    sets = spark.range(200).select(*[
        (F.col("id") * 86400 if f.name == "first_seen" else F.lit(None)).cast(f.dataType).alias(f.name) for f in DNS_SCHEMAS["rrset"]
    ])
    sets.write.parquet(f"{scratch}/src/rrset.parquet")
    stream = table_stream(spark, f"{scratch}/src", "rrset", DNS_SCHEMAS["rrset"])
    counted = daily_additions(stream).withColumn("task", F.spark_partition_id())
    out = run_complete(spark, counted, f"{scratch}/out", f"{scratch}/ck")
    assert out.count() == 200 and out.select("task").distinct().count() > 1


def test_table_stream_reads_a_single_file_table(spark):
    source = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    stream = table_stream(spark, source, "exp_rrset", DNS_SCHEMAS["exp_rrset"])
    assert stream.isStreaming


def test_stream_over_an_empty_folder_is_empty(spark, scratch):
    os.makedirs(f"{scratch}/src/rrset.parquet")
    stream = spark.readStream.schema(DNS_SCHEMAS["rrset"]).parquet(f"{scratch}/src/rrset.parquet")
    out = run_complete(spark, daily_additions(stream), f"{scratch}/out", f"{scratch}/ck")
    assert out.count() == 0 and out.columns == ["day", "added"]


def test_landing_from_any_reader(spark, scratch):

    source = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    calls = []

    def reader(name, schema):
        # Stands in for a database reader: records which tables were asked for.
        calls.append(name)
        return spark.read.schema(schema).parquet(f"{source}/{name}.parquet")

    tables = SourceTables.from_reader(spark, reader)
    got = {r.table_name: r.rows_landed for r in land_source_tables(spark, tables, f"{scratch}/landed").collect()}
    want = {r.table_name: r.row_count for r in table_row_counts(SourceTables.parquet(spark, source)).collect()}
    assert got == want and len(got) == 19
    assert sorted(set(calls)) == sorted(
        ["rrset", "exp_rrset", "rr_data", "exp_rr_data", "rrsig", "exp_rrsig",
         "rrset_exp_rel", "run_stats", "crawl_stats", "dns_zone"])
