"""Plans that write: table extract, zone-list load, count export, run marker."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rowwatch.operators.counts import table_row_counts
from rowwatch.operators.profiling import per_zone, zone_list_names
from rowwatch.plans.common import DEFAULT_AS_OF, rrset
from rowwatch.session import fresh_folder, lake_for
from rowwatch.sources.extract import check_parquet, land
from rowwatch.sources.files import export_quoted_csv, read_quoted_csv
from rowwatch.sources.releases import current_release, new_release, publish
from rowwatch.sources.schemas import DNS_SCHEMAS, MONITORED_SOURCES, QUEUE_SCHEMA
from rowwatch.sources.tables import SourceTables, read_parquet_table


def monitored_table_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the ten source tables with declared schemas, then count the landed copies.

    Returns ``(table_name, rows_landed)`` for the 19 monitored tables, read
    from the landed copy; it equals the source's count row for row.
    """
    root = f"{lake_for(spark, source_dir)}/landed"

    def check(name):
        return lambda: check_parquet(spark, f"{source_dir}/{name}.parquet", DNS_SCHEMAS[name])

    return _land(spark, SourceTables.parquet(spark, source_dir), root, {n: check(n) for n in MONITORED_SOURCES})


def land_source_tables(spark: SparkSession, tables: SourceTables, root: str) -> DataFrame:
    """Land the tables of any source under ``root`` and count the landed copies.

    Each table is first read with its declared schema and its columns are
    resolved, so an unreadable table fails the job before anything is
    written.  Returns ``(table_name, rows_landed)`` for the monitored tables;
    :func:`landed_tables` opens them.
    """
    def check(name):
        return lambda: tables.table(name).schema

    return _land(spark, tables, root, {n: check(n) for n in MONITORED_SOURCES})


def _land(spark: SparkSession, tables: SourceTables, root: str, checks: dict) -> DataFrame:
    def reader(name):
        return lambda: tables.table(name)

    folder = new_release(root)
    land({n: reader(n) for n in MONITORED_SOURCES}, folder, checks)
    publish(spark, root, folder)
    landed = table_row_counts(SourceTables.parquet(spark, folder, tables.spec))
    return landed.select("table_name", F.col("row_count").alias("rows_landed"))


def landed_tables(spark: SparkSession, root: str) -> SourceTables:
    """The newest complete landing under ``root``; one that failed half-way is never seen."""
    folder = current_release(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete landing under {root}")
    return SourceTables.parquet(spark, folder)


def queue_lines(lines: DataFrame, reason: int = 1) -> DataFrame:
    """Queue rows ``(name, mon_reason)`` from lines, exactly as given (no trimming or dedup)."""
    return lines.select(F.col("value").alias("name"), F.lit(reason).cast("int").alias("mon_reason"))


def append_to_queue(spark: SparkSession, queue_path: str, rows: DataFrame) -> DataFrame:
    """Append rows to the monitoring queue table; returns the rows of this load as stored.

    Each load carries its own id, so the rows it added can be read back
    even when the queue already held earlier loads.
    """
    load_id = uuid.uuid4().hex
    rows.select(*QUEUE_SCHEMA.names, F.lit(load_id).alias("load_id")).write.mode("append").parquet(
        queue_path
    )
    stored = spark.read.parquet(queue_path)
    return stored.where(F.col("load_id") == F.lit(load_id)).select(
        F.col("name").cast("string"), F.col("mon_reason").cast("int")
    )


def zone_list_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the zone-list lines into the monitoring queue with reason code 1."""
    lines = read_parquet_table(spark, source_dir, "zone_list_lines")
    queue = f"{lake_for(spark, source_dir)}/queue"
    return append_to_queue(spark, queue, queue_lines(lines))


def zone_count_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write live sets per zone as quoted comma-separated lines; returns the file read back."""
    counts = per_zone(rrset(spark, source_dir))
    path = fresh_folder(spark, "zone-counts")
    export_quoted_csv(counts, path)
    return read_quoted_csv(spark, path, counts.schema)


def with_markers(runs: DataFrame, markers: DataFrame) -> DataFrame:
    """The run table with the markers appended to it.

    A marker keeps its id until the source gives the same id to a run of its
    own; it then takes the next one above the source's that no marker has.
    """
    taken = runs.select(F.col("id").alias("_taken"))
    clash = F.col("id") == F.col("_taken")
    kept = markers.join(taken, clash, "left_anti")
    largest = F.coalesce(runs.select(F.max("id")).scalar(), F.lit(0))
    free = (
        markers.agg(F.count("*").alias("n")).where("n > 0")
        .select(F.explode(F.sequence(largest + 1, largest + F.col("n"))).alias("id"))
        .join(kept.select("id"), "id", "left_anti")
    )
    # Both windows hold one row per marker.
    moved = markers.join(taken, clash, "left_semi").select(
        "started", "ended", F.row_number().over(Window.orderBy("id", "started")).alias("place")
    ).join(free.withColumn("place", F.row_number().over(Window.orderBy("id"))), "place")
    return runs.unionByName(kept).unionByName(moved.select("id", "started", "ended"))


def append_run_marker(
    spark: SparkSession, runs: DataFrame, markers_path: str, as_of: int, marker_id: int | None = None
) -> DataFrame:
    """Append a run marker ``(id, as_of, as_of)``; returns ``runs`` with all markers.

    The markers have a table of their own at ``markers_path``, so rows that
    ``runs`` gains later are there at the next call.  The id defaults to one more
    than the largest of both.  Nothing is appended when a row with a given id
    exists, or without one when an earlier call has marked that instant.
    """
    schema = DNS_SCHEMAS["run_stats"]

    def stored() -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(markers_path)
        except AnalysisException:  # no marker yet
            return spark.createDataFrame([], schema)

    markers = stored()
    known = with_markers(runs, markers)
    if marker_id is None:
        repeated = not markers.where(F.col("started") == as_of).isEmpty()
        marker_id = known.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    else:
        repeated = not known.where(F.col("id") == marker_id).isEmpty()
    if repeated:
        return known
    spark.createDataFrame([(marker_id, as_of, as_of)], schema).coalesce(1).write.mode("append").parquet(markers_path)
    return with_markers(runs, stored())


def run_marker_insert(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, marker_id: int | None = None
) -> DataFrame:
    """Append a crawler run marker whose start and end are the audit time."""
    runs = read_parquet_table(spark, source_dir, "run_stats")
    return append_run_marker(spark, runs, f"{lake_for(spark, source_dir)}/run_markers", as_of, marker_id)


# ---- the same results in SQL -------------------------------------------------------------


def _landed_counts_sql() -> str:
    from rowwatch.plans.ledger import MONITORED_COUNTS_SQL

    return f"SELECT table_name, row_count AS rows_landed FROM ({MONITORED_COUNTS_SQL})"


MONITORED_TABLE_EXTRACT_SQL = _landed_counts_sql()

ZONE_LIST_LOAD_SQL = "SELECT value AS name, CAST(1 AS INTEGER) AS mon_reason FROM zone_list_lines"

ZONE_COUNT_EXPORT_SQL = "SELECT zone_id, count(*) AS set_count FROM rrset GROUP BY zone_id"

RUN_MARKER_INSERT_SQL = f"""
SELECT id, started, ended FROM run_stats
UNION ALL
SELECT coalesce(max(id), 0) + 1, CAST({DEFAULT_AS_OF} AS BIGINT), CAST({DEFAULT_AS_OF} AS BIGINT)
FROM run_stats
"""


def normalized_zone_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone list's distinct normalized names, with copies, and whether each is monitored."""
    return zone_list_names(
        read_parquet_table(spark, source_dir, "zone_list_lines"), read_parquet_table(spark, source_dir, "dns_zone")
    )


def _normalized_sql(c: str) -> str:
    trimmed = f"lower(regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))"
    return f"CASE WHEN {trimmed} LIKE '%.' THEN {trimmed} ELSE {trimmed} || '.' END"


NORMALIZED_ZONE_LIST_SQL = f"""
WITH lines AS (SELECT value FROM zone_list_lines
               WHERE regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') != ''
                 AND NOT starts_with(regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '#')),
     names AS (SELECT {_normalized_sql('value')} AS name, count(*) AS lines FROM lines GROUP BY 1),
     known AS (SELECT DISTINCT {_normalized_sql('zone_name')} AS k FROM dns_zone)
SELECT name, lines, k IS NOT NULL AS monitored FROM names LEFT JOIN known ON known.k = names.name
"""
