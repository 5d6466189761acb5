"""Streaming plans: the running insert counter, the daily additions counter and current integrity classes.

Checkpoints and results live in the written-table folder of the source, so
running a plan again resumes where it stopped and adds only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.operators.integrity import classify
from rowwatch.plans.integrity import LIVE_CLASSES_SQL
from rowwatch.session import lake_for
from rowwatch.sources.schemas import DNS_SCHEMAS
from rowwatch.sources.tables import SourceTables
from rowwatch.streaming.classes import run_updates
from rowwatch.streaming.counters import daily_additions, run_complete, running_insert_count, table_stream


def insert_counter_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Running count of rows inserted into the archived-set table, fed as a stream; 0 before the first row."""
    base = f"{lake_for(spark, source_dir)}/streams/insert_counter"
    stream = table_stream(spark, source_dir, "exp_rrset", DNS_SCHEMAS["exp_rrset"], max_files)
    counted = run_complete(spark, running_insert_count(stream, "exp_rrset"), f"{base}/out", f"{base}/checkpoint")
    received = F.coalesce(F.max("inserted_rows"), F.lit(0)).cast("long")
    return counted.agg(received.alias("inserted_rows")).select(F.lit("exp_rrset").alias("table_name"), "inserted_rows")


INSERT_COUNTER_STREAM_SQL = "SELECT 'exp_rrset' AS table_name, count(*) AS inserted_rows FROM exp_rrset"


def daily_additions_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """New live sets per day of first sighting, counted continuously from the live-set table."""
    base = f"{lake_for(spark, source_dir)}/streams/daily_additions"
    stream = table_stream(spark, source_dir, "rrset", DNS_SCHEMAS["rrset"], max_files)
    return run_complete(spark, daily_additions(stream), f"{base}/out", f"{base}/checkpoint")


DAILY_ADDITIONS_STREAM_SQL = """
SELECT CAST(make_timestamp(first_seen * 1000000) AS DATE) AS day, count(*) AS added
FROM rrset WHERE first_seen IS NOT NULL GROUP BY 1
"""


def live_integrity_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The integrity class of every live set, kept current from streams of sets, records and signatures."""
    base = f"{lake_for(spark, source_dir)}/streams/live_integrity"
    streams = {
        name: table_stream(spark, source_dir, name, DNS_SCHEMAS[name], max_files) for name in ("rrset", "rr_data", "rrsig")
    }
    side = SourceTables(spark, frames=streams).side(archive=False)
    classes = classify(side["root"], side["payload"], side["signatures"]).select("id", "class")
    return run_updates(spark, classes, "id", f"{base}/out", f"{base}/checkpoint")


LIVE_INTEGRITY_STREAM_SQL = f"SELECT id, class FROM ({LIVE_CLASSES_SQL})"
