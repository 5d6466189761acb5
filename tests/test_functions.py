"""Time helpers and JDBC option builders."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from rowwatch.functions.time import (
    audit_clock,
    date_of,
    day_bounds,
    days_back,
    epoch_of,
    month_bounds,
    to_epoch,
    truncated_div,
    utc_date,
    utc_month,
)
from rowwatch.sources.jdbc import bounds_query, count_query, custom_schema
from rowwatch.sources.schemas import DNS_SCHEMAS


def test_calendar_bounds_are_utc():
    assert month_bounds("2019-07") == (1561939200, 1564617600)
    assert month_bounds("2019-12") == (1575158400, 1577836800)
    assert day_bounds("2019-07-16") == (1563235200, 1563321600)
    assert date_of(1566324000) == dt.date(2019, 8, 20)
    assert epoch_of(dt.datetime(2018, 10, 28, 11, 10, 50)) == 1540725050


def test_column_helpers(spark):
    df = spark.createDataFrame([(1566324000, 7, 2), (-1, -7, 0), (None, 5, None)], "t long, a long, b long")
    rows = df.select(
        utc_date("t").alias("d"), utc_month("t").alias("m"), days_back("t", 31).alias("back"),
        to_epoch(F.timestamp_seconds("t")).alias("round_trip"),
        truncated_div(F.col("a"), F.col("b")).alias("q"),
    ).collect()
    assert rows[0] == (dt.date(2019, 8, 20), dt.date(2019, 8, 1), 1566324000 - 31 * 86400, 1566324000, 3)
    # One second before the epoch is still 1969-12-31; truncation goes toward zero; 0 and NULL divisors give NULL.
    assert rows[1][:2] == (dt.date(1969, 12, 31), dt.date(1969, 12, 1)) and rows[1].q is None
    assert rows[2] == (None, None, None, None, None)
    assert df.select(truncated_div(F.lit(-7), F.lit(2)).alias("q")).first().q == -3


def test_audit_clock_reads_now():
    assert abs(audit_clock() - time.time()) < 5


def test_jdbc_options():
    assert custom_schema(DNS_SCHEMAS["run_stats"]) == "id BIGINT, started BIGINT, ended BIGINT"
    assert count_query("records") == "(SELECT COUNT(*) AS row_count FROM records) counted"
    assert bounds_query("records", "id") == "(SELECT MIN(id) AS low, MAX(id) AS high FROM records) bounds"
    assert count_query("crawl", "stat_table", "o'k") == (
        "(SELECT COUNT(*) AS row_count FROM crawl WHERE stat_table = 'o''k') counted"
    )
