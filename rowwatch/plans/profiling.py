"""Profiling queries over the live and archived set tables.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the source
tables registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.functions.time import day_bounds, month_bounds, parse_month
from rowwatch.operators import profiling as prof
from rowwatch.operators import sketches
from rowwatch.plans.common import DEFAULT_AS_OF, DEFAULT_MONTH, rrset
from rowwatch.sources.tables import read_parquet_table
from rowwatch.spec import DNS_SPEC


def _ts(c: str) -> str:
    return f"make_timestamp({c} * 1000000)"


def set_seen_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every live set with readable first and last sighting times."""
    return prof.seen_times(rrset(spark, source_dir))


SET_SEEN_TIMES_SQL = f"""
SELECT id, {_ts('first_seen')} AS first_seen, {_ts('last_seen')} AS last_seen FROM rrset
"""


def newest_sets(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` live sets with the largest ids."""
    return prof.newest(rrset(spark, source_dir), n)


NEWEST_SETS_SQL = f"""
SELECT id, {_ts('first_seen')} AS first_seen, {_ts('last_seen')} AS last_seen
FROM rrset ORDER BY id DESC LIMIT 3
"""

# 2018-10-28 11:10:50 UTC, the instant of the "sets first seen after" profile.
DEFAULT_INSTANT = 1540725050


def newest_sets_after_instant(
    spark: SparkSession, source_dir: str, instant: int = DEFAULT_INSTANT, n: int = 100
) -> DataFrame:
    """The newest live sets first seen strictly after a fixed instant."""
    return prof.newest(prof.seen_after(rrset(spark, source_dir), "first_seen", instant), n)


NEWEST_SETS_AFTER_INSTANT_SQL = f"""
SELECT id, {_ts('first_seen')} AS first_seen, {_ts('last_seen')} AS last_seen
FROM rrset WHERE first_seen > {DEFAULT_INSTANT} ORDER BY id DESC LIMIT 100
"""


def newest_sets_before_now(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, n: int = 100
) -> DataFrame:
    """The newest live sets first seen strictly before the audit time (skewed clocks excluded)."""
    return prof.newest(prof.seen_before(rrset(spark, source_dir), "first_seen", as_of), n)


NEWEST_SETS_BEFORE_NOW_SQL = f"""
SELECT id, {_ts('first_seen')} AS first_seen, {_ts('last_seen')} AS last_seen
FROM rrset WHERE first_seen < {DEFAULT_AS_OF} ORDER BY id DESC LIMIT 100
"""


def newest_sets_within_days(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, days: int = 250, n: int = 100
) -> DataFrame:
    """The newest live sets first seen after ``as_of - days``; there is no upper bound."""
    return prof.newest(prof.seen_within(rrset(spark, source_dir), "first_seen", as_of, days), n)


NEWEST_SETS_WITHIN_DAYS_SQL = f"""
SELECT id, {_ts('first_seen')} AS first_seen, {_ts('last_seen')} AS last_seen
FROM rrset WHERE first_seen > {DEFAULT_AS_OF} - 250 * 86400 ORDER BY id DESC LIMIT 100
"""


def active_set_counts(spark: SparkSession, source_dir: str, anchor: int = DEFAULT_AS_OF) -> DataFrame:
    """Live sets last seen within 7 and within 30 days of the anchor, in one scan."""
    return prof.active_counts(rrset(spark, source_dir), anchor)


ACTIVE_SET_COUNTS_SQL = f"""
SELECT CAST({DEFAULT_AS_OF} AS BIGINT) AS anchor,
       CAST(count(*) FILTER (WHERE last_seen > {DEFAULT_AS_OF} - 7 * 86400) AS BIGINT) AS active_7d,
       CAST(count(*) FILTER (WHERE last_seen > {DEFAULT_AS_OF} - 30 * 86400) AS BIGINT) AS active_30d
FROM rrset
"""


def sets_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live sets per zone id (NULL as one group; zones unknown to the zone table included)."""
    return prof.per_zone(rrset(spark, source_dir))


SETS_PER_ZONE_SQL = "SELECT zone_id, count(*) AS set_count FROM rrset GROUP BY zone_id"


def _month_sql(col: str, month: str) -> str:
    first = parse_month(month)
    return f"year({_ts(col)}) = {first.year} AND month({_ts(col)}) = {first.month}"


def zone_counts_for_month(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per zone, live sets first seen in the month and the earliest such sighting."""
    return prof.zone_counts_for_month(rrset(spark, source_dir), month)


ZONE_COUNTS_FOR_MONTH_SQL = f"""
SELECT zone_id, count(*) AS set_count, min(first_seen) AS first_seen_min
FROM rrset WHERE {_month_sql('first_seen', DEFAULT_MONTH)} GROUP BY zone_id
"""


def zone_average_for_month(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean new live sets per zone in the month (zones with none left out)."""
    return prof.zone_average_for_month(rrset(spark, source_dir), month)


ZONE_AVERAGE_FOR_MONTH_SQL = f"""
SELECT DATE '{DEFAULT_MONTH}-01' AS month, avg(n)::DOUBLE AS avg_per_zone
FROM (SELECT count(*) AS n FROM rrset WHERE {_month_sql('first_seen', DEFAULT_MONTH)} GROUP BY zone_id)
"""


def zone_average_check(
    spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """PASS when the month's mean new live sets per zone lies in ``[lo, hi]`` (the spec's range by default)."""
    lo = DNS_SPEC.zone_average_range[0] if lo is None else lo
    hi = DNS_SPEC.zone_average_range[1] if hi is None else hi
    return prof.zone_average_check(rrset(spark, source_dir), month, lo, hi)


ZONE_AVERAGE_CHECK_SQL = f"""
SELECT month, avg_per_zone,
       CASE WHEN avg_per_zone BETWEEN 6 AND 10 THEN 'PASS' ELSE 'FAIL' END AS result
FROM ({ZONE_AVERAGE_FOR_MONTH_SQL})
"""


def archived_links_in_month(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The month's link rows whose archived-set id is set (repeats kept)."""
    return prof.links_in_month(read_parquet_table(spark, source_dir, "rrset_exp_rel"), month)


ARCHIVED_LINKS_IN_MONTH_SQL = f"""
SELECT id, {_ts('seen')} AS seen, set_id, exp_set_id FROM rrset_exp_rel
WHERE {_month_sql('seen', DEFAULT_MONTH)} AND exp_set_id IS NOT NULL
"""


def set_lookup(spark: SparkSession, source_dir: str, set_id: int | None = None) -> DataFrame:
    """One live set's type by id; by default the newest set's."""
    sets = rrset(spark, source_dir)
    sid = set_id if set_id is not None else sets.select(F.max("id")).scalar()
    return prof.lookup_type(sets, sid)


SET_LOOKUP_SQL = "SELECT id, rr_type FROM rrset WHERE id = (SELECT max(id) FROM rrset)"


def sets_added_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New live sets per UTC month of first sighting."""
    return prof.added_per_month(rrset(spark, source_dir))


SETS_ADDED_PER_MONTH_SQL = f"""
SELECT date_trunc('month', {_ts('first_seen')})::DATE AS month, count(*) AS added
FROM rrset WHERE first_seen IS NOT NULL GROUP BY 1
"""

DEFAULT_DAY = "2019-07-16"


def sets_added_on_day(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Live sets first seen on one UTC day (0 when none)."""
    lo, hi = day_bounds(day)
    n = prof.count_in_period(rrset(spark, source_dir), lo, hi, "first_seen")
    return n.select(F.lit(dt.date.fromisoformat(day)).alias("day"), F.col("n").alias("added"))


SETS_ADDED_ON_DAY_SQL = f"""
SELECT DATE '{DEFAULT_DAY}' AS day, count(*) AS added FROM rrset
WHERE CAST({_ts('first_seen')} AS DATE) = DATE '{DEFAULT_DAY}'
"""


def sets_updated_in_month(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Live sets last seen in the month that were seen more than once."""
    lo, hi = month_bounds(month)
    n = prof.count_in_period(
        rrset(spark, source_dir), lo, hi, "last_seen", F.col("first_seen") != F.col("last_seen")
    )
    return n.select(F.lit(parse_month(month)).alias("month"), F.col("n").alias("updated"))


SETS_UPDATED_IN_MONTH_SQL = f"""
SELECT DATE '{DEFAULT_MONTH}-01' AS month, count(*) AS updated FROM rrset
WHERE {_month_sql('last_seen', DEFAULT_MONTH)} AND first_seen != last_seen
"""


def sets_removed_in_month(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Archived sets bucketed by the month of their first sighting (not of archiving)."""
    lo, hi = month_bounds(month)
    n = prof.count_in_period(read_parquet_table(spark, source_dir, "exp_rrset"), lo, hi, "first_seen")
    return n.select(F.lit(parse_month(month)).alias("month"), F.col("n").alias("removed"))


SETS_REMOVED_IN_MONTH_SQL = f"""
SELECT DATE '{DEFAULT_MONTH}-01' AS month, count(*) AS removed FROM exp_rrset
WHERE {_month_sql('first_seen', DEFAULT_MONTH)}
"""


def zone_month_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """New live sets per zone and UTC month of first sighting."""
    return prof.per_zone_month(rrset(spark, source_dir))


ZONE_MONTH_VOLUME_SQL = f"""
SELECT zone_id, date_trunc('month', {_ts('first_seen')})::DATE AS month, count(*) AS added
FROM rrset GROUP BY 1, 2
"""


def approx_zone_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct zones receiving new live sets, per month (within a few percent)."""
    return sketches.zone_activity(rrset(spark, source_dir))


APPROX_ZONE_ACTIVITY_EXACT_SQL = f"""
SELECT date_trunc('month', {_ts('first_seen')})::DATE AS month,
       count(DISTINCT zone_id)::DOUBLE AS zones_estimate
FROM rrset GROUP BY 1
"""


def set_lifetime_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate lifetime quantiles of archived sets per month of last sighting."""
    return sketches.lifetime_quantiles(read_parquet_table(spark, source_dir, "exp_rrset"))


# Monthly row counts of archived sets with a last sighting, and the exact
# sorted lifetimes, for checking the quantile ranks.
SET_LIFETIME_ROWS_SQL = f"""
SELECT date_trunc('month', {_ts('last_seen')})::DATE AS month, count(*) AS rows
FROM exp_rrset WHERE last_seen IS NOT NULL GROUP BY 1
"""



def stale_live_sets(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Live sets seen backwards in time or seen after the audit time."""
    return prof.stale_sightings(rrset(spark, source_dir), as_of)


STALE_LIVE_SETS_SQL = f"""
SELECT id, zone_id, first_seen, last_seen, 'seen_backwards' AS problem FROM rrset WHERE last_seen < first_seen
UNION ALL
SELECT id, zone_id, first_seen, last_seen, 'first_seen_in_future' FROM rrset WHERE first_seen > {DEFAULT_AS_OF}
UNION ALL
SELECT id, zone_id, first_seen, last_seen, 'last_seen_in_future' FROM rrset WHERE last_seen > {DEFAULT_AS_OF}
"""
