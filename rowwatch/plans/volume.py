"""Monthly volume plans: look-back baseline, forecast band, judgement and replay.

A single audit month reads only the four months it needs from the parent
table (the range filter reaches the scan); the replay groups the whole
table by month once and judges every month from that one aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.functions.time import date_of, lookback_months, month_bounds, next_month, parse_month
from rowwatch.operators import volume as V
from rowwatch.plans.common import DEFAULT_AS_OF, ledger_of, rrset
from rowwatch.session import lake_for
from rowwatch.sources.reports import attempt_folder, write_report
from rowwatch.spec import DNS_SPEC


def _months_only(sets: DataFrame, months: list[dt.date]) -> DataFrame:
    cond = None
    for m in sorted(set(months)):
        lo, hi = month_bounds(m)
        c = (F.col("first_seen") >= lo) & (F.col("first_seen") < hi)
        cond = c if cond is None else cond | c
    return sets.where(cond)


def _single_month_inputs(spark: SparkSession, source_dir: str, as_of: int, calendar: bool = False):
    day = date_of(as_of)
    months = [*lookback_months(as_of, DNS_SPEC.lookback_days, calendar), day.replace(day=1)]
    added = V.monthly_added(_months_only(rrset(spark, source_dir), months))
    return added, V.audit_days(spark, [day])


def zone_count_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone count the ledger recorded last in each calendar month."""
    return V.zone_month_end(ledger_of(spark, source_dir), DNS_SPEC.zone)


def _calendar(lookback: str) -> bool:
    if lookback not in ("days", "calendar"):
        raise ValueError(f"lookback is 'days' or 'calendar', not {lookback!r}")
    return lookback == "calendar"


def trailing_volume_baseline(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, lookback: str = "days"
) -> DataFrame:
    """Truncated mean of new live sets over the three look-back months of ``as_of``."""
    added, days = _single_month_inputs(spark, source_dir, as_of, _calendar(lookback))
    return V.trailing_baseline(added, days, DNS_SPEC.lookback_days, _calendar(lookback)).drop("month")


def expected_volume_band(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, lookback: str = "days"
) -> DataFrame:
    """Forecast band for the month of ``as_of`` from recent volume and ledger zone counts."""
    added, days = _single_month_inputs(spark, source_dir, as_of, _calendar(lookback))
    zones = V.zone_month_end(ledger_of(spark, source_dir), DNS_SPEC.zone)
    return V.expected_band(added, zones, days, DNS_SPEC.tolerance, DNS_SPEC.lookback_days, _calendar(lookback))


def _audit(spark: SparkSession, source_dir: str, as_of: int, lookback: str = "days") -> DataFrame:
    added, days = _single_month_inputs(spark, source_dir, as_of, _calendar(lookback))
    zones = V.zone_month_end(ledger_of(spark, source_dir), DNS_SPEC.zone)
    return V.volume_audit(added, zones, days, DNS_SPEC.tolerance, DNS_SPEC.lookback_days, _calendar(lookback))


def monthly_volume_check(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, lookback: str = "days"
) -> DataFrame:
    """This month's new live sets against the forecast band."""
    return _audit(spark, source_dir, as_of, lookback).select("month", "actual", "lo", "hi", "status")


def monthly_audit(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, lookback: str = "days"
) -> DataFrame:
    """The monthly volume audit: forecast, actual count and status, written as a report.

    Each run writes the month's report into a new attempt folder; nothing is
    written to the ledger.  Returns the written row.
    """
    day = date_of(as_of)
    folder = attempt_folder(f"{lake_for(spark, source_dir)}/reports/monthly/month={day:%Y-%m}")
    return write_report(spark, {"volume": _audit(spark, source_dir, as_of, lookback)}, folder)["volume"]


def monthly_volume_history(
    spark: SparkSession, source_dir: str, start: str | None = None, end: str | None = None, lookback: str = "days"
) -> DataFrame:
    """Replay the monthly audit for every month, each audited at 00:00 UTC on its 15th.

    By default the months run from the first to the last sighting of a new set.
    All months are judged in one plan: one grouped scan of the parent table,
    one of the ledger, and joins on the month key.
    """
    ends = rrset(spark, source_dir).agg(F.min("first_seen"), F.max("first_seen")).first()
    days: list[dt.date] = []
    if ends[0] is not None:
        month = parse_month(start or date_of(ends[0]))
        last = parse_month(end or date_of(ends[1]))
        while month <= last:
            days.append(month.replace(day=15))
            month = next_month(month)
    added = V.monthly_added(rrset(spark, source_dir))
    zones = V.zone_month_end(ledger_of(spark, source_dir), DNS_SPEC.zone)
    return V.volume_audit(
        added, zones, V.audit_days(spark, days), DNS_SPEC.tolerance, DNS_SPEC.lookback_days, _calendar(lookback)
    )


def zone_volume_check(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, lookback: str = "days",
    tolerance: int = DNS_SPEC.tolerance,
) -> DataFrame:
    """Each zone's new sets this month against its own three-month average, within ``tolerance``."""
    return V.zone_volume(
        rrset(spark, source_dir), as_of, tolerance, DNS_SPEC.lookback_days, _calendar(lookback)
    )


# ---- the same results in SQL -------------------------------------------------------------

_MONTH_OF = "date_trunc('month', make_timestamp(CAST({c} AS BIGINT) * 1000000))::DATE"


def _volume_sql(audit_days_sql: str) -> str:
    m = _MONTH_OF
    return f"""
WITH days AS ({audit_days_sql}),
     added AS (SELECT {m.format(c='first_seen')} AS month, count(*) AS n FROM rrset GROUP BY 1),
     zones AS (SELECT {m.format(c='snapshot_ts')} AS month, arg_max(no_of_rows, id) AS z
               FROM row_count_ledger WHERE table_name = 'zone' GROUP BY 1),
     lb AS (SELECT date_trunc('month', d)::DATE AS month,
                   date_trunc('month', d - INTERVAL 31 DAY)::DATE AS m1,
                   date_trunc('month', d - INTERVAL 62 DAY)::DATE AS m2,
                   date_trunc('month', d - INTERVAL 92 DAY)::DATE AS m3 FROM days),
     base AS (SELECT lb.*,
                   coalesce(a1.n, 0) + coalesce(a2.n, 0) + coalesce(a3.n, 0) AS s,
                   z0.z AS z0, z1.z AS z1, z2.z AS z2, z3.z AS z3, a0.n AS actual
              FROM lb LEFT JOIN added a1 ON a1.month = lb.m1 LEFT JOIN added a2 ON a2.month = lb.m2
                      LEFT JOIN added a3 ON a3.month = lb.m3 LEFT JOIN added a0 ON a0.month = lb.month
                      LEFT JOIN zones z0 ON z0.month = lb.month LEFT JOIN zones z1 ON z1.month = lb.m1
                      LEFT JOIN zones z2 ON z2.month = lb.m2 LEFT JOIN zones z3 ON z3.month = lb.m3),
     az AS (SELECT *, s // 3 AS avg_rows,
                   CASE WHEN coalesce(z1, 0) = 0 OR coalesce(z2, 0) = 0 OR coalesce(z3, 0) = 0 THEN z0
                        ELSE (z1 + z2 + z3) // 3 END AS avg_zones FROM base),
     r AS (SELECT *, CASE WHEN s != 0 AND coalesce(z0, 0) != 0 AND coalesce(avg_zones, 0) != 0
                          THEN avg_rows // avg_zones END AS rate FROM az),
     e AS (SELECT *, rate * z0 AS expected FROM r)
SELECT month, avg_rows, avg_zones, rate, expected,
       CASE WHEN expected IS NOT NULL THEN greatest(expected - 100, 0) END AS lo,
       expected + 100 AS hi, coalesce(actual, 0) AS actual,
       CASE WHEN expected IS NULL THEN 'SKIP'
            WHEN coalesce(actual, 0) BETWEEN greatest(expected - 100, 0) AND expected + 100 THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM e
"""


_AS_OF_DAY_SQL = f"SELECT CAST(make_timestamp(CAST({DEFAULT_AS_OF} AS BIGINT) * 1000000) AS DATE) AS d"

MONTHLY_AUDIT_SQL = _volume_sql(_AS_OF_DAY_SQL)

EXPECTED_VOLUME_BAND_SQL = (
    f"SELECT month, avg_rows, avg_zones, rate, expected, lo, hi FROM ({MONTHLY_AUDIT_SQL})"
)

MONTHLY_VOLUME_CHECK_SQL = f"SELECT month, actual, lo, hi, status FROM ({MONTHLY_AUDIT_SQL})"

MONTHLY_VOLUME_HISTORY_SQL = _volume_sql(f"""
SELECT unnest(generate_series(min({_MONTH_OF.format(c='first_seen')}), max({_MONTH_OF.format(c='first_seen')}), INTERVAL 1 MONTH))::DATE
       + 14 AS d FROM rrset
""")

TRAILING_VOLUME_BASELINE_SQL = f"""
WITH d AS ({_AS_OF_DAY_SQL}),
     lb AS (SELECT date_trunc('month', d - INTERVAL 31 DAY)::DATE AS m1,
                   date_trunc('month', d - INTERVAL 62 DAY)::DATE AS m2,
                   date_trunc('month', d - INTERVAL 92 DAY)::DATE AS m3 FROM d),
     added AS (SELECT {_MONTH_OF.format(c='first_seen')} AS month, count(*) AS n FROM rrset GROUP BY 1)
SELECT m1, m2, m3,
       (SELECT coalesce(sum(n), 0) FROM added WHERE month = m1)
     + (SELECT coalesce(sum(n), 0) FROM added WHERE month = m2)
     + (SELECT coalesce(sum(n), 0) FROM added WHERE month = m3) AS added_sum,
       ((SELECT coalesce(sum(n), 0) FROM added WHERE month = m1)
     + (SELECT coalesce(sum(n), 0) FROM added WHERE month = m2)
     + (SELECT coalesce(sum(n), 0) FROM added WHERE month = m3)) // 3 AS avg_rows
FROM lb
"""

ZONE_COUNT_MONTH_END_SQL = f"""
SELECT {_MONTH_OF.format(c='snapshot_ts')} AS month, arg_max(no_of_rows, id) AS zone_count
FROM row_count_ledger WHERE table_name = 'zone' GROUP BY 1
"""

ZONE_VOLUME_CHECK_SQL = f"""
WITH d AS ({_AS_OF_DAY_SQL}),
     lb AS (SELECT date_trunc('month', d)::DATE AS m0,
                   date_trunc('month', d - INTERVAL 31 DAY)::DATE AS m1,
                   date_trunc('month', d - INTERVAL 62 DAY)::DATE AS m2,
                   date_trunc('month', d - INTERVAL 92 DAY)::DATE AS m3 FROM d),
     z AS (SELECT zone_id, {_MONTH_OF.format(c='first_seen')} AS month, count(*) AS n
           FROM rrset WHERE zone_id IS NOT NULL GROUP BY 1, 2),
     per AS (SELECT z.zone_id,
                    sum(CASE WHEN z.month = lb.m1 THEN n ELSE 0 END)
                  + sum(CASE WHEN z.month = lb.m2 THEN n ELSE 0 END)
                  + sum(CASE WHEN z.month = lb.m3 THEN n ELSE 0 END) AS s,
                    sum(CASE WHEN z.month = lb.m0 THEN n ELSE 0 END) AS actual
             FROM z, lb WHERE z.month IN (lb.m0, lb.m1, lb.m2, lb.m3) GROUP BY z.zone_id)
SELECT zone_id, s // 3 AS baseline, greatest(s // 3 - 100, 0) AS lo, s // 3 + 100 AS hi, actual,
       CASE WHEN actual BETWEEN greatest(s // 3 - 100, 0) AND s // 3 + 100 THEN 'PASS' ELSE 'FAIL' END AS status
FROM per
"""
