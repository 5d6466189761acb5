"""Monthly volume: forecast this month's new parent rows and judge the actual count.

For an audit month with audit day ``d`` (the UTC date of ``as_of``):

1. ``m1, m2, m3`` are the months holding ``d`` minus 31, 62 and 92 days (a
   month can repeat, and then counts twice, or be skipped);
2. ``avg_rows = (added(m1) + added(m2) + added(m3)) div 3``;
3. ``z(m)`` is the zone count the ledger recorded last in month ``m``
   (largest ledger id), ``z0 = z(month of d)``;
4. ``avg_zones = z0`` if any of ``z(m1..m3)`` is missing or 0, else their sum div 3;
5. ``rate = avg_rows div avg_zones``; ``expected = rate * z0``;
6. ``lo = max(0, expected - tolerance)``, ``hi = expected + tolerance``.

Divisions truncate, so ``rate`` is 0 when zones outnumber rows.  A zero
three-month sum or a missing/zero ``z0`` or ``avg_zones`` leaves the band NULL
and the status SKIP.  The actual count covers the whole audit month, and
only the live table is counted (archived rows are not in the history).

The plan is one grouped scan of the parent table (rows per month) and one
of the ledger (zone count per month).  Each audit month is expanded into its
four month slots, the slots are joined once to the broadcast month-keyed
counts, and one aggregate pivots them back, for any number of audit months
at once, so replaying a history costs the same scans as one audit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowwatch.functions.status import FAIL, PASS, SKIP
from rowwatch.functions.time import (
    date_of,
    lookback_month_cols,
    lookback_months,
    month_bounds,
    tolerance_band,
    truncated_div,
    utc_month,
)
from rowwatch.operators.profiling import added_per_month


def zone_month_end(ledger: DataFrame, zone_table: str = "zone") -> DataFrame:
    """``(month, zone_count)``: the zone table's last recorded count in each month."""
    return (
        ledger.where(F.col("table_name") == F.lit(zone_table))
        .groupBy(utc_month("snapshot_ts").alias("month"))
        .agg(F.max_by("no_of_rows", "id").cast("long").alias("zone_count"))
    )


def audit_days(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    """A one-column frame ``audit_day`` of the given dates, built without a Python scan."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")).alias("audit_day"))


SLOTS = ("m0", "m1", "m2", "m3")


def _slots(days: DataFrame, lookback: tuple[int, ...], calendar: bool = False) -> DataFrame:
    """``(month, m1, m2, m3, slot, target)``: the audit month and each look-back month as rows.

    A month that two offsets land on appears in two slots, so it counts twice.
    """
    cols = lookback_month_cols(F.col("audit_day"), lookback, calendar)
    months = days.select(
        F.trunc("audit_day", "MM").alias("month"), *[c.alias(f"m{i + 1}") for i, c in enumerate(cols)]
    )
    slots = F.array(
        F.struct(F.lit("m0").alias("slot"), F.col("month").alias("target")),
        *[F.struct(F.lit(f"m{i + 1}").alias("slot"), F.col(f"m{i + 1}").alias("target"))
          for i in range(len(lookback))],
    )
    return months.select("month", "m1", "m2", "m3", F.inline(slots))


def _monthly(added: DataFrame, zones: DataFrame) -> DataFrame:
    """Month-keyed added counts and zone counts, stacked (no join needed).

    Both inputs hold one row per calendar month, so the stack is bounded by
    the number of months the data spans, whatever its volume; it is
    broadcast to the audit-month slots.
    """
    return added.select(
        F.col("month").alias("_target"), F.col("added").cast("long"), F.lit(None).cast("long").alias("zone_count")
    ).unionByName(
        zones.select(F.col("month").alias("_target"), F.lit(None).cast("long").alias("added"),
                     F.col("zone_count").cast("long"))
    )


def _per_audit_month(
    added: DataFrame, zones: DataFrame, days: DataFrame, lookback: tuple[int, ...], calendar: bool = False
) -> DataFrame:
    """Per audit month: look-back sum, actual count and the zone counts ``z0..z3``."""
    slot = F.col("slot")
    joined = _slots(days, lookback, calendar).join(
        F.broadcast(_monthly(added, zones)), F.col("target") == F.col("_target"), "left"
    )
    past = slot != F.lit("m0")
    return joined.groupBy("month", "m1", "m2", "m3").agg(
        F.sum(F.when(past, F.coalesce("added", F.lit(0))).otherwise(F.lit(0))).cast("long").alias("added_sum"),
        F.coalesce(F.max(F.when(~past, F.col("added"))), F.lit(0)).cast("long").alias("actual"),
        *[F.max(F.when(slot == F.lit(s), F.col("zone_count"))).alias(f"z{i}") for i, s in enumerate(SLOTS)],
    )


def trailing_baseline(
    added: DataFrame, days: DataFrame, lookback: tuple[int, ...] = (31, 62, 92), calendar: bool = False
) -> DataFrame:
    """``(month, m1, m2, m3, added_sum, avg_rows)`` per audit month; an empty month adds 0."""
    empty_zones = added.sparkSession.range(0).select(
        F.lit(None).cast("date").alias("month"), F.lit(None).cast("long").alias("zone_count")
    )
    base = _per_audit_month(added, empty_zones, days, lookback, calendar)
    return base.select(
        "month", "m1", "m2", "m3", "added_sum",
        truncated_div(F.col("added_sum"), F.lit(len(lookback))).cast("long").alias("avg_rows"),
    )


def _band(base: DataFrame, tolerance: int, lookback: tuple[int, ...]) -> DataFrame:
    past = [F.col(f"z{i}") for i in (1, 2, 3)]
    any_missing = F.lit(False)
    for p in past:
        any_missing = any_missing | F.coalesce(p == 0, F.lit(True))
    avg_rows = truncated_div(F.col("added_sum"), F.lit(len(lookback)))
    avg_zones = F.when(any_missing, F.col("z0")).otherwise(truncated_div(past[0] + past[1] + past[2], F.lit(3)))
    j = base.withColumn("avg_rows", avg_rows.cast("long")).withColumn("avg_zones", avg_zones.cast("long"))
    usable = (F.col("added_sum") != 0) & (F.coalesce(F.col("z0"), F.lit(0)) != 0) & (
        F.coalesce(F.col("avg_zones"), F.lit(0)) != 0
    )
    rate = F.when(usable, truncated_div(F.col("avg_rows"), F.col("avg_zones")))
    j = j.withColumn("rate", rate.cast("long")).withColumn(
        "expected", (F.col("rate") * F.col("z0")).cast("long")
    )
    lo, hi = tolerance_band(F.col("expected"), tolerance)
    return j.withColumn("lo", lo.cast("long")).withColumn("hi", hi.cast("long"))


BAND_COLUMNS = ("month", "avg_rows", "avg_zones", "rate", "expected", "lo", "hi")


def expected_band(
    added: DataFrame,
    zones: DataFrame,
    days: DataFrame,
    tolerance: int = 100,
    lookback: tuple[int, ...] = (31, 62, 92),
    calendar: bool = False,
) -> DataFrame:
    """``(month, avg_rows, avg_zones, rate, expected, lo, hi)`` per audit month."""
    base = _per_audit_month(added, zones, days, lookback, calendar)
    return _band(base, tolerance, lookback).select(*BAND_COLUMNS)


def volume_audit(
    added: DataFrame,
    zones: DataFrame,
    days: DataFrame,
    tolerance: int = 100,
    lookback: tuple[int, ...] = (31, 62, 92),
    calendar: bool = False,
) -> DataFrame:
    """The band and the actual count of each audit month, and a status.

    ``calendar=True`` looks back over the three calendar months before the
    audit month instead of the months the day offsets land on.
    """
    band = _band(_per_audit_month(added, zones, days, lookback, calendar), tolerance, lookback)
    actual = F.col("actual")
    status = (
        F.when(F.col("lo").isNull() | F.col("hi").isNull(), F.lit(SKIP))
        .when(actual.between(F.col("lo"), F.col("hi")), F.lit(PASS))
        .otherwise(F.lit(FAIL))
    )
    return band.select(*BAND_COLUMNS, "actual", status.alias("status"))


def monthly_added(sets: DataFrame) -> DataFrame:
    """New parent rows per month of first sighting (the history every audit month reads)."""
    return added_per_month(sets, "first_seen")


def zone_volume(
    sets: DataFrame,
    as_of: int,
    tolerance: int = 100,
    lookback: tuple[int, ...] = (31, 62, 92),
    calendar: bool = False,
) -> DataFrame:
    """Per zone: this month's new rows against the zone's own three-month average.

    Zones with rows in a look-back month or the audit month take part;
    ``baseline`` sums the look-back months (a repeated month twice) div 3.
    One scan, filtered to the four months, and one grouped aggregate.
    """
    day = date_of(as_of)
    past = lookback_months(as_of, lookback, calendar)
    current = day.replace(day=1)
    month = utc_month("first_seen")
    ranges = [month_bounds(m) for m in {*past, current}]
    in_any = None
    for lo, hi in ranges:
        cond = (F.col("first_seen") >= lo) & (F.col("first_seen") < hi)
        in_any = cond if in_any is None else in_any | cond
    per_zone = (
        sets.where(F.col("zone_id").isNotNull() & in_any)
        .groupBy("zone_id")
        .agg(
            *[F.count_if(month == F.lit(m)).alias(f"_p{i}") for i, m in enumerate(past)],
            F.count_if(month == F.lit(current)).cast("long").alias("actual"),
        )
    )
    total = sum((F.col(f"_p{i}") for i in range(len(past))), F.lit(0))
    baseline = truncated_div(total, F.lit(len(past))).cast("long")
    lo, hi = tolerance_band(F.col("baseline"), tolerance)
    return per_zone.withColumn("baseline", baseline).select(
        F.col("zone_id").cast("long"),
        "baseline",
        lo.cast("long").alias("lo"),
        hi.cast("long").alias("hi"),
        "actual",
        F.when(F.col("actual").between(lo, hi), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
    )
