"""Hand-worked cases of the monthly forecast band, its truncations and its SKIPs."""

from __future__ import annotations

import datetime as dt

import pytest

from rowwatch.functions.time import lookback_months, epoch_of
from rowwatch.operators import volume as V

AUDIT = dt.date(2019, 6, 15)  # look-back months: May, April, March


def frames(spark, added, zones):
    months = [dt.date(2019, 5, 1), dt.date(2019, 4, 1), dt.date(2019, 3, 1)]
    a = spark.createDataFrame(
        [(m, n) for m, n in zip(months, added)] + [(dt.date(2019, 6, 1), 1200)], "month date, added long"
    )
    zm = [dt.date(2019, 6, 1), *months]
    z = spark.createDataFrame([(m, n) for m, n in zip(zm, zones) if n is not None], "month date, zone_count long")
    return a, z, V.audit_days(spark, [AUDIT])


@pytest.mark.parametrize(
    "added,zones,band",
    [
        ((900, 1000, 1100), (120, 100, 100, 100), (1200, 1100, 1300)),
        ((900, 1000, 1100), (120, 100, 0, 100), (960, 860, 1060)),
        ((50, 50, 50), (100, 100, 100, 100), (0, 0, 100)),
        ((0, 0, 0), (100, 100, 100, 100), (None, None, None)),
        ((900, 1000, 1100), (None, 100, 100, 100), (None, None, None)),
        ((900, 1000, 1100), (0, 0, 100, 100), (None, None, None)),
    ],
)
def test_band(spark, added, zones, band):
    a, z, days = frames(spark, added, zones)
    row = V.volume_audit(a, z, days).collect()[0]
    assert (row.expected, row.lo, row.hi) == band
    assert row.status == ("SKIP" if band[0] is None else ("PASS" if band[1] <= 1200 <= band[2] else "FAIL"))


def test_band_edges_are_inclusive(spark):
    for actual, status in ((1100, "PASS"), (1300, "PASS"), (1099, "FAIL"), (1301, "FAIL")):
        months = [dt.date(2019, m, 1) for m in (5, 4, 3)]
        a = spark.createDataFrame(
            list(zip(months, (900, 1000, 1100))) + [(dt.date(2019, 6, 1), actual)], "month date, added long"
        )
        z = spark.createDataFrame(
            [(dt.date(2019, 6, 1), 120)] + [(m, 100) for m in months], "month date, zone_count long"
        )
        row = V.volume_audit(a, z, V.audit_days(spark, [AUDIT])).collect()[0]
        assert row.status == status


def test_lookback_months_skip_and_repeat():
    assert lookback_months(epoch_of(dt.date(2019, 3, 1))) == [
        dt.date(2019, 1, 1), dt.date(2018, 12, 1), dt.date(2018, 11, 1)]
    assert lookback_months(epoch_of(dt.date(2019, 10, 1))) == [
        dt.date(2019, 8, 1), dt.date(2019, 7, 1), dt.date(2019, 7, 1)]


def test_repeated_month_counts_twice(spark):
    a = spark.createDataFrame([(dt.date(2019, 8, 1), 30), (dt.date(2019, 7, 1), 60)], "month date, added long")
    days = V.audit_days(spark, [dt.date(2019, 10, 1)])
    row = V.trailing_baseline(a, days).collect()[0]
    assert (row.added_sum, row.avg_rows) == (150, 50)


def test_calendar_lookback_never_skips_or_repeats():
    assert lookback_months(epoch_of(dt.date(2019, 3, 1)), calendar=True) == [
        dt.date(2019, 2, 1), dt.date(2019, 1, 1), dt.date(2018, 12, 1)]
    assert lookback_months(epoch_of(dt.date(2019, 10, 31)), calendar=True) == [
        dt.date(2019, 9, 1), dt.date(2019, 8, 1), dt.date(2019, 7, 1)]


def test_calendar_lookback_in_the_plan(spark):
    a = spark.createDataFrame(
        [(dt.date(2019, 9, 1), 90), (dt.date(2019, 8, 1), 30), (dt.date(2019, 7, 1), 60)], "month date, added long")
    days = V.audit_days(spark, [dt.date(2019, 10, 1)])
    by_days = V.trailing_baseline(a, days).collect()[0]
    by_calendar = V.trailing_baseline(a, days, calendar=True).collect()[0]
    assert (by_days.added_sum, by_days.m1, by_days.m3) == (150, dt.date(2019, 8, 1), dt.date(2019, 7, 1))
    assert (by_calendar.added_sum, by_calendar.m1, by_calendar.m3) == (180, dt.date(2019, 9, 1), dt.date(2019, 7, 1))
