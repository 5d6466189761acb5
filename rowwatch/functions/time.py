"""Time handling for epoch-second columns.

Every time in the audited tables is epoch seconds (UTC).  Calendar periods
are UTC periods, computed from the numbers alone, so results never depend on
the session or machine time zone.  Period filters are emitted as half-open
epoch ranges on the bare column, which Parquet row-group statistics can skip
on; wrapping the column in date functions would only push ``IS NOT NULL``.
"""

from __future__ import annotations

import calendar
import datetime as dt
import time

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch(c: Column | str) -> Column:
    """Epoch seconds as a timestamp (an instant; NULL stays NULL)."""
    return F.timestamp_seconds(_col(c))


def to_epoch(c: Column | str) -> Column:
    """A timestamp or timestamp-without-zone as epoch seconds."""
    return F.unix_seconds(_col(c).cast("timestamp"))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(DAY)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """The first day of the UTC calendar month of an epoch-seconds column."""
    return F.trunc(utc_date(c), "MM")


def truncated_div(a: Column, b: Column) -> Column:
    """``a div b`` truncating toward zero; NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def tolerance_band(x: Column, tol: int | Column) -> tuple[Column, Column]:
    """``[max(0, x - tol), x + tol]``; both NULL when ``x`` is NULL."""
    tol = F.lit(tol) if isinstance(tol, int) else tol
    return F.when(x.isNotNull(), F.greatest(x - tol, F.lit(0))), x + tol


def days_back(c: Column | str, days: int) -> Column:
    """Epoch seconds ``days`` whole days (of 86400 s) before ``c``, keeping the time of day."""
    return _col(c) - F.lit(days * DAY)


def in_range(c: Column | str, lo: int | Column, hi: int | Column) -> Column:
    """``lo <= c < hi`` for an epoch-seconds column."""
    c = _col(c)
    return (c >= lo) & (c < hi)


# ---- parameters resolved on the driver (they fold into literals) -------------


def audit_clock() -> int:
    """The current instant in epoch seconds, to be read once per run and passed as ``as_of``.

    Plans never read the clock themselves, so a run can be replayed for any
    instant and gives the same answer whenever it runs.
    """
    return int(time.time())


def epoch_of(value: dt.date | dt.datetime) -> int:
    """UTC epoch seconds of a date (midnight) or a naive-UTC/aware datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            return int(value.timestamp())
        return calendar.timegm(value.timetuple())
    return calendar.timegm(value.timetuple())


def date_of(epoch: int) -> dt.date:
    """The UTC date of epoch seconds."""
    return dt.datetime.fromtimestamp(epoch, dt.timezone.utc).date()


def month_start(value: dt.date) -> dt.date:
    return value.replace(day=1)


def next_month(value: dt.date) -> dt.date:
    first = value.replace(day=1)
    return (first.replace(year=first.year + 1, month=1) if first.month == 12
            else first.replace(month=first.month + 1))


def parse_month(month: str | dt.date) -> dt.date:
    """``'2019-07'`` or a date -> the first day of that month."""
    if isinstance(month, dt.date):
        return month.replace(day=1)
    year, mon = month.split("-")[:2]
    return dt.date(int(year), int(mon), 1)


def month_bounds(month: str | dt.date) -> tuple[int, int]:
    """Half-open UTC epoch range of a calendar month."""
    first = parse_month(month)
    return epoch_of(first), epoch_of(next_month(first))


def day_bounds(day: str | dt.date) -> tuple[int, int]:
    """Half-open UTC epoch range of a calendar day."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = epoch_of(day)
    return start, start + DAY


def _months_before(first: dt.date, k: int) -> dt.date:
    index = first.year * 12 + first.month - 1 - k
    return dt.date(index // 12, index % 12 + 1, 1)


def lookback_months(
    as_of: int, days: tuple[int, ...] = (31, 62, 92), calendar: bool = False
) -> list[dt.date]:
    """The look-back months of the UTC date of ``as_of``.

    By default, the months holding that date minus each day offset.  Offsets
    in days can skip or repeat a month: 2019-03-01 gives January, December
    and November; 2019-10-01 gives August, July and July.  With
    ``calendar=True`` they are the calendar months just before it, as many as
    there are offsets.
    """
    base = date_of(as_of)
    if calendar:
        return [_months_before(month_start(base), k + 1) for k in range(len(days))]
    return [month_start(base - dt.timedelta(days=d)) for d in days]


def lookback_month_cols(
    audit_day: Column, days: tuple[int, ...] = (31, 62, 92), calendar: bool = False
) -> list[Column]:
    """Column form of :func:`lookback_months` for a DATE column."""
    if calendar:
        return [F.add_months(F.trunc(audit_day, "MM"), -(k + 1)) for k in range(len(days))]
    return [F.trunc(F.date_sub(audit_day, d), "MM") for d in days]
