"""Profiling queries over the set tables: sightings, recent rows, per-zone counts.

Period filters are half-open epoch ranges on the bare column (pushed to the
Parquet scan); "newest n" queries are an ordered limit, which Spark plans as
a per-partition top-n merged once (``TakeOrderedAndProject``).  Per-zone
counts are hash aggregates with a map-side partial step, so a zone holding
a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowwatch.functions.status import label_range
from rowwatch.functions.time import DAY, from_epoch, in_range, month_bounds, parse_month, utc_month


def seen_times(sets: DataFrame) -> DataFrame:
    """``(id, first_seen, last_seen)`` with the sightings as timestamps."""
    return sets.select(
        "id", from_epoch("first_seen").alias("first_seen"), from_epoch("last_seen").alias("last_seen")
    )


def seen_after(sets: DataFrame, column: str, instant: int) -> DataFrame:
    """Rows whose ``column`` is strictly after a fixed instant."""
    return sets.where(F.col(column) > F.lit(instant))


def seen_before(sets: DataFrame, column: str, instant: int) -> DataFrame:
    """Rows whose ``column`` is strictly before an instant (the audit time)."""
    return sets.where(F.col(column) < F.lit(instant))


def seen_within(sets: DataFrame, column: str, anchor: int, days: int) -> DataFrame:
    """Rows whose ``column`` is strictly after ``anchor - days``; there is no upper bound."""
    return sets.where(F.col(column) > F.lit(anchor - days * DAY))


def newest(sets: DataFrame, n: int, where: Column | None = None) -> DataFrame:
    """The ``n`` rows with the largest ids (after an optional filter), as :func:`seen_times`."""
    rows = sets if where is None else sets.where(where)
    return seen_times(rows.orderBy(F.col("id").desc()).limit(n))


def active_counts(sets: DataFrame, anchor: int, horizons: tuple[int, ...] = (7, 30)) -> DataFrame:
    """One row: rows last seen strictly after ``anchor - d`` days, for each horizon, in one scan.

    There is no upper bound, and a NULL last sighting never counts.
    """
    last = F.col("last_seen")
    widest = anchor - max(horizons) * DAY
    return sets.where(last > F.lit(widest)).agg(
        *[F.count_if(last > F.lit(anchor - d * DAY)).cast("long").alias(f"active_{d}d") for d in horizons]
    ).select(F.lit(anchor).cast("long").alias("anchor"), "*")


def count_in_period(sets: DataFrame, lo: int, hi: int, column: str, extra: Column | None = None) -> DataFrame:
    """One row ``n``: rows whose ``column`` lies in ``[lo, hi)`` (and ``extra``)."""
    rows = sets.where(in_range(column, lo, hi))
    if extra is not None:
        rows = rows.where(extra)
    return rows.agg(F.count(F.lit(1)).cast("long").alias("n"))


def per_zone(sets: DataFrame) -> DataFrame:
    """``(zone_id, set_count)``; NULL zone ids form one group."""
    return sets.groupBy("zone_id").agg(F.count(F.lit(1)).cast("long").alias("set_count"))


def zone_counts_for_month(sets: DataFrame, month: str) -> DataFrame:
    """Per zone, rows first seen in the month and the earliest such sighting."""
    lo, hi = month_bounds(month)
    return (
        sets.where(in_range("first_seen", lo, hi))
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("set_count"),
            F.min("first_seen").cast("long").alias("first_seen_min"),
        )
    )


def zone_average_for_month(sets: DataFrame, month: str) -> DataFrame:
    """One row: the mean of the month's per-zone counts (zones with no rows left out)."""
    first = parse_month(month)
    return zone_counts_for_month(sets, month).agg(
        F.avg("set_count").cast("double").alias("avg_per_zone")
    ).select(F.lit(first).alias("month"), "avg_per_zone")


def zone_average_check(sets: DataFrame, month: str, lo: int = 6, hi: int = 10) -> DataFrame:
    """PASS when the month's mean per-zone count lies in ``[lo, hi]``; FAIL otherwise or when NULL."""
    avg = zone_average_for_month(sets, month)
    return avg.select("month", "avg_per_zone", label_range(F.col("avg_per_zone"), lo, hi).alias("result"))


def links_in_month(link: DataFrame, month: str) -> DataFrame:
    """Link rows seen in the month whose archived-set id is set."""
    lo, hi = month_bounds(month)
    return link.where(in_range("seen", lo, hi) & F.col("exp_set_id").isNotNull()).select(
        "id", from_epoch("seen").alias("seen"), "set_id", "exp_set_id"
    )


def lookup(df: DataFrame, column: str, value: Column | int | str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (an id, a run id, a table name ...)."""
    return df.where(F.col(column) == (value if isinstance(value, Column) else F.lit(value)))


def lookup_type(sets: DataFrame, set_id: Column | int) -> DataFrame:
    """The row with the given id, if any: ``(id, rr_type)``."""
    return lookup(sets, "id", set_id).select("id", "rr_type")


def added_per_month(sets: DataFrame, column: str = "first_seen") -> DataFrame:
    """``(month, added)`` for every UTC month holding at least one sighting."""
    return (
        sets.where(F.col(column).isNotNull())
        .groupBy(utc_month(column).alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("added"))
    )


def per_zone_month(sets: DataFrame) -> DataFrame:
    """``(zone_id, month, added)`` per zone and UTC month of first sighting."""
    return sets.groupBy("zone_id", utc_month("first_seen").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("added")
    )


def stale_sightings(sets: DataFrame, as_of: int) -> DataFrame:
    """``(id, zone_id, first_seen, last_seen, problem)`` for sightings that cannot be right.

    ``seen_backwards``: the last sighting precedes the first;
    ``first_seen_in_future`` / ``last_seen_in_future``: a sighting after the
    audit time (a skewed crawler clock).  A set can have several problems.
    """
    first, last = F.col("first_seen"), F.col("last_seen")
    problems = F.array(
        F.when(last < first, F.lit("seen_backwards")),
        F.when(first > F.lit(as_of), F.lit("first_seen_in_future")),
        F.when(last > F.lit(as_of), F.lit("last_seen_in_future")),
    )
    return sets.where((last < first) | (first > F.lit(as_of)) | (last > F.lit(as_of))).select(
        "id", "zone_id", "first_seen", "last_seen",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    )


# Leading and trailing blanks, tabs, carriage returns and line feeds of a zone-list line.
EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def normalized_zone_name(c: Column) -> Column:
    """A zone name as the monitoring compares it: trimmed, lower-cased, ending in one dot."""
    trimmed = F.lower(F.regexp_replace(c, EDGE_BLANKS, ""))
    return F.when(trimmed.endswith("."), trimmed).otherwise(F.concat(trimmed, F.lit(".")))


def zone_list_names(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """``(name, lines, monitored)``: the distinct names of a zone list, normalized.

    Empty lines and comment lines (starting with ``#``) are dropped; ``lines``
    is how many input lines give the name; ``monitored`` says whether the zone
    table already holds it (names there normalized the same way).  The list
    and the zone names are each reduced to distinct names before they meet.
    """
    trimmed = F.regexp_replace(F.col("value"), EDGE_BLANKS, "")
    names = (
        lines.where((trimmed != F.lit("")) & ~trimmed.startswith("#"))
        .groupBy(normalized_zone_name(F.col("value")).alias("name"))
        .agg(F.count(F.lit(1)).cast("long").alias("lines"))
    )
    known = zones.select(normalized_zone_name(F.col("zone_name")).alias("_known")).distinct()
    return names.join(known, F.col("name") == F.col("_known"), "left").select(
        "name", "lines", F.col("_known").isNotNull().alias("monitored")
    )
