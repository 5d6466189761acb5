"""Monitored zones: their parents, their security chain and lasting shifts in their volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowwatch.functions.names import plain_name
from rowwatch.functions.status import union_all
from rowwatch.functions.time import utc_month
from rowwatch.spec import DNS_SPEC, AuditSpec

_KEYS, _SIGNED, _DS, _KEY_RECORD, _DS_RECORD = 1, 2, 4, 8, 16


def security_status(
    zones: DataFrame, sets: DataFrame, payload: DataFrame, signatures: DataFrame, as_of: int, spec: AuditSpec = DNS_SPEC
) -> DataFrame:
    """Whether each zone has keys, a signature over them that is valid at ``as_of``, and a delegation signer.

    Key and delegation sets, their records and the valid signatures meet in one
    grouped aggregate by set id, so repeated rows and hot sets collapse before
    the shuffle.  The sets' findings then meet by name; the zones join last.
    """
    types = {table: code for code, table in spec.routes}
    kind = F.when(F.col(spec.type_col) == types["dnskey"], _KEYS).when(F.col(spec.type_col) == types["ds"], _DS)
    record = F.when(F.col("rr_table") == "dnskey", _KEY_RECORD).when(F.col("rr_table") == "ds", _DS_RECORD)
    valid = signatures.where((F.col("inception") <= as_of) & (F.col("expiration") >= as_of))
    no_name = F.lit(None).cast("string").alias("name")
    found = union_all([
        sets.select(F.col(spec.id_col).alias("id"), kind.alias("marks"), plain_name("owner_name").alias("name")),
        payload.select(F.col(spec.parent_col).alias("id"), record.alias("marks"), no_name),
        valid.select(F.col(spec.parent_col).alias("id"), F.lit(_SIGNED).alias("marks"), no_name),
    ]).where("marks IS NOT NULL").groupBy("id").agg(F.bit_or("marks").alias("marks"), F.max("name").alias("name"))

    def all_of(*marks: int):
        return F.max(F.col("marks").bitwiseAND(F.lit(sum(marks))) == sum(marks))

    by_name = found.where("name IS NOT NULL").groupBy("name").agg(
        all_of(_KEYS, _KEY_RECORD).alias("has_keys"),
        all_of(_KEYS, _KEY_RECORD, _SIGNED).alias("keys_signed"),
        all_of(_DS, _DS_RECORD).alias("has_ds"),
    )
    status = (
        F.when(F.col("keys_signed") & F.col("has_ds"), "secure").when(F.col("keys_signed"), "island")
        .when(F.col("has_ds"), "bogus").otherwise("insecure")
    )
    named = zones.select(F.col(spec.id_col).alias("zone_id"), "zone_name", plain_name("zone_name").alias("name"))
    return (
        named.join(by_name, "name", "left").na.fill(False, ["has_keys", "keys_signed", "has_ds"])
        .select("zone_id", "zone_name", "has_keys", "keys_signed", "has_ds", status.alias("status"))
    )


PARENT_SALTS = 16


def closest_parents(zones: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """``(zone_id, parent_id, parent_name)``: the monitored zone with the longest ancestor of each name.

    Each name is joined by equality with every ancestor it has; the longest hit
    wins.  Most names share a few ancestors, so the join is salted.  The root
    is an ancestor of all other names and is looked up once instead.
    """
    names = zones.select(F.col(spec.id_col).alias("zone_id"), plain_name("zone_name").alias("name"), "zone_name")
    bearers = names.groupBy("name").agg(F.min(F.struct("zone_id", "zone_name")).alias("parent"))
    root = bearers.where("name = '.'").select("parent").scalar()
    labels = F.split("name", r"\.")
    # 'a.b.test.' has the labels a, b, test and an empty last one: ancestors b.test. and test.
    ancestors = F.when(F.size("labels") > 2, F.transform(
        F.sequence(F.lit(2), F.size("labels") - 1),
        lambda i: F.array_join(F.slice("labels", i, F.size("labels") - i + 1), "."),
    ))
    asked = (
        names.withColumn("labels", labels)
        .select("zone_id", F.explode(ancestors).alias("name"))
        .where("name <> '.'")
        .withColumn("salt", F.pmod(F.xxhash64("zone_id"), F.lit(PARENT_SALTS)).cast("int"))
    )
    held = bearers.where("name <> '.'").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(PARENT_SALTS - 1))))
    hits = asked.join(held, ["name", "salt"]).groupBy("zone_id").agg(F.max_by("parent", F.length("name")).alias("found"))
    closest = F.coalesce("found", F.when(F.col("name") != ".", root))
    return names.join(hits, "zone_id", "left").withColumn("closest", closest).select(
        "zone_id", F.col("closest.zone_id").alias("parent_id"), F.col("closest.zone_name").alias("parent_name")
    )


def volume_shifts(sets: DataFrame, last_month: dt.date, tolerance: int, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Months in which a zone's number of new sets left its recent level, up or down.

    Two running sums per zone collect how far each month lies above or below
    the mean of the three months before, less a slack of a quarter of that
    mean.  When one exceeds ``tolerance``, the month is a change point, both
    sums start again, and later means use only months from this one on.  A
    zone's months are one short array, at most one entry per calendar month, and
    are folded with a built-in higher-order function.
    """
    counted = (
        sets.where(F.col(spec.zone_col).isNotNull())
        .groupBy(spec.zone_col, utc_month(spec.first_seen_col).alias("month"))
        .agg(F.count("*").alias("n"))
        .where(F.col("month") <= F.lit(last_month))
        .groupBy(spec.zone_col)
        .agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("counts"))
    )
    x = F.col("x")

    def judge(state, i):
        mean = F.call_function("div", x[i - 1] + x[i - 2] + x[i - 3], F.lit(3))
        slack = F.call_function("div", mean, F.lit(4))
        up = F.greatest(F.lit(0), state.up + x[i] - mean - slack)
        down = F.greatest(F.lit(0), state.down + mean - x[i] - slack)
        shift = F.struct(
            i.alias("at"), F.when(up > tolerance, "up").otherwise("down").alias("direction"), mean.alias("baseline")
        )
        shifted = _sums(F.lit(0), F.lit(0), i, F.concat(state.found, F.array(shift)))
        return (
            F.when(i - state.since < 3, state)
            .when((up > tolerance) | (down > tolerance), shifted)
            .otherwise(_sums(up, down, state.since, state.found))
        )

    nothing = F.array().cast("array<struct<at:int,direction:string,baseline:bigint>>")
    shifts = F.aggregate(
        F.sequence(F.lit(3), F.size("x") - 1), _sums(F.lit(0), F.lit(0), F.lit(0), nothing), judge, lambda s: s.found
    )
    return (
        counted.withColumn("months", F.sequence("first", F.lit(last_month), F.expr("INTERVAL 1 MONTH")))
        .withColumn("x", F.transform("months", lambda m: F.coalesce(F.try_element_at("counts", m), F.lit(0).cast("long"))))
        .where(F.size("x") > 3)
        .select(spec.zone_col, "months", "x", F.explode(shifts).alias("shift"))
        .select(
            spec.zone_col, F.expr("months[shift.at]").alias("month"), "shift.direction", "shift.baseline",
            F.expr("x[shift.at]").alias("actual"),
        )
    )


def _sums(up: Column, down: Column, since: Column, found: Column) -> Column:
    """Both running sums, the first month that counts for means, and the shifts found so far."""
    return F.struct(
        up.cast("long").alias("up"), down.cast("long").alias("down"), since.cast("int").alias("since"), found.alias("found")
    )
