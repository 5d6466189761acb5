"""Every set ever observed, live or archived, with its records, signatures and changes.

A set that is in both root tables, as from an extract taken mid-move, counts as
archived: its values, records and signatures then come from the archive alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.functions.names import plain_name
from rowwatch.functions.status import union_all
from rowwatch.functions.time import DAY
from rowwatch.operators.integrity import MISSING_PAYLOAD, SIGNED, UNKNOWN_TYPE, UNSIGNED, route
from rowwatch.operators.timeline import greatest_before
from rowwatch.spec import DNS_SPEC, AuditSpec


def both_sides(live: DataFrame, archive: DataFrame) -> DataFrame:
    """The rows of both tables with a flag ``archived``."""
    return live.withColumn("archived", F.lit(False)).unionByName(archive.withColumn("archived", F.lit(True)))


def observed_sets(live: DataFrame, archive: DataFrame, *columns: str) -> DataFrame:
    """``(id, archived, *columns)``: one row per set id, from the archive where it holds the id.

    One grouped aggregate over both tables; no join.
    """
    chosen = F.max(F.struct("archived", *columns)).alias("row")
    return both_sides(live, archive).groupBy("id").agg(chosen).select("id", "row.*")


def with_payload(sets: DataFrame, payload: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Add ``records`` and ``has_payload`` to observed sets.

    ``payload`` holds the payload rows of both sides with ``archived``.  Only
    rows of the set's side and of the table its type routes to count.
    ``records`` lists their distinct data in code-point order.  Repeated rows
    are dropped before a set's rows meet, so a set with a large share of all
    rows is spread over many tasks until only its own list is left.
    """
    lists = (
        payload.select("archived", spec.parent_col, "rr_table", "rdata")
        .distinct()
        .groupBy(F.col(spec.parent_col).alias("id"))
        .agg(F.collect_list(F.struct("archived", "rr_table", "rdata")).alias("stored"))
    )
    fitting = F.filter(
        F.coalesce("stored", F.array()),
        lambda r: (r.archived == F.col("archived")) & (r.rr_table == F.col("routed")),
    )
    data = F.array_sort(F.filter(F.transform("fitting", lambda r: r.rdata), lambda x: x.isNotNull()))
    return (
        sets.withColumn("routed", route(spec.type_col, spec))
        .join(lists, "id", "left")
        .withColumn("fitting", F.when(F.col("routed").isNotNull(), fitting))
        .withColumn("records", F.coalesce(data, F.array().cast("array<string>")))
        .withColumn("has_payload", F.coalesce(F.size("fitting") > 0, F.lit(False)))
        .drop("stored", "fitting")
    )


def set_history(
    sets: DataFrame, payload: DataFrame, signatures: DataFrame, zones: DataFrame, spec: AuditSpec = DNS_SPEC
) -> DataFrame:
    """One row per observed set: where it is, its zone's name, data, signatures and integrity class.

    ``sets`` comes from :func:`observed_sets`; ``payload`` and ``signatures``
    hold the rows of both sides with ``archived``.
    """
    signed = signatures.groupBy(F.col(spec.parent_col).alias("id")).agg(
        F.count_if(F.col("archived")).alias("in_archive"), F.count_if(~F.col("archived")).alias("in_live")
    )
    names = zones.select(F.col(spec.id_col).alias(spec.zone_col), "zone_name")
    count = F.coalesce(F.when(F.col("archived"), F.col("in_archive")).otherwise(F.col("in_live")), F.lit(0))
    cls = (
        F.when(F.col("routed").isNull(), UNKNOWN_TYPE)
        .when(~F.col("has_payload"), MISSING_PAYLOAD)
        .when(F.col("signatures") > 0, SIGNED)
        .otherwise(UNSIGNED)
    )
    return (
        with_payload(sets, payload, spec)
        .join(signed, "id", "left")
        .withColumn("signatures", count)
        .join(names, spec.zone_col, "left")
        .select(
            "id", F.when(F.col("archived"), "archive").otherwise("live").alias("side"), "zone_name", "owner_name",
            spec.type_col, spec.first_seen_col, spec.last_seen_col, "records", "signatures", cls.alias("class"),
        )
    )


def record_changes(sets: DataFrame, payload: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """What came and went whenever the records of one owner and type were replaced.

    Sets of one owner name and type follow each other by first sighting, then
    id; a set whose data differ from those of the set before gives a row.  Sets
    without data, route or owner name are passed over.
    """
    states = with_payload(sets, payload, spec).where((F.size("records") > 0) & F.col("owner_name").isNotNull())
    states = states.select(
        "id", plain_name("owner_name").alias("owner_name"), spec.type_col, F.col(spec.first_seen_col).alias("changed_at"), "records"
    )
    before = F.struct("changed_at", "id", "records")
    followed = greatest_before(
        states, ["owner_name", spec.type_col], "changed_at", ["id"], {"previous": before}, width=30 * DAY
    )
    return followed.where(F.col("previous.records") != F.col("records")).select(
        "id", F.col("previous.id").alias("previous_id"), "owner_name", spec.type_col, "changed_at",
        F.array_except("records", "previous.records").alias("added"),
        F.array_except("previous.records", "records").alias("removed"),
    )


def first_sightings(live: DataFrame, archive: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """``(id, at)``: each set once, at the smaller of its first sightings."""
    ids = [df.select(spec.id_col, spec.first_seen_col) for df in (live, archive)]
    return union_all(ids).groupBy(spec.id_col).agg(F.min(spec.first_seen_col).alias("at"))


def uncovered_periods(sets: DataFrame, signatures: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """``(id, side, gap_start, gap_end, signed)``: observed periods without a valid signature.

    A set is observed from its first to its last sighting, both included.  Each
    set opens and closes its own observation on the time axis of its signatures;
    a gap lies before every entry that starts later than all before it have
    reached.  Signatures of the side the set is not on have no opening entry and
    so give nothing.  Sets never signed are one gap and skip the time axis.
    """
    first = F.col(spec.first_seen_col)
    observed = sets.select(
        "id", "archived", first.alias("first"),
        F.greatest(F.coalesce(spec.last_seen_col, first), first).alias("last"),
    )
    stored = signatures.select(F.col(spec.parent_col).alias("id"), "archived", "inception", "expiration")
    owners = stored.groupBy("id").agg(
        F.max(F.col("archived")).alias("in_archive"), F.max(~F.col("archived")).alias("in_live")
    )
    signed = F.coalesce(F.when(F.col("archived"), F.col("in_archive")).otherwise(F.col("in_live")), F.lit(False))
    observed = observed.join(owners, "id", "left").select("id", "archived", "first", "last", signed.alias("signed"))
    beginning, end = F.lit(-(1 << 62)), F.lit(1 << 62)
    bounds = F.inline(F.array(
        F.struct(beginning.alias("start"), (F.col("first") - 1).alias("until"), F.lit(True).alias("opened")),
        F.struct((F.col("last") + 1).alias("start"), end.alias("until"), F.lit(True).alias("opened")),
    ))
    valid = (
        stored.where("inception <= expiration")
        .groupBy("id", "archived", F.col("inception").alias("start"))
        .agg(F.max("expiration").alias("until"))
        .withColumn("opened", F.lit(False))
    )
    entries = observed.where("signed").select("id", "archived", bounds).unionByName(valid)
    reached = greatest_before(
        entries, ["id", "archived"], "start", ["until"], {"reached": F.col("until"), "inside": F.col("opened")}
    )
    gaps = reached.where("inside AND start > reached + 1").select(
        "id", "archived", (F.col("reached") + 1).alias("gap_start"), (F.col("start") - 1).alias("gap_end"), F.lit(True).alias("signed")
    )
    never = observed.where("NOT signed").select(
        "id", "archived", F.col("first").alias("gap_start"), F.col("last").alias("gap_end"), "signed"
    )
    return gaps.unionByName(never).select(
        "id", F.when(F.col("archived"), "archive").otherwise("live").alias("side"), "gap_start", "gap_end", "signed"
    )
