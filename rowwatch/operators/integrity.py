"""Referential integrity between parent sets and their child tables.

A parent's type routes it to the payload table that must hold its rows; a
signature is optional.  Every parent in scope gets exactly one class:

* ``unknown_type``: its type has no route;
* ``missing_payload``: the routed payload table has no row for it;
* ``signed``: it has a payload and at least one signature;
* ``unsigned``: it has a payload and no signature.

Classification is one shuffle per side.  Parent keys, payload keys (tagged
with their table), signature keys and, on the archive side, link targets are
unioned as ``(key, bits, type)`` and reduced with ``bit_or`` per key.  The
map-side partial aggregate collapses repeated child rows and hot keys before
the exchange, so a key holding a third of all child rows costs one row per
map task, and no join fans payloads out by signatures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowwatch.functions.names import plain_name
from rowwatch.functions.status import FAIL, PASS, SKIP, text, union_all
from rowwatch.spec import DNS_SPEC, AuditSpec

SIGNED = "signed"
UNSIGNED = "unsigned"
MISSING_PAYLOAD = "missing_payload"
UNKNOWN_TYPE = "unknown_type"
CLASSES = (SIGNED, UNSIGNED, MISSING_PAYLOAD, UNKNOWN_TYPE)
FAILING = (MISSING_PAYLOAD, UNKNOWN_TYPE)
UNLINKED = "unlinked"

_PARENT = 1 << 30
_SIGNATURE = 1 << 29
_LINK = 1 << 28


def _payload_bits(spec: AuditSpec) -> dict[str, int]:
    return {name: 1 << i for i, name in enumerate(spec.payload_names)}


def _case(type_col: str, values: dict[int, str]) -> Column:
    whens = " ".join(f"WHEN {code} THEN {v}" for code, v in values.items())
    return F.expr(f"CASE `{type_col}` {whens} END")


def route(type_col: str, spec: AuditSpec = DNS_SPEC) -> Column:
    """The payload table a parent type (column ``type_col``) routes to; NULL when it has none."""
    return _case(type_col, {code: f"'{table}'" for code, table in spec.routes})


def _route_bit(type_col: str, spec: AuditSpec) -> Column:
    bits = _payload_bits(spec)
    return _case(type_col, {code: str(bits[table]) for code, table in spec.routes})


def classify(
    root: DataFrame,
    payload: DataFrame,
    signatures: DataFrame,
    links: DataFrame | None = None,
    bounds: tuple[Column | int, Column | int] | None = None,
    spec: AuditSpec = DNS_SPEC,
) -> DataFrame:
    """``(id, rr_type, class, linked)`` for every parent in scope.

    ``payload`` is ``(set_id, payload)`` with the payload table's name;
    ``signatures`` has ``set_id``; ``links`` (archive side) has the link
    target column, and gives ``linked``, which is NULL without it.
    ``bounds`` limits the scope to ids ``lo..hi`` (both included); the same
    range filter is applied to every input, so children outside it are
    skipped at the scan.
    """
    pbits = _payload_bits(spec)
    bit_of = F.create_map(*[x for name, b in pbits.items() for x in (F.lit(name), F.lit(b))])
    no_type = F.lit(None).cast("int")
    parts = [
        root.select(
            F.col(spec.id_col).alias("key"), F.lit(_PARENT).alias("bits"),
            F.col(spec.type_col).cast("int").alias("rr_type"),
        ),
        payload.select(
            F.col("set_id").alias("key"), F.coalesce(bit_of[F.col("payload")], F.lit(0)).alias("bits"),
            no_type.alias("rr_type"),
        ),
        signatures.select(
            F.col(spec.parent_col).alias("key"), F.lit(_SIGNATURE).alias("bits"), no_type.alias("rr_type")
        ),
    ]
    if links is not None:
        parts.append(
            links.where(F.col(spec.link_target_col).isNotNull()).select(
                F.col(spec.link_target_col).alias("key"), F.lit(_LINK).alias("bits"),
                no_type.alias("rr_type"),
            )
        )
    if bounds is not None:
        lo, hi = bounds
        parts = [p.where(F.col("key").between(lo, hi)) for p in parts]
    keyed = (
        union_all(parts)
        .groupBy("key")
        .agg(F.bit_or("bits").alias("bits"), F.max("rr_type").alias("rr_type"))
        .where((F.col("bits").bitwiseAND(F.lit(_PARENT))) != 0)
    )
    bits = F.col("bits")
    rbit = _route_bit("rr_type", spec)
    cls = (
        F.when(rbit.isNull(), F.lit(UNKNOWN_TYPE))
        .when(bits.bitwiseAND(rbit) == 0, F.lit(MISSING_PAYLOAD))
        .when(bits.bitwiseAND(F.lit(_SIGNATURE)) != 0, F.lit(SIGNED))
        .otherwise(F.lit(UNSIGNED))
    )
    linked = (bits.bitwiseAND(F.lit(_LINK)) != 0) if links is not None else F.lit(None).cast("boolean")
    return keyed.select(
        F.col("key").cast("long").alias("id"), "rr_type", cls.alias("class"), linked.alias("linked")
    )


def class_counts(classified: DataFrame) -> DataFrame:
    """One row: parents per class, parents in scope and parents with no link."""
    c = F.col("class")
    return classified.agg(
        *[F.count_if(c == F.lit(k)).alias(k) for k in CLASSES],
        F.count(F.lit(1)).alias("_in_scope"),
        F.count_if(~F.col("linked")).alias("_unlinked"),
    )


def _gated(counts: DataFrame, run_id: Column, gate: DataFrame) -> DataFrame:
    """The one counts row with the run id and whether its findings are skipped.

    The gate's status for the run is a scalar subquery, so no join is planned.
    """
    status = gate.where(F.col("run_id") == run_id).select(F.max("status")).scalar()
    skip = (F.coalesce(status, F.lit(SKIP)) != F.lit(PASS)) | (F.col("_in_scope") == 0)
    return counts.select(run_id.alias("run_id"), "*", skip.alias("_skip"))


def _emit(g: DataFrame, rows: list[tuple[str, str, Column, Column, Column]]) -> DataFrame:
    """Findings from one gated row: every ``(rule, table, status, observed, detail)`` at once."""
    structs = F.array(
        *[F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), status.alias("status"),
                   obs.cast("long").alias("observed"), detail.alias("detail"))
          for rule, table, status, obs, detail in rows]
    )
    return g.select(F.col("run_id").cast("long"), F.inline(structs)).select(
        "run_id", "rule", "table_name", "status", "observed", "detail"
    )


def _class_rows(prefix: str, table_name: str) -> list[tuple[str, str, Column, Column, Column]]:
    skip = F.col("_skip")
    rows = []
    for k in CLASSES:
        n = F.col(k)
        ok = F.lit(PASS) if k not in FAILING else F.when(n > 0, F.lit(FAIL)).otherwise(F.lit(PASS))
        obs = F.when(skip, F.lit(None)).otherwise(n)
        rows.append((f"{prefix}_{k}", table_name, F.when(skip, F.lit(SKIP)).otherwise(ok), obs,
                     text(f"{k.replace('_', ' ')} parents in scope: ", obs, " of ", F.col("_in_scope"))))
    return rows


def _link_row(table_name: str) -> tuple[str, str, Column, Column, Column]:
    skip, n = F.col("_skip"), F.col("_unlinked")
    obs = F.when(skip, F.lit(None)).otherwise(n)
    status = F.when(skip, F.lit(SKIP)).when(n > 0, F.lit(FAIL)).otherwise(F.lit(PASS))
    return ("archive_linked", table_name, status, obs,
            text("archived parents with no link row: ", obs, " of ", F.col("_in_scope")))


def class_findings(
    counts: DataFrame,
    run_id: Column,
    gate: DataFrame,
    prefix: str,
    table_name: str,
    with_link: bool = False,
) -> DataFrame:
    """Four findings ``{prefix}_{class}`` from :func:`class_counts` (plus ``archive_linked``).

    ``signed`` and ``unsigned`` pass; the two failing classes fail when any
    parent has them; ``archive_linked`` fails when a parent has no link row.
    A closed gate or an empty scope gives SKIP with NULL ``observed``.  All
    findings are generated from the one aggregated row.
    """
    rows = _class_rows(prefix, table_name) + ([_link_row(table_name)] if with_link else [])
    return _emit(_gated(counts, run_id, gate), rows)


def link_finding(counts: DataFrame, run_id: Column, gate: DataFrame, table_name: str) -> DataFrame:
    """``archive_linked`` alone: fail when archived parents in scope have no link row."""
    return _emit(_gated(counts, run_id, gate), [_link_row(table_name)])


def recent_range(root: DataFrame, inserted: int | None, id_col: str = "id") -> tuple[int, int]:
    """``(max(id) - inserted, max(id))`` as numbers, from one aggregate of the id column.

    Literal bounds reach the Parquet scan of every input as pushed filters.
    An empty root or an unknown insert count gives an empty range.
    """
    top = root.agg(F.max(id_col)).first()[0]
    if top is None or inserted is None:
        return 1, 0
    return int(top) - int(inserted), int(top)


def recent_bounds(root: DataFrame, inserted: Column | int, id_col: str = "id") -> tuple[Column, Column]:
    """``(max(id) - inserted, max(id))``: the ids of the rows a run inserted."""
    top = root.select(F.max(id_col)).scalar()
    ins = F.lit(inserted) if isinstance(inserted, int) else inserted
    return top - ins, top


def violations(
    live: DataFrame, archive: DataFrame
) -> DataFrame:
    """``(side, id, rr_type, problem)`` for every failing parent.

    ``live`` and ``archive`` come from :func:`classify`; the archive side
    also reports ``unlinked`` parents, so an archived parent can have two rows.
    """
    def problems(df: DataFrame, side: str) -> DataFrame:
        failing = F.when(F.col("class").isin(list(FAILING)), F.col("class"))
        unlinked = F.when(~F.coalesce(F.col("linked"), F.lit(True)), F.lit(UNLINKED))
        return df.select(
            F.lit(side).alias("side"), "id", "rr_type",
            F.explode(F.filter(F.array(failing, unlinked), lambda x: x.isNotNull())).alias("problem"),
        )

    return problems(live, "live").unionByName(problems(archive, "archive"))


def orphan_children(
    children: dict[str, DataFrame], root: DataFrame, spec: AuditSpec = DNS_SPEC
) -> DataFrame:
    """``(table_name, id, set_id)`` of child rows whose parent is not in ``root``.

    One anti join over a single scan of each table.  Both sides are stored rows,
    so adaptive execution can split a parent id that holds many of them.
    """
    tagged = union_all(
        [df.select(F.lit(name).alias("table_name"), F.col(spec.id_col).alias("id"),
                   F.col(spec.parent_col).alias("set_id"))
         for name, df in children.items()]
    ).where("set_id IS NOT NULL")
    return tagged.join(root.select(F.col(spec.id_col).alias("_pid")), F.col("set_id") == F.col("_pid"), "left_anti")


def live_archive_overlap(live: DataFrame, archive: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Ids present in both root tables, with each copy's last sighting."""
    return live.select(
        F.col(spec.id_col).alias("id"), F.col(spec.last_seen_col).alias("live_last_seen")
    ).join(
        archive.select(F.col(spec.id_col).alias("id"), F.col(spec.last_seen_col).alias("archive_last_seen")),
        "id",
    )


def expiring_signatures(sets: DataFrame, signatures: DataFrame, as_of: int, days: int) -> DataFrame:
    """``(zone_id, signer_name, expiring, sets, next_expiration)`` for signatures about to expire.

    Counts signatures whose expiration lies after ``as_of`` and at most ``days``
    later.  A signer's letters A-Z are lower case and its name ends in a dot.
    A signature without a set, or a set without a zone, counts under no zone.
    """
    soon = signatures.where((F.col("expiration") > as_of) & (F.col("expiration") <= as_of + days * 86400)).select(
        "set_id", plain_name("signer_name").alias("signer_name"), "expiration"
    )
    zones = sets.select(F.col("id").alias("set_id"), "zone_id")
    return soon.join(zones, "set_id", "left").groupBy("zone_id", "signer_name").agg(
        F.count(F.lit(1)).alias("expiring"),
        F.count_distinct("set_id").alias("sets"),
        F.min("expiration").alias("next_expiration"),
    )


def newest_signed_set(
    root: DataFrame, payload: DataFrame, signatures: DataFrame, spec: AuditSpec = DNS_SPEC
) -> int:
    """The largest id of a parent with both routed payload and a signature; -1 when there is none."""
    parents = root.select(F.col(spec.id_col).alias("id"), route(spec.type_col, spec).alias("payload"))
    served = parents.join(payload.select(F.col("set_id").alias("id"), "payload"), ["id", "payload"], "left_semi")
    signed = served.join(signatures.select(F.col(spec.parent_col).alias("id")), "id", "left_semi")
    return signed.agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0]


def signed_set_rows(
    root: DataFrame,
    payload: DataFrame,
    signatures: DataFrame,
    set_id: Column | int,
    spec: AuditSpec = DNS_SPEC,
) -> DataFrame:
    """The three-way join of one parent with its routed payload rows and its signatures.

    One ``(id, rr_type)`` row per payload and signature pair, as the join
    returns it; empty when either side is missing or the type has no route.
    Every input is filtered to the one id before joining.
    """
    sid = F.lit(set_id) if isinstance(set_id, int) else set_id
    parent = root.where(F.col(spec.id_col) == sid).select(
        F.col(spec.id_col).alias("id"), F.col(spec.type_col).alias("rr_type"),
        route(spec.type_col, spec).alias("_route"),
    )
    pay = payload.where(F.col("set_id") == sid).select(
        F.col("set_id").alias("_pset"), F.col("payload").alias("_ptable")
    )
    sig = signatures.where(F.col(spec.parent_col) == sid).select(F.col(spec.parent_col).alias("_sset"))
    return (
        parent.join(pay, (F.col("id") == F.col("_pset")) & (F.col("_route") == F.col("_ptable")))
        .join(sig, F.col("_sset") == F.col("_pset"))
        .select(F.col("id").cast("long"), F.col("rr_type").cast("int"))
    )


def sample_recent(
    roots: dict[str, DataFrame],
    inserted: dict[str, Column | int | None],
    n: int = 1,
    seed: int = 0,
    id_col: str = "id",
) -> DataFrame:
    """``(table_name, id)``: up to ``n`` existing ids per table from its newest ``inserted`` ids.

    The range is ``max(id) - inserted .. max(id)``; ids missing from the table
    are never drawn.  The draw orders by a seeded hash, so equal inputs and
    seed give equal rows; each table is a top-``n`` that every partition
    pre-selects, so no group is gathered into one task.  A negative
    ``inserted`` draws nothing.
    """
    parts = []
    for name, df in roots.items():
        value = inserted[name]
        if value is None or isinstance(value, int):
            lo, hi = recent_range(df, value, id_col)
            keep = F.lit(value is not None and value >= 0)
        else:
            lo, hi = recent_bounds(df, value, id_col)
            keep = value >= 0
        parts.append(
            df.where(F.col(id_col).between(lo, hi) & keep)
            .select(F.lit(name).alias("table_name"), F.col(id_col).cast("long").alias("id"))
            .orderBy(F.xxhash64(F.lit(seed), F.col("id")), F.col("id"))
            .limit(n)
        )
    return union_all(parts)


def sets_without_zone(sets: DataFrame, zones: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """``(id, zone_id, problem)`` for parent rows with no zone id or one no zone row has: one anti join."""
    rows = sets.select(F.col(spec.id_col).alias("id"), F.col(spec.zone_col).alias("zone_id"))
    problem = F.when(F.col("zone_id").isNull(), F.lit("no_zone_id")).otherwise(F.lit("unknown_zone"))
    return rows.join(
        zones.select(F.col(spec.id_col).alias("_zid")), F.col("zone_id") == F.col("_zid"), "left_anti"
    ).select("id", "zone_id", problem.alias("problem"))


def misfiled_payload(
    sets: DataFrame, payload_rows: DataFrame, table_name: str, spec: AuditSpec = DNS_SPEC
) -> DataFrame:
    """Payload rows filed under a table other than the one their set's type routes to.

    ``payload_rows`` has ``(id, set_id, payload)``.  ``expected`` is the routed
    table, NULL when the set's type has no route (then every row is
    misfiled).  Rows whose set is missing are orphans, not misfiled.  One join
    over a single scan of each table; adaptive execution splits a hot set.
    """
    parents = sets.select(F.col(spec.id_col).alias("_sid"), route(spec.type_col, spec).alias("expected"))
    rows = payload_rows.join(parents, F.col("set_id") == F.col("_sid")).where(
        F.col("expected").isNull() | (F.col("expected") != F.col("payload"))
    )
    return rows.select(
        F.lit(table_name).alias("table_name"), F.col("id").cast("long"), F.col("set_id").cast("long"),
        F.col("payload").alias("rr_table"), "expected",
    )


def signature_times(signatures: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, set_id, inception, expiration)`` of signatures that expire before they start."""
    return union_all(
        [
            df.where(F.col("expiration") < F.col("inception")).select(
                F.lit(name).alias("table_name"), "id", "set_id", "inception", "expiration"
            )
            for name, df in signatures.items()
        ]
    )


def repeated_links(link: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Link rows recorded more than once for the same set and archived set.

    ``(set_id, exp_set_id, copies, first_seen, last_seen)`` per repeated pair
    (a NULL archived-set id is a value of its own); one grouped aggregate
    whose partial step combines a hot pair before the shuffle.
    """
    seen = F.col(spec.link_seen_col)
    return (
        link.groupBy(spec.parent_col, spec.link_target_col)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen"))
        .where(F.col("copies") > 1)
        .select(
            F.col(spec.parent_col).alias("set_id"), F.col(spec.link_target_col).alias("exp_set_id"),
            F.col("copies").cast("long"), F.col("first_seen").cast("long"), F.col("last_seen").cast("long"),
        )
    )


def repeated_payload(payload_rows: dict[str, DataFrame], spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Payload records stored more than once under one set with the same data (each copy a new id).

    ``(table_name, set_id, rr_table, rdata, copies)``; NULL data is a value of
    its own.  One grouped aggregate per table, whose partial step combines a
    hot set before the shuffle.
    """
    return union_all(
        [
            df.groupBy(spec.parent_col, "rr_table", "rdata")
            .agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), F.col(spec.parent_col).alias("set_id"),
                    "rr_table", "rdata", "copies")
            for name, df in payload_rows.items()
        ]
    )
