"""Declared schemas of the source tables and of the tables the audits write.

Times are epoch seconds (UTC) in BIGINT columns; ids and counts are BIGINT so
counts over very large tables never overflow 32 bits.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


_SET = (
    ("id", LongType),
    ("zone_id", LongType),
    ("owner_name", StringType),
    ("rr_type", IntegerType),
    ("ttl", IntegerType),
    ("first_seen", LongType),
    ("last_seen", LongType),
)
_PAYLOAD = (
    ("id", LongType),
    ("set_id", LongType),
    ("rr_table", StringType),
    ("rdata", StringType),
)
_SIGNATURE = (
    ("id", LongType),
    ("set_id", LongType),
    ("type_covered", IntegerType),
    ("algorithm", IntegerType),
    ("key_tag", IntegerType),
    ("signer_name", StringType),
    ("inception", LongType),
    ("expiration", LongType),
)

# Source tables of the DNS observation database, by table name.
DNS_SCHEMAS: dict[str, StructType] = {
    "rrset": _schema(*_SET),
    "exp_rrset": _schema(*_SET),
    "rr_data": _schema(*_PAYLOAD),
    "exp_rr_data": _schema(*_PAYLOAD),
    "rrsig": _schema(*_SIGNATURE),
    "exp_rrsig": _schema(*_SIGNATURE),
    "rrset_exp_rel": _schema(
        ("id", LongType), ("seen", LongType), ("set_id", LongType), ("exp_set_id", LongType)
    ),
    "run_stats": _schema(("id", LongType), ("started", LongType), ("ended", LongType)),
    "crawl_stats": _schema(
        ("id", LongType),
        ("stat_table", StringType),
        ("run_id", LongType),
        ("zone_id", LongType),
        ("recorded", LongType),
        ("value", LongType),
    ),
    "dns_zone": _schema(
        ("id", LongType), ("zone_name", StringType), ("added", LongType), ("mon_reason", IntegerType)
    ),
    "zone_list_lines": _schema(("value", StringType)),
    "row_count_ledger": _schema(
        ("id", LongType),
        ("run_id", LongType),
        ("table_name", StringType),
        ("snapshot_ts", LongType),
        ("no_of_rows", LongType),
    ),
}

# The monitored tables' source tables (everything but the ledger and the
# zone-list file).
MONITORED_SOURCES: tuple[str, ...] = (
    "rrset",
    "exp_rrset",
    "rr_data",
    "exp_rr_data",
    "rrsig",
    "exp_rrsig",
    "rrset_exp_rel",
    "run_stats",
    "crawl_stats",
    "dns_zone",
)

LEDGER_SCHEMA: StructType = DNS_SCHEMAS["row_count_ledger"]

FINDINGS_SCHEMA: StructType = _schema(
    ("run_id", LongType),
    ("rule", StringType),
    ("table_name", StringType),
    ("status", StringType),
    ("observed", LongType),
    ("detail", StringType),
)

DELTAS_SCHEMA: StructType = _schema(
    ("run_id", LongType),
    ("table_name", StringType),
    ("current_rows", LongType),
    ("previous_rows", LongType),
    ("inserted_rows", LongType),
)

QUEUE_SCHEMA: StructType = _schema(("name", StringType), ("mon_reason", IntegerType))
