"""Declarative description of an audited table family.

The audits watch a *root* table of parent rows (record sets) whose rows move
to an *archive* twin when they expire, child tables that hold each parent's
payload and optional signatures (each with its own archive twin), a *link*
table between live and archived parents, run and statistics tables, and a
zone table.  Everything the rules need to know about names, pairs, routes and
thresholds lives in one frozen :class:`AuditSpec`, so the same operators audit
any parent/child family laid out this way.  :data:`DNS_SPEC` is the preset for
the DNS/DNSSEC observation database.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Pair:
    """A live table and the archive table its rows move to."""

    live: str
    archive: str


@dataclass(frozen=True)
class SourceOf:
    """Where a monitored table's rows come from.

    A monitored table is either a whole source table, or the rows of a shared
    source table whose ``column`` equals ``value`` (for example the payload
    records of one kind stored together in one table).
    """

    table: str
    column: str | None = None
    value: str | None = None


@dataclass(frozen=True)
class AuditSpec:
    root: Pair
    signatures: Pair
    payloads: tuple[Pair, ...]
    link: str
    runs: str
    stats: tuple[str, ...]
    zone: str
    # Parent type code -> name of the live payload table that must hold its rows.
    routes: tuple[tuple[int, str], ...]
    # Monitored table name -> where its rows are read from.
    sources: tuple[tuple[str, SourceOf], ...]
    # Archive tables whose shrinking only warns (the root archive, as the
    # per-run audit treats it); statistics tables are added to these.
    warn_on_drop_archives: tuple[str, ...] = ()
    # Column names on the parent, child and link tables.
    id_col: str = "id"
    type_col: str = "rr_type"
    parent_col: str = "set_id"
    link_target_col: str = "exp_set_id"
    zone_col: str = "zone_id"
    first_seen_col: str = "first_seen"
    last_seen_col: str = "last_seen"
    link_seen_col: str = "seen"
    tolerance: int = 100
    zone_average_range: tuple[int, int] = (6, 10)
    lookback_days: tuple[int, int, int] = (31, 62, 92)

    # ---- derived name lists -------------------------------------------------

    @property
    def pairs(self) -> tuple[Pair, ...]:
        """All live/archive pairs, root first, in monitoring order."""
        return (self.root, self.signatures, *self.payloads)

    @property
    def children(self) -> tuple[str, ...]:
        """The live child tables: signatures first, then the payload tables."""
        return (self.signatures.live, *(p.live for p in self.payloads))

    @property
    def paired_tables(self) -> tuple[str, ...]:
        return tuple(name for p in self.pairs for name in (p.live, p.archive))

    @property
    def simple_tables(self) -> tuple[str, ...]:
        """Tables whose delta is a plain difference of counts."""
        return (self.link, self.runs, *self.stats, self.zone)

    @property
    def monitored(self) -> tuple[str, ...]:
        """Every monitored table, in the ledger's order."""
        return (*self.paired_tables, self.link, self.runs, *self.stats, self.zone)

    @property
    def drop_checked(self) -> tuple[str, ...]:
        """Tables whose negative delta is reported by the dropped-rows rule."""
        return (*self.paired_tables, self.link, *self.stats)

    @property
    def warn_on_drop(self) -> tuple[str, ...]:
        return (*self.warn_on_drop_archives, *self.stats)

    @property
    def archive_of(self) -> dict[str, str]:
        return {p.live: p.archive for p in self.pairs}

    @property
    def live_of(self) -> dict[str, str]:
        return {p.archive: p.live for p in self.pairs}

    @property
    def payload_names(self) -> tuple[str, ...]:
        return tuple(p.live for p in self.payloads)

    def source_of(self, name: str) -> SourceOf:
        return dict(self.sources)[name]


# The DNS/DNSSEC observation database.  Type codes route a record set to the
# payload table that must hold its records: 48 DNSKEY, 43 DS, 52 TLSA, and
# 2 (NS) and 6 (SOA) to the generic record table.
DNS_SPEC = AuditSpec(
    root=Pair("rrset", "exp_rrset"),
    signatures=Pair("rrsig", "exp_rrsig"),
    payloads=(
        Pair("rr", "exp_rr"),
        Pair("dnskey", "exp_dnskey"),
        Pair("ds", "exp_ds"),
        Pair("tlsa", "exp_tlsa"),
    ),
    link="rrset_exp_rel",
    runs="run_stats",
    stats=("zone_stats", "key_stats", "nameserver_stats", "tlsa_stats"),
    zone="zone",
    routes=((48, "dnskey"), (43, "ds"), (52, "tlsa"), (2, "rr"), (6, "rr")),
    sources=(
        ("rrset", SourceOf("rrset")),
        ("exp_rrset", SourceOf("exp_rrset")),
        ("rrsig", SourceOf("rrsig")),
        ("exp_rrsig", SourceOf("exp_rrsig")),
        ("rr", SourceOf("rr_data", "rr_table", "rr")),
        ("exp_rr", SourceOf("exp_rr_data", "rr_table", "rr")),
        ("dnskey", SourceOf("rr_data", "rr_table", "dnskey")),
        ("exp_dnskey", SourceOf("exp_rr_data", "rr_table", "dnskey")),
        ("ds", SourceOf("rr_data", "rr_table", "ds")),
        ("exp_ds", SourceOf("exp_rr_data", "rr_table", "ds")),
        ("tlsa", SourceOf("rr_data", "rr_table", "tlsa")),
        ("exp_tlsa", SourceOf("exp_rr_data", "rr_table", "tlsa")),
        ("rrset_exp_rel", SourceOf("rrset_exp_rel")),
        ("run_stats", SourceOf("run_stats")),
        ("zone_stats", SourceOf("crawl_stats", "stat_table", "zone_stats")),
        ("key_stats", SourceOf("crawl_stats", "stat_table", "key_stats")),
        ("nameserver_stats", SourceOf("crawl_stats", "stat_table", "nameserver_stats")),
        ("tlsa_stats", SourceOf("crawl_stats", "stat_table", "tlsa_stats")),
        ("zone", SourceOf("dns_zone")),
    ),
    warn_on_drop_archives=("exp_rrset",),
)
