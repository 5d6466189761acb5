"""Plans over the monitored zones: security chain, parents and shifts in volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowwatch.functions.time import lookback_months
from rowwatch.operators.history import observed_sets
from rowwatch.operators.zones import closest_parents, security_status, volume_shifts
from rowwatch.plans.common import DEFAULT_AS_OF, tables_of
from rowwatch.spec import DNS_SPEC


def zone_security_status(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Whether each monitored zone's DNSSEC chain is complete: keys, a valid signature, a delegation signer."""
    tables = tables_of(spark, source_dir)
    return security_status(
        tables.table("dns_zone"), tables.table("rrset"), tables.table("rr_data"), tables.table("rrsig"), as_of
    )


def closest_parent_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each monitored zone's closest monitored parent."""
    return closest_parents(tables_of(spark, source_dir).table("dns_zone"))


def volume_change_points(
    spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, tolerance: int = DNS_SPEC.tolerance
) -> DataFrame:
    """Months in which a zone's number of new sets shifted, up to the month before ``as_of``."""
    tables = tables_of(spark, source_dir)
    sets = observed_sets(tables.table("rrset"), tables.table("exp_rrset"), "zone_id", "first_seen")
    return volume_shifts(sets, lookback_months(as_of, calendar=True)[0], tolerance)


# ---- the same results in SQL -------------------------------------------------------------

_PLAIN_NAME = (
    "(translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    " || CASE WHEN {0} LIKE '%.' THEN '' ELSE '.' END)"
)

ZONE_SECURITY_STATUS_SQL = f"""
WITH sets AS (SELECT id, rr_type, {_PLAIN_NAME.format('owner_name')} AS name FROM rrset WHERE rr_type IN (43, 48)),
     keys AS (SELECT id, name FROM sets WHERE rr_type = 48 AND id IN (SELECT set_id FROM rr_data WHERE rr_table = 'dnskey')),
     signers AS (SELECT name FROM sets WHERE rr_type = 43 AND id IN (SELECT set_id FROM rr_data WHERE rr_table = 'ds')),
     signed AS (SELECT name FROM keys WHERE id IN (
                  SELECT set_id FROM rrsig WHERE inception <= {DEFAULT_AS_OF} AND expiration >= {DEFAULT_AS_OF})),
     found AS (SELECT id AS zone_id, zone_name, EXISTS (SELECT 1 FROM keys k WHERE k.name = {_PLAIN_NAME.format('zone_name')}) AS has_keys,
                      EXISTS (SELECT 1 FROM signed s WHERE s.name = {_PLAIN_NAME.format('zone_name')}) AS keys_signed,
                      EXISTS (SELECT 1 FROM signers d WHERE d.name = {_PLAIN_NAME.format('zone_name')}) AS has_ds FROM dns_zone)
SELECT *, CASE WHEN keys_signed AND has_ds THEN 'secure' WHEN keys_signed THEN 'island' WHEN has_ds THEN 'bogus'
               ELSE 'insecure' END AS status FROM found
"""

CLOSEST_PARENT_ZONE_SQL = f"""
WITH names AS (SELECT id, zone_name, {_PLAIN_NAME.format('zone_name')} AS name FROM dns_zone),
     pairs AS (SELECT z.id, p.id AS parent_id, p.zone_name AS parent_name,
                      row_number() OVER (PARTITION BY z.id ORDER BY length(p.name) DESC, p.id) AS place
               FROM names z JOIN names p
                 ON p.name != z.name AND (p.name = '.' OR ends_with(z.name, '.' || p.name)))
SELECT n.id AS zone_id, p.parent_id, p.parent_name FROM names n LEFT JOIN pairs p ON p.id = n.id AND p.place = 1
"""

VOLUME_CHANGE_POINTS_SQL = f"""
WITH RECURSIVE sets AS (SELECT zone_id, first_seen FROM exp_rrset UNION ALL
                        SELECT zone_id, first_seen FROM rrset WHERE id NOT IN (SELECT id FROM exp_rrset)),
     counted AS (SELECT zone_id, date_trunc('month', make_timestamp(first_seen * 1000000))::DATE AS month, count(*) AS n
                 FROM sets WHERE zone_id IS NOT NULL GROUP BY ALL),
     ends AS (SELECT zone_id, min(month) AS first FROM counted GROUP BY 1),
     months AS (SELECT zone_id, unnest(generate_series(first, date_trunc('month',
                       make_timestamp({DEFAULT_AS_OF} * 1000000::BIGINT)) - INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month FROM ends),
     x AS (SELECT m.zone_id, m.month, coalesce(c.n, 0) AS n, row_number() OVER w AS i,
                  coalesce(sum(c.n) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) // 3 AS b
           FROM months m LEFT JOIN counted c USING (zone_id, month) WINDOW w AS (PARTITION BY m.zone_id ORDER BY m.month)),
     steps AS (
       SELECT zone_id, 0::BIGINT AS i, 1::BIGINT AS since, 0::BIGINT AS up, 0::BIGINT AS down, 0::BIGINT AS high, 0::BIGINT AS low FROM ends
       UNION ALL
       SELECT zone_id, i, CASE WHEN greatest(high, low) > {DNS_SPEC.tolerance} THEN i ELSE since END,
              CASE WHEN greatest(high, low) > {DNS_SPEC.tolerance} THEN 0 ELSE high END,
              CASE WHEN greatest(high, low) > {DNS_SPEC.tolerance} THEN 0 ELSE low END, high, low
       FROM (SELECT x.zone_id, x.i, s.since,
                    CASE WHEN x.i - s.since < 3 THEN s.up ELSE greatest(0, s.up + n - b - b // 4) END::BIGINT AS high,
                    CASE WHEN x.i - s.since < 3 THEN s.down ELSE greatest(0, s.down + b - n - b // 4) END::BIGINT AS low
             FROM steps s JOIN x ON x.zone_id = s.zone_id AND x.i = s.i + 1))
SELECT x.zone_id, x.month, CASE WHEN s.high > {DNS_SPEC.tolerance} THEN 'up' ELSE 'down' END AS direction, x.b::BIGINT AS baseline, x.n AS actual
FROM steps s JOIN x USING (zone_id, i) WHERE greatest(s.high, s.low) > {DNS_SPEC.tolerance}
"""
