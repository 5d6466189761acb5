"""rowwatch: health audits of large related tables, written as Spark jobs.

The audits keep a ledger of row counts across runs, derive how many rows each
table really gained once archiving is allowed for, check that parent, child
and statistics tables grow together and stay fresh, verify referential
integrity across type-routed child tables, and judge each month's volume
against a forecast band.  Every check is a DataFrame operation that returns
its findings as data.
"""

from rowwatch.spec import DNS_SPEC, AuditSpec, Pair, SourceOf

__all__ = ["DNS_SPEC", "AuditSpec", "Pair", "SourceOf"]
