"""Runnable audit plans: one function per query, taking ``(spark, source_dir)``.

- ``daily``: the per-run audit (ledger run, deltas, every rule and integrity finding).
- ``volume``: the monthly volume audit, its parts, its replay and the per-zone band.
- ``rules``: each per-run rule on its own, the verdicts, and the rules replayed over the ledger.
- ``integrity``: classification, violations, orphans, overlaps, samples and payload checks.
- ``ledger``: table counts, run ids, previous counts, deltas and the ledger's own history.
- ``profiling``: sightings, newest sets, per-zone and per-month counts, sketches.
- ``sinks``: the validated extract, zone-list load, per-zone export and run marker.
- ``streams``: the running insert and daily addition counters.

Each module keeps, beside its plans, an SQL statement of the same result where
one can state it (the ``*_SQL`` constants, DuckDB dialect over the source tables).
"""
