"""DataFrame-to-DataFrame audit operators.

- ``counts``: row counts of the monitored tables, highest ids.
- ``ledger``: reading and appending the row-count ledger, run ids, history.
- ``deltas``: inserted rows per table, archiving credited to the live table.
- ``rules``: the count-based and scan-based rules and the per-table verdicts.
- ``integrity``: type-routed classification of parents, orphans, samples, payload checks.
- ``volume``: monthly look-back, forecast band and judgement, per-zone bands.
- ``profiling``: sighting filters, newest rows, per-zone and per-month counts.
- ``sketches``: approximate distinct zones and lifetime quantiles.
"""
