"""Row counts of the monitored tables.

Each source table is scanned once: a whole-table count reads no columns, and
the monitored tables sharing one source table are told apart by one column.
All counts come out of a single grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowwatch.functions.status import union_all
from rowwatch.sources.tables import SourceTables


def table_row_counts(tables: SourceTables, names: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, row_count)`` for the named monitored tables (default: all), repeated rows included.

    Each source table contributes one narrow row per stored row, tagged with
    the monitored table it belongs to (a whole-table tag reads no columns).
    The tagged rows of all tables are counted in one grouped aggregate whose
    partial step runs inside each scan task, so one small exchange serves
    every table.  Zero rows for every name make empty tables count 0.
    """
    spec = tables.spec
    counted = spec.monitored if names is None else names
    by_source: dict[str, list[str]] = {}
    for name in counted:
        by_source.setdefault(spec.source_of(name).table, []).append(name)
    parts = []
    for source, names in by_source.items():
        df = tables.table(source)
        whole = [n for n in names if spec.source_of(n).column is None]
        split = [n for n in names if spec.source_of(n).column is not None]
        for name in whole:
            parts.append(df.selectExpr(f"'{name}' AS table_name", "1 AS n"))
        if split:
            col = spec.source_of(split[0]).column
            values = ", ".join(f"'{spec.source_of(n).value}'" for n in split)
            tags = ", ".join(f"'{spec.source_of(n).value}', '{n}'" for n in split)
            parts.append(
                df.where(f"`{col}` IN ({values})").selectExpr(f"map({tags})[`{col}`] AS table_name", "1 AS n")
            )
    listed = ", ".join(f"'{n}'" for n in counted)
    zeros = tables.spark.range(1).selectExpr(f"explode(CAST(array({listed}) AS array<string>)) AS table_name", "0 AS n")
    return (
        union_all([*parts, zeros])
        .groupBy("table_name")
        .agg(F.sum("n").cast("long").alias("row_count"))
    )


def max_ids(named: dict[str, DataFrame], id_col: str = "id") -> DataFrame:
    """``(table_name, max_id)`` for each named table; NULL for an empty one."""
    return union_all(
        [df.agg(F.max(id_col).cast("long").alias("max_id")).select(
            F.lit(name).alias("table_name"), "max_id") for name, df in named.items()]
    )
