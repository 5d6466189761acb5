"""Statuses and the shape of a finding.

A finding is one row ``(run_id, rule, table_name, status, observed, detail)``.
``status`` is PASS, FAIL, WARN (reported, changes no verdict) or SKIP (the
rule did not apply).  Every rule returns its findings as data; nothing is
printed and no failure stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"
WARN = "WARN"
SKIP = "SKIP"

def label_range(c: Column, lo: int | Column, hi: int | Column) -> Column:
    """PASS when ``lo <= c <= hi``; FAIL outside the range or when any is NULL."""
    return F.when(c.between(lo, hi), F.lit(PASS)).otherwise(F.lit(FAIL))


def finding(
    run_id: Column,
    rule: str,
    table_name: Column | str,
    status: Column,
    observed: Column,
    detail: Column,
) -> list[Column]:
    """The select list of one finding row, with the declared types."""
    table = F.lit(table_name) if isinstance(table_name, str) else table_name
    return [
        run_id.cast("long").alias("run_id"),
        F.lit(rule).alias("rule"),
        table.alias("table_name"),
        status.alias("status"),
        observed.cast("long").alias("observed"),
        detail.alias("detail"),
    ]


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def text(*parts: Column | str) -> Column:
    """A detail message from literal text and columns; NULL columns print as 'null'."""
    template = "".join(p.replace("%", "%%") if isinstance(p, str) else "%s" for p in parts)
    return F.format_string(template, *[p for p in parts if not isinstance(p, str)])
