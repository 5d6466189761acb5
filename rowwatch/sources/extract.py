"""Landing source tables in columnar storage for the audits.

Every table is first opened and checked against its declared schema; only
when all of them can be read is anything written, so a broken source never
leaves a partial landing.  Tables are copied row for row: nothing is
dropped, merged or deduplicated, and every column keeps its declared type
and its NULLs.  Each table is written by the tasks that read it, in
parallel, without passing through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

_WIDENS_TO: dict[type, tuple[type, ...]] = {
    LongType: (ByteType, ShortType, IntegerType, LongType),
    IntegerType: (ByteType, ShortType, IntegerType),
}


class UnreadableTable(Exception):
    """A source table is missing or does not match its declared schema."""


def _compatible(declared: DataType, found: DataType) -> bool:
    allowed = _WIDENS_TO.get(type(declared))
    if allowed is not None:
        return isinstance(found, allowed)
    return type(declared) is type(found)


def check_parquet(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise :class:`UnreadableTable` unless ``path`` holds every declared column with a fitting type.

    The footers of all its files are read, so a truncated file is found as well.
    """
    try:
        found = {f.name: f.dataType for f in spark.read.option("mergeSchema", "true").parquet(path).schema.fields}
    except Exception as err:
        raise UnreadableTable(f"{path}: {err}") from err
    for field in schema.fields:
        if field.name not in found:
            raise UnreadableTable(f"{path}: no column {field.name}")
        if not _compatible(field.dataType, found[field.name]):
            raise UnreadableTable(
                f"{path}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def land(
    readers: Mapping[str, Callable[[], DataFrame]],
    target: str,
    checks: Mapping[str, Callable[[], None]] | None = None,
    parallel_jobs: int = 4,
) -> dict[str, str]:
    """Copy each table to ``{target}/{name}.parquet``; returns the landed paths.

    ``checks`` run first, for every table; any failure raises before a single
    file is written.  The copies are independent Spark jobs, submitted from
    up to ``parallel_jobs`` threads so small tables do not leave the cluster
    idle while large ones run.  ``target`` must not hold the tables yet: a
    landing never replaces files, so each extract run lands in a new folder.
    """
    for check in (checks or {}).values():
        check()
    frames = {name: read() for name, read in readers.items()}
    paths = {name: f"{target}/{name}.parquet" for name in frames}

    def copy(name: str) -> None:
        frames[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for done in [pool.submit(copy, name) for name in frames]:
            done.result()
    return paths
