"""Reading monitored tables from a SQL database over JDBC.

A table is always read in ``num_partitions`` parallel range scans on its id
column, so each executor pulls one slice.  Counting is pushed into the database as a
query, so only one number per table crosses the wire.  Credentials are
passed as connection properties and never logged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def custom_schema(schema: StructType) -> str:
    """The ``customSchema`` option that makes JDBC columns load with declared types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: Mapping[str, str] | None = None,
    partition_column: str = "id",
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read ``table`` with the declared ``schema`` in ranges of ``partition_column``.

    ``bounds`` are the column's low and high values (only used to cut the
    ranges; rows outside them are still read by the edge partitions).  Without
    them the database is asked for both; an empty table needs no ranges.
    """
    source = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if bounds is None:
        ends = source.option("dbtable", bounds_query(table, partition_column)).load().first()
        bounds = None if ends[0] is None else (int(ends[0]), int(ends[1]))
    reader = source.option("dbtable", table).option("customSchema", custom_schema(schema))
    if bounds is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load().select(*schema.names)


def count_query(table: str, column: str | None = None, value: str | None = None) -> str:
    """A counting subquery for a monitored table, run inside the database."""
    where = "" if column is None else f" WHERE {column} = '{value.replace(chr(39), chr(39) * 2)}'"
    return f"(SELECT COUNT(*) AS row_count FROM {table}{where}) counted"


def bounds_query(table: str, column: str) -> str:
    """A subquery for the smallest and largest value of a column, run inside the database."""
    return f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) bounds"
