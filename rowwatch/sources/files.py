"""Text and delimited files: zone-name lists in, quoted per-zone counts out.

Both formats follow the conventions of a database's bulk load and export:

* a name list is one name per line, lines ending with a line feed; nothing
  else in a line is interpreted, so blanks, case, carriage returns and
  non-ASCII characters stay as they are;
* an export line holds every field enclosed in double quotes, separated by
  commas and ended by a line feed; a NULL is written as ``\\N`` without
  quotes, and a quote inside a field is doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_MARK = "\\N"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value``: one row per line of the text file(s) at ``path``; only ``\\n`` ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``value`` frame as text, each row ended by ``\\n``."""
    lines.select("value").write.mode(mode).option("lineSep", "\n").text(path)


def _quoted(c: Column) -> Column:
    text = F.regexp_replace(c.cast("string"), '"', '""')
    return F.when(c.isNull(), F.lit(NULL_MARK)).otherwise(F.concat(F.lit('"'), text, F.lit('"')))


def export_quoted_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as quoted comma-separated lines with no header (see module doc).

    The lines are built with column expressions and written as text, so
    NULL is the bare ``\\N`` marker rather than a quoted string.
    """
    line = F.concat_ws(",", *[_quoted(F.col(c)) for c in df.columns])
    write_lines(df.select(line.alias("value")), path, mode)


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`export_quoted_csv` back with ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .csv(path)
    )
