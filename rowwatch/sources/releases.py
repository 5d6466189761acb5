"""Groups of tables that readers see change together.

A release is a folder with one Parquet table per name, laid out like a source
extract, so every plan can run on it.  Its tables are written first, in any
order and in parallel; a one-row marker file written last makes it the current
release.  A stop at any earlier moment leaves the release before it current,
and a retry writes a new folder.  Older releases stay readable for jobs that
have already opened them.  One job at a time may publish under a root.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from rowwatch.sources.extract import land

MARKER = StructType([StructField("number", LongType()), StructField("folder", StringType())])


def new_release(root: str) -> str:
    """A folder of its own for the tables of a coming release."""
    return f"{root}/releases/{uuid.uuid4().hex}"


def _newest(spark: SparkSession, root: str):
    try:
        markers = spark.read.schema(MARKER).parquet(f"{root}/published")
    except AnalysisException:
        return None
    return markers.agg(F.max(F.struct("number", "folder"))).first()[0]


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Make the finished tables in ``folder`` the current release of ``root``."""
    newest = _newest(spark, root)
    marker = [(newest.number + 1 if newest else 1, folder)]
    spark.createDataFrame(marker, MARKER).coalesce(1).write.mode("append").parquet(f"{root}/published")


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest published release; None before the first."""
    newest = _newest(spark, root)
    return newest.folder if newest else None


def publish_tables(spark: SparkSession, root: str, frames: Mapping[str, DataFrame]) -> str:
    """Write the named tables and publish them together; returns their folder."""
    folder = new_release(root)
    land({name: lambda frame=frame: frame for name, frame in frames.items()}, folder)
    publish(spark, root, folder)
    return folder
