"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowwatch.session import shared_dir


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _clean_up(spark: SparkSession) -> Iterator[None]:
    """Queries made meanwhile remove their shuffle files as soon as they end."""
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written once and read back from ``spark.checkpoint.dir``; a lost executor takes nothing with it.

    The shuffle files behind a finished table are of no further use and go at
    once, which keeps a job's disk need to that of its largest step.
    """
    shared_dir(rows.sparkSession)
    with _clean_up(rows.sparkSession):
        return rows.select("*").checkpoint()  # a new query, as the setting counts from its creation


def collected(rows: DataFrame) -> pa.Table:
    """A few ``rows`` brought to the driver; the shuffle files behind them go at once."""
    with _clean_up(rows.sparkSession):
        return rows.select("*").toArrow()
