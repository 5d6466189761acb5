"""Writing a run's reports.

Every attempt at a run writes its reports into a folder of its own
(``attempt=<id>`` under the run's folder) and never deletes an earlier
attempt, so a retried run leaves the first attempt's files untouched and
readers take the newest complete attempt.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def attempt_folder(run_folder: str) -> str:
    """A new attempt folder under ``run_folder``; attempts sort by their start time."""
    return f"{run_folder}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_report(spark: SparkSession, frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each frame to ``{folder}/{name}`` and return the frames read back.

    Reports are small (a run's deltas and findings), so each is written as
    one file into a folder that must not exist yet.  Reading back cuts the
    lineage, so a caller never recomputes the audit.
    """
    out = {}
    for name, df in frames.items():
        path = f"{folder}/{name}"
        df.coalesce(1).write.mode("errorifexists").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out
