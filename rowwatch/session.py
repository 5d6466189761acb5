"""Where the audits keep the tables they write.

Written tables (the ledger, landed extracts, reports, stream checkpoints) go
under the shared folder the cluster names in ``spark.checkpoint.dir`` (or
under ``rowwatch.lake.dir`` when that is set), so any executor can read them
back and a lost executor never takes state with it.  Only a local session
without either setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

LAKE_FORMAT = "v3"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder, which is then
    also registered as its checkpoint directory.  On a cluster the setting is
    required: a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Where the plans keep written tables: ``rowwatch.lake.dir`` if set, else :func:`shared_dir`.

    ``rowwatch.lake.dir`` is a runtime setting, so one session can keep
    separate environments apart; it must also name a shared folder.
    """
    configured = spark.conf.get("rowwatch.lake.dir", None)
    return configured.rstrip("/") if configured else shared_dir(spark)


def lake_for(spark: SparkSession, source_dir: str) -> str:
    """The written-table folder that belongs to one source folder.

    It is stable for a source, so re-running a job finds its own ledger and
    retries a run instead of starting a second copy of it.  A URI names the
    same source wherever the job starts; a plain path is made absolute.
    """
    source = source_dir.rstrip("/") if urlparse(source_dir).scheme else os.path.abspath(source_dir)
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{lake_root(spark)}/rowwatch-lake-{LAKE_FORMAT}-{key}"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder, for one job's output."""
    return f"{lake_root(spark)}/rowwatch-{label}-{uuid.uuid4().hex}"
