"""The row-count ledger: an append-only history of table counts per audit run.

Ledger rows are ``(id, run_id, table_name, snapshot_ts, no_of_rows)``.  A run
can list a table twice or miss it; the row with the larger ``id`` is the
run's count, and a missing table counts 0.  The ledger holds one row per
monitored table per run, so its size follows the number of runs, not the
size of the audited tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rowwatch.functions.time import from_epoch
from rowwatch.operators.deltas import with_inserted
from rowwatch.sources.schemas import LEDGER_SCHEMA
from rowwatch.spec import DNS_SPEC, AuditSpec


def _names(spec: AuditSpec):
    return F.array(*[F.lit(n) for n in spec.monitored])


# ---- reading ------------------------------------------------------------------


def run_ids(ledger: DataFrame) -> DataFrame:
    """The distinct run ids."""
    return ledger.select("run_id").distinct()


def next_run_id(ledger: DataFrame) -> DataFrame:
    """One row: the largest run id plus 1, or 1 on an empty ledger."""
    return ledger.agg((F.coalesce(F.max("run_id"), F.lit(0)) + 1).cast("long").alias("next_run_id"))


def previous_run_id(ledger: DataFrame) -> DataFrame:
    """One row: the second-largest distinct run id, NULL with fewer than two runs."""
    newest = ledger.select(F.max("run_id")).scalar()
    return ledger.where(F.col("run_id") < newest).agg(
        F.max("run_id").cast("long").alias("previous_run_id")
    )


def history(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its snapshot time as a timestamp."""
    return ledger.select(
        "id", "run_id", "table_name", from_epoch("snapshot_ts").alias("snapshot_time"), "no_of_rows"
    )


def run_counts(ledger: DataFrame) -> DataFrame:
    """``(run_id, table_name, rows)``: each table's count in each run (largest id wins)."""
    return ledger.groupBy("run_id", "table_name").agg(
        F.max_by("no_of_rows", "id").cast("long").alias("rows")
    )


def consistency(ledger: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Runs that miss a monitored table or list one more than once.

    ``entries`` is the number of rows a run has for the name.  Unknown names
    are reported wherever they occur.  The monitored names are counted with
    one ``count_if`` each in a single aggregate per run, so no run-by-name
    grid is joined.
    """
    names = list(spec.monitored)
    per_run = ledger.groupBy("run_id").agg(
        *[F.count_if(F.col("table_name") == F.lit(n)).alias(n) for n in names]
    )
    monitored = per_run.unpivot(["run_id"], names, "table_name", "entries").where(
        F.col("entries") != 1
    )
    unknown = (
        ledger.where(~F.col("table_name").isin(names))
        .groupBy("run_id", "table_name")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    return monitored.unionByName(unknown).select(
        "run_id", "table_name", F.col("entries").cast("long")
    )


def previous_counts(current: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pair current counts with the counts of the ledger's newest run.

    ``current`` has ``(table_name, row_count)``.  The result has the run id the
    next run will use, so it can be fed straight to the delta rules.  Current
    and previous counts are stacked and pivoted by one grouped aggregate on
    the table name (no join); names the newest run lists but the current
    counts lack are dropped.
    """
    newest = ledger.select(F.max("run_id")).scalar()
    prev = ledger.where(F.col("run_id") == newest).select(
        "table_name", F.lit(None).cast("long").alias("_cur"),
        F.struct(F.col("id"), F.col("no_of_rows").cast("long").alias("n")).alias("_prev"),
    )
    cur = current.select(
        "table_name", F.col("row_count").cast("long").alias("_cur"),
        F.lit(None).cast("struct<id:bigint,n:bigint>").alias("_prev"),
    )
    both = cur.unionByName(prev).groupBy("table_name").agg(
        F.max("_cur").alias("current_rows"), F.max("_prev").alias("_prev")
    )
    return both.where(F.col("current_rows").isNotNull()).select(
        (F.coalesce(newest, F.lit(0)) + 1).cast("long").alias("run_id"),
        "table_name",
        "current_rows",
        F.coalesce(F.col("_prev.n"), F.lit(0)).cast("long").alias("previous_rows"),
    )


def run_pairs(ledger: DataFrame) -> DataFrame:
    """``(run_id, prev_run)`` for every run with a predecessor.

    The predecessor is the largest run id below it.  This orders the distinct
    run ids of the ledger in one window; there is one row per audit run.
    """
    w = Window.orderBy("run_id")
    return (
        run_ids(ledger)
        .withColumn("prev_run", F.lag("run_id").over(w))
        .where(F.col("prev_run").isNotNull())
    )


def delta_history(ledger: DataFrame, spec: AuditSpec = DNS_SPEC) -> DataFrame:
    """Inserted rows of every monitored table in every run with a predecessor."""
    counts = run_counts(ledger).where(F.col("table_name").isin(list(spec.monitored)))
    grid = run_pairs(ledger).select("run_id", "prev_run", F.explode(_names(spec)).alias("table_name"))
    cur = counts.select("run_id", "table_name", F.col("rows").alias("current_rows"))
    prev = counts.select(
        F.col("run_id").alias("prev_run"), "table_name", F.col("rows").alias("previous_rows")
    )
    paired = (
        grid.join(cur, ["run_id", "table_name"], "left")
        .join(prev, ["prev_run", "table_name"], "left")
        .select(
            "run_id",
            "table_name",
            F.coalesce("current_rows", F.lit(0)).alias("current_rows"),
            F.coalesce("previous_rows", F.lit(0)).alias("previous_rows"),
        )
    )
    return with_inserted(paired, spec)


# ---- the stored ledger ---------------------------------------------------------
#
# The stored ledger is one flat Parquet folder that only ever grows: each run
# is appended as a single file by a single task, so a run's rows become
# visible together at the job commit or not at all.  A flat folder is listed
# with one call however many runs it holds.


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored at ``path``; of a run that was counted again, only the newest counts."""
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    newest = rows.groupBy("run_id", "table_name", "snapshot_ts").agg(F.max(F.struct("id", "no_of_rows")).alias("_n"))
    return newest.select("run_id", "table_name", "snapshot_ts", "_n.id", "_n.no_of_rows").select(*LEDGER_SCHEMA.names)


def ensure_ledger(spark: SparkSession, path: str, seed: DataFrame | None = None) -> DataFrame:
    """Create the ledger at ``path`` if it is absent, importing ``seed`` rows.

    A folder without a row is what a stopped creation leaves, so the seed is
    imported into it.
    """
    try:
        ledger = read_ledger(spark, path)
        if seed is None or not ledger.isEmpty():
            return ledger
    except AnalysisException:
        pass
    rows = seed if seed is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    rows.select(*LEDGER_SCHEMA.names).coalesce(1).write.mode("append").parquet(path)
    return read_ledger(spark, path)


def resolve_run(ledger: DataFrame, as_of: int) -> tuple[int, int, bool, int | None]:
    """``(run_id, first_id, recorded, previous_run)`` for a snapshot taken at ``as_of``.

    When the newest run's rows all carry ``as_of`` as their snapshot time, this
    is a retry of that run, which keeps its run id.  Otherwise the run id is
    the largest plus 1.  ``previous_run`` is the run below it (None when there is none).
    One aggregate of the ledger answers all of it, except the run below a
    retried run, which takes a second.
    """
    top = ledger.agg(
        F.max(F.struct("run_id", "snapshot_ts")).alias("hi"),
        F.max(F.struct(F.col("run_id"), (-F.col("snapshot_ts")).alias("neg"))).alias("lo"),
        F.max("id").alias("max_id"),
    ).first()
    if top["hi"] is None:
        return 1, 1, False, None
    newest = int(top["hi"]["run_id"])
    if top["hi"]["snapshot_ts"] == as_of and -top["lo"]["neg"] == as_of:
        below = ledger.where(F.col("run_id") < F.lit(newest)).agg(F.max("run_id")).first()[0]
        return newest, int(top["max_id"] or 0) + 1, True, None if below is None else int(below)
    return newest + 1, int(top["max_id"] or 0) + 1, False, newest


def append_snapshot(
    spark: SparkSession,
    path: str,
    counts: DataFrame,
    as_of: int,
    spec: AuditSpec = DNS_SPEC,
) -> tuple[int, int | None]:
    """Append one ledger row per monitored table for the run taken at ``as_of``.

    ``counts`` has ``(table_name, row_count)``; the counting runs inside the
    one write job.  A retry of the newest run counts again under its
    run id, and its new rows take the place of the old ones.  Returns ``(run_id, previous_run)``, where
    ``previous_run`` is None on the first run.
    """
    ledger = read_ledger(spark, path)
    run_id, first_id, _, previous = resolve_run(ledger, as_of)
    rows = counts.select(
        (F.lit(first_id - 1) + F.array_position(_names(spec), F.col("table_name"))).alias("id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "table_name",
        F.lit(as_of).cast("long").alias("snapshot_ts"),
        F.col("row_count").cast("long").alias("no_of_rows"),
    )
    rows.coalesce(1).write.mode("append").parquet(path)
    return run_id, previous
