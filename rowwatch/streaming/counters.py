"""Running insert counters over tables fed as file streams.

A table's files are read as a stream; each micro-batch updates a small
aggregate state kept in the checkpoint (one row per table, or one per day
of first sighting), and the complete result is appended to the sink after
every batch, in a partition of its own.  A restart resumes from the checkpoint: files already counted
are not read again, and files that arrived meanwhile are counted once.
There is no watermark because no row may be dropped: a late row still
belongs to its own day, and the state grows only with the number of days.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from rowwatch.functions.time import utc_date


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``{folder}/{name}.parquet`` (a file or a folder of parts)."""
    path = f"{folder}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = urlparse(path).scheme in ("", "file")
    if local and os.path.isfile(urlparse(path).path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def running_insert_count(stream: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, inserted_rows)``: rows received so far."""
    return stream.groupBy(F.lit(table_name).alias("table_name")).agg(
        F.count(F.lit(1)).cast("long").alias("inserted_rows")
    )


def daily_additions(stream: DataFrame, column: str = "first_seen") -> DataFrame:
    """``(day, added)``: rows per UTC day of first sighting received so far."""
    return (
        stream.where(F.col(column).isNotNull())
        .groupBy(utc_date(column).alias("day"))
        .agg(F.count(F.lit(1)).cast("long").alias("added"))
    )


def run_complete(
    spark: SparkSession, aggregate: DataFrame, sink: str, checkpoint: str, schema: StructType | None = None
) -> DataFrame:
    """Run a streaming aggregate over everything available now, then return its current result.

    Complete output mode emits the whole (small) result after each batch;
    each emission is appended to the sink in a partition for its batch, and
    nothing is ever deleted.  The current result is the newest batch's rows.
    A batch replayed after a failure appends the very same rows again, so
    identical rows are counted once.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        # Not coalesce(1): one task would then hold the aggregation buffers of every state partition.
        batch.withColumn("_batch", F.lit(epoch).cast("long")).repartition(1).write.mode("append").partitionBy("_batch").parquet(sink)

    query = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = schema if schema is not None else aggregate.schema
    try:
        stored = spark.read.parquet(sink)
        newest = stored.select(F.max("_batch")).scalar()
        return stored.where(F.col("_batch") == newest).select(*schema.names).distinct()
    except AnalysisException:
        # No batch has run yet (the source holds no files): the result is empty.
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
