"""Integrity classes kept current while sets, records and signatures arrive as streams.

The batch classification is one grouped aggregate by set id, so it runs as it is
on a union of streams: the checkpoint then holds a few bytes for each set id
seen.  Any row may come first.  A set gets a class when its own row arrives, and
a new one whenever a later row changes it.  No watermark closes a set, as a
record may follow at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def run_updates(
    spark: SparkSession, changing: DataFrame, key: str, sink: str, checkpoint: str, schema: StructType | None = None
) -> DataFrame:
    """Run a streaming aggregate over everything available now; returns the newest row of each key.

    Every batch appends only the rows that it changed, under its number.  A
    batch repeated after a failure appends the same rows again, which changes
    nothing.
    """

    def publish(batch: DataFrame, number: int) -> None:
        batch.withColumn("_batch", F.lit(number).cast("long")).write.mode("append").parquet(sink)

    changing.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish).trigger(
        availableNow=True
    ).start().awaitTermination()
    schema = schema if schema is not None else changing.schema
    stored = StructType(schema.fields).add("_batch", "long")
    try:
        changes = spark.read.schema(stored).parquet(sink)
    except AnalysisException:
        # No batch has run yet, as the sources hold no files.
        return spark.createDataFrame([], schema)
    others = [name for name in schema.names if name != key]
    newest = changes.groupBy(key).agg(F.max(F.struct("_batch", *others)).alias("newest"))
    return newest.select(key, *[f"newest.{name}" for name in others])
