"""Keep each listing's seen range current while log files arrive.

The stream aggregates ``min``/``max`` run instants per ``list_id`` with state
that never expires, so late files of old runs still widen ranges. Each
micro-batch writes only the ranges it changed, into a folder named by its batch
id with dynamic partition overwrite: a batch replayed after a failure rewrites
its own folder, so nothing is counted twice. Because ``min`` and ``max`` are
idempotent, the current table is the per-id ``min``/``max`` over all written
batches, which :func:`read_seen_range` computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immolens.functions import run_time
from immolens.sources.sinks import snapshot_file_schema

BATCH_COLUMN = "batch_id"


def _write_updates(path: str):
    def write(updates: DataFrame, batch_id: int) -> None:
        (
            updates.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return write


def start_seen_range(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over a run-partitioned log folder; progress is kept in ``checkpoint``."""
    stream = (
        spark.readStream.schema(snapshot_file_schema())
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(log_path)
    )
    ranges = stream.groupBy("list_id").agg(
        F.min(run_time("part")).alias("first_seen"), F.max(run_time("part")).alias("last_seen")
    )
    writer = (
        ranges.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_updates(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_seen_range(spark: SparkSession, table_path: str) -> DataFrame:
    """The current seen range per listing id from all written batches."""
    updates = spark.read.parquet(table_path)
    return updates.groupBy("list_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
