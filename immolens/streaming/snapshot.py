"""Parse raw listing JSON arriving as files and append it to the run-partitioned log once.

Each micro-batch parses its texts once (staged under the batch's own folder),
then writes good rows into the log partitioned by run and batch, and bad texts
into the quarantine partitioned by batch, both with dynamic partition
overwrite. A batch replayed after a stop rewrites exactly its own folders, so
no row is written twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from immolens import schema as S
from immolens.functions import run_id
from immolens.operators import parse as PJ
from immolens.sources.sinks import RUN_PARTITION

BATCH_COLUMN = "batch_id"


def _overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _append_batch(log_path: str, quarantine_path: str, staging_path: str):
    def write(raw: DataFrame, batch_id: int) -> None:
        staged = f"{staging_path}/{BATCH_COLUMN}={batch_id}"
        PJ.parse_listing_texts(raw).write.mode("overwrite").parquet(staged)
        parsed = raw.sparkSession.read.parquet(staged)
        good = PJ.good_rows(parsed).withColumn(RUN_PARTITION, run_id("part"))
        _overwrite_partitions(good.withColumn(BATCH_COLUMN, F.lit(batch_id)), log_path, RUN_PARTITION, BATCH_COLUMN)
        bad = PJ.quarantined_rows(parsed).withColumn(BATCH_COLUMN, F.lit(batch_id))
        _overwrite_partitions(bad, quarantine_path, BATCH_COLUMN)

    return write


def start_snapshot_append(
    spark: SparkSession,
    source_path: str,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    staging_path: str | None = None,
) -> StreamingQuery:
    """Start the stream over a folder of raw ``(part, json)`` Parquet files; runs until caught up.

    Each batch's parse is staged under ``staging_path`` (default: a sibling of
    the checkpoint folder), one folder per batch id.
    """
    staging = staging_path or f"{checkpoint.rstrip('/')}-parsed"
    stream = (
        spark.readStream.schema(S.LISTING_JSON)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batch(log_path, quarantine_path, staging))
        .trigger(availableNow=True)
        .start()
    )


def read_stream_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log written by the stream, without its partition columns."""
    schema = T.StructType(
        S.LISTING_LOG.fields
        + [T.StructField(RUN_PARTITION, T.LongType()), T.StructField(BATCH_COLUMN, T.LongType())]
    )
    return spark.read.schema(schema).parquet(log_path).drop(RUN_PARTITION, BATCH_COLUMN)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    schema = T.StructType(S.LISTING_JSON.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(schema).parquet(quarantine_path).drop(BATCH_COLUMN)
