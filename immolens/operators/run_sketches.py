"""Distinct listings in any span of runs, from one small stored summary per run.

A summary is a HyperLogLog sketch of the run's listing ids. Sketches merge without
counting a listing twice, so spans are answered without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.sources.sinks import RUN_PARTITION
from immolens.sources.tables import with_run_time

# 2**13 registers: a standard error of about 1%, in 4 to 8 kB a run.
PRECISION = 13


def add_run_sketches(log: DataFrame, path: str) -> None:
    """Store the summary of every run in ``log``; a run stored before is replaced, others stay as they are."""
    rows = with_run_time(log.select("list_id", "part")).where("list_id IS NOT NULL AND run_at IS NOT NULL")
    sketches = rows.groupBy("run_at").agg(F.hll_sketch_agg("list_id", F.lit(PRECISION)).alias("listings"))
    (
        sketches.withColumn(RUN_PARTITION, F.unix_millis("run_at"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_PARTITION)
        .parquet(path)
    )


def distinct_between_runs(spark: SparkSession, path: str) -> DataFrame:
    """``from_run``, ``to_run`` and the estimated ``n_listings`` seen in any run between them, for all spans."""
    runs = spark.read.schema(f"run_at timestamp, listings binary, {RUN_PARTITION} long").parquet(path)
    # Every run meets the runs before it; a span's sketch grows with each run it gains.
    runs = runs.withColumn("starts", F.collect_list("run_at").over(Window.orderBy("run_at")))
    spans = runs.select("run_at", "listings", F.explode("starts").alias("from_run"))
    merged = F.hll_union_agg("listings").over(Window.partitionBy("from_run").orderBy("run_at"))
    return spans.select(
        "from_run", F.col("run_at").alias("to_run"), F.hll_sketch_estimate(merged).cast("double").alias("n_listings")
    )
