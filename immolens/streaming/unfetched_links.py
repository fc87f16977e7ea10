"""Links whose detail page has not arrived, while crawled pages arrive as a stream.

Each micro-batch stores two small facts under its own batch id: which links its
pages show, and which pages arrived. A batch replayed after a stop rewrites its own
folders. Since a page may arrive long before or after its link, no watermark could
tell when to forget either; the open links are therefore the stored links without
a stored arrival, whenever they are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immolens import schema as S
from immolens.operators.extract import extract_links
from immolens.sources.tables import usable_pages

BATCH_COLUMN = "batch_id"
LINKED = "link string, url string, first_linked timestamp, last_linked timestamp"


def _store(path: str):
    def write(pages: DataFrame, batch_id: int) -> None:
        facts = {
            "links": extract_links(pages)
            .groupBy("link", "url")
            .agg(F.min("fetched_at").alias("first_linked"), F.max("fetched_at").alias("last_linked")),
            "arrivals": usable_pages(pages).select("url").distinct(),
        }
        for name, rows in facts.items():
            (
                rows.withColumn(BATCH_COLUMN, F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH_COLUMN)
                .parquet(f"{path}/{name}")
            )

    return write


def start_unfetched_links(
    spark: SparkSession, source_path: str, table_path: str, checkpoint: str, files_per_batch: int = 1000
) -> StreamingQuery:
    """Start the stream over a folder of page archive files; it runs until it has caught up."""
    stream = spark.readStream.schema(S.PAGE_ARCHIVE).option("maxFilesPerTrigger", files_per_batch).parquet(source_path)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_store(table_path))
        .trigger(availableNow=True)
        .start()
    )


def read_unfetched_links(spark: SparkSession, table_path: str) -> DataFrame:
    """``link``, ``first_linked``, ``last_linked`` and ``n_pages`` that show it, for links without an arrived page."""
    links = spark.read.schema(f"{LINKED}, {BATCH_COLUMN} long").parquet(f"{table_path}/links")
    arrived = spark.read.schema(f"url string, {BATCH_COLUMN} long").parquet(f"{table_path}/arrivals")
    return (
        links.join(arrived.select(F.col("url").alias("link")), "link", "left_anti")
        .groupBy("link", "url")
        .agg(F.min("first_linked").alias("first_linked"), F.max("last_linked").alias("last_linked"))
        .groupBy("link")
        .agg(F.min("first_linked").alias("first_linked"), F.max("last_linked").alias("last_linked"), F.count("*").alias("n_pages"))
    )
