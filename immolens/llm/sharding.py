"""Shuffled shards of a training corpus, by a two-pass external shuffle.

The first pass scatters rows by a seeded hash of id and text over buckets that fit
in a task's memory. The second permutes each bucket (Spark's ``shuffle`` is the
Fisher-Yates permutation of an array) and writes it. Buckets follow one another
in the final order, which is cut into shards whose row counts differ by one at
most. Both passes are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.documents import read_table, whole_text
from immolens.session import new_output_dir

BUCKET_BYTES = 16 << 20
# Tasks that buckets are dealt to; beyond this many, a task permutes several buckets one after another.
MOST_TASKS = 20_000

WRITTEN = "row struct<doc_id: bigint, text: string>, size bigint, slot bigint, shard int"


def shuffle_into_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    place: Column | None = None,
) -> DataFrame:
    """All rows in a random order, dealt into ``shards`` of equal row counts.

    Returns ``row`` (the input row as a struct, so no name can clash), ``size``
    (UTF-8 bytes of the text, none for NULL, plus 8), ``shard`` and ``slot``, the
    row's place in its shard from 0 without gaps.

    - The order depends on the seed and the rows alone, not on how the input or the
      session's shuffles are partitioned.
    - Empty tables give no rows; with fewer rows than shards, some stay empty.
    - NULL or repeated ids do not crowd a bucket. Rows that repeat both id and text
      do, unless ``place`` tells them apart, such as by where their source has them.
    - Every column type is allowed that Spark can sort, which leaves out maps.
    """
    size = F.octet_length(whole_text(text_column)).cast("long") + 8
    total = documents.agg(F.count("*").alias("rows"), F.sum(size).alias("bytes")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    spread = [] if place is None else [place]
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column), *spread), F.lit(buckets))

    # Each bucket has a fixed task and a fixed turn in it, as the permutations of a task are drawn one after another.
    tasks = min(buckets, MOST_TASKS)
    task = F.floor(F.col("bucket") * tasks / buckets).cast("int").alias("task")

    # One small row per bucket: how many rows come before it.
    counts = documents.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    before = counts.select(task, "bucket", F.expr("sum(n) OVER (ORDER BY bucket) - n AS before"))

    row = F.struct(F.col(id_column).alias("id"), F.struct("*").alias("row"), size.alias("size"))
    permuted = (
        documents.select(bucket.alias("bucket"), row.alias("item"))
        .select(task, "bucket", "item")
        .repartitionById(tasks, "task")
        .groupBy("task", "bucket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .sortWithinPartitions("bucket")
        .select("task", "bucket", F.shuffle("items", seed).alias("items"))
    )
    placed = permuted.join(before.repartitionById(tasks, "task"), ["task", "bucket"]).select(
        "before", F.posexplode("items").alias("place", "item")
    )
    at = F.col("before") + F.col("place")
    rows = F.lit(max(1, total["rows"])).cast("long")
    shard = F.expr("at * shards div rows")
    return (
        placed.select("item.row", "item.size", at.alias("at"), F.lit(shards).cast("long").alias("shards"), rows.alias("rows"))
        .withColumn("shard", shard)
        .select(
            "row",
            "size",
            F.col("shard").cast("int").alias("shard"),
            # The shard's first place is shard * rows / shards, rounded up.
            F.expr("at - (shard * rows + shards - 1) div shards").alias("slot"),
        )
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write the shuffled rows, one folder per shard; order within a shard is ``slot``."""
    shuffled.write.partitionBy("shard").parquet(path)


def shards_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written in 24 shuffled shards, and where each one is."""
    path = new_output_dir(spark, "shards")
    place = F.struct("_metadata.file_name", "_metadata.row_index")
    write_shards(shuffle_into_shards(read_table(spark, tables_dir, "documents"), 24, place=place), path)
    return spark.read.schema(WRITTEN).parquet(path).select(
        "row.doc_id",
        "size",
        F.crc32(F.encode(whole_text("row.text"), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
