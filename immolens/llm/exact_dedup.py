"""Exact duplicate documents: 128-bit content hashes, confirmed byte by byte.

Documents are grouped by hash alone, in a narrow table. Only texts whose hash
occurs more than once are then shuffled to compare their bytes. Spark combines
that grouping before its shuffle, so a text with a million copies arrives as one
row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.documents import cut_lineage, read_table, whole_text


# Bits in one row of a bitmap as Spark builds it.
ROW_BITS = 4096 * 8
# The bitmap of repeated hashes is broadcast. It has 16 bits for each of them, and at most this many: 128 MB.
MOST_BITS = 1 << 30


def md5_bytes(text: Column) -> Column:
    """The 128-bit MD5 of a text as 16 bytes."""
    return F.unhex(F.md5(text))


def with_hash_among(rows: DataFrame, hashes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows whose ``hash`` is among the given ones, and a few others, without a shuffle of the rows.

    The hashes are marked in a bitmap. The fuller it is, the more other rows pass.
    """
    bits = ROW_BITS
    wanted = min(most_bits, 16 * hashes.count())
    while bits < wanted:
        bits *= 2
    place = F.pmod(F.xxhash64("hash"), F.lit(bits))
    part, bit = F.floor(place / ROW_BITS), place % ROW_BITS
    bitmap = hashes.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = rows.withColumn("part", part).join(F.broadcast(bitmap), "part")
    return near.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def group_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_largest: bool = False,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Every document with the id that stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``,
    one row per input row. The smallest id of equal texts stays, or the largest.

    - A NULL text counts as the empty text; texts are compared unchanged.
    - NULL ids never stay unless every id of the group is NULL.
    - Rows that repeat both id and text are one document: they carry the same
      answer and each counts in ``group_size``.
    - An empty table gives an empty result. Other columns are not read.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    rows = rows.withColumn("hash", content_hash(F.col("text")))
    staying = F.max("doc_id") if keep_largest else F.min("doc_id")
    sums = cut_lineage(rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")))
    groups = cut_lineage(sums.groupBy("hash").agg(staying.alias("keep_id"), F.count("*").alias("group_size")))

    # Different texts under one hash are told apart by their bytes.
    repeated = with_hash_among(rows, groups.where("group_size > 1").select("hash"))
    texts = repeated.groupBy("hash", "text").agg(F.count("*").alias("n"))
    shared = cut_lineage(texts.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash"))
    if shared.isEmpty():
        marked = sums.join(groups, "hash")
    else:
        unclear = rows.join(shared, "hash")
        by_text = unclear.groupBy("hash", "text").agg(staying.alias("keep_id"), F.count("*").alias("group_size"))
        marked = sums.join(groups.join(shared, "hash", "left_anti"), "hash").unionByName(
            unclear.join(by_text, ["hash", "text"]).withColumn("text_sha256", F.sha2("text", 256)).drop("text")
        )
    return marked.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies among all documents; of equal texts the newest, with the largest id, stays."""
    return group_copies(read_table(spark, tables_dir, "documents"), keep_largest=True)
