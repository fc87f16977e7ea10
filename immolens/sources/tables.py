"""Scans of the crawl tables with declared schemas.

A table folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Every scan passes its schema, so there is no inference pass and Catalyst can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from immolens import schema as S
from immolens.functions import run_time

_SCHEMAS: dict[str, T.StructType] = {
    "listing_log": S.LISTING_LOG,
    "listing_json": S.LISTING_JSON,
    "search_seeds": S.SEEDS,
    "page_archive": S.PAGE_ARCHIVE,
    "detail_records": S.DETAIL_RECORDS,
    "url_sightings": S.URL_SIGHTINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of a table folder with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_listing_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_log")


def with_run_time(log: DataFrame, name: str = "run_at") -> DataFrame:
    """Add the instant of each row's run stamp."""
    return log.withColumn(name, run_time("part"))


def read_detail_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored details table, repeated rows and empty strings included."""
    return read_table(spark, tables_dir, "detail_records")


def read_seeds_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_seeds")


def clean_seeds(seeds: DataFrame) -> DataFrame:
    """Trim seed URLs and drop empty ones; repeats are kept."""
    trimmed = seeds.select(F.regexp_replace(F.col("url"), r"^\s+|\s+$", "").alias("url"))
    return trimmed.filter(F.col("url").isNotNull() & (F.col("url") != ""))


def read_seeds_csv(spark: SparkSession, path: str) -> DataFrame:
    """Saved searches from a file of one column with a ``url`` header, as the crawler's operators keep them.

    A line is a URL as a whole, commas included; quotes around it are dropped.
    """
    lines = spark.read.text(path).select(F.regexp_replace("value", r'^\s*"|"\s*$', "").alias("url"))
    return clean_seeds(lines).filter("url <> 'url'")


def read_html_files(spark: SparkSession, path: str, charset: str = "UTF-8", glob: str = "*.htm*") -> DataFrame:
    """Saved HTML files as a page table ``(url, fetched_at, http_status, html)``.

    Each file becomes one page: its path is the URL, its modification time the
    fetch time, and its bytes are decoded with ``charset``. Invalid UTF-8
    sequences become U+FFFD instead of failing the scan. Files are read by
    Spark's binary-file source, so a folder of pages is split across tasks.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    if charset.replace("-", "").upper() == "UTF8":
        text = F.make_valid_utf8(F.col("content").cast("string"))
    else:
        text = F.decode(F.col("content"), charset)
    return files.select(
        F.col("path").alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        text.alias("html"),
    )


def usable_pages(archive: DataFrame) -> DataFrame:
    """Archive rows fetched with status 200 and a non-empty body."""
    return archive.filter(
        (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    )


def latest_usable_page(archive: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """One usable page per URL: the most recent successful fetch.

    With ``urls``, the archive is first narrowed to those URLs by a semi-join,
    so only the wanted pages are ranked and shuffled. A URL is fetched a
    handful of times at most, so the window's groups are small, and Spark
    keeps only each URL's first row map-side before the shuffle.
    """
    good = usable_pages(archive)
    if urls is not None:
        good = good.join(urls.select("url").distinct(), "url", "left_semi")
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("html").desc())
    return (
        good.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("url", "fetched_at", "html")
    )
