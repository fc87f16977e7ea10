"""End-to-end crawl jobs and the detail crawler's table writers.

A snapshot run goes from saved searches to result pages to listings, appends
them to the run-partitioned snapshot log and consolidates the log. A detail
run logs every linked detail URL and parses only the detail pages not stored
before. Pages come from the page archive (a table of fetched pages); failures
become error rows and never stop a run.

The log, the sightings table and the details table are given by location and
appended to in place: a run writes only its own rows, in its own partition,
so repeating a run replaces them and never rewrites the rest of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens import schema as S
from immolens.functions import parse_french_date, parse_price_text, parse_surface_text, parse_whole_number
from immolens.operators import details as D
from immolens.operators import extract as X
from immolens.operators import frontier as FR
from immolens.operators import history as H
from immolens.plans.frontier import seed_sizes
from immolens.plans.snapshots import parse_raw_listings
from immolens.session import new_output_dir
from immolens.sources import sinks
from immolens.sources.tables import latest_usable_page, read_table


def ensure_detail_tables(spark: SparkSession, tables_dir: str, reset: bool = False) -> DataFrame:
    """Make sure the sightings and details tables exist; report their row counts.

    An existing table keeps its rows and schema unless ``reset`` empties it; a
    missing one is created empty with its fixed schema.
    """
    counts = []
    for name, schema in [("url_sightings", S.URL_SIGHTINGS), ("detail_records", S.DETAIL_RECORDS)]:
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        table = sinks.ensure_table(spark, path, schema, reset=reset)
        counts.append(table.select(F.lit(name).alias("table_name"), F.lit(1).alias("one")))
    both = counts[0].unionByName(counts[1])
    named = spark.createDataFrame([("url_sightings",), ("detail_records",)], "table_name string")
    sizes = both.groupBy("table_name").agg(F.count("one").alias("n_rows"))
    return named.join(sizes, "table_name", "left").select(
        "table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


ENSURE_DETAIL_TABLES_SQL = """
SELECT 'url_sightings' AS table_name, count(*) AS n_rows FROM url_sightings
UNION ALL SELECT 'detail_records', count(*) FROM detail_records
"""


def record_sightings(archive: DataFrame, sightings_path: str, run: str) -> None:
    """Append one ``(url, run date)`` per distinct detail link of the run's result pages."""
    links = X.extract_links(archive)
    sinks.append_sightings(links.select(F.col("link").alias("url")), sightings_path, run)


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """Typed details of detail pages ``(url, fetched_at, html)``: one Python pass for the selectors."""
    with_patterns = pages.select("url", "fetched_at", "html", *X.detail_pattern_columns())
    pattern_names = [c for c, _ in X.DETAIL_TEXT_KEYS + X.DETAIL_NUMBER_KEYS]
    fields = X.select_fields(with_patterns, X.DETAIL_FIELDS, key=["url", "fetched_at", *pattern_names])
    return fields.select(
        "url",
        "category",
        "title",
        F.col("real_estate_type").alias("type"),
        parse_french_date(F.col("date_text")).alias("date_published"),
        parse_price_text(F.col("price_text")).alias("price"),
        parse_whole_number(F.col("rooms"), "int").alias("room_count"),
        parse_surface_text(F.col("square")).alias("surface"),
        "charges_included",
        "furnished",
        "energy_rate",
        "ges",
        "region",
        "department",
        "city",
        "zipcode",
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lng").try_cast("double").alias("lng"),
    )


def new_details(spark: SparkSession, archive: DataFrame, details: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Typed details of linked URLs without a stored record, and error rows for the rest.

    The new URLs are written before anything is appended, so later appends to
    the details table cannot change which URLs count as new.
    """
    X.extract_links(archive).write.mode("overwrite").parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    D.unseen_urls(links, details).write.mode("overwrite").parquet(f"{out}/new_urls")
    new_urls = spark.read.parquet(f"{out}/new_urls")
    pages = latest_usable_page(archive, new_urls)
    missing = new_urls.join(pages.select("url"), "url", "left_anti").select(
        "url", F.lit("fetch").alias("stage"), F.lit("no usable archived page").alias("error")
    )
    return parse_detail_pages(pages), missing


def append_new_details(spark: SparkSession, archive: DataFrame, details_path: str, run: str) -> DataFrame:
    """Append the run's new details, as text, to the details table at ``details_path``; return the table."""
    out = new_output_dir(spark, "detail-append")
    details, missing = new_details(spark, archive, sinks.read_batches(spark, details_path, S.DETAIL_RECORDS), out)
    details.write.mode("overwrite").parquet(f"{out}/details")
    missing.write.mode("overwrite").parquet(f"{out}/errors")
    sinks.append_details(D.details_as_text(spark.read.parquet(f"{out}/details")), details_path, run)
    return sinks.read_batches(spark, details_path, S.DETAIL_RECORDS)


def ingest_details_run(
    spark: SparkSession, archive: DataFrame, sightings_path: str, details_path: str, run: str
) -> DataFrame:
    """One detail run: log sightings, parse new detail pages, append them, export the table as CSV.

    Returns the typed new details; error rows and the CSV export are written
    beside them in the run's output folder.
    """
    out = new_output_dir(spark, "detail-run")
    known = sinks.read_batches(spark, details_path, S.DETAIL_RECORDS)
    details, missing = new_details(spark, archive, known, out)
    details.write.mode("overwrite").parquet(f"{out}/details")
    parsed = spark.read.parquet(f"{out}/details")
    missing.write.mode("overwrite").parquet(f"{out}/errors")
    links = spark.read.parquet(f"{out}/links")
    sinks.append_sightings(links.select(F.col("link").alias("url")), sightings_path, run)
    sinks.append_details(D.details_as_text(parsed), details_path, run)
    table = sinks.read_batches(spark, details_path, S.DETAIL_RECORDS)
    sinks.export_csv(table, f"{out}/details_csv", mode="overwrite")
    return parsed


def export_details_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The whole details table exported as CSV with a header and read back.

    An earlier export at ``target`` is replaced; without a target the export gets a fresh folder.
    """
    target = target or new_output_dir(spark, "details-csv")
    sinks.export_csv(read_table(spark, tables_dir, "detail_records"), target, mode="overwrite")
    return sinks.read_csv(spark, target, S.DETAIL_RECORDS)


EXPORT_DETAILS_CSV_SQL = "SELECT * FROM detail_records"


def snapshot_run(spark: SparkSession, tables_dir: str, log_path: str, part: str) -> DataFrame:
    """One crawl end to end, appended to the log at ``log_path``; returns the consolidated versions.

    Seeds and pages come from ``tables_dir``. Page failures and bad listing
    texts are written to the run's output folder and never stop it. The run's
    listings are appended to the log in their own run partition; the whole log
    is then consolidated and exported as JSON lines.
    """
    out = new_output_dir(spark, "snapshot-run")
    archive = read_table(spark, tables_dir, "page_archive")
    seeds, sizes = seed_sizes(spark, tables_dir)
    FR.resolve_pages(FR.expand_pagination(sizes), archive).write.mode("overwrite").parquet(f"{out}/resolved")
    resolved = spark.read.parquet(f"{out}/resolved")
    FR.page_errors(seeds, sizes, resolved).write.mode("overwrite").parquet(f"{out}/errors")
    ads = FR.good_pages(resolved).select(F.explode(X.page_ads(F.col("state_json"))).alias("json"))
    good, bad = parse_raw_listings(spark, ads.withColumn("part", F.lit(part)), out)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    sinks.append_snapshot(good, log_path, part)
    versions = H.consolidate(sinks.read_snapshots(spark, log_path), keep="versions")
    sinks.export_json(versions, f"{out}/consolidated")
    return sinks.read_consolidated_json(spark, f"{out}/consolidated")
