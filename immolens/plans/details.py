"""Jobs over the detail crawler's tables: stored details and URL sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immolens.operators import details as D
from immolens.operators import extract as X
from immolens.plans.pages import EXTRACT_LISTING_LINKS_SQL
from immolens.plans.sqlparts import first_attr, latest_cte
from immolens.sources.tables import read_detail_table as _read_details
from immolens.sources.tables import read_table


def read_detail_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored details table."""
    return _read_details(spark, tables_dir)


READ_DETAIL_TABLE_SQL = "SELECT * FROM detail_records"


def known_detail_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs whose detail page is already stored."""
    return D.known_urls(_read_details(spark, tables_dir))


KNOWN_DETAIL_URLS_SQL = "SELECT DISTINCT url FROM detail_records"


def linked_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_links(read_table(spark, tables_dir, "page_archive"))


def unseen_detail_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked detail URLs without a stored detail record."""
    return D.unseen_urls(linked_urls(spark, tables_dir), _read_details(spark, tables_dir))


UNSEEN_DETAIL_URLS_SQL = f"""
WITH links AS ({EXTRACT_LISTING_LINKS_SQL})
SELECT DISTINCT link AS url FROM links WHERE link NOT IN (SELECT url FROM detail_records WHERE url IS NOT NULL)
"""


def detail_sighting_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting date of each detail URL and its number of days."""
    return D.sighting_ranges(read_table(spark, tables_dir, "url_sightings"))


DETAIL_SIGHTING_RANGES_SQL = """
SELECT url, min(date_last_seen) AS first_date, max(date_last_seen) AS last_date,
  count(DISTINCT date_last_seen) AS n_days
FROM url_sightings GROUP BY url
"""


def latest_detail_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently recorded detail row of each URL."""
    return D.latest_detail(_read_details(spark, tables_dir))


LATEST_DETAIL_PER_URL_SQL = """
SELECT * FROM detail_records
QUALIFY row_number() OVER (
  PARTITION BY url ORDER BY date_record DESC NULLS LAST, category DESC NULLS LAST, title DESC NULLS LAST,
    type DESC NULLS LAST, date_published DESC NULLS LAST, price DESC NULLS LAST, room_count DESC NULLS LAST,
    surface DESC NULLS LAST, charges_included DESC NULLS LAST, furnished DESC NULLS LAST,
    energy_rate DESC NULLS LAST, gez DESC NULLS LAST, region DESC NULLS LAST, department DESC NULLS LAST,
    city DESC NULLS LAST, zipcode DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST) = 1
"""


def detail_vs_listing_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where stored detail pages and the listing log disagree on price, area or city."""
    return D.compare_with_listings(_read_details(spark, tables_dir), read_table(spark, tables_dir, "listing_log"))


DETAIL_VS_LISTING_CONSISTENCY_SQL = f"""
WITH listed AS (
  SELECT list_id, part, index_date, price[1] AS listing_price,
    TRY_CAST({first_attr("square", "value")} AS DOUBLE) AS listing_surface,
    struct_extract(location, 'city') AS listing_city
  FROM listing_log),
{latest_cte("listed", ["listing_price", "listing_surface", "listing_city"])},
newest AS (SELECT *, max(date_record) OVER (PARTITION BY url) AS newest FROM detail_records),
stored AS (
  SELECT DISTINCT url, TRY_CAST(regexp_extract(url, '/([0-9]+)\\.htm/?$', 1) AS BIGINT) AS list_id,
    TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS detail_price,
    TRY_CAST(replace(regexp_extract(surface, '[0-9]+([.,][0-9]+)?'), ',', '.') AS DOUBLE) AS detail_surface,
    nullif(city, '') AS detail_city
  FROM newest WHERE date_record IS NOT DISTINCT FROM newest)
SELECT url, list_id, detail_price, listing_price, detail_price = listing_price AS same_price,
  detail_surface, listing_surface, detail_surface = listing_surface AS same_surface,
  detail_city, listing_city, detail_city = listing_city AS same_city
FROM stored JOIN latest USING (list_id)
"""
