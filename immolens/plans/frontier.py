"""Jobs that turn saved searches into the crawl frontier and resolve it against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immolens.operators import frontier as FR
from immolens.plans.pages import STATE_SQL, TOTAL_SQL, USABLE_PAGES_CTE
from immolens.session import new_output_dir
from immolens.sources.tables import clean_seeds, read_seeds_table, read_table


def read_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved search URLs, trimmed, empty ones dropped, repeats kept."""
    return clean_seeds(read_seeds_table(spark, tables_dir))


READ_SEEDS_SQL = r"""
SELECT u AS url FROM (SELECT regexp_replace(url, '^\s+|\s+$', '', 'g') AS u FROM search_seeds) WHERE u <> ''
"""


def seed_sizes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct seeds and the total and page size of each seed's first page, written once.

    The sizes feed the frontier and the error report; writing them keeps the
    page archive from being scanned again for each use.
    """
    seeds = read_seeds(spark, tables_dir)
    path = new_output_dir(spark, "seed-sizes")
    FR.seed_page_sizes(seeds, read_table(spark, tables_dir, "page_archive")).write.parquet(path)
    return seeds, spark.read.parquet(path)


def frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frontier of the saved searches, written once and read back."""
    path = new_output_dir(spark, "frontier")
    FR.expand_pagination(seed_sizes(spark, tables_dir)[1]).write.parquet(path)
    return spark.read.parquet(path)


def expand_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result-page URLs of each saved search, from the total and page size of its first page."""
    return frontier(spark, tables_dir)


FRONTIER_CTE = rf"""
WITH {USABLE_PAGES_CTE},
seeds AS (SELECT DISTINCT u AS url FROM (SELECT regexp_replace(url, '^\s+|\s+$', '', 'g') AS u FROM search_seeds) WHERE u <> ''),
pages AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
sp AS (SELECT s.url AS seed_url, {TOTAL_SQL} AS total, {STATE_SQL} AS state_json FROM seeds s JOIN pages p ON p.url = s.url),
sz AS (SELECT seed_url, total,
         CASE WHEN json_valid(state_json) AND json_type(state_json, '$.adSearch.data.ads') = 'ARRAY'
              THEN json_array_length(json_extract(state_json, '$.adSearch.data.ads')) ELSE 0 END AS page_size
       FROM sp),
n AS (SELECT seed_url, CAST(ceil(total / page_size) AS BIGINT) AS n FROM sz WHERE total > 0 AND page_size > 0),
p AS (SELECT seed_url, unnest(range(1, n + 1)) AS page_no FROM n),
parts AS (SELECT seed_url, page_no, regexp_replace(seed_url, '#.*$', '') AS base FROM p),
q AS (SELECT seed_url, page_no, regexp_extract(base, '^([^?]*)', 1) AS path,
        list_filter(string_split(regexp_extract(base, '\?(.*)$', 1), '&'), lambda x: x <> '' AND NOT starts_with(x, 'page=')) AS params
      FROM parts),
frontier AS (
  SELECT seed_url, page_no::INTEGER AS page_no,
    CASE WHEN len(params) > 0 THEN path || '?' || array_to_string(params, '&') || '&page=' || page_no
         ELSE path || '?page=' || page_no END AS url
  FROM q)
"""

EXPAND_PAGINATION_SQL = FRONTIER_CTE + "SELECT * FROM frontier"


def resolve_frontier_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frontier URL with its latest archived page, or the reason it cannot be used."""
    return FR.resolve_pages(frontier(spark, tables_dir), read_table(spark, tables_dir, "page_archive"))


RESOLVED_CTE = (
    FRONTIER_CTE
    + """,
latest AS (SELECT * FROM page_archive WHERE url IN (SELECT url FROM frontier)
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, http_status, html DESC) = 1),
resolved AS (
  SELECT f.seed_url, f.page_no, f.url,
    CASE WHEN l.http_status = 200 AND length(l.html) > 0 THEN l.html END AS html,
    CASE WHEN l.url IS NULL THEN 'missing' WHEN l.http_status = 200 AND length(l.html) > 0 THEN NULL ELSE 'http' END
      AS error
  FROM frontier f LEFT JOIN latest l ON f.url = l.url)
"""
)

RESOLVE_FRONTIER_PAGES_SQL = RESOLVED_CTE + "SELECT * FROM resolved"


def split_page_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl pages that cannot be used, with the stage where they failed."""
    seeds, sizes = seed_sizes(spark, tables_dir)
    path = new_output_dir(spark, "resolved")
    FR.resolve_pages(FR.expand_pagination(sizes), read_table(spark, tables_dir, "page_archive")).write.parquet(path)
    return FR.page_errors(seeds, sizes, spark.read.parquet(path))


def crawl_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each saved search's result the archived pages hold."""
    seeds, sizes = seed_sizes(spark, tables_dir)
    resolved = FR.resolve_pages(FR.expand_pagination(sizes), read_table(spark, tables_dir, "page_archive"))
    return FR.crawl_completeness(seeds, sizes, resolved)


CRAWL_COMPLETENESS_SQL = (
    RESOLVED_CTE
    + f""",
shown AS (SELECT seed_url, page_no, {STATE_SQL} AS state_json FROM resolved WHERE error IS NULL),
ads AS (SELECT seed_url, page_no, json_extract(state_json, '$.adSearch.data.ads') AS ads FROM shown
        WHERE json_valid(state_json) AND json_type(state_json, '$.adSearch.data.ads') = 'ARRAY'),
ids AS (SELECT seed_url, unnest(json_extract(ads, '$[*].list_id')) AS id FROM ads),
listed AS (SELECT seed_url, count(DISTINCT CASE WHEN json_type(id) IN ('BIGINT', 'UBIGINT') THEN id::VARCHAR END) AS n
           FROM ids GROUP BY seed_url)
SELECT s.url AS seed_url, z.total, coalesce(f.n, 0) AS n_pages, coalesce(a.n, 0) AS n_usable,
  coalesce(l.n, 0) AS n_listings, CASE WHEN z.total <> 0 THEN coalesce(l.n, 0)::DOUBLE / z.total END AS coverage
FROM seeds s
LEFT JOIN sz z ON z.seed_url = s.url
LEFT JOIN (SELECT seed_url, count(*) AS n FROM frontier GROUP BY seed_url) f ON f.seed_url = s.url
LEFT JOIN (SELECT seed_url, count(*) AS n FROM ads GROUP BY seed_url) a ON a.seed_url = s.url
LEFT JOIN listed l ON l.seed_url = s.url
"""
)
