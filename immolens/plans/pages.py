"""Jobs over the page archive: page state, listings, links, counts and detail fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immolens.operators import extract as X
from immolens.sources.tables import latest_usable_page, read_table


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_archive")


def read_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable page per URL: its most recent successful fetch."""
    return latest_usable_page(_archive(spark, tables_dir))


# Successful fetches with a body.
USABLE_PAGES_CTE = """
usable AS (SELECT url, timezone('UTC', fetched_at) AS fetched_at, html FROM page_archive
           WHERE http_status = 200 AND html IS NOT NULL AND length(html) > 0)
"""

READ_PAGE_ARCHIVE_SQL = f"""
WITH {USABLE_PAGES_CTE}
SELECT url, fetched_at, html FROM usable QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
"""

# The search total and page-state text of a page, as in the job.
TOTAL_SQL = r"""coalesce(TRY_CAST(nullif(regexp_extract(html, '(?s)^.*?"total"\s*:\s*([0-9]*)', 1), '') AS BIGINT), 0)"""
STATE_SQL = r"""CASE WHEN regexp_matches(html, '(?s)window\.FLUX_STATE\s*=.*?</script>')
  THEN regexp_replace(regexp_extract(html, '(?s)window\.FLUX_STATE\s*=(.*?)</script>', 1), '^\s+|\s+$', '', 'g') END"""


def extract_page_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search total and the embedded page-state JSON of each usable page."""
    return X.extract_page_state(_archive(spark, tables_dir))


EXTRACT_PAGE_STATE_SQL = f"""
WITH {USABLE_PAGES_CTE}
SELECT url, fetched_at, {TOTAL_SQL} AS total, {STATE_SQL} AS state_json FROM usable
"""


def explode_page_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing shown in each result page's embedded state."""
    return X.explode_page_listings(X.extract_page_state(_archive(spark, tables_dir)))


EXPLODE_PAGE_LISTINGS_SQL = f"""
WITH {USABLE_PAGES_CTE},
s AS (SELECT url, fetched_at, {STATE_SQL} AS state_json FROM usable),
a AS (SELECT url, fetched_at, json_extract(state_json, '$.adSearch.data.ads') AS ads
      FROM s WHERE json_valid(state_json) AND json_type(state_json, '$.adSearch.data.ads') = 'ARRAY'),
e AS (SELECT url, fetched_at, unnest(range(0, json_array_length(ads)::BIGINT)) AS pos, ads FROM a)
SELECT url, fetched_at, pos::INTEGER AS pos,
  CASE WHEN json_type(json_extract(ads, '$[' || pos || ']'), '$.list_id') IN ('BIGINT', 'UBIGINT')
       THEN json_extract_string(json_extract(ads, '$[' || pos || ']'), '$.list_id')::BIGINT END AS list_id,
  json_extract(ads, '$[' || pos || ']')::VARCHAR AS json
FROM e
"""


def extract_result_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible result count of each usable page."""
    return X.extract_result_count(_archive(spark, tables_dir))


EXTRACT_RESULT_COUNT_SQL = rf"""
WITH {USABLE_PAGES_CTE},
t AS (SELECT url, fetched_at,
        regexp_extract(html, '<span[^>]*class="[^"]*\b_2ilNG\b[^"]*"[^>]*>(.*?)</span>', 1) AS inner_html,
        regexp_matches(html, '<span[^>]*class="[^"]*\b_2ilNG\b[^"]*"[^>]*>') AS found
      FROM usable),
c AS (SELECT url, fetched_at, found,
        regexp_replace(regexp_replace(regexp_replace(inner_html, '<[^>]*>', '', 'g'),
          '&nbsp;|&#160;|&#xa0;|&#8239;|&#x202f;', '', 'gi'), '[ \x{{a0}}\x{{202f}}\t\n\r]', '', 'g') AS digits
      FROM t)
SELECT url, fetched_at, CASE WHEN found AND regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS total
FROM c
"""


def extract_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing link of each result page, in page order."""
    return X.extract_links(_archive(spark, tables_dir))


EXTRACT_LISTING_LINKS_SQL = rf"""
WITH {USABLE_PAGES_CTE},
h AS (SELECT url, fetched_at,
        regexp_extract_all(html, '<a\s[^>]*class="clearfix trackable"[^>]*href="([^"]*)"', 1) AS hrefs
      FROM usable),
e AS (SELECT url, fetched_at, unnest(hrefs) AS href, unnest(range(0, len(hrefs))) AS pos FROM h)
SELECT url, fetched_at, pos::INTEGER AS pos,
  CASE WHEN starts_with(href, '/') THEN regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)', 1) || href
       ELSE href END AS link
FROM e
"""


def extract_detail_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of the title, price, date and criteria fields of each detail page."""
    return X.extract_detail_fields(_archive(spark, tables_dir))


def extract_detail_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location and category values from the JSON embedded in each detail page."""
    return X.extract_detail_patterns(_archive(spark, tables_dir))


def _pattern_sql() -> str:
    cols = [
        rf"""nullif(regexp_extract(html, '"{key}"\s*:\s*"((?:[^"\\]|\\.)+)"', 1), '') AS {name}"""
        for name, key in X.DETAIL_TEXT_KEYS
    ] + [
        rf"""nullif(regexp_extract(html, '"{key}"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)', 1), '') AS {name}"""
        for name, key in X.DETAIL_NUMBER_KEYS
    ]
    return ", ".join(cols)


EXTRACT_DETAIL_PATTERNS_SQL = f"""
WITH {USABLE_PAGES_CTE}
SELECT url, fetched_at, {_pattern_sql()} FROM usable WHERE ends_with(url, '.htm/')
"""


def extract_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title of each usable result and detail page."""
    return X.extract_titles(_archive(spark, tables_dir))


def normalize_detail_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed price, publication date, rooms and area of each detail page."""
    return X.normalize_details(X.extract_detail_fields(_archive(spark, tables_dir)))


def result_count_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result pages whose visible count disagrees with their embedded total."""
    return X.result_count_mismatches(_archive(spark, tables_dir))


RESULT_COUNT_MISMATCHES_SQL = f"""
WITH counts AS ({EXTRACT_RESULT_COUNT_SQL}), states AS ({EXTRACT_PAGE_STATE_SQL})
SELECT c.url, c.fetched_at, c.total AS visible_total, s.total AS state_total, c.total - s.total AS diff
FROM counts c JOIN states s ON c.url = s.url AND c.fetched_at = s.fetched_at
WHERE c.total IS NOT NULL AND s.state_json IS NOT NULL AND c.total <> s.total
"""
