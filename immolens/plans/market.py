"""Jobs on the market that the log shows over time and space."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from immolens.operators import market as M
from immolens.operators.run_sketches import add_run_sketches, distinct_between_runs
from immolens.plans.sqlparts import RUN_AT, first_attr, trunc_int
from immolens.session import new_output_dir
from immolens.sources.tables import read_listing_log

DATES = (dt.date(2018, 9, 1), dt.date(2018, 10, 1), dt.date(2018, 11, 1))


def _latest(columns: str, ties: str) -> str:
    """``latest``: each listing's newest row with ``columns``; ``ties`` decide between equally new ones."""
    ranked = ", ".join(f"{name} DESC NULLS LAST" for name in ["index_date", *ties.split(", ")])
    return f"""
timed AS (SELECT list_id, index_date, {RUN_AT} AS run_at, {columns} FROM listing_log WHERE list_id IS NOT NULL),
latest AS (
  SELECT *, min(run_at) OVER (PARTITION BY list_id) AS first_seen, max(run_at) OVER (PARTITION BY list_id) AS last_seen
  FROM timed QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY run_at DESC, {ranked}) = 1)"""


TYPE_AND_PLACE = f"""price[1] AS price, category_id, location.zipcode AS zipcode,
{first_attr('real_estate_type', 'value_label')} AS estate, {trunc_int(first_attr('square', 'value'))} AS square"""


def relisted_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes offered again under a new id after an earlier listing had vanished."""
    return M.relisted_homes(read_listing_log(spark, tables_dir))


RELISTED_HOMES_SQL = rf"""
WITH {_latest(f"body, {TYPE_AND_PLACE}", "body, price, category_id, zipcode, estate, square")},
homes AS (SELECT *, list_distinct(regexp_extract_all(lower(body), '[\p{{L}}\p{{Nd}}]+')) AS words FROM latest),
pairs AS (
  SELECT n.list_id, o.list_id AS previous_id, o.last_seen, n.first_seen, o.price AS previous_price, n.price,
    len(list_intersect(n.words, o.words)) / len(list_distinct(n.words || o.words)) AS similarity
  FROM homes n JOIN homes o ON o.last_seen < n.first_seen AND n.category_id = o.category_id
    AND n.zipcode = o.zipcode AND n.estate = o.estate AND n.square = o.square
  WHERE len(n.words) > 0 AND len(o.words) > 0)
SELECT list_id, previous_id, similarity, date_diff('microsecond', last_seen, first_seen) / 86400000000.0 AS gap_days,
  previous_price, price
FROM pairs WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY similarity DESC, last_seen DESC, previous_id DESC) = 1
"""


def comparable_rents_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rented house or flat beside comparable homes within 500 metres."""
    return M.comparable_rents_nearby(read_listing_log(spark, tables_dir))


COMPARABLE_RENTS_NEARBY_SQL = f"""
WITH {_latest(
    f"CASE WHEN {trunc_int(first_attr('square', 'value'))} <> 0 "
    f"THEN price[1]::DOUBLE / {trunc_int(first_attr('square', 'value'))} END AS rent, category_id, "
    f"{first_attr('real_estate_type', 'value_label')} AS estate, location.lat AS lat, location.lng AS lng",
    "rent, category_id, estate, lat, lng",
)},
homes AS (SELECT * FROM latest WHERE category_id = '10' AND estate IN ('Maison', 'Appartement') AND rent IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
nearby AS (
  SELECT h.list_id, count(*) AS n, median(o.rent) AS middle
  FROM homes h JOIN homes o ON h.estate = o.estate AND h.list_id <> o.list_id
    AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(h.lat - o.lat) / 2), 2)
      + cos(radians(h.lat)) * cos(radians(o.lat)) * pow(sin(radians(h.lng - o.lng) / 2), 2)))) <= 0.5
  GROUP BY h.list_id)
SELECT list_id, rent AS price_per_square, coalesce(n, 0) AS n_comparables, middle AS median_nearby,
  CASE WHEN middle <> 0 THEN rent / middle END AS ratio
FROM homes LEFT JOIN nearby USING (list_id)
"""


def listings_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings online at the start of September, October and November 2018."""
    return M.listings_as_of(read_listing_log(spark, tables_dir), DATES)


LISTINGS_AS_OF_SQL = f"""
WITH dates AS (SELECT unnest([{', '.join(f"DATE '{date}'" for date in DATES)}]) AS as_of),
timed AS (SELECT *, {RUN_AT} AS run_at FROM listing_log),
runs AS (SELECT as_of, max(run_at) AS run FROM dates JOIN timed ON run_at <= as_of GROUP BY as_of),
seen AS (SELECT list_id, max(run_at) AS last_seen FROM timed WHERE list_id IS NOT NULL GROUP BY list_id)
SELECT as_of, list_id, run_at AS seen_at, category_id, location.zipcode AS zipcode, price[1] AS price
FROM runs JOIN timed ON run_at <= as_of JOIN seen USING (list_id)
QUALIFY row_number() OVER (PARTITION BY as_of, list_id ORDER BY run_at DESC, index_date DESC NULLS LAST,
  price[1] DESC NULLS LAST, category_id DESC NULLS LAST, location.zipcode DESC NULLS LAST) = 1
  AND (run_at = run OR last_seen > run)
"""


def listing_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each category's listings still online after so many days."""
    return M.listing_survival(read_listing_log(spark, tables_dir))


LISTING_SURVIVAL_SQL = f"""
WITH {_latest("category_id", "category_id")},
stays AS (
  SELECT category_id, floor(date_diff('microsecond', first_seen, last_seen) / 86400000000.0)::INTEGER AS days,
    last_seen < (SELECT max({RUN_AT}) FROM listing_log) AS vanished FROM latest),
counts AS (
  SELECT category_id, days, count(*) FILTER (WHERE vanished) AS n_vanished, count(*) FILTER (WHERE NOT vanished) AS n_online
  FROM stays GROUP BY category_id, days),
risk AS (
  SELECT *, sum(n_vanished + n_online) OVER (PARTITION BY category_id ORDER BY days DESC)::BIGINT AS n_at_risk FROM counts)
SELECT category_id, days, n_at_risk, n_vanished, n_online,
  product(1 - n_vanished / n_at_risk) OVER (PARTITION BY category_id ORDER BY days) AS survival
FROM risk
"""


def repeat_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level of asked rents from run to run, from the same homes."""
    return M.repeat_price_index(read_listing_log(spark, tables_dir))


def distinct_listings_between_runs(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """How many listings were on offer in any span of runs, to about 1%.

    The runs' summaries are kept at ``summaries``, by default a fresh folder.
    """
    summaries = summaries or new_output_dir(spark, "run-sketches")
    add_run_sketches(read_listing_log(spark, tables_dir), summaries)
    return distinct_between_runs(spark, summaries)
