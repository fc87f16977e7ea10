"""Jobs over the snapshot log: reading it, dating listings and versions, run analytics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens import schema as S
from immolens.operators import history as H
from immolens.plans.sqlparts import LATEST_CTE, PAYLOAD, RUN_AT, VERSIONS_CTE, flat, latest_cte
from immolens.session import new_output_dir
from immolens.sources import sinks
from immolens.sources.tables import read_listing_log, with_run_time

log = logging.getLogger(__name__)

# Name under which the consolidated versions are published for SQL users.
CONSOLIDATED_VIEW = "listing_versions"


def read_snapshot_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with its declared schema and each row's run instant.

    Rows whose stamp does not parse keep a NULL run instant; their number is
    reported as a warning (a scan of the stamp column only).
    """
    timed = with_run_time(read_listing_log(spark, tables_dir))
    n_bad = timed.filter(F.col("run_at").isNull()).select("part").count()
    if n_bad:
        log.warning("snapshot log has %d rows whose run stamp does not parse", n_bad)
    return S.flatten_listing(timed, "part", "run_at")


READ_SNAPSHOT_LOG_SQL = f"SELECT {flat()}, part, {RUN_AT} AS run_at FROM listing_log"


def seen_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest crawl run of each listing id."""
    return H.seen_range(read_listing_log(spark, tables_dir))


SEEN_RANGE_SQL = f"""
SELECT list_id, min({RUN_AT}) AS first_seen, max({RUN_AT}) AS last_seen
FROM listing_log GROUP BY list_id
"""


def distinct_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listing payloads of the log, ignoring the run stamp."""
    return S.flatten_listing(H.distinct_versions(read_listing_log(spark, tables_dir)))


DISTINCT_VERSIONS_SQL = f"SELECT {flat()} FROM (SELECT DISTINCT {PAYLOAD} FROM listing_log)"


def version_seen_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct content version dated by the runs in which it was itself seen."""
    ranges = H.version_seen_ranges(read_listing_log(spark, tables_dir))
    return S.flatten_listing(ranges, "version_first_seen", "version_last_seen", "n_runs")


VERSION_SEEN_RANGES_SQL = f"""
WITH log_t AS (SELECT *, {RUN_AT} AS run_at FROM listing_log WHERE list_id IS NOT NULL),
v AS (SELECT {PAYLOAD}, min(run_at) AS version_first_seen, max(run_at) AS version_last_seen,
        count(DISTINCT run_at) AS n_runs
      FROM log_t GROUP BY ALL)
SELECT {flat()}, version_first_seen, version_last_seen, n_runs FROM v
"""


def consolidated_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated versions of the log, nested, without writing them."""
    return H.consolidate(read_listing_log(spark, tables_dir), keep="versions")


def consolidate_listing_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One row per distinct content version, dated with its listing's first and last run.

    The versions are exported as JSON lines (replacing any earlier export),
    published as the view ``listing_versions`` over that export, and returned
    as read back from it, so later steps start from the written table. Without
    a ``target`` the export gets a fresh folder.
    """
    versions = consolidated_versions(spark, tables_dir)
    target = target or new_output_dir(spark, "consolidated")
    sinks.export_json(versions, target)
    written = sinks.read_consolidated_json(spark, target)
    sinks.publish(written, CONSOLIDATED_VIEW)
    return S.flatten_listing(written, "first_seen", "last_seen")


CONSOLIDATE_LISTING_HISTORY_SQL = f"""
WITH {VERSIONS_CTE}
SELECT {flat()}, first_seen, last_seen FROM versions
"""


def latest_listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing: the payload of its most recent run and its seen range."""
    latest = H.latest_versions(read_listing_log(spark, tables_dir))
    return S.flatten_listing(latest, "first_seen", "last_seen")


LATEST_LISTING_VERSIONS_SQL = f"""
WITH {LATEST_CTE}
SELECT {flat()}, first_seen, last_seen FROM latest
"""


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, listings, missing ids and exact repeats of each crawl run."""
    return H.run_summary(read_listing_log(spark, tables_dir))


RUN_SUMMARY_SQL = f"""
WITH log_t AS (SELECT *, {RUN_AT} AS run_at FROM listing_log),
d AS (SELECT run_at, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM log_t) GROUP BY run_at)
SELECT l.run_at, count(*) AS n_rows, count(DISTINCT list_id) AS n_listings,
  count(*) FILTER (WHERE list_id IS NULL) AS n_null_ids, count(*) - any_value(d.n_distinct) AS n_repeated
FROM log_t l JOIN d ON l.run_at IS NOT DISTINCT FROM d.run_at
GROUP BY l.run_at
"""


def new_listings_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: listings seen and listings seen for the first time."""
    return H.new_listings_per_run(read_listing_log(spark, tables_dir))


NEW_LISTINGS_PER_RUN_SQL = f"""
WITH log_t AS (SELECT list_id, {RUN_AT} AS run_at FROM listing_log WHERE list_id IS NOT NULL),
firsts AS (SELECT list_id, min(run_at) AS first_run FROM log_t GROUP BY list_id),
seen AS (SELECT run_at, count(DISTINCT list_id) AS n_seen FROM log_t GROUP BY run_at),
new AS (SELECT first_run AS run_at, count(*) AS n_new FROM firsts GROUP BY first_run)
SELECT seen.run_at, n_seen, coalesce(n_new, 0) AS n_new FROM seen LEFT JOIN new USING (run_at)
"""


def vanished_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings absent from the most recent crawl run, with their last run."""
    return H.vanished_listings(read_listing_log(spark, tables_dir))


VANISHED_LISTINGS_SQL = f"""
WITH log_t AS (SELECT list_id, {RUN_AT} AS run_at FROM listing_log),
last AS (SELECT list_id, max(run_at) AS last_seen FROM log_t WHERE list_id IS NOT NULL GROUP BY list_id)
SELECT list_id, last_seen FROM last WHERE last_seen < (SELECT max(run_at) FROM log_t)
"""


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a listing's asked price between consecutive priced runs."""
    return H.listing_price_changes(read_listing_log(spark, tables_dir))


LISTING_PRICE_CHANGES_SQL = f"""
WITH rp AS (
  SELECT list_id, {RUN_AT} AS run_at, min(price[1]) AS run_price
  FROM listing_log WHERE list_id IS NOT NULL GROUP BY ALL HAVING min(price[1]) IS NOT NULL),
l AS (SELECT *, lag(run_price) OVER (PARTITION BY list_id ORDER BY run_at) AS old_price FROM rp)
SELECT list_id, run_at AS changed_at, old_price, run_price AS new_price
FROM l WHERE old_price IS NOT NULL AND old_price <> run_price
"""


def price_drop_before_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how many vanished listings had their price lowered last, and how long before they went."""
    rows = read_listing_log(spark, tables_dir)
    latest = H.latest_versions(rows, ["category_id"])
    return H.price_drop_before_removal(H.vanished_listings(rows), H.listing_price_changes(rows), latest)


PRICE_DROP_BEFORE_REMOVAL_SQL = f"""
WITH {latest_cte(carried=["category_id"])},
vanished AS ({VANISHED_LISTINGS_SQL}),
changes AS ({LISTING_PRICE_CHANGES_SQL}),
last_change AS (
  SELECT list_id, max(changed_at) AS changed_at, arg_max(new_price < old_price, changed_at) AS dropped
  FROM changes GROUP BY list_id)
SELECT category_id, count(*) AS n_vanished, count(changed_at) AS n_changed,
  count(*) FILTER (WHERE dropped) AS n_dropped,
  avg(date_diff('microsecond', changed_at, vanished.last_seen) / 86400000000.0) FILTER (WHERE dropped) AS avg_days_to_removal
FROM vanished JOIN latest USING (list_id) LEFT JOIN last_change USING (list_id)
GROUP BY category_id
"""


def listing_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long listings stay online, per category of their latest version."""
    latest = H.latest_versions(read_listing_log(spark, tables_dir), ["category_id"])
    return H.listing_lifetimes(latest)


LISTING_LIFETIMES_SQL = f"""
WITH {latest_cte(carried=["category_id"])},
d AS (SELECT category_id, (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0 AS days FROM latest)
SELECT category_id, count(*) AS n_listings, avg(days) AS avg_days, max(days) AS max_days
FROM d GROUP BY category_id
"""
