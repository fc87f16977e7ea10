"""The listing history: seen ranges, content versions and the latest state.

The snapshot log holds one row per sighting of a listing in a crawl run. One
sponsored listing can hold a tenth of all rows and the same row repeats within
a run, so every operator here first collapses rows with an aggregate (Spark
combines it map-side before the shuffle) and only then groups by listing, where
each listing has at most a few rows per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from immolens.schema import PAYLOAD_COLUMNS
from immolens.sources.tables import with_run_time


def seen_range(log: DataFrame) -> DataFrame:
    """Earliest and latest run instant per listing id (NULL id as its own group)."""
    return (
        with_run_time(log)
        .groupBy("list_id")
        .agg(F.min("run_at").alias("first_seen"), F.max("run_at").alias("last_seen"))
    )


def distinct_versions(log: DataFrame) -> DataFrame:
    """Distinct payloads of the log, ignoring the run stamp; NULL ids kept."""
    return log.select(*PAYLOAD_COLUMNS).distinct()


def version_seen_ranges(log: DataFrame) -> DataFrame:
    """One row per distinct payload with the first and last run of that payload itself.

    One aggregate, combined before its only shuffle. The runs gathered for a
    payload are at most all runs of the log.
    """
    return (
        with_run_time(log.filter(F.col("list_id").isNotNull()))
        .groupBy(*PAYLOAD_COLUMNS)
        .agg(
            F.min("run_at").alias("version_first_seen"),
            F.max("run_at").alias("version_last_seen"),
            F.size(F.collect_set("run_at")).cast("bigint").alias("n_runs"),
        )
    )


def consolidate(log: DataFrame, keep: str = "versions") -> DataFrame:
    """Dated listings: every distinct content version, or only the latest one.

    Versions are one aggregate over the whole payload (combined map-side, so
    repeats of a hot listing shrink before the shuffle), then a window per
    listing over its few versions.

    ``keep="versions"`` gives one row per distinct payload of a non-NULL id, each
    carrying the listing's first and last run (shared by all its versions).
    ``keep="latest"`` gives one row per listing; see :func:`latest_versions`.
    """
    if keep == "latest":
        return latest_versions(log)
    if keep != "versions":
        raise ValueError(f"keep must be 'versions' or 'latest', not {keep!r}")
    w = Window.partitionBy("list_id")
    versions = (
        with_run_time(log.filter(F.col("list_id").isNotNull()))
        .groupBy(*PAYLOAD_COLUMNS)
        .agg(F.min("run_at").alias("version_first_seen"), F.max("run_at").alias("version_last_seen"))
    )
    return (
        versions.withColumn("first_seen", F.min("version_first_seen").over(w))
        .withColumn("last_seen", F.max("version_last_seen").over(w))
        .select(*PAYLOAD_COLUMNS, "first_seen", "last_seen")
    )


def latest_versions(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per listing id: the payload of its latest run, with its seen range.

    Within the latest run the payload with the greatest ``index_date`` (NULL
    lowest) wins, then the greatest payload in column order, so the choice does
    not depend on partitioning. ``columns`` narrows the payload that is carried
    (``list_id`` is always kept); the winner is the same whenever the carried
    columns decide the remaining ties. It is one aggregate: partial maxima are
    combined before the shuffle, so a listing seen in every run costs no more
    than one row per input partition.
    """
    carried = [c for c in (columns or PAYLOAD_COLUMNS) if c != "list_id"]
    order_key = [F.col("run_at").alias("_run_at"), F.col("index_date").alias("_index_date")]
    best = F.max(F.struct(*order_key, *[F.col(c) for c in carried])).alias("_best")
    agg = (
        with_run_time(log.filter(F.col("list_id").isNotNull()))
        .groupBy("list_id")
        .agg(F.min("run_at").alias("first_seen"), F.max("run_at").alias("last_seen"), best)
    )
    return agg.select("list_id", *[F.col("_best")[c].alias(c) for c in carried], "first_seen", "last_seen")


def run_summary(log: DataFrame) -> DataFrame:
    """Per run instant: rows, distinct listings, rows without id, and exact repeats."""
    rows = with_run_time(log).groupBy("run_at", "part", *PAYLOAD_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_id = rows.groupBy("run_at", "list_id").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_id.groupBy("run_at").agg(
        F.sum("n").alias("n_rows"),
        F.count("list_id").alias("n_listings"),
        F.coalesce(F.sum(F.when(F.col("list_id").isNull(), F.col("n"))), F.lit(0)).alias("n_null_ids"),
        (F.sum("n") - F.sum("n_distinct")).alias("n_repeated"),
    )


def _id_runs(log: DataFrame) -> DataFrame:
    """Distinct (list_id, run instant) pairs of listings with an id."""
    return (
        with_run_time(log.filter(F.col("list_id").isNotNull()))
        .select("list_id", "run_at")
        .distinct()
    )


def new_listings_per_run(log: DataFrame) -> DataFrame:
    """Per run: listings seen, and listings seen for the first time."""
    w = Window.partitionBy("list_id")
    firsts = _id_runs(log).withColumn("_first", F.min("run_at").over(w))
    return firsts.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("n_seen"),
        F.count(F.when(F.col("run_at") == F.col("_first"), 1)).alias("n_new"),
    )


def vanished_listings(log: DataFrame) -> DataFrame:
    """Listings whose latest run is earlier than the most recent run of the log.

    The last run is a scalar subquery, evaluated once, not a join.
    """
    timed = with_run_time(log)
    last_run = timed.agg(F.max("run_at")).scalar()
    latest = (
        timed.filter(F.col("list_id").isNotNull())
        .groupBy("list_id")
        .agg(F.max("run_at").alias("last_seen"))
    )
    return latest.filter(F.col("last_seen") < last_run)


def listing_price_changes(log: DataFrame) -> DataFrame:
    """Every change of the run price between consecutive priced runs of a listing.

    The run price is the smallest first price element among the listing's rows
    of that run; runs without a price are skipped.
    """
    first_price = F.get(F.col("price"), 0)
    run_prices = (
        with_run_time(log.filter(F.col("list_id").isNotNull()))
        .groupBy("list_id", "run_at")
        .agg(F.min(first_price).alias("run_price"))
        .filter(F.col("run_price").isNotNull())
    )
    w = Window.partitionBy("list_id").orderBy("run_at")
    return (
        run_prices.withColumn("old_price", F.lag("run_price").over(w))
        .filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("run_price")))
        .select(
            "list_id",
            F.col("run_at").alias("changed_at"),
            "old_price",
            F.col("run_price").alias("new_price"),
        )
    )


def price_drop_before_removal(vanished: DataFrame, changes: DataFrame, latest: DataFrame) -> DataFrame:
    """Per category of the latest version: vanished listings, and those whose last price change was a drop."""
    last = changes.groupBy("list_id").agg(
        F.max(F.struct("changed_at", (F.col("new_price") < F.col("old_price")).alias("drop"))).alias("change")
    )
    rows = vanished.join(latest.select("list_id", "category_id"), "list_id").join(last, "list_id", "left")
    dropped = F.col("change.drop")
    return rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_vanished"),
        F.count("change").alias("n_changed"),
        F.count(F.when(dropped, 1)).alias("n_dropped"),
        F.avg(F.when(dropped, days_between(F.col("change.changed_at"), F.col("last_seen")))).alias("avg_days_to_removal"),
    )


def days_between(start: Column, end: Column) -> Column:
    """Fractional days between two timestamps."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000.0)


def listing_lifetimes(latest: DataFrame) -> DataFrame:
    """Per category of the latest version: listing count, mean and longest days online."""
    days = days_between(F.col("first_seen"), F.col("last_seen"))
    return latest.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
    )


def latest_state(rows: DataFrame) -> DataFrame:
    """Latest-state rows (payload, first_seen, last_seen) of a batch of log rows."""
    return latest_versions(rows)


def merge_latest(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of latest-state rows into a latest-state table by ``list_id``.

    For each id the seen range widens (earliest first, latest last run) and the
    payload of the later run wins, with the same ``index_date``-then-payload
    tie-break as :func:`latest_versions`. Because that rule is associative and
    idempotent, merging runs one at a time in time order gives the table that
    :func:`latest_versions` computes over all rows at once, and merging a run
    again changes nothing. One shuffle by ``list_id``; both sides are already
    one row per id.
    """
    carried = [c for c in PAYLOAD_COLUMNS if c != "list_id"]
    both = table.unionByName(batch)
    best = F.max(
        F.struct(
            F.col("last_seen").alias("_run_at"),
            F.col("index_date").alias("_index_date"),
            *[F.col(c) for c in carried],
        )
    ).alias("_best")
    merged = both.groupBy("list_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), best
    )
    return merged.select(
        "list_id", *[F.col("_best")[c].alias(c) for c in carried], "first_seen", "last_seen"
    )
