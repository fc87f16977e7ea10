"""The legacy detail crawler's tables: stored details and URL sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from immolens import schema as S
from immolens.functions import first_attribute, parse_price_text, parse_surface_text
from immolens.operators.history import latest_versions


def known_urls(details: DataFrame) -> DataFrame:
    return details.select("url").distinct()


def unseen_urls(links: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct linked URLs without a stored detail row (an anti-join)."""
    return (
        links.select(F.col("link").alias("url"))
        .distinct()
        .join(known_urls(details), "url", "left_anti")
    )


def sighting_ranges(sightings: DataFrame) -> DataFrame:
    """First and last sighting date and number of distinct days per URL.

    Repeated (url, date) rows collapse map-side first, so a popular URL costs
    one row per day, not one per sighting.
    """
    days = sightings.select("url", "date_last_seen").distinct()
    return days.groupBy("url").agg(
        F.min("date_last_seen").alias("first_date"),
        F.max("date_last_seen").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
    )


def latest_detail(details: DataFrame) -> DataFrame:
    """The most recently recorded row of each URL (greatest row on a tie, for determinism)."""
    cols = [c for c in details.columns if c != "url"]
    best = details.groupBy("url").agg(F.max(F.struct(*cols)).alias("_best"))
    return best.select("url", *[F.col("_best")[c].alias(c) for c in cols])


def plain_number(col: str):
    """A double as plain decimal text (no exponent, no trailing zeros); NULL stays NULL."""
    fixed = F.col(col).try_cast("decimal(38,18)").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def details_as_text(details: DataFrame) -> DataFrame:
    """Typed detail values as the table's text columns (numbers plain, dates ISO)."""
    return details.select(
        "url",
        "category",
        "title",
        "type",
        F.date_format("date_published", "yyyy-MM-dd").alias("date_published"),
        F.col("price").cast("string").alias("price"),
        F.col("room_count").cast("string").alias("room_count"),
        plain_number("surface").alias("surface"),
        "charges_included",
        "furnished",
        "energy_rate",
        F.col("ges").alias("gez"),
        "region",
        "department",
        "city",
        "zipcode",
        plain_number("lat").alias("lat"),
        plain_number("lng").alias("lng"),
    ).select("url", *S.DETAIL_TEXT_COLUMNS)


def compare_with_listings(details: DataFrame, log: DataFrame) -> DataFrame:
    """Price, area and city of each newest stored detail beside those of the same listing's latest version.

    A ``same_`` column is NULL when either side has no value. Details whose
    listing is not in the log are left out, and equal rows appear once.
    """
    newest = F.max("date_record").over(Window.partitionBy("url"))
    stored = (
        details.withColumn("_newest", newest)
        .where(F.col("date_record").eqNullSafe(F.col("_newest")))
        .select(
            "url",
            F.regexp_extract("url", r"/([0-9]+)\.htm/?$", 1).try_cast("bigint").alias("list_id"),
            parse_price_text("price").alias("detail_price"),
            parse_surface_text("surface").alias("detail_surface"),
            F.nullif("city", F.lit("")).alias("detail_city"),
        )
        .distinct()
    )
    square = first_attribute("square")["value"]
    listed = log.select(
        "list_id",
        "part",
        "index_date",
        F.get("price", 0).alias("listing_price"),
        F.when(square.rlike(r"^\s*[0-9]+(\.[0-9]+)?\s*$"), square.try_cast("double")).alias("listing_surface"),
        F.col("location.city").alias("listing_city"),
    )
    latest = latest_versions(listed, ["listing_price", "listing_surface", "listing_city"])
    values = ("price", "surface", "city")
    return stored.join(latest, "list_id").select(
        "url",
        "list_id",
        *[
            column
            for v in values
            for column in (
                f"detail_{v}",
                f"listing_{v}",
                (F.col(f"detail_{v}") == F.col(f"listing_{v}")).alias(f"same_{v}"),
            )
        ],
    )
