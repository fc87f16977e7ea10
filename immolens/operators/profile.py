"""Dictionaries and profiles of the listing data.

All are aggregates whose partial results are combined map-side, so a hot key
(the sponsored listing, the large agency) never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolens.functions import first_attribute
from immolens.operators.attributes import HOUSE_OR_FLAT, RENTALS_CATEGORY, SALES_CATEGORY, explode_attributes, price_per_square
from immolens.operators.history import latest_versions
from immolens.sources.tables import with_run_time

# Attribute keys whose codes and labels the analysts asked to see.
DOMAIN_KEYS = ["real_estate_type", "fai_included", "energy_rate"]


def category_dictionary(listings: DataFrame) -> DataFrame:
    return listings.select("category_id", "category_name").distinct()


def attribute_dictionary(listings: DataFrame) -> DataFrame:
    return explode_attributes(listings).select("key", "key_label").distinct()


def attribute_domains(listings: DataFrame, keys: list[str] = DOMAIN_KEYS) -> DataFrame:
    attrs = explode_attributes(listings)
    return attrs.filter(F.col("key").isin(*keys)).select("key", "value", "value_label").distinct()


def repeated_listings(versions: DataFrame, more_than: int = 2) -> DataFrame:
    """Ids with more than ``more_than`` version rows whose price array is not NULL."""
    return (
        versions.groupBy("list_id")
        .agg(F.count("price").alias("n"))
        .filter(F.col("n") > more_than)
    )


def listing_keys(latest: DataFrame) -> DataFrame:
    """Each listing with the distinct attribute keys it carries (NULL when it has no list)."""
    return latest.select("list_id", F.array_distinct(F.transform("attributes", lambda a: a["key"])).alias("keys"))


def attribute_coverage_of_keys(keys: DataFrame) -> DataFrame:
    """Share of listings carrying each key, from :func:`listing_keys` rows."""
    n_total = keys.agg(F.count(F.lit(1))).scalar()
    per_key = keys.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n_listings"))
    return per_key.withColumn("share", F.col("n_listings") / n_total)


def attribute_coverage(latest: DataFrame) -> DataFrame:
    """Share of listings carrying each attribute key at least once."""
    return attribute_coverage_of_keys(listing_keys(latest))


def rent_per_square_by_city(training: DataFrame) -> DataFrame:
    return training.groupBy("city_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price_per_square").alias("avg_price_per_square"),
        F.min("price_per_square").alias("min_price_per_square"),
        F.max("price_per_square").alias("max_price_per_square"),
    )


def approx_median_rent_per_square(training: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median price per m² per city from a mergeable quantile sketch (rank error 1/accuracy)."""
    return training.groupBy("city_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_per_square", 0.5, accuracy).alias("median_price_per_square"),
    )


def approx_distinct_cities(latest: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Listings and an HyperLogLog++ estimate of distinct city labels per department."""
    return latest.groupBy(F.col("location.department_id").alias("department_id")).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.approx_count_distinct("location.city_label", rsd).cast("double").alias("approx_cities"),
    )


def owner_activity(latest: DataFrame) -> DataFrame:
    """Per owner store (NULL for private owners): current listings, rentals and share of all listings.

    One agency can own a large share of listings; the aggregate combines
    partial counts map-side, so its store never lands whole on one task.
    """
    n_total = latest.agg(F.count(F.lit(1))).scalar()
    per_store = latest.groupBy(
        F.col("owner.store_id").alias("store_id"), F.col("owner.type").alias("owner_type")
    ).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count(F.when(F.col("category_id") == "10", 1)).alias("n_rentals"),
    )
    return per_store.withColumn("share", F.col("n_listings") / n_total)


def rent_per_square_by_department(rows: DataFrame) -> DataFrame:
    """Count, mean, min and max rent per m² per department of segment rows."""
    return rows.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price_per_square").alias("avg_price_per_square"),
        F.min("price_per_square").alias("min_price_per_square"),
        F.max("price_per_square").alias("max_price_per_square"),
    )


def priced_places(log: DataFrame, place: str) -> DataFrame:
    """The log narrowed to price per m², one ``location`` field, category and property type.

    The order of the columns decides between payloads that tie as latest.
    """
    estate = first_attribute("real_estate_type")["value_label"].alias("estate")
    rows = price_per_square(log, "part", "index_date", F.col(f"location.{place}").alias(place), "category_id", estate)
    return rows.select("list_id", "part", "index_date", "price_per_square", place, "category_id", "estate")


def _priced_homes(rows: DataFrame, place: str) -> DataFrame:
    return rows.filter(F.col("estate").isin(*HOUSE_OR_FLAT)).dropna(subset=[place, "price_per_square"])


def gross_rental_yield(log: DataFrame) -> DataFrame:
    """A year's rent of houses and flats relative to their sale price, per postcode that has both."""
    latest = latest_versions(priced_places(log, "zipcode"), ["price_per_square", "zipcode", "category_id", "estate"])
    rental, sale = F.col("category_id") == RENTALS_CATEGORY, F.col("category_id") == SALES_CATEGORY
    per_square = F.col("price_per_square")
    zipcodes = _priced_homes(latest, "zipcode").groupBy("zipcode").agg(
        F.count_if(rental).alias("n_rentals"),
        F.count_if(sale).alias("n_sales"),
        F.avg(F.when(rental, per_square)).alias("avg_rent_per_square"),
        F.avg(F.when(sale, per_square)).alias("avg_sale_per_square"),
    )
    sold = F.nullif("avg_sale_per_square", F.lit(0.0))
    return zipcodes.filter("n_rentals > 0 AND n_sales > 0").withColumn(
        "gross_yield", 12 * F.col("avg_rent_per_square") / sold
    )


def rent_trend(log: DataFrame) -> DataFrame:
    """Mean asked rent per m² of houses and flats in each run and department; a listing counts once a run."""
    rows = with_run_time(priced_places(log.filter(F.col("list_id").isNotNull()), "department_id"), "run_time")
    carried = F.struct("index_date", "price_per_square", "department_id", "category_id", "estate")
    shown = rows.groupBy("run_time", "list_id").agg(F.max(carried).alias("shown")).select("run_time", "shown.*")
    rentals = _priced_homes(shown, "department_id").filter(F.col("category_id") == RENTALS_CATEGORY)
    return rentals.groupBy("run_time", "department_id").agg(
        F.count("*").alias("n_listings"), F.avg("price_per_square").alias("avg_price_per_square")
    )
