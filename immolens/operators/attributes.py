"""Key/value attributes widened into analysis tables, and the rental training set.

Attributes stay an array of structs: widening picks the first entry of each key
with a higher-order ``filter`` inside the row, so a listing is never joined
back to its own attributes and repeated keys cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolens.functions import first_attribute, truncated_int

# Attribute keys read by their code (``value``) and by their words (``value_label``).
WIDE_VALUE_KEYS = ["square", "ges", "rooms", "energy_rate"]
WIDE_LABEL_KEYS = ["furnished", "real_estate_type", "charges_included", "fai_included"]

# The rental segment the price models are trained on: Paris houses and flats.
RENTALS_CATEGORY = "10"
SALES_CATEGORY = "9"
PARIS_DEPARTMENT = "75"
HOUSE_OR_FLAT = ["Maison", "Appartement"]

# Columns of the latest version that the segment and the training set need.
TRAINING_SOURCE_COLUMNS = ["list_id", "index_date", "category_id", "price", "attributes", "location"]


def explode_attributes(listings: DataFrame) -> DataFrame:
    """One row per attribute entry; a NULL or empty list gives none."""
    return listings.select("list_id", F.inline("attributes"))


def first_price():
    return F.get(F.col("price"), 0)


def widen_attributes(listings: DataFrame) -> DataFrame:
    """Price, place and the main attribute values of each listing row, one row per input row."""
    def attr(key: str, field: str):
        return first_attribute(key)[field]

    return listings.select(
        "list_id",
        first_price().alias("price"),
        "category_name",
        F.col("location.lat").alias("lat"),
        F.col("location.lng").alias("lng"),
        truncated_int(attr("square", "value")).alias("square"),
        attr("ges", "value").alias("ges"),
        truncated_int(attr("rooms", "value")).alias("rooms"),
        attr("furnished", "value_label").alias("furnished"),
        attr("real_estate_type", "value_label").alias("real_estate_type"),
        attr("charges_included", "value_label").alias("charges_included"),
        attr("fai_included", "value_label").alias("fai_included"),
        attr("energy_rate", "value").alias("energy_rate"),
    )


def flatten_listings(listings: DataFrame) -> DataFrame:
    """Location fields and the first price lifted to top-level columns."""
    return listings.select(
        "list_id",
        "category_id",
        "category_name",
        first_price().alias("price"),
        F.col("location.department_id").alias("department_id"),
        F.col("location.department_name").alias("department_name"),
        F.col("location.city_label").alias("city_label"),
        F.col("location.zipcode").alias("zipcode"),
        F.col("location.lat").alias("lat"),
        F.col("location.lng").alias("lng"),
    )


def segment_condition(
    category: str = RENTALS_CATEGORY,
    department: str | None = PARIS_DEPARTMENT,
    types: list[str] = HOUSE_OR_FLAT,
):
    """Category, department and property-type test; NULL in any of them fails.

    Without a ``department`` every place passes, also an unknown one.
    """
    estate = first_attribute("real_estate_type")["value_label"]
    cond = (F.col("category_id") == F.lit(category)) & estate.isin(*types)
    if department is not None:
        cond &= F.col("location.department_id") == F.lit(department)
    return F.coalesce(cond, F.lit(False))


def filter_segment(listings: DataFrame, **segment) -> DataFrame:
    """Listings of one category, department and set of property types."""
    return listings.filter(segment_condition(**segment))


def price_per_square(listings: DataFrame, *keep) -> DataFrame:
    """Price, truncated area and their ratio (NULL when either is NULL or the area is 0).

    ``keep`` are further columns or expressions carried after ``list_id``.
    """
    square = truncated_int(first_attribute("square")["value"])
    return listings.select(
        "list_id", *keep, first_price().alias("price"), square.alias("square")
    ).withColumn(
        "price_per_square",
        F.when(F.col("square") != 0, F.col("price").cast("double") / F.col("square")),
    )


def segment_rows(listings: DataFrame, *keep: Column, **segment) -> DataFrame:
    """The segment's rows with the ten training columns and ``keep``, before defaults and drops."""
    estate = first_attribute("real_estate_type")["value_label"]
    square = truncated_int(first_attribute("square")["value"])
    rows = filter_segment(listings, **segment).select(
        "list_id",
        F.col("location.department_name").alias("department_name"),
        F.col("location.city_label").alias("city_label"),
        first_price().alias("price"),
        square.alias("square"),
        estate.alias("real_estate_type"),
        truncated_int(first_attribute("rooms")["value"]).alias("rooms"),
        first_attribute("furnished")["value_label"].alias("furnished"),
        first_attribute("charges_included")["value_label"].alias("charges_included"),
        F.struct(*keep).alias("_kept") if keep else F.lit(None).alias("_kept"),
    )
    ratio = F.when(F.col("square") != 0, F.col("price").cast("double") / F.col("square"))
    return rows.select(
        "list_id",
        "department_name",
        "city_label",
        "price",
        "square",
        ratio.alias("price_per_square"),
        "real_estate_type",
        "rooms",
        "furnished",
        "charges_included",
        *(["_kept.*"] if keep else []),
    )


def fill_defaults(rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Missing rooms become 1 and a missing property type ``unknown``."""
    return rows.na.fill(defaults or {"rooms": 1, "real_estate_type": "unknown"})


def drop_incomplete(rows: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL in any (or the given) column and no NaN in a double column."""
    return rows.na.drop("any", subset=subset)


def build_training_set(latest: DataFrame, *keep: Column, **segment) -> DataFrame:
    """The segment's training table: widened, defaults filled, incomplete rows dropped.

    A NULL in one of the ``keep`` columns makes a row incomplete too.
    """
    return drop_incomplete(fill_defaults(segment_rows(latest, *keep, **segment)))
