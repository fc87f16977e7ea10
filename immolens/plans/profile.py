"""Dictionary and profile jobs over the listing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import first_attribute
from immolens.operators import history as H
from immolens.operators import profile as P
from immolens.operators import attributes as A
from immolens.plans.attributes import latest_for_training, training_set
from immolens.plans.history import consolidated_versions
from immolens.plans.sqlparts import RUN_AT, TRAINING_CTE, VERSIONS_CTE, first_attr, latest_cte, trunc_int
from immolens.session import new_output_dir
from immolens.sources.tables import read_listing_log


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct category codes with their names."""
    return P.category_dictionary(read_listing_log(spark, tables_dir))


CATEGORY_DICTIONARY_SQL = "SELECT DISTINCT category_id, category_name FROM listing_log"


def attribute_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attribute keys with their labels."""
    return P.attribute_dictionary(read_listing_log(spark, tables_dir))


ATTRIBUTE_DICTIONARY_SQL = """
SELECT DISTINCT struct_extract(a, 'key') AS key, struct_extract(a, 'key_label') AS key_label
FROM (SELECT unnest(attributes) AS a FROM listing_log)
"""


def attribute_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes and labels of the property-type, agency-fee and energy keys."""
    return P.attribute_domains(read_listing_log(spark, tables_dir))


ATTRIBUTE_DOMAINS_SQL = """
SELECT DISTINCT struct_extract(a, 'key') AS key, struct_extract(a, 'value') AS value,
  struct_extract(a, 'value_label') AS value_label
FROM (SELECT unnest(attributes) AS a FROM listing_log)
WHERE struct_extract(a, 'key') IN ('real_estate_type', 'fai_included', 'energy_rate')
"""


def repeated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with more than two consolidated versions carrying a price array."""
    return P.repeated_listings(consolidated_versions(spark, tables_dir))


REPEATED_LISTINGS_SQL = f"""
WITH {VERSIONS_CTE}
SELECT list_id, count(price) AS n FROM versions GROUP BY list_id HAVING count(price) > 2
"""


def attribute_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of latest listing versions carrying each attribute key."""
    latest = H.latest_versions(read_listing_log(spark, tables_dir), ["attributes"])
    path = new_output_dir(spark, "latest-keys")
    P.listing_keys(latest).write.parquet(path)
    return P.attribute_coverage_of_keys(spark.read.parquet(path))


ATTRIBUTE_COVERAGE_SQL = f"""
WITH {latest_cte(carried=["attributes"])},
k AS (SELECT DISTINCT list_id, struct_extract(a, 'key') AS key
      FROM (SELECT list_id, unnest(attributes) AS a FROM latest))
SELECT key, count(*) AS n_listings, count(*) / (SELECT count(*) FROM latest) AS share
FROM k GROUP BY key
"""


def rent_per_square_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent per square metre of Paris houses and flats, by city label."""
    return P.rent_per_square_by_city(training_set(spark, tables_dir))


RENT_PER_SQUARE_BY_CITY_SQL = f"""
WITH {TRAINING_CTE}
SELECT city_label, count(*) AS n, avg(price_per_square) AS avg_price_per_square,
  min(price_per_square) AS min_price_per_square, max(price_per_square) AS max_price_per_square
FROM training GROUP BY city_label
"""


def approx_median_rent_per_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rent per square metre per city label."""
    return P.approx_median_rent_per_square(training_set(spark, tables_dir))


def approx_distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct city labels per department among latest listing versions."""
    latest = H.latest_versions(read_listing_log(spark, tables_dir), ["location"])
    return P.approx_distinct_cities(latest)


def owner_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings, rentals and share of all listings per owner store."""
    latest = H.latest_versions(read_listing_log(spark, tables_dir), ["category_id", "owner"])
    path = new_output_dir(spark, "latest-owners")
    latest.select("list_id", "category_id", "owner").write.parquet(path)
    return P.owner_activity(spark.read.parquet(path))


OWNER_ACTIVITY_SQL = f"""
WITH {latest_cte(carried=["category_id", "owner"])}
SELECT struct_extract(owner, 'store_id') AS store_id, struct_extract(owner, 'type') AS owner_type,
  count(*) AS n_listings, count(*) FILTER (WHERE category_id = '10') AS n_rentals,
  count(*) / (SELECT count(*) FROM latest) AS share
FROM latest GROUP BY ALL
"""


def rent_per_square_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent per m² of house and flat rentals in every department, from the latest versions.

    The training segment's rules (rentals, house or flat, first price over
    truncated first area, rows with a usable ratio) over all departments.
    """
    latest = latest_for_training(spark, tables_dir)
    rentals = latest.filter(
        (F.col("category_id") == A.RENTALS_CATEGORY)
        & first_attribute("real_estate_type")["value_label"].isin(*A.HOUSE_OR_FLAT)
    )
    rows = A.price_per_square(rentals, F.col("location.department_id").alias("department_id"))
    return P.rent_per_square_by_department(rows.filter(F.col("price_per_square").isNotNull()))


RENT_PER_SQUARE_BY_DEPARTMENT_SQL = f"""
WITH {latest_cte(carried=A.TRAINING_SOURCE_COLUMNS)},
r AS (SELECT struct_extract(location, 'department_id') AS department_id, price[1] AS price,
        {trunc_int(first_attr('square', 'value'))} AS square
      FROM latest
      WHERE category_id = '10' AND {first_attr('real_estate_type', 'value_label')} IN ('Maison', 'Appartement')),
p AS (SELECT department_id, price::DOUBLE / square AS pps FROM r WHERE square <> 0 AND price IS NOT NULL)
SELECT department_id, count(*) AS n, avg(pps) AS avg_price_per_square, min(pps) AS min_price_per_square,
  max(pps) AS max_price_per_square
FROM p GROUP BY department_id
"""


def _priced_places_sql(place: str) -> str:
    return f"""
areas AS (SELECT list_id, part, index_date, struct_extract(location, '{place}') AS {place}, category_id, price[1] AS price,
            {first_attr('real_estate_type', 'value_label')} AS estate, {trunc_int(first_attr('square', 'value'))} AS square
          FROM listing_log),
places AS (SELECT list_id, part, index_date, {place}, category_id, estate,
             CASE WHEN square <> 0 THEN price::DOUBLE / square END AS price_per_square
           FROM areas)"""


def gross_rental_yield_by_zipcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a house or flat earns in rent a year relative to its sale price, by postcode."""
    return P.gross_rental_yield(read_listing_log(spark, tables_dir))


GROSS_RENTAL_YIELD_BY_ZIPCODE_SQL = f"""
WITH {_priced_places_sql("zipcode")},
{latest_cte("places", ["price_per_square", "zipcode", "category_id", "estate"])},
z AS (SELECT zipcode, count(*) FILTER (WHERE category_id = '10') AS n_rentals,
        count(*) FILTER (WHERE category_id = '9') AS n_sales,
        avg(price_per_square) FILTER (WHERE category_id = '10') AS avg_rent_per_square,
        avg(price_per_square) FILTER (WHERE category_id = '9') AS avg_sale_per_square
      FROM latest
      WHERE estate IN ('Maison', 'Appartement') AND zipcode IS NOT NULL AND price_per_square IS NOT NULL
      GROUP BY zipcode)
SELECT *, 12 * avg_rent_per_square / nullif(avg_sale_per_square, 0) AS gross_yield
FROM z WHERE n_rentals > 0 AND n_sales > 0
"""


def rent_trend_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asked rent per m² of houses and flats from run to run in every department."""
    return P.rent_trend(read_listing_log(spark, tables_dir))


RENT_TREND_BY_DEPARTMENT_SQL = f"""
WITH {_priced_places_sql("department_id")},
shown AS (SELECT *, {RUN_AT} AS run_time FROM places WHERE list_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY run_time, list_id ORDER BY index_date DESC NULLS LAST,
            price_per_square DESC NULLS LAST, department_id DESC NULLS LAST, category_id DESC NULLS LAST,
            estate DESC NULLS LAST) = 1)
SELECT run_time, department_id, count(*) AS n_listings, avg(price_per_square) AS avg_price_per_square
FROM shown
WHERE category_id = '10' AND estate IN ('Maison', 'Appartement') AND department_id IS NOT NULL
  AND price_per_square IS NOT NULL
GROUP BY run_time, department_id
"""
