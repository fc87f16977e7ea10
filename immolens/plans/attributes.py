"""Jobs that widen listing attributes and build the rental training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens import schema as S
from immolens.functions import first_attribute
from immolens.operators import attributes as A
from immolens.operators import history as H
from immolens.plans.history import consolidated_versions
from immolens.plans.sqlparts import (
    latest_cte,
    SEGMENT_ROWS_CTE,
    TRAINING_CTE,
    VERSIONS_CTE,
    first_attr,
    trunc_int,
)
from immolens.session import new_output_dir
from immolens.sources import sinks
from immolens.sources.tables import read_listing_log

# Name of the stored attribute table.
ATTRIBUTE_TABLE = "listing_attribute"

# Latest-version columns the widening jobs read; the large text fields are never scanned.
WIDE_SOURCE_COLUMNS = ["list_id", "index_date", "category_id", "category_name", "price", "attributes", "location"]


def latest_for_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest versions carrying only what the segment and training set read."""
    return H.latest_versions(read_listing_log(spark, tables_dir), A.TRAINING_SOURCE_COLUMNS)


def explode_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key/value attribute entry of each consolidated listing version."""
    return A.explode_attributes(consolidated_versions(spark, tables_dir))


EXPLODE_ATTRIBUTES_SQL = f"""
WITH {VERSIONS_CTE},
e AS (SELECT list_id, unnest(attributes) AS a FROM versions)
SELECT list_id, struct_extract(a, 'generic') AS generic, struct_extract(a, 'key') AS key,
  struct_extract(a, 'key_label') AS key_label, struct_extract(a, 'value') AS value,
  struct_extract(a, 'value_label') AS value_label
FROM e
"""


def publish_attribute_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the exploded attributes as a named table once; an existing table is kept."""
    location = new_output_dir(spark, ATTRIBUTE_TABLE)
    return sinks.store_once(explode_attributes(spark, tables_dir), ATTRIBUTE_TABLE, location)


def _wide_sql(source: str) -> str:
    return f"""
SELECT list_id, price[1] AS price, category_name,
  struct_extract(location, 'lat') AS lat, struct_extract(location, 'lng') AS lng,
  {trunc_int(first_attr('square', 'value'))} AS square,
  {first_attr('ges', 'value')} AS ges,
  {trunc_int(first_attr('rooms', 'value'))} AS rooms,
  {first_attr('furnished', 'value_label')} AS furnished,
  {first_attr('real_estate_type', 'value_label')} AS real_estate_type,
  {first_attr('charges_included', 'value_label')} AS charges_included,
  {first_attr('fai_included', 'value_label')} AS fai_included,
  {first_attr('energy_rate', 'value')} AS energy_rate
FROM {source}"""


def widen_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A flat row of price, place and main attribute values per consolidated version."""
    return A.widen_attributes(consolidated_versions(spark, tables_dir))


WIDEN_ATTRIBUTES_SQL = f"WITH {VERSIONS_CTE} {_wide_sql('versions')}"


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of the wide table of latest listing versions."""
    latest = H.latest_versions(read_listing_log(spark, tables_dir), WIDE_SOURCE_COLUMNS)
    return A.drop_incomplete(A.widen_attributes(latest))


DROP_INCOMPLETE_ROWS_SQL = f"""
WITH {latest_cte(carried=WIDE_SOURCE_COLUMNS)}, wide AS ({_wide_sql('latest')})
SELECT * FROM wide WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
"""


def flatten_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location fields and first price of each latest listing version as columns."""
    latest = H.latest_versions(read_listing_log(spark, tables_dir), WIDE_SOURCE_COLUMNS)
    return A.flatten_listings(latest)


FLATTEN_LISTINGS_SQL = f"""
WITH {latest_cte(carried=WIDE_SOURCE_COLUMNS)}
SELECT list_id, category_id, category_name, price[1] AS price,
  struct_extract(location, 'department_id') AS department_id,
  struct_extract(location, 'department_name') AS department_name,
  struct_extract(location, 'city_label') AS city_label,
  struct_extract(location, 'zipcode') AS zipcode,
  struct_extract(location, 'lat') AS lat, struct_extract(location, 'lng') AS lng
FROM latest
"""


def filter_paris_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest listing versions that are Paris rentals of a house or a flat."""
    rows = A.filter_segment(latest_for_training(spark, tables_dir))
    return rows.select(
        "list_id",
        "category_id",
        F.col("location.department_id").alias("department_id"),
        first_attribute("real_estate_type")["value_label"].alias("real_estate_type"),
    )


FILTER_PARIS_RENTALS_SQL = f"""
WITH {latest_cte(carried=A.TRAINING_SOURCE_COLUMNS)}
SELECT list_id, category_id, struct_extract(location, 'department_id') AS department_id,
  {first_attr('real_estate_type', 'value_label')} AS real_estate_type
FROM latest
WHERE category_id = '10' AND struct_extract(location, 'department_id') = '75'
  AND {first_attr('real_estate_type', 'value_label')} IN ('Maison', 'Appartement')
"""


def price_per_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per square metre of each latest listing version."""
    latest = H.latest_versions(read_listing_log(spark, tables_dir), ["price", "attributes"])
    return A.price_per_square(latest)


PRICE_PER_SQUARE_SQL = f"""
WITH {latest_cte(carried=["price", "attributes"])},
p AS (SELECT list_id, price[1] AS price, {trunc_int(first_attr('square', 'value'))} AS square FROM latest)
SELECT list_id, price, square, CASE WHEN square <> 0 THEN price::DOUBLE / square END AS price_per_square
FROM p
"""


def fill_training_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment rows with missing rooms and type filled, before incomplete rows are dropped."""
    return A.fill_defaults(A.segment_rows(latest_for_training(spark, tables_dir)))


FILL_TRAINING_DEFAULTS_SQL = f"""
WITH {latest_cte(carried=A.TRAINING_SOURCE_COLUMNS)}, {SEGMENT_ROWS_CTE}
SELECT list_id, department_name, city_label, price, square, price_per_square,
  coalesce(real_estate_type, 'unknown') AS real_estate_type, coalesce(rooms, 1) AS rooms,
  furnished, charges_included
FROM seg_rows
"""


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rental training set, computed but not written."""
    return A.build_training_set(latest_for_training(spark, tables_dir))


def build_training_set(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Paris house-and-flat rental training table with price per square metre.

    The table is written as JSON lines (replacing an earlier copy) and as CSV
    with a header (refusing an existing target), and returned as read back
    from the JSON copy, so models and reports start from the written table.
    Both copies lie under ``target``, or under a fresh folder without one.
    """
    out = target or new_output_dir(spark, "training")
    sinks.export_json(training_set(spark, tables_dir), f"{out}/json")
    written = sinks.read_json(spark, f"{out}/json", S.TRAINING_SET)
    sinks.export_csv(written, f"{out}/csv", mode="error")
    return written


BUILD_TRAINING_SET_SQL = f"WITH {TRAINING_CTE} SELECT * FROM training"


def export_training_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The training set written as CSV with a header (an existing target is refused), read back."""
    target = target or new_output_dir(spark, "training-csv")
    sinks.export_csv(training_set(spark, tables_dir), target, mode="error")
    return sinks.read_training_csv(spark, target)


def read_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training CSV reloaded with price, square and rooms as integers."""
    target = new_output_dir(spark, "training-csv")
    sinks.export_csv(training_set(spark, tables_dir), target, mode="error")
    return sinks.read_training_csv(spark, target)
