"""Declared schemas of the listing, page, detail and sighting tables.

Every reader in the library passes one of these schemas, so no job pays for a
schema-inference pass and a drifting payload cannot silently change types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTE = T.StructType(
    [
        T.StructField("generic", T.BooleanType()),
        T.StructField("key", T.StringType()),
        T.StructField("key_label", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_label", T.StringType()),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("nb_images", T.LongType()),
        T.StructField("small_url", T.StringType()),
        T.StructField("thumb_url", T.StringType()),
        T.StructField("urls", T.ArrayType(T.StringType())),
        T.StructField("urls_large", T.ArrayType(T.StringType())),
        T.StructField("urls_thumb", T.ArrayType(T.StringType())),
    ]
)

LOCATION = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("city_label", T.StringType()),
        T.StructField("department_id", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("is_shape", T.BooleanType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("provider", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ]
)

OPTIONS = T.StructType(
    [
        T.StructField(name, T.BooleanType())
        for name in ["booster", "gallery", "has_option", "photosup", "sub_toplist", "urgent"]
    ]
)

OWNER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("no_salesmen", T.BooleanType()),
        T.StructField("pro_rates_link", T.StringType()),
        T.StructField("siren", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)

# The listing record as the site serves it, field order as in its JSON.
LISTING = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("ad_type", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("first_publication_date", T.StringType()),
        T.StructField("index_date", T.StringType()),
        T.StructField("expiration_date", T.StringType()),
        T.StructField("has_phone", T.BooleanType()),
        T.StructField("price", T.ArrayType(T.LongType())),
        T.StructField("attributes", T.ArrayType(ATTRIBUTE)),
        T.StructField("images", IMAGES),
        T.StructField("location", LOCATION),
        T.StructField("options", OPTIONS),
        T.StructField("owner", OWNER),
    ]
)

PAYLOAD_COLUMNS = [f.name for f in LISTING.fields]

# The snapshot log: a listing plus the text stamp of the crawl run that saw it.
LISTING_LOG = T.StructType(LISTING.fields + [T.StructField("part", T.StringType(), False)])

LISTING_JSON = T.StructType(
    [T.StructField("part", T.StringType(), False), T.StructField("json", T.StringType())]
)

SEEDS = T.StructType([T.StructField("url", T.StringType())])

PAGE_ARCHIVE = T.StructType(
    [
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("html", T.StringType()),
    ]
)

# The legacy details table stores every parsed value as text.
DETAIL_TEXT_COLUMNS = [
    "category",
    "title",
    "type",
    "date_published",
    "price",
    "room_count",
    "surface",
    "charges_included",
    "furnished",
    "energy_rate",
    "gez",
    "region",
    "department",
    "city",
    "zipcode",
    "lat",
    "lng",
]

DETAIL_RECORDS = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("date_record", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in DETAIL_TEXT_COLUMNS]
)

URL_SIGHTINGS = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("date_last_seen", T.DateType())]
)

TRAINING_SET = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("city_label", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("square", T.IntegerType()),
        T.StructField("price_per_square", T.DoubleType()),
        T.StructField("real_estate_type", T.StringType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("furnished", T.StringType()),
        T.StructField("charges_included", T.StringType()),
    ]
)

_STRUCTS = [("images", IMAGES), ("location", LOCATION), ("options", OPTIONS), ("owner", OWNER)]


def _field_of(name: str):
    return lambda entry: entry[name]


def flat_payload_columns() -> list[Column]:
    """Columns that present a nested listing as flat, scalar-or-array columns.

    Each struct field becomes STRUCT_FIELD (NULL when the struct is NULL) and the
    attribute list becomes five parallel arrays in list order, so results can be
    compared, exported and joined without nested types.
    """
    cols: list[Column] = []
    for name in PAYLOAD_COLUMNS:
        if name == "attributes":
            for field in ATTRIBUTE.fields:
                cols.append(F.transform(F.col("attributes"), _field_of(field.name)).alias(f"attr_{field.name}"))
        elif name in dict(_STRUCTS):
            for field in dict(_STRUCTS)[name].fields:
                cols.append(F.col(name)[field.name].alias(f"{name}_{field.name}"))
        else:
            cols.append(F.col(name))
    return cols


def flatten_listing(df: DataFrame, *extra: str) -> DataFrame:
    """Flatten the payload columns of ``df`` and keep ``extra`` columns after them."""
    return df.select(*flat_payload_columns(), *[F.col(c) for c in extra])


def flat_payload_names() -> list[str]:
    names: list[str] = []
    structs = dict(_STRUCTS)
    for name in PAYLOAD_COLUMNS:
        if name == "attributes":
            names += [f"attr_{f.name}" for f in ATTRIBUTE.fields]
        elif name in structs:
            names += [f"{name}_{f.name}" for f in structs[name].fields]
        else:
            names.append(name)
    return names
