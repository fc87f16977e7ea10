"""Small listing rows built by the tests. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immolens import schema as S


def attr(key, value, label=None, key_label=None, generic=True):
    return (generic, key, key_label, value, label)


def listing(
    list_id,
    part,
    *,
    price=(1000,),
    attributes=(),
    category="10",
    department="75",
    city="Paris 75011",
    subject="Appartement",
    index_date="2018-09-01 10:00:00",
):
    location = (
        "Paris", city, department, "Paris", False, 48.85, 2.35, "geo", "12", "Ile-de-France", "address", "75011",
    )
    return (
        list_id, "offer", subject, "texte", f"https://www.example.com/locations/{list_id}.htm/", category,
        "Locations", "2018-08-01 10:00:00", index_date, "2018-10-01 10:00:00", True,
        list(price) if price is not None else None,
        [tuple(a) if a is not None else None for a in attributes] if attributes is not None else None,
        None, location, None, None, part,
    )


def log_frame(spark: SparkSession, rows, partitions: int | None = None) -> DataFrame:
    df = spark.createDataFrame(rows, S.LISTING_LOG)
    return df.repartition(partitions) if partitions else df
