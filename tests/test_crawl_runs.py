"""Detail runs and latest-state merges appended in place, run twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from immolens import schema as S
from immolens.plans import crawl
from immolens.session import new_output_dir
from immolens.sources import sinks

FETCHED = dt.datetime(2018, 11, 10, 7, 0)
BASE = "https://www.example.com"

# A result page and two detail pages, made up for the test.
RESULT = (
    '<a class="clearfix trackable" href="/locations/1.htm/">a</a>'
    '<a class="clearfix trackable" href="/locations/2.htm/">b</a>'
    '<a class="clearfix trackable" href="/locations/3.htm/">c</a>'
)
DETAIL = (
    '<h1 class="_1KQme">Studio {n}</h1><div data-qa-id="adview_price"><span class="_1F5u3">{p} €</span></div>'
    '<div data-qa-id="adview_date">0{n}/11/2018 à 10h00</div>'
    '<div data-qa-id="criteria_item_square"><div class="_3Jxf3">2{n},5 m²</div></div>'
    '<script>{{"city":"Tours","zipcode":"37000","lat":47.39,"lng":0.68,"category_name":"Locations"}}</script>'
)


def test_detail_run_parses_only_new_pages_and_is_repeatable(spark):
    archive = spark.createDataFrame(
        [
            (f"{BASE}/recherche/?q=1", FETCHED, 200, RESULT),
            (f"{BASE}/locations/1.htm/", FETCHED, 200, DETAIL.format(n=1, p="400")),
            (f"{BASE}/locations/2.htm/", FETCHED, 200, DETAIL.format(n=2, p="1 250")),
        ],
        S.PAGE_ARCHIVE,
    )
    sightings, details = new_output_dir(spark, "sightings"), new_output_dir(spark, "details")
    stored = spark.createDataFrame(
        [(f"{BASE}/locations/1.htm/", dt.date(2018, 11, 1)) + ("",) * 17], S.DETAIL_RECORDS
    )
    sinks.ensure_table(spark, sightings, S.URL_SIGHTINGS)
    sinks.write_batch(stored, details, "initial")

    new = crawl.ingest_details_run(spark, archive, sightings, details, "2018-11-10").collect()
    assert [(r.url.rsplit("/", 2)[-2], r.price, r.surface, r.date_published, r.city) for r in new] == [
        ("2.htm", 1250, 22.5, dt.date(2018, 11, 2), "Tours")
    ]
    again = crawl.ingest_details_run(spark, archive, sightings, details, "2018-11-10").collect()
    assert again == []
    table = sinks.read_batches(spark, details, S.DETAIL_RECORDS)
    assert sorted((r.url.rsplit("/", 2)[-2], r.price, r.surface, r.lat) for r in table.collect()) == [
        ("1.htm", "", "", ""), ("2.htm", "1250", "22.5", "47.39")
    ]
    seen = sinks.read_batches(spark, sightings, S.URL_SIGHTINGS)
    assert seen.count() == 3 and seen.filter(F.col("date_last_seen") == dt.date(2018, 11, 10)).count() == 3
