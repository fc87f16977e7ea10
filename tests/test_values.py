"""French-formatted texts to values, and the raw-JSON quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from immolens.functions import (
    parse_french_date,
    parse_price_text,
    parse_surface_text,
    parse_whole_number,
    unescape_surrogate_pairs,
)
from immolens.operators import parse as PJ


def one(spark, text, fn):
    return spark.createDataFrame([(text,)], "t string").select(fn(F.col("t"))).first()[0]


def test_price_area_and_date_texts(spark):
    assert one(spark, "269 000 €", parse_price_text) == 269000
    assert one(spark, "1 250 €", parse_price_text) == 1250
    assert one(spark, "Prix sur demande", parse_price_text) is None
    assert one(spark, "45,5 m²", parse_surface_text) == 45.5
    assert one(spark, "m²", parse_surface_text) is None
    assert one(spark, "15/08/2018 à 23h53", parse_french_date) == dt.date(2018, 8, 15)
    assert one(spark, "01/01/2017 puis 14/08/2018", parse_french_date) == dt.date(2018, 8, 14)
    assert one(spark, "31/02/2018 à 10h00", parse_french_date) is None
    assert one(spark, "1 234", parse_whole_number) == 1234
    assert one(spark, "12a", parse_whole_number) is None


def test_surrogate_escapes_become_characters(spark):
    assert one(spark, '{"a":"x \\uD83C\\uDFE0 y"}', unescape_surrogate_pairs) == '{"a":"x \U0001F3E0 y"}'
    assert one(spark, '{"a":"\\u00e9"}', unescape_surrogate_pairs) == '{"a":"\\u00e9"}'


def test_bad_texts_are_quarantined_and_nothing_is_lost(spark):
    # Raw listing texts made up for the test, good and bad.
    texts = [
        '{"list_id": 1, "price": [5], "counters": {"views": 3}}',
        '{"list_id": "2"}',
        '{"list_id": 3, "subject": "cut',
        "<html>502 Bad Gateway</html>",
        None,
        "[1, 2]",
        '{"list_id": 4, "has_phone": "yes"}',
        '{"list_id": 5, "subject": "caf\\u00e9"}',
        '{"list_id": 6, "subject": 5}',
        '{"list_id": 7, "location": {"city": {"name": "Tours"}}}',
        '{"list_id": 8, "images": {"urls": ["a", 1]}}',
        '{"list_id": 9, "attributes": [{"key": "rooms", "value": 3}]}',
        '{"list_id": 10, "subject": null, "attributes": [{"key": "rooms", "value": "3"}], "location": null}',
    ]
    raw = spark.createDataFrame([("2018-11-03T07:02:41.118+0100", t) for t in texts], "part string, json string")
    parsed = PJ.parse_listing_texts(raw)
    good = PJ.good_rows(parsed).collect()
    bad = PJ.quarantined_rows(parsed).collect()
    assert sorted(r.list_id for r in good) == [1, 5, 10]
    assert len(good) + len(bad) == len(texts)
    assert {r.json for r in bad} == set(texts) - {texts[0], texts[7], texts[12]}
    assert [r.subject for r in good if r.list_id == 5] == ["café"]
