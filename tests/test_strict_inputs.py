"""Inputs that look right at first sight. All texts and pages are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from immolens import schema as S
from immolens.functions import parse_only_object
from immolens.models.features import fit_features, transform_features
from immolens.operators import extract as X
from immolens.operators import frontier as FR
from immolens.operators.parse import parse_listing_texts
from immolens.session import new_output_dir
from immolens.sources import sinks
from immolens.sources.tables import read_seeds_csv

AFTER = ["", " ", "\n"]
NOT_ONE = ["{1} x", '{1}{"a":2}', '{1},{"a":2}', '{1},"x":2', "[{1}]", "{1}]", "", " ", "null", "3", '{"list_id":1']
# Texts that close the list put around them and open another, or repeat its name.
NOT_ONE += ['{1}],"end":1,"x":[{}', '{1}],"only":[{1}', '{1}],"end":1}', '{1}]} {"only":[{1}']


def test_a_text_must_be_exactly_one_object(spark):
    texts = ['{"list_id":1}' + end for end in AFTER] + [t.replace("{1}", '{"list_id":1}') for t in NOT_ONE] + [None]
    rows = spark.createDataFrame([(i, "run", t) for i, t in enumerate(texts)], "i int, part string, json string")
    good = [r.i for r in rows.where(parse_only_object("json", "struct<list_id: bigint>").isNotNull()).collect()]
    assert sorted(good) == [0, 1, 2]
    assert sorted(r.i for r in rows.where(FR.is_json_object(F.col("json"))).collect()) == [0, 1, 2]
    parsed = parse_listing_texts(rows, keep=("i",))
    assert sorted(r.i for r in parsed.where("NOT _bad").collect()) == [0, 1, 2]
    assert {r.list_id for r in parsed.where("NOT _bad").collect()} == {1}


def test_a_number_written_as_text_is_bad(spark):
    texts = ['{"location":{"lat":"NaN"}}', '{"location":{"lat":"1.5"}}', '{"location":{"lat":1.5}}']
    rows = spark.createDataFrame([("run", t) for t in texts], "part string, json string")
    assert [r._bad for r in parse_listing_texts(rows).collect()] == [True, True, False]


def test_fetch_times_survive_the_night_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        # 02:30 twice, an hour apart, and a page without a time.
        seconds = [1540686600, 1540690200, None]
        pages = spark.createDataFrame(
            [(f"u{i}", s, '<span class="_2ilNG">7</span>') for i, s in enumerate(seconds)], "url string, s long, html string"
        ).select("url", F.timestamp_seconds("s").alias("fetched_at"), F.lit(200).alias("http_status"), "html")
        counts = X.extract_result_count(pages).select("url", F.unix_seconds("fetched_at").alias("s"), "total")
        assert sorted(map(tuple, counts.collect())) == [(f"u{i}", s, 7) for i, s in enumerate(seconds)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_seed_urls_keep_their_commas(spark, tmp_path):
    path = tmp_path / "seeds.csv"
    path.write_text('url\nhttps://e.com/s?locations=Paris,Lyon&x=1\n"https://e.com/q"\n\n')
    assert [r.url for r in read_seeds_csv(spark, str(path)).collect()] == [
        "https://e.com/s?locations=Paris,Lyon&x=1", "https://e.com/q"]


def test_a_created_table_can_be_read_by_anyone(spark):
    path = new_output_dir(spark, "created")
    for reset in (False, False, True):
        assert sinks.ensure_table(spark, path, S.URL_SIGHTINGS, reset=reset).count() == 0
        assert spark.read.parquet(path).columns == [*S.URL_SIGHTINGS.names, "batch"]


def test_exports_replace_or_refuse_their_target(spark):
    rows, more = spark.range(3), spark.range(5)
    path = new_output_dir(spark, "export")
    sinks.export_csv(rows, path)
    sinks.export_csv(more, path)
    assert sinks.read_csv(spark, path, more.schema).count() == 5
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        sinks.export_csv(rows, path, mode="error")


def test_an_impossible_total_is_reported_for_its_seed_alone(spark):
    seeds = spark.createDataFrame([("a",), ("b",)], "url string")
    sizes = spark.createDataFrame(
        [("a", 99_999_999_999, 35, "{}"), ("b", 36, 35, "{}")],
        "seed_url string, total bigint, page_size bigint, state_json string",
    )
    none = spark.createDataFrame([], "url string, html string, error string")
    assert [tuple(r) for r in FR.page_errors(seeds, sizes, none).collect()] == [("a", "seed", "impossible total")]


def test_a_column_with_one_level_gives_no_position(spark):
    rows = spark.createDataFrame([(1, "x", 10), (2, "x", 20)], "list_id long, city_label string, square int")
    model, out = fit_features(rows, ["city_label", "square"])
    assert [r.features for r in transform_features(model, rows, out, ["list_id"]).orderBy("list_id").collect()] == [[10.0], [20.0]]
