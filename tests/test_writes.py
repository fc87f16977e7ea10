"""Round trips and idempotent appends of the writers."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from immolens import schema as S
from immolens.session import new_output_dir
from immolens.sources import sinks
from tests.builders import listing, log_frame

# A title with quotes, a comma and a newline, made up for the test.
TRICKY = 'Studio "cosy", centre\nrue des Lilas'


def test_details_csv_round_trip_keeps_text_and_empty_strings(spark):
    row = ("https://www.example.com/locations/1.htm/", dt.date(2018, 11, 10), "Locations", TRICKY, "", "2018-11-01",
           "500", "1", "20,5", "", "Meublé", "C", "B", "Centre", "Loiret", "Orléans", "45000", "47.9", "1.9")
    df = spark.createDataFrame([row, row], S.DETAIL_RECORDS)
    path = new_output_dir(spark, "csv")
    sinks.export_csv(df, path)
    sinks.export_csv(df, path)
    back = sinks.read_csv(spark, path, S.DETAIL_RECORDS).collect()
    assert [tuple(r) for r in back] == [row, row]


def test_training_csv_refuses_an_existing_target(spark):
    df = spark.createDataFrame([(1, " Paris ", TRICKY, 900, 30, 30.0, "Appartement", 1, "Meublé", "Oui")], S.TRAINING_SET)
    path = new_output_dir(spark, "training-csv")
    sinks.export_csv(df, path, mode="error")
    with pytest.raises(Exception):
        sinks.export_csv(df.withColumn("price", F.lit(1).cast("bigint")), path, mode="error")
    assert [tuple(r) for r in sinks.read_training_csv(spark, path).collect()] == [tuple(df.first())]


def test_appending_a_run_twice_replaces_it(spark):
    path = new_output_dir(spark, "log")
    run1, run2 = "2018-09-01T08:00:00.000+0200", "2018-09-04T08:00:00.000+0200"
    sinks.append_snapshot(log_frame(spark, [listing(1, run1), listing(2, run1)]), path)
    sinks.append_snapshot(log_frame(spark, [listing(1, run2)]), path)
    sinks.append_snapshot(log_frame(spark, [listing(1, run2), listing(3, run2)]), path)
    counts = {r.part: r["count"] for r in sinks.read_snapshots(spark, path).groupBy("part").count().collect()}
    assert counts == {run1: 2, run2: 2}


def test_sightings_append_once_per_run_and_keep_earlier_rows(spark):
    path = new_output_dir(spark, "sightings")
    earlier = spark.createDataFrame([("u1", dt.date(2018, 11, 10))], S.URL_SIGHTINGS)
    sinks.write_batch(earlier, path, "initial")
    urls = spark.createDataFrame([("u1",), ("u2",), ("u2",)], "url string")
    sinks.append_sightings(urls, path, "2018-11-10")
    sinks.append_sightings(urls, path, "2018-11-10")
    got = sorted(tuple(r) for r in sinks.read_batches(spark, path, S.URL_SIGHTINGS).collect())
    day = dt.date(2018, 11, 10)
    assert got == [("u1", day), ("u1", day), ("u2", day)]


def test_ensure_table_creates_keeps_and_resets(spark):
    path = new_output_dir(spark, "table")
    assert sinks.ensure_table(spark, path, S.URL_SIGHTINGS).count() == 0
    sinks.append_sightings(spark.createDataFrame([("u",)], "url string"), path, "2018-11-10")
    assert sinks.ensure_table(spark, path, S.URL_SIGHTINGS).count() == 1
    assert sinks.ensure_table(spark, path, S.URL_SIGHTINGS, reset=True).count() == 0


def test_consolidated_json_round_trip_is_exact(spark):
    from immolens.operators import history as H

    log = log_frame(spark, [listing(1, "2018-09-01T08:00:00.000+0200", subject=TRICKY + " \U0001F3E0"),
                            listing(2, "2018-09-01T08:00:00.000+0200", price=None, attributes=None)])
    versions = H.consolidate(log)
    path = new_output_dir(spark, "json")
    sinks.export_json(versions, path)
    sinks.export_json(versions, path)
    back = sinks.read_consolidated_json(spark, path)
    assert sorted(S.flatten_listing(back, "first_seen").collect()) == sorted(
        S.flatten_listing(versions, "first_seen").collect())


def test_store_once_keeps_an_existing_table(spark):
    name = f"attrs_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    sinks.store_once(first, name, new_output_dir(spark, name))
    kept = sinks.store_once(spark.createDataFrame([(2, "b")], "id long, v string"), name, new_output_dir(spark, name))
    assert [tuple(r) for r in kept.collect()] == [(1, "a")]


def test_saved_html_files_become_pages(spark, tmp_path):
    # Two saved pages made up for the test, one in Latin-1.
    (tmp_path / "a.html").write_text('<h1 class="_1KQme">Maison à vendre</h1>', encoding="utf-8")
    (tmp_path / "b.html").write_bytes("<h1 class=\"_1KQme\">Château</h1>".encode("latin-1"))
    from immolens.sources.tables import read_html_files

    utf8 = {r.url.rsplit("/", 1)[-1]: r.html for r in read_html_files(spark, str(tmp_path)).collect()}
    assert utf8["a.html"] == '<h1 class="_1KQme">Maison à vendre</h1>'
    assert utf8["b.html"] == '<h1 class="_1KQme">Ch\ufffdteau</h1>'
    latin = read_html_files(spark, str(tmp_path), charset="ISO-8859-1", glob="b.html").first()
    assert latin.html == '<h1 class="_1KQme">Château</h1>' and latin.http_status == 200


def test_a_second_run_on_one_day_keeps_the_first(spark):
    sightings, details = new_output_dir(spark, "sightings"), new_output_dir(spark, "details")
    texts = [f"'' AS {name}" for name in S.DETAIL_TEXT_COLUMNS]
    for hour, urls in ((7, ["u1", "u2"]), (19, ["u3"]), (19, ["u3"])):
        rows = spark.createDataFrame([(u,) for u in urls], "url string")
        run = f"2018-11-10T{hour:02}:00:00.000+0100"
        sinks.append_sightings(rows, sightings, run)
        sinks.append_details(rows.selectExpr("url", *texts), details, run)
    for path, schema in ((sightings, S.URL_SIGHTINGS), (details, S.DETAIL_RECORDS)):
        assert sorted(r.url for r in sinks.read_batches(spark, path, schema).collect()) == ["u1", "u2", "u3"]


def test_runs_with_unreadable_stamps_do_not_replace_each_other(spark):
    path = new_output_dir(spark, "log")
    for stamp in ("no time", "none either", "none either"):
        sinks.append_snapshot(log_frame(spark, [listing(1, stamp)]), path)
    assert sorted(r.part for r in sinks.read_snapshots(spark, path).collect()) == ["no time", "none either"]


def test_a_repeated_run_without_good_rows_replaces_its_old_ones(spark):
    path, run = new_output_dir(spark, "log"), "2018-09-01T08:00:00.000+0200"
    rows = log_frame(spark, [listing(1, run)])
    sinks.append_snapshot(rows, path, run)
    sinks.append_snapshot(log_frame(spark, [listing(2, "other")]), path)
    sinks.append_snapshot(rows.limit(0), path, run)
    assert [r.list_id for r in sinks.read_snapshots(spark, path).collect()] == [2]


def test_csv_tells_null_from_a_text_that_reads_like_its_mark(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "\\N\n", "N", "a\\N"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    sinks.export_csv(rows, str(tmp_path / "csv"))
    back = sinks.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()
    assert {r.id: r.text for r in back} == dict(enumerate(texts))


def test_a_repeated_run_with_other_links_has_each_link_once(spark):
    sightings, details = new_output_dir(spark, "sightings"), new_output_dir(spark, "details")
    texts = [f"'' AS {name}" for name in S.DETAIL_TEXT_COLUMNS]
    morning, evening = "2018-11-10T07:00:00.000+0100", "2018-11-10T19:00:00.000+0100"
    for run, urls in ((morning, "ab"), (morning, "abc"), (evening, "abc")):
        rows = rows_of(spark, urls)
        sinks.append_sightings(rows, sightings, run)
        sinks.append_details(rows.selectExpr("url", *texts), details, run)
    for path, schema in ((sightings, S.URL_SIGHTINGS), (details, S.DETAIL_RECORDS)):
        rows = sinks.read_batches(spark, path, schema).collect()
        assert sorted(r.url for r in rows) == list("aabbcc")
        assert {r[1] for r in rows} == {dt.date(2018, 11, 10)}
    sinks.append_sightings(rows_of(spark, ""), sightings, evening)
    assert sorted(r.url for r in sinks.read_batches(spark, sightings, S.URL_SIGHTINGS).collect()) == list("abc")


def rows_of(spark, urls: str):
    return spark.createDataFrame([(u,) for u in urls], "url string")
