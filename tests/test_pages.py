"""Extraction from made-up result and detail pages, and pagination of saved searches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from immolens.functions.html import Field, extract
from immolens.operators import extract as X
from immolens.operators import frontier as FR
from immolens.plans.crawl import parse_detail_pages
from immolens.schema import PAGE_ARCHIVE

FETCHED = dt.datetime(2018, 11, 10, 7, 0)

# A sale and a rental detail page, made up for the test from the site's selectors.
SALE = """<html><head><title>Maison 6 pièces</title>
<meta property="og:url" content="https://www.example.com/ventes_immobilieres/1.htm/">
<meta name="description" content="Belle maison &amp; jardin"></head><body>
<h1 class="_1KQme">Maison  6 pièces
 143 m²</h1><div data-qa-id="adview_price"><span class="_1F5u3">312&nbsp;735 €</span></div>
<div data-qa-id="adview_date">03/09/2018 à 07h41</div>
<div data-qa-id="criteria_item_real_estate_type"><div class="_3-hZF">Type</div><div class="_3Jxf3">Maison</div></div>
<div data-qa-id="criteria_item_rooms"><div class="_3Jxf3">6</div></div>
<div data-qa-id="criteria_item_square"><div class="_3Jxf3">143 m²</div></div>
<div data-qa-id="criteria_item_energy_rate"><div class="_1sd0z">C</div></div>
<div data-qa-id="criteria_item_ges"><div class="_1sd0z">A</div></div>
<p>unclosed paragraph <b>bold
<script>window.__REDIAL_PROPS__ = {"ad":{"location":{"region_name":"Nordplaine","department_name":"Haut-Exemple",
"city":"Villemodèle","zipcode":"99120","lat":45.25,"lng":2.5}},"x":"</p>"}</script></body></html>"""

RENTAL = """<html><body><h1 class="_1KQme">Appartement "T2", Exempleville</h1>
<div data-qa-id="adview_price"><span class="_1F5u3">735 €</span></div>
<div data-qa-id="adview_date">21/10/2018 à 18h05</div>
<div data-qa-id="criteria_item_square"><div class="_3Jxf3">38,5 m²</div></div>
<div data-qa-id="criteria_item_charges_included"><div class="_3Jxf3">Oui</div></div>
<div data-qa-id="criteria_item_furnished"><div class="_3Jxf3">Non meublé</div></div>
<script>var s = {"category_name":"Locations","region_name":"","region_name":"Nordplaine","department_name":"Bas-Exemple",
"city":"Exempleville","zipcode":"99400","lat":44.125,"lng":3.75}</script></body></html>"""

ADS = '[{"list_id":11,"subject":"a"},{"list_id":"12"},{"subject":"no id"}]'
RESULT_TWO_SCRIPTS = (
    '<span class="_2ilNG">1 234</span><a class="clearfix trackable" href="/locations/11.htm/">x</a>'
    '<p><a class="trackable clearfix" href="https://www.example.com/locations/12.htm/">y</a>'
    '<a class="clearfix trackable">no href</a>'
    '<script>var a=1;</script><script>window.FLUX_STATE = {"adSearch":{"data":{"ads":' + ADS + ',"total":1234}}}</script>'
)
RESULT_BROKEN = '<span class="_2ilNG">36</span><script>window.FLUX_STATE = {"adSearch":{"data":{"total":36,"ads":[{"li</script>'


def pages(spark, rows):
    return spark.createDataFrame([(u, FETCHED, 200, h) for u, h in rows], PAGE_ARCHIVE)


def test_selector_helper_handles_unclosed_tags_and_script_text():
    found = extract(SALE, [Field("t", "h1._1KQme"), Field("p", "div[data-qa-id=adview_price] span._1F5u3")])
    assert found == {"t": "Maison 6 pièces 143 m²", "p": "312\xa0735 €"}
    links = extract(RESULT_TWO_SCRIPTS, [Field("h", "a.clearfix.trackable", "href", every=True)])["h"]
    assert links == ["/locations/11.htm/", "https://www.example.com/locations/12.htm/"]


def test_detail_fields_patterns_and_values(spark):
    archive = pages(spark, [("https://www.example.com/ventes_immobilieres/1.htm/", SALE),
                            ("https://www.example.com/locations/2.htm/", RENTAL),
                            ("https://www.example.com/recherche/?x=1", RESULT_TWO_SCRIPTS)])
    fields = {r.url[-6:]: r for r in X.extract_detail_fields(archive).collect()}
    assert len(fields) == 2
    sale, rental = fields["1.htm/"], fields["2.htm/"]
    assert sale.canonical_url.endswith("/1.htm/") and sale.description == "Belle maison & jardin"
    assert (sale.real_estate_type, sale.rooms, sale.energy_rate, sale.ges) == ("Maison", "6", "C", "A")
    assert rental.title == 'Appartement "T2", Exempleville' and rental.furnished == "Non meublé"
    typed = {r.url[-6:]: r for r in X.normalize_details(X.extract_detail_fields(archive)).collect()}
    assert (typed["1.htm/"].price, typed["1.htm/"].date_published, typed["1.htm/"].surface) == (
        312735, dt.date(2018, 9, 3), 143.0)
    assert (typed["2.htm/"].price, typed["2.htm/"].surface, typed["2.htm/"].room_count) == (735, 38.5, None)
    pat = {r.url[-6:]: r for r in X.extract_detail_patterns(archive).collect()}
    assert (pat["2.htm/"].region, pat["2.htm/"].city, pat["2.htm/"].lat) == ("Nordplaine", "Exempleville", "44.125")
    assert pat["1.htm/"].category is None and pat["2.htm/"].category == "Locations"


def test_page_state_listings_and_counts(spark):
    archive = pages(spark, [("https://www.example.com/r?a=1", RESULT_TWO_SCRIPTS),
                            ("https://www.example.com/r?a=2", RESULT_BROKEN)])
    states = {r.url[-1]: r for r in X.extract_page_state(archive).collect()}
    assert states["1"].total == 1234 and states["1"].state_json.startswith('{"adSearch"')
    assert states["2"].total == 36
    listings = X.explode_page_listings(X.extract_page_state(archive)).orderBy("pos").collect()
    assert [(r.pos, r.list_id) for r in listings] == [(0, 11), (1, None), (2, None)]
    assert listings[0].json == '{"list_id":11,"subject":"a"}'
    counts = {r.url[-1]: r.total for r in X.extract_result_count(archive).collect()}
    assert counts == {"1": 1234, "2": 36}
    links = X.extract_links(archive).orderBy("pos").collect()
    assert [r.link for r in links] == [
        "https://www.example.com/locations/11.htm/", "https://www.example.com/locations/12.htm/"]


def test_pagination_rounds_up_and_rewrites_urls(spark):
    sizes = spark.createDataFrame(
        [("https://e.com/s?a=1#top", 36, 35), ("https://e.com/s?page=4&b=2", 35, 35), ("https://e.com/s", 70, 35),
         ("https://e.com/z", 0, 35), ("https://e.com/y", 10, 0)],
        "seed_url string, total bigint, page_size bigint",
    )
    got = sorted((r.seed_url, r.page_no, r.url) for r in FR.expand_pagination(sizes).collect())
    assert got == [
        ("https://e.com/s", 1, "https://e.com/s?page=1"),
        ("https://e.com/s", 2, "https://e.com/s?page=2"),
        ("https://e.com/s?a=1#top", 1, "https://e.com/s?a=1&page=1"),
        ("https://e.com/s?a=1#top", 2, "https://e.com/s?a=1&page=2"),
        ("https://e.com/s?page=4&b=2", 1, "https://e.com/s?b=2&page=1"),
    ]


def test_a_total_of_98765_at_35_per_page_gives_2822_pages(spark):
    sizes = spark.createDataFrame([("https://e.com/s?q=1", 98765, 35)], "seed_url string, total bigint, page_size bigint")
    assert FR.expand_pagination(sizes).count() == 2822


def test_resolution_reasons(spark):
    frontier = spark.createDataFrame(
        [("s", 1, "u1"), ("s", 2, "u2"), ("s", 3, "u3")], "seed_url string, page_no int, url string")
    archive = spark.createDataFrame(
        [("u1", FETCHED, 200, "<html>ok</html>"), ("u2", FETCHED, 503, None),
         ("u1", FETCHED - dt.timedelta(hours=1), 500, None)], PAGE_ARCHIVE)
    got = {r.url: (r.html, r.error) for r in FR.resolve_pages(frontier, archive).collect()}
    assert got == {"u1": ("<html>ok</html>", None), "u2": (None, "http"), "u3": (None, "missing")}
    broken = FR.resolve_pages(frontier.filter(F.col("url") == "u1"), archive.withColumn(
        "html", F.when(F.col("html").isNotNull(), F.lit(RESULT_BROKEN))))
    errors = FR.page_errors(spark.createDataFrame([], "url string"),
                            spark.createDataFrame([], "seed_url string, total bigint, page_size bigint, state_json string"),
                            broken).collect()
    assert [(r.url, r.stage) for r in errors] == [("u1", "parse")]


def test_a_total_beyond_all_pages_stops_no_other_seed(spark):
    sizes = [("https://e.com/s?q=1", 99_999_999_999, 35), ("https://e.com/s?q=2", 36, 35)]
    pages = FR.expand_pagination(spark.createDataFrame(sizes, "seed_url string, total bigint, page_size bigint"))
    assert [r.page_no for r in pages.orderBy("page_no").collect()] == [1, 2]


def test_a_very_long_quoted_value_is_read(spark):
    long = "a\\u00e9" * 20_000
    page = [("https://www.example.com/ventes/9.htm/", FETCHED, 200, f'<html><script>{{"city":"{long}"}}</script></html>')]
    rows = spark.createDataFrame(page, "url string, fetched_at timestamp, http_status int, html string")
    assert len(rows.select(X._json_string("city")).first()[0]) == len(long)


def test_titles_are_decoded_and_only_elements_count(spark):
    at = dt.datetime(2018, 10, 28, 1, 30, 0, 123456)
    sources = {
        "a": "<head><TITLE lang=fr>\n Deux  pi&egrave;ces &amp;\tcave </TITLE></head><title>second</title>",
        "b": '<a title="a link">x</a>',
        "c": "<title></title><p>text</p>",
        "d": "<title>12\u00a0000 \u20ac</title>",
    }
    rows = [(url, at, 200, html) for url, html in sources.items()] + [("e", at, 404, "<title>gone</title>"), ("f", at, 200, "")]
    found = {r.url: r.title for r in X.extract_titles(spark.createDataFrame(rows, PAGE_ARCHIVE)).collect()}
    assert found == {"a": "Deux pi\u00e8ces & cave", "b": None, "c": "", "d": "12\u00a0000 \u20ac"}


def test_a_search_of_many_pages_numbers_each_once(spark):
    sizes = spark.createDataFrame([("https://s.example.com/?a=1", 25_001, 1), ("https://s.example.com/?a=2", 10_000, 1)], "seed_url string, total long, page_size long")
    pages = FR.expand_pagination(sizes)
    assert pages.schema["page_no"].dataType.simpleString() == "int"
    counts = pages.groupBy("seed_url").agg(F.count("*"), F.countDistinct("page_no"), F.min("page_no"), F.max("page_no"))
    assert sorted(tuple(r)[1:] for r in counts.collect()) == [(10_000, 10_000, 1, 10_000), (25_001, 25_001, 1, 25_001)]


def gathers_pages_in_arrow(df) -> bool:
    """Whether Python gets whole Arrow batches, which may hold thousands of pages."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" in plan or "Pandas" in plan
    return "Arrow" in plan or "Pandas" in plan


def test_titles_are_read_from_small_lots_of_pages(spark):
    assert not gathers_pages_in_arrow(X.extract_titles(spark.createDataFrame([], PAGE_ARCHIVE)))


def test_result_counts_are_read_from_small_lots_of_pages(spark):
    pages = spark.createDataFrame([], PAGE_ARCHIVE)
    assert not gathers_pages_in_arrow(X.extract_result_count(pages))
    assert not gathers_pages_in_arrow(X.result_count_mismatches(pages))


def test_details_and_links_are_read_from_small_lots_of_pages(spark):
    pages = spark.createDataFrame([], PAGE_ARCHIVE)
    assert not gathers_pages_in_arrow(parse_detail_pages(pages))
    assert not gathers_pages_in_arrow(X.extract_links(pages))
