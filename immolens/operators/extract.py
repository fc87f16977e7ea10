"""Extraction jobs over a table of crawled pages ``(url, fetched_at, html)``.

Fields located by a regular expression (the embedded page state, the JSON keys
of a detail page) are built-in Spark expressions. Fields located by a CSS
selector need an HTML parser, which Spark lacks: they take one Python function
that runs the small matcher of :mod:`immolens.functions.html` on a page and
returns only the extracted strings; every conversion after that is again a
Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolens.functions import html as html_helper
from immolens.functions import (
    parse_french_date,
    parse_only_object,
    parse_price_text,
    parse_surface_text,
    parse_whole_number,
    unescape_surrogate_pairs,
)
from immolens.functions.tasks import ship_by_value
from immolens.sources.tables import usable_pages

Field = html_helper.Field

PAGE_TITLE = Field("title", "title")

# Selectors of the search result pages.
RESULT_COUNT = Field("total_text", "span._2ilNG")
LISTING_LINKS = Field("href", "a.clearfix.trackable", attribute="href", every=True)

# The criteria shown on a detail page, each as ``div[data-qa-id=criteria_item_<key>]``.
CRITERIA_TEXT_KEYS = ["real_estate_type", "rooms", "square", "charges_included", "furnished"]
CRITERIA_GRADE_KEYS = ["energy_rate", "ges"]

# Selectors of a detail page, in output order.
DETAIL_FIELDS = (
    [
        Field("title", "h1._1KQme"),
        Field("canonical_url", "meta[property=og:url]", attribute="content"),
        Field("description", "meta[name=description]", attribute="content"),
        Field("price_text", "div[data-qa-id=adview_price] span._1F5u3"),
        Field("date_text", "div[data-qa-id=adview_date]"),
    ]
    + [Field(k, f"div[data-qa-id=criteria_item_{k}] div._3Jxf3") for k in CRITERIA_TEXT_KEYS]
    + [Field(k, f"div[data-qa-id=criteria_item_{k}] div._1sd0z") for k in CRITERIA_GRADE_KEYS]
)

# JSON keys embedded in a detail page: output column and key, in output order.
DETAIL_TEXT_KEYS = [
    ("region", "region_name"),
    ("department", "department_name"),
    ("city", "city"),
    ("zipcode", "zipcode"),
    ("category", "category_name"),
]
DETAIL_NUMBER_KEYS = [("lat", "lat"), ("lng", "lng")]

# Pattern of the script assignment that carries a result page's state.
STATE_PATTERN = r"(?s)<script[^>]*>(?:(?!</script>).)*?window\.FLUX_STATE\s*=(.*?)</script>"
TOTAL_PATTERN = r"(?s)^.*?\"total\"\s*:\s*([0-9]*)"

ADS_SCHEMA = "struct<adSearch:struct<data:struct<ads:array<string>>>>"

PAGE_KEY = ["url", "fetched_at"]


def detail_pages(pages: DataFrame) -> DataFrame:
    """Usable pages whose URL is a detail page (ends in ``.htm/``)."""
    return usable_pages(pages).filter(F.col("url").endswith(".htm/"))


def _selected(fields: list[Field], kind: T.DataType) -> Column:
    """What ``fields`` select in ``html``, as a column of type ``kind``.

    A plain function gets pages in small lots however many a task has, where Arrow
    would hold thousands of whole pages at once. Marked as not deterministic, it
    runs once per page for all that reads its result.
    """
    ship_by_value(html_helper)
    extract_page = html_helper.extract
    single = isinstance(kind, T.ArrayType)

    def run(html: str) -> object:
        found = extract_page(html, fields)
        return found[fields[0].name] if single else tuple(found[f.name] for f in fields)

    return F.udf(run, kind, useArrow=False).asNondeterministic()("html")


def select_fields(pages: DataFrame, fields: list[Field], key: list[str] = PAGE_KEY) -> DataFrame:
    """One row per page: ``key`` columns and the text or attribute of each field's first match."""
    kind = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    return pages.select(*key, _selected(fields, kind).alias("_found")).select(*key, "_found.*")


def select_every(pages: DataFrame, field: Field, key: list[str] = PAGE_KEY) -> DataFrame:
    """One row per match of ``field`` in each page, in document order: ``key``, ``pos``, value."""
    found = pages.select(*key, _selected([field], T.ArrayType(T.StringType())).alias("_found"))
    return found.select(*key, F.posexplode("_found").alias("pos", field.name))


def state_total() -> Column:
    """The search total that a page's embedded state names, 0 when absent."""
    total = F.regexp_extract("html", TOTAL_PATTERN, 1)
    return F.coalesce(F.nullif(total, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def extract_page_state(pages: DataFrame) -> DataFrame:
    """The search total (0 when absent) and the page-state JSON text of each usable page."""
    html = F.col("html")
    state = F.when(html.rlike(STATE_PATTERN), strip_space(F.regexp_extract(html, STATE_PATTERN, 1)))
    return usable_pages(pages).select(
        "url",
        "fetched_at",
        state_total().alias("total"),
        state.alias("state_json"),
    )


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only blanks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def page_ads(state_json: Column) -> Column:
    """The listings array of a page state as compact JSON texts; NULL when unusable."""
    return parse_only_object(state_json, ADS_SCHEMA)["adSearch"]["data"]["ads"]


def explode_page_listings(states: DataFrame) -> DataFrame:
    """One row per listing shown on a result page, in page order."""
    listing_id = F.from_json(F.col("json"), "struct<list_id:bigint>")["list_id"]
    return (
        states.select("url", "fetched_at", F.posexplode(page_ads(F.col("state_json"))).alias("pos", "json"))
        .withColumn("list_id", listing_id)
        .select(
            "url",
            "fetched_at",
            F.col("pos").cast("int").alias("pos"),
            "list_id",
            unescape_surrogate_pairs(F.col("json")).alias("json"),
        )
    )


def extract_result_count(pages: DataFrame) -> DataFrame:
    """The visible result count of each usable page (NULL when missing or not a number)."""
    texts = select_fields(usable_pages(pages), [RESULT_COUNT])
    return texts.select("url", "fetched_at", parse_whole_number(F.col("total_text")).alias("total"))


def page_origin(url: Column) -> Column:
    return F.regexp_extract(url, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)", 1)


def absolute_link(href: Column, page_url: Column) -> Column:
    """``/path`` resolved against the page's scheme and host; absolute links unchanged."""
    scheme = F.regexp_extract(page_url, r"^([a-zA-Z][a-zA-Z0-9+.-]*):", 1)
    return (
        F.when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(page_origin(page_url), href))
        .otherwise(href)
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Every listing link of each usable page, in document order, duplicates kept."""
    hrefs = select_every(usable_pages(pages), LISTING_LINKS)
    return hrefs.select("url", "fetched_at", "pos", absolute_link(F.col("href"), F.col("url")).alias("link"))


def extract_detail_fields(pages: DataFrame) -> DataFrame:
    """Raw text of the title, price, date and criteria of each detail page."""
    return select_fields(detail_pages(pages), DETAIL_FIELDS)


def extract_titles(pages: DataFrame) -> DataFrame:
    """The title element's text of each usable page, NULL without one."""
    return select_fields(usable_pages(pages), [PAGE_TITLE])


def _json_string(key: str) -> Column:
    found = F.regexp_extract(F.col("html"), rf'"{key}"\s*:\s*"((?!")[^"\\]*+(?:\\.[^"\\]*+)*+)"', 1)
    return F.nullif(found, F.lit(""))


def _json_number(key: str) -> Column:
    found = F.regexp_extract(
        F.col("html"), rf'"{key}"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)', 1
    )
    return F.nullif(found, F.lit(""))


def detail_pattern_columns() -> list[Column]:
    return [_json_string(k).alias(c) for c, k in DETAIL_TEXT_KEYS] + [
        _json_number(k).alias(c) for c, k in DETAIL_NUMBER_KEYS
    ]


def extract_detail_patterns(pages: DataFrame) -> DataFrame:
    """Location and category values taken from the JSON embedded in each detail page."""
    return detail_pages(pages).select("url", "fetched_at", *detail_pattern_columns())


def normalize_details(fields: DataFrame) -> DataFrame:
    """French-formatted price, date, rooms and area texts as typed values."""
    return fields.select(
        "url",
        "fetched_at",
        parse_price_text(F.col("price_text")).alias("price"),
        parse_french_date(F.col("date_text")).alias("date_published"),
        parse_whole_number(F.col("rooms"), "int").alias("room_count"),
        parse_surface_text(F.col("square")).alias("surface"),
    )


def result_count_mismatches(pages: DataFrame) -> DataFrame:
    """Pages whose visible count differs from the total of their embedded state.

    The total travels along while the visible count is read, so the pages are
    scanned once and those without a state are never parsed.
    """
    with_state = usable_pages(pages).filter(F.col("html").rlike(STATE_PATTERN))
    totals = with_state.select(*PAGE_KEY, "html", state_total().alias("state_total"))
    counts = select_fields(totals, [RESULT_COUNT], key=[*PAGE_KEY, "state_total"])
    visible = parse_whole_number(F.col("total_text")).alias("visible_total")
    return (
        counts.select("url", "fetched_at", visible, "state_total")
        .filter(F.col("visible_total") != F.col("state_total"))
        .withColumn("diff", F.col("visible_total") - F.col("state_total"))
    )
