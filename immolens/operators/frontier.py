"""The crawl frontier: result-page URLs from saved searches, resolved against the page archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from immolens.functions import parse_only_object
from immolens.operators.extract import extract_page_state, page_ads
from immolens.sources.tables import latest_usable_page


# Result pages that are numbered at once.
PAGES_PER_BLOCK = 10_000


def is_json_object(text: Column) -> Column:
    """True when the text parses as one JSON object."""
    return parse_only_object(text, "struct<_probe: string>").isNotNull()


def page_url(seed: Column, page_no: Column) -> Column:
    """The seed without fragment and ``page`` parameter, with ``page=<page_no>`` appended."""
    base = F.regexp_replace(seed, "#.*$", "")
    path = F.regexp_extract(base, r"^([^?]*)", 1)
    query = F.regexp_extract(base, r"\?(.*)$", 1)
    params = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("page="))
    page = F.concat(F.lit("page="), page_no.cast("string"))
    return F.when(
        F.size(params) > 0, F.concat(path, F.lit("?"), F.array_join(params, "&"), F.lit("&"), page)
    ).otherwise(F.concat(path, F.lit("?"), page))


def seed_page_sizes(seeds: DataFrame, archive: DataFrame) -> DataFrame:
    """Each distinct seed with its first page's total and number of listings shown.

    Only the seed pages are ranked and parsed: the archive is narrowed to the
    (small) seed list before any shuffle or extraction.
    """
    seed_pages = latest_usable_page(archive, seeds)
    states = extract_page_state(seed_pages.withColumn("http_status", F.lit(200)))
    return states.select(
        F.col("url").alias("seed_url"),
        "total",
        F.coalesce(F.size(page_ads(F.col("state_json"))), F.lit(0)).cast("bigint").alias("page_size"),
        "state_json",
    )


def page_count() -> Column:
    """Result pages of a seed, 0 without results; NULL for a total that no search can have."""
    some = (F.col("total") > 0) & (F.col("page_size") > 0)
    return F.when(some, F.ceil(F.col("total") / F.col("page_size")).try_cast("int")).otherwise(0)


def expand_pagination(sizes: DataFrame) -> DataFrame:
    """Result-page URLs 1..ceil(total / page_size) of each seed; none when either is 0.

    Page numbers are made in blocks, so a huge total never becomes one huge array.
    """
    counted = sizes.select("seed_url", page_count().alias("n")).filter("n > 0")
    blocks = counted.select("seed_url", "n", F.explode(F.expr(f"sequence(0, n - 1, {PAGES_PER_BLOCK})")).alias("before"))
    last = F.least(F.col("n") - F.col("before"), F.lit(PAGES_PER_BLOCK))
    pages = blocks.select("seed_url", "before", F.explode(F.sequence(F.lit(1), last)).alias("place")).select(
        "seed_url", (F.col("before") + F.col("place")).alias("page_no")
    )
    return pages.select("seed_url", "page_no", page_url(F.col("seed_url"), F.col("page_no")).alias("url"))


def resolve_pages(frontier: DataFrame, archive: DataFrame) -> DataFrame:
    """Each frontier row with the html of its latest archived fetch, or why there is none.

    The archive is first narrowed to the frontier's URLs by a join (Spark
    broadcasts the frontier when its measured size allows), and only the
    matching fetches are ranked, so the page bodies of the rest of the archive
    never move.
    """
    fetched = archive.join(frontier.select("url").distinct(), "url")
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("http_status"), F.col("html").desc())
    latest = fetched.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    usable = (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    joined = frontier.join(latest.select("url", "http_status", "html", "fetched_at"), "url", "left")
    return joined.select(
        "seed_url",
        "page_no",
        "url",
        F.when(usable, F.col("html")).alias("html"),
        F.when(F.col("fetched_at").isNull(), F.lit("missing"))
        .when(~usable, F.lit("http"))
        .alias("error"),
    )


def page_errors(seeds: DataFrame, sizes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Failures by stage: unusable seeds, unfetched frontier pages, unparsable result pages."""
    seed_fail = (
        seeds.select("url")
        .distinct()
        .join(sizes, seeds["url"] == sizes["seed_url"], "left")
        .select(
            "url",
            F.lit("seed").alias("stage"),
            F.when(F.col("seed_url").isNull(), F.lit("no usable archived page"))
            .when(~is_json_object(F.col("state_json")), F.lit("page state missing or not JSON"))
            .when(page_count().isNull(), F.lit("impossible total"))
            .alias("error"),
        )
        .filter(F.col("error").isNotNull())
    )
    fetch_fail = resolved.filter(F.col("error").isNotNull()).select(
        "url", F.lit("fetch").alias("stage"), F.concat(F.lit("page "), F.col("error")).alias("error")
    )
    states = extract_page_state(
        resolved.filter(F.col("error").isNull()).select(
            "url", F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(200).alias("http_status"), "html"
        )
    )
    parse_fail = states.select(
        "url",
        F.lit("parse").alias("stage"),
        F.when(F.col("state_json").isNull(), F.lit("no page state"))
        .when(~is_json_object(F.col("state_json")), F.lit("page state is not JSON"))
        .when(page_ads(F.col("state_json")).isNull(), F.lit("page state has no listings array"))
        .alias("error"),
    ).filter(F.col("error").isNotNull())
    return seed_fail.unionByName(fetch_fail).unionByName(parse_fail).dropDuplicates(["url", "stage"])


def good_pages(resolved: DataFrame) -> DataFrame:
    """Resolved frontier pages whose state holds a listings array, ready for extraction."""
    states = extract_page_state(
        resolved.filter(F.col("error").isNull()).select(
            "url", F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(200).alias("http_status"), "html"
        )
    )
    return states.filter(page_ads(F.col("state_json")).isNotNull()).select("url", "state_json")


def crawl_completeness(seeds: DataFrame, sizes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per seed: its total, its result pages, the usable ones, and the distinct listings on these.

    ``coverage`` is the share of the total that was brought in. It can exceed 1,
    as a search may change while it is crawled. Each page is parsed once, also
    when several seeds share it.
    """
    found = resolved.filter(F.col("error").isNull()).dropDuplicates(["url"])
    states = extract_page_state(found.withColumns({"fetched_at": F.lit(None).cast("timestamp"), "http_status": F.lit(200)}))
    ids = F.transform(page_ads(F.col("state_json")), lambda ad: F.from_json(ad, "struct<list_id:bigint>")["list_id"])
    listed = states.select("url", ids.alias("ids")).filter(F.col("ids").isNotNull())
    counts = (
        resolved.select("seed_url", "page_no", "url")
        .join(listed, "url", "left")
        .select("seed_url", "page_no", F.when(F.col("ids").isNotNull(), F.col("page_no")).alias("usable"), F.explode_outer("ids").alias("list_id"))
        .groupBy("seed_url")
        .agg(
            F.countDistinct("page_no").alias("n_pages"),
            F.countDistinct("usable").alias("n_usable"),
            F.countDistinct("list_id").alias("n_listings"),
        )
    )
    rows = (
        seeds.select(F.col("url").alias("seed_url"))
        .distinct()
        .join(sizes.select("seed_url", "total"), "seed_url", "left")
        .join(counts, "seed_url", "left")
        .na.fill(0, ["n_pages", "n_usable", "n_listings"])
    )
    coverage = F.when(F.col("total") != 0, F.col("n_listings") / F.col("total"))
    return rows.select("seed_url", "total", "n_pages", "n_usable", "n_listings", coverage.alias("coverage"))
