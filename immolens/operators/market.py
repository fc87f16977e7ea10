"""The market over time and space: homes offered again, comparable rents, stock on a date, survival, price index.

Listings are reduced to a few columns before anything is compared, and equal
values are compared once and counted, since agencies repeat texts and many
listings share the coordinates of their town.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolens.functions import first_attribute, places, truncated_int
from immolens.functions.tasks import ship_by_value
from immolens.operators.attributes import HOUSE_OR_FLAT, RENTALS_CATEGORY, first_price, price_per_square
from immolens.operators.history import days_between, latest_versions
from immolens.sources.tables import with_run_time

EARTH_RADIUS_KM = 6371.0
STAMPS = ["list_id", "part", "index_date"]


def relisted_homes(log: DataFrame, least_similarity: float = 0.5) -> DataFrame:
    """Listings that offer a home again which an earlier, vanished listing offered under another id.

    Two listings are compared when category, postcode, property type and area agree
    and the earlier one was last seen before the later one appeared. They match when
    their texts share ``least_similarity`` of their distinct words. Each listing
    gets its most similar predecessor; of equals the one that vanished last.
    """
    home = ["category_id", "zipcode", "real_estate_type", "square"]
    latest = latest_versions(
        log.select(
            *STAMPS,
            "body",
            first_price().alias("price"),
            "category_id",
            F.col("location.zipcode").alias("zipcode"),
            first_attribute("real_estate_type")["value_label"].alias("real_estate_type"),
            truncated_int(first_attribute("square")["value"]).alias("square"),
        ),
        ["body", "price", *home],
    )
    # Words travel as hashes, which are shorter than most of them.
    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(r"([\p{L}\p{Nd}]+)"), 1))
    homes = (
        latest.dropna(subset=[*home, "body"])
        .select("list_id", "price", "first_seen", "last_seen", *home, F.transform(words, lambda word: F.xxhash64(word)).alias("words"))
        .where(F.size("words") > 0)
    )
    new, old = homes.alias("new"), homes.alias("old")
    sizes = [F.size("new.words"), F.size("old.words")]
    shared = F.size(F.array_intersect("new.words", "old.words"))
    pairs = new.join(
        old,
        [F.col(f"new.{name}") == F.col(f"old.{name}") for name in home]
        + [F.col("old.last_seen") < F.col("new.first_seen"), F.least(*sizes) >= least_similarity * F.greatest(*sizes)],
    ).select(
        "new.list_id",
        "new.price",
        "new.first_seen",
        (shared / (sizes[0] + sizes[1] - shared)).alias("similarity"),
        F.col("old.last_seen").alias("vanished_at"),
        F.col("old.list_id").alias("previous_id"),
        F.col("old.price").alias("previous_price"),
    )
    best = F.max(F.struct("similarity", "vanished_at", "previous_id", "previous_price", "first_seen", "price")).alias("best")
    return pairs.where(F.col("similarity") >= least_similarity).groupBy("list_id").agg(best).select(
        "list_id",
        "best.previous_id",
        "best.similarity",
        days_between(F.col("best.vanished_at"), F.col("best.first_seen")).alias("gap_days"),
        "best.previous_price",
        "best.price",
    )


def comparable_rents_nearby(log: DataFrame, within_km: float = 0.5) -> DataFrame:
    """Each rented house or flat with the median rent per square metre of the same type around it.

    Places become points in space and are dealt into cubes of twice the distance. A
    home is sent to the at most eight cubes that its surroundings reach, so the
    date line and the poles need no rule of their own, and each cube holds all that
    its own homes are compared with. Only homes are shuffled, never pairs of them.
    Homes of one place, type and rent are compared once and counted.
    """
    latest = latest_versions(
        price_per_square(
            log,
            "part",
            "index_date",
            "category_id",
            first_attribute("real_estate_type")["value_label"].alias("real_estate_type"),
            F.col("location.lat").alias("lat"),
            F.col("location.lng").alias("lng"),
        ),
        ["price_per_square", "category_id", "real_estate_type", "lat", "lng"],
    )
    same = ["real_estate_type", "lat", "lng", "price_per_square"]
    homes = latest.where(
        (F.col("category_id") == RENTALS_CATEGORY)
        & F.col("real_estate_type").isin(*HOUSE_OR_FLAT)
        & F.col("price_per_square").isNotNull()
        & F.col("lat").between(-90, 90)
        & F.col("lng").between(-180, 180)
    ).select("list_id", *same)
    lat, lng = F.radians("lat"), F.radians("lng")
    kinds = homes.groupBy(*same).agg(F.count("*").alias("n")).withColumns(
        {
            "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lng),
            "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lng),
            "z": EARTH_RADIUS_KM * F.sin(lat),
        }
    )
    # A little more than the distance, so that rounding loses no cube.
    reach, side = within_km * 1.001, 2.002 * within_km
    met, lying = kinds, F.lit(True)
    for axis in "xyz":
        ends = [F.floor((F.col(axis) + shift) / side) for shift in (-reach, reach)]
        met = met.withColumn(f"cube_{axis}", F.explode(F.array_distinct(F.array(*ends))))
        lying &= F.col(f"cube_{axis}") == F.floor(F.col(axis) / side)
    cube = ["real_estate_type", "cube_x", "cube_y", "cube_z"]
    whole_cube = Window.partitionBy(*cube)
    shared = (
        met.withColumn("lying", lying)
        .withColumns({"n_met": F.sum("n").over(whole_cube), "any_lying": F.bool_or("lying").over(whole_cube)})
        .where("any_lying AND n_met > 1")
        .select(*cube, "lat", "lng", "price_per_square", "n", "x", "y", "z", "lying")
    )
    ship_by_value(places)
    medians_around = places.medians_around
    # The straight line through the earth between two places that far apart.
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(within_km / (2 * EARTH_RADIUS_KM))

    def compare(rows: pa.Table) -> pa.Table:
        found = medians_around(rows, "price_per_square", chord_km)
        return found.select([*same, "n_around", "median_around"]).rename_columns([*same, "n_comparables", "median_nearby"])

    nearby = shared.groupBy(*cube).applyInArrow(
        compare,
        "real_estate_type string, lat double, lng double, price_per_square double, n_comparables long, median_nearby double",
    )
    ratio = F.when(F.col("median_nearby") != 0, F.col("price_per_square") / F.col("median_nearby"))
    return homes.join(nearby, same, "left").select(
        "list_id", "price_per_square", F.coalesce("n_comparables", F.lit(0)).alias("n_comparables"), "median_nearby", ratio.alias("ratio")
    )


def listings_as_of(log: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Every listing online at 00:00 UTC of each date, with the price and place it showed then.

    A listing is online if the latest run before the date shows it, or if runs
    before and after that one do. One pass over the log keeps, for each listing and
    date, the newest payload up to that date.
    """
    rows = with_run_time(
        log.select(*STAMPS, first_price().alias("price"), "category_id", F.col("location.zipcode").alias("zipcode"))
    )
    moments = [F.to_timestamp_ntz(F.lit(f"{date} 00:00:00")) for date in dates]
    moments = [F.convert_timezone(F.lit("UTC"), F.current_timezone(), moment).cast("timestamp") for moment in moments]
    payload = F.struct("run_at", "index_date", "price", "category_id", "zipcode")
    known = rows.where("list_id IS NOT NULL").groupBy("list_id").agg(
        F.max("run_at").alias("last_seen"),
        *[F.max(F.when(F.col("run_at") <= moment, payload)).alias(f"p{i}") for i, moment in enumerate(moments)],
    )
    runs = [rows.where(F.col("run_at") <= moment).agg(F.max("run_at")).scalar() for moment in moments]
    states = [
        F.struct(F.lit(date).alias("as_of"), F.col(f"p{i}").alias("shown"), run.alias("run"))
        for i, (date, run) in enumerate(zip(dates, runs))
    ]
    online = (F.col("state.shown.run_at") == F.col("state.run")) | (F.col("last_seen") > F.col("state.run"))
    return (
        known.select("list_id", "last_seen", F.explode(F.array(*states)).alias("state"))
        .where(F.col("state.shown").isNotNull() & online)
        .select(
            "state.as_of",
            "list_id",
            F.col("state.shown.run_at").alias("seen_at"),
            "state.shown.category_id",
            "state.shown.zipcode",
            "state.shown.price",
        )
    )


def listing_survival(log: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per category of how many listings are still online after so many days.

    Listings that the newest run shows have not vanished: they count among those at risk
    for as long as they were seen, and no longer.
    """
    latest = latest_versions(log.select(*STAMPS, "category_id"), ["category_id"])
    last_run = with_run_time(log).agg(F.max("run_at")).scalar()
    stays = latest.select(
        "category_id",
        F.floor(days_between(F.col("first_seen"), F.col("last_seen"))).cast("int").alias("days"),
        (F.col("last_seen") < last_run).alias("vanished"),
    )
    counts = stays.groupBy("category_id", "days").agg(
        F.count_if("vanished").alias("n_vanished"), F.count_if(~F.col("vanished")).alias("n_online")
    )
    # From here on there is one row per category and day.
    by_days = Window.partitionBy("category_id").orderBy("days")
    later = Window.partitionBy("category_id").orderBy(F.desc("days"))
    return (
        counts.withColumn("n_at_risk", F.sum(F.col("n_vanished") + F.col("n_online")).over(later))
        .withColumn("survival", F.product(1 - F.col("n_vanished") / F.col("n_at_risk")).over(by_days))
        .select("category_id", "days", "n_at_risk", "n_vanished", "n_online", "survival")
    )


def run_rents(log: DataFrame) -> DataFrame:
    """``list_id``, ``run_at`` and the rent a listing asked in that run: the smallest one where rows differ."""
    rows = with_run_time(log.select("list_id", "part", "category_id", first_price().alias("price")))
    return (
        rows.where((F.col("category_id") == RENTALS_CATEGORY) & F.col("list_id").isNotNull() & (F.col("price") > 0))
        .groupBy("list_id", "run_at")
        .agg(F.min("price").alias("price"))
    )


def repeat_price_index(log: DataFrame) -> DataFrame:
    """The level of asked rents in each run, from the same homes seen in several runs; 100 in the earliest.

    The logarithm of a rent is a level of its listing plus a level of its run. Taking
    out the listings' levels leaves one equation per run, whose sums Spark gathers;
    listings seen in the same runs are added up first. Only these sums, at most one
    per pair of runs, reach the driver, which solves them.
    """
    rents = run_rents(log).where("run_at IS NOT NULL").withColumn("level", F.ln("price"))
    per_home = rents.groupBy("list_id").agg(F.sort_array(F.collect_list(F.struct("run_at", "level"))).alias("seen"))
    mean = F.aggregate("seen", F.lit(0.0), lambda total, run: total + run["level"]) / F.size("seen")
    homes = per_home.select(F.col("seen.run_at").alias("runs"), "seen", mean.alias("mean"))
    surplus = (
        homes.select(F.explode("seen").alias("run"), "mean")
        .groupBy(F.col("run.run_at").alias("run_at"))
        .agg(F.count("*").alias("n_listings"), F.sum(F.col("run.level") - F.col("mean")).alias("surplus"))
        .orderBy("run_at")
        .collect()
    )
    spark = log.sparkSession
    schema = "run_time timestamp, n_listings long, rent_index double"
    if not surplus:
        return spark.createDataFrame([], schema)
    together = homes.groupBy("runs").agg(F.count("*").alias("n")).where(F.size("runs") > 1)
    pairs = (
        together.select("runs", (F.col("n") / F.size("runs")).alias("weight"), F.explode("runs").alias("a"))
        .select("a", "weight", F.explode("runs").alias("b"))
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
        .collect()
    )
    place = {row.run_at: i for i, row in enumerate(surplus)}
    ties = np.zeros((len(place), len(place)))
    for row in pairs:
        ties[place[row.a], place[row.b]] = ties[place[row.b], place[row.a]] = row.weight

    linked, waiting = {0}, [0]
    while waiting:
        found = set(np.flatnonzero(ties[waiting.pop()]).tolist()) - linked
        linked |= found
        waiting += found
    others = sorted(linked - {0})
    levels = np.full(len(place), np.nan)
    levels[0] = 0
    equations = np.diag(ties.sum(1)) - ties
    levels[others] = np.linalg.solve(equations[np.ix_(others, others)], [surplus[i].surplus for i in others])
    rows = [
        (row.run_at, row.n_listings, None if np.isnan(level) else float(100 * np.exp(level)))
        for row, level in zip(surplus, levels)
    ]
    return spark.createDataFrame(rows, schema)
