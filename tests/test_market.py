"""Market jobs on small made-up listings, against brute force where no SQL states the result."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from immolens import schema as S
from immolens.functions import places
from immolens.operators import market as M
from immolens.operators.run_sketches import add_run_sketches, distinct_between_runs
from immolens.session import new_output_dir
from immolens.streaming.unfetched_links import read_unfetched_links, start_unfetched_links
from tests.builders import attr, listing, log_frame
from tests.helpers import bytes_shuffled

RUNS = [f"2018-09-{day:02}T08:00:00.000+0200" for day in range(1, 13)]
BODY = S.LISTING_LOG.fieldNames().index("body")
LOCATION = S.LISTING_LOG.fieldNames().index("location")


def home(list_id, run, body="deux pièces clair calme", square="40", lat=48.85, lng=2.35, **other):
    row = list(listing(list_id, run, attributes=(attr("square", square), attr("real_estate_type", "2", "Appartement")), **other))
    place = list(row[LOCATION])
    place[S.LOCATION.fieldNames().index("lat")], place[S.LOCATION.fieldNames().index("lng")] = lat, lng
    row[BODY], row[LOCATION] = body, tuple(place)
    return tuple(row)


def test_a_relisted_home_finds_its_most_similar_vanished_predecessor(spark):
    rows = [
        home(1, RUNS[0], "Deux pièces, clair et calme"),
        home(2, RUNS[1], "deux pièces clair calme ascenseur"),
        home(3, RUNS[0], "deux pièces clair calme", square="41"),
        home(4, RUNS[0]), home(4, RUNS[5]),
        home(5, RUNS[3], price=(1100,)),
        home(6, RUNS[3], "tout autre texte"),
        home(7, RUNS[3], None), home(8, RUNS[3], "..."),
    ]
    got = sorted(tuple(row) for row in M.relisted_homes(log_frame(spark, rows)).collect())
    # Both 1 and 2 share four of five words with 5; the later one counts.
    assert got == [(2, 1, 4 / 6, 1.0, 1000, 1000), (5, 2, 0.8, 2.0, 1000, 1100)]


def test_comparables_are_counted_across_the_date_line_and_at_one_place(spark):
    rows = [home(i, RUNS[0], price=(price,), lat=0.0, lng=lng) for i, price, lng in
            [(1, 400, 179.999), (2, 800, -179.999), (3, 800, -179.999), (4, 1200, 179.999), (5, 4000, 179.99)]]
    rows += [home(6, RUNS[0], lat=90.0, lng=10.0), home(7, RUNS[0], lat=90.0, lng=-120.0), home(8, RUNS[0], lat=91.0)]
    got = {row.list_id: (row.n_comparables, row.median_nearby) for row in M.comparable_rents_nearby(log_frame(spark, rows)).collect()}
    assert got == {1: (3, 20.0), 2: (3, 20.0), 3: (3, 20.0), 4: (3, 20.0), 5: (0, None), 6: (1, 25.0), 7: (1, 25.0)}


def crowded_homes(n):
    random.seed(5)
    return [home(i, RUNS[0], price=(random.randrange(20, 60) * 40,), lat=48.85 + random.random() / 100, lng=2.35 + random.random() / 100) for i in range(n)]


def test_comparables_of_a_crowded_town_equal_brute_force(spark):
    rows = crowded_homes(150)
    homes = {row[0]: (*(row[LOCATION][S.LOCATION.fieldNames().index(c)] for c in ("lat", "lng")), row[S.LISTING_LOG.fieldNames().index("price")][0] / 40) for row in rows}

    def apart(a, b):
        (lat, lng), (to_lat, to_lng) = (map(math.radians, x[:2]) for x in (a, b))
        return 6371 * math.acos(min(1, math.sin(lat) * math.sin(to_lat) + math.cos(lat) * math.cos(to_lat) * math.cos(lng - to_lng)))

    around = {i: [b[2] for j, b in homes.items() if i != j and apart(a, b) <= 0.5] for i, a in homes.items()}
    got = {row.list_id: (row.n_comparables, row.median_nearby) for row in M.comparable_rents_nearby(log_frame(spark, rows)).collect()}
    assert got == {i: (len(rents), float(np.median(rents)) if rents else None) for i, rents in around.items()}


def test_homes_compared_in_many_blocks_give_the_same_medians(monkeypatch):
    random.seed(6)
    table = pa.table(
        {name: [random.random() for _ in range(300)] for name in "xyz"}
        | {"rent": [float(random.randrange(9)) for _ in range(300)], "n": [random.choice([1, 1, 3]) for _ in range(300)]}
        | {"lying": [i % 3 > 0 for i in range(300)]}
    )
    whole = places.medians_around(table, "rent", 0.3)
    monkeypatch.setattr(places, "PAIRS_AT_ONCE", 50)
    assert whole.num_rows > 150 and places.medians_around(table, "rent", 0.3) == whole


def test_comparing_homes_shuffles_no_more_than_the_homes(spark):
    few, many = (bytes_shuffled(M.comparable_rents_nearby(log_frame(spark, crowded_homes(n)))) for n in (100, 800))
    assert many < 9 * few


def test_price_index_equals_least_squares_over_all_rents(spark):
    random.seed(3)
    prices = {(i, run): random.randrange(400, 2000) for i in range(30) for run in random.sample(range(8), random.choice([1, 2, 3, 6]))}
    # Runs 9 and 10 share homes with each other alone.
    prices |= {(50, 9): 700, (50, 10): 800, (51, 9): 900}
    rows = [listing(i, RUNS[run], price=(price,)) for (i, run), price in prices.items()]
    rows += [listing(0, RUNS[11], price=(0,)), listing(1, RUNS[11], category="9"), listing(None, RUNS[11])] + rows[:5]
    got = M.repeat_price_index(log_frame(spark, rows)).collect()

    runs, ids = sorted({run for _, run in prices}), sorted({i for i, _ in prices})
    design = np.zeros((len(prices), len(runs) + len(ids)))
    for line, (i, run) in enumerate(prices):
        design[line, runs.index(run)] = design[line, len(runs) + ids.index(i)] = 1
    levels = np.linalg.lstsq(design, np.log(list(prices.values())), rcond=None)[0]
    counts = Counter(run for _, run in prices)
    assert [row.n_listings for row in got] == [counts[run] for run in runs]
    for run, level, row in zip(runs, levels, got):
        assert row.rent_index is None if run > 8 else math.isclose(row.rent_index, 100 * math.exp(level - levels[0]))


def test_an_index_without_rents_is_empty(spark):
    assert M.repeat_price_index(log_frame(spark, [listing(1, RUNS[0], category="9")])).collect() == []


def test_stored_run_summaries_answer_all_spans(spark):
    random.seed(4)
    seen = [set(random.sample(range(600), random.choice([5, 100, 400]))) for _ in range(5)]
    rows = spark.createDataFrame([(i, RUNS[run]) for run, ids in enumerate(seen) for i in ids], "list_id long, part string")
    path = new_output_dir(spark, "sketches")
    add_run_sketches(rows.where(rows.part < RUNS[3]), path)
    add_run_sketches(rows.where(rows.part >= RUNS[2]), path)
    got = {(row.from_run.day - 1, row.to_run.day - 1): row.n_listings for row in distinct_between_runs(spark, path).collect()}
    assert set(got) == {(a, b) for b in range(5) for a in range(b + 1)}
    for (a, b), n in got.items():
        assert math.isclose(n, len(set.union(*seen[a : b + 1])), rel_tol=0.05)


def test_links_stay_open_until_their_page_arrives(spark):
    # Pages made up for the test: a page may arrive before or after its link, or fail.
    base, out = "https://www.example.com", new_output_dir(spark, "unfetched")
    times = [dt.datetime(2018, 11, 10, hour) for hour in range(4)]

    def result(hour, name, *links):
        html = "".join(f'<a class="clearfix trackable" href="/{link}"></a>' for link in links)
        return f"{base}/{name}", times[hour], 200, html

    batches = [
        [(f"{base}/early", times[0], 200, "page"), result(0, "s1", "early", "late", "open", "open", "failed")],
        [(f"{base}/late", times[1], 200, "page"), (f"{base}/failed", times[1], 500, None)],
        [result(2, "s2", "open", "last"), result(3, "s1", "open")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, S.PAGE_ARCHIVE).coalesce(1).write.mode("append").parquet(f"{out}/pages")
        start_unfetched_links(spark, f"{out}/pages", f"{out}/facts", f"{out}/progress").awaitTermination()
    got = {row.link.rsplit("/", 1)[1]: tuple(row)[1:] for row in read_unfetched_links(spark, f"{out}/facts").collect()}
    assert got == {"open": (times[0], times[3], 2), "failed": (times[0], times[0], 1), "last": (times[2], times[2], 1)}
