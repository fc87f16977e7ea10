"""Edge cases of dating, versioning and picking the latest version of listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from immolens.functions import run_time
from immolens.operators import history as H
from tests.builders import attr, listing, log_frame

RUN1 = "2018-09-01T08:00:00.000+0200"
RUN2 = "2018-09-04T08:00:00.000+0200"
RUN3 = "2018-09-07T08:00:00.000+0200"


def test_edited_listing_keeps_a_row_per_version_with_shared_dates(spark):
    log = log_frame(spark, [listing(1, RUN1), listing(1, RUN2), listing(1, RUN3, price=(900,))])
    versions = H.consolidate(log, keep="versions").select("price", "first_seen", "last_seen").collect()
    assert sorted(r.price[0] for r in versions) == [900, 1000]
    assert {(r.first_seen, r.last_seen) for r in versions} == {
        (dt.datetime(2018, 9, 1, 6, 0), dt.datetime(2018, 9, 7, 6, 0))
    }
    latest = H.latest_versions(log).collect()
    assert len(latest) == 1 and latest[0].price == [900]


def test_same_run_payloads_pick_the_same_winner_under_any_partitioning(spark):
    rows = [
        listing(7, RUN1, subject="A", index_date="2018-09-01 10:00:00"),
        listing(7, RUN1, subject="B", index_date="2018-09-01 10:00:00"),
        listing(7, RUN1, subject="C", index_date="2018-08-01 10:00:00"),
        listing(7, RUN1, subject="D", index_date=None),
    ]
    winners = {
        H.latest_versions(log_frame(spark, rows * 3, n)).first().subject for n in (1, 2, 8)
    }
    assert winners == {"B"}


def test_null_ids_are_dropped_from_versions_but_kept_in_seen_range(spark):
    log = log_frame(spark, [listing(None, RUN1), listing(2, RUN1), listing(None, RUN2)])
    assert [r.list_id for r in H.consolidate(log).collect()] == [2]
    ranges = {r.list_id: r for r in H.seen_range(log).collect()}
    assert set(ranges) == {None, 2}
    assert ranges[None].last_seen == dt.datetime(2018, 9, 4, 6, 0)


def test_clock_change_stamps_order_by_instant_not_text(spark):
    a, b = "2018-10-28T02:30:00.000+0200", "2018-10-28T02:10:00.000+0100"
    log = log_frame(spark, [listing(3, a), listing(3, b)])
    r = H.seen_range(log).first()
    assert (r.first_seen, r.last_seen) == (dt.datetime(2018, 10, 28, 0, 30), dt.datetime(2018, 10, 28, 1, 10))
    bad = spark.createDataFrame([("not a stamp",)], "part string").select(run_time("part")).first()[0]
    assert bad is None


def test_late_rows_of_old_runs_count_by_run_time(spark):
    rows = [listing(4, RUN2), listing(4, RUN3, price=(2000,)), listing(4, RUN1, price=(5,))]
    log = log_frame(spark, rows, 1)
    r = H.latest_versions(log).first()
    assert r.price == [2000] and r.first_seen == dt.datetime(2018, 9, 1, 6, 0)
    changes = H.listing_price_changes(log).orderBy("changed_at").collect()
    assert [(c.old_price, c.new_price) for c in changes] == [(5, 1000), (1000, 2000)]


def test_run_summary_counts_repeats_and_missing_ids(spark):
    log = log_frame(spark, [listing(1, RUN1)] * 3 + [listing(None, RUN1), listing(2, RUN1)])
    r = H.run_summary(log).first()
    assert (r.n_rows, r.n_listings, r.n_null_ids, r.n_repeated) == (5, 2, 1, 2)


def test_new_and_vanished_listings(spark):
    log = log_frame(spark, [listing(1, RUN1), listing(1, RUN2), listing(2, RUN2), listing(3, RUN1)])
    per_run = {r.run_at.day: (r.n_seen, r.n_new) for r in H.new_listings_per_run(log).collect()}
    assert per_run == {1: (2, 2), 4: (2, 1)}
    assert [r.list_id for r in H.vanished_listings(log).collect()] == [3]


def test_merging_runs_one_by_one_equals_latest_over_all_rows(spark):
    rows = [listing(1, RUN1), listing(2, RUN1), listing(1, RUN2, price=(1100,)), listing(3, RUN3)]
    log = log_frame(spark, rows)
    table = H.latest_versions(log.filter(F.col("part") == RUN1))
    for run in (RUN2, RUN3, RUN3):
        table = H.merge_latest(table, H.latest_state(log.filter(F.col("part") == run)))
    expected = sorted(H.latest_versions(log).collect())
    assert sorted(table.select(*H.latest_versions(log).columns).collect()) == expected


def test_attribute_order_makes_another_version(spark):
    a = [attr("rooms", "2"), attr("square", "40")]
    log = log_frame(spark, [listing(5, RUN1, attributes=a), listing(5, RUN2, attributes=a[::-1])])
    assert H.distinct_versions(log).count() == 2


def test_unparsable_stamps_give_null_run_times_and_a_warning(spark, tmp_path, caplog):
    from immolens.plans.history import read_snapshot_log

    rows = [listing(1, RUN1), listing(2, "2018-09-04 08:00")]
    log_frame(spark, rows).write.parquet(str(tmp_path / "listing_log.parquet"))
    with caplog.at_level("WARNING", logger="immolens.plans.history"):
        got = {r.list_id: r.run_at for r in read_snapshot_log(spark, str(tmp_path)).collect()}
    assert got == {1: dt.datetime(2018, 9, 1, 6, 0), 2: None}
    assert "1 rows whose run stamp does not parse" in caplog.text
