"""Edge cases of widening attributes and building the training set."""

from __future__ import annotations

from immolens.operators import attributes as A
from tests.builders import attr, listing, log_frame

RUN = "2018-09-01T08:00:00.000+0200"


def test_first_entry_of_a_repeated_key_wins_and_empty_lists_give_nulls(spark):
    rows = [
        listing(1, RUN, attributes=[attr("rooms", "3"), attr("rooms", "5"), attr("furnished", "1", "Meublé")]),
        listing(2, RUN, attributes=None),
        listing(3, RUN, attributes=[]),
    ]
    wide = {r.list_id: r for r in A.widen_attributes(log_frame(spark, rows)).collect()}
    assert wide[1].rooms == 3 and wide[1].furnished == "Meublé"
    assert wide[2].rooms is None and wide[3].square is None
    exploded = A.explode_attributes(log_frame(spark, rows)).collect()
    assert sorted(r.value for r in exploded) == ["1", "3", "5"]


def test_square_is_truncated_and_bad_areas_give_null_ratios(spark):
    rows = [
        listing(1, RUN, price=(900,), attributes=[attr("square", "45.5")]),
        listing(2, RUN, price=(900,), attributes=[attr("square", "abc")]),
        listing(3, RUN, price=(900,), attributes=[attr("square", "0")]),
        listing(4, RUN, price=(), attributes=[attr("square", "20")]),
        listing(5, RUN, price=None, attributes=[attr("square", "NC")]),
    ]
    got = {r.list_id: (r.square, r.price_per_square) for r in A.price_per_square(log_frame(spark, rows)).collect()}
    assert got == {1: (45, 20.0), 2: (None, None), 3: (0, None), 4: (20, None), 5: (None, None)}


def test_training_set_keeps_paris_houses_and_flats_and_fills_rooms(spark):
    flat = [attr("real_estate_type", "2", "Appartement"), attr("square", "40"), attr("furnished", "1", "Meublé"),
            attr("charges_included", "1", "Oui")]
    rows = [
        listing(1, RUN, attributes=flat),
        listing(2, RUN, attributes=flat, department="92"),
        listing(3, RUN, attributes=flat, category="9"),
        listing(4, RUN, attributes=[attr("real_estate_type", "4", "Parking")] + flat[1:]),
        listing(5, RUN, attributes=[attr("real_estate_type", "2", "appartement")] + flat[1:]),
        listing(6, RUN, attributes=flat[:3]),
        listing(7, RUN, attributes=flat, department=None),
    ]
    training = A.build_training_set(log_frame(spark, rows)).collect()
    assert [(r.list_id, r.rooms, r.price_per_square) for r in training] == [(1, 1, 25.0)]
    filled = A.fill_defaults(A.segment_rows(log_frame(spark, rows))).collect()
    assert sorted(r.list_id for r in filled) == [1, 6]
