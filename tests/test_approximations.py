"""Approximate profiles against exact answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from immolens.plans import profile
from immolens.plans.attributes import BUILD_TRAINING_SET_SQL
from immolens.plans.history import LATEST_LISTING_VERSIONS_SQL
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_cities_within_ten_percent(spark, duck, folder):
    exact = dict(
        duck(folder)
        .execute(
            f"SELECT location_department_id, count(DISTINCT location_city_label) "
            f"FROM ({LATEST_LISTING_VERSIONS_SQL}) GROUP BY 1"
        )
        .fetchall()
    )
    got = {r.department_id: r for r in profile.approx_distinct_cities(spark, tables_dir(folder)).collect()}
    assert set(got) == set(exact)
    for dept, n in exact.items():
        assert abs(got[dept].approx_cities - n) <= 0.1 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_rank_within_one_percent(spark, duck, folder):
    values: dict[str, list[float]] = {}
    for city, v in duck(folder).execute(f"SELECT city_label, price_per_square FROM ({BUILD_TRAINING_SET_SQL})").fetchall():
        values.setdefault(city, []).append(v)
    got = {r.city_label: r for r in profile.approx_median_rent_per_square(spark, tables_dir(folder)).collect()}
    assert set(got) == set(values)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[city]
        assert row.n == n and row.median_price_per_square in vs
        tolerance = max(1, math.floor(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(vs) if v == row.median_price_per_square]
        assert any(abs(r - math.ceil(n / 2)) <= tolerance for r in ranks)
