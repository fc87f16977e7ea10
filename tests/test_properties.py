"""Column expressions against plain Python versions of the same rules, on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immolens.functions import parse_french_date, truncated_int
from immolens.operators.details import plain_number
from immolens.operators.frontier import page_url

SETTINGS = settings(max_examples=5, deadline=None)


def expected_page_url(seed: str, page: int) -> str:
    base = seed.split("#", 1)[0]
    path, _, query = base.partition("?")
    params = [p for p in query.split("&") if p and not p.startswith("page=")] if query else []
    return f"{path}?{'&'.join(params)}&page={page}" if params else f"{path}?page={page}"


param = st.tuples(st.sampled_from(["a", "b", "page", "pages", "category"]), st.integers(0, 99)).map(
    lambda kv: f"{kv[0]}={kv[1]}"
)
seeds = st.builds(
    lambda params, frag, q: "https://www.example.com/recherche/" + (("?" + "&".join(params)) if q else "")
    + (f"#{frag}" if frag else ""),
    st.lists(param, max_size=4),
    st.sampled_from(["", "top", "resultats"]),
    st.booleans(),
)


@SETTINGS
@given(st.lists(st.tuples(seeds, st.integers(1, 500)), min_size=1, max_size=40))
def test_page_urls(spark, cases):
    df = spark.createDataFrame(cases, "seed string, page int")
    got = [r[0] for r in df.select(page_url(F.col("seed"), F.col("page"))).collect()]
    assert got == [expected_page_url(s, p) for s, p in cases]


def expected_date(text: str):
    found = re.findall(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text)
    if not found:
        return None
    d, m, y = (int(x) for x in found[-1].split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


dates = st.builds(
    lambda d, m, y, pre, post: f"{pre}{d:02d}/{m:02d}/{y:04d}{post}",
    st.integers(0, 32), st.integers(0, 13), st.integers(1990, 2030),
    st.sampled_from(["", "le ", "01/01/2017 puis "]), st.sampled_from(["", " à 23h53", " 12/2018"]),
)


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=40))
def test_french_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_french_date(F.col("t"))).collect()]
    assert got == [expected_date(t) for t in texts]


@SETTINGS
@given(st.lists(st.decimals(min_value=-1000, max_value=100000, places=12, allow_nan=False), min_size=1, max_size=40))
def test_plain_numbers_and_truncation(spark, values):
    df = spark.createDataFrame([(float(v), str(v)) for v in values], "x double, t string")
    rows = df.select(plain_number("x").alias("p"), truncated_int(F.col("t")).alias("i")).collect()
    for v, r in zip(values, rows):
        assert Decimal(r.p) == Decimal(repr(float(v)))
        assert r.i == int(float(v))
