"""Detail-page fields of the archived pages against a brute-force regular-expression reading."""

from __future__ import annotations

import html
import re

import pytest

from immolens.operators import extract as X
from immolens.sources.tables import read_table
from tests.conftest import tables_dir

_WS = re.compile(r"[ \t\n\r\f\v]+")


def _text(fragment: str | None) -> str | None:
    if fragment is None:
        return None
    return _WS.sub(" ", html.unescape(re.sub(r"<[^>]*>", "", fragment))).strip(" \t\n\r\f\v")


def _first(pattern: str, page: str) -> str | None:
    m = re.search(pattern, page, re.S)
    return m.group(1) if m else None


def brute_force(page: str) -> dict:
    crit = {}
    for key in X.CRITERIA_TEXT_KEYS + X.CRITERIA_GRADE_KEYS:
        cls = "_1sd0z" if key in X.CRITERIA_GRADE_KEYS else "_3Jxf3"
        item = _first(rf'<div data-qa-id="criteria_item_{key}">(.*?</div>)</div>', page)
        crit[key] = _text(_first(rf'<div class="{cls}">(.*?)</div>', item)) if item else None
    meta = {
        name: (html.unescape(v) if (v := _first(rf'<meta {attr}="{value}" content="([^"]*)"', page)) is not None else None)
        for name, attr, value in [("canonical_url", "property", "og:url"), ("description", "name", "description")]
    }
    return {
        "title": _text(_first(r'<h1 class="_1KQme">(.*?)</h1>', page)),
        **meta,
        "price_text": _text(_first(r'<div data-qa-id="adview_price"><span class="_1F5u3">(.*?)</span>', page)),
        "date_text": _text(_first(r'<div data-qa-id="adview_date">(.*?)</div>', page)),
        **crit,
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detail_fields_match_a_regex_reading(spark, folder):
    archive = read_table(spark, tables_dir(folder), "page_archive")
    pages: dict[tuple, list[str]] = {}
    for r in X.detail_pages(archive).collect():
        pages.setdefault((r.url, r.fetched_at), []).append(r.html)
    got = X.extract_detail_fields(archive).collect()
    assert len(got) == sum(len(v) for v in pages.values()) > 0
    for row in got:
        candidates = [brute_force(h) for h in pages[(row.url, row.fetched_at)]]
        actual = {k: row[k] for k in candidates[0]}
        assert actual in candidates, row.url


def _whole(text, chars):
    if text is None:
        return None
    cleaned = re.sub(chars, "", text)
    return int(cleaned) if re.fullmatch(r"[0-9]+", cleaned) else None


def typed_by_hand(fields: dict) -> tuple:
    import datetime as dt

    price = _whole(fields["price_text"], "[ \u00a0\u202f\u20ac]")
    rooms = _whole(fields["rooms"], "[ \u00a0\u202f]")
    date = None
    found = re.findall(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", fields["date_text"] or "")
    if found:
        d, m, y = (int(x) for x in found[-1].split("/"))
        try:
            date = dt.date(y, m, d)
        except ValueError:
            date = None
    surface = None
    if fields["square"] is not None:
        s = re.sub("[ \u00a0\u202f]|m\u00b2", "", fields["square"]).replace(",", ".")
        surface = float(s) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", s) else None
    return price, date, rooms, surface


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_detail_values_match_a_hand_conversion(spark, folder):
    archive = read_table(spark, tables_dir(folder), "page_archive")
    fields = X.extract_detail_fields(archive).collect()
    typed = X.normalize_details(X.extract_detail_fields(archive)).collect()
    expected = sorted((r.url, r.fetched_at, *typed_by_hand(r.asDict())) for r in fields)
    got = sorted((r.url, r.fetched_at, r.price, r.date_published, r.room_count, r.surface) for r in typed)
    assert got == expected
