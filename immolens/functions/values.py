"""Conversions of the site's French-formatted texts into typed values.

All conversions are total: a text that does not fit gives NULL, never an
error, so one odd page cannot fail a run under ANSI mode.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before reading a number: space, no-break space, narrow no-break space.
_SPACES = "[ \u00a0\u202f]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(text: str | Column, cast: str = "bigint") -> Column:
    """Digits left after removing every kind of space, as ``cast``; NULL otherwise."""
    cleaned = F.regexp_replace(_col(text), _SPACES, "")
    return F.when(cleaned.rlike("^[0-9]+$"), cleaned.try_cast(cast))


def parse_price_text(text: str | Column) -> Column:
    """``'1 250 €'`` to 1250; ``'Prix sur demande'`` to NULL."""
    cleaned = F.regexp_replace(_col(text), "[ \u00a0\u202f\u20ac]", "")
    return F.when(cleaned.rlike("^[0-9]+$"), cleaned.try_cast("bigint"))


def parse_french_date(text: str | Column) -> Column:
    """The last ``dd/MM/yyyy`` in the text as a date; NULL if absent or impossible."""
    found = F.regexp_extract(_col(text), r"^.*([0-9]{2}/[0-9]{2}/[0-9]{4})", 1)
    return F.try_to_date(F.nullif(found, F.lit("")), "dd/MM/yyyy")


def parse_surface_text(text: str | Column) -> Column:
    """``'45,5 m²'`` to 45.5: spaces and the unit removed, decimal comma read as a point."""
    cleaned = F.translate(F.regexp_replace(_col(text), "[ \u00a0\u202f]|m\u00b2", ""), ",", ".")
    return F.when(cleaned.rlike(r"^[0-9]+(\.[0-9]+)?$"), cleaned.try_cast("double"))


def truncated_int(text: str | Column) -> Column:
    """A decimal text truncated toward zero to int: ``'45.5'`` 45, ``'NC'`` NULL."""
    return _col(text).try_cast("double").try_cast("int")


def parse_only_object(text: str | Column, schema: str) -> Column:
    """A text parsed under ``schema`` if it is exactly one JSON object; NULL otherwise.

    Spark's parser stops after the first value and ignores what follows, so the
    text is parsed inside an object of its own; see :func:`is_enclosed`.
    """
    text = _col(text)
    parsed = F.from_json(
        enclose_json(text),
        f"struct<only: array<{schema}>, _corrupt: string>",
        {"columnNameOfCorruptRecord": "_corrupt"},
    )
    whole = is_enclosed(text) & parsed["_corrupt"].isNull() & (F.size(parsed["only"]) == 1)
    return F.when(whole, F.get(parsed["only"], 0))


# The field after an enclosed text. No text can know it and so close the object around itself.
_END = f"end-{uuid.uuid4().hex}"


def enclose_json(text: Column) -> Column:
    """The text as an entry of the list ``only``, before one last field."""
    return F.concat(F.lit('{"only":['), text, F.lit(f'],"{_END}":1}}'))


def is_enclosed(text: Column) -> Column:
    """True when the text begins as an object and leaves the object put around it as it is.

    A text that closes the list and goes on would end that object early or add fields to it.
    """
    keys = F.json_object_keys(enclose_json(text))
    return F.coalesce(text.rlike(r"^\s*\{") & (keys == F.array(F.lit("only"), F.lit(_END))), F.lit(False))


# A JSON escape of one character outside the Basic Multilingual Plane (a surrogate pair).
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def unescape_surrogate_pairs(json_text: str | Column) -> Column:
    """Replace ``\\uD83C\\uDFE0``-style escapes in JSON text by the characters they encode.

    Spark's JSON writer escapes characters outside the Basic Multilingual Plane
    (emoji) when it re-serialises a parsed value; this restores the text as the
    source wrote it. Built from split, unhex and a UTF-16 decode, so it stays
    inside the JVM.
    """
    text = _col(json_text)
    parts = F.split(text, _SURROGATE_PAIR)
    escapes = F.regexp_extract_all(text, F.lit(f"({_SURROGATE_PAIR})"), 1)
    chars = F.transform(escapes, lambda e: F.decode(F.unhex(F.regexp_replace(e, r"\\u", "")), "UTF-16BE"))
    rest = F.zip_with(chars, F.slice(parts, 2, F.size(parts)), lambda c, p: F.concat(c, p))
    decoded = F.concat(F.get(parts, 0), F.array_join(rest, ""))
    return F.when(text.rlike(_SURROGATE_PAIR), decoded).otherwise(text)


def first_attribute(key: str, attributes: str | Column = "attributes") -> Column:
    """The first entry of an attribute list whose key equals ``key`` exactly, or NULL."""
    return F.get(F.filter(_col(attributes), lambda a: a["key"] == F.lit(key)), 0)
