"""Parsing raw listing JSON under the declared listing schema, with a quarantine.

A text is bad when it is NULL, is not one JSON object, or has a field whose
JSON type does not fit the schema (``list_id`` as a string, a number for the
``price`` array, a number or object where text is expected, ...). Unknown keys
are ignored and missing keys give NULL.

Typed fields are checked by ``from_json`` in permissive mode with a
corrupt-record column. Spark's parser accepts any JSON value for a text field
(it keeps the value's JSON text), so text fields get a second check: the text
is also parsed with every text field typed as a variant, whose JSON type must
be a string or null. Both parses are built-in expressions; no Python runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolens import schema as S
from immolens.functions import enclose_json, is_enclosed

CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(
    [
        T.StructField("only", T.ArrayType(S.LISTING)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"}


def _as_variant_text(dt: T.DataType) -> T.DataType:
    """``dt`` with every text leaf typed as a variant."""
    if isinstance(dt, T.StringType):
        return T.VariantType()
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _as_variant_text(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_as_variant_text(dt.elementType))
    return dt


def _has_text(dt: T.DataType) -> bool:
    if isinstance(dt, T.StringType):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_text(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_text(dt.elementType)
    return False


_TEXT_PROBE_SCHEMA = _as_variant_text(S.LISTING)


def _text_fields_ok(value: Column, dt: T.DataType) -> Column:
    """True when every text leaf under ``value`` holds a JSON string or null."""
    if isinstance(dt, T.StringType):
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
    if isinstance(dt, T.StructType):
        checks = [_text_fields_ok(value[f.name], f.dataType) for f in dt.fields if _has_text(f.dataType)]
        return F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(True))
    if isinstance(dt, T.ArrayType):
        element = dt.elementType
        return F.coalesce(F.forall(value, lambda x: _text_fields_ok(x, element)), F.lit(True))
    return F.lit(True)


def is_bad_text(text: Column, parsed: Column, probe: Column) -> Column:
    """True unless the text is one listing object whose fields all have their type."""
    whole = is_enclosed(text) & (F.size(parsed["only"]) == 1)
    good = parsed[CORRUPT].isNull() & whole & F.coalesce(_text_fields_ok(probe, S.LISTING), F.lit(True))
    return ~F.coalesce(good, F.lit(False))


def parse_listing_texts(raw: DataFrame, text: str = "json", keep: tuple[str, ...] = ("part",)) -> DataFrame:
    """Every input row with its parsed listing columns, ``_bad`` flag and the raw text of bad rows."""
    # Both parses are columns of their own, so that each runs once for all that reads it.
    parsed = raw.select(
        *keep,
        F.col(text).alias("_text"),
        F.from_json(enclose_json(F.col(text)), _PARSE_SCHEMA, _OPTIONS).alias("_j"),
        F.from_json(F.col(text), _TEXT_PROBE_SCHEMA, {"mode": "PERMISSIVE"}).alias("_probe"),
    )
    judged = parsed.select(
        *keep,
        "_text",
        F.get(F.col("_j")["only"], 0).alias("_listing"),
        is_bad_text(F.col("_text"), F.col("_j"), F.col("_probe")).alias("_bad"),
    )
    return judged.select(
        *[F.col("_listing")[c].alias(c) for c in S.PAYLOAD_COLUMNS],
        *keep,
        "_bad",
        F.when(F.col("_bad"), F.col("_text")).alias("_text"),
    )


def good_rows(parsed: DataFrame, keep: tuple[str, ...] = ("part",)) -> DataFrame:
    return parsed.filter(~F.col("_bad")).select(*S.PAYLOAD_COLUMNS, *keep)


def quarantined_rows(parsed: DataFrame, keep: tuple[str, ...] = ("part",)) -> DataFrame:
    return parsed.filter(F.col("_bad")).select(*keep, F.col("_text").alias("json"))
