"""Fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

from __future__ import annotations

from immolens import schema as S
from immolens.operators.attributes import TRAINING_SOURCE_COLUMNS

# The instant of a run stamp in UTC.
RUN_AT = "timezone('UTC', strptime(part, '%Y-%m-%dT%H:%M:%S.%g%z'))"

PAYLOAD = ", ".join(S.PAYLOAD_COLUMNS)


def flat(alias: str = "") -> str:
    """Select list presenting a nested listing as flat columns."""
    p = f"{alias}." if alias else ""
    items: list[str] = []
    structs = {"images": S.IMAGES, "location": S.LOCATION, "options": S.OPTIONS, "owner": S.OWNER}
    for name in S.PAYLOAD_COLUMNS:
        if name == "attributes":
            for f in S.ATTRIBUTE.fields:
                items.append(
                    f"list_transform({p}attributes, lambda a: struct_extract(a, '{f.name}')) AS attr_{f.name}"
                )
        elif name in structs:
            for f in structs[name].fields:
                items.append(f"struct_extract({p}{name}, '{f.name}') AS {name}_{f.name}")
        else:
            items.append(f"{p}{name}")
    return ", ".join(items)


def first_attr(key: str, field: str, alias: str = "") -> str:
    """The ``field`` of the first attribute entry with ``key``, or NULL."""
    p = f"{alias}." if alias else ""
    return (
        f"struct_extract(list_filter({p}attributes, lambda a: struct_extract(a, 'key') = '{key}')[1], '{field}')"
    )


def trunc_int(expr: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS INTEGER)"


def _duck_type(dt) -> object:
    from pyspark.sql import types as T

    if isinstance(dt, T.StructType):
        return {f.name: _duck_type(f.dataType) for f in dt.fields}
    if isinstance(dt, T.ArrayType):
        return [_duck_type(dt.elementType)]
    return {
        T.LongType: "BIGINT",
        T.StringType: "VARCHAR",
        T.BooleanType: "BOOLEAN",
        T.DoubleType: "DOUBLE",
    }[type(dt)]


def _listing_structure() -> str:
    import json

    return json.dumps(_duck_type(S.LISTING)).replace("'", "''")


# Good raw listing texts parsed under the listing schema: one JSON object with an integer id.
PARSED_CTE = f"""
raw_t AS (SELECT part, json, CASE WHEN json_valid(json) THEN json_type(json) END AS jt FROM listing_json),
ok_t AS (SELECT part, json FROM raw_t
         WHERE CASE WHEN jt = 'OBJECT' THEN coalesce(json_type(json, '$.list_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
               ELSE false END),
parsed AS (SELECT unnest(json_transform(json, '{_listing_structure()}')), part FROM ok_t)
"""


def latest_cte(source: str = "listing_log", carried: list[str] | None = None) -> str:
    """The latest version of each listing of ``source`` (rows with ``part``), with its seen range.

    Within the latest run the greatest ``index_date`` wins, then the greatest
    carried columns in order (NULL lowest), as in the Spark job.
    """
    cols = [c for c in (carried or S.PAYLOAD_COLUMNS) if c != "list_id"]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    return f"""
log_t AS (SELECT *, {RUN_AT} AS run_at FROM {source} WHERE list_id IS NOT NULL),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY list_id ORDER BY run_at DESC, index_date DESC NULLS LAST, {ties}) AS rn,
    min(run_at) OVER (PARTITION BY list_id) AS first_seen,
    max(run_at) OVER (PARTITION BY list_id) AS last_seen
  FROM log_t),
latest AS (SELECT * EXCLUDE (rn, part, run_at) FROM ranked WHERE rn = 1)
"""


# The latest version of each listing, nested, with its seen range.
LATEST_CTE = latest_cte()

# Consolidated versions: distinct payloads of listings with an id, dated by the listing.
VERSIONS_CTE = f"""
log_t AS (SELECT *, {RUN_AT} AS run_at FROM listing_log WHERE list_id IS NOT NULL),
ranges AS (SELECT list_id, min(run_at) AS first_seen, max(run_at) AS last_seen FROM log_t GROUP BY list_id),
dv AS (SELECT DISTINCT {PAYLOAD} FROM log_t),
versions AS (SELECT dv.*, ranges.first_seen, ranges.last_seen FROM dv JOIN ranges USING (list_id))
"""

SEGMENT_ROWS_CTE = f"""
seg AS (
  SELECT list_id,
    struct_extract(location, 'department_name') AS department_name,
    struct_extract(location, 'city_label') AS city_label,
    price[1] AS price,
    {trunc_int(first_attr('square', 'value'))} AS square,
    {first_attr('real_estate_type', 'value_label')} AS real_estate_type,
    {trunc_int(first_attr('rooms', 'value'))} AS rooms,
    {first_attr('furnished', 'value_label')} AS furnished,
    {first_attr('charges_included', 'value_label')} AS charges_included
  FROM latest
  WHERE category_id = '10' AND struct_extract(location, 'department_id') = '75'
    AND {first_attr('real_estate_type', 'value_label')} IN ('Maison', 'Appartement')),
seg_rows AS (
  SELECT list_id, department_name, city_label, price, square,
    CASE WHEN square <> 0 THEN price::DOUBLE / square END AS price_per_square,
    real_estate_type, rooms, furnished, charges_included
  FROM seg)
"""

TRAINING_CTE = f"""
{latest_cte(carried=TRAINING_SOURCE_COLUMNS)},
{SEGMENT_ROWS_CTE},
training AS (
  SELECT list_id, department_name, city_label, price, square, price_per_square,
    coalesce(real_estate_type, 'unknown') AS real_estate_type, coalesce(rooms, 1) AS rooms,
    furnished, charges_included
  FROM seg_rows
  WHERE list_id IS NOT NULL AND department_name IS NOT NULL AND city_label IS NOT NULL
    AND price IS NOT NULL AND square IS NOT NULL AND price_per_square IS NOT NULL
    AND NOT isnan(price_per_square) AND furnished IS NOT NULL AND charges_included IS NOT NULL)
"""
