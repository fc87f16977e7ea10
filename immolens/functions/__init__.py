"""Column expressions shared by the jobs: run stamps and French-formatted values."""

from immolens.functions.runtime import RUN_STAMP_PATTERN, run_id, run_time
from immolens.functions.values import (
    enclose_json,
    first_attribute,
    is_enclosed,
    parse_french_date,
    parse_only_object,
    parse_price_text,
    parse_surface_text,
    parse_whole_number,
    truncated_int,
    unescape_surrogate_pairs,
)

__all__ = [
    "RUN_STAMP_PATTERN",
    "run_id",
    "run_time",
    "enclose_json",
    "first_attribute",
    "is_enclosed",
    "parse_french_date",
    "parse_only_object",
    "parse_price_text",
    "parse_surface_text",
    "parse_whole_number",
    "truncated_int",
    "unescape_surrogate_pairs",
]
