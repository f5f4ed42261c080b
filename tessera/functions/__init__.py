"""Column functions: typed reading of landed text, dates, JSON fields and URLs."""

from tessera.functions.parsing import (
    calendar_parts,
    month_start,
    parse_flagged_decimal,
    parse_iso_date,
    parse_order_date,
    split_part_at,
    strip_pattern,
    text_to_decimal,
    text_to_double,
    text_to_int,
    text_to_number,
    trimmed,
    unpack_array,
    utc_date,
)
from tessera.functions.urls import build_request_url

__all__ = [
    "build_request_url",
    "calendar_parts",
    "month_start",
    "parse_flagged_decimal",
    "parse_iso_date",
    "parse_order_date",
    "split_part_at",
    "strip_pattern",
    "text_to_decimal",
    "text_to_double",
    "text_to_int",
    "text_to_number",
    "trimmed",
    "unpack_array",
    "utc_date",
]
