"""Readers: delimited files, landed API payloads and an HTTP fetcher."""

from tessera.sources.files import (
    read_landed_table,
    scan_csv,
    scan_csv_headerless,
    scan_csv_inferred,
    scan_csv_typed,
    scan_delimited,
    scan_path,
    scan_table,
)
from tessera.sources.payloads import (
    csv_body_lines,
    explode_json_array,
    is_json_array,
    is_json_object,
    parse_csv_payloads,
    parse_json_payloads,
)
from tessera.sources.fetch import fetch_payloads

__all__ = [
    "csv_body_lines",
    "explode_json_array",
    "fetch_payloads",
    "is_json_array",
    "is_json_object",
    "parse_csv_payloads",
    "parse_json_payloads",
    "read_landed_table",
    "scan_csv",
    "scan_csv_headerless",
    "scan_csv_inferred",
    "scan_csv_typed",
    "scan_delimited",
    "scan_path",
    "scan_table",
]
