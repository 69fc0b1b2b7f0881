"""Column expressions used across the library. All are built-in Spark expressions (no UDFs)."""

from starloom.functions.dates import (
    calendar_columns,
    date_key,
    month_key_hash,
    month_start,
    week_start,
)
from starloom.functions.parse import (
    clean_text,
    is_missing_raw,
    parse_float_id,
    parse_money,
    parse_raw_number,
    parse_rounded_int,
    parse_timestamp,
    starts_with_c,
)

__all__ = [
    "calendar_columns",
    "clean_text",
    "date_key",
    "is_missing_raw",
    "month_key_hash",
    "month_start",
    "parse_float_id",
    "parse_money",
    "parse_raw_number",
    "parse_rounded_int",
    "parse_timestamp",
    "starts_with_c",
    "week_start",
]
