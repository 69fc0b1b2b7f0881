"""Readers and writers: the raw feed, the given tables, CSV files and stored warehouse tables."""

from starloom.sources.feed import (
    RAW_TEXT_COLUMNS,
    publish_table,
    publish_view,
    read_csv_inferred,
    read_csv_text,
    read_invoice_lines,
    read_table,
)
from starloom.sources.store import BuildStore

__all__ = [
    "BuildStore",
    "RAW_TEXT_COLUMNS",
    "publish_table",
    "publish_view",
    "read_csv_inferred",
    "read_csv_text",
    "read_invoice_lines",
    "read_table",
]
