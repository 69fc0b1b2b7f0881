"""Structured Streaming jobs over the arriving invoice feed.

The feed is read as a file stream (one or more Parquet files, oldest first). Each job keeps
its progress in a checkpoint folder, so a restart after a stop neither loses nor repeats
lines, and writes its results to a table that is readable at any time.
"""

from starloom.streaming.feed import read_feed_stream
from starloom.streaming.jobs import (
    stream_daily_country_sales,
    stream_late_line_alerts,
    stream_stage_order_lines,
)

__all__ = [
    "read_feed_stream",
    "stream_daily_country_sales",
    "stream_late_line_alerts",
    "stream_stage_order_lines",
]
