"""Small invented feeds built inside the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.feed import (
    CUSTOMER_HISTORY_SCHEMA,
    INVOICE_LINES_SCHEMA,
    SEGMENT_OVERRIDES_SCHEMA,
    SNAPSHOT_RUNS_SCHEMA,
)

T0 = datetime(2010, 1, 5, 12, 0, 0)


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw lines from 8-text-column tuples; a ninth value, when given, is ``loaded_at``."""
    full = [r if len(r) == 9 else (*r, T0) for r in rows]
    return spark.createDataFrame(full, INVOICE_LINES_SCHEMA)


def history(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CUSTOMER_HISTORY_SCHEMA)


def overrides(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SEGMENT_OVERRIDES_SCHEMA)


def runs(spark: SparkSession, times: list[datetime]) -> DataFrame:
    return spark.createDataFrame([(i + 1, t, f"run {i + 1}") for i, t in enumerate(times)], SNAPSHOT_RUNS_SCHEMA)


# An invented ten-line feed exercising cleaning, deduplication, flags and version boundaries.
GOLDEN = [
    ("1001", "A1", "RED MUG", "6", "2009-12-31 09:00:00", "2.50", "13085.0", "United Kingdom"),
    ("1001", "A1", "RED MUG", "6", "2009-12-31 09:00:00", "2.50", "13085.0", "United Kingdom"),
    ("1001", " A1 ", "RED MUG", "6", "2009-12-31 09:00:00", "2.5", "13085.0", "United Kingdom"),
    ("1001", "A10", "LAMP", "2", "2009-12-31 09:00:00", "10.00", "13085.0", "United Kingdom"),
    ("C1002", "A1", "RED MUG V2", "-1", "2010-01-01 10:00:00", "2.50", "13085.0", "United Kingdom"),
    ("1003", "A1", None, "4", "2010-01-03 00:00:00", "2.50", "13085.0", "United Kingdom"),
    ("1004", "A2", "  ", "-3", "2010-01-03 11:00:00", "0", None, "France"),
    ("1005", "A10", "LAMP", "1", "2010-01-04 08:00:00", "-5.00", None, "France"),
    ("c1006", "A10", "LAMP", "1", "2010-01-04 09:00:00", "10.00", "12001.0", "Germany"),
    ("1007", "A10", "LAMP", "n/a", "2010-01-04 10:00:00", "0.001", "12001.0", "Spain"),
]
GOLDEN_RUNS = [datetime(2010, 1, 1), datetime(2010, 1, 3), datetime(2010, 1, 5)]
GOLDEN_OVERRIDES = [(13085, "Premium", datetime(2010, 1, 2))]
