"""Calendar generation: bounds of a timestamp column, a gap-free day spine and its attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_columns


def date_bounds(df: DataFrame, ts: str) -> DataFrame:
    """One row: ``minimum_date`` and ``maximum_date`` of the non-NULL values of ``ts``."""
    return df.agg(
        F.min(F.col(ts)).cast("date").alias("minimum_date"),
        F.max(F.col(ts)).cast("date").alias("maximum_date"),
    )


def date_spine(spark: SparkSession, lo: date | None, hi: date | None) -> DataFrame:
    """One row (``full_date``) per day from ``lo`` to ``hi``, both included; none if unbounded.

    Generated with ``spark.range`` so the days are spread over tasks rather than exploded from
    one row.
    """
    if lo is None or hi is None or hi < lo:
        return spark.range(0).select(F.lit(None).cast("date").alias("full_date")).limit(0)
    days = (hi - lo).days + 1
    start = F.lit(lo.isoformat()).cast("date")
    return spark.range(days).select(F.date_add(start, F.col("id").cast("int")).alias("full_date"))


def calendar_table(spark: SparkSession, lo: date | None, hi: date | None) -> DataFrame:
    """The date dimension over ``[lo, hi]``: key, date and calendar attributes, in date order."""
    return date_spine(spark, lo, hi).select(*calendar_columns("full_date"))


def calendar_over(df: DataFrame, ts: str) -> DataFrame:
    """The date dimension spanning the least to greatest date of ``ts`` in ``df``.

    Only the one-row bounds reach the driver; the days themselves are generated on executors.
    """
    bounds = date_bounds(df, ts).first()
    return calendar_table(df.sparkSession, bounds["minimum_date"], bounds["maximum_date"])
