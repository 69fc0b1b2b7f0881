"""Exact distinct counts that merge: bitmaps over dense integer keys.

A distinct count of a month says nothing about the quarter, but bitmaps of the months can be merged.
Each holds a block of 32,768 keys in 4 KB, so a key space of any size is cut into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_bitmaps(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """The distinct positive values of ``key`` in each group, as one row (``block``, ``bits``) per block
    of keys. Other values are left out."""
    # Repeats go first, in a hash aggregation, since building bitmaps sorts its input.
    keys = df.where(F.col(key) > 0).select(*by, F.col(key).cast("bigint").alias("_key")).distinct()
    return keys.groupBy(*by, F.bitmap_bucket_number("_key").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_key")).alias("bits")
    )


def merged_counts(bitmaps: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Distinct keys (``name``) per group of ``by``, over all bitmaps of :func:`key_bitmaps` in it."""
    merged = bitmaps.groupBy(*by, "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    return merged.groupBy(*by).agg(F.sum(F.bitmap_count("bits")).alias(name))
