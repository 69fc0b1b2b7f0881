"""Dimension lookups, including the point-in-time (Type 2) lookup.

The point-in-time lookup matches each fact to the version of its key that was valid at the
fact's time. Facts whose key or time is NULL can never match; they are set aside before the
join and given the unknown key directly, so a large share of guest lines never piles up in the
single shuffle partition that NULL keys would hash to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An end far beyond any data, standing in for an open interval inside join conditions only.
_OPEN_END = "9999-12-31 00:00:00"


def lookup_key(fact: DataFrame, dim: DataFrame, natural_key: str, sk: str) -> DataFrame:
    """Left equi-join on ``natural_key`` adding ``sk``; no match (or a NULL key) leaves it NULL."""
    return fact.join(dim.select(natural_key, sk), natural_key, "left")


def lookup_date_key(fact: DataFrame, dates: DataFrame, ts: str, sk: str = "date_sk") -> DataFrame:
    """Left join on the date of ``ts`` adding ``sk``; a NULL time leaves it NULL.

    ``dates`` is a calendar, one row per day of a bounded span, so it is broadcast.
    """
    cal = dates.select(F.col("full_date").alias("_day"), F.col(sk))
    joined = fact.join(F.broadcast(cal), F.col(ts).cast("date") == F.col("_day"), "left")
    return joined.drop("_day")


def resolve_overlapping_versions(
    versions: DataFrame,
    key: str,
    sk: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Turns possibly overlapping versions into non-overlapping validity segments.

    Where several versions of a key cover the same instant, the one with the latest
    ``valid_from`` (then the highest ``sk``) wins. Output columns: ``key``, ``valid_from``,
    ``valid_to`` (NULL = open) and ``sk``. Keys whose versions do not overlap, the normal case,
    pass through unchanged after one window pass; only keys with overlaps are split into
    elementary segments between their interval ends.
    """
    far = F.lit(_OPEN_END).cast("timestamp_ntz")
    v = versions.select(
        F.col(key).alias("_k"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        F.col(sk).alias("_sk"),
    ).where(
        F.col("_k").isNotNull()
        & F.col("_vf").isNotNull()
        & (F.col("_vt").isNull() | (F.col("_vt") > F.col("_vf")))
    )
    by_start = Window.partitionBy("_k").orderBy("_vf", "_sk")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    flagged = v.withColumn(
        "_overlaps", F.coalesce(F.max(F.coalesce("_vt", far)).over(earlier) > F.col("_vf"), F.lit(False))
    ).withColumn("_messy", F.max("_overlaps").over(Window.partitionBy("_k")))

    clean = flagged.where(~F.col("_messy")).select("_k", "_vf", "_vt", "_sk")

    messy = flagged.where(F.col("_messy")).select("_k", "_vf", "_vt", "_sk")
    bounds = (
        messy.select("_k", F.explode(F.array("_vf", "_vt")).alias("_b"))
        .where(F.col("_b").isNotNull())
        .distinct()
    )
    seg = bounds.select(
        "_k",
        F.col("_b").alias("_ss"),
        F.lead("_b").over(Window.partitionBy("_k").orderBy("_b")).alias("_se"),
    )
    cover = seg.join(
        messy.withColumnRenamed("_k", "_k2"),
        (F.col("_k") == F.col("_k2"))
        & (F.col("_vf") <= F.col("_ss"))
        & (F.col("_vt").isNull() | (F.col("_vt") > F.col("_ss"))),
    )
    winners = cover.groupBy("_k", "_ss", "_se").agg(F.max(F.struct("_vf", "_sk")).alias("_w"))
    segments = winners.select(
        "_k", F.col("_ss").alias("_vf"), F.col("_se").alias("_vt"), F.col("_w._sk").alias("_sk")
    )
    out = clean.unionByName(segments)
    return out.select(
        F.col("_k").alias(key),
        F.col("_vf").alias(valid_from),
        F.col("_vt").alias(valid_to),
        F.col("_sk").alias(sk),
    )


def point_in_time_join(
    fact: DataFrame,
    segments: DataFrame,
    key: str,
    ts: str,
    sk: str,
    unknown: int = -1,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    broadcast: bool = False,
) -> DataFrame:
    """Adds ``sk`` from the segment with the same key and ``valid_from <= ts < valid_to``.

    ``segments`` must not overlap per key (see :func:`resolve_overlapping_versions`), so each
    fact matches at most one. A NULL key, a NULL time or no match gives ``unknown``. The join
    is an equi-join on the key with the interval as a residual condition, so Spark plans a hash
    or sort-merge join, never a nested loop. With ``broadcast`` the segments go to the facts; these stay
    where they are, so that none have to be set aside.
    """
    seg = segments.select(
        F.col(key).alias("_pk"),
        F.col(valid_from).alias("_pf"),
        F.col(valid_to).alias("_pt"),
        F.col(sk).alias("_psk"),
    )
    cond = (
        (F.col(key) == F.col("_pk"))
        & (F.col("_pf") <= F.col(ts))
        & (F.col("_pt").isNull() | (F.col(ts) < F.col("_pt")))
    )

    def matched(rows: DataFrame, versions: DataFrame) -> DataFrame:
        found = rows.join(versions, cond, "left")
        return found.withColumn(sk, F.coalesce(F.col("_psk"), F.lit(unknown)).cast("bigint")).drop("_pk", "_pf", "_pt", "_psk")

    if broadcast:
        return matched(fact, F.broadcast(seg))
    never = F.col(key).isNull() | F.col(ts).isNull()
    return matched(fact.where(~never), seg).unionByName(fact.where(never).withColumn(sk, F.lit(unknown).cast("bigint")))


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-joins the fact to each ``(dimension, surrogate key)`` pair to fetch attributes."""
    out = fact
    for dim, sk in dims:
        out = out.join(dim, sk, "inner")
    return out
