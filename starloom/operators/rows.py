"""Row selection: exact deduplication and picking one row per key.

Picking a row per key is written as an aggregate of ``min(struct(...))`` rather than a
``row_number`` window. The aggregate combines partially on the map side, so a key that holds a
large share of all rows is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps one row of each set of rows equal on ``columns`` (NULLs compare equal).

    Rows that tie are equal on every kept column, so which copy survives does not matter.
    """
    return df.dropDuplicates(list(columns))


def latest_first(ts: str | Column) -> list[Column]:
    """Ordering fields for 'latest timestamp first, NULL timestamps last' under ``min``."""
    t = _col(ts)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Microseconds from ts back to the epoch: larger for earlier times, NULL-safe via the flag.
    return [t.isNull(), F.timestamp_diff("MICROSECOND", t.cast("timestamp_ntz"), epoch)]


def ascending_nulls_last(c: str | Column) -> list[Column]:
    """Ordering fields for 'ascending, NULLs last' under ``min`` (strings in code-point order)."""
    x = _col(c)
    return [x.isNull(), x]


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """One row per key holding ``values`` from the key's first row under ``order``.

    ``order`` is a list of ascending ordering fields (see :func:`latest_first` and
    :func:`ascending_nulls_last`). With ``where``, only rows meeting it compete; a key with no
    such row gets NULL values. The result has ``keys`` then ``values``.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(v).alias(v) for v in values]
    candidate = F.struct(*fields)
    if where is not None:
        candidate = F.when(where, candidate)
    best = df.groupBy(*keys).agg(F.min(candidate).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def latest_times(df: DataFrame, columns: Sequence[str], ts: str) -> DataFrame:
    """The distinct values of ``columns`` with the latest ``ts`` of each (NULL if none has one).

    Where few values repeat over many rows, this first leaves little for :func:`pick_per_key`, which has
    to sort its rows: Spark keeps a time per group in a hash map, but not a struct with text.
    """
    return df.groupBy(*columns).agg(F.max(ts).alias(ts))


def latest_per_key(
    df: DataFrame, key: str, ts: str, value: str, tiebreak: str | None = None
) -> DataFrame:
    """Each key's value from its newest row (NULL times last); ties by ``tiebreak`` ascending.

    The newest row wins even when its value is NULL.
    """
    order = latest_first(ts) + ascending_nulls_last(tiebreak or value)
    return pick_per_key(df, [key], order, [value])


def latest_non_null(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Each key's value from its newest row that has one; NULL when no row has a value."""
    order = latest_first(ts) + ascending_nulls_last(value)
    return pick_per_key(df, [key], order, [value], where=F.col(value).isNotNull())
