"""Slowly changing dimensions: Type 2 history (apply one run, or rebuild from states), Type 0,
Type 1 and Type 3 merges.

Type 2 history is a plain Parquet table read from one location and written to a new one;
nothing is merged in place. Columns of a history table: the key, the checked columns,
``valid_from``, ``valid_to`` (NULL while open) and ``scd_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.keys import dense_surrogate_key
from starloom.session import ensure_checkpoint_dir


class StaleSnapshotError(ValueError):
    """A change would close a version at or before the time it opened."""


def ts_literal(value: datetime) -> Column:
    """A timestamp_ntz literal, independent of the session and Python time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def version_id(key: Column, valid_from: Column) -> Column:
    """Lower-case hex MD5 of the key, a pipe and the opening time as ``yyyy-MM-dd HH:mm:ss``."""
    return F.md5(
        F.concat(key.cast("string"), F.lit("|"), F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss"))
    )


def scd2_apply(
    history: DataFrame,
    source: DataFrame,
    key: str,
    check_cols: Sequence[str],
    as_of: datetime,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    scd_id: str = "scd_id",
) -> DataFrame:
    """Merges ``source`` (one row per key) into a Type 2 ``history`` as of ``as_of``.

    * A checked column differs (NULL-safe, so a change to or from NULL counts): the open
      version gets ``valid_to = as_of`` and a new version opens at ``as_of``.
    * A new key opens one version at ``as_of``.
    * Unchanged keys, keys absent from the source and closed versions are untouched, so
      applying the same run twice changes nothing.

    Open versions are first gathered per key (normally one), so the merge is one full outer
    join of two key-partitioned sides. The result carries ``_stale_change``: true on the rows
    of a key whose needed change has ``as_of`` not after the open version's start. Use
    :func:`checked_history` to verify and drop it.
    """
    cols = [key, *check_cols, valid_from, valid_to, scd_id]
    hist = history.select(*cols)
    row_type = T.StructType([hist.schema[c] for c in cols])
    empty_rows = F.array().cast(T.ArrayType(row_type))
    at = ts_literal(as_of)

    open_rows = (
        hist.where(F.col(valid_to).isNull())
        .groupBy(key)
        .agg(F.collect_list(F.struct(*cols)).alias("_open"))
    )
    src = source.select(
        F.col(key).cast(hist.schema[key].dataType).alias(key),
        F.struct(*[F.col(c).cast(hist.schema[c].dataType).alias(c) for c in check_cols]).alias("_src"),
    )
    merged = open_rows.join(src, key, "full_outer")

    has_src = F.col("_src").isNotNull()
    opened = F.coalesce(F.col("_open"), empty_rows)

    def same(r: Column) -> Column:
        out = F.lit(True)
        for c in check_cols:
            out = out & r[c].eqNullSafe(F.col("_src")[c])
        return out

    def changed(r: Column) -> Column:
        return has_src & ~same(r)

    kept = F.transform(
        opened, lambda r: r.withField(valid_to, F.when(changed(r), at).otherwise(r[valid_to]))
    )
    fresh = F.struct(
        F.col(key).alias(key),
        *[F.col("_src")[c].alias(c) for c in check_cols],
        at.alias(valid_from),
        F.lit(None).cast("timestamp_ntz").alias(valid_to),
        version_id(F.col(key), at).alias(scd_id),
    )
    needs_new = has_src & ~F.exists(opened, same)
    rows = F.concat(kept, F.when(needs_new, F.array(fresh)).otherwise(empty_rows))
    stale = F.exists(opened, lambda r: changed(r) & (r[valid_from] >= at))

    current = merged.select(F.inline(rows), stale.alias("_stale_change"))
    closed = hist.where(F.col(valid_to).isNotNull()).withColumn("_stale_change", F.lit(False))
    return closed.unionByName(current)


def checked_history(merged: DataFrame) -> DataFrame:
    """Materialises a :func:`scd2_apply` result once and fails if any change is stale.

    The result is checkpointed to the cluster's checkpoint folder, so the check and the later
    write read the same rows without recomputing the merge.
    """
    ensure_checkpoint_dir(merged.sparkSession)
    frozen = merged.checkpoint(eager=True)
    stale = frozen.where(F.col("_stale_change")).limit(1).count()
    if stale:
        raise StaleSnapshotError(
            "snapshot time is not after the start of an open version that would change"
        )
    return frozen.drop("_stale_change")


def history_from_states(
    states: DataFrame,
    key: str,
    check_cols: Sequence[str],
    at: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    scd_id: str = "scd_id",
) -> DataFrame:
    """Type 2 history from each key's state at a sequence of snapshot times.

    ``states`` holds one row per key and snapshot time ``at`` at which the key is present,
    from its first snapshot on (rows where nothing changed may be left out). Consecutive equal
    states (NULL-safe) fold into one version; a version opens at the first time of its run and
    closes when the next version opens. This equals applying :func:`scd2_apply` at every
    snapshot time in order, starting from an empty history, in one pass of two windows over
    each key's few rows.
    """
    order = Window.partitionBy(key).orderBy(at)
    state = F.struct(*[F.col(c) for c in check_cols])
    marked = states.withColumn("_same", F.coalesce(state.eqNullSafe(F.lag(state).over(order)), F.lit(False)))
    starts = marked.where(~F.col("_same"))
    return starts.select(
        F.col(key),
        *[F.col(c) for c in check_cols],
        F.col(at).alias(valid_from),
        F.lead(at).over(order).alias(valid_to),
        version_id(F.col(key), F.col(at)).alias(scd_id),
    )


def changed_spans(before: DataFrame, after: DataFrame, key: str, version: str) -> DataFrame:
    """The spans of time in which a key has another ``version`` in one history than in the other.

    Both histories have ``key``, ``valid_from``, ``valid_to`` (NULL while open) and ``version``, without
    overlaps. Gives ``key``, ``valid_from``, ``valid_to``, ``old_version`` and ``new_version``, each of
    these NULL where no version is in force. Keys whose rows are the same in both are set aside first.
    """
    cols = [key, "valid_from", "valid_to", version]
    old, new = before.select(*cols), after.select(*cols)
    keys = old.exceptAll(new).unionByName(new.exceptAll(old)).select(key).distinct()
    old, new = (h.join(keys, key, "left_semi") for h in (old, new))
    ends = F.explode(F.array("valid_from", "valid_to"))
    points = old.unionByName(new).select(key, ends.alias("_start")).where("_start is not null").distinct()
    spans = points.withColumn("_end", F.lead("_start").over(Window.partitionBy(key).orderBy("_start")))
    for rows, name in ((old, "old_version"), (new, "new_version")):
        r = rows.select(F.col(key).alias("_key"), "valid_from", "valid_to", F.col(version).alias(name))
        covers = (F.col("valid_from") <= F.col("_start")) & (F.col("valid_to").isNull() | (F.col("_start") < F.col("valid_to")))
        spans = spans.join(r, (F.col(key) == F.col("_key")) & covers, "left").drop("_key", "valid_from", "valid_to")
    changed = spans.where(~F.col("old_version").eqNullSafe(F.col("new_version")))
    return changed.select(key, F.col("_start").alias("valid_from"), F.col("_end").alias("valid_to"), "old_version", "new_version")


def number_versions(history: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Adds ``version_number``: each key's versions numbered from 1 in ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return history.withColumn("version_number", F.row_number().over(w))


def scd2_validity(
    history: DataFrame,
    key: str,
    order: Sequence[str],
    floor: datetime,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Moves each key's first version (by ``order``) back to ``floor`` so older facts match it,
    and adds ``is_current`` (``valid_to`` is NULL)."""
    numbered = number_versions(history, key, order)
    return numbered.withColumn(
        valid_from,
        F.when(F.col("version_number") == 1, ts_literal(floor)).otherwise(F.col(valid_from)),
    ).withColumn("is_current", F.col(valid_to).isNull()).drop("version_number")


def _present(df: DataFrame, key: str, cols: Sequence[str], tag: str) -> DataFrame:
    return df.select(
        F.col(key), *[F.col(c).alias(f"{tag}{c}") for c in cols], F.lit(True).alias(f"{tag}present")
    )


def scd0_apply(dim: DataFrame, source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Type 0: stored values never change; keys only in ``source`` are added with ``is_new``."""
    j = _present(dim, key, cols, "_d_").join(_present(source, key, cols, "_s_"), key, "full_outer")
    is_old = F.coalesce(F.col("_d_present"), F.lit(False))
    return j.select(
        F.col(key),
        *[F.when(is_old, F.col(f"_d_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in cols],
        (~is_old).alias("is_new"),
    )


def scd1_apply(
    dim: DataFrame, source: DataFrame, key: str, sk: str, cols: Sequence[str]
) -> DataFrame:
    """Type 1: source values overwrite stored ones (even when equal or NULL); no history.

    Stored keys keep their surrogate key; new keys get ``max + 1`` onward in ascending key
    order. The choice uses a presence marker, not ``coalesce``, so a change to NULL is kept.
    """
    d = dim.select(F.col(key), F.col(sk), *[F.col(c).alias(f"_d_{c}") for c in cols])
    j = d.join(_present(source, key, cols, "_s_"), key, "full_outer")
    in_src = F.coalesce(F.col("_s_present"), F.lit(False))
    merged = j.select(
        F.col(key),
        F.col(sk),
        *[F.when(in_src, F.col(f"_s_{c}")).otherwise(F.col(f"_d_{c}")).alias(c) for c in cols],
    )
    top = dim.agg(F.coalesce(F.max(sk), F.lit(0)).alias("m")).first()["m"]
    new = dense_surrogate_key(
        merged.where(F.col(sk).isNull()).drop(sk), [F.col(key).asc_nulls_last()], "_rank"
    ).select(F.col(key), (F.col("_rank") + F.lit(top)).alias(sk), *cols)
    return merged.where(F.col(sk).isNotNull()).unionByName(new)


def scd3_apply(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    col: str,
    current: str = "current_value",
    previous: str = "previous_value",
) -> DataFrame:
    """Type 3: on a change (NULL-safe) the current value moves into ``previous``.

    ``dim`` has ``key``, ``current`` and ``previous``; ``source`` has ``key`` and ``col``.
    Unchanged and absent keys keep both values; new keys get no previous value.
    """
    d = dim.select(F.col(key), F.col(current).alias("_cur"), F.col(previous).alias("_prev"), F.lit(True).alias("_d"))
    s = source.select(F.col(key), F.col(col).alias("_new"), F.lit(True).alias("_s"))
    j = d.join(s, key, "full_outer")
    in_dim = F.coalesce(F.col("_d"), F.lit(False))
    in_src = F.coalesce(F.col("_s"), F.lit(False))
    moved = in_dim & in_src & ~F.col("_cur").eqNullSafe(F.col("_new"))
    return j.select(
        F.col(key),
        F.when(in_dim & ~moved, F.col("_cur")).otherwise(F.col("_new")).alias(current),
        F.when(moved, F.col("_cur")).when(in_dim, F.col("_prev")).alias(previous),
    )
