"""Surrogate keys and size-checked broadcasts.

``dense_surrogate_key`` numbers rows 1..N in a global order without ever sending all rows to
one task. Rows are range-partitioned on the full sort key (so a hot leading value is split by
the later columns), sorted within each partition, and tagged with their partition and position
by ``monotonically_increasing_id``. The result is stored under the shared folder, so that sampled
range boundaries cannot change between the count, which reads one column, and the numbering.
A tiny table of per-partition counts, at most one row per partition, is turned into running
offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_location

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: gap-free bigint keys 1..N following ``order_by`` (sort-order Columns).

    Keys do not depend on how the input is partitioned. ``order_by`` should make rows unique;
    rows that tie completely get consecutive keys in an unspecified order.
    """
    spark = df.sparkSession
    columns = df.columns
    ordered = (
        df.repartitionByRange(*([num_partitions] if num_partitions else []), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slot", F.monotonically_increasing_id())
    )
    path = new_location(spark, "numbered_rows")
    ordered.write.parquet(path)
    ranged = spark.read.schema(ordered.schema).parquet(path)
    part = F.shiftright(F.col("_slot"), _POSITION_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_slot").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.col("_offset") + position + F.lit(1)).cast("bigint").alias(name), *columns
    )


def in_order(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """``df`` dealt and sorted so that its files, once stored, follow one another in that order."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def number_stored_rows(stored: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: 1..N in the order of the files of a Parquet table and of the rows in them, for a table
    stored :func:`in_order`. ``stored`` has to be the table as read. Nothing is shuffled but one count per file."""
    file, columns = F.col("_metadata.file_name"), stored.columns
    counts = stored.groupBy(file.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(F.length("_part"), "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    placed = stored.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    numbered = placed.join(F.broadcast(offsets), F.col("_file") == F.col("_part"))
    return numbered.select((F.col("_offset") + F.col("_row") + 1).cast("bigint").alias(name), *columns)


def keep_stored_keys(rows: DataFrame, stored: DataFrame, match: str, sk: str) -> DataFrame:
    """``rows`` with the surrogate keys that ``stored`` has for them.

    Rows are matched by ``match``, equal values one by one in the order of their keys. The others get
    unused keys, from one above the greatest stored, in the order of the ``sk`` they come with.
    """
    def counted(df: DataFrame) -> DataFrame:
        return df.withColumn("_nth", F.row_number().over(Window.partitionBy(match).orderBy(sk)))

    kept = counted(stored.select(match, sk)).select(F.col(match).alias("_match"), F.col("_nth").alias("_at"), F.col(sk).alias("_kept"))
    same = F.col(match).eqNullSafe(F.col("_match")) & (F.col("_nth") == F.col("_at"))
    found = counted(rows).join(kept, same, "left").drop("_nth", "_match", "_at")
    top = stored.agg(F.max(sk)).first()[0] or 0
    new = dense_surrogate_key(found.where("_kept is null"), [F.col(sk)], "_rank").withColumn("_kept", F.col("_rank") + F.lit(top))
    both = found.where("_kept is not null").unionByName(new.drop("_rank"))
    return both.withColumn(sk, F.col("_kept").cast("bigint")).select(*rows.columns)


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (a count; call it on stored inputs)."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast only after counting it and finding at most ``max_rows`` rows.

    Above the bound the DataFrame is returned unmarked, and Spark plans a shuffle join (with
    adaptive skew handling) instead. Call it on stored or cheap inputs: it runs a count.
    """
    if fits_broadcast(df, max_rows):
        return F.broadcast(df)
    return df
