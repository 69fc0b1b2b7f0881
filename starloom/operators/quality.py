"""Data-quality checks. Each check returns its offending rows, so an empty result passes;
``count_*`` variants return the number of offenders for the check report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with ``occurrences``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the number of NULLs of each column, named after the column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with an equal ``field``."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL values of ``col`` with no equal ``field`` in the parent, with ``row_count``.

    Rows are counted per key before the join, so a key that holds a large share of the child
    reaches it as one row."""
    counts = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    return check_relationship(counts, col, parent, field)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values``, with ``row_count``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def reconcile_totals(
    fact: DataFrame, fact_col: str, mart: DataFrame, mart_col: str, tolerance: str = "0.01"
) -> DataFrame:
    """``fact_net_total``, ``mart_net_total`` and ``difference`` when they are more than
    ``tolerance`` apart (exactly the tolerance passes); no row otherwise.

    Both sides are stacked and summed in one aggregation, in exact decimals; an empty or
    all-NULL side totals 0.
    """
    money = "decimal(38,2)"
    both = fact.select(F.col(fact_col).cast(money).alias("_v"), F.lit(True).alias("_f")).unionByName(
        mart.select(F.col(mart_col).cast(money).alias("_v"), F.lit(False).alias("_f"))
    )

    def total(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("_v"))), F.lit(0)).cast(money)

    totals = both.agg(total(F.col("_f")).alias("fact_net_total"), total(~F.col("_f")).alias("mart_net_total"))
    out = totals.withColumn(
        "difference", (F.col("fact_net_total") - F.col("mart_net_total")).cast(money)
    )
    return out.where(F.abs(F.col("difference")) > F.lit(tolerance).cast(money))


@dataclass(frozen=True)
class Check:
    """One declared check of a stored table."""

    table: str
    column: str
    kind: str  # unique, not_null, relationships, accepted_values or reconciliation
    parent: str | None = None
    parent_column: str | None = None
    values: tuple = ()


def _count(df: DataFrame, check: Check, counted: Column) -> DataFrame:
    return df.agg(counted.cast("bigint").alias("failing_count")).select(
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        "failing_count",
    )


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check], reconcile: Check | None = None,
               reconcile_with: tuple[str, str] | None = None) -> DataFrame:
    """Runs every check and reports one row each: table, column, check, failing count, status.

    Not-null checks of one table share a single aggregation. Every check is reported even
    when an earlier one fails.
    """
    parts: list[DataFrame] = []
    not_null: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            not_null.setdefault(c.table, []).append(c.column)
    for table, cols in not_null.items():
        counts = null_counts(tables[table], cols)
        stacked = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failing_count"))
                        for c in cols
                    ]
                )
            )
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"), "failing_count"
            )
        )
    for c in checks:
        df = tables.get(c.table)
        if c.kind == "unique":
            parts.append(_count(check_unique(df, c.column), c, F.count(F.lit(1))))
        elif c.kind == "relationships":
            orphans = orphan_keys(df, c.column, tables[c.parent], c.parent_column)
            parts.append(_count(orphans, c, F.coalesce(F.sum("row_count"), F.lit(0))))
        elif c.kind == "accepted_values":
            bad = check_accepted_values(df, c.column, c.values)
            parts.append(_count(bad, c, F.coalesce(F.sum("row_count"), F.lit(0))))
    if reconcile is not None and reconcile_with is not None:
        fact_table, fact_col = reconcile_with
        off = reconcile_totals(tables[fact_table], fact_col, tables[reconcile.table], reconcile.column)
        parts.append(_count(off, reconcile, F.count(F.lit(1))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "status", F.when(F.col("failing_count") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def history_problems(history: DataFrame, key: str = "customer_id") -> DataFrame:
    """Integrity problems of a Type 2 history, one row per key and problem, with the key's
    ``version_count``: several open versions, overlapping intervals, empty intervals and
    version ids shared between rows.

    Overlaps are found in one ordered pass per key: a version overlaps an earlier one when it
    starts before the latest end seen so far (open ends counting as infinite).
    """
    from pyspark.sql import Window

    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    per_key = Window.partitionBy(key)
    ordered = per_key.orderBy("valid_from", "scd_id").rowsBetween(Window.unboundedPreceding, -1)
    h = history.select(key, "valid_from", "valid_to", "scd_id")
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    flagged = h.select(
        key,
        F.count(F.lit(1)).over(per_key).alias("version_count"),
        (F.count_if(F.col("valid_to").isNull()).over(per_key) > 1).alias("several_open"),
        F.coalesce(
            nonempty & (F.max(F.when(nonempty, F.coalesce("valid_to", far))).over(ordered) > F.col("valid_from")),
            F.lit(False),
        ).alias("overlap"),
        (~nonempty).alias("empty_interval"),
        (F.count(F.lit(1)).over(Window.partitionBy("scd_id")) > 1).alias("repeated_scd_id"),
    )
    problems = ["several_open", "overlap", "empty_interval", "repeated_scd_id"]
    per = flagged.groupBy(key).agg(
        F.max("version_count").alias("version_count"), *[F.max(p).alias(p) for p in problems]
    )
    stacked = per.select(
        key,
        "version_count",
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(p), F.lit(p)) for p in problems]), lambda x: x.isNotNull()
            )
        ).alias("problem"),
    )
    return stacked.select(key, "problem", F.col("version_count").cast("bigint"))
