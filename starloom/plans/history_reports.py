"""Reports and merges over the stored customer history and the product dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_surrogate_key
from starloom.operators.scd import scd0_apply, scd1_apply, scd3_apply, ts_literal


def history_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """The stored history as it stood at ``as_of``: versions opened later are gone and versions
    closed later are open again."""
    then = ts_literal(as_of)
    still_open = F.col("valid_to") > then
    return history.where(F.col("valid_from") <= then).withColumn(
        "valid_to", F.when(~F.coalesce(still_open, F.lit(False)), F.col("valid_to"))
    )


def customer_country_changes(history: DataFrame) -> DataFrame:
    """Every change of country or segment between consecutive versions of a customer."""
    w = Window.partitionBy("customer_id").orderBy("valid_from", "scd_id")
    prev = history.select(
        "customer_id",
        "valid_from",
        "country",
        "customer_segment",
        F.lag("country").over(w).alias("old_country"),
        F.lag("customer_segment").over(w).alias("old_segment"),
        F.row_number().over(w).alias("_n"),
    )
    changed = (F.col("_n") > 1) & ~(
        F.col("old_country").eqNullSafe(F.col("country")) & F.col("old_segment").eqNullSafe(F.col("customer_segment"))
    )
    return prev.where(changed).select(
        "customer_id",
        F.col("valid_from").alias("changed_at"),
        "old_country",
        F.col("country").alias("new_country"),
        "old_segment",
        F.col("customer_segment").alias("new_segment"),
    )


def earliest_versions(history: DataFrame) -> DataFrame:
    """Each customer's earliest version (least valid_from, ties by scd_id)."""
    first = history.groupBy("customer_id").agg(
        F.min(F.struct("valid_from", "scd_id", "country", "customer_segment")).alias("_v")
    )
    return first.select("customer_id", "_v.country", "_v.customer_segment")


def open_versions(history: DataFrame) -> DataFrame:
    """Each customer's open version (latest valid_from if several; ties by scd_id)."""
    opened = history.where(F.col("valid_to").isNull()).groupBy("customer_id").agg(
        F.max(F.struct("valid_from", "scd_id", "country", "customer_segment")).alias("_v")
    )
    return opened.select("customer_id", "_v.valid_from", "_v.country", "_v.customer_segment")


def scd0_customer_country(history: DataFrame, source: DataFrame) -> DataFrame:
    """Type 0 country: first recorded country kept for ever; new customers added."""
    return scd0_apply(earliest_versions(history), source, "customer_id", ["country"])


def scd1_customer_country(history: DataFrame, source: DataFrame) -> DataFrame:
    """Type 1 country and segment keyed by the customer's rank among stored customers."""
    stored = open_versions(history).select("customer_id", "country", "customer_segment")
    keyed = dense_surrogate_key(stored, [F.col("customer_id").asc_nulls_last()], "customer_key")
    merged = scd1_apply(keyed, source, "customer_id", "customer_key", ["country", "customer_segment"])
    return merged.select("customer_id", "customer_key", "country", "customer_segment")


def current_and_previous_segment(history: DataFrame) -> DataFrame:
    """Per customer: the open version's segment and the segment of the latest earlier version
    with a different segment (NULL if none)."""
    opened = open_versions(history).select(
        "customer_id", F.col("valid_from").alias("_cf"), F.col("customer_segment").alias("current_segment")
    )
    # Customers whose versions are all closed have no current segment.
    cur = history.select("customer_id").distinct().join(opened, "customer_id", "left")
    h = history.select("customer_id", "valid_from", "scd_id", "customer_segment").join(cur, "customer_id")
    earlier_diff = h.where(
        (F.col("valid_from") < F.col("_cf")) & ~F.col("customer_segment").eqNullSafe(F.col("current_segment"))
    )
    prev = earlier_diff.groupBy("customer_id").agg(
        F.max(F.struct("valid_from", "scd_id", "customer_segment")).alias("_p")
    ).select("customer_id", F.col("_p.customer_segment").alias("previous_segment"))
    return cur.join(prev, "customer_id", "left").select("customer_id", "current_segment", "previous_segment")


def scd3_customer_segment(history: DataFrame, source: DataFrame) -> DataFrame:
    """Type 3 segment: current and previous segment in two columns."""
    existing = current_and_previous_segment(history)
    return scd3_apply(
        existing, source, "customer_id", "customer_segment", "current_segment", "previous_segment"
    )


def upsert_product_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merges incoming products into a product dimension keeping every stored key.

    Stored codes keep ``product_sk`` and take the incoming name when present; new codes get
    keys after the largest stored key in code-point order.
    """
    merged = scd1_apply(
        existing.select("stock_code", "product_sk", "product_name"),
        incoming.select("stock_code", "product_name"),
        "stock_code",
        "product_sk",
        ["product_name"],
    )
    old = existing.select("stock_code", F.lit(False).alias("is_new"))
    return merged.join(old, "stock_code", "left").select(
        "product_sk", "stock_code", "product_name", F.coalesce(F.col("is_new"), F.lit(True)).alias("is_new")
    )
