"""Distinct counts merged from bitmaps against counts over the rows themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.bitmaps import key_bitmaps, merged_counts
from starloom.plans import reports
from starloom.plans.pipeline import RetailWarehouse


def test_bitmaps_merge_over_blocks_and_groups(spark):
    rows = [("a", 1, k) for k in (1, 1, 32768, 32769, 5_000_000_000, None, -1)] + [("a", 2, k) for k in (1, 7)] + [("b", 1, 7)]
    bitmaps = key_bitmaps(spark.createDataFrame(rows, "name string, part int, k bigint"), ["name", "part"], "k")
    assert {tuple(r) for r in merged_counts(bitmaps, ["name", "part"], "n").collect()} == {("a", 1, 4), ("a", 2, 2), ("b", 1, 1)}
    assert {tuple(r) for r in merged_counts(bitmaps, ["name"], "n").collect()} == {("a", 5), ("b", 1)}
    assert merged_counts(bitmaps.limit(0), ["name"], "n").count() == 0


def test_reach_of_periods_equals_distinct_counts(spark, small):
    wh = RetailWarehouse(spark, small)
    months = wh.store.write("monthly_reach", reports.monthly_reach(wh.dated_sales))
    found = {tuple(r) for r in reports.reach_by_period(months).collect()}
    mart = wh.mart.select("month_start_date", "country", "distinct_product_count", "known_customer_count").collect()
    assert {r[1:] for r in found if r[0] == "month"} == {tuple(r) for r in mart}
    known = F.when(F.col("customer_sk") > 0, F.col("customer_sk"))
    for period in ("quarter", "year"):
        exact = wh.dated_sales.groupBy(F.trunc("full_date", period), "country").agg(F.count_distinct("product_sk"), F.count_distinct(known))
        assert {r[1:] for r in found if r[0] == period} == {tuple(r) for r in exact.collect()}
