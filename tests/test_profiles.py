"""Profiles and baskets worked out by hand, on feeds made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starloom.operators import profiling
from starloom.plans import jobs, reports, staging
from starloom.plans.pipeline import RetailWarehouse
from starloom.session import new_location
from tests.feeds import feed

LINES = [
    ("1", "A", "Cup", "2", "2021-01-01 10:00:00", "1.50", "7.0", "Spain"),
    ("1", "A", "Cup", "2", "2021-01-01 10:00:00", "1.50", "7.0", "Spain"),
    ("C2", "B", None, "-1", "2021-01-03 09:00:00", "0", "", "Spain"),
    (None, "B", "", "x", "", "-2", None, "France"),
]


def test_metric_table(spark):
    found = {r.metric_name: r.metric_value for r in profiling.profile_all(feed(spark, LINES)).collect()}
    assert found == {
        "total_row_count": "4", "null_customer_count": "2", "null_description_count": "2", "non_positive_quantity_count": "1",
        "non_positive_price_count": "2", "distinct_country_count": "2", "minimum_invoice_date": "2021-01-01 10:00:00",
        "maximum_invoice_date": "2021-01-03 09:00:00", "distinct_invoice_count": "2", "distinct_product_count": "2",
        "distinct_customer_count": "1", "null_invoice_count": "1", "null_stock_code_count": "0", "null_invoice_date_count": "1",
        "null_country_count": "0", "cancellation_row_count": "1", "cancellation_invoice_count": "1", "negative_quantity_count": "1",
        "negative_quantity_with_c_invoice_count": "1", "negative_quantity_without_c_invoice_count": "0",
        "duplicate_group_count": "1", "extra_duplicate_row_count": "1",
    }
    empty = {r.metric_name: r.metric_value for r in profiling.profile_all(feed(spark, LINES).limit(0)).collect()}
    assert {v for k, v in empty.items() if k.endswith("count")} == {"0"}


def test_inferred_types(spark):
    rows = [("1", "y", "true", "2.5", "2021-01-01", "5000000000"), ("7", "n", "FALSE", "3", "2021-01-02 10:00", ""), (None, "", None, "1e2", None, "1")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    assert [r.inferred_type for r in profiling.infer_text_types(df).orderBy("position").collect()] == ["int", "string", "boolean", "double", "timestamp", "bigint"]
    assert {r.inferred_type for r in profiling.infer_text_types(df.limit(0)).collect()} == {"string"}
    signed = spark.createDataFrame([(" -2147483648 ", "2147483648", "2.0"), ("+7", "-1", "1")], "a string, b string, c string")
    assert [r.inferred_type for r in profiling.infer_text_types(signed).orderBy("position").collect()] == ["int", "bigint", "double"]


def test_profile_by_arrival_day(spark, small):
    root, raw = new_location(spark, "profiles"), jobs._raw(spark, small)
    days = jobs.profile_feed_by_arrival_day(spark, small, root).orderBy("arrival_date").collect()
    middle = days[len(days) // 2]
    until = raw.where(F.to_date("loaded_at") <= F.lit(middle.arrival_date))
    exact = profiling.profile_summary(until).first().asDict() | profiling.profile_entities(until).first().asDict()
    for name, value in middle.asDict().items():
        if name.endswith("estimate"):
            assert abs(value - exact[name.replace("estimate", "count")]) <= 0.05 * value
        elif name != "arrival_date":
            assert value == exact[name]
    assert jobs.profile_feed_by_arrival_day(spark, small, root).orderBy("arrival_date").collect() == days


def test_products_bought_together(spark):
    baskets = {"1": "ABC", "2": "AB", "3": "A", "4": "aB", "C5": "AB"}
    rows = [(i, code, "x", "1", "2021-01-01", "1", None, None) for i, codes in baskets.items() for code in codes + codes[:1]]
    found = {(r.stock_code_a, r.stock_code_b): (r.invoice_count, r.lift) for r in reports.products_bought_together(staging.stage_order_lines(feed(spark, rows))).collect()}
    sold = {i: set(c) for i, c in baskets.items() if i != "C5"}
    holding = Counter(c for codes in sold.values() for c in codes)
    pairs = Counter((a, b) for codes in sold.values() for a in codes for b in codes if a < b)
    assert found == {(a, b): (n, n * len(sold) / (holding[a] * holding[b])) for (a, b), n in pairs.items()}


def test_rollup_of_no_sales_has_a_total(spark, small):
    wh = RetailWarehouse(spark, small, raw=jobs._raw(spark, small).limit(0))
    assert [tuple(r) for r in reports.quarterly_sales_rollup(wh.dated_sales).collect()] == [("total", None, None, None, 0, None)]


def test_copies_of_a_line_meet_in_one_shuffle(spark):
    spelt = [*LINES[:2], (" 1", "A", "Cup", "2.0", "2021-01-01 10:00", "1.5", "7", "Spain"), (None, None, "", "x", "", None, "", " "), (None, "", None, "y", None, "", None, None)]
    report = reports.duplicate_line_report(feed(spark, spelt))
    assert sorted((r.raw_row_count, r.raw_variant_count) for r in report.collect()) == [(2, 2), (3, 2)]
    assert report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("hashpartitioning") == 1
