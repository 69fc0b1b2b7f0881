"""A ten-line feed whose staged lines, dimensions, fact and mart were worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans.pipeline import RetailWarehouse
from starloom.plans.snapshots import replay_history
from starloom.plans.staging import stage_order_lines
from starloom.sources.store import BuildStore
from tests.feeds import GOLDEN, GOLDEN_OVERRIDES, GOLDEN_RUNS, feed, overrides


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    raw = feed(spark, GOLDEN)
    hist = replay_history(raw, overrides(spark, GOLDEN_OVERRIDES), GOLDEN_RUNS)
    store = BuildStore(spark, str(tmp_path_factory.mktemp("golden")))
    return RetailWarehouse(spark, "unused", store=store, history=hist, raw=raw)


def test_staging_removes_only_duplicates(spark):
    staged = stage_order_lines(feed(spark, GOLDEN))
    assert staged.count() == 8
    row = staged.where(F.col("invoice_no") == "1007").first()
    assert row["quantity"] is None and row["unit_price"] == Decimal("0.00")
    assert row["line_amount"] is None and row["is_non_positive_price"]


def test_dimensions(built):
    products = [tuple(r) for r in built.dim_product.orderBy("product_sk").collect()]
    assert products == [(1, "A1", "RED MUG V2"), (2, "A10", "LAMP"), (3, "A2", "Unknown Product")]
    days = built.dim_date.orderBy("full_date").collect()
    assert [r["date_sk"] for r in days] == [20091231, 20100101, 20100102, 20100103, 20100104]
    assert [r["week_number"] for r in days] == [53, 53, 53, 53, 1]
    assert [r["is_weekend"] for r in days] == [False, False, True, True, False]
    customers = [
        (r["customer_sk"], r["customer_id"], r["country"], r["customer_segment"], r["valid_from"], r["valid_to"])
        for r in built.dim_customer.orderBy("customer_sk").collect()
    ]
    floor = datetime(1900, 1, 1)
    assert customers == [
        (-1, None, "Unknown", "Unknown", floor, None),
        (1, 12001, "Spain", "Standard", floor, None),
        (2, 13085, "United Kingdom", "Standard", floor, datetime(2010, 1, 3)),
        (3, 13085, "United Kingdom", "Premium", datetime(2010, 1, 3), None),
    ]


def test_fact(built):
    got = [
        (r["order_line_sk"], r["customer_sk"], r["product_sk"], r["date_sk"], r["line_amount"])
        for r in built.fact_orders.orderBy("order_line_sk").collect()
    ]
    d = Decimal
    assert got == [
        (1, 2, 1, 20091231, d("15.00")),
        (2, 2, 2, 20091231, d("20.00")),
        (3, 2, 1, 20100101, d("-2.50")),
        (4, 3, 1, 20100103, d("10.00")),
        (5, -1, 3, 20100103, d("0.00")),
        (6, -1, 2, 20100104, d("-5.00")),
        (7, 1, 2, 20100104, d("10.00")),
        (8, 1, 2, 20100104, None),
    ]


def test_mart(built):
    cols = [
        "month_start_date", "country", "order_line_count", "invoice_count", "distinct_product_count",
        "known_customer_count", "cancellation_invoice_count", "sold_quantity", "returned_or_adjusted_quantity",
        "gross_sales_amount", "return_adjustment_amount", "net_sales_amount",
    ]
    got = {(r[0], r[1]): tuple(r[2:]) for r in built.mart.select(*cols).collect()}
    d = Decimal
    assert got == {
        (date(2009, 12, 1), "United Kingdom"): (2, 1, 2, 1, 0, 8, 0, d("35.00"), d("0.00"), d("35.00")),
        (date(2010, 1, 1), "United Kingdom"): (2, 2, 1, 2, 1, 4, 1, d("10.00"), d("-2.50"), d("7.50")),
        (date(2010, 1, 1), "Spain"): (2, 2, 1, 1, 1, 1, 0, d("0.00"), d("10.00"), d("10.00")),
        (date(2010, 1, 1), "Unknown"): (2, 2, 2, 0, 0, 1, 3, d("0.00"), d("-5.00"), d("-5.00")),
    }


def test_checks_pass_on_golden_build(built):
    failing = {(r["table_name"], r["column_name"], r["check_name"]) for r in built.checks().collect() if r["status"] == "fail"}
    # Row 10 has no parseable quantity but does have a date, so every declared check passes.
    assert failing == set()
