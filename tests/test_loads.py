"""Whole loads and incremental work: reported row counts, the partitioned fact round trip,
month refresh against a full rebuild, stable product keys, and the raw-line quarantine."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from starloom.functions.parse import parse_timestamp
from starloom.operators.scd import ts_literal
from starloom.plans import jobs, staging, warehouse
from starloom.plans.history_reports import upsert_product_keys
from starloom.plans.pipeline import RetailWarehouse, build_warehouse, run_models
from starloom.sources.feed import read_table
from tests.conftest import rows_of_spark


def test_run_models_counts_match_tables(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in run_models(spark, small).collect()}
    assert counts["fact_orders"] == jobs.stage_order_lines(spark, small).count()
    assert counts["dim_product"] == jobs.stage_products(spark, small).count()
    assert counts["dim_customer"] == read_table(spark, small, "customer_history").count() + 1
    assert counts["mart_monthly_sales"] == jobs.mart_monthly_sales(spark, small).count()


def test_build_warehouse_is_repeatable(spark, small):
    first = sorted(tuple(r) for r in build_warehouse(spark, small).collect())
    second = sorted(tuple(r) for r in build_warehouse(spark, small).collect())
    assert first == second
    assert {t for t, _ in first} == {
        "customer_snapshot", "dim_product", "dim_date", "dim_customer", "fact_orders", "mart_monthly_sales", "check_results"
    }


def test_fact_by_month_round_trip(spark, small):
    summary = jobs.publish_fact_by_month(spark, small)
    fact = jobs.fact_order_lines(spark, small)
    assert summary.agg(F.sum("row_count")).first()[0] == fact.count()
    assert summary.where(F.col("month_start_date").isNull()).count() == (
        1 if fact.where(F.col("invoice_timestamp").isNull()).count() else 0
    )


def test_refreshed_months_equal_full_rebuild(spark, small):
    since = datetime(2022, 6, 1)
    refreshed = jobs.refresh_mart_months(spark, small, since)
    cols = refreshed.columns
    full = jobs.mart_monthly_sales(spark, small).select(*cols)
    touched = refreshed.select("month_start_date").distinct()
    assert rows_of_spark(refreshed) == rows_of_spark(full.join(touched, "month_start_date", "left_semi").select(*cols))
    assert touched.count() > 0


def test_product_upsert_keeps_keys(spark, small):
    raw = read_table(spark, small, "invoice_lines")
    cut = datetime(2022, 9, 1)
    existing = warehouse.dim_product(
        staging.stage_products(raw.where(parse_timestamp("invoice_date") < ts_literal(cut)))
    ).cache()
    merged = upsert_product_keys(existing, staging.stage_products(raw))
    old = {r["stock_code"]: r["product_sk"] for r in existing.collect()}
    rows = merged.collect()
    assert all(old[r["stock_code"]] == r["product_sk"] for r in rows if r["stock_code"] in old)
    keys = sorted(r["product_sk"] for r in rows)
    assert keys == list(range(1, len(rows) + 1))
    assert all(r["is_new"] == (r["stock_code"] not in old) for r in rows)


def test_quarantine_flags_problems(spark):
    from tests.feeds import feed

    # Invented lines with one problem each, and one valid line.
    rows = [
        ("1", "A", "X", "1", "2021-01-01", "1.00", "1.0", "Spain"),
        (None, "A", "X", "1", "2021-01-01", "1.00", "1.0", "Spain"),
        ("2", "A", "X", "abc", "02/01/2021 10:00", "1.00", "x", " "),
    ]
    got = sorted(r["problems"] for r in staging.validate_raw_lines(feed(spark, rows)).collect())
    assert got == [
        ["bad_customer_id", "bad_invoice_date", "bad_quantity", "missing_country"],
        ["missing_invoice"],
    ]


def test_quarantine_keeps_staging_whole(spark, small):
    raw = read_table(spark, small, "invoice_lines")
    flagged = staging.validate_raw_lines(raw).count()
    assert flagged > 0
    assert RetailWarehouse(spark, small).staged.count() == staging.stage_order_lines(raw).count()
