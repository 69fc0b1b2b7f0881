"""Loads of newly landed lines against full builds of the same lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from starloom.operators.scd import ts_literal
from starloom.plans import jobs, staging, warehouse
from starloom.plans.delta import StoredWarehouse, landed_since
from starloom.plans.pipeline import RetailWarehouse, build_warehouse
from starloom.plans.snapshots import run_time
from starloom.session import new_location
from starloom.sources.feed import read_table
from tests.conftest import rows_of_spark

SINCE = datetime(2023, 2, 1)


def natural(lines, products, customers):
    """Facts by what their keys stand for, so that builds with other keys compare."""
    versions = customers.select("customer_sk", "customer_version_id")
    facts = lines.join(versions, "customer_sk").join(products, "product_sk", "left")
    return facts.drop("customer_sk", "product_sk", "order_line_sk")


def test_load_equals_full_build(spark, odd):
    root = new_location(spark, "loads")
    counts = {r.table_name: r for r in jobs.load_landed_lines(spark, odd, SINCE, 10, root).collect()}
    full = {r.table_name: r.row_count for r in build_warehouse(spark, odd, 10).collect()}
    assert {t: r.row_count for t, r in counts.items()} == {t: full[t] for t in counts}
    assert counts["fact_orders"].added_count > 0 and counts["fact_orders"].changed_count > 0

    # The same tables as a full build at this run, but for the surrogate keys.
    state = StoredWarehouse.current(spark, root)
    now = state.tables()
    wh = RetailWarehouse(spark, odd, history=state.store.read("customer_snapshot"))
    assert rows_of_spark(natural(now["fact_orders"], now["dim_product"], now["dim_customer"])) == rows_of_spark(
        natural(wh.fact_orders, wh.dim_product, wh.dim_customer)
    )
    assert rows_of_spark(now["mart_monthly_sales"]) == rows_of_spark(wh.mart)
    assert rows_of_spark(now["dim_product"].drop("product_sk")) == rows_of_spark(wh.dim_product.drop("product_sk"))
    assert now["fact_orders"].select("order_line_sk").distinct().count() == full["fact_orders"]
    failed = state.store.read("check_results").where("status = 'fail'").select("check_name").distinct().collect()
    assert not {r.check_name for r in failed} & {"unique", "relationships"}

    # Loading the same lines again changes nothing, and nothing is left for a later load.
    raw, overrides = read_table(spark, odd, "invoice_lines"), read_table(spark, odd, "segment_overrides")
    again, result = state.load(landed_since(raw, SINCE), overrides, run_time(read_table(spark, odd, "snapshot_runs"), 10))
    assert {(r.added_count, r.changed_count) for r in result.counts.collect()} == {(0, 0)}
    assert landed_since(raw, again.landed_before).isEmpty()


def test_stored_rows_keep_their_keys(spark, small):
    raw = read_table(spark, small, "invoice_lines")
    first = StoredWarehouse.first_load(
        spark, new_location(spark, "loads"), raw.where(F.col("loaded_at") < ts_literal(SINCE)), read_table(spark, small, "customer_history")
    )
    now, _ = first.load(landed_since(raw, SINCE))
    for table, natural_key, sk in (("dim_product", "stock_code", "product_sk"), ("dim_customer", "customer_version_id", "customer_sk")):
        keys = {r[0]: r[1] for r in now.store.read(table).select(natural_key, sk).collect()}
        assert all(keys[r[0]] == r[1] for r in first.store.read(table).select(natural_key, sk).collect())
    old, new = (s.lines.read().select("order_line_sk", *staging.LINE_KEY) for s in (first, now))
    assert old.exceptAll(new).isEmpty()
    # Months without landed lines are still read from the first build.
    assert first.store.build_id in now.lines.homes.values()
    # The state before stays readable as it was.
    assert first.mart.read().agg(F.sum("order_line_count")).first()[0] < now.mart.read().agg(F.sum("order_line_count")).first()[0]


def test_reassigned_customers_equal_both_builds(spark, small):
    moved = rows_of_spark(jobs.reassign_fact_customers(spark, small))

    def versions(history):
        wh = RetailWarehouse(spark, small, history=history)
        ids = wh.dim_customer.select("customer_sk", "customer_version_id")
        lines = warehouse.keyed_lines(wh.staged, wh.dim_product, wh.dim_date, wh.dim_customer).join(ids, "customer_sk")
        return {tuple(r[:-1]): r[-1] for r in lines.select(*staging.LINE_KEY, "customer_version_id").collect()}

    old = versions(None)
    new = versions(jobs.snapshot_customers(spark, small, 7))
    want = {(*k, old[k], new[k]) for k in old if old[k] != new[k]}
    assert len(moved) == len(want) > 0
    assert {(r[0], r[1], r[-2], r[-1]) for r in moved} == {(k[0], k[1], k[-2], k[-1]) for k in want}
