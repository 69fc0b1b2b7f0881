"""Physical plans of the heavy jobs: no Python UDF, no nested-loop join in the point-in-time
lookup, and no single-partition exchange over fact rows."""

from __future__ import annotations

import pytest

from starloom.plans import staging, warehouse
from starloom.plans.pipeline import RetailWarehouse
from starloom.sources.feed import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, small):
    return RetailWarehouse(spark, small)


def test_fact_keys_plan(wh):
    plan = _plan(warehouse.keyed_lines(wh.staged, wh.dim_product, wh.dim_date, wh.dim_customer))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "NestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_fact_numbering_plan(wh):
    plan = _plan(wh.fact_lines)
    assert "EvalPython" not in plan
    # Only the per-partition offsets (one row per partition) are ordered in one task.
    assert plan.count("SinglePartition") <= 1


def test_mart_plan(spark, small):
    wh = RetailWarehouse(spark, small)
    plan = _plan(warehouse.mart_monthly_sales(wh.sales, wh.dim_date, wh.dim_customer))
    assert "rangepartitioning" not in plan  # lines are not numbered for the mart
    assert "EvalPython" not in plan
    assert "NestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_one_shuffle_drops_repeats_and_orders_the_facts(spark, small):
    raw = read_table(spark, small, "invoice_lines")
    ordered, staged = warehouse.staged_in_fact_order(raw), staging.stage_order_lines(raw)
    plan = _plan(ordered)
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning" not in plan
    assert ordered.count() == staged.count() and ordered.exceptAll(staged).isEmpty()


def test_newest_names_and_countries_are_found_without_sorting_the_lines(wh):
    names = staging.stage_products_from_lines(wh.staged)
    countries = staging.stage_customers_from_lines(wh.staged, wh.overrides)
    for newest in (names, countries):
        over_lines = _plan(newest).split("FileScan")[0]
        assert over_lines.rfind("HashAggregate") > over_lines.rfind("SortAggregate") > 0
