"""Building blocks: parsing, dense keys, point-in-time lookups, checks on broken tables, and
sketch error bounds."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.parse import clean_text, parse_float_id, parse_money, parse_rounded_int, parse_timestamp
from starloom.operators.joins import point_in_time_join, resolve_overlapping_versions
from starloom.operators.keys import dense_surrogate_key
from starloom.operators.quality import (
    check_accepted_values,
    check_relationship,
    check_unique,
    history_problems,
    reconcile_totals,
)
from starloom.plans import jobs
from starloom.plans.pipeline import DECLARED_CHECKS, RECONCILIATION, RetailWarehouse
from starloom.operators.quality import run_checks
from tests.feeds import history


def test_parsing(spark):
    values = [" 3 ", "2.5", "-2.5", "1e1", "6.0", "n/a", "", "0.001", "2.675", "  7　", "\t5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [
        tuple(r)
        for r in df.select(
            clean_text("v"), parse_rounded_int("v"), parse_money("v"), parse_float_id("v")
        ).collect()
    ]
    d = Decimal
    assert got == [
        ("3", 3, d("3.00"), 3),
        ("2.5", 3, d("2.50"), 2),
        ("-2.5", -3, d("-2.50"), -2),
        ("1e1", 10, d("10.00"), 10),
        ("6.0", 6, d("6.00"), 6),
        ("n/a", None, None, None),
        (None, None, None, None),
        ("0.001", 0, d("0.00"), 0),
        ("2.675", 3, d("2.68"), 3),
        ("7", 7, d("7.00"), 7),
        # A kept tab is not part of the value, but numeric casts skip surrounding whitespace.
        ("\t5", 5, d("5.00"), 5),
    ]


def test_identifiers_exported_as_floats(spark):
    texts = {
        "12345.0": 12345, "00012.0": 12, "-5.0": -5, "2.5": 2, "9223372036854775807.0": 9223372036854775807,
        "9223372036854775808.0": None, "1.5.0": None, "5 .0": None, ".0": 0, "1e3.0": None, "1e3": 1000,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_float_id("t")).collect()
    assert {t: found for t, found in rows} == texts


def test_timestamp_layouts(spark):
    texts = ["2021-03-02 09:52:57", "2021-03-02 09:52", "2021-03-02", "02/03/2021 09:52",
             "2021-02-30 10:00:00", "2021-3-2", "2021-03-02 24:00:00", " 2021-03-02 09:52:57　"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t")).collect()]
    assert got == [datetime(2021, 3, 2, 9, 52, 57), datetime(2021, 3, 2, 9, 52), datetime(2021, 3, 2),
                   None, None, None, None, datetime(2021, 3, 2, 9, 52, 57)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, parts):
    # Keys from a skewed set: one value holds a third of the rows, with distinct tie-breakers.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 37}", i) for i in range(600)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, n int").repartition(parts)
    keyed = dense_surrogate_key(df, [F.col("k").asc_nulls_last(), F.col("n").asc_nulls_last()], "sk", num_partitions=5)
    got = [(r["sk"], r["k"], r["n"]) for r in keyed.orderBy("sk").collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == want


def test_point_in_time_with_overlaps_matches_brute_force(spark):
    t = datetime
    versions = [
        (1, "a", "A", t(2020, 1, 1), t(2020, 6, 1), "v1"),
        (1, "b", "A", t(2020, 3, 1), None, "v2"),  # overlaps v1 and stays open
        (1, "c", "A", t(2020, 4, 1), t(2020, 5, 1), "v3"),  # nested inside both
        (2, "d", "A", t(2020, 1, 1), t(2020, 1, 1), "v4"),  # empty interval
        (3, "e", "A", t(2020, 1, 1), None, "v5"),
    ]
    hist = history(spark, versions).withColumn("sk", F.monotonically_increasing_id() + 1)
    sks = {r["scd_id"]: r["sk"] for r in hist.collect()}
    times = [t(2019, 12, 31), t(2020, 1, 1), t(2020, 3, 15), t(2020, 4, 15), t(2020, 5, 1), t(2020, 7, 1)]
    facts = spark.createDataFrame([(k, x) for k in (1, 2, 3, None) for x in times] + [(1, None)], "customer_id bigint, ts timestamp_ntz")
    seg = resolve_overlapping_versions(hist, "customer_id", "sk")
    got = sorted((r["customer_id"] or -9, r["ts"] or t(1, 1, 1), r["sk"]) for r in point_in_time_join(facts, seg, "customer_id", "ts", "sk").collect())

    def brute(k, x):
        if k is None or x is None:
            return -1
        match = [(v[3], sks[v[5]]) for v in versions if v[0] == k and v[3] <= x and (v[4] is None or x < v[4])]
        return max(match)[1] if match else -1

    want = sorted((k or -9, x or t(1, 1, 1), brute(k, x)) for k, x in [(k, x) for k in (1, 2, 3, None) for x in times] + [(1, None)])
    assert got == want


def test_checks_fail_on_broken_tables(spark, small):
    wh = RetailWarehouse(spark, small)
    star = wh.star()
    broken_product = star["dim_product"].unionByName(star["dim_product"].where(F.col("product_sk") % 10 == 0))
    assert check_unique(broken_product, "product_sk").count() > 0
    orphans = check_relationship(star["fact_orders"], "product_sk", star["dim_product"].where(F.col("product_sk") % 10 != 0), "product_sk")
    assert orphans.count() > 0
    gold = star["dim_customer"].withColumn("customer_segment", F.when(F.col("customer_id") % 7 == 0, F.lit("Gold")).otherwise(F.col("customer_segment")))
    assert check_accepted_values(gold, "customer_segment", ["Standard", "Premium", "Unknown"]).count() > 0
    broken = dict(star, dim_product=broken_product)
    results = {(r["table_name"], r["column_name"], r["check_name"]): r["status"] for r in run_checks(broken, DECLARED_CHECKS, RECONCILIATION, ("fact_orders", "line_amount")).collect()}
    assert len(results) == 28
    assert results[("dim_product", "product_sk", "unique")] == "fail"


def test_reconciliation_tolerance(spark):
    fact = spark.createDataFrame([(Decimal("10.00"),)], "line_amount decimal(18,2)")
    for mart_total, rows in [("10.00", 0), ("9.99", 0), ("9.98", 1)]:
        mart = spark.createDataFrame([(Decimal(mart_total),)], "net_sales_amount decimal(28,2)")
        assert reconcile_totals(fact, "line_amount", mart, "net_sales_amount").count() == rows


def test_history_problems(spark):
    t = datetime
    rows = [
        (1, "a", "S", t(2020, 1, 1), None, "x1"), (1, "a", "S", t(2020, 2, 1), None, "x2"),
        (2, "a", "S", t(2020, 1, 1), t(2020, 1, 1), "x3"),
        (3, "a", "S", t(2020, 1, 1), t(2020, 2, 1), "dup"), (4, "a", "S", t(2020, 1, 1), None, "dup"),
        (5, "a", "S", t(2020, 1, 1), t(2020, 2, 1), "ok1"), (5, "a", "P", t(2020, 2, 1), None, "ok2"),
    ]
    got = sorted((r["customer_id"], r["problem"]) for r in history_problems(history(spark, rows)).collect())
    assert got == [(1, "overlap"), (1, "several_open"), (2, "empty_interval"), (3, "repeated_scd_id"), (4, "repeated_scd_id")]


def test_distinct_estimates_within_five_percent(spark, medium):
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_customers_monthly(spark, medium).collect()}
    staged = jobs._staged(spark, medium).where(F.col("invoice_timestamp").isNotNull())
    exact = staged.groupBy(
        F.trunc(F.col("invoice_timestamp").cast("date"), "month"), F.coalesce("country", F.lit("Unknown"))
    ).agg(F.count_distinct("customer_id")).collect()
    assert len(exact) == len(est)
    for m, c, n in exact:
        assert abs(est[(m, c)] - n) <= 0.05 * n


def test_stratified_sample_bounds_and_repeatability(spark, medium):
    first = jobs.sample_lines_by_country(spark, medium, seed=7)
    again = jobs.sample_lines_by_country(spark, medium, seed=7)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    staged = jobs._staged(spark, medium).withColumn("country", F.coalesce("country", F.lit("Unknown")))
    sizes = {r[0]: r[1] for r in staged.groupBy("country").count().collect()}
    got = {r[0]: r[1] for r in first.groupBy("country").count().collect()}
    assert set(got) == set(sizes)
    for c, n in sizes.items():
        k, e = got[c], 0.01 * n
        assert max(1, e - 4 * e ** 0.5) <= k <= e + 4 * e ** 0.5 + 1


def test_return_matching_against_brute_force(spark):
    from itertools import product

    from starloom.plans.reports import return_to_sale_match
    from starloom.plans.staging import stage_order_lines
    from tests.feeds import feed

    # Invented lines: one customer and code with sales and returns on the same and earlier
    # days, equal times, and a return with no earlier sale.
    times = ["2021-01-01 09:00:00", "2021-01-01 10:00:00", "2021-01-02 10:00:00", "2021-01-05 08:00:00"]
    rows = []
    for i, (t, kind) in enumerate(product(times, ["sale", "sale2", "return"])):
        inv = f"C{700 + i}" if kind == "return" else f"{600 + i}"
        qty = "-1" if kind == "return" else str(1 + i % 3)
        rows.append((inv, "A1", "MUG", qty, t, "2.00" if kind != "sale2" else "3.00", "12001.0", "Spain"))
    rows.append(("C999", "A1", "MUG", "-2", "2020-12-31 00:00:00", "2.00", "12001.0", "Spain"))
    rows.append(("C998", "B2", "CUP", "-2", "2021-01-03 00:00:00", "2.00", "12001.0", "Spain"))
    staged = stage_order_lines(feed(spark, rows))
    got = sorted(tuple(r) for r in return_to_sale_match(staged).collect())

    lines = [r.asDict() for r in staged.collect()]
    sales = [s for s in lines if not s["is_return_or_adjustment"] and s["quantity"] > 0]
    want = []
    for r in lines:
        if not (r["is_cancellation_invoice"] and r["quantity"] < 0):
            continue
        earlier = [
            s for s in sales
            if s["customer_id"] == r["customer_id"] and s["stock_code"] == r["stock_code"]
            and s["invoice_timestamp"] < r["invoice_timestamp"]
        ]
        best = max(earlier, key=lambda s: (s["invoice_timestamp"], s["invoice_no"], s["unit_price"], s["quantity"]), default=None)
        want.append((
            r["invoice_no"], r["stock_code"], r["customer_id"], r["invoice_timestamp"], r["quantity"], r["unit_price"],
            best and best["invoice_no"], best and best["invoice_timestamp"], best and best["quantity"],
        ))
    assert got == sorted(want)
