"""Lifetime value, return rates and the history at a past time, on rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from starloom.plans.history_reports import history_as_of
from starloom.plans.reports import customer_lifetime_value, product_return_rate


def test_lifetime_value_carries_on_over_months_without_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, datetime(2022, 1, 5), Decimal("10.00")),
            (1, datetime(2022, 1, 9), Decimal("-4.00")),
            (1, datetime(2022, 4, 1), Decimal("1.50")),
            (2, datetime(2022, 1, 1), None),
            (None, datetime(2022, 1, 1), Decimal("9.00")),
            (2, None, Decimal("9.00")),
        ],
        "customer_id bigint, invoice_timestamp timestamp_ntz, line_amount decimal(18,2)",
    )
    assert {tuple(r) for r in customer_lifetime_value(lines).collect()} == {
        (1, date(2022, 1, 1), Decimal("6.00"), Decimal("6.00")),
        (1, date(2022, 4, 1), Decimal("1.50"), Decimal("7.50")),
        (2, date(2022, 1, 1), None, Decimal("0.00")),
    }


def test_return_rate_by_sign_of_quantity(spark):
    jan, feb = datetime(2022, 1, 5), datetime(2022, 2, 5)
    lines = spark.createDataFrame(
        [(1, 7, "A", jan, 4), (1, 7, "A", jan, -1), (1, 7, "A", jan, None), (2, 7, "A", feb, -3), (None, 7, "A", None, 5), (1, None, None, jan, 5)],
        "date_sk bigint, product_sk bigint, stock_code string, invoice_timestamp timestamp_ntz, quantity int",
    )
    assert {tuple(r) for r in product_return_rate(lines).collect()} == {
        (date(2022, 1, 1), 7, "A", 4, 1, 0.25),
        (date(2022, 2, 1), 7, "A", 0, 3, None),
    }


def test_history_as_of_reopens_versions_closed_later(spark):
    a, b, c = datetime(2021, 6, 1), datetime(2021, 9, 1), datetime(2021, 12, 1)
    history = spark.createDataFrame(
        [(1, a, b), (1, b, c), (1, c, None), (2, b, None)],
        "customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    assert {tuple(r) for r in history_as_of(history, b).collect()} == {(1, a, b), (1, b, None), (2, b, None)}
    assert {tuple(r) for r in history_as_of(history, c).collect()} == {tuple(r) for r in history.collect()}
    assert history_as_of(history, datetime(2021, 1, 1)).count() == 0
