"""Numerals of the raw feed: only decimal and exponent forms are numbers."""

from __future__ import annotations

import pytest

from starloom.functions.parse import parse_float_id, parse_raw_number


@pytest.mark.parametrize(
    ("text", "identifier", "number"),
    [
        ("NaN", None, None), ("inf", None, None), ("-Infinity", None, None), ("12D", None, None), ("0x1p3", None, None),
        ("12345.0", 12345, 12345.0), ("1e3", 1000, 1000.0), ("2.5", 2, 2.5), ("3.5", 4, 3.5), ("", None, None), ("1.4999999999", 1, 1.4999999999),
        ("90071992547409931", 90071992547409931, 90071992547409931.0), (None, None, None),
    ],
)
def test_numerals(spark, text, identifier, number):
    row = spark.createDataFrame([(text,)], "x string").select(parse_float_id("x"), parse_raw_number("x")).first()
    assert tuple(row) == (identifier, number)
