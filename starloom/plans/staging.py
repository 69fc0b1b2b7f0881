"""Staging of the raw invoice feed: typed order lines, customers and products.

Every staged model reads the raw text feed and parses it with the same expressions, so the
three never disagree about what a value means.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.parse import (
    clean_text,
    float_id_from_text,
    money_from_text,
    rounded_int_from_text,
    starts_with_c,
    timestamp_from_text,
)
from starloom.operators.rows import ascending_nulls_last, latest_first, latest_times, pick_per_key
from starloom.operators.scd import ts_literal
from starloom.sources.feed import RAW_TEXT_COLUMNS

# The eight cleaned columns that identify a staged line (NULLs compare equal).
LINE_KEY = [
    "invoice_no",
    "stock_code",
    "product_name",
    "quantity",
    "invoice_timestamp",
    "unit_price",
    "customer_id",
    "country",
]

FLAG_COLUMNS = [
    "is_cancellation_invoice",
    "is_negative_quantity",
    "is_return_or_adjustment",
    "is_non_positive_price",
]

STAGED_COLUMNS = LINE_KEY + ["line_amount"] + FLAG_COLUMNS

UNKNOWN_COUNTRY = "Unknown"
UNKNOWN_PRODUCT = "Unknown Product"
DEFAULT_SEGMENT = "Standard"


def _text(c: str) -> str:
    return f"_text_{c}"


def cleaned_text(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight raw columns cleaned (edge spaces stripped, empty as NULL) in one projection.

    Parsing reads these cleaned columns, so each value is cleaned once, however many
    expressions look at it.
    """
    return raw.select(*[clean_text(c).alias(_text(c)) for c in RAW_TEXT_COLUMNS], *[F.col(k) for k in keep])


def parsed_columns() -> list[Column]:
    """The typed form of the cleaned columns (see :func:`cleaned_text`), named as staged."""
    return [
        F.col(_text("invoice")).alias("invoice_no"),
        F.col(_text("stock_code")).alias("stock_code"),
        F.col(_text("description")).alias("product_name"),
        rounded_int_from_text(F.col(_text("quantity"))).alias("quantity"),
        timestamp_from_text(F.col(_text("invoice_date"))).alias("invoice_timestamp"),
        money_from_text(F.col(_text("price"))).alias("unit_price"),
        float_id_from_text(F.col(_text("customer_id"))).alias("customer_id"),
        F.col(_text("country")).alias("country"),
    ]


def parse_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned, typed lines, one per raw row (nothing removed); ``keep`` adds raw columns."""
    return cleaned_text(raw, keep).select(*parsed_columns(), *[F.col(c) for c in keep])


def line_measures() -> list[Column]:
    """The amount and the four flags of a parsed line. Flags are never NULL."""
    cancel = F.coalesce(starts_with_c("invoice_no"), F.lit(False))
    negative = F.coalesce(F.col("quantity") < 0, F.lit(False))
    return [
        (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,2)").alias("line_amount"),
        cancel.alias("is_cancellation_invoice"),
        negative.alias("is_negative_quantity"),
        (cancel | negative).alias("is_return_or_adjustment"),
        F.coalesce(F.col("unit_price") <= 0, F.lit(False)).alias("is_non_positive_price"),
    ]


def stage_order_lines(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated and flagged order lines.

    Cleaning and rounding happen before deduplication, so rows that differ only in padding or
    in how an equal price is written collapse too. Only duplicates are removed.
    """
    distinct = parse_lines(raw).dropDuplicates(LINE_KEY)
    return distinct.select(*LINE_KEY, *line_measures())


def stage_customers(
    raw: DataFrame, overrides: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """One row per customer: the country of its latest line and its segment.

    With ``as_of``, only lines strictly before it and overrides effective at or before it
    count. The country comes from the line with the latest time (NULL times last), ties going
    to the first country in code-point order (NULL last); a NULL result is 'Unknown'. The
    segment comes from the latest counted override (ties by segment), else 'Standard'.
    """
    return stage_customers_from_lines(parse_lines(raw), overrides, as_of)


def stage_customers_from_lines(
    lines: DataFrame, overrides: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """:func:`stage_customers` over already parsed lines. Repeated lines never change a
    customer's latest line, so the stored staged lines serve as well as the raw feed."""
    lines = lines.where(F.col("customer_id").isNotNull())
    ovr = overrides.dropDuplicates()
    if as_of is not None:
        lines = lines.where(F.col("invoice_timestamp") < ts_literal(as_of))
        ovr = ovr.where(F.col("effective_from") <= ts_literal(as_of))
    latest = pick_per_key(
        latest_times(lines, ["customer_id", "country"], "invoice_timestamp"),
        ["customer_id"],
        latest_first("invoice_timestamp") + ascending_nulls_last("country"),
        ["country"],
    )
    segments = latest_segments(ovr)
    return latest.join(segments, "customer_id", "left").select(
        F.col("customer_id"),
        F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        F.coalesce(F.col("customer_segment"), F.lit(DEFAULT_SEGMENT)).alias("customer_segment"),
    )


def latest_segments(overrides: DataFrame) -> DataFrame:
    """Each customer's segment from its latest override (ties by segment ascending)."""
    return pick_per_key(
        overrides,
        ["customer_id"],
        latest_first("effective_from") + ascending_nulls_last("customer_segment"),
        ["customer_segment"],
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """One row per cleaned product code with the name of its newest named line.

    Ties on time go to the first name in code-point order. A code that is never named gets
    'Unknown Product'. Codes compare exactly, so case and inner spaces make different codes.
    """
    return stage_products_from_lines(parse_lines(raw))


def stage_products_from_lines(lines: DataFrame) -> DataFrame:
    """:func:`stage_products` over already parsed (or staged) lines."""
    lines = lines.where(F.col("stock_code").isNotNull())
    named = pick_per_key(
        latest_times(lines, ["stock_code", "product_name"], "invoice_timestamp"),
        ["stock_code"],
        latest_first("invoice_timestamp") + ascending_nulls_last("product_name"),
        ["product_name"],
        where=F.col("product_name").isNotNull(),
    )
    return named.select(
        "stock_code",
        F.coalesce(F.col("product_name"), F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
    )


# Problem codes of the raw-line validation.
MISSING_CHECKED = ["invoice", "stock_code", "invoice_date", "quantity", "price", "country"]
PARSED_CHECKED = ["invoice_date", "quantity", "price", "customer_id"]


def line_problems() -> Column:
    """Sorted array of problem codes of a cleaned line (empty when the line is valid).

    ``missing_X``: the cleaned value is NULL. ``bad_X``: present after cleaning but it does not
    parse. A missing customer or description is not a problem. Reads the columns of
    :func:`cleaned_text`.
    """
    parsers = {
        "invoice_date": timestamp_from_text,
        "quantity": rounded_int_from_text,
        "price": money_from_text,
        "customer_id": float_id_from_text,
    }
    codes = [F.when(F.col(_text(c)).isNull(), F.lit(f"missing_{c}")) for c in MISSING_CHECKED]
    codes += [
        F.when(F.col(_text(c)).isNotNull() & parsers[c](F.col(_text(c))).isNull(), F.lit(f"bad_{c}"))
        for c in PARSED_CHECKED
    ]
    return F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull()))


def validate_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with at least one problem, unchanged, plus their ``problems`` codes.

    Repeated input rows give repeated output rows. Flagged lines still flow into staging;
    this only feeds a quarantine table for review.
    """
    keep = tuple(RAW_TEXT_COLUMNS) + ("loaded_at",)
    flagged = cleaned_text(raw, keep).select(*keep, line_problems().alias("problems"))
    return flagged.where(F.size("problems") > 0)
