"""Profiling of the untouched raw feed.

Raw reading: the text columns as stored (untrimmed); a value is missing when NULL or exactly
empty; quantity, price and customer id read as plain numbers without rounding; the invoice
date parsed like staging does. Every profile is one aggregation that combines partially on the
map side, so its shuffle is tiny whatever the feed's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.parse import is_missing_raw, parse_raw_number, parse_timestamp

RAW_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

#: What any text that casts to an integer, or reads as a time, looks like. Most text is neither, and a
#: failing cast costs as much as a hundred of these tests.
INTEGRAL = r"^[\x00-\x20\x7F]*[+-]?[0-9]+[\x00-\x20\x7F]*$"
DATED = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def raw_typed(raw: DataFrame) -> DataFrame:
    """The raw text columns plus their numeric and time readings (``*_number``, ``invoice_time``)."""
    return raw.select(*RAW_COLUMNS, *_readings())


def _readings() -> list[Column]:
    return [
        parse_raw_number("quantity").alias("quantity_number"),
        parse_raw_number("price").alias("price_number"),
        parse_raw_number("customer_id").alias("customer_number"),
        parse_timestamp("invoice_date").alias("invoice_time"),
    ]


def _present(c: str) -> Column:
    return F.when(~is_missing_raw(c), F.col(c))


def _on_c_invoice() -> Column:
    """True on a C invoice, false off one, NULL when the invoice is missing."""
    return F.when(~is_missing_raw("invoice"), F.upper(F.col("invoice")).startswith("C"))


SUMMARY_MEASURES = [
    "total_row_count", "null_customer_count", "null_description_count", "non_positive_quantity_count",
    "non_positive_price_count", "distinct_country_count", "minimum_invoice_date", "maximum_invoice_date",
]


def summary_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_row_count"),
        F.count_if(F.col("customer_number").isNull()).alias("null_customer_count"),
        F.count_if(is_missing_raw("description")).alias("null_description_count"),
        F.count_if(F.col("quantity_number") <= 0).alias("non_positive_quantity_count"),
        F.count_if(F.col("price_number") <= 0).alias("non_positive_price_count"),
        F.count_distinct(_present("country")).alias("distinct_country_count"),
        F.min("invoice_time").alias("minimum_invoice_date"),
        F.max("invoice_time").alias("maximum_invoice_date"),
    ]


def entity_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_row_count"),
        F.count_distinct(_present("invoice")).alias("distinct_invoice_count"),
        F.count_distinct(_present("stock_code")).alias("distinct_product_count"),
        F.count_distinct("customer_number").alias("distinct_customer_count"),
    ]


def null_measures() -> list[Column]:
    return [
        F.count_if(is_missing_raw(c)).alias(f"null_{n}_count")
        for c, n in [("invoice", "invoice"), ("stock_code", "stock_code"), ("invoice_date", "invoice_date"), ("country", "country")]
    ]


def cancellation_measures() -> list[Column]:
    on_c = _on_c_invoice()
    negative = F.col("quantity_number") < 0
    return [
        F.count_if(on_c).alias("cancellation_row_count"),
        F.count_distinct(F.when(on_c, F.col("invoice"))).alias("cancellation_invoice_count"),
        F.count_if(negative).alias("negative_quantity_count"),
        F.count_if(negative & on_c).alias("negative_quantity_with_c_invoice_count"),
        F.count_if(negative & ~on_c).alias("negative_quantity_without_c_invoice_count"),
    ]


def profile_summary(raw: DataFrame) -> DataFrame:
    """Size, missing customers and names, non-positive quantities and prices, countries and
    the date range, in one row."""
    return raw_typed(raw).agg(*summary_measures())


def profile_entities(raw: DataFrame) -> DataFrame:
    """Rows, and distinct invoices, product codes (as stored) and customer numbers."""
    return raw_typed(raw).agg(*entity_measures())


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Rows missing an invoice, a product code, an invoice date or a country."""
    return raw.agg(*null_measures())


def profile_cancellations(raw: DataFrame) -> DataFrame:
    """Cancellation rows and invoices, negative quantities, and how far the two agree."""
    return raw_typed(raw).agg(*cancellation_measures())


def profile_duplicates(df: DataFrame, cols: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Groups of rows identical on ``cols`` (NULLs equal) and the surplus copies."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return groups.agg(
        F.count(F.lit(1)).alias("duplicate_group_count"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_duplicate_row_count"),
    )


def profile_all(raw: DataFrame) -> DataFrame:
    """Every profile measure as a ``metric_name`` / ``metric_value`` table, reading the feed once.

    Rows are first grouped by their eight raw columns, which the duplicate measures need
    anyway; every other measure is computed from the groups weighted by their sizes.
    """
    typed = raw_typed(raw)
    groups = typed.groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("quantity_number").alias("quantity_number"),
        F.first("price_number").alias("price_number"),
        F.first("customer_number").alias("customer_number"),
        F.first("invoice_time").alias("invoice_time"),
    )
    n = F.col("_n")
    on_c = _on_c_invoice()
    negative = F.col("quantity_number") < 0

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    measures = {
        "total_row_count": F.coalesce(F.sum(n), F.lit(0)).cast("bigint"),
        "null_customer_count": rows_where(F.col("customer_number").isNull()),
        "null_description_count": rows_where(is_missing_raw("description")),
        "non_positive_quantity_count": rows_where(F.col("quantity_number") <= 0),
        "non_positive_price_count": rows_where(F.col("price_number") <= 0),
        "distinct_country_count": F.count_distinct(_present("country")),
        "minimum_invoice_date": F.date_format(F.min("invoice_time"), "yyyy-MM-dd HH:mm:ss"),
        "maximum_invoice_date": F.date_format(F.max("invoice_time"), "yyyy-MM-dd HH:mm:ss"),
        "distinct_invoice_count": F.count_distinct(_present("invoice")),
        "distinct_product_count": F.count_distinct(_present("stock_code")),
        "distinct_customer_count": F.count_distinct("customer_number"),
        "null_invoice_count": rows_where(is_missing_raw("invoice")),
        "null_stock_code_count": rows_where(is_missing_raw("stock_code")),
        "null_invoice_date_count": rows_where(is_missing_raw("invoice_date")),
        "null_country_count": rows_where(is_missing_raw("country")),
        "cancellation_row_count": rows_where(on_c),
        "cancellation_invoice_count": F.count_distinct(F.when(on_c, F.col("invoice"))),
        "negative_quantity_count": rows_where(negative),
        "negative_quantity_with_c_invoice_count": rows_where(negative & on_c),
        "negative_quantity_without_c_invoice_count": rows_where(negative & ~on_c),
        "duplicate_group_count": F.count_if(n > 1),
        "extra_duplicate_row_count": F.coalesce(F.sum(F.when(n > 1, n - 1)), F.lit(0)).cast("bigint"),
    }
    wide = groups.agg(*[m.cast("string").alias(k) for k, m in measures.items()])
    return wide.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(k).alias("metric_name"), F.col(k).alias("metric_value")) for k in measures]
            )
        )
    )


#: Size of the distinct-count sketches (2^14 registers): a standard error of 0.8 %.
SKETCH_BITS = 14


def daily_profiles(raw: DataFrame) -> DataFrame:
    """One row per ``arrival_date`` with what :func:`profiles_to_date` needs of that day's lines:
    counts, bounds and distinct-count sketches, a few kilobytes a day."""
    counts = [m for m, name in zip(summary_measures(), SUMMARY_MEASURES) if not name.startswith("distinct")]
    seen = {"country": _present("country"), "invoice": _present("invoice"), "product": _present("stock_code"),
            "customer": F.col("customer_number").cast("string")}
    typed = raw.select("*", *_readings()).withColumn("arrival_date", F.to_date("loaded_at"))
    return typed.groupBy("arrival_date").agg(*counts, *[F.hll_sketch_agg(c, SKETCH_BITS).alias(f"{n}_sketch") for n, c in seen.items()])


def profiles_to_date(days: DataFrame) -> DataFrame:
    """The profile of all lines landed up to the end of each day, merged from :func:`daily_profiles`.
    The window runs over one row per day."""
    so_far = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = {"minimum_invoice_date": F.min, "maximum_invoice_date": F.max}
    counts = [merged.get(m, F.sum)(m).over(so_far).alias(m) for m in SUMMARY_MEASURES if not m.startswith("distinct")]
    sketches = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{n}_sketch").over(so_far)).cast("double").alias(f"distinct_{n}_estimate")
        for n in ("country", "invoice", "product", "customer")
    ]
    return days.select("arrival_date", *counts, *sketches)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order (ascending, code-point, NULLs last).

    Planned as a distributed top-k: each task keeps its own first ``n`` rows before merging.
    """
    cols = list(order_by or df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)


def anomaly_samples(raw: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` raw rows for each rule: non-positive price and negative quantity.

    Each rule keeps its first rows in the order of the shown raw columns (a top-k per rule).
    """
    shown = ["invoice", "stock_code", "description", "quantity", "price", "customer_id", "country"]
    typed = raw_typed(raw)
    rules = [
        ("non_positive_price", F.col("price_number") <= 0),
        ("negative_quantity", F.col("quantity_number") < 0),
    ]
    parts = [
        preview(typed.where(cond).select(*shown), n).select(F.lit(name).alias("rule"), *shown)
        for name, cond in rules
    ]
    return parts[0].unionByName(parts[1])


def infer_text_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """The type a reader would infer for each text column: the narrowest of int, bigint,
    double, timestamp and boolean that every present value parses as, else string.

    One aggregation over the whole table counts, per column and candidate type, the present
    values that do not parse; no sample is taken, so a rare odd value is never missed. The values
    of all columns go through the same five parsers: a set of them for each column would make an
    aggregation too large for Spark to compile.
    """
    cols = list(cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"])

    def whole(c: str) -> Column:
        return F.when(F.col(c).rlike(INTEGRAL), F.col(c).try_cast("bigint"))

    candidates = {
        "int": lambda c: F.when(whole(c).between(-(2**31), 2**31 - 1), whole(c)),
        "bigint": whole,
        "double": parse_raw_number,
        "timestamp": lambda c: F.when(F.col(c).rlike(DATED), parse_timestamp(c)),
        "boolean": lambda c: F.when(F.lower(c).isin("true", "false"), True),
    }
    values = df.select(F.posexplode(F.array(*[F.col(c) for c in cols])).alias("_at", "_value")).where(~is_missing_raw("_value"))
    unparsed = values.groupBy("_at").agg(*[F.count_if(parse("_value").isNull()).alias(t) for t, parse in candidates.items()])
    narrowest = F.coalesce(*[F.when(F.col(t) == 0, F.lit(t)) for t in candidates], F.lit("string"))
    # One entry per column; a column without any present value has none.
    types = unparsed.agg(F.map_from_entries(F.collect_list(F.struct("_at", narrowest))).alias("_types"))
    return types.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.coalesce(F.try_element_at("_types", F.lit(i)), F.lit("string")).alias("inferred_type"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
