"""The star schema: product, date and customer dimensions, the order-line fact and the
monthly sales mart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_key_hash, month_start
from starloom.operators.dates import calendar_over
from starloom.operators.joins import (
    lookup_date_key,
    lookup_key,
    point_in_time_join,
    resolve_overlapping_versions,
)
from starloom.operators.keys import bounded_broadcast, dense_surrogate_key, fits_broadcast
from starloom.operators.scd import ts_literal
from starloom.plans.staging import FLAG_COLUMNS, LINE_KEY, UNKNOWN_COUNTRY, line_measures, parse_lines

# Start of the first version of every customer, so that sales older than the first snapshot
# still find a version.
HISTORY_FLOOR = datetime(1900, 1, 1)
UNKNOWN_SK = -1
UNKNOWN_SEGMENT = "Unknown"

# Largest product dimension that is broadcast to the fact build after counting it.
PRODUCT_BROADCAST_ROWS = 2_000_000
# Largest customer dimension (versions) that is broadcast to the fact and mart builds after counting it.
CUSTOMER_BROADCAST_ROWS = 2_000_000

DIM_CUSTOMER_COLUMNS = [
    "customer_sk",
    "customer_id",
    "country",
    "customer_segment",
    "valid_from",
    "valid_to",
    "is_current",
    "customer_version_id",
]

FACT_COLUMNS = [
    "order_line_sk",
    "invoice_no",
    "customer_sk",
    "product_sk",
    "date_sk",
    "invoice_timestamp",
    "quantity",
    "unit_price",
    "line_amount",
    *FLAG_COLUMNS,
]

MART_COLUMNS = [
    "monthly_sales_sk",
    "month_start_date",
    "year",
    "month_number",
    "month_name",
    "country",
    "order_line_count",
    "invoice_count",
    "distinct_product_count",
    "known_customer_count",
    "cancellation_invoice_count",
    "sold_quantity",
    "returned_or_adjusted_quantity",
    "gross_sales_amount",
    "return_adjustment_amount",
    "net_sales_amount",
]


def dim_product(products: DataFrame) -> DataFrame:
    """Products keyed 1..N in code-point order of ``stock_code``."""
    keyed = dense_surrogate_key(products, [F.col("stock_code").asc_nulls_last()], "product_sk")
    return keyed.select("product_sk", "stock_code", "product_name")


def dim_date(staged: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last date with a valid invoice time."""
    return calendar_over(staged, "invoice_timestamp")


def dim_customer(history: DataFrame) -> DataFrame:
    """One row per stored customer version plus the unknown member (key -1).

    Keys follow ``customer_id``, the stored ``valid_from`` and ``scd_id``. Each customer's
    earliest version starts at 1900-01-01 so that older sales match it.
    """
    h = history.select(
        "customer_id",
        F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        F.coalesce(F.col("customer_segment"), F.lit(UNKNOWN_SEGMENT)).alias("customer_segment"),
        "valid_from",
        "valid_to",
        F.col("scd_id").alias("customer_version_id"),
    )
    keyed = dense_surrogate_key(
        h,
        [
            F.col("customer_id").asc_nulls_last(),
            F.col("valid_from").asc_nulls_last(),
            F.col("customer_version_id").asc_nulls_last(),
        ],
        "customer_sk",
    )
    first = Window.partitionBy("customer_id").orderBy(
        F.col("valid_from").asc_nulls_last(), F.col("customer_version_id").asc_nulls_last()
    )
    versions = keyed.select(
        "customer_sk",
        "customer_id",
        "country",
        "customer_segment",
        F.when(F.row_number().over(first) == 1, ts_literal(HISTORY_FLOOR))
        .otherwise(F.col("valid_from"))
        .alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "customer_version_id",
    )
    return versions.unionByName(unknown_customer(history.sparkSession))


def unknown_customer(spark) -> DataFrame:
    """The member that takes sales with no customer version."""
    return spark.range(1).select(
        F.lit(UNKNOWN_SK).cast("bigint").alias("customer_sk"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
        F.lit(UNKNOWN_SEGMENT).alias("customer_segment"),
        ts_literal(HISTORY_FLOOR).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit("unknown_customer").alias("customer_version_id"),
    )


def fact_order_key() -> list[Column]:
    """Global order of fact rows: time, invoice, code, customer (NULL as -1), quantity, price,
    name, country, all ascending with NULLs last; the raw customer id breaks the last tie."""
    return [
        F.col("invoice_timestamp").asc_nulls_last(),
        F.col("invoice_no").asc_nulls_last(),
        F.col("stock_code").asc_nulls_last(),
        F.coalesce(F.col("customer_id"), F.lit(-1)).asc_nulls_last(),
        F.col("quantity").asc_nulls_last(),
        F.col("unit_price").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
    ]


def staged_in_fact_order(raw: DataFrame) -> DataFrame:
    """The rows of :func:`starloom.plans.staging.stage_order_lines` in the order of :func:`fact_order_key`.

    Repeats are equal in that whole order, so they meet where it puts them: one shuffle of the lines
    serves to drop them and to number the facts.
    """
    lines = parse_lines(raw).withColumn("_customer", F.coalesce("customer_id", F.lit(-1)))
    by = ["invoice_timestamp", "invoice_no", "stock_code", "_customer", "quantity", "unit_price", "product_name", "country", "customer_id"]
    order = [F.col(c).asc_nulls_last() for c in by]
    distinct = lines.repartitionByRange(*order).dropDuplicates([*LINE_KEY, "_customer"])
    return distinct.sortWithinPartitions(*order).select(*LINE_KEY, *line_measures())


def lines_with_product_and_day(staged: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Staged lines with their product and date keys. ``products`` should be a stored table: it
    is counted before being broadcast."""
    with_product = lookup_key(
        staged,
        bounded_broadcast(products.select("stock_code", "product_sk"), PRODUCT_BROADCAST_ROWS),
        "stock_code",
        "product_sk",
    )
    return lookup_date_key(with_product, dates, "invoice_timestamp", "date_sk")


def keyed_lines(
    staged: DataFrame, products: DataFrame, dates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Staged lines with their product, date and point-in-time customer keys.

    ``customers`` should be a stored table, like ``products``.
    """
    return with_customer_version(lines_with_product_and_day(staged, products, dates), customers)


def with_customer_version(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines with the key of their customer's version at the time of the invoice.

    Versions are first made non-overlapping, so each line matches at most one. Within the broadcast bound
    they go to the lines, which then need no shuffle.
    """
    versions = customers.where(F.col("customer_sk") != UNKNOWN_SK)
    segments = resolve_overlapping_versions(versions, "customer_id", "customer_sk")
    few = fits_broadcast(versions, CUSTOMER_BROADCAST_ROWS)
    return point_in_time_join(lines, segments, "customer_id", "invoice_timestamp", "customer_sk", UNKNOWN_SK, broadcast=few)


def fact_lines(
    staged: DataFrame, products: DataFrame, dates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Fact rows with their three dimension keys and ``order_line_sk``, keeping the staged
    line's own columns (customer_id, stock_code, country...) for reports."""
    return dense_surrogate_key(
        keyed_lines(staged, products, dates, customers), fact_order_key(), "order_line_sk"
    )


def fact_order_lines(
    staged: DataFrame, products: DataFrame, dates: DataFrame, customers: DataFrame
) -> DataFrame:
    """The order-line fact: one row per staged line, in the fact's column order."""
    return fact_lines(staged, products, dates, customers).select(*FACT_COLUMNS)


def dated_sales(fact: DataFrame, dates: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts whose day is in the calendar, with the day's attributes and the customer
    version's country and segment ('Unknown' for the unknown member).

    The calendar is broadcast (one row per day). A customer dimension within the broadcast
    bound (counted first; pass a stored table) is broadcast too and the fact is read once.
    A larger one is joined by shuffle, and unknown-customer facts, a large share of all lines,
    skip that join instead of crowding the one shuffle partition that key -1 hashes to.
    """
    cal = dates.select("date_sk", "full_date", "year", "quarter", "month_number", "month_name")
    # The line's own country is not the customer's; only the version's country is reported.
    f = fact.drop("country", "customer_segment").join(F.broadcast(cal), "date_sk")
    attrs = customers.where(F.col("customer_sk") != UNKNOWN_SK).select(
        "customer_sk", F.col("country").alias("_country"), F.col("customer_segment").alias("_segment")
    )
    unknown = F.col("customer_sk") == UNKNOWN_SK
    if fits_broadcast(attrs, CUSTOMER_BROADCAST_ROWS):
        joined = f.join(F.broadcast(attrs), "customer_sk", "left").where(unknown | F.col("_country").isNotNull())
    else:
        joined = f.where(~unknown).join(attrs, "customer_sk").unionByName(
            f.where(unknown).select("*", F.lit(None).cast("string").alias("_country"), F.lit(None).cast("string").alias("_segment"))
        )
    labelled = joined.select(
        "*",
        F.when(unknown, F.lit(UNKNOWN_COUNTRY)).otherwise(F.col("_country")).alias("country"),
        F.when(unknown, F.lit(UNKNOWN_SEGMENT)).otherwise(F.col("_segment")).alias("customer_segment"),
    ).drop("_country", "_segment")
    return labelled.withColumn("month_start_date", month_start("full_date"))


def _zero_money() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def line_count() -> Column:
    return F.count(F.lit(1)).alias("order_line_count")


def invoice_count() -> Column:
    return F.count_distinct("invoice_no").alias("invoice_count")


def sold_quantity() -> Column:
    q = F.col("quantity")
    return F.coalesce(F.sum(F.when(q > 0, q).otherwise(0)), F.lit(0)).cast("bigint").alias("sold_quantity")


def returned_quantity() -> Column:
    q = F.col("quantity")
    total = F.abs(F.sum(F.when(q < 0, q).otherwise(0)))
    return F.coalesce(total, F.lit(0)).cast("bigint").alias("returned_or_adjusted_quantity")


def gross_amount() -> Column:
    a = F.col("line_amount")
    cond = (a > 0) & ~F.col("is_return_or_adjustment")
    return F.coalesce(F.sum(F.when(cond, a).otherwise(_zero_money())), _zero_money()).alias(
        "gross_sales_amount"
    )


def return_amount() -> Column:
    a = F.col("line_amount")
    cond = F.col("is_return_or_adjustment") | (a < 0)
    return F.coalesce(F.sum(F.when(cond, a).otherwise(_zero_money())), _zero_money()).alias(
        "return_adjustment_amount"
    )


def net_amount(name: str = "net_sales_amount") -> Column:
    return F.sum("line_amount").alias(name)


def activity_counts() -> list[Column]:
    """Lines, distinct invoices (cancellations included) and distinct products."""
    return [line_count(), invoice_count(), F.count_distinct("product_sk").alias("distinct_product_count")]


def conditional_distinct_counts() -> list[Column]:
    """Distinct known customer versions and distinct cancellation invoices."""
    return [
        F.count_distinct(F.when(F.col("customer_sk") != UNKNOWN_SK, F.col("customer_sk"))).alias(
            "known_customer_count"
        ),
        F.count_distinct(F.when(F.col("is_cancellation_invoice"), F.col("invoice_no"))).alias(
            "cancellation_invoice_count"
        ),
    ]


def quantity_split() -> list[Column]:
    return [sold_quantity(), returned_quantity()]


def revenue_split() -> list[Column]:
    return [gross_amount(), return_amount(), net_amount()]


def mart_monthly_sales(fact: DataFrame, dates: DataFrame, customers: DataFrame) -> DataFrame:
    """Ten measures per calendar month and customer-version country, in one aggregation."""
    sales = dated_sales(fact, dates, customers)
    grouped = sales.groupBy("month_start_date", "year", "month_number", "month_name", "country").agg(
        *activity_counts(), *conditional_distinct_counts(), *quantity_split(), *revenue_split()
    )
    return grouped.select(
        month_key_hash("month_start_date", "country").alias("monthly_sales_sk"),
        *MART_COLUMNS[1:],
    )
