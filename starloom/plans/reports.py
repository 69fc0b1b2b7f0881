"""Reports over the staged lines and the star schema.

Reports that speak of customer country use the customer version's country at sale time, as
the monthly mart does; reports that speak of order-line country use the line's own country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, week_start
from starloom.operators.bitmaps import key_bitmaps, merged_counts
from starloom.plans.warehouse import (
    UNKNOWN_SK,
    gross_amount,
    invoice_count,
    line_count,
    net_amount,
    return_amount,
    quantity_split,
    returned_quantity,
    sold_quantity,
)


def _money_total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)"))


def daily_sales_by_country(sales: DataFrame) -> DataFrame:
    """Per day and customer country: lines, invoices and the three amounts of the mart."""
    return sales.groupBy("full_date", "country").agg(
        line_count(), invoice_count(), gross_amount(), return_amount(), net_amount()
    )


def weekly_sales_by_country(sales: DataFrame) -> DataFrame:
    """Per Monday-starting week and customer country: lines, invoices, sold quantity, net."""
    return sales.groupBy(week_start("full_date").alias("week_start_date"), "country").agg(
        line_count(), invoice_count(), sold_quantity(), net_amount()
    )


def monthly_sales_by_segment(sales: DataFrame) -> DataFrame:
    """Per month and the customer segment in force at sale time."""
    known = F.count_distinct(F.when(F.col("customer_sk") != UNKNOWN_SK, F.col("customer_sk")))
    return sales.groupBy("month_start_date", "customer_segment").agg(
        line_count(), known.alias("known_customer_count"), net_amount()
    )


def monthly_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and product key (NULL as its own group) with the product's code."""
    per = sales.groupBy("month_start_date", "product_sk").agg(
        line_count(), sold_quantity(), returned_quantity(), net_amount()
    )
    codes = products.select("product_sk", "stock_code")
    return per.join(codes, "product_sk", "left").select(
        "month_start_date",
        "product_sk",
        "stock_code",
        "order_line_count",
        "sold_quantity",
        "returned_or_adjusted_quantity",
        "net_sales_amount",
    )


def top_products_per_month(product_sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net sales per month (ties by code).

    ``row_number <= k`` over a per-month window is planned with a group limit, so each task
    keeps only its own top ``k`` per month before the shuffle.
    """
    ranked = product_sales.where(F.col("product_sk").isNotNull() & F.col("net_sales_amount").isNotNull())
    w = Window.partitionBy("month_start_date").orderBy(
        F.col("net_sales_amount").desc(), F.col("stock_code").asc_nulls_last()
    )
    out = ranked.withColumn("sales_rank", F.row_number().over(w)).where(F.col("sales_rank") <= k)
    return out.select("month_start_date", "sales_rank", "product_sk", "stock_code", "net_sales_amount")


def quarterly_sales_rollup(sales: DataFrame) -> DataFrame:
    """Net sales by (year, quarter, country) with quarter, year and grand subtotals."""
    rolled = sales.rollup("year", "quarter", "country").agg(
        F.grouping_id().alias("_g"), line_count(), net_amount()
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("country"))
        .when(F.col("_g") == 1, F.lit("quarter"))
        .when(F.col("_g") == 3, F.lit("year"))
        .otherwise(F.lit("total"))
    )
    rows = rolled.select(level.alias("level"), "year", "quarter", "country", "order_line_count", "net_sales_amount")
    # Without any sale a rollup has no total either, so an empty one is added to the few rows there are.
    values = {"level": F.lit("total"), "order_line_count": F.lit(0)}
    none = sales.sparkSession.range(1).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema])
    return rows.unionByName(none).groupBy("level", "year", "quarter", "country").agg(
        F.sum("order_line_count").alias("order_line_count"), F.sum("net_sales_amount").cast("decimal(28,2)").alias("net_sales_amount")
    )


def year_over_year_monthly(mart: DataFrame) -> DataFrame:
    """Each mart row beside the same country's row twelve months earlier."""
    now = mart.select("month_start_date", "country", "net_sales_amount")
    before = mart.select(
        F.add_months("month_start_date", 12).alias("month_start_date"),
        "country",
        F.col("net_sales_amount").alias("prior_year_net"),
    )
    j = now.join(before, ["month_start_date", "country"], "left")
    growth = F.when(
        F.col("prior_year_net") != 0,
        F.col("net_sales_amount").cast("double") / F.col("prior_year_net").cast("double") - 1,
    )
    return j.select("month_start_date", "country", "net_sales_amount", "prior_year_net", growth.alias("growth"))


def running_net_sales(mart: DataFrame) -> DataFrame:
    """Cumulative net sales per country, month by month (NULL months skipped)."""
    w = Window.partitionBy("country").orderBy("month_start_date").rowsBetween(Window.unboundedPreceding, 0)
    return mart.select(
        "month_start_date",
        "country",
        "net_sales_amount",
        F.coalesce(F.sum("net_sales_amount").over(w), F.lit(0)).cast("decimal(38,2)").alias("cumulative_net"),
    )


def cancellation_rate_by_month_country(mart: DataFrame) -> DataFrame:
    """Share of invoices cancelled per mart row."""
    rate = F.when(
        F.col("invoice_count") != 0,
        F.col("cancellation_invoice_count").cast("double") / F.col("invoice_count").cast("double"),
    )
    return mart.select(
        "month_start_date", "country", "invoice_count", "cancellation_invoice_count", rate.alias("cancellation_rate")
    )


def guest_sales_share(sales: DataFrame) -> DataFrame:
    """Per month: total net, net of unknown customers, and their share."""
    unknown = F.col("customer_sk") == UNKNOWN_SK
    per = sales.groupBy("month_start_date").agg(
        _money_total("line_amount").alias("total_net"),
        F.coalesce(F.sum(F.when(unknown, F.col("line_amount"))), F.lit(0).cast("decimal(28,2)")).alias("unknown_net"),
    )
    share = F.when(
        F.col("total_net") != 0, F.col("unknown_net").cast("double") / F.col("total_net").cast("double")
    )
    return per.select(
        "month_start_date",
        F.col("total_net").cast("decimal(28,2)"),
        F.col("unknown_net").cast("decimal(28,2)"),
        share.alias("unknown_share"),
    )


def sales_restated_by_current_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales by (country at sale time, customer's current country)."""
    versions = customers.where(F.col("customer_sk") != UNKNOWN_SK)
    current = (
        versions.where(F.col("is_current"))
        .groupBy("customer_id")
        .agg(F.max(F.struct("valid_from", "customer_sk", "country")).alias("_c"))
        .select("customer_id", F.col("_c.country").alias("current_country"))
    )
    hist = versions.select("customer_sk", "customer_id", F.col("country").alias("historical_country"))
    f = fact.where(F.col("customer_sk") != UNKNOWN_SK).select("customer_sk", "line_amount")
    j = f.join(hist, "customer_sk").join(current, "customer_id", "left")
    return j.groupBy(
        "historical_country", F.coalesce(F.col("current_country"), F.lit("Unknown")).alias("current_country")
    ).agg(F.count(F.lit(1)).alias("line_count"), net_amount())


def unmatched_customer_lines(fact_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Known customers with sales that found no customer version at the time of sale."""
    lost = fact_lines.where(
        F.col("customer_id").isNotNull()
        & F.col("invoice_timestamp").isNotNull()
        & (F.col("customer_sk") == UNKNOWN_SK)
    )
    per = lost.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("invoice_timestamp").alias("first_unmatched_timestamp"),
        F.max("invoice_timestamp").alias("last_unmatched_timestamp"),
    )
    known = history.select("customer_id").distinct().withColumn("has_any_version", F.lit(True))
    return per.join(known, "customer_id", "left").select(
        "customer_id",
        "line_count",
        "first_unmatched_timestamp",
        "last_unmatched_timestamp",
        F.coalesce(F.col("has_any_version"), F.lit(False)).alias("has_any_version"),
    )


def product_return_rate(lines: DataFrame) -> DataFrame:
    """Quantities sold and returned per month and product, and returned per sold. A return counts
    in its own month, so a rate can exceed 1; it is NULL when nothing was sold."""
    known = lines.where(F.col("date_sk").isNotNull() & F.col("product_sk").isNotNull())
    per = known.groupBy(month_start("invoice_timestamp").alias("month_start_date"), "product_sk", "stock_code").agg(
        *quantity_split()
    )
    sold = F.when(F.col("sold_quantity") > 0, F.col("sold_quantity").cast("double"))
    return per.withColumn("return_rate", F.col("returned_or_adjusted_quantity").cast("double") / sold)


# Reports over staged lines --------------------------------------------------------------------


def customer_lifetime_value(lines: DataFrame) -> DataFrame:
    """Net spend per customer and month with lines, and its total up to that month."""
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_timestamp").isNotNull())
    monthly = dated.groupBy("customer_id", month_start("invoice_timestamp").alias("month_start_date")).agg(
        F.sum("line_amount").cast("decimal(28,2)").alias("net_amount")
    )
    so_far = Window.partitionBy("customer_id").orderBy("month_start_date").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum("net_amount").over(so_far), F.lit(0)).cast("decimal(38,2)")
    return monthly.withColumn("lifetime_net_amount", total)


def _first_months(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("invoice_timestamp").isNotNull())
    return dated.groupBy("customer_id").agg(month_start(F.min("invoice_timestamp")).alias("cohort_month"))


def new_customers_by_month(staged: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase."""
    return (
        _first_months(staged)
        .groupBy(F.col("cohort_month").alias("month_start_date"))
        .agg(F.count(F.lit(1)).alias("new_customer_count"))
    )


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Per first-purchase month and later month: active customers of the cohort and its size."""
    cohorts = _first_months(staged)
    active = (
        staged.where(F.col("customer_id").isNotNull() & F.col("invoice_timestamp").isNotNull())
        .select("customer_id", month_start("invoice_timestamp").alias("activity_month"))
        .distinct()
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customer_count"))
    )
    months = F.months_between("activity_month", "cohort_month").cast("int")
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", months.alias("months_since"), "active_customer_count", "cohort_size"
    )


def invoice_summary(staged: DataFrame) -> DataFrame:
    """One row per invoice number: time, customer, size and value."""
    lines = staged.where(F.col("invoice_no").isNotNull())
    return lines.groupBy("invoice_no").agg(
        F.min("invoice_timestamp").alias("invoice_timestamp"),
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("stock_code").alias("distinct_product_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.sum("line_amount").alias("net_amount"),
        F.first(F.substring("invoice_no", 1, 1).isin("C", "c")).alias("is_cancellation"),
    )


def customer_summary(staged: DataFrame) -> DataFrame:
    """Lifetime activity per known customer."""
    lines = staged.where(F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id").agg(
        F.min("invoice_timestamp").alias("first_invoice_timestamp"),
        F.max("invoice_timestamp").alias("last_invoice_timestamp"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.count_distinct(F.when(F.col("is_cancellation_invoice"), F.col("invoice_no"))).alias(
            "cancellation_invoice_count"
        ),
        F.sum("line_amount").alias("net_amount"),
        F.count_distinct("country").alias("distinct_country_count"),
    )


def product_name_variants(staged: DataFrame) -> DataFrame:
    """Codes sold under at least two names, with the names in code-point order."""
    named = staged.where(F.col("stock_code").isNotNull() & F.col("product_name").isNotNull())
    per = named.groupBy("stock_code").agg(F.array_sort(F.collect_set("product_name")).alias("names"))
    return per.select("stock_code", F.size("names").cast("bigint").alias("name_count"), "names").where(
        F.col("name_count") >= 2
    )


def price_points_per_product(staged: DataFrame) -> DataFrame:
    """Each distinct positive sale price of each code, first and last charged."""
    sales = staged.where(
        F.col("stock_code").isNotNull() & (F.col("unit_price") > 0) & ~F.col("is_return_or_adjustment")
    )
    return sales.groupBy("stock_code", "unit_price").agg(
        F.min("invoice_timestamp").alias("first_seen"),
        F.max("invoice_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("line_count"),
    )


def return_to_sale_match(staged: DataFrame) -> DataFrame:
    """Each customer return matched to the latest earlier sale of the code to the customer.

    An as-of join in two levels, so that a customer who buys one product very often is never
    handled as one whole group:

    * Within a day, returns and sales of one (customer, code) are merged in time order, returns
      first at equal times, and a running ``max`` over the sales seen so far gives the latest
      earlier sale of that day.
    * Across days, each (customer, code, day) keeps only its latest sale (a partial
      aggregation), and a running ``max`` over earlier days gives the latest sale before the
      return's day.

    The later of the two wins; ties on time go to the highest invoice number, then price,
    then quantity.
    """
    keys = ["customer_id", "stock_code"]
    keyed = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_timestamp").isNotNull()
    cols = ["customer_id", "stock_code", "invoice_timestamp", "invoice_no", "quantity", "unit_price"]
    day = F.col("invoice_timestamp").cast("date").alias("_day")
    is_return = F.col("is_cancellation_invoice") & (F.col("quantity") < 0)
    is_sale = ~F.col("is_return_or_adjustment") & (F.col("quantity") > 0)
    both = staged.where(keyed & (is_return | is_sale)).select(*cols, day, F.when(is_return, 0).otherwise(1).alias("_kind"))
    sale = F.struct("invoice_timestamp", "invoice_no", "unit_price", "quantity")

    same_day_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("invoice_timestamp", "_kind", "invoice_no", "unit_price", "quantity")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    same_day = both.withColumn("_same", F.max(F.when(F.col("_kind") == 1, sale)).over(same_day_window)).where(
        F.col("_kind") == 0
    )

    # One row per (customer, code, day) with a line of either kind: the day's latest sale.
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = both.groupBy(*keys, "_day").agg(F.max(F.when(F.col("_kind") == 1, sale)).alias("_best"))
    prior = per_day.select(*keys, "_day", F.max("_best").over(earlier).alias("_prior"))
    matched = same_day.join(prior, [*keys, "_day"], "left").withColumn(
        "_m", F.greatest(F.col("_same"), F.col("_prior"))
    )
    return matched.select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_timestamp",
        "quantity",
        "unit_price",
        F.col("_m.invoice_no").alias("matched_invoice_no"),
        F.col("_m.invoice_timestamp").alias("matched_invoice_timestamp"),
        F.col("_m.quantity").alias("matched_quantity"),
    )


def monthly_reach(sales: DataFrame) -> DataFrame:
    """Bitmaps of the products and known customer versions of each month and country."""
    by = ["month_start_date", "country"]
    kinds = {"product": "product_sk", "customer": "customer_sk"}
    keys = sales.select(*by, F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).cast("bigint").alias("key")) for k, c in kinds.items()])))
    return key_bitmaps(keys, [*by, "kind"], "key")


def reach_by_period(months: DataFrame) -> DataFrame:
    """Exact distinct products and known customer versions per country for every month, quarter and year,
    merged from :func:`monthly_reach` without reading the sales again."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month_start_date", p).alias("period_start_date")) for p in ("month", "quarter", "year")])
    by = ["period", "period_start_date", "country"]
    counts = merged_counts(months.select("country", "kind", "block", "bits", F.inline(starts)), [*by, "kind"], "n")

    def of(kind: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    return counts.groupBy(*by).agg(of("product").alias("distinct_product_count"), of("customer").alias("known_customer_count"))


# Reports over the raw feed ----------------------------------------------------------------------


def late_lines_by_month(raw: DataFrame) -> DataFrame:
    """Per invoice month: raw lines, lines landing more than 24 hours late, and the longest
    delay in hours. Rows whose time does not parse are left out."""
    from starloom.functions.parse import parse_timestamp

    timed = raw.select(parse_timestamp("invoice_date").alias("t"), "loaded_at").where(F.col("t").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("t"), F.col("loaded_at"))
    return timed.groupBy(month_start("t").alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(delay > F.lit(24 * 3600 * 1_000_000)).alias("late_line_count"),
        (F.max(delay).cast("double") / 3.6e9).alias("max_delay_hours"),
    )


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Staged lines that several raw rows fold into, with how many raw rows and raw
    spellings each has. Both are counted where one shuffle brings the copies of a line together."""
    from starloom.plans.staging import LINE_KEY, parse_lines
    from starloom.sources.feed import RAW_TEXT_COLUMNS

    lines = parse_lines(raw.select(*[F.col(c).alias(f"_raw_{c}") for c in RAW_TEXT_COLUMNS], *RAW_TEXT_COLUMNS), keep=tuple(f"_raw_{c}" for c in RAW_TEXT_COLUMNS))
    # Text written the usual way follows from the typed value, so only other spellings travel with it.
    usual = {c: F.col(c).cast("string") for c in LINE_KEY} | {"customer_id": F.concat(F.col("customer_id").cast("string"), F.lit(".0"))}
    spelled = {f"_raw_{c}": F.when(~F.col(f"_raw_{c}").eqNullSafe(usual[k]), F.col(f"_raw_{c}")) for c, k in zip(RAW_TEXT_COLUMNS, LINE_KEY)}
    together = lines.select(*LINE_KEY, *[text.alias(c) for c, text in spelled.items()]).repartition(*LINE_KEY)
    spellings = together.groupBy(*LINE_KEY, *spelled).agg(F.count(F.lit(1)).alias("_n"))
    per = spellings.groupBy(*LINE_KEY).agg(
        F.sum("_n").cast("bigint").alias("raw_row_count"), F.count(F.lit(1)).alias("raw_variant_count")
    )
    return per.where(F.col("raw_row_count") > 1)


def products_bought_together(staged: DataFrame) -> DataFrame:
    """How many invoices hold each two products, and how far that exceeds chance (``lift``).

    Each invoice's different codes are joined with one another by invoice, so a large invoice is
    spread over its rows rather than held whole, and pairs are counted before they are shuffled.
    """
    sold = staged.where("invoice_no is not null and stock_code is not null and not is_return_or_adjustment")
    baskets = sold.select("invoice_no", "stock_code").distinct()
    a, b = (baskets.select("invoice_no", F.col("stock_code").alias(f"stock_code_{x}")) for x in "ab")
    pairs = a.join(b, "invoice_no").where("stock_code_a < stock_code_b").groupBy("stock_code_a", "stock_code_b").agg(F.count("*").alias("invoice_count"))
    holding = baskets.groupBy("stock_code").agg(F.count("*").alias("_n"))
    invoices = baskets.agg(F.count_distinct("invoice_no").cast("double").alias("_all"))
    for x in "ab":
        pairs = pairs.join(holding.select(F.col("stock_code").alias(f"stock_code_{x}"), F.col("_n").alias(f"_{x}")), f"stock_code_{x}")
    lift = F.col("invoice_count") * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.crossJoin(F.broadcast(invoices)).select("stock_code_a", "stock_code_b", "invoice_count", lift.alias("lift"))
