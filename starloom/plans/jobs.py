"""Runnable jobs. Each takes a SparkSession and the folder holding the input tables
(``invoice_lines``, ``customer_history``, ``segment_overrides``, ``snapshot_runs`` as Parquet)
and returns its result as a DataFrame. Jobs that store tables write them under the shared
warehouse root (``starloom.warehouse.dir``, else ``spark.checkpoint.dir``), always to a new
folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators import profiling, quality, sketches
from starloom.operators.scd import checked_history, ts_literal
from starloom.plans import history_reports, reports, staging, warehouse
from starloom.plans.delta import StoredWarehouse, landed_since
from starloom.plans.pipeline import (
    DECLARED_CHECKS,
    RetailWarehouse,
    build_warehouse,
    run_models,
)
from starloom.plans.snapshots import (
    HISTORY_COLUMNS,
    replay_history,
    run_time,
    run_times,
    snapshot_from_lines,
)
from starloom.session import new_location, shared_root
from starloom.sources.feed import EXPORT_HEADER, RAW_TEXT_COLUMNS, publish_view, read_csv_text, read_table
from starloom.sources.parts import PartedTable
from starloom.sources.store import BuildStore

__all__ = ["build_warehouse", "run_models"]

# Columns that a refresh of the mart reports.
REFRESH_COLUMNS = ["monthly_sales_sk", "month_start_date", "country", "order_line_count", "invoice_count", "net_sales_amount"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def ingest_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Loads the CSV export in ``path`` into the feed table, every column as text, for staging to read.

    The stored table is exposed to SQL as the view ``invoice_lines``.
    """
    export = read_csv_text(spark, path, EXPORT_HEADER)
    store = BuildStore(spark, f"{shared_root(spark)}/feed")
    feed = store.write("invoice_lines", export.toDF(*RAW_TEXT_COLUMNS))
    store.publish()
    return publish_view(feed, "invoice_lines")


# Staging ------------------------------------------------------------------------------------


def stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated, flagged lines, stored for the dimension and fact builds."""
    return RetailWarehouse(spark, folder).staged


def stage_customers(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """One row per customer with latest country and segment (optionally as of a time)."""
    return staging.stage_customers(
        _raw(spark, folder), read_table(spark, folder, "segment_overrides"), as_of
    )


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product code with its best name."""
    return staging.stage_products(_raw(spark, folder))


def validate_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with problems, written to a quarantine table and returned from it."""
    store = BuildStore(spark, new_location(spark, "quarantine"))
    return store.write("invoice_lines_quarantine", staging.validate_raw_lines(_raw(spark, folder)))


# Star schema ----------------------------------------------------------------------------------


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return RetailWarehouse(spark, folder).published("dim_product")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return RetailWarehouse(spark, folder).published("dim_date")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return RetailWarehouse(spark, folder).published("dim_customer")


def fact_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return RetailWarehouse(spark, folder).published("fact_orders")


def mart_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship monthly sales mart, built and stored with its dimensions."""
    return RetailWarehouse(spark, folder).published("mart_monthly_sales")


def publish_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the fact partitioned by invoice month and reports each partition's contents."""
    wh = RetailWarehouse(spark, folder)
    by_month = wh.fact_orders.withColumn("month_start_date", month_start("invoice_timestamp"))
    stored = wh.store.write("fact_orders_by_month", by_month, partition_by=["month_start_date"])
    wh.store.publish()
    return stored.groupBy(F.col("month_start_date").cast("date").alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("line_amount").alias("net_amount")
    )


def _loaded_before(spark: SparkSession, folder: str, since: datetime | None, root: str | None) -> StoredWarehouse:
    """The warehouse as the last load under ``root`` left it. Without one, it is built from the lines
    that had landed before ``since`` and the stored customer history."""
    where = root or new_location(spark, "loads")
    stored = StoredWarehouse.current(spark, where)
    if stored is not None:
        return stored
    raw = _raw(spark, folder)
    earlier = raw if since is None else raw.where(F.col("loaded_at") < ts_literal(since))
    return StoredWarehouse.first_load(spark, where, earlier, read_table(spark, folder, "customer_history"))


def load_landed_lines(
    spark: SparkSession, folder: str, since: datetime = datetime(2023, 6, 1), run_id: int = 10, root: str | None = None
) -> DataFrame:
    """The nightly load of the lines that landed since the last load, with a snapshot run: how many
    rows of each table it added and changed. A later call with the same ``root`` goes on from there."""
    stored = _loaded_before(spark, folder, since, root)
    landed = landed_since(_raw(spark, folder), stored.landed_before if root and stored.landed_before else since)
    as_of = run_time(read_table(spark, folder, "snapshot_runs"), run_id)
    return stored.load(landed, read_table(spark, folder, "segment_overrides"), as_of)[1].counts


def reassign_fact_customers(spark: SparkSession, folder: str, run_id: int = 7, root: str | None = None) -> DataFrame:
    """Moves stored facts to the customer versions of a new snapshot run, and returns those moved."""
    stored = _loaded_before(spark, folder, None, root)
    as_of = run_time(read_table(spark, folder, "snapshot_runs"), run_id)
    now, result = stored.load(_raw(spark, folder).limit(0), read_table(spark, folder, "segment_overrides"), as_of)
    versions = now.store.read("dim_customer")
    moved = result.moved
    for which in ("old", "new"):
        ids = versions.select(F.col("customer_sk").alias(f"{which}_version"), F.col("customer_version_id").alias(f"{which}_version_id"))
        moved = moved.join(ids, f"{which}_version")
    return moved.select(*staging.LINE_KEY, "old_version_id", "new_version_id")


def refresh_mart_months(
    spark: SparkSession, folder: str, since: datetime = datetime(2023, 6, 1), root: str | None = None
) -> DataFrame:
    """Adds the lines landed since the last load, under the customer history as it is, and returns the
    mart of the months they belong to. All other months of the published mart stay as they were."""
    stored = _loaded_before(spark, folder, since, root)
    landed = landed_since(_raw(spark, folder), stored.landed_before if root and stored.landed_before else since)
    now, result = stored.load(landed)
    return now.mart.read(result.landed_months).select(*REFRESH_COLUMNS)


def reconcile_mart_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    wh = RetailWarehouse(spark, folder)
    return quality.reconcile_totals(wh.sales, "line_amount", wh.mart, "net_sales_amount")


def unmatched_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    wh = RetailWarehouse(spark, folder)
    return reports.unmatched_customer_lines(wh.keyed_lines, wh.history)


# Checks ---------------------------------------------------------------------------------------


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All 28 declared checks over freshly built tables, stored and reported."""
    return RetailWarehouse(spark, folder).checks()


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    tables = RetailWarehouse(spark, folder).star()
    parts = [
        quality.check_unique(tables[c.table], c.column).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col(c.column).cast("string").alias("key_value"),
            "occurrences",
        )
        for c in DECLARED_CHECKS
        if c.kind == "unique"
    ]
    return _union(parts)


def check_not_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    tables = RetailWarehouse(spark, folder).star()
    checks = [c for c in DECLARED_CHECKS if c.kind == "not_null"]
    results = quality.run_checks(tables, checks)
    return results.select("table_name", "column_name", F.col("failing_count").alias("null_count"))


def check_fact_relationships(spark: SparkSession, folder: str) -> DataFrame:
    tables = RetailWarehouse(spark, folder).star()
    parts = []
    for c in DECLARED_CHECKS:
        if c.kind != "relationships":
            continue
        orphans = quality.orphan_keys(tables[c.table], c.column, tables[c.parent], c.parent_column)
        parts.append(
            orphans.select(
                F.lit(c.column).alias("column_name"),
                F.col(c.column).cast("bigint").alias("key_value"),
                F.col("row_count").alias("fact_row_count"),
            )
        )
    return _union(parts)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    wh = RetailWarehouse(spark, folder)
    tables = {"dim_customer": wh.dim_customer, "mart_monthly_sales": wh.mart}
    parts = [
        quality.check_accepted_values(tables[c.table], c.column, c.values).select(
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col(c.column).cast("string").alias("bad_value"),
            "row_count",
        )
        for c in DECLARED_CHECKS
        if c.kind == "accepted_values"
    ]
    return _union(parts)


def check_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.history_problems(read_table(spark, folder, "customer_history"))


# Snapshot runs --------------------------------------------------------------------------------


def snapshot_customers(spark: SparkSession, folder: str, run_id: int = 7) -> DataFrame:
    """One snapshot run over the stored history, written to a new location."""
    wh = RetailWarehouse(spark, folder)
    merged = snapshot_from_lines(wh.history, wh.lines, wh.overrides, run_time(wh.runs, run_id))
    return wh.store.write("customer_snapshot", checked_history(merged).select(*HISTORY_COLUMNS))


def replay_snapshot_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The history rebuilt from nothing by every scheduled run, in one pass over the feed."""
    wh = RetailWarehouse(spark, folder)
    cutoffs = [t for _, t in run_times(wh.runs)]
    return wh.store.write("customer_snapshot", replay_history(wh.raw, wh.overrides, cutoffs))


def resume_snapshot_runs(
    spark: SparkSession, folder: str, from_run: int = 7, root: str | None = None
) -> DataFrame:
    """Applies every run from ``from_run`` on to the stored history, recording progress under
    ``root``; a later call with the same root goes on after the last run applied."""
    from starloom.plans.incremental import SnapshotSchedule

    wh = RetailWarehouse(spark, folder)
    schedule = SnapshotSchedule(spark, root or new_location(spark, "snapshot_schedule"))
    return schedule.run(wh.history, wh.raw, wh.overrides, wh.runs, from_run)


# Warehouse loads ------------------------------------------------------------------------------

# run_models and build_warehouse are defined in starloom.plans.pipeline and re-exported here.


# Reports over the star schema -----------------------------------------------------------------


def daily_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sales_by_country(RetailWarehouse(spark, folder).dated_sales)


def weekly_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_sales_by_country(RetailWarehouse(spark, folder).dated_sales)


def monthly_sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_by_segment(RetailWarehouse(spark, folder).dated_sales)


def monthly_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = RetailWarehouse(spark, folder)
    return reports.monthly_product_sales(wh.dated_sales, wh.dim_product)


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    wh = RetailWarehouse(spark, folder)
    return reports.top_products_per_month(reports.monthly_product_sales(wh.dated_sales, wh.dim_product))


def quarterly_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_sales_rollup(RetailWarehouse(spark, folder).dated_sales)


def year_over_year_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_over_year_monthly(RetailWarehouse(spark, folder).mart)


def running_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_net_sales(RetailWarehouse(spark, folder).mart)


def cancellation_rate_by_month_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate_by_month_country(RetailWarehouse(spark, folder).mart)


def guest_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.guest_sales_share(RetailWarehouse(spark, folder).dated_sales)


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    wh = RetailWarehouse(spark, folder)
    return reports.product_return_rate(
        warehouse.lines_with_product_and_day(wh.staged, wh.dim_product, wh.dim_date)
    )


def reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products and customers per month, quarter and year, from stored bitmaps of the months."""
    wh = RetailWarehouse(spark, folder)
    return reports.reach_by_period(wh.store.write("monthly_reach", reports.monthly_reach(wh.dated_sales)))


def sales_restated_by_current_country(spark: SparkSession, folder: str) -> DataFrame:
    wh = RetailWarehouse(spark, folder)
    return reports.sales_restated_by_current_country(wh.sales, wh.dim_customer)


# Reports over staged lines --------------------------------------------------------------------


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_order_lines(_raw(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines with their repeats, for results that these cannot change."""
    return staging.parse_lines(_raw(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_retention(_parsed(spark, folder))


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_customers_by_month(_parsed(spark, folder))


def invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invoice_summary(_staged(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_summary(_staged(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_lifetime_value(_staged(spark, folder))


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_name_variants(_parsed(spark, folder))


def price_points_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_points_per_product(_staged(spark, folder))


def return_to_sale_match(spark: SparkSession, folder: str) -> DataFrame:
    return reports.return_to_sale_match(_staged(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return reports.products_bought_together(_staged(spark, folder))


def late_lines_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_lines_by_month(_raw(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_line_report(_raw(spark, folder))


# History and dimension merges -----------------------------------------------------------------


def customer_country_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history_reports.customer_country_changes(read_table(spark, folder, "customer_history"))


def history_as_of(spark: SparkSession, folder: str, as_of: datetime = datetime(2021, 12, 1)) -> DataFrame:
    """The customer dimension as it stood at ``as_of``, for audits."""
    history = read_table(spark, folder, "customer_history")
    return warehouse.dim_customer(history_reports.history_as_of(history, as_of))


def scd0_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "customer_history")
    return history_reports.scd0_customer_country(history, stage_customers(spark, folder))


def scd1_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "customer_history")
    return history_reports.scd1_customer_country(history, stage_customers(spark, folder))


def scd3_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "customer_history")
    return history_reports.scd3_customer_segment(history, stage_customers(spark, folder))


def upsert_product_keys(spark: SparkSession, folder: str, run_id: int = 6) -> DataFrame:
    """Merges new and renamed products into the product dimension of an earlier cut,
    writing the merged dimension to a new location."""
    raw = _raw(spark, folder)
    cut = run_time(read_table(spark, folder, "snapshot_runs"), run_id)
    from starloom.functions.parse import parse_timestamp

    earlier = raw.where(parse_timestamp("invoice_date") < ts_literal(cut))
    store = BuildStore(spark, new_location(spark, "product_keys"))
    existing = store.write("dim_product", warehouse.dim_product(staging.stage_products(earlier)))
    merged = history_reports.upsert_product_keys(existing, staging.stage_products(raw))
    return store.write("dim_product_merged", merged)


# Profiling ------------------------------------------------------------------------------------


def profile_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_all(_raw(spark, folder))


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.infer_text_types(_raw(spark, folder), profiling.RAW_COLUMNS)


def profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_summary(_raw(spark, folder))


def profile_entities(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_entities(_raw(spark, folder))


def profile_feed_by_arrival_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The raw profile as it stood at the end of each arrival day. What each day needs is stored, so a
    later call with the same ``root`` reads only the lines of the last stored day and after."""
    where = root or new_location(spark, "daily_profiles")
    last = BuildStore.current(spark, where)
    raw, stored, again = _raw(spark, folder), None, []
    if last is not None:
        stored = PartedTable.stored(last, "daily_profiles", "arrival_date")
        newest = max(stored.homes, default=None)
        if newest is not None:
            raw, again = raw.where(F.col("loaded_at") >= F.lit(newest).cast("timestamp_ntz")), [newest]
    store = BuildStore(spark, where)
    days = PartedTable.write(store, "daily_profiles", "arrival_date", profiling.daily_profiles(raw), stored, again)
    store.publish()
    return profiling.profiles_to_date(days.read())


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_nulls(_raw(spark, folder))


def profile_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_cancellations(_raw(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_duplicates(_raw(spark, folder), profiling.RAW_COLUMNS)


def preview_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.preview(_raw(spark, folder).select(*profiling.RAW_COLUMNS), 5)


def anomaly_samples(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.anomaly_samples(_raw(spark, folder), 20)


# Sketches and samples -------------------------------------------------------------------------


def _line_country() -> Column:
    return F.coalesce(F.col("country"), F.lit(staging.UNKNOWN_COUNTRY))


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    lines = _parsed(spark, folder).where(F.col("invoice_timestamp").isNotNull())
    keys = [month_start("invoice_timestamp").alias("month_start_date"), _line_country().alias("country")]
    return sketches.approx_distinct(lines, keys, "customer_id").withColumnRenamed("estimate", "customer_estimate")


def approx_line_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    lines = _staged(spark, folder).where(F.col("line_amount").isNotNull())
    q = sketches.approx_quantiles(lines, [_line_country().alias("country")], "line_amount", [0.5, 0.9, 0.99])
    return q.select("country", "line_count", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(_staged(spark, folder), "stock_code", 0.01)


def sample_lines_by_country(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    cols = staging.LINE_KEY + ["line_amount"]
    lines = _staged(spark, folder).select(*[_line_country().alias("country") if c == "country" else F.col(c) for c in cols])
    return sketches.stratified_sample(lines, "country", 0.01, seed, cols)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Streaming ------------------------------------------------------------------------------------


# Each stream keeps its table and progress under ``root``: a later call with the same root goes
# on where the last one stopped. Without a root it starts anew.


def _stream_locations(spark: SparkSession, name: str, root: str | None) -> tuple[str, str]:
    base = (root or new_location(spark, "streams", name)).rstrip("/")
    return f"{base}/table", f"{base}/checkpoint"


def stream_stage_order_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stages the feed as a stream into an appended table; repeats dropped however late."""
    from starloom.streaming import jobs as streams

    table, ckpt = _stream_locations(spark, "stage_order_lines", root)
    return streams.stream_stage_order_lines(spark, folder, table, ckpt)


def stream_daily_country_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily sales per line country, upserted by day as lines arrive."""
    from starloom.streaming import jobs as streams

    table, ckpt = _stream_locations(spark, "daily_country_sales", root)
    return streams.stream_daily_country_sales(spark, folder, table, ckpt)


def stream_late_line_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One alert per staged line whose first copy landed more than a day late."""
    from starloom.streaming import jobs as streams

    table, ckpt = _stream_locations(spark, "late_line_alerts", root)
    return streams.stream_late_line_alerts(spark, folder, table, ckpt)


def stream_customer_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Customer history kept current from the arriving feed, one snapshot per midnight."""
    from starloom.streaming.snapshots import stream_customer_snapshot as run

    state, ckpt = _stream_locations(spark, "customer_snapshot", root)
    overrides = read_table(spark, folder, "segment_overrides")
    return run(spark, folder, overrides, state, ckpt)
