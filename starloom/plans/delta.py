"""Loads of newly landed lines into the stored star schema, without building it anew.

A load stages only the lines that landed since the last one and compares them with the stored months
that they belong to. Stored rows keep their surrogate keys. When a snapshot run changes the customer
history, only lines in the changed spans of time get another customer version. Months with new or
moved lines are written again, with their part of the mart; all others stay in the build that wrote
them. A load is recorded after everything else, so one that fails leaves the state before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import month_start
from starloom.operators.dates import calendar_table
from starloom.operators.joins import resolve_overlapping_versions
from starloom.operators.keys import dense_surrogate_key, fits_broadcast, keep_stored_keys
from starloom.operators.quality import run_checks
from starloom.operators.rows import ascending_nulls_last, latest_first, latest_times, pick_per_key
from starloom.operators.scd import changed_spans, checked_history, ts_literal
from starloom.plans import staging, warehouse
from starloom.plans.pipeline import DECLARED_CHECKS, RECONCILIATION, RetailWarehouse
from starloom.plans.snapshots import HISTORY_COLUMNS, snapshot_from_lines
from starloom.sources.parts import PartedTable
from starloom.sources.store import BuildStore, RecordLog

MONTH = "month_start_date"
_LOAD = T.StructType([
    T.StructField("build_id", T.StringType()),
    T.StructField("landed_before", T.TimestampNTZType()),
    T.StructField("line_keys", T.LongType()),
])


def months_of(lines: DataFrame) -> list[date | None]:
    """The months that lines fall in; at most one value per month reaches the driver."""
    return [r[0] for r in lines.select(F.col(MONTH)).distinct().collect()]


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn(MONTH, month_start("invoice_timestamp"))


def _best_names(lines: DataFrame) -> DataFrame:
    """The newest named line of each product, which stands for all its earlier lines."""
    order = latest_first("invoice_timestamp") + ascending_nulls_last("product_name")
    coded = latest_times(lines.where("stock_code is not null"), ["stock_code", "product_name"], "invoice_timestamp")
    return pick_per_key(coded, ["stock_code"], order, ["product_name", "invoice_timestamp"], where=F.col("product_name").isNotNull())


@dataclass
class LoadResult:
    """What a load did: counts per table, the months of landed lines, and the lines that it moved to
    another customer version (``old_version`` and ``new_version`` are keys of the customer dimension)."""

    counts: DataFrame
    landed_months: list[date | None]
    moved: DataFrame


class StoredWarehouse:
    """The star schema as a load left it."""

    def __init__(self, spark: SparkSession, root: str, build_id: str, landed_before: datetime | None, line_keys: int):
        self.spark, self.root = spark, root
        self.store = BuildStore(spark, root, build_id)
        self.landed_before, self.line_keys = landed_before, line_keys

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> StoredWarehouse | None:
        """The state after the last recorded load under ``root``, or None."""
        row = _loads(spark, root).latest()
        return cls(spark, root, row["build_id"], row["landed_before"], row["line_keys"]) if row else None

    @cached_property
    def lines(self) -> PartedTable:
        """Facts with the columns of their staged lines, by month."""
        return PartedTable.stored(self.store, "fact_lines", MONTH)

    @cached_property
    def mart(self) -> PartedTable:
        return PartedTable.stored(self.store, "mart_monthly_sales", MONTH)

    def tables(self) -> dict[str, DataFrame]:
        """The five tables of the star schema."""
        dims = {t: self.store.read(t) for t in ("dim_product", "dim_date", "dim_customer")}
        return dims | {
            "fact_orders": self.lines.read().select(*warehouse.FACT_COLUMNS),
            "mart_monthly_sales": self.mart.read().select(*warehouse.MART_COLUMNS),
        }

    # loads ---------------------------------------------------------------------------------
    @classmethod
    def first_load(cls, spark: SparkSession, root: str, raw: DataFrame, history: DataFrame) -> StoredWarehouse:
        """Builds everything from the lines ``raw`` and a customer history."""
        store = BuildStore(spark, root)
        kept = store.write("customer_snapshot", history.select(*HISTORY_COLUMNS))
        wh = RetailWarehouse(spark, "", store, history=kept, raw=raw)
        wh.products = staging.stage_products_from_lines(store.write("product_names", _best_names(wh.ordered)))
        lines = PartedTable.write(store, "fact_lines", MONTH, _with_month(wh.fact_lines))
        mart = warehouse.mart_monthly_sales(lines.read().drop(MONTH), wh.dim_date, wh.dim_customer)
        PartedTable.write(store, "mart_monthly_sales", MONTH, mart)
        return cls._recorded(store, _next_landing(raw, None), lines.read().count())

    @classmethod
    def _recorded(cls, store: BuildStore, landed_before: datetime | None, line_keys: int) -> StoredWarehouse:
        store.publish()
        _loads(store.spark, store.root).add((store.build_id, landed_before, line_keys))
        return cls(store.spark, store.root, store.build_id, landed_before, line_keys)

    def load(self, landed: DataFrame, overrides: DataFrame | None = None, as_of: datetime | None = None) -> tuple[StoredWarehouse, LoadResult]:
        """Adds the raw lines ``landed`` and, with ``as_of``, a snapshot run of the customers.

        A copy of a stored line adds nothing, so loading the same lines again changes nothing.
        """
        before, old, store = self, self.tables(), BuildStore(self.spark, self.root)
        staged = store.write("landed_lines", _with_month(staging.stage_order_lines(landed)))
        landed_months = months_of(staged)
        stored = before.lines.read(landed_months).select(*[F.col(c).alias(f"_{c}") for c in staging.LINE_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in staging.LINE_KEY]
        new = store.write("new_lines", staged.join(stored, same, "left_anti"))

        # Dimensions.
        names = store.write("product_names", _best_names(before.store.read("product_names").unionByName(
            new.select("stock_code", "product_name", "invoice_timestamp"))))
        products = store.write("dim_product", keep_stored_keys(
            warehouse.dim_product(staging.stage_products_from_lines(names)), old["dim_product"], "stock_code", "product_sk"))
        span = old["dim_date"].select("full_date").unionByName(new.select(F.col("invoice_timestamp").cast("date").alias("full_date")))
        dates = store.write("dim_date", calendar_table(self.spark, *span.agg(F.min("full_date"), F.max("full_date")).first()))
        history = before.store.read("customer_snapshot")
        if as_of is not None:
            seen = ["customer_id", "invoice_timestamp", "country"]  # three columns of the stored lines
            lines = before.lines.read().select(*seen).unionByName(new.select(*seen))
            history = checked_history(snapshot_from_lines(history, lines, overrides, as_of)).select(*HISTORY_COLUMNS)
        history = store.write("customer_snapshot", history)
        known = F.col("customer_sk") != warehouse.UNKNOWN_SK
        versions = keep_stored_keys(
            warehouse.dim_customer(history).where(known), old["dim_customer"].where(known), "customer_version_id", "customer_sk")
        customers = store.write("dim_customer", versions.unionByName(warehouse.unknown_customer(self.spark)))

        # Facts: those whose customer version changed, and new ones.
        moved = store.write("moved_lines", before._moved(old["dim_customer"].where(known), customers.where(known)))
        top = F.lit(before.line_keys)
        keyed = warehouse.keyed_lines(new.drop(MONTH), products, dates, customers)
        added = dense_surrogate_key(keyed, warehouse.fact_order_key(), "_rank").withColumn("order_line_sk", F.col("_rank") + top).drop("_rank")
        touched = list({*months_of(new), *months_of(moved)})
        kept = warehouse.with_customer_version(before.lines.read(touched).drop("customer_sk"), customers)
        lines = PartedTable.write(store, "fact_lines", MONTH, kept.unionByName(_with_month(added)), before.lines, touched)
        fresh = warehouse.mart_monthly_sales(lines.read(touched).drop(MONTH), dates, customers)
        PartedTable.write(store, "mart_monthly_sales", MONTH, fresh, before.mart, touched)

        # Checks and the record of the load.
        state = StoredWarehouse(self.spark, self.root, store.build_id, None, 0)
        tables = state.tables()
        store.write("check_results", run_checks(tables, DECLARED_CHECKS, RECONCILIATION, ("fact_orders", "line_amount")))
        counts = [_differences(t, k, old[t], tables[t]) for t, k in (("dim_product", "product_sk"), ("dim_date", "date_sk"), ("dim_customer", "customer_sk"))]
        n_new = new.count()
        counts.append(tables["fact_orders"].agg(F.count("*").alias("row_count")).select(
            F.lit("fact_orders").alias("table_name"), F.lit(n_new).cast("bigint").alias("added_count"), F.lit(moved.count()).cast("bigint").alias("changed_count"), "row_count"))
        counts.append(_differences("mart_monthly_sales", "monthly_sales_sk", old["mart_monthly_sales"], tables["mart_monthly_sales"]))
        report = counts[0]
        for c in counts[1:]:
            report = report.unionByName(c)
        report = store.write("load_counts", report.coalesce(1))
        state = self._recorded(store, _next_landing(landed, self.landed_before), self.line_keys + n_new)
        return state, LoadResult(report, landed_months, moved)

    def _moved(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Stored lines in the spans in which their customer has another version than before."""
        segments = (resolve_overlapping_versions(d, "customer_id", "customer_sk") for d in (old, new))
        spans = changed_spans(*segments, "customer_id", "customer_sk").withColumnRenamed("customer_id", "_customer")
        if fits_broadcast(new, warehouse.CUSTOMER_BROADCAST_ROWS):
            spans = F.broadcast(spans)
        at = F.col("invoice_timestamp")
        inside = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
        lines = self.lines.read().select("order_line_sk", MONTH, *staging.LINE_KEY)
        found = lines.join(spans, (F.col("customer_id") == F.col("_customer")) & inside)
        unknown = F.lit(warehouse.UNKNOWN_SK).cast("bigint")
        return found.select(
            *lines.columns, F.coalesce("old_version", unknown).alias("old_version"), F.coalesce("new_version", unknown).alias("new_version"))


def _loads(spark: SparkSession, root: str) -> RecordLog:
    return RecordLog(spark, f"{root.rstrip('/')}/loads", _LOAD)


def _next_landing(raw: DataFrame, before: datetime | None) -> datetime | None:
    """The time from which lines landed after all of ``raw``."""
    last = raw.agg(F.max("loaded_at")).first()[0]
    return max(filter(None, [last and last + timedelta(microseconds=1), before]), default=None)


def _differences(table: str, sk: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """One row with how many rows of ``new`` are new or differ from the one with the same key."""
    was = old.select(F.col(sk).alias("_sk"), F.struct(*sorted(old.columns)).alias("_was"))
    now = new.select(sk, F.struct(*sorted(new.columns)).alias("_now"))
    both = now.join(was, F.col(sk) == F.col("_sk"), "left")
    return both.agg(
        F.count_if(F.col("_sk").isNull()).alias("added_count"), F.count_if(F.col("_sk").isNotNull() & (F.col("_now") != F.col("_was"))).alias("changed_count"),
        F.count("*").alias("row_count"),
    ).select(F.lit(table).alias("table_name"), "*")


def landed_since(raw: DataFrame, since: datetime) -> DataFrame:
    return raw.where(F.col("loaded_at") >= ts_literal(since))
