"""The nightly load: stage once, build and store the star schema, check it, report counts.

:class:`RetailWarehouse` builds each table on first use, stores it in a fresh build folder and
hands out the stored copy, so later steps read Parquet instead of recomputing the lineage.
Nothing is published as current until every table of the build is written.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import in_order, number_stored_rows
from starloom.operators.quality import Check, run_checks
from starloom.operators.scd import checked_history
from starloom.plans import staging, warehouse
from starloom.plans.snapshots import HISTORY_COLUMNS, run_time, snapshot_from_lines
from starloom.session import warehouse_root
from starloom.sources.feed import read_table
from starloom.sources.store import BuildStore

# The warehouse's declared checks: 5 unique, 17 not-null, 3 relationships, 2 accepted-value
# lists, and the reconciliation of mart to fact.
DECLARED_CHECKS = [
    Check("dim_product", "product_sk", "unique"),
    Check("dim_date", "date_sk", "unique"),
    Check("dim_customer", "customer_sk", "unique"),
    Check("fact_orders", "order_line_sk", "unique"),
    Check("mart_monthly_sales", "monthly_sales_sk", "unique"),
    Check("dim_product", "product_sk", "not_null"),
    Check("dim_date", "date_sk", "not_null"),
    Check("dim_customer", "customer_sk", "not_null"),
    Check("dim_customer", "customer_segment", "not_null"),
    Check("fact_orders", "order_line_sk", "not_null"),
    Check("fact_orders", "customer_sk", "not_null"),
    Check("fact_orders", "product_sk", "not_null"),
    Check("fact_orders", "date_sk", "not_null"),
    Check("mart_monthly_sales", "monthly_sales_sk", "not_null"),
    Check("mart_monthly_sales", "month_start_date", "not_null"),
    Check("mart_monthly_sales", "year", "not_null"),
    Check("mart_monthly_sales", "month_number", "not_null"),
    Check("mart_monthly_sales", "month_name", "not_null"),
    Check("mart_monthly_sales", "country", "not_null"),
    Check("mart_monthly_sales", "order_line_count", "not_null"),
    Check("mart_monthly_sales", "invoice_count", "not_null"),
    Check("mart_monthly_sales", "net_sales_amount", "not_null"),
    Check("fact_orders", "customer_sk", "relationships", "dim_customer", "customer_sk"),
    Check("fact_orders", "product_sk", "relationships", "dim_product", "product_sk"),
    Check("fact_orders", "date_sk", "relationships", "dim_date", "date_sk"),
    Check("dim_customer", "customer_segment", "accepted_values", values=("Standard", "Premium", "Unknown")),
    Check("mart_monthly_sales", "month_number", "accepted_values", values=tuple(range(1, 13))),
]
RECONCILIATION = Check("mart_monthly_sales", "net_sales_amount", "reconciliation")

STAR_TABLES = ["dim_product", "dim_date", "dim_customer", "fact_orders", "mart_monthly_sales"]


class RetailWarehouse:
    """Inputs read from one folder and the tables built from them, stored under ``store``.

    ``history`` replaces the stored customer history as the source of the customer dimension,
    and ``raw`` replaces the feed (for example, only the lines landed before some time).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: BuildStore | None = None,
        history: DataFrame | None = None,
        raw: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.store = store or BuildStore(spark, warehouse_root(spark))
        self._history = history
        self._raw = raw

    # inputs -------------------------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        if self._raw is not None:
            return self._raw
        return read_table(self.spark, self.folder, "invoice_lines")

    @cached_property
    def history(self) -> DataFrame:
        if self._history is not None:
            return self._history
        return read_table(self.spark, self.folder, "customer_history")

    @cached_property
    def overrides(self) -> DataFrame:
        return read_table(self.spark, self.folder, "segment_overrides")

    @cached_property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "snapshot_runs")

    # staged --------------------------------------------------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        return self.store.write("stg_order_lines", staging.stage_order_lines(self.raw))

    @cached_property
    def ordered(self) -> DataFrame:
        """The staged lines stored in the order of their fact keys. Builds that store the fact ask for
        them first; then they are the staged lines of the build too."""
        if "staged" in self.__dict__:
            return self.store.write("stg_ordered_lines", in_order(self.staged, warehouse.fact_order_key()))
        self.__dict__["staged"] = self.store.write("stg_order_lines", warehouse.staged_in_fact_order(self.raw))
        return self.staged

    @property
    def lines(self) -> DataFrame:
        """Typed lines for results that repeated lines cannot change: the staged ones if this build has
        them stored, else parsed on the way, which spares sorting out the repeats."""
        return self.staged if "staged" in self.__dict__ else staging.parse_lines(self.raw)

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products_from_lines(self.lines)

    # star schema ---------------------------------------------------------------------------
    @cached_property
    def dim_product(self) -> DataFrame:
        return self.store.write("dim_product", warehouse.dim_product(self.products))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.store.write("dim_date", warehouse.dim_date(self.lines))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.store.write("dim_customer", warehouse.dim_customer(self.history))

    @cached_property
    def fact_lines(self) -> DataFrame:
        """The fact with the staged line's own columns, for reports that need them.

        Not stored separately: this reads the ordered lines and looks up their keys."""
        numbered = number_stored_rows(self.ordered, "order_line_sk")
        return warehouse.keyed_lines(numbered, self.dim_product, self.dim_date, self.dim_customer)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.store.write("fact_orders", self.fact_lines.select(*warehouse.FACT_COLUMNS))

    @cached_property
    def keyed_lines(self) -> DataFrame:
        """Staged lines with their dimension keys, but no line key: what reports aggregate.
        Numbering every line takes a global sort, which only the stored fact needs."""
        return warehouse.keyed_lines(self.staged, self.dim_product, self.dim_date, self.dim_customer)

    @property
    def sales(self) -> DataFrame:
        """Facts without ``order_line_sk``, read from the stored fact if this build has one."""
        lines = self.fact_orders if "fact_orders" in self.__dict__ else self.keyed_lines
        return lines.select(*[c for c in warehouse.FACT_COLUMNS if c != "order_line_sk"])

    @cached_property
    def mart(self) -> DataFrame:
        mart = warehouse.mart_monthly_sales(self.sales, self.dim_date, self.dim_customer)
        return self.store.write("mart_monthly_sales", mart)

    @cached_property
    def dated_sales(self) -> DataFrame:
        """Facts with a day in the calendar, with day attributes and customer country."""
        return warehouse.dated_sales(self.sales, self.dim_date, self.dim_customer)

    def published(self, table: str) -> DataFrame:
        """One table of the star schema, built with what it needs and made current."""
        if table == "fact_orders":
            self.ordered  # stored first, since the dimensions can read it too
        elif table == "mart_monthly_sales":
            self.staged
        built = getattr(self, {"mart_monthly_sales": "mart"}.get(table, table))
        self.store.publish()
        return built

    def star(self) -> dict[str, DataFrame]:
        self.ordered  # stored first, since all that follows reads it
        return {
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "fact_orders": self.fact_orders,
            "mart_monthly_sales": self.mart,
        }

    def checks(self) -> DataFrame:
        """All declared checks over the stored tables, stored and returned."""
        results = run_checks(self.star(), DECLARED_CHECKS, RECONCILIATION, ("fact_orders", "line_amount"))
        return self.store.write("check_results", results)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table with its row count, in a single job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the star schema and mart from the stored history; no snapshot, no checks."""
    wh = RetailWarehouse(spark, folder)
    tables = wh.star()
    wh.store.publish()
    return row_counts(tables)


def build_warehouse(spark: SparkSession, folder: str, run_id: int = 10, as_of: datetime | None = None) -> DataFrame:
    """The nightly load: one snapshot run, the star schema and mart, all checks, row counts.

    The new customer history goes to a new location; every table of the build is written
    before the build is published, so a failure leaves the previous build current.
    """
    wh = RetailWarehouse(spark, folder)
    when = as_of or run_time(wh.runs, run_id)
    merged = snapshot_from_lines(wh.history, wh.ordered, wh.overrides, when)
    new_history = wh.store.write("customer_snapshot", checked_history(merged).select(*HISTORY_COLUMNS))
    wh._history = new_history
    wh.__dict__.pop("history", None)
    tables = {"customer_snapshot": new_history, **wh.star(), "check_results": wh.checks()}
    wh.store.publish()
    return row_counts(tables)
