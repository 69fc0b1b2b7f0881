"""Streaming jobs: staging, daily sales per line country, and late-line alerts.

Each function starts its query with ``availableNow`` (process what has arrived, then stop),
waits for it, and returns the stored result. Run with a processing-time trigger instead to
keep them running; the transformations are the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.plans.staging import LINE_KEY, STAGED_COLUMNS, UNKNOWN_COUNTRY, line_measures, parse_lines
from starloom.sources.feed import INVOICE_LINES_SCHEMA, widen_shuffles
from starloom.sources.store import read_if_written
from starloom.streaming.feed import read_feed_stream, use_rocksdb_state

DAY_KEY = ["sale_date", "country"]


def staged_stream(lines: DataFrame) -> DataFrame:
    """Staged lines from a stream of raw lines: each distinct cleaned line once, however late
    its copies arrive. The seen lines are kept as streaming state (no watermark, since no line
    may be dropped for lateness)."""
    distinct = parse_lines(lines).dropDuplicates(LINE_KEY)
    return distinct.select(*LINE_KEY, *line_measures())


def _run(writer, query_name: str) -> None:
    query = writer.queryName(query_name).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_stage_order_lines(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str = "invoice_lines*.parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Appends newly arrived distinct staged lines to the Parquet table at ``table``.

    The file sink commits each micro-batch once through its own log, so a restart from the
    same ``checkpoint`` neither loses nor repeats lines.
    """
    use_rocksdb_state(spark)
    staged = staged_stream(read_feed_stream(spark, source, pattern, files_per_batch))
    writer = (
        staged.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, "stage_order_lines")
    return spark.read.parquet(table).select(*STAGED_COLUMNS)


def daily_totals(staged: DataFrame) -> DataFrame:
    """Running totals per sale day and line country ('Unknown' when missing)."""
    dated = staged.where(F.col("invoice_timestamp").isNotNull())
    q = F.col("quantity")
    return dated.groupBy(
        F.col("invoice_timestamp").cast("date").alias("sale_date"),
        F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(F.when(q > 0, q).otherwise(0)), F.lit(0)).cast("bigint").alias("sold_quantity"),
        F.sum("line_amount").alias("net_amount"),
    )


def upsert_days(table: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that upserts changed (day, country) rows into a table
    partitioned by day.

    Only the days touched by the batch are rewritten (dynamic partition overwrite). Their
    untouched countries are carried over from the stored partition. The merged rows are
    checkpointed first, so the write never reads the partitions it replaces. Re-running a
    batch writes the same rows again.
    """

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.select("sale_date", "country", "line_count", "sold_quantity", "net_amount")
        stored = read_if_written(spark, table)
        merged = changed
        if stored is not None:
            stored = stored.withColumn("sale_date", F.col("sale_date").cast("date")).select(*changed.columns)
            days = changed.select("sale_date").distinct()
            kept = stored.join(days, "sale_date", "left_semi").join(changed.select(*DAY_KEY), DAY_KEY, "left_anti")
            merged = kept.unionByName(changed)
        merged = merged.checkpoint(eager=True)
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_date")
            .parquet(table)
        )

    return handle


def stream_daily_country_sales(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str = "invoice_lines*.parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Keeps daily sales per line country current as lines arrive; late lines correct their
    day. Returns the table."""
    from starloom.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    use_rocksdb_state(spark)
    totals = daily_totals(staged_stream(read_feed_stream(spark, source, pattern, files_per_batch)))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert_days(table))
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, "daily_country_sales")
    out = spark.read.parquet(table)
    return out.select(F.col("sale_date").cast("date").alias("sale_date"), "country", "line_count", "sold_quantity", "net_amount")


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _delay() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("invoice_timestamp"), F.col("loaded_at"))


def arrivals(lines: DataFrame) -> DataFrame:
    """Parsed lines, each copy with when it landed and the month of its invoice.

    Those without a time stay, as they are never late: a filter on the time would parse it once more."""
    return parse_lines(lines, keep=("loaded_at",)).withColumn("invoice_month", month_start("invoice_timestamp"))


def late_lines(copies: DataFrame) -> DataFrame:
    """Each distinct line of late ``copies`` with the least ``loaded_at`` among them and its delay."""
    first = copies.groupBy(*LINE_KEY, "invoice_month").agg(F.min("loaded_at").alias("loaded_at"))
    return first.select(
        *LINE_KEY, F.col("loaded_at").alias("first_loaded_at"), (_delay().cast("double") / 3.6e9).alias("delay_hours"), "invoice_month"
    )


def append_new_alerts(table: str, seen: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler appending alerts for lines first seen more than a day late.

    The batch is first stored under ``seen``. A late copy raises an alert if no copy of its line landed in
    time and none was alerted by an earlier batch. Both tables are filed by the month of the invoice and by
    batch (rewritten if the batch is re-run), and only the months of the batch's late copies are read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def store(rows: DataFrame, path: str) -> None:
            filed = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            writer = filed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("invoice_month", "batch_id").parquet(path)

        store(batch, seen)
        copies = read_if_written(spark, seen)
        if copies is None:
            return
        widen_shuffles(spark, copies.rdd.getNumPartitions())
        is_late = _delay() > F.lit(24 * 3600 * 1_000_000)
        late = copies.where((F.col("batch_id") == batch_id) & is_late)
        months = [r[0] for r in late.select("invoice_month").distinct().collect()]  # one value per month
        known = copies.where((F.col("batch_id") <= batch_id) & F.col("invoice_month").isin(months) & ~is_late).select(*LINE_KEY)
        alerted = read_if_written(spark, table)
        if alerted is not None:
            earlier = (F.col("batch_id") < batch_id) & F.col("invoice_month").isin(months)
            known = known.unionByName(alerted.where(earlier).select(*LINE_KEY))
        first = late_lines(late)
        new = first.join(known, _null_safe_match(first, known, LINE_KEY), "left_anti")
        store(new.hint("rebalance", F.col("invoice_month")), table)  # few files a month

    return handle


def stream_late_line_alerts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str = "invoice_lines*.parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Alerts once per staged line whose first copy landed more than 24 hours after its
    invoice time. Returns the alert table. The lines seen so far are kept beside it, in
    ``<table>_seen``."""
    batches = arrivals(read_feed_stream(spark, source, pattern, files_per_batch))
    writer = (
        batches.writeStream.outputMode("append")
        .foreachBatch(append_new_alerts(table, f"{table.rstrip('/')}_seen"))
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, "late_line_alerts")
    stored = read_if_written(spark, table)
    if stored is None:
        stored = late_lines(arrivals(spark.createDataFrame([], INVOICE_LINES_SCHEMA)))
    return stored.select(*LINE_KEY, "first_loaded_at", "delay_hours")
