"""Customer history kept current from the arriving feed, with a snapshot at every midnight of
arrival time.

A line counts for the snapshot at midnight M when it was invoiced and had landed before M, so
it becomes visible at the first midnight after the later of its invoice time and its arrival.
Each micro-batch files its lines under that visibility day; once the feed has moved past a
day, every midnight up to it is complete and the history is advanced over those midnights in
one pass: per customer, the best line and override so far are carried forward over the new
visibility days with a window, and equal consecutive states fold into versions. State between
batches is three small tables: the landed lines by visibility day, each customer's best line
and override so far, and the history. A progress record names the last midnight applied, so a
restart resumes at the next one. A midnight is recorded only once the feed has moved past it;
lines and overrides that turn up later count from the next midnight not yet applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.rows import ascending_nulls_last, latest_first
from starloom.operators.scd import version_id
from starloom.plans.snapshots import HISTORY_COLUMNS
from starloom.plans.staging import DEFAULT_SEGMENT, UNKNOWN_COUNTRY, parse_lines
from starloom.session import new_location
from starloom.sources.store import RecordLog
from starloom.streaming.feed import read_feed_stream

_EPOCH = "1970-01-01"

_PROGRESS = T.StructType(
    [
        T.StructField("last_day", T.IntegerType()),
        T.StructField("seen_day", T.IntegerType()),
        T.StructField("history_path", T.StringType()),
        T.StructField("best_path", T.StringType()),
    ]
)

_LANDED = "customer_id bigint, invoice_timestamp timestamp_ntz, country string, vis_day int, batch_id bigint"


def day_number(c: Column) -> Column:
    """Days from 1970-01-01 to the date of ``c``."""
    return F.datediff(c.cast("date"), F.lit(_EPOCH).cast("date"))


def midnight(day: Column) -> Column:
    """The midnight starting day number ``day``, as timestamp_ntz."""
    return F.date_add(F.lit(_EPOCH).cast("date"), day.cast("int")).cast("timestamp_ntz")


def visible_day(ts: Column, landed: Column) -> Column:
    """Day number of the first midnight strictly after both times."""
    return day_number(F.greatest(ts, landed)) + 1


def ceiling_day(ts: Column) -> Column:
    """Day number of the first midnight at or after ``ts``."""
    d = day_number(ts)
    return F.when(midnight(d) == ts, d).otherwise(d + 1)


class MidnightSnapshots:
    """Stored state of the streaming snapshot job under ``root``."""

    def __init__(self, spark: SparkSession, root: str, overrides: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.overrides = overrides.dropDuplicates()
        self.log = RecordLog(spark, f"{self.root}/progress", _PROGRESS)

    # progress ------------------------------------------------------------------------------
    def progress(self) -> dict | None:
        row = self.log.latest()
        return {f.name: row[f.name] for f in _PROGRESS.fields} if row else None

    def _save(self, state: dict) -> None:
        self.log.add([state.get(f.name) for f in _PROGRESS.fields])

    @property
    def landed_path(self) -> str:
        return f"{self.root}/landed"

    # micro-batches -------------------------------------------------------------------------
    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Files a micro-batch's customer lines under their visibility day and advances the
        history over every midnight the feed has moved past."""
        batch = batch.persist()  # read for its lines and for its span of arrival times
        lines = parse_lines(batch, keep=("loaded_at",)).where(
            F.col("customer_id").isNotNull() & F.col("invoice_timestamp").isNotNull()
        )
        state = self.progress()
        day = visible_day(F.col("invoice_timestamp"), F.col("loaded_at"))
        if state is not None:
            day = F.greatest(day, F.lit(state["last_day"] + 1))
        filed = lines.select(
            "customer_id",
            "invoice_timestamp",
            "country",
            day.alias("vis_day"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        (
            filed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("vis_day", "batch_id")
            .parquet(self.landed_path)
        )
        span = batch.agg(
            day_number(F.min("loaded_at")).alias("lo"), day_number(F.max("loaded_at")).alias("hi")
        ).first()
        batch.unpersist()
        if span["lo"] is None:
            return
        state = state or {"last_day": span["lo"], "seen_day": span["hi"]}
        state["seen_day"] = max(state["seen_day"], span["hi"])
        # Every line landed before midnight of the latest arrival day is in by now.
        if state["seen_day"] > state["last_day"]:
            state |= self._advanced(state, state["seen_day"])
        self._save(state)

    def finish(self) -> DataFrame:
        """The history as the midnight after the latest arrival would leave it. That midnight is
        not recorded, since more lines may land before it."""
        state = self.progress()
        if state is None:
            return self.spark.createDataFrame([], _history_schema())
        return self.spark.read.parquet(self._advanced(state, state["seen_day"] + 1)["history_path"])

    # advancing -----------------------------------------------------------------------------
    def _advanced(self, state: dict, upto: int) -> dict:
        """Applies every midnight after ``state`` up to day number ``upto`` and stores the result
        in new folders; returns the changed part of the state."""
        last = state["last_day"]
        spark = self.spark
        best, history = (spark.read.parquet(state[p]) if state.get(p) else None for p in ("best_path", "history_path"))

        landed = spark.read.schema(_LANDED).parquet(self.landed_path)
        new_lines = landed.where((F.col("vis_day") > last) & (F.col("vis_day") <= upto)).select(
            "customer_id", F.col("vis_day").alias("bucket"), "invoice_timestamp", "country"
        )
        # All overrides so far, since a customer's first line may come long after its override.
        ovr_day = F.greatest(ceiling_day(F.col("effective_from")), F.lit(last + 1))
        new_ovr = self.overrides.select(
            "customer_id", ovr_day.alias("bucket"), "effective_from", "customer_segment"
        ).where(F.col("bucket") <= upto)
        if best is not None:
            new_lines = new_lines.unionByName(
                best.where(F.col("best_ts").isNotNull()).select(
                    "customer_id", F.lit(last).alias("bucket"),
                    F.col("best_ts").alias("invoice_timestamp"), F.col("best_country").alias("country"),
                )
            )
            new_ovr = new_ovr.unionByName(
                best.where(F.col("best_eff").isNotNull()).select(
                    "customer_id", F.lit(last).alias("bucket"),
                    F.col("best_eff").alias("effective_from"), F.col("best_segment").alias("customer_segment"),
                )
            )
        acc = _accumulate(new_lines, new_ovr)

        per = Window.partitionBy("customer_id").orderBy("bucket")
        state_col = F.struct(
            F.coalesce(F.col("_line.country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
            F.coalesce(F.col("_ovr.customer_segment"), F.lit(DEFAULT_SEGMENT)).alias("customer_segment"),
        )
        marked = acc.select(
            "customer_id", "bucket", "_line", "_ovr", state_col.alias("_state"),
            F.lag(state_col).over(per).alias("_prev"),
        )
        starts = marked.where(
            (F.col("bucket") > last) & ~F.coalesce(F.col("_state").eqNullSafe(F.col("_prev")), F.lit(False))
        )
        after = Window.partitionBy("customer_id").orderBy("bucket")
        versions = starts.select(
            "customer_id",
            F.col("_state.country").alias("country"),
            F.col("_state.customer_segment").alias("customer_segment"),
            midnight(F.col("bucket")).alias("valid_from"),
            midnight(F.lead("bucket").over(after)).alias("valid_to"),
            version_id(F.col("customer_id"), midnight(F.col("bucket"))).alias("scd_id"),
        )
        first_change = starts.groupBy("customer_id").agg(midnight(F.min("bucket")).alias("_close_at"))
        if history is not None:
            closed = history.join(first_change, "customer_id", "left").select(
                "customer_id", "country", "customer_segment", "valid_from",
                F.when(F.col("valid_to").isNull(), F.col("_close_at")).otherwise(F.col("valid_to")).alias("valid_to"),
                "scd_id",
            )
            new_history = closed.unionByName(versions)
        else:
            new_history = versions
        latest = Window.partitionBy("customer_id").orderBy(F.col("bucket").desc())
        new_best = marked.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(
            "customer_id",
            F.col("_line.invoice_timestamp").alias("best_ts"),
            F.col("_line.country").alias("best_country"),
            F.col("_ovr.effective_from").alias("best_eff"),
            F.col("_ovr.customer_segment").alias("best_segment"),
        )
        if best is not None:
            new_best = new_best.unionByName(best.join(new_best.select("customer_id"), "customer_id", "left_anti"))
        history_path = new_location(spark, "midnight_snapshots", "history")
        new_history.select(*HISTORY_COLUMNS).write.parquet(history_path)
        best_path = new_location(spark, "midnight_snapshots", "best")
        new_best.write.parquet(best_path)
        return {"last_day": upto, "history_path": history_path, "best_path": best_path}


def _accumulate(line_events: DataFrame, override_events: DataFrame) -> DataFrame:
    """Per customer and visibility day, the best line and override seen so far (a running
    ``min`` over each customer's few event days); rows before the customer's first line
    are dropped."""
    line_key = latest_first("invoice_timestamp") + ascending_nulls_last("country")
    ovr_key = latest_first("effective_from") + ascending_nulls_last("customer_segment")
    lines = line_events.select(
        "customer_id", "bucket",
        F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(line_key)], "invoice_timestamp", "country").alias("_l"),
    ).groupBy("customer_id", "bucket").agg(F.min("_l").alias("_line"))
    ovrs = override_events.select(
        "customer_id", "bucket",
        F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(ovr_key)], "effective_from", "customer_segment").alias("_v"),
    ).groupBy("customer_id", "bucket").agg(F.min("_v").alias("_ovr"))
    events = lines.join(ovrs, ["customer_id", "bucket"], "full_outer")
    upto = Window.partitionBy("customer_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    acc = events.select(
        "customer_id", "bucket",
        F.min("_line").over(upto).alias("_line"), F.min("_ovr").over(upto).alias("_ovr"),
    )
    return acc.where(F.col("_line").isNotNull())


def _history_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("country", T.StringType()),
            T.StructField("customer_segment", T.StringType()),
            T.StructField("valid_from", T.TimestampNTZType()),
            T.StructField("valid_to", T.TimestampNTZType()),
            T.StructField("scd_id", T.StringType()),
        ]
    )


def stream_customer_snapshot(
    spark: SparkSession,
    source: str,
    overrides: DataFrame,
    root: str,
    checkpoint: str,
    pattern: str = "invoice_lines*.parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Runs the snapshot stream over what has arrived and returns the history after the
    last midnight (the day after the latest arrival)."""
    from starloom.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    job = MidnightSnapshots(spark, root, overrides)
    query = (
        read_feed_stream(spark, source, pattern, files_per_batch)
        .writeStream.foreachBatch(job.land)
        .option("checkpointLocation", checkpoint)
        .queryName("customer_snapshot")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job.finish()
