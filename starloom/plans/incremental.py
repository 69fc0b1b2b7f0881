"""A resumable schedule of snapshot runs over a history stored in parts.

Closed versions never change again. They are filed by the month in which they closed, and a run writes
only the open versions and the month that it closes versions in; all earlier months stay in the folders
of the runs before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import month_start
from starloom.operators.scd import checked_history, scd2_apply
from starloom.plans.snapshots import CHECKED, HISTORY_COLUMNS, run_times, states_at_runs
from starloom.session import new_location
from starloom.sources.parts import PartedTable
from starloom.sources.store import BuildStore, RecordLog

_PROGRESS = T.StructType(
    [T.StructField("last_run_id", T.LongType()), T.StructField("build_id", T.StringType())]
)


CLOSED = "closed_month"


def _filed(history: DataFrame) -> DataFrame:
    return history.select(*HISTORY_COLUMNS, month_start("valid_to").alias(CLOSED))


class SnapshotSchedule:
    """Applies scheduled snapshot runs one after another, storing the history after each run
    and recording the last applied run, so that a restart resumes after it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = RecordLog(spark, f"{root.rstrip('/')}/progress", _PROGRESS)

    def progress(self) -> tuple[int, str] | None:
        """The last applied run and the build that holds the history after it."""
        row = self.log.latest()
        return (int(row["last_run_id"]), row["build_id"]) if row else None

    def history(self) -> PartedTable | None:
        """The stored history by month of closing (null: open), or None before the first run."""
        done = self.progress()
        return PartedTable.stored(BuildStore(self.spark, self.root, done[1]), "history", CLOSED) if done else None

    def run(
        self,
        history: DataFrame,
        raw: DataFrame,
        overrides: DataFrame,
        runs: DataFrame,
        from_run: int,
        stop_after: int | None = None,
    ) -> DataFrame:
        """Applies runs ``>= from_run`` in order (continuing after recorded progress) and
        returns the final history. ``stop_after`` ends early after that run, as a stop would.
        """
        schedule = [(r, t) for r, t in run_times(runs) if r >= from_run]
        done, stored = self.progress(), self.history()
        if done is not None:
            schedule = [(r, t) for r, t in schedule if r > done[0]]
        if not schedule:
            return (stored.read() if stored else history).select(*HISTORY_COLUMNS)
        if stored is None:
            stored = PartedTable.write(BuildStore(self.spark, self.root), "history", CLOSED, _filed(history))
        cutoffs = [t for _, t in schedule]
        states_path = new_location(self.spark, "snapshot_schedule", "states")
        states_at_runs(raw, overrides, cutoffs, dense=True).write.parquet(states_path)
        states = self.spark.read.parquet(states_path)
        for i, (run_id, as_of) in enumerate(schedule, start=1):
            source = states.where(F.col("bucket") == i).select("customer_id", *CHECKED)
            merged = checked_history(scd2_apply(stored.read([None]), source, "customer_id", CHECKED, as_of))
            month = as_of.date().replace(day=1)
            store = BuildStore(self.spark, self.root)
            changed = _filed(merged).unionByName(stored.read([month]))
            stored = PartedTable.write(store, "history", CLOSED, changed, stored, [None, month])
            self.log.add((run_id, store.build_id))
            if stop_after is not None and run_id >= stop_after:
                break
        return stored.read().select(*HISTORY_COLUMNS)
