"""Type 2 history: the merge rules, replay against one-run-at-a-time application, resuming a
stopped schedule, and the Type 0, 1 and 3 merges."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators.scd import StaleSnapshotError, checked_history, scd0_apply, scd2_apply, scd3_apply
from starloom.plans.incremental import SnapshotSchedule
from starloom.plans.snapshots import HISTORY_COLUMNS, replay_history, run_times, snapshot_customers
from starloom.sources.feed import read_table
from tests.conftest import rows_of_spark
from tests.feeds import GOLDEN, GOLDEN_OVERRIDES, GOLDEN_RUNS, feed, history, overrides

CHECKED = ["country", "customer_segment"]
JAN1, JUL20 = datetime(2026, 1, 1), datetime(2026, 7, 20)


def _source(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, country string, customer_segment string")


def test_change_closes_and_opens(spark):
    hist = history(spark, [(13085, "United Kingdom", "Standard", JAN1, None, "a")])
    merged = checked_history(scd2_apply(hist, _source(spark, [(13085, "United Kingdom", "Premium")]), "customer_id", CHECKED, JUL20))
    rows = sorted((r["customer_segment"], r["valid_from"], r["valid_to"]) for r in merged.collect())
    assert rows == [("Premium", JUL20, None), ("Standard", JAN1, JUL20)]


def test_change_to_null_counts_and_new_key_opens(spark):
    hist = history(spark, [(1, "France", "Standard", JAN1, None, "a")])
    src = _source(spark, [(1, None, "Standard"), (2, "Spain", "Standard")])
    merged = checked_history(scd2_apply(hist, src, "customer_id", CHECKED, JUL20))
    assert merged.count() == 3
    assert merged.where(F.col("valid_to").isNull()).count() == 2


def test_unchanged_and_absent_keys_untouched_and_rerun_is_noop(spark):
    hist = history(spark, [(1, "France", "Standard", JAN1, None, "a"), (2, "Spain", "Premium", JAN1, None, "b")])
    src = _source(spark, [(1, "France", "Standard"), (3, "Italy", "Standard")])
    once = checked_history(scd2_apply(hist, src, "customer_id", CHECKED, JUL20))
    twice = checked_history(scd2_apply(once, src, "customer_id", CHECKED, JUL20))
    assert rows_of_spark(once) == rows_of_spark(twice)
    assert once.count() == 3


def test_stale_change_is_refused(spark):
    hist = history(spark, [(1, "France", "Standard", JUL20, None, "a")])
    with pytest.raises(StaleSnapshotError):
        checked_history(scd2_apply(hist, _source(spark, [(1, "Spain", "Standard")]), "customer_id", CHECKED, JAN1))


def test_replay_equals_runs_applied_one_by_one(spark, small):
    raw = read_table(spark, small, "invoice_lines")
    ovr = read_table(spark, small, "segment_overrides")
    times = [t for _, t in run_times(read_table(spark, small, "snapshot_runs"))]
    current = history(spark, [])
    for t in times:
        current = checked_history(snapshot_customers(current, raw, ovr, t)).select(*HISTORY_COLUMNS)
    assert rows_of_spark(replay_history(raw, ovr, times)) == rows_of_spark(current)


def test_replay_on_golden_feed(spark):
    hist = replay_history(feed(spark, GOLDEN), overrides(spark, GOLDEN_OVERRIDES), GOLDEN_RUNS)
    rows = sorted((r["customer_id"], r["customer_segment"], r["valid_from"], r["valid_to"]) for r in hist.collect())
    assert rows == [
        (12001, "Standard", datetime(2010, 1, 5), None),
        (13085, "Premium", datetime(2010, 1, 3), None),
        (13085, "Standard", datetime(2010, 1, 1), datetime(2010, 1, 3)),
    ]


def test_resume_after_stop_equals_uninterrupted(spark, small, tmp_path):
    raw = read_table(spark, small, "invoice_lines")
    ovr = read_table(spark, small, "segment_overrides")
    runs = read_table(spark, small, "snapshot_runs")
    start = read_table(spark, small, "customer_history")
    whole = SnapshotSchedule(spark, str(tmp_path / "whole")).run(start, raw, ovr, runs, 7)
    parted = SnapshotSchedule(spark, str(tmp_path / "parted"))
    parted.run(start, raw, ovr, runs, 7, stop_after=8)
    assert parted.progress()[0] == 8
    before = parted.history()
    resumed = parted.run(start, raw, ovr, runs, 7)
    # A run leaves the versions closed in earlier months where they are.
    later, last = parted.history(), run_times(runs)[-1][1].date().replace(day=1)
    eighth = dict(run_times(runs))[8].date().replace(day=1)
    old = {m for m in before.homes if m and m < eighth}
    assert old and all(later.homes[m] == before.homes[m] for m in old)
    assert later.homes[None] == later.store.build_id and later.homes.get(last, later.store.build_id) == later.store.build_id
    assert rows_of_spark(resumed) == rows_of_spark(whole)
    again = checked_history(snapshot_customers(resumed, raw, ovr, run_times(runs)[-1][1]))
    assert rows_of_spark(again.select(*HISTORY_COLUMNS)) == rows_of_spark(whole)


def test_type0_keeps_first_value(spark):
    dim = spark.createDataFrame([(13085, "United Kingdom")], "customer_id bigint, country string")
    src = spark.createDataFrame([(13085, "France"), (7, "Spain")], "customer_id bigint, country string")
    got = sorted(tuple(r) for r in scd0_apply(dim, src, "customer_id", ["country"]).collect())
    assert got == [(7, "Spain", True), (13085, "United Kingdom", False)]


def test_type3_moves_current_to_previous(spark):
    dim = spark.createDataFrame([(13085, "Standard", None)], "customer_id bigint, cur string, prev string")
    src = spark.createDataFrame([(13085, "Premium")], "customer_id bigint, seg string")
    got = [tuple(r) for r in scd3_apply(dim, src, "customer_id", "seg", "cur", "prev").collect()]
    assert got == [(13085, "Premium", "Standard")]
