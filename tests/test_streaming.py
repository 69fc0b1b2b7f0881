"""Streaming jobs over a feed split into arrival-ordered files: results equal the batch jobs,
a restart neither loses nor repeats lines, and the midnight snapshots equal a brute-force
replay of every midnight."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans import duckdb_sql as sql
from starloom.plans.staging import STAGED_COLUMNS, parse_lines, stage_order_lines
from starloom.sources.feed import INVOICE_LINES_SCHEMA, read_table
from starloom.sources.store import read_if_written
from starloom.streaming.jobs import (
    daily_totals,
    stream_daily_country_sales,
    stream_late_line_alerts,
    stream_stage_order_lines,
)
from starloom.streaming.snapshots import stream_customer_snapshot
from tests.conftest import assert_same, rows_of_spark


def _landing(folder: str, target, parts: int) -> list[str]:
    """Writes the feed in ``parts`` files by arrival time, oldest first."""
    table = pq.read_table(os.path.join(folder, "invoice_lines.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("loaded_at", "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(str(target), f"invoice_lines_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landing(small, tmp_path_factory):
    target = tmp_path_factory.mktemp("landing")
    _landing(small, target, 4)
    return str(target)


def test_stream_staging_equals_batch(spark, small, landing, tmp_path):
    got = stream_stage_order_lines(spark, landing, str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1)
    want = stage_order_lines(read_table(spark, small, "invoice_lines")).select(*STAGED_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_staging_restart_neither_loses_nor_repeats(spark, small, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    paths = _landing(small, src, 4)
    held = tmp_path / "held"
    held.mkdir()
    for p in paths[2:]:
        os.rename(p, held / os.path.basename(p))
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    stream_stage_order_lines(spark, str(src), table, ckpt)
    for p in paths[2:]:
        os.rename(held / os.path.basename(p), p)
    got = stream_stage_order_lines(spark, str(src), table, ckpt)
    want = stage_order_lines(read_table(spark, small, "invoice_lines")).select(*STAGED_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_daily_sales_equals_batch(spark, small, landing, tmp_path):
    got = stream_daily_country_sales(spark, landing, str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1)
    want = daily_totals(stage_order_lines(read_table(spark, small, "invoice_lines")))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_stream_late_alerts_match_sql(spark, small, landing, tmp_path):
    got = stream_late_line_alerts(spark, landing, str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1)
    assert_same(got, small, sql.STREAM_LATE_LINE_ALERTS_SQL)


def _brute_force_midnights(spark, folder):
    """Applies one snapshot per midnight in plain Python over the parsed lines."""
    raw = read_table(spark, folder, "invoice_lines")
    lines = [
        r.asDict()
        for r in parse_lines(raw, keep=("loaded_at",)).where(F.col("customer_id").isNotNull()).collect()
    ]
    ovr = {tuple(r) for r in read_table(spark, folder, "segment_overrides").collect()}
    loads = [r["loaded_at"] for r in raw.select("loaded_at").collect()]
    day = datetime.combine(min(loads).date(), datetime.min.time()) + timedelta(days=1)
    end = datetime.combine(max(loads).date(), datetime.min.time()) + timedelta(days=1)
    hist: list[dict] = []
    while day <= end:
        best: dict = {}
        for r in lines:
            t = r["invoice_timestamp"]
            if t is None or not (t < day and r["loaded_at"] < day):
                continue
            key = (-t.timestamp(), r["country"] is None, r["country"] or "")
            if r["customer_id"] not in best or key < best[r["customer_id"]][0]:
                best[r["customer_id"]] = (key, r["country"])
        segs: dict = {}
        for cid, seg, eff in ovr:
            if eff <= day:
                k = (-eff.timestamp(), seg)
                if cid not in segs or k < segs[cid][0]:
                    segs[cid] = (k, seg)
        for cid, (_, country) in best.items():
            state = (country or "Unknown", segs[cid][1] if cid in segs else "Standard")
            open_rows = [h for h in hist if h["customer_id"] == cid and h["valid_to"] is None]
            if open_rows and (open_rows[0]["country"], open_rows[0]["customer_segment"]) == state:
                continue
            for h in open_rows:
                h["valid_to"] = day
            hist.append({"customer_id": cid, "country": state[0], "customer_segment": state[1],
                         "valid_from": day, "valid_to": None})
        day += timedelta(days=1)
    return sorted((h["customer_id"], h["country"], h["customer_segment"], h["valid_from"], h["valid_to"]) for h in hist)


def test_midnight_snapshots_equal_brute_force(spark, small, landing, tmp_path):
    ovr = read_table(spark, small, "segment_overrides")
    got = stream_customer_snapshot(spark, landing, ovr, str(tmp_path / "s"), str(tmp_path / "c"), files_per_batch=1)
    rows = sorted(
        (r["customer_id"], r["country"], r["customer_segment"], r["valid_from"], r["valid_to"]) for r in got.collect()
    )
    assert rows == _brute_force_midnights(spark, small)


OVERRIDES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("effective_from", T.TimestampNTZType()),
    ]
)


def _land(spark, path, *lines):
    """Appends made-up lines (customer, invoice time, arrival time) to the table at ``path``."""
    rows = [
        ("500001", "10001", "MUG", "1", f"{ts:%Y-%m-%d %H:%M:%S}", "2.00", f"{cid}.0", "France", landed)
        for cid, ts, landed in lines
    ]
    spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _versions(df):
    return {(r["customer_id"], r["customer_segment"], r["valid_from"], r["valid_to"]) for r in df.collect()}


def test_snapshot_stream_keeps_early_overrides_and_lines_landing_after_a_restart(spark, tmp_path):
    feed = str(tmp_path / "in" / "invoice_lines.parquet")  # a table stored as a folder of part files
    overrides = spark.createDataFrame([(2, "Premium", datetime(2021, 1, 1))], OVERRIDES)

    def run():
        return _versions(
            stream_customer_snapshot(spark, str(tmp_path / "in"), overrides, str(tmp_path / "s"), str(tmp_path / "c"))
        )

    _land(spark, feed, (1, datetime(2022, 5, 1, 9), datetime(2022, 5, 1, 10)), (1, datetime(2022, 5, 3, 9), datetime(2022, 5, 3, 10)))
    one = (1, "Standard", datetime(2022, 5, 2), None)
    assert run() == {one}
    # Later on the same day: a customer whose override is older than its first line.
    _land(spark, feed, (2, datetime(2022, 5, 3, 11), datetime(2022, 5, 3, 12)))
    two = (2, "Premium", datetime(2022, 5, 4), None)
    assert run() == {one, two}
    # A file out of order: its midnight has been applied, so it counts from the next one.
    _land(spark, feed, (3, datetime(2022, 5, 1, 11), datetime(2022, 5, 1, 12)))
    assert run() == {one, two, (3, "Standard", datetime(2022, 5, 4), None)}
    assert run() == {one, two, (3, "Standard", datetime(2022, 5, 4), None)}


def test_streams_read_a_table_stored_as_a_folder(spark, small, tmp_path):
    lines = read_table(spark, small, "invoice_lines")
    lines.repartition(3).write.parquet(str(tmp_path / "in" / "invoice_lines.parquet"))
    got = stream_stage_order_lines(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c"))
    assert got.count() == stage_order_lines(lines).count()


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "part-0.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        read_if_written(spark, str(damaged))


def test_late_copies_alert_once_over_batches(spark, small, tmp_path):
    # Made-up copies of one line a code: when each landed, by file.
    def land(n, *copies):
        rows = [("1", code, "BOX", "1", "2022-01-01 10:00:00", "1.00", None, "France", at) for code, at in copies]
        lines = spark.createDataFrame([r[:8] + (datetime.fromisoformat(r[8]),) for r in rows], INVOICE_LINES_SCHEMA)
        lines.coalesce(1).write.parquet(str(tmp_path / "in" / f"invoice_lines_{n}.parquet"))

    def alerts():
        got = stream_late_line_alerts(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c"))
        return sorted((r.stock_code, r.first_loaded_at.day, r.delay_hours) for r in got.collect())

    land(1, ("A", "2022-01-01 11:00:00"), ("B", "2022-01-04 10:00:00"), ("B", "2022-01-03 10:00:00"))
    assert alerts() == [("B", 3, 48.0)]
    # A landed in time before and B has its alert; only C is new.
    land(2, ("A", "2022-01-05 10:00:00"), ("B", "2022-01-05 10:00:00"), ("C", "2022-01-03 10:00:00"))
    assert alerts() == [("B", 3, 48.0), ("C", 3, 48.0)]
    # The lines seen are kept as a table, not as streaming state, which costs twice the time.
    assert not (tmp_path / "c" / "state").exists()
    assert spark.read.parquet(str(tmp_path / "t_seen")).count() == 6
