"""Readers and writers: the all-text CSV reader keeps quotes and padding, the inferring reader
types a column from its text, and stored tables read back whole."""

from __future__ import annotations

import csv

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom.plans.jobs import ingest_csv_feed
from starloom.sources import feed
from starloom.sources.feed import EXPORT_HEADER, SPLIT_BYTES, publish_table, publish_view, read_csv_inferred, read_csv_text, read_table
from starloom.sources.parts import PartedTable
from starloom.sources.store import BuildStore, remove_old_builds

# An invented export with a doubled quote inside a quoted field and padded values.
CSV = '''Invoice,StockCode,Description,Quantity
1001, A1 ,"7"" FRAME, RED",6
C1002,A2,,-1
'''


def test_text_reader_keeps_quotes_and_padding(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(CSV)
    df = read_csv_text(spark, str(path), ["Invoice", "StockCode", "Description", "Quantity"])
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("1001", " A1 ", '7" FRAME, RED', "6"), ("C1002", "A2", None, "-1")]


def test_inferring_reader_types_columns(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(CSV)
    types = dict(read_csv_inferred(spark, str(path)).dtypes)
    assert types["Quantity"] == "int"
    assert types["Invoice"] == "string"


def test_tables_and_views(spark, tmp_path):
    df = spark.range(5).withColumnRenamed("id", "n")
    back = publish_table(df, str(tmp_path / "t"))
    assert sorted(r["n"] for r in back.collect()) == [0, 1, 2, 3, 4]
    publish_view(back, "numbers")
    assert spark.sql("SELECT sum(n) AS s FROM numbers").first()["s"] == 10
    store = BuildStore(spark, str(tmp_path / "wh"))
    store.write("numbers", df)
    store.publish()
    assert BuildStore.current(spark, str(tmp_path / "wh")).read("numbers").count() == 5
    assert BuildStore.current(spark, str(tmp_path / "none")) is None


def test_builds_replace_one_another(spark, tmp_path):
    root = str(tmp_path / "wh")
    for n in (3, 4):
        store = BuildStore(spark, root)
        store.write("numbers", spark.range(n))
        store.publish()
    BuildStore(spark, root).write("numbers", spark.range(9))  # fails before it is published
    other = BuildStore(spark, root)
    other.write("letters", spark.range(1))
    other.publish()
    assert BuildStore.current(spark, root).build_id == other.build_id
    assert BuildStore.current(spark, root, "numbers").read("numbers").count() == 4
    assert BuildStore.current(spark, root, "none") is None


def test_export_keeps_every_value(spark, tmp_path):
    # Made-up values that readers tend to break.
    odd = ["two\nlines", "a\r\nb", 'say "hi", x', '"', "\\", 'a\\"b', "a\\", " pad ", "\ttab", "#1", "é\u3000", "12345.0", None, ""]
    rows = [tuple(odd[(i + j) % len(odd)] for j in range(8)) for i in range(len(odd))] * 2
    for part in (0, 1):
        with open(tmp_path / f"part-{part}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator="\n")
            writer.writerows([EXPORT_HEADER, *rows[part::2]])
    loaded = [tuple(r) for r in ingest_csv_feed(spark, str(tmp_path)).collect()]
    want = [tuple(v or None for v in r) for r in rows]
    assert sorted(loaded, key=str) == sorted(want, key=str)
    assert spark.table("invoice_lines").count() == len(rows)


def test_broken_exports_are_errors(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_csv_feed(spark, str(tmp_path / "none"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError, match="no CSV export"):
        ingest_csv_feed(spark, str(tmp_path / "empty"))
    (tmp_path / "other.csv").write_text("Invoice,Other\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_text(spark, str(tmp_path / "other.csv"), ["Invoice", "StockCode"]).collect()


def test_parts_and_removal_of_old_builds(spark, tmp_path):
    root = str(tmp_path / "wh")

    def rows(*pairs):
        return spark.createDataFrame(pairs, "month string, n int").withColumn("month", F.to_date("month"))

    first = BuildStore(spark, root)
    table = PartedTable.write(first, "t", "month", rows(("2021-01-01", 1), ("2021-02-01", 2), (None, 3)))
    first.publish()
    months = sorted(m for m in table.homes if m)
    for n in (20, 21, 22):
        store = BuildStore(spark, root)
        table = PartedTable.write(store, "t", "month", rows(("2021-02-01", n)), table, [months[1]])
        store.publish()
    aborted = BuildStore(spark, root)
    aborted.write("t", spark.range(1))
    assert sorted(r.n for r in table.read().collect()) == [1, 3, 22]
    assert [r.n for r in table.read([months[1]]).collect()] == [22]
    kept = [r.is_kept for r in remove_old_builds(spark, root, 1).orderBy("published_at").collect()]
    # The first build stays as well: it holds the months that no later one wrote.
    assert sorted(kept) == [False, False, True, True]
    assert sorted(r.n for r in PartedTable.stored(BuildStore.current(spark, root), "t", "month").read().collect()) == [1, 3, 22]
    with pytest.raises(AnalysisException):
        aborted.read("t")
    assert sorted(r.is_kept for r in remove_old_builds(spark, root, 1).collect()) == sorted(kept)
    # A table without rows has no parts and reads back empty.
    empty = PartedTable.write(BuildStore(spark, root), "t", "month", rows(("2021-01-01", 1)).limit(0))
    assert empty.read().columns == ["month", "n"] and empty.read().isEmpty()


def test_tasks_read_a_bounded_part_of_the_feed(spark, small):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        for given, used in (("128m", str(SPLIT_BYTES)), ("4m", "4m")):
            spark.conf.set(name, given)
            read_table(spark, small, "invoice_lines")
            assert spark.conf.get(name) == used
    finally:
        spark.conf.set(name, before)


def test_shuffles_widen_with_the_feed(spark, small, tmp_path):
    rows = read_table(spark, small, "invoice_lines").limit(90)
    rows.repartition(9).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    try:
        spark.conf.set(names[1], "1k")
        spark.conf.set(names[2], "1k")
        splits = read_table(spark, str(tmp_path), "invoice_lines").rdd.getNumPartitions()
        assert splits >= 9 and spark.conf.get(names[0]) == str(2 * splits)
        feed.widen_shuffles(spark, 1)  # never narrowed
        assert spark.conf.get(names[0]) == str(2 * splits)
    finally:
        for n, v in before.items():
            spark.conf.set(n, v)


def test_large_export_files_are_read_in_parts(spark, tmp_path):
    # Made-up exports: one with a record a line, one with a name that holds a line break.
    path = tmp_path / "two files"
    path.mkdir()
    lines = [f'{i},"7"" FRAME, {i}"' for i in range(500)]
    (path / "a.csv").write_text("\n".join(["Invoice,Name", *lines]) + "\n")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "2k")
        want = [(str(i), f'7" FRAME, {i}') for i in range(500)]
        df = read_csv_text(spark, str(path), ["Invoice", "Name"])
        assert df.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, df.collect())) == sorted(want)
        (path / "b.csv").write_text('Invoice,Name\n900,"RED\nBOX"\n901,\n')
        df = read_csv_text(spark, str(path), ["Invoice", "Name"])
        assert df.rdd.getNumPartitions() > 3
        assert sorted(df.collect(), key=lambda r: r[0]) == sorted([*want, ("900", "RED\nBOX"), ("901", None)], key=lambda r: r[0])
    finally:
        spark.conf.set(name, before)
