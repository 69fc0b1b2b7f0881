"""The raw invoice feed and the other input tables.

The feed is read with a fixed all-text schema: no type is ever inferred, so one odd value
cannot change the type of a whole column. Types are fixed later by explicit parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight text columns of the invoice feed, in export order.
RAW_TEXT_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

# The header of the CSV export, in the order of those columns.
EXPORT_HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]

INVOICE_LINES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

CUSTOMER_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("customer_segment", T.StringType(), True),
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("valid_to", T.TimestampNTZType(), True),
        T.StructField("scd_id", T.StringType(), True),
    ]
)

SEGMENT_OVERRIDES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("customer_segment", T.StringType(), True),
        T.StructField("effective_from", T.TimestampNTZType(), True),
    ]
)

SNAPSHOT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("as_of", T.TimestampNTZType(), True),
        T.StructField("label", T.StringType(), True),
    ]
)

_SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "customer_history": CUSTOMER_HISTORY_SCHEMA,
    "segment_overrides": SEGMENT_OVERRIDES_SCHEMA,
    "snapshot_runs": SNAPSHOT_RUNS_SCHEMA,
}

#: Most bytes of a stored table that one task reads. Parquet keeps a line of the feed in some 13 bytes,
#: which take 200 in memory while repeats are sorted out: the default of 128 MB would need over 2 GB a task.
SPLIT_BYTES = 16 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` with the table's declared schema."""
    if name == "invoice_lines":
        return read_invoice_lines(spark, f"{folder.rstrip('/')}/{name}.parquet")
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bound_split_size(spark: SparkSession) -> None:
    """Lowers the session's ``spark.sql.files.maxPartitionBytes`` and the size to which adaptive execution
    merges shuffle partitions to at most :data:`SPLIT_BYTES`.

    Spark reads the settings when a query is planned, so they have to stay for the session.
    """
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        now = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
        if now > SPLIT_BYTES:
            spark.conf.set(name, str(SPLIT_BYTES))


def widen_shuffles(spark: SparkSession, splits: int) -> None:
    """Raises the session's ``spark.sql.shuffle.partitions`` to twice the ``splits`` of a feed.

    With a fixed number, each task would sort out the repeats of ever more lines as the feed grows, until
    they no longer fit in memory and are spilled. Adaptive execution merges the partitions of small tables.
    """
    name = "spark.sql.shuffle.partitions"
    if int(spark.conf.get(name)) < 2 * splits:
        spark.conf.set(name, str(2 * splits))


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads the raw feed (Parquet) with its fixed schema: eight text columns and loaded_at.

    Tasks get at most :data:`SPLIT_BYTES` of the feed each, and shuffles get more partitions as it grows, so
    their memory does not grow with it.

    Parsing the feed is CPU-bound. A feed stored in fewer row groups than the cluster has
    cores would be parsed by that few tasks, so such a small feed is spread round-robin over
    the default parallelism first; a large feed already has far more splits than cores and is
    read as it is.
    """
    bound_split_size(spark)
    feed = spark.read.schema(INVOICE_LINES_SCHEMA).parquet(path)
    cores, splits = spark.sparkContext.defaultParallelism, feed.rdd.getNumPartitions()
    if splits < cores:
        return feed.repartition(cores)
    widen_shuffles(spark, splits)
    return feed


def _csv(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    """Reads CSV as exported: quoted values may hold line breaks and doubled quotes, a backslash is a
    character like any other, and white space is kept so that cleaning decides what to trim.

    Without ``multi_line`` every line has to be a record; then large files are read by several tasks.
    """
    return (
        spark.read.option("header", True).option("multiLine", multi_line).option("lineSep", "\n").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def _files_to_read_whole(spark: SparkSession, path: str) -> list[str]:
    """The CSV files in which a record may span lines: those with a line that leaves a quote open, is blank
    or holds a carriage return."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    odd = (quotes % 2 == 1) | line.contains("\r") | (F.trim(line) == "")
    lines = spark.read.option("lineSep", "\n").text(path)
    return [r[0] for r in lines.where(odd).select("_metadata.file_path").distinct().collect()]  # one per file


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Reads a CSV export with the header ``columns``, every value as text, an empty one as NULL.

    No value is lost or altered in silence: a missing export, another header or a record with other
    fields than the header raises an error. Tasks get at most :data:`SPLIT_BYTES` of a file each; only a
    file with a record that spans lines has to be read by one task.
    """
    bound_split_size(spark)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])

    def records(multi_line: bool) -> DataFrame:
        return _csv(spark, multi_line).schema(schema).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)

    rows = records(False)
    if not rows.inputFiles():
        raise FileNotFoundError(f"no CSV export in {path}")
    if whole := _files_to_read_whole(spark, path):
        spans = F.col("_metadata.file_path").isin(whole)
        rows = rows.where(~spans).unionByName(records(True).where(spans))
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def read_csv_inferred(spark: SparkSession, path: str, ratio: float = 1.0) -> DataFrame:
    """Reads a CSV export inferring column types from a sampled fraction of its rows.

    A missing file is an error (Spark raises PATH_NOT_FOUND). Inference runs as a distributed
    job over the sample.
    """
    return _csv(spark).option("inferSchema", True).option("samplingRatio", ratio).csv(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes a result to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stores a table as Parquet at ``path``, fully replacing what was there, and reads it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
