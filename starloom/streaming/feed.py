"""The invoice feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.feed import INVOICE_LINES_SCHEMA, bound_split_size

# State of unbounded deduplication lives in RocksDB on local disk, not in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(
    spark: SparkSession, folder: str, pattern: str = "invoice_lines*.parquet", files_per_batch: int = 1000
) -> DataFrame:
    """Invoice lines arriving in ``folder``, read with the feed's fixed schema, oldest files
    first and at most ``files_per_batch`` in a micro-batch.

    ``pattern`` may match single Parquet files as well as tables stored as folders of part files.
    """
    bound_split_size(spark)
    return (
        spark.readStream.schema(INVOICE_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB, so state larger than memory spills to disk.

    The provider is fixed when a query first starts with a checkpoint; jobs here always start
    with a new checkpoint folder or one that was created with this provider.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
