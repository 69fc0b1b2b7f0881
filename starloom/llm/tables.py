"""Helpers shared by the text operators: reading tables, storing intermediate ones, and
running a Python function over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from starloom.session import new_location


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared scratch location and read it back.

    This cuts the lineage: a lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = new_location(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, schema: str, rows: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Apply ``rows`` to each Arrow batch of ``df``, one list argument per column.

    ``rows`` yields output tuples in the order of ``schema``; a batch is sent on as soon as
    it is done, so memory is bounded by a batch.
    """
    struct = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        for batch in batches:
            out = list(rows(*(c.to_pylist() for c in batch.columns)))
            columns = zip(*out) if out else [[] for _ in struct]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(columns, struct)], schema=struct
            )

    return df.mapInArrow(run, schema)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text columns alone, a null text as the empty string."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
