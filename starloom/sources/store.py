"""Versioned storage of warehouse builds.

Every build writes its tables under a new folder; only when all of them are written does a
record in a small log name that folder as current. A failed build therefore leaves the previous
one readable, and no table or record is ever overwritten in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUILD_RECORD = T.StructType(
    [
        T.StructField("build_id", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("uses", T.ArrayType(T.StringType())),
    ]
)

#: Folders of the builds that this process has written to: the only ones that it may remove.
_written_here: set[str] = set()


class RecordLog:
    """Numbered records under ``path``, only ever added to, so that a stop while one is being
    written leaves the one before it as the latest. For one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, fields: T.StructType):
        self.spark = spark
        self.path = path
        self.fields = fields
        self.stored = T.StructType([T.StructField("record", T.LongType()), *fields.fields])

    def records(self) -> DataFrame | None:
        """All records, or None before the first one."""
        try:
            return self.spark.read.schema(self.stored).json(self.path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def latest(self, where: Column | None = None) -> Row | None:
        """The newest record (that meets ``where``), or None."""
        records = self.records()
        if records is None:
            return None
        chosen = records if where is None else records.where(where)
        return chosen.orderBy(F.col("record").desc()).first()

    def add(self, values: Sequence) -> None:
        last = self.latest()
        row = (last["record"] + 1 if last else 1, *values)
        self.spark.createDataFrame([row], self.stored).coalesce(1).write.mode("append").json(self.path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before any row was written there. Any other failure to
    read it is an error, so that a damaged table never counts as an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class BuildStore:
    """Tables of one build under ``<root>/builds/<build_id>/<table>``."""

    def __init__(self, spark: SparkSession, root: str, build_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.build_id = build_id or uuid.uuid4().hex
        self.written: list[str] = []
        #: Earlier builds that hold parts of this one's tables.
        self.uses: set[str] = set()

    @property
    def folder(self) -> str:
        return f"{self.root}/builds/{self.build_id}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Writes one table of this build and returns it read back from storage."""
        _written_here.add(self.folder)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        self.written.append(table)
        # With the known schema a table without rows reads back too, also when partitioned.
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def publish(self) -> None:
        """Makes this build the current one for the tables written so far."""
        now = datetime.now().isoformat(timespec="seconds")
        _builds(self.spark, self.root).add(
            (self.build_id, now, sorted(set(self.written)), sorted(self.uses - {self.build_id}))
        )

    @classmethod
    def current(cls, spark: SparkSession, root: str, table: str | None = None) -> BuildStore | None:
        """The last published build under ``root`` (that holds ``table``, if named), or None."""
        where = None if table is None else F.array_contains("tables", table)
        row = _builds(spark, root).latest(where)
        return cls(spark, root, row["build_id"]) if row else None


def _builds(spark: SparkSession, root: str) -> RecordLog:
    return RecordLog(spark, f"{root.rstrip('/')}/published", _BUILD_RECORD)


def remove_old_builds(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """Deletes expired and unpublished builds under ``root``; the last ``keep`` published ones stay, with
    the earlier builds that hold parts of their tables.

    Only builds that this process wrote are deleted, never a folder it merely found: a scheduler that
    runs the nightly loads cleans up after itself. Run it between loads, since a build that is still
    being written counts as unpublished. Returns every published build (``build_id``, ``published_at``)
    with ``is_kept``, whether it can still be read; the record itself stays. A second call deletes
    nothing.
    """
    if keep < 1:
        raise ValueError("at least one build must be kept")
    log = _builds(spark, root).records()
    published = log.orderBy("record").collect() if log is not None else []  # one row per build
    last = {r["build_id"]: r for r in published}
    kept = list(dict.fromkeys(r["build_id"] for r in reversed(published)))[:keep]
    needed = {b for k in kept for b in (k, *(last[k]["uses"] or []))}
    builds = f"{root.rstrip('/')}/builds"
    jvm = spark.sparkContext._jvm
    for folder in sorted(f for f in _written_here if f.startswith(builds + "/")):
        if folder.rsplit("/", 1)[1] not in needed:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _written_here.discard(folder)
    parent = jvm.org.apache.hadoop.fs.Path(builds)
    files = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    left = {f.getPath().getName() for f in files.listStatus(parent)} if files.exists(parent) else set()
    rows = [(b, r["published_at"], b in left) for b, r in last.items()]
    return spark.createDataFrame(rows, "build_id string, published_at string, is_kept boolean")
