"""Tables stored in parts, such as months, each in the build that last wrote it.

A new build writes only the parts that changed. Its list of parts names the earlier builds that hold
the others, so nothing is copied and nothing is overwritten, and a build that is never published
leaves the parts of the last one as they were.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.store import BuildStore


class PartedTable:
    """A table cut by the date column ``by``. ``homes`` gives the build that holds each part; null
    dates form a part too."""

    def __init__(self, store: BuildStore, name: str, by: str, homes: dict[date | None, str]):
        self.store, self.name, self.by, self.homes = store, name, by, homes

    @classmethod
    def stored(cls, store: BuildStore, name: str, by: str) -> PartedTable:
        """The table as the build of ``store`` left it."""
        parts = store.read(f"{name}_parts").collect()  # one row per part
        return cls(store, name, by, {r["part"]: r["build_id"] for r in parts})

    @classmethod
    def write(cls, store: BuildStore, name: str, by: str, rows: DataFrame, before: PartedTable | None = None,
              replaced: Collection[date | None] = ()) -> PartedTable:
        """Stores ``rows`` in the build of ``store``. They take the place of the parts ``replaced`` of
        ``before``, whose other parts stay where they are."""
        written = store.write(name, rows, partition_by=[by])
        store.write(f"{name}_columns", rows.limit(0))
        homes = {p: b for p, b in (before.homes if before else {}).items() if p not in set(replaced)}
        new = [r[0] for r in written.select(by).distinct().collect()]
        homes |= dict.fromkeys(new, store.build_id)
        store.uses |= set(homes.values())
        store.write(f"{name}_parts", store.spark.createDataFrame(list(homes.items()), "part date, build_id string"))
        return cls(store, name, by, homes)

    def read(self, parts: Collection[date | None] | None = None) -> DataFrame:
        """The whole table, or only ``parts`` of it; no other part is opened."""
        columns = self.store.read(f"{self.name}_columns")
        chosen = {p: b for p, b in self.homes.items() if parts is None or p in set(parts)}
        out = columns
        for build in sorted(set(chosen.values())):
            here = [p for p, b in chosen.items() if b == build]
            path = BuildStore(self.store.spark, self.store.root, build).path(self.name)
            rows = self.store.spark.read.schema(columns.schema).parquet(path).select(*columns.columns)
            at = F.col(self.by).isin([p for p in here if p is not None])
            out = out.unionByName(rows.where(at | F.col(self.by).isNull() if None in here else at))
        return out
