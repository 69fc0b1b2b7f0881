"""Connected components of a graph of links, and the splitting of large groups into cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id over ``links`` (columns ``a`` and ``b``).

    Returns ``id`` and ``component`` for every linked id but the smallest of its component;
    self-links and null ends are ignored. Alternates large-star and small-star steps, which
    finish in a logarithmic number of rounds; each round is one stored table of at most as many
    rows as there are links, and nothing but its checksum reaches the driver.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")
    )
    edges, before = stored(edges.distinct(), "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        both = edges.union(edges.select("component", "id")).toDF("id", "near")
        lowest = both.groupBy("id").agg(F.least(F.min("near"), F.first("id")).alias("component"))
        large = both.where("near > id").join(lowest, "id").select(F.col("near").alias("id"), "component").distinct()
        lowest = large.groupBy("id").agg(F.min("component").alias("lowest"))
        small = large.join(lowest, "id").where("component > lowest").select("component", "lowest")
        edges = stored(lowest.union(small).distinct().toDF("id", "component"), "components")


def with_components(rows: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``component_id``: the smallest id reachable over ``links``, itself included."""
    found = connected_components(links).toDF("_linked", "_component")
    joined = rows.join(found, rows[id_col] == found["_linked"], "left")
    return joined.select(*rows.columns, F.coalesce("_component", id_col).alias("component_id"))


def split_groups(rows: DataFrame, group: list[str], member: Column, weight: Column, most: int) -> DataFrame:
    """Deal the members of each group into cells so that every pair of a group meets in one cell.

    A group whose summed ``weight`` is within ``most`` is a single cell. A larger one is cut into
    blocks of about ``most`` by the hash of ``member``, and each two blocks make a cell, so a task
    holds about two blocks however large the group is. Adds ``_row`` and ``_col``, the blocks of
    the cell, and ``_block``, the block of the row. Groups of a single row are left out.
    """
    sizes = (
        rows.groupBy(*group).agg(F.count("*").alias("_n"), F.sum(weight).alias("_weight")).where("_n > 1")
        .select(*group, F.ceil(F.col("_weight") / most).cast("int").alias("_blocks"))
    )
    block = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        rows.join(sizes, group).withColumn("_block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_row", F.least("_block", "_other")).withColumn("_col", F.greatest("_block", "_other"))
        .drop("_blocks", "_other")
    )
