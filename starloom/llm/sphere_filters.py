"""Near-duplicate search of embeddings with spherical-cap filters.

Filters are directions on the sphere; a vector falls into each filter whose direction it is close
enough to, and near-duplicates fall into common ones. The directions are a structured product
code: the coordinates are cut into parts, each part has its own small random code, and a
direction is any choice of one code word for each part. Its closeness is a sum over the parts, so
all directions above the threshold are listed part by part without trying every combination.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import split_groups, with_components
from starloom.llm.tables import map_rows, stored, table


class CapFilters:
    """Filters for vectors of ``dim`` coordinates.

    ``words`` code words for each of ``parts`` parts give ``words ** parts`` directions; the
    threshold lets a vector into ``depth`` of them on average, and each vector enters at least
    ``depth // 2``, the closest ones.
    """

    def __init__(self, dim: int, words: int, parts: int = 2, depth: int = 24, seed: int = 5):
        random = np.random.Generator(np.random.PCG64(seed))
        self.turn = np.linalg.qr(random.standard_normal((dim, dim)))[0]
        self.cuts = np.array_split(np.arange(dim), min(parts, dim))
        self.codes = []
        for cut in self.cuts:
            code = random.standard_normal((words, len(cut)))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) * math.sqrt(len(cut) / dim))
        self.words, self.depth = words, depth
        share = min(depth / words ** len(self.cuts), 0.5)
        self.threshold = -NormalDist().inv_cdf(share) / math.sqrt(dim)

    def of(self, vector: np.ndarray) -> np.ndarray:
        """Sorted numbers of the filters of a unit vector."""
        turned = self.turn @ vector
        scores = [code @ turned[cut] for code, cut in zip(self.codes, self.cuts)]
        threshold = self.threshold
        while True:
            near, number = np.zeros(1), np.zeros(1, np.int64)
            for i, score in enumerate(scores):
                best_rest = sum(s.max() for s in scores[i + 1 :])
                order = np.argsort(-score)
                # For each partial choice the code words that may still reach the threshold.
                enough = np.searchsorted(-score[order], near + best_rest - threshold, side="right")
                chosen = np.repeat(np.arange(len(near)), enough)
                word = order[np.arange(len(chosen)) - np.repeat(np.cumsum(enough) - enough, enough)]
                near, number = near[chosen] + score[word], number[chosen] * self.words + word
            if len(number) >= min(self.depth // 2, self.words ** len(scores)):
                break
            threshold -= 0.1 / math.sqrt(len(vector))
        if threshold < self.threshold:
            number = number[np.argsort(-near, kind="stable")[: self.depth // 2]]
        return np.sort(number)


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of arrays one after another, and the length of each array."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())


def _cell_links(cells: pa.Table, cosine: float) -> pa.Table:
    """Links counted in one cell of one filter: each pair in its smallest common filter only."""
    filter_id = cells["filter"][0].as_py()
    ids, times = cells["rep"].to_numpy(), cells["times"].to_numpy()
    blocks = cells["_block"].to_numpy()
    vectors = _flat(cells["unit"])[0].reshape(len(ids), -1)
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    if cells["_row"][0].as_py() != cells["_col"][0].as_py():
        near &= blocks[:, None] != blocks[None, :]
    filters, counts = _flat(cells["filters"])
    earlier, owner = filters < filter_id, np.repeat(np.arange(len(ids)), counts)
    known, place = np.unique(filters[earlier], return_inverse=True)
    member = np.zeros((len(ids), max(len(known), 1)), np.float32)
    member[owner[earlier], place] = 1
    near &= member @ member.T == 0
    touched = np.flatnonzero(near.any(axis=1))
    # The vector that leads each component of the cell: the first one reachable over links.
    lead = np.arange(len(ids))
    while (lower := np.minimum(lead, np.where(near, lead, len(ids)).min(axis=1))).tolist() != lead.tolist():
        lead = lower[lower]
    a = np.flatnonzero(lead != np.arange(len(ids)))
    b = lead[a]
    # One row per linked vector with its count, and one that connects it to its leader.
    return pa.table({
        "rep": pa.array(np.r_[ids[touched], ids[a]], pa.int64()),
        "links": pa.array(np.r_[(near[touched] * times).sum(axis=1), np.zeros(len(a), int)], pa.int64()),
        "other": pa.array([None] * len(touched) + ids[b].tolist(), pa.int64()),
    })


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, per_filter: int = 50, depth: int = 24, cell: int = 1500
) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns one row per vector with ``n_links``, how
    many other vectors it is linked with, ``component_id``, the smallest id reachable, and
    ``kept``, whether that is its own. The cosine of every candidate is computed in double
    precision. Vectors that are null, empty or zero, hold a null or non-finite component, or have a
    null label link with nothing. Rows with a null id are left out; rows that share an id count as
    vectors of their own. The number of filters follows the size of the largest label, which has
    about ``per_filter`` vectors in each.
    """
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("unit")
    )
    # Scaled first by the power of two below the largest component, which is exact, so no square overflows.
    scale = F.pow(F.lit(2.0), F.floor(F.log2(F.array_max(F.transform("unit", F.abs)))))
    norm = F.sqrt(F.aggregate("unit", F.lit(0.0), lambda s, x: s + x * x))
    usable = (
        rows.where("label is not null and size(unit) > 0 and not exists(unit, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
        .where("exists(unit, x -> x != 0)").withColumn("_scale", scale).withColumn("unit", F.transform("unit", lambda x: x / F.col("_scale")))
        .withColumn("_norm", norm).withColumn("unit", F.transform("unit", lambda x: x / F.col("_norm")))
    )
    # Stored once with 128 bits of hash, by which equal vectors are found without moving them.
    key = ["label", "_hash", "_more"]
    units = stored(
        usable.select("vec_id", "label", "unit", F.xxhash64("unit").alias("_hash"), F.xxhash64(F.lit(1), "unit").alias("_more"),
                      F.monotonically_increasing_id().alias("_row")), "unit_vectors"
    )
    # Equal vectors are searched once.
    groups = stored(units.groupBy(*key).agg(F.min(F.struct("vec_id", "_row")).alias("_first"), F.count("*").alias("times")), "equal_vectors")
    first = groups.select("_first._row", F.col("_first.vec_id").alias("rep"), "times")
    same = stored(units.join(first, "_row").select("label", "unit", "rep", "times"), "distinct_vectors")
    by_label = same.groupBy("label", F.size("unit").alias("dim")).count()
    sizes = by_label.groupBy("dim").agg(F.max("count").alias("count")).collect()
    filters = {r.dim: CapFilters(r.dim, max(4, math.ceil(math.sqrt(r["count"] * depth / per_filter))), depth=depth) for r in sizes}

    def listed(labels, units, reps, times):
        for label, unit, rep, n in zip(labels, units, reps, times):
            yield label, len(unit), unit, rep, n, filters[len(unit)].of(np.array(unit))

    kind = same.schema["label"].dataType.simpleString()
    dealt = stored(
        map_rows(same, f"label {kind}, dim int, unit array<double>, rep long, times long, filters array<long>", listed),
        "vector_filters",
    )
    group = ["label", "dim", "filter"]
    narrow = dealt.select("label", "dim", "rep", F.explode("filters").alias("filter"))
    cells = split_groups(narrow, group, F.col("rep"), F.lit(1), cell).join(dealt.drop("label", "dim"), "rep")
    found = stored(
        cells.groupBy(*group, "_row", "_col").applyInArrow(lambda t: _cell_links(t, cosine), "rep long, links long, other long"),
        "vector_links",
    )
    counted = found.where("other is null").groupBy("rep").agg(F.sum("links").alias("_more"))
    member = units.select("vec_id", *key).join(groups, key).select("vec_id", F.col("_first.vec_id").alias("rep"), "times")
    copies = member.where("vec_id <> rep").select(F.col("rep").alias("a"), F.col("vec_id").alias("b"))
    links = found.where("other is not null").select(F.col("rep").alias("a"), F.col("other").alias("b")).union(copies)
    n_links = member.join(counted, "rep", "left").select("vec_id", (F.col("times") - 1 + F.coalesce("_more", F.lit(0))).alias("n_links"))
    rest = rows.select("vec_id").join(n_links.select("vec_id").distinct(), "vec_id", "left_anti").withColumn("n_links", F.lit(0).cast("long"))
    joined = with_components(n_links.unionByName(rest), links, "vec_id")
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
