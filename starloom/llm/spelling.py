"""Grouping of spelling variants: words that differ by a single inserted, deleted or replaced letter.

Two words are one edit apart exactly when their common prefix and suffix together reach the length of
the longer word less one. Then one of its halves is whole in both words, so words are dealt by length
and half. Within such a group, blocks of words are laid out as matrices of padded code points, and
block is compared with block, all pairs of words at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import split_groups
from starloom.llm.tables import map_rows, stored

WORD = "[A-Za-zÀ-ÿ]+"
#: Words of a block, and the most words of a group that are compared in one task.
BLOCK, CELL = 256, 4096


def count_words(docs: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """How often (``n``) each ``word`` of at least ``min_chars`` letters stands in the texts, for words
    found ``min_count`` times or more. A-Z count as a-z; null texts hold no words."""
    pattern = re.compile(WORD)

    def run(texts):
        found = Counter()
        for text in texts:
            found.update(pattern.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
        yield from ((word, n) for word, n in found.items() if len(word) >= min_chars)

    counted = map_rows(docs.where("text is not null").select("text"), "word string, n long", run)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Tile:
    """Words as matrices of code points, read from the front and from the back, padded with zeros."""

    def __init__(self, words: np.ndarray):
        self.size = np.char.str_len(words)
        width = max(int(self.size.max(initial=0)), 1)
        self.front = np.ascontiguousarray(words.astype(f"U{width}")).view(np.uint32).reshape(len(words), width)
        place = self.size[:, None] - 1 - np.arange(width)
        self.back = np.where(place >= 0, np.take_along_axis(self.front, np.maximum(place, 0), 1), 0)

    def common(self, other: Tile, side: str) -> np.ndarray:
        """Length of the common prefix (``front``) or suffix (``back``) of every two words."""
        mine, its = getattr(self, side), getattr(other, side)
        alike = np.ones((len(mine), len(its)), bool)
        total = np.zeros(alike.shape, np.int32)
        for i in range(min(mine.shape[1], its.shape[1])):
            alike &= (mine[:, i, None] == its[None, :, i]) & (mine[:, i, None] > 0)
            if not alike.any():
                break
            total += alike
        return total


def one_edit_apart(a: Tile, b: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every two words: whether a single edit makes one the other, the length of the common
    prefix and that of the longer word."""
    prefix, longer = a.common(b, "front"), np.maximum(a.size[:, None], b.size)
    shorter = np.minimum(a.size[:, None], b.size)
    near = (longer - shorter <= 1) & (prefix < longer) & (prefix + a.common(b, "back") >= longer - 1)
    return near, prefix, longer


def _near_in_groups(rows: pa.Table) -> Iterator[tuple]:
    """Pairs of near words that share a cell of ``rows``, which are sorted by cell."""
    words = np.array(rows["word"].to_pylist())
    n, length, whole, block = (rows[c].to_numpy() for c in ("n", "length", "whole", "_block"))
    by_suffix = rows["by_suffix"].to_numpy(zero_copy_only=False)
    cell = rows["cell"].to_numpy()
    group = np.cumsum(np.diff(cell, prepend=cell[:1]) != 0)
    tiles = [slice(i, min(i + BLOCK, len(words))) for i in range(0, len(words), BLOCK)]
    made = [Tile(words[t]) for t in tiles]
    for i, a in enumerate(tiles):
        for j in range(i, len(tiles)):
            b = tiles[j]
            if group[b.start] > group[a.stop - 1]:
                break
            near, prefix, longer = one_edit_apart(made[i], made[j])
            near &= (group[a, None] == group[b]) & (longer == length[a, None])
            # Blocks of a large group meet one another in one cell and themselves in another.
            near &= whole[a, None] | (block[a, None] != block[b])
            # A pair with both halves in common is found by its prefix.
            near &= ~by_suffix[a, None] | (prefix < longer // 2)
            for x, y in zip(*np.nonzero(np.triu(near, 1) if i == j else near)):
                x, y = a.start + x, b.start + y
                yield words[x], words[y], n[y]
                yield words[y], words[x], n[x]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` that are one edit apart, both ways, with the count ``near_n`` of the
    second. ``words`` holds each ``word`` once, with its ``n``."""
    longer = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit(False).alias("by_suffix"), F.left("word", half).alias("half")),
        F.struct(F.lit(True).alias("by_suffix"), F.right("word", F.col("length") - half).alias("half")),
    )
    keyed = longer.select("word", "n", "length", F.inline(halves))
    group = ["length", "by_suffix", "half"]
    cells = split_groups(keyed, group, F.col("word"), F.lit(1), CELL).select(
        "word", "n", "length", "by_suffix", "_block", (F.col("_row") == F.col("_col")).alias("whole"), F.xxhash64(*group, "_row", "_col").alias("cell")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: pa.Table | None = None  # the last cell so far, which may go on in the next batch

        def compared(rows: pa.Table) -> pa.RecordBatch:
            found = list(zip(*_near_in_groups(rows))) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([left, rows]) if left is not None else rows
            cell = rows["cell"].to_numpy()
            cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            left = rows.slice(cut).combine_chunks()
            if cut:
                yield compared(rows.slice(0, cut))
        if left is not None and len(left):
            yield compared(left)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        ahead = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = roots.join(ahead, F.col("root") == F.col("_word"), "left")
        if moved.where("_root is not null").isEmpty():
            return roots
        roots = stored(moved.select("word", F.coalesce("_root", "root").alias("root")), "word_roots")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each ``word`` with its ``form``, the most frequent of the words one edit apart (ties: the first
    in code-point order), where that is ``ratio`` times as frequent or more, and the ``root`` at which
    the forms end (the word itself if it has none).

    ``words`` holds each ``word`` once with its count ``n``, as :func:`count_words` gives it. ``n_near``
    counts the words one edit apart and ``form_n`` is the form's count. No pair is left out: a large
    group is compared block by block in several tasks. An empty table gives no rows.
    """
    words = stored(words.select("word", F.col("n").cast("long")), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    )
    frequent = -F.col("_best.less") >= ratio * F.col("n")
    formed = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("_best.near")).alias("form"), F.when(frequent, -F.col("_best.less")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
