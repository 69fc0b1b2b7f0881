"""Packing documents into fixed-length training sequences by column generation.

Every document is cut into full sequences and one remainder. The remainders are a cutting-stock
problem over the histogram of their lengths, whose size does not depend on the number of
documents: a linear program finds how often each pattern (a set of lengths that fits a sequence)
is used, new patterns are priced by a knapsack dynamic program, and the rounded counts are dealt
out to the documents by their rank within their length.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import map_rows, stored, table, texts
from starloom.llm.tokens import default_tokenizer, document_ids


def _best_pattern(lengths: np.ndarray, worth: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the set of lengths within ``size`` that is worth most."""
    value, taken = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(int(lengths[0]), size + 1):
        fits = np.searchsorted(lengths, room, side="right")
        gains = value[room - lengths[:fits]] + worth[:fits]
        best = int(gains.argmax())
        value[room], taken[room] = (gains[best], best) if gains[best] > value[room - 1] + 1e-12 else (value[room - 1], -1)
    pattern, room = np.zeros(len(lengths), int), size
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= lengths[taken[room]]
    return float(value[size]), pattern


def _longest_first(lengths: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """Fill one sequence with the longest pieces left that fit; ``lengths`` ascend."""
    pattern, room = np.zeros(len(lengths), int), size
    fitting = np.flatnonzero(left > 0)
    while len(fitting := fitting[: np.searchsorted(lengths[fitting], room, side="right")]):
        i, fitting = fitting[-1], fitting[:-1]
        pattern[i] = min(left[i], room // lengths[i])
        room -= pattern[i] * lengths[i]
    return pattern


def _enter(inverse: np.ndarray, pattern: np.ndarray, out: int) -> np.ndarray:
    """Bring the inverse of a basis up to date when ``pattern`` takes the place of column ``out``.

    Written without matrix products and solvers: their threads can lock up in a process that has forked.
    """
    column = _in_basis(inverse, pattern)
    pivot = inverse[out] / column[out]
    inverse -= np.outer(column, pivot)
    inverse[out] = pivot
    return inverse


def _in_basis(inverse: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    used = np.flatnonzero(pattern)
    return (inverse[:, used] * pattern[used]).sum(axis=1)


def _first_basis(lengths: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A feasible basis: each pattern is used until a length runs out, which then leaves all later
    patterns, so the matrix is triangular. Column i belongs to the length that ran out with it."""
    patterns, amount, left = np.diag(size // lengths), np.zeros(len(lengths)), counts.astype(float)
    inverse = np.diag(1 / (size // lengths))
    while (left > 0).any():
        pattern = _longest_first(lengths, np.where(left > 0, np.inf, 0), size)
        used = pattern > 0
        ratio = np.where(used, left / np.where(used, pattern, 1), np.inf)
        out = int(ratio.argmin())
        inverse = _enter(inverse, pattern, out)
        patterns[:, out], amount[out] = pattern, ratio[out]
        left = left - ratio[out] * pattern
        left[out] = 0
        left[left < 1e-9] = 0
    return patterns, amount, inverse


def cutting_stock(lengths: np.ndarray, counts: np.ndarray, size: int, gap: float = 0.005) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, together exactly ``counts`` pieces of each of the
    ascending ``lengths``.

    The linear program is solved by the revised simplex method with generated columns until it is
    within ``gap`` of the best lower bound seen, however many rounds that takes. Counts are rounded down; the few pieces left are packed by
    first fit, longest first.
    """
    if not len(lengths):
        return []
    # Slightly unequal counts keep every pattern of a basis in use, so each round gains something.
    wanted = counts + np.random.default_rng(0).uniform(1e-4, 1e-3, len(counts))
    patterns, amount, inverse = _first_basis(lengths, wanted, size)
    bound, least, stalled = 0.0, np.inf, 0
    center = inverse.sum(axis=0)  # the prices that gave the best bound
    while stalled < 50:  # only rounding errors can stop the gain
        prices = inverse.sum(axis=0)
        # Prices swing widely from round to round, so columns are first sought near the best ones.
        for trial in (0.8 * center + 0.2 * prices, prices):
            best, pattern = _best_pattern(lengths, trial, size)
            if trial @ wanted / best > bound:  # prices divided by the best are feasible
                bound, center = trial @ wanted / best, trial / best
            if prices @ pattern > 1 + 1e-9:
                break
        # Rounding the use of each pattern loses more than a hundredth of a sequence per length.
        if amount.sum() <= bound + max(gap * bound, len(lengths) / 100):
            break
        stalled = 0 if amount.sum() < least else stalled + 1
        least = min(least, amount.sum())
        column = _in_basis(inverse, pattern)
        usable = column > 1e-9
        ratio = np.where(usable, amount / np.where(usable, column, 1), np.inf)
        out = int(ratio.argmin())
        amount = amount - ratio[out] * column
        amount[out] = ratio[out]
        inverse = _enter(inverse, pattern, out)
        patterns[:, out] = pattern
    used = np.floor(np.maximum((inverse * counts).sum(axis=1), 0) + 1e-9).astype(int)
    left = counts - patterns @ used
    for j in range(len(lengths)):  # rounding errors must never use a piece twice
        while used[j] and (left < 0)[patterns[:, j] > 0].any():
            used[j] -= 1
            left += patterns[:, j]
    plan = [(patterns[:, j].copy(), int(used[j])) for j in range(len(lengths)) if used[j]]
    while left.any():
        pattern = _longest_first(lengths, left, size)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return plan


def slots_by_length(lengths: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> dict[int, np.ndarray]:
    """For each length the ranges of ranks that the patterns take: rows of (first rank, pieces per
    sequence, first sequence, offset of the first piece), in order of rank."""
    slots: dict[int, list] = {int(n): [] for n in lengths}
    taken, sequence = np.zeros(len(lengths), int), 0
    for pattern, times in plan:
        offset = 0
        for i in np.flatnonzero(pattern):
            slots[int(lengths[i])].append((taken[i], pattern[i], sequence, offset))
            taken[i] += pattern[i] * times
            offset += pattern[i] * lengths[i]
        sequence += times
    return {n: np.array(rows) for n, rows in slots.items() if rows}


def pack_documents(docs: DataFrame, size: int = 1024, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``start`` and ``length`` of its span in the document's ids
    (``end_id`` included), the ``ids_crc32`` of these ids as a check for loaders, ``doc_tokens``,
    and its ``sequence_id`` and ``offset`` there. Each token lies in exactly one piece and the
    pieces of a sequence leave no gap. A null text counts as empty and yields its end id alone;
    repeated rows are packed each on their own, and null ids are carried along.
    """
    path = tokenizer or default_tokenizer()

    def cut(ids, bodies):
        for i, text in zip(ids, bodies):
            tokens = document_ids(text, path, end_id)
            for start in range(0, len(tokens), size):
                piece = tokens[start : start + size]
                yield i, start, len(piece), crc32(piece.tobytes()), len(tokens)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    # The task that wrote a piece and its place there number the pieces once and for all.
    pieces = stored(map_rows(texts(docs), schema, cut).withColumn("_at", F.monotonically_increasing_id()), "pieces")
    task = F.shiftright("_at", 33).alias("_task")
    per_task = pieces.groupBy("length", task).agg(F.count("*").alias("n"))
    histogram = sorted((r.length, r.n) for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect())
    lengths, counts = np.array(histogram, int).reshape(-1, 2).T
    slots = slots_by_length(lengths, cutting_stock(lengths, counts, size))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.withColumn("_base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    local = F.row_number().over(Window.partitionBy("length", "_task").orderBy("_at")) - 1
    ranked = pieces.withColumn("_task", task).join(bases, ["length", "_task"]).withColumn("_rank", F.col("_base") + local)

    def place(ids, starts, sizes, checks, totals, ranks):
        for row in zip(ids, starts, sizes, checks, totals, ranks):
            n, rank = row[2], row[5]
            rows = slots[n]
            first, per, sequence, offset = rows[np.searchsorted(rows[:, 0], rank, side="right") - 1].tolist()
            which, nth = divmod(rank - first, per)
            yield *row[:5], sequence + which, offset + nth * n

    return map_rows(
        ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "_rank"),
        f"{schema}, sequence_id long, offset long", place,
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"))
