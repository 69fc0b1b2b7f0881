"""Order MinHash fingerprints, whose likeness follows edit distance rather than shared words.

Each character k-mer is numbered by its occurrence. Every one of the hash functions selects the
few k-mers with the smallest values; these keep the order they have in the text, and the hash of
that tuple is one component of the signature. Moving passages around changes the tuples although
the set of k-mers stays nearly the same.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import map_rows

#: Characters in a k-mer, hash functions, and k-mers in a tuple.
KMER, FUNCTIONS, TUPLE = 8, 64, 2
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**31, FUNCTIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = np.random.Generator(np.random.PCG64(13)).integers(0, 2**63, KMER, np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 4096


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def numbered_kmers(text: str) -> np.ndarray:
    """64-bit hashes of the k-mers in text order, each with the number of its earlier occurrences.

    A text shorter than a k-mer is padded to one.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if len(codes) < KMER:
        codes = np.concatenate([codes, np.zeros(KMER - len(codes), np.uint64)])
    n = len(codes) - KMER + 1
    h = codes[:n] * _PLACES[0]
    for i in range(1, KMER):
        h += codes[i : i + n] * _PLACES[i]
    h = _mix(h)
    ranked = np.sort(h)
    if (ranked[1:] == ranked[:-1]).any():
        order = np.argsort(h, kind="stable")
        same = np.concatenate([[False], h[order[1:]] == h[order[:-1]]])
        first = np.maximum.accumulate(np.where(same, 0, np.arange(n)))
        h[order] += (np.arange(n) - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        h = _mix(h)
    else:
        h = _mix(h)
    return h


@lru_cache(maxsize=4)
def signature(text: str) -> np.ndarray:
    """One 16-bit hash per hash function. Recent results are kept, as neighbouring rows often
    hold the same text."""
    kmers = numbered_kmers(text)
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    places, values = [], []
    for start in range(0, len(short), _BLOCK):
        hashed = _FACTORS[:, None] * short[None, start : start + _BLOCK]
        for _ in range(min(TUPLE, hashed.shape[1])):
            least = hashed.argmin(axis=1)[:, None]
            places.append(least + start)
            values.append(np.take_along_axis(hashed, least, axis=1))
            np.put_along_axis(hashed, least, np.uint32(0xFFFFFFFF), axis=1)
    places, values = np.hstack(places), np.hstack(values)
    best = np.argsort(values, axis=1, kind="stable")[:, :TUPLE]
    chosen = np.sort(np.take_along_axis(places, best, axis=1), axis=1)  # back to text order
    folded = np.zeros(FUNCTIONS, np.uint64)
    for i in range(chosen.shape[1]):
        folded = _mix(folded * np.uint64(3) + kmers[chosen[:, i]])
    return (folded >> np.uint64(48)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: about the share of k-mers that two texts have in common and in the same order.

    A component is equal when all k-mers of its tuple are, hence the root.
    """
    return float((a == b).mean() ** (1 / TUPLE))


def fingerprint_texts(
    rows: DataFrame, keep: list[str], fingerprints: dict[str, str], likenesses: dict[str, tuple[str, str]]
) -> DataFrame:
    """Fingerprints of text columns and the likeness of pairs of them, beside the columns ``keep``.

    ``fingerprints`` maps a result column to the text column whose fingerprint it holds, in
    hexadecimal; ``likenesses`` maps a result column to two text columns. One row per input row.
    A null text counts as empty; equal texts have equal fingerprints. Other columns are ignored.
    """
    columns = sorted({*fingerprints.values(), *(c for pair in likenesses.values() for c in pair)})

    def run(*lists):
        for row in zip(*lists):
            found = {c: signature(t or "") for c, t in zip(columns, row[len(keep) :])}
            yield (
                *row[: len(keep)], *(found[c].tobytes().hex() for c in fingerprints.values()),
                *(likeness(found[a], found[b]) for a, b in likenesses.values()),
            )

    kept = rows.select(*keep).schema
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    fields += [*(f"{c} string" for c in fingerprints), *(f"{c} double" for c in likenesses)]
    return map_rows(rows.select(*keep, *(F.col(c).alias(f"_text_{c}") for c in columns)), ", ".join(fields), run)
