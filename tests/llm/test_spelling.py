"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import starloom.llm.spelling as spelling
from starloom.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up words of few letters, so that many are near one another and groups are cut into blocks.
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(2, 9))) for _ in range(700)}
    counts = {w: 2 ** rng.randrange(7) for w in words | {"a", "b", "ab", "wörter", "wortere", "wörtere"}}
    monkeypatch.setattr(spelling, "CELL", 40)
    monkeypatch.setattr(spelling, "BLOCK", 16)
    df = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n int, length int")
    found = [tuple(r) for r in spelling_variants(df).collect()]
    assert len(found) == len(counts)
    assert set(found) == brute_variants(counts)


def test_count_words(spark):
    texts = ["Éclat éclat ECLAT, eclat", None, "", "eclat-Räder räder RÄDER r" + "x" * 50_000, "eclat", "éclat éclat"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r.n for r in count_words(df, min_count=2).collect()}
    assert found == {"éclat": 3, "eclat": 4, "räder": 2}
    assert spelling_variants(count_words(df.limit(0))).count() == 0
