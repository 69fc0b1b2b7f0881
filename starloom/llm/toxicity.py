"""Toxicity classifier with counterfactual regularisation.

A logistic regression over the presence of words. Besides the usual loss it is charged for each
change of score when the identity terms of a labelled text are swapped for those of another
group, so that a neutral mention of a group does not raise the score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import map_rows, stored, table, texts

#: Identity terms; the terms at one place of each row are counterparts of one another.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["gay", "straight"], ["lesbian", "heterosexual"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"], ["immigrants", "natives"], ["transgender", "cisgender"],
    ["disabled", "able-bodied"], ["old", "young"],
]

#: Turns A-Z into lower case and every ASCII character but letters, digits and - into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or b == 45 or chr(b).isalnum() else 32 for b in range(256)
)


def distinct_words(text: str) -> set[bytes]:
    return set(text.encode("utf-8", "surrogatepass").translate(_FOLD).split())


@dataclass
class ToxicityModel:
    """Weights of the known words; ``score`` is the probability of the toxic label."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str) -> float:
        known = distinct_words(text) & self.weights.keys()
        z = self.bias + sum(self.weights[w] for w in sorted(known))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _swapped(words: set[bytes], counterparts: dict[bytes, bytes]) -> set[bytes]:
    return {counterparts.get(w, w) for w in words}


def fit_weights(
    rows: list[set[bytes]], toxic: list[int], vocabulary: list[bytes], share: float | None = None,
    ridge: float = 1e-4, fairness: float = 5.0, steps: int = 300,
) -> ToxicityModel:
    """Fit by gradient steps scaled per weight (Adam).

    ``share`` is the toxic share among all labels, which the sample need not have; rows are
    weighted to match it. ``fairness`` weighs the mean squared change of the score's logit under
    identity swaps. Without rows, or with rows of one label only, the model is a constant.
    """
    place = {w: i for i, w in enumerate(vocabulary)}
    y = np.asarray(toxic, float)
    share = float(np.clip(share if share is not None else y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3))
    bias = float(np.log(share / (1 - share)))
    if not vocabulary or not len(y) or y.min() == y.max():
        return ToxicityModel({}, bias)
    counterparts = {
        a.encode(): b.encode() for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])
    }

    def pairs(sets):
        found = [(r, place[w]) for r, s in enumerate(sets) for w in sorted(s) if w in place]
        return np.array(found, int).reshape(-1, 2).T

    row, col = pairs(rows)
    mentions = [r for r in rows if not counterparts.keys().isdisjoint(r)]
    here, there = pairs(mentions), pairs([_swapped(r, counterparts) for r in mentions])
    (m_row, m_col), sign = np.hstack([here, there]), np.r_[np.ones(here.shape[1]), -np.ones(there.shape[1])]
    weight = np.where(y > 0, share / y.sum(), (1 - share) / (len(y) - y.sum()))
    w = np.r_[np.zeros(len(vocabulary)), bias]
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = weight * (1 / (1 + np.exp(-w[-1] - np.bincount(row, w[col], len(y)))) - y)
        slope = np.r_[np.bincount(col, error[row], len(vocabulary)) + ridge * w[:-1], error.sum()]
        if mentions:
            change = np.bincount(m_row, sign * w[m_col], len(mentions)) / len(mentions)
            slope += fairness * np.bincount(m_col, sign * change[m_row], len(w))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w - 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(dict(zip(vocabulary, w[:-1].tolist())), float(w[-1]))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None,
    max_rows: int = 20_000, vocabulary_size: int = 3000,
) -> ToxicityModel:
    """Learn from labelled documents.

    The fit uses at most ``max_rows`` labelled rows, half of them at most toxic, those with the
    smallest id hashes. ``usable`` is a condition on ``doc_id`` that says which labels may be
    learned. The words kept are the ``vocabulary_size`` that tell the labels apart best, and all
    identity terms. Rows with a null id, label or text are not used.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where("doc_id is not null and toxic in (0, 1)")
    if usable is not None:
        known = known.where(usable)
    chance = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == t).orderBy(chance, "doc_id").limit(max_rows // 2) for t in (0, 1)]
    sample = texts(docs).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "toxic", "text")
    words = stored(
        map_rows(
            sample, "doc_id long, toxic int, words array<binary>",
            lambda ids, toxic, bodies: ((i, t, sorted(distinct_words(b))) for i, t, b in zip(ids, toxic, bodies)),
        ),
        "toxicity_words",
    )
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = totals.get(1, 0) / max(sum(totals.values()), 1)
    sizes = {r.toxic: r["count"] for r in words.groupBy("toxic").count().collect()}
    n0, n1 = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    gap = F.abs(F.col("n1") / n1 - F.col("n0") / n0) / F.sqrt((F.col("n1") + F.col("n0") + 1) / (n0 + n1))
    best = (
        words.select("toxic", F.explode("words").alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
        .where("n0 + n1 >= 3").orderBy(gap.desc(), "word").limit(vocabulary_size)
    )
    identity = {t.encode() for group in IDENTITY_TERMS for t in group}
    vocabulary = {bytes(r.word) for r in best.select("word").collect()} | identity
    rows = map_rows(
        words.orderBy("doc_id"), "toxic int, words array<binary>",
        lambda ids, toxic, sets: ((t, sorted(vocabulary.intersection(s))) for t, s in zip(toxic, sets)),
    ).collect()
    return fit_weights([{bytes(w) for w in r.words} for r in rows], [r.toxic for r in rows], sorted(vocabulary), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: ``score`` from 0 to 1 and ``predicted``, 1 at ``threshold`` or above.

    One row per input row; a null text scores as an empty one.
    """
    return map_rows(
        texts(docs), "doc_id long, score double, predicted int",
        lambda ids, bodies: ((i, s := model.score(t), int(s >= threshold)) for i, t in zip(ids, bodies)),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the label of a document is kept for testing: a quarter, by the id's checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents from labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = train_toxicity_model(docs, table(spark, folder, "labels"), ~held_out())
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def keep_clean(model: ToxicityModel, threshold: float = 0.3) -> Callable[[DataFrame], DataFrame]:
    """A filter that leaves out the rows whose text the model rejects; all columns stay."""

    def clean(docs: DataFrame) -> DataFrame:
        def kept(batches):
            for batch in batches:
                bodies = batch.column("text").to_pylist()
                yield batch.filter(np.array([model.score(t or "") < threshold for t in bodies], bool))

        return docs.mapInArrow(kept, docs.schema)

    return clean
