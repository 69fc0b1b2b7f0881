"""Operators that compare or rank documents with one another, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.jaccard import BucketScheme, candidate_clusters, jaccard_components, keep_one_per_component, shingle_set
from starloom.llm.mixing import mix_sources, repeat_to_weights, source_rates
from starloom.llm.sphere_filters import near_duplicate_vectors


def lowest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_random_links(spark):
    draw = random.Random(4)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = lowest_reachable({x for link in links for x in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}


def near_copies():
    """Made-up texts: short and long ones, exact copies, and copies with a growing number of edits."""
    draw, docs = random.Random(1), [(0, None), (1, ""), (2, "one two"), (3, "ONE two"), (4, "one")]
    for n in (4, 5, 6, 7, 9, 13, 20, 40, 80, 300):
        base = [f"w{draw.randrange(10**6)}" for _ in range(n)]
        for edits in [0, 0, *range(1, 9)]:
            words = list(base)
            for _ in range(edits):
                words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
            docs.append((len(docs), " ".join(words) + " extra" * (edits % 3)))
    return docs


@pytest.mark.parametrize(("k", "num", "den"), [(4, 85, 100), (2, 4, 5)])
def test_jaccard_components_are_exact(spark, k, num, den):
    docs = near_copies()
    words = {i: (t or "").lower().split() for i, t in docs}
    sets = {i: {tuple(w[j : j + k]) for j in range(max(len(w) - k + 1, 1))} if w else set() for i, w in words.items()}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("component", F.lit("clash")).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(frame, k, num, den).collect()}
    want = lowest_reachable(sets, links)
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_similar_sets_share_the_signatures_they_need():
    scheme, draw = BucketScheme(85, 100), np.random.default_rng(5)
    for n in [*range(1, 60), 100, 999, 5000]:
        full = np.unique(draw.integers(0, 2**64, n, np.uint64))
        less = np.delete(full, draw.permutation(len(full))[: len(full) * 15 // 100])
        (a, a_needs), (b, b_needs) = scheme.signatures(full), scheme.signatures(less)
        parity = scheme.size_class(len(less)) % 2
        common = (np.intersect1d(a, b) % 2 == parity).sum()
        assert common >= max(a_needs[parity], b_needs[parity]) >= 1


def test_documents_that_quote_the_same_passages_are_no_candidates(spark):
    draw = np.random.default_rng(8)
    scheme, passages = BucketScheme(4, 5), draw.integers(0, 2**64, (3, 100), np.uint64)
    sets = [np.unique(np.r_[passages[i % 3], draw.integers(0, 2**64, 200, np.uint64)]) for i in range(60)]
    sets += [np.unique(np.r_[sets[0][5:], draw.integers(0, 2**64, 5, np.uint64)])]
    signed = [(i, *scheme.signatures(s)) for i, s in enumerate(sets)]
    frame = spark.createDataFrame([(i, s.view(np.int64).tolist(), n) for i, s, n in signed], "set_key long, signatures array<long>, needs array<int>")
    found = candidate_clusters(frame.select("set_key", F.explode("signatures").alias("signature")), frame.select("set_key", "needs"))
    assert sorted(r.set_key for r in found.collect()) == [0, 60]


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, None), (None, "x")], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in keep_one_per_component(docs).collect()) == [0, 1, 3]
    assert keep_one_per_component(docs.limit(0)).count() == 0


def test_documents_that_share_an_id_are_told_apart_by_text(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "u v w x y z"), (2, "u v w x y z"), (2, "g h i j k l"), (3, "g h i j k l")]
    clashing = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as _key", "8 as key", "9 as row")
    assert keep_one_per_component(clashing).where("_key = 7 and key = 8 and row = 9").count() == 3
    kept = keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, "a b c d e f"), (2, "g h i j k l"), (2, "u v w x y z")]


def test_shingles_of_short_texts():
    assert [len(shingle_set(t, 3)) for t in ("", " ", "a", "a b", "a b c", "a b c d", "a a a a a")] == [0, 0, 1, 1, 1, 2, 1]


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(9)
    rows = []
    for label in (0, 1, None):
        for _ in range(30):
            centre = draw.standard_normal(16)
            for _ in range(4):
                rows.append((len(rows), (centre + draw.standard_normal(16) * 0.17).tolist(), label))
    rows += [(len(rows) + i, rows[0][1], 0) for i in range(3)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] * 16, 0), (903, [float("nan")] * 16, 0), (904, [], 0)]
    units = {i: (np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if i < 900 and l is not None}
    links = [(a, b) for a in units for b in units if a < b and units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.98]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(frame, cell=20).collect()}
    want = lowest_reachable([r[0] for r in rows], links)
    assert len(links) > 50
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (count[i], c, i == c) for i, c in want.items()}


def test_mix_keeps_every_document_and_the_weights(spark):
    rows = [(i, "word " * (i % 7 + 1), "big" if i % 10 else ("small" if i % 20 else None)) for i in range(2000)] + [(5000, None, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit("clash"))
    mixed = mix_sources(docs, max_repeats=3.0, block_tokens=2000, rows_per_bucket=100).toPandas()
    assert set(mixed.doc_id) == {r[0] for r in rows}
    times = mixed.groupby("doc_id").size()
    assert times.max() == 3 and times.min() == 1
    share = mixed.groupby("source").tokens.sum() / mixed.tokens.sum()
    weight = mixed.groupby("source").weight.first()
    assert (share - weight).abs().max() < 0.01
    repeated = repeat_to_weights(docs, 3.0)
    assert repeated.columns == docs.columns and repeated.count() == len(mixed)
    assert repeat_to_weights(docs.limit(0)).count() == 0
    clashing = docs.selectExpr("*", "1 as _id", "2 as _source", "3 as _times", "4 as _", "5 as row")
    assert repeat_to_weights(clashing, 3.0).where("_id = 1 and _source = 2 and _times = 3 and _ = 4 and row = 5").count() == len(mixed)
    # Bytes tell the size of a text without spaces, too.
    dense = spark.createDataFrame([(1, "語" * 400, "a"), (2, "word " * 240, "b")], "doc_id long, text string, source string")
    assert {r.tokens for r in mix_sources(dense).collect()} == {300}
    assert {r.tokens for r in mix_sources(dense, tokens=F.length("text")).collect()} == {400, 1200}


def test_mix_meets_a_target_entropy(spark):
    totals = spark.createDataFrame([("a", 900, 1), ("b", 90, 1), ("c", 10, 1)], "_source string, _tokens long, _count int")
    with pytest.raises(ValueError, match="natural mix"):
        source_rates(totals, max_entropy=0.1)
    weights = [r.weight for r in source_rates(totals, max_entropy=0.9)[0].collect()]
    assert abs(sum(weights) - 1) < 1e-9
    assert 0.89 < -sum(w * np.log(w) for w in weights) <= 0.9 + 1e-6


def test_huge_and_tiny_vectors_link_by_direction(spark):
    rows = [(i, [s * x for x in v], 0) for i, (s, v) in enumerate(
        [(1e200, (1, 0, 0)), (1e200, (0, 1, 0)), (1e-200, (0, 0, 1)), (1e300, (0, 0, 1)), (1.0, (0, -1, 0))])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (0, 0), 1: (0, 1), 2: (1, 2), 3: (1, 2), 4: (0, 4)}
