"""Exact Jaccard join of documents on word n-grams.

1. Each document becomes the set of hashes of its distinct n-grams. The sorted set is cut into
   buckets by hash range, so many that two sets within the threshold must agree on a
   bucket. Documents sharing a bucket's signature are candidates; a passage that many documents
   quote does not make them candidates, because the rest of the bucket differs.
2. Candidates that hang together are searched by T-occurrence: over an inverted index of their
   n-grams, the short lists of a document are merged and counted, the long ones are only probed
   by binary search for the documents that may still reach the required overlap (DivideSkip).
3. Links between different sets, and copies of the same set, give the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom.llm.components import connected_components, split_groups, with_components
from starloom.llm.tables import map_rows, stored, table, texts

#: Odd multiplier of the rolling hash and a random 64-bit value for each byte.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the base, or of its inverse."""
    if len(_powers[kind]) < n:
        step = int(_BASE) if kind == "up" else pow(int(_BASE), -1, 2**64)
        factors = np.full(max(2 * n, 1 << 16), step, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return _powers[kind][:n]


def shingle_set(text: str, k: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``k``-word n-grams of ``text``.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of fewer than ``k``
    words has its whole sequence as one n-gram; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    n = len(line)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[line] * _power("up", n), dtype=np.uint64)])
    gaps = np.flatnonzero(line == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [n]])
    if len(words) >= k:
        starts, ends = starts[: len(words) - k + 1], ends[k - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(_mix((sums[ends] - sums[starts]) * _power("down", n)[starts]))


class BucketScheme:
    """Bucket signatures of sets for the threshold ``num / den``.

    Sizes fall into classes so that similar sets are in the same or neighbouring ones; a set is
    signed for its own class and the one below. In class c two similar sets differ in at most
    ``changes`` hashes, so all buckets beyond that many are equal in both. There are half as many
    buckets again as changes: a set must then share many signatures to be similar to any other.
    """

    def __init__(self, num: int, den: int):
        self.num, self.den = num, den
        self.bounds = [1, 2]

    def size_class(self, n: int) -> int:
        while self.bounds[-1] <= n:
            self.bounds.append(max(self.bounds[-1] + 1, (self.bounds[-1] - 1) * self.den // self.num + 1))
        return int(np.searchsorted(self.bounds, n, side="right")) - 1

    def signatures(self, hashes: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The signatures, each with the parity of its class in the lowest bit, and for either
        parity how many of them every similar set in that class shares."""
        n, needs = len(hashes), [1, 1]
        if not n:
            return hashes, needs
        top, found = self.size_class(n), []
        for c in {top, max(top - 1, 0)}:
            changes = (self.den - self.num) * (self.bounds[c + 1] - 1) // self.num
            buckets = changes + 3 + changes // 2
            place = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(place, prepend=np.uint64(2**63)))
            signed = [_mix(np.add.reduceat(_mix(hashes), first) + _mix(place[first] * np.uint64(4096) + np.uint64(c)))]
            # Buckets that are empty in both sets agree without a signature.
            shared = len(first) - changes
            if shared < 1:
                # Two such sets might agree on empty buckets alone: they also share one of their
                # smallest hashes.
                prefix = n - (self.num * n + self.den - 1) // self.den + 1
                signed.append(_mix(hashes[:prefix] + np.uint64(c + 1)))
            needs[c % 2] = max(shared, 1)
            found.append(np.concatenate(signed) & ~np.uint64(1) | np.uint64(c % 2))
        return np.unique(np.concatenate(found)), needs


def t_occurrence_links(ids: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray, num: int, den: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar sets of one cell: every two sets within the threshold, one
    from each block if there are two, end up connected; links that add nothing are left out."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    side = blocks[order]
    apart = len(np.unique(side)) > 1
    count = len(order)
    docs = np.repeat(np.arange(count), sizes)
    tokens, lists = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    postings = np.sort(lists * count + docs)  # by list, then document: each list is sorted
    begin = np.searchsorted(postings, np.arange(len(tokens) + 1) * count)
    root = np.arange(count)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return int(x)

    at = np.concatenate([[0], np.cumsum(sizes)])
    for q in range(1, count):
        mine = lists[at[q] : at[q + 1]]
        smallest = np.searchsorted(sizes, -(-num * sizes[q] // den))
        if smallest >= q:
            continue
        need = -(-num * int(sizes[q]) // den)  # the least overlap with any set not larger than this
        length = begin[mine + 1] - begin[mine]
        ranked = mine[np.argsort(length, kind="stable")]
        long = max(0, min(need - 1, int(need / (1 + 0.1 * np.log2(count + 1)))))
        short, probed = ranked[: len(ranked) - long], ranked[len(ranked) - long :]
        merged = np.concatenate([postings[begin[t] : begin[t + 1]] for t in short]) % count
        seen = np.bincount(merged[(merged >= smallest) & (merged < q)], minlength=q)
        left = np.flatnonzero(seen >= max(1, need - long))
        if apart:
            left = left[side[left] != side[q]]
        left = left[np.argsort(-seen[left], kind="stable")]
        step = 1
        while len(left):
            now, left = left[:step], left[step:]
            keys = probed * count + now[:, None]
            spot = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
            overlap = seen[now] + (postings[spot] == keys).sum(axis=1)
            hits = now[den * overlap >= num * (sizes[now] + sizes[q] - overlap)]
            for other in hits:
                a, b = find(q), find(int(other))
                if a != b:
                    root[max(a, b)] = min(a, b)
                    yield int(ids[order[q]]), int(ids[order[other]])
            if len(hits) and len(left):
                mine_now = find(q)
                left = left[[find(int(x)) != mine_now for x in left]]
            step = 64


def _shared(signed: DataFrame) -> DataFrame:
    """The signatures (``signature``, ``set_key``) that several sets have, with the ``lowest`` key."""
    same = Window.partitionBy("signature")
    return (
        signed.select("signature", "set_key", F.min("set_key").over(same).alias("lowest"), F.max("set_key").over(same).alias("_highest"))
        .where("lowest < _highest").drop("_highest").distinct()
    )


def candidate_clusters(signed: DataFrame, needs: DataFrame) -> DataFrame:
    """Groups of sets (``set_key``, ``cluster``) that hold every pair of similar sets.

    Sets are linked by common signatures. One that shares fewer than it ``needs`` with all others
    together is similar to none of them and is left out first, so texts that merely quote the same
    passages seldom chain into a cluster. Leaving sets out can take signatures from others, hence
    the second pass.
    """
    shared = stored(_shared(signed), "shared_signatures")
    parity = F.col("signature").bitwiseAND(1).cast("int").alias("parity")
    for _ in range(2):
        counts = shared.groupBy("set_key", parity).agg(F.count("*").alias("_n"))
        enough = counts.join(needs, "set_key").where("_n >= needs[parity]").select("set_key", "parity")
        left = shared.select("signature", "set_key", parity).join(enough, ["set_key", "parity"], "left_semi")
        shared = stored(_shared(left), "shared_signatures")
    found = connected_components(shared.select(F.col("lowest").alias("a"), F.col("set_key").alias("b")))
    return found.union(found.select("component", "component").distinct()).toDF("set_key", "cluster")


def jaccard_links(docs: DataFrame, k: int = 5, num: int = 4, den: int = 5, cell: int = 1_500_000) -> tuple[DataFrame, DataFrame]:
    """Set sizes (``doc_id``, ``n_shingles``) and links (``a``, ``b``) whose components are those of
    all pairs with Jaccard similarity of at least ``num / den``. ``cell`` bounds the n-grams of one
    block of a search."""
    scheme = BucketScheme(num, den)

    def keyed(ids, bodies):
        for i, text in zip(ids, bodies):
            s = shingle_set(text, k)
            key = int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None
            yield i, s, key

    def described(ids, bodies):
        for i, s, key in keyed(ids, bodies):
            yield i, len(s), scheme.size_class(max(len(s), 1)), key, scheme.signatures(s)[1]

    def signed(ids, bodies):
        # Copies next to one another are signed once.
        for key, s in {key: s for _, s, key in keyed(ids, bodies) if len(s)}.items():
            yield key, scheme.signatures(s)[0].view(np.int64)

    source = texts(docs).where("doc_id is not null")
    sets = stored(map_rows(source, "doc_id long, n_shingles long, size_class int, set_key long, needs array<int>", described), "ngram_sets")
    # Signatures take more room than the texts, so they are made again rather than stored.
    signatures = map_rows(source, "set_key long, signatures array<long>", signed).select("set_key", F.explode("signatures").alias("signature"))
    # Equal sets are searched once, by the document with the smallest id.
    distinct = stored(
        sets.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("size_class").alias("size_class"),
             F.max("needs").alias("needs")),
        "distinct_sets",
    )
    copies = sets.join(distinct.select("set_key", "first_id"), "set_key").where("first_id < doc_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    clusters = candidate_clusters(signatures, distinct.select("set_key", "needs"))
    members = distinct.withColumnRenamed("first_id", "doc_id").join(clusters, "set_key").drop("needs", "set_key")
    # Similar sets are in the same or neighbouring size classes, so a cluster is searched class by
    # class, each with the next.
    by_size = stored(members.withColumn("size_class", F.explode(F.expr("array(size_class, size_class - 1)"))), "ngram_candidates")
    group = ["cluster", "size_class"]
    dealt = split_groups(by_size, group, F.col("doc_id"), F.col("n_shingles"), cell)

    def search(cells: pa.Table) -> pa.Table:
        ids, blocks = cells["doc_id"].to_numpy(), cells["_block"].to_numpy()
        found = t_occurrence_links(ids, [shingle_set(t, k) for t in cells["text"].to_pylist()], blocks, num, den)
        a, b = zip(*pairs) if (pairs := list(found)) else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # Always a shuffled join: the candidates grow with the corpus.
    searched = (
        source.join(dealt.select("doc_id", *group, "_row", "_col", "_block").hint("merge"), "doc_id")
        .groupBy(*group, "_row", "_col").applyInArrow(search, "a long, b long")
    )
    return sets.select("doc_id", "n_shingles"), copies.union(searched)


def jaccard_components(docs: DataFrame, k: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of ``k``-word n-grams have a Jaccard similarity of at
    least ``num / den``, compared exactly. Texts that are null or hold no word link with nothing.
    Rows with a null id are left out; rows that share an id share a component, also when their
    texts differ. Other columns are ignored.
    """
    sizes, links = jaccard_links(docs, k, num, den)
    return with_components(sizes, links, "doc_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 4-word n-grams agree to 85 % or more."""
    return jaccard_components(table(spark, folder, "documents"), k=4, num=85, den=100)


def keep_one_per_component(docs: DataFrame, k: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller id; all columns stay.

    Rows that share an id but not the text are documents of their own; of rows with the same id and
    text one stays. Rows with a null id are kept, since nothing can refer to them.
    """
    # Rows are held as one column, so theirs may have any name.
    row = F.struct(*docs.columns).alias("row")
    named = docs.where("doc_id is not null").select(
        F.xxhash64("doc_id", "text").alias("key"), F.struct("doc_id", F.xxhash64("text", F.lit(1))).alias("check"), row
    )
    parts = jaccard_components(named.select(F.col("key").alias("doc_id"), "row.text"), k, num, den)
    ids = named.groupBy("key").agg(F.min("check").alias("check"), F.max("check").alias("last"))
    members = stored(parts.select(F.col("doc_id").alias("key"), "component_id").distinct().join(ids, "key"), "component_members")
    first = members.groupBy("component_id").agg(F.min(F.struct("check", "key")).alias("first"))
    # Different documents with the same 64-bit key, a few in ten billion, all stay.
    copies = members.join(first, "component_id").where("key != first.key and check = last").select("key")
    kept = named.join(copies, "key", "left_anti").dropDuplicates(["key", "check"]).select("row.*")
    return kept.unionByName(docs.where("doc_id is null"))
