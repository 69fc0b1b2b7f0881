"""Secret scan: fixed patterns plus a linear-chain conditional random field.

The field tags the tokens of a text as the beginning of a secret (B), its inside (I) or outside
(O) from each token's shape, its neighbouring words and features of the whole text, and is
decoded with the Viterbi algorithm. It is trained here, on tokens that the fixed patterns mark and on
made-up credentials of the usual kinds among harmless names.

A token can only be tagged B or I when it may be a credential at all: eight or more characters
with a digit and a letter, or twenty with letters of both cases (``eligible_tokens``). All others are O by definition, so
a text falls apart at them into short chains, which are decoded apart with the same result.
"""

from __future__ import annotations

import json
import random
import re
from base64 import urlsafe_b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import map_rows, stored, table, texts

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "tagged")

#: Whole runs of credential characters with a digit, or of twenty and more.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z+/_=-]{20,}+[A-Za-z0-9+/_=-]*+|[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+)")
_DIGIT = re.compile(r"[0-9]")
_SOLID = re.compile(r"[A-Za-z0-9]+")
_WORDY = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}|[0-9]{4,}")
_LETTER = re.compile(r"[A-Za-z]")
_BEFORE = re.compile(r"[^\W\d_]+|[^\s\w]", re.A)
TAGS = "OBI"
_CLASSES = str.maketrans(
    {c: k for k, group in {"9": "0123456789", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "a": "abcdefghijklmnopqrstuvwxyz",
                           "-": "+/_=-"}.items() for c in group}
)


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every match of the fixed patterns, by start, then kind as listed.

    An assignment's value must have eight characters or more.
    """
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(s, KINDS[k], e) for s, k, e in sorted(found)]


def _shape(token: str) -> str:
    """Runs of digits, upper-case letters, lower-case letters and signs as one character each (six
    at most), and the length class."""
    return re.sub(r"(.)\1+", r"\1", token.translate(_CLASSES))[:6] + str(min(len(token).bit_length(), 7))


def eligible_tokens(text: str) -> Iterator[re.Match]:
    """Tokens that may be part of a secret."""
    return (
        m for m in _RUN.finditer(text)
        if m.end() - m.start() >= 8 and (_LETTER.search(m[0]) if _DIGIT.search(m[0]) else m[0].lower() != m[0] != m[0].upper())
    )


def chains(text: str) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Chains of neighbouring eligible tokens: (start, end, features) each."""
    chain: list = []
    busy = "busy" if text.count("=") * 100 > len(text) else "calm"
    for m in eligible_tokens(text):
        token = m[0]
        around = _BEFORE.findall(text[max(0, m.start() - 24) : m.start()].lower())[-3:]
        letters = len(set(token))
        solid = max(_SOLID.findall(token), key=len)
        wordy = sum(map(len, _WORDY.findall(token))) * 5 // len(token)
        features = [
            f"shape={_shape(token)}", f"file={busy}", f"variety={min(letters // 4, 6)}",
            f"switches={min(len(re.findall('[a-zA-Z][0-9]|[0-9][a-zA-Z]', token)), 8)}",
            f"solid={min(len(solid) // 4, 9)}", f"wordy={wordy}", f"both={wordy},{min(len(solid) // 8, 4)}",
            f"hex={not token.strip('0123456789abcdef')}", *(f"before{i}={w}" for i, w in enumerate(around[::-1])),
            f"after={text[m.end() : m.end() + 1]}",
        ]
        if chain and text[chain[-1][1] : m.start()].strip(" .:"):
            yield chain
            chain = []
        chain.append((m.start(), m.end(), features))
    if chain:
        yield chain


@dataclass
class ChainModel:
    """``emit``: a row of three tag weights by hashed feature; ``move``: tag to tag, the row
    after the last standing for the start of a chain; ``margin``: how much surer than O a secret
    must be."""

    emit: np.ndarray
    move: np.ndarray
    margin: float = 0.0

    def scores(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.emit[slots(f, len(self.emit))].sum(axis=0) for f in features])

    def decode(self, features: list[list[str]], margin: float = 0.0) -> str:
        """Best tag sequence by Viterbi; ``margin`` is added to the score of O."""
        unary = self.scores(features) + np.array([margin, 0.0, 0.0])
        best, back = self.move[3] + unary[0], []
        for row in unary[1:]:
            reach = best[:, None] + self.move[:3]
            back.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + row
        tags = [int(best.argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return "".join(TAGS[t] for t in reversed(tags))


def slots(features: list[str], size: int) -> list[int]:
    return [crc32(f.encode("utf-8", "surrogatepass")) % size for f in features]


#: Respells hexadecimal digits with letters of both cases, to make keys of another alphabet.
_RESPELL = str.maketrans("0123456789abcdef", "k7Qz2XbT9mRw4LcJ")

#: I may follow B or I only.
_FORBIDDEN = np.array([[0, 0, 1], [0, 0, 0], [0, 0, 0], [0, 0, 1]]) * -1e4


def fit_chain_model(examples: list[tuple[list[list[str]], str]], size: int = 1 << 12, epochs: int = 12) -> ChainModel:
    """Maximise the conditional likelihood of the tags by stochastic gradient steps, with the
    expected counts from the forward-backward algorithm. Without examples everything is O."""
    model = ChainModel(np.zeros((size, 3)), _FORBIDDEN.copy())
    model.emit[:, 0] += 0.0 if examples else 1.0
    for epoch in range(epochs):
        rate = 0.3 / (1 + epoch)
        for features, tags in examples:
            gold = [TAGS.index(t) for t in tags]
            unary = model.scores(features)
            forward = [model.move[3] + unary[0]]
            for row in unary[1:]:
                forward.append(np.logaddexp.reduce(forward[-1][:, None] + model.move[:3], axis=0) + row)
            backward = [np.zeros(3)]
            for row in unary[:0:-1]:
                backward.append(np.logaddexp.reduce(model.move[:3] + row + backward[-1], axis=1))
            backward.reverse()
            total = np.logaddexp.reduce(forward[-1])
            for i, f in enumerate(features):
                slope = -np.exp(forward[i] + backward[i] - total)
                slope[gold[i]] += 1
                np.add.at(model.emit, slots(f, size), rate * slope)
                if i:
                    both = forward[i - 1][:, None] + model.move[:3] + unary[i] + backward[i]
                    step = -np.exp(both - total)
                    step[gold[i - 1], gold[i]] += 1
                    model.move[:3] += rate * step
    return model


def weak_tags(text: str, chain: list[tuple[int, int, list[str]]]) -> str:
    """Tags of a chain as the fixed patterns mark them."""
    return span_tags(pattern_spans(text), chain)


def span_tags(spans: list[tuple[int, str, int]], chain: list[tuple[int, int, list[str]]]) -> str:
    """Tags of a chain whose secrets are ``spans``."""
    tags, last = "", None
    for start, end, _ in chain:
        inside = next((s for s in spans if s[0] <= start and end <= s[2]), None)
        tags += "O" if inside is None else "I" if inside == last else "B"
        last = inside
    return tags


def harmless_names(text: str) -> str:
    """One in 64 of a text's different words with numbers added, like names of models, files or years."""
    words = [w for w in set(re.findall(r"[a-z]{3,12}", text)) if crc32(w.encode()) % 64 == 0]
    return " ".join(f"{w} {w}{'-_'[n % 2] * (n % 3 > 0)}{crc32(w.encode()) % 10 ** (n % 4 + 2):05d}" for n, w in enumerate(sorted(words)))


def made_up_line(seed: int) -> tuple[str, list[tuple[int, str, int]]]:
    """A line with a made-up credential, for even seeds, or a harmless name, and the credential's span."""
    draw = random.Random(seed)

    def some(alphabet: str, n: int) -> str:
        return "".join(draw.choices(alphabet, k=n))

    def word() -> str:
        return "".join(draw.choice("bcdfghklmnprstvw") + draw.choice("aeiou") + draw.choice(["", "n", "r", "s"]) for _ in range(draw.randint(1, 4)))

    def encoded(**claims) -> str:
        return urlsafe_b64encode(json.dumps(claims, separators=(",", ":")).encode()).decode().rstrip("=")

    plain, number = ascii_letters + digits, str(draw.randint(1, 10 ** draw.randint(1, 8)))
    if seed % 2 == 0:
        token = draw.choice([
            lambda: draw.choice(["ghp_", "gho_", "ghs_", "npm_"]) + some(plain, 36),
            lambda: draw.choice(["sk-", "sk_live_", "rk_live_", "glpat-", "hf_"]) + some(plain, draw.randint(20, 48)),
            lambda: draw.choice(["sk-proj-", "sk-ant-", "AIza", "SG", ""]) + some(plain + "-_", draw.randint(35, 90)),
            lambda: f"xoxb-{some(digits, 12)}-{some(digits, 12)}-{some(plain, 24)}",
            lambda: ".".join([encoded(alg=draw.choice(["HS256", "RS256"]), typ="JWT"), encoded(sub=number, name=word(), iat=draw.randint(10**9, 2 * 10**9)), some(plain + "-_", 43)]),
            lambda: some(plain + "+/", 40),
            lambda: some(plain, draw.randint(24, 64)),
        ])()
    else:
        names = [word() for _ in range(draw.randint(1, 6))]
        token = draw.choice([
            lambda: names[0] + draw.choice(["", "-", "_"]) + number,
            lambda: draw.choice("-_/").join([*names, number]),
            lambda: "/" + "/".join([*names, number, word()]),
            lambda: "".join(w.capitalize() for w in names) + draw.choice(["", number, "V2"]),
            lambda: "/".join(w.capitalize() for w in [*names, word(), word()]),
            lambda: "_".join(names).upper() + "_" + number,
            lambda: f"20{some(digits, 2)}-0{some('123456789', 1)}-1{some(digits, 1)}T1{some(digits, 1)}",
            lambda: "-".join(some("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
            lambda: some("0123456789abcdef", draw.randint(8, 12)),
            lambda: some(plain, draw.randint(8, 11)),
            lambda: f"{some(ascii_uppercase, 2)}-{some(digits, 5)}-{some(ascii_uppercase + digits, 4)}",
            lambda: some(ascii_lowercase, 1) + number + "x" + number + word(),
        ])()
    before = f"{word()} {word()}" + draw.choice([" ", " ", ' "', " = ", ": ", " (", "\n", " `", "='"])
    return f"{before}{token}{draw.choice([' ', '.', chr(34), ')', ',', ''])} {word()}", [(len(before), "tagged", len(before) + len(token))] * (seed % 2 == 0)


def best_margin(model: ChainModel, lines: list[tuple[str, list[tuple[int, str, int]]]]) -> float:
    """The margin with the fewest wrong lines; of several, the middle one."""
    wrong = {m / 4: sum(tagged_spans(text, model, m / 4) != spans for text, spans in lines) for m in range(-12, 13)}
    best = [m for m, n in wrong.items() if n == min(wrong.values())]
    return best[len(best) // 2]


#: What a text needs for any fixed pattern to match.
_HINT = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"


def train_chain_model(docs: DataFrame, max_chains: int = 4000, max_texts: int = 4000) -> ChainModel:
    """Train on at most ``max_chains`` chains, half of them at most with a secret, drawn by hash from
    about ``max_texts`` whole texts, half of them among those that a fixed pattern may match. Each secret is also learnt in another spelling, so that the field
    finds credentials of other alphabets. Since a corpus may hold few harmless tokens with digits, each
    text also gives a few that are made from its own words. 3,000 made-up lines are learnt besides, and
    1,000 others set the margin."""

    def examples(ids, bodies):
        for i, text in zip(ids, bodies):
            for n, (start, _, end) in enumerate(pattern_spans(text)):
                near = text[max(0, start - 30) : start] + text[start:end].translate(_RESPELL) + text[end : end + 10]
                for k, chain in enumerate(chains(near)):
                    yield i, f"respelt {n} {k}", True, "B" + "I" * (len(chain) - 1), [f for _, _, f in chain]
            for k, chain in enumerate(chains(harmless_names(text))):
                yield i, f"harmless {k}", False, "O" * len(chain), [f for _, _, f in chain]
            for k, chain in enumerate(chains(text)):
                tags = weak_tags(text, chain)
                for at in range(0, len(chain), 50):  # a long chain is learnt in pieces
                    piece = tags[at : at + 50]
                    yield i, f"found {k} {at}", "B" in piece, piece, [f for _, _, f in chain[at : at + 50]]

    rows = texts(docs).withColumn("hint", F.col("text").rlike(_HINT))
    counts = rows.agg(F.count_if("hint"), F.count("*")).first()
    place = F.xxhash64("doc_id", F.lit(7)) / F.lit(2.0**64) + 0.5
    few, some = (place < max_texts / 2 / max(n, 1) for n in counts)
    sample = rows.where(some | (few & F.col("hint"))).select("doc_id", "text")

    found = stored(
        map_rows(sample, "doc_id long, k string, secret boolean, tags string, features array<array<string>>", examples),
        "secret_chains",
    )
    order = [F.xxhash64("doc_id", "k"), "doc_id", "k"]
    rows = [r for s in (True, False) for r in found.where(F.col("secret") == s).orderBy(*order).limit(max_chains // 2).collect()]
    rows.sort(key=lambda r: crc32(f"{r.doc_id} {r.k}".encode()))
    learnt = [(r.features, r.tags) for r in rows]
    for text, spans in map(made_up_line, range(3000)):
        learnt += [([f for _, _, f in chain], span_tags(spans, chain)) for chain in chains(text)]
    random.Random(0).shuffle(learnt)
    model = fit_chain_model(learnt)
    model.margin = best_margin(model, [made_up_line(n) for n in range(3000, 4000)])
    return model


def tagged_spans(text: str, model: ChainModel, margin: float | None = None) -> list[tuple[int, str, int]]:
    """Spans that the field tags as secrets, with the model's own margin unless one is given."""
    margin = model.margin if margin is None else margin
    found: list = []
    for chain in chains(text):
        for (start, end, _), tag in zip(chain, model.decode([f for _, _, f in chain], margin)):
            if tag == "B":
                found.append([start, "tagged", end])
            elif tag == "I":
                found[-1][2] = end
    return [tuple(s) for s in found]


def find_secrets(text: str, model: ChainModel) -> list[tuple[int, str, int]]:
    """Pattern spans, and tagged spans that overlap none of them, in order."""
    base = pattern_spans(text)
    more = [s for s in tagged_spans(text, model) if not any(s[0] < b[2] and b[0] < s[2] for b in base)]
    return sorted(base + more, key=lambda s: (s[0], KINDS.index(s[1])))


def scan_secrets(docs: DataFrame, model: ChainModel) -> DataFrame:
    """All secrets in every whole text: ``spans`` holds (start, kind, end) in code points, the end
    exclusive. One row per input row; a null text counts as empty and has no spans."""
    return map_rows(
        texts(docs), "doc_id long, spans array<struct<start:long,kind:string,end:long>>",
        lambda ids, bodies: (
            (i, [{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(t, model)]) for i, t in zip(ids, bodies)
        ),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts of pattern spans, their digest and the list of all spans."""
    docs = table(spark, folder, "documents")
    found = scan_secrets(docs, train_chain_model(docs))
    base = F.filter("spans", lambda s: s.kind != "tagged")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long) as n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def mask_secrets(docs: DataFrame, model: ChainModel, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask`` and ``n_chars`` brought up to date.

    Overlapping spans are replaced by one mask. Null texts stay null.
    """

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for start, _, end in find_secrets(text or "", model):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text

    def run(batches):
        for batch in batches:
            place = batch.schema.get_field_index("text")
            field = batch.schema.field(place)
            new = pa.array([masked(t) for t in batch.column(place).to_pylist()], type=field.type)
            yield batch.set_column(place, field, new)

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
