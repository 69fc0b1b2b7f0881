"""Chat formatting of conversations whose messages are made of typed parts.

A visitor turns the parts of a message (text, image, audio, document) into one string: text is
escaped, anything else becomes a placeholder in its place, with the attachment it stands for and
the number of tokens it expands to. Turns are marked by control strings. The escape makes it
impossible for a text to hold a control string and can be undone exactly.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import map_rows

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TURN = (
    "conv_id long, turn long, formatted string, loss array<struct<start:long,end:long>>,"
    " attachments array<struct<kind:string,ref:string,at:long,tokens:long>>"
)


def escape(text: str) -> str:
    """One more backslash between ``<`` and ``|`` wherever only backslashes stand there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class PartVisitor:
    """Collects the string of one message, the spans of its text and its attachments."""

    def __init__(self, at: int):
        self.pieces: list[str] = []
        self.at = at
        self.open_end = ""  # a "<" and the backslashes after it, at the end of the text so far
        self.spans: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Send a part to the method of its kind; a null or unknown kind counts as text."""
        getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        # Escaped with the end of the text before it, or several parts could make up a control string.
        whole = escape(self.open_end + (part["text"] or ""))
        text = whole[len(self.open_end) :]
        if self.spans and self.spans[-1]["end"] == self.at:
            self.spans[-1]["end"] += len(text)
        else:
            self.spans.append({"start": self.at, "end": self.at + len(text)})
        self._add(text)
        self.open_end = re.search(r"(<\\*)?\Z", whole)[0]

    def visit_image(self, part: dict) -> None:
        """One token for each patch of 14 x 14 pixels, joined two by two."""
        self._attach(part, math.ceil((part["width"] or 28) / 28) * math.ceil((part["height"] or 28) / 28))

    def visit_audio(self, part: dict) -> None:
        """25 tokens a second."""
        self._attach(part, math.ceil((part["seconds"] or 0) * 25) or 1)

    def visit_document(self, part: dict) -> None:
        """256 tokens a page."""
        self._attach(part, 256 * (part["pages"] or 1))

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "at": self.at, "tokens": tokens})
        self._add(f"<|{part['kind']}|>")
        self.open_end = ""

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        self.at += len(text)


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, list[dict], list[dict]]:
    """The string of a turn, the spans that a model learns from (an assistant's text) and its
    attachments. Line feeds in a role are escaped too, since one ends the role."""
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    visitor = PartVisitor(len(START) + len(name) + 1)
    for part in parts or []:
        visitor.visit(part)
    spans = visitor.spans if role == "assistant" else []
    return f"{START}{name}\n{''.join(visitor.pieces)}{END}\n", spans, visitor.attachments


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay in the text."""
    name, body = formatted[len(START) : -len(END) - 1].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(body)


def text_parts(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``parts``: the text column as a single part."""
    names = re.findall(r"(\w+):(\w+)", PART)
    part = F.struct(*((F.lit("text") if n == "kind" else F.col(text_col) if n == "text" else F.lit(None)).cast(t).alias(n) for n, t in names))
    return rows.withColumn("parts", F.array(part))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format messages (``conv_id``, ``turn``, ``role``, ``parts``), one row per message.

    The formatted conversation is the concatenation of ``formatted`` by ``turn``. It is kept in
    turns because a conversation may be longer than a task can hold. ``loss`` holds the spans to
    learn from and ``attachments`` what the placeholders stand for, both by position in
    ``formatted``. A null text or role counts as empty; repeated rows are formatted each.
    """

    def run(ids, turns, roles, parts):
        for i, turn, role, p in zip(ids, turns, roles, parts):
            yield i, turn, *format_turn(role, p)

    return map_rows(rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts"), TURN, run)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest each.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed;
    ``loss_chars`` and ``loss_sha256`` the unescaped text to learn from. The rows of a conversation
    stream through one task in turn order (equal turns by their string) and are never held together.
    """
    struct = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def run(batches):
        now: list | None = None

        def closed():
            return {"conv_id": now[0], "n_turns": now[1], "turns_sha256": now[2].hexdigest(), "loss_chars": now[3],
                    "loss_sha256": now[4].hexdigest(), "formatted_chars": now[5]}

        for batch in batches:
            done = []
            for i, formatted, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                if now is None or now[0] != i:
                    if now:
                        done.append(closed())
                    now = [i, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(formatted)
                learnt = "".join(unescape(formatted[s["start"] : s["end"]]) for s in loss)
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                now[3] += len(learnt)
                now[4].update(learnt.encode("utf-8", "surrogatepass"))
                now[5] += len(formatted)
            yield pa.RecordBatch.from_pylist(done, schema=struct)
        if now:
            yield pa.RecordBatch.from_pylist([closed()], schema=struct)

    ordered = turns.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
