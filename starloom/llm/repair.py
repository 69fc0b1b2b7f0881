"""Repair of conversations whose turns do not alternate or hold faulty rows.

The repaired roles must read ``(s?(ua)+)?`` by their initials: an optional system turn, then user and
assistant in turns. Each row is kept, gets another role or is deleted, and empty turns may be inserted,
at the least total cost. The cheapest edits come from a dynamic program over the rows of a
conversation. Only the backward costs at checkpoints are stored, at distances that grow by one, so
their number and the longest block between two both grow with the square root of the conversation's
length. The walk forward computes the costs of a block again and writes down its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and of leaving a truncated row in place.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What may follow: nothing yet (0), after the system turn (1), after a user (2) or an assistant (3).
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
TURN_ROLE = ("user", "user", "assistant", "user")
#: Costs at the end of a conversation: it may end empty or after an assistant's turn.
AT_END = (0, 2 * INSERT, INSERT, 0)

FAULTS = ("blank", "duplicate", "truncated")
REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired_sha256 string"
)


def costs_before(initial: str, fault: str | None, after: tuple) -> tuple:
    """Least cost of repairing a row and all that follow it, for each state before the row."""
    costs = [DELETE + c for c in after]
    if fault in (None, "truncated"):
        extra = TRUNCATED if fault else 0
        for state, moves in enumerate(NEXT):
            if initial in moves:
                costs[state] = min(costs[state], extra + after[moves[initial]])
            costs[state] = min(costs[state], REROLE + extra + after[moves[TURN_ROLE[state][0]]])
    for _ in range(3):  # up to three turns inserted before the row
        costs = [min(c, INSERT + costs[moves[TURN_ROLE[s][0]]]) for s, (c, moves) in enumerate(zip(costs, NEXT))]
    return tuple(costs)


def edits_of_row(role: str, fault: str | None, state: int, before: tuple, after: tuple) -> tuple[list[tuple[str, str]], int]:
    """The ASCII-least edits at a row that lose nothing: at each step the first one whose cost, with
    the least cost of what follows it, is exactly the cost still due. Gives pairs of an edit's initial
    and the role that it leaves, and the state after the row."""
    edits = []
    while True:
        due, turn = before[state], TURN_ROLE[state]
        if due == DELETE + after[state]:
            return [*edits, ("D", "")], state
        ahead = NEXT[state][turn[0]]
        if due == INSERT + before[ahead]:
            edits.append(("I", turn))
            state = ahead
            continue
        kept = NEXT[state].get(role[:1])
        if kept is not None and due == (TRUNCATED if fault else 0) + after[kept]:
            return [*edits, ("K", role)], kept
        return [*edits, ("R", turn)], ahead


class Repair:
    """The repaired form of one conversation, fed block by block in turn order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.state, self.cost, self.audit = conv_id, 0, None, []
        self.digest, self.first = hashlib.sha256(), True
        self.counts = dict.fromkeys([*FAULTS, "illegal"], 0)
        self.last_role: str | None = None
        self.turns: list = [None, None, 0]  # first, last and number of different turns

    def write(self, line: str) -> None:
        self.digest.update((line if self.first else "\n" + line).encode("utf-8", "surrogatepass"))
        self.first = False

    def note(self, turn: int | None, role: str, fault: str | None) -> None:
        if fault:
            self.counts[fault] += 1
        if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role[:1]
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]

    def block(self, rows: list[tuple], after: list[int]) -> None:
        """Repair the ``rows`` (turn, role, text, fault) up to a checkpoint with the costs ``after``."""
        costs = [tuple(after)]
        for _, role, _, fault in reversed(rows):
            costs.append(costs_before(role[:1], fault, costs[-1]))
        costs.reverse()
        if self.cost is None:
            self.cost = costs[0][0]
        for i, (turn, role, text, fault) in enumerate(rows):
            self.note(turn, role, fault)
            edits, self.state = edits_of_row(role, fault, self.state, costs[i], costs[i + 1])
            for edit, left in edits:
                self.audit.append(edit)
                if edit != "D":
                    self.write(f"{left}:{'' if edit == 'I' else text}")

    def result(self) -> dict:
        while self.state in (1, 2):  # a last user's turn wants an answer
            role = TURN_ROLE[self.state]
            self.audit.append("I")
            self.write(f"{role}:")
            self.state = NEXT[self.state][role[0]]
        first, last, distinct = self.turns
        return {
            "conv_id": self.conv_id, "gaps": last - first + 1 - distinct if distinct else 0, **self.counts,
            "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest(),
        }


def marked_rows(rows: DataFrame) -> DataFrame:
    """The turns in order (``at``, from 1) with the first ``fault`` of each, or null."""
    clean = rows.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    # Both windows and the sorts after them need only this one exchange.
    dealt = clean.repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return dealt.withColumn("at", F.row_number().over(in_order)).withColumn("fault", fault)


def _with_checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``after``, the costs after a row, at the last row of a conversation and then after 1, 2,
    3... more rows; rows come last turn first."""
    now, costs, gap, left = object(), AT_END, 0, 0
    for batch in batches:
        stored = []
        for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conv_id != now:
                now, costs, gap, left = conv_id, AT_END, 0, 0
            if left == 0:
                stored.append(costs)
                gap, left = gap + 1, gap + 1
            else:
                stored.append(None)
            left -= 1
            costs = costs_before(role[:1], fault, costs)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(stored, pa.list_(pa.int64()))], [*batch.schema.names, "after"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks each conversation forward, a block at a time."""
    names = [f.split()[0] for f in REPAIRED.split(", ")]
    kinds = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])
    now: Repair | None = None
    block: list[tuple] = []
    for batch in batches:
        done = []
        for conv_id, after, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "after", "turn", "role", "text", "fault"))):
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.result())
                now = Repair(conv_id)
            block.append(tuple(row))
            if after is not None:
                now.block(block, after)
                block = []
        yield pa.RecordBatch.from_pylist(done, schema=kinds)
    if now:
        yield pa.RecordBatch.from_pylist([now.result()], schema=kinds)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``; other columns
    are ignored) with what is wrong with it and its cheapest repair.

    Rows go by ``turn`` (nulls first, ties by role and text). A row is ``blank`` without any
    character but white space, else ``duplicate`` if role and text stood in an earlier row, else
    ``truncated`` if it does not end with ``.``, ``!`` or ``?``. Blank and duplicate rows are always
    deleted. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow one
    another. ``audit`` holds the initials of all edits in order (Keep, Rerole, Delete, Insert), and
    ``repaired_sha256`` digests the repaired lines ``role:text``. Null texts and roles count as empty;
    rows with a null ``conv_id`` form one conversation; an empty table gives no rows.

    A digest needs its conversation in one task. The rows stream through it from sorted runs, so only
    a block of them is held, however long the conversation is.
    """
    marked = marked_rows(rows).select("conv_id", "at", "turn", "role", "text", "fault")
    backward = marked.sortWithinPartitions("conv_id", F.desc("at")).mapInArrow(
        _with_checkpoints, "conv_id long, at int, turn long, role string, text string, fault string, after array<long>"
    )
    return backward.sortWithinPartitions("conv_id", "at").mapInArrow(_repaired, REPAIRED)
