"""Conversation repair against a search over all edit sequences."""

from __future__ import annotations

import hashlib
import random
import re

from starloom.llm.repair import repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def first_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    out, seen = [], set()
    for role, text in rows:
        bare = text.rstrip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute_repair(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cheapest, then ASCII-least, of all edit sequences with at most three insertions in one place."""
    faults, best = first_faults(rows), None
    todo = [(0, "", "", (), 0, 0)]  # cost, edits, roles, lines, rows read, insertions here
    while todo:
        cost, audit, roles, lines, i, here = todo.pop()
        if best and cost > best[0] or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if i == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            best = min(filter(None, [best, (cost, audit, "\n".join(lines))]))
        if here < 3:
            todo += [(cost + 5, audit + "I", roles + r[0], (*lines, r + ":"), i, here + 1) for r in ("user", "assistant")]
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            todo.append((cost + 2, audit + "D", roles, lines, i + 1, 0))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                todo.append((cost + extra, audit + "K", roles + (role[:1] or "?"), (*lines, f"{role}:{text}"), i + 1, 0))
                todo += [(cost + 1 + extra, audit + "R", roles + r[0], (*lines, f"{r}:{text}"), i + 1, 0) for r in ("user", "assistant")]
    return best


def test_cheapest_repairs(spark):
    rng = random.Random(5)
    # Made-up turns: few different texts, so that many repeat, and roles that no template knows.
    texts = ["Yes.", "No!", "Why?  \n", "and then", " \t", "", "É?"]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    talks = {i: [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{j} times.") for j in range(rng.randrange(1, 7))] for i in range(120)}
    rows = [(i, 2 * t, role, text, 1) for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int")
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        cost, audit, lines = brute_repair(talk)
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert found[i].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert found[i].gaps == len(talk) - 1
        faults = first_faults(talk)
        assert [found[i][k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert found[i].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_long_conversation_and_odd_rows(spark):
    n = 5000
    long = [(1, t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(n)]
    odd = [(None, None, None, None), (None, None, None, None), (2, None, "user", "First."), (2, 4, "assistant", "Last.")]
    rows = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_conversations(rows).collect()}
    assert found[1].audit == "K" * n and found[1].cost == 0
    assert found[1].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in long).encode()).hexdigest()
    assert (found[2].gaps, found[2].audit) == (0, "KK")
    assert (found[None].blank, found[None].audit, found[None].cost) == (2, "DD", 4)
    assert repair_conversations(rows.limit(0)).count() == 0
