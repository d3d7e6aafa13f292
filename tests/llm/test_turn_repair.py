"""Repaired conversations against a plain search for the cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from skytrace.llm.turn_repair import repair, repair_reports

FOLLOWING = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def cheapest(rows):
    """Dijkstra's algorithm over turns and states, least cost first and then least edits."""
    seen, faults = set(), []
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in (0, 3):
            break
        role, to = FOLLOWING[state]
        heapq.heappush(heap, (cost + 3, audit + "I", at, to, (*out, (role, ""))))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, out))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, to, (*out, (role, text))))
                kept = KEPT.get(own[:1], {}).get(state)
                if kept:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, kept, (*out, (own, text))))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def made_up_conversations():
    """Conversations invented here: sound and damaged ones, a long one, and one without any usable role."""
    dice = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", None, "é.", "a.\n"]
    rows = []
    for conv in range(60):
        for turn in range(dice.randrange(1, 12)):
            text = dice.choice(texts) if dice.random() < 0.5 else f"turn {turn}."
            rows.append((conv, turn + 2 * (dice.random() < 0.1), dice.choice(roles[: dice.choice((2, 5, 8))]), text))
    rows += [(100, i, "user" if i % 2 else "assistant", f"{i}." if i % 17 else "cut") for i in range(150)]
    rows += [(101, i, "tool", f"{i}.") for i in range(61)]
    rows += [(102, i, "user", "Same.") for i in range(40)] + [(102, 40, "assistant", "Yes.")]
    rows += [(None, None, "user", "Hi."), (None, 1, "assistant", "Ho."), (103, None, None, None)]
    return rows + rows[:5]


@pytest.mark.parametrize(("piece", "passes"), [(4096, 6), (7, 6), (1, 0)])
def test_repairs_are_the_cheapest(spark, piece, passes):
    rows = made_up_conversations()
    expected = {}
    for conv in {row[0] for row in rows}:
        turns = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conv]
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
        expected[conv] = cheapest(turns)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    found = {row[0]: tuple(row[1:]) for row in repair_reports(frame, piece, passes).collect()}
    assert found == expected


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi.")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns = repair(frame).orderBy("place", "step").select("edit", "role", "text").collect()
    assert [tuple(t) for t in turns if t.edit != "D"] == [
        ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Hi."), ("I", "assistant", ""),
    ]
    assert repair_reports(frame.limit(0)).count() == 0
