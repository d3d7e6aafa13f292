"""Small documents for the tests, invented here, with odd rows."""

from __future__ import annotations

import random

SYLLABLES = [a + b + c for a in "bdfgklmnprstvz" for b in "aeioué" for c in ("", "n", "r", "st")]


def prose(seed: int, size: int) -> str:
    dice = random.Random(seed)
    words = ["".join(dice.choices(SYLLABLES, k=dice.choice((1, 2, 3)))) for _ in range(size)]
    return " ".join(word + (".\n" if dice.random() < 0.05 else "") for word in words)


def edited(text: str, seed: int, edits: int) -> str:
    words = text.split(" ")
    dice = random.Random(seed)
    for _ in range(edits):
        words[dice.randrange(len(words))] = f"edit{dice.randrange(10**6)}"
    return " ".join(words)


def odd_documents() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, nulls, empty and very long texts, a repeated row."""
    base, shared = prose(1, 150), prose(2, 40)
    rows: list[tuple[int | None, str | None]] = [(i, prose(100 + i, 20 + 7 * i)) for i in range(30)]
    rows += [(100 + i, edited(base, i, i % 7)) for i in range(25)]
    rows += [(200 + i, base) for i in range(5)]
    rows += [(300 + i, f"{prose(500 + i, 30)} {shared} {prose(600 + i, 30)}") for i in range(12)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "one two"), (404, "One  two"), (405, "a" * 5000)]
    rows += [(406, prose(9, 20_000)), (407, "ab " * 3000), (None, base), (408, "x\0y\0" * 30), (409, "x\0y\0" * 30)]
    return [*rows, rows[0]]


SCHEMA = "doc_id bigint, text string"
