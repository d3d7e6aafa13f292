"""Repairing the structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of user and
assistant turns.  The cheapest way there is a shortest path over the turns, with
four states between them, found by the Viterbi algorithm from the last turn back.

Conversations can be very long, so turns lie in pieces of bounded size that are
worked on in parallel.  Every piece starts from speculative costs at its end, and
passes with its neighbour's costs follow until they differ by a constant only,
which changes no decision.  A pass reruns a piece just as far back as costs differ.
Pieces whose costs never settle, as without any usable role, go on one by one.
With the true costs every piece then picks its edits forwards, the alphabetically
first of equally cheap ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.llm.rows import stored
from skytrace.operators.ranking import global_rank
from skytrace.operators.scan import RunningSum, running
from skytrace.settings import ship_code

#: turns in a piece
PIECE = 4096
#: parallel passes over the costs between pieces before they go on one by one
PASSES = 6
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: what a truncated turn costs if it stays
TRUNCATED = 3

#: states between turns: at the start, after a system, a user and an assistant turn.
#: From each one a single role may follow besides the system turn at the start.
STATES = range(4)
FOLLOWING = ("user", "user", "assistant", "user")
NEXT = (2, 2, 3, 2)
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
Costs = tuple[int, ...]


def with_inserts(costs: list[int]) -> list[int]:
    """Costs to the end when turns may be inserted first."""
    for _ in STATES:
        costs = [min(costs[s], COST[INSERT] + costs[NEXT[s]]) for s in STATES]
    return costs


#: a conversation may end at its start and after an assistant turn
END: Costs = tuple(with_inserts([0, 99, 99, 0]))


@lru_cache(maxsize=1 << 14)
def step(after: Costs, kind: str) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs before a turn, less a constant, and per state the edits up to this turn and the next state.

    A turn's ``kind`` is the initial of its role (o: another one) and f if it is
    fine, t if truncated or d if it must be deleted.
    """
    initial, fault = kind
    ways: list[dict[str, tuple[int, int]]] = []
    for state in STATES:
        ways.append({DELETE: (COST[DELETE] + after[state], state)})
        if fault != "d":
            extra = TRUNCATED if fault == "t" else 0
            if state in KEPT[initial]:
                ways[-1][KEEP] = (extra + after[KEPT[initial][state]], KEPT[initial][state])
            ways[-1][REROLE] = (COST[REROLE] + extra + after[NEXT[state]], NEXT[state])
    costs = with_inserts([min(cost for cost, _ in way.values()) for way in ways])
    moves = []
    for state in STATES:
        edits, at = "", state
        while True:
            best = {edit: to for edit, (cost, to) in ways[at].items() if cost == costs[at]}
            if costs[at] == COST[INSERT] + costs[NEXT[at]]:
                best[INSERT] = NEXT[at]
            edit = min(best)
            edits, at = edits + edit, best[edit]
            if edit != INSERT:
                break
        moves.append((edits, at))
    least = min(costs)
    return tuple(cost - least for cost in costs), tuple(moves)


def kinds_of(turns: str) -> list[str]:
    return [turns[i : i + 2] for i in range(0, len(turns), 2)]


def backward(turns: str, after: Costs, old: Costs | None = None, known: Costs | None = None) -> Costs:
    """Costs before all ``turns``.  They are ``known`` once costs from ``after`` and ``old`` meet."""
    for kind in reversed(kinds_of(turns)):
        if after == old and known:
            return known
        after = step(after, kind)[0]
        old = old and step(old, kind)[0]
    return after


def forward(turns: str, after: Costs, final: bool, state: int) -> tuple[list[str], int]:
    """Edits per turn from a state on, with those behind the last turn if it is ``final``, and the state reached."""
    moves = []
    for kind in reversed(kinds_of(turns)):
        after, move = step(after, kind)
        moves.append(move)
    edits = []
    for move in reversed(moves):
        found, state = move[state]
        edits.append(found)
    if final:
        edits.append(INSERT * (END[state] // COST[INSERT]))
    return edits, state


VECTOR = "array<int>"


def per_row(frame: DataFrame, added: str, work: Callable[[dict], list[dict]]) -> DataFrame:
    """For each row, in order, what ``work`` makes of it, as rows of the schema ``added``."""
    ship_code(frame.sparkSession)

    def worked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        for batch in batches:
            yield pa.RecordBatch.from_pylist([out for row in batch.to_pylist() for out in work(row)], schema=types)

    schema = T.StructType.fromDDL(added)
    return frame.mapInArrow(worked, schema)


CHAIN = f"conv_id bigint, first bigint, last bigint, turns string, next bigint, after {VECTOR}, before {VECTOR}"


def first_costs(row: dict) -> list[dict]:
    return [row | {"after": END, "before": backward(row["turns"], END)}]


def new_costs(row: dict) -> list[dict]:
    """A piece with the costs that its neighbour has now."""
    given = row.pop("given")
    after = tuple(given) if given else tuple(row["after"])
    before = backward(row["turns"], after, tuple(row["after"]), tuple(row["before"]))
    return [row | {"after": after, "before": before}]


def one_by_one(chain: DataFrame) -> DataFrame:
    """Costs of pieces in a row, the last piece of each conversation first."""

    def follow() -> Callable[[dict], list[dict]]:
        held: dict = {}

        def work(row: dict) -> list[dict]:
            after = held[row["next"]] if row["next"] is not None else END
            held.clear()
            held[row["first"]] = backward(row["turns"], after)
            return [row | {"after": after, "before": held[row["first"]]}]

        return work

    ordered = chain.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("first"))
    return per_row(ordered, CHAIN, follow())


def settled(chain: DataFrame, passes: int) -> DataFrame:
    """The pieces with the true costs at their ends."""
    chain = stored(per_row(chain, CHAIN, first_costs))
    for _ in range(passes):
        given = chain.select(F.col("first").alias("next"), F.col("before").alias("given"))
        linked = chain.join(given, "next", "left").select(*chain.columns, "given")
        if linked.where("given <> after").isEmpty():
            return chain
        chain = stored(per_row(linked, CHAIN, new_costs))
    return stored(one_by_one(chain))


def entries(chain: DataFrame) -> DataFrame:
    """The state in which each piece begins, as the pieces before it leave it."""

    def exits(row: dict) -> list[dict]:
        ends = [forward(row["turns"], tuple(row["after"]), False, state)[1] for state in STATES]
        return [{name: row[name] for name in ("conv_id", "first", "next", "after")} | {"exits": ends}]

    def follow() -> Callable[[dict], list[dict]]:
        held: dict = {}

        def work(row: dict) -> list[dict]:
            state = held.get(row["first"], 0)
            held.clear()
            held[row["next"]] = row["exits"][state]
            return [{"first": row["first"], "after": row["after"], "state": state, "final": row["next"] is None}]

        return work

    maps = per_row(chain, f"conv_id bigint, first bigint, next bigint, after {VECTOR}, exits {VECTOR}", exits)
    ordered = maps.repartition("conv_id").sortWithinPartitions("conv_id", "first")
    return per_row(ordered, f"first bigint, after {VECTOR}, state int, final boolean", follow())


def edits_of(row: dict) -> list[dict]:
    """One row per edit: the turn's place, its order there, the edit and the role that it sets."""
    state = row["state"] or 0
    edits, _ = forward(row["turns"], tuple(row["after"] or END), row["final"] is not False, state)
    kinds, out = kinds_of(row["turns"]), []
    for number, found in enumerate(edits):
        behind = number == len(kinds)
        place = row["first"] + number - behind
        for turn, edit in enumerate(found, 1 if behind else 1 - len(found)):
            role = None
            if edit in (INSERT, REROLE):
                role, state = FOLLOWING[state], NEXT[state]
            elif edit == KEEP:
                state = KEPT[kinds[number][0]][state]
            out.append({"conv_id": row["conv_id"], "place": place, "step": turn, "edit": edit, "new_role": role})
    return out


def repair(conversations: DataFrame, piece: int = PIECE, passes: int = PASSES) -> DataFrame:
    """The turns of conversations (conv_id, turn, role, text) with the edits that repair them.

    Returns ``conv_id``; ``place`` and ``step``, which together order the turns; the
    ``turn`` number; the ``fault`` and ``initial`` of the turn as it was; the ``edit``
    (D deleted, I inserted, K kept, R given another role); ``role`` and ``text`` as they are
    after it.  Without the deleted ones they are sound conversations.

    Faults are blank (no text), duplicate (role and text as earlier in the
    conversation) and truncated (does not end with a full stop, exclamation or question mark).  The first
    two must go.  Nulls in role and text are blank; a null number comes first, and turns with equal
    numbers follow by role and text.  A null ``conv_id`` is a conversation of its own.
    """
    plain = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")),
    )
    rows = global_rank(plain, [F.col(name) for name in plain.columns], "place")
    ink = r"[^\x20\x09-\x0D]"
    marked = rows.select(
        "conv_id",
        "place",
        F.sha2(F.concat("role", F.lit("\n"), "text"), 256).alias("content"),
        F.when(F.substring("role", 1, 1).isin(*"sua"), F.substring("role", 1, 1)).otherwise("o").alias("initial"),
        (~F.col("text").rlike(ink)).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    seen = running(marked, ["conv_id", "content"], ["place"], [RunningSum("earlier", F.lit(1), inclusive=False)])
    fault = F.when(F.col("blank"), "blank").when(F.col("earlier") > 0, "duplicate").when(F.col("truncated"), "truncated")
    judged = stored(seen.select("conv_id", "place", "initial", fault.alias("fault")))

    letter = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise("f")
    turns = F.array_sort(F.collect_list(F.struct("place", F.concat("initial", letter).alias("kind"))))
    pieces = stored(
        judged.groupBy("conv_id", F.floor((F.col("place") - 1) / piece).alias("number"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"), turns.alias("turns"))
        .select("conv_id", "first", "last", F.array_join("turns.kind", "").alias("turns"))
    )
    # only pieces at the edge of a full one can belong together
    edge = pieces.where((F.col("first") % piece == 1 % piece) | (F.col("last") % piece == 0))
    behind = edge.select(F.col("conv_id").alias("same"), F.col("first").alias("next"))
    chain = edge.join(
        behind, (F.col("last") + 1 == F.col("next")) & F.col("conv_id").eqNullSafe(F.col("same")), "left"
    ).select("conv_id", "first", "last", "turns", "next")
    begins = entries(settled(chain, passes))
    edits = per_row(
        pieces.join(begins, "first", "left"),
        "conv_id bigint, place bigint, step int, edit string, new_role string",
        edits_of,
    )
    texts = rows.drop("conv_id").join(judged.drop("conv_id"), "place").withColumn("step", F.lit(0))
    return edits.join(texts, ["place", "step"], "left").select(
        "conv_id",
        "place",
        "step",
        "turn",
        "fault",
        "initial",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)
LONGEST = (1 << 63) - 1


class Report:
    """What is found in one conversation and done to it, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.numbers = 0
        self.low = self.high = self.initial = None
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, row: dict) -> None:
        edit = row["edit"]
        self.audit.append(edit)
        self.cost += COST[edit] + (TRUNCATED if row["fault"] == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update(("\n" * self.begun + f"{row['role']}:{row['text']}").encode())
            self.begun = True
        if edit == INSERT:
            return
        if row["fault"]:
            self.faults[row["fault"]] += 1
        if self.initial:
            self.illegal += self.initial + row["initial"] not in ("su", "ua", "au")
        self.initial = row["initial"]
        if row["turn"] is not None:
            self.low = row["turn"] if self.low is None else self.low
            self.numbers += row["turn"] != self.high
            self.high = row["turn"]

    def row(self) -> dict:
        gaps = 0 if self.low is None else min(self.high - self.low + 1 - self.numbers, LONGEST)
        return {
            "conv_id": self.conv_id,
            "gaps": gaps,
            **self.faults,
            "illegal": self.illegal,
            "cost": self.cost,
            "audit": "".join(self.audit),
            "repaired_sha256": self.digest.hexdigest(),
        }


def repair_reports(conversations: DataFrame, piece: int = PIECE, passes: int = PASSES) -> DataFrame:
    """Per conversation its missing turn numbers, faults, wrong successions, and the repair with its cost.

    ``audit`` is the edits in order and ``repaired_sha256`` the digest of the repaired
    turns as lines ``role:text``.  The turns of a conversation stream through one
    task, so a very long one needs no more memory than its audit.
    """
    turns = repair(conversations, piece, passes).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    schema = T.StructType.fromDDL(REPORT)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        current: Report | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    done += [current.row()] if current else []
                    current = Report(row["conv_id"])
                current.add(row)
            yield pa.RecordBatch.from_pylist(done, schema=types)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=types)

    return turns.mapInArrow(reports, schema)
