"""Chat formatting: records of many layouts become turns, and turns training text.

Chat data comes as prompts with answers, instructions with inputs, or lists of
messages, with many names for the same fields.  The set of nested field paths
of a record is its *fingerprint*, and each known fingerprint selects a
declarative mapping to turns.  The template marks every turn, escapes its own
marks inside texts reversibly and says which characters to train on.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.llm.rows import quoted
from skytrace.settings import ship_code

ASSISTANT = "assistant"


@dataclass(frozen=True)
class Layout:
    """How the turns stand in a record.

    Either ``turns`` names the list of messages ("" for the record itself) with
    its fields ``role`` and ``text``, or ``parts`` names the fields that hold one
    turn each, with their roles; the texts of fields with the same role are
    joined by an empty line.
    """

    name: str
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    parts: tuple[tuple[str, str], ...] = ()
    #: fields that a record may lack
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        if self.turns is None:
            return [name for name, _ in self.parts]
        prefix = f"{self.turns}[]." if self.turns else ""
        return [*([self.turns, f"{self.turns}[]"] if self.turns else []), prefix + self.role, prefix + self.text]


SHARED = {"human": "user", "gpt": ASSISTANT, "system": "system"}
LAYOUTS = (
    Layout("row", turns="", text="text"),
    Layout("messages", turns="messages"),
    Layout("conversations", turns="conversations", role="from", text="value", roles=SHARED),
    Layout("prompt", parts=(("system", "system"), ("prompt", "user"), ("completion", ASSISTANT)), optional=("system",)),
    Layout("question", parts=(("question", "user"), ("answer", ASSISTANT))),
    Layout("instruction", parts=(("instruction", "user"), ("input", "user"), ("output", ASSISTANT)), optional=("input",)),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all fields in a JSON value; the elements of a list share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            at = f"{path}.{name}" if path else name
            yield at
            yield from field_paths(inner, at)
    elif isinstance(value, list):
        for inner in value:
            yield f"{path}[]"
            yield from field_paths(inner, f"{path}[]")


def fingerprint(paths: Iterator[str] | list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def known_layouts(layouts: tuple[Layout, ...]) -> dict[str, Layout]:
    """Layouts by the fingerprints of their records, with and without optional fields."""
    out = {}
    for layout in layouts:
        for size in range(len(layout.optional) + 1):
            for lacking in combinations(layout.optional, size):
                out[fingerprint([path for path in layout.paths() if path not in lacking])] = layout
    return out


def turns_of(value: dict, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of each turn; nulls are empty."""
    plain = lambda text: text if isinstance(text, str) else "" if text is None else json.dumps(text)
    if layout.turns is not None:
        messages = value[layout.turns] if layout.turns else [value]
        named = [(plain(message.get(layout.role)), plain(message.get(layout.text))) for message in messages]
        return [(layout.roles.get(role, role), text) for role, text in named]
    out: dict[str, list[str]] = {}
    for name, role in layout.parts:
        if value.get(name):
            out.setdefault(role, []).append(plain(value[name]))
    return [(role, "\n\n".join(texts)) for role, texts in out.items()]


TURNS = T.StructType(
    [
        T.StructField("fingerprint", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("place", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn of each record (a JSON text), with the other columns of ``records``.

    Adds the columns of ``TURNS``: the fingerprint, the layout's name, the
    turn's number in its record, role and text.  A record of an unknown layout,
    null or not a JSON object gives one row without layout, role and text, so
    that it can be found by its fingerprint.  A known record without messages
    gives no row.
    """
    ship_code(records.sparkSession)
    new = set(TURNS.fieldNames())
    held = [f for f in records.schema.fields if f.name != record and f.name not in new]
    known = known_layouts(layouts)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], [[] for _ in TURNS]
            for number, text in enumerate(batch.column(len(held)).to_pylist()):
                try:
                    value = json.loads(text or "null", strict=False)
                except ValueError:
                    value = None
                mark = fingerprint(field_paths(value)) if isinstance(value, dict) else None
                layout = known.get(mark)
                turns = turns_of(value, layout) if layout else [(None, None)]
                for place, turn in enumerate(turns):
                    rows.append(number)
                    for column, item in zip(columns, (mark, layout and layout.name, place, *turn), strict=True):
                        column.append(item)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i).take(at) for i in range(len(held))),
                    *(pa.array(c, pa.int64() if f.name == "place" else pa.string()) for c, f in zip(columns, TURNS, strict=True)),
                ],
                names=[*(f.name for f in held), *TURNS.fieldNames()],
            )

    chosen = records.select(*quoted([f.name for f in held]), *quoted([record]))
    return chosen.mapInArrow(mapped, T.StructType([*held, *TURNS.fields]))


#: A turn reads <turn>role, line break, text, line break, </turn>, line break.  A mark
#: inside a text gets one backslash more than it had; a mark without any is real.
OPEN, CLOSE = "<turn>", "</turn>"
_MARKS = r"(\\*</?turn>)"
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)\n</turn>\n", re.S)


def escaped(text: F.Column) -> F.Column:
    return F.regexp_replace(text, _MARKS, r"\\$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, its piece of the training text, and the ``loss`` range in it.

    The pieces of a conversation in order are its training text.  ``loss`` is
    the range of characters to train on: the text of an assistant's turn, null
    for others.  Nulls are empty.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\\\")
    role = F.replace(F.replace(role, F.lit("\n"), F.lit("\\n")), F.lit("<"), F.lit("\\l"))
    text = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    begin = F.char_length(head).cast("long")
    loss = F.struct(begin.alias("begin"), (begin + F.char_length(text)).alias("end"))
    return turns.withColumns(
        {
            "formatted": F.concat(head, text, F.lit(f"\n{CLOSE}\n")),
            "loss": F.when(F.col("role") == ASSISTANT, loss),
        }
    )


def unescaped(text: str) -> str:
    return re.sub(r"\\" + _MARKS, r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    back = {"\\\\": "\\", "\\n": "\n", "\\l": "<"}
    return [
        (re.sub(r"\\[\\nl]", lambda m: back[m[0]], role), unescaped(text))
        for role, text in _TURN.findall(formatted)
    ]


DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read the training texts back.

    Per conversation: turns, digest of roles and texts, length and digest of
    the text under the loss mask, length of the training text.  Turns with
    equal numbers come in the order of role and text; a null number or role comes
    first.  The turns of a conversation stream through one task, so a very long
    one needs no more memory.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))
    ordered = (
        format_turns(turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "formatted", F.col("loss.begin"), F.col("loss.end"))
    )
    names = [part.split()[0] for part in DIGESTS.split(", ")]
    kinds = [pa.string() if "sha" in name else pa.int64() for name in names]

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), kinds, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], names)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        done: list[list] = []

        def close() -> None:
            if state:
                done.append([current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]])

        for batch in batches:
            for conv, formatted, begin, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != current:
                    close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if begin is not None:
                    trained = unescaped(formatted[begin:end])
                    state[2] += len(trained)
                    state[3].update(trained.encode())
                state[4] += len(formatted)
            if done:
                yield batch_of(done)
                done.clear()
        close()
        if done:
            yield batch_of(done)

    return ordered.mapInArrow(digests, DIGESTS)
