"""Best-fit packing of tokenised documents into sequences of fixed length.

Only how many pieces have each length matters for the packing, so it is planned
on that histogram, however many documents there are.  *Patterns* are sets of
two or three lengths that fill a sequence exactly.  Non-negative least squares
finds how often to repeat each pattern so that together they use up the
histogram; the counts are rounded down, and what is left is packed best fit,
longest first.  Spark then numbers the pieces of each length and looks up
where the plan puts them.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.llm.rows import quoted
from skytrace.settings import ship_code
from skytrace.sources.tables import read_table

CAPACITY = 2048
#: token that ends each document
END = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: how the vocabulary's tokenizer cuts texts before merging bytes
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: parts in which the pieces of one length are numbered
SALTS = 64
STEPS = 300


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Triples of lengths (the first may be 0) that fill a sequence, from those present."""
    found = []
    have = np.zeros(capacity + 1, dtype=bool)
    have[present] = True
    have[0] = True
    for low in np.flatnonzero(have[: capacity // 3 + 1]).tolist():
        middle = np.arange(max(low, 1), (capacity - low) // 2 + 1)
        middle = middle[have[middle] & have[capacity - low - middle]]
        found.append(np.stack([np.full(len(middle), low), middle, capacity - low - middle], axis=1))
    return np.concatenate(found)


def repeats_of(patterns_: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram.

    Accelerated gradient steps on the squared error; each length's error
    counts relative to how many patterns use it.
    """
    used = np.bincount(patterns_.ravel(), minlength=len(histogram)).astype(float)
    used[0] = np.inf
    weight = 1 / np.maximum(used, 1)
    x = np.zeros(len(patterns_))
    ahead, pace = x, 1.0
    for _ in range(STEPS):
        made = np.bincount(patterns_.ravel(), np.repeat(ahead, 3), len(histogram))
        error = (histogram - made) * weight
        error[0] = 0
        new = np.maximum(ahead + error[patterns_].sum(axis=1) / 3, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = np.maximum(new + (pace - 1) / faster * (new - x), 0)
        x, pace = new, faster
    return x


def best_fit(left: np.ndarray, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Pack what is left, longest first, each into the tightest space; gives (lengths, repeats)."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    for length in range(capacity, 0, -1):
        count = int(left[length])
        for space in range(length, capacity):
            while count and open_.get(space):
                held, repeats = open_[space].pop()
                # as many of this length as fit go into the same space
                each = min(space // length, count)
                taken = min(count // each, repeats)
                if repeats > taken:
                    open_[space].append((held, repeats - taken))
                open_.setdefault(space - each * length, []).append(((*held, *(length,) * each), taken))
                count -= taken * each
            if not count:
                break
        # several of the same length can share a new sequence
        each = capacity // length
        if count >= each:
            open_.setdefault(capacity - each * length, []).append(((length,) * each, count // each))
        if count % each:
            rest = count % each
            open_.setdefault(capacity - rest * length, []).append(((length,) * rest, 1))
    for held in open_.values():
        yield from held


def plan(histogram: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Runs (length, first number, first sequence, offset) and the number of sequences.

    The pieces of a length are numbered from 0.  From a run's first number on,
    each next piece goes to the next sequence, at the run's offset.
    """
    left = histogram.copy()
    chosen: list[tuple[tuple[int, ...], int]] = [((capacity,), int(left[capacity]))]
    left[capacity] = 0
    sets = patterns(np.flatnonzero(left), capacity)
    if len(sets):
        repeats = np.floor(repeats_of(sets, left)).astype(np.int64)
        for at in np.argsort(-repeats)[: int((repeats > 0).sum())].tolist():
            held = tuple(length for length in sets[at].tolist() if length)
            count = min(int(repeats[at]), *(int(left[n]) // held.count(n) for n in held))
            if count:
                chosen.append((held, count))
                for length in held:
                    left[length] -= count
    chosen += best_fit(left, capacity)
    runs, taken, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for held, count in chosen:
        offset = 0
        for length in held if count else ():
            runs.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    table = np.array(runs, dtype=np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))], sequence


PIECES = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_pieces(docs: DataFrame, doc_id: str, text: str, ranks: dict[bytes, int], capacity: int) -> DataFrame:
    """Tokenise each text and cut it into pieces of at most ``capacity`` tokens."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    types = pa.schema(
        [("id", pa.int64()), ("piece", pa.int32()), *((n, pa.int64()) for n in ("start", "length", "ids_crc32"))]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=sent.value, special_tokens={})
        for batch in batches:
            rows = []
            for name, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = np.array([*coder.encode_ordinary(value or ""), END], dtype="<u4")
                begin, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((name, piece, begin, end - begin, zlib.crc32(ids[begin:end])))
                    begin, end = end, end + capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), types, strict=True)]
                if rows
                else [pa.array([], field.type) for field in types],
                schema=types,
            )

    chosen = docs.select(F.col(quoted([doc_id])[0]).cast("long"), F.col(quoted([text])[0]))
    return chosen.mapInArrow(cut, PIECES)


def pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document is its tokens and one end token, so a null or empty text is one
    piece of length 1.  Only longer documents than ``capacity`` are cut, into
    full pieces of which the first may be shorter.  Repeated rows are packed
    once each.  ``vocabulary`` is a file of token ranks; it defaults to
    ``VOCABULARY`` in the folder that the variable TOKENIZER_DIR names, and is
    read where the job is started.
    """
    ship_code(docs.sparkSession)
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    salt = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(SALTS))
    pieces = cut_pieces(docs, doc_id, text, ranks, capacity).withColumn("salt", salt).checkpoint()
    counts = pieces.groupBy("length", "salt").agg(F.count("*").alias("count")).toPandas()
    table = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    table[counts["length"].to_numpy(int), counts["salt"].to_numpy(int)] = counts["count"]
    firsts = np.cumsum(table, axis=1) - table
    runs, _ = plan(table.sum(axis=1), capacity)
    sent = docs.sparkSession.sparkContext.broadcast((firsts, runs))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, runs = sent.value
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = firsts[length, batch.column("salt").to_numpy()] + batch.column("number").to_numpy() - 1
            run = np.searchsorted(keys, length << 48 | number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(runs[run, 2] + number - runs[run, 1]), pa.array(runs[run, 3])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    number = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece"))
    numbered = pieces.select("id", "piece", "start", "length", "ids_crc32", "salt", number.cast("long").alias("number"))
    placed = T.StructType([*numbered.schema.fields[:5], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(place, placed).withColumnRenamed("id", doc_id)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in the packed training sequences."""
    return pack(read_table(spark, data_dir, "documents"))
