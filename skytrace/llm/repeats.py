"""Removing passages that an earlier document already has.

A byte is removed when some string of ``length`` bytes that covers it also
starts in a document with a smaller id; the first document keeps the passage.

Every such string is dealt to a bucket by its *anchor*, the grain of
``GRAIN`` bytes in it with the smallest hash.  Equal strings have equal anchors,
so they meet in one bucket, and neighbouring strings mostly share an anchor and
travel as one piece of text.  A bucket first settles pieces that are equal as a
whole.  The rest is sorted as suffixes: for each, the nearest suffixes before
and after it that belong to a smaller id give its longest earlier match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import dealing
from skytrace.llm.rows import quoted
from skytrace.llm.textbytes import Texts, mix, of_column, slices
from skytrace.settings import ship_code
from skytrace.sources.tables import read_table

LENGTH = 50
GRAIN = 12
SLICE = 2 << 20
BUCKET_BYTES = 12 << 20
#: suffixes sorted at a time
SORTED = 1 << 18
PIECES, CUTS, TEXTS = range(3)
LAST = np.iinfo(np.int64).max


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end, anchor place and anchor hash of the pieces that hold all strings."""
    size = len(texts.data)
    if size < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    place = np.arange(size - GRAIN + 1)
    grains = texts.hashes(place, place + GRAIN)
    ranked = (grains & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    anchor = (sliding_minimum(ranked, length - GRAIN + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(size + 1, dtype=np.int8)
    long = np.diff(texts.starts) >= length
    change[texts.starts[:-1][long]] += 1
    change[texts.starts[1:][long] - length + 1] -= 1
    whole = np.cumsum(change[: len(anchor)], dtype=np.int8) > 0
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    begin = np.flatnonzero(new)
    stops = np.flatnonzero(whole & ~np.concatenate([whole[1:], [False]])) + 1
    following = np.concatenate([begin[1:], [size]])
    end = np.minimum(following, stops[np.searchsorted(stops, begin, "right")]) if len(begin) else begin
    return begin, end + length - 1, anchor[begin], grains[anchor[begin]]


def gathered(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of many ranges laid end to end, and where each starts."""
    starts = np.concatenate([[0], np.cumsum(end - begin)])
    places = np.repeat((begin - starts[:-1]).astype(np.int32), end - begin)
    places += np.arange(starts[-1], dtype=np.int32)
    return data[places], starts


def binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)


def settle_equal(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True where a piece with the same hash has a smaller owner."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    smallest = np.minimum.reduceat(owner[order], firsts)
    sizes = np.diff(np.concatenate([firsts, [len(order)]]))
    later = np.zeros(len(order), dtype=bool)
    later[order] = owner[order] > np.repeat(smallest, sizes)
    return later


def deal_rows(key: np.ndarray, buckets: int) -> np.ndarray:
    return (key % np.uint64(buckets)).astype(np.int64)


def marks(texts: Texts) -> np.ndarray:
    """Tells apart the texts of rows that have the same id."""
    return (texts.hashes(texts.starts[:-1], texts.starts[1:]) >> np.uint64(32)).astype(np.uint32)


def row_keys(owner: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Tells rows apart; rows equal in id and text share a key and a result."""
    return mix(mix(owner.astype(np.uint64)) ^ mark)


def cuts_to(buckets: int, row: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((begin, row))
    row, begin, end = row[order], begin[order], end[order]
    yield from dealing.deal(
        deal_rows(row, buckets),
        CUTS,
        lambda at: {"row": row[at], "begin": begin[at], "end": end[at]},
    )


def owners(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)


def deal_pieces(batches: Iterator[pa.RecordBatch], buckets: int, length: int) -> Iterator[pa.RecordBatch]:
    """Pieces by anchor; of equal pieces in a slice only those of the smallest id travel."""
    for batch in batches:
        for low, high, texts in slices(batch.column(1), SLICE):
            begin, end, anchor, grain = pieces(texts, length)
            if not len(begin):
                continue
            ids = owners(batch.column(0).slice(low, high - low))
            mark = marks(texts)
            rows = row_keys(ids, mark)
            text = np.searchsorted(texts.starts, begin, "right") - 1
            later = settle_equal(texts.hashes(begin, end), ids[text])
            shift = texts.starts[text]
            yield from cuts_to(buckets, rows[text[later]], (begin - shift)[later], (end - shift)[later])
            kept = np.flatnonzero(~later)

            def columns(order: np.ndarray, kept=kept, texts=texts, begin=begin, end=end, anchor=anchor, text=text, ids=ids, mark=mark, shift=shift) -> dict:
                at = kept[order]
                return {
                    "owner": ids[text[at]],
                    "mark": mark[text[at]],
                    "begin": (begin - shift)[at],
                    "anchor": (anchor - begin)[at].astype(np.uint16),
                    "text": binary(*gathered(texts.data, begin[at], end[at])),
                }

            yield from dealing.deal(deal_rows(grain[kept], buckets), PIECES, columns)


def nearest_smaller(owner: np.ndarray, shared: np.ndarray, length: int) -> np.ndarray:
    """Bytes shared with the closest earlier suffix of a smaller owner, 0 if under ``length``.

    ``shared`` holds the bytes each suffix shares with the one before it.  All
    suffixes jump back at once over those of no smaller owner, taking over the
    jumps that these have made already.
    """
    jump = np.arange(len(owner)) - 1
    reach = shared.copy()
    open_ = np.flatnonzero(reach >= length)
    open_ = open_[owner[jump[open_]] >= owner[open_]]
    while len(open_):
        over = jump[open_]
        reach[open_] = np.minimum(reach[open_], reach[over])
        jump[open_] = jump[over]
        open_ = open_[reach[open_] >= length]
        open_ = open_[owner[jump[open_]] >= owner[open_]]
    return np.where(reach >= length, reach, 0)


def earlier_matches(data: np.ndarray, suffix: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Longest previous factor of each suffix, cut at ``length``: its longest match in a smaller owner."""
    width = -(-length // 8) * 8
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    strings = np.lib.stride_tricks.sliding_window_view(padded, width)[suffix]
    strings[:, length:] = 0
    order = np.lexsort(strings.view(">u8").T[::-1])
    strings, owner = strings[order], owner[order]
    equal = strings[1:, :length] == strings[:-1, :length]
    shared = np.zeros(len(order) + 1, dtype=np.int64)
    shared[1:-1] = np.where(equal.all(axis=1), length, equal.argmin(axis=1))
    before = nearest_smaller(owner, shared[:-1], length)
    after = nearest_smaller(owner[::-1], shared[:0:-1], length)[::-1]
    found = np.empty(len(order), dtype=np.int64)
    found[order] = np.maximum(before, after)
    return found


def shared_grams(gram: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True where another owner has the same gram."""
    order = np.argsort(gram)
    ordered = gram[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.concatenate([firsts, [len(order)]]))
    mixed = np.minimum.reduceat(owner[order], firsts) < np.maximum.reduceat(owner[order], firsts)
    out = np.zeros(len(order), dtype=bool)
    out[order] = np.repeat(mixed, sizes)
    return out


def settle_pieces(group: pa.Table, buckets: int, length: int) -> Iterator[pa.RecordBatch]:
    """The removed ranges of the pieces in one bucket."""
    for table in dealing.opened(group, CUTS):
        columns = dealing.joined([table], ["row", "begin", "end"])
        yield from cuts_to(buckets, columns["row"], columns["begin"], columns["end"])
    half = (length - GRAIN) // 2
    parts: list[dict[str, np.ndarray]] = []
    blocks = list(dealing.opened(group, PIECES))
    for table in blocks:
        part = dealing.joined([table], ["owner", "mark", "begin", "anchor"])
        part["row"] = row_keys(part["owner"], part.pop("mark"))
        texts = of_bytes(table)
        start, stop = texts.starts[:-1], texts.starts[1:]
        anchor = start + part["anchor"]
        # a string reaches half its free bytes to the left of the anchor, or to its right
        left, right = anchor - half >= start, anchor + GRAIN + half <= stop
        alone = mix(np.arange(len(start), dtype=np.uint64) ^ part["row"])
        part["hash"] = texts.hashes(start, stop)
        part["left"] = np.where(left, texts.hashes(np.maximum(anchor - half, start), anchor + GRAIN), alone)
        part["right"] = np.where(right, texts.hashes(anchor, np.minimum(anchor + GRAIN + half, stop)), alone)
        part["size"] = stop - start
        parts.append(part)
    if not parts:
        return
    every = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    later = settle_equal(every["hash"], every["owner"])
    begin = every["begin"]
    yield from cuts_to(buckets, every["row"][later], begin[later], (begin + every["size"])[later])
    open_ = np.flatnonzero(~later)
    owner = every["owner"]
    related = shared_grams(every["left"][open_], owner[open_]) | shared_grams(every["right"][open_], owner[open_])
    open_ = open_[related]
    if not len(open_):
        return
    # pieces with the same anchor stay together while the suffixes are sorted part by part
    block = np.repeat(np.arange(len(blocks)), [len(part["row"]) for part in parts])
    first = np.concatenate([[0], np.cumsum([len(part["row"]) for part in parts])])
    chosen, grain = [], []
    for number, table in enumerate(blocks):
        mine = open_[block[open_] == number]
        texts = of_bytes(table)
        local = mine - first[number]
        anchor = texts.starts[local] + every["anchor"][mine]
        grain.append(texts.hashes(anchor, anchor + GRAIN))
        chosen.append(table.column("text").take(pa.array(local)))
    grain = np.concatenate(grain)
    text = pa.chunked_array([chunk for part in chosen for chunk in part.chunks], pa.large_binary())
    order = np.argsort(grain, kind="stable")
    ordered = grain[order]
    strings = np.cumsum(every["size"][open_[order]] - length + 1)
    edges = np.flatnonzero(np.concatenate([ordered[1:] != ordered[:-1], [True]])) + 1
    low = 0
    while low < len(order):
        reach = (strings[low - 1] if low else 0) + SORTED
        fitting = edges[(edges > low) & (strings[edges - 1] <= reach)]
        high = int(fitting[-1]) if len(fitting) else int(edges[np.searchsorted(edges, low, "right")])
        at = order[low:high]
        yield from settle_partly(text.take(pa.array(at)), {n: every[n][open_[at]] for n in ("owner", "row", "begin")}, buckets, length)
        low = high


def of_bytes(table: pa.Table) -> Texts:
    column = table.column("text").combine_chunks()
    column = column if isinstance(column, pa.Array) else column.chunk(0)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0])


def settle_partly(text: pa.ChunkedArray, piece: dict, buckets: int, length: int) -> Iterator[pa.RecordBatch]:
    texts = of_bytes(pa.table({"text": text}))
    counts = np.diff(texts.starts) - length + 1
    number = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
    match = earlier_matches(texts.data, texts.starts[number] + within, piece["owner"][number], length)
    hit = match >= length
    begin = piece["begin"][number[hit]] + within[hit]
    yield from cuts_to(buckets, piece["row"][number[hit]], begin, begin + length)


RESULT = "id bigint, n_bytes bigint, spans array<struct<begin:bigint,end:bigint>>, kept binary"
SPAN = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
RESULT_TYPES = pa.schema(
    [("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(SPAN)), ("kept", pa.binary())]
)


def deal_texts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, texts in slices(batch.column(1), SLICE):
            column = batch.column(0).slice(low, high - low).cast(pa.int64())
            rows = row_keys(owners(column), marks(texts))
            yield from dealing.deal(
                deal_rows(rows, buckets),
                TEXTS,
                lambda at, column=column, rows=rows, texts=texts: {
                    "id": column.take(pa.array(at)),
                    "row": rows[at],
                    "text": binary(*gathered(texts.data, texts.starts[at], texts.starts[at + 1])),
                },
            )


def cut_texts(group: pa.Table) -> Iterator[pa.RecordBatch]:
    """The texts of one bucket without their removed ranges."""
    cuts = dealing.joined(dealing.opened(group, CUTS), ["row", "begin", "end"])
    order = np.argsort(cuts["row"])
    cuts = {name: column[order] for name, column in cuts.items()}
    for table in dealing.opened(group, TEXTS):
        texts, rows = of_bytes(table), table.column("row").to_numpy()
        low = np.searchsorted(cuts["row"], rows, "left")
        count = np.searchsorted(cuts["row"], rows, "right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shift = np.repeat(texts.starts[:-1], count)
        change = np.zeros(len(texts.data) + 1, dtype=np.int32)
        np.add.at(change, cuts["begin"][at] + shift, 1)
        np.add.at(change, cuts["end"][at] + shift, -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.zeros(len(gone) + 1, dtype=bool)
        edge[texts.starts] = True
        first, last = gone.copy(), gone.copy()
        first[1:] &= ~gone[:-1] | edge[1:-1]
        last[:-1] &= ~gone[1:] | edge[1:-1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        bounds = np.searchsorted(begin, texts.starts)
        shift = np.repeat(texts.starts[:-1], np.diff(bounds))
        spans = pa.StructArray.from_arrays([pa.array(begin - shift), pa.array(end - shift)], fields=list(SPAN))
        left = np.concatenate([[0], np.cumsum(~gone)])[texts.starts]
        yield pa.RecordBatch.from_arrays(
            [
                table.column("id").combine_chunks(),
                pa.array(np.diff(texts.starts)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans),
                binary(texts.data[~gone], left).cast(pa.binary()),
            ],
            schema=RESULT_TYPES,
        )


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH
) -> DataFrame:
    """Per document, its id, ``n_bytes``, removed ``spans`` and the ``kept`` bytes.

    ``doc_id`` must be a whole number; the smallest id keeps a passage.  Null
    ids count as the largest.  Rows with the same id are one document to each
    other and lose nothing to one another.  Null texts are empty.  Spans are
    byte ranges, so a cut can fall inside a character.
    """
    if length < 2 * GRAIN:
        raise ValueError(f"length must be at least {2 * GRAIN}")
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(quoted([doc_id])[0]).cast("long").alias("id"), F.col(quoted([text])[0]).alias("text"))
    buckets = dealing.bucket_count(rows, "text", BUCKET_BYTES)
    dealt = rows.mapInArrow(lambda batches: deal_pieces(batches, buckets, length), dealing.SCHEMA)
    cuts = dealing.in_buckets(
        dealt, lambda group: settle_pieces(group, buckets, length), dealing.SCHEMA, dealing.ROWS
    )
    texts = rows.mapInArrow(lambda batches: deal_texts(batches, buckets), dealing.SCHEMA)
    return dealing.in_buckets(texts.unionAll(cuts), cut_texts, RESULT, RESULT_TYPES).withColumnRenamed(
        "id", doc_id
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it smaller ids already have, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["begin"])
    return without_repeats(docs).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
